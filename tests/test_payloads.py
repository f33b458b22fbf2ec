"""Tests for payload extraction and validation on synthetic data, much of it corrupted on purpose."""

import contextlib
import json
import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from hazeflow.functions.names import normalize_name
from hazeflow.operators.payload_details import profile_fields, parse_measured_readings
from hazeflow.operators.payloads import (
    validate_records,
    validate_responses,
    filter_published,
    unwrap_responses,
)
from hazeflow.operators.records import encode_raw
from tests.builders import (
    utc_time,
    make_response_body,
    make_df,
    payload,
    make_raw_log_df,
    records,
    responses,
)
from tests.compare import assert_same_rows, collect_sorted_rows, with_canonical_json

CITY = '"city":{"name":"Alder"}'

READINGS = {
    payload(aqi=42): ("Alder", 42.0),
    payload(aqi=-5): ("Alder", -5.0),
    payload(aqi=0.1): ("Alder", 0.1),
    payload(aqi=1e300): ("Alder", 1e300),
    payload(aqi=10**40): ("Alder", 1e40),
    payload(aqi="+57"): ("Alder", 57.0),
    payload(aqi="\t7 \n"): ("Alder", 7.0),
    payload(aqi=".5"): ("Alder", 0.5),
    payload(aqi="5."): ("Alder", 5.0),
    payload(aqi="1e2"): ("Alder", 100.0),
    payload(aqi="12d"): ("Alder", 12.0),
    payload(aqi="0.1F"): ("Alder", 0.1),
    payload(aqi="-0x1.8p3"): ("Alder", -12.0),
    payload(aqi="-NaN"): ("Alder", math.nan),
    payload(aqi="Infinity"): ("Alder", math.inf),
    payload(city=" Beijing (北京)"): (" Beijing (北京)", 42.0),
    payload(city=""): ("", 42.0),
    payload(city="null"): ("null", 42.0),
    payload(city=75): ("75", 42.0),
    payload(city=12.0): ("12.0", 42.0),
    payload(city={"a": [1]}): ('{"a":[1]}', 42.0),
    f'{{"aqi":1,"aqi":2,{CITY}}}': ("Alder", 2.0),
    f'{{"aqi":1,"city":"x",{CITY}}}': ("Alder", 1.0),
    '{"aqi":1,"city":{"name":"A","name":"B"}}': ("B", 1.0),
    f'{{"\\u0061qi":1,"_misfit":"no",{CITY}}}': ("Alder", 1.0),
}

INVALID_AQI_STRINGS = ["-", "", " ", "nan", "inf", "INFINITY", "NaNd"]
INVALID_AQI_STRINGS += ["0x10", "12,5", "1_0", "٣", "\xa07"]

WELL_FORMED_REJECTS = {
    "null": "not_object",
    "42": "not_object",
    json.dumps(payload()): "not_object",
    f"[{payload()}]": "not_object",
    "{}": "missing_city",
    '{"aqi":"-","city":"Alder"}': "missing_city",
    '{"aqi":1,"city":[{"name":"Alder"}]}': "missing_city",
    '{"aqi":1,"city":{"Name":"Alder"}}': "missing_city",
    f'{{"aqi":1,{CITY},"city":"x"}}': "missing_city",
    payload(city=None): "missing_city",
    f'{{"AQI":1,{CITY}}}': "missing_aqi",
    f'{{"aqi":1,"aqi":null,{CITY}}}': "missing_aqi",
    **{
        payload(aqi=value): "bad_aqi" for value in [*INVALID_AQI_STRINGS, True, [1], {}]
    },
}

MALFORMED = [
    None,
    "",
    " ",
    payload()[:-1],
    payload(aqi=math.nan),
    payload().replace('"', "'"),
]


def check_as_records(spark, texts):
    return validate_records(
        make_raw_log_df(spark, [(utc_time("00:00"), text) for text in texts])
    )


def check_as_responses(spark, texts):
    return validate_responses(
        responses(
            spark,
            [(utc_time("00:00"), "s", make_response_body(t), None) for t in texts],
        )
    )


@pytest.mark.parametrize("check", [check_as_records, check_as_responses])
def test_extracts_city_and_aqi_from_valid_payloads(spark, check):
    assert_same_rows(
        check(spark, READINGS).select("seq", "city", "aqi", "reason"),
        [(seq, *reading, None) for seq, reading in enumerate(READINGS.values())],
    )


@pytest.mark.parametrize("check", [check_as_records, check_as_responses])
def test_invalid_payloads_report_first_validation_error(spark, check):
    validated_df = check(spark, WELL_FORMED_REJECTS)
    assert_same_rows(
        validated_df.select("seq", "reason"), enumerate(WELL_FORMED_REJECTS.values())
    )


def test_malformed_json_is_rejected_with_null_fields(spark):
    validated_df = check_as_records(spark, MALFORMED).select("city", "aqi", "reason")
    assert_same_rows(validated_df, [(None, None, "not_object")] * len(MALFORMED))


def test_replaces_invalid_utf8_in_cities_and_rejected_payloads(spark):
    values = [payload("A?", aqi).encode().replace(b"?", b"\xff") for aqi in (1, "-")]
    validated_df = validate_records(records(spark, [(None, value) for value in values]))
    rejected_payload = payload("A?", "-").replace("?", "\ufffd")
    expected = [("A\ufffd", None), ("A\ufffd", rejected_payload)]
    assert_same_rows(validated_df.select("city", "payload"), expected)


def test_parses_large_payload_and_ignores_trailing_text(spark):
    text = f'{{"notice":"{"x" * 500_000}","aqi":9,{CITY}}} ok }}'
    assert_same_rows(
        check_as_records(spark, [text]).select("city", "aqi"), [("Alder", 9.0)]
    )


def test_any_data_value_is_published_as_compact_json(spark):
    cases = [
        (
            make_response_body('{"z": [1, "a"],\n "aqi": 4}'),
            None,
            "published",
            '{"z":[1,"a"],"aqi":4}',
        ),
        (make_response_body('"Invalid key"'), None, "published", '"Invalid key"'),
        (make_response_body('"{}"'), None, "published", '"{}"'),
        (make_response_body('"\\u007B}"'), None, "published", '"{}"'),
        (make_response_body('{"a": "{"}'), None, "published", '{"a":"{"}'),
        (make_response_body('"null"'), None, "published", '"null"'),
        (make_response_body("null"), None, "published", "null"),
        (make_response_body("false"), None, "published", "false"),
        ('{"data": {}, "data": 2} and more', None, "published", "2"),
        ('{"data": {}, "data": null}', None, "published", "null"),
        ('{"data": {}, "status": "cut o', None, "no_data", None),
        ('{"Data": 1}', None, "no_data", None),
        ('[{"data": {}}]', None, "no_data", None),
        ("<html>", None, "no_data", None),
        ("", None, "no_data", None),
        (None, None, "fetch_failed", None),
        (make_response_body("{}"), "", "fetch_failed", None),
    ]
    unwrapped_df = unwrap_responses(
        responses(spark, [(utc_time("00:00"), "s", *case[:2]) for case in cases])
    )
    assert_same_rows(
        unwrapped_df.select("seq", "outcome", "payload"),
        [(seq, *case[2:]) for seq, case in enumerate(cases)],
    )


def test_fuzzed_bodies_match_reference_json_parser(spark):
    rng = random.Random(11)
    valid_body = make_response_body(
        payload(aqi=12.5, geo=[1, -2e3], note=["{", None, {"data": True}])
    )
    texts = []
    for _ in range(5000):
        characters = list(valid_body)
        for _ in range(rng.randint(1, 3)):
            characters[rng.randrange(len(valid_body))] = rng.choice(
                ["", *'{}[]",:\\0.e \t']
            )
        texts.append("".join(characters))
    responses_df = responses(
        spark, [(utc_time("00:00"), "s", text, None) for text in texts]
    )

    expected = {}
    for seq, text in enumerate(texts):
        with contextlib.suppress(ValueError, LookupError, TypeError):
            expected[seq] = json.dumps(
                json.JSONDecoder().raw_decode(text.lstrip())[0]["data"]
            )
    payloads_df = filter_published(unwrap_responses(responses_df))
    actual = with_canonical_json(collect_sorted_rows(payloads_df, "seq", "payload"))
    assert_same_rows(actual, with_canonical_json(expected.items()))

    result_cols = "seq", "city", "aqi", "reason"
    single_pass_df = filter_published(validate_responses(responses_df)).select(
        *result_cols
    )
    assert_same_rows(
        single_pass_df,
        collect_sorted_rows(validate_records(encode_raw(payloads_df)), *result_cols),
    )


def test_measured_ts_requires_valid_timestamp_with_timezone(spark):
    valid_times = [
        "2024-01-01T05:00:00Z",
        "2024-01-01T10:30:00+05:30",
        "2023-12-31T19:00:00-10:00",
    ]
    invalid_times = [
        "2024-01-01T05:00:00",
        "2023-02-29T05:00:00Z",
        "2024-01-01T24:00:00Z",
        "",
        5,
    ]
    invalid_times += [
        "2024-01-01T05:00:00.5Z",
        "2024-01-01 05:00:00Z",
        "2024-01-01T05:00:00Z\n",
    ]
    raw_df = make_raw_log_df(
        spark,
        [
            (utc_time("06:00"), payload(time={"iso": iso}))
            for iso in valid_times + invalid_times
        ],
    )
    assert_same_rows(
        parse_measured_readings(raw_df).select("measured_ts"),
        [(utc_time("05:00"),)] * len(valid_times) + [(None,)] * len(invalid_times),
    )


def test_field_profile_counts_paths_once_per_record_and_distinguishes_similar_schemas(
    spark,
):
    texts = [
        '{"a":{"b":1},"a.b":2.5}',
        '{"x":1,"y":2}',
        '{"x: BIGINT, y":2}',
        "{}",
        "[1]",
        "{",
    ]
    profile_df = profile_fields(
        make_raw_log_df(spark, [(utc_time("23:00"), text) for text in texts])
    )
    fields = [
        ("a", "object"),
        *((path, "number") for path in ["a.b", "x", "y", "x: BIGINT, y"]),
    ]
    assert_same_rows(
        profile_df, [(date(2024, 1, 1), *field, 1, 0.25) for field in fields]
    )


def test_normalize_name_changes_only_unicode_form_case_and_ascii_whitespace(spark):
    names = {
        " SãO \t\x0b PAULO\n": "são paulo",
        "A\xa0B": "a\xa0b",
        "ОМСК": "омск",
        " ": "",
    }
    normalized_df = make_df(spark, zip(names), "name string").select(
        "name", normalize_name(F.col("name"))
    )
    assert_same_rows(normalized_df, names.items())
