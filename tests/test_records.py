"""Tests for binary encoding and decoding of log records."""

import math
import random
import struct
from collections import defaultdict
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from hazeflow.functions.binary import bytes_to_double, double_to_bytes
from hazeflow.operators.records import (
    decode_means,
    decode_raw,
    decode_readings,
    encode_means,
    encode_readings,
)
from hazeflow.plans import live_sql, logs
from hazeflow.plans.common_sql import COMPLETE_CTE
from tests.builders import (
    utc_time,
    double,
    make_df,
    readings,
    records,
    encode_window_key,
)
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql


def test_doubles_round_trip_bit_for_bit(spark):
    rng = random.Random(1)
    powers = [2.0**exponent for exponent in range(-1074, 1024)]
    adjacent_values = [
        math.nextafter(power, direction)
        for power in powers
        for direction in (0, math.inf)
    ]
    extremes = [0.0, math.inf, math.nextafter(math.inf, 0)]
    patterns = [
        double(sign * value)
        for value in powers + adjacent_values + extremes
        for sign in (1, -1)
    ]
    patterns += [rng.randbytes(8) for _ in range(5000)] + [
        bytes.fromhex("FFF0000000000001")
    ]

    # Force a shuffle so the conversion runs as generated code instead of in the optimizer.
    bits_df = make_df(spark, zip(patterns), "bits binary").repartition(2)
    decoded_df = bits_df.withColumn("value", bytes_to_double(F.col("bits")))
    for bits, value, encoded in decoded_df.select(
        "*", double_to_bytes(F.col("value"))
    ).collect():
        if math.isnan(struct.unpack(">d", bits)[0]):
            assert math.isnan(value) and encoded.hex() == "7ff8000000000000"
        else:
            assert double(value) == bits == encoded


def test_encodes_keys_and_values_to_known_bytes(spark):
    reading = encode_readings(
        readings(spark, [(utc_time("00:00"), "Paris", 42.0)])
    ).first()
    assert (reading.record_key, reading.record_value.hex()) == (
        b"Paris",
        "4045000000000000",
    )

    schema = "city string, window_start timestamp, mean_aqi double"
    means_df = make_df(
        spark, [("", utc_time("00:30"), 0.1), ("北京", utc_time("00:30"), None)], schema
    )
    assert_same_rows(
        encode_means(means_df).select(F.hex("record_key"), F.hex("record_value")),
        [
            ("0000018CC26D6B40", "3FB999999999999A"),
            ("E58C97E4BAAC0000018CC26D6B40", None),
        ],
    )


def test_decodes_keys_and_values_independently(spark):
    # Synthetic records with deliberately corrupted bytes.
    pairs = [
        (None, double(1)),
        (b"", b"1234"),
        (b"A\xff\xc3", double(-5)),
        (b"B", None),
    ]
    assert_same_rows(
        decode_readings(records(spark, pairs)).select("city", "aqi"),
        [(None, 1.0), ("", None), ("A��", -5.0), ("B", None)],
    )


def test_decodes_raw_values_verbatim(spark):
    raw_df = records(
        spark, [(None, None), (None, b""), (b"key", b' {"b" :\\u00e9\x80')]
    )
    assert_same_rows(
        decode_raw(raw_df).select("payload"), [(None,), ("",), (' {"b" :\\u00e9�',)]
    )


def test_window_keys_must_be_dated_from_1970_to_2999(spark):
    start = datetime(1970, 1, 1, tzinfo=UTC)
    end = datetime(3000, 1, 1, tzinfo=UTC)
    one_ms = timedelta(milliseconds=1)
    one_hour = timedelta(hours=1)
    keys = [encode_window_key("", start), encode_window_key("A", end - one_ms)]
    keys += [
        encode_window_key("A", start - one_ms),
        encode_window_key("A", end),
        b"\0" * 7,
        b"",
        None,
    ]
    decoded_df = decode_means(
        records(spark, [(key, double(3)) for key in keys]), size=one_hour
    )
    assert_same_rows(
        decoded_df.select("city", "window_start", "window_end", "mean_aqi"),
        [
            ("", start, start + one_hour, 3.0),
            ("A", end - one_ms, end - one_ms + one_hour, 3.0),
        ]
        + [(None, None, None, 3.0)] * 5,
    )


def test_city_log_round_trips_readings_and_partitions_by_key(spark, data_dir):
    decoded_rows = []
    partitions_by_key = defaultdict(set)
    for *position, key, value, partition in collect_sorted_rows(
        logs.city_log_write(spark, data_dir)
    ):
        decoded_rows.append(
            (*position, bytes.fromhex(key).decode(), *_unpack_double(value))
        )
        partitions_by_key[key].add(partition)
    assert_same_rows(
        decoded_rows, run_sql(f"WITH {COMPLETE_CTE} FROM complete", data_dir).fetchall()
    )
    assert {len(partitions) for partitions in partitions_by_key.values()} == {1}
    assert len(set.union(*partitions_by_key.values())) > 1


def test_mean_log_contains_every_window_mean(spark, data_dir):
    written_rows = collect_sorted_rows(logs.mean_log_write(spark, data_dir))
    for key, value, city, start, mean in written_rows:
        assert key == encode_window_key(city, start.replace(tzinfo=UTC)).hex().upper()
        assert value == double(math.nan if math.isnan(mean) else mean).hex().upper()
    expected_sql = f"SELECT city, window_start, mean_aqi FROM ({live_sql.WINDOW_STATS})"
    assert_same_rows(
        [row[2:] for row in written_rows], run_sql(expected_sql, data_dir).fetchall()
    )


def _unpack_double(value_hex: str) -> tuple[float]:
    return struct.unpack(">d", bytes.fromhex(value_hex))
