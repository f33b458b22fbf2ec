"""Boundary tests for reports, with hand-computed cases on both sides of each threshold."""

import math
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from hazeflow.plans import arrivals, audits, ingest, logs, payloads, series, stations
from hazeflow.sources.tables import SCHEMAS
from tests.builders import (
    make_arrow_table,
    utc_time,
    make_response_body,
    double,
    assign_offsets,
    payload,
    encode_window_key,
)
from tests.compare import assert_same_rows

HALF_HOUR = timedelta(minutes=30)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that writes input tables to Parquet and runs a query over them.

    Rows in ``tables`` start with their timestamp and are assigned offsets.
    Rows in ``tables_with_offsets`` are written as is.
    """

    def run_query(query, tables_with_offsets=None, **tables):
        prepared_tables = {name: assign_offsets(rows) for name, rows in tables.items()}
        for name, rows in (prepared_tables | (tables_with_offsets or {})).items():
            pq.write_table(
                make_arrow_table(rows, SCHEMAS[name]), tmp_path / f"{name}.parquet"
            )
        return query(spark, str(tmp_path))

    return run_query


def make_half_hourly_rows(city, *values):
    rows = (
        (utc_time("00:00") + n * HALF_HOUR, city, aqi) for n, aqi in enumerate(values)
    )
    return [row for row in rows if row[2] is not None]


def test_time_weighted_mean_forward_fills_at_most_30_minutes(report):
    rows = [("00:20", 10.0), ("00:20", 30.0), ("00:40", 50.0), ("02:00", 7.0)]
    assert_same_rows(
        report(
            series.time_weighted_mean,
            readings=[(utc_time(ts), "A", aqi) for ts, aqi in rows],
        ),
        [
            ("A", utc_time("00:00"), 600.0, 20.0),
            ("A", utc_time("00:30"), 1800.0, 40.0),
            ("A", utc_time("01:00"), 600.0, 50.0),
            ("A", utc_time("02:00"), 1800.0, 7.0),
        ],
    )


def test_gap_fill_interpolates_six_empty_windows_but_not_seven(report):
    rows = make_half_hourly_rows("A", 0.0, *[None] * 6, 70.0, *[None] * 7, 5.0)
    assert_same_rows(
        report(series.window_gap_fill, readings=rows).select("status", "mean_aqi"),
        [("observed", mean) for mean in (0.0, 70.0, 5.0)]
        + [("interpolated", 10.0 * step) for step in range(1, 7)]
        + [("missing", None)] * 7,
    )


def test_episode_requires_four_consecutive_windows_above_150(report):
    rows = make_half_hourly_rows(
        "four", 150.5, 200.0, 160.0, 170.0
    ) + make_half_hourly_rows("four", None, 219.5)
    rows += make_half_hourly_rows("level", 200.0, 200.0, 200.0, 150.0, 200.0)
    rows += make_half_hourly_rows("broken", 200.0, 200.0, None, 200.0, 200.0)
    assert_same_rows(
        report(series.pollution_episodes, readings=rows),
        [("four", utc_time("00:00"), utc_time("02:00"), 4, 209.75, 180.0)],
    )


def test_grace_period_drops_readings_exactly_at_cutoff(report):
    times = ["00:00", "01:00", "00:10", "00:40", "02:59:59.999999", "00:59"]
    rows = [(utc_time(ts), "B" if ts == "00:59" else "A", 1.0) for ts in times]
    expected = [(0, 3, 3, 3, 2), (5, 2, 4, 2, 1), (30, 2, 4, 2, 1)]
    expected += [(minutes, 0, 6, 0, 0) for minutes in (120, 360, 1410, 2880)]
    assert_same_rows(report(arrivals.grace_tradeoff, readings=rows), expected)


def test_scores_latest_daily_forecast_against_observed_mean(report):
    def make_record(ts, observed, *forecasts):
        daily_forecasts = [
            {"day": f"2024-01-0{day}", "avg": avg} for day, avg in forecasts
        ]
        fields = {
            "iaqi": {"pm25": {"v": observed}},
            "forecast": {"daily": {"pm25": daily_forecasts}},
        }
        return ts, None, payload(aqi="-", **fields).encode()

    rows = [
        make_record(utc_time("01:00"), "no number", (2, 99), (1, 5)),
        make_record(utc_time("23:59"), None, (2, 77), (2, 40), (3, 5)),
        make_record(utc_time("00:00", day=2), 20, (1, 5), (2, 33)),
        make_record(utc_time("01:00", day=2), 40),
    ]
    assert_same_rows(
        report(payloads.feed_forecast_accuracy, raw_records=rows),
        [("Alder", 0, 1, 33.0, 30.0, 3.0), ("Alder", 1, 1, 40.0, 30.0, 10.0)],
    )


def test_deduplicates_measurement_times_across_timezones(report):
    times = [
        "2024-01-01T05:00:00Z",
        "2024-01-01T06:00:00+01:00",
        "2024-01-01T05:00:01Z",
        "soon",
    ]
    rows = [
        (utc_time("06:00"), "s", make_response_body(payload(time={"iso": iso})), None)
        for iso in times
    ]
    assert_same_rows(
        report(stations.poll_redundancy, responses=rows), [("s", 3, 2, 1 / 3)]
    )


def test_error_messages_are_counted_by_day_and_origin(report):
    quota_body = make_response_body('"Over quota"')
    end_of_day = utc_time("23:59:59.999999")
    rows = [
        (utc_time("01:00"), "a", quota_body, None),
        (utc_time("02:00"), "a", quota_body, None),
    ]
    rows += [
        (end_of_day, "b", quota_body, None),
        (utc_time("00:00", day=2), "a", quota_body, "HTTP 502"),
    ]
    assert_same_rows(
        report(stations.feed_error_messages, responses=rows),
        [
            (
                date(2024, 1, 1),
                "feed",
                "Over quota",
                3,
                2,
                utc_time("01:00"),
                end_of_day,
            ),
            (
                date(2024, 1, 2),
                "request",
                "HTTP 502",
                1,
                1,
                *[utc_time("00:00", day=2)] * 2,
            ),
        ],
    )


def test_top_city_per_partition_breaks_ties_alphabetically(report):
    keys = [(0, b"B"), (0, b"A"), (0, None), (1, b"C"), (1, b"C"), (1, b"A")]
    rows = [
        (partition, seq, utc_time("00:00"), key, b"")
        for seq, (partition, key) in enumerate(keys)
    ]
    assert_same_rows(
        report(logs.city_log_balance, tables_with_offsets={"city_records": rows}),
        [(0, 2, 2, "A", 0.5, 0.4), (1, 3, 2, "C", 2 / 3, 0.6)],
    )


def test_number_overflowing_double_is_published_as_json_number(report):
    values = [
        "1e999",
        '{"a":[-2.5E+400,"1e999 \\" Infinity"],"b":"Infinity"}',
        '"Infinity"',
    ]
    rows = [
        (utc_time("00:00"), "s", make_response_body(value), None) for value in values
    ]
    assert_same_rows(
        report(ingest.responses_to_raw_log, responses=rows).select(
            "payload", "json_type"
        ),
        zip(values, ["number", "object", "string"]),
    )


def test_audit_compares_finite_means_with_tolerance_and_non_finite_exactly(report):
    cases = {
        "close": (1000.0, 1000.0000009),
        "near zero": (0.0, 9e-10),
        "both nan": (math.nan, math.nan),
        "both infinite": (math.inf, math.inf),
        "off": (1000.0, 1000.0000011),
        "nan expected": (math.nan, 1.0),
        "nan published": (1.0, math.nan),
        "infinity expected": (math.inf, 1e300),
    }
    start = utc_time("00:00")
    findings_df = report(
        audits.mean_log_audit,
        run_city_records=[
            (start, city.encode(), double(aqi)) for city, (aqi, _) in cases.items()
        ],
        run_mean_records=[
            (start, encode_window_key(c, start), double(v[1])) for c, v in cases.items()
        ],
    )
    assert_same_rows(
        findings_df.select("city", "finding"),
        [(c, "different") for c in list(cases)[4:]],
    )
