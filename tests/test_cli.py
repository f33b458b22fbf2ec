"""End-to-end CLI tests, from a local file feed to output tables and reports."""

import json
from argparse import ArgumentTypeError
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hazeflow.cli import inspection
from hazeflow.cli.collect import TOKEN_ENV_VAR
from hazeflow.cli.options import duration
from hazeflow.jobs.window_tables import open_window_table
from hazeflow.sources.tables import READING_SCHEMA, RESPONSE_SCHEMA
from hazeflow.streaming import live_tables
from hazeflow.streaming.archiving import reading_archive
from tests.builders import (
    FileStreamSource,
    utc_time,
    make_response_body,
    assign_offsets,
    payload,
)
from tests.compare import collect_sorted_rows


@pytest.fixture
def archived_readings(folder):
    rows = [
        (utc_time("00:00"), "A", 200.0),
        (utc_time("00:00", day=3), "A", 50.0),
        (utc_time("00:10"), "A", 160.0),
    ]
    FileStreamSource(folder / "readings", READING_SCHEMA).deliver(assign_offsets(rows))


def test_parses_durations():
    assert duration("23h30m") == timedelta(minutes=1410)
    assert duration("1d500ms") == timedelta(days=1, milliseconds=500)
    with pytest.raises(ArgumentTypeError):
        duration("30")


def test_tailing_log_prints_every_record(hazeflow, folder, monkeypatch):
    def drain_and_stop(query):
        query.processAllAvailable()
        query.stop()

    monkeypatch.setattr(inspection, "wait_for", drain_and_stop)
    rows = [(utc_time("00:00"), "A", float(i)) for i in range(50)]
    FileStreamSource(folder / "readings", READING_SCHEMA).deliver(assign_offsets(rows))
    hazeflow(
        "backfill-city-log --readings ~/readings --city-log ~/city --batch-name all"
    )
    output_lines = hazeflow("show-log city --log ~/city --every 100ms").splitlines()
    assert [json.loads(line)["aqi"] for line in output_lines] == list(range(50))


def test_pipeline_populates_all_tables_from_feed(hazeflow, folder, monkeypatch):
    # Dummy token and synthetic responses.
    monkeypatch.setenv(TOKEN_ENV_VAR, "made-up")
    for station, aqi in [("a", 42), ("b", "-")]:
        Path(folder.path, f"{station}.made-up").write_text(
            make_response_body(payload(aqi=aqi))
        )
    feed_args = "--station a --station b --address file://~/{station}.{token}"
    collector_args = f"{feed_args} --tasks 1 --responses ~/responses --raw-log ~/raw"

    assert "published" in hazeflow(f"collect {collector_args}")
    hazeflow(f"poll {collector_args} --checkpoint ~/c0 --pause 100ms --max-rounds 2")
    per_city_args = "--raw-log ~/raw --city-log ~/city --quarantine ~/rejects"
    hazeflow(f"chain {per_city_args} --mean-log ~/means --checkpoint ~/c1")
    hazeflow(f"per-city {per_city_args} --checkpoint ~/c1/per-city")
    hazeflow("means --city-log ~/city --mean-log ~/means --checkpoint ~/c1/means")
    hazeflow("mean-table --mean-log ~/means --output ~/current --checkpoint ~/c2")
    hazeflow("latest --city-log ~/city --output ~/latest --checkpoint ~/c3")
    hazeflow("window-means --responses ~/responses --table ~/table --quarantine ~/bad")
    hazeflow(
        "archive-city-log --city-log ~/city --archive ~/archive --undecodable ~/junk"
    )

    assert set(
        collect_sorted_rows(
            live_tables.mean_table(folder / "current").read(), "mean_aqi"
        )
    ) == {(42,)}
    assert set(
        collect_sorted_rows(open_window_table(folder / "table").read(), "mean_aqi")
    ) == {(42,)}
    assert collect_sorted_rows(
        live_tables.latest_table(folder / "latest").read(), "aqi"
    ) == [(42,)]
    assert collect_sorted_rows(
        reading_archive(folder / "archive").read(), "n_copies"
    ) == [(1,), (1,)]
    assert "Alder" in hazeflow("show-log mean --log ~/means")
    assert "cities" in hazeflow(
        "count-records cities=~/city --output ~/counts --checkpoint ~/c4"
    )
    assert "Alder" not in hazeflow("audit-city-log --raw-log ~/raw --city-log ~/city")
    assert "Alder" not in hazeflow(
        "audit-mean-log --city-log ~/city --mean-log ~/means"
    )

    pipeline_args = (
        "--city-log ~/city --quarantine ~/rejects --mean-log ~/means --checkpoint ~/c1"
    )
    hazeflow(
        f"feed-to-means {collector_args} {pipeline_args} --pause 100ms --max-rounds 3"
    )
    assert hazeflow("show-log city --log ~/city").count("Alder") == 3


def test_consumer_prints_each_record_once_and_lag_is_reported(hazeflow, spark, folder):
    def publish(batch_name, num_rows):
        rows = [
            (utc_time("00:00") + timedelta(seconds=n), "A", float(n))
            for n in range(num_rows)
        ]
        FileStreamSource(folder / batch_name, READING_SCHEMA).deliver(
            assign_offsets(rows)
        )
        hazeflow(
            f"backfill-city-log --readings ~/{batch_name} --city-log ~/city --batch-name {batch_name}"
        )

    def consume(checkpoint):
        output = hazeflow(f"follow --consumer me {log_args} --checkpoint {checkpoint}")
        *lines, summary_line = output.splitlines()
        assert summary_line == f"{len(lines)} records shown"
        return [(record["place"], record["aqi"]) for record in map(json.loads, lines)]

    log_args = "--city-log ~/city --commits ~/commits"
    publish("first", 50)
    assert consume("~/checkpoint") == [(n + 1, n) for n in range(50)]
    assert consume("~/checkpoint") == []
    publish("second", 60)
    hazeflow(f"consumer-lag {log_args} --output ~/lag")
    lag_df = spark.read.parquet((folder / "lag").path)
    assert collect_sorted_rows(lag_df, "log_name", "n_pending", "lag_seconds") == [
        ("city", 60, 10)
    ]
    assert consume("~/another") == [(n + 51, n) for n in range(60)]


def test_invalid_backfilled_record_counts_as_reject_and_fails_strict_job(
    hazeflow, spark, folder
):
    response_rows = [
        (utc_time("00:00"), "s", make_response_body(payload(aqi=aqi)), None)
        for aqi in (1, "-")
    ]
    FileStreamSource(folder / "saved", RESPONSE_SCHEMA).deliver(
        assign_offsets(response_rows)
    )
    log_args = "--raw-log ~/raw"
    hazeflow(
        f"backfill-raw-log --responses ~/saved {log_args} --unpublished ~/rest --batch-name old"
    )
    hazeflow(f"reject-rates {log_args} --output ~/rates --checkpoint ~/c1")
    assert collect_sorted_rows(
        spark.read.parquet((folder / "rates").path), "reject_share"
    ) == [(0.5,)]

    with pytest.raises(StreamingQueryException):
        hazeflow(
            f"per-city-strict {log_args} --city-log ~/city --report ~/report --checkpoint ~/c2"
        )
    assert "bad_aqi" in hazeflow("show-table blockages --table ~/report")


@pytest.mark.usefixtures("archived_readings")
def test_backfill_and_repair_commands(hazeflow, spark, folder):
    source_args = "--readings ~/readings --batch-name old"
    hazeflow(f"backfill-city-log {source_args} --city-log ~/city")
    hazeflow(f"backfill-mean-log {source_args} --mean-log ~/means")
    hazeflow(
        "live-windows --city-log ~/city --output ~/windows --checkpoint ~/checkpoint"
    )
    hazeflow(f"repair-windows {source_args} --table ~/windows --corrections ~/fixed")
    assert "160.0" in hazeflow("show-log city --log ~/city")
    hazeflow(
        "compact-mean-log --mean-log ~/means --into ~/compacted --batch-name start"
    )
    assert "180.0" in hazeflow("show-log mean --log ~/compacted")
    corrections_df = spark.read.parquet((folder / "fixed").path)
    assert collect_sorted_rows(corrections_df, "n_late", "old_mean", "new_mean") == [
        (1, 200, 180)
    ]


@pytest.mark.usefixtures("archived_readings")
@pytest.mark.parametrize(
    ("job", "expected_rows"),
    [
        ("alerts --clear-at 10", 1),
        ("closed-windows --window 10m --grace 1h", 2),
        ("window-revisions --window 1h --slide 30m", 4),
        ("distinct-revisions", 2),
    ],
)
def test_replays_archive_through_job(hazeflow, spark, folder, job, expected_rows):
    hazeflow(
        f"{job} --replay ~/readings --deliveries 1 --output ~/out --checkpoint ~/checkpoint"
    )
    assert spark.read.parquet((folder / "out").path).count() == expected_rows


@pytest.mark.usefixtures("archived_readings")
def test_versioned_tables_can_be_used_as_input_and_exported(hazeflow, spark, folder):
    hazeflow(
        "backfill-city-log --readings ~/readings --city-log ~/city --batch-name old"
    )
    for _ in range(2):
        hazeflow(
            "archive-city-log --city-log ~/city --archive ~/archive --undecodable ~/junk"
        )
    hazeflow("merge-windows --readings ~/archive --table ~/windows --batch-name all")
    hazeflow("show-table windows --table ~/windows --day 2024-01-01 --output ~/export")
    assert collect_sorted_rows(
        spark.read.parquet((folder / "export").path), "n", "mean_aqi"
    ) == [(2, 180)]

    hazeflow("silences --city-log ~/city --output ~/silences --checkpoint ~/checkpoint")
    assert "2024-01-03" in hazeflow("show-table silences --table ~/silences")


def test_queries_run_by_name(hazeflow, spark, folder, odd_dir):
    assert "mean_aqi" in hazeflow(f"query city_summary --data {odd_dir}")
    hazeflow(f"query city_summary --data {odd_dir} --output ~/summary")
    assert spark.read.parquet((folder / "summary").path).count() == 10
