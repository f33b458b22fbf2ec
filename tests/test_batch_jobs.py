"""Tests for the output tables and idempotency of the batch jobs."""

import math
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hazeflow.jobs import window_tables
from hazeflow.operators.payloads import REJECT_SCHEMA
from hazeflow.plans import live_sql
from hazeflow.sources.stored_table import StoredTable
from hazeflow.sources.tables import RECORD_SCHEMA, read_table
from hazeflow.streaming import archiving
from hazeflow.streaming.replay import Replay
from hazeflow.streaming.runs import Run
from tests.builders import (
    FileStreamSource,
    utc_time,
    make_response_body,
    double,
    delete_last_commit,
    payload,
    readings,
    responses,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows


def test_rebuild_overwrites_means_and_rejects(spark, folder):
    samples = [("00:00", 10), ("00:59:59.999999", 20), ("01:00", 5), ("01:10", "-")]
    responses_df = responses(
        spark,
        [
            (utc_time(ts), "s", make_response_body(payload(aqi=aqi)), None)
            for ts, aqi in samples
        ],
    )
    table = window_tables.open_window_table(folder / "means")
    quarantine = StoredTable(folder / "quarantine", REJECT_SCHEMA)

    window_tables.rebuild_from_responses(responses_df, table, quarantine)
    window_tables.rebuild_from_responses(
        responses_df, table, quarantine, timedelta(hours=1)
    )

    assert_same_rows(
        table.read(),
        [
            ("Alder", utc_time("00:00"), utc_time("01:00"), 2, 30.0, 15.0),
            ("Alder", utc_time("01:00"), utc_time("02:00"), 1, 5.0, 5.0),
        ],
    )
    rejected_payload = '{"aqi":"-","city":{"name":"Alder"}}'
    assert_same_rows(
        quarantine.read(), [(0, 3, utc_time("01:10"), rejected_payload, "bad_aqi")]
    )


def test_incremental_merge_is_idempotent_and_matches_full_recompute(
    spark, odd_dir, folder
):
    replay = Replay.in_arrival_order(
        read_table(spark, odd_dir, "readings"), deliveries=3
    )
    batches = list(replay.batches())
    assert len(batches) == 3
    for batch_name, batch_df in batches * 2:
        window_tables.merge_readings(
            batch_df, window_tables.open_window_table(folder), batch_name
        )
    assert_matches_sql(
        window_tables.open_window_table(folder).read(), live_sql.WINDOW_STATS, odd_dir
    )


def test_failed_merge_can_be_retried(spark, folder):
    table = window_tables.open_window_table(folder)
    batch_df = readings(
        spark, [(utc_time("00:00"), "A", 10.0), (utc_time("00:00", day=2), "A", 0.0)]
    )
    window_tables.merge_readings(batch_df, table, "first")
    with pytest.raises(PySparkException):
        failing_df = batch_df.repartition(2).withColumn("aqi", 1 / F.col("aqi"))
        window_tables.merge_readings(failing_df, table, "second")
    assert collect_sorted_rows(table.read(), "n") == [(1,), (1,)]
    window_tables.merge_readings(batch_df, table, "second")
    assert collect_sorted_rows(table.read(), "n") == [(2,), (2,)]


def test_upserted_corrections_match_full_recompute(spark, odd_dir, folder):
    table = window_tables.open_window_table(folder)
    archived_df = read_table(spark, odd_dir, "readings")
    streamed_df, corrected_df = window_tables.compute_streamed_and_corrected_stats(
        archived_df
    )
    table.replace(streamed_df)
    report = collect_sorted_rows(
        window_tables.upsert_corrections(table, corrected_df, "first")
    )
    assert_same_rows(
        window_tables.upsert_corrections(table, corrected_df, "first"), report
    )
    assert window_tables.upsert_corrections(table, corrected_df, "second").isEmpty()
    assert_matches_sql(table.read(), live_sql.WINDOW_STATS, odd_dir)


def test_archiving_is_incremental_and_preserves_expired_log_records(folder):
    log = FileStreamSource(folder / "log", RECORD_SCHEMA)
    run = Run(folder / "checkpoint")
    reading_archive = archiving.reading_archive(folder / "readings")
    undecodable_archive = archiving.undecodable_archive(folder / "undecodable")

    def run_and_count_input_rows() -> int:
        query = archiving.start_archiving(
            log.stream(), reading_archive, undecodable_archive, run
        )
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)

    noncanonical_nan = bytes.fromhex("7FF8000000000001")
    morning_records = [
        (1, 5, utc_time("10:00"), b"A", double(1)),
        (0, 9, utc_time("10:00"), b"A", double(1)),
    ]
    evening_records = [
        (0, 10 + i, utc_time("20:00"), b"A", value)
        for i, value in enumerate([double(math.nan), noncanonical_nan, b"bad"])
    ]
    log.deliver(morning_records + evening_records)
    assert run_and_count_input_rows() == 5

    # Simulate retention dropping records before noon and rewriting the rest, followed by a
    # duplicate and late-arriving records.
    new_records = [
        morning_records[0][2:],
        (utc_time("09:00"), b"B", double(2)),
        (utc_time("09:00"), None, b""),
    ]
    log.deliver(
        evening_records + [(0, 13 + i, *record) for i, record in enumerate(new_records)]
    )
    Path(log.folder.path, "0.parquet").unlink()
    assert run_and_count_input_rows() == 6
    delete_last_commit(run)
    run_and_count_input_rows()
    assert run_and_count_input_rows() == 0

    offsets_df = reading_archive.read(days=["2024-01-01"]).select(
        "log_partition", "seq", "n_copies"
    )
    assert_same_rows(offsets_df, [(1, 5, 3), (0, 10, 1), (0, 11, 1), (0, 14, 1)])
    assert collect_sorted_rows(undecodable_archive.read(), "seq") == [(12,), (15,)]
