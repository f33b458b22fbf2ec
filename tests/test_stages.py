"""Tests for restarts, crash recovery and late data handling in the two streaming stages."""

from datetime import timedelta
from pathlib import Path
from threading import Thread

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hazeflow.operators.changelog import to_current_means, last_revisions
from hazeflow.operators.log_health import BLOCKED_PARTITION_SCHEMA
from hazeflow.operators.payloads import REJECT_SCHEMA
from hazeflow.operators.records import decode_readings, extract_revisions
from hazeflow.operators.windows import WINDOW_KEY, WINDOW_STATS_SCHEMA
from hazeflow.plans import stages, stages_sql
from hazeflow.sources.journal import Journal
from hazeflow.sources.logs import FolderLog
from hazeflow.sources.stored_table import StoredTable
from hazeflow.sources.tables import READING_SCHEMA, RECORD_SCHEMA
from hazeflow.streaming.chain import Chain
from hazeflow.streaming.partition_means import start_partition_means
from hazeflow.streaming.per_city import (
    InvalidRecordError,
    start_per_city,
    start_strict_per_city,
)
from hazeflow.streaming.revisions import RevisionLog
from hazeflow.streaming.runs import Run
from hazeflow.streaming.watermark_means import windowed_stats
from tests.builders import FileStreamSource, utc_time, delete_last_commit, payload
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows

# Input batches for one partition, each with its expected revisions (city, window start, mean).
CUTOFF_BOUNDARY_CASES = [
    (
        [
            (0, 0, utc_time("00:00"), "Alder", 10.0),
            (0, 1, utc_time("00:29:59.999"), "Alder", 20.0),
            (0, 2, utc_time("00:30"), "Alder", 50.0),
            (0, 3, utc_time("23:59:59.999"), "Birch", 5.0),
        ],
        [
            ("Alder", utc_time("00:00"), 15.0),
            ("Alder", utc_time("00:30"), 50.0),
            ("Birch", utc_time("23:30"), 5.0),
        ],
    ),
    (
        [
            (0, 4, utc_time("00:10"), "Alder", 60.0),
            (0, 5, utc_time("00:00", day=2), "Birch", 7.0),
        ],
        [("Alder", utc_time("00:00"), 30.0), ("Birch", utc_time("00:00", day=2), 7.0)],
    ),
    (
        [
            (0, 6, utc_time("00:11"), "Alder", 1000.0),
            (0, 7, utc_time("00:35"), "Alder", 70.0),
        ],
        [("Alder", utc_time("00:30"), 60.0)],
    ),
]


def start_watermark_means(readings, publish, run):
    return run.each_change(windowed_stats(readings), publish)


def make_raw_record(partition, seq, aqi, day=1):
    return partition, seq, utc_time("00:10", day), None, payload(aqi=aqi).encode()


def make_pipeline(folder, interval=None) -> Chain:
    return Chain(
        raw_log=FolderLog(folder / "raw"),
        city_log=FolderLog(folder / "city", key_partitions=2),
        mean_log=FolderLog(folder / "means"),
        quarantine=Journal(folder / "quarantine", REJECT_SCHEMA),
        run=Run(folder / "checkpoint", interval),
    )


def read_final_means(pipeline):
    latest_df = last_revisions(extract_revisions(pipeline.mean_log.read()))
    return to_current_means(latest_df).select("window_start", "mean_aqi")


@pytest.mark.parametrize("start", [start_partition_means, start_watermark_means])
def test_windows_accept_late_readings_until_cutoff_despite_crash(folder, start):
    source = FileStreamSource(folder / "inbox", READING_SCHEMA)
    run = Run(folder / "checkpoint")
    log = RevisionLog(folder / "revisions", WINDOW_STATS_SCHEMA, WINDOW_KEY)
    expected = []
    for version, (batch, revisions) in enumerate(CUTOFF_BOUNDARY_CASES):
        start(source.deliver(batch), log.publish, run).awaitTermination()
        expected += [(version, *revision) for revision in revisions]
    delete_last_commit(run)
    start(source.stream(), log.publish, run).awaitTermination()
    start(source.stream(), log.publish, run).awaitTermination()
    assert_same_rows(
        log.history().select("version", "city", "window_start", "mean_aqi"), expected
    )


def test_lagging_partition_updates_closed_window_with_one_state_row(folder, caplog):
    source = FileStreamSource(folder / "inbox", READING_SCHEMA)
    run = Run(folder / "checkpoint")
    log = RevisionLog(folder / "revisions", WINDOW_STATS_SCHEMA, WINDOW_KEY)

    def run_and_count_state_rows(*rows):
        start_partition_means(source.deliver(rows), log.publish, run).awaitTermination()
        files = Path(run.checkpoint.path).rglob("*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    open_window_rows = [
        (0, 1 + n, utc_time("00:00", day=5), f"city {n}", 1.0) for n in range(500)
    ]
    initial_count = run_and_count_state_rows(
        (0, 0, utc_time("00:00"), "A", 10.0), *open_window_rows
    )
    late_row = (0, 900, utc_time("00:05"), "A", 999.0)
    new_partition_row = (1, 0, utc_time("00:06"), "A", 30.0)
    num_stream_time_and_aggregate_rows = 2 + 1
    assert (
        run_and_count_state_rows(late_row, new_partition_row)
        == initial_count + num_stream_time_and_aggregate_rows
    )
    revised_df = (
        log.history().filter("version = 1").select("window_start", "n", "mean_aqi")
    )
    assert_same_rows(revised_df, [(utc_time("00:00"), 2, 20.0)])
    assert "batch 1 dropped 1 readings as late" in caplog.text


def test_rejects_changed_settings_and_out_of_order_offsets(folder):
    source = FileStreamSource(folder / "inbox", READING_SCHEMA)
    run = Run(folder / "checkpoint")
    log = RevisionLog(folder / "revisions", WINDOW_STATS_SCHEMA, WINDOW_KEY)
    readings = source.deliver([(3, 5, utc_time("00:00"), "A", 1.0)])
    start_partition_means(readings, log.publish, run).awaitTermination()
    for setting in ("size", "grace"):
        with pytest.raises(ValueError, match="was started with"):
            start_partition_means(
                readings, log.publish, run, **{setting: timedelta(hours=1)}
            )
    readings = source.deliver([(3, 4, utc_time("00:00"), "A", 1.0)])
    with pytest.raises(
        StreamingQueryException, match="partition 3 came out of offset order"
    ):
        start_partition_means(readings, log.publish, run).awaitTermination()
    assert log.history().count() == 1


def test_revisions_accumulate_readings_and_converge_to_final_means(spark, odd_dir):
    revisions_df = stages.mean_revisions_stream(spark, odd_dir)
    per_window_df = revisions_df.groupBy(*WINDOW_KEY).agg(
        F.max_by("mean_aqi", "revision").alias("mean_aqi"),
        F.count("*").alias("count"),
        ((F.sum("n_new") == F.max("n")) & (F.min("n_new") > 0)).alias("adds_up"),
    )
    assert per_window_df.agg(F.bool_and("adds_up"), F.max("count") > 1).first() == (
        True,
        True,
    )
    final_df = per_window_df.drop("count", "adds_up")
    assert_matches_sql(final_df, stages_sql.MEANS_WITHOUT_LATE_READINGS, odd_dir)


def test_strict_run_stays_blocked_until_resumed_with_quarantine(folder):
    source = FileStreamSource(folder / "raw", RECORD_SCHEMA)
    run = Run(folder / "checkpoint")
    city_log = FolderLog(folder / "city")
    report = StoredTable(folder / "report", BLOCKED_PARTITION_SCHEMA)
    raw_log = FolderLog(source.folder)
    source.deliver([make_raw_record(0, 1, 10), make_raw_record(3, 1, 20)])
    start_strict_per_city(raw_log, city_log, report, run).awaitTermination()
    assert collect_sorted_rows(report.read()) == [
        (0, None, None, 1, 0),
        (3, None, None, 1, 0),
    ]

    message = "bad_aqi at seq 5 of partition 3"
    for batch in [make_raw_record(3, 4, 30), make_raw_record(3, 5, "-")], [
        make_raw_record(3, 6, 40)
    ]:
        source.deliver(batch)
        with pytest.raises(StreamingQueryException, match=message) as exc_info:
            start_strict_per_city(raw_log, city_log, report, run).awaitTermination()
        assert InvalidRecordError.caused(exc_info.value)
    assert collect_sorted_rows(report.read()) == [
        (0, None, None, 1, 0),
        (3, 5, "bad_aqi", 2, 2),
    ]
    assert collect_sorted_rows(city_log.read_at_origins(), "seq") == [(1,), (1,)]

    quarantine = Journal(folder / "quarantine", REJECT_SCHEMA)
    start_per_city(source.stream(), city_log, quarantine, run).awaitTermination()
    assert collect_sorted_rows(decode_readings(city_log.read()), "aqi") == [
        (10,),
        (20,),
        (30,),
        (40,),
    ]
    assert collect_sorted_rows(quarantine.read(), "seq", "reason") == [(5, "bad_aqi")]


def test_pipeline_stages_restart_independently(folder):
    source = FileStreamSource(folder / "raw", RECORD_SCHEMA)
    pipeline = make_pipeline(folder)
    source.deliver([make_raw_record(0, 0, 10), make_raw_record(0, 1, None)])
    pipeline.run_to_end()

    source.deliver([make_raw_record(0, 2, 30)])
    delete_last_commit(pipeline.run.stage("per-city"))
    pipeline.start_per_city().awaitTermination()
    assert (pipeline.city_log.read().count(), pipeline.quarantine.read().count()) == (
        2,
        1,
    )
    assert_same_rows(read_final_means(pipeline), [(utc_time("00:00"), 10.0)])

    pipeline.start_means().awaitTermination()
    assert_same_rows(read_final_means(pipeline), [(utc_time("00:00"), 20.0)])


def test_pipeline_processes_full_backlog_then_drops_late_readings(folder):
    source = FileStreamSource(folder / "raw", RECORD_SCHEMA)
    pipeline = make_pipeline(folder)
    source.deliver([make_raw_record(0, 0, 5, day=9), make_raw_record(0, 1, 10)])
    pipeline.run_to_end()
    source.deliver([make_raw_record(0, 2, 999)])
    pipeline.run_to_end()
    assert_same_rows(
        read_final_means(pipeline),
        [(utc_time("00:00"), 10.0), (utc_time("00:00", day=9), 5.0)],
    )


def test_live_pipeline_processes_new_records_and_stops_when_one_stage_stops(
    spark, folder
):
    source = FileStreamSource(folder / "raw", RECORD_SCHEMA)
    pipeline = make_pipeline(folder, interval=timedelta(milliseconds=100))
    runner = Thread(target=pipeline.run_to_end)
    runner.start()
    while runner.is_alive() and len(spark.streams.active) < 2:
        runner.join(0.1)

    source.deliver([make_raw_record(0, 0, 10)])
    for query in spark.streams.active * 2:
        query.processAllAvailable()
    spark.streams.active[0].stop()
    runner.join(60)
    assert not runner.is_alive() and not spark.streams.active
    assert_same_rows(read_final_means(pipeline), [(utc_time("00:00"), 10.0)])
