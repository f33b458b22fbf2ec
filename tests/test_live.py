"""Test live tables and streaming monitors across successive input batches."""

import math
from datetime import UTC, datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from hazeflow.functions.times import DEFAULT_WINDOW_SIZE
from hazeflow.operators.changelog import to_current_means
from hazeflow.operators.windows import WINDOW_KEY, WINDOW_STATS_SCHEMA
from hazeflow.sources.tables import (
    READING_SCHEMA,
    RECORD_SCHEMA,
    read_parquet,
    read_table,
)
from hazeflow.streaming import live_tables, monitors, watermark_means
from hazeflow.streaming.per_city import REJECT_RATE_SCHEMA, start_reject_rates
from hazeflow.streaming.replay import Replay
from hazeflow.streaming.revisions import RevisionLog
from hazeflow.streaming.runs import Run
from tests.builders import (
    FileStreamSource,
    utc_time,
    double,
    delete_last_commit,
    assign_offsets,
    payload,
    encode_window_key,
)
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture
def run(folder):
    return Run(folder / "checkpoint")


@pytest.fixture
def deliver(folder):
    """Provide a function that appends (ts, city, aqi) rows and returns the readings stream."""
    source = FileStreamSource(folder / "inbox", READING_SCHEMA)
    return lambda *rows: source.deliver(
        assign_offsets(rows, 100 * len(source.folder.names()))
    )


def test_replays_deliver_every_row_once_and_in_order(spark, odd_dir):
    readings_df = read_table(spark, odd_dir, "readings")
    batches = [
        collect_sorted_rows(batch)
        for _, batch in Replay.in_time_order(readings_df, 12).batches()
    ]
    assert len(batches) == 12
    assert_same_rows(readings_df, [row for batch in batches for row in batch])
    timestamps = [[ts for _, _, ts, *_ in batch] for batch in batches]
    assert all(
        max(earlier) < min(later) for earlier, later in zip(timestamps, timestamps[1:])
    )

    (_, first_df), (_, second_df) = Replay.in_arrival_order(readings_df).batches()
    max_offsets = dict(first_df.groupBy("log_partition").agg(F.max("seq")).collect())
    assert all(row.seq > max_offsets[row.log_partition] for row in second_df.collect())


def test_alert_hysteresis_persists_across_batches_and_crashes(folder, deliver, run):
    alerts = monitors.alert_log(folder / "alerts")

    def process_batch(*rows):
        monitors.start_alerts(deliver(*rows), alerts, run).awaitTermination()

    process_batch(
        (utc_time("01:00"), "A", 90.0),
        (utc_time("02:00"), "A", 150.0),
        (utc_time("03:00"), "A", 150.5),
    )
    duplicate_row = (utc_time("01:00"), "A", 90.0)
    non_finite_row = (utc_time("05:00"), "B", math.inf)
    process_batch(
        duplicate_row,
        (utc_time("04:00"), "A", 200.0),
        (utc_time("05:00"), "A", 100.5),
        non_finite_row,
    )
    delete_last_commit(run)
    process_batch((utc_time("06:00"), "A", 100.0), (utc_time("06:00"), "A", 160.0))
    assert_same_rows(
        alerts.read().select("city", "alert_no", "action", "ts", "aqi"),
        [
            ("A", 1, "raised", utc_time("03:00"), 150.5),
            ("A", 1, "cleared", utc_time("06:00"), 100.0),
            ("A", 2, "raised", utc_time("06:00"), 160.0),
        ],
    )


def test_outage_is_reported_while_open_and_closed_on_recovery(folder, deliver, run):
    table = monitors.outage_table(folder / "silences")

    def process_batch(*rows):
        monitors.start_outage_monitor(deliver(*rows), table, run).awaitTermination()
        return table.read()

    assert process_batch(
        (utc_time("01:00"), "A", 1.0), (utc_time("03:00"), "B", 1.0)
    ).isEmpty()
    open_outages_df = process_batch(
        (utc_time("03:00:00.000001"), "B", 1.0), (utc_time("09:00"), "A", None)
    )
    assert_same_rows(open_outages_df, [("A", utc_time("01:00"), None)])
    late_row = utc_time("00:00"), "B", 1.0
    closed_outages_df = process_batch((utc_time("04:00"), "A", 1.0), late_row)
    assert_same_rows(closed_outages_df, [("A", utc_time("01:00"), utc_time("04:00"))])


def test_stale_or_duplicate_revisions_do_not_update_or_restore_means(folder, run):
    source = FileStreamSource(folder / "log", RECORD_SCHEMA)
    table = live_tables.mean_table(folder / "means")

    def upsert_and_read_means(*revisions):
        rows = [
            (
                0,
                seq,
                utc_time("00:00"),
                encode_window_key(city, utc_time("00:00")),
                mean and double(mean),
            )
            for seq, city, mean in revisions
        ]
        live_tables.start_mean_table(
            source.deliver(rows), table, run
        ).awaitTermination()
        return collect_sorted_rows(
            to_current_means(table.read()), "city", "mean_aqi", "version"
        )

    assert upsert_and_read_means((5, "A", 1), (6, "B", 2), (7, "B", None)) == [
        ("A", 1, 5)
    ]
    assert upsert_and_read_means((4, "A", 9), (6, "B", 2)) == [("A", 1, 5)]
    assert upsert_and_read_means((8, "A", None), (9, "B", 3)) == [("B", 3, 9)]


def test_late_reading_does_not_overwrite_newer_reading(folder, run):
    source = FileStreamSource(folder / "log", RECORD_SCHEMA)
    table = live_tables.latest_table(folder / "latest")
    for row in [
        (0, 1, utc_time("02:00"), b"A", double(2)),
        (0, 2, utc_time("01:00"), b"A", double(1)),
    ]:
        live_tables.start_latest_table(
            source.deliver([row]), table, run
        ).awaitTermination()
    assert_same_rows(
        table.read().select("city", "ts", "aqi"), [("A", utc_time("02:00"), 2.0)]
    )


def test_deduplication_state_survives_restarts_and_expires_after_grace_period(
    folder, deliver, run
):
    log = RevisionLog(folder / "revisions", WINDOW_STATS_SCHEMA, WINDOW_KEY)

    def process_and_count_state_rows(*rows):
        stats_df = watermark_means.distinct_windowed_stats(deliver(*rows))
        query = run.each_change(stats_df, log.publish)
        query.awaitTermination()
        return max(state.numRowsTotal for state in query.lastProgress.stateOperators)

    originals = (utc_time("00:01"), "A", 0.0), (utc_time("00:01"), "B", math.nan)
    assert process_and_count_state_rows(*originals, (utc_time("23:59"), "C", 1.0)) == 3
    duplicates = (utc_time("00:01"), "A", -0.0), (utc_time("00:01"), "B", -math.nan)
    assert (
        process_and_count_state_rows(
            *duplicates,
            (utc_time("00:02"), "A", 6.0),
            (utc_time("00:00", day=4), "C", 1.0)
        )
        == 1
    )
    assert_same_rows(
        log.current().filter("city < 'C'").select("city", "n", "mean_aqi"),
        [("A", 2, 3.0), ("B", 1, math.nan)],
    )


def test_window_is_emitted_exactly_when_grace_period_ends(folder, deliver, run):
    def process_batch(*rows):
        watermark_means.start_closed_windows(
            deliver(*rows), folder / "out", run
        ).awaitTermination()
        return collect_sorted_rows(
            read_parquet(folder / "out", WINDOW_STATS_SCHEMA), "city", "n", "mean_aqi"
        )

    null_city_row = utc_time("00:00", day=9), None, 1.0
    assert (
        process_batch(
            (utc_time("00:10"), "A", 1.0),
            (utc_time("23:59:59.999999"), "B", 1.0),
            null_city_row,
        )
        == []
    )
    assert process_batch(
        (utc_time("00:20"), "A", 3.0), (utc_time("00:00", day=2), "B", 1.0)
    ) == [("A", 2, 2)]


@pytest.mark.parametrize(
    ("aggregate", "expected"),
    [
        (watermark_means.windowed_stats, [(-6000, 1), (-30, 2), (0, 1)]),
        (watermark_means.distinct_windowed_stats, [(-6000, 1), (-30, 1), (0, 1)]),
        (
            partial(
                watermark_means.windowed_stats,
                size=2 * DEFAULT_WINDOW_SIZE,
                slide=DEFAULT_WINDOW_SIZE,
            ),
            [(-6030, 1), (-6000, 1), (-60, 2), (-30, 3), (0, 1)],
        ),
    ],
    ids=["tumbling", "distinct", "sliding"],
)
def test_backlog_retains_pre_epoch_readings(folder, deliver, run, aggregate, expected):
    def from_epoch_minutes(minutes):
        return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)

    log = RevisionLog(folder / "revisions", WINDOW_STATS_SCHEMA, WINDOW_KEY)
    backlog_df = deliver(
        *((from_epoch_minutes(minutes), "A", 1.0) for minutes in (-5990, -20, -20, 10))
    )
    run.each_change(aggregate(backlog_df), log.publish).awaitTermination()
    assert_same_rows(
        log.current().select("window_start", "n"),
        [(from_epoch_minutes(start), n) for start, n in expected],
    )


def test_reject_rates_count_each_record_exactly_once_across_batches(folder, run):
    source = FileStreamSource(folder / "raw", RECORD_SCHEMA)
    log = RevisionLog(folder / "rates", REJECT_RATE_SCHEMA, ["window_start"])

    def process_batch(*rows):
        records = assign_offsets((ts, None, text.encode()) for ts, text in rows)
        start_reject_rates(source.deliver(records), log.publish, run).awaitTermination()

    process_batch(
        (utc_time("00:00"), payload()),
        (utc_time("00:29"), "[]"),
        (utc_time("00:00", day=9), payload()),
    )
    process_batch((utc_time("00:10"), payload(aqi="-")))
    delete_last_commit(run)
    process_batch((utc_time("00:20"), payload(city=None)))
    assert_same_rows(
        log.current(),
        [
            (utc_time("00:00"), 4, 1, 1, 0, 1, 0.75),
            (utc_time("00:00", day=9), 1, 0, 0, 0, 0, 0.0),
        ],
    )
