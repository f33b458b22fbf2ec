"""Tests that stage two and its replays skip unnecessary work without changing results."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hazeflow.operators import stream_time
from hazeflow.operators.groups import per_group
from hazeflow.operators.lateness import is_late
from hazeflow.operators.stream_time import BLOCK_BITS, with_stream_time
from hazeflow.operators.windows import WINDOW_KEY, WINDOW_STATS_SCHEMA
from hazeflow.sources.tables import READING_SCHEMA
from hazeflow.sources.workspace import get_shared_folder
from hazeflow.streaming.partition_means import start_partition_means
from hazeflow.streaming.replay import Replay
from hazeflow.streaming.revisions import RevisionLog
from hazeflow.streaming.runs import Run
from tests.builders import FileStreamSource, utc_time, readings
from tests.compare import assert_same_rows, collect_sorted_rows

BLOCK = 1 << BLOCK_BITS


def test_stage_two_sorts_only_blocks_that_may_contain_late_readings(
    folder, monkeypatch
):
    sorted_offsets = []

    def per_group_spy(df, *args):
        sorted_offsets.extend(row.seq for row in df.collect())
        return per_group(df, *args)

    monkeypatch.setattr(stream_time, "per_group", per_group_spy)
    stream_df = FileStreamSource(folder / "inbox", READING_SCHEMA).deliver(
        [
            (0, 0, utc_time("00:00"), "A", 10.0),
            (0, 1, utc_time("00:05"), "A", 20.0),
            (0, BLOCK, utc_time("00:00", day=3), "A", 5.0),
            (0, 2 * BLOCK, utc_time("00:10"), "A", 999.0),
            (0, 2 * BLOCK + 1, utc_time("00:10", day=3), "A", 7.0),
            (1, 2 * BLOCK, utc_time("00:15"), "A", 60.0),
        ]
    )
    log = RevisionLog(folder / "revisions", WINDOW_STATS_SCHEMA, WINDOW_KEY)
    start_partition_means(
        stream_df, log.publish, Run(folder / "checkpoint")
    ).awaitTermination()
    means_df = log.history().select("window_start", "n", "mean_aqi")
    assert_same_rows(
        means_df, [(utc_time("00:00"), 3, 30.0), (utc_time("00:00", day=3), 2, 6.0)]
    )
    assert sorted(sorted_offsets) == [2 * BLOCK, 2 * BLOCK + 1]
    assert (
        folder.spark.conf.get("spark.sql.inMemoryColumnarStorage.compressed") == "true"
    )


@pytest.mark.parametrize("stride", [1, BLOCK // 8, BLOCK])
def test_skipping_blocks_preserves_late_flags(spark, stride):
    is_delayed = (F.col("id") > 3_000) & (F.col("id") % 2 == 0)
    delay = F.when(is_delayed, 83_000 + F.col("id") % 97 * 300).otherwise(0)
    records_df = spark.range(6_000).select(
        (F.col("id") % 3).alias("log_partition"),
        (F.col("id") * stride).alias("seq"),
        F.timestamp_seconds(F.col("id") * 60 - delay).alias("ts"),
    )
    late_flag = is_late().alias("is_late")
    expected = collect_sorted_rows(
        with_stream_time(records_df).select("seq", late_flag)
    )
    assert 1_000 < sum(late for _, late in expected) < 1_499
    assert_same_rows(
        with_stream_time(records_df, only_for=is_late()).select("seq", late_flag),
        expected,
    )


def test_unstaged_batches_match_staged_batches_without_writing_files(spark):
    archive_df = readings(
        spark, [(utc_time("00:00", day), "A", 1.0) for day in (9, 1, 2, 9)]
    )
    shared_dir = Path(get_shared_folder(spark))
    files_before = set(shared_dir.glob("replay-*/**/*.parquet"))
    replay = Replay.in_time_order(archive_df, deliveries=3)
    unstaged = [
        (name, sorted(collect_sorted_rows(batch_df)))
        for name, batch_df in replay.unstaged_batches()
    ]
    assert set(shared_dir.glob("replay-*/**/*.parquet")) == files_before
    assert [len(rows) for _, rows in unstaged] == [2, 2]
    assert unstaged == [
        (name, sorted(collect_sorted_rows(batch_df)))
        for name, batch_df in replay.batches()
    ]
