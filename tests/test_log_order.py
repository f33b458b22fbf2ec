"""Test that logs assign partitions and offsets, and batches of any size preserve offset order."""

import os
import shutil
from collections import defaultdict
from pathlib import Path

import pytest

from hazeflow.operators.changelog import to_current_means, last_revisions
from hazeflow.operators.lateness import find_late_readings
from hazeflow.operators.records import extract_readings, extract_revisions
from hazeflow.plans import ingest_sql, live_sql, stages, stages_sql
from hazeflow.sources.logs import FolderLog, open_log
from hazeflow.sources.tables import RECORD_SCHEMA, read_table, get_table_folder
from hazeflow.streaming.per_city import REJECT_RATE_SCHEMA
from hazeflow.streaming.revisions import RevisionLog
from tests.builders import utc_time, make_df, records
from tests.compare import assert_matches_sql, collect_sorted_rows

TRIGGER_LIMIT_OPTIONS = ["", "--log-option maxBytesPerTrigger=1"]


def rises(values) -> bool:
    return list(values) == sorted(set(values))


def read_published_means(folder):
    return to_current_means(
        last_revisions(extract_revisions(FolderLog(folder).read()))
    ).drop("version")


def count_committed_batches(checkpoint) -> int:
    return len((checkpoint / "query" / "commits").names())


def test_each_city_has_one_partition_with_offsets_in_append_and_source_order(
    spark, data_dir
):
    positions_df = stages.city_log_positions(spark, data_dir)
    source_df = positions_df.select("log_partition", "seq", "ts", "city", "aqi")
    assert_matches_sql(source_df, ingest_sql.VALID_READINGS, data_dir)

    rows = positions_df.sort("out_seq").collect()
    assert rises([row.out_seq for row in rows]) and rows[0].out_seq >= 0
    assert [row.append_no for row in rows] == sorted(row.append_no for row in rows)
    assert {row.append_no for row in rows} == {1, 2, 3}
    assignments = {(row.city, row.out_partition) for row in rows}
    assert (
        len(assignments) == len(dict(assignments))
        and len(set(dict(assignments).values())) > 1
    )
    for source_partition in {row.log_partition for row in rows}:
        assert rises([row.seq for row in rows if row.log_partition == source_partition])


def test_appends_never_reuse_offsets_even_after_old_batches_expire(spark, folder):
    log = FolderLog(folder, key_partitions=3)
    batch_df = records(spark, [(b"a", b"1"), (None, b"2")])
    log.append(batch_df, "first")
    FolderLog(folder).append(batch_df, "second")
    used_offsets = collect_sorted_rows(log.read(), "log_partition", "seq")
    shutil.rmtree(Path(folder.path, "batch=0000000000"))
    log.append(batch_df, "third")
    assert (
        len({*used_offsets, *collect_sorted_rows(log.read(), "log_partition", "seq")})
        == 6
    )
    assert log.read().select("record_key", "log_partition").distinct().count() == 2
    with pytest.raises(ValueError, match="has 3 partitions"):
        FolderLog(folder, key_partitions=4).append(batch_df, "fourth")


@pytest.mark.usefixtures("eager_splitting")
def test_merging_partitions_does_not_introduce_late_readings(spark, odd_dir, folder):
    source_df = read_table(spark, odd_dir, "city_records")
    log = FolderLog(folder, key_partitions=1)
    log.append(source_df, "all")
    before_df, after_df = (
        find_late_readings(extract_readings(df)) for df in (source_df, log.read())
    )
    assert collect_sorted_rows(after_df, "ts", "city") == collect_sorted_rows(
        before_df, "ts", "city"
    )


@pytest.mark.usefixtures("small_files")
@pytest.mark.parametrize("bound", TRIGGER_LIMIT_OPTIONS)
def test_trigger_limit_does_not_change_means(hazeflow, spark, odd_dir, folder, bound):
    FolderLog(folder / "city", 1).append(
        read_table(spark, odd_dir, "city_records"), "backlog"
    )
    hazeflow(f"means --city-log ~/city --mean-log ~/means --checkpoint ~/job {bound}")
    assert count_committed_batches(folder / "job") == (4 if bound else 1)
    expected_sql = stages_sql.MEANS_WITHOUT_LATE_READINGS
    assert_matches_sql(read_published_means(folder / "means"), expected_sql, odd_dir)


@pytest.mark.usefixtures("small_files")
@pytest.mark.parametrize("bound", TRIGGER_LIMIT_OPTIONS)
def test_trigger_limit_does_not_drop_raw_backlog_records(
    hazeflow, spark, odd_dir, folder, bound
):
    FolderLog(folder / "raw").append(
        read_table(spark, odd_dir, "raw_records"), "backlog"
    )
    output_args = "--city-log ~/city --mean-log ~/means --quarantine ~/rejects"
    hazeflow(f"chain --raw-log ~/raw {output_args} --checkpoint ~/chain {bound}")
    hazeflow(
        f"reject-rates --raw-log ~/raw --output ~/rates --checkpoint ~/job {bound}"
    )
    assert (
        count_committed_batches(folder / "chain/means")
        == count_committed_batches(folder / "job")
        == (3 if bound else 1)
    )
    assert_matches_sql(
        read_published_means(folder / "means"), stages_sql.RAW_WINDOW_MEANS, odd_dir
    )
    rates_log = RevisionLog(folder / "rates", REJECT_RATE_SCHEMA, ["window_start"])
    assert_matches_sql(rates_log.current(), live_sql.REJECT_RATES, odd_dir)


def test_trigger_limit_is_rejected_when_files_are_out_of_offset_order(
    spark, odd_dir, folder
):
    trigger_limit = {"maxFilesPerTrigger": "1"}
    with pytest.raises(ValueError, match="out of offset order"):
        FolderLog(
            get_table_folder(spark, odd_dir, "city_records"), options=trigger_limit
        ).stream()

    log = FolderLog(folder, options=trigger_limit)
    for name in ("first", "second"):
        log.append(records(spark, [(b"a", b"1")]), name)
    assert log.stream().isStreaming
    os.utime(min(Path(folder.path).rglob("*.parquet")))
    with pytest.raises(ValueError, match="out of offset order"):
        log.stream()


@pytest.mark.usefixtures("small_files")
@pytest.mark.parametrize("partitions", [None, 3])
def test_each_kafka_partition_is_written_in_order_by_one_task_at_a_time(
    spark, partitions
):
    rows = [
        (0, seq, utc_time("00:00"), b"%d" % (seq % 7), b"%03d" % seq)
        for seq in range(600)
    ]
    topic = open_log(spark, "kafka://unused:9092/city", partitions)
    sent_by_partition = defaultdict(list)
    batch_sizes = []
    for batch_df in topic.sends(make_df(spark, rows, RECORD_SCHEMA).repartition(5)):
        partition_expr = "partition" if partitions else "0"
        messages = batch_df.selectExpr(
            partition_expr, "spark_partition_id()", "value"
        ).collect()
        assert len({row[:2] for row in messages}) == len({row[0] for row in messages})
        batch_sizes.append(len(messages))
        for partition, _, value in messages:
            sent_by_partition[partition].append(int(value))
    assert batch_sizes == [250, 250, 100] and len(sent_by_partition) == (
        partitions or 1
    )
    assert all(map(rises, sent_by_partition.values()))
