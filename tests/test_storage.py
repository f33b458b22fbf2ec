"""Tests for journals, versioned tables, logs and the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hazeflow.sources import workspace
from hazeflow.sources.files import Folder
from hazeflow.sources.journal import Journal
from hazeflow.sources.logs import FolderLog, TopicLog, from_kafka, open_log, to_kafka
from hazeflow.sources.stored_table import RETAINED_VERSIONS, StoredTable
from tests.builders import utc_time, make_df, records
from tests.compare import assert_same_rows, collect_sorted_rows

SCHEMA = "ts timestamp, n bigint"
MONDAY = utc_time("23:59")
TUESDAY = utc_time("00:00", day=2)


def counts(spark, *rows):
    return make_df(spark, rows, SCHEMA)


def add_up(rows):
    return rows.groupBy("ts").agg(F.sum("n").alias("n"))


def list_parquet_files(folder) -> set[Path]:
    return set(Path(folder.path).rglob("*.parquet"))


def test_journal_append_is_idempotent_and_writes_plain_parquet(spark, folder):
    journal = Journal(folder / "journal", SCHEMA).create()
    assert journal.read().isEmpty()
    for name in ["b", "a", "b"]:
        journal.append(counts(spark, (MONDAY, 1)), name)
    assert [journal.batch(n)[:2] for n in range(journal.next_number())] == [
        (0, "b"),
        (1, "a"),
    ]
    assert (
        journal.read().count() == spark.read.parquet(journal.folder.path).count() == 2
    )


def test_failed_append_leaves_no_data_files_and_can_be_retried(spark, folder):
    journal = Journal(folder, SCHEMA)
    batch_df = counts(spark, (MONDAY, 1), (TUESDAY, 0))
    with pytest.raises(PySparkException):
        journal.append(
            batch_df.repartition(2).withColumn("n", F.expr("1 div n")), "first"
        )
    assert not list_parquet_files(folder)
    journal.append(batch_df, "first")
    assert journal.read().count() == 2


def test_only_folders_created_by_current_run_can_be_deleted(spark, folder):
    published_folder = folder.publish("rows", counts(spark))
    for unowned_folder in [folder, folder / "rows"]:
        with pytest.raises(PermissionError):
            unowned_folder.discard()
    published_folder.discard()
    assert folder.names() == []


def test_journal_rejects_path_traversal_in_batch_name(spark, folder):
    with pytest.raises(ValueError, match="batch name"):
        Journal(folder, SCHEMA).append(counts(spark), "../elsewhere")


def test_merge_rewrites_only_affected_day_partitions(spark, folder):
    table = StoredTable(folder, SCHEMA, day_column="ts")
    table.replace(counts(spark, (MONDAY, 1), (TUESDAY, 2)))
    files_before = list_parquet_files(folder)
    version = table.merge(counts(spark, (TUESDAY, 5)), add_up, "more")

    assert table.merge(counts(spark, (TUESDAY, 5)), add_up, "more") == version
    assert {path.parent.name for path in list_parquet_files(folder) - files_before} == {
        "day=2024-01-02"
    }
    assert_same_rows(table.read(), [(MONDAY, 1), (TUESDAY, 7)])
    assert_same_rows(table.read(days=["2024-01-01"]), [(MONDAY, 1)])
    assert_same_rows(table.read(as_of=version - 1), [(MONDAY, 1), (TUESDAY, 2)])


def test_replace_overwrites_all_day_partitions(spark, folder):
    table = StoredTable(folder, SCHEMA, day_column="ts")
    table.replace(counts(spark, (MONDAY, 1), (TUESDAY, 2)))
    table.merge(counts(spark, (TUESDAY, 1)), add_up, "more")
    assert_same_rows(table.read(), [(MONDAY, 1), (TUESDAY, 3)])
    table.replace(counts(spark, (TUESDAY, 4)))
    assert_same_rows(table.read(), [(TUESDAY, 4)])
    table.replace(counts(spark))
    assert table.read().isEmpty()


def test_merge_does_not_list_version_history(spark, folder, monkeypatch):
    table = StoredTable(folder, SCHEMA, day_column="ts")
    table.replace(counts(spark, (MONDAY, 1), (TUESDAY, 2)))
    versions_dir = Path(folder.path, "_versions")
    metadata_json = (versions_dir / "batch=0000000000" / "_label.json").read_text()
    for version in range(1, 3000):
        (versions_dir / "_numbers" / str(version)).mkdir()
        (versions_dir / f"batch={version:010}").mkdir()
        (versions_dir / f"batch={version:010}" / "_label.json").write_text(
            metadata_json
        )

    accessed = []
    original_names = Folder.names
    original_exists = Folder.exists
    monkeypatch.setattr(
        Folder,
        "names",
        lambda self: accessed.extend(original_names(self)) or original_names(self),
    )
    monkeypatch.setattr(
        Folder, "exists", lambda self: accessed.append(self) or original_exists(self)
    )
    assert table.merge(counts(spark, (TUESDAY, 5)), add_up, "more") == 3000
    assert len(accessed) < 150
    assert_same_rows(table.read(), [(MONDAY, 1), (TUESDAY, 7)])


def test_batch_that_fails_just_before_commit_can_be_retried(spark, folder, monkeypatch):
    journal = Journal(folder, SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "move_to", lambda self, target: 1 / 0)
        journal.append(counts(spark, (MONDAY, 1)), "first")
    assert journal.append(counts(spark, (MONDAY, 2)), "second").number == 0
    assert journal.append(counts(spark, (MONDAY, 1)), "first").number == 1
    assert collect_sorted_rows(journal.read(), "n") == [(1,), (2,)]


def test_drop_superseded_keeps_previous_run_files_without_restoring_stale_rows(
    spark, folder
):
    StoredTable(folder, SCHEMA, day_column="ts").replace(counts(spark, (MONDAY, 9)))
    previous_run_files = list_parquet_files(folder)

    table = StoredTable(folder, SCHEMA, day_column="ts")
    table.replace(counts(spark, (TUESDAY, 1)))
    for batch_id in range(RETAINED_VERSIONS + 1):
        table.merge(counts(spark, (TUESDAY, 1)), add_up, str(batch_id))
        table.drop_superseded()

    assert_same_rows(table.read(), [(TUESDAY, RETAINED_VERSIONS + 2)])
    assert previous_run_files <= list_parquet_files(folder)
    assert len(list_parquet_files(folder) - previous_run_files) == RETAINED_VERSIONS


def test_append_assigns_unique_offsets_that_increase_across_batches(spark, folder):
    log = FolderLog(folder)
    for name in ["first", "second"]:
        batch_df = records(spark, [(b"key", name.encode())] * 20).drop(
            "log_partition", "seq"
        )
        log.append(batch_df, name)
    written_rows = log.read().orderBy("seq").collect()
    assert len({(row.log_partition, row.seq) for row in written_rows}) == 40
    assert [row.record_value for row in written_rows] == [b"first"] * 20 + [
        b"second"
    ] * 20


def test_kafka_options_use_earliest_offsets_and_durable_writes(spark):
    log = open_log(
        spark, "kafka://one:9092,two:9092/air", options={"maxOffsetsPerTrigger": "5"}
    )
    assert isinstance(log, TopicLog)
    assert log.reader_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "air",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": "5",
    }
    expected_options = {
        "topic": "air",
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
    }
    assert expected_options.items() <= log.writer_options().items()
    with pytest.raises(ValueError, match="topic"):
        open_log(spark, "kafka://one:9092")


def test_kafka_round_trip_preserves_event_time(spark):
    sent_df = records(spark, [(b"key", b"value")])
    kafka_df = to_kafka(sent_df).withColumns(
        {"partition": F.lit(0), "offset": F.lit(0), "timestamp": F.lit(TUESDAY)}
    )
    assert_same_rows(from_kafka(kafka_df), collect_sorted_rows(sent_df))
    null_headers = F.lit(None).cast(kafka_df.schema["headers"].dataType)
    no_headers_df = kafka_df.withColumn("headers", null_headers)
    assert_same_rows(from_kafka(no_headers_df).select("ts"), [(TUESDAY,)])


def test_materializes_intermediate_results_in_shared_folder(spark):
    (file,) = workspace.materialize_to_parquet(
        spark.range(0, 1, numPartitions=1)
    ).inputFiles()
    assert spark.conf.get(workspace.SHARED_FOLDER_SETTING) in file


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
