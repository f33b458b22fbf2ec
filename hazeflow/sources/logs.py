"""Durable logs between stages: Kafka topics, or folders when no broker is available.

Both return records as ``log_partition, seq, ts, record_key, record_value`` and assign their own
partitions and offsets. Records with the same key share a partition. Appended rows that already have
a ``log_partition`` and ``seq`` (their *origin*) are ordered by :func:`sort_by_stream_time`; other
rows are written in input order.
"""

import re
import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeflow.functions.binary import bytes_to_long, long_to_bytes
from hazeflow.operators.stream_time import sort_by_stream_time
from hazeflow.sources.files import Folder
from hazeflow.sources.journal import Journal
from hazeflow.sources.tables import RECORD_SCHEMA, read_parquet, stream_parquet
from hazeflow.sources.workspace import new_temp_folder

DEFAULT_PARTITIONS = 8
TOPIC_SCHEME = "kafka://"

# Spark's Kafka sink cannot set a record's timestamp, so it is sent in this header.
TIME_HEADER = "published_micros"

# Require acks from all in-sync replicas, and keep producer retries from duplicating records.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.enable.idempotence": "true"}

# The low bits of ``monotonically_increasing_id`` hold the row number within a task.
ROW_BITS = 33

_CONTENT_COLUMNS = ("ts", "record_key", "record_value")
_LINEAGE_SCHEMA = (
    f"{RECORD_SCHEMA}, origin_partition bigint, origin_seq bigint, append_no int"
)

# Spark's part file names contain the task index and a per-task file counter.
_PART_FILE_PATTERN = r"part-(\d+)-.*-c(\d+)\."
_RATE_LIMIT_OPTIONS = {"maxfilespertrigger", "maxbytespertrigger"}


@dataclass(frozen=True)
class FolderLog:
    """A log of Parquet batches, with exactly-once appends.

    The first append fixes the number of ``key_partitions``. Offsets increase across all files of
    the log, with gaps. ``options`` are passed to Spark's file stream source, which orders files by
    modification time. Appends set those times in offset order, so micro-batches of any size
    preserve the order within each partition.
    """

    folder: Folder
    key_partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def create(self) -> Self:
        """Create the folder if missing, so the log is readable before its first record."""
        if not self.folder.exists():
            self.folder.create()
        return self

    def read(self) -> DataFrame:
        """Read all records."""
        return Journal(self.folder, RECORD_SCHEMA).read()

    def read_at_origins(self) -> DataFrame:
        """Read all records with the partition and offset of their source rows.

        ``out_partition`` and ``out_seq`` locate them in this log; ``append_no`` is 1-based.
        """
        with_lineage = Journal(self.folder, _LINEAGE_SCHEMA).read()
        return with_lineage.select(
            F.col("origin_partition").alias("log_partition"),
            F.col("origin_seq").alias("seq"),
            *_CONTENT_COLUMNS,
            "append_no",
            F.col("log_partition").cast("int").alias("out_partition"),
            F.col("seq").alias("out_seq"),
        )

    def stream(self) -> DataFrame:
        """Stream all records from the earliest offset.

        Rate limits are rejected if files would be read out of order, for example when another tool
        wrote the folder or the file system does not preserve the assigned modification times.
        """
        option_names = {name.lower() for name in self.options}
        if option_names & _RATE_LIMIT_OPTIONS and (
            "latestfirst" in option_names or not self._is_dated_in_order()
        ):
            raise ValueError(
                f"bounded batches would read {self.folder.path} out of offset order"
            )
        return stream_parquet(self.folder, RECORD_SCHEMA, **self.options)

    def append(self, records: DataFrame, batch_name: str) -> None:
        """Append ``records`` unless ``batch_name`` is already committed."""
        journal = Journal(self.folder, _LINEAGE_SCHEMA)
        if journal.find(batch_name):
            return
        latest = journal.latest()
        defaults = {
            "partitions": self.key_partitions or DEFAULT_PARTITIONS,
            "next_offset": 0,
        }
        metadata = latest.notes if latest else defaults
        if self.key_partitions not in (None, metadata["partitions"]):
            raise ValueError(
                f"{self.folder.path} has {metadata['partitions']} partitions"
            )

        def finalize_batch(staging: Folder) -> dict:
            files = _list_sorted_files(staging)
            now_millis = time.time_ns() // 1_000_000
            for index, file in enumerate(files, 1):
                file.set_modified(now_millis - len(files) + index)
            num_tasks = _file_sort_key(files[-1].name)[0] + 1 if files else 0
            return metadata | {
                "next_offset": metadata["next_offset"] + (num_tasks << ROW_BITS)
            }

        with_offsets = _assign_offsets(
            records, metadata["partitions"], metadata["next_offset"]
        )
        append_no = F.lit(latest.number + 2 if latest else 1)
        journal.append(
            with_offsets.withColumn("append_no", append_no),
            batch_name,
            [],
            finalize_batch,
        )

    def _is_dated_in_order(self) -> bool:
        reader = self.folder.spark.read.format("binaryFile")
        files = reader.load(self.folder.path, recursiveFileLookup=True)
        parts = (
            F.regexp_extract("path", rf"batch=(\d+)/{_PART_FILE_PATTERN}", group)
            for group in (1, 2, 3)
        )
        batch_no, task_no, file_no = (part.try_cast("bigint") for part in parts)
        prev_mtime = F.lag("modificationTime").over(
            Window.orderBy(batch_no, task_no, file_no)
        )
        is_out_of_order = batch_no.isNull() | (F.col("modificationTime") <= prev_mtime)
        return (
            files.select(is_out_of_order.alias("is_misplaced"))
            .filter("is_misplaced")
            .isEmpty()
        )


@dataclass(frozen=True)
class TopicLog:
    """A Kafka topic, with at-least-once appends. Requires Spark's Kafka connector.

    ``options`` are passed to the connector, e.g. security settings or ``maxOffsetsPerTrigger``.
    If ``key_partitions`` (the topic's partition count) is set, ordered appends write to all
    partitions in parallel and partition by Spark's hash of the key instead of the producer's.
    """

    spark: SparkSession
    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    key_partitions: int | None = None

    def create(self) -> Self:
        """Do nothing; topics are created by the broker or its administrator."""
        return self

    def reader_options(self) -> dict[str, str]:
        """Return the connector options for reading the topic from the earliest offset."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        """Return the connector options for durable writes to the topic."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **PRODUCER_OPTIONS,
            **self.options,
        }

    def read(self) -> DataFrame:
        """Read all records retained in the topic."""
        return from_kafka(self.spark.read.load(format="kafka", **self.reader_options()))

    def stream(self) -> DataFrame:
        """Stream all records from the earliest offset."""
        return from_kafka(
            self.spark.readStream.load(format="kafka", **self.reader_options())
        )

    def append(self, records: DataFrame, batch_name: str) -> None:
        """Send ``records``. Kafka does not track batch names, so a retried batch is sent again."""
        for messages in self.sends(records):
            messages.write.save(format="kafka", mode="append", **self.writer_options())

    def sends(self, records: DataFrame) -> Iterator[DataFrame]:
        """Yield DataFrames for the Kafka sink, which must be written sequentially.

        A partition stays ordered only if one task at a time writes to it. Records with an origin
        are therefore sorted and staged first, then sent as one offset range per staged file.
        """
        num_partitions = self.key_partitions or 1
        partition_columns = [
            F.col("log_partition").cast("int").alias("partition")
        ] * bool(self.key_partitions)
        with_offsets = _assign_offsets(records, num_partitions, first_offset=0)
        if "seq" not in records.columns:
            yield to_kafka(with_offsets, *partition_columns)
            return
        staging = new_temp_folder(self.spark, "topic-append")
        try:
            for file in _list_sorted_files(staging.publish("records", with_offsets)):
                repartitioned = read_parquet(file, RECORD_SCHEMA).repartition(
                    num_partitions, "log_partition"
                )
                yield to_kafka(
                    repartitioned.sortWithinPartitions("seq"), *partition_columns
                )
        finally:
            staging.discard()


Log = FolderLog | TopicLog


def open_log(
    spark: SparkSession,
    address: str,
    key_partitions: int | None = None,
    options: Mapping[str, str] | None = None,
) -> Log:
    """Open ``kafka://host:port[,host:port]/topic`` as a topic, or any other address as a folder."""
    if not address.startswith(TOPIC_SCHEME):
        return FolderLog(Folder(spark, address), key_partitions, options or {})
    servers, _, topic = address.removeprefix(TOPIC_SCHEME).partition("/")
    if not servers or not topic:
        raise ValueError(f"expected {TOPIC_SCHEME}host:port/topic, got {address!r}")
    return TopicLog(spark, servers, topic, options or {}, key_partitions)


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert Kafka source rows to records, using the broker timestamp if no time header is set."""
    time_headers = F.filter("headers", lambda header: header["key"] == TIME_HEADER)
    published_micros = bytes_to_long(F.try_element_at(time_headers, F.lit(-1))["value"])
    return messages.select(
        F.col("partition").cast("bigint").alias("log_partition"),
        F.col("offset").alias("seq"),
        F.coalesce(F.timestamp_micros(published_micros), "timestamp").alias("ts"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
    )


def to_kafka(records: DataFrame, *extra_columns: Column) -> DataFrame:
    """Convert records to Kafka sink rows."""
    time_header = F.struct(
        F.lit(TIME_HEADER).alias("key"),
        long_to_bytes(F.unix_micros("ts")).alias("value"),
    )
    return records.select(
        F.col("record_key").alias("key"),
        F.col("record_value").alias("value"),
        F.array(time_header).alias("headers"),
        *extra_columns,
    )


def _assign_offsets(
    records: DataFrame, num_partitions: int, first_offset: int
) -> DataFrame:
    """Assign new partitions and offsets. Null-key records of one origin partition stay together."""
    if "seq" in records.columns:
        records = sort_by_stream_time(records)
    else:
        records = records.selectExpr(
            "bigint(NULL) AS log_partition", "bigint(NULL) AS seq", "*"
        )
    fallback = F.coalesce("log_partition", F.spark_partition_id())
    key_hash = F.when(F.col("record_key").isNull(), fallback).otherwise(
        F.hash("record_key")
    )
    return records.select(
        F.pmod(key_hash, F.lit(num_partitions)).alias("log_partition"),
        (F.monotonically_increasing_id() + first_offset).alias("seq"),
        *_CONTENT_COLUMNS,
        F.col("log_partition").alias("origin_partition"),
        F.col("seq").alias("origin_seq"),
    )


def _list_sorted_files(folder: Folder) -> list[Folder]:
    return [folder / name for name in sorted(folder.names(), key=_file_sort_key)]


def _file_sort_key(name: str) -> tuple[int, ...]:
    return tuple(map(int, re.match(_PART_FILE_PATTERN, name).groups()))
