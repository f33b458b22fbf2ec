"""Archive the city log as typed readings partitioned by day, so that the log can be expired."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeflow.operators.consumers import filter_unread_records
from hazeflow.operators.log_health import (
    ARCHIVE_SCHEMA,
    to_archive_rows,
    without_resends,
)
from hazeflow.operators.records import is_reading_record
from hazeflow.sources.files import Folder
from hazeflow.sources.stored_table import StoredTable
from hazeflow.sources.tables import RECORD_SCHEMA
from hazeflow.sources.workspace import cached
from hazeflow.streaming.revisions import make_upsert_sink
from hazeflow.streaming.runs import MicroBatch, Run
from hazeflow.streaming.state import SnapshotStateStore


def reading_archive(folder: Folder) -> StoredTable:
    """Open the table of typed, deduplicated readings, partitioned by day.

    The raw key and value are stored to detect duplicates that arrive in a later run.
    """
    schema = f"{ARCHIVE_SCHEMA}, record_key binary, record_value binary"
    return StoredTable(folder, schema, day_column="ts")


def undecodable_archive(folder: Folder) -> StoredTable:
    """Open the table of raw city log records that cannot be decoded as readings."""
    return StoredTable(folder, RECORD_SCHEMA, day_column="ts")


def start_archiving(
    city_records: DataFrame, archive: StoredTable, undecodable: StoredTable, run: Run
) -> StreamingQuery:
    """Start a query that upserts unprocessed records into their day partitions.

    Archived readings are retained after they expire from the log. Archived offsets are tracked per
    log partition, so each record is processed once even if the log's files are rewritten.
    """
    offset_store = SnapshotStateStore(
        run.checkpoint / "offsets", "log_partition bigint, next_seq bigint"
    )
    upsert_readings = make_upsert_sink(archive, without_resends)
    write_undecodable = make_upsert_sink(undecodable, combine=lambda df: df)

    def process_batch(records: DataFrame, batch: MicroBatch) -> None:
        prev_offsets = offset_store.before(batch)
        with cached(filter_unread_records(records, prev_offsets)) as unread:
            upsert_readings(
                to_archive_rows(unread.filter(is_reading_record()), F.lit(1)), batch
            )
            write_undecodable(unread.filter(~is_reading_record()), batch)
            offsets = prev_offsets.union(
                unread.select("log_partition", F.col("seq") + 1)
            )
            max_offsets = offsets.groupBy("log_partition").agg(
                F.max("next_seq").alias("next_seq")
            )
            offset_store.save(max_offsets, batch)

    return run.each_batch(city_records, process_batch)
