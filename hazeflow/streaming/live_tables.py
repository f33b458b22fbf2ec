"""Tables materialized from logs: current means, latest readings and record counts."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hazeflow.functions.times import DEFAULT_WINDOW_SIZE
from hazeflow.operators.changelog import (
    REVISION_SCHEMA,
    last_revisions,
    latest_readings,
)
from hazeflow.operators.log_health import COUNT_SCHEMA, count_records
from hazeflow.operators.records import extract_readings, extract_revisions
from hazeflow.sources.files import Folder
from hazeflow.sources.stored_table import StoredTable
from hazeflow.sources.tables import READING_SCHEMA
from hazeflow.streaming.revisions import make_upsert_sink
from hazeflow.streaming.runs import MicroBatch, Run


def mean_table(folder: Folder) -> StoredTable:
    """Open the table of the latest revision for each city and window.

    A deleted window is kept as an ``is_delete`` tombstone, so an older revision cannot restore it.
    :func:`hazeflow.operators.changelog.to_current_means` filters out the tombstones.
    """
    return StoredTable(folder, REVISION_SCHEMA, day_column="window_start")


def start_mean_table(
    mean_records: DataFrame,
    table: StoredTable,
    run: Run,
    size: timedelta = DEFAULT_WINDOW_SIZE,
) -> StreamingQuery:
    """Stream upserts into a :func:`mean_table`. Tolerates out-of-order and duplicate records."""
    run = run.bound_to(job="mean table", window=size)
    return run.each_batch(
        extract_revisions(mean_records, size), make_upsert_sink(table, last_revisions)
    )


def latest_table(folder: Folder) -> StoredTable:
    """Open the table of the most recently published reading for each city."""
    return StoredTable(folder, READING_SCHEMA)


def start_latest_table(
    city_records: DataFrame, table: StoredTable, run: Run
) -> StreamingQuery:
    """Stream upserts into a :func:`latest_table`. A late reading never overwrites a newer one."""
    return run.each_batch(
        extract_readings(city_records), make_upsert_sink(table, latest_readings)
    )


def count_table(folder: Folder) -> StoredTable:
    """Open the table of consumed record counts and current offsets per log and partition."""
    return StoredTable(folder, COUNT_SCHEMA)


def start_count_table(
    logs: Mapping[str, DataFrame], table: StoredTable, run: Run
) -> StreamingQuery:
    """Start a query that maintains a :func:`count_table` for the named record streams."""

    def overwrite_table(totals: DataFrame, batch: MicroBatch) -> None:
        table.replace(totals)
        table.drop_superseded()

    return run.each_change(count_records(logs), overwrite_table, output_mode="complete")
