"""Table-backed state that persists across micro-batches.

Spark's per-key stateful operators send all rows for a key to one task. Jobs that depend on row
order within a city or partition keep their state in a table instead, so each batch can use regular
aggregations and joins and can split hot keys.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeflow.functions.times import utc_day
from hazeflow.sources.files import Folder
from hazeflow.sources.tables import create_empty_df, read_parquet, read_parquet_paths
from hazeflow.sources.workspace import cached
from hazeflow.streaming.runs import MicroBatch


class SnapshotStateStore:
    """Stores one immutable snapshot per batch, so a retried batch starts from the same state."""

    def __init__(self, folder: Folder, schema: str):
        self._folder = folder
        self._schema = schema
        self._own_snapshots: dict[int, Folder] = {}

    def before(self, batch: MicroBatch) -> DataFrame:
        """Return the state saved by the previous batch, or an empty state for the first batch."""
        if batch.number == 0:
            return create_empty_df(self._folder.spark, self._schema)
        return read_parquet(self._snapshot(batch.number - 1), self._schema)

    def after(self, batch: MicroBatch) -> DataFrame:
        """Return the state saved by ``batch``."""
        return read_parquet(self._snapshot(batch.number), self._schema)

    def save(self, rows: DataFrame, batch: MicroBatch) -> None:
        """Save the state after ``batch`` and delete the obsolete snapshot if this run wrote it."""
        if not self._snapshot(batch.number).exists():
            self._own_snapshots[batch.number] = self._folder.publish(
                str(batch.number), rows
            )
        if obsolete := self._own_snapshots.pop(batch.number - 2, None):
            obsolete.discard()

    def _snapshot(self, batch_id: int) -> Folder:
        return self._folder / str(batch_id)


class WindowTotals:
    """Running totals per ``keys`` and ``window_start``, in a plain Parquet table partitioned by day.

    Each batch reads and appends only the totals that it updates. A batch retried after a crash
    appends the same totals again, which is harmless.
    """

    def __init__(self, folder: Folder, keys: Sequence[str] = ()):
        self._folder = folder
        self._keys = [*keys, "window_start"]

    @contextmanager
    def adding(self, increments: DataFrame, batch: MicroBatch) -> Iterator[DataFrame]:
        """Add the non-key columns of ``increments`` to the stored totals and yield the new totals.

        ``increments`` must be cached and have one row per key and window.
        """
        value_columns = [name for name in increments.columns if name not in self._keys]
        stored_df = self._stored_around(increments).filter(
            F.col("batch") < batch.number
        )
        max_window_start = stored_df.agg(F.max("window_start")).scalar()
        previous_totals = (
            stored_df.join(
                increments.filter(F.col("window_start") <= max_window_start),
                self._keys,
                "semi",
            )
            .groupBy(*self._keys)
            .agg(*(F.max_by(name, "batch").alias(f"_{name}") for name in value_columns))
        )
        total_exprs = {
            name: F.coalesce(F.col(name) + F.col(f"_{name}"), name, f"_{name}")
            for name in value_columns
        }
        # Cache only the previous totals: the append invalidates every cache that reads this folder.
        with cached(previous_totals):
            totals = (
                increments.join(previous_totals, self._keys, "left")
                .withColumns(total_exprs)
                .select(*increments.columns)
            )
            metadata_columns = {
                "batch": F.lit(batch.number).cast("bigint"),
                "day": utc_day("window_start"),
            }
            by_day = totals.withColumns(metadata_columns).hint("rebalance", "day")
            by_day.write.parquet(self._folder.path, mode="append", partitionBy="day")
            yield totals

    def _stored_around(self, increments: DataFrame) -> DataFrame:
        """Read the stored totals, pruned to the day partitions and window range of ``increments``."""
        spark = self._folder.spark
        schema = f"{increments.schema.toNullable().toDDL()}, batch bigint"
        if not self._folder.exists():
            return create_empty_df(spark, schema)
        start_micros = F.unix_micros("window_start")
        day = utc_day("window_start")
        days = F.collect_set(day).cast("array<string>")
        days, *bounds = increments.agg(
            days, F.min(start_micros), F.max(start_micros)
        ).first()
        partition_dirs = (self._folder / f"day={day}" for day in days)
        stored_df = read_parquet_paths(
            spark, [folder.path for folder in partition_dirs if folder.exists()], schema
        )
        min_start, max_start = (
            F.timestamp_micros(F.lit(micros).cast("bigint")) for micros in bounds
        )
        return stored_df.filter(F.col("window_start").between(min_start, max_start))
