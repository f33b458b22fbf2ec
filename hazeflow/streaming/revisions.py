"""Sinks for the rows that a streaming job updates in each micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeflow.operators.records import encode_means
from hazeflow.sources.files import Folder
from hazeflow.sources.journal import Journal
from hazeflow.sources.logs import Log
from hazeflow.sources.stored_table import StoredTable
from hazeflow.streaming.runs import BatchHandler, MicroBatch


def to_mean_log(mean_log: Log) -> BatchHandler:
    """Return a sink that appends updated means as binary records keyed by city and window start."""
    mean_log.create()
    return lambda revisions, batch: mean_log.append(encode_means(revisions), batch.name)


def make_upsert_sink(
    table: StoredTable, combine: Callable[[DataFrame], DataFrame]
) -> BatchHandler:
    """Return an upsert sink for ``table``; ``combine`` reduces old and new rows to one per key."""

    def upsert(revisions: DataFrame, batch: MicroBatch) -> None:
        table.merge(revisions, combine, batch.name)
        table.drop_superseded()

    return upsert


class RevisionLog:
    """A durable, typed changelog in which each key's highest ``version`` is its current value."""

    def __init__(self, folder: Folder, schema: str, keys: Sequence[str]):
        self._journal = Journal(folder, f"{schema}, version bigint").create()
        self._keys = keys

    def publish(self, revisions: DataFrame, batch: MicroBatch) -> None:
        """Append a batch's revisions, which must contain at most one row per key."""
        version = F.lit(self._journal.next_number()).cast("bigint")
        self._journal.append(revisions.withColumn("version", version), batch.name)

    def history(self) -> DataFrame:
        """Return all revisions published so far."""
        return self._journal.read()

    def current(self) -> DataFrame:
        """Return the latest revision for each key."""
        history = self.history()
        value_columns = [
            name for name in history.columns if name not in (*self._keys, "version")
        ]
        latest_values = (
            F.max_by(name, "version").alias(name) for name in value_columns
        )
        return history.groupBy(*self._keys).agg(*latest_values)
