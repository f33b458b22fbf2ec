"""Tail logs as a named consumer that emits each record once and commits its offsets."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeflow.operators.consumers import (
    LOG_PARTITION_KEY,
    get_committed_offsets,
    filter_unread_records,
)
from hazeflow.operators.groups import GroupStrategy, RowNumber, per_group
from hazeflow.sources.files import Folder
from hazeflow.sources.journal import Journal
from hazeflow.sources.tables import COMMIT_SCHEMA
from hazeflow.sources.workspace import cached
from hazeflow.streaming.runs import BatchHandler, MicroBatch, Run


def commit_log(folder: Folder) -> Journal:
    """Open the journal of consumer offsets. A :class:`LogConsumer` also commits a record count."""
    return Journal(folder, f"{COMMIT_SCHEMA}, n_shown bigint").create()


@dataclass
class LogConsumer:
    """Passes new records to ``show``, then commits their offsets; ``n_shown`` counts the records.

    ``show`` receives the records with a ``place`` column, a 1-based row number per partition that
    continues across runs. A crash between ``show`` and the commit causes the batch to be replayed.
    """

    consumer: str
    commits: Journal
    show: BatchHandler
    n_shown: int = field(default=0, init=False)

    def start(self, records: DataFrame, run: Run) -> StreamingQuery:
        """Resume from the committed offsets. The stream must have a ``log_name`` column."""
        return run.bound_to(job="follow", consumer=self.consumer).each_batch(
            records, self._handle
        )

    def _handle(self, records: DataFrame, batch: MicroBatch) -> None:
        if self.commits.find(batch.name):
            return
        commits = self.commits.read()
        offsets = get_committed_offsets(
            commits.filter(F.col("consumer") == self.consumer)
        )
        unread = filter_unread_records(
            records, offsets.select(*LOG_PARTITION_KEY, "next_seq", "n_shown")
        )

        def add_row_numbers(df: DataFrame, strategy: GroupStrategy) -> DataFrame:
            numbered = strategy.scan(df, ["seq"], place=RowNumber())
            return numbered.withColumn(
                "place", F.zeroifnull("n_shown") + F.col("place")
            )

        with cached(
            per_group(unread, LOG_PARTITION_KEY, add_row_numbers, records).drop(
                "n_shown"
            )
        ) as consumed:
            if count := consumed.count():
                self.show(consumed, batch)
                self.commits.append(self._commits_after(consumed, commits), batch.name)
                self.n_shown += count

    def _commits_after(self, consumed: DataFrame, commits: DataFrame) -> DataFrame:
        next_commit_id = commits.agg(F.zeroifnull(F.max("commit_id")) + 1).scalar()
        next_offsets = consumed.groupBy(*LOG_PARTITION_KEY).agg(
            (F.max("seq") + 1).alias("next_seq"), F.max("place").alias("n_shown")
        )
        return next_offsets.select(
            (next_commit_id + F.monotonically_increasing_id()).alias("commit_id"),
            F.current_timestamp().alias("ts"),
            F.lit(self.consumer).alias("consumer"),
            "*",
        )
