"""Helpers for starting streaming jobs and passing their micro-batches to idempotent writers."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta
from threading import Event
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hazeflow.functions.times import interval
from hazeflow.sources.files import Folder
from hazeflow.sources.workspace import cached

_POLL_INTERVAL_SECONDS = 0.05


class MicroBatch(NamedTuple):
    """A micro-batch's ID within its job, and a name that is unique across jobs.

    Both are stable when the batch is retried after a crash.
    """

    number: int
    name: str


BatchHandler = Callable[[DataFrame, MicroBatch], None]


@dataclass(frozen=True)
class Run:
    """Checkpoint and trigger settings for a job. Reusing a ``checkpoint`` resumes the same job.

    With a trigger ``interval``, the job runs until stopped. Otherwise it processes all available
    data and terminates.
    """

    checkpoint: Folder
    interval: timedelta | None = None

    def stage(self, name: str) -> "Run":
        """Return a run with its own checkpoint subfolder, for one query of a multi-query job."""
        return replace(self, checkpoint=self.checkpoint / name)

    def bound_to(self, **settings: object) -> Self:
        """Save ``settings`` in the checkpoint, or raise if it was created with different ones."""
        requested = {name: str(value) for name, value in settings.items()}
        settings_file = self.checkpoint / "settings.json"
        if not settings_file.exists():
            settings_file.write_json(requested)
        elif (stored := settings_file.read_json()) != requested:
            raise ValueError(
                f"{self.checkpoint.path} was started with {stored}, not with {requested}"
            )
        return self

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query with this run's checkpoint and trigger."""
        writer = writer.option("checkpointLocation", (self.checkpoint / "query").path)
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=interval(self.interval))
        return writer.start()

    def each_batch(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that passes every micro-batch of ``stream`` to ``handler``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, MicroBatch(batch_id, f"{query_id}-{batch_id}"))

        return self.start(
            stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def each_change(
        self,
        aggregated_df: DataFrame,
        publish: BatchHandler,
        output_mode: str = "update",
    ) -> StreamingQuery:
        """Start a streaming aggregation and pass each batch's changed rows to ``publish``."""

        def materialize_and_publish(batch_df: DataFrame, batch: MicroBatch) -> None:
            # Force evaluation: Spark commits state only when a batch is fully consumed, and
            # ``publish`` does not read a batch that it has already written.
            with cached(batch_df):
                if batch_df.count():
                    publish(batch_df, batch)

        return self.each_batch(aggregated_df, materialize_and_publish, output_mode)


def wait_for(*queries: StreamingQuery, stopping: Event | None = None) -> None:
    """Block until a query terminates, ``stopping`` is set or the user interrupts; then stop all.

    ``stopping`` is always set before the queries are stopped, to wake any batch waiting on it. If a
    query failed, its exception is raised.
    """
    stopping = stopping or Event()
    try:
        while not stopping.wait(_POLL_INTERVAL_SECONDS):
            for query in queries:
                if not query.isActive:
                    query.awaitTermination()
                    return
    finally:
        stopping.set()
        for query in queries:
            query.stop()
