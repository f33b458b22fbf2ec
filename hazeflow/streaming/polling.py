"""Run the collector as a stream of polling rounds, standalone or with both pipeline stages."""

from datetime import UTC, datetime, timedelta
from threading import Event

from pyspark.sql import DataFrame

from hazeflow.jobs.collect import Collector
from hazeflow.sources.files import Folder
from hazeflow.streaming.chain import Chain
from hazeflow.streaming.runs import MicroBatch, Run, wait_for

POLL_INTERVAL = timedelta(seconds=180)


def poll(
    collector: Collector,
    checkpoint: Folder,
    poll_interval: timedelta = POLL_INTERVAL,
    max_rounds: int | None = None,
) -> None:
    """Poll all stations repeatedly until ``max_rounds`` rounds have finished.

    Each round starts a full ``poll_interval`` after the previous one ended, even across restarts.
    ``max_rounds`` includes rounds from earlier runs, whether or not any polls failed. Without a
    limit, the call blocks until the query is stopped.
    """
    stop_event = Event()

    def on_tick(tick: DataFrame, batch: MicroBatch) -> None:
        last_round_end = collector.last_round_end()
        wait_seconds = (
            (last_round_end + poll_interval - datetime.now(UTC)).total_seconds()
            if last_round_end
            else 0
        )
        if not stop_event.wait(wait_seconds):
            collector.collect_round()
            if not _should_poll(collector, max_rounds):
                stop_event.set()

    if _should_poll(collector, max_rounds):
        ticks = checkpoint.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        query = Run(checkpoint, interval=timedelta(0)).each_batch(ticks, on_tick)
        wait_for(query, stopping=stop_event)


def run_polling_pipeline(
    collector: Collector,
    pipeline: Chain,
    poll_interval: timedelta = POLL_INTERVAL,
    max_rounds: int | None = None,
) -> None:
    """Run the application end to end, processing each polling round through both stages.

    ``pipeline`` reads the collector's raw log. It first processes any backlog from an earlier run.
    """
    while True:
        pipeline.catch_up()
        if not _should_poll(collector, max_rounds):
            return
        poll(
            collector,
            pipeline.run.checkpoint / "poll",
            poll_interval,
            collector.finished_rounds() + 1,
        )


def _should_poll(collector: Collector, max_rounds: int | None) -> bool:
    return max_rounds is None or collector.finished_rounds() < max_rounds
