"""The end-to-end streaming pipeline: raw log to city log to mean log."""

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hazeflow.functions.times import DEFAULT_GRACE_PERIOD, DEFAULT_WINDOW_SIZE
from hazeflow.operators.records import extract_readings
from hazeflow.sources.journal import Journal
from hazeflow.sources.logs import Log
from hazeflow.streaming.partition_means import start_partition_means
from hazeflow.streaming.per_city import start_per_city
from hazeflow.streaming.revisions import to_mean_log
from hazeflow.streaming.runs import Run, wait_for


@dataclass(frozen=True)
class MeanStage:
    """Stage two: aggregate city log records into revisions in the mean log.

    Stream time is tracked per partition, so the means are deterministic for a given log. With
    ``keep_backlog``, late readings are not dropped until the job has first caught up with its log.
    """

    mean_log: Log
    size: timedelta = DEFAULT_WINDOW_SIZE
    grace: timedelta = DEFAULT_GRACE_PERIOD
    keep_backlog: bool = False

    def start(self, city_records: DataFrame, run: Run) -> StreamingQuery:
        """Start or resume the stage. With ``keep_backlog``, block until the backlog is processed."""
        readings = extract_readings(city_records)
        sink = to_mean_log(self.mean_log)

        def start_query(run: Run, drop_late: bool) -> StreamingQuery:
            return start_partition_means(
                readings, sink, run, self.size, self.grace, drop_late
            )

        caught_up_marker = run.checkpoint / "caught-up"
        if self.keep_backlog and not caught_up_marker.exists():
            wait_for(
                backlog_query := start_query(
                    replace(run, interval=None), drop_late=False
                )
            )
            caught_up_marker.create()
            if run.interval is None:
                return backlog_query
        return start_query(run, drop_late=True)


@dataclass(frozen=True)
class Chain:
    """A two-stage pipeline. The stages share only the city log and have separate checkpoints.

    Records already in the raw log at the first start are a backlog and are never dropped as late.
    """

    raw_log: Log
    city_log: Log
    mean_log: Log
    quarantine: Journal
    run: Run
    size: timedelta = DEFAULT_WINDOW_SIZE
    grace: timedelta = DEFAULT_GRACE_PERIOD

    def start_per_city(self) -> StreamingQuery:
        """Start or resume only the first stage."""
        run = self.run.stage("per-city")
        return start_per_city(
            self.raw_log.create().stream(), self.city_log, self.quarantine, run
        )

    def start_means(self) -> StreamingQuery:
        """Start or resume only the second stage."""
        stage = MeanStage(self.mean_log, self.size, self.grace, keep_backlog=True)
        return stage.start(self.city_log.create().stream(), self.run.stage("means"))

    def catch_up(self) -> None:
        """Process all available raw log records, running the stages sequentially."""
        one_shot = replace(self, run=replace(self.run, interval=None))
        wait_for(one_shot.start_per_city())
        wait_for(one_shot.start_means())

    def run_to_end(self) -> None:
        """Catch up, then, if an interval is set, run both stages concurrently until one stops."""
        self.catch_up()
        if self.run.interval is None:
            return
        per_city_query = self.start_per_city()
        try:
            wait_for(per_city_query, self.start_means())
        finally:
            per_city_query.stop()
