"""Audit and tail a run's raw, city and mean logs, and check committed consumer offsets."""

import logging
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeflow.operators.audits import audit_city_log, audit_mean_log
from hazeflow.operators.consumers import compute_consumer_lag
from hazeflow.operators.records import LAYOUTS, VIEW_SCHEMA, union_logs, to_record_view
from hazeflow.sources.journal import Journal
from hazeflow.sources.tables import POSITION_COLUMNS, read_table, ensure_parallelism
from hazeflow.sources.workspace import new_temp_folder
from hazeflow.streaming.following import LogConsumer, commit_log
from hazeflow.streaming.replay import Replay
from hazeflow.streaming.runs import Run

RUN_LOGS = {f"run_{layout}_records": layout for layout in LAYOUTS}
VIEWER_CONSUMER = "viewer"

_log = logging.getLogger(__name__)


def city_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are missing, duplicated or altered in the output of stage one."""
    raw_records = ensure_parallelism(read_table(spark, data_dir, "run_raw_records"))
    return audit_city_log(raw_records, read_table(spark, data_dir, "run_city_records"))


def mean_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows whose published mean differs from the mean recomputed from the city log."""
    logs = (
        read_table(spark, data_dir, name)
        for name in ("run_city_records", "run_mean_records")
    )
    return audit_mean_log(*logs)


def log_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer's lag per partition of the logs it reads."""
    records = union_logs({name: read_table(spark, data_dir, name) for name in RUN_LOGS})
    commits = read_table(spark, data_dir, "run_commits").filter(
        F.col("log_name").isin(*RUN_LOGS)
    )
    return compute_consumer_lag(records, commits)


def log_follow_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the viewer's unread records from all three logs over two runs and return them."""
    output_dir = new_temp_folder(spark, "follow")
    commits = commit_log(output_dir / "commits")
    commits.append(read_table(spark, data_dir, "run_commits"), "earlier")
    sink = Journal(
        output_dir / "shown", f"log_name string, {VIEW_SCHEMA}, place bigint"
    ).create()
    replays = {
        log: Replay.in_arrival_order(read_table(spark, data_dir, log))
        for log in RUN_LOGS
    }
    streams = {
        log: to_record_view(replays[log].stream(), layout)
        for log, layout in RUN_LOGS.items()
    }
    for _ in zip_longest(*(replay.batches() for replay in replays.values())):
        viewer = LogConsumer(
            VIEWER_CONSUMER,
            commits,
            lambda records, batch: sink.append(records, batch.name),
        )
        viewer.start(
            union_logs(streams), Run(output_dir / "checkpoint")
        ).awaitTermination()
        _log.info("%s showed %d records", VIEWER_CONSUMER, viewer.n_shown)
    content_cols = "payload", "city", "aqi", "window_start", "mean_aqi"
    return sink.read().select("log_name", *POSITION_COLUMNS, "place", *content_cols)
