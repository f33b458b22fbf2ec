"""Streaming monitors for unhealthy AQI levels and for cities that stop reporting."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeflow.functions.aqi import POLLUTED_THRESHOLD, UNHEALTHY_THRESHOLD
from hazeflow.operators import watch
from hazeflow.operators.changelog import latest_readings
from hazeflow.sources.files import Folder
from hazeflow.sources.journal import Journal
from hazeflow.sources.stored_table import StoredTable
from hazeflow.sources.tables import read_parquet
from hazeflow.streaming.revisions import make_upsert_sink
from hazeflow.streaming.runs import MicroBatch, Run
from hazeflow.streaming.state import SnapshotStateStore


def alert_log(folder: Folder) -> Journal:
    """Return the journal of raised and cleared alerts, each with the reading that triggered it."""
    return Journal(folder, watch.ALERT_SCHEMA).create()


def start_alerts(
    readings: DataFrame,
    alerts: Journal,
    run: Run,
    raise_threshold: float = UNHEALTHY_THRESHOLD,
    clear_threshold: float = POLLUTED_THRESHOLD,
) -> StreamingQuery:
    """Start a query that logs when each city's AQI alert is raised or cleared.

    An alert is raised above ``raise_threshold`` and cleared at or below ``clear_threshold``. The
    state holds each city's latest alert change. Redelivered or older readings are ignored.
    """
    run = run.bound_to(job="alerts")
    state = SnapshotStateStore(run.checkpoint / "cities", watch.ALERT_SCHEMA)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        previous_state = state.before(batch)
        changes = watch.detect_alert_changes(
            batch_df, previous_state, raise_threshold, clear_threshold
        )
        logged_changes = read_parquet(
            alerts.append(changes, batch.name).folder, alerts.schema
        )
        state.save(latest_readings(previous_state.unionByName(logged_changes)), batch)

    return run.each_batch(readings, process_batch)


def outage_table(folder: Folder) -> StoredTable:
    """Return the table with one row per outage; ``resumed_ts`` is null while it is ongoing."""
    return StoredTable(folder, watch.SILENCE_SCHEMA, day_column="last_ts")


def start_outage_monitor(
    readings: DataFrame,
    table: StoredTable,
    run: Run,
    max_gap: timedelta = watch.SILENCE_THRESHOLD,
) -> StreamingQuery:
    """Record an outage once stream time is more than ``max_gap`` past a city's last reading.

    The row is updated when the city resumes reporting. Stream time is the maximum ``ts`` across all
    cities, never wall-clock time.
    """
    run = run.bound_to(job="silences", limit=max_gap)
    state = SnapshotStateStore(run.checkpoint / "cities", watch.GAP_SCHEMA)
    publish = make_upsert_sink(table, watch.completed)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        last_seen = state.before(batch).filter(F.col("resumed_ts").isNull())
        state.save(watch.detect_gaps(batch_df, last_seen, max_gap), batch)
        publish(watch.filter_silence_updates(state.after(batch), max_gap), batch)

    return run.each_batch(readings, process_batch)
