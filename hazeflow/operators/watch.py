"""Incremental alert and silence detection from a batch of new readings and the previous state."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeflow.functions.aqi import POLLUTED_THRESHOLD, UNHEALTHY_THRESHOLD
from hazeflow.functions.times import to_micros, micros_between, window_index
from hazeflow.operators.groups import (
    GroupStrategy,
    Previous,
    RunningMax,
    RunningSum,
    per_group,
)
from hazeflow.operators.readings import filter_complete, filter_finite
from hazeflow.sources.tables import POSITION_COLUMNS, READING_SCHEMA, TIME_ORDER

RAISED = "raised"
CLEARED = "cleared"
SILENCE_THRESHOLD = timedelta(hours=2)

ALERT_SCHEMA = f"{READING_SCHEMA}, alert_no bigint, action string"
SILENCE_SCHEMA = "city string, last_ts timestamp, resumed_ts timestamp"
GAP_SCHEMA = f"{SILENCE_SCHEMA}, known_ts timestamp"


def detect_alert_changes(
    readings: DataFrame,
    last_changes: DataFrame,
    raise_above: float = UNHEALTHY_THRESHOLD,
    clear_at: float = POLLUTED_THRESHOLD,
) -> DataFrame:
    """Return the readings that raise or clear an alert, given each city's last state change.

    Readings between the two thresholds or before the last change are ignored. Among the rest,
    state changes are exactly the transitions between high and low, so they can be detected
    without processing a city's readings sequentially.
    """
    if clear_at > raise_above:
        raise ValueError("an alert cannot clear at a level that would raise it")
    action = F.when(F.col("aqi") > raise_above, RAISED).when(
        F.col("aqi") <= clear_at, CLEARED
    )
    signals = (
        filter_finite(readings)
        .withColumn("action", action)
        .filter(F.col("action").isNotNull())
    )

    position = F.struct(*TIME_ORDER)
    last_change = F.struct(position.alias("position"), "alert_no", "action").alias(
        "last"
    )
    # Each city's last change sorts first and is forward-filled by the scan. Unlike a join on city,
    # the scan can be split across tasks.
    initial_state = last_changes.select("city", last_change)
    signals_with_state = signals.unionByName(initial_state, allowMissingColumns=True)

    def find_transitions(df: DataFrame, strategy: GroupStrategy) -> DataFrame:
        prev_signal = Previous(F.struct(position.alias("position"), "action"))
        scanned = strategy.scan(
            df, TIME_ORDER, known=RunningMax("last"), before=prev_signal
        )
        is_new = F.col("known").isNull() | (position > F.col("known.position"))
        is_prev_stale = F.col("before.position") <= F.col("known.position")
        prev_action = F.when(is_prev_stale, F.col("known.action")).otherwise(
            F.col("before.action")
        )
        transitions = scanned.filter(
            is_new & (F.col("action") != F.ifnull(prev_action, F.lit(CLEARED)))
        )
        raise_count = RunningSum((F.col("action") == RAISED).cast("bigint"))
        with_counts = strategy.scan(transitions, TIME_ORDER, raises=raise_count)
        alert_no = (F.zeroifnull("known.alert_no") + F.col("raises")).alias("alert_no")
        return with_counts.select(*POSITION_COLUMNS, "city", "aqi", alert_no, "action")

    return per_group(signals_with_state, ["city"], find_transitions)


def detect_gaps(
    readings: DataFrame, last_seen: DataFrame, threshold: timedelta = SILENCE_THRESHOLD
) -> DataFrame:
    """Return gaps longer than ``threshold`` closed by ``readings``, plus each city's open gap.

    ``last_seen`` holds the previous ``last_ts`` of each ``city``, returned as ``known_ts``.
    Earlier readings have no effect. Open gaps have a null ``resumed_ts``.
    """
    # A gap over the threshold cannot fit in a bucket of that size, so min and max ts are enough.
    bucket_bounds = (
        filter_complete(readings)
        .groupBy("city", window_index("ts", threshold).alias("period"))
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    initial_state = last_seen.select(
        "city",
        "last_ts",
        F.col("last_ts").alias("first_ts"),
        F.col("last_ts").alias("known_ts"),
    )
    city_window = Window.partitionBy("city").orderBy("first_ts", "last_ts")
    unbounded_window = city_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gaps = bucket_bounds.unionByName(initial_state, allowMissingColumns=True).select(
        "city",
        F.max("last_ts").over(city_window).alias("last_ts"),
        F.lead("first_ts").over(city_window).alias("resumed_ts"),
        F.max("known_ts").over(unbounded_window).alias("known_ts"),
    )
    is_new = F.col("known_ts").isNull() | (F.col("last_ts") >= F.col("known_ts"))
    return gaps.filter(
        F.col("resumed_ts").isNull() | (is_new & _gap_exceeds(threshold, "resumed_ts"))
    )


def filter_silence_updates(
    gaps: DataFrame, threshold: timedelta = SILENCE_THRESHOLD
) -> DataFrame:
    """Keep the gaps from :func:`detect_gaps` that have closed or newly exceeded ``threshold``."""
    stream_time = gaps.agg(F.max("last_ts")).scalar()
    prev_stream_time = gaps.agg(F.max("known_ts")).scalar()
    was_open = F.col("known_ts").eqNullSafe(F.col("last_ts"))
    was_reported = was_open & _gap_exceeds(threshold, prev_stream_time)
    is_update = F.col("resumed_ts").isNotNull() | (
        _gap_exceeds(threshold, stream_time) & ~was_reported
    )
    return gaps.filter(is_update).drop("known_ts")


def completed(silences: DataFrame) -> DataFrame:
    """Deduplicate to one row per silence, keeping its end time if any row has one."""
    return silences.groupBy("city", "last_ts").agg(
        F.max("resumed_ts").alias("resumed_ts")
    )


def _gap_exceeds(threshold: timedelta, end_ts: Column | str) -> Column:
    return micros_between("last_ts", end_ts) > to_micros(threshold)
