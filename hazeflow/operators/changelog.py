"""Compact changelogs into tables of their current state."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeflow.functions.times import DEFAULT_WINDOW_SIZE
from hazeflow.operators.records import (
    canonical_window_key,
    decode_means,
    is_revision_record,
)
from hazeflow.operators.windows import ARRIVAL_ORDER, WINDOW_KEY, WINDOW_KEY_SCHEMA
from hazeflow.sources.tables import TIME_ORDER

REVISION_SCHEMA = f"{WINDOW_KEY_SCHEMA}, log_partition bigint, seq bigint, mean_aqi double, is_delete boolean"


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with ``aggregates`` over all the key's rows.

    Uses an aggregation instead of a ranking window, so each task shuffles only one row per key.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = F.max(F.struct(*order_by, *value_cols)).alias("_last")
    return (
        df.groupBy(*keys).agg(latest, *aggregates).select("*", "_last.*").drop("_last")
    )


def last_revisions(revisions: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest revision for each city and window, including deletes."""
    return get_latest_per_key(revisions, WINDOW_KEY, ARRIVAL_ORDER, *aggregates)


def to_current_means(latest_revisions: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop deletes from the latest revisions and return the means, with offsets as ``version``."""
    version = F.col("seq").alias("version")
    return latest_revisions.filter(~F.col("is_delete")).select(
        *WINDOW_KEY, "mean_aqi", version, *extra_cols
    )


def get_current_means(
    mean_records: DataFrame, size: timedelta = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Compact a mean log and apply :func:`to_current_means`, adding ``n_records`` per window.

    Records are deduplicated while still serialized, so only the latest per key is decoded.
    """
    revisions = mean_records.filter(is_revision_record()).drop("ts")
    keyed = revisions.withColumn("record_key", canonical_window_key())
    latest = get_latest_per_key(
        keyed, ["record_key"], ARRIVAL_ORDER, F.count("*").alias("n_records")
    )
    return to_current_means(decode_means(latest, "n_records", size=size), "n_records")


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return the most recently published reading for each city."""
    return get_latest_per_key(readings, ["city"], TIME_ORDER)


def number_revisions(history: DataFrame) -> DataFrame:
    """Number each window's published revisions and count the readings that each one added.

    A window has at most one revision per batch, which bounds the size of each partition.
    """
    revision_window = Window.partitionBy(*WINDOW_KEY).orderBy("version")
    return history.select(
        *WINDOW_KEY,
        F.row_number().over(revision_window).cast("bigint").alias("revision"),
        "version",
        (F.col("n") - F.lag("n", default=0).over(revision_window)).alias("n_new"),
        "n",
        "mean_aqi",
    )
