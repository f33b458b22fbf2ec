"""Build, incrementally update and correct the stored table of window counts, sums and means."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeflow.functions.times import DEFAULT_GRACE_PERIOD, DEFAULT_WINDOW_SIZE
from hazeflow.operators.lateness import compute_window_sums_by_lateness
from hazeflow.operators.payloads import (
    validate_responses,
    select_readings,
    select_rejects,
    select_validation_results,
)
from hazeflow.operators.readings import filter_complete
from hazeflow.operators.windows import (
    WINDOW_STATS_SCHEMA,
    to_window_stats,
    combine_window_stats,
    most_complete,
    compute_window_stats,
)
from hazeflow.sources.files import Folder
from hazeflow.sources.stored_table import StoredTable
from hazeflow.sources.tables import ensure_parallelism
from hazeflow.sources.workspace import cached, materialize_to_parquet

CORRECTION_SCHEMA = (
    "city string, window_start timestamp, n_kept bigint, n_late bigint, "
    "old_mean double, new_mean double"
)


def open_window_table(folder: Folder) -> StoredTable:
    """Open the window table: one row per city and non-empty window, partitioned by day."""
    return StoredTable(folder, WINDOW_STATS_SCHEMA, day_column="window_start")


def rebuild_from_responses(
    responses: DataFrame,
    table: StoredTable,
    quarantine: StoredTable,
    size: timedelta = DEFAULT_WINDOW_SIZE,
) -> None:
    """Overwrite ``table`` with window means from saved responses and ``quarantine`` with rejects.

    The responses are read once. Late readings are included.
    """
    with cached(
        select_validation_results(validate_responses(ensure_parallelism(responses)))
    ) as validation_results:
        quarantine.replace(select_rejects(validation_results))
        table.replace(compute_window_stats(select_readings(validation_results), size))


def merge_readings(
    readings: DataFrame,
    table: StoredTable,
    batch_name: str,
    size: timedelta = DEFAULT_WINDOW_SIZE,
) -> None:
    """Merge a batch of new readings into ``table`` without rescanning earlier readings.

    The merge is idempotent per ``batch_name``, so resubmitted or interrupted batches count once.
    """
    table.merge(
        compute_window_stats(filter_complete(readings), size),
        combine_window_stats,
        batch_name,
    )


def compute_streamed_and_corrected_stats(
    readings: DataFrame,
    size: timedelta = DEFAULT_WINDOW_SIZE,
    grace: timedelta = DEFAULT_GRACE_PERIOD,
) -> tuple[DataFrame, DataFrame]:
    """Return the stats a stream would produce, and corrected stats for windows with late data."""
    sums = materialize_to_parquet(
        compute_window_sums_by_lateness(filter_complete(readings), size, grace)
    )
    on_time_sums = sums.withColumns(
        {"n": F.col("n_kept"), "sum_aqi": F.col("sum_kept")}
    )
    streamed_stats = to_window_stats(on_time_sums.filter(F.col("n") > 0), size)
    return streamed_stats, to_window_stats(
        sums.filter(F.col("n") > F.col("n_kept")), size
    )


def upsert_corrections(
    table: StoredTable, corrected_stats: DataFrame, batch_name: str
) -> DataFrame:
    """Upsert ``corrected_stats`` into ``table`` and return a report of the changed windows.

    A stored window is only replaced by one with more readings, so corrections are idempotent.
    """
    version = table.merge(corrected_stats, most_complete, batch_name)
    n_kept = F.zeroifnull("old.n")
    return (
        corrected_stats.alias("new")
        .join(
            table.read(as_of=version - 1).alias("old"), ["city", "window_start"], "left"
        )
        .filter(F.col("new.n") > n_kept)
        .select(
            "city",
            "window_start",
            n_kept.alias("n_kept"),
            (F.col("new.n") - n_kept).alias("n_late"),
            F.col("old.mean_aqi").alias("old_mean"),
            F.col("new.mean_aqi").alias("new_mean"),
        )
    )
