"""Backfill and compact the binary logs."""

from datetime import timedelta

from pyspark.sql import DataFrame

from hazeflow.functions.times import DEFAULT_WINDOW_SIZE
from hazeflow.operators.changelog import get_current_means
from hazeflow.operators.readings import filter_complete
from hazeflow.operators.records import encode_means, encode_readings
from hazeflow.operators.windows import compute_window_stats
from hazeflow.sources.logs import Log
from hazeflow.sources.tables import TIME_ORDER


def backfill_city_log(
    readings: DataFrame, city_log: Log, batch_name: str, by_time: bool = False
) -> None:
    """Publish archived readings to the city log with their original timestamps.

    Arrival order is preserved by default. ``by_time`` sorts by event time so no reading is late.
    """
    if by_time:
        # Encode after sorting, because the sort's sampling pass evaluates its input a second time.
        records = encode_readings(filter_complete(readings).sort(*TIME_ORDER)).drop(
            "log_partition", "seq"
        )
    else:
        records = encode_readings(filter_complete(readings))
    city_log.append(records, batch_name)


def backfill_mean_log(
    readings: DataFrame,
    mean_log: Log,
    batch_name: str,
    size: timedelta = DEFAULT_WINDOW_SIZE,
) -> None:
    """Publish the final mean of each window of archived readings, including late readings."""
    mean_log.append(
        encode_means(compute_window_stats(filter_complete(readings), size)), batch_name
    )


def compact_mean_log(records: DataFrame, compacted_log: Log, batch_name: str) -> None:
    """Write only the current mean of each window to a new log, to bootstrap new consumers.

    Superseded revisions, deleted windows and malformed records are dropped.
    """
    compacted_log.append(encode_means(get_current_means(records)), batch_name)
