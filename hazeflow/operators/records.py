"""Binary record formats for the three logs, shared with existing producers and consumers.

====  ==================================================  ===================================
log   key                                                 value
====  ==================================================  ===================================
raw   null                                                the payload, as UTF-8 JSON
city  the city, in UTF-8                                  the AQI, as a big-endian double
mean  the city, then the window start as big-endian       the mean, as a big-endian double;
      8-byte epoch milliseconds                           null is a tombstone for the key
====  ==================================================  ===================================

Decoding never drops a record: fields that cannot be decoded become null.
"""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeflow.functions.binary import (
    WORD_BYTES,
    bytes_to_double,
    bytes_to_long,
    bytes_to_text,
    double_to_bytes,
    is_word_sized,
    long_to_bytes,
)
from hazeflow.functions.times import DEFAULT_WINDOW_SIZE, shift_timestamp
from hazeflow.operators.barrier import with_computed_once
from hazeflow.sources.tables import POSITION_COLUMNS, POSITION_SCHEMA

LAYOUTS = ("raw", "city", "mean")
VIEW_SCHEMA = (
    f"{POSITION_SCHEMA}, payload string, city string, aqi double, "
    "window_start timestamp, mean_aqi double"
)

# A window key is valid only if its timestamp suffix falls in the years 1970 to 2999.
_WINDOW_KEY_LIMIT_MILLIS = int(datetime(3000, 1, 1, tzinfo=UTC).timestamp()) * 1000


def encode_raw(payloads: DataFrame) -> DataFrame:
    """Encode rows with a ``payload`` as raw log records."""
    return payloads.select(
        *POSITION_COLUMNS,
        F.lit(None).cast("binary").alias("record_key"),
        F.col("payload").cast("binary").alias("record_value"),
    )


def decode_raw(records: DataFrame) -> DataFrame:
    """Decode raw log records into ``payload`` text, whether or not it is valid JSON."""
    return records.select(
        *POSITION_COLUMNS, bytes_to_text(F.col("record_value")).alias("payload")
    )


def encode_readings(readings: DataFrame) -> DataFrame:
    """Encode readings as city log records."""
    return readings.select(
        *POSITION_COLUMNS,
        F.col("city").cast("binary").alias("record_key"),
        double_to_bytes(F.col("aqi")).alias("record_value"),
    )


def is_reading_record() -> Column:
    """Check whether a city log record has both a city and an AQI. The result is never null."""
    has_value = F.coalesce(is_word_sized(F.col("record_value")), F.lit(False))
    return F.col("record_key").isNotNull() & has_value


def decode_readings(records: DataFrame, *keep: Column | str) -> DataFrame:
    """Decode city log records into ``city`` and ``aqi``, retaining the columns in ``keep``."""
    return records.select(
        *POSITION_COLUMNS,
        bytes_to_text(F.col("record_key")).alias("city"),
        bytes_to_double(F.col("record_value")).alias("aqi"),
        *keep,
    )


def extract_readings(records: DataFrame) -> DataFrame:
    """Extract the complete readings from city log records."""
    decoded = decode_readings(records.filter(is_reading_record()))
    return with_computed_once(decoded, "aqi", F.col("aqi"))


def encode_means(means: DataFrame) -> DataFrame:
    """Encode window means as mean log records, using the window start as the timestamp."""
    start_bytes = long_to_bytes(F.unix_millis("window_start"))
    return means.select(
        F.col("window_start").alias("ts"),
        F.concat(F.col("city").cast("binary"), start_bytes).alias("record_key"),
        double_to_bytes(F.col("mean_aqi")).alias("record_value"),
    )


def is_window_key() -> Column:
    """Check whether a record's key encodes a city and a window."""
    start_bytes = _window_start_bytes(F.col("record_key"))
    # Binary comparison is unsigned, so this also rejects negative (pre-1970) timestamps.
    return is_word_sized(start_bytes) & (
        start_bytes < long_to_bytes(F.lit(_WINDOW_KEY_LIMIT_MILLIS))
    )


def decode_means(
    records: DataFrame, *keep: Column | str, size: timedelta = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Decode mean log records as revisions. Keys omit the window end, so ``size`` determines it."""
    key = F.when(is_window_key(), F.col("record_key"))
    start = F.timestamp_millis(bytes_to_long(_window_start_bytes(key)))
    return records.select(
        "log_partition",
        "seq",
        _decode_city(key).alias("city"),
        start.alias("window_start"),
        shift_timestamp(start, size).alias("window_end"),
        bytes_to_double(F.col("record_value")).alias("mean_aqi"),
        F.col("record_value").isNull().alias("is_delete"),
        *keep,
    )


def is_revision_record() -> Column:
    """Check whether a mean log record is a valid window upsert or tombstone."""
    value = F.col("record_value")
    return is_window_key() & (value.isNull() | is_word_sized(value))


def canonical_window_key() -> Column:
    """Normalize a window key's city to valid UTF-8, so keys that decode identically are equal."""
    key = F.col("record_key")
    return F.concat(_decode_city(key).cast("binary"), _window_start_bytes(key))


def extract_revisions(
    records: DataFrame, size: timedelta = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Extract and decode the window upserts and tombstones from mean log records."""
    return decode_means(records.filter(is_revision_record()), size=size)


def to_record_view(records: DataFrame, layout: str) -> DataFrame:
    """Decode records in any of the ``LAYOUTS`` to ``VIEW_SCHEMA``. Missing columns are null."""
    decoders = {
        "raw": decode_raw,
        "city": decode_readings,
        "mean": lambda df: decode_means(df, "ts"),
    }
    return decoders[layout](records).to(StructType.fromDDL(VIEW_SCHEMA))


def union_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Union several logs, tagging each row with its ``log_name``."""
    tagged_logs = (
        df.select(F.lit(name).alias("log_name"), "*") for name, df in logs.items()
    )
    return reduce(DataFrame.unionByName, tagged_logs)


def _decode_city(key: Column) -> Column:
    return bytes_to_text(F.substring(key, 1, F.length(key) - WORD_BYTES))


def _window_start_bytes(key: Column) -> Column:
    return F.substring(key, -WORD_BYTES, WORD_BYTES)
