"""Air quality index (AQI) parsing, scale limits and health bands."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE_MIN = 0.0
SCALE_MAX = 500.0

# Inclusive upper AQI bound for each health band.
BAND_LIMITS = {
    "good": 50.0,
    "moderate": 100.0,
    "sensitive": 150.0,
    "unhealthy": 200.0,
    "very_unhealthy": 300.0,
    "hazardous": math.inf,
}
POLLUTED_THRESHOLD = BAND_LIMITS["moderate"]
UNHEALTHY_THRESHOLD = BAND_LIMITS["sensitive"]

# Accept Java floating-point literals, optionally padded with spaces or control characters.
# A plain cast would also accept 'nan' and 'inf', which are always bad data in this feed.
_DECIMAL_PATTERN = r"(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_HEX_PATTERN = r"0[xX](?:\p{XDigit}+(?:\.\p{XDigit}*)?|\.\p{XDigit}+)[pP][+-]?\d+"
_WHITESPACE_PATTERN = r"[\x00-\x20]*"
_NUMBER_PATTERN = rf"\A{_WHITESPACE_PATTERN}[+-]?(?:(?:{_DECIMAL_PATTERN}|{_HEX_PATTERN})[dDfF]?|NaN|Infinity){_WHITESPACE_PATTERN}\z"


def parse_aqi(raw_value: Column) -> Column:
    """Parse ``raw_value`` as a double, or return null if malformed. The range is not validated."""
    return F.when(raw_value.rlike(_NUMBER_PATTERN), raw_value.try_cast("double"))


def is_finite(value: Column | str) -> Column:
    """Check that ``value`` is neither infinite nor NaN (which Spark orders above all numbers)."""
    return F.abs(value) < math.inf


def clamp(value: Column, low: float = SCALE_MIN, high: float = SCALE_MAX) -> Column:
    """Clamp ``value`` to a range (default: the AQI scale), preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def health_band(aqi: Column) -> Column:
    """Return the name of the health band for ``aqi``."""
    return F.coalesce(
        *(F.when(aqi <= limit, band) for band, limit in BAND_LIMITS.items())
    )
