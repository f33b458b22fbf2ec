"""Impute missing AQI values from the PM10 and NO2 sub-indices.

PM2.5 is not used as a feature: it usually equals the AQI and is missing when the AQI is.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeflow.functions import json_values
from hazeflow.functions.aqi import SCALE_MAX, SCALE_MIN, clamp
from hazeflow.functions.times import DAY, window_index
from hazeflow.models.regression import fit_linear_regression, is_in_last_days
from hazeflow.operators.payloads import validate_records
from hazeflow.sources.workspace import materialize_to_parquet


def estimate_aqi(raw_records: DataFrame, test_days: int = 1) -> DataFrame:
    """Estimate the AQI for records without a valid one, and for the last ``test_days`` UTC days.

    Those days are held out of training, so their actual AQI can be used to evaluate the estimates.
    """
    records = materialize_to_parquet(_parse_usable_records(raw_records))
    needs_estimate = (
        is_in_last_days(records, F.col("day"), test_days) | F.col("aqi").isNull()
    )
    model = fit_linear_regression(
        records.filter(~needs_estimate), _build_features(), F.col("aqi")
    )
    # Without a model, fall back to the definition of the AQI: the maximum available sub-index.
    estimated_aqi = clamp(model.prediction) if model else F.greatest("pm10", "no2")
    return records.filter(needs_estimate).select(
        "log_partition", "seq", "city", "aqi", estimated_aqi.alias("estimated_aqi")
    )


def _parse_usable_records(raw_records: DataFrame) -> DataFrame:
    """Parse payloads, keeping those with a city and at least one of the two sub-indices."""

    def parse_sub_index(name: str) -> Column:
        return clamp(json_values.number(F.col(name), "$.v")).alias(name)

    valid_aqi = F.when(F.col("aqi").between(SCALE_MIN, SCALE_MAX), F.col("aqi")).alias(
        "aqi"
    )
    day = window_index("ts", DAY).alias("day")
    return (
        validate_records(raw_records, pm10="iaqi.pm10", no2="iaqi.no2")
        .select(
            "log_partition",
            "seq",
            "city",
            day,
            valid_aqi,
            *map(parse_sub_index, ["pm10", "no2"])
        )
        .filter(F.col("city").isNotNull() & F.coalesce("pm10", "no2").isNotNull())
    )


def _build_features() -> list[Column]:
    """Build features with separate slopes and intercepts for PM10 only, NO2 only, and both."""
    pm10, no2 = F.col("pm10"), F.col("no2")

    def mask_features(condition: Column, *values: Column) -> list[Column]:
        return [F.when(condition, value).otherwise(0.0) for value in values]

    return [
        *mask_features(pm10.isNotNull() & no2.isNotNull(), pm10, no2),
        *mask_features(no2.isNull(), pm10, F.lit(1.0)),
        *mask_features(pm10.isNull(), no2, F.lit(1.0)),
    ]
