"""Reconcile each stage's output with the expected output derived from its input log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeflow.functions.aqi import is_finite
from hazeflow.functions.times import DEFAULT_GRACE_PERIOD, DEFAULT_WINDOW_SIZE
from hazeflow.operators.changelog import get_current_means
from hazeflow.operators.lateness import compute_window_sums_by_lateness
from hazeflow.operators.payloads import validate_records, select_readings
from hazeflow.operators.records import extract_readings

# Relative tolerance for floating-point differences between means caused by summation order.
MEAN_TOLERANCE = 1e-9


def audit_city_log(raw_records: DataFrame, city_records: DataFrame) -> DataFrame:
    """Return the readings whose counts differ between the raw log and the city log.

    Readings are matched on city, time and AQI, regardless of offset. An altered reading is reported
    twice: as 'missing', and with its new values as 'unexpected'. A resent one is 'duplicated'.
    """
    expected = select_readings(validate_records(raw_records)).withColumn(
        "is_raw", F.lit(True)
    )
    actual = extract_readings(city_records).withColumn("is_raw", F.lit(False))
    n_raw = F.count_if("is_raw")
    n_city = F.count_if(~F.col("is_raw"))
    surplus_finding = F.when(n_raw == 0, "unexpected").otherwise("duplicated")
    finding = F.when(n_city < n_raw, "missing").otherwise(surplus_finding)
    return (
        expected.unionByName(actual)
        .groupBy("city", "ts", "aqi")
        .agg(finding.alias("finding"), n_raw.alias("n_raw"), n_city.alias("n_city"))
        .filter(F.col("n_raw") != F.col("n_city"))
    )


def audit_mean_log(
    city_records: DataFrame,
    mean_records: DataFrame,
    size: timedelta = DEFAULT_WINDOW_SIZE,
    grace_period: timedelta = DEFAULT_GRACE_PERIOD,
) -> DataFrame:
    """Return the windows whose current mean is 'missing', 'unexpected' or 'different'.

    Expected means are recomputed by replaying the city log with stage two's late-data policy.
    """
    sums = compute_window_sums_by_lateness(
        extract_readings(city_records), size, grace_period
    )
    expected_means = sums.filter(F.col("n_kept") > 0).withColumn(
        "expected_mean", F.col("sum_kept") / F.col("n_kept")
    )
    current_means = get_current_means(mean_records, size)
    expected = F.col("expected_mean")
    published = F.col("mean_aqi")
    is_close = F.abs(published - expected) <= MEAN_TOLERANCE * F.greatest(
        F.lit(1), F.abs(expected)
    )
    is_match = (published == expected) | (is_finite("expected_mean") & is_close)
    finding = (
        F.when(published.isNull(), "missing")
        .when(expected.isNull(), "unexpected")
        .when(~is_match, "different")
    )
    return (
        expected_means.join(current_means, ["city", "window_start"], "full")
        .filter(finding.isNotNull())
        .select(
            "city",
            "window_start",
            finding.alias("finding"),
            F.zeroifnull("n_kept").alias("n_readings"),
            "expected_mean",
            published.alias("published_mean"),
            "version",
        )
    )
