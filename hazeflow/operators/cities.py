"""Summaries, distributions and rankings of readings per city.

Unless noted otherwise, functions exclude readings with a null city or a non-finite AQI.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeflow.functions.aqi import SCALE_MIN, health_band, is_finite
from hazeflow.functions.names import normalize_name
from hazeflow.functions.times import (
    DAY,
    HOUR,
    window_index,
    utc_day,
    utc_hour,
    utc_month_start,
    window_start,
)
from hazeflow.operators.groups import (
    GroupStrategy,
    RunningSum,
    quantile_from_counts,
    per_group,
)
from hazeflow.operators.readings import filter_complete, filter_finite
from hazeflow.operators.totals import with_group_totals
from hazeflow.operators.windows import (
    merge_count_and_sum,
    count_and_sum,
    mean_aqi,
    compute_window_sums,
)
from hazeflow.sources.workspace import materialize_to_parquet

# Slopes within this tolerance are floating-point noise from a constant series.
_FLAT_SLOPE_TOLERANCE = 1e-9

# Approximate percentiles have a relative rank error of at most 1/1000.
_PERCENTILE_ACCURACY = 1000

# Distinct counts are exact up to 2**14 values; beyond that their standard error is 0.8 percent.
_SKETCH_BITS = 14
# Sketches are merged in two stages, so that no task receives one from every input split.
_SKETCH_BUCKETS = 256

_DAYS_PER_WEEK = 7


def summary(readings: DataFrame) -> DataFrame:
    """Return each city's reading count and time span, and the range and mean of its finite AQIs."""
    finite_aqi = F.when(is_finite("aqi"), F.col("aqi"))
    return (
        filter_complete(readings)
        .groupBy("city")
        .agg(
            F.count("*").alias("n"),
            F.count(finite_aqi).alias("n_finite"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min(finite_aqi).alias("min_aqi"),
            F.max(finite_aqi).alias("max_aqi"),
            F.avg(finite_aqi).alias("mean_aqi"),
        )
    )


def find_name_variants(readings: DataFrame) -> DataFrame:
    """Map city names that differ only in case, spacing or Unicode form to the most frequent one.

    All rows with a non-null city are counted, regardless of AQI.
    """
    spellings = materialize_to_parquet(
        readings.filter(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count("*").alias("n"))
        .withColumn("folded_name", normalize_name(F.col("city")))
    )
    variants = with_group_totals(
        spellings,
        key="folded_name",
        member="city",
        n_spellings=(F.sum, F.lit(1)),
        best=(F.min, F.struct(-F.col("n"), "city")),
    )
    return variants.filter(F.col("n_spellings") > 1).select(
        "city",
        "folded_name",
        "n",
        "n_spellings",
        F.col("best.city").alias("preferred_city"),
    )


def compute_unified_window_means(readings: DataFrame) -> DataFrame:
    """Compute half-hour means grouped by the preferred name from :func:`find_name_variants`."""
    name_mapping = find_name_variants(readings).select("city", "preferred_city")
    return (
        compute_window_sums(filter_finite(readings))
        .join(name_mapping, "city", "left")
        .groupBy(F.coalesce("preferred_city", "city").alias("city"), "window_start")
        .agg(F.count("*").alias("n_spellings"), *merge_count_and_sum())
        .select("city", "window_start", "n_spellings", "n", mean_aqi())
    )


def compute_daily_means(readings: DataFrame) -> DataFrame:
    """Compute the reading count and mean AQI per city and UTC day."""
    by_day = filter_finite(readings).groupBy("city", utc_day("ts").alias("utc_day"))
    return by_day.agg(F.count("*").alias("n"), F.avg("aqi").alias("mean_aqi"))


def compute_calendar_rollup(readings: DataFrame) -> DataFrame:
    """Roll up count, mean and max by UTC hour, day and month, per city and overall (null city).

    Readings are aggregated once, by hour; coarser grains are derived from the hourly aggregates.
    """
    hourly = (
        filter_finite(readings)
        .groupBy("city", window_start("ts", HOUR).alias("hour"))
        .agg(*count_and_sum(), F.max("aqi").alias("max_aqi"))
    )
    coarser_grains = {
        "day": window_start("hour", DAY),
        "month": utc_month_start("hour"),
    }
    periods = hourly.withColumns(coarser_grains).unpivot(
        ["city", "n", "sum_aqi", "max_aqi"],
        ["hour", *coarser_grains],
        "grain",
        "period_start",
    )
    period_cols = ["grain", "period_start"]
    return (
        periods.groupingSets(
            [[*period_cols, "city"], period_cols], *period_cols, "city"
        )
        .agg(*merge_count_and_sum(), F.max("max_aqi").alias("max_aqi"))
        .select(*period_cols, "city", "n", mean_aqi(), "max_aqi")
    )


def compute_band_shares(readings: DataFrame) -> DataFrame:
    """Compute each health band's count and share of non-negative readings per city and UTC day."""
    band = health_band(F.col("aqi")).alias("band")
    counts = (
        filter_finite(readings)
        .filter(F.col("aqi") >= SCALE_MIN)
        .groupBy("city", utc_day("ts").alias("utc_day"), band)
        .agg(F.count("*").alias("n"))
    )
    # Each window partition has at most one row per band.
    day_total = F.sum("n").over(Window.partitionBy("city", "utc_day"))
    return counts.withColumn("share", F.col("n") / day_total)


def rank_worst_cities_per_day(
    readings: DataFrame, top_n: int = 10, min_readings: int = 8
) -> DataFrame:
    """Return each UTC day's ``top_n`` cities by mean AQI, breaking ties (to 6 decimals) by name.

    Spark applies the limit in each task before the shuffle, so no task sorts a whole day.
    """
    rank_window = Window.partitionBy("utc_day").orderBy(
        F.round("mean_aqi", 6).desc(), "city"
    )
    return (
        compute_daily_means(readings)
        .filter(F.col("n") >= min_readings)
        .select(
            "utc_day",
            F.row_number().over(rank_window).alias("place"),
            "city",
            "n",
            "mean_aqi",
        )
        .filter(F.col("place") <= top_n)
    )


def compute_trends(readings: DataFrame, min_days: int = 7) -> DataFrame:
    """Compute the least-squares slope of each city's daily means against the calendar day."""
    slope = F.regr_slope("mean_aqi", F.unix_date("utc_day"))
    return (
        compute_daily_means(readings)
        .groupBy("city")
        .agg(
            F.count("*").alias("n_days"),
            F.min("utc_day").alias("first_day"),
            F.max("utc_day").alias("last_day"),
            F.avg("mean_aqi").alias("mean_daily_aqi"),
            F.when(F.abs(slope) <= _FLAT_SLOPE_TOLERANCE, 0.0)
            .otherwise(slope)
            .alias("slope_per_day"),
        )
        .filter(F.col("n_days") >= min_days)
    )


def compute_hourly_profile(readings: DataFrame) -> DataFrame:
    """Compute the count, mean, exact median and exact 90th percentile per city and UTC hour of day.

    Each task pre-aggregates value counts, so only distinct values are shuffled and sorted.
    """

    def compute_stats(counts: DataFrame, strategy: GroupStrategy) -> DataFrame:
        sizes = counts.groupBy(*strategy.keys).agg(F.sum("count").alias("n_values"))
        cumulative_counts = strategy.attach(
            strategy.scan(counts, ["aqi"], _through=RunningSum("count")), sizes
        )
        stats = cumulative_counts.groupBy(*strategy.keys, "n_values").agg(
            (F.sum(F.col("aqi") * F.col("count")) / F.col("n_values")).alias(
                "mean_aqi"
            ),
            quantile_from_counts("aqi", 0.5).alias("median_aqi"),
            quantile_from_counts("aqi", 0.9).alias("p90_aqi"),
        )
        return stats.withColumnRenamed("n_values", "n")

    by_hour = filter_finite(readings).select(
        "city", utc_hour("ts").alias("utc_hour"), "aqi"
    )
    counts = by_hour.groupBy("city", "utc_hour", "aqi").count()
    return per_group(counts, ["city", "utc_hour"], compute_stats, gauge=by_hour)


def detect_spikes(
    readings: DataFrame, mad_threshold: float = 6.0, min_readings: int = 10
) -> DataFrame:
    """Return readings more than ``mad_threshold`` MADs from their city's median for the UTC day.

    The median absolute deviation (MAD) is floored at 1, so a nearly constant day has no spikes.
    """

    def find_outliers(df: DataFrame, strategy: GroupStrategy) -> DataFrame:
        with_median = strategy.with_quantiles(df, "aqi", day_median=0.5)
        abs_deviation = F.abs(F.col("aqi") - F.col("day_median"))
        candidates = with_median.filter(F.col("n_values") >= min_readings).withColumn(
            "distance", abs_deviation
        )
        return (
            strategy.with_quantiles(candidates, "distance", day_mad=0.5)
            .filter(
                F.col("distance") > mad_threshold * F.greatest("day_mad", F.lit(1.0))
            )
            .select(*readings.columns, "day_median", "day_mad")
        )

    by_day = filter_finite(readings).withColumn("utc_day", utc_day("ts"))
    return per_group(by_day, ["city", "utc_day"], find_outliers)


def estimate_percentiles(readings: DataFrame) -> DataFrame:
    """Return each city's exact count, min and max, and its approximate p50, p90 and p98."""
    percentiles = F.percentile_approx("aqi", [0.5, 0.9, 0.98], _PERCENTILE_ACCURACY)
    return (
        filter_finite(readings)
        .groupBy("city")
        .agg(
            F.count("*").alias("n"),
            F.min("aqi").alias("min_aqi"),
            percentiles[0].alias("p50"),
            percentiles[1].alias("p90"),
            percentiles[2].alias("p98"),
            F.max("aqi").alias("max_aqi"),
        )
    )


def estimate_distinct_counts(readings: DataFrame) -> DataFrame:
    """Estimate distinct cities and city windows per UTC day, and cities over the trailing week.

    NaN and infinite readings are included. Weekly counts union fixed-size daily theta sketches.
    These retain the smallest hashes, so neither row order nor duplicates affect an estimate.
    """

    def build_sketch(*cols: Column | str) -> Column:
        # Hashing first also counts the empty string, which a sketch would otherwise skip.
        return F.theta_sketch_agg(F.xxhash64(*cols), _SKETCH_BITS)

    def estimate_cardinality(sketches: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(sketches, _SKETCH_BITS))

    def current_day_only(col_name: str) -> Column:
        return F.when(F.col("age") == 0, F.col(col_name))

    partial_sketches = (
        filter_complete(readings)
        .withColumn("lane", F.pmod(F.spark_partition_id(), F.lit(_SKETCH_BUCKETS)))
        .groupBy(utc_day("ts").alias("day"), "lane")
        .agg(
            F.count("*").alias("n"),
            build_sketch("city").alias("cities"),
            build_sketch("city", window_index("ts")).alias("windows"),
        )
    )
    return (
        partial_sketches.withColumn(
            "age", F.explode(F.lit(list(range(_DAYS_PER_WEEK))))
        )
        .groupBy(F.date_add("day", "age").alias("utc_day"))
        .agg(
            F.sum(current_day_only("n")).alias("n_readings"),
            estimate_cardinality(current_day_only("cities")).alias("cities_day"),
            estimate_cardinality(F.col("cities")).alias("cities_week"),
            estimate_cardinality(current_day_only("windows")).alias("windows_day"),
        )
        .filter(F.col("n_readings").isNotNull())
    )
