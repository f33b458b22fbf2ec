"""Analyses of raw payloads beyond the AQI: measurement times, pollutants, forecasts and schema.

Each function takes raw log records and scans them once.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeflow.functions import json_values
from hazeflow.functions.times import to_micros, micros_between, utc_day, window_start
from hazeflow.operators.changelog import get_latest_per_key
from hazeflow.operators.groups import GroupStrategy, per_group
from hazeflow.operators.payloads import validate_records, with_document
from hazeflow.operators.readings import filter_complete
from hazeflow.sources.tables import TIME_ORDER
from hazeflow.sources.workspace import materialize_to_parquet

STALE_AFTER = timedelta(hours=2)


def profile_fields(raw_records: DataFrame) -> DataFrame:
    """Count JSON objects by UTC day, field path (up to two levels deep) and field type."""

    def describe_field(path: Column, value: Column) -> Column:
        return F.struct(
            path.alias("path"), json_values.json_type(value).alias("json_type")
        )

    def describe_with_children(parent: Column) -> Column:
        children = F.transform(
            F.map_entries(json_values.extract_map(parent["value"])),
            lambda entry: describe_field(
                F.concat_ws(".", parent["key"], entry["key"]), entry["value"]
            ),
        )
        return F.concat(
            F.array(describe_field(parent["key"], parent["value"])),
            F.coalesce(children, F.array()),
        )

    entries = F.map_entries(json_values.extract_map(F.col("document")))
    fields = F.array_distinct(F.flatten(F.transform(entries, describe_with_children)))
    # Payloads have few distinct schemas, so profile one sample of each and weight it by row count.
    samples = (
        with_document(raw_records)
        .groupBy(F.schema_of_variant("document"), utc_day("ts").alias("utc_day"))
        .agg(F.count("*").alias("count"), F.any_value("document").alias("document"))
    )
    schemas = materialize_to_parquet(
        samples.select("utc_day", "count", fields.alias("fields"))
    ).dropna()
    object_counts = schemas.groupBy("utc_day").agg(F.sum("count").alias("n_objects"))
    return (
        schemas.select("utc_day", "count", F.inline("fields"))
        .groupBy("utc_day", "path", "json_type")
        .agg(F.sum("count").alias("n_records"))
        .join(object_counts, "utc_day")
        .withColumn("share", F.col("n_records") / F.col("n_objects"))
        .drop("n_objects")
    )


def parse_measured_readings(raw_records: DataFrame) -> DataFrame:
    """Parse valid payloads into readings with ``measured_ts``, the site-reported time or null."""
    measured_ts = json_values.extract_timestamp(F.col("iso")).alias("measured_ts")
    valid = filter_complete(validate_records(raw_records, iso="time.iso"))
    return valid.select(*TIME_ORDER, "city", "aqi", measured_ts)


def compute_publication_lag(
    raw_records: DataFrame, stale_after: timedelta = STALE_AFTER
) -> DataFrame:
    """Summarize the lag in seconds between measurement and publication for each city."""

    def summarize_lag(df: DataFrame, strategy: GroupStrategy) -> DataFrame:
        return (
            strategy.with_quantiles(df, "lag", median_lag=0.5)
            .groupBy("city")
            .agg(
                F.count("lag").alias("n_timed"),
                F.count_if(F.col("lag").isNull()).alias("n_untimed"),
                F.count_if(F.col("lag") < 0).alias("n_future"),
                F.count_if(F.col("lag") > stale_after.total_seconds()).alias("n_stale"),
                F.any_value("median_lag").alias("median_lag"),
                F.max("lag").alias("max_lag"),
            )
        )

    lag = micros_between("measured_ts", "ts") / to_micros(timedelta(seconds=1))
    lags = materialize_to_parquet(
        parse_measured_readings(raw_records).select("city", lag.alias("lag"))
    )
    return per_group(lags, ["city"], summarize_lag)


def compute_means_by_measurement_time(raw_records: DataFrame) -> DataFrame:
    """Compute window means over deduplicated measurements, using the latest poll of each."""
    polls = parse_measured_readings(raw_records).filter(
        F.col("measured_ts").isNotNull()
    )
    measurements = get_latest_per_key(
        polls, ["city", "measured_ts"], TIME_ORDER, F.count("*").alias("n")
    )
    return measurements.groupBy(
        "city", window_start("measured_ts").alias("window_start")
    ).agg(
        F.count("*").alias("n_measurements"),
        F.sum("n").alias("n_polls"),
        F.avg("aqi").alias("mean_aqi"),
    )


def compute_daily_iaqi_stats(raw_records: DataFrame) -> DataFrame:
    """Compute the count, mean and range of each numeric ``iaqi`` field per city and UTC day."""
    quantities = F.explode(json_values.extract_map(F.col("iaqi"))).alias(
        "quantity", "entry"
    )
    return (
        _with_city_and_day(raw_records, iaqi="iaqi")
        .select("city", "utc_day", quantities)
        .withColumn("value", json_values.number(F.col("entry"), "$.v"))
        .groupBy("city", "utc_day", "quantity")
        .agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter(F.col("n") > 0)
    )


def compute_forecast_accuracy(raw_records: DataFrame) -> DataFrame:
    """Score the feed's daily PM2.5 forecasts against its later observations, by lead time in days.

    Only the latest forecast for each issue day and target day is used. Each payload's observation
    is added to its forecast array as an entry with null ``lead_days``, so a single aggregation
    handles both.
    """

    def build_entry(day: Column, lead_days: Column, value: Column) -> Column:
        return F.struct(
            day.alias("day"), lead_days.alias("lead_days"), value.alias("value")
        )

    def parse_forecast(item: Column) -> Column:
        day = json_values.date(item, "$.day")
        return build_entry(
            day, F.datediff(day, "utc_day"), json_values.number(item, "$.avg")
        )

    forecasts = F.transform(
        json_values.extract_array(F.col("forecasts")), parse_forecast
    )
    pm25 = json_values.number(F.col("particles"), "$.v")
    observation = build_entry(F.col("utc_day"), F.lit(None).cast("int"), pm25)
    entries = F.posexplode(
        F.concat(F.array(observation), F.coalesce(forecasts, F.array()))
    )
    aggregated = (
        _with_city_and_day(
            raw_records, particles="iaqi.pm25", forecasts="forecast.daily.pm25"
        )
        .select("city", *TIME_ORDER, entries.alias("place", "entry"))
        .filter(F.col("entry.day").isNotNull() & F.col("entry.value").isNotNull())
        .groupBy("city", "entry.day", "entry.lead_days")
        .agg(
            F.avg("entry.value").alias("mean"),
            F.max_by("entry.value", F.struct(*TIME_ORDER, "place")).alias("forecast"),
        )
    )
    # Each window partition has one row per forecast issue day.
    observed = F.max(F.when(F.col("lead_days").isNull(), F.col("mean")))
    return (
        aggregated.withColumn(
            "observed", observed.over(Window.partitionBy("city", "day"))
        )
        .filter((F.col("lead_days") >= 0) & F.col("observed").isNotNull())
        .groupBy("city", "lead_days")
        .agg(
            F.count("*").alias("n_days"),
            F.avg("forecast").alias("mean_forecast"),
            F.avg("observed").alias("mean_observed"),
            F.avg(F.abs(F.col("forecast") - F.col("observed"))).alias("mean_abs_error"),
        )
    )


def _with_city_and_day(raw_records: DataFrame, **extras: str) -> DataFrame:
    """Keep payloads that have a city, even if the AQI is invalid, and add ``utc_day``."""
    with_city = validate_records(raw_records, **extras).filter(
        F.col("city").isNotNull()
    )
    return with_city.withColumn("utc_day", utc_day("ts"))
