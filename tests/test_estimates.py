"""Validate approximate aggregations against exact results and models against held-out days."""

import itertools
import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hazeflow.models import aqi_estimate, bad_days, profile_clusters, window_forecast
from hazeflow.operators.cities import estimate_distinct_counts
from hazeflow.plans import cities, predictions
from hazeflow.sources.tables import read_table
from tests.builders import utc_time, payload, make_raw_log_df, readings
from tests.compare import assert_same_rows, collect_sorted_rows


def archive(
    data_dir: str, min_aqi: float = -math.inf, max_aqi: float = math.inf
) -> pd.DataFrame:
    """Load readings with a non-null city and a finite AQI within the given range."""
    readings_pdf = pd.read_parquet(f"{data_dir}/readings.parquet").dropna()
    return readings_pdf[
        np.isfinite(readings_pdf.aqi) & readings_pdf.aqi.between(min_aqi, max_aqi)
    ]


def with_max_aqi_from(df, start):
    """Replace in-range AQI values at or after ``start`` with the maximum of 500."""
    should_replace = (F.col("ts") >= start) & F.col("aqi").between(0, 500)
    return df.withColumn("aqi", F.when(should_replace, 500.0).otherwise(F.col("aqi")))


@pytest.fixture(scope="module")
def rhythmic(spark):
    """Ten days of noisy daily cycles for cities named "<peak hour>/<level>", plus invalid rows."""
    rng = random.Random(6)
    rows = []
    for hour in range(10 * 24):
        ts = utc_time("00:00") + timedelta(hours=hour)
        for peak_hour, level in itertools.product([0, 6, 12, 18], [30, 60, 150, 250]):
            seasonality = 1 + 0.5 * math.cos((hour - peak_hour) * math.tau / 24)
            rows.append(
                (
                    ts,
                    f"{peak_hour}/{level}",
                    level * seasonality * rng.uniform(0.95, 1.05),
                )
            )
        invalid_aqi = rng.choice([None, math.nan, math.inf, -5.0, 999.0])
        rows += [
            (ts + timedelta(days=5), "0/30", invalid_aqi),
            (ts, None, 50.0),
            (ts, "0/0", 0.0),
        ]
    return readings(spark, rows + rows[::7])


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    aqi_by_city = {city: group.aqi for city, group in archive(data_dir).groupby("city")}
    estimates = cities.aqi_percentiles_approx(spark, data_dir).collect()
    assert len(estimates) == len(aqi_by_city)
    for city, n, min_aqi, *percentiles, max_aqi in estimates:
        values = aqi_by_city[city]
        assert (n, min_aqi, max_aqi) == (len(values), values.min(), values.max())
        assert [min_aqi, *percentiles, max_aqi] == sorted(
            [min_aqi, *percentiles, max_aqi]
        )
        for quantile, estimate in zip([0.5, 0.9, 0.98], percentiles):
            assert (values < estimate).sum() <= (quantile + 0.01) * n + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * n - 1


def test_distinct_counts_include_each_city_once_per_calendar_week(spark):
    city_days = [
        (1, ""),
        (1, "A"),
        (1, "A"),
        (2, "A"),
        (7, "B"),
        (8, "B"),
        (20, "C"),
        (20, None),
    ]
    df = readings(
        spark, [(utc_time("23:45", day), city, math.nan) for day, city in city_days]
    )
    assert {
        day.day: counts for day, *counts in estimate_distinct_counts(df).collect()
    } == {
        1: [3, 2, 2, 2],
        2: [1, 1, 2, 1],
        7: [1, 1, 3, 1],
        8: [1, 1, 2, 1],
        20: [1, 1, 1, 1],
    }


def test_distinct_counts_are_accurate_at_high_cardinality_and_ignore_duplicates(spark):
    day = F.floor(F.col("id") / 100_000)
    df = spark.range(200_000).select(
        F.timestamp_seconds(day * 86_400).alias("ts"),
        (F.col("id") - day * 50_000).cast("string").alias("city"),
        F.lit(1.0).alias("aqi"),
    )
    estimates = collect_sorted_rows(estimate_distinct_counts(df).drop("n_readings"))
    assert estimates[1][1:] == pytest.approx((100_000, 150_000, 100_000), rel=0.05)
    assert estimates == collect_sorted_rows(
        estimate_distinct_counts(df.union(df).repartition(5)).drop("n_readings")
    )


def test_window_forecasts_cover_test_days_and_beat_persistence_baseline(
    spark, sample_dir
):
    readings_pdf = archive(sample_dir, 0, 500)
    means = (
        readings_pdf.groupby(["city", readings_pdf.ts.dt.floor("30min")])
        .aqi.mean()
        .to_dict()
    )
    first_test_day = readings_pdf.ts.max().floor("D") - timedelta(days=1)
    horizon = timedelta(hours=3)
    expected = [
        (city, start.to_pydatetime(), mean, means[city, start - horizon])
        for (city, start), mean in means.items()
        if start >= first_test_day and (city, start - horizon) in means
    ]
    forecasts_df = predictions.window_mean_forecast(spark, sample_dir)
    assert_same_rows(forecasts_df.drop("predicted_aqi"), expected)

    _, _, actual, baseline, predicted = map(np.array, zip(*forecasts_df.collect()))
    assert np.linalg.norm(predicted - actual) < 0.95 * np.linalg.norm(baseline - actual)


def test_window_forecasts_do_not_leak_future_data(spark, sample_dir):
    cutoff = archive(sample_dir).ts.max().floor("D").to_pydatetime() - timedelta(
        hours=12
    )

    def collect_forecasts_before_cutoff(df):
        forecasts_df = window_forecast.backtest(df)
        issued_df = forecasts_df.where(
            F.col("window_start") < cutoff + window_forecast.HORIZON
        )
        return collect_sorted_rows(issued_df, "city", "window_start", "predicted_aqi")

    df = read_table(spark, sample_dir, "readings")
    assert_same_rows(
        collect_forecasts_before_cutoff(with_max_aqi_from(df, cutoff)),
        collect_forecasts_before_cutoff(df),
    )


def test_warnings_cover_test_days_and_beat_base_rate_without_leakage(spark, sample_dir):
    readings_pdf = archive(sample_dir, 0, 500)
    one_day = timedelta(days=1)
    labels = (
        readings_pdf.groupby(["city", readings_pdf.ts.dt.date]).aqi.mean() > 100
    ).to_dict()
    first_test_day = readings_pdf.ts.max().floor("D").to_pydatetime() - 2 * one_day
    test_labels = {
        key: is_bad for key, is_bad in labels.items() if key[1] >= first_test_day.date()
    }
    warnings_df = predictions.bad_air_day_warning(spark, sample_dir)
    expected = [
        (city, day, is_bad)
        for (city, day), is_bad in test_labels.items()
        if (city, day - one_day) in labels
    ]
    assert_same_rows(warnings_df.drop("probability"), expected)

    base_rate = np.mean(
        [is_bad for key, is_bad in labels.items() if key not in test_labels]
    )
    _, _, actual, probability = map(np.array, zip(*warnings_df.collect()))
    assert 0 <= probability.min() <= probability.max() <= 1
    assert np.mean((probability - actual) ** 2) < 0.6 * np.mean(
        (base_rate - actual) ** 2
    )

    perturbed_df = with_max_aqi_from(
        read_table(spark, sample_dir, "readings"), first_test_day
    )
    perturbed_warnings_df = bad_days.backtest(perturbed_df)
    is_first_test_day = F.col("utc_day") == first_test_day.date()
    assert_same_rows(
        perturbed_warnings_df.where(is_first_test_day).select("city", "probability"),
        collect_sorted_rows(
            warnings_df.where(is_first_test_day), "city", "probability"
        ),
    )


def test_clusters_are_a_good_k_means_solution(spark, sample_dir):
    readings_pdf = archive(sample_dir, 0, 500)
    hourly_means = (
        readings_pdf.groupby(["city", readings_pdf.ts.dt.hour])
        .aqi.mean()
        .unstack()
        .dropna()
    )
    result = (
        predictions.city_profile_clusters(spark, sample_dir)
        .toPandas()
        .set_index("city")
    )
    assert sorted(result.index) == sorted(hourly_means.index)
    result = result.loc[hourly_means.index]
    levels = hourly_means.mean(axis=1)
    assert np.allclose(result.level, levels)
    assert set(result.cluster) == {0, 1, 2, 3}

    profiles = hourly_means.div(levels, axis=0)
    centroids = profiles.groupby(result.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(result.distance, distances[range(len(result)), result.cluster])
    assert np.mean(distances.argmin(axis=1) == result.cluster) >= 0.95
    assert (result.distance**2).sum() <= 0.8 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_aqi_estimates_halve_constant_baseline_mae(spark, sample_dir):
    estimates = predictions.missing_aqi_estimate(spark, sample_dir).toPandas()
    assert estimates.estimated_aqi.between(0, 500).all()
    labelled = estimates.dropna()
    assert 100 <= len(labelled) < len(estimates)
    baseline_mae = (labelled.aqi - labelled.aqi.median()).abs().mean()
    assert (labelled.aqi - labelled.estimated_aqi).abs().mean() < 0.5 * baseline_mae


def test_aqi_model_excludes_test_day_and_pm25_from_training(spark):
    def make_record(day, aqi, **pollutants):
        return utc_time("12:00", day), payload(
            aqi=aqi, iaqi={k: {"v": v} for k, v in pollutants.items()}
        )

    training_rows = [
        make_record(1, 2 * value, pm10=value, pm25=2 * value) for value in range(10, 60)
    ]
    scoring_rows = [
        make_record(1, "-", pm10=20),
        make_record(1, 999, pm10=1e308),
        make_record(2, 7, pm10=30, pm25=7),
    ]
    excluded_rows = [make_record(3, "-", pm10="20", pm25=5)]
    raw_log_df = make_raw_log_df(spark, training_rows + scoring_rows + excluded_rows)
    result = aqi_estimate.estimate_aqi(raw_log_df).orderBy("seq").collect()
    assert [row.aqi for row in result] == [None, None, 7]
    assert [row.estimated_aqi for row in result] == pytest.approx(
        [40, 500, 60], rel=0.01
    )


def test_forecasts_learn_daily_seasonality(rhythmic):
    forecasts = window_forecast.backtest(rhythmic).collect()
    assert len(forecasts) == 17 * 48
    _, _, actual, baseline, predicted = map(np.array, zip(*forecasts))
    assert np.linalg.norm(predicted - actual) < 0.5 * np.linalg.norm(baseline - actual)


def test_warnings_separate_consistently_polluted_and_clean_cities(rhythmic):
    warnings = bad_days.backtest(rhythmic).collect()
    assert len(warnings) == 17 * 3
    assert all(abs(row.probability - row.is_bad) < 0.05 for row in warnings)


def test_cities_cluster_by_peak_hour_regardless_of_aqi_level(rhythmic):
    peak_hour = F.substring_index("city", "/", 1)
    clusters = profile_clusters.cluster(rhythmic).groupBy("cluster")
    assert collect_sorted_rows(
        clusters.agg(F.count_distinct(peak_hour), F.count("*"))
    ) == [(cluster_id, 1, 4) for cluster_id in range(4)]


def test_models_handle_constant_aqi(spark):
    timestamps = [utc_time("00:00") + timedelta(hours=hour) for hour in range(24 * 7)]
    df = readings(spark, [(ts, city, 40.0) for ts in timestamps for city in "ABC"])
    assert {row.predicted_aqi for row in window_forecast.backtest(df).collect()} == {
        40.0
    }
    assert max(row.probability for row in bad_days.backtest(df).collect()) < 0.01
    assert (
        collect_sorted_rows(profile_clusters.cluster(df), "level", "distance")
        == [(40.0, 0.0)] * 3
    )
