"""Validate ordered per-group operations against plain Python, with and without group splitting."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazeflow.operators.groups import (
    Next,
    Previous,
    RowNumber,
    RunningMax,
    RunningSum,
    SlicedGroups,
    SingleTaskGroups,
    find_hot_groups,
    per_group,
    find_runs,
)
from hazeflow.operators.series import compute_time_weighted_means
from hazeflow.operators.totals import with_group_totals
from tests.builders import make_df
from tests.compare import assert_same_rows

SCHEMA = "name string, ts bigint, value double"


@pytest.fixture(params=["whole", "sliced"])
def groups(request, spark):
    if request.param == "whole":
        return SingleTaskGroups(["name"])
    return SlicedGroups(["name"], is_hot=F.lit(True), slices=32)


def generate_series(choices):
    rng = random.Random(3)
    group_sizes = {"big": 300, "": 20, None: 15, "single": 1}
    return {name: rng.choices(choices, k=size) for name, size in group_sizes.items()}


def make_series_df(spark, series):
    rows = [
        (name, ts, value)
        for name, values in series.items()
        for ts, value in enumerate(values)
    ]
    return make_df(spark, random.Random(4).sample(rows, len(rows)), SCHEMA)


def test_scan_computes_window_functions(spark, groups):
    series = generate_series([None, *map(float, range(50))])
    expected = []
    for name, values in series.items():
        for ts, value in enumerate(values):
            non_null = [x for x in values[: ts + 1] if x is not None]
            prev_value = [None, *values][ts]
            next_value = [*values, None][ts + 1]
            running_stats = ts + 1, float(sum(non_null)), max(non_null, default=None)
            expected.append((name, ts, value, *running_stats, prev_value, next_value))
    result_df = groups.scan(
        make_series_df(spark, series),
        ["ts"],
        place=RowNumber(),
        total=RunningSum(F.zeroifnull("value")),
        peak=RunningMax("value"),
        before=Previous("value"),
        after=Next("value"),
    )
    assert_same_rows(result_df, expected)


def test_quantiles_are_exact_and_ignore_nulls(spark, groups):
    series = generate_series([None, *(i / 7 for i in range(-20, 90))]) | {
        "blank": [None]
    }
    levels = {"low": 0.0, "median": 0.5, "high": 0.9, "top": 1.0}
    expected = []
    for name, values in series.items():
        non_null = [value for value in values if value is not None]
        quantiles = (
            np.quantile(non_null, list(levels.values())).tolist()
            if non_null
            else [None] * 4
        )
        expected += [(name, len(non_null), *quantiles)] * len(values)
    result_df = groups.with_quantiles(make_series_df(spark, series), "value", **levels)
    assert_same_rows(result_df.select("name", "n_values", *levels), expected)


def test_runs_are_merged_across_slice_boundaries(spark, groups):
    series = generate_series([1.0, 1.0, 1.0, 2.0]) | {"constant": [5.0] * 200}
    expected = []
    for name, values in series.items():
        for value, run in itertools.groupby(range(len(values)), values.__getitem__):
            timestamps = list(run)
            next_ts = timestamps[-1] + 1 if timestamps[-1] + 1 < len(values) else None
            expected.append(
                (name, timestamps[0], value, len(timestamps), timestamps[-1], next_ts)
            )
    assert_same_rows(
        find_runs(make_series_df(spark, series), groups, ["ts"], "value"), expected
    )


def test_salted_totals_are_added_to_every_row_of_a_skewed_group(spark):
    df = spark.range(30_000).withColumn("name", F.greatest(F.col("id"), F.lit(19_999)))
    result_df = with_group_totals(
        df, "name", "id", first=(F.min, "id"), size=(F.sum, F.lit(1))
    )
    skewed_rows = [(row_id, 19_999, 0, 20_000) for row_id in range(20_000)]
    singleton_rows = [(row_id, row_id, row_id, 1) for row_id in range(20_000, 30_000)]
    assert_same_rows(result_df, skewed_rows + singleton_rows)


def test_only_large_and_skewed_groups_are_hot(spark):
    def make_skewed_df(n_rows):
        group_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 100)
        return spark.range(n_rows).select(group_key.alias("name"))

    skewed_df = make_skewed_df(6_000_000)
    assert (
        skewed_df.where(find_hot_groups(skewed_df, ["name"]).is_hot).count()
        == 2_000_000
    )
    assert find_hot_groups(make_skewed_df(6_000), ["name"]) is None
    uniform_df = spark.range(30_000_000).select((F.col("id") % 30).alias("name"))
    assert find_hot_groups(uniform_df, ["name"]) is None


@pytest.mark.usefixtures("eager_splitting")
def test_duplicate_rows_are_distributed_across_tasks(spark):
    duplicates_df = spark.range(0, 64_000, numPartitions=16).select(
        (F.col("id") < 0).alias("name"), (F.col("id") < 0).alias("ts")
    )

    def add_row_numbers(df, groups):
        numbered_df = groups.scan(df, ["ts"], place=RowNumber())
        return numbered_df.withColumn("task", F.spark_partition_id())

    result = per_group(duplicates_df, ["name"], add_row_numbers).toPandas()
    assert sorted(result["place"]) == list(range(1, 64_001))
    assert result["task"].value_counts().max() <= 64_000 / 4


@pytest.mark.usefixtures("eager_splitting", "small_tasks")
def test_time_weighted_means_are_aggregated_in_bounded_partitions(spark):
    city = (
        F.when(F.col("id") % 4 == 0, -1).otherwise(F.col("id") % 4_000).cast("string")
    )
    ts = F.timestamp_seconds(F.col("id") * 1_800)
    readings_df = spark.range(64_000).withColumns(
        {"city": city, "ts": ts, "aqi": F.lit(7.0)}
    )
    means = (
        compute_time_weighted_means(readings_df)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert len(means) == 64_000
    assert set(zip(means["covered_seconds"], means["mean_aqi"])) == {(1_800.0, 7.0)}
    assert means[means["city"] != "-1"]["task"].value_counts().max() <= 3_000


@pytest.mark.usefixtures("eager_splitting", "small_tasks")
def test_oversized_groups_are_split_regardless_of_group_count(spark):
    uniform_df = spark.range(200_000).select((F.col("id") % 20).alias("name"))
    hot_groups = find_hot_groups(uniform_df, ["name"])
    assert uniform_df.where(hot_groups.is_hot).count() == 200_000
    assert hot_groups.slices == 100
