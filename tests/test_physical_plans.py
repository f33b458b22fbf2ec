"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from hazeflow.operators.payloads import validate_responses, select_readings
from hazeflow.operators.readings import filter_finite
from hazeflow.operators.records import extract_readings
from hazeflow.operators.watch import detect_alert_changes
from hazeflow.operators.windows import compute_window_stats
from hazeflow.plans import arrivals, cities, logs, series, stations
from hazeflow.sources.tables import read_table, ensure_parallelism

EXPECTED_SHUFFLES = {
    logs.raw_log_scan: 0,
    logs.city_log_scan: 0,
    logs.mean_log_scan: 0,
    logs.current_window_means: 1,
    arrivals.running_mean_updates: 1,
    stations.feed_outages: 1,
    cities.city_summary: 1,
    cities.aqi_spikes: 1,
    series.time_weighted_mean: 1,
    series.stuck_values: 1,
    series.rolling_day_mean: 2,
    series.pollution_episodes: 2,
}


@pytest.fixture
def plan_of(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize("query", EXPECTED_SHUFFLES)
def test_plan_has_expected_shuffles_and_stays_in_jvm(spark, sample_dir, plan_of, query):
    plan = plan_of(query(spark, sample_dir))
    assert count_shuffles(plan) == EXPECTED_SHUFFLES[query]
    assert not re.search("Python|MapInArrow|SinglePartition|Cartesian|NestedLoop", plan)


def test_window_means_parse_once_and_partially_aggregate_before_single_shuffle(
    spark, sample_dir, plan_of
):
    responses_df = read_table(spark, sample_dir, "responses")
    plan = plan_of(
        compute_window_stats(select_readings(validate_responses(responses_df)))
    )
    assert plan.count("from_json") == 1
    assert count_shuffles(plan) == 1
    assert "partial_sum" in plan
    assert "ReadSchema: struct<ts:timestamp,body:string,error_text:string>" in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(cities.aqi_percentiles_approx(spark, sample_dir))
    assert re.search(r"PushedFilters: .*IsNotNull\(city\)", plan)
    assert "ReadSchema: struct<city:string,aqi:double>" in plan


def test_filter_on_decoded_readings_does_not_repeat_decoding(
    spark, sample_dir, plan_of
):
    readings_df = extract_readings(read_table(spark, sample_dir, "city_records"))
    plan = plan_of(filter_finite(readings_df).filter("seq > 5"))
    assert plan.count("conv(") == plan_of(readings_df).count("conv(")
    assert re.search(r"PushedFilters: .*GreaterThan\(seq,5\)", plan)


def test_hourly_profiles_shuffle_only_counts_of_distinct_values(spark, sample_dir):
    profile_df = cities.hourly_profile(spark, sample_dir)
    profile_df.collect()
    plan = (
        profile_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    (pre_shuffle_plan,) = re.findall(
        r"Exchange .*\n((?:(?!.*Exchange).*\n)*?).*FileScan", plan
    )
    assert re.search(
        r"keys=\[city#\d+, utc_hour#\d+, .*aqi.*partial_count", pre_shuffle_plan
    )


def test_alerts_use_previous_state_without_join(spark, sample_dir, plan_of):
    readings_df = read_table(spark, sample_dir, "readings")
    last_changes_df = readings_df.selectExpr(
        "*", "1L AS alert_no", "'raised' AS action"
    )
    plan = plan_of(detect_alert_changes(readings_df, last_changes_df))
    assert count_shuffles(plan) == 1 and "Join" not in plan


def test_daily_ranking_applies_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert "row_number(), 10, Partial" in plan_of(
        cities.worst_cities_daily(spark, sample_dir)
    )


def test_repartitions_only_input_with_too_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, numPartitions=cores).selectExpr(
        "0 AS log_partition", "id AS seq"
    )
    assert ensure_parallelism(partitioned_df) is partitioned_df
    assert (
        ensure_parallelism(partitioned_df.coalesce(1)).rdd.getNumPartitions() == cores
    )
