"""Per-station collection health metrics: poll outcomes, outages, coverage and city names."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeflow.functions import json_values
from hazeflow.functions.times import DEFAULT_WINDOW_SIZE, window_index, utc_day
from hazeflow.operators.components import with_connected_component
from hazeflow.operators.groups import GroupStrategy, RowNumber, per_group, find_runs
from hazeflow.operators.payloads import (
    FETCH_FAILED,
    NO_DATA,
    validate_responses,
    is_failed_poll,
    is_reading,
    reason_counts,
)
from hazeflow.operators.readings import filter_complete
from hazeflow.operators.totals import with_group_totals
from hazeflow.sources.tables import TIME_ORDER
from hazeflow.sources.workspace import materialize_to_parquet

MIN_OUTAGE_POLLS = 3

CITY_HISTORY_SCHEMA = (
    "station string, period_no bigint, city string, "
    "valid_from timestamp, valid_to timestamp, n_polls bigint"
)


def count_daily_outcomes(responses: DataFrame) -> DataFrame:
    """Count polls per station and UTC day, in total and by outcome."""
    return (
        validate_responses(responses)
        .groupBy("station", utc_day("ts").alias("utc_day"))
        .agg(
            F.count("*").alias("n_polls"),
            F.count_if(F.col("outcome") == FETCH_FAILED).alias("n_failed"),
            F.count_if(F.col("outcome") == NO_DATA).alias("n_no_data"),
            *reason_counts(),
            F.count_if(is_reading()).alias("n_valid"),
        )
    )


def summarize_error_messages(responses: DataFrame) -> DataFrame:
    """Count the polls and stations affected by each request or feed error message per UTC day."""
    feed_error = F.when(
        F.col("payload").startswith('"'), F.get_json_object("payload", "$")
    )
    origin = F.when(F.col("error_text").isNotNull(), "request").otherwise("feed")
    return (
        validate_responses(responses)
        .withColumns(
            {"origin": origin, "message": F.coalesce("error_text", feed_error)}
        )
        .filter(F.col("message").isNotNull())
        .groupBy(utc_day("ts").alias("utc_day"), "origin", "message")
        .agg(
            F.count("*").alias("n_polls"),
            F.count_distinct("station").alias("n_stations"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def compute_poll_redundancy(responses: DataFrame) -> DataFrame:
    """Compute each station's share of valid polls that returned a duplicate measurement.

    Polls without a measurement timestamp are excluded.
    """
    measured_ts = json_values.extract_timestamp(F.col("iso")).alias("measured_ts")
    return (
        filter_complete(validate_responses(responses, iso="time.iso"))
        .groupBy("station", measured_ts)
        .agg(F.count("*").alias("n"))
        .filter(F.col("measured_ts").isNotNull())
        .groupBy("station")
        .agg(
            F.sum("n").alias("n_polls"),
            F.count("*").alias("n_measurements"),
            (1 - F.count("*") / F.sum("n")).alias("repeat_share"),
        )
    )


def find_outages(responses: DataFrame, min_polls: int = MIN_OUTAGE_POLLS) -> DataFrame:
    """Find runs of at least ``min_polls`` consecutive failed polls and their recovery times."""

    def find_station_outages(polls: DataFrame, strategy: GroupStrategy) -> DataFrame:
        failed_runs = find_runs(
            polls.distinct(), strategy, TIME_ORDER, "failed"
        ).filter(F.col("failed") & (F.col("run_length") >= min_polls))
        return strategy.scan(failed_runs, TIME_ORDER, outage_no=RowNumber()).select(
            "station",
            "outage_no",
            F.col("ts").alias("first_ts"),
            "last_ts",
            F.col("run_length").alias("n_polls"),
            F.col("next_ts").alias("recovered_ts"),
        )

    polls = responses.select("station", *TIME_ORDER, is_failed_poll().alias("failed"))
    return per_group(polls, ["station"], find_station_outages)


def compute_coverage(
    stations: DataFrame, responses: DataFrame, size: timedelta = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Compute the share of collection windows in which each listed or polled station responded."""
    poll_stats = (
        responses.groupBy("station", window_index("ts", size))
        .agg(
            F.count("*").alias("n"),
            F.max(F.when(~is_failed_poll(), F.col("ts"))).alias("answer"),
        )
        .groupBy("station")
        .agg(
            F.sum("n").alias("n_polls"),
            F.count("answer").alias("n_windows"),
            F.max("answer").alias("last_answer_ts"),
        )
    )
    total_windows = responses.agg(
        window_index(F.max("ts"), size) - window_index(F.min("ts"), size) + 1
    ).scalar()
    listed_stations = stations.select("station", F.lit(True).alias("listed"))
    return listed_stations.join(poll_stats, "station", "full").select(
        "station",
        F.col("listed").isNotNull().alias("listed"),
        F.zeroifnull("n_polls").alias("n_polls"),
        F.zeroifnull("n_windows").alias("n_windows"),
        F.zeroifnull(F.col("n_windows") / total_windows).alias("coverage"),
        "last_answer_ts",
    )


def build_city_history(responses: DataFrame) -> DataFrame:
    """Build each station's city name history (SCD Type 2). A recurring name starts a new period."""

    def build_periods(polls: DataFrame, strategy: GroupStrategy) -> DataFrame:
        city_runs = find_runs(polls.distinct(), strategy, TIME_ORDER, "city")
        return strategy.scan(city_runs, TIME_ORDER, period_no=RowNumber()).select(
            "station",
            "period_no",
            "city",
            F.col("ts").alias("valid_from"),
            F.col("next_ts").alias("valid_to"),
            F.col("run_length").alias("n_polls"),
        )

    polls = filter_complete(validate_responses(responses)).select(
        "station", *TIME_ORDER, "city"
    )
    return per_group(polls, ["station"], build_periods, gauge=responses)


def find_identity_groups(responses: DataFrame) -> DataFrame:
    """Group stations into connected components linked by shared city names.

    Each station is linked only to its city's first station, which avoids all-pairs edges.
    """
    named_readings = filter_complete(validate_responses(responses)).filter(
        F.col("city") != ""
    )
    station_cities = materialize_to_parquet(
        named_readings.select("station", "city").distinct()
    )
    linked = with_group_totals(
        station_cities, "city", "station", first_station=(F.min, "station")
    )
    edges = linked.select(
        F.col("station").alias("a"), F.col("first_station").alias("b")
    )
    # Count each city only at its first station to avoid double counting within a component.
    city_count = F.count_if(F.col("station") == F.col("first_station")).alias(
        "own_cities"
    )
    vertices = with_connected_component(
        linked.groupBy("station").agg(city_count), "station", edges
    )
    return with_group_totals(
        vertices,
        key="component",
        member="station",
        group_station=(F.min, "station"),
        n_stations=(F.sum, F.lit(1)),
        n_cities=(F.sum, "own_cities"),
    ).drop("component", "own_cities")
