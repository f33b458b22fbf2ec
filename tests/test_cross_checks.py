"""Validate every query that has a SQL equivalent against DuckDB."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hazeflow.plans import (
    arrivals,
    arrivals_sql,
    audits,
    audits_sql,
    cities,
    cities_sql,
    ingest,
    ingest_sql,
    live,
    live_sql,
    logs,
    logs_sql,
    payloads,
    payloads_sql,
    predictions,
    series,
    series_sql,
    stages,
    stages_sql,
    stations,
    stations_sql,
)
from hazeflow.sources.tables import SCHEMAS
from tests.builders import make_arrow_table
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    with_canonical_json,
)

CROSS_CHECKS = {
    ingest.window_mean_aqi: ingest_sql.RESPONSE_WINDOW_MEANS,
    ingest.aqi_per_city: ingest_sql.VALID_READINGS,
    ingest.invalid_records: ingest_sql.INVALID_RECORDS,
    stages.aqi_per_city_stream: ingest_sql.VALID_READINGS,
    stages.aqi_per_city_strict: stages_sql.BLOCKED_PARTITIONS,
    stages.mean_aqi_stream: stages_sql.MEANS_WITHOUT_LATE_READINGS,
    stages.raw_to_mean_stream: stages_sql.RAW_WINDOW_MEANS,
    logs.raw_log_scan: logs_sql.RAW_PAYLOADS,
    logs.city_log_scan: logs_sql.DECODED_CITY_LOG,
    logs.mean_log_scan: logs_sql.DECODED_MEAN_LOG,
    logs.current_window_means: logs_sql.CURRENT_WINDOW_MEANS,
    logs.mean_revision_drift: logs_sql.REVISION_DRIFT,
    logs.city_log_balance: logs_sql.PARTITION_BALANCE,
    logs.mean_log_compaction: logs_sql.COMPACTED_MEANS,
    logs.city_log_archive: logs_sql.READINGS_WITHOUT_RESENDS,
    audits.city_log_audit: audits_sql.UNMATCHED_READINGS,
    audits.mean_log_audit: audits_sql.MISMATCHED_MEANS,
    audits.log_consumer_lag: audits_sql.CONSUMER_LAG,
    audits.log_follow_stream: audits_sql.VIEWER_UNREAD_RECORDS,
    arrivals.running_mean_updates: arrivals_sql.RUNNING_MEANS,
    arrivals.late_readings: arrivals_sql.LATE_READINGS,
    arrivals.grace_tradeoff: arrivals_sql.LOSSES_BY_GRACE,
    arrivals.late_window_repair: arrivals_sql.WINDOW_CORRECTIONS,
    stages.mean_aqi_resume: live_sql.WINDOW_STATS,
    live.sliding_mean_stream: live_sql.SLIDING_MEANS,
    live.dedup_mean_stream: live_sql.DISTINCT_READING_MEANS,
    live.closed_window_means_stream: live_sql.CLOSED_WINDOW_MEANS,
    live.mean_table_upsert_stream: live_sql.MEAN_TABLE,
    live.latest_aqi_stream: live_sql.LATEST_READINGS,
    live.record_counts_stream: live_sql.RECORD_COUNTS,
    live.reject_rate_stream: live_sql.REJECT_RATES,
    live.aqi_alerts_stream: live_sql.ALERTS,
    live.silent_cities_stream: live_sql.SILENCES,
    stations.feed_outcomes_daily: stations_sql.DAILY_OUTCOMES,
    stations.feed_error_messages: stations_sql.ERROR_MESSAGES,
    stations.poll_redundancy: stations_sql.REDUNDANCY,
    stations.feed_outages: stations_sql.OUTAGES,
    stations.station_coverage: stations_sql.COVERAGE,
    stations.station_city_history: stations_sql.CITY_HISTORY,
    stations.station_identity_groups: stations_sql.IDENTITY_GROUPS,
    cities.city_summary: cities_sql.CITY_SUMMARY,
    cities.city_name_variants: cities_sql.NAME_VARIANTS,
    cities.unified_window_means: cities_sql.UNIFIED_WINDOW_MEANS,
    cities.mean_aqi_rollup: cities_sql.CALENDAR_ROLLUP,
    cities.aqi_band_shares: cities_sql.BAND_SHARES,
    cities.worst_cities_daily: cities_sql.WORST_CITIES,
    cities.hourly_profile: cities_sql.HOURLY_PROFILE,
    cities.aqi_spikes: cities_sql.SPIKES,
    cities.city_trend: cities_sql.TRENDS,
    series.rolling_day_mean: series_sql.ROLLING_DAY_MEANS,
    series.time_weighted_mean: series_sql.TIME_WEIGHTED_MEANS,
    series.pollution_episodes: series_sql.EPISODES,
    series.window_gap_fill: series_sql.GAP_FILLED_MEANS,
    series.stuck_values: series_sql.STUCK_VALUES,
    payloads.payload_field_census: payloads_sql.FIELD_PROFILE,
    payloads.measurement_lag: payloads_sql.PUBLICATION_LAG,
    payloads.measurement_time_means: payloads_sql.MEASUREMENT_MEANS,
    payloads.pollutant_daily_means: payloads_sql.DAILY_IAQI_STATS,
    payloads.feed_forecast_accuracy: payloads_sql.FORECAST_ACCURACY,
    payloads.neighbour_comparison: payloads_sql.NEIGHBOUR_MEANS,
    payloads.smog_regions: payloads_sql.SMOG_REGIONS,
}

WITH_ORDERED_GROUPS = [
    stages.mean_aqi_stream,
    audits.log_follow_stream,
    arrivals.running_mean_updates,
    arrivals.late_readings,
    live.aqi_alerts_stream,
    stations.feed_outages,
    stations.station_city_history,
    cities.hourly_profile,
    cities.aqi_spikes,
    series.time_weighted_mean,
    series.stuck_values,
    payloads.measurement_lag,
]

WITH_DATA_DEPENDENT_STEPS = [
    ingest.window_mean_aqi,
    stages.mean_aqi_stream,
    stages.raw_to_mean_stream,
    logs.city_log_archive,
    audits.log_follow_stream,
    arrivals.late_window_repair,
    live.closed_window_means_stream,
    stations.station_identity_groups,
    payloads.smog_regions,
    predictions.window_mean_forecast,
    predictions.bad_air_day_warning,
    predictions.city_profile_clusters,
    predictions.missing_aqi_estimate,
]


@pytest.mark.parametrize("query", CROSS_CHECKS)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), CROSS_CHECKS[query], data_dir)


@pytest.mark.usefixtures("eager_splitting")
@pytest.mark.parametrize("query", WITH_ORDERED_GROUPS)
def test_splitting_hot_groups_preserves_results(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), CROSS_CHECKS[query], odd_dir)


@pytest.mark.parametrize("query", WITH_DATA_DEPENDENT_STEPS)
def test_empty_input_returns_no_rows(spark, tmp_path: Path, query):
    for name, schema in SCHEMAS.items():
        pq.write_table(make_arrow_table([], schema), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


def test_published_payloads_match_response_data(spark, data_dir):
    expected = run_sql(ingest_sql.PUBLISHED_PAYLOADS, data_dir).fetchall()
    published = collect_sorted_rows(ingest.responses_to_raw_log(spark, data_dir))
    assert_same_rows(with_canonical_json(published), with_canonical_json(expected))
