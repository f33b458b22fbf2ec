"""DuckDB cross-checks of :mod:`hazeflow.plans.audits`."""

from hazeflow.plans.common_sql import (
    VALIDATED_RAW_CTE,
    CITY_LOG_CTE,
    GRACE,
    MEAN_LOG_CTE,
    RAW_CTE,
    STREAM_TIME,
    UTC_TS,
    WINDOW_END,
    WINDOW_START,
)
from hazeflow.plans.logs_sql import CURRENT_WINDOW_MEANS

_LOGS = ("raw_records", "city_records", "mean_records")

# Alias the run's logs to the table names that the shared CTEs expect.
_RUN_LOGS_CTE = ", ".join(f"{name} AS (FROM run_{name})" for name in _LOGS)

_ALL_RECORDS = " UNION ALL ".join(
    f"SELECT 'run_{name}' AS log_name, log_partition, seq, {UTC_TS} AS ts FROM run_{name}"
    for name in _LOGS
)

_RECORDS_AND_OFFSETS_CTE = f"""records AS ({_ALL_RECORDS}),
positions AS (
    SELECT consumer, log_name, log_partition, arg_max(next_seq, commit_id) AS next_seq
    FROM run_commits WHERE log_name IN {tuple(f"run_{name}" for name in _LOGS)} GROUP BY ALL
)"""

UNMATCHED_READINGS = f"""
WITH {_RUN_LOGS_CTE}, {VALIDATED_RAW_CTE}, {CITY_LOG_CTE},
given AS (SELECT city, ts, aqi, count(*) AS n FROM checked WHERE reason IS NULL GROUP BY ALL),
written AS (SELECT city, ts, aqi, count(*) AS n FROM city_readings GROUP BY ALL)
SELECT city, ts, aqi,
       CASE WHEN given.n IS NULL THEN 'unexpected' WHEN written.n > given.n THEN 'duplicated'
            ELSE 'missing' END AS finding,
       coalesce(given.n, 0) AS n_raw, coalesce(written.n, 0) AS n_city
FROM given FULL JOIN written USING (city, ts, aqi)
WHERE given.n IS DISTINCT FROM written.n
"""

MISMATCHED_MEANS = f"""
WITH {_RUN_LOGS_CTE}, {CITY_LOG_CTE},
kept AS (FROM city_readings QUALIFY {WINDOW_END} > {STREAM_TIME} - {GRACE}),
expected AS (
    SELECT city, {WINDOW_START} AS window_start, count(*) AS n, sum(aqi) / n AS expected_mean
    FROM kept GROUP BY 1, 2
)
SELECT city, window_start,
       CASE WHEN mean_aqi IS NULL THEN 'missing' WHEN n IS NULL THEN 'unexpected'
            WHEN NOT (isfinite(mean_aqi) AND isfinite(expected_mean))
            THEN if(mean_aqi = expected_mean, NULL, 'different')
            WHEN abs(mean_aqi - expected_mean) > 1e-9 * greatest(1, abs(expected_mean))
            THEN 'different'
       END AS finding,
       coalesce(n, 0) AS n_readings, expected_mean, mean_aqi AS published_mean, version
FROM expected FULL JOIN ({CURRENT_WINDOW_MEANS}) USING (city, window_start)
WHERE finding IS NOT NULL
"""

CONSUMER_LAG = f"""
WITH {_RECORDS_AND_OFFSETS_CTE},
listed AS (
    SELECT consumer, log_name, partitions.log_partition
    FROM positions JOIN (SELECT DISTINCT log_name, log_partition FROM records) AS partitions
    USING (log_name)
    UNION SELECT consumer, log_name, log_partition FROM positions
)
SELECT consumer, log_name, log_partition, next_seq,
       count(seq) FILTER (next_seq IS NULL OR seq >= next_seq) AS n_pending,
       max(ts) AS log_ts, max(ts) FILTER (seq < next_seq) AS read_ts,
       if(n_pending = 0, 0, epoch_us(log_ts) - epoch_us(coalesce(read_ts, min(ts)))) / 1e6
           AS lag_seconds
FROM listed
LEFT JOIN positions USING (consumer, log_name, log_partition)
LEFT JOIN records USING (log_name, log_partition)
GROUP BY 1, 2, 3, 4
"""

VIEWER_UNREAD_RECORDS = f"""
WITH {_RUN_LOGS_CTE}, {RAW_CTE}, {CITY_LOG_CTE}, {MEAN_LOG_CTE}, {_RECORDS_AND_OFFSETS_CTE},
contents AS (
    SELECT 'run_raw_records' AS log_name, log_partition, seq, payload FROM raw
    UNION ALL BY NAME
    SELECT 'run_city_records' AS log_name, log_partition, seq, city, aqi FROM city_log
    UNION ALL BY NAME
    SELECT 'run_mean_records' AS log_name, * FROM mean_log
)
SELECT log_name, log_partition, seq, ts,
       row_number() OVER (PARTITION BY log_name, log_partition ORDER BY seq) AS place,
       payload, city, aqi, window_start, mean_aqi
FROM records
JOIN contents USING (log_name, log_partition, seq)
LEFT JOIN (FROM positions WHERE consumer = 'viewer') USING (log_name, log_partition)
WHERE next_seq IS NULL OR seq >= next_seq
"""
