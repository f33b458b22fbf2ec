"""DuckDB reference queries for :mod:`hazeflow.plans.live`."""

from hazeflow.plans.common_sql import (
    VALIDATED_RAW_CTE,
    CITY_LOG_CTE,
    COMPLETE_CTE,
    FINITE_CTE,
    GRACE,
    LATEST_FIRST,
    REASON_COUNTS,
    TIME_ORDER,
    UTC_TS,
    WINDOW_BOUNDS,
    WINDOW_START,
)
from hazeflow.plans.logs_sql import CURRENT_WINDOW_MEANS

WINDOW_STATS = f"""
WITH {COMPLETE_CTE}
SELECT city, {WINDOW_BOUNDS}, count(*) AS n, sum(aqi) AS sum_aqi, sum_aqi / n AS mean_aqi
FROM complete GROUP BY 1, 2, 3
"""

SLIDING_MEANS = f"""
WITH {COMPLETE_CTE}, spread AS (SELECT *, unnest([0, 30, 60, 90]) AS back FROM complete)
SELECT city, {WINDOW_START} - to_minutes(back) AS window_start,
       window_start + INTERVAL 2 HOUR AS window_end, count(*) AS n, sum(aqi) / n AS mean_aqi
FROM spread GROUP BY 1, 2
"""

DISTINCT_READING_MEANS = f"""
WITH {COMPLETE_CTE}
SELECT city, {WINDOW_BOUNDS}, count(*) AS n, sum(aqi) / n AS mean_aqi
FROM (SELECT DISTINCT city, ts, aqi FROM complete) GROUP BY 1, 2, 3
"""

CLOSED_WINDOW_MEANS = f"""
WITH {COMPLETE_CTE}
SELECT city, {WINDOW_BOUNDS}, count(*) AS n, sum(aqi) / n AS mean_aqi
FROM complete WHERE window_end <= (SELECT max(ts) FROM complete) - {GRACE} GROUP BY 1, 2, 3
"""

MEAN_TABLE = f"SELECT * EXCLUDE (n_records) FROM ({CURRENT_WINDOW_MEANS})"

LATEST_READINGS = f"""
WITH {CITY_LOG_CTE}
SELECT city, ts, aqi FROM city_readings
QUALIFY row_number() OVER (PARTITION BY city ORDER BY {LATEST_FIRST}) = 1
"""

RECORD_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS log_name, log_partition, count(*) AS n_records, min(seq) AS first_seq,
           max(seq) AS last_seq, max({UTC_TS}) AS last_ts
    FROM {table} GROUP BY log_partition
    """ for table in ("raw_records", "city_records", "mean_records"))

REJECT_RATES = f"""
WITH {VALIDATED_RAW_CTE}
SELECT {WINDOW_START} AS window_start, count(*) AS n_records, {REASON_COUNTS},
       count(reason) / count(*) AS reject_share
FROM checked GROUP BY 1
"""

ALERTS = f"""
WITH {FINITE_CTE},
changes AS (
    SELECT *, aqi > 150 AS is_high FROM finite WHERE aqi > 150 OR aqi <= 100
    QUALIFY is_high <> lag(is_high, 1, false) OVER (PARTITION BY city ORDER BY {TIME_ORDER})
)
SELECT city, count(*) FILTER (is_high) OVER (PARTITION BY city ORDER BY {TIME_ORDER}) AS alert_no,
       CASE WHEN is_high THEN 'raised' ELSE 'cleared' END AS action, ts, aqi
FROM changes
"""

SILENCES = f"""
WITH {COMPLETE_CTE}
SELECT city, ts AS last_ts, lead(ts) OVER (PARTITION BY city ORDER BY ts) AS resumed_ts
FROM complete
QUALIFY coalesce(resumed_ts, max(ts) OVER ()) > ts + INTERVAL 2 HOUR
"""
