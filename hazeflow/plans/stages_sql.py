"""DuckDB reference queries for :mod:`hazeflow.plans.stages`."""

from hazeflow.plans.common_sql import (
    VALIDATED_RAW_CTE,
    CITY_LOG_CTE,
    GRACE,
    STREAM_TIME,
    WINDOW_BOUNDS,
    WINDOW_END,
)

BLOCKED_PARTITIONS = f"""
WITH {VALIDATED_RAW_CTE},
marked AS (
    SELECT *, count(reason) OVER (PARTITION BY log_partition ORDER BY seq) > 0 AS is_blocked
    FROM checked
)
SELECT log_partition, min(seq) FILTER (is_blocked) AS stop_seq,
       arg_min(reason, seq) FILTER (is_blocked) AS reason,
       count(*) FILTER (NOT is_blocked) AS n_before, count(*) FILTER (is_blocked) AS n_blocked
FROM marked GROUP BY log_partition
"""

MEANS_WITHOUT_LATE_READINGS = f"""
WITH {CITY_LOG_CTE},
kept AS (SELECT * FROM city_readings QUALIFY {WINDOW_END} > {STREAM_TIME} - {GRACE})
SELECT city, {WINDOW_BOUNDS}, sum(aqi) / count(*) AS mean_aqi FROM kept GROUP BY 1, 2, 3
"""

RAW_WINDOW_MEANS = f"""
WITH {VALIDATED_RAW_CTE}
SELECT city, {WINDOW_BOUNDS}, sum(aqi) / count(*) AS mean_aqi
FROM checked WHERE reason IS NULL GROUP BY 1, 2, 3
"""
