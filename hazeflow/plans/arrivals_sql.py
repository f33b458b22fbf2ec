"""DuckDB cross-checks of :mod:`hazeflow.plans.arrivals`."""

from hazeflow.plans.common_sql import COMPLETE_CTE, GRACE, STREAM_TIME, WINDOW_BOUNDS

_LATENESS_CTE = f"""{COMPLETE_CTE},
timed AS (
    SELECT *, {WINDOW_BOUNDS}, {STREAM_TIME} AS stream_time,
           window_end <= stream_time - {GRACE} AS is_late
    FROM complete
)"""

RUNNING_MEANS = f"""
WITH {COMPLETE_CTE}, windowed AS (SELECT *, {WINDOW_BOUNDS} FROM complete)
SELECT city, window_start, window_end, row_number() OVER so_far AS revision, seq,
       sum(aqi) OVER so_far / revision AS mean_aqi
FROM windowed
WINDOW so_far AS (
    PARTITION BY city, window_start ORDER BY seq, log_partition ROWS UNBOUNDED PRECEDING
)
"""

LATE_READINGS = f"""
WITH {_LATENESS_CTE}
SELECT log_partition, seq, ts, city, aqi, window_end, stream_time FROM timed WHERE is_late
"""

LOSSES_BY_GRACE = f"""
WITH {_LATENESS_CTE},
graces AS (SELECT unnest([0, 5, 30, 120, 360, 1410, 2880]) AS grace_minutes),
tried AS (SELECT *, unnest((SELECT list(grace_minutes) FROM graces)) AS grace_minutes FROM timed),
windows AS (
    SELECT grace_minutes, count(*) AS n,
           count(*) FILTER (window_end <= stream_time - to_minutes(grace_minutes)) AS dropped
    FROM tried GROUP BY grace_minutes, city, window_start
)
SELECT grace_minutes, coalesce(sum(dropped), 0)::BIGINT AS n_dropped,
       coalesce(sum(n - dropped), 0)::BIGINT AS n_kept,
       count(*) FILTER (dropped > 0) AS n_windows_hit,
       count(*) FILTER (dropped = n) AS n_windows_lost
FROM graces LEFT JOIN windows USING (grace_minutes) GROUP BY grace_minutes
"""

WINDOW_CORRECTIONS = f"""
WITH {_LATENESS_CTE}
SELECT city, window_start, count(*) FILTER (NOT is_late) AS n_kept,
       count(*) FILTER (is_late) AS n_late, sum(aqi) FILTER (NOT is_late) / n_kept AS old_mean,
       sum(aqi) / count(*) AS new_mean
FROM timed GROUP BY city, window_start HAVING n_late > 0
"""
