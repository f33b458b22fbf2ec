"""DuckDB reference queries for :mod:`hazeflow.plans.series`."""

from hazeflow.plans.common_sql import (
    FINITE_CTE,
    HALF_HOUR,
    TIME_ORDER,
    WINDOW_END,
    WINDOW_START,
)

_WINDOWS_CTE = f"""{FINITE_CTE},
windows AS (
    SELECT city, {WINDOW_START} AS window_start, count(*) AS n, sum(aqi) AS total, avg(aqi) AS mean
    FROM finite GROUP BY 1, 2
)"""
_CITY_TIME_WINDOW_SPEC = "PARTITION BY city ORDER BY window_start"

ROLLING_DAY_MEANS = f"""
WITH {_WINDOWS_CTE}
SELECT city, window_start, mean AS mean_aqi, (sum(n) OVER trailing_day)::BIGINT AS n_24h,
       (count(*) OVER trailing_day)::INTEGER AS n_windows,
       sum(total) OVER trailing_day / n_24h AS mean_24h
FROM windows
WINDOW trailing_day AS ({_CITY_TIME_WINDOW_SPEC} RANGE INTERVAL 1410 MINUTE PRECEDING)
"""

TIME_WEIGHTED_MEANS = f"""
WITH {FINITE_CTE},
holds AS (
    SELECT city, ts, avg(aqi) AS value,
           least(lead(ts) OVER (PARTITION BY city ORDER BY ts), ts + {HALF_HOUR}) AS until_ts
    FROM finite GROUP BY city, ts
),
reached AS (SELECT *, unnest([{WINDOW_START}, {WINDOW_END}]) AS window_start FROM holds),
pieces AS (
    SELECT *, epoch_us(least(until_ts, window_start + {HALF_HOUR}))
              - epoch_us(greatest(ts, window_start)) AS held
    FROM reached
)
SELECT city, window_start, sum(held) / 1e6 AS covered_seconds,
       sum(value * held) / sum(held) AS mean_aqi
FROM pieces WHERE held > 0 GROUP BY city, window_start
"""

EPISODES = f"""
WITH {_WINDOWS_CTE},
marked AS (
    SELECT *, lag(window_start) OVER ({_CITY_TIME_WINDOW_SPEC}) IS DISTINCT FROM window_start - {HALF_HOUR}
        AS is_start
    FROM windows WHERE mean > 150
),
numbered AS (SELECT *, count(*) FILTER (is_start) OVER ({_CITY_TIME_WINDOW_SPEC}) AS episode FROM marked)
SELECT city, min(window_start) AS episode_start, max(window_start) + {HALF_HOUR} AS episode_end,
       count(*) AS n_windows, max(mean) AS peak_mean, sum(total) / sum(n) AS mean_aqi
FROM numbered GROUP BY city, episode HAVING n_windows >= 4
"""

GAP_FILLED_MEANS = f"""
WITH {_WINDOWS_CTE},
grid AS (
    SELECT city, unnest(generate_series(min(window_start), max(window_start), {HALF_HOUR}))
        AS window_start
    FROM windows GROUP BY city
),
flanked AS (
    SELECT city, grid.window_start, earlier.n, earlier.mean AS from_mean, later.mean AS to_mean,
           date_diff('minute', earlier.window_start, grid.window_start) AS elapsed,
           date_diff('minute', earlier.window_start, later.window_start) AS span
    FROM grid
    ASOF JOIN windows AS earlier USING (city, window_start)
    ASOF JOIN (SELECT * RENAME (city AS later_city) FROM windows) AS later
        ON grid.city = later_city AND grid.window_start <= later.window_start
)
SELECT city, window_start, CASE WHEN span = 0 THEN n ELSE 0 END AS n,
       CASE WHEN span = 0 THEN 'observed' WHEN span <= 7 * 30 THEN 'interpolated' ELSE 'missing'
       END AS status,
       CASE status WHEN 'observed' THEN from_mean
                   WHEN 'interpolated' THEN from_mean + (to_mean - from_mean) * elapsed / span
       END AS mean_aqi
FROM flanked
"""

STUCK_VALUES = f"""
WITH {FINITE_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY {TIME_ORDER})
              - row_number() OVER (PARTITION BY city, aqi ORDER BY {TIME_ORDER}) AS run
    FROM (SELECT DISTINCT * FROM finite)
)
SELECT city, min(ts) AS first_ts, max(ts) AS last_ts, aqi, count(*) AS n
FROM numbered GROUP BY city, aqi, run HAVING n >= 6 AND last_ts >= first_ts + INTERVAL 6 HOUR
"""
