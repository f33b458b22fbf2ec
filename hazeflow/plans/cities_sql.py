"""DuckDB cross-checks of :mod:`hazeflow.plans.cities`."""

from hazeflow.plans.common_sql import COMPLETE_CTE, FINITE_CTE, WINDOW_START

_DAILY_CTE = f"""{FINITE_CTE},
daily AS (
    SELECT city, ts::DATE AS utc_day, count(*) AS n, avg(aqi) AS mean_aqi FROM finite GROUP BY 1, 2
)"""

CITY_SUMMARY = f"""
WITH {COMPLETE_CTE}, marked AS (SELECT *, CASE WHEN isfinite(aqi) THEN aqi END AS value FROM complete)
SELECT city, count(*) AS n, count(value) AS n_finite, min(ts) AS first_ts, max(ts) AS last_ts,
       min(value) AS min_aqi, max(value) AS max_aqi, avg(value) AS mean_aqi
FROM marked GROUP BY city
"""

NAME_VARIANTS = r"""
WITH spellings AS (
    SELECT city, count(*) AS n,
           trim(regexp_replace(lower(nfc_normalize(city)), '[\s\v]+', ' ', 'g'), ' ') AS folded_name
    FROM readings WHERE city IS NOT NULL GROUP BY city
)
SELECT city, folded_name, n, count(*) OVER alike AS n_spellings,
       first(city) OVER (alike ORDER BY n DESC, city) AS preferred_city
FROM spellings WINDOW alike AS (PARTITION BY folded_name) QUALIFY n_spellings > 1
"""

UNIFIED_WINDOW_MEANS = f"""
WITH {FINITE_CTE}, variants AS ({NAME_VARIANTS})
SELECT coalesce(preferred_city, city) AS city, {WINDOW_START} AS window_start,
       count(DISTINCT finite.city) AS n_spellings, count(*) AS n, avg(aqi) AS mean_aqi
FROM finite LEFT JOIN variants USING (city) GROUP BY 1, 2
"""

CALENDAR_ROLLUP = f"""
WITH {FINITE_CTE},
grains AS (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM finite),
periods AS (SELECT *, date_trunc(grain, ts)::TIMESTAMP AS period_start FROM grains)
SELECT grain, period_start, city, count(*) AS n, avg(aqi) AS mean_aqi, max(aqi) AS max_aqi
FROM periods GROUP BY grain, period_start, ROLLUP (city)
"""

BAND_SHARES = f"""
WITH {FINITE_CTE},
banded AS (
    SELECT city, ts::DATE AS utc_day,
           CASE WHEN aqi <= 50 THEN 'good' WHEN aqi <= 100 THEN 'moderate'
                WHEN aqi <= 150 THEN 'sensitive' WHEN aqi <= 200 THEN 'unhealthy'
                WHEN aqi <= 300 THEN 'very_unhealthy' ELSE 'hazardous' END AS band
    FROM finite WHERE aqi >= 0
)
SELECT city, utc_day, band, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY city, utc_day) AS share
FROM banded GROUP BY city, utc_day, band
"""

WORST_CITIES = f"""
WITH {_DAILY_CTE}
SELECT utc_day,
       row_number() OVER (PARTITION BY utc_day ORDER BY round(mean_aqi, 6) DESC, city)::INTEGER
           AS place,
       city, n, mean_aqi
FROM daily WHERE n >= 8 QUALIFY place <= 10
"""

HOURLY_PROFILE = f"""
WITH {FINITE_CTE}
SELECT city, hour(ts)::INTEGER AS utc_hour, count(*) AS n, avg(aqi) AS mean_aqi,
       quantile_cont(aqi, 0.5) AS median_aqi, quantile_cont(aqi, 0.9) AS p90_aqi
FROM finite GROUP BY 1, 2
"""

SPIKES = f"""
WITH {FINITE_CTE},
centred AS (
    SELECT *, median(aqi) OVER that_day AS day_median FROM finite
    WINDOW that_day AS (PARTITION BY city, ts::DATE) QUALIFY count(*) OVER that_day >= 10
)
SELECT *, median(abs(aqi - day_median)) OVER (PARTITION BY city, ts::DATE) AS day_mad
FROM centred QUALIFY abs(aqi - day_median) > 6 * greatest(day_mad, 1)
"""

TRENDS = f"""
WITH {_DAILY_CTE},
fitted AS (
    SELECT city, count(*) AS n_days, min(utc_day) AS first_day, max(utc_day) AS last_day,
           avg(mean_aqi) AS mean_daily_aqi, regr_slope(mean_aqi, utc_day - DATE 'epoch') AS slope
    FROM daily GROUP BY city HAVING n_days >= 7
)
SELECT * EXCLUDE (slope), CASE WHEN abs(slope) <= 1e-9 THEN 0 ELSE slope END AS slope_per_day
FROM fitted
"""
