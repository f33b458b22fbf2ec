"""DuckDB reference queries for :mod:`hazeflow.plans.payloads`."""

from hazeflow.plans.common_sql import (
    VALIDATED_RAW_CTE,
    HALF_HOUR,
    LATEST_FIRST,
    MEASURED_CTE,
    get_json_type,
    get_json_member,
    number,
)

_LOCATED_CTE = f"""{VALIDATED_RAW_CTE},
valid AS (
    SELECT *, {get_json_member("city_json", "geo")} AS geo, {number("(geo -> 0)")} AS lat,
           {number("(geo -> 1)")} AS lon
    FROM checked WHERE reason IS NULL AND isfinite(aqi)
),
positions AS (
    SELECT city, radians(lat) AS north, radians(lon) AS east FROM valid
    WHERE json_array_length(geo) = 2 AND abs(lat) <= 90 AND abs(lon) <= 180
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY {LATEST_FIRST}) = 1
),
located AS MATERIALIZED (
    SELECT city, ts::DATE AS utc_day, north, east, avg(aqi) AS mean_aqi
    FROM valid JOIN positions USING (city) GROUP BY ALL
),
neighbours AS MATERIALIZED (
    SELECT utc_day, a.city, b.city AS other, b.mean_aqi AS other_mean
    FROM located AS a JOIN located AS b USING (utc_day)
    WHERE a.city <> b.city AND 2 * 6371 * asin(least(1, sqrt(
        sin((a.north - b.north) / 2) ^ 2
        + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ^ 2
    ))) <= 25
)"""

FIELD_PROFILE = f"""
WITH {VALIDATED_RAW_CTE},
objects AS (SELECT log_partition, seq, ts::DATE AS utc_day, doc FROM documents WHERE doc NOTNULL),
outer_fields AS (
    SELECT log_partition, seq, utc_day, field.key AS name, field.value AS content
    FROM objects, json_each(doc) AS field
    QUALIFY row_number() OVER (PARTITION BY log_partition, seq, name ORDER BY field.id DESC) = 1
),
inner_fields AS (
    SELECT log_partition, seq, utc_day, name || '.' || field.key, field.value
    FROM (FROM outer_fields WHERE json_type(content) = 'OBJECT'), json_each(content) AS field
    QUALIFY row_number()
        OVER (PARTITION BY log_partition, seq, name, field.key ORDER BY field.id DESC) = 1
),
totals AS (SELECT utc_day, count(*) AS n_objects FROM objects GROUP BY utc_day)
SELECT utc_day, name AS path, {get_json_type("content")} AS json_type,
       count(DISTINCT (log_partition, seq)) AS n_records, n_records / any_value(n_objects) AS share
FROM (FROM outer_fields UNION ALL FROM inner_fields) JOIN totals USING (utc_day) GROUP BY 1, 2, 3
"""

PUBLICATION_LAG = f"""
WITH {VALIDATED_RAW_CTE}, {MEASURED_CTE},
lags AS (SELECT city, (epoch_us(ts) - epoch_us(measured_ts)) / 1e6 AS seconds FROM measured)
SELECT city, count(seconds) AS n_timed, count(*) - n_timed AS n_untimed,
       count(*) FILTER (seconds < 0) AS n_future, count(*) FILTER (seconds > 7200) AS n_stale,
       median(seconds) AS median_lag, max(seconds) AS max_lag
FROM lags GROUP BY city
"""

MEASUREMENT_MEANS = f"""
WITH {VALIDATED_RAW_CTE}, {MEASURED_CTE},
measurements AS (
    SELECT city, measured_ts, count(*) AS n, first(aqi ORDER BY {LATEST_FIRST}) AS aqi
    FROM measured WHERE measured_ts IS NOT NULL GROUP BY city, measured_ts
)
SELECT city, time_bucket({HALF_HOUR}, measured_ts) AS window_start, count(*) AS n_measurements,
       sum(n)::BIGINT AS n_polls, sum(aqi) / count(*) AS mean_aqi
FROM measurements GROUP BY 1, 2
"""

DAILY_IAQI_STATS = f"""
WITH {VALIDATED_RAW_CTE},
named AS (SELECT city, ts, {get_json_member("doc", "iaqi")} AS iaqi FROM checked WHERE city IS NOT NULL),
entries AS (
    SELECT city, ts, unnest(json_keys(iaqi)) AS quantity, unnest(iaqi -> '$.*') AS entry FROM named
),
observations AS (SELECT *, {number(get_json_member("entry", "v"))} AS v FROM entries)
SELECT city, ts::DATE AS utc_day, quantity, count(*) AS n, avg(v) AS mean_value,
       min(v) AS min_value, max(v) AS max_value
FROM observations WHERE v IS NOT NULL GROUP BY 1, 2, 3
"""

FORECAST_ACCURACY = rf"""
WITH {VALIDATED_RAW_CTE},
named AS (
    SELECT *, doc -> '$.forecast.daily.pm25[*]' AS items FROM checked WHERE city IS NOT NULL
),
observations AS (
    SELECT city, ts::DATE AS for_day, avg({number("(doc -> '$.iaqi.pm25.v')")}) AS observed
    FROM named GROUP BY 1, 2 HAVING observed IS NOT NULL
),
entries AS (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM named),
dated AS (
    SELECT *, {number("(item -> 'avg')")} AS forecast, try_cast(item ->> 'day' AS DATE) AS for_day,
           (for_day - ts::DATE)::INTEGER AS lead_days
    FROM entries WHERE regexp_full_match(item ->> 'day', '\d{{4}}-\d\d-\d\d')
),
latest AS (
    SELECT city, for_day, lead_days, first(forecast ORDER BY {LATEST_FIRST}, place DESC) AS forecast
    FROM dated WHERE forecast IS NOT NULL AND lead_days >= 0 GROUP BY 1, 2, 3
)
SELECT city, lead_days, count(*) AS n_days, avg(forecast) AS mean_forecast,
       avg(observed) AS mean_observed, avg(abs(forecast - observed)) AS mean_abs_error
FROM latest JOIN observations USING (city, for_day) GROUP BY city, lead_days
"""

NEIGHBOUR_MEANS = f"""
WITH {_LOCATED_CTE}
SELECT city, utc_day, mean_aqi, count(other) AS n_neighbours, avg(other_mean) AS neighbour_mean
FROM located LEFT JOIN neighbours USING (utc_day, city) GROUP BY city, utc_day, mean_aqi
"""

SMOG_REGIONS = f"""
WITH RECURSIVE {_LOCATED_CTE},
reach(utc_day, city, other) AS (
    SELECT utc_day, city, city FROM located WHERE mean_aqi > 100
    UNION
    SELECT reach.utc_day, reach.city, step.other
    FROM reach JOIN neighbours AS step ON step.utc_day = reach.utc_day AND step.city = reach.other
    WHERE step.other_mean > 100
)
SELECT utc_day, city, mean_aqi, min(other) AS region_city, count(*) AS n_cities
FROM reach JOIN located USING (utc_day, city) GROUP BY utc_day, city, mean_aqi
"""
