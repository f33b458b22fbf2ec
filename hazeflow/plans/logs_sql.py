"""DuckDB reference queries for :mod:`hazeflow.plans.logs`."""

from hazeflow.plans.common_sql import CITY_LOG_CTE, MEAN_LOG_CTE, RAW_CTE

RAW_PAYLOADS = f"WITH {RAW_CTE} SELECT * FROM raw"

DECODED_CITY_LOG = (
    f"WITH {CITY_LOG_CTE} SELECT log_partition, seq, ts, city, aqi FROM city_log"
)

DECODED_MEAN_LOG = f"WITH {MEAN_LOG_CTE} SELECT * FROM mean_log"

CURRENT_WINDOW_MEANS = f"""
WITH {MEAN_LOG_CTE}
SELECT city, window_start, window_end, mean_aqi, seq AS version, count(*) OVER same_key AS n_records
FROM mean_log
WHERE city IS NOT NULL AND (is_delete OR mean_aqi IS NOT NULL)
WINDOW same_key AS (PARTITION BY city, window_start)
QUALIFY row_number() OVER (same_key ORDER BY seq DESC, log_partition DESC) = 1 AND NOT is_delete
"""

COMPACTED_MEANS = f"SELECT city, window_start, mean_aqi FROM ({CURRENT_WINDOW_MEANS})"

REVISION_DRIFT = f"""
WITH {MEAN_LOG_CTE},
histories AS (
    SELECT city, list(mean_aqi ORDER BY seq, log_partition) AS means
    FROM mean_log WHERE city IS NOT NULL AND isfinite(mean_aqi) GROUP BY city, window_start
)
SELECT city, count(*) AS n_windows, sum(len(means))::BIGINT AS n_revisions,
       max(len(means)) AS max_revisions, avg(abs(means[-1] - means[1])) AS mean_drift,
       max(abs(means[-1] - means[1])) AS max_drift
FROM histories GROUP BY city
"""

PARTITION_BALANCE = f"""
WITH {CITY_LOG_CTE},
keyed AS (
    SELECT *, count(*) OVER (PARTITION BY log_partition, record_key) AS weight
    FROM city_log WHERE city IS NOT NULL
)
SELECT log_partition, count(*) AS n_records, count(DISTINCT record_key) AS n_cities,
       first(city ORDER BY weight DESC, record_key) AS top_city,
       max(weight) / n_records AS top_city_share, count(*) / sum(count(*)) OVER () AS log_share
FROM keyed GROUP BY log_partition
"""

READINGS_WITHOUT_RESENDS = f"""
WITH {CITY_LOG_CTE}
SELECT log_partition, seq, ts::DATE AS utc_day, ts, city, aqi, count(*) OVER copies AS n_copies
FROM city_readings
WINDOW copies AS (PARTITION BY record_key, ts, record_value)
QUALIFY row_number() OVER (copies ORDER BY seq, log_partition) = 1
"""
