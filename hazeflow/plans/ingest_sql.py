"""DuckDB reference queries for :mod:`hazeflow.plans.ingest`."""

from hazeflow.plans.common_sql import (
    VALIDATED_RAW_CTE,
    VALIDATED_RESPONSES_CTE,
    UNWRAPPED_CTE,
    WINDOW_BOUNDS,
    get_json_type,
)

RESPONSE_WINDOW_MEANS = f"""
WITH {VALIDATED_RESPONSES_CTE}
SELECT city, {WINDOW_BOUNDS}, count(*) AS n, sum(aqi) AS sum_aqi, sum_aqi / n AS mean_aqi
FROM checked WHERE reason IS NULL GROUP BY 1, 2, 3
"""

# Key order and number formatting may differ from Spark's, so compare payloads as parsed JSON.
PUBLISHED_PAYLOADS = f"""
WITH {UNWRAPPED_CTE}
SELECT log_partition, seq, ts, {get_json_type("data")} AS json_type, data::VARCHAR AS payload
FROM unwrapped WHERE outcome = 'published'
"""

VALID_READINGS = f"""
WITH {VALIDATED_RAW_CTE} SELECT log_partition, seq, ts, city, aqi FROM checked WHERE reason IS NULL
"""

INVALID_RECORDS = f"""
WITH {VALIDATED_RAW_CTE}
SELECT log_partition, seq, ts, payload, reason FROM checked WHERE reason IS NOT NULL
"""
