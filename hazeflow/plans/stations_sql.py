"""DuckDB reference queries for :mod:`hazeflow.plans.stations`."""

from hazeflow.plans.common_sql import (
    VALIDATED_RESPONSES_CTE,
    MEASURED_CTE,
    REASON_COUNTS,
    TIME_ORDER,
    UNWRAPPED_CTE,
    UTC_TS,
    WINDOW_START,
)

_POLLS_CTE = f"""polls AS (
    SELECT station, log_partition, seq, {UTC_TS} AS ts,
           error_text IS NOT NULL OR body IS NULL AS failed
    FROM responses
)"""

DAILY_OUTCOMES = f"""
WITH {VALIDATED_RESPONSES_CTE},
verdicts AS (
    SELECT station, ts, outcome, CASE WHEN outcome = 'published' THEN reason END AS reason
    FROM checked
)
SELECT station, ts::DATE AS utc_day, count(*) AS n_polls,
       count(*) FILTER (outcome = 'fetch_failed') AS n_failed,
       count(*) FILTER (outcome = 'no_data') AS n_no_data, {REASON_COUNTS},
       count(*) FILTER (outcome = 'published' AND reason IS NULL) AS n_valid
FROM verdicts GROUP BY 1, 2
"""

ERROR_MESSAGES = f"""
WITH {UNWRAPPED_CTE},
messages AS (
    SELECT ts, station, 'request' AS origin, error_text AS message
    FROM unwrapped WHERE error_text IS NOT NULL
    UNION ALL
    SELECT ts, station, 'feed', data ->> '$' FROM unwrapped WHERE json_type(data) = 'VARCHAR'
)
SELECT ts::DATE AS utc_day, origin, message, count(*) AS n_polls,
       count(DISTINCT station) AS n_stations, min(ts) AS first_ts, max(ts) AS last_ts
FROM messages GROUP BY 1, 2, 3
"""

REDUNDANCY = f"""
WITH {VALIDATED_RESPONSES_CTE}, {MEASURED_CTE}
SELECT station, count(*) AS n_polls, count(DISTINCT measured_ts) AS n_measurements,
       (n_polls - n_measurements) / n_polls AS repeat_share
FROM measured WHERE measured_ts IS NOT NULL GROUP BY station
"""

OUTAGES = f"""
WITH {_POLLS_CTE},
marked AS (
    SELECT *, count(*) FILTER (NOT failed) OVER in_order AS answers_so_far,
           lead(ts) OVER in_order AS next_ts
    FROM (SELECT DISTINCT * FROM polls)
    WINDOW in_order AS (PARTITION BY station ORDER BY {TIME_ORDER})
)
SELECT station, row_number() OVER (PARTITION BY station ORDER BY answers_so_far) AS outage_no,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_polls,
       last(next_ts ORDER BY {TIME_ORDER}) AS recovered_ts
FROM marked WHERE failed GROUP BY station, answers_so_far HAVING count(*) >= 3
"""

COVERAGE = f"""
WITH {_POLLS_CTE},
polled AS (
    SELECT station, count(*) AS polls_made, max(ts) FILTER (NOT failed) AS last_answer_ts,
           count(DISTINCT {WINDOW_START}) FILTER (NOT failed) AS answered
    FROM polls GROUP BY station
)
SELECT station, stations.station IS NOT NULL AS listed, coalesce(polls_made, 0) AS n_polls,
       coalesce(answered, 0) AS n_windows,
       coalesce(answered / (
           SELECT date_diff('minute', min({WINDOW_START}), max({WINDOW_START})) / 30 + 1 FROM polls
       ), 0) AS coverage,
       last_answer_ts
FROM stations FULL JOIN polled USING (station)
"""

CITY_HISTORY = f"""
WITH {VALIDATED_RESPONSES_CTE},
reports AS (SELECT DISTINCT station, {TIME_ORDER}, city FROM checked WHERE reason IS NULL),
marked AS (
    SELECT *, city IS DISTINCT FROM lag(city) OVER (PARTITION BY station ORDER BY {TIME_ORDER})
        AS is_new
    FROM reports
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY station ORDER BY {TIME_ORDER})
        AS period_no
    FROM marked
)
SELECT station, period_no, city, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY station ORDER BY period_no) AS valid_to, count(*) AS n_polls
FROM numbered GROUP BY station, period_no, city
"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE {VALIDATED_RESPONSES_CTE},
links AS MATERIALIZED (
    SELECT DISTINCT station, city FROM checked WHERE reason IS NULL AND city <> ''
),
reach(station, other) AS (
    SELECT station, station FROM links
    UNION
    SELECT reach.station, onward.station
    FROM reach JOIN links ON links.station = reach.other JOIN links AS onward USING (city)
)
SELECT reach.station, min(other) AS group_station, count(DISTINCT other) AS n_stations,
       count(DISTINCT city) AS n_cities
FROM reach JOIN links ON links.station = reach.other GROUP BY reach.station
"""
