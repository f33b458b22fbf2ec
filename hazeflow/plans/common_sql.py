"""Shared SQL expressions and CTEs over the input tables, used by the DuckDB cross-checks.

They share no code with the Spark implementation. Output timestamps are timezone-naive, in UTC.
"""

UTC_TS = "make_timestamp(epoch_us(ts))"
HALF_HOUR = "INTERVAL 30 MINUTE"
WINDOW_START = f"time_bucket({HALF_HOUR}, ts)"
WINDOW_END = f"{WINDOW_START} + {HALF_HOUR}"
WINDOW_BOUNDS = f"{WINDOW_START} AS window_start, {WINDOW_END} AS window_end"
GRACE = "INTERVAL 1410 MINUTE"
TIME_ORDER = "ts, log_partition, seq"
LATEST_FIRST = "ts DESC, log_partition DESC, seq DESC"
STREAM_TIME = "max(ts) OVER (PARTITION BY log_partition ORDER BY seq)"

_TRIM_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+$"
_DECIMAL_PATTERN = r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?|NaN|Infinity)"
_HEX_FLOAT_PATTERN = r"([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?\d+)[dDfF]?"

# Patterns for hex-encoded UTF-8: a valid sequence, and the longest prefix of an incomplete one.
_UTF8_CONTINUATION_BYTE = "[89AB]."
_UTF8_THREE_BYTE_PREFIX = f"(?:E0[AB].|ED[89].|E[1-9A-CEF]{_UTF8_CONTINUATION_BYTE})"
_UTF8_FOUR_BYTE_PREFIX = f"(?:F0[9AB].|F48.|F[1-3]{_UTF8_CONTINUATION_BYTE})"
_UTF8_VALID_SEQUENCE = f"[0-7].|(?:C[2-9A-F]|D.|{_UTF8_THREE_BYTE_PREFIX}|{_UTF8_FOUR_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}){_UTF8_CONTINUATION_BYTE}"
_UTF8_INVALID_SEQUENCE = f"{_UTF8_THREE_BYTE_PREFIX}|{_UTF8_FOUR_BYTE_PREFIX}(?:{_UTF8_CONTINUATION_BYTE})?|.."


def text(blob: str) -> str:
    """Return SQL that decodes UTF-8, using U+FFFD for invalid bytes instead of DuckDB's ``?``."""
    sequences = f"regexp_extract_all(hex({blob}), '{_UTF8_VALID_SEQUENCE}|{_UTF8_INVALID_SEQUENCE}')"
    sanitized = f"[if(piece ~ '{_UTF8_VALID_SEQUENCE}', piece, 'EFBFBD') FOR piece IN {sequences}]"
    return f"coalesce(try(decode({blob})), decode(unhex(array_to_string({sanitized}, ''))))"


def double(blob: str) -> str:
    """Return SQL that decodes an 8-byte big-endian double, or null for any other length."""
    return f"(CASE WHEN octet_length({blob}) = 8 THEN {blob} END)::BIT::DOUBLE"


def parse_json_object(text_expr: str) -> str:
    """Return SQL that parses the JSON object at the start of a string, or null if there is none."""
    segments = f"string_split({text_expr}, '}}')"
    prefixes = f"[array_to_string({segments}[:i], '}}') || '}}' FOR i IN range(1, len({segments}))]"
    return f"""CASE
        WHEN NOT regexp_matches({text_expr}, '^\\s*\\{{') THEN NULL
        WHEN json_valid({text_expr}) THEN {text_expr}
        ELSE list_filter({prefixes}, lambda prefix: json_valid(prefix))[1]
    END::JSON"""


def get_json_member(json_expr: str, key: str) -> str:
    """Return SQL that extracts ``key`` from a JSON object, using the last value if duplicated."""
    return (
        f"list_reverse(json_extract({json_expr}, '$.*'))"
        f"[list_position(list_reverse(json_keys({json_expr})), '{key}')]"
    )


def get_json_type(json_expr: str) -> str:
    """Return SQL for a value's lowercase JSON type, mapping all numeric types to ``number``."""
    type_name = f"replace(lower(json_type({json_expr})), 'varchar', 'string')"
    return f"regexp_replace({type_name}, 'u?bigint|double', 'number')"


def number(json_expr: str) -> str:
    """Return SQL that casts a JSON number to a double, or null for any other JSON type."""
    return f"(CASE WHEN {get_json_type(json_expr)} = 'number' THEN {json_expr} END)::DOUBLE"


def parse_timestamp(text_expr: str) -> str:
    """Return SQL that parses an ISO 8601 timestamp with an offset to UTC, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(Z|[+-]\d\d:\d\d)"
    return f"""CASE WHEN regexp_full_match({text_expr}, '{pattern}')
        THEN make_timestamp(epoch_us(try_cast({text_expr} AS TIMESTAMPTZ))) END"""


def build_validation_cte(source: str) -> str:
    """Build the ``checked`` CTE, which validates ``doc`` (a JSON object or null) in ``source``."""
    return f"""
members AS (
    SELECT *, {get_json_member("doc", "city")} AS city_json,
           regexp_replace({get_json_member("doc", "aqi")} ->> '$', '{_TRIM_PATTERN}', '', 'g') AS spelling,
           regexp_extract(spelling, '^{_HEX_FLOAT_PATTERN}$', ['sign', 'whole', 'part', 'power']) AS hex
    FROM {source}
),
checked AS (
    SELECT *, {get_json_member("city_json", "name")} ->> '$' AS city,
           CASE WHEN regexp_full_match(spelling, '{_DECIMAL_PATTERN}')
                THEN try_cast(regexp_replace(spelling, '[dDfF]$', '') AS DOUBLE)
                ELSE (hex.sign || '1')::DOUBLE * try_cast('0x' || hex.whole || hex.part AS UBIGINT)
                     * pow(2, try_cast(hex.power AS INTEGER) - 4 * length(hex.part))
           END AS aqi,
           CASE WHEN doc IS NULL THEN 'not_object' WHEN city IS NULL THEN 'missing_city'
                WHEN spelling IS NULL THEN 'missing_aqi' WHEN aqi IS NULL THEN 'bad_aqi'
           END AS reason
    FROM members
)"""


COMPLETE_CTE = f"""complete AS (
    SELECT log_partition, seq, {UTC_TS} AS ts, city, aqi
    FROM readings WHERE city IS NOT NULL AND aqi IS NOT NULL
)"""

FINITE_CTE = f"{COMPLETE_CTE}, finite AS (SELECT * FROM complete WHERE isfinite(aqi))"

RAW_CTE = f"""raw AS (
    SELECT log_partition, seq, {UTC_TS} AS ts, {text("record_value")} AS payload FROM raw_records
)"""

VALIDATED_RAW_CTE = f"""{RAW_CTE},
documents AS MATERIALIZED (SELECT *, {parse_json_object("payload")} AS doc FROM raw),
{build_validation_cte("documents")}"""

UNWRAPPED_CTE = f"""envelopes AS MATERIALIZED (
    SELECT log_partition, seq, {UTC_TS} AS ts, station, error_text,
           error_text IS NOT NULL OR body IS NULL AS failed, {parse_json_object("body")} AS envelope
    FROM responses
),
unwrapped AS MATERIALIZED (
    SELECT *, CASE WHEN NOT failed THEN {get_json_member("envelope", "data")} END AS data,
           CASE WHEN json_type(data) = 'OBJECT' THEN data END AS doc,
           CASE WHEN failed THEN 'fetch_failed' WHEN data IS NULL THEN 'no_data' ELSE 'published'
           END AS outcome
    FROM envelopes
)"""

VALIDATED_RESPONSES_CTE = f"{UNWRAPPED_CTE}, {build_validation_cte('unwrapped')}"

MEASURED_CTE = f"""measured AS (
    SELECT *, {get_json_member("doc", "time")} ->> 'iso' AS iso, {parse_timestamp("iso")} AS measured_ts
    FROM checked WHERE reason IS NULL
)"""

CITY_LOG_CTE = f"""city_log AS (
    SELECT log_partition, seq, {UTC_TS} AS ts, {text("record_key")} AS city,
           {double("record_value")} AS aqi, record_key, record_value
    FROM city_records
),
city_readings AS (SELECT * FROM city_log WHERE city IS NOT NULL AND aqi IS NOT NULL)"""

MEAN_LOG_CTE = f"""mean_keys AS (
    SELECT *, CASE WHEN octet_length(record_key) >= 8
                   THEN ('0x' || right(hex(record_key), 16))::UBIGINT END AS millis,
           millis < epoch_ms(TIMESTAMP '3000-01-01') AS is_dated
    FROM mean_records
),
mean_log AS (
    SELECT log_partition, seq,
           CASE WHEN is_dated THEN {text("unhex(left(hex(record_key), -16))")} END AS city,
           epoch_ms((CASE WHEN is_dated THEN millis END)::BIGINT) AS window_start,
           window_start + {HALF_HOUR} AS window_end,
           {double("record_value")} AS mean_aqi, record_value IS NULL AS is_delete
    FROM mean_keys
)"""

REASON_COUNTS = ", ".join(
    f"count(*) FILTER (reason = '{reason}') AS n_{reason}"
    for reason in ("not_object", "missing_city", "missing_aqi", "bad_aqi")
)
