"""Typed accessors for JSON values stored in variant columns.

The feed has no schema, so any field may be missing, null or of an unexpected type. Each function
returns null when the value does not match the requested type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON types, keyed by the first three letters of the SQL type that Spark infers for a value.
_JSON_TYPES = {
    "OBJ": "object",
    "ARR": "array",
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
}

# JSON types, keyed by the first character of the serialized value. Anything else is a number.
_JSON_TYPES_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = (
    rf"{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:Z|[+-]{_HOUR_MINUTE_PATTERN})"
)


def extract_value(value: Column, path: str) -> Column:
    """Extract the JSON value at ``path``, such as ``$.city.geo[0]``."""
    return F.try_variant_get(value, path, "variant")


def extract_map(value: Column) -> Column:
    """Convert a JSON object to a map from field name to value."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def extract_array(value: Column, path: str = "$") -> Column:
    """Extract the JSON array at ``path``."""
    return F.try_variant_get(value, path, "array<variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    return _map_lookup(_JSON_TYPES, F.substring(F.schema_of_variant(value), 1, 3))


def type_of_compact_json(json_text: Column) -> Column:
    """Like :func:`json_type`, but without parsing. ``json_text`` must be valid, compact JSON."""
    return F.coalesce(
        _map_lookup(_JSON_TYPES_BY_FIRST_CHAR, F.substring(json_text, 1, 1)),
        F.lit("number"),
    )


def text(value: Column, path: str = "$") -> Column:
    """Extract the string at ``path`` verbatim; other non-null values are serialized as JSON."""
    return F.try_variant_get(value, path, "string")


def number(value: Column, path: str) -> Column:
    """Extract the JSON number at ``path``. Numeric strings and booleans yield null."""
    is_number = json_type(extract_value(value, path)) == "number"
    return F.when(is_number, F.try_variant_get(value, path, "double"))


def date(value: Column, path: str) -> Column:
    """Parse the ``YYYY-MM-DD`` date at ``path``; null if invalid."""
    return _null_unless_matches(text(value, path), _DATE_PATTERN).try_cast("date")


def extract_timestamp(value: Column, path: str = "$") -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss`` plus ``Z`` or a UTC offset at ``path``; null if invalid."""
    return _null_unless_matches(text(value, path), _TIMESTAMP_PATTERN).try_cast(
        "timestamp"
    )


def _map_lookup(mapping: dict[str, str], key: Column) -> Column:
    literals = (F.lit(item) for entry in mapping.items() for item in entry)
    return F.try_element_at(F.create_map(*literals), key)


def _null_unless_matches(value: Column, pattern: str) -> Column:
    return F.when(value.rlike(rf"\A{pattern}\z"), value)
