"""Extract payloads from feed responses and validate them into readings or rejection reasons.

JSON parsing is strict, except that duplicate keys resolve to the last value and trailing text
after the object is ignored. Field names are case-sensitive.

Nearly all documents match the expected schema. A fast parse reads only the required fields, at
about half the cost of building a variant. It cannot diagnose the remaining documents, so only
those fall back to a full parse.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeflow.functions import json_values
from hazeflow.functions.aqi import parse_aqi
from hazeflow.functions.binary import bytes_to_text
from hazeflow.operators.barrier import with_computed_once
from hazeflow.sources.tables import POSITION_COLUMNS, POSITION_SCHEMA

# Poll outcomes.
FETCH_FAILED = "fetch_failed"
NO_DATA = "no_data"
PUBLISHED = "published"

# Payload rejection reasons, in order of precedence.
NOT_OBJECT = "not_object"
MISSING_CITY = "missing_city"
MISSING_AQI = "missing_aqi"
BAD_AQI = "bad_aqi"
REJECT_REASONS = (NOT_OBJECT, MISSING_CITY, MISSING_AQI, BAD_AQI)

REJECT_SCHEMA = f"{POSITION_SCHEMA}, payload string, reason string"

_STRING_OPENING_WITH_BRACE = r'"(?:\{|\\u007[bB])'
_CORRUPT_RECORD_COLUMN = "_misfit"

# Match a number that may overflow a double, and the next one outside strings with its prefix.
_HUGE_NUMBER_PATTERN = r"-?[\d.]++[eE]\+?\d{3,}+"
_NEXT_HUGE_NUMBER_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|(?!{_HUGE_NUMBER_PATTERN})[^"])*+)({_HUGE_NUMBER_PATTERN})'
_HUGE_NUMBER_MARKER = "number-6f1c0b7e:"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def is_failed_poll() -> Column:
    """Check whether a response has an error or no body. A failed request's body is ignored."""
    return F.col("error_text").isNotNull() | F.col("body").isNull()


def unwrap_responses(responses: DataFrame) -> DataFrame:
    """Replace each response's body with its ``outcome`` and ``payload``.

    The payload is the body's entire ``data`` field as compact JSON text, regardless of type. It is
    null unless the outcome is 'published'.
    """
    # The fast parse unquotes strings, so use its result only for objects, and only if no string
    # in the body could be mistaken for one.
    fast_parsed = _with_fast_parse(responses, _successful_body(), {"data": "string"})
    is_object = _get_fast_parse_field("data").startswith("{") & ~F.col("body").rlike(
        _STRING_OPENING_WITH_BRACE
    )
    payload = F.when(is_object, _get_fast_parse_field("data")).otherwise(
        _extract_data_json(_successful_body())
    )
    unwrapped = _with_parsed(fast_parsed, "payload", payload).withColumn(
        "payload", _extract_data_json_with_huge_numbers()
    )
    outcome = _classify_outcome(has_data=F.col("payload").isNotNull())
    return unwrapped.withColumn("outcome", outcome).drop("body", "_quick")


def filter_published(unwrapped: DataFrame) -> DataFrame:
    """Keep the unwrapped responses that have a payload."""
    return unwrapped.filter(F.col("outcome") == PUBLISHED)


def validate_records(raw_records: DataFrame, **extras: str) -> DataFrame:
    """Add ``city`` and ``aqi`` to each raw record, plus ``reason`` and ``payload`` if rejected.

    A rejected record retains its city or AQI if either could be parsed. Each entry in ``extras``
    adds the field at a dotted path, such as ``city.geo``, as a variant column.
    """
    validated = _validate_payload(raw_records, _record_text(), root=[], extras=extras)
    payload = F.when(F.col("reason").isNotNull(), bytes_to_text(F.col("record_value")))
    return validated.withColumn("payload", payload).drop("_full")


def validate_responses(responses: DataFrame, **extras: str) -> DataFrame:
    """Unwrap and validate responses in one step. Unpublished responses have a null ``reason``."""
    validated = _validate_payload(
        responses, _successful_body(), root=["data"], extras=extras
    )
    is_rejected = ~is_reading() & F.col("_full").isNotNull()
    result_columns = {
        "outcome": _classify_outcome(has_data=is_reading() | is_rejected),
        "reason": F.when(is_rejected, F.col("reason")),
        "payload": F.when(is_rejected, F.to_json("_full")),
    }
    return validated.withColumns(result_columns).drop("body", "_full")


def with_document(raw_records: DataFrame) -> DataFrame:
    """Add the full payload as the variant column ``document``, or null if it is malformed."""
    document = F.from_json(_record_text(), "variant", _STRICT_JSON_OPTIONS)
    return _with_parsed(raw_records, "document", document)


def is_reading() -> Column:
    """Check whether a row has both a city and an AQI."""
    return F.col("city").isNotNull() & F.col("aqi").isNotNull()


def select_readings(validated: DataFrame) -> DataFrame:
    """Select readings from validated rows, with their log position and publication time."""
    return validated.filter(is_reading()).select(*POSITION_COLUMNS, "city", "aqi")


def select_rejects(validated: DataFrame) -> DataFrame:
    """Select rejected payloads and their rejection reasons from validated rows."""
    return validated.filter(F.col("reason").isNotNull()).select(
        *POSITION_COLUMNS, "payload", "reason"
    )


def select_validation_results(validated: DataFrame) -> DataFrame:
    """Select only the columns needed by :func:`select_readings` and :func:`select_rejects`.

    The result is small enough to cache.
    """
    return validated.select(*POSITION_COLUMNS, "city", "aqi", "reason", "payload")


def reason_counts() -> list[Column]:
    """Return one ``n_<reason>`` count aggregate per rejection reason."""
    return [
        F.count_if(F.col("reason") == reason).alias(f"n_{reason}")
        for reason in REJECT_REASONS
    ]


def _validate_payload(
    df: DataFrame, document: Column, root: Sequence[str], extras: dict[str, str]
) -> DataFrame:
    """Validate the payload at ``root``.

    If the fast parse finds no reading, ``_full`` holds the fully parsed payload.
    """

    def qualify_path(path: str) -> str:
        return ".".join([*root, path])

    field_types = {
        "city.name": "string",
        "aqi": "string",
        **dict.fromkeys(extras.values(), "variant"),
    }
    fast_parsed = _with_fast_parse(
        df, document, {qualify_path(path): field_types[path] for path in field_types}
    ).select(
        *df.columns,
        _get_fast_parse_field(qualify_path("city.name")).alias("city"),
        parse_aqi(_get_fast_parse_field(qualify_path("aqi"))).alias("aqi"),
        *(
            _get_fast_parse_field(qualify_path(path)).alias(name)
            for name, path in extras.items()
        ),
    )

    parsed = F.try_parse_json(F.when(~is_reading(), document))
    full_payload = F.col("_full")
    aqi_text = json_values.text(full_payload, "$.aqi")
    fallback_columns = {
        "city": json_values.text(full_payload, "$.city.name"),
        "aqi": parse_aqi(aqi_text),
        **{
            name: json_values.extract_value(full_payload, f"$.{path}")
            for name, path in extras.items()
        },
    }
    reason = (
        F.when(is_reading(), None)
        .when(json_values.extract_map(full_payload).isNull(), NOT_OBJECT)
        .when(F.col("city").isNull(), MISSING_CITY)
        .when(aqi_text.isNull(), MISSING_AQI)
        .otherwise(BAD_AQI)
    )
    return (
        _with_parsed(
            fast_parsed,
            "_full",
            json_values.extract_value(parsed, ".".join(["$", *root])),
        )
        .withColumns(
            {name: F.coalesce(name, value) for name, value in fallback_columns.items()}
        )
        .withColumn("reason", reason)
    )


def _extract_data_json(body: Column) -> Column:
    return F.to_json(json_values.extract_value(F.try_parse_json(body), "$.data"))


def _extract_data_json_with_huge_numbers() -> Column:
    """Round-trip numbers like 1e999 as marked strings, as Spark serializes them as "Infinity"."""
    marked = F.regexp_replace(
        _successful_body(), _NEXT_HUGE_NUMBER_PATTERN, f'$1"{_HUGE_NUMBER_MARKER}$2"'
    )
    restored = F.regexp_replace(
        _extract_data_json(marked), f'"{_HUGE_NUMBER_MARKER}([^"]*)"', "$1"
    )
    return F.when(F.col("payload").contains('Infinity"'), restored).otherwise(
        F.col("payload")
    )


def _successful_body() -> Column:
    return F.when(~is_failed_poll(), F.col("body"))


def _record_text() -> Column:
    """Cast the record value to a string. The parsers replace invalid UTF-8, so a cast is enough."""
    return F.col("record_value").cast("string")


def _classify_outcome(has_data: Column) -> Column:
    return (
        F.when(is_failed_poll(), FETCH_FAILED)
        .when(has_data, PUBLISHED)
        .otherwise(NO_DATA)
    )


def _with_fast_parse(
    df: DataFrame, document: Column, field_types: dict[str, str]
) -> DataFrame:
    """Parse fields at dotted paths as the given SQL types, for :func:`_get_fast_parse_field`."""
    schema = _build_struct_ddl({**field_types, _CORRUPT_RECORD_COLUMN: "string"})
    return _with_parsed(
        df, "_quick", F.from_json(document, schema, _STRICT_JSON_OPTIONS)
    )


def _get_fast_parse_field(path: str) -> Column:
    """Return a field from the fast parse, or null on malformed JSON or a schema mismatch."""
    return F.when(
        F.col("_quick")[_CORRUPT_RECORD_COLUMN].isNull(), F.col(f"_quick.{path}")
    )


def _build_struct_ddl(field_types: dict[str, str]) -> str:
    """Build a nested struct DDL string from a mapping of dotted paths to SQL types."""
    types_by_parent: dict[str, dict[str, str]] = {}
    for path, sql_type in field_types.items():
        name, _, subpath = path.partition(".")
        types_by_parent.setdefault(name, {})[subpath] = sql_type
    fields = (
        f"`{name}`: {children.get('') or _build_struct_ddl(children)}"
        for name, children in types_by_parent.items()
    )
    return f"struct<{', '.join(fields)}>"


def _with_parsed(df: DataFrame, name: str, parse_expr: Column) -> DataFrame:
    # Spark rejects variants with duplicate keys by default. This setting is session-wide.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return with_computed_once(df, name, parse_expr)
