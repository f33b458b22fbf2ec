"""Small test corpora. All text is synthetic."""

import random

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "chunk kept key document score size fingerprint component_id length piece statistics taken "
    "held_out quality shard host _stripe _text"
).split()

_SYLLABLES = {
    "en": "th er an ing on re ed the ly st".split(),
    "de": "sch ung ein keit ber ü ge ch tz pf".split(),
    "fr": "eau ment é oi que è ier ou le ç".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate deterministic text from synthetic words, with a few sentences per line."""
    rng = random.Random(f"{seed} {lang}")
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=num_words)
    text = "".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4))) + sep
        for sep in separators
    )
    return text.rstrip(" ,.\n") + "."


def documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    rows_with_defaults = [
        (*row, "en", "web")[:4] if len(row) == 2 else (*row, "web")[:4] for row in rows
    ]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in rows_with_defaults
    ]
    return spark.createDataFrame(rows_with_length, DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    nested_expr = "map('at', array(timestamp_seconds(1))) AS `odd name.x`"
    return df.selectExpr(
        "*", nested_expr, *(f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_rows():
    """Return rows covering nulls in each column, empty and long text, and duplicate rows and IDs."""
    return [
        (1, generate_text(1, 120), "en", "web"),
        (1, generate_text(1, 120), "en", "web"),
        (2, generate_text(2, 80, "de"), "de", None),
        (2, generate_text(3, 90, "fr"), "fr", "books"),
        (3, None, None, None),
        (4, "", "en", ""),
        (5, " \t\n", None, "web"),
        (6, "12 345 !?", "en", "web"),
        (7, generate_text(4, 250_000), "en", "books"),
        (-8, "Ωμέγα 東京 😀\x00 x y", None, "Ωeb"),
        (None, generate_text(5, 70), "en", "web"),
    ]
