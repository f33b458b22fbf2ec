"""Document-level features that separate prose from junk in any whitespace-delimited language."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from hazeflow.llm.batches import split_at_word_boundaries

# To stabilize variance, sizes get a log transform and ratios an arcsine square root transform.
SIZE_FEATURES = ("words", "word_length", "words_per_line")
RATIO_FEATURES = (
    "upper_case_letters",
    "digits",
    "symbols",
    "punctuation",
    "short_words",
    "commonest_word",
    "repeated_words",
    "repeated_word_pairs",
    "repeated_lines",
    "unfinished_lines",
)

# Smoothing terms added to the denominators, so very short texts do not get extreme ratios.
_PSEUDO_COUNTS = {"letters": 10, "characters": 10, "words": 3, "lines": 3}

_WHITESPACE = list(b" \t\n\v\f\r")
_PUNCTUATION = list(b".,;:?'\"()-")
_UPPER_CASE = list(range(ord("A"), ord("Z") + 1))
_DIGITS = list(b"0123456789")
# Each non-ASCII character counts as one letter, identified by its UTF-8 leading byte.
_OTHER_LETTERS = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]
_SENTENCE_TERMINATORS = (b".", b"!", b"?", b'"')


def text_statistics(text: Column | str) -> Column:
    """Return ``SIZE_FEATURES`` and ``RATIO_FEATURES`` as an array, treating null text as empty."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        rows = [compute_statistics(text.as_py() or b"") for text in texts]
        return pa.array(rows, pa.list_(pa.float64()))

    text = F.col(text) if isinstance(text, str) else text
    return F.arrow_udf(compute_batch, ArrayType(DoubleType()))(text.cast("binary"))


def compute_statistics(text: bytes) -> np.ndarray:
    """Compute the feature vector of UTF-8 ``text``. Repeats are counted within each 1 MB chunk."""
    n = Counter()
    for chunk in split_at_word_boundaries(text):
        n.update(_compute_counts(chunk))
    symbols = n["characters"] - n["letters"] - n["digits"] - n["punctuation"]
    sizes = [
        n["words"],
        n["characters"] / max(n["words"], 1),
        n["words"] / max(n["lines"], 1),
    ]
    letters, characters, words, lines = (
        n[unit] + smoothing for unit, smoothing in _PSEUDO_COUNTS.items()
    )
    ratios = [
        n["upper_case"] / letters,
        n["digits"] / characters,
        symbols / characters,
        n["punctuation"] / characters,
        n["short_words"] / words,
        n["commonest_word"] / words,
        n["repeated_words"] / words,
        n["repeated_word_pairs"] / words,
        n["repeated_lines"] / lines,
        n["unfinished_lines"] / lines,
    ]
    return np.concatenate([np.log1p(sizes), np.arcsin(np.sqrt(ratios))])


def _compute_counts(text: bytes) -> dict[str, int]:
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256).tolist()
    words = text.split()
    word_counts = Counter(words)
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]

    def count_bytes(byte_values: list[int]) -> int:
        return sum(map(byte_counts.__getitem__, byte_values))

    return {
        "characters": len(text)
        - count_bytes(_WHITESPACE)
        - sum(byte_counts[0x80:0xC0]),
        "letters": count_bytes(_UPPER_CASE) + count_bytes(_OTHER_LETTERS),
        "upper_case": count_bytes(_UPPER_CASE),
        "digits": count_bytes(_DIGITS),
        "punctuation": count_bytes(_PUNCTUATION),
        "words": len(words),
        "short_words": sum(
            count for word, count in word_counts.items() if len(word) <= 3
        ),
        "commonest_word": max(word_counts.values(), default=0),
        "repeated_words": len(words) - len(word_counts),
        "repeated_word_pairs": len(words[1:]) - len(set(zip(words, words[1:]))),
        "lines": len(lines),
        "repeated_lines": len(lines) - len(set(lines)),
        "unfinished_lines": sum(
            not line.endswith(_SENTENCE_TERMINATORS) for line in lines
        ),
    }
