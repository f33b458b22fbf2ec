"""Fingerprint documents by paragraph and use the fingerprints to compare versions.

A paragraph is a non-blank line with surrounding whitespace stripped. A fingerprint is a
Base64-encoded sketch of the set of XXH64 paragraph digests, so order and duplicates are ignored.
Null texts are treated as empty. ``likeness`` is the Jaccard similarity of the two paragraph sets,
or 1 if both are empty.

For a text without line breaks, a single typo drops the similarity to 0. With ``sentences``,
sentence digests are added to the same sketch and count towards the similarity. Differences are
still reported as paragraphs, but each needs more cells to decode.
"""

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hazeflow.llm.fingerprints.sketch import (
    CELL_DTYPE,
    NUM_SUBTABLES,
    Entries,
    peel_difference,
    count_digests,
    build_sketches,
)

# Three subtables of eight cells can recover about a dozen differing paragraphs.
DEFAULT_SKETCH_WIDTH = 8

COMPARISON_SCHEMA = (
    "old_fingerprint string, new_fingerprint string, removed array<bigint>, added array<bigint>, "
    "likeness double, cells int"
)

_CELLS_PER_BATCH = 1 << 20

# Sentence digests are always below this value; only one in four billion paragraph digests is.
_SENTENCE_DIGEST_OFFSET = 1 << 32
_SENTENCE_TERMINATORS = (b". ", b"! ", b"? ", "。".encode())


def fingerprint(
    text: Column, width: int = DEFAULT_SKETCH_WIDTH, sentences: bool = False
) -> Column:
    """Compute the fingerprint of a whole text. Equal texts have equal fingerprints."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return _encode_sketches(
            build_sketches(_build_entries(texts, sentences), len(texts), width)
        )

    return F.arrow_udf(fingerprint_batch, "string")(text.cast("binary"))


def compare_fingerprints(
    old: Column, new: Column, width: int = DEFAULT_SKETCH_WIDTH
) -> Column:
    """Compare two stored fingerprints without their texts, as a ``COMPARISON_SCHEMA`` struct.

    Return null if either is null or does not match ``width``, or if too many paragraphs differ.
    """

    def compare_batch(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        (old_sketches, has_old), (new_sketches, has_new) = _decode_sketches(
            old_batch, width
        ), _decode_sketches(new_batch, width)
        diff, is_complete = peel_difference(new_sketches, old_sketches)
        widths = np.where(is_complete & has_old & has_new, width, 0)
        return _build_comparisons(old_sketches, new_sketches, diff, widths)

    sketches = (F.try_to_binary(encoded, F.lit("base64")) for encoded in (old, new))
    return F.arrow_udf(compare_batch, COMPARISON_SCHEMA)(*sketches)


def compare_versions(
    old: Column, new: Column, width: int = DEFAULT_SKETCH_WIDTH, sentences: bool = False
) -> Column:
    """Compare two texts and return a non-null ``COMPARISON_SCHEMA`` struct.

    If the sketches are too small to decode the difference, both are rebuilt at double the width
    until decoding succeeds. ``cells`` reports the final sketch size.
    """

    def compare_batch(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        versions = _build_entries(old_batch, sentences), _build_entries(
            new_batch, sentences
        )
        diffs, widths, current_width = [], np.zeros(len(old_batch), np.int64), width
        while len(pending := np.flatnonzero(widths == 0)):
            for pairs in _batch_pairs(pending, current_width):
                selected = (version.of_owners(pairs) for version in versions)
                old_sketches, new_sketches = (
                    build_sketches(entries, len(pairs), current_width)
                    for entries in selected
                )
                entries, is_complete = peel_difference(new_sketches, old_sketches)
                diffs.append(entries._replace(owner=pairs[entries.owner]))
                widths[pairs[is_complete]] = current_width
            current_width *= 2
        old_sketches, new_sketches = (
            build_sketches(version, len(old_batch), width) for version in versions
        )
        return _build_comparisons(
            old_sketches, new_sketches, Entries.joined(diffs), widths
        )

    return F.arrow_udf(compare_batch, COMPARISON_SCHEMA)(
        old.cast("binary"), new.cast("binary")
    )


def paragraph_digests(text: bytes) -> set[int]:
    """Return the paragraph digests, equal to Spark's ``xxhash64`` interpreted as unsigned."""
    return {
        xxh64_intdigest(line, 42)
        for line in map(bytes.strip, text.splitlines())
        if line
    }


def _paragraph_and_sentence_digests(text: bytes) -> set[int]:
    segmented_text = text
    for terminator in _SENTENCE_TERMINATORS:
        segmented_text = segmented_text.replace(terminator, terminator + b"\n")
    sentence_digests = {
        digest % _SENTENCE_DIGEST_OFFSET for digest in paragraph_digests(segmented_text)
    }
    return sentence_digests | paragraph_digests(text)


def _build_entries(texts: pa.Array, sentences: bool) -> Entries:
    digest_fn = _paragraph_and_sentence_digests if sentences else paragraph_digests
    digest_sets = [
        np.fromiter(digest_fn(text.as_py() or b""), np.uint64) for text in texts
    ]
    owners = np.repeat(
        np.arange(len(digest_sets)), [len(digests) for digests in digest_sets]
    )
    return Entries(owners, np.concatenate(digest_sets), np.ones(len(owners), np.int32))


def _batch_pairs(pairs: np.ndarray, width: int) -> Iterator[np.ndarray]:
    batch_size = max(_CELLS_PER_BATCH // (NUM_SUBTABLES * width), 1)
    return (
        pairs[start : start + batch_size] for start in range(0, len(pairs), batch_size)
    )


def _build_comparisons(
    old: np.ndarray, new: np.ndarray, diff: Entries, widths: np.ndarray
) -> pa.Array:
    """Build ``COMPARISON_SCHEMA`` structs, with nulls where ``widths`` is zero."""
    diff = diff.distinct()
    digest_lists = {}
    counts = {}
    for name, sign in (("removed", -1), ("added", 1)):
        changes = diff.take(diff.sign == sign)
        counts[name] = np.bincount(changes.owner, minlength=len(old))
        changes = changes.take(changes.digest >= _SENTENCE_DIGEST_OFFSET)
        offsets = np.searchsorted(changes.owner, np.arange(len(old) + 1)).astype(
            np.int32
        )
        digest_lists[name] = pa.ListArray.from_arrays(
            offsets, changes.digest.view(np.int64)
        )
    intersection_size = count_digests(old) - counts["removed"]
    union_size = count_digests(old) + counts["added"]
    fields = {
        "old_fingerprint": _encode_sketches(old),
        "new_fingerprint": _encode_sketches(new),
        **digest_lists,
        "likeness": np.divide(
            intersection_size, union_size, out=np.ones(len(old)), where=union_size > 0
        ),
        "cells": (NUM_SUBTABLES * widths).astype(np.int32),
    }
    return pa.StructArray.from_arrays(
        fields.values(), list(fields), mask=pa.array(widths == 0)
    )


def _encode_sketches(sketches: np.ndarray) -> pa.Array:
    return pa.array(
        [base64.b64encode(row) for row in sketches.view(np.uint8)], pa.string()
    )


def _decode_sketches(
    fingerprints: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sketches and a validity mask. Null or wrong-sized inputs become empty sketches."""
    empty_sketch = bytes(NUM_SUBTABLES * width * CELL_DTYPE.itemsize)
    raw_values = [value or b"" for value in fingerprints.to_pylist()]
    valid_mask = np.array([len(value) == len(empty_sketch) for value in raw_values])
    data = b"".join(
        value if is_valid else empty_sketch
        for value, is_valid in zip(raw_values, valid_mask)
    )
    return np.frombuffer(data, CELL_DTYPE).reshape(len(raw_values), -1), valid_mask
