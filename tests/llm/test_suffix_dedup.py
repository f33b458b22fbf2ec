"""Substring deduplication matches a brute-force sliding-window search."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hazeflow.llm import queries
from hazeflow.llm.corpus import read_corpus
from hazeflow.llm.suffix_dedup.burrows_wheeler import (
    build_lcp_array,
    build_suffix_array,
    compute_window_classes,
)
from hazeflow.llm.suffix_dedup.repeats import (
    remove_duplicate_spans,
    deduplicate_substrings,
)
from tests.llm.documents import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force(rows, length=50):
    """Yield the expected (doc_id, n_bytes, removed spans, remaining bytes) for each row."""
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    rank = {doc_id: float("inf") if doc_id is None else doc_id for doc_id, _ in texts}
    min_rank_by_window = {}
    for doc_id, text in sorted(texts, key=lambda row: rank[row[0]]):
        for start in range(len(text) - length + 1):
            min_rank_by_window.setdefault(text[start : start + length], rank[doc_id])
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if min_rank_by_window[text[start : start + length]] < rank[doc_id]:
                duplicate_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        yield doc_id, len(text), spans, bytes(
            b for b, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def removed(spark, rows, length=50, **settings):
    result_df = remove_duplicate_spans(
        with_conflicting_columns(documents(spark, rows)), length, **settings
    )
    return Counter(
        (
            row.doc_id,
            row.n_bytes,
            tuple(map(tuple, row.removed)),
            bytes(row.kept or b""),
        )
        for row in result_df.collect()
    )


def make_overlapping_rows():
    rng = random.Random(7)
    source = generate_text(0, 600, "fr")
    boilerplate = "all rights reserved by nobody at all"
    rows = []
    for doc_id in rng.sample(range(1000), 120):
        start = rng.randrange(len(source))
        passage = source[start : start + rng.choice([20, 42, 45, 48, 60, 300])]
        parts = [
            generate_text(doc_id, 8),
            passage,
            rng.choice("abc") * rng.randrange(12),
            boilerplate,
        ]
        rows.append(
            (doc_id, "".join(parts) + rng.choice(["ab", "a"]) * rng.randrange(90))
        )
    return rows


@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 9))
def test_suffix_array_and_capped_lcp_array_match_brute_force(values, limit):
    symbols = [*values, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    suffix_array = build_suffix_array(np.array(symbols, np.uint16))
    assert suffix_array.tolist() == expected

    def compute_lcp(a, b):
        return next(
            n for n, (x, y) in enumerate(zip(symbols[a:], symbols[b:])) if x != y
        )

    lcp_array = build_lcp_array(np.array(symbols, np.uint16)[suffix_array - 1], limit)
    assert lcp_array[1:].tolist() == [
        min(compute_lcp(*p), limit) for p in zip(expected, expected[1:])
    ]


def test_sorts_blocks_too_large_for_packed_keys():
    half = np.random.default_rng(1).integers(0, 256, 1_100_000, np.uint8)
    classes = compute_window_classes(np.tile(half, 2), 50)
    assert (classes[: len(half) - 49] == classes[len(half) : -49]).all()
    assert len(np.unique(classes)) == len(half) + 49


def test_removes_only_duplicates_of_at_least_50_bytes(spark):
    passage = generate_text(9, 40)[:50]
    rows = [
        (1, f"<{passage}>"),
        (2, f"[{passage}]"),
        (3, f"({passage[:49]})"),
        (0, passage[:25]),
    ]
    spans = {doc_id: spans for doc_id, _, spans, _ in removed(spark, rows)}
    assert spans == {0: (), 1: (), 2: ((1, 51),), 3: ()}


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"hot_segments": 3},
        {"chunk_bytes": 600},
        {"chunk_bytes": 900, "hot_segments": 0},
        {"chunk_bytes": 900, "hot_segments": 30, "most_parcels": 4},
    ],
)
def test_result_is_independent_of_chunking_and_skew_settings(spark, settings):
    rows = make_overlapping_rows()
    assert removed(spark, rows, **settings) == Counter(brute_force(rows))


@pytest.mark.parametrize("length", [1, 7, 131])
def test_supports_custom_minimum_length(spark, length):
    rows = make_overlapping_rows()
    assert removed(spark, rows, length, hot_segments=20) == Counter(
        brute_force(rows, length)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *make_edge_case_rows(),
        (9, generate_text(4, 250_000)[1000:]),
        (10, generate_text(5, 70)),
    ]
    assert removed(spark, rows) == Counter(brute_force(rows))
    assert not removed(spark, [])


def test_deduplication_returns_valid_utf8_and_preserves_columns(spark):
    passage = generate_text(9, 40)
    rows = [
        (1, f"é{passage}é"),
        (2, f"x©{passage}èy"),
        (3, f" {passage}\n"),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = deduplicate_substrings(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    actual = {
        row.doc_id: (row.text, row.n_chars, row.kept)
        for row in deduplicated_df.collect()
    }
    assert actual == {
        1: (rows[0][1], len(passage) + 2, "extra"),
        2: ("xy", 2, "extra"),
        4: (None, None, "extra"),
        5: ("", 0, "extra"),
    }


def test_query_matches_brute_force_and_scans_input_once(spark, sample_dir):
    rows = read_corpus(spark, sample_dir, "documents").collect()
    expected = {
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force(rows)
    }
    result_df = queries.repeated_passages(spark, sample_dir)
    assert set(map(tuple, result_df.collect())) == expected
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1
