"""Sketch decoding identifies exactly the paragraphs that differ between two versions."""

import pytest
from pyspark.sql import functions as F

from hazeflow.llm.fingerprints.versions import (
    compare_fingerprints,
    compare_versions,
    fingerprint,
    paragraph_digests,
)
from tests.llm.documents import make_edge_case_rows, with_conflicting_columns

OLD, NEW = "old", "new"


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def make_pairs_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "old string, new string")
    )


def test_compare_versions_grows_sketches_to_recover_any_diff(spark):
    rows = [
        (make_paragraphs(range(n)), make_paragraphs(range(n // 3, n + k)))
        for n in range(70)
        for k in (0, 9)
    ]
    rows += [
        (a[1], b[1])
        for a in make_edge_case_rows()[2:]
        for b in make_edge_case_rows()[3:7]
    ]
    rows += [
        (make_paragraphs(range(50_000)), make_paragraphs(range(stop)))
        for stop in (49_998, 10)
    ]
    actual = (
        make_pairs_df(spark, rows)
        .select(compare_versions(F.col(OLD), F.col(NEW)))
        .collect()
    )
    for texts, (result,) in zip(rows, actual, strict=True):
        old, new = (paragraph_digests((text or "").encode()) for text in texts)
        assert sorted(digest % 2**64 for digest in result.removed) == sorted(old - new)
        assert sorted(digest % 2**64 for digest in result.added) == sorted(new - old)
        assert result.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (result.old_fingerprint == result.new_fingerprint) == (old == new)
    assert actual[-2][0].cells == 24 and 50_000 < actual[-1][0].cells < 200_000


def test_stored_fingerprints_recover_small_diffs(spark):
    rows = [
        (make_paragraphs(range(900)), make_paragraphs(range(1, stop)))
        for stop in (901, 400)
    ]
    fingerprints_df = make_pairs_df(spark, rows).select(
        *(fingerprint(F.col(c)).alias(c) for c in (OLD, NEW))
    )
    stored = fingerprints_df.collect()
    stored += [(None, stored[0].new), ("AAAA", "not Base64!")]
    result_df = make_pairs_df(spark, stored).select(
        compare_fingerprints(F.col(OLD), F.col(NEW)).alias("change"),
        F.xxhash64(F.lit("paragraph 0")).alias("gone"),
        F.xxhash64(F.lit("paragraph 900")).alias("come"),
    )
    small_edit, *undecodable_rows = result_df.collect()
    assert (small_edit.change.removed, small_edit.change.added) == (
        [small_edit.gone],
        [small_edit.come],
    )
    assert small_edit.change.likeness == pytest.approx(899 / 901)
    assert [row.change for row in undecodable_rows] == [None] * 3


def test_sentence_mode_refines_similarity_and_preserves_paragraph_diff(spark):
    text = " ".join(f"Sentence {number}." for number in range(100))
    rows = [
        (text, text.replace("50", "5O")),
        (None, ""),
        (make_paragraphs(range(40)), make_paragraphs(range(9, 60))),
    ]
    old, new = F.col(OLD), F.col(NEW)
    fingerprint_diff_col = compare_fingerprints(
        *(fingerprint(version, sentences=True) for version in (old, new))
    )
    diff_cols = (
        compare_versions(old, new),
        compare_versions(old, new, sentences=True),
        fingerprint_diff_col,
    )
    actual = make_pairs_df(spark, rows).select(*diff_cols).collect()
    for paragraph_diff, sentence_diff, _ in actual:
        assert (sentence_diff.removed, sentence_diff.added) == (
            paragraph_diff.removed,
            paragraph_diff.added,
        )
    paragraph_diff, sentence_diff, fingerprint_diff = actual[0]
    assert (paragraph_diff.likeness, sentence_diff.likeness) == (
        0,
        pytest.approx(99 / 103),
    )
    assert fingerprint_diff == sentence_diff


def test_fingerprint_ignores_order_duplicates_and_blank_lines(spark):
    rows = [("a b\nc", "  c\r\n\na b\nc"), (None, " \n")]
    result_df = make_pairs_df(spark, rows).select(
        fingerprint(F.col(OLD)) == fingerprint(F.col(NEW))
    )
    assert result_df.collect() == [(True,), (True,)]


def test_empty_input_returns_no_rows(spark):
    assert (
        not make_pairs_df(spark, [])
        .select(compare_versions(F.col(OLD), F.col(NEW)))
        .collect()
    )
