"""SimHash fingerprints and near-duplicate groups match a brute-force all-pairs comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from hazeflow.llm import queries
from hazeflow.llm.corpus import WORD_PATTERN, read_corpus
from hazeflow.llm.simhash import near_duplicates as module
from hazeflow.llm.simhash.bit_sliced import find_component_roots
from hazeflow.llm.simhash.near_duplicates import (
    build_fingerprint_edges,
    find_near_duplicates,
    without_near_duplicates,
)
from tests.llm.documents import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_simhash(text):
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_pairs_within_radius(values, radius):
    values = np.array(sorted(set(values)), np.uint64)
    a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values) <= radius)
    return zip(values[a].tolist(), values[b].tolist())


def find_connected_components(values, edges):
    """Map each value to the smallest value in its connected component."""
    roots = {value: value for value in values}
    edges = list(edges)
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if roots[a] != roots[b]:
                roots[a] = roots[b] = min(roots[a], roots[b])
                changed = True
    return roots


def brute_force_dedup(rows):
    fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    values = [value for _, value in fingerprints]
    roots = find_connected_components(values, find_pairs_within_radius(values, 3))
    min_doc_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        min_doc_ids.setdefault(roots[value], doc_id)
    return Counter(
        (doc_id, f"{value:016x}", min_doc_ids.get(roots[value]))
        for doc_id, value in fingerprints
    )


def generate_clustered_fingerprints(count):
    """Generate dense clusters and long chains by flipping a few bits of earlier fingerprints."""
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(5)]
    while len(set(values)) < count:
        flipped_bits = rng.sample(range(64), rng.randint(1, 6))
        values.append(
            rng.choice(values[-40:] + values[:5])
            ^ sum(1 << bit for bit in flipped_bits)
        )
    return sorted(set(values))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 5, 8])
def test_bit_sliced_components_match_brute_force_within_each_group(radius):
    values = generate_clustered_fingerprints(700)
    groups = np.repeat(np.arange(6), [1, 2, 61, 64, 130, 442])
    roots = find_component_roots(np.array(values, np.uint64), groups, radius)
    group_by_value = dict(zip(values, groups))
    edges = [
        (a, b)
        for a, b in find_pairs_within_radius(values, radius)
        if group_by_value[a] == group_by_value[b]
    ]
    assert {
        value: values[root] for value, root in zip(values, roots)
    } == find_connected_components(values, edges)


@pytest.mark.parametrize(
    ("part_size", "corpus_size"), [(8192, 600), (7, 600), (50, 10**12)]
)
def test_components_are_independent_of_tile_size_and_hash_table_count(
    spark, monkeypatch, part_size, corpus_size
):
    masks = module._masks(corpus_size, 3)
    assert len(masks) == (4 if corpus_size == 600 else 20)
    monkeypatch.setattr(module, "_masks", lambda count, radius: masks)
    values = generate_clustered_fingerprints(600)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame([(value,) for value in signed], "fingerprint bigint")
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in build_fingerprint_edges(rows, 3, part_size).collect()
    ]
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_pairs_within_radius(values, 3)
    )


def test_handles_edge_case_rows_exact_duplicates_and_empty_input(spark):
    text = generate_text(11, 3000)
    rows = [
        *make_edge_case_rows(),
        (20, text.upper()),
        (21, text + " more"),
        (22, "One  two"),
        (23, "É é"),
    ]
    rows += [(doc_id, text) for doc_id in range(30, 70)]
    actual = find_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_dedup(rows)
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_deduplication_keeps_one_row_per_group(spark):
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (0, generate_text(1, 120).upper())])
    )
    deduplicated_df = without_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [0, 2, 2, 3, 6, 7, -8, None]
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_corpus(spark, sample_dir, "documents").collect()
    actual = queries.near_duplicate_groups(spark, sample_dir).collect()
    assert Counter(map(tuple, actual)) == brute_force_dedup(rows)
