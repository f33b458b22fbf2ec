"""Token chunks match the tokenizer's output, and packed sequences are valid and nearly full."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hazeflow.llm import queries
from hazeflow.llm.corpus import read_corpus
from hazeflow.llm.packing.patterns import (
    SubsetSumIndex,
    best_fit_decreasing,
    plan_sequences,
)
from hazeflow.llm.packing.sequences import assemble_sequences, pack
from hazeflow.llm.packing.tokens import TOKENIZER_FILE, tokenize_into_pieces
from tests.llm.documents import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Synthetic texts that could break word-by-word tokenization.
EDGE_CASE_TEXTS = [
    "it's ' s 'S 'LL d'<|endoftext|>x <|ENDOFTEXT|> <|start oftext|>",
    "e \u0301 e\u0301 J\u030c ΟΔΟΣ ΟΔΟΣ. İstanbul ẞ",
    "a\u00a0b\u2003c\x1cd\x85e\r\nf\x0bg \u00a0 12,5% \u200b",
    "x" * 3000,
]


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(rows, capacity, name=TOKENIZER_FILE):
    texts = [row[1] or "" for row in rows]
    encodings = Tokenizer.from_file(tokenizer_path(name)).encode_batch(
        texts, False, False
    )
    for row, encoding in zip(rows, encodings):
        token_ids = np.array([*encoding.ids, 1], "<u4")
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield row[0], chunk_index, start, len(chunk), chunk.tobytes()


def count_valid_sequences(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def count_sequences(patterns):
    return sum(pattern.sequences for pattern in patterns)


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 30))
def test_subset_sum_index_finds_smallest_complement_if_one_exists(lengths, gap):
    index = SubsetSumIndex(Counter([*lengths, 4, 4, 9]), 30)
    index.add(4, -2)
    index.add(9, -1)
    sizes = [
        n
        for n in range(4)
        if any(sum(subset) == gap for subset in combinations(lengths, n))
    ]
    actual = index.complement(gap)
    if sizes:
        assert (len(actual), sum(actual)) == (sizes[0], gap) and Counter(
            actual
        ) <= Counter(lengths)
    else:
        assert actual is None


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**12)))
def test_plan_packs_each_chunk_exactly_once(counts):
    packed_counts = Counter()
    for num_sequences, contents in plan_sequences(counts, 40):
        assert (
            num_sequences > 0
            and sum(length * count for length, count in contents) <= 40
        )
        for length, count in contents:
            packed_counts[length] += num_sequences * count
    assert packed_counts == counts


def test_exact_complements_beat_best_fit_on_its_worst_case():
    counts = {51: 6000, 27: 6000, 26: 6000, 23: 12000}
    assert count_sequences(best_fit_decreasing(counts, 100)) == 11000
    assert count_sequences(plan_sequences(counts, 100)) == 9000


def test_plan_for_billions_of_chunks_is_compact_and_near_optimal():
    rng = random.Random(5)
    lengths = Counter(
        int(rng.lognormvariate(6.5, 1)) % 4096 + 1 for _ in range(200_000)
    )
    counts = {
        length: count * 100_000 + rng.randrange(100_000)
        for length, count in lengths.items()
    }
    patterns = plan_sequences(counts, 4096)
    assert len(patterns) < 3 * 4096
    assert count_sequences(patterns) * 4096 < 1.001 * sum(
        n * length for length, n in counts.items()
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_chunks_match_whole_text_tokenization(spark, name):
    rows = [
        *make_edge_case_rows(),
        *enumerate(EDGE_CASE_TEXTS, 20),
        (30, "a " * 4095),
        (31, "a " * 4096),
    ]
    chunks_df = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, rows)), tokenizer_path(name)
    )
    assert Counter(map(tuple, chunks_df.collect())) == Counter(
        reference_chunks(rows, 4096, name)
    )


def test_assembled_sequences_contain_each_chunk_at_its_offset(spark):
    rows = [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(1, 60)] + [
        (7, "same")
    ] * 90
    packed_df = pack(
        tokenize_into_pieces(documents(spark, [*rows, (None, None)]), capacity=64), 64
    )
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert count_valid_sequences(packed_rows, 64) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_pack_accepts_empty_input_and_rejects_invalid_chunk_lengths(spark):
    assert pack(tokenize_into_pieces(documents(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack(spark.createDataFrame([(5,), (9,), (None,)], "length bigint"), 8)


def test_query_matches_reference_with_near_optimal_sequence_count(spark, sample_dir):
    rows = read_corpus(spark, sample_dir, "documents").collect()
    packed_rows = queries.packed_sequences(spark, sample_dir).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in reference_chunks(rows, 4096)
    ]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert (
        count_valid_sequences(packed_rows, 4096)
        <= -(-sum(row.length for row in packed_rows) // 4096) + 1
    )
