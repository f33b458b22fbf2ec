"""Mixtures meet their weighted source targets, and the splitting tree samples without bias."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hazeflow.llm import queries
from hazeflow.llm.corpus import WORD_PATTERN, read_corpus
from hazeflow.llm.mixing.mixture import plan_mixture
from hazeflow.llm.mixing.splitting_tree import (
    assign_blocks_to_shards,
    sample_hypergeometric,
    permute_index,
)
from tests.llm.documents import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def count_words(text):
    return len(re.findall(WORD_PATTERN, text or ""))


def reference_targets(rows):
    """Return per-source word counts and targets, redistributing until no target exceeds its cap."""
    sizes = Counter()
    for row in rows:
        sizes[row.source] += count_words(row.text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / (
            sum(weights.values()) or 1
        )
        if not (
            capped := [
                s
                for s, weight in weights.items()
                if weight * words_per_weight > 3 * sizes[s]
            ]
        ):
            return sizes, targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(rows, usage):
    sizes, targets = reference_targets(rows)
    sources = {(row.doc_id, count_words(row.text)): row.source for row in rows}
    sampled_words = Counter()
    assert len(usage) == len(rows)
    for row in usage:
        source = sources[row.doc_id, row.size]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def make_skewed_rows():
    sources = (
        ["web"] * 150 + ["books"] * 30 + ["code"] * 4 + ["Wiki"] * 12 + [None] * 20
    )
    return [
        (n, generate_text(n, 5 + n % 37), "en", source)
        for n, source in enumerate(sources)
    ]


@pytest.mark.parametrize(
    ("population", "marked", "draws"), [(20, 7, 12), (9, 9, 4), (900, 3, 450)]
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, draws):
    params = (F.lit(number).cast("bigint") for number in (population, marked, draws))
    histogram = dict(
        spark.range(20_000)
        .groupBy(sample_hypergeometric(*params, "id"))
        .count()
        .collect()
    )
    for k in range(min(marked, draws) + 1):
        num_combinations = math.comb(marked, k) * math.comb(
            population - marked, draws - k
        )
        assert (
            abs(
                histogram.get(k, 0) / 20_000
                - num_combinations / math.comb(population, draws)
            )
            < 0.012
        )


def test_large_population_samples_have_expected_mean_and_stddev(spark):
    count = sample_hypergeometric(
        F.lit(10**11), F.lit(4 * 10**6).cast("bigint"), F.lit(5 * 10**10), "id"
    )
    mean, stddev = spark.range(100).agg(F.mean(count), F.stddev(count)).first()
    assert (mean, stddev) == (
        pytest.approx(2e6, abs=350),
        pytest.approx(1000, rel=0.25),
    )


@pytest.mark.parametrize("size", [1, 2, 997])
def test_blocks_are_permuted(spark, size):
    permuted = (
        spark.range(size)
        .select(permute_index(F.col("id"), F.lit(size), F.lit(1)))
        .collect()
    )
    assert sorted(row[0] for row in permuted) == list(range(size))
    assert sum(row[0] == index for index, row in enumerate(permuted)) < 6


@pytest.mark.parametrize("shards", [1, 7, 300])
def test_assigns_each_block_once_to_balanced_shards(spark, shards):
    quotas = list(enumerate([3000, 0, 1, 999]))
    quotas_df = spark.createDataFrame(quotas, "source_index int, quota bigint")
    assignments = assign_blocks_to_shards(quotas_df, shards, seed=1).collect()
    assert sorted(row[:2] for row in assignments) == [
        (s, b) for s, quota in quotas for b in range(quota)
    ]
    sizes = Counter(row.shard for row in assignments)
    assert (
        set(sizes) == set(range(shards))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    first_source_counts = Counter(
        row.shard for row in assignments if row.source_index == 0
    )
    assert all(
        abs(first_source_counts[shard] - 0.75 * size) < 2 * size**0.5
        for shard, size in sizes.items()
    )


def test_mixture_caps_upsampling_at_3x_and_is_deterministic(spark):
    docs = documents(spark, make_skewed_rows())
    mixture = plan_mixture(docs, block_words=40, shard_blocks=10)
    assert_meets_targets(docs.collect(), mixture.usage().collect())
    copies = mixture.copies.collect()
    rerun_copies = plan_mixture(
        docs.repartition(3), block_words=40, shard_blocks=10
    ).copies.collect()
    assert sorted(copies) == sorted(rerun_copies)
    assert len({(row.shard, row.position) for row in copies}) == len(copies)


def test_mixed_documents_match_planned_word_counts(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    mixture, rows = plan_mixture(docs), docs.collect()
    assert_meets_targets(rows, mixture.usage().collect())
    mixed_df = mixture.documents()
    word_counts = Counter()
    assert mixed_df.dtypes == docs.dtypes
    for row in mixed_df.collect():
        assert any(
            original.doc_id == row.doc_id and original.text.startswith(row.text)
            for original in rows
        )
        assert row.n_chars == len(row.text)
        word_counts[row.source] += count_words(row.text)
    assert all(
        abs(word_counts[s] - target) <= 0.5
        for s, target in reference_targets(rows)[1].items()
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_input_without_words_returns_empty_mixture(spark, rows):
    mixture = plan_mixture(documents(spark, rows))
    assert sorted(mixture.usage().collect()) == [
        (doc_id, 0, 0, 0.0, 0) for doc_id, _ in rows
    ]
    assert mixture.documents().isEmpty()


def test_query_meets_targets_without_python_udfs(spark, sample_dir):
    usage_df = queries.source_mixture(spark, sample_dir)
    assert_meets_targets(
        read_corpus(spark, sample_dir, "documents").collect(), usage_df.collect()
    )
    plan = usage_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
    assert not re.search(r"BroadcastHashJoin \[source_index#\d+, block", plan)
