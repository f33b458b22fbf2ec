"""Assign blocks from all sources to shards uniformly at random, without a global shuffle.

The root of a binary tree holds every source's block quota. Each node fills the left half of its
shards by sampling its blocks without replacement (a multivariate hypergeometric draw). Quotas and
shard sizes stay exact at every node. Each draw depends only on the seed and the node's position,
so the nodes of a level can be split in parallel and deterministically.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeflow.operators.barrier import with_computed_once
from hazeflow.session import get_shuffle_partitions

# Counts further than this from the mean have a combined probability below 1e-14.
_TAIL_DEVIATIONS, _TAIL_COUNTS = 8, 24
_PERMUTATION_ROUNDS = 48
_LEVELS_PER_TASK = 8


def assign_blocks_to_shards(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Return ``source_index``, ``block`` and ``shard`` for blocks 0 to quota - 1 of each source.

    ``quotas`` must have ``source_index`` (contiguous from 0) and ``quota``. Shard sizes differ by
    at most one block.
    """
    sorted_quotas = F.array_sort(F.collect_list(F.struct("source_index", "quota")))
    nodes = quotas.agg(
        F.lit(0).alias("low"),
        F.lit(num_shards).alias("high"),
        F.transform(
            sorted_quotas, lambda source: _draw_range(F.lit(0), source["quota"])
        ).alias("shares"),
    )
    for level in range((num_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_TASK == 0:
            nodes = nodes.repartition("low")
        nodes = _split_nodes(nodes, seed)

    leaves = nodes.select(F.col("low").alias("shard"), F.posexplode("shares"))
    draw_ranges = leaves.select("shard", F.col("pos").alias("source_index"), "col.*")
    draws = (
        draw_ranges.filter(F.col("count") > 0)
        .join(quotas, "source_index")
        .repartition(
            get_shuffle_partitions(quotas.sparkSession), "shard", "source_index"
        )
        .withColumn("draw", F.explode(F.expr("sequence(first, first + count - 1)")))
    )
    block = permute_index(
        F.col("draw"), F.col("quota"), F.xxhash64(F.lit(seed), "source_index")
    )
    return draws.select("source_index", block.alias("block"), "shard")


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample how many ``successes`` are among ``draws`` from ``population``, seeded by ``key``.

    Computes the log probabilities by recurrence and samples with the Gumbel-max trick.
    """
    rate = successes / F.greatest(population, F.lit(1))
    mean = draws * rate
    tail_cutoff = _TAIL_DEVIATIONS * F.sqrt(mean * (1 - rate)) + _TAIL_COUNTS
    min_count = F.greatest(
        F.lit(0), draws - (population - successes), F.floor(mean - tail_cutoff)
    )
    max_count = F.least(successes, draws, F.ceil(mean + tail_cutoff))

    def make_state(log_weight: Column, score: Column, argmax: Column) -> Column:
        return F.struct(
            log_weight.alias("log_weight"), score.alias("score"), argmax.alias("pick")
        )

    def update_state(acc: Column, k: Column) -> Column:
        score = acc["log_weight"] - F.log(-F.log(_uniform(key, k)))
        pmf_ratio = (
            (successes - k)
            / (k + 1)
            * ((draws - k) / (population - successes - draws + k + 1))
        )
        argmax = F.when(score > acc["score"], k).otherwise(acc["pick"])
        return make_state(
            acc["log_weight"] + F.log(pmf_ratio),
            F.greatest(score, acc["score"]),
            argmax,
        )

    initial_state = make_state(F.lit(0.0), F.lit(float("-inf")), min_count)
    return F.aggregate(F.sequence(min_count, max_count), initial_state, update_state)[
        "pick"
    ]


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Apply a keyed swap-or-not permutation of [0, ``size``) (Hoang, Morris and Rogaway, 2012)."""

    def swap_or_not(value: Column, round_num: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_num), size) - value, size)
        should_swap = F.xxhash64(key, round_num, F.greatest(value, partner)) < 0
        return F.when(should_swap, partner).otherwise(value)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_PERMUTATION_ROUNDS)), index, swap_or_not
    )


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node into two children. Single-shard nodes are returned unchanged."""
    total = F.aggregate("shares.count", F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    parents = nodes.withColumns(
        {"middle": F.expr("int((low + high) div 2)"), "total": total}
    )

    def make_state(population: Column, draws: Column, counts: Column) -> Column:
        return F.struct(
            population.alias("left"), draws.alias("draws"), counts.alias("counts")
        )

    def sample_source(state: Column, draw_range: Column) -> Column:
        key = F.xxhash64(F.lit(seed), "low", "high", F.size(state["counts"]))
        count = sample_hypergeometric(
            state["left"], draw_range["count"], state["draws"], key
        )
        remaining = state["left"] - draw_range["count"]
        # Bind the count to a lambda variable so it is evaluated once despite being used twice.
        return F.transform(
            F.array(count),
            lambda n: make_state(
                remaining, state["draws"] - n, F.concat(state["counts"], F.array(n))
            ),
        )[0]

    left_size = F.expr("total * (middle - low) div (high - low)")
    initial_state = make_state(
        F.col("total"), left_size, F.array().cast("array<bigint>")
    )
    sampled = with_computed_once(
        parents, "drawn", F.aggregate("shares", initial_state, sample_source)["counts"]
    )
    left = F.zip_with("shares", "drawn", lambda s, n: _draw_range(s["first"], n))
    right = F.zip_with(
        "shares", "drawn", lambda s, n: _draw_range(s["first"] + n, s["count"] - n)
    )
    children = F.array(
        F.struct("low", F.col("middle").alias("high"), left.alias("shares")),
        F.struct(F.col("middle").alias("low"), "high", right.alias("shares")),
    )
    return sampled.select(F.inline(children)).filter("low < high")


def _draw_range(first: Column, count: Column) -> Column:
    """Build a node's range for one source: ``count`` consecutive draws starting at ``first``."""
    return F.struct(
        first.cast("bigint").alias("first"), count.cast("bigint").alias("count")
    )


def _uniform(*keys: Column) -> Column:
    """Hash ``keys`` to a uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(1 << 52)
