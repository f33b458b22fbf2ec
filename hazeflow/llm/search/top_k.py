"""Distributed, blockwise top-k inner product search.

Candidates are sharded by descending norm. A seed set of the largest-norm vectors gives each query a
lower bound on its k-th best score, which is used to prune shards whose norms are too small. Each
task searches one *tile* (a block of queries against a shard), and the per-tile results are merged.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from hazeflow.llm.batches import lengths_to_offsets
from hazeflow.llm.search.buckets import FLOAT_TOLERANCE, Vectors, find_top_k_matches
from hazeflow.operators.barrier import with_computed_once
from hazeflow.session import get_shuffle_partitions
from hazeflow.sources.tables import create_empty_df
from hazeflow.sources.workspace import materialize_to_parquet

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"

# Norm bands are about 4% wide. With 64-bit components, there are at most about a thousand.
_BANDS_PER_DOUBLING = 16
_MIN_SEEDS = 1024
_QUERIES_PER_BATCH = 1024
_NO_THRESHOLD = np.iinfo(np.int64).min


def quantize_embeddings(embeddings: DataFrame, scale: float = 64) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each x in ``embedding`` to floor(``scale`` * x).

    Embeddings that are null or contain null or non-finite values are dropped.
    """
    values = F.col("embedding").cast("array<double>")
    valid_embeddings = embeddings.filter(
        F.forall(values, lambda x: F.abs(x) < math.inf)
    )
    vector = F.transform(values, lambda x: F.floor(x * scale))
    return valid_embeddings.select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 20, tile_values: int = 1 << 21
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``RESULT_SCHEMA``; smaller ``vec_id`` wins ties.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. A query never
    matches its own id. Rows with a null id, vector or component are dropped. Shorter vectors are
    zero-padded, and scores saturate at 64 bits. Duplicate candidates are preserved, while queries
    are deduplicated by id, keeping the lexicographically largest vector. Either input may be empty.

    Each task holds about ``tile_values`` query components and as many candidate components.
    """
    spark = candidates.sparkSession
    candidates = _with_norm_bands(candidates)
    # Queries are small but compute-heavy, so their partitions must not be coalesced by size.
    repartitioned = _with_norm_bands(queries).repartition(
        get_shuffle_partitions(spark), "vec_id"
    )
    queries = repartitioned.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    band_aggs = F.count("*").alias("rows"), F.max("length"), F.max(F.size("vector"))
    bands = sorted(candidates.groupBy("band").agg(*band_aggs).collect(), reverse=True)
    num_queries, query_dimensions = queries.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    if not (bands and num_queries and k > 0):
        return create_empty_df(spark, RESULT_SCHEMA)

    band_ids, counts, max_norms, band_dimensions = zip(*bands)
    dimensions = max(*band_dimensions, query_dimensions, 1)
    band_offsets = lengths_to_offsets(counts)
    tile_rows = max(tile_values // dimensions, 1)
    num_blocks = -(-num_queries // tile_rows)
    shard_rows = min(
        tile_rows, -(-sum(counts) * num_blocks // get_shuffle_partitions(spark))
    )
    shard_starts = np.arange(0, band_offsets[-1], shard_rows)
    shard_norms = np.array(max_norms)[
        np.searchsorted(band_offsets, shard_starts, "right") - 1
    ]

    # Order within a band is arbitrary, so hash the id to spread identical vectors across shards.
    band_idx = F.array_position(F.lit(list(band_ids)), F.col("band")).cast("int") - 1
    band_start, band_size = (
        F.get(F.lit(values), band_idx)
        for values in (band_offsets.tolist(), list(counts))
    )
    position = band_start + F.pmod(F.xxhash64("vec_id"), band_size)
    sharded = candidates.select(
        F.floor(position / shard_rows).alias("shard"), "vec_id", "vector"
    )

    seeds = candidates.orderBy(F.desc("length"), "vec_id").limit(max(_MIN_SEEDS, 2 * k))
    query_bounds = _with_score_thresholds(
        queries, Vectors.of(seeds.toArrow(), dimensions), shard_norms, k
    )
    query_bounds = materialize_to_parquet(
        query_bounds.withColumn(
            "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
        )
    )
    target_shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
    tile_queries = query_bounds.select(
        "block", target_shard, "vec_id", "vector", "floor"
    )
    shards_per_block = query_bounds.groupBy("block").agg(
        F.max("shards").alias("shards")
    )
    # Force a sort-merge join: the planner ignores exploded rows and would broadcast the tile list.
    tile_candidates = sharded.join(
        shards_per_block.select("block", target_shard).hint("merge"), "shard"
    )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        shard_vectors = Vectors.of(shard, dimensions)
        results = [np.empty((3, 0), np.int64)]
        for batch in block.to_batches(_QUERIES_PER_BATCH):
            query_vectors = Vectors.of(batch, dimensions)
            top_k, _ = find_top_k_matches(
                query_vectors, shard_vectors, k, batch["floor"].to_numpy()
            )
            results.append([query_vectors.ids[top_k.query], top_k.vec_id, top_k.score])
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    tiles = _group_by_tile(tile_queries).cogroup(_group_by_tile(tile_candidates))
    matches = tiles.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k:d}"
    )


def _with_norm_bands(vectors: DataFrame) -> DataFrame:
    """Drop rows containing nulls, and add the L2 norm (``length``) and its log-scale ``band``."""
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    valid_vectors = with_computed_once(typed, "length", norm).dropna()
    return valid_vectors.withColumn(
        "band", F.floor(F.log2(F.col("length") + 1) * _BANDS_PER_DOUBLING)
    )


def _with_score_thresholds(
    queries: DataFrame, seeds: Vectors, shard_norms: np.ndarray, k: int
) -> DataFrame:
    """Add each query's score threshold (``floor``) and number of leading ``shards`` to search."""
    broadcast_data = queries.sparkSession.sparkContext.broadcast((seeds, shard_norms))

    def compute_thresholds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seeds, norms = broadcast_data.value
        for batch in batches:
            for rows in pa.table(batch).to_batches(_QUERIES_PER_BATCH):
                query_vectors = Vectors.of(rows, seeds.values.shape[1])
                _, floors = find_top_k_matches(
                    query_vectors, seeds, k, np.full(len(rows), _NO_THRESHOLD)
                )
                min_norms = (
                    floors
                    / np.maximum(query_vectors.lengths, FLOAT_TOLERANCE)
                    * (1 - FLOAT_TOLERANCE)
                )
                num_shards = np.searchsorted(-norms, -min_norms, "right")
                yield rows.append_column("floor", floors).append_column(
                    "shards", num_shards
                )

    schema = "vec_id bigint, vector array<bigint>, floor bigint, shards bigint"
    return queries.mapInArrow(compute_thresholds, schema)


def _group_by_tile(df: DataFrame) -> GroupedData:
    num_partitions = get_shuffle_partitions(df.sparkSession)
    # Fresh column references avoid ambiguity when both sides of a cogroup share lineage.
    tiled = df.toDF(*df.columns).repartition(num_partitions, "block", "shard")
    return tiled.groupBy("block", "shard")
