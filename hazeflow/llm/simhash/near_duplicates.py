"""Cluster near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Exact duplicates share a fingerprint, so only distinct fingerprints are compared. The bits are split
into fields, and each hash table ignores a different combination of fields. Two fingerprints within
the radius differ in at most that many fields, so they share a bucket in at least one table (Manku,
Jain and Das Sarma, 2007). Large buckets are split into parts, and each pair of parts forms a *tile*
that is compared in a single task.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeflow.llm.batches import find_runs
from hazeflow.llm.corpus import document_key, deduplicate_by_key
from hazeflow.llm.simhash.bit_sliced import find_component_roots
from hazeflow.llm.simhash.fingerprint import SHINGLE_WORDS, simhash
from hazeflow.llm.skew import with_sum_by_key
from hazeflow.operators.components import with_connected_component
from hazeflow.operators.salting import salted_join
from hazeflow.sources.workspace import materialize_to_parquet

DEFAULT_HAMMING_RADIUS = 3
PART_SIZE = 8192

# More fields mean more tables but smaller buckets; use the fewest that reach this mean bucket size.
_TARGET_BUCKET_SIZE = 1024
_MAX_EXTRA_FIELDS = 4


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = DEFAULT_HAMMING_RADIUS,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each input row.

    Documents are connected if their fingerprints differ in at most ``radius`` bits. ``component_id``
    is the smallest ``doc_id`` in the connected component, and is null only if all its ids are null.
    Null and blank texts have fingerprint zero and are matched like any other. Duplicate rows are
    preserved, and other columns are ignored. ``part_size`` is the number of fingerprints above
    which a bucket is split; it does not affect the result.
    """
    members, representatives = _find_duplicate_groups(
        docs, shingle_words, radius, part_size
    )
    return salted_join(members, representatives, "fingerprint", spread="key").select(
        "key.doc_id",
        _to_hex("fingerprint").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def without_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = DEFAULT_HAMMING_RADIUS,
) -> DataFrame:
    """Keep exactly one unmodified row per cluster: the one with the smallest id, even if repeated."""
    representatives = _find_duplicate_groups(docs, shingle_words, radius)[1].filter(
        F.col("leader") == F.col("first")
    )
    keys = representatives.select(F.col("leader").alias("key"))
    return (
        deduplicate_by_key(docs, document_key("text"))
        .join(keys, "key")
        .select("document.*")
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int, part_size: int
) -> DataFrame:
    """Return a sparse edge list (``a``, ``b``) over the distinct ``fingerprint`` values.

    The edges produce the same connected components as the full set of pairs within ``radius``.
    """
    masks = F.array(
        *(F.lit(mask).cast("bigint") for mask in _masks(fingerprints.count(), radius))
    )
    buckets = fingerprints.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint",
        F.xxhash64("mask", F.col("mask").bitwiseAND(F.col("fingerprint"))).alias(
            "bucket"
        ),
    )
    buckets_with_size = with_sum_by_key(
        buckets, "bucket", spread="fingerprint", size=F.lit(1)
    )
    num_parts = F.ceil(F.col("size") / part_size)
    part_id = F.pmod(F.xxhash64("bucket", "fingerprint"), num_parts)
    tile_id = F.xxhash64(
        "bucket", F.least(part_id, "other"), F.greatest(part_id, "other")
    )
    tiles = (
        buckets_with_size.filter(F.col("size") > 1)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_parts - 1)))
        .select(tile_id.alias("tile"), "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile", "fingerprint")
    )

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tile(batches):
            values = table["fingerprint"].to_numpy()
            roots = values[
                find_component_roots(
                    values.view(np.uint64), table["tile"].to_numpy(), radius
                )
            ]
            yield pa.record_batch({"a": values, "b": roots}).filter(values != roots)

    return tiles.mapInArrow(find_tile_edges, "a bigint, b bigint")


def _find_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, part_size: int = PART_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and ``fingerprint``, and each fingerprint's representative keys.

    ``first`` is the smallest key with that fingerprint; ``leader`` is the smallest in its component.
    """
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    members = materialize_to_parquet(
        docs.select(document_key("text").alias("key"), fingerprint)
    )
    distinct_fingerprints = materialize_to_parquet(
        members.groupBy("fingerprint").agg(_min_document_key("key").alias("first"))
    )
    edges = build_fingerprint_edges(distinct_fingerprints, radius, part_size)
    nodes = distinct_fingerprints.withColumn("node", _to_hex("fingerprint"))
    edges = edges.select(_to_hex("a").alias("a"), _to_hex("b").alias("b"))
    components = materialize_to_parquet(
        with_connected_component(nodes, "node", edges).drop("node")
    )
    representatives = components.groupBy("component").agg(
        _min_document_key("first").alias("leader")
    )
    return members, salted_join(
        components, representatives, "component", spread="fingerprint"
    )


def _min_document_key(key: str) -> Column:
    """Return the smallest document key in a group, ordering null ids last."""
    return F.min(F.struct(F.col(f"{key}.doc_id").isNull(), F.col(key).alias("key")))[
        "key"
    ]


def _masks(count: int, radius: int) -> list[int]:
    """Return one bitmask per hash table, selecting the bits that must match within a bucket."""
    if not 0 <= radius < 64:
        raise ValueError("radius must be from 0 to 63 bits")
    for extra_fields in range(1, _MAX_EXTRA_FIELDS + 1):
        if count <= _TARGET_BUCKET_SIZE << 64 * extra_fields // (radius + extra_fields):
            break
    bits = (np.uint64(1) << np.arange(64, dtype=np.uint64)).view(np.int64)
    field_masks = [
        sum(field.tolist()) for field in np.array_split(bits, radius + extra_fields)
    ]
    return [sum(selected) for selected in combinations(field_masks, extra_fields)]


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by tile so that no tile is split across output tables."""
    buffered = []
    for batch in batches:
        if last_tile_start := find_runs(batch["tile"].to_numpy())[0][-1]:
            yield pa.Table.from_batches([*buffered, batch[:last_tile_start]])
            buffered = []
        buffered.append(batch[last_tile_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def _to_hex(fingerprint: str) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
