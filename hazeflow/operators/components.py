"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into a nearby node with a small hash and drops the resulting
self-loops. The graph shrinks by a constant factor per iteration in expectation, so even a long
chain needs only O(log n) iterations. "Nearby" means reachable within one Arrow batch of edges,
which saves most of the final iterations. Adjacency lists are never collected and joins are salted,
so neither a high-degree node nor one huge component causes task skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeflow.operators.salting import salted_join
from hazeflow.sources.workspace import materialize_to_parquet


def with_connected_component(
    df: DataFrame, node_col: str, input_edges: DataFrame
) -> DataFrame:
    """Add ``component``, an arbitrary representative of each node's connected component.

    Node IDs are strings. ``input_edges`` has the columns ``a`` and ``b``; direction, duplicates and
    self-loops are ignored. An isolated node is its own component.
    """
    contractions = []
    edges = materialize_to_parquet(_deduplicate_edges(input_edges))
    while not edges.isEmpty():
        contractions.append(
            materialize_to_parquet(_find_representatives(edges, salt=len(contractions)))
        )
        # Compute the join salt first, because relabelled endpoints have low cardinality.
        edges = edges.withColumn("lot", F.xxhash64("a", "b"))
        for endpoint in "ab":
            edges = _relabel_nodes(edges, endpoint, contractions[-1], spread="lot")
        edges = materialize_to_parquet(_deduplicate_edges(edges))

    if not contractions:
        return df.withColumn("component", F.col(node_col))
    # Compose the mappings in reverse order to keep the early joins small.
    representatives = contractions.pop()
    while contractions:
        representatives = _relabel_nodes(
            contractions.pop(), "_leader", representatives, spread="_member"
        )
    lookup = representatives.select(
        F.col("_member").alias(node_col), F.col("_leader").alias("component")
    )
    return df.join(lookup, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, excluding self-loops."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _find_representatives(edges: DataFrame, salt: int) -> DataFrame:
    """Map each node to the lowest-ranked node reachable within any single batch of edges."""

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
            ranks = np.empty(len(endpoints.dictionary), np.int64)
            ranks[endpoints.indices] = np.concatenate(
                [batch["rank_a"], batch["rank_b"]]
            )
            rank_order = np.argsort(ranks)
            a, b = np.split(np.argsort(rank_order)[endpoints.indices], 2)
            # Union-find: attach each edge's higher root to its lower root, then compress paths.
            root = np.arange(len(rank_order))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            nodes = endpoints.dictionary.take(rank_order)
            yield pa.record_batch(
                {
                    "_member": nodes,
                    "root": nodes.take(root),
                    "rank": ranks[rank_order][root],
                }
            )

    ranked_edges = edges.withColumns(
        {f"rank_{end}": F.xxhash64(F.lit(salt), end) for end in "ab"}
    )
    local_roots = ranked_edges.mapInArrow(
        find_local_roots, "_member string, root string, rank bigint"
    )
    return local_roots.groupBy("_member").agg(F.min_by("root", "rank").alias("_leader"))


def _relabel_nodes(
    df: DataFrame, node_col: str, representatives: DataFrame, spread: str
) -> DataFrame:
    """Replace each node in ``node_col`` with its representative, if it has one.

    ``spread`` names the column used to salt the join, and should vary across a node's rows.
    """
    lookup = representatives.select(
        F.col("_member").alias(node_col), F.col("_leader").alias("_new")
    )
    joined = salted_join(df, lookup, node_col, spread, "left")
    return joined.withColumn(node_col, F.coalesce("_new", node_col)).drop("_new")
