"""Exact top-k inner products within one task, using LEMP (Teflioudi, Gemulla and Mykytiuk, 2015).

Candidates are scanned in buckets of similar norm, in descending order. A query's current k-th best
score determines the minimum cosine similarity a vector in the bucket needs. If that exceeds 1, the
bucket is skipped. If it is high, candidates are pruned on the query's largest coordinates.
Otherwise they are pruned by norm only. The remaining candidates are scored exactly.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazeflow.llm.batches import concat_ranges, find_runs

_BUCKET_SIZE_BOUNDS = (32, 1024)
_MIN_NORM_RATIO = 0.9
_FOCUS_COORDINATES = 3

# Bounds are widened by this much, so that rounding never prunes a true result.
FLOAT_TOLERANCE = 1e-6

_INT64 = np.iinfo(np.int64)


class Vectors(NamedTuple):
    """Integer vectors with their ids and L2 norms (``lengths``)."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def of(rows: pa.Table | pa.RecordBatch, dimensions: int) -> "Vectors":
        """Build from the ``vec_id`` and ``vector`` columns, zero-padded to ``dimensions``."""
        sizes = np.asarray(pc.list_value_length(rows["vector"]))
        values = np.zeros((len(sizes), dimensions), np.int64)
        values[np.arange(dimensions) < sizes[:, None]] = pc.list_flatten(rows["vector"])
        return Vectors(
            np.asarray(rows["vec_id"]), values, np.linalg.norm(values, axis=1)
        )

    def take(self, rows: np.ndarray | slice) -> "Vectors":
        return Vectors(*(column[rows] for column in self))

    def directions(self) -> np.ndarray:
        return self.values / np.maximum(self.lengths, 1)[:, None]


class Matches(NamedTuple):
    """Scored pairs of query row index and candidate id."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


def find_top_k_matches(
    queries: Vectors, candidates: Vectors, k: int, floors: np.ndarray
) -> tuple[Matches, np.ndarray]:
    """Return each query's top ``k`` non-self matches scoring >= its floor, and updated floors."""
    candidates = candidates.take(np.lexsort((candidates.ids, -candidates.lengths)))
    top_k = Matches(*np.empty((3, 0), np.int64))
    floors = floors.copy()
    # Coordinate pruning pays off above the max cosine possible without the query's top coordinate.
    cutoffs = np.sqrt(1 - np.abs(queries.directions()).max(axis=1).clip(0, 1) ** 2)
    start = 0
    while start < len(candidates.ids):
        next_norms = candidates.lengths[start : start + _BUCKET_SIZE_BOUNDS[1]]
        size = max(
            np.count_nonzero(next_norms >= _MIN_NORM_RATIO * next_norms[0]),
            _BUCKET_SIZE_BOUNDS[0],
        )
        bucket = candidates.take(slice(start, start + size))
        start = start + size

        cosines = (
            floors / np.maximum(queries.lengths * bucket.lengths[0], FLOAT_TOLERANCE)
            - FLOAT_TOLERANCE
        )
        if (cosines > 1).all():
            break
        strategies = {
            _search_by_norm: cosines <= cutoffs,
            _search_by_coordinates: cosines > cutoffs,
        }
        matches = [top_k]
        for search_fn, mask in strategies.items():
            if len(rows := np.flatnonzero(mask & (cosines <= 1))):
                active_queries = queries.take(rows)
                query_idx, candidate_idx, scores = search_fn(
                    active_queries, bucket, cosines[rows], floors[rows]
                )
                matches.append(
                    Matches(rows[query_idx], bucket.ids[candidate_idx], scores)
                )
        top_k, is_kth = _select_top_k(
            Matches(*map(np.concatenate, zip(*matches))), queries.ids, k
        )
        floors[top_k.query[is_kth]] = top_k.score[is_kth]
    return top_k, floors


def _search_by_norm(
    queries: Vectors, bucket: Vectors, cosines: np.ndarray, floors: np.ndarray
) -> tuple:
    """Score the candidates whose norm is large enough for any query, in one matrix product."""
    values = bucket.values[bucket.lengths >= cosines.min() * bucket.lengths[0]]
    dtype = _select_exact_dtype(queries, bucket)
    scores = _as_scores(queries.values.astype(dtype) @ values.astype(dtype).T)
    query_idx, candidate_idx = np.nonzero(scores >= floors[:, None])
    return query_idx, candidate_idx, scores[query_idx, candidate_idx]


def _search_by_coordinates(
    queries: Vectors, bucket: Vectors, cosines: np.ndarray, floors: np.ndarray
) -> tuple:
    """Score the candidates whose angle to each focus axis is close enough to the query's."""
    query_dirs = queries.directions()
    bucket_dirs = bucket.directions().T
    max_angles = np.arccos(cosines)
    feasible = np.ones((len(query_dirs), len(bucket.ids)), bool)
    for axes in np.argsort(-np.abs(query_dirs), axis=1)[:, :_FOCUS_COORDINATES].T:
        angles = np.arccos(query_dirs[np.arange(len(query_dirs)), axes].clip(-1, 1))
        low, high = np.cos(
            np.clip([angles + max_angles, angles - max_angles], 0, np.pi)
        )
        feasible &= (bucket_dirs[axes] >= low[:, None] - FLOAT_TOLERANCE) & (
            bucket_dirs[axes] <= high[:, None] + FLOAT_TOLERANCE
        )
    query_idx, candidate_idx = np.nonzero(feasible)
    dtype = _select_exact_dtype(queries, bucket)
    values = bucket.values.astype(dtype)
    products = [
        values[mask] @ query
        for query, mask in zip(queries.values.astype(dtype), feasible)
    ]
    scores = _as_scores(np.concatenate(products))
    is_match = scores >= floors[query_idx]
    return query_idx[is_match], candidate_idx[is_match], scores[is_match]


def _select_exact_dtype(queries: Vectors, bucket: Vectors) -> type:
    """Return the fastest dtype that represents every partial sum exactly."""
    bound = queries.lengths.max() * bucket.lengths[0]
    return np.float64 if bound < 2**52 else np.int64 if bound < 2**62 else object


def _as_scores(products: np.ndarray) -> np.ndarray:
    clipped = (
        products.clip(_INT64.min, _INT64.max) if products.dtype == object else products
    )
    return clipped.astype(np.int64)


def _select_top_k(
    matches: Matches, query_ids: np.ndarray, k: int
) -> tuple[Matches, np.ndarray]:
    """Return each query's top ``k`` non-self matches, and a mask of those ranked k-th."""
    order = np.lexsort((matches.vec_id, ~matches.score, matches.query))
    order = order[(matches.vec_id != query_ids[matches.query])[order]]
    ranks = concat_ranges(1, find_runs(matches.query[order])[1])
    return (
        Matches(*(column[order[ranks <= k]] for column in matches)),
        ranks[ranks <= k] == k,
    )
