"""Bit-sliced Hamming distance search that compares a fingerprint with 64 others at a time.

Fingerprints are transposed into bit planes: plane ``b`` holds bit ``b`` of every fingerprint, and
the words at one index across all planes form a *block* of 64 *lanes*. Distances accumulate in
bit-sliced counters with one bit per lane, and a block is pruned once all lanes exceed the radius.
"""

import numpy as np

from hazeflow.llm.batches import slice_by_size, concat_ranges, find_runs

_ALL_LANES = ~np.uint64(0)
_BLOCKS_PER_BATCH = 1 << 14
_PLANES_BETWEEN_CHECKS = 8


def find_component_roots(
    fingerprints: np.ndarray, groups: np.ndarray, radius: int
) -> np.ndarray:
    """Return the smallest row index in each row's connected component within its group.

    Rows with equal ``groups`` must be contiguous. Edges are merged as they are found, not stored.
    """
    planes = to_bit_planes(fingerprints)
    row_indices = np.arange(len(fingerprints))
    group_starts = np.repeat(*find_runs(groups))
    # Each row probes the blocks that contain the preceding rows of its group.
    block_counts = np.where(
        row_indices > group_starts, (row_indices - 1) // 64 - group_starts // 64 + 1, 0
    )
    roots = row_indices.copy()
    for batch in slice_by_size(block_counts, _BLOCKS_PER_BATCH):
        probes = np.repeat(row_indices[batch], block_counts[batch])
        blocks = concat_ranges(group_starts[batch] // 64, block_counts[batch])
        lanes = _low_lanes_mask(probes - 64 * blocks) & ~_low_lanes_mask(
            group_starts[probes] - 64 * blocks
        )
        matches, lanes = find_lanes_within_radius(
            planes, fingerprints[probes], blocks, lanes, radius
        )
        match_indices, lane_indices = np.nonzero(_unpack_bits(lanes))
        _union_components(
            roots,
            probes[matches][match_indices],
            64 * blocks[matches][match_indices] + lane_indices,
        )
    return roots


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into 64 bit planes with one word per block."""
    padded = np.append(fingerprints, np.zeros(-len(fingerprints) % 64, np.uint64))
    return np.packbits(_unpack_bits(padded).T.copy(), axis=1, bitorder="little").view(
        "<u8"
    )


def find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of (probe, block) pairs with a match within ``radius``."""
    counter_bits = max(radius.bit_length(), 1)
    # Bias the counters so that they overflow exactly when the distance reaches radius + 1.
    bias = (1 << counter_bits) - 1 - radius
    counters = np.zeros((counter_bits, len(probes)), np.uint64)
    counters[[digit for digit in range(counter_bits) if bias >> digit & 1]] = _ALL_LANES
    pairs = np.arange(len(probes))
    for first_plane in range(0, 64, _PLANES_BETWEEN_CHECKS):
        for bit in range(first_plane, first_plane + _PLANES_BETWEEN_CHECKS, 2):
            a, b = (
                planes[plane][blocks] ^ -(probes >> plane & 1)
                for plane in (bit, bit + 1)
            )
            # A carry-save adder consumes two planes of differences and propagates a single carry.
            partial_sum = a ^ b
            carry = a & b | counters[0] & partial_sum
            counters[0] ^= partial_sum
            for digit in counters[1:]:
                digit ^= carry
                carry &= ~digit
            lanes = lanes & ~carry
        active = np.flatnonzero(lanes)
        pairs, probes, blocks, lanes = (
            pairs[active],
            probes[active],
            blocks[active],
            lanes[active],
        )
        counters = counters.take(active, axis=1)
    return pairs, lanes


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _low_lanes_mask(counts: np.ndarray) -> np.ndarray:
    return np.where(
        counts > 0, _ALL_LANES >> (64 - counts.clip(1, 64)).astype(np.uint64), 0
    )


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the components of each edge under their smallest row index and compress all paths."""
    while len(unmerged := np.flatnonzero(roots[a] != roots[b])):
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents
