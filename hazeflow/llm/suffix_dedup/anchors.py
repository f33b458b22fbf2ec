"""Assign each sliding window of text a content-defined partition key, called its anchor.

A window's anchor is its minimizer: the smallest hash among its substrings of about half its length.
Identical windows have the same anchor. Adjacent windows usually share one too, so they are shuffled
together as a single *segment*.
"""

from typing import NamedTuple

import numpy as np

from hazeflow.llm.batches import change_mask, concat_ranges

# Periodic text can keep the same anchor indefinitely, so cap the number of windows per segment.
MAX_SEGMENT_WINDOWS = 64

_HASH_BATCH_SIZE = 1 << 15
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Stretches(NamedTuple):
    """Spans of consecutive windows that share a document and an anchor."""

    start: np.ndarray
    windows: np.ndarray
    document: np.ndarray
    anchor: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Stretches":
        return Stretches(*(column[indices] for column in self))


def find_anchored_spans(
    text: np.ndarray, offsets: np.ndarray, window_size: int
) -> Stretches:
    """Group windows into spans by anchor. ``offsets`` are the document boundaries in ``text``."""
    stops = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([offsets[:-1], stops]))
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    num_windows = max(len(text) - window_size + 1, 0)
    for batch_start in range(0, num_windows, _HASH_BATCH_SIZE):
        minimizers = _find_minimizers(
            text[batch_start : batch_start + _HASH_BATCH_SIZE + window_size - 1],
            window_size,
        )
        is_start = change_mask(minimizers)
        low, high = np.searchsorted(
            boundaries, [batch_start, batch_start + len(minimizers)]
        )
        is_start[boundaries[low:high] - batch_start] = True
        local_starts = np.flatnonzero(is_start)
        starts.append(batch_start + local_starts)
        anchors.append(_mix_hashes(minimizers[local_starts]))

    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    window_counts = np.diff(starts, append=num_windows) * (starts < stops[doc_indices])
    segment_counts = -(-window_counts // MAX_SEGMENT_WINDOWS)
    run_indices = np.repeat(np.arange(len(starts)), segment_counts)
    offsets_in_run = concat_ranges(0, segment_counts) * MAX_SEGMENT_WINDOWS
    window_counts = np.minimum(
        window_counts[run_indices] - offsets_in_run, MAX_SEGMENT_WINDOWS
    )
    return Stretches(
        starts[run_indices] + offsets_in_run,
        window_counts,
        doc_indices[run_indices],
        anchors[run_indices],
    )


def substring_hashes(text: np.ndarray, length: int, stride: int = 1) -> np.ndarray:
    """Return a 64-bit hash of the ``length`` bytes at every ``stride``-th position of ``text``."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.ndarray(len(text), "<u8", padded, strides=(1,))
    num_substrings = max(len(text) - length + 1, 0)
    hashes = np.zeros(-(-num_substrings // stride), np.uint64)
    for offset in range(0, length, 8):
        excess_bits = 8 * max(offset + 8 - length, 0)
        hashes = _mix_hashes(
            hashes ^ (words[offset : offset + num_substrings : stride] << excess_bits)
        )
    return hashes


def _find_minimizers(text: np.ndarray, window_size: int) -> np.ndarray:
    anchor_length = max(window_size // 2 - 1, 1)
    minima = substring_hashes(text, anchor_length)
    covered = 1
    while step := min(covered, window_size - anchor_length + 1 - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * _ODD_MULTIPLIER
    return hashes ^ (hashes >> 32)
