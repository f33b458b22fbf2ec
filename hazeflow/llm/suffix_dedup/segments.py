"""Flag the windows in a set of segments that also occur in an earlier document."""

from typing import NamedTuple

import numpy as np

from hazeflow.llm.batches import (
    slice_by_size,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from hazeflow.llm.suffix_dedup.burrows_wheeler import compute_window_classes
from hazeflow.llm.suffix_dedup.parcels import Mail, make_record_dtype

# Segments that may share a window have the same ``key``; ``start`` is an offset in the source chunk.
SEGMENT_DTYPE = make_record_dtype(
    key="<u2", doc_id="<i8", start="<u4", length="<u4", text_bytes="<u4"
)

MAX_DOC_ID = np.iinfo(np.int64).max

# A suffix array of this size fits in the CPU cache and has 16-bit ranks.
_BLOCK_BYTES = 65_000


class Verdicts(NamedTuple):
    """Runs of consecutive windows in a segment that are all duplicates or all first occurrences."""

    segment: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    is_repeat: np.ndarray

    def take(self, indices: np.ndarray) -> "Verdicts":
        return Verdicts(*(column[indices] for column in self))


def flag_duplicate_windows(segments: Mail, window_size: int) -> Verdicts:
    """Flag each window that also occurs in a segment with a smaller ``doc_id``."""
    records = segments.records
    min_doc_ids, window_offsets = _min_doc_id_per_window(segments, window_size)
    window_counts = records["length"].astype(np.int64) - window_size + 1
    segment_indices = np.repeat(np.arange(len(records), dtype=np.int32), window_counts)
    is_duplicate = min_doc_ids[
        concat_ranges(window_offsets, window_counts)
    ] < np.repeat(records["doc_id"], window_counts)
    run_starts, run_lengths = find_runs(segment_indices, is_duplicate)
    segment_indices = segment_indices[run_starts]
    starts = (
        records["start"][segment_indices]
        + run_starts
        - lengths_to_offsets(window_counts)[segment_indices]
    )
    return Verdicts(segment_indices, starts, run_lengths, is_duplicate[run_starts])


def _min_doc_id_per_window(
    segments: Mail, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest ``doc_id`` containing each window, and each segment's offset in that array.

    Identical segments are indexed once. The index is built in blocks that never split a key.
    """
    encoded = segments.texts.dictionary_encode()
    dictionary_indices = encoded.indices.to_numpy()
    min_id_by_text = np.full(len(encoded.dictionary), MAX_DOC_ID)
    np.minimum.at(min_id_by_text, dictionary_indices, segments.records["doc_id"].copy())
    keys = np.empty(len(min_id_by_text), SEGMENT_DTYPE["key"])
    keys[dictionary_indices] = segments.records["key"]

    order = np.argsort(keys, kind="stable")
    text, offsets = flatten_to_bytes(encoded.dictionary.take(order))
    min_id_by_text = min_id_by_text[order]
    window_counts = np.diff(offsets) - window_size + 1
    key_boundaries = np.append(find_runs(keys[order])[0], len(order))
    min_doc_ids = [np.empty(0, np.int64)]
    for block in slice_by_size(np.diff(offsets[key_boundaries]), _BLOCK_BYTES):
        start = key_boundaries[block.start]
        stop = key_boundaries[block.stop]
        classes = compute_window_classes(
            text[offsets[start] : offsets[stop]], window_size
        )
        min_id_by_class = np.full(len(classes) + 1, MAX_DOC_ID)
        classes = classes[
            concat_ranges(
                offsets[start:stop] - offsets[start], window_counts[start:stop]
            )
        ]
        np.minimum.at(
            min_id_by_class,
            classes,
            np.repeat(min_id_by_text[start:stop], window_counts[start:stop]),
        )
        min_doc_ids.append(min_id_by_class[classes])

    window_offsets = np.empty(len(order), np.int64)
    window_offsets[order] = lengths_to_offsets(window_counts)[:-1]
    return np.concatenate(min_doc_ids), window_offsets[dictionary_indices]
