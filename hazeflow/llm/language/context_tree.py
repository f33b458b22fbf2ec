"""A static byte-level prediction by partial matching (PPM) model: escape method C with exclusion.

See Cleary and Witten (1984) and Moffat (1990). An n-gram packs a byte and its preceding context
into one integer, with the last byte least significant. A tree has one level per order, stored as
sorted arrays.
"""

from dataclasses import dataclass

import numpy as np

from hazeflow.llm.batches import find_runs

MAX_ORDER = 6

# Pads the context before the start of a text. This byte never occurs in UTF-8.
_START_PADDING_BYTE = 0xFF


def extract_ngrams(
    text: np.ndarray, offsets: np.ndarray, start: int, stop: int, order: int
) -> np.ndarray:
    """Return the n-gram ending at each byte of ``text[start:stop]``; ``offsets`` delimit texts."""
    padding = np.zeros(max(order - start, 0), np.uint8)
    window = np.concatenate(
        [padding, text[max(start - order, 0) : stop], np.zeros(8, np.uint8)]
    )
    packed = np.ndarray(stop - start, ">u8", window, strides=(1,))
    ngrams = (packed >> 8 * (7 - order)).view(np.int64)
    text_starts = offsets[slice(*np.searchsorted(offsets, [start - order, stop]))]
    for prefix_len in range(1, order + 1):
        indices = text_starts + prefix_len - 1 - start
        padding_mask = (
            int.from_bytes(bytes([_START_PADDING_BYTE] * (order + 1 - prefix_len)))
            << 8 * prefix_len
        )
        ngrams[indices[(indices >= 0) & (indices < len(ngrams))]] |= padding_mask
    return ngrams


@dataclass(frozen=True)
class _ContextLevel:
    """Contexts and next-byte counts for a single order."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    distinct: np.ndarray
    # Total count of each context's symbols in the next shorter context, excluded after an escape.
    excluded: np.ndarray


class ContextTree:
    """PPM context statistics for one language."""

    def __init__(self, orders: np.ndarray, ngrams: np.ndarray, counts: np.ndarray):
        """Build the tree. Each n-gram's suffix (all but its first byte) must also be present."""
        self._levels = []
        for order in range(orders.max(initial=-1) + 1):
            rows = np.flatnonzero(orders == order)
            rows = rows[np.argsort(ngrams[rows])]
            self._levels.append(self._level(order, ngrams[rows], counts[rows]))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        probs = np.ones(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_count, excluded_bytes = np.zeros((2, len(ngrams)), np.int64)
        for order, level in reversed(list(enumerate(self._levels))):
            suffixes = _truncate_ngrams(ngrams[pending], order)
            context_idx, has_context = _search_sorted(level.contexts, suffixes >> 8)
            ngram_idx, has_ngram = _search_sorted(level.grams, suffixes)
            rows = pending[has_context]
            context_idx = context_idx[has_context]
            # A context that has seen all 256 byte values has zero escape probability.
            escapes = level.distinct[context_idx] % 256
            weights = np.where(
                has_ngram[has_context], level.counts[ngram_idx[has_context]], escapes
            )
            probs[rows] *= weights / (
                level.totals[context_idx] - excluded_count[rows] + escapes
            )
            excluded_count[rows] = level.excluded[context_idx]
            excluded_bytes[rows] = level.distinct[context_idx]
            pending = pending[~has_ngram]
        probs[pending] /= 256 - excluded_bytes[pending]
        return -np.log2(probs)

    def _level(
        self, order: int, ngrams: np.ndarray, counts: np.ndarray
    ) -> _ContextLevel:
        run_starts, distinct = find_runs(ngrams >> 8)
        suffix_counts = np.zeros_like(counts)
        if order:
            lower_level = self._levels[order - 1]
            suffix_counts = lower_level.counts[
                _search_sorted(lower_level.grams, _truncate_ngrams(ngrams, order - 1))[
                    0
                ]
            ]
        totals, excluded = (
            np.add.reduceat(values, run_starts) for values in (counts, suffix_counts)
        )
        return _ContextLevel(
            ngrams, counts, ngrams[run_starts] >> 8, totals, distinct, excluded
        )


def _truncate_ngrams(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & (256 ** (order + 1) - 1)


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys
