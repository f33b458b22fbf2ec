"""Find identical windows in a block of text using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is built by breadth-first backward search (Beller, Gog,
Ohlebusch and Schnattinger, "Computing the longest common prefix array based on the Burrows-Wheeler
transform", 2013). LCP values are found in increasing order, so the search can stop at the window
size.
"""

import numpy as np

from hazeflow.llm.batches import change_mask, concat_ranges, find_runs


def compute_window_classes(text: np.ndarray, window_size: int) -> np.ndarray:
    """Return an equivalence class id per position; ids match exactly when the windows match."""
    symbols = _encode_symbols(text)
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols[suffix_array - 1], window_size)
    classes = np.empty(len(symbols), np.int64)
    classes[suffix_array] = np.cumsum(lcp < window_size) - 1
    return classes[:-1]


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    An interval contains the suffixes that share a prefix. Level ``n`` extends the intervals for
    prefixes of length ``n`` backwards by every symbol that precedes them. A boundary first seen at
    that level separates suffixes that share exactly ``n`` symbols, and only intervals that end at
    a new boundary need to be extended further.
    """
    size = len(bwt)
    last_to_first = np.empty(size, np.int64)
    last_to_first[np.argsort(bwt, kind="stable")] = np.arange(size)
    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0

    interval_starts = np.array([0])
    widths = np.array([size])
    for level in range(max_lcp):
        rows = concat_ranges(interval_starts, widths)
        symbol_order = np.argsort(bwt[rows], kind="stable")
        rows = rows[symbol_order]
        intervals = np.repeat(interval_starts, widths)[symbol_order]
        run_starts, widths = find_runs(bwt[rows], intervals)
        interval_starts = last_to_first[rows[run_starts]]
        unvisited = np.flatnonzero(lcp[interval_starts + widths] == max_lcp)
        if not len(unvisited):
            break
        interval_starts = interval_starts[unvisited]
        widths = widths[unvisited]
        lcp[interval_starts + widths] = level
    return lcp[:size]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols``, which must end with a unique zero sentinel.

    Each pass sorts the suffixes that are still tied, using as many consecutive ranks as fit in a word.
    """
    size = len(symbols)
    index_bits = size.bit_length()
    ranks = symbols.astype(np.uint64)
    rank_bits = int(symbols.max()).bit_length() or 1
    depth = 1
    suffix_array = np.arange(size)
    tied = np.arange(size)
    while len(tied):
        positions = suffix_array[tied]
        ranks_per_key = max((64 - index_bits) // rank_bits, 2)
        keys = ranks[positions]
        for step in range(1, ranks_per_key):
            keys <<= rank_bits
            keys |= ranks.take(positions + step * depth, mode="clip")
        keys, positions = _sort_by_key(
            keys, ranks_per_key * rank_bits, positions, index_bits
        )
        is_run_start = change_mask(keys)
        suffix_array[tied] = positions
        ranks[positions] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))]
        rank_bits = index_bits
        depth = depth * ranks_per_key
    return suffix_array


def _sort_by_key(
    keys: np.ndarray, key_bits: int, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by ``keys``, packing pairs into one word if they fit (several times faster)."""
    if key_bits + value_bits > 64:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = np.sort(keys << value_bits | values.view(np.uint64))
    return packed >> value_bits, (packed & ((1 << value_bits) - 1)).view(np.int64)


def _encode_symbols(text: np.ndarray) -> np.ndarray:
    """Map bytes to dense codes starting at one and append a zero sentinel."""
    codes = np.cumsum(np.bincount(text, minlength=256) > 0, dtype=np.uint16)
    return np.append(codes[text], np.uint16(0))
