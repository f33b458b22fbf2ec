"""Vectorized invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011).

A sketch has three subtables of ``width`` cells, and each digest is added to one cell per subtable.
Subtracting two sketches cancels their shared digests. The rest are decoded by peeling: recover the
single digest in a pure cell, then remove it from its other cells to expose more pure cells.
"""

from typing import NamedTuple

import numpy as np

from hazeflow.llm.batches import change_mask

NUM_SUBTABLES = 3

# Counts and sums wrap on overflow, which is safe because subtraction reverses it.
CELL_DTYPE = np.dtype([("count", "<i4"), ("checks", "<u4"), ("digests", "<u8")])


class Entries(NamedTuple):
    """Digests tagged with a set index (``owner``) and a ``sign`` (1 to insert, -1 to delete)."""

    owner: np.ndarray
    digest: np.ndarray
    sign: np.ndarray

    def take(self, rows: np.ndarray) -> "Entries":
        return Entries(*(column[rows] for column in self))

    def of_owners(self, owners: np.ndarray) -> "Entries":
        """Select the entries for ``owners``, which must be sorted, and reindex owners from zero."""
        selected = self.take(np.isin(self.owner, owners))
        return selected._replace(owner=np.searchsorted(owners, selected.owner))

    def distinct(self) -> "Entries":
        """Sort and deduplicate the entries by owner and digest."""
        sorted_entries = self.take(np.lexsort((self.digest, self.owner)))
        return sorted_entries.take(
            change_mask(sorted_entries.owner, sorted_entries.digest)
        )

    @staticmethod
    def joined(parts: list["Entries"]) -> "Entries":
        empty = np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int32)
        return Entries(*map(np.concatenate, zip(empty, *parts)))


def build_sketches(entries: Entries, num_owners: int, width: int) -> np.ndarray:
    """Build one sketch per owner, each stored as a row of cells."""
    cells = np.zeros((num_owners, NUM_SUBTABLES * width), CELL_DTYPE)
    _add_entries(cells, entries)
    return cells


def count_digests(sketches: np.ndarray) -> np.ndarray:
    """Return the number of digests in each sketch."""
    return sketches["count"].sum(axis=1) // NUM_SUBTABLES


def peel_difference(new: np.ndarray, old: np.ndarray) -> tuple[Entries, np.ndarray]:
    """Return the symmetric difference of each fully decoded pair, and a mask of those pairs."""
    cells = np.empty_like(new)
    for field in CELL_DTYPE.names:
        cells[field] = new[field] - old[field]
    flat_cells = cells.reshape(-1)
    num_cells = cells.shape[1]
    peeled = []
    candidates = np.arange(len(flat_cells))
    # Each real digest permanently empties a cell, so more passes than cells imply a false positive.
    for _ in range(num_cells):
        candidates = candidates[np.abs(flat_cells["count"][candidates]) == 1]
        sign = flat_cells["count"][candidates]
        digests = flat_cells["digests"][candidates] * sign.astype(np.uint64)
        is_pure = flat_cells["checks"][candidates] == _checksum(digests) * sign.astype(
            np.uint32
        )
        if not is_pure.any():
            break
        peeled.append(
            Entries(candidates // num_cells, digests, sign).take(is_pure).distinct()
        )
        candidates = _add_entries(cells, peeled[-1]._replace(sign=-peeled[-1].sign))
    is_complete = ~cells.view(np.uint64).any(axis=1)
    entries = Entries.joined(peeled)
    return entries.take(is_complete[entries.owner]), is_complete


def _add_entries(cells: np.ndarray, entries: Entries) -> np.ndarray:
    """Add ``entries`` in place and return the flat indices of the updated cells."""
    width = cells.shape[1] // NUM_SUBTABLES
    subtables = np.arange(NUM_SUBTABLES)[:, None]
    buckets = (
        _splitmix64_finalize(entries.digest + subtables.astype(np.uint64)) % width
    ).astype(np.int64)
    cell_indices = (entries.owner * NUM_SUBTABLES + subtables) * width + buckets
    deltas = {
        "count": 1,
        "checks": _checksum(entries.digest),
        "digests": entries.digest,
    }
    for field, delta in deltas.items():
        signed_delta = delta * entries.sign.astype(CELL_DTYPE[field])
        np.add.at(
            cells.reshape(-1)[field],
            cell_indices.ravel(),
            np.tile(signed_delta, NUM_SUBTABLES),
        )
    return cell_indices.ravel()


def _checksum(digests: np.ndarray) -> np.ndarray:
    return _splitmix64_finalize(digests + NUM_SUBTABLES).astype(np.uint32)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
