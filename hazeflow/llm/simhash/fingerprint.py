"""Compute Charikar's SimHash fingerprint of a document from its word shingles."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from hazeflow.llm.batches import split_at_word_boundaries

SHINGLE_WORDS = 3

# Match the seed of Spark's xxhash64 so that shingle hashes can be reproduced in SQL.
_SEED = 42


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a 64-bit SimHash: a bit is set if it is set in over half of the XXH64 shingle hashes.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. Text with fewer than
    ``shingle_words`` words is treated as one shingle; null or blank text hashes to zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return F.arrow_udf(compute_fingerprints, LongType())(text.cast("binary"))


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingle_batches(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _iter_shingle_batches(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield the shingles of ``text`` in batches of bounded size."""
    words, is_short = [], True
    for section in split_at_word_boundaries(text):
        words += section.lower().split()
        if len(words) >= size:
            yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
            words, is_short = words[len(words) - size + 1 :], False
    if is_short and words:
        yield iter([b" ".join(words)])
