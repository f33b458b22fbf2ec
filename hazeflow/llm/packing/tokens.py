"""Tokenize documents and split long ones into pieces that fit in a sequence."""

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hazeflow.llm.batches import (
    to_binary_array,
    slice_by_size,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
)

DEFAULT_SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_TOKEN_ID_DTYPE = np.dtype("<u4")
_TEXT_BYTES_PER_BATCH = 6 << 20
_WORDS_PER_CALL = 500
_MAX_CACHE_BYTES = 64 << 20


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    eod_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize documents, append ``eod_token_id`` and split into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). Only a document's last piece can be shorter than ``capacity``.
    Null or blank text yields just the end-of-document token. Rows are processed independently, even
    with a null or duplicate id, and other columns are ignored.

    Every executor must be able to read ``tokenizer_path``, which defaults to ``TOKENIZER_FILE`` in
    the directory set by the TOKENIZER_DIR environment variable.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            for row_slice in slice_by_size(sizes, _TEXT_BYTES_PER_BATCH):
                ids, offsets = _get_encoder(path).encode(
                    batch["text"][row_slice].fill_null("")
                )
                ids = np.insert(ids, offsets[1:], eod_token_id)
                yield _split_into_pieces(
                    batch["doc_id"][row_slice], ids, np.diff(offsets) + 1, capacity
                )
                # Workers are reused across tasks, so release memory from stale word cache copies.
                pa.default_memory_pool().release_unused()

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(tokenize_batches, PIECE_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), counts)
    piece_idx = concat_ranges(0, counts)
    lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "ids": to_binary_array(ids, lengths * _TOKEN_ID_DTYPE.itemsize).cast(
                pa.binary()
            ),
        }
    )


class _TextEncoder:
    """Encodes whole texts. Works with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets delimiting each text."""
        encoded = [self._ids(text) for text in texts.to_pylist()]
        return np.concatenate(encoded), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, _TOKEN_ID_DTYPE)


class _WordEncoder(_TextEncoder):
    """Encodes each distinct word once for a 10x speedup. The tokenizer must discard whitespace."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        # Words are batched into one call, separated by a token that cannot occur in a word.
        tokenizer.add_special_tokens(["\n"])
        self._separator = tokenizer.token_to_id("\n")
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids, offsets = flatten_to_bytes(
            self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return (
            ids.view(_TOKEN_ID_DTYPE),
            offsets[words.offsets] // _TOKEN_ID_DTYPE.itemsize,
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the packed token ids of distinct ``words``, tokenizing and caching any misses."""
        if self._words.nbytes + self._packed.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        word_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._packed = pa.concat_arrays([self._packed, *map(self._tokenized, batches)])
        self._words = pa.concat_arrays([self._words, misses])
        return self._packed.take(cache_idx)

    def _tokenized(self, words: pa.Array) -> pa.Array:
        ids = self._ids("\n".join(words.to_numpy(zero_copy_only=False)) + "\n")
        is_separator = ids == self._separator
        lengths = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        return to_binary_array(ids[~is_separator], lengths * _TOKEN_ID_DTYPE.itemsize)

    def _forget(self) -> None:
        self._words, self._packed = pa.array([], pa.string()), pa.array(
            [], pa.large_binary()
        )


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> _TextEncoder:
    """Load the encoder, cached per worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # A vocabulary with an end-of-word suffix does not need the whitespace between words.
    has_word_suffix = bool(getattr(tokenizer.model, "end_of_word_suffix", None))
    return _WordEncoder(tokenizer) if has_word_suffix else _TextEncoder(tokenizer)
