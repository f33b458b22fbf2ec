"""Remove every passage that also occurs in a document with a smaller id.

No corpus-wide suffix array is needed, as long as identical windows end up in the same local one.
Documents are hash-partitioned into *chunks* of a few megabytes by one shuffle that all stages reuse:

1. Each chunk counts its anchors and sends the counts to the anchors' shards.
2. Each shard reports back which anchors occur in multiple documents. Windows with any other anchor
   cannot be duplicates, so most text is filtered out here.
3. Each chunk sends the segments with shared anchors to their shards.
4. Each shard finds identical windows with a Burrows-Wheeler transform and returns duplicate spans.
5. Each chunk removes those spans.

A hot anchor, such as one in a licence line, would overload its shard. To avoid this skew, its
segments are first deduplicated within the chunk, and the remaining windows are sharded individually
by their own hash.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Tuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeflow.llm.batches import (
    to_binary_array,
    slice_by_size,
    change_mask,
    flatten_to_bytes,
    concat_ranges,
    find_runs,
)
from hazeflow.llm.corpus import unpack_with_text
from hazeflow.llm.suffix_dedup.anchors import (
    Stretches,
    find_anchored_spans,
    substring_hashes,
)
from hazeflow.llm.suffix_dedup.parcels import (
    PACKET_SCHEMA,
    Mail,
    ShuffleRouter,
    make_record_dtype,
    build_records,
    uncompressed_text_sizes,
    unpack_packets,
)
from hazeflow.llm.suffix_dedup.segments import (
    MAX_DOC_ID,
    SEGMENT_DTYPE,
    flag_duplicate_windows,
)
from hazeflow.session import get_shuffle_partitions

MIN_REPEAT_LENGTH = 50

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, stop: bigint>>, kept binary"

# An anchor is identified by its shard and a 32-bit hash (``mark``). A collision only sends extra
# text to stage 4.
_COUNTS_DTYPE = make_record_dtype(mark="<u4", documents="<u4", segments="<u4")
_SHARED_ANCHOR_DTYPE = make_record_dtype(mark="<u4", is_hot="?")
_SPAN_DTYPE = make_record_dtype(start="<u4", length="<u4")


def remove_duplicate_spans(
    docs: DataFrame,
    min_length: int = MIN_REPEAT_LENGTH,
    *,
    whole_characters: bool = False,
    carry: Column | None = None,
    chunk_bytes: int = 8 << 20,
    hot_segments: int = 10_000,
    most_parcels: int = ShuffleRouter.most_parcels,
) -> DataFrame:
    """Remove substrings of at least ``min_length`` bytes that also occur under a smaller ``doc_id``.

    Returns one row per row of ``docs`` (``doc_id``, ``text``), with ``doc_id``, ``n_bytes``,
    ``removed`` (maximal spans, as UTF-8 byte offsets), ``kept`` (the remaining bytes) and
    ``carried`` (the pass-through value of ``carry``). Other columns are ignored. Matches are found
    in the original input and never cross document boundaries. With ``whole_characters``, spans are
    expanded to character boundaries so that ``kept`` is valid UTF-8.

    Null text has zero bytes and stays null. Rows with the same id are not deduplicated against each
    other, and null ids sort last. The tuning parameters do not affect the result: ``chunk_bytes``
    is the amount of text a task holds at once, ``hot_segments`` is the segment count above which an
    anchor is hot, and ``most_parcels`` is the maximum fan-out of the :class:`ShuffleRouter`.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least one byte")
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = max(num_partitions, -(-total_bytes // chunk_bytes))
    router = ShuffleRouter(num_shards, most_parcels)
    stages = _DedupStages(
        min_length, whole_characters, router, chunk_bytes, hot_segments
    )
    chunked_docs = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_shards))
        .cast("int")
        .alias("chunk"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("binary").alias("text"),
        (F.lit(None).cast("int") if carry is None else carry).alias("carried"),
    ).repartition(num_partitions, "chunk")

    def group_by_chunk() -> GroupedData:
        # Fresh column references allow the same DataFrame on both sides of a cogroup.
        return chunked_docs.toDF(*chunked_docs.columns).groupBy("chunk")

    def cogroup_with_chunks(
        stage: Callable, grouped_packets: GroupedData, schema: StructType
    ) -> DataFrame:
        def apply_and_cast(key: tuple, rows: pa.Table, packets: pa.Table) -> pa.Table:
            return stage(key, rows, packets).cast(to_arrow_schema(schema))

        return (
            group_by_chunk()
            .cogroup(grouped_packets)
            .applyInArrow(apply_and_cast, schema)
        )

    def apply_to_groups(stage: Callable, groups: GroupedData) -> DataFrame:
        return groups.applyInArrow(lambda key, rows: stage(key, rows), PACKET_SCHEMA)

    def find_duplicate_spans(
        key: Tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for spans in stages.find_repeats(batches):
            yield from router.pack(key[0].as_py(), spans).to_batches()

    anchor_counts = router.delivered(
        apply_to_groups(stages.tally, group_by_chunk()), _COUNTS_DTYPE
    )
    shared_anchors = router.delivered(
        apply_to_groups(stages.sift, anchor_counts), _SHARED_ANCHOR_DTYPE
    )
    segments = router.delivered(
        cogroup_with_chunks(stages.cut_segments, shared_anchors, PACKET_SCHEMA),
        SEGMENT_DTYPE,
    )
    spans = router.delivered(
        segments.applyInArrow(find_duplicate_spans, PACKET_SCHEMA), _SPAN_DTYPE
    )
    schema = StructType.fromDDL(_RESULT_SCHEMA).add(
        "carried", chunked_docs.schema["carried"].dataType
    )
    return cogroup_with_chunks(stages.cut_out, spans, schema)


def deduplicate_substrings(
    docs: DataFrame, min_length: int = MIN_REPEAT_LENGTH
) -> DataFrame:
    """Remove duplicate substrings from ``text``, preserving all other columns of ``docs``.

    Documents left blank by the removal are dropped. Unmodified documents are kept, even if empty.
    """
    passthrough = F.struct("*").withField("text", F.lit(None).cast("string"))
    deduplicated = remove_duplicate_spans(
        docs, min_length, whole_characters=True, carry=passthrough
    )
    text = F.col("kept").cast("string")
    retained_docs = deduplicated.where((F.size("removed") == 0) | text.rlike(r"\S"))
    return unpack_with_text(
        retained_docs.withColumnRenamed("carried", "document"), text
    )


class _DocumentChunk:
    """A chunk's documents, concatenated in an order that is deterministic across task retries."""

    def __init__(self, chunk_id: int, rows: pa.Table):
        self.number = chunk_id
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.text, self.offsets = flatten_to_bytes(self.rows["text"])
        self.doc_ids = self.rows["doc_id"].fill_null(MAX_DOC_ID).to_numpy()

    def segments(self, spans: Stretches, window_size: int) -> Mail:
        lengths = spans.windows + window_size - 1
        records = build_records(
            SEGMENT_DTYPE,
            receiver=spans.anchor >> 32,
            sender=self.number,
            key=spans.anchor,
            doc_id=self.doc_ids[spans.document],
            start=spans.start,
            length=lengths,
            text_bytes=lengths,
        )
        return Mail(
            records,
            to_binary_array(self.text[concat_ranges(spans.start, lengths)], lengths),
        )


@dataclass(frozen=True)
class _DedupStages:
    """The per-chunk and per-shard stages of the job. Chunk and shard counts are equal."""

    window: int
    whole_characters: bool
    post: ShuffleRouter
    chunk_bytes: int
    hot_segments: int

    def tally(self, key: tuple, rows: pa.Table) -> pa.Table:
        text, offsets = flatten_to_bytes(rows["text"])
        spans = self._by_anchor(find_anchored_spans(text, offsets, self.window))
        run_starts, segment_counts = find_runs(spans.anchor)
        doc_counts = np.add.reduceat(
            change_mask(spans.anchor, spans.document), run_starts
        )
        anchors = spans.anchor[run_starts]
        chunk_id = key[0].as_py()
        columns = {"mark": anchors, "documents": doc_counts, "segments": segment_counts}
        counts = build_records(
            _COUNTS_DTYPE, receiver=anchors >> 32, sender=chunk_id, **columns
        )
        return self.post.pack(chunk_id, Mail(counts))

    def sift(self, key: tuple, packets: pa.Table) -> pa.Table:
        counts = unpack_packets(packets, _COUNTS_DTYPE).records
        shard_id = key[0].as_py()
        anchor_indices = np.unique(counts["mark"], return_inverse=True)[1]
        shared_rows = np.flatnonzero(
            (np.bincount(anchor_indices, counts["documents"]) > 1)[anchor_indices]
        )
        is_hot = (np.bincount(anchor_indices, counts["segments"]) > self.hot_segments)[
            anchor_indices[shared_rows]
        ]
        chunk_ids = counts["sender"][shared_rows]
        hashes = counts["mark"][shared_rows]
        shared_anchors = build_records(
            _SHARED_ANCHOR_DTYPE,
            receiver=chunk_ids,
            sender=shard_id,
            mark=hashes,
            is_hot=is_hot,
        )
        return self.post.pack(shard_id, Mail(shared_anchors))

    def cut_segments(self, key: tuple, rows: pa.Table, packets: pa.Table) -> pa.Table:
        chunk = _DocumentChunk(key[0].as_py(), rows)
        spans = self._by_anchor(
            find_anchored_spans(chunk.text, chunk.offsets, self.window)
        )
        shared_anchors = unpack_packets(packets, _SHARED_ANCHOR_DTYPE).records
        anchor_keys = (
            shared_anchors["sender"].astype(np.uint64) << 32 | shared_anchors["mark"]
        )
        regular_spans, hot_spans = (
            spans.take(np.asarray(pc.is_in(spans.anchor, pa.array(anchor_keys[mask]))))
            for mask in (~shared_anchors["is_hot"], shared_anchors["is_hot"])
        )

        def iter_segment_batches() -> Iterator[Mail]:
            for batch_slice in slice_by_size(
                regular_spans.windows + self.window, self.chunk_bytes // 4
            ):
                yield chunk.segments(regular_spans.take(batch_slice), self.window)
            for batch_slice in slice_by_size(
                hot_spans.windows * self.window, self.chunk_bytes // 2
            ):
                yield from self._thinned_out(chunk, hot_spans.take(batch_slice))

        outgoing_packets = (
            self.post.pack(chunk.number, segments)
            for segments in iter_segment_batches()
        )
        return pa.concat_tables([packets.slice(0, 0), *outgoing_packets])

    def find_repeats(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Mail]:
        """Yield a shard's duplicate spans, compacting the buffer when it exceeds its size limit."""
        buffered, max_buffer_bytes = [], 2 * self.chunk_bytes
        for packets in batches:
            for batch_slice in slice_by_size(
                uncompressed_text_sizes(packets), self.chunk_bytes
            ):
                if (
                    sum(segments.texts.nbytes for segments in buffered)
                    > max_buffer_bytes
                ):
                    duplicates, candidates = self._judged(Mail.joined(buffered))
                    yield duplicates
                    buffered, max_buffer_bytes = [candidates], max(
                        max_buffer_bytes, 2 * candidates.texts.nbytes
                    )
                messages = unpack_packets(packets[batch_slice], SEGMENT_DTYPE)
                known_duplicates = messages.records[messages.records["text_bytes"] == 0]
                yield _build_span_messages(
                    known_duplicates["sender"],
                    known_duplicates["start"],
                    known_duplicates["length"],
                )
                buffered.append(
                    messages.take(np.flatnonzero(messages.records["text_bytes"]))
                )
        yield self._judged(Mail.joined(buffered))[0]

    def cut_out(self, key: tuple, rows: pa.Table, packets: pa.Table) -> pa.Table:
        chunk = _DocumentChunk(key[0].as_py(), rows)
        doc_indices, starts, stops = self._merged(
            chunk, unpack_packets(packets, _SPAN_DTYPE)[0]
        )
        boundaries = np.column_stack([starts, stops]).ravel()
        lengths = np.diff(boundaries, prepend=0, append=len(chunk.text))
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        doc_sizes = np.diff(chunk.offsets)
        removed_bytes = np.bincount(doc_indices, stops - starts, len(doc_sizes)).astype(
            np.int64
        )
        remaining_text = to_binary_array(
            chunk.text[keep_mask], doc_sizes - removed_bytes
        ).cast(chunk.rows["text"].type)
        doc_starts = chunk.offsets[doc_indices]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, stops - doc_starts], ["start", "stop"]
        )
        span_offsets = np.searchsorted(
            doc_indices, np.arange(len(doc_sizes) + 1)
        ).astype(np.int32)
        return pa.table(
            {
                "doc_id": chunk.rows["doc_id"],
                "n_bytes": doc_sizes,
                "removed": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": pc.if_else(chunk.rows["text"].is_valid(), remaining_text, None),
                "carried": chunk.rows["carried"],
            }
        )

    def _by_anchor(self, spans: Stretches) -> Stretches:
        keyed_spans = spans._replace(anchor=self._names(spans.anchor))
        return keyed_spans.take(np.argsort(keyed_spans.anchor))

    def _names(self, hashes: np.ndarray) -> np.ndarray:
        """Build routing keys by replacing the upper 32 bits of each hash with its shard id."""
        return (hashes >> 32) % self.post.addresses << 32 | hashes & 0xFFFFFFFF

    def _thinned_out(
        self, chunk: _DocumentChunk, hot_spans: Stretches
    ) -> Iterator[Mail]:
        """Yield local duplicates without their text, then the rest as single-window segments."""
        runs = flag_duplicate_windows(
            chunk.segments(hot_spans, self.window), self.window
        )
        duplicates = runs.take(runs.is_repeat)
        remaining = runs.take(~runs.is_repeat)
        span_columns = {
            "start": duplicates.start,
            "length": duplicates.windows + self.window - 1,
        }
        known_duplicates = build_records(
            SEGMENT_DTYPE, receiver=chunk.number, sender=chunk.number, **span_columns
        )
        yield Mail(
            known_duplicates, to_binary_array(b"", known_duplicates["text_bytes"])
        )

        starts = concat_ranges(remaining.start, remaining.windows)
        single_windows = hot_spans.take(np.repeat(remaining.segment, remaining.windows))
        single_windows = single_windows._replace(
            start=starts, windows=np.ones_like(starts)
        )
        records, texts = chunk.segments(single_windows, self.window)
        routing_keys = self._names(
            substring_hashes(flatten_to_bytes(texts)[0], self.window, self.window)
        )
        records["receiver"], records["key"] = routing_keys >> 32, routing_keys
        yield Mail(records, texts)

    def _judged(self, segments: Mail) -> tuple[Mail, Mail]:
        """Return duplicate spans and the segments that may still hold a window's first occurrence."""
        runs = flag_duplicate_windows(segments, self.window)
        duplicates = runs.take(runs.is_repeat)
        chunk_ids = segments.records["sender"][duplicates.segment]
        candidates = segments.take(np.unique(runs.segment[~runs.is_repeat]))
        return (
            _build_span_messages(
                chunk_ids, duplicates.start, duplicates.windows + self.window - 1
            ),
            candidates,
        )

    def _merged(
        self, chunk: _DocumentChunk, spans: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Merge overlapping or adjacent ``spans`` and return document indices, starts and stops."""
        spans = spans[np.argsort(spans["start"])]
        starts = spans["start"].astype(np.int64)
        stops = np.maximum.accumulate(starts + spans["length"])
        doc_indices = np.searchsorted(chunk.offsets, starts, "right") - 1
        if self.whole_characters:
            is_continuation = np.append(chunk.text & 0xC0 == 0x80, False)
            is_continuation[chunk.offsets] = False
            for _ in range(3):
                starts = starts - is_continuation[starts]
                stops = stops + is_continuation[stops]
        is_run_start = change_mask(doc_indices)
        is_run_start[1:] |= starts[1:] > stops[:-1]
        return (
            doc_indices[is_run_start],
            starts[is_run_start],
            stops[np.roll(is_run_start, -1)],
        )


def _build_span_messages(
    chunk_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Mail:
    return Mail(
        build_records(_SPAN_DTYPE, receiver=chunk_ids, start=starts, length=lengths)
    )
