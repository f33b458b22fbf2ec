"""Batch many small records into a few compressed rows to reduce shuffle overhead.

A record of a few bytes would take ten times its size as its own Spark row. A *packet* holds all
records from one sender to one receiver. With millions of receivers, packets would shrink back to a
single record, so each packet then targets a range of receivers that later shuffles narrow down.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hazeflow.llm.batches import to_binary_array, flatten_to_bytes, find_runs
from hazeflow.session import get_shuffle_partitions

_ARROW_SCHEMA = pa.schema(
    {
        "receiver": pa.int32(),
        "sender": pa.int32(),
        "records": pa.binary(),
        "text": pa.binary(),
    }
)
PACKET_SCHEMA = from_arrow_schema(_ARROW_SCHEMA)


class Mail(NamedTuple):
    """A batch of messages: records with ``receiver`` and ``sender`` fields, and optional text.

    If ``texts`` is set, the records must also have a ``text_bytes`` field.
    """

    records: np.ndarray
    texts: pa.Array | None = None

    def take(self, indices: np.ndarray) -> "Mail":
        return Mail(
            self.records.take(indices),
            None if self.texts is None else self.texts.take(indices),
        )

    @staticmethod
    def joined(batches: list["Mail"]) -> "Mail":
        records, texts = zip(*batches)
        return Mail(np.concatenate(records), pa.concat_arrays(texts))


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes messages from ``addresses`` senders to the same number of receivers.

    Each sender or relay emits at most ``most_parcels`` packets at a time, and a relay handles about
    as much data as one sender. By default, two shuffles cover 16 million addresses.
    """

    addresses: int
    most_parcels: int = 4096

    def pack(self, sender: int, messages: Mail) -> pa.Table:
        """Serialize ``messages`` into packets for the first shuffle."""
        return _build_packets(sender, messages, self._fan ** (self._hops - 1))

    def delivered(self, packets: DataFrame, dtype: np.dtype) -> GroupedData:
        """Shuffle packets to their destinations and group them by receiver."""
        num_partitions = get_shuffle_partitions(packets.sparkSession)

        def relay_packets(packets: DataFrame, receivers_per_packet: int) -> DataFrame:
            def repack(key: tuple, table: pa.Table) -> pa.Table:
                return _build_packets(
                    key[0].as_py(), unpack_packets(table, dtype), receivers_per_packet
                )

            relay_input = packets.withColumn(
                "sender", F.expr(f"int(sender div {self._fan})")
            )
            repartitioned = relay_input.repartition(
                num_partitions, "sender", "receiver"
            )
            return repartitioned.groupBy("sender", "receiver").applyInArrow(
                repack, PACKET_SCHEMA
            )

        for hops_left in reversed(range(self._hops - 1)):
            packets = relay_packets(packets, self._fan**hops_left)
        return packets.repartition(num_partitions, "receiver").groupBy("receiver")

    @property
    def _hops(self) -> int:
        return next(
            hops for hops in range(1, 32) if self.most_parcels**hops >= self.addresses
        )

    @property
    def _fan(self) -> int:
        return math.ceil(self.addresses ** (1 / self._hops))


def make_record_dtype(**fields: str) -> np.dtype:
    """Return a structured dtype with ``receiver`` and ``sender`` followed by ``fields``."""
    return np.dtype(list({"receiver": "<u4", "sender": "<u4", **fields}.items()))


def build_records(dtype: np.dtype, **columns: np.ndarray | int) -> np.ndarray:
    """Build a structured array from ``columns``, filling omitted fields with zero."""
    records = np.zeros(np.broadcast(*columns.values()).size, dtype)
    for name, column in columns.items():
        records[name] = column
    return records


def unpack_packets(packets: pa.Table | pa.RecordBatch, dtype: np.dtype) -> Mail:
    """Deserialize ``packets`` into a single batch of messages."""
    byte_planes = [
        np.frombuffer(payload, np.uint8).reshape(dtype.itemsize, -1)
        for payload in _decompress_frames(packets["records"])
    ]
    record_bytes = np.vstack(
        [np.empty((0, dtype.itemsize), np.uint8), *(p.T.copy() for p in byte_planes)]
    )
    records = record_bytes.reshape(-1).view(dtype)
    if "text_bytes" not in dtype.names:
        return Mail(records)
    return Mail(
        records,
        to_binary_array(
            b"".join(_decompress_frames(packets["text"])), records["text_bytes"]
        ),
    )


def uncompressed_text_sizes(packets: pa.RecordBatch) -> np.ndarray:
    """Return the uncompressed size of each packet's text in bytes."""
    sizes = [
        zstandard.frame_content_size(frame.as_buffer()) for frame in packets["text"]
    ]
    return np.array(sizes, np.int64)


def _build_packets(sender: int, messages: Mail, receivers_per_packet: int) -> pa.Table:
    """Build one compressed packet for each range of ``receivers_per_packet`` receivers."""
    records, texts = messages.take(
        np.argsort(messages.records["receiver"], kind="stable")
    )
    receivers = records["receiver"] // receivers_per_packet
    # Transpose so that the same byte of every record is contiguous, which compresses far better.
    byte_planes = records.view(np.uint8).reshape(-1, records.itemsize).T
    data, offsets = (None, None) if texts is None else flatten_to_bytes(texts)
    compress = zstandard.ZstdCompressor(level=1).compress
    packets = []
    for start, count in zip(*find_runs(receivers)):
        packet = {"receiver": receivers[start], "sender": sender}
        packet["records"] = compress(byte_planes[:, start : start + count].copy())
        if texts is not None:
            packet["text"] = compress(data[offsets[start] : offsets[start + count]])
        packets.append(packet)
    return pa.Table.from_pylist(packets, _ARROW_SCHEMA)


def _decompress_frames(frames: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    return map(zstandard.ZstdDecompressor().decompress, frames.to_pylist())
