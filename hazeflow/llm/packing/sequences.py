"""Assign each piece to a sequence and an offset within it.

Only the length histogram is collected to the driver. The plan built from it lists *slots* for each
length, and pieces are assigned to slots by a distributed ranking within each length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeflow.llm.packing.patterns import PackingPattern, plan_sequences
from hazeflow.llm.packing.tokens import DEFAULT_SEQUENCE_LENGTH
from hazeflow.llm.skew import with_exclusive_prefix_sum
from hazeflow.sources.workspace import materialize_to_parquet

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "stop_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def pack(pieces: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH) -> DataFrame:
    """Add or overwrite ``sequence_id`` (from 0) and ``offset`` (from 0, with no gaps).

    Raises ``ValueError`` unless every ``length`` is between 1 and ``capacity``. Other columns are
    passed through and used as tie-breakers, so the result is deterministic. Duplicate rows are
    packed separately, and empty input produces no sequences.
    """
    pieces = materialize_to_parquet(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}"
        )
    # Each pattern nearly exhausts a length, so the slot count is bounded by the capacity alone.
    plan = np.fromiter(
        _iter_slots(plan_sequences(counts, capacity)), (np.int64, len(_SLOT_COLUMNS))
    )
    slots = F.broadcast(
        pieces.sparkSession.createDataFrame(pa.table(list(plan.T), _SLOT_COLUMNS))
    )

    hashed = pieces.select(
        "length", F.struct("*").alias("row"), F.xxhash64("*").alias("lot")
    )
    ranked = with_exclusive_prefix_sum(
        hashed, "rank", F.lit(1), "length", spread=F.col("lot"), ties=["row"]
    )
    rank_in_slot = F.col("rank") - F.col("first_rank")
    in_slot = (
        (F.col("length") == F.col("slot_length"))
        & (rank_in_slot >= 0)
        & F.expr("rank < stop_rank")
    )
    return ranked.join(slots, in_slot).select(
        "row.*",
        F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        (
            F.col("first_offset")
            + rank_in_slot % F.col("per_sequence") * F.col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("members"))
        .select(
            "sequence_id",
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.offset").alias("offsets"),
        )
    )


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    next_rank, sequence_id = Counter(), 0
    for num_sequences, contents in patterns:
        offset = 0
        for length, count in contents:
            yield length, next_rank[length], next_rank[
                length
            ] + num_sequences * count, sequence_id, count, offset
            next_rank[length] += num_sequences * count
            offset += length * count
        sequence_id += num_sequences
