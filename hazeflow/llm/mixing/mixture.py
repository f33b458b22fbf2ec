"""Draw a shuffled, sharded mix in which every source meets its target to the word.

The documents of a source are laid end to end in a repeatable random order, and that line is
repeated until it is as long as the target. It is cut into blocks of equally many words, which the
splitting tree deals to shards. A document goes whole with the block in which it starts; only the
last of each source is cut short. Each shard is then shuffled by itself.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeflow.llm.corpus import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    document_key,
    deduplicate_by_key,
    unpack_with_text,
)
from hazeflow.llm.mixing.splitting_tree import assign_blocks_to_shards
from hazeflow.llm.mixing.targets import MAX_EPOCHS, with_cycled_weights, with_targets
from hazeflow.llm.skew import with_exclusive_prefix_sum
from hazeflow.operators.salting import salted_join
from hazeflow.session import get_shuffle_partitions
from hazeflow.sources.workspace import materialize_to_parquet


@dataclass(frozen=True)
class Mixture:
    """A planned mix.

    ``sources`` has ``source``, ``source_size``, ``weight``, ``target`` and its ``quota`` of blocks.
    ``line`` has each input row's ``key``, ``size`` and ``start`` in its source. ``copies`` has each
    use of a row: its ``epoch``, the words ``taken``, its ``shard`` and its ``position`` there.
    """

    docs: DataFrame
    sources: DataFrame
    line: DataFrame
    copies: DataFrame

    def usage(self) -> DataFrame:
        """For each input row: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``."""
        place = ["source_index", "start", "size", "key"]
        taken = self.copies.groupBy(*place).agg(F.sum("taken").alias("taken"))
        rows = self.line.join(taken, place, "left").fillna(0, ["taken"])
        return rows.select("key.doc_id", "size", "source_size", "target", "taken")

    def documents(self) -> DataFrame:
        """The mix with the input's columns, shard by shard in order. Repeats keep their id."""
        rows = self.copies.join(deduplicate_by_key(self.docs, _row_key()), "key")
        ordered = rows.repartition("shard").sortWithinPartitions("shard", "position")
        text = F.col("document.text")
        words = F.col("taken").cast("int")
        parts = F.split(
            text,
            F.lit(f"(?<=[^{WHITESPACE_CHARS}])(?=[{WHITESPACE_CHARS}])"),
            words + 1,
        )
        cut_short = F.array_join(F.slice(parts, 1, words), "")
        return unpack_with_text(
            ordered, F.when(F.col("taken") < F.col("size"), cut_short).otherwise(text)
        )


def plan_mixture(
    docs: DataFrame,
    weigh: Callable[[DataFrame], DataFrame] = with_cycled_weights,
    share: float = 1,
    max_epochs: float = MAX_EPOCHS,
    block_words: int = 4096,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mixture:
    """Plan a mix of ``share`` times all words of ``docs`` (``doc_id``, ``text``, ``source``).

    ``weigh`` adds a ``weight`` to the table of ``source`` and ``source_size``. A shard has at most
    ``shard_blocks`` blocks, and there are at least as many shards as shuffle partitions. Reruns
    with the same seed and number of partitions agree. Sources may be of any size, but every node of
    the tree lists them all, so there should be no more than some thousands.

    A null source is a source of its own. A null or blank text has size 0 and is never drawn. Each
    row counts by itself, also with a null or repeated id, and no rows give an empty mix. Other
    columns play no part.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    sized = materialize_to_parquet(
        docs.select(_row_key().alias("key"), "source", size.alias("size"))
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = with_targets(weigh(sizes), share, max_epochs).withColumns(
        {
            "source_index": F.row_number().over(Window.orderBy("source")) - 1,
            "words": F.least(F.round("target"), F.col("source_size") * max_epochs).cast(
                "bigint"
            ),
        }
    )
    sources = materialize_to_parquet(
        sources.withColumn("quota", F.ceil(F.col("words") / block_words))
    )
    line = materialize_to_parquet(_with_start_offsets(sized, sources, seed))

    blocks = sources.agg(F.sum("quota")).first()[0] or 0
    shards = max(get_shuffle_partitions(docs.sparkSession), -(-blocks // shard_blocks))
    dealt = assign_blocks_to_shards(
        sources.select("source_index", "quota"), shards, seed
    )
    shuffled = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), "source_index", "start", "epoch"),
        "source_index",
        "start",
        "epoch",
    )
    # The planner takes the tree for its one root row, and would broadcast all blocks.
    copies = _explode_epochs(line, block_words).join(
        dealt.hint("merge"), ["source_index", "block"]
    )
    positioned = copies.withColumn("position", F.row_number().over(shuffled) - 1)
    return Mixture(docs, sources, line, positioned)


def _row_key() -> Column:
    return document_key("text", "source")


def _with_start_offsets(sized: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """The rows with their source's figures and ``start``, the words before them in its line."""
    lot = F.xxhash64(F.lit(seed), "key")
    # Wrapped in a struct, the null source joins like any other.
    sized, sources = (
        rows.withColumn("source", F.struct("source")) for rows in (sized, sources)
    )
    figures = sources.select("source", "source_index", "source_size", "target", "words")
    rows = salted_join(sized, figures, "source", spread=lot).drop("source")
    return with_exclusive_prefix_sum(
        rows, "start", F.col("size"), "source_index", lot, ties=["key"]
    )


def _explode_epochs(line: DataFrame, block_words: int) -> DataFrame:
    """Each row once for every epoch in which it starts before its source has given enough."""
    epochs = F.expr("sequence(0, (words - 1 - start) div source_size)")
    return (
        line.filter("size > 0 AND start < words")
        .withColumn("epoch", F.explode(epochs))
        .withColumn("before", F.expr("epoch * source_size + start"))
        .select(
            "key",
            "source_index",
            "start",
            "size",
            "epoch",
            F.least("size", F.col("words") - F.col("before")).alias("taken"),
            F.expr(f"before div {block_words:d}").alias("block"),
        )
    )
