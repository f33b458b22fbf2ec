"""Identify a text's language by finding the context tree that compresses it best."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeflow.llm.batches import flatten_to_bytes, find_runs
from hazeflow.llm.language.context_tree import MAX_ORDER, ContextTree, extract_ngrams
from hazeflow.sources.workspace import materialize_to_parquet

UNDETERMINED = "und"
DEFAULT_ORDER = 3
MAX_NGRAMS = 1_000_000

_BYTES_AT_ONCE = 4 << 20

# Pruning ranks log-scale count bins, since any corpus has at most a few hundred of them.
_BINS_PER_DOUBLING = 4


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    @classmethod
    def of(cls, ngrams: DataFrame) -> Self:
        """Build a model from ``count_language_ngrams`` output, fresh or loaded from storage."""
        table, trees = ngrams.toArrow(), {}
        for lang in sorted(table["lang"].unique().to_pylist()):
            lang_ngrams = table.filter(pc.field("lang") == lang).select(
                ["order", "gram", "count"]
            )
            trees[lang] = ContextTree(
                *(column.to_numpy() for column in lang_ngrams.columns)
            )
        return cls(pc.max(table["order"]).as_py() or 0, trees)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits for each text (rows) and language (columns)."""
        text, offsets = flatten_to_bytes(texts)
        bits = np.zeros((len(texts), len(self.trees)))
        for start, stop in _batch_ranges(len(text)):
            # Dictionary-encode so each distinct n-gram is scored only once per tree.
            ngrams = pa.array(
                extract_ngrams(text, offsets, start, stop, self.order)
            ).dictionary_encode()
            distinct = ngrams.dictionary.to_numpy()
            indices = ngrams.indices.to_numpy()
            batch_offsets = offsets.clip(start, stop) - start
            rows = np.flatnonzero(np.diff(batch_offsets))
            for lang_idx, tree in enumerate(self.trees.values()):
                bits_per_byte = tree.code_lengths(distinct).take(indices)
                bits[rows, lang_idx] += np.add.reduceat(
                    bits_per_byte, batch_offsets[rows]
                )
        return bits

    def identify(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, its posterior under a uniform prior.

        Ties are broken by language name. The result is ``UNDETERMINED`` with a score of 0 if the
        text is null or has no letters, or if the model has no languages.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def predict_batch(texts: pa.Array) -> pa.Array:
            return broadcast_model.value._best(texts)

        text_with_letters = F.when(text.rlike(r"\p{L}"), text)
        return F.arrow_udf(predict_batch, "lang_pred string, score double")(
            text_with_letters
        )

    def _best(self, texts: pa.Array) -> pa.Array:
        lang_indices = np.full(len(texts), len(self.trees))
        scores = np.zeros(len(texts))
        if self.trees:
            valid_rows = np.flatnonzero(texts.is_valid())
            bits = self.code_lengths(texts)[valid_rows]
            lang_indices[valid_rows] = bits.argmin(axis=1)
            scores[valid_rows] = 1 / np.exp2(
                bits.min(axis=1, keepdims=True) - bits
            ).sum(axis=1)
        labels = pa.array([*self.trees, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def fit_language_model(
    docs: DataFrame, order: int = DEFAULT_ORDER, max_grams: int = MAX_NGRAMS
) -> LanguageModel:
    """Fit a model on ``docs``. For reuse across jobs, save ``count_language_ngrams`` output."""
    return LanguageModel.of(count_language_ngrams(docs, order, max_grams))


def count_language_ngrams(
    docs: DataFrame, order: int = DEFAULT_ORDER, max_grams: int = MAX_NGRAMS
) -> DataFrame:
    """Count n-grams per language over rows with a non-null ``lang`` and a non-empty ``text``.

    Rows are not deduplicated and other columns are ignored. Model size is bounded for any corpus:
    each language keeps all unigrams plus its most frequent longer n-grams, up to an equal share of
    ``max_grams``. Predictions for pruned n-grams back off to a shorter context.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    return _prune_ngrams(materialize_to_parquet(_count_ngrams(docs, order)), max_grams)


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Return ``lang``, ``order``, ``gram`` and ``count`` for all orders up to ``order``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                text, offsets = flatten_to_bytes(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                for start, stop in _batch_ranges(len(text)):
                    ngrams = np.sort(extract_ngrams(text, offsets, start, stop, order))
                    run_starts, counts = find_runs(ngrams)
                    columns = [pa.repeat(lang, len(counts)), ngrams[run_starts], counts]
                    yield pa.record_batch(columns, ["lang", "gram", "count"])

    examples = docs.select("lang", "text").dropna()
    max_order_counts = examples.mapInArrow(
        count_partition, "lang string, gram bigint, count bigint"
    )
    suffixes = (
        F.col("gram").bitwiseAND(256 ** (level + 1) - 1) for level in range(order + 1)
    )
    return (
        max_order_counts.select(
            "lang", "count", F.posexplode(F.array(*suffixes)).alias("order", "gram")
        )
        .groupBy("lang", "order", "gram")
        .agg(F.sum("count").alias("count"))
    )


def _prune_ngrams(ngrams: DataFrame, max_grams: int) -> DataFrame:
    """Prune rare n-grams. A suffix is at least as frequent as its n-gram, so trees stay valid."""
    num_languages = ngrams.select("lang").distinct().count()
    if num_languages > max_grams:
        raise ValueError(f"{num_languages} languages do not fit into {max_grams} grams")
    count_bin = F.rint(F.log2("count") * _BINS_PER_DOUBLING)
    priority = F.when(F.col("order") == 0, np.inf).otherwise(count_bin)
    histogram = ngrams.groupBy("lang", priority.alias("worth")).agg(
        F.count("*").alias("grams")
    )
    cumulative_count = F.sum("grams").over(
        Window.partitionBy("lang").orderBy(F.desc("worth"))
    )
    should_keep = (F.col("grams") * num_languages <= max_grams) | (
        F.col("worth") == np.inf
    )
    retained_bins = histogram.withColumn("grams", cumulative_count).filter(should_keep)
    cutoffs = F.broadcast(
        retained_bins.groupBy("lang").agg(F.min("worth").alias("cutoff"))
    )
    return (
        ngrams.join(cutoffs, "lang").filter(priority >= F.col("cutoff")).drop("cutoff")
    )


def _batch_ranges(size: int) -> Iterator[tuple[int, int]]:
    return (
        (start, min(start + _BYTES_AT_ONCE, size))
        for start in range(0, size, _BYTES_AT_ONCE)
    )
