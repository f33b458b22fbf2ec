"""Code lengths match a reference PPM coder, and held-out documents are classified correctly."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hazeflow.llm import queries
from hazeflow.llm.corpus import read_corpus
from hazeflow.llm.language import identifier
from hazeflow.llm.language.identifier import (
    LanguageModel,
    fit_language_model,
    count_language_ngrams,
)
from tests.llm.documents import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

TRAINING_ROWS = [
    (n, generate_text(n, n, lang), lang)
    for n in range(1, 40)
    for lang in ("en", "de", "fr")
]


def reference_code_length(examples, text, order):
    def iter_contexts(text):
        padded = b"\xff" * order + text.encode()
        for position in range(order, len(padded)):
            yield [
                padded[position - size : position] for size in range(order, -1, -1)
            ], padded[position]

    context_counts, bits = defaultdict(Counter), 0
    for example in examples:
        for contexts, byte in iter_contexts(example):
            for context in contexts:
                context_counts[context][byte] += 1
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for context in contexts:
            if counts := context_counts.get(context):
                total = sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                ) + len(counts)
                bits -= math.log2((counts[byte] or len(counts)) / total)
                if counts[byte]:
                    break
                excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def predict_languages(docs, model):
    return dict(docs.select("doc_id", model.identify(F.col("text"))).collect())


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_across_chunk_boundaries(
    spark, monkeypatch, order
):
    model = fit_language_model(documents(spark, TRAINING_ROWS), order)
    monkeypatch.setattr(identifier, "_BYTES_AT_ONCE", 11)
    texts = [
        "t",
        "",
        generate_text(50, 30),
        "é",
        "zz 東京",
        generate_text(51, 30, "fr"),
    ]
    for lang, actual in zip(model.trees, model.code_lengths(pa.array(texts)).T):
        examples = [text for _, text, row_lang in TRAINING_ROWS if row_lang == lang]
        assert actual == pytest.approx(
            [reference_code_length(examples, text, order) for text in texts]
        )


def test_pruned_model_respects_size_limit_and_stays_normalized(spark):
    model = fit_language_model(documents(spark, TRAINING_ROWS), max_grams=450)
    for tree in model.trees.values():
        assert 100 < sum(len(level.grams) for level in tree._levels) <= 150
        for context in (b"the", b"sch", b"\xff\xff\xff", b"#?e"):
            ngrams = np.arange(256) + (int.from_bytes(context) << 8)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_model_from_stored_ngrams_matches_fitted_model(spark, folder):
    docs = documents(spark, TRAINING_ROWS)
    path = (folder / "grams").path
    count_language_ngrams(docs).write.parquet(path)
    loaded_model = LanguageModel.of(spark.read.parquet(path))
    assert predict_languages(docs, loaded_model) == predict_languages(
        docs, fit_language_model(docs)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    model = fit_language_model(docs)
    predictions = predict_languages(docs, model)
    assert {predictions[doc_id] for doc_id in (3, 4, 5, 6)} == {("und", 0.0)}
    assert {predictions[doc_id] for doc_id in (1, 7, None)} == {("en", 1.0)}
    assert predictions[-8][0] in model.trees and 0 < predictions[-8][1] <= 1
    assert predict_languages(documents(spark, []), model) == {}
    assert set(
        predict_languages(docs, fit_language_model(documents(spark, []))).values()
    ) == {("und", 0.0)}


def test_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(1, "same words", "fr"), (2, "same words", "de")])
    assert set(predict_languages(docs, fit_language_model(docs)).values()) == {
        ("de", 0.5)
    }


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    ground_truth = dict(
        read_corpus(spark, sample_dir, "documents").select("doc_id", "lang").collect()
    )
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert len(predictions) == len(ground_truth)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == ground_truth[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
