"""The quality classifier matches the discriminant formula and filters out corrupted text."""

import zlib

import numpy as np
import pytest

from hazeflow.llm import queries
from hazeflow.llm.corpus import read_corpus
from hazeflow.llm.quality import (
    NUM_FEATURES,
    QualityModel,
    fit_quality_model,
    filter_by_quality,
    extract_features,
)
from hazeflow.llm.text_statistics import (
    RATIO_FEATURES,
    SIZE_FEATURES,
    compute_statistics,
)
from tests.llm.documents import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_corrupted_text(seed):
    """Generate synthetic, deliberately corrupted text."""
    words = generate_text(seed, 40 + seed).split()
    return ["!! ".join(words).upper(), " | ".join(words), f"{words[0]} " * len(words)][
        seed % 3
    ]


def test_computes_statistics_for_short_text():
    stats = dict(
        zip(
            SIZE_FEATURES + RATIO_FEATURES,
            compute_statistics("Aé b 1 #\nAé b.\n\nAé b.".encode()),
        )
    )
    assert np.expm1(stats["words"]) == pytest.approx(8)
    assert np.expm1(stats["word_length"]) == pytest.approx(13 / 8)
    assert np.sin(stats["symbols"]) ** 2 == pytest.approx(1 / (13 + 10))
    assert np.sin(stats["repeated_lines"]) ** 2 == pytest.approx(1 / (3 + 3))


def test_model_round_trip_preserves_scores(spark, folder):
    rows = [
        (n, generate_text(n, 60) if n % 2 else generate_corrupted_text(n))
        for n in range(30)
    ]
    labels_df = spark.createDataFrame([(n, n % 2) for n, _ in rows], LABEL_SCHEMA)
    model = fit_quality_model(extract_features(documents(spark, rows)), labels_df)
    model.save(folder / "model.json")
    loaded_model = QualityModel.load(folder / "model.json")
    features = np.array([compute_statistics(text.encode()) for _, text in rows])
    for label in (0, 1):
        expected, actual = (
            m.classes[label].log_joint(features) for m in (model, loaded_model)
        )
        assert actual == pytest.approx(expected)

    (folder / "other.json").write_json({"statistics": ["words"], "classes": []})
    with pytest.raises(ValueError, match="other statistics"):
        QualityModel.load(folder / "other.json")


def test_scores_match_regularized_gaussian_posterior(spark):
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, 300)
    features = (
        rng.normal(size=(300, NUM_FEATURES)) * (1 + labels[:, None] / 3)
        + labels[:, None] / 4
    )
    features_df = spark.createDataFrame(
        enumerate(features.tolist()), ["doc_id", "statistics"]
    )
    labels_df = spark.createDataFrame(enumerate(labels.tolist()), LABEL_SCHEMA)
    model = fit_quality_model(
        features_df, labels_df.union(labels_df), pooling=0.25, ridge=0.1
    )

    classes = [features[labels == label] for label in (0, 1)]
    pooled_cov = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in classes) / 300
    )
    joint = []
    for samples in classes:
        shrunk_cov = 0.9 * (0.75 * np.cov(samples.T, bias=True) + 0.25 * pooled_cov)
        shrunk_cov += np.diag(0.1 * features.var(axis=0) + 1e-4)
        centered = features - samples.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(shrunk_cov), centered
        )
        joint.append(
            len(samples) * np.exp(-distances / 2) / np.sqrt(np.linalg.det(shrunk_cov))
        )
    assert model.probabilities(features) == pytest.approx(joint[1] / sum(joint))


def test_filter_drops_corrupted_text_and_preserves_clean_documents(spark):
    rows = [
        (n, generate_corrupted_text(n) if n % 4 == 0 else generate_text(n, 40 + 3 * n))
        for n in range(200)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    labels = [(n, int(n % 4 != 0)) for n in range(200) if n % 5] + [
        (None, 0),
        (5, None),
        (10, 7),
    ]
    model = fit_quality_model(
        extract_features(docs), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    filtered_df = filter_by_quality(docs, model)
    assert sorted(filtered_df.collect()) == sorted(
        docs.filter("doc_id % 4 != 0").collect()
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 0.5), ([(1, 1)], 1.0), ([(3, 0)], 0.0), ([(1, 1), (3, 0)], None)],
)
def test_scores_edge_case_rows_with_few_or_no_labels(spark, labels, expected):
    features_df = extract_features(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    model = fit_quality_model(features_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    scores = [row[0] for row in features_df.select(model.score("statistics")).collect()]
    assert len(scores) == len(make_edge_case_rows())
    assert all(
        0 <= score <= 1 if expected is None else score == expected for score in scores
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    model = fit_quality_model(
        extract_features(docs), spark.createDataFrame([(1, 1)], LABEL_SCHEMA)
    )
    assert filter_by_quality(docs, model).isEmpty()


def test_query_is_accurate_on_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path
):
    labels_df = read_corpus(spark, sample_dir, "labels")
    scores = sorted(queries.quality_scores(spark, sample_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scores
    )
    ground_truth = {row.doc_id: row.quality for row in labels_df.collect()}
    eval_rows = [row for row in scores if row.held_out and row.doc_id in ground_truth]
    assert (
        np.mean([row.predicted == ground_truth[row.doc_id] for row in eval_rows]) > 0.97
    )

    read_corpus(spark, sample_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels_df.filter("crc32(string(doc_id)) % 3 != 1").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    rerun_scores = sorted(queries.quality_scores(spark, str(tmp_path)).collect())
    assert [row.score for row in rerun_scores] == pytest.approx(
        [row.score for row in scores]
    )
