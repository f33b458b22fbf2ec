"""Score document quality with regularised quadratic discriminant analysis (Friedman, 1989).

Good and bad documents are each modelled as a Gaussian over the text statistics. Fitting needs only
sums and sums of products, so it takes a single aggregation over the labelled rows.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hazeflow.llm.text_statistics import RATIO_FEATURES, SIZE_FEATURES, text_statistics
from hazeflow.sources.files import Folder

NUM_FEATURES = len(SIZE_FEATURES) + len(RATIO_FEATURES)

# Prevents a feature that was constant in training from dominating the score when it varies.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian with a precomputed Cholesky factor of its covariance."""

    log_prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    def log_joint(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to a constant shared by all classes."""
        whitened = (features - self.mean).T.copy()
        for axis, row in enumerate(self.cholesky):
            whitened[axis] = (whitened[axis] - row[:axis] @ whitened[:axis]) / row[axis]
        mahalanobis = (whitened**2).sum(axis=0)
        return self.log_prior - np.log(self.cholesky.diagonal()).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A classifier with one Gaussian per label seen in training: 0 for bad, 1 for good."""

    classes: dict[int, Gaussian]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return P(label = 1) per row. With one class, return its label; with none, return 0.5."""
        if len(self.classes) < 2:
            return np.full(len(features), float(next(iter(self.classes), 0.5)))
        log_odds = self.classes[1].log_joint(features) - self.classes[0].log_joint(
            features
        )
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, features: Column | str) -> Column:
        """Apply ``probabilities`` to a column produced by ``text_statistics``."""

        def score_batch(batch: pa.Array) -> pa.Array:
            return pa.array(
                self.probabilities(batch.flatten().to_numpy().reshape(-1, NUM_FEATURES))
            )

        return F.arrow_udf(score_batch, DoubleType())(features)

    def save(self, file: Folder) -> None:
        """Write the model, including its Cholesky factors, to a new JSON file."""
        classes = [
            [
                label,
                gaussian.log_prior,
                gaussian.mean.tolist(),
                gaussian.cholesky.tolist(),
            ]
            for label, gaussian in self.classes.items()
        ]
        file.write_json(
            {"statistics": SIZE_FEATURES + RATIO_FEATURES, "classes": classes}
        )

    @classmethod
    def load(cls, file: Folder) -> Self:
        """The model that ``save`` wrote. One that was fitted to other statistics is refused."""
        stored = file.read_json()
        if tuple(stored["statistics"]) != SIZE_FEATURES + RATIO_FEATURES:
            raise ValueError(
                f"{file.path} was fitted to other statistics: {stored['statistics']}"
            )
        classes = {
            label: Gaussian(log_prior, np.array(mean), np.array(cholesky))
            for label, log_prior, mean, cholesky in stored["classes"]
        }
        return cls(classes)


def extract_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` for each row of ``docs``; null text counts as empty."""
    return docs.select("doc_id", text_statistics("text").alias("statistics"))


def fit_quality_model(
    features: DataFrame, labels: DataFrame, pooling: float = 0.3, ridge: float = 0.03
) -> QualityModel:
    """Fit a model on the ``extract_features`` rows whose ``quality`` in ``labels`` is 0 or 1.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards a
    diagonal covariance by ``ridge``. Labels with a null id or quality are ignored. Labels are
    deduplicated, but duplicate documents count once per occurrence.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
    )
    feature_cols = [F.col("statistics")[axis] for axis in range(NUM_FEATURES)]
    products = [
        a * b for a, b in combinations_with_replacement([F.lit(1.0), *feature_cols], 2)
    ]
    examples = features.select("doc_id", "statistics").join(valid_labels, "doc_id")
    terms = examples.select("quality", F.posexplode(F.array(*products)))
    sums = terms.groupBy("quality", "pos").agg(F.sum("col")).collect()

    rows, columns = np.triu_indices(NUM_FEATURES + 1)
    moments = {}
    for label, term, total in sums:
        matrix = moments.setdefault(
            label, np.zeros((NUM_FEATURES + 1, NUM_FEATURES + 1))
        )
        matrix[rows[term], columns[term]] = matrix[columns[term], rows[term]] = total
    return QualityModel(_fit_gaussians(moments, pooling, ridge) if moments else {})


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to rows scoring at least ``min_score``, unchanged and without a shuffle."""
    return docs.filter(model.score(text_statistics("text")) >= min_score)


def _fit_gaussians(
    moments: dict[int, np.ndarray], pooling: float, ridge: float
) -> dict[int, Gaussian]:
    """Fit one Gaussian per label from ``moments``, the summed outer products of (1, features)."""

    def scatter_matrix(matrix: np.ndarray) -> np.ndarray:
        return matrix[1:, 1:] - np.outer(matrix[0, 1:], matrix[0, 1:]) / matrix[0, 0]

    total_moments = sum(moments.values())
    total_count = total_moments[0, 0]
    pooled_cov = sum(map(scatter_matrix, moments.values())) / total_count
    diagonal_cov = np.diag(scatter_matrix(total_moments).diagonal() / total_count)
    classes = {}
    for label, matrix in moments.items():
        count = matrix[0, 0]
        covariance = (1 - pooling) * scatter_matrix(
            matrix
        ) / count + pooling * pooled_cov
        covariance = (1 - ridge) * covariance + ridge * diagonal_cov
        cholesky = np.linalg.cholesky(covariance + _MIN_VARIANCE * np.eye(NUM_FEATURES))
        classes[label] = Gaussian(
            np.log(count / total_count), matrix[0, 1:] / count, cholesky
        )
    return classes
