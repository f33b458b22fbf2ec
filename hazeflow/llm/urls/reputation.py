"""Estimate each host's bad-page rate with hierarchical empirical Bayes.

Each level has a beta prior: a suffix's is centred on the global rate, a registered domain's on its
suffix's posterior mean, and a host's on its domain's posterior mean. Each level's prior strength is
estimated from its overdispersion relative to the binomial distribution.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeflow.llm.skew import with_sum_by_key
from hazeflow.llm.urls.addresses import MULTI_LABEL_SUFFIXES, domain_of, suffix_of
from hazeflow.sources.workspace import materialize_to_parquet

# Minimum and maximum prior strength, as an effective sample size in pages.
_PRIOR_STRENGTH_BOUNDS = (1.0, 1000.0)

_LOG_ODDS_GRID = np.linspace(-12, 12, 385)
_HOSTS_PER_BATCH = 1024
_MIN_BETA_SHAPE = 1e-3


def compute_host_reputation(
    page_labels: DataFrame,
    confidence: float = 0.95,
    long_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Return one reputation row per ``host``. A null ``is_bad`` marks an unlabelled page.

    ``host_pages`` and ``host_bad`` count the host's labelled and bad pages. ``bad_rate`` is the
    posterior mean and ``bad_rate_bound`` the lower credible bound at ``confidence``. A host without
    labelled pages falls back to its domain's prior; with no labels at all, ``bad_rate`` is 0.5.
    """
    counts = page_labels.groupBy("host").agg(
        F.count("is_bad").alias("host_pages"), F.count_if("is_bad").alias("host_bad")
    )
    hosts = materialize_to_parquet(counts)
    for level, parent_of in (("domain", domain_of), ("suffix", suffix_of)):
        sum_cols = {
            f"{level}_{name}": F.col(f"host_{name}") for name in ("pages", "bad")
        }
        with_parent = hosts.withColumn(level, parent_of(F.col("host"), long_suffixes))
        hosts = materialize_to_parquet(
            with_sum_by_key(with_parent, level, spread="host", **sum_cols)
        )

    bad_count, page_count = hosts.agg(F.sum("host_bad"), F.sum("host_pages")).first()
    hosts = hosts.withColumn(
        "bad_rate", F.lit(((bad_count or 0) + 0.5) / ((page_count or 0) + 1))
    )
    for level in ("suffix", "domain", "host"):
        prior_strength = _estimate_prior_strength(hosts, level)
        bad_count = F.col(f"{level}_bad")
        alpha = prior_strength * F.col("bad_rate") + bad_count
        beta = (
            prior_strength * (1 - F.col("bad_rate"))
            + F.col(f"{level}_pages")
            - bad_count
        )
        posterior = {"alpha": alpha, "beta": beta, "bad_rate": alpha / (alpha + beta)}
        hosts = hosts.withColumns(posterior)

    def compute_lower_bound(alphas: pa.Array, betas: pa.Array) -> pa.Array:
        return pa.array(
            beta_quantiles(alphas.to_numpy(), betas.to_numpy(), 1 - confidence)
        )

    lower_bound = F.arrow_udf(compute_lower_bound, "double")("alpha", "beta").alias(
        "bad_rate_bound"
    )
    return hosts.select(
        "host", "domain", "suffix", "host_pages", "host_bad", "bad_rate", lower_bound
    )


def beta_quantiles(
    alphas: np.ndarray, betas: np.ndarray, probability: float
) -> np.ndarray:
    """Compute beta quantiles by integrating in log-odds space, where the density is smooth."""
    quantiles = np.empty(len(alphas))
    for start in range(0, len(alphas), _HOSTS_PER_BATCH):
        batch = slice(start, start + _HOSTS_PER_BATCH)
        a, b = (
            np.maximum(shapes[batch, None], _MIN_BETA_SHAPE)
            for shapes in (alphas, betas)
        )
        mode = np.log(a / b)
        scale = np.sqrt(1 / a + 1 / a**2 + 1 / b + 1 / b**2)
        log_odds = mode + scale * (_LOG_ODDS_GRID[1:] + _LOG_ODDS_GRID[:-1]) / 2
        log_density = a * log_odds - (a + b) * np.logaddexp(0, log_odds)
        mass = np.exp(log_density - log_density.max(axis=1, keepdims=True))
        remaining_mass = probability * mass.sum(axis=1, keepdims=True) - (
            mass.cumsum(axis=1) - mass
        )
        cells = (
            (remaining_mass / np.maximum(mass, 1e-300))
            .clip(0, 1)
            .sum(axis=1, keepdims=True)
        )
        quantile_log_odds = mode + scale * (
            _LOG_ODDS_GRID[0] + cells * (_LOG_ODDS_GRID[1] - _LOG_ODDS_GRID[0])
        )
        quantiles[batch] = np.exp(-np.logaddexp(0, -quantile_log_odds[:, 0]))
    return quantiles


def _estimate_prior_strength(hosts: DataFrame, level: str) -> float:
    """Estimate the prior strength for ``level`` by the beta-binomial method of moments.

    Uses ``bad_rate`` as the prior mean.
    """
    page_count = F.col(f"{level}_pages").cast("double")
    rate = F.col("bad_rate")
    # A group's totals are repeated on each of its host rows, so weight the rows to count it once.
    weight = F.try_divide("host_pages", page_count)
    binomial_var = page_count * rate * (1 - rate)
    excess_var = F.sum(
        weight * ((F.col(f"{level}_bad") - page_count * rate) ** 2 - binomial_var)
    )
    correlation = hosts.agg(
        F.try_divide(excess_var, F.sum(weight * binomial_var * (page_count - 1)))
    ).first()[0]
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if correlation is None:
        return min_strength
    return max(1 / max(correlation, 1 / (max_strength + 1)) - 1, min_strength)
