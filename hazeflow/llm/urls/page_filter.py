"""Classify pages as allowed or blocked using URL rules and host reputation."""

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeflow.llm.urls.addresses import (
    MULTI_LABEL_SUFFIXES,
    Rule,
    extract_host,
    match_longest_rule,
    extract_path,
)
from hazeflow.llm.urls.reputation import compute_host_reputation
from hazeflow.llm.urls.rule_tables import with_matching_rule
from hazeflow.operators.salting import salted_join
from hazeflow.sources.workspace import materialize_to_parquet

# Words that are typical of gambling, pharmacy, lending and adult spam.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "jackpot",
    "payday",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)


def contains_spam_words(html: Column, words: Sequence[str] = SPAM_WORDS) -> Column:
    """Flag pages that contain a spam word, as a weak label for an unlabelled crawl.

    Returns null for a page without content. A single page can be a false positive, which is why
    reputation is scored per host rather than per page.
    """
    text, words = F.lower(F.nullif(html, F.lit(""))), [word.lower() for word in words]
    # Prefilter with a much faster substring search, so most pages skip the regex.
    contains_any = reduce(operator.or_, map(text.contains, words))
    return contains_any & text.rlike(rf"\b(?:{'|'.join(map(re.escape, words))})\b")


def classify_pages(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] | DataFrame = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    long_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host rates for each page.

    ``is_bad`` is the page's label, or null if unlabelled. The longest matching rule sets the
    verdict. If no rule matches, a page is blocked when the lower posterior bound of its host's
    bad-page rate exceeds ``max_bad_rate``. Passing ``rules`` as a list avoids a shuffle; for more
    than a few dozen rules, pass a DataFrame with ``RULE_SCHEMA``.

    A ``url`` that is null or lacks ``://`` has an empty host and path, and such pages share one
    reputation. Duplicate rows are each counted and returned; other columns are ignored.
    """
    url = F.col("url")
    columns = (
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        is_bad.alias("is_bad"),
    )
    page_labels = materialize_to_parquet(pages.select("page_id", *columns))
    host_reputation = materialize_to_parquet(
        compute_host_reputation(page_labels, confidence, long_suffixes)
    )
    salt_key = F.xxhash64("page_id", "path")
    if isinstance(rules, DataFrame):
        pages_with_rule = with_matching_rule(page_labels, rules, salt_key)
    else:
        pages_with_rule = page_labels.withColumn(
            "fitting", match_longest_rule(F.col("host"), F.col("path"), rules)
        )
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, "block"
    ).otherwise("allow")
    return salted_join(pages_with_rule, host_reputation, "host", salt_key).select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        F.coalesce("fitting.verdict", reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_bound",
    )
