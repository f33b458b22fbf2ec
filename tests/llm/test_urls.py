"""Tests for URL rule matching and host reputation smoothed with domain and suffix priors."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazeflow.llm import queries
from hazeflow.llm.corpus import read_corpus
from hazeflow.llm.urls.addresses import (
    Rule,
    domain_of,
    parse_public_suffix_list,
    suffix_of,
)
from hazeflow.llm.urls.page_filter import classify_pages, contains_spam_words
from hazeflow.llm.urls.reputation import beta_quantiles, compute_host_reputation
from hazeflow.llm.urls.rule_tables import RULE_SCHEMA, with_matching_rule
from tests.llm.documents import with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"

# Synthetic URLs with their expected host, path and matching rule.
URL_CASES = [
    (
        "https://WWW.Example.com/en/A?b#c",
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    ("http://awww.example.com/en/", "awww.example.com", "/en/", "example.com/en/"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/"),
    ("http://example.com?x=/en/", "example.com", "", None),
    ("x?y://net/es/\n://org/", "net", "/es/\n://org/", "net/es/"),
    ("ftp://Ü@example.net:21/fr/", "Ü@example.net:21", "/fr/", None),
    ("http://internet/es/" + "a" * 100_000, "internet", "/es/" + "a" * 100_000, None),
    ("file:///en/", "", "/en/", None),
    ("example.com/en/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def compute_host_reputations(spark, counts):
    """Return reputation rows by host, given each host's (bad, good, unlabelled) page counts."""
    rows = [
        (host, label)
        for host, label_counts in counts.items()
        for label, count in zip((True, False, None), label_counts)
        for _ in range(count)
    ]
    labels_df = spark.createDataFrame(rows, "host string, is_bad boolean")
    return {row.host: row for row in compute_host_reputation(labels_df).collect()}


@pytest.mark.parametrize("as_table", [False, True])
def test_longest_matching_rule_determines_verdict(spark, as_table):
    rules = (
        spark.createDataFrame(queries.URL_RULES, RULE_SCHEMA)
        if as_table
        else queries.URL_RULES
    )
    rows = [(page_id, url_case[0], None) for page_id, url_case in enumerate(URL_CASES)]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[0]], PAGE_SCHEMA)
    )
    actual = classify_pages(
        pages_df, contains_spam_words(F.col("html")), rules
    ).collect()
    verdicts = {rule.host + rule.path: rule.verdict for rule in queries.URL_RULES}
    assert len(actual) == len(rows) + 1
    for row in actual:
        assert row[1:5] == (
            *URL_CASES[row.page_id][1:],
            verdicts.get(row.rule, "allow"),
        )


@pytest.mark.parametrize("count", [0, 150])
def test_rule_table_lookup_matches_brute_force(spark, count):
    rng = random.Random(3)

    def random_host_and_path():
        labels = rng.choices(["a", "b", "ab", "é", ""], k=rng.randint(1, 4))
        return ".".join(labels), "".join(rng.choices("/x😀", k=rng.randint(0, 4)))

    def find_longest_match(host, path):
        matches = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[1]}") and path.startswith(r[2])
        ]
        matches.sort(
            key=lambda rule: (-len(rule[1] + rule[2]), rule[0] != "block", rule[1])
        )
        return next(((rule[1] + rule[2], rule[0]) for rule in matches), None)

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(count)
    ]
    invalid_rules = [
        ("block", None, ""),
        ("block", "a", None),
        (None, "a", ""),
        ("maybe", "b", ""),
    ]
    rows = [(page_id, *random_host_and_path()) for page_id in range(600)]
    actual_df = with_matching_rule(
        spark.createDataFrame(rows, "page_id bigint, host string, path string"),
        spark.createDataFrame(rules + rules[:20] + invalid_rules, RULE_SCHEMA),
        spread=F.col("page_id"),
    )
    expected = Counter(
        (page_id, find_longest_match(host, path)) for page_id, host, path in rows
    )
    assert Counter(actual_df.select("page_id", "fitting").collect()) == expected


@pytest.mark.parametrize("as_table", [False, True])
def test_only_rule_path_is_case_sensitive(spark, as_table):
    rules = [Rule("block", "Shop.TEST", "/Ads/"), Rule("allow", "shop.test", "/Ads/")]
    rows = [(1, "http://www.shop.test/Ads/1", ""), (2, "http://SHOP.test/ads/1", "")]
    actual_df = classify_pages(
        spark.createDataFrame(rows, PAGE_SCHEMA),
        contains_spam_words(F.col("html")),
        spark.createDataFrame(rules, RULE_SCHEMA) if as_table else rules,
    )
    verdicts = actual_df.select("page_id", "rule", "verdict").collect()
    assert sorted(verdicts) == [(1, "shop.test/Ads/", "block"), (2, None, "allow")]


def test_spam_words_are_case_insensitive(spark):
    assert (
        spark.range(1)
        .select(contains_spam_words(F.lit("A LOTTERY!"), ["Lottery"]))
        .first()[0]
    )


def test_suffix_list_supports_multi_label_entries_wildcards_and_exceptions(spark):
    # A synthetic suffix list, followed by the expected suffix and domain of each test host.
    suffixes = parse_public_suffix_list(
        "// comment\n\ntest\nCO.test\nk12.co.test note\n*.city.test\n!hall.city.test\n"
    )
    expected = {
        "www.a.test": ("test", "a.test"),
        "www.a.co.test:80": ("co.test", "a.co.test"),
        "www.a.k12.co.test": ("k12.co.test", "a.k12.co.test"),
        "www.ak12.co.test": ("co.test", "ak12.co.test"),
        "www.a.north.city.test": ("north.city.test", "a.north.city.test"),
        "www.a.hall.city.test": ("city.test", "hall.city.test"),
        "k12.co.test": ("k12.co.test", "k12.co.test"),
        "www.a.unlisted": ("unlisted", "a.unlisted"),
        "": ("", ""),
    }
    hosts_df = spark.createDataFrame(zip(expected), "host string")
    host = F.col("host")
    actual_df = hosts_df.select(
        host, F.struct(suffix_of(host, suffixes), domain_of(host, suffixes))
    )
    assert dict(actual_df.collect()) == expected
    assert hosts_df.select(domain_of(F.lit("www.a.co.uk"), [])).first()[0] == "co.uk"


def test_empty_input_produces_no_verdicts(spark):
    assert classify_pages(spark.createDataFrame([], PAGE_SCHEMA), F.lit(True)).isEmpty()


def test_spam_words_match_whole_words_only(spark):
    rows = [("<b>CASINO</b>",), ("alphabets spills",), ("",), (None,)]
    actual_df = spark.createDataFrame(rows, "html string").select(
        contains_spam_words(F.col("html"))
    )
    assert [row[0] for row in actual_df.collect()] == [True, False, None, None]


def test_extracts_domain_and_suffix(spark):
    rows = [
        ("a.b.example.org", "example.org", "org"),
        ("me@shop.example.co.uk.:80", "example.co.uk", "co.uk"),
        ("192.0.2.7:8080", "192.0.2.7", "192.0.2.7"),
        ("localhost", "localhost", "localhost"),
        ("", "", ""),
    ]
    hosts_df = spark.createDataFrame([row[:1] for row in rows], "host string")
    host = F.col("host")
    assert hosts_df.select(host, domain_of(host), suffix_of(host)).collect() == rows


@pytest.mark.parametrize("level", [0.05, 0.5])
def test_beta_quantiles_match_samples(level):
    shapes = np.array(
        [(1, 1), (0.5, 0.5), (3, 40), (40, 0.9), (0.05, 9), (2e6, 1e6), (6, 0.2)]
    )
    samples = np.random.default_rng(0).beta(*shapes.T, size=(400_000, len(shapes)))
    expected = np.quantile(samples, level, axis=0)
    assert beta_quantiles(*shapes.T, level) == pytest.approx(expected, abs=0.004)


def test_hosts_with_few_labels_shrink_towards_domain_prior(spark):
    counts = {f"h{n}.bad.test": (28, 2) for n in range(8)}
    counts |= {f"h{n}.good.test": (1, 29) for n in range(8)}
    counts |= {
        "new.bad.test": (0, 0, 1),
        "once.good.test": (1,),
        "hacked.good.test": (60, 1),
    }
    reputations = compute_host_reputations(spark, counts)
    assert reputations["new.bad.test"].bad_rate > 0.85
    assert (
        reputations["once.good.test"].bad_rate_bound
        < 0.5
        < reputations["hacked.good.test"].bad_rate_bound
    )
    assert (
        reputations["h0.good.test"].bad_rate < 0.1
        and reputations["h0.bad.test"].bad_rate_bound > 0.8
    )


def test_prior_strength_is_estimated_from_hosts(spark):
    rng = np.random.default_rng(1)
    bad_counts = rng.binomial(20, rng.beta(3, 7, 600)).tolist()
    reputations = compute_host_reputations(
        spark, {f"h{n}.one.test": (k, 20 - k) for n, k in enumerate(bad_counts)}
    )
    actual = [reputations[f"h{n}.one.test"].bad_rate for n in range(600)]
    assert actual == pytest.approx([(3 + k) / (10 + 20) for k in bad_counts], abs=0.03)


def test_url_verdicts_query_blocks_only_by_rule_or_spam_rate(spark, sample_dir):
    actual = queries.url_verdicts(spark, sample_dir).collect()
    assert len(actual) == read_corpus(spark, sample_dir, "pages").count()
    for row in actual:
        if row.rule is None:
            assert (row.verdict == "block") == (row.bad_rate_bound > 0.5)
        assert (row.bad_rate > 0.3) == any(
            word in row.host for word in ("bets", "casino", "pills")
        )
