"""Join-based rule matching for blocklists with millions of entries, too large for an expression.

Uses equi-joins to avoid comparing each URL with a list of rules. Each suffix of the URL's host is
joined to the path lengths of its rules, and only path prefixes of those lengths are looked up.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeflow.llm.urls.addresses import lowercase_host
from hazeflow.operators.salting import salted_join
from hazeflow.sources.workspace import materialize_to_parquet

RULE_SCHEMA = "verdict string, host string, path string"


def with_matching_rule(pages: DataFrame, rules: DataFrame, spread: Column) -> DataFrame:
    """Add a ``fitting`` column, equivalent to ``match_longest_rule`` on ``host`` and ``path``.

    ``rules`` must have ``RULE_SCHEMA``. Rules are deduplicated, and those with a null field or a
    verdict other than allow or block are dropped. ``spread`` salts the join and should vary across
    rows with the same host and path.
    """
    valid_rules = (
        rules.select("verdict", "host", "path")
        .dropna()
        .filter("verdict IN ('allow', 'block')")
    )
    host = lowercase_host(F.col("host")).alias("host")
    deduped_rules = materialize_to_parquet(
        valid_rules.groupBy(host, "path").agg(F.max("verdict").alias("verdict"))
    )
    keyed_pages = pages.withColumn("address", F.struct("host", "path"))
    candidates = _candidate_rules(
        keyed_pages.select("address").distinct(), deduped_rules
    )
    verdicts = deduped_rules.select(F.struct("host", "path").alias("rule"), "verdict")

    name = F.concat("rule.host", "rule.path")
    precedence = F.struct(-F.length(name), F.col("verdict") != "block", "rule.host")
    best_matches = (
        salted_join(candidates, verdicts, "rule", spread="address")
        .groupBy("address")
        .agg(
            F.min_by(F.struct(name.alias("rule"), "verdict"), precedence).alias(
                "fitting"
            )
        )
    )
    return salted_join(
        keyed_pages, materialize_to_parquet(best_matches), "address", spread, "left"
    ).drop("address")


def _candidate_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each ``address`` into candidate ``rule`` join keys of host suffix and path prefix."""
    max_labels = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    host_suffixes = F.expr(
        f"transform(sequence(1, {max_labels:d}), n -> substring_index(address.host, '.', -n))"
    )
    hosts = addresses.withColumn("host", F.explode(F.array_distinct(host_suffixes)))
    path_lengths = rules.groupBy("host").agg(
        F.collect_set(F.length("path")).alias("lengths")
    )
    path_prefixes = F.array_distinct(
        F.transform("lengths", lambda length: F.left("address.path", length))
    )
    return (
        salted_join(hosts, path_lengths, "host", spread="address")
        .withColumn("path", F.explode(path_prefixes))
        .select("address", F.struct("host", "path").alias("rule"))
    )
