"""Salted join for skewed join keys.

Each key is split into as many salt buckets as there are shuffle partitions by hashing ``spread``,
a value that varies within the key. Lookup rows are replicated only to the buckets their key uses.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeflow.session import get_shuffle_partitions


def with_salt(df: DataFrame, spread: Column | str) -> DataFrame:
    """Add the salt column ``_stripe``, derived from a hash of ``spread``."""
    n_buckets = get_shuffle_partitions(df.sparkSession)
    return df.withColumn("_stripe", F.pmod(F.xxhash64(spread), F.lit(n_buckets)))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    spread: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Salt ``df`` and join it to ``lookup``, which must have at most one row per ``join_key``."""
    salted = with_salt(df, spread)
    replicated_lookup = (
        salted.select(join_key, "_stripe").distinct().join(lookup, join_key)
    )
    return salted.join(replicated_lookup, [join_key, "_stripe"], how).drop("_stripe")
