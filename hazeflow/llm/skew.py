"""Skew-resistant per-key aggregates and prefix sums.

Each key is split into salt buckets by ``spread``, as in :mod:`hazeflow.operators.salting`. Only one
partial aggregate per bucket is shuffled to the task that combines the results for a key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeflow.operators.salting import with_salt


def with_sum_by_key(
    rows: DataFrame, key: str, spread: Column | str, **amounts: Column
) -> DataFrame:
    """Add columns with the sums of ``amounts`` over all rows with the same non-null ``key``."""
    return _with_salted_aggregates(F.sum, rows, key, spread, amounts)


def with_min_by_key(
    rows: DataFrame, key: str, spread: Column | str, **values: Column
) -> DataFrame:
    """Add columns with the minima of ``values`` over all rows with the same non-null ``key``."""
    return _with_salted_aggregates(F.min, rows, key, spread, values)


def with_exclusive_prefix_sum(
    rows: DataFrame,
    output_col: str,
    amount: Column,
    key: str,
    spread: Column,
    ties: Sequence[str],
) -> DataFrame:
    """Add a column with the sum of ``amount`` over preceding rows with the same non-null ``key``.

    Rows follow a deterministic pseudorandom order based on ``spread``, with ``ties`` as tiebreakers.
    """
    salted = with_salt(rows, spread)
    bucket_totals = salted.groupBy(key, "_stripe").agg(F.sum(amount).alias("_total"))
    cumulative_total = F.sum("_total").over(Window.partitionBy(key).orderBy("_stripe"))
    bucket_offsets = bucket_totals.select(
        key, "_stripe", (cumulative_total - F.col("_total")).alias("_start")
    )
    bucket_window = Window.partitionBy(key, "_stripe").orderBy(spread, *ties)
    running_sum = F.sum(amount).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        salted.join(bucket_offsets, [key, "_stripe"])
        .withColumn(output_col, F.col("_start") + running_sum - amount)
        .drop("_stripe", "_start")
    )


def _with_salted_aggregates(
    agg_func: Callable,
    rows: DataFrame,
    key: str,
    spread: Column | str,
    values: dict[str, Column],
) -> DataFrame:
    salted = with_salt(rows, spread)
    partial_aggs = (agg_func(value).alias(name) for name, value in values.items())
    final_aggs = {name: agg_func(name).over(Window.partitionBy(key)) for name in values}
    aggregated = (
        salted.groupBy(key, "_stripe").agg(*partial_aggs).withColumns(final_aggs)
    )
    return salted.join(aggregated, [key, "_stripe"]).drop("_stripe")
