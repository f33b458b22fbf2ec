"""Compute target word counts for a data mixture. All DataFrames have one row per source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_EPOCHS = 3


def with_cycled_weights(
    sources: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Add ``weight`` round-robin from ``cycle``, in code point order of ``source``, nulls last."""
    row_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return sources.withColumn(
        "weight", F.lit(list(map(float, cycle)))[row_index % len(cycle)]
    )


def with_targets(
    sources: DataFrame, fraction: float = 1, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """Add ``target`` by allocating ``fraction`` of the total ``source_size`` by ``weight``.

    Each target is capped at ``max_epochs`` times its source size, and the excess is redistributed
    by weight. This is water-filling in closed form: sources saturate in order of cap per unit
    weight, and the water level (words per unit weight for the remaining sources) is the maximum
    over all prefixes of saturated sources. Sources without a positive weight get a target of zero.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight"))
    cap = F.when(
        weight.isNotNull(), F.col("source_size") * float(max_epochs)
    ).otherwise(0.0)
    saturation_order = Window.orderBy(cap / weight, "source")
    all_rows = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    saturated_size = (
        F.sum(cap).over(saturation_order.rowsBetween(Window.unboundedPreceding, 0))
        - cap
    )
    remaining_weight = F.sum(weight).over(
        saturation_order.rowsBetween(0, Window.unboundedFollowing)
    )
    level = (
        F.sum("source_size").over(all_rows) * float(fraction) - saturated_size
    ) / remaining_weight
    target = F.least(cap, F.max("_level").over(all_rows) * weight)
    return (
        sources.withColumn("_level", level).withColumn("target", target).drop("_level")
    )
