"""Add group-level aggregates to each row, using salting to spread a group across tasks."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# (aggregate function, input column). The function must be able to merge its own partial results.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]

_SALT_BUCKETS = 4096


def with_group_totals(
    df: DataFrame, key: str, member: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add a sum, minimum or maximum over all rows that share a non-null ``key``.

    Groups are salted by ``member``, a column that varies within each group. The final aggregation
    merges only one partial result per salt bucket, and the salt also distributes the join back.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(member), F.lit(_SALT_BUCKETS)))
    subtotals = salted.groupBy(key, "_salt").agg(
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregates.items()
        )
    )
    group_window = Window.partitionBy(key)
    group_totals = subtotals.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted.join(group_totals, [key, "_salt"]).select(*df.columns, *aggregates)
