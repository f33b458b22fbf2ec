"""Ordered per-group operations that stay parallel under data skew.

A window function sorts each group in one task. That is the cheapest plan for regular groups but
does not scale to a city with a third of all readings. :func:`per_group` therefore runs the same
computation with two strategies. Regular groups are shuffled once and use plain windows. Hot groups
are range-partitioned into slices by sort order; each slice is scanned by its own task and then
corrected using one summary row from each other slice. Both strategies return the same rows, and
both scale by adding tasks rather than growing them.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from hazeflow.session import get_shuffle_partitions
from hazeflow.sources.workspace import reliable_checkpoint

# Groups of up to this many rows are never split: one task sorts them in about a second.
HOT_GROUP_ROWS_SETTING = "spark.hazeflow.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 500_000

# Target average rows per task. Spark sizes tasks by compressed bytes, but a reading takes about
# twenty times its compressed size during aggregation and sorting.
TASK_ROWS_SETTING = "spark.hazeflow.taskRows"
DEFAULT_TASK_ROWS = 500_000

_SAMPLED_ROWS_PER_HOT_GROUP = 1_000
# Number of slices for a group at the hot threshold; larger groups get proportionally more.
_MIN_SLICES = 4


class WindowOperation(ABC):
    """A window function over an ordered group whose results can be merged across slices."""

    def __init__(self, value: Column | str):
        self.value = value

    @abstractmethod
    def within(self, window: WindowSpec) -> Column:
        """Compute the result when ``window`` covers the whole group."""

    @abstractmethod
    def summary(self, position: Column) -> Column:
        """Compute the per-slice aggregate that the other slices need."""

    @abstractmethod
    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute a slice's carry-over value from the summaries of its group's slices."""

    @abstractmethod
    def stitched(self, window: WindowSpec, carry: Column) -> Column:
        """Compute the result when ``window`` covers one slice, corrected by ``carry``."""


class RunningSum(WindowOperation):
    """The cumulative sum of a non-null value, including the current row."""

    def within(self, window):
        return F.sum(self.value).over(_frame_through_current_row(window))

    def summary(self, position):
        return F.sum(self.value)

    def carry(self, summary, summary_window):
        return F.sum(summary).over(_frame_before_current_row(summary_window))

    def stitched(self, window, carry):
        return F.coalesce(carry, F.lit(0)) + self.within(window)


class RowNumber(RunningSum):
    """The 1-based row number within a group."""

    def __init__(self):
        super().__init__(F.lit(1))


class RunningMax(WindowOperation):
    """The cumulative maximum, including the current row."""

    def within(self, window):
        return F.max(self.value).over(_frame_through_current_row(window))

    def summary(self, position):
        return F.max(self.value)

    def carry(self, summary, summary_window):
        return F.max(summary).over(_frame_before_current_row(summary_window))

    def stitched(self, window, carry):
        return F.greatest(carry, self.within(window))


class Previous(WindowOperation):
    """The previous row's value (``lag``); null for a group's first row."""

    def within(self, window):
        return F.lag(self.value).over(window)

    def summary(self, position):
        return F.max_by(self.value, position)

    def carry(self, summary, summary_window):
        return F.lag(summary).over(summary_window)

    def stitched(self, window, carry):
        is_first = F.lag(F.lit(True)).over(window).isNull()
        return F.when(is_first, carry).otherwise(self.within(window))


class Next(WindowOperation):
    """The next row's value (``lead``); null for a group's last row."""

    def within(self, window):
        return F.lead(self.value).over(window)

    def summary(self, position):
        return F.min_by(self.value, position)

    def carry(self, summary, summary_window):
        return F.lead(summary).over(summary_window)

    def stitched(self, window, carry):
        is_last = F.lead(F.lit(True)).over(window).isNull()
        return F.when(is_last, carry).otherwise(self.within(window))


@dataclass(frozen=True)
class GroupStrategy(ABC):
    """An execution strategy for ordered per-group operations."""

    keys: Sequence[str]

    @abstractmethod
    def scan(
        self, rows: DataFrame, order_by: Sequence[str], **operations: WindowOperation
    ) -> DataFrame:
        """Add a column per window operation. Rows tied on ``order_by`` must be interchangeable."""

    @abstractmethod
    def with_quantiles(
        self, rows: DataFrame, value_col: str, **probabilities: float
    ) -> DataFrame:
        """Add each group's exact, linearly interpolated quantiles and non-null count ``n_values``.

        Quantiles ignore nulls.
        """

    @abstractmethod
    def attach(self, rows: DataFrame, group_values: DataFrame) -> DataFrame:
        """Join ``group_values``, which has one row for every group, on non-null keys."""


class SingleTaskGroups(GroupStrategy):
    """The strategy for groups that each fit in one task."""

    def scan(self, rows, order_by, **operations):
        window = Window.partitionBy(*self.keys).orderBy(*order_by)
        return rows.withColumns(
            {name: op.within(window) for name, op in operations.items()}
        )

    def with_quantiles(self, rows, value_col, **probabilities):
        window = Window.partitionBy(*self.keys)
        quantiles = F.percentile(value_col, list(probabilities.values())).over(window)
        return (
            rows.withColumns(
                {"n_values": F.count(value_col).over(window), "_quantiles": quantiles}
            )
            .withColumns(
                {name: F.col("_quantiles")[i] for i, name in enumerate(probabilities)}
            )
            .drop("_quantiles")
        )

    def attach(self, rows, group_values):
        return rows.join(group_values.hint("shuffle_hash"), list(self.keys))


@dataclass(frozen=True)
class SlicedGroups(GroupStrategy):
    """The strategy for groups matching ``is_hot``, which are distributed across all tasks.

    There are fewer hot groups than ``slices``, and each slice is one task, so broadcasts are
    bounded by two rows per task.
    """

    is_hot: Column
    slices: int

    def scan(self, rows, order_by, **operations):
        sliced = self._sliced(rows, order_by)
        summary_window = Window.partitionBy(*self.keys).orderBy("_slice")
        carry_ops = {f"_carry_{name}": op for name, op in operations.items()}
        carry_values = (
            sliced.groupBy("_slice", *self.keys)
            .agg(
                *(
                    op.summary(F.col("_position")).alias(name)
                    for name, op in carry_ops.items()
                )
            )
            .withColumns(
                {
                    name: op.carry(F.col(name), summary_window)
                    for name, op in carry_ops.items()
                }
            )
        )
        window = Window.partitionBy("_slice", *self.keys).orderBy("_position")
        result_cols = {
            name: op.stitched(window, F.col(f"_carry_{name}"))
            for name, op in operations.items()
        }
        # Force one task per slice; otherwise Spark may coalesce the slices back into one task.
        repartitioned = sliced.repartitionById(self.slices, "_slice")
        joined = _join_summaries(repartitioned, carry_values, ["_slice", *self.keys])
        return joined.withColumns(result_cols).drop("_slice", "_position", *carry_ops)

    def with_quantiles(self, rows, value_col, **probabilities):
        counts = reliable_checkpoint(
            rows.groupBy(*self.keys, value_col).agg(F.count(value_col).alias("_count"))
        )
        sizes = counts.groupBy(*self.keys).agg(F.sum("_count").alias("n_values"))
        cumulative_counts = self.scan(
            counts, [value_col], _through=RunningSum("_count")
        )
        quantiles = (
            _join_summaries(cumulative_counts, sizes, self.keys)
            .groupBy(*self.keys, "n_values")
            .agg(
                *(
                    quantile_from_counts(value_col, p).alias(name)
                    for name, p in probabilities.items()
                )
            )
        )
        return _join_summaries(rows.drop("n_values"), quantiles, self.keys)

    def attach(self, rows, group_values):
        return _join_summaries(rows, group_values.filter(self.is_hot), self.keys)

    def _sliced(self, rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Range-partition and sort rows, adding partition ID ``_slice`` and sort ``_position``."""
        # The input partition ID breaks ties, so even duplicate rows are distributed across slices.
        range_partitioned = (
            rows.withColumn("_slice", F.spark_partition_id())
            .repartitionByRange(self.slices, *self.keys, *order_by, "_slice")
            .sortWithinPartitions(*self.keys, *order_by)
        )
        position_cols = {
            "_slice": F.spark_partition_id(),
            "_position": F.monotonically_increasing_id(),
        }
        # Range boundaries are sampled. Checkpoint so that summaries and rows use the same ones.
        return reliable_checkpoint(range_partitioned.withColumns(position_cols))


def per_group(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, GroupStrategy], DataFrame],
    gauge: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` to all groups of ``rows``, splitting those too large for one task.

    ``transform`` receives complete groups and must run ordered operations through the given
    :class:`GroupStrategy`. Group sizes are estimated from ``gauge``, which defaults to ``rows`` but
    can be a superset whose key columns are cheaper to read.
    """
    n_rows, hot_groups = _estimate_group_sizes(rows if gauge is None else gauge, keys)
    regular_rows = rows.filter(~hot_groups.is_hot) if hot_groups else rows
    # Shuffle once up front; every aggregate and window that includes the keys reuses it.
    result = transform(
        _repartition_by_row_count(regular_rows, keys, n_rows), SingleTaskGroups(keys)
    )
    return (
        result.unionByName(transform(rows.filter(hot_groups.is_hot), hot_groups))
        if hot_groups
        else result
    )


def find_hot_groups(rows: DataFrame, keys: Sequence[str]) -> SlicedGroups | None:
    """Find any large groups that exceed the average shuffle partition size or fill several tasks.

    Sizes are estimated from a sample. This affects only a group's strategy, never its result.
    """
    return _estimate_group_sizes(rows, keys)[1]


def find_runs(
    rows: DataFrame, strategy: GroupStrategy, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return the first row of each maximal run of equal non-null ``value_col`` by ``order_by``.

    Adds ``run_length``, ``last_ts`` (the run's last timestamp) and ``next_ts`` (the following one).
    """
    annotated = strategy.scan(
        rows,
        order_by,
        _place=RowNumber(),
        _before=Previous(value_col),
        _after=Next(value_col),
        _ts=Next("ts"),
    )
    is_start = ~F.col("_before").eqNullSafe(F.col(value_col))
    is_end = ~F.col("_after").eqNullSafe(F.col(value_col))
    current_row = F.struct(
        "_place", F.col("ts").alias("last_ts"), F.col("_ts").alias("next_ts")
    )
    # Once interior rows are filtered out, a run ends at either its first row or the next one.
    boundaries = strategy.scan(
        annotated.filter(is_start | is_end), order_by, _next_border=Next(current_row)
    )
    run_end = F.when(is_end, current_row).otherwise(F.col("_next_border"))
    return boundaries.filter(is_start).select(
        *rows.columns,
        (run_end["_place"] - F.col("_place") + 1).alias("run_length"),
        run_end["last_ts"].alias("last_ts"),
        run_end["next_ts"].alias("next_ts"),
    )


def quantile_from_counts(value_col: str, probability: float) -> Column:
    """Compute a quantile from the cumulative counts ``_through`` and group size ``n_values``."""
    position = probability * (F.col("n_values") - 1)
    lower = F.min(F.when(F.col("_through") > F.floor(position), F.col(value_col)))
    upper = F.min(F.when(F.col("_through") > F.ceil(position), F.col(value_col)))
    weight = position - F.floor(position)
    return F.when(lower == upper, lower).otherwise(
        (1 - weight) * lower + weight * upper
    )


def _estimate_group_sizes(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[float, SlicedGroups | None]:
    """Return the estimated total row count of regular groups, and a strategy for any hot groups."""
    spark = rows.sparkSession
    min_rows = int(spark.conf.get(HOT_GROUP_ROWS_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))
    n_partitions = get_shuffle_partitions(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_GROUP / min_rows)
    key_hash = F.xxhash64(*keys)
    # The rollup's grand total sorts first, with a null fingerprint.
    group_sizes = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .rollup(key_hash.alias("fingerprint"))
        .agg((F.count("*") / fraction).alias("size"))
        .orderBy(F.desc("size"), "fingerprint")
    )
    largest = group_sizes.take(n_partitions + 1)
    if not largest:
        return 0, None
    total_rows = largest[0]["size"]
    hot_threshold = max(
        min_rows,
        min(total_rows / n_partitions, _MIN_SLICES * _get_rows_per_task(spark)),
    )
    if len(largest) > n_partitions and largest[-1]["size"] > hot_threshold:
        largest = group_sizes.take(math.ceil(total_rows / hot_threshold) + 1)
    hot_sizes = {key: size for key, size in largest[1:] if size > hot_threshold}
    if not hot_sizes:
        return total_rows, None
    n_slices = math.ceil(_MIN_SLICES * sum(hot_sizes.values()) / hot_threshold)
    return total_rows - sum(hot_sizes.values()), SlicedGroups(
        keys, key_hash.isin(list(hot_sizes)), n_slices
    )


def _repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], n_rows: float
) -> DataFrame:
    """Repartition by ``keys``, choosing the partition count from ``n_rows``.

    Spark does not coalesce partitions when their count is set explicitly.
    """
    spark = rows.sparkSession
    n_tasks = math.ceil(n_rows / _get_rows_per_task(spark))
    if n_tasks <= 1:
        return rows.repartition(*keys)
    return rows.repartition(max(n_tasks, spark.sparkContext.defaultParallelism), *keys)


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def _join_summaries(
    rows: DataFrame, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast-join the small hot group or slice summaries, using a null-safe struct key."""
    join_key = F.struct(*keys)
    lookup = F.broadcast(summaries.withColumn("_key", join_key).drop(*keys))
    return rows.withColumn("_key", join_key).join(lookup, "_key").drop("_key")


def _frame_through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _frame_before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
