"""Replay an archive through an incremental job in the order it would have arrived live.

Parquet files do not guarantee row order, so reading an archive directly yields either one huge
batch or out-of-order batches in which most rows appear late. A replay splits the archive into
ordered batches, called deliveries, without modifying the rows.
"""

from collections.abc import Callable, Iterator
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeflow.sources.files import Folder
from hazeflow.sources.tables import stream_parquet
from hazeflow.sources.workspace import new_temp_folder, materialize_to_parquet

_DELIVERY = "delivery"


class Replay:
    """An archive split into numbered deliveries and staged in the shared folder for streaming."""

    def __init__(self, numbered_df: DataFrame):
        """Initialize from a DataFrame with an integer ``delivery`` column."""
        self._numbered = numbered_df
        self._folder = new_temp_folder(numbered_df.sparkSession, "replay")
        self._schema = numbered_df.drop(_DELIVERY).schema
        self._delivered = self._folder / "delivered"
        self._delivered.create()

    @classmethod
    def in_time_order(cls, df: DataFrame, deliveries: int = 2) -> Self:
        """Split ``df`` into equal, consecutive ``ts`` ranges so that no row is late."""
        ts_micros = F.unix_micros("ts")
        low, high = df.agg(
            F.zeroifnull(F.min(ts_micros)), F.zeroifnull(F.max(ts_micros))
        ).first()
        return cls(
            df.withColumn(
                _DELIVERY, _bucket_index(ts_micros, F.lit(low), F.lit(high), deliveries)
            )
        )

    @classmethod
    def in_arrival_order(cls, df: DataFrame, deliveries: int = 2) -> Self:
        """Split ``df`` so that each delivery covers an equal share of every partition's offsets."""
        offset_ranges = df.groupBy("log_partition").agg(
            F.min("seq").alias("_low"), F.max("seq").alias("_high")
        )
        delivery_index = _bucket_index(
            F.col("seq"), F.col("_low"), F.col("_high"), deliveries
        )
        joined_df = df.join(materialize_to_parquet(offset_ranges), "log_partition")
        return cls(joined_df.select(*df.columns, delivery_index.alias(_DELIVERY)))

    def batches(self) -> Iterator[tuple[str, DataFrame]]:
        """Release the deliveries in order, yielding a unique name and a DataFrame for each."""
        for name in sorted(
            self._waiting.names(), key=lambda name: int(name.partition("=")[2])
        ):
            delivery_dir = self._delivered / name.replace("=", "-")
            (self._waiting / name).move_to(delivery_dir)
            yield delivery_dir.name, delivery_dir.spark.read.schema(
                self._schema
            ).parquet(delivery_dir.path)

    def unstaged_batches(self) -> Iterator[tuple[str, DataFrame]]:
        """Yield the deliveries directly from the archive, for consumers that persist them.

        These deliveries do not appear in :meth:`stream`.
        """
        for (delivery_index,) in sorted(
            self._numbered.select(_DELIVERY).distinct().collect()
        ):
            delivery_df = self._numbered.filter(
                F.col(_DELIVERY) == delivery_index
            ).drop(_DELIVERY)
            yield f"{_DELIVERY}-{delivery_index}", delivery_df

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of released deliveries, including those released later."""
        return stream_parquet(self._delivered, self._schema)

    def through(self, start_job: Callable[[DataFrame], StreamingQuery]) -> None:
        """Run the job to completion after each delivery, resuming from its checkpoint.

        If the archive is empty, the job still runs once so that its outputs exist. The staged copy
        is removed at the end.
        """
        if not self._waiting.names():
            start_job(self.stream()).awaitTermination()
        for _ in self.batches():
            start_job(self.stream()).awaitTermination()
        self._folder.discard()

    @cached_property
    def _waiting(self) -> Folder:
        """The folder of pending deliveries, staged in one pass without a shuffle."""
        return self._folder.publish("waiting", self._numbered, partition_by=[_DELIVERY])


def _bucket_index(value: Column, low: Column, high: Column, num_buckets: int) -> Column:
    """Return the index of the equal-width bucket in [``low``, ``high``] that contains ``value``."""
    start = low.cast("double")
    return F.least(
        F.floor(num_buckets * (value - start) / (high - start + 1)),
        F.lit(num_buckets - 1),
    )
