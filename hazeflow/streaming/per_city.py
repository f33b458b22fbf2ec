"""Stage one: parse the raw log into a log of AQI readings keyed by city."""

from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeflow.functions.times import DEFAULT_WINDOW_SIZE, window_start
from hazeflow.operators.consumers import filter_unread_records
from hazeflow.operators.log_health import find_blocked_partitions
from hazeflow.operators.payloads import (
    REJECT_REASONS,
    validate_records,
    select_readings,
    reason_counts,
    select_rejects,
    select_validation_results,
)
from hazeflow.operators.records import encode_readings
from hazeflow.sources.journal import Journal
from hazeflow.sources.logs import Log
from hazeflow.sources.stored_table import StoredTable
from hazeflow.sources.tables import ensure_parallelism
from hazeflow.sources.workspace import cached
from hazeflow.streaming.runs import BatchHandler, MicroBatch, Run
from hazeflow.streaming.state import SnapshotStateStore, WindowTotals

REJECT_RATE_SCHEMA = ", ".join(
    [
        "window_start timestamp",
        "n_records bigint",
        *(f"n_{reason} bigint" for reason in REJECT_REASONS),
        "reject_share double",
    ]
)

_PROGRESS_SCHEMA = "log_partition bigint, next_seq bigint, n_before bigint"


class InvalidRecordError(ValueError):
    """Raised in strict mode when a record is not a valid reading."""

    @classmethod
    def caused(cls, exc: StreamingQueryException) -> bool:
        """Return whether this error failed the query. Spark exposes the cause only as text."""
        return cls.__name__ in str(exc)


def start_per_city(
    raw_records: DataFrame, city_log: Log, quarantine: Journal, run: Run
) -> StreamingQuery:
    """Publish valid raw records as readings and quarantine invalid ones with a reject reason.

    Each reading keeps the timestamp of its raw record. This stage is stateless.
    """

    def route_records(records: DataFrame, batch: MicroBatch) -> None:
        with cached(_validate_records(ensure_parallelism(records))) as validated_df:
            quarantine.append(select_rejects(validated_df), batch.name)
            city_log.append(encode_readings(select_readings(validated_df)), batch.name)

    city_log.create()
    quarantine.create()
    return run.each_batch(raw_records, route_records)


def start_strict_per_city(
    raw_log: Log, city_log: Log, report: StoredTable, run: Run
) -> StreamingQuery:
    """Publish readings, failing with :class:`InvalidRecordError` on the first invalid record.

    Batches are published atomically, and a restart fails on the same record. ``report`` shows where
    each partition is blocked. It covers the published batches and the log's entire backlog,
    regardless of batch boundaries. To get past an invalid record, resume the same checkpoint with
    :func:`start_per_city`.
    """
    progress_store = SnapshotStateStore(run.checkpoint / "progress", _PROGRESS_SCHEMA)

    def publish_if_valid(records: DataFrame, batch: MicroBatch) -> None:
        progress = progress_store.before(batch)
        with cached(_validate_records(ensure_parallelism(records))) as validated_df:
            if (
                first_reject := select_rejects(validated_df)
                .drop("payload")
                .sort("log_partition", "seq")
                .first()
            ):
                backlog = filter_unread_records(
                    raw_log.read(), progress.drop("n_before")
                )
                report.replace(
                    _build_partition_report(
                        progress,
                        find_blocked_partitions(
                            _validate_records(ensure_parallelism(backlog))
                        ),
                    )
                )
                location = (
                    f"seq {first_reject.seq} of partition {first_reject.log_partition}"
                )
                raise InvalidRecordError(f"{first_reject.reason} at {location}")
            city_log.append(encode_readings(select_readings(validated_df)), batch.name)
            report.replace(
                _build_partition_report(progress, find_blocked_partitions(validated_df))
            )
            report.drop_superseded()
            progress_store.save(_advance_progress(progress, validated_df), batch)

    city_log.create()
    return run.each_batch(raw_log.stream(), publish_if_valid)


def start_reject_rates(
    raw_records: DataFrame,
    publish: BatchHandler,
    run: Run,
    size: timedelta = DEFAULT_WINDOW_SIZE,
) -> StreamingQuery:
    """Publish updated record counts and per-reason reject counts for each window in a batch.

    Every record is counted, regardless of lateness or batch boundaries.
    """
    run = run.bound_to(job="reject rates", window=size)
    totals = WindowTotals(run.checkpoint / "totals")
    reject_rate = sum(F.col(f"n_{reason}") for reason in REJECT_REASONS) / F.col(
        "n_records"
    )

    def process_batch(records: DataFrame, batch: MicroBatch) -> None:
        by_window = _validate_records(ensure_parallelism(records)).groupBy(
            window_start("ts", size).alias("window_start")
        )
        with (
            cached(
                by_window.agg(F.count("*").alias("n_records"), *reason_counts())
            ) as counts,
            totals.adding(counts, batch) as updated_totals,
        ):
            publish(updated_totals.withColumn("reject_share", reject_rate), batch)

    return run.each_batch(raw_records, process_batch)


def _advance_progress(progress: DataFrame, records: DataFrame) -> DataFrame:
    combined_df = progress.union(
        records.select("log_partition", F.col("seq") + 1, F.lit(1))
    )
    return combined_df.groupBy("log_partition").agg(
        F.max("next_seq").alias("next_seq"), F.sum("n_before").alias("n_before")
    )


def _build_partition_report(
    progress: DataFrame, blocked_partitions: DataFrame
) -> DataFrame:
    return (
        blocked_partitions.unionByName(progress, allowMissingColumns=True)
        .groupBy("log_partition")
        .agg(
            *(F.max(name).alias(name) for name in ("stop_seq", "reason")),
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("n_before", "n_blocked")
            ),
        )
    )


def _validate_records(raw_records: DataFrame) -> DataFrame:
    return select_validation_results(validate_records(raw_records))
