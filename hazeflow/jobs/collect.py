"""Collector job that polls every station and publishes the responses to the raw log."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeflow.operators.payloads import filter_published, unwrap_responses
from hazeflow.operators.records import encode_raw
from hazeflow.sources.feed import FeedConfig, fetch_stations
from hazeflow.sources.files import Folder
from hazeflow.sources.journal import Journal, generate_batch_name
from hazeflow.sources.logs import ROW_BITS, Log
from hazeflow.sources.tables import (
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    RESPONSE_SCHEMA,
    read_parquet,
    ensure_parallelism,
)
from hazeflow.sources.workspace import cached

POLL_SCHEMA = f"{RESPONSE_SCHEMA}, poll_round int"
UNPUBLISHED_SCHEMA = (
    f"{POSITION_SCHEMA}, station string, outcome string, error_text string"
)


@dataclass(frozen=True)
class Collector:
    """Polls ``stations`` in numbered rounds.

    Every poll, including failures, is persisted to ``responses`` with its timestamp and error
    before publishing. A round interrupted after that write resumes from the saved responses, so no
    station is polled twice and no record gets a new timestamp. The folder has the columns of the
    ``responses`` table and can be queried the same way.
    """

    stations: DataFrame
    feed: FeedConfig
    responses: Folder
    raw_log: Log

    def finished_rounds(self) -> int:
        """Return the number of polling rounds published across all runs."""
        return self._receipts.count_numbered()

    def last_round_end(self) -> datetime | None:
        """Return when the latest polling round finished publishing, or None if none has."""
        if not (num_finished := self.finished_rounds()):
            return None
        return datetime.fromisoformat(
            (self._receipts / str(num_finished - 1)).read_json()["ended"]
        )

    def collect_round(self) -> int:
        """Poll every station once, publish the responses and return the round number."""
        poll_round = self.finished_rounds() + 1
        polls = _numbered(fetch_stations(self.stations, self.feed), poll_round)
        saved_batch = self._saved.append(polls, f"poll-{poll_round}")
        payloads = filter_published(
            unwrap_responses(read_parquet(saved_batch.folder, POLL_SCHEMA))
        )
        # Polls within a round are unordered, so drop their positions to avoid a shuffle on append.
        records = encode_raw(payloads).drop("log_partition", "seq")
        self.raw_log.append(records, f"{self._identity()}-{poll_round}")
        (self._receipts / str(poll_round - 1)).write_json(
            {"ended": datetime.now(UTC).isoformat()}
        )
        return poll_round

    def outcomes(self) -> DataFrame:
        """Return every saved poll with its ``outcome`` and its ``payload`` or ``error_text``."""
        return unwrap_responses(self._saved.create().read())

    def _identity(self) -> str:
        """Get or create the persistent ID that namespaces this collector's raw log batches."""
        marker_dir = self.responses / "_collector"
        if not marker_dir.names():
            (marker_dir / generate_batch_name()).create()
        return marker_dir.names()[0]

    @property
    def _saved(self) -> Journal:
        return Journal(self.responses, POLL_SCHEMA)

    @property
    def _receipts(self) -> Folder:
        return self.responses / "_published"


def publish_responses(
    responses: DataFrame, raw_log: Log, unpublished: Journal, batch_name: str
) -> None:
    """Publish saved response payloads with their original timestamps, without validation.

    Responses with no payload are recorded in ``unpublished``. Each body is parsed once.
    """
    with cached(unwrap_responses(ensure_parallelism(responses))) as unwrapped:
        without_payload = unwrapped.filter(F.col("payload").isNull())
        report = without_payload.select(
            *POSITION_COLUMNS, "station", "outcome", "error_text"
        )
        unpublished.append(report, batch_name)
        raw_log.append(encode_raw(filter_published(unwrapped)), batch_name)


def _numbered(polls: DataFrame, poll_round: int) -> DataFrame:
    """Assign log positions after all earlier rounds, with one log partition per fetch task."""
    row_in_task = F.monotonically_increasing_id().bitwiseAND((1 << ROW_BITS) - 1)
    return polls.select(
        F.spark_partition_id().cast("bigint").alias("log_partition"),
        (row_in_task + (poll_round << ROW_BITS)).alias("seq"),
        "*",
        F.lit(poll_round).alias("poll_round"),
    )
