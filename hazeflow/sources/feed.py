"""Fetch one snapshot per station from the feed, on the executors."""

import re
import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REDACTED = "***"

_POLL_SCHEMA = "ts timestamp, station string, body string, error_text string"
_POLL_ARROW_SCHEMA = pa.schema(
    {
        "ts": pa.timestamp("us", tz="UTC"),
        "station": pa.string(),
        "body": pa.string(),
        "error_text": pa.string(),
    }
)


def download(address: str, timeout: float) -> str:
    """Return the response body at ``address``. TLS certificates and host names are verified."""
    with urlopen(address, timeout=timeout) as response:
        return response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class FeedConfig:
    """Connection settings for the feed.

    ``address_template`` contains the placeholders ``{station}`` and, optionally, ``{token}``. They
    are substituted inside the task, so the token never appears in a query plan. The token is also
    redacted from responses and error messages, regardless of its length. Concurrent requests are
    limited to ``tasks`` times ``connections_per_task``.
    """

    address_template: str
    token: str = field(default="", repr=False)
    timeout_seconds: float = 10.0
    tasks: int | None = None
    connections_per_task: int = 8
    transport: Callable[[str, float], str] = download

    def __post_init__(self):
        if "{station}" not in self.address_template:
            raise ValueError("the address template needs a {station} placeholder")
        if "{token}" in self.address_template and not self.token:
            raise ValueError(
                "the address template asks for a token, but none was given"
            )

    def address(self, station: str) -> str:
        """Build the snapshot URL for ``station``."""
        with_token = self.address_template.replace(
            "{token}", quote(self.token, safe="")
        )
        return with_token.replace("{station}", quote(station, safe=""))

    def poll(self, station: str) -> dict:
        """Fetch one station. Failures go to ``error_text`` and do not affect other stations."""
        body = error_text = None
        try:
            body = self._redacted(
                self.transport(self.address(station), self.timeout_seconds)
            )
        except Exception as exc:
            error_text = self._redacted(f"{type(exc).__name__}: {exc}")
        return {
            "ts": datetime.now(UTC),
            "station": station,
            "body": body,
            "error_text": error_text,
        }

    def _redacted(self, message: str) -> str:
        pattern = "".join(map(_escaped_char_pattern, self.token))
        return re.sub(pattern, REDACTED, message) if pattern else message


def _escaped_char_pattern(character: str) -> str:
    """Build a regex that matches a character in literal, URL-encoded or JSON-escaped form."""
    url_encoded = "".join(f"%{byte:02x}" for byte in character.encode())
    json_escaped = "".join(
        rf"\\u{unit}" for unit in character.encode("utf-16-be").hex(" ", 2).split()
    )
    literal = (r"\\?" if character in '/"\\' else "") + re.escape(character)
    return f"(?:(?i:{url_encoded}|{json_escaped})|{literal})"


def fetch_stations(stations: DataFrame, feed: FeedConfig) -> DataFrame:
    """Poll the feed and return one ``ts, station, body, error_text`` row per row of ``stations``.

    The feed is not replayable and every action on the result fetches again, so write it out first.
    """

    def poll_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(feed.connections_per_task) as pool:
            for batch in batches:
                responses = pool.map(feed.poll, batch.column("station").to_pylist())
                yield pa.RecordBatch.from_pylist(list(responses), _POLL_ARROW_SCHEMA)

    # The station list is tiny and the work is I/O-bound, so don't derive parallelism from its splits.
    num_tasks = feed.tasks or stations.sparkSession.sparkContext.defaultParallelism
    repartitioned = stations.select("station").repartition(num_tasks, "station")
    return repartitioned.mapInArrow(poll_batches, _POLL_SCHEMA)
