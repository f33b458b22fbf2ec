"""Tests for the collector, using a local file feed."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hazeflow.jobs.collect import UNPUBLISHED_SCHEMA, Collector, publish_responses
from hazeflow.sources.feed import REDACTED, FeedConfig
from hazeflow.sources.journal import Journal
from hazeflow.sources.logs import FolderLog
from hazeflow.sources.tables import STATION_SCHEMA
from hazeflow.streaming.polling import poll
from tests.builders import utc_time, make_response_body, make_df, responses
from tests.compare import assert_same_rows, collect_sorted_rows

# Dummy token and synthetic responses.
TOKEN = "made-up+token-0123"
RESPONSES = {
    "alder": make_response_body('{"aqi": 1}'),
    "são paulo?": make_response_body(f'"Invalid key {TOKEN}"'),
    "busy": "<html>",
}
POLL_INTERVAL = timedelta(milliseconds=200)


class FailingLog(FolderLog):
    def append(self, records, batch_name):
        raise ConnectionError("the log is down")


@pytest.fixture
def collector(spark, folder) -> Collector:
    for station, body in RESPONSES.items():
        Path(folder.path, f"{station}.{TOKEN}").write_text(body)
    return Collector(
        stations=make_df(spark, zip([*RESPONSES, "gone"]), STATION_SCHEMA),
        feed=FeedConfig(
            Path(folder.path).as_uri() + "/{station}.{token}", TOKEN, tasks=2
        ),
        responses=folder / "responses",
        raw_log=FolderLog(folder / "raw"),
    )


def test_isolates_station_failures_and_redacts_token(collector):
    started_at = datetime.now(UTC).replace(tzinfo=None)
    collector.collect_round()

    outcomes_df = collector.outcomes()
    assert_same_rows(
        outcomes_df.select("station", "outcome", "payload"),
        [
            ("alder", "published", '{"aqi":1}'),
            ("são paulo?", "published", f'"Invalid key {REDACTED}"'),
            ("busy", "no_data", None),
            ("gone", "fetch_failed", None),
        ],
    )
    ((error,),) = collect_sorted_rows(
        outcomes_df.filter("error_text IS NOT NULL"), "error_text"
    )
    assert f"gone.{REDACTED}" in error
    assert TOKEN not in repr(collector)

    timestamps = collect_sorted_rows(outcomes_df.filter("payload IS NOT NULL"), "ts")
    assert collect_sorted_rows(collector.raw_log.read(), "ts", "record_key") == [
        (*ts, None) for ts in timestamps
    ]
    assert all(ts >= started_at for (ts,) in timestamps)


def test_interrupted_publish_resumes_from_saved_responses(collector, folder):
    with pytest.raises(ConnectionError):
        replace(collector, raw_log=FailingLog(folder / "raw")).collect_round()
    Path(folder.path, f"alder.{TOKEN}").write_text(make_response_body('{"aqi": 2}'))

    assert collector.collect_round() == 1
    assert (b'{"aqi":1}',) in collect_sorted_rows(
        collector.raw_log.read(), "record_value"
    )
    assert collector.collect_round() == 2
    assert (b'{"aqi":2}',) in collect_sorted_rows(
        collector.raw_log.read(), "record_value"
    )


def test_new_collector_appends_to_existing_raw_log(collector, folder):
    collector.collect_round()
    replace(collector, responses=folder / "other").collect_round()
    assert (
        collector.raw_log.read().select("log_partition", "seq").distinct().count() == 4
    )


def test_max_rounds_is_enforced_across_restarts(collector, folder):
    for max_rounds, expected_rounds in [(1, 1), (3, 3), (3, 3), (2, 3)]:
        poll(collector, folder / "checkpoint", POLL_INTERVAL, max_rounds=max_rounds)
        assert collector.outcomes().count() == 4 * expected_rounds
        assert collector.raw_log.read().count() == 2 * expected_rounds


def test_waits_full_poll_interval_between_rounds_across_restarts(collector, folder):
    interval = timedelta(seconds=3)
    poll(collector, folder / "checkpoint", interval, max_rounds=2)
    poll(collector, folder / "checkpoint", interval, max_rounds=3)
    time_ranges = collect_sorted_rows(
        collector.outcomes().groupBy("poll_round").agg(F.min("ts"), F.max("ts"))
    )
    assert len(time_ranges) == 3
    assert all(
        current[1] - previous[2] >= interval
        for previous, current in pairwise(time_ranges)
    )


# Dummy tokens and the form in which a synthetic response echoes them.
@pytest.mark.parametrize(
    ("token", "echo"),
    [
        ("abc123", "abc123"),
        ("k/1 é", r"k\/1 \u00E9"),
        ("k/1 é", "k%2f1%20%C3%A9"),
        ("Q", "Q"),
    ],
)
def test_redacts_token_regardless_of_length_or_encoding(token, echo):
    feed = FeedConfig(
        "x://{station}?{token}", token, transport=lambda url, timeout: f"bad {echo}!"
    )
    assert feed.poll("alder")["body"] == f"bad {REDACTED}!"


def test_polling_propagates_log_write_error(collector, folder):
    with pytest.raises(StreamingQueryException, match="the log is down"):
        poll(
            replace(collector, raw_log=FailingLog(folder / "raw")),
            folder / "checkpoint",
            POLL_INTERVAL,
        )


@pytest.mark.parametrize(
    "template", ["file:///feed", "file:///{station}?token={token}"]
)
def test_rejects_invalid_url_template(template):
    with pytest.raises(ValueError):
        FeedConfig(template)


def test_publish_is_idempotent_and_records_unpublished_responses(spark, folder):
    responses_df = responses(
        spark,
        [
            (utc_time("01:00"), "a", make_response_body("1"), None),
            (utc_time("02:00"), "b", "", None),
        ]
        + [(utc_time("03:00"), "c", make_response_body("1"), "HTTP 502")],
    )
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    responses_df = responses_df.mapInArrow(count_scanned_rows, responses_df.schema)
    raw_log = FolderLog(folder / "raw")
    unpublished = Journal(folder / "rest", UNPUBLISHED_SCHEMA)
    publish_responses(responses_df, raw_log, unpublished, "monday")
    assert rows_scanned.value == 3
    publish_responses(responses_df, raw_log, unpublished, "monday")
    assert_same_rows(raw_log.read(), [(0, 0, utc_time("01:00"), None, b"1")])
    assert_same_rows(
        unpublished.read().select("station", "outcome", "error_text"),
        [("b", "no_data", None), ("c", "fetch_failed", "HTTP 502")],
    )
