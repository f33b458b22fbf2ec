"""Builders for small test inputs. All stations, cities and payloads are synthetic."""

import json
import struct
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeflow.sources.files import Folder
from hazeflow.sources.tables import (
    READING_SCHEMA,
    RECORD_SCHEMA,
    RESPONSE_SCHEMA,
    stream_parquet,
)
from hazeflow.streaming.runs import Run


def utc_time(time_of_day: str, day: int = 1) -> datetime:
    """Return the UTC datetime for the given time and day in January 2024."""
    return datetime.fromisoformat(f"2024-01-01T{time_of_day}Z") + timedelta(
        days=day - 1
    )


def double(value: float) -> bytes:
    return struct.pack(">d", value)


def encode_window_key(city: str, start: datetime) -> bytes:
    millis = (start - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)
    return city.encode() + struct.pack(">q", millis)


def payload(city="Alder", aqi=42, geo=None, **extra_fields) -> str:
    city_info = {"name": city} if geo is None else {"name": city, "geo": geo}
    return json.dumps({"aqi": aqi, "city": city_info, **extra_fields})


def make_response_body(data: str) -> str:
    return f'{{"status": "ok", "data": {data}}}'


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def assign_offsets(rows: Iterable[Sequence], first_seq: int = 0) -> list[tuple]:
    """Prepend partition 0 and sequential offsets to rows that start with a timestamp."""
    return [(0, seq, *row) for seq, row in enumerate(rows, first_seq)]


def readings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a readings DataFrame from (timestamp, city, AQI) tuples."""
    return make_df(spark, assign_offsets(rows), READING_SCHEMA)


def responses(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a responses DataFrame from (timestamp, station, body, error) tuples."""
    return make_df(spark, assign_offsets(rows), RESPONSE_SCHEMA)


def records(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame of log records from (key, value) pairs."""
    return make_df(
        spark, assign_offsets((utc_time("00:00"), *row) for row in rows), RECORD_SCHEMA
    )


def make_raw_log_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame of raw log records from (timestamp, payload) pairs."""
    encoded = ((ts, None, None if text is None else text.encode()) for ts, text in rows)
    return make_df(spark, assign_offsets(encoded), RECORD_SCHEMA)


class FileStreamSource:
    """A streaming source backed by a folder that tests write to one file at a time."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self._schema = schema
        folder.create()

    def deliver(self, rows: Iterable[Sequence]) -> DataFrame:
        """Write ``rows`` to a new Parquet file and return a stream over all files."""
        path = Path(self.folder.path) / f"{len(self.folder.names())}.parquet"
        pq.write_table(make_arrow_table(rows, self._schema), path)
        return self.stream()

    def stream(self) -> DataFrame:
        return stream_parquet(self.folder, self._schema)


def delete_last_commit(run: Run) -> None:
    """Delete the latest checkpoint commit to simulate a crash between batch output and commit."""
    commits_dir = Path(run.checkpoint.path) / "query" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
