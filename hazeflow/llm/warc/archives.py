"""Stream DataFrames of payload chunks to and from WARC archives.

Rows are keyed by ``record_id`` and ``chunk_number`` (see ``Chunk``), so no task has to hold a whole
record in memory. Executors open the archives directly through PyArrow file systems.
"""

import gzip
import io
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, count, groupby
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeflow.llm.warc.record_format import (
    RECORD_END,
    Chunk,
    CorruptArchiveError,
    read_chunks,
    build_record_header,
    stored_payload_size,
)
from hazeflow.session import get_shuffle_partitions
from hazeflow.sources.files import Folder
from hazeflow.sources.workspace import materialize_to_parquet

CHUNK_BYTES = 1 << 16

WRITE_SCHEMA = (
    "record_id string, chunk_number int, record_type string, target_uri string, date string, "
    "refers_to string, http_headers binary, payload_bytes bigint, payload_digest string, "
    "data binary"
)
READ_SCHEMA = f"{WRITE_SCHEMA}, running_sha256 string, is_last boolean, archive string, damage string"

_BATCH_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 512
_EMPTY_CHUNK = Chunk(**dict.fromkeys(Chunk._fields))._replace(data=b"")


def write_archives(
    chunks: DataFrame,
    folder: Folder,
    archive_bytes: int = 1 << 30,
    compression_level: int = 1,
    together: bool = False,
) -> DataFrame:
    """Write ``chunks`` (``WRITE_SCHEMA``) to a new folder and return ``archive`` and ``records``.

    Each record is a separate gzip member, and output rolls over to a new archive once it reaches
    ``archive_bytes``. Set ``together`` to skip the shuffle if each record's chunks are already in
    one partition. Duplicate chunks are written once, and a record with missing data fails the job.

    Archives are renamed into place only when complete, and task retries produce the same names and
    contents, so a lost executor leaves only a hidden temporary file.
    """
    if folder.exists():
        raise FileExistsError(f"{folder.path} exists already")
    folder.create()
    uri = folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        columns = (
            [column.to_pylist() for column in batch.columns] for batch in batches
        )
        rows = (Chunk(*row) for batch in columns for row in zip(*batch))
        records = (
            record for _, record in groupby(rows, key=lambda chunk: chunk.record_id)
        )
        for file_index, first_record in zip(count(), records):
            name = (
                f"part-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc.gz"
            )
            temp_path = f"{path}/.{uuid.uuid4().hex}.pending"
            with fs.open_output_stream(temp_path, None, _BATCH_BYTES) as stream:
                size = num_records = 0
                for record in chain([first_record], records):
                    size, num_records = (
                        size + _write_record(stream, record, compression_level),
                        num_records + 1,
                    )
                    if size >= archive_bytes:
                        break
            fs.move(temp_path, f"{path}/{name}")
            yield pa.record_batch(
                {"archive": [f"{uri}/{name}"], "records": [num_records]}
            )

    df = chunks.to(StructType.fromDDL(WRITE_SCHEMA))
    df = df if together else df.repartition("record_id")
    sorted_df = df.sortWithinPartitions("record_id", "chunk_number")
    return materialize_to_parquet(
        sorted_df.mapInArrow(write_partition, "archive string, records bigint")
    )


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the URI of each ``.warc`` and ``.warc.gz`` file under ``path`` as ``archive``."""
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return files.select(F.col("_metadata.file_path").alias("archive"))


def read_archives(
    archives: DataFrame, chunk_bytes: int = CHUNK_BYTES, salvage: bool = False
) -> DataFrame:
    """Read the records of each distinct, non-null ``archive`` as chunks (``READ_SCHEMA``).

    A record with no payload yields one empty chunk. A corrupt archive fails the job with its URI.

    With ``salvage``, a corrupt archive instead yields the chunks before the corruption, then one
    row with a null ``record_id`` and the error in ``damage``. Truncated records have no ``is_last``
    chunk, and altered records can be detected from ``running_sha256``. File system errors are never
    treated as corruption; they propagate so that Spark retries the task.
    """
    schema = to_arrow_schema(StructType.fromDDL(READ_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for uri in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            for chunk, error in _read_archive_chunks(uri, chunk_bytes):
                if error and not salvage:
                    raise CorruptArchiveError(f"{uri}: {error}")
                rows.append((*chunk, uri, error))
                size += (
                    len(chunk.data)
                    + len(chunk.http_headers or b"")
                    + _ROW_OVERHEAD_BYTES
                )
                if size >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=schema)
                    rows, size = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    uris = archives.select("archive").dropna()
    partitioned_uris = uris.repartition(
        get_shuffle_partitions(archives.sparkSession), "archive"
    ).distinct()
    return partitioned_uris.mapInArrow(read_partition, READ_SCHEMA)


def _write_record(
    stream: BinaryIO, chunks: Iterator[Chunk], compression_level: int
) -> int:
    """Write one record's sorted chunks and return the number of compressed bytes written."""
    compressor = zlib.compressobj(compression_level, wbits=16 + zlib.MAX_WBITS)
    bytes_written = payload_size = 0
    for expected, (number, duplicates) in enumerate(
        groupby(chunks, key=lambda c: c.chunk_number)
    ):
        chunk = next(duplicates)
        if number != expected:
            raise ValueError(f"record {chunk.record_id} lacks chunk {expected}")
        data = chunk.data or b""
        bytes_written += stream.write(
            compressor.compress(data if number else build_record_header(chunk) + data)
        )
        payload_size += len(data)
    if payload_size != stored_payload_size(chunk):
        raise ValueError(
            f"record {chunk.record_id} has {payload_size} of {stored_payload_size(chunk)} bytes"
        )
    return bytes_written + stream.write(
        compressor.compress(RECORD_END) + compressor.flush()
    )


def _read_archive_chunks(
    uri: str, chunk_bytes: int
) -> Iterator[tuple[Chunk, str | None]]:
    """Yield ``(chunk, None)`` pairs; on corruption, end with an empty chunk and the error text."""
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_stream(path, None, _BATCH_BYTES) as raw:
        # Do not buffer the gzip reader: reading ahead into corrupt data would lose valid records.
        stream = (
            gzip.GzipFile(fileobj=raw)
            if uri.endswith(".gz")
            else io.BufferedReader(raw)
        )
        try:
            yield from ((chunk, None) for chunk in read_chunks(stream, chunk_bytes))
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield _EMPTY_CHUNK, f"{type(error).__name__}: {error}"
