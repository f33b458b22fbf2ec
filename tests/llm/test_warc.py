"""Tests for WARC format compliance, bounded-memory streaming and lossless round trips."""

import gzip
import hashlib
import io
import tracemalloc
import zlib
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from hazeflow.llm import queries
from hazeflow.llm.corpus import SCHEMAS, read_corpus
from hazeflow.llm.warc.archives import list_archives, read_archives, write_archives
from hazeflow.llm.warc.pages import archive_pages, build_page_index, restore_pages
from hazeflow.llm.warc.record_format import CorruptArchiveError, read_chunks
from hazeflow.sources.workspace import materialize_to_parquet
from tests.llm.documents import generate_text, with_conflicting_columns

# Synthetic pages, including a body that resembles a WARC record and a URL that attempts header injection.
PAGES = [
    (5, "http://a.test/", "é" * 50),
    (3, "http://b.test/", "é" * 50),
    (None, "http://c.test/", "é" * 50),
    (-1, "http://d.test/", "x" * 99),
    (7, "http://e.test/", "x" * 99),
    (8, None, None),
    (9, "", ""),
    (
        10,
        "http://f.test/\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n",
    ),
    (11, "http://g.test/ü", generate_text(1, 200_000, "fr")),
    *((page_id, "http://h.test/", generate_text(2, 50)) for page_id in range(100, 160)),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(spark.createDataFrame(rows, SCHEMAS["pages"]))


def reference_index(rows):
    first_id_by_payload, index_rows = {}, Counter()
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        index_rows[
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *type_and_ref,
            True,
        ] += 1
    return index_rows


def test_reads_pages_in_chunks_with_running_digests(spark, folder):
    with_duplicates_df = materialize_to_parquet(make_pages_df(spark, PAGES + PAGES[:9]))
    archive_pages(with_duplicates_df, folder / "my crawl", chunk_bytes=1000)
    chunks_df = read_archives(
        list_archives(spark, (folder / "my crawl").path), chunk_bytes=70_000
    )
    assert Counter(
        map(tuple, build_page_index(chunks_df).collect())
    ) == reference_index(PAGES)

    payload = b""
    for chunk in (
        chunks_df.filter("target_uri = 'http://g.test/ü'")
        .sort("chunk_number")
        .collect()
    ):
        payload += chunk.data
        assert len(chunk.data) <= 70_000
        assert chunk.running_sha256 == hashlib.sha256(payload).hexdigest()
    assert payload.decode() == PAGES[8][2]


def test_restores_pages_from_response_and_revisit_records(spark, folder):
    chunks_df = materialize_to_parquet(
        read_archives(archive_pages(make_pages_df(spark, PAGES), folder / "crawl"), 999)
    )
    expected = {page_id: html or "" for page_id, _, html in PAGES}
    actual = restore_pages(chunks_df.union(chunks_df)).collect()
    assert (
        len(actual) == len(PAGES)
        and {row.page_id: row.html for row in actual} == expected
    )
    assert PAGES[0] in actual

    incomplete_df = chunks_df.filter(
        "chunk_number != 5 AND target_uri != 'http://b.test/'"
    )
    unrecoverable_pages = restore_pages(incomplete_df).filter("html IS NULL").collect()
    assert {row.page_id for row in unrecoverable_pages} == {5, None, 11}
    assert restore_pages(chunks_df.limit(0)).isEmpty()


def test_writes_record_as_single_gzip_member_in_warc_format(spark, folder):
    warc_date = datetime(2024, 3, 1, 12, tzinfo=UTC)
    archive_pages(
        make_pages_df(spark, [(1, "http://a.test/x y", "hé")]),
        folder / "crawl",
        warc_date,
    )
    (path,) = Path(folder.path, "crawl").iterdir()
    decompressor = zlib.decompressobj(wbits=31)
    warc_header, http_header, payload, trailing = decompressor.decompress(
        path.read_bytes()
    ).split(b"\r\n\r\n")
    version, *lines = warc_header.decode().split("\r\n")
    fields = dict(line.split(": ") for line in lines)
    assert (version, payload.decode(), trailing, decompressor.unused_data) == (
        "WARC/1.1",
        "hé",
        b"",
        b"",
    )
    assert fields.pop("WARC-Record-ID").startswith("<urn:")
    assert fields == {
        "WARC-Type": "response",
        "WARC-Date": "2024-03-01T12:00:00Z",
        "WARC-Target-URI": "http://a.test/x%20y",
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(http_header) + 4 + 3),
    }


def test_rewrites_chunks_into_smaller_archives(spark, folder):
    chunks_df = read_archives(
        archive_pages(make_pages_df(spark, PAGES), folder / "first")
    )
    small_archives_df = write_archives(chunks_df, folder / "second", archive_bytes=1)
    assert small_archives_df.count() == len(PAGES)
    assert Counter(
        map(tuple, build_page_index(read_archives(small_archives_df)).collect())
    ) == reference_index(PAGES)
    with pytest.raises(FileExistsError):
        write_archives(chunks_df, folder / "first")
    with pytest.raises(PythonException, match="lacks chunk 1"):
        write_archives(chunks_df.filter("chunk_number != 1"), folder / "third")


def test_reads_large_record_with_bounded_memory(tmp_path):
    with gzip.open(tmp_path / "big.warc.gz", "wb", compresslevel=1) as archive:
        archive.write(
            b"WARC/1.0\nwarc-type:\n resource\ncontent-length: %d\n\n" % (64 << 20)
        )
        archive.writelines(bytes(1 << 20) for _ in range(64))
    tracemalloc.start()
    with gzip.open(tmp_path / "big.warc.gz") as archive:
        type_counts = Counter(
            chunk.record_type for chunk in read_chunks(archive, 1 << 16)
        )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert type_counts == {"resource": 1024} and peak_bytes < 2 << 20


# Synthetic archives, deliberately corrupted.
@pytest.mark.parametrize(
    "content",
    [b"<html>", b"WARC/1.1\r\n\r\n", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort"],
)
def test_corrupt_archive_raises(content):
    with pytest.raises(CorruptArchiveError):
        list(read_chunks(io.BytesIO(content), 4))


def test_salvage_recovers_all_records_before_corruption(spark, folder):
    rows = [
        (page_id, "http://a.test/", generate_text(page_id, 3000))
        for page_id in range(3)
    ]
    intact_chunks_df = read_archives(
        archive_pages(make_pages_df(spark, rows), folder / "crawl")
    )
    write_archives(intact_chunks_df, folder / "single", archive_bytes=1)
    gzip_members = [path.read_bytes() for path in Path(folder.path, "single").iterdir()]
    first, second, third = (
        next(
            member
            for member in gzip_members
            if html.encode() in gzip.decompress(member)
        )
        for *_, html in rows
    )
    # Synthetic archives: three deliberately corrupted and one intact.
    contents = {
        "cut.warc.gz": first + second + third[: len(third) // 2],
        "junk.warc.gz": first + b"not gzip" + second,
        "cut.warc": gzip.decompress(second + third)[:-500],
        "sound.warc.gz": first,
    }
    (mixed_dir := Path(folder.path, "mixed")).mkdir()
    for name, content in contents.items():
        (mixed_dir / name).write_bytes(content)

    archives_df = list_archives(spark, str(mixed_dir))
    chunks_df = materialize_to_parquet(
        read_archives(archives_df, chunk_bytes=1000, salvage=True)
    )
    by_filename = chunks_df.groupBy(F.substring_index("archive", "/", -1))
    assert set(by_filename.agg(F.count_if("is_last"), F.count("damage")).collect()) == {
        ("cut.warc.gz", 2, 1),
        ("junk.warc.gz", 1, 1),
        ("cut.warc", 1, 1),
        ("sound.warc.gz", 1, 0),
    }
    assert set(build_page_index(chunks_df).collect()) == set(reference_index(rows[:2]))
    restored = {row.page_id: row.html for row in restore_pages(chunks_df).collect()}
    assert restored == {0: rows[0][2], 1: rows[1][2], 2: None}
    with pytest.raises(PythonException, match="junk.warc.gz: BadGzipFile"):
        read_archives(
            archives_df.filter(F.col("archive").endswith("junk.warc.gz"))
        ).count()


def test_missing_archive_raises_in_salvage_mode(spark, folder):
    missing_df = spark.range(1).select(
        F.lit((folder / "gone.warc.gz").uri).alias("archive")
    )
    with pytest.raises(PythonException, match="FileNotFoundError"):
        read_archives(missing_df, salvage=True).count()


def test_empty_input_produces_no_records(spark, folder):
    assert build_page_index(
        read_archives(archive_pages(make_pages_df(spark, []), folder / "none"))
    ).isEmpty()


def test_archived_pages_query_matches_reference_index(spark, sample_dir):
    actual = Counter(map(tuple, queries.archived_pages(spark, sample_dir).collect()))
    assert actual == reference_index(read_corpus(spark, sample_dir, "pages").collect())
