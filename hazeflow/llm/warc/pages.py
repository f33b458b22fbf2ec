"""Convert crawled pages to and from WARC records with deduplicated payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeflow.llm.skew import with_min_by_key
from hazeflow.llm.warc.archives import CHUNK_BYTES, write_archives
from hazeflow.operators.salting import salted_join
from hazeflow.sources.files import Folder
from hazeflow.sources.workspace import materialize_to_parquet

# Below this payload size, a revisit record saves no space.
MIN_REVISIT_BYTES = 100

_ID_PREFIX = "urn:hazeflow:page:"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages: DataFrame,
    folder: Folder,
    crawled_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write a record per page (``page_id``, ``url``, ``html``) and return the list of archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets
    the response record and the rest get revisit records. Records are dated ``crawled_at``, which
    defaults to the current time.

    Null html becomes an empty payload, and a null or empty url is written as ``about:blank``. Null
    ids sort last. Rows are deduplicated on all three columns, and other columns are ignored. Empty
    input produces no archives.
    """
    records = _with_original_record_ids(pages)
    size = F.length("payload")
    is_revisit = (F.col("record_id") != F.col("original")) & (size >= min_revisit_bytes)
    chunk_starts = F.sequence(F.lit(1), F.greatest(size, F.lit(1)), F.lit(chunk_bytes))
    payload_chunks = F.when(is_revisit, F.array(F.lit(b""))).otherwise(
        F.transform(
            chunk_starts, lambda start: F.substring("payload", start, chunk_bytes)
        )
    )
    date = (crawled_at or datetime.now(UTC)).astimezone(UTC)
    chunks = records.select(
        "record_id",
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.lit(f"{date:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.when(is_revisit, F.col("original")).alias("refers_to"),
        F.concat(F.lit(_HTTP_HEADER_PREFIX), size, F.lit("\r\n\r\n"))
        .cast("binary")
        .alias("http_headers"),
        size.alias("payload_bytes"),
        "payload_digest",
        F.posexplode(payload_chunks).alias("chunk_number", "data"),
    )
    return write_archives(chunks, folder, together=True)


def build_page_index(chunks: DataFrame) -> DataFrame:
    """Build an index from ``chunks``, with one row per record written by ``archive_pages``.

    ``payload_digest`` is the SHA-256 computed while reading a response, or the declared digest for
    a revisit. ``is_intact`` is true if it matches the digest in the record header.
    """
    declared_digest = F.substring_index("payload_digest", ":", -1)
    digest = F.when(F.col("record_type") == "revisit", declared_digest).otherwise(
        F.col("running_sha256")
    )
    return chunks.filter("is_last").select(
        _extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        digest.alias("payload_digest"),
        "record_type",
        _extract_page_id("refers_to").alias("refers_to"),
        (digest == declared_digest).alias("is_intact"),
    )


def restore_pages(chunks: DataFrame) -> DataFrame:
    """Restore ``page_id``, ``url`` and ``html`` from the records written by ``archive_pages``.

    A revisit resolves to the payload of the response it refers to. ``html`` is null if that
    response is missing from ``chunks`` or the payload does not match its digest. Duplicate chunks
    are dropped.
    """
    # Aggregating a record's chunks into one row is safe, as each page was originally one value.
    records = materialize_to_parquet(
        chunks.dropna(subset="record_id")
        .repartition("record_id")
        .dropDuplicates(["record_id", "chunk_number"])
        .groupBy("record_id", "target_uri", "refers_to", "payload_digest")
        .agg(
            F.expr("listagg(data) WITHIN GROUP (ORDER BY chunk_number)").alias(
                "payload"
            )
        )
    )
    valid_responses = records.filter(
        F.col("refers_to").isNull() & (F.col("payload_digest") == _payload_digest())
    )
    payloads = valid_responses.selectExpr(
        "record_id AS original", "string(payload) AS html"
    )
    pages = records.selectExpr(
        "record_id", "target_uri", "nvl(refers_to, record_id) AS original"
    )
    return salted_join(
        pages, payloads, "original", spread="record_id", how="left"
    ).select(
        _extract_page_id("record_id").alias("page_id"),
        F.col("target_uri").alias("url"),
        "html",
    )


def _with_original_record_ids(pages: DataFrame) -> DataFrame:
    """Build a record per distinct page; ``original`` is the canonical record id for its payload."""
    content_hash = F.hex(F.xxhash64(F.isnull("url"), "url", F.isnull("html"), "html"))
    records = pages.select(
        "page_id",
        F.concat(F.lit(_ID_PREFIX), F.concat_ws(":", content_hash, "page_id")).alias(
            "record_id"
        ),
        F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank")).alias(
            "target_uri"
        ),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    )
    digests = records.select(
        "page_id", "record_id", _payload_digest().alias("payload_digest")
    ).distinct()
    sort_key = F.struct(F.isnull("page_id"), "page_id", "record_id")
    ranked = with_min_by_key(
        digests, "payload_digest", spread="record_id", first=sort_key
    )
    originals = ranked.selectExpr(
        "record_id", "payload_digest", "first.record_id AS original"
    )
    # Shuffle payloads only once, by record id, so heavily duplicated payloads do not cause skew.
    return records.dropDuplicates(["record_id"]).join(originals, "record_id")


def _payload_digest() -> Column:
    return F.concat(F.lit("sha256:"), F.sha2("payload", 256))


def _extract_page_id(record_id_col: str) -> Column:
    return F.regexp_extract(record_id_col, rf"^{_ID_PREFIX}\w+:(-?\d+)$", 1).try_cast(
        "bigint"
    )
