"""Serialize and parse WARC 1.1 records (ISO 28500) one chunk at a time."""

import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_MAX_HEADER_BYTES = 1 << 24
_UNSAFE_URI_CHARS_RE = re.compile(r"[\x00-\x20\x7f<>]")
_LINE_BREAKS_RE = re.compile(r"[\r\n]+")


class CorruptArchiveError(ValueError):
    """Raised when an archive is malformed or truncated."""


class Chunk(NamedTuple):
    """A slice of a record's payload, with the record's header metadata.

    ``payload_bytes`` and ``payload_digest`` (``algorithm:value``) describe the full payload, even
    for a revisit, which is a single chunk without data. ``running_sha256`` is the digest of the
    record's data up to the end of this chunk.
    """

    record_id: str
    chunk_number: int
    record_type: str
    target_uri: str | None
    date: str
    refers_to: str | None
    http_headers: bytes | None
    payload_bytes: int | None
    payload_digest: str | None
    data: bytes
    running_sha256: str | None = None
    is_last: bool | None = None


def build_record_header(chunk: Chunk) -> bytes:
    """Serialize a record's WARC and HTTP headers from its first ``chunk``."""
    http_headers = chunk.http_headers or b""
    uri = chunk.target_uri and _UNSAFE_URI_CHARS_RE.sub(
        lambda m: f"%{ord(m[0]):02X}", chunk.target_uri
    )
    fields = {
        "WARC-Type": chunk.record_type,
        "WARC-Record-ID": f"<{chunk.record_id}>",
        "WARC-Date": chunk.date,
        "WARC-Target-URI": uri,
        "WARC-Refers-To": chunk.refers_to and f"<{chunk.refers_to}>",
        "WARC-Profile": (
            _IDENTICAL_PAYLOAD_PROFILE if chunk.record_type == "revisit" else None
        ),
        "WARC-Payload-Digest": chunk.payload_digest,
        "Content-Type": _content_type(chunk),
        "Content-Length": str(len(http_headers) + stored_payload_size(chunk)),
    }
    lines = [
        f"{name}: {_LINE_BREAKS_RE.sub(' ', value)}"
        for name, value in fields.items()
        if value
    ]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + http_headers


def stored_payload_size(chunk: Chunk) -> int:
    """Return the number of payload bytes stored in the record, which is 0 for a revisit."""
    return 0 if chunk.record_type == "revisit" else chunk.payload_bytes or 0


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield one or more chunks of at most ``chunk_bytes`` per record in an uncompressed stream."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.startswith(b"WARC/"):
            yield from _read_record(stream, chunk_bytes)
        elif line.strip():
            raise CorruptArchiveError(f"expected a record, found {line[:40]!r}")


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    fields = _fields(_read_header_block(stream, _MAX_HEADER_BYTES))
    if (remaining := _parse_content_length(fields)) is None:
        raise CorruptArchiveError("a record has no Content-Length")
    http_headers = None
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_headers = _read_header_block(stream, min(remaining, _MAX_HEADER_BYTES))
        remaining -= len(http_headers)
    record_type = fields.get("warc-type")
    size = (
        _parse_content_length(_fields(http_headers or b""))
        if record_type == "revisit"
        else remaining
    )
    record_id, uri, refers_to = (
        fields[name].strip("<>") if name in fields else None
        for name in ("warc-record-id", "warc-target-uri", "warc-refers-to")
    )
    metadata = record_type, uri, fields.get("warc-date"), refers_to, http_headers, size
    digest = hashlib.sha256()
    declared_digest = fields.get("warc-payload-digest")
    for number in range(-(-remaining // chunk_bytes) or 1):
        data = stream.read(read_size := min(remaining, chunk_bytes))
        if len(data) < read_size:
            raise CorruptArchiveError(f"record {record_id} is cut off")
        remaining -= read_size
        digest.update(data)
        yield Chunk(
            record_id,
            number,
            *metadata,
            declared_digest,
            data,
            digest.hexdigest(),
            not remaining,
        )


def _read_header_block(stream: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``limit`` bytes."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _fields(header_block: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header_block.decode(errors="replace"))
    parts = (line.partition(":") for line in unfolded.split("\n"))
    return {name.lower(): value.strip(" \t\r") for name, colon, value in parts if colon}


def _parse_content_length(fields: dict[str, str]) -> int | None:
    value = fields.get("content-length", "")
    return int(value) if value.isdecimal() and len(value) < 19 else None


def _content_type(chunk: Chunk) -> str:
    if chunk.http_headers:
        message_type = "request" if chunk.record_type == "request" else "response"
        return f"application/http;msgtype={message_type}"
    return "application/" + (
        "warc-fields" if chunk.record_type == "warcinfo" else "octet-stream"
    )
