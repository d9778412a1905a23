"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO

Fields = dict[str, object]

_GZIP_MAGIC = b"\x1f\x8b"
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")


class FormatError(ValueError):
    """Raised when WARC or HTTP data is malformed."""


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(name: str) -> str:
    """Derive a deterministic record ID from `name`, so that task retries produce the same IDs."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def build_http_response(payload: bytes, chunk_bytes: int | None) -> bytes:
    """Build an HTTP response for an HTML payload, in chunks of `chunk_bytes` or, if None, with a Content-Length."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if chunk_bytes is None:
        return b"%bContent-Length: %d\r\n\r\n%b" % (header, len(payload), payload)
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    chunked_body = b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )
    return b"%bTransfer-Encoding: chunked\r\n\r\n%b" % (header, chunked_body)


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP body, decoding any chunked transfer encoding. Chunk extensions and trailers are ignored."""
    stream = io.BytesIO(message)
    stream.readline()
    if "chunked" not in _read_fields(stream).get("transfer-encoding", "").lower():
        return stream.read()
    chunks, position = [], stream.tell()
    while size_match := _CHUNK_SIZE_PATTERN.match(message, position):
        start = size_match.end()
        end = size_match.end() + int(size_match[1], 16)
        if start == end:
            return b"".join(chunks)
        if message[end : end + 2] != b"\r\n":
            break
        chunks.append(message[start:end])
        position = end + 2
    raise FormatError("broken chunk framing")


def serialize_record(
    fields: Fields, block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield a single record, or a first segment and continuation records if `block` exceeds `segment_bytes`."""
    if len(block) <= segment_bytes:
        yield _format_record(fields, block)
        return
    origin_id = fields["WARC-Record-ID"]
    yield _format_record(fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(f"{origin_id}/{segment_number}"),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield _format_record(continuation, block[start : start + segment_bytes])


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (with lowercase names) and content block from a plain or gzipped archive."""
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise FormatError("no record where one should start")
            fields = _read_fields(stream)
            length = parse_int_field(fields, "content-length")
            if (
                length is None
                or not 0 <= length < 2**31
                or len(block := stream.read(length)) < length
            ):
                raise FormatError("record without its full block")
            yield fields, block
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise FormatError("broken compression") from error


def parse_int_field(fields: dict[str, str], name: str) -> int | None:
    """Parse a header field as a 64-bit integer, returning None if it is missing or invalid."""
    value = fields.get(name, "")
    return (
        int(value)
        if re.fullmatch(r"-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
        else None
    )


def _format_record(fields: Fields, block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        lines.encode(),
        len(block),
        block,
    )


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Read header fields up to the next blank line. A line starting with whitespace continues the previous field."""
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields
