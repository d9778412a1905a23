"""Write web pages to WARC archives and read them back as complete payloads.

A record may be split into segments stored across files in any order. The reader groups segments by origin ID, sorts
them by segment number, validates the total length and then decodes the chunked transfer encoding. Only segments are
shuffled; unsegmented records are decoded in the task that reads them.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode_outer,
    isnull,
    length,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from casepipe.llm import warc_format
from casepipe.llm.warc_format import (
    FormatError,
    payload_digest,
    record_id,
    parse_int_field,
)
from casepipe.operators.lookup import LookupJoin
from casepipe.sources import files
from casepipe.sources.workspace import materialize

# The WARC standard's profile URI for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 * 2**20
_BYTES_PER_ROW = 512

_CAPTURE_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "archive": pa.string(),
        "problem": pa.string(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    [
        *_CAPTURE_SCHEMA,
        ("is_http", pa.bool_()),
        ("origin", pa.string()),
        ("number", pa.int64()),
        ("total", pa.int64()),
    ]
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Chunk, segment and file size limits. One task reads each file, so segment size also bounds task memory."""

    chunk_bytes: int | None = 4 * 2**10
    segment_bytes: int = 16 * 2**10
    records_per_file: int = 8_192

    def __post_init__(self):
        if not 0 < self.segment_bytes <= 8 * 2**20:
            raise ValueError("segments must hold between 1 byte and 8 MiB")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    layout: ArchiveLayout = ArchiveLayout(),
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to `.warc.gz` files in a new `output_dir`.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the row with the highest `page_id` is written as a response, and the rest as
    revisits of it. Rows tied for the highest ID each repeat that response, and null IDs rank lowest. A null ID or URL
    is omitted from the record.
    """
    payload = coalesce("html", lit("")).cast("binary")
    df = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("content")
    )
    by_hash = df.where(length("payload") >= min_revisit_bytes).groupBy("content")
    canonical_ids = (
        by_hash.agg(F.max("page_id").alias("holder"), count("*").alias("rows"))
        .where("rows > 1")
        .drop("rows")
    )
    df = LookupJoin(df, materialize(canonical_ids), "content").left()
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    # Each record is a separate gzip member. Members under 16 MiB end in a zero byte, which Spark's text writer can
    # supply as the line separator. This lets Spark handle task attempts, output commits and file system access.
    def to_gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for page in _rows(batches)
            for record in _serialize_page(page, warc_date, layout)
        )
        return _iter_record_batches(
            ({"payload": _compress_truncated_member(record)} for record in records),
            pa.schema({"payload": pa.binary()}),
        )

    lines = df.mapInArrow(to_gzip_members, "payload binary").select(
        col("payload").cast("string")
    )
    lines.write.option("maxRecordsPerFile", layout.records_per_file).text(
        output_dir, compression="none", lineSep="\0"
    )
    for name in files.children(pages.sparkSession, output_dir, "part-"):
        files.move(
            pages.sparkSession,
            f"{output_dir}/{name}",
            f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
        )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files in `input_dir` into one row per record, reassembling segments.

    Returns `record_id`, `record_type`, `page_id`, `url`, `refers_to` (the referenced record ID), `payload_digest`,
    `payload`, `archive` (the source file) and `problem`. The payload is null for revisits and for invalid records:
    those with missing or conflicting segments, a total length or digest mismatch, or malformed framing. A corrupt
    file yields the records before the corruption, then one row describing the error. Segments are deduplicated.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    archives = archives.select("path", "content")

    def read_unsegmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_record_batches(
            (
                _decode_record(record)
                for record in _scan(batches)
                if record.get("origin") is None
            ),
            _CAPTURE_SCHEMA,
        )

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_record_batches(
            (record for record in _scan(batches) if record.get("origin") is not None),
            _SEGMENT_SCHEMA,
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_record_batches(
            map(_decode_record, _rows(batches)), _CAPTURE_SCHEMA
        )

    reassembled = _reassemble_segments(
        archives.mapInArrow(read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    )
    schema = from_arrow_schema(_CAPTURE_SCHEMA)
    return archives.mapInArrow(read_unsegmented, schema).union(
        reassembled.mapInArrow(decode_batches, schema)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with `columns` from the referenced response, or null if there is no match.

    `records` is scanned several times, so materialize it first, dropping the payloads unless they are needed.
    """
    responses = records.where("record_type = 'response'")
    responses = responses.select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    revisited = responses.join(
        records.select("refers_to").distinct(), "refers_to", "semi"
    )
    return LookupJoin(
        records, materialize(revisited.dropDuplicates(["refers_to"])), "refers_to"
    ).left()


def _serialize_page(
    page: dict, warc_date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    is_revisit = page["holder"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id(f"{page['content']}/{page['page_id']}"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"] and quote(page["url"], safe=_URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{payload_digest(page['payload'])}",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": record_id(f"{page['content']}/{page['holder']}"),
        }
        return warc_format.serialize_record(fields, b"", layout.segment_bytes)
    fields["Content-Type"] = "application/http; msgtype=response"
    block = warc_format.build_http_response(page["payload"], layout.chunk_bytes)
    return warc_format.serialize_record(fields, block, layout.segment_bytes)


def _compress_truncated_member(record: bytes) -> bytes:
    """Compress a record into a gzip member and strip the trailing zero byte."""
    member = zlib.compress(record, level=1, wbits=31)
    if member[-1]:
        raise ValueError("the fields of a record exceed 8 MiB")
    return member[:-1]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the raw records of each archive, with the undecoded content block as `payload`."""
    for archive in _rows(batches):
        try:
            for fields, block in warc_format.parse_records(archive["content"]):
                segment_number = parse_int_field(fields, "warc-segment-number")
                algorithm, _, digest = fields.get("warc-payload-digest", "").partition(
                    ":"
                )
                yield {
                    "record_id": fields.get("warc-record-id"),
                    "record_type": fields.get("warc-type"),
                    "page_id": parse_int_field(fields, "page-id"),
                    "url": fields.get("warc-target-uri"),
                    "refers_to": fields.get("warc-refers-to"),
                    "payload_digest": (
                        digest.upper()
                        if algorithm == "sha1" and len(digest) == 32
                        else None
                    ),
                    "payload": block,
                    "archive": archive["path"],
                    "is_http": fields.get("content-type", "").startswith(
                        "application/http"
                    ),
                    "origin": (
                        fields.get(
                            "warc-segment-origin-id", fields.get("warc-record-id")
                        )
                        if segment_number
                        else None
                    ),
                    "number": segment_number,
                    "total": parse_int_field(fields, "warc-segment-total-length"),
                }
        except FormatError as error:
            yield {"archive": archive["path"], "problem": str(error)}


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Return each record's first-segment metadata, its concatenated blocks as `payload`, and any `problem`."""
    metadata_columns = [
        name
        for name in (*_CAPTURE_SCHEMA.names, "is_http")
        if name not in ("record_id", "payload", "problem")
    ]
    records = segments.groupBy("origin").agg(
        collect_list(when(col("number") == 1, struct(*metadata_columns))).alias(
            "heads"
        ),
        sort_array(
            collect_set(struct("number", col("payload").cast("string").alias("block")))
        ).alias("parts"),
        F.max("total").alias("total"),
    )
    block = array_join("parts.block", "").cast("binary")
    numbers = col("parts.number")
    error = (
        when(size(array_distinct(numbers)) < size(numbers), "conflicting segments")
        .when(
            isnull("total") | (numbers != sequence(lit(1), size(numbers).cast("long"))),
            "missing segments",
        )
        .when(length(block) != col("total"), "wrong total length")
    )
    reassembled = records.select(
        col("origin").alias("record_id"),
        block.alias("payload"),
        error.alias("problem"),
        explode_outer("heads"),
    )
    return reassembled.select("record_id", "payload", "problem", "col.*")


def _decode_record(record: dict) -> dict:
    """Decode the record's content block into its payload and validate it against the declared digest."""
    if record.get("problem") or record["record_type"] == "revisit":
        return record | {"payload": None}
    try:
        payload = (
            warc_format.extract_http_payload(record["payload"])
            if record["is_http"]
            else record["payload"]
        )
    except FormatError as error:
        return record | {"payload": None, "problem": str(error)}
    digest = payload_digest(payload)
    if record["payload_digest"] not in (None, digest):
        return record | {"payload": None, "problem": "wrong payload digest"}
    return record | {"payload": payload, "payload_digest": digest}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting about `_BATCH_BYTES` at a time."""
    for batch in filter(len, batches):
        step = max(1, len(batch) * _BATCH_BYTES // batch.nbytes)
        for start in range(0, len(batch), step):
            yield from batch[start : start + step].to_pylist()


def _iter_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += _BYTES_PER_ROW + len(row["payload"] or b"")
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
