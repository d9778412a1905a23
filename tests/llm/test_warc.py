import gzip

import pytest

from casepipe.llm import jobs
from casepipe.llm.corpus import PAGES
from casepipe.llm.warc import (
    ArchiveLayout,
    read_archives,
    resolve_revisits,
    write_archives,
)
from casepipe.llm.warc_format import FormatError, extract_http_payload
from tests.llm.support import EDGE_CASE_ROWS, with_clashing_columns
from tests.support import assert_matches_definition, create_df, sort_rows, rows

CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"4;name=value\r\nWiki\r\nA\r\n\r\n0\r\n\r\nend\r\n0\r\nExpires: never\r\n\r\n"
)
TINY_LAYOUT = ArchiveLayout(chunk_bytes=7, segment_bytes=90, records_per_file=500)


def build_segment_record(origin_id, segment_number, block, total_length=None):
    response_headers = [
        b"WARC-Type: response",
        b"WARC-Record-ID: " + origin_id,
        b"Content-Type:\r\n application/http",
    ]
    headers = (
        response_headers
        if segment_number == 1
        else [b"WARC-Type: continuation", b"WARC-Segment-Origin-ID: " + origin_id]
    )
    headers += [
        b"WARC-Segment-Number: %d" % segment_number,
        b"content-length: %d" % len(block),
    ]
    headers += [b"WARC-Segment-Total-Length: %d" % total_length] if total_length else []
    return b"\r\n".join([b"WARC/1.0", *headers, b"", block, b"", b""])


@pytest.mark.parametrize("layout", [ArchiveLayout(), ArchiveLayout(None), TINY_LAYOUT])
def test_round_trip_preserves_pages(spark, tmp_path, layout):
    pages = [
        *EDGE_CASE_ROWS,
        (6, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n"),
        *[(7, "a" * 20_000)] * 2,
    ]
    records = (
        {
            "page_id": page_id,
            "url": page_id and "http://example.org/a b\r\nWARC-Type: x",
            "html": html,
        }
        for page_id, html in pages
    )
    write_archives(
        with_clashing_columns(create_df(spark, PAGES.schema, *records)),
        str(tmp_path / "out"),
        layout,
    )

    resolved_df = resolve_revisits(
        read_archives(spark, str(tmp_path / "out")), "payload"
    )
    restored = rows(
        resolved_df.selectExpr(
            "page_id", "coalesce(original.payload, payload)", "url", "problem"
        )
    )
    url = "http://example.org/a%20b%0D%0AWARC-Type:%20x"
    assert restored == sort_rows(
        (page_id, (html or "").encode(), page_id and url, None)
        for page_id, html in pages
    )
    archives = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/*.warc.gz")
    ]
    assert all(
        data.startswith(b"WARC/1.1\r\n") and data.endswith(b"\r\n\r\n")
        for data in archives
        if data
    )
    assert any(b"WARC-Type: continuation" in data for data in archives)


def test_writes_revisit_records_only_at_or_above_min_revisit_bytes(spark, tmp_path):
    pages = (
        {"page_id": page_id, "html": html}
        for page_id, html in enumerate(["ab", "ab", "añ", "añ"])
    )
    write_archives(
        create_df(spark, PAGES.schema, *pages),
        str(tmp_path / "out"),
        min_revisit_bytes=3,
    )
    record_types = rows(
        read_archives(spark, str(tmp_path / "out")), "page_id", "record_type"
    )
    assert record_types == list(
        enumerate(["response", "response", "revisit", "response"])
    )


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    def build_segments(origin_id, total_length=len(CHUNKED_RESPONSE)):
        parts = [
            (1, CHUNKED_RESPONSE[:9]),
            (2, CHUNKED_RESPONSE[9:63]),
            (3, CHUNKED_RESPONSE[63:], total_length),
        ]
        return [build_segment_record(origin_id, *part) for part in parts]

    # Synthetic corrupt records.
    segments = [
        *build_segments(b"<whole>"),
        build_segments(b"<whole>")[1],
        *build_segments(b"<long>", 5),
        *build_segments(b"<gap>")[::2],
    ]
    segments += [*build_segments(b"<open>")[:2], *build_segments(b"<headless>")[1:]]
    segments += [*build_segments(b"<two>"), build_segment_record(b"<two>", 2, b"x")]
    (tmp_path / "a.warc").write_bytes(
        b"".join(segments[::-2])
        + build_segment_record(b"<cut>", 1, CHUNKED_RESPONSE)[:-30]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(b"".join(segments[-2::-2])) + gzip.compress(segments[0])[:-20]
    )
    assert rows(
        read_archives(spark, str(tmp_path)), "record_id", "payload", "problem"
    ) == [
        (None, None, "broken compression"),
        (None, None, "record without its full block"),
        ("<gap>", None, "missing segments"),
        ("<headless>", None, "missing segments"),
        ("<long>", None, "wrong total length"),
        ("<open>", None, "missing segments"),
        ("<two>", None, "conflicting segments"),
        ("<whole>", b"Wiki\r\n0\r\n\r\nend", None),
    ]


@pytest.mark.parametrize(
    "body",
    [b"", b"4\r\nWiki\r\n", b"3\r\nWiki\r\n0\r\n\r\n", b"-4\r\nWiki\r\n0\r\n\r\n"],
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(FormatError):
        extract_http_payload(CHUNKED_HEADERS + body)


def test_job_matches_reference_sql(spark, sample_data):
    assert_matches_definition(spark, jobs.archive_round_trip, sample_data)
