"""WARC read and write tests. All pages and archives, including the deliberately corrupted ones, are synthetic."""

import gzip
from collections import Counter

import pytest

from marketloom.llm import plain_sql, queries
from marketloom.llm.warc import Archiver, read_records, resolve_revisits, write_archives
from marketloom.llm.warc_format import (
    WarcFormatError,
    encode_chunked,
    extract_http_payload,
    serialize_record,
    parse_records,
    format_sha1_digest,
)
from marketloom.runtime import literal_table, materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_same_rows, run_sql

PAGE_SCHEMA = "page_id bigint, url string, html string"
CHUNKED_HTTP_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def segments(
    record_id: str, block: bytes, segment_bytes: int = 20, total: int | None = None
) -> list[bytes]:
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "Content-Type": "application/http",
    }
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Segment-Origin-ID": record_id,
    }
    records = []
    for segment_number, start in enumerate(range(0, len(block), segment_bytes), 1):
        total_length_header = (
            {"WARC-Segment-Total-Length": total or len(block)}
            if start + segment_bytes >= len(block)
            else {}
        )
        records.append(
            serialize_record(
                (continuation_headers if start else response_headers)
                | {"WARC-Segment-Number": segment_number}
                | total_length_header,
                block[start:][:segment_bytes],
            )
        )
    return records


def test_query_matches_reference_sql(spark, larger_tables):
    assert_same_rows(
        queries.archived_pages(spark, larger_tables),
        run_sql(plain_sql.ARCHIVED_PAGES, larger_tables),
    )


def test_edge_case_pages_round_trip_across_archives(spark, tmp_path):
    long_html = generate_text(1, 20_000)
    duplicate_html = generate_text(2, 400)
    rows = [
        (page_id, "http://a.example/ä b\r\nWARC-Type: x", html)
        for page_id, html in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, None, long_html),
        (60, None, "0\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    ]
    rows += [
        (page_id, "http://b.example/", duplicate_html)
        for page_id in [None, *range(100, 400), 399]
    ]
    pages = literal_table(spark, rows, PAGE_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS content"
    )
    write_archives(
        pages,
        tmp_path,
        Archiver(segment_bytes=700, chunk_bytes=90, archive_bytes=20_000),
    )

    actual = resolve_revisits(materialize(read_records(spark, tmp_path))).collect()
    assert Counter((row.page_id, row.payload.decode()) for row in actual) == Counter(
        (page_id, html or "") for page_id, _, html in rows
    )
    revisits = {
        row.page_id: row.refers_to for row in actual if row.record_type == "revisit"
    }
    assert revisits == {0: 1} | dict.fromkeys([None, *range(100, 399)], 399)
    assert not any(row.problem for row in actual)
    leading_record_types = [
        [headers["warc-type"] for headers, _ in parse_records(path.read_bytes())][:2]
        for path in tmp_path.glob("*.gz")
    ]
    assert ["warcinfo", "continuation"] in leading_record_types


def test_reassembles_out_of_order_segments_and_reports_corrupt_records(spark, tmp_path):
    payload = generate_text(3, 40).encode()
    block = CHUNKED_HTTP_HEADER + encode_chunked(payload, 33)
    complete, missing_middle, missing_last, missing_first = (
        segments(record_id, block)
        for record_id in ("whole", "gap", "tailless", "headless")
    )
    unsegmented_headers = {"WARC-Type": "response", "Content-Type": "application/http"}
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(
            [
                *complete[::-2],
                complete[3],
                *missing_middle[:2],
                *missing_middle[3:],
                *missing_last[:-1],
            ]
        )
    )
    (tmp_path / "b.warc").write_bytes(
        gzip.decompress(b"".join([*complete[-2::-2], *missing_first[1:]]))
    )
    corrupt_records = [
        *segments("length", block, total=9),
        serialize_record(
            unsegmented_headers | {"WARC-Record-ID": "framing"}, block[:-9]
        ),
        serialize_record(
            unsegmented_headers
            | {
                "WARC-Record-ID": "digest",
                "WARC-Payload-Digest": format_sha1_digest(b"other"),
            },
            block,
        ),
        serialize_record(unsegmented_headers, block)[:-30],
    ]
    (tmp_path / "c.warc.gz").write_bytes(b"".join(corrupt_records))
    assert len(complete) > 10
    assert {
        row.record_id: row.problem or row.payload
        for row in read_records(spark, tmp_path).collect()
    } == {
        "whole": payload,
        **dict.fromkeys(["gap", "tailless", "headless"], "missing segment"),
        "length": "wrong total length",
        "framing": "broken chunk framing",
        "digest": "wrong payload digest",
        None: "unreadable archive",
    }


def test_extracts_payload_with_chunk_extensions_trailers_and_plain_bodies():
    assert (
        extract_http_payload(
            CHUNKED_HTTP_HEADER
            + b"4;a=b\r\nwiki\r\nB\r\n\r\n0\r\nchunks\r\n0\r\nX: y\r\n\r\n"
        )
        == b"wiki\r\n0\r\nchunks"
    )
    assert (
        extract_http_payload(b"HTTP/1.0 200 OK\n\nTransfer-Encoding: chunked")
        == b"Transfer-Encoding: chunked"
    )
    with pytest.raises(WarcFormatError):
        extract_http_payload(CHUNKED_HTTP_HEADER + b"5\r\nwiki\r\n0\r\n\r\n")


def test_empty_input(spark, tmp_path):
    write_archives(literal_table(spark, [], PAGE_SCHEMA), tmp_path)
    assert resolve_revisits(read_records(spark, tmp_path)).collect() == []
