"""Write web pages to WARC archives and read them back, reassembling segmented records.

A record's segments may be spread across any archives in a directory, in any order. Only segments are shuffled: they are
grouped by origin id, sorted by segment number and validated against the total length before transfer decoding.

Null HTML is written as an empty payload, and a long page spans multiple segments. A null id is omitted from its record,
and a null URL becomes ``about:blank``. Every row produces one record, and identical rows produce identical records.
Other columns are ignored. Empty input produces an empty directory, which reads back as an empty DataFrame.
"""

from __future__ import annotations

import itertools
import json
import re
import string
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.pandas.types import from_arrow_schema

from marketloom.functions.expressions import to_columns
from marketloom.llm.files import BinaryFileStore
from marketloom.llm.warc_format import (
    WarcFormatError,
    encode_chunked,
    extract_http_payload,
    serialize_record,
    parse_records,
    format_sha1_digest,
)
from marketloom.operators.joins import lookup_join

_HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES = 4 << 20

_TEXT_COLUMNS = (
    "archive",
    "record_id",
    "record_type",
    "url",
    "original_record_id",
    "problem",
)
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(_TEXT_COLUMNS, pa.string())
    | {"page_id": pa.int64(), "payload": pa.binary()}
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "archive": pa.string(),
        "fields": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class Archiver:
    """Serializes pages to WARC archives. ``date`` is the capture timestamp written to every record.

    A response longer than ``segment_bytes`` is split into continuation records. An archive rolls over once it reaches
    ``archive_bytes``, even in the middle of a response. Payloads below ``min_revisit_bytes`` are not deduplicated.
    """

    date: str = "1970-01-01T00:00:00Z"
    segment_bytes: int = 1 << 20
    chunk_bytes: int = 8 << 10
    archive_bytes: int = 16 << 20
    min_revisit_bytes: int = 0

    def __post_init__(self):
        # A gzip member ends with its uncompressed size, whose high byte must be zero to act as the file terminator.
        if not 0 < self.segment_bytes <= 8 << 20:
            raise ValueError("a segment holds between 1 byte and 8 MiB")

    def archives(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the file name and content of each archive for one partition of pages."""
        records = (record for page in _rows(batches) for record in self._records(page))
        for archive_index, first_record in enumerate(records):
            name = f"pages-{TaskContext.get().partitionId():06d}-{archive_index:04d}.warc.gz"
            fields = {"WARC-Filename": name, "Content-Type": "application/warc-fields"}
            warcinfo = serialize_record(
                self._fields("warcinfo", _make_record_id(name, first_record)) | fields,
                b"software: marketloom\r\n",
            )
            content = bytearray(warcinfo + first_record)
            while len(content) < self.archive_bytes and (
                next_record := next(records, None)
            ):
                content += next_record
            yield pa.record_batch(
                {"name": [name], "content": pa.array([content], pa.binary())}
            )

    def _records(self, page: dict) -> Iterator[bytes]:
        page_key = (page["page_id"], page["url"])
        original_key = (page["original_id"], page["original_url"])
        record_id = _make_record_id(*page_key, page["content"])
        target_field = {"WARC-Target-URI": _escape_uri(page["url"])}
        fields = target_field | {
            "WARC-Page-ID": page["page_id"],
            "WARC-Payload-Digest": format_sha1_digest(page["payload"]),
            "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE,
        }
        if original_key not in (page_key, (None, None)):
            fields |= {
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": _make_record_id(*original_key, page["content"]),
            }
            yield serialize_record(
                self._fields("revisit", record_id) | fields, _HTTP_RESPONSE_HEADER
            )
            return

        block = _HTTP_RESPONSE_HEADER + encode_chunked(
            page["payload"], self.chunk_bytes
        )
        first_segment, *continuations = (
            block[start : start + self.segment_bytes]
            for start in range(0, len(block), self.segment_bytes)
        )
        yield serialize_record(
            self._fields("response", record_id)
            | fields
            | {"WARC-Segment-Number": 1 if continuations else None},
            first_segment,
        )
        for segment_number, segment in enumerate(continuations, 2):
            fields = target_field | {
                "WARC-Segment-Origin-ID": record_id,
                "WARC-Segment-Number": segment_number,
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(continuations) + 1 else None
                ),
            }
            yield serialize_record(
                self._fields("continuation", _make_record_id(record_id, segment_number))
                | fields,
                segment,
            )

    def _fields(self, record_type: str, record_id: str) -> dict:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": self.date,
        }


def write_archives(
    pages: DataFrame, path: str, archiver: Archiver = Archiver()
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to a new directory of ``.warc.gz`` files.

    Among pages with identical payloads, the one with the largest id (ties broken by largest URL) is written as the
    response record, and the others as revisit records that refer to it.
    """
    store = BinaryFileStore(pages.sparkSession, path).create()
    payloads_df = pages.selectExpr(
        "page_id",
        "coalesce(url, 'about:blank') AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    payloads_df = payloads_df.selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    originals_df = (
        payloads_df.where(f"length(payload) >= {archiver.min_revisit_bytes}")
        .groupBy("content")
        .agg(*to_columns("max(struct(page_id, url)) AS page", "count(*) AS copies"))
        .where("copies > 1")
        .selectExpr(
            "content", "page.page_id AS original_id", "page.url AS original_url"
        )
    )
    payloads_df = lookup_join(payloads_df, originals_df, ["content"], "left")
    store.add(payloads_df.mapInArrow(archiver.archives, "name string, content binary"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory's ``.warc`` and ``.warc.gz`` files into one row per logical record, excluding ``warcinfo``.

    The columns are ``archive``, ``record_id``, ``record_type``, ``url``, ``original_record_id``, ``problem``,
    ``page_id`` and ``payload``, which is null for a revisit. Corrupt data never fails the job: the record, or the rest
    of an unreadable archive, becomes a row with the error in ``problem`` and a null payload. The archives are scanned
    twice to avoid shuffling unsegmented records.
    """
    archives = BinaryFileStore(spark, path).read("*.{warc,warc.gz}")
    segments = archives.mapInArrow(_read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        "origin", desc("number")
    )
    schema = from_arrow_schema(_RECORD_SCHEMA)
    return archives.mapInArrow(_read_unsegmented_records, schema).union(
        sorted_segments.mapInArrow(_reassemble_records, schema)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's ``columns`` from its original record, and add that record's page id as ``refers_to``.

    These are null if the original is missing. ``records`` is scanned three times, so it should be materialized first.
    """
    revisits_df = records.where("record_type = 'revisit'")
    non_revisits_df = records.where("record_type IS DISTINCT FROM 'revisit'")
    join_keys = ["original_record_id"]
    originals_df = non_revisits_df.selectExpr(
        "record_id AS original_record_id", "page_id AS refers_to", *columns
    )
    originals_df = originals_df.join(
        revisits_df.select(join_keys).distinct(), join_keys, "left_semi"
    ).dropDuplicates(join_keys)
    resolved_df = lookup_join(
        revisits_df.drop("refers_to", *columns), originals_df, join_keys, "left"
    )
    return non_revisits_df.withColumn(
        "refers_to", lit(None).cast("bigint")
    ).unionByName(resolved_df)


def _read_unsegmented_records(
    archives: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[dict]:
        for archive, fields, block, error in _parse_archives(archives):
            if (
                "warc-segment-number" not in fields
                and fields.get("warc-type") != "warcinfo"
            ):
                yield _decode_record(archive, fields, block, error)

    return _to_record_batches(iter_rows(), _RECORD_SCHEMA)


def _read_segments(archives: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[dict]:
        for archive, fields, block, _ in _parse_archives(archives):
            if "warc-segment-number" in fields:
                origin_id = fields.get("warc-segment-origin-id") or fields.get(
                    "warc-record-id"
                )
                segment_number = _parse_int64(fields["warc-segment-number"]) or 0
                yield dict(
                    zip(
                        _SEGMENT_SCHEMA.names,
                        (origin_id, segment_number, archive, json.dumps(fields), block),
                    )
                )

    return _to_record_batches(iter_rows(), _SEGMENT_SCHEMA)


def _reassemble_records(segments: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    groups = itertools.groupby(_rows(segments), lambda segment: segment["origin"])
    return _to_record_batches(
        (
            row
            for origin_id, group in groups
            for row in _merge_segments(origin_id, group)
        ),
        _RECORD_SCHEMA,
    )


def _merge_segments(origin_id: str, segments: Iterable[dict]) -> Iterator[dict]:
    """Yield one record per first segment. Segments arrive in descending order, so duplicates need no buffering."""
    blocks = {}
    total_length = None
    has_first_segment = False
    for segment in segments:
        archive = segment["archive"]
        fields = json.loads(segment["fields"])
        if not blocks:
            total_length = _parse_int64(fields.get("warc-segment-total-length"))
        blocks[segment["number"]] = segment["payload"]
        if segment["number"] == 1:
            has_first_segment = True
            block = b"".join(reversed(blocks.values()))
            if total_length is None or len(blocks) != max(blocks):
                yield _decode_record(archive, fields, block, "missing segment")
            else:
                yield _decode_record(
                    archive,
                    fields,
                    block,
                    None if len(block) == total_length else "wrong total length",
                )
    if not has_first_segment:
        yield _decode_record(
            archive, fields | {"warc-record-id": origin_id}, b"", "missing segment"
        )


def _parse_archives(
    archives: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, dict, bytes, str | None]]:
    for batch in archives:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                for fields, block in parse_records(content.as_py()):
                    yield path, fields, block, None
            except WarcFormatError as exc:
                yield path, {}, b"", str(exc)


def _decode_record(
    archive: str, fields: dict[str, str], block: bytes, error: str | None
) -> dict:
    payload = None
    if not error and fields.get("warc-type") != "revisit":
        try:
            payload = _extract_verified_payload(fields, block)
        except WarcFormatError as exc:
            error = str(exc)
    return {
        "archive": archive,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "original_record_id": fields.get("warc-refers-to"),
        "problem": error,
        "page_id": _parse_int64(fields.get("warc-page-id")),
        "payload": payload,
    }


def _extract_verified_payload(fields: dict[str, str], block: bytes) -> bytes:
    payload = (
        extract_http_payload(block)
        if fields.get("content-type", "").startswith("application/http")
        else block
    )
    expected_digest = fields.get("warc-payload-digest", "")
    if re.fullmatch(
        "sha1:[A-Z2-7]{32}", expected_digest
    ) and expected_digest != format_sha1_digest(payload):
        raise WarcFormatError("wrong payload digest")
    return payload


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 512 + len(row["payload"] or b"")
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _make_record_id(*parts: object) -> str:
    """Return a deterministic, content-derived id, so that revisits can reference it and retries are idempotent."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(parts))}>"


def _escape_uri(url: str) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters to prevent header injection."""
    return quote(url, safe=string.punctuation)


def _parse_int64(text: str | None) -> int | None:
    return (
        int(text)
        if text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )
