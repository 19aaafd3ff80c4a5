"""Serialization and parsing of WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping

_CRLF = b"\r\n"
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class WarcFormatError(ValueError):
    """Raised when archive content is malformed. The message gives the reason."""


def format_sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one record as a standalone gzip member, omitting fields that are None."""
    field_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{field_lines}Content-Length: {len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + 2 * _CRLF, compresslevel=1, mtime=0)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (keyed by lowercase name) and content block from a plain or gzipped archive."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                fields = _fields(stream)
                length = int(fields["content-length"])
                if len(block := stream.read(length)) != length:
                    raise EOFError
                yield fields, block
            elif line.strip():
                raise ValueError(line)
    except (
        EOFError,
        KeyError,
        OSError,
        OverflowError,
        ValueError,
        zlib.error,
    ) as error:
        raise WarcFormatError("unreadable archive") from error


def _fields(stream: io.IOBase) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            fields[name] += " " + line.strip()
        else:
            raw_name, _, value = line.partition(":")
            fields[name := raw_name.lower()] = value.strip()
    return fields


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, decoding it if chunked. Chunk extensions and trailers are skipped."""
    blank_line = _BLANK_LINE_PATTERN.search(message)
    if not blank_line:
        raise WarcFormatError("no end of HTTP headers")
    if not _CHUNKED_ENCODING_PATTERN.search(message, 0, blank_line.start()):
        return message[blank_line.end() :]
    chunks, position = [], blank_line.end()
    while chunk_header := _CHUNK_HEADER_PATTERN.match(message, position):
        end = chunk_header.end() + int(chunk_header[1], 16)
        if end == chunk_header.end():
            return b"".join(chunks)
        if message[end : end + 2] != _CRLF:
            break
        chunks.append(message[chunk_header.end() : end])
        position = end + 2
    raise WarcFormatError("broken chunk framing")
