"""Streaming reader and writer for WARC 1.1 (ISO 28500) that avoid buffering entire records in memory."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_MAX_HEADER_BYTES = 16 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or is not a valid WARC file."""


@contextmanager
def create_archive(uri: str) -> Iterator[BinaryIO]:
    """Open a temporary file and rename it on success, so a failed task never publishes a partial archive."""
    fs, path = _resolve_filesystem(uri)
    temp_path = f"{path}.{uuid4().hex}.open"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def write_record(
    stream: BinaryIO,
    record: dict,
    payload: Iterable[bytes],
    warc_date: str,
    compression_level: int,
) -> int:
    """Append a record as a separate gzip member and return its compressed size. Revisits omit the payload."""
    http_head = _encode_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": record["payload_bytes"],
        },
    )
    is_revisit = record["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(record["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(record["payload_digest"])).decode(),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": record["refers_to"],
        "Page-ID": record["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http_head)
        + (0 if is_revisit else record["payload_bytes"]),
    }
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WINDOW)
    bytes_written = stream.write(
        compressor.compress(_encode_header("WARC/1.1", fields) + http_head)
    )
    if not is_revisit:
        digest = hashlib.sha1(usedforsecurity=False)
        for chunk in payload:
            bytes_written += stream.write(compressor.compress(chunk))
            digest.update(chunk)
        if digest.hexdigest() != record["payload_digest"]:
            raise ValueError(
                f"the chunks of {record['record_id']} do not add up to its payload"
            )
    return bytes_written + stream.write(
        compressor.compress(b"\r\n\r\n") + compressor.flush()
    )


def read_archive(uri: str, chunk_bytes: int) -> Iterator[dict]:
    """Yield chunk rows for every record in an uncompressed or gzipped archive."""
    fs, path = _resolve_filesystem(uri)
    with io.BufferedReader(fs.open_input_stream(path, compression=None)) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw, mode="rb")
            if raw.peek(2).startswith(_GZIP_MAGIC)
            else raw
        )
        try:
            while line := stream.readline(_MAX_HEADER_BYTES):
                if line.startswith(b"WARC/"):
                    yield from (
                        {"archive": uri, **chunk}
                        for chunk in _read_record(stream, chunk_bytes)
                    )
                elif line.strip():
                    raise ValueError(f"a record begins with {line[:40]!r}")
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            raise CorruptArchiveError(f"{uri}: {error}") from error


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(uri, safe=punctuation)))


def _encode_header(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join([*lines, "", ""]).encode()


def _read_header(stream: BinaryIO, limit: int) -> bytes:
    """Read header lines through the first blank line, up to `limit` bytes."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    unfolded_header = re.sub(
        r"\r?\n[ \t]+",
        " ",
        _read_header(stream, _MAX_HEADER_BYTES).decode(errors="replace"),
    )
    fields = (line.partition(":") for line in unfolded_header.split("\n"))
    headers = {name.lower(): value.strip() for name, colon, value in fields if colon}
    if not headers.get("content-length", "").isdigit():
        raise ValueError("a record has no Content-Length")
    payload_bytes = int(headers["content-length"])
    http_head = b""
    if headers.get("content-type", "").startswith("application/http"):
        http_head = _read_header(stream, min(payload_bytes, _MAX_HEADER_BYTES))
        payload_bytes -= len(http_head)

    digest = hashlib.sha1(usedforsecurity=False)
    for chunk_no, start in enumerate(range(0, max(payload_bytes, 1), chunk_bytes)):
        end = min(start + chunk_bytes, payload_bytes)
        if len(data := stream.read(end - start)) < end - start:
            raise EOFError("the last record is cut short")
        digest.update(data)
        yield {
            "record_id": headers.get("warc-record-id"),
            "chunk_no": chunk_no,
            "is_last": end == payload_bytes,
            "data": data,
            "bytes_so_far": end,
            "sha1_so_far": digest.hexdigest(),
            "headers": headers if end == payload_bytes else None,
            "http_head": http_head if end == payload_bytes else None,
        }
