"""Tests for reading and writing WARC archives. All pages, URLs and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import tracemalloc
from datetime import datetime, timezone
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pytest

from dealflow.llm.warc import ArchiveOptions, list_captures, read_chunks, write_pages
from dealflow.llm.warc_format import (
    CorruptArchiveError,
    create_archive,
    read_archive,
    write_record,
)
from dealflow.session import create_literal_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import generate_text, with_conflicting_columns

SCHEMA = "page_id bigint, url string, html string"
SMALL = "é" * 499 + "x"
LARGE = "é" * 500
HUGE = "🌿" + generate_text(0, 20_000)
INJECTED_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <a>\r\nNote: folded\r\n  line\r\n"
    b"Content-Length: 2\r\n\r\nhi\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <b>\r\nWARC-Refers-To: <c>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)


def compute_size_and_digest(html):
    payload = (html or "").encode()
    return len(payload), hashlib.sha1(payload).hexdigest()


def make_record(html):
    size, digest = compute_size_and_digest(html)
    null_fields = dict.fromkeys(("page_id", "url", "refers_to"))
    return {
        "record_id": "<a>",
        "payload_bytes": size,
        "payload_digest": digest,
        **null_fields,
    }


def test_pages_round_trip_with_payload_deduplication(spark, tmp_path, as_if_large):
    pages = {
        1: SMALL,
        2: SMALL,
        3: None,
        4: "",
        5: INJECTED_WARC_RECORD,
        6: HUGE,
        -7: HUGE,
        None: LARGE,
    }
    pages |= dict.fromkeys(range(10, 50), LARGE)
    rows = [
        (n, None if n == 3 else "http://a.example/é \r\nPage-ID: 0", html)
        for n, html in pages.items()
    ]
    pages_df = with_conflicting_columns(
        create_literal_df(spark, rows + rows[:7], SCHEMA),
        "record_id",
        "payload",
        "bytes",
        "data",
    )
    output_dir = str(tmp_path / "my archives 100%")
    write_pages(
        pages_df,
        output_dir,
        chunk_bytes=777,
        options=ArchiveOptions(archive_bytes=2000),
    )

    chunks_df = read_chunks(spark, output_dir, chunk_bytes=1000)
    canonical_ids = {
        n: canonical_id
        for n, html in pages.items()
        if (canonical_id := {LARGE: 49, HUGE: 6}.get(html)) not in (None, n)
    }
    originals = [(n, html, canonical_ids.get(n)) for n, html in pages.items()]
    duplicates = [(n, html, 6 if html == HUGE else None) for n, _, html in rows[:7]]
    assert_same_rows(
        list_captures(chunks_df).select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ),
        [
            (
                n,
                *compute_size_and_digest(html),
                "revisit" if refers_to else "response",
                refers_to,
            )
            for n, html, refers_to in originals + duplicates
        ],
    )
    payloads = {}
    for chunk in sorted(chunks_df.collect(), key=lambda chunk: chunk.chunk_no):
        prefix = payloads[chunk.record_id] = (
            payloads.get(chunk.record_id, b"") + chunk.data
        )
        assert len(chunk.data) <= 1000
        assert (chunk.bytes_so_far, chunk.sha1_so_far) == (
            len(prefix),
            hashlib.sha1(prefix).hexdigest(),
        )
    expected_payloads = [
        html.encode()
        for _, html, refers_to in originals + duplicates
        if html and not refers_to
    ]
    assert sorted(filter(None, payloads.values())) == sorted(expected_payloads)
    assert (
        len(list(Path(output_dir).iterdir()))
        == len(list(Path(output_dir).glob("*.warc.gz")))
        > 3
    )


def test_index_points_to_standard_record_in_separate_gzip_member(spark, tmp_path):
    pages_df = create_literal_df(
        spark, [(n, f"http://a.example/{n}", "<p>é</p>") for n in range(3)], SCHEMA
    )
    options = ArchiveOptions(captured_at=datetime(2025, 1, 2, tzinfo=timezone.utc))
    for entry in write_pages(pages_df, str(tmp_path), options=options).collect():
        member = Path(unquote(urlsplit(entry.archive).path)).read_bytes()[
            entry.offset :
        ][: entry.length]
        header, block = gzip.decompress(member).split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, fields["WARC-Type"], fields["WARC-Date"]) == (
            "WARC/1.1",
            "response",
            "2025-01-02T00:00:00Z",
        )
        assert fields["WARC-Record-ID"] == entry.record_id
        assert (
            base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
            == compute_size_and_digest("<p>é</p>")[1]
        )
        assert len(block) == int(fields["Content-Length"]) + 4
        assert block.startswith(b"HTTP/1.1 200") and block.endswith(
            "\r\n\r\n<p>é</p>\r\n\r\n".encode()
        )
    with pytest.raises(FileExistsError):
        write_pages(pages_df, str(tmp_path))


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    chunk = bytes(1 << 16)
    n_chunks = 1024
    uri = (tmp_path / "large.warc.gz").as_uri()
    record = make_record("\0" * n_chunks * len(chunk))
    tracemalloc.start()
    with create_archive(uri) as stream:
        write_record(stream, record, [chunk] * n_chunks, "2025", 1)
    bytes_read = max(row["bytes_so_far"] for row in read_archive(uri, len(chunk)))
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == n_chunks * len(chunk) > 20 * peak_memory


def test_out_of_order_chunks_raise_and_leave_no_archive(spark, tmp_path):
    with pytest.raises(ValueError, match="do not add up"), create_archive(
        (tmp_path / "a.warc.gz").as_uri()
    ) as stream:
        write_record(stream, make_record("ab"), [b"b", b"a"], "2025", 1)
    assert read_chunks(spark, str(tmp_path)).isEmpty()


def test_reads_uncompressed_third_party_archives(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(THIRD_PARTY_WARC)
    chunks_df = read_chunks(spark, str(tmp_path))
    assert_same_rows(
        chunks_df.select("data", "headers.note"), [(b"hi", "folded line"), (b"", None)]
    )
    assert_same_rows(
        list_captures(chunks_df), [(None, None, "revisit", None, None, None)]
    )


@pytest.mark.parametrize(
    "content",
    [
        THIRD_PARTY_WARC[:93],
        THIRD_PARTY_WARC[:30],
        gzip.compress(THIRD_PARTY_WARC)[:-12],
        b"<html>",
    ],
)
def test_corrupt_archive_error_includes_file_name(tmp_path, content):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(CorruptArchiveError, match="bad.warc"):
        list(read_archive((tmp_path / "bad.warc").as_uri(), 100))


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_pages(
        create_literal_df(spark, [], SCHEMA), str(tmp_path / "new")
    ).isEmpty()
    assert list_captures(read_chunks(spark, str(tmp_path / "new"))).isEmpty()
