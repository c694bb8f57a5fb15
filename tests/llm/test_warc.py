"""Tests for WARC archives: lossless round trips, the seekable Zstandard format and random access."""

from __future__ import annotations

import base64
import hashlib
import shutil

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException

from shoptrail.llm import queries
from shoptrail.llm.seekable import SeekableReader, SeekableWriter
from shoptrail.llm.warc import fetch_records, read_archive, read_index, write_archive
from tests.llm.texts import prose, read_sample_rows, with_clashing_columns
from tests.support import assert_same_rows, frame

# Synthetic pages, including a URL and a page body that attempt WARC header injection.
PAGES = [
    *(
        (i, f"https://example.org/{i}", f"<p>{prose(i, 20)}</p>")
        for i in range(100, 140)
    ),
    *[
        (7, "https://example.org/a", "same"),
        (3, "https://example.org/b", "same"),
        (None, None, "same"),
    ],
    *[(8, "https://example.org/null", None), (9, "", "")],
    *[(10, "https://example.org/twice", "twice")] * 2,
    (
        11,
        "https://example.org/한 글\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n😀\0",
    ),
    (None, "https://example.org/long", prose(1, 30_000)),
]


def make_pages_df(spark, rows):
    return with_clashing_columns(
        frame(spark, "page_id long, url string, html string", rows).coalesce(2)
    )


def expected_records(rows):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    for page_id, payload in payloads:
        canonical_id = min(
            (i for i, other in payloads if other == payload and i is not None),
            default=None,
        )
        type_and_reference = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_reference


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archive")
    write_archive(
        make_pages_df(spark, PAGES),
        str(archive_dir),
        frame_bytes=2000,
        bundle_bytes=3000,
    )
    return archive_dir


def test_round_trip_ignores_orphan_files_from_failed_tasks(spark, archive, monkeypatch):
    monkeypatch.setattr("shoptrail.llm.warc.FRAMES_PER_TASK", 2)
    shutil.copy(next(archive.glob("bundles/*")), archive / "bundles" / "orphan.zst")
    records = read_archive(spark, str(archive)).collect()
    actual = [
        (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
        for r in records
    ]
    assert_same_rows(actual, expected_records(PAGES))
    payload_by_id = {record.record_id: record.payload for record in records}
    restored = [
        (r.page_id, payload_by_id[r.refers_to_record or r.record_id].decode())
        for r in records
    ]
    assert_same_rows(restored, [(page_id, html or "") for page_id, _, html in PAGES])


def test_bundles_are_plain_zstandard_streams(archive):
    bundles = list(archive.glob("bundles/*.warc.zst"))
    reader = zstandard.ZstdDecompressor().stream_reader
    contents = [
        reader(bundle.read_bytes(), read_across_frames=True).read()
        for bundle in bundles
    ]
    assert len(bundles) > 2 and all(
        content.startswith(b"WARC/1.1\r\n") for content in contents
    )
    assert sum(content.count(b"WARC-Record-ID") for content in contents) == len(PAGES)


def test_fetches_records_by_id(spark, archive):
    index_df = read_index(spark, str(archive)).filter("page_id IN (3, 101, 135)")
    expected = [
        (page_id, url, html.encode())
        for page_id, url, html in PAGES
        if page_id in (3, 101, 135)
    ]
    assert_same_rows(
        fetch_records(index_df, str(archive)).select("page_id", "url", "payload"),
        expected,
    )


def test_corruption_is_isolated_to_one_frame():
    stream = pa.BufferOutputStream()
    writer = SeekableWriter(stream, frame_bytes=10)
    assert [writer.add(record) for record in (b"aaaa", b"bbbb", b"c" * 30, b"d")] == [
        (0, 0),
        (0, 4),
        (1, 0),
        (2, 0),
    ]
    writer.finish()
    corrupted = bytearray(stream.getvalue())
    corrupted[10] ^= 1
    reader = SeekableReader(pa.BufferReader(corrupted))
    assert (len(reader), reader.frame(2), reader.frame(1)) == (3, b"d", b"c" * 30)
    with pytest.raises(ValueError, match="damaged"):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(corrupted[:-1]))


def test_empty_input_writes_empty_archive_that_is_not_overwritten(spark, tmp_path):
    write_archive(make_pages_df(spark, []), str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        write_archive(make_pages_df(spark, PAGES), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).collect() == []


def test_query_returns_every_page(spark, sample_dir):
    expected = expected_records(
        read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    )
    assert_same_rows(queries.archived_pages(spark, sample_dir), expected)
