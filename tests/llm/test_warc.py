"""Tests for WARC I/O: round trips, revisit records, third-party archives and corruption. All pages are synthetic."""

import gzip
import hashlib
import io
import tracemalloc
from datetime import datetime, timezone
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, lit

from shopstrata.definitions import load_sql_definition
from shopstrata.llm import warc
from shopstrata.llm.warc_format import (
    Header,
    decode_records,
    encode_records,
    read_payload,
)
from tests.llm.corpus import assert_matches_sql, write_data_dir, generate_text, table
from tests.support import assert_same_rows, collect_rows

CAPTURE_TIME = datetime(2020, 5, 17, 8, 30, tzinfo=timezone.utc)
PAGES = [
    *[(n, f"http://example.org/{n}", "é" * 500) for n in (1, 2, 2, 9, None)],
    *[(n, "http://example.org/small", "x" * 999) for n in (3, 4)],
    (-5, None, None),
    (6, "http://example.org/ü\r\nWARC-Type: forged", ""),
    (
        7,
        "http://example.org/nested",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00🙂",
    ),
    (8, "http://example.org/long", generate_text(60_000, 0)),
]


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_archive_listing_matches_sql_definition(spark, tmp_path, pages):
    data_dir = write_data_dir(tmp_path, pages=pages)
    assert_matches_sql(
        warc.run_page_archive(spark, data_dir),
        data_dir,
        "pages",
        load_sql_definition("page_archive"),
    )


def test_archives_sample_pages(spark, sample_dir):
    assert_matches_sql(
        warc.run_page_archive(spark, sample_dir),
        sample_dir,
        "pages",
        load_sql_definition("page_archive"),
    )


def test_payloads_round_trip_with_different_chunk_sizes(spark, tmp_path):
    archive_dir = str(tmp_path / "web archive 100%")
    pages = PAGES[5:]
    chunks_df = warc.build_page_chunks(
        table(spark, "pages", pages), CAPTURE_TIME, chunk_bytes=777
    )
    files_df = warc.write_archives(chunks_df, archive_dir, max_archive_bytes=1)
    assert [row.records for row in files_df.collect()] == [1] * len(pages)

    payloads = {}
    result_df = warc.read_archives(spark, archive_dir, chunk_bytes=5000).withColumn(
        "page_id", warc.extract_page_id("record_id")
    )
    for chunk in result_df.collect():
        payloads[chunk.page_id] = payloads.get(chunk.page_id, b"") + chunk.data
        assert chunk.running_digest == hashlib.sha1(payloads[chunk.page_id]).hexdigest()
        assert len(chunk.data) <= 5000 and (chunk.record_type, chunk.date) == (
            "response",
            "2020-05-17T08:30:00Z",
        )
    assert payloads == {page_id: (html or "").encode() for page_id, _, html in pages}


def test_record_conforms_to_warc_spec(spark, tmp_path):
    pages_df = table(spark, "pages", [(1, "http://example.org/a b", "abc")])
    warc.write_archives(warc.build_page_chunks(pages_df, CAPTURE_TIME), str(tmp_path))
    [archive] = tmp_path.glob("*.warc.gz")
    assert gzip.decompress(archive.read_bytes()).decode().split("\r\n") == [
        "WARC/1.1",
        "WARC-Type: response",
        "WARC-Record-ID: <urn:page:1:a9993e364706816aba3e25717850c26c9cd0d89d>",
        "WARC-Date: 2020-05-17T08:30:00Z",
        "WARC-Target-URI: http://example.org/a%20b",
        "WARC-Payload-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5",
        "Content-Type: application/http; msgtype=response",
        "Content-Length: 81",
        "",
        *[
            "HTTP/1.1 200 OK",
            "Content-Type: text/html; charset=utf-8",
            "Content-Length: 3",
            "",
            "abc",
            "",
            "",
        ],
    ]
    with pytest.raises(FileExistsError):
        warc.write_archives(warc.read_archives(spark, str(tmp_path)), str(tmp_path))


def test_shuffled_chunks_round_trip_after_restoring_order(spark, tmp_path):
    pages_df = table(spark, "pages", PAGES).withColumn(
        "url", lit("http://example.org/")
    )
    chunks_df = warc.build_page_chunks(pages_df, CAPTURE_TIME, chunk_bytes=10_000)
    warc.write_archives(
        warc.restore_record_order(chunks_df.orderBy(desc("chunk_no"))), str(tmp_path)
    )
    assert_same_rows(
        warc.read_archives(spark, str(tmp_path), 10_000).drop("archive"),
        chunks_df.distinct(),
    )


def test_task_retries_commit_each_record_exactly_once(spark, tmp_path, monkeypatch):
    def yield_then_fail(rows):
        yield from rows[:-2]
        raise InterruptedError

    monkeypatch.setattr(
        warc.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    chunks_df = warc.build_page_chunks(table(spark, "pages", PAGES), CAPTURE_TIME)
    rows = [row.asDict() for row in chunks_df.collect()]
    with pytest.raises(InterruptedError):
        list(
            warc._write_temp_archives(tmp_path.as_uri(), 1000, 1, yield_then_fail(rows))
        )
    # The second attempt splits files at different record boundaries and writes them all, but is never committed.
    uncommitted, committed = (
        list(warc._write_temp_archives(tmp_path.as_uri(), size, 1, iter(rows)))
        for size in (1, 1000)
    )
    assert len(uncommitted) > len(committed)
    temp_archives = [
        dict(zip(("draft", "archive", "records", "bytes"), entry))
        for entry in committed
    ]
    for commit_batch in (temp_archives[:1], temp_archives):
        list(warc._commit_temp_archives(tmp_path.as_uri(), iter(commit_batch)))
    result_df = warc.read_archives(spark, str(tmp_path))
    assert_same_rows(
        result_df.select("record_id", "data"), chunks_df.select("record_id", "data")
    )


def test_reads_third_party_archive_and_detects_corruption(spark, tmp_path):
    def make_record(record_type, block, extra_headers=""):
        return f"WARC/1.0\r\nwarc-type: {record_type}\r\n{extra_headers}content-length: {len(block)}\r\n\r\n{block}\r\n\r\n"

    digest_header = (
        f"WARC-Payload-Digest:\r\n sha1:{hashlib.sha1(b'body').hexdigest()}\r\n"
    )
    records = make_record("warcinfo", "software: none"), *[
        make_record("resource", block, digest_header) for block in ("body", "b0dy")
    ]
    (tmp_path / "plain.warc").write_bytes("".join(records).encode())
    records_df = warc.list_records(
        warc.read_archives(spark, str(tmp_path), chunk_bytes=3)
    )
    expected = [("warcinfo", 14, None), ("resource", 4, True), ("resource", 4, False)]
    assert (
        collect_rows(records_df.select("record_type", "payload_bytes", "intact"))
        == expected
    )

    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(records[0][:-9].encode()))
    with pytest.raises(Exception, match="cut.warc.gz: a payload is cut short"):
        warc.read_archives(spark, str(tmp_path)).collect()


def resource(size):
    return Header(
        "urn:test:1",
        "resource",
        None,
        "2020-05-17T08:30:00Z",
        None,
        None,
        b"",
        size,
        None,
    )


@pytest.mark.parametrize("order", [[0, 2], [0, 1], [1, 2], [0, 0, 1, 2]])
def test_rejects_record_with_missing_or_duplicate_chunks(order):
    chunks = list(read_payload(io.BytesIO(b"abcdef"), 6, 2))
    with pytest.raises(ValueError):
        list(encode_records([(resource(6), chunks[index]) for index in order], level=1))


def test_streams_large_record_with_bounded_memory(tmp_path):
    class ZeroStream:
        read = staticmethod(bytes)

    size = 64 * 1024**2
    tracemalloc.start()
    with open(tmp_path / "huge.warc.gz", "wb") as archive:
        for data, _ in encode_records(
            (
                (resource(size), chunk)
                for chunk in read_payload(ZeroStream, size, 65_536)
            ),
            1,
        ):
            archive.write(data)
    with gzip.open(tmp_path / "huge.warc.gz") as archive:
        bytes_read = sum(
            len(chunk.data) for _, chunk in decode_records(archive, 65_536)
        )
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bytes_read == size and peak_memory < 2 * 1024**2
