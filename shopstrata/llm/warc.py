"""Read and write WARC archives as a chunk table: one row per record and chunk number, with an incremental digest.

Reads and writes are streamed chunk by chunk, so task memory usage does not depend on record size.
Executors open the archives through Arrow's file systems, which support local and mounted directories, HDFS
and the common object stores.
"""

from __future__ import annotations

import hashlib
import io
import itertools
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial

from pyarrow.fs import FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    length,
    map_from_entries,
    regexp_extract,
    sha1,
    struct,
    when,
)

from shopstrata.llm.tables import read_table
from shopstrata.llm.tasks import resolve_filesystem, to_utf8_bytes
from shopstrata.llm.warc_format import (
    Chunk,
    Header,
    decode_records,
    encode_records,
    read_payload,
)
from shopstrata.operators.skew import adaptive_join
from shopstrata.operators.tasks import map_rows
from shopstrata.sources.files import FileStore
from shopstrata.sources.scratch import materialize, scratch_folder

CHUNK_BYTES = 64 * 1024
MIN_REVISIT_BYTES = 1000
MAX_ARCHIVE_BYTES = 1024**3
# Use the fastest gzip level; the default takes several times as long for about 10% smaller output.
COMPRESSION_LEVEL = 1

CHUNK_COLUMNS = """record_id string, record_type string, target_uri string, date string, refers_to string,
    content_type string, http_head binary, payload_bytes long, payload_digest string,
    chunk_no long, data binary, running_digest string, is_last boolean"""

_ARCHIVE_COLUMNS = "archive string, records long, bytes long"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def build_page_chunks(
    pages: DataFrame,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build a chunk table in record order, with one record per row of ``pages`` (``page_id``, ``url``, ``html``).

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored
    as a response record, and the others as revisit records that refer to it. Null html becomes an empty payload,
    and a missing url defaults to the record id. A page with a null id is always a response. Duplicate rows
    produce duplicate records, other columns are ignored, and empty input produces no records.
    """
    payloads = pages.select("page_id", "url", to_utf8_bytes("html").alias("payload"))
    large_payloads = payloads.filter(length("payload") >= min_revisit_bytes)
    digests = materialize(
        large_payloads.select("page_id", sha1("payload").alias("digest")), "digests"
    )
    originals = digests.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.min("page_id").alias("least")
    )
    revisits = adaptive_join(
        digests, originals.filter("least < original"), "digest"
    ).filter("page_id < original")
    by_digest = map_from_entries(collect_set(struct("digest", "original")))
    joined = adaptive_join(
        payloads,
        revisits.groupBy("page_id").agg(by_digest.alias("originals")),
        "page_id",
        "left",
    )
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    return map_rows(joined, partial(_chunk_pages, date, chunk_bytes), CHUNK_COLUMNS)


def _chunk_pages(date: str, chunk_bytes: int, pages: Iterator[dict]) -> Iterator[tuple]:
    for page in pages:
        payload = page["payload"]
        digest = hashlib.sha1(page["payload"]).hexdigest()
        record_id = f"urn:page:{page['page_id']}:{digest}"
        original_id = dict(page["originals"] or ()).get(digest)
        header = Header(
            record_id=record_id,
            record_type="response" if original_id is None else "revisit",
            target_uri=page["url"] or record_id,
            date=date,
            refers_to=(
                None if original_id is None else f"urn:page:{original_id}:{digest}"
            ),
            content_type="application/http; msgtype=response",
            http_head=_HTTP_HEAD % len(payload),
            payload_bytes=len(payload),
            payload_digest=digest,
        )
        for chunk in read_payload(
            io.BytesIO(payload), len(payload) if original_id is None else 0, chunk_bytes
        ):
            yield *header, *chunk


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by :func:`build_page_chunks`."""
    return regexp_extract(record_id, r"^urn:page:(-?\d+):", 1).try_cast("long")


def restore_record_order(chunks: DataFrame) -> DataFrame:
    """Deduplicate, colocate and sort each record's chunks after a shuffle or a round trip through a table."""
    deduplicated = chunks.dropDuplicates(["record_id", "chunk_no"])
    return deduplicated.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )


def write_archives(
    chunks: DataFrame,
    folder: str,
    max_archive_bytes: int = MAX_ARCHIVE_BYTES,
    level: int = COMPRESSION_LEVEL,
) -> DataFrame:
    """Write record-ordered chunks to ``.warc.gz`` files in a new or empty folder, and return one row per file.

    Tasks write hidden temporary files, and only those from attempts that Spark commits are renamed to their
    final names. Failed or speculative attempts therefore add no records, regardless of their input row order.
    A ``_SUCCESS`` marker is written on completion.
    """
    store = FileStore(chunks.sparkSession, folder)
    if store.exists(folder) and store.has_entry(folder, ""):
        raise FileExistsError(f"{folder} is not empty")
    store.make_folder(folder)
    uri = store.qualified(folder)
    rows = chunks.select(*Header._fields, *Chunk._fields)
    write_partition = partial(_write_temp_archives, uri, max_archive_bytes, level)
    temp_files = materialize(
        map_rows(rows, write_partition, f"draft string, {_ARCHIVE_COLUMNS}"), "drafts"
    )
    archives = materialize(
        map_rows(temp_files, partial(_commit_temp_archives, uri), _ARCHIVE_COLUMNS),
        "archives",
    )
    store.publish(f"{folder}/_SUCCESS", b"")
    return archives


def _write_temp_archives(
    folder: str, max_archive_bytes: int, level: int, rows: Iterator[dict]
) -> Iterator[tuple]:
    (fs, root), header_len = resolve_filesystem(folder), len(Header._fields)
    values = (tuple(row.values()) for row in rows)
    encoded_chunks = encode_records(
        ((Header(*row[:header_len]), Chunk(*row[header_len:])) for row in values), level
    )
    for file_index, first_chunk in enumerate(encoded_chunks):
        name = f"part-{TaskContext.get().partitionId():05d}-{file_index:05d}.warc.gz"
        temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
        record_count = 0
        size = 0
        with fs.open_output_stream(temp_path, buffer_size=1024**2) as archive:
            for data, ends_record in itertools.chain([first_chunk], encoded_chunks):
                archive.write(data)
                record_count, size = record_count + ends_record, size + len(data)
                if ends_record and size >= max_archive_bytes:
                    break
        yield temp_path, name, record_count, size


def _commit_temp_archives(folder: str, drafts: Iterator[dict]) -> Iterator[tuple]:
    fs, root = resolve_filesystem(folder)
    for row in drafts:
        target = f"{root}/{row['archive']}"
        # Keep retries idempotent: an earlier task attempt may have already moved the file.
        if fs.get_file_info(target).type == FileType.NotFound:
            fs.move(row["draft"], target)
        yield f"{folder}/{row['archive']}", row["records"], row["bytes"]


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Recursively read a folder's ``.warc`` and ``.warc.gz`` files into a chunk table in record order.

    The ``archive`` column holds the source path. A corrupt or truncated file fails the job with an error
    naming the file, so records are not silently dropped.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    paths = reader.load(folder).select("path")
    return map_rows(
        paths, partial(_read_files, chunk_bytes), f"{CHUNK_COLUMNS}, archive string"
    )


def _read_files(chunk_bytes: int, files: Iterator[dict]) -> Iterator[tuple]:
    for file in files:
        fs, path = resolve_filesystem(file["path"])
        with io.BufferedReader(fs.open_input_stream(path), 1024**2) as stream:
            try:
                for header, chunk in decode_records(stream, chunk_bytes):
                    yield *header, *chunk, file["path"]
            except (ValueError, OSError) as error:
                raise ValueError(f"cannot read {file['path']}: {error}") from error


def list_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, taken from its last chunk.

    ``payload_digest`` is computed from the bytes read, and ``intact`` indicates whether it matches the declared
    digest. Revisit records have no payload to verify, so they keep their declared digest and ``intact`` is null.
    """
    actual_digest = when(col("record_type") != "revisit", col("running_digest"))
    last_chunks = chunks.filter("is_last").select(
        *Header._fields, actual_digest.alias("actual")
    )
    checked = last_chunks.withColumn("intact", col("actual") == col("payload_digest"))
    return checked.withColumn(
        "payload_digest", coalesce("actual", "payload_digest")
    ).drop("actual")


def run_page_archive(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive all pages to the ``target`` folder, deduplicating payloads, and list the archived records."""
    folder = target or scratch_folder(spark, "warc")
    write_archives(build_page_chunks(read_table(spark, data_dir, "pages")), folder)
    return list_records(read_archives(spark, folder)).select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
        "intact",
    )
