"""Encode and decode WARC 1.1 records (ISO 28500) as streams of chunks, without buffering entire records."""

from __future__ import annotations

import base64
import hashlib
import re
import string
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MAX_HEADER_BYTES = 1024**2

_RECORD_END = b"\r\n\r\n"
_GZIP_FRAMING = 16 + zlib.MAX_WBITS


class Header(NamedTuple):
    """WARC record metadata. For a revisit record, the size and hex SHA-1 describe the omitted payload."""

    record_id: str
    record_type: str
    target_uri: str | None
    date: str
    refers_to: str | None
    content_type: str | None
    http_head: bytes
    payload_bytes: int | None
    payload_digest: str | None


class Chunk(NamedTuple):
    """A slice of a payload with the running hex SHA-1. Every record has a chunk 0, even if its payload is empty."""

    chunk_no: int
    data: bytes
    running_digest: str
    is_last: bool


def read_payload(stream: BinaryIO, size: int, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the next ``size`` bytes of a stream as chunks."""
    digest = hashlib.sha1()
    offsets = range(0, max(size, 1), chunk_bytes)
    for chunk_no, offset in enumerate(offsets):
        read_size = min(chunk_bytes, size - offset)
        if len(data := stream.read(read_size)) < read_size:
            raise ValueError("a payload is cut short")
        digest.update(data)
        yield Chunk(chunk_no, data, digest.hexdigest(), offset == offsets[-1])


def encode_records(
    chunks: Iterable[tuple[Header, Chunk]], level: int
) -> Iterator[tuple[bytes, bool]]:
    """Encode each record as one gzip member, yielding the compressed bytes and an end-of-record flag per chunk.

    Chunks must be in order. Missing, unexpected or corrupt chunks raise ``ValueError``.
    """
    expected_no = 0
    for header, chunk in chunks:
        if chunk.chunk_no != expected_no:
            raise ValueError(
                f"chunk {chunk.chunk_no} of {header.record_id} came in place of a chunk {expected_no}"
            )
        encoded_header = b""
        if chunk.chunk_no == 0:
            remaining_bytes = (
                0 if header.record_type == "revisit" else header.payload_bytes
            )
            compressor = zlib.compressobj(level, wbits=_GZIP_FRAMING)
            digest = hashlib.sha1()
            encoded_header = _encode_header(header, remaining_bytes)
        digest.update(chunk.data)
        remaining_bytes -= len(chunk.data)
        if digest.hexdigest() != chunk.running_digest or (
            chunk.is_last and remaining_bytes
        ):
            raise ValueError(
                f"chunk {chunk.chunk_no} of {header.record_id} does not fit its digest or size"
            )
        encoded = compressor.compress(encoded_header + chunk.data)
        if chunk.is_last:
            encoded += compressor.compress(_RECORD_END) + compressor.flush()
        expected_no = 0 if chunk.is_last else expected_no + 1
        yield encoded, chunk.is_last
    if expected_no:
        raise ValueError(f"{header.record_id} lacks its last chunk")


def _encode_header(header: Header, stored_bytes: int) -> bytes:
    digest = (
        header.payload_digest
        and "sha1:" + base64.b32encode(bytes.fromhex(header.payload_digest)).decode()
    )
    fields = {
        "WARC-Type": header.record_type,
        "WARC-Record-ID": f"<{header.record_id}>",
        "WARC-Date": header.date,
        "WARC-Target-URI": header.target_uri
        and quote(header.target_uri, safe=string.punctuation),
        "WARC-Refers-To": header.refers_to and f"<{header.refers_to}>",
        "WARC-Profile": header.record_type == "revisit" and REVISIT_PROFILE,
        "WARC-Payload-Digest": digest,
        "Content-Type": header.content_type,
        "Content-Length": str(len(header.http_head) + stored_bytes),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + header.http_head


def decode_records(
    stream: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[Header, Chunk]]:
    """Yield the chunks of every record in an uncompressed stream. Invalid framing raises ``ValueError``."""
    while version := stream.readline(MAX_HEADER_BYTES):
        if not version.strip():
            continue
        fields = _fields(_read_head(stream, MAX_HEADER_BYTES))
        if (
            not version.startswith(b"WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise ValueError("a record does not open with a WARC header")
        size = int(fields["content-length"])
        is_http = fields.get("content-type", "").startswith("application/http")
        http_head = _read_head(stream, min(size, MAX_HEADER_BYTES)) if is_http else b""
        header = _parse_header(fields, http_head, size - len(http_head))
        for chunk in read_payload(stream, size - len(http_head), chunk_bytes):
            yield header, chunk
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError(f"{header.record_id} does not end where its length says")


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    head = bytearray()
    while line := stream.readline(max_bytes - len(head)):
        head += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(head)


def _fields(head: bytes) -> dict[str, str]:
    lines = re.sub(r"\r?\n[ \t]+", " ", head.decode(errors="replace")).split("\n")
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _parse_header(
    fields: dict[str, str], http_head: bytes, stored_bytes: int
) -> Header:
    size: int | None = stored_bytes
    if fields.get("warc-type") == "revisit":
        content_length = _fields(http_head).get("content-length", "")
        size = int(content_length) if content_length.isdecimal() else None
    return Header(
        record_id=fields.get("warc-record-id", "").strip("<>"),
        record_type=fields.get("warc-type", ""),
        target_uri=fields.get("warc-target-uri"),
        date=fields.get("warc-date", ""),
        refers_to=fields.get("warc-refers-to", "").strip("<>") or None,
        content_type=fields.get("content-type"),
        http_head=http_head,
        payload_bytes=size,
        payload_digest=_hex_digest(fields.get("warc-payload-digest", "").lower()),
    )


def _hex_digest(labelled_digest: str) -> str | None:
    if match := re.fullmatch(
        r"sha-?1:(?:([0-9a-f]{40})|([a-z2-7]{32}))", labelled_digest
    ):
        return match[1] or base64.b32decode(match[2].upper()).hex()
    return None
