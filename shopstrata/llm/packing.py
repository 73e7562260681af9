"""Pack documents into fixed-length training sequences with little padding.

Each document's tokens are split into sequence-length pieces plus a shorter remainder. The pieces are
hash-partitioned into groups of bounded size, and each group is packed independently using first-fit decreasing.
Token ids are stored as little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from shopstrata.llm.tables import read_table
from shopstrata.llm.tokens import TokenEncoder
from shopstrata.operators.skew import find_hot_keys, salt_column
from shopstrata.operators.tasks import map_batches, map_groups

SEQUENCE_LENGTH = 2048
END_ID = 1
ID_BYTES = 4
VOCABULARY = "word_bpe_49k.json"
# Text size per group: enough for thousands of documents, while their token ids still fit in task memory.
GROUP_BYTES = 16 * 1024**2

_ROW_BYTES = 64
_ENCODE_BYTES = 8 * 1024**2


class Bins:
    """First-fit bins indexed by a tournament tree; each node stores the maximum free capacity in its subtree."""

    def __init__(self, count: int, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << max(count - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def put(self, length: int) -> tuple[int, int]:
        """Place a piece in the first bin with enough capacity. Return the bin index and the offset within it."""
        free_space, node = self._room, 1
        if length > free_space[node]:
            raise ValueError(f"no bin has room for {length} tokens")
        while node < self._first_leaf:
            node = 2 * node + (free_space[2 * node] < length)
        placement = node - self._first_leaf, self._capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement


def split_into_pieces(
    documents: DataFrame, encoder: TokenEncoder, capacity: int, end_id: int = END_ID
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    ``start`` is the piece's token offset in the document, and ``doc_tokens`` is the document's token count.
    Invalid UTF-8 bytes are decoded as the replacement character.
    """
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = np.cumsum(pc.binary_length(batch["text"])) // _ENCODE_BYTES
            for start, count in zip(
                *np.unique(chunk_ids, return_index=True, return_counts=True)[1:]
            ):
                chunk = batch.slice(start, count)
                yield _pieces(
                    chunk["doc_id"],
                    broadcast_encoder.value.encode(chunk["text"]),
                    capacity,
                    end_id,
                )

    text = make_valid_utf8(coalesce("text", lit("")))
    texts = documents.select(col("doc_id").cast("long"), text.alias("text"))
    return map_batches(
        texts,
        tokenize_and_split,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def _pieces(
    doc_ids: pa.Array, tokens: pa.LargeListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    doc_offsets = tokens.offsets.to_numpy()
    ids = np.insert(tokens.values.to_numpy(), doc_offsets[1:], end_id).astype("<u4")
    doc_lengths = np.diff(doc_offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    ) * capacity
    lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
    byte_offsets = np.append(0, np.cumsum(lengths) * ID_BYTES)
    binary_ids = pa.Array.from_buffers(
        pa.large_binary(),
        len(doc_indices),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
    )
    columns = [
        doc_ids.take(doc_indices),
        starts,
        lengths,
        doc_lengths[doc_indices],
        binary_ids.cast(pa.binary()),
    ]
    return pa.record_batch(
        columns, names=["doc_id", "start", "length", "doc_tokens", "ids"]
    )


def pack_documents(
    documents: DataFrame,
    encoder: TokenEncoder,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Split ``documents`` (``doc_id``, ``text``) into pieces and assign each a ``sequence_id`` and ``offset``.

    Every token belongs to exactly one piece, and only texts longer than a sequence are split. A null or empty
    text yields only ``end_id``. Duplicate rows and rows with a null id are packed normally, other columns are
    ignored, and empty input yields no pieces. ``seed`` determines the grouping and breaks ties in piece length.
    If ``with_ids`` is false, only checksums of the token ids are shuffled and returned.
    """
    total_bytes = (
        documents.agg(F.sum(zeroifnull(octet_length("text")) + _ROW_BYTES)).first()[0]
        or 1
    )
    groups = math.ceil(total_bytes / group_bytes)
    pieces = split_into_pieces(documents, encoder, capacity, end_id)
    checksum = crc32("ids").alias("ids_crc32")
    pieces = pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        *(["ids"] if with_ids else []),
    )

    # Avoid skew: the checksum distributes different texts that share an id, and the salt distributes duplicate rows.
    shuffle_key = xxhash64(
        lit(seed),
        "doc_id",
        "start",
        "ids_crc32",
        salt_column("doc_id", find_hot_keys(documents, "doc_id")),
    )
    with_group = pieces.withColumn("draw", shuffle_key).withColumn(
        "group", pmod("draw", lit(groups)).cast("int")
    )
    output_schema = f"{pieces.schema.toDDL()}, sequence_id long, offset long"
    return map_groups(
        with_group,
        "group",
        groups,
        partial(_pack_group, capacity, groups),
        output_schema,
    )


def _pack_group(capacity: int, groups: int, pieces: pa.Table) -> pa.Table:
    lengths = pieces["length"].to_numpy()
    shuffle_keys = pieces["draw"].to_numpy()
    # Duplicate rows share a shuffle key. Ordering by duplicate rank tends to put them in different sequences.
    key_order = np.argsort(shuffle_keys, kind="stable")
    duplicate_ranks = np.arange(len(shuffle_keys)) - np.searchsorted(
        shuffle_keys[key_order], shuffle_keys[key_order]
    )
    order = key_order[np.lexsort((duplicate_ranks, -lengths[key_order]))]

    bins = Bins(len(order), capacity)
    placements = np.empty((len(order), 2), np.int64)
    placements[order] = [bins.put(length) for length in lengths[order].tolist()]
    packed = pieces.drop_columns("draw").append_column(
        "sequence_id", [placements[:, 0] * groups + shuffle_keys % groups]
    )
    return packed.append_column("offset", [placements[:, 1]])


def build_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Build one row per :func:`pack_documents` sequence: padded ``ids``, and per-piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids, capacity * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    doc_ids = col("pieces.doc_id").alias("doc_ids")
    lengths = col("pieces.length").alias("lengths")
    return sequences.select("sequence_id", padded_ids.alias("ids"), doc_ids, lengths)


def load_word_encoder(tokenizer_dir: str | None = None) -> TokenEncoder:
    """Load the standard vocabulary from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    if not (vocab_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"name the folder that holds {VOCABULARY}, or set TOKENIZER_DIR"
        )
    return TokenEncoder(os.path.join(vocab_dir, VOCABULARY), by_word=True)


def run_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each piece's placement and token id checksum."""
    return pack_documents(
        read_table(spark, data_dir, "documents"),
        load_word_encoder(tokenizer_dir),
        with_ids=False,
    )
