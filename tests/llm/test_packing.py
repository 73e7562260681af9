"""Tests for sequence packing: each token is packed once, padding is low and token IDs match the tokenizer."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopstrata.llm import packing
from shopstrata.llm.tokens import TokenEncoder
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text, read_rows, table
from tests.support import assert_same_rows


def get_tokenizer_path(name=packing.VOCABULARY):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder(get_tokenizer_path(), by_word=True, max_remembered_bytes=20_000)


def expected_pieces(tokenizer, documents, capacity):
    for doc_id, text, *_ in documents:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(token_ids), capacity):
            piece = token_ids[start : start + capacity]
            yield doc_id, start, len(piece), zlib.crc32(piece), len(token_ids)


def sequence_lengths(pieces):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" \n\x1c\x85 aΣ́'s.1İ"), min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        encoder.encode(pa.array(["skipped", *texts]).slice(1)).to_pylist() == expected
    )


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = get_tokenizer_path("byte_bpe_50k.json")
    expected = Tokenizer.from_file(path).encode("a  b\n").ids
    assert TokenEncoder(path).encode(pa.array(["a  b\n"])).to_pylist() == [expected]
    with pytest.raises(ValueError, match="white space"):
        TokenEncoder(path, by_word=True)


def test_bin_placement_matches_linear_first_fit():
    rng = random.Random(0)
    bins = packing.Bins(300, 100)
    bin_loads = [0] * 300
    for length in rng.choices(range(1, 101), k=300):
        expected_bin = next(
            index for index, load in enumerate(bin_loads) if load + length <= 100
        )
        assert bins.put(length) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += length


def test_packs_all_sample_tokens_with_little_padding(spark, sample_dir, tokenizer):
    pieces = packing.run_packing(spark, sample_dir).collect()
    documents = read_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(
        [piece[:5] for piece in pieces], expected_pieces(tokenizer, documents, 2048)
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 2048 and np.mean(lengths) > 0.99 * 2048


def test_edge_case_documents_round_trip_across_multiple_groups(
    spark, tokenizer, encoder
):
    documents = [
        *EDGE_CASE_DOCUMENTS,
        (8, "a " * 63),
        (9, "a " * 64),
        *[(n, generate_text(n % 30, n)) for n in range(10, 300)],
    ]
    packed_df = packing.pack_documents(
        table(spark, "documents", documents), encoder, capacity=64, group_bytes=50_000
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row
        for row in packing.build_sequences(packed_df, 64, 7).collect()
    }
    assert_same_rows(
        [piece[:5] for piece in pieces], expected_pieces(tokenizer, documents, 64)
    )
    assert max(sequence_lengths(pieces)) == 64
    for piece in pieces:
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        assert (
            len(token_ids) == 64
            and zlib.crc32(token_ids[piece.offset :][: piece.length]) == piece.ids_crc32
        )
        assert set(token_ids[sum(sequences[piece.sequence_id].lengths) :]) <= {7}


def test_packs_pieces_in_decreasing_length_order(spark, encoder):
    documents_df = table(
        spark,
        "documents",
        [(length, "a " * (length - 1)) for length in (2, 3, 4, 5, 6, 7)],
    )
    sequences_df = packing.build_sequences(
        packing.pack_documents(documents_df, encoder, capacity=10), 10
    ).orderBy("sequence_id")
    assert [row.doc_ids for row in sequences_df.collect()] == [[7, 3], [6, 4], [5, 2]]


def test_layout_depends_on_seed_not_input_order(spark, encoder):
    def compute_layout(rows, seed):
        return sorted(
            packing.pack_documents(
                table(spark, "documents", rows),
                encoder,
                64,
                group_bytes=3000,
                seed=seed,
            ).collect()
        )

    documents = [(n, "a " * (n % 5)) for n in range(200)]
    assert (
        compute_layout(documents, 0)
        == compute_layout(documents[::-1], 0)
        != compute_layout(documents, 1)
    )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_distinct_texts_with_same_id_do_not_skew_groups(spark, encoder, doc_id):
    documents_df = table(
        spark, "documents", [(doc_id, generate_text(5, n)) for n in range(1000)]
    )
    # The capacity exceeds the total token count, so each sequence holds an entire group.
    packed_df = packing.pack_documents(
        documents_df, encoder, capacity=10**6, group_bytes=10_000
    )
    assert (
        max(row["count"] for row in packed_df.groupBy("sequence_id").count().collect())
        < 200
    )


def test_replaces_invalid_utf8_bytes(spark, tokenizer, encoder):
    # The text deliberately contains an invalid UTF-8 byte (0xFF).
    packed_df = packing.pack_documents(
        spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text"), encoder
    )
    assert_same_rows(
        [piece[:5] for piece in packed_df.collect()],
        expected_pieces(tokenizer, [(1, "a\ufffdb")], 2048),
    )


def test_empty_table_has_no_pieces(spark, encoder):
    assert (
        packing.pack_documents(table(spark, "documents", []), encoder).collect() == []
    )
