"""Tests for source mixing: per-source targets, block scheduling and per-document sampling."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from shopstrata.llm import mixing
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, write_data_dir, read_rows, table
from tests.support import assert_same_rows

WEIGHTS = {"books": 5, "code": 2, None: 1}
DOCUMENTS = [
    (n, "word " * (n % 23), ("books", "code", "code", None, None, "unlisted")[n % 6])
    for n in range(300)
]


def reference_mixture_targets(sizes, weights, budget):
    targets = {}
    while remaining_sources := sizes.keys() - targets.keys():
        rate = Fraction(
            budget - sum(targets.values()),
            sum(weights[source] for source in remaining_sources),
        )
        capped = {
            source: 3 * sizes[source]
            for source in remaining_sources
            if rate * weights[source] > 3 * sizes[source]
        }
        targets |= capped or {
            source: rate * weights[source] for source in remaining_sources
        }
    return targets


@pytest.fixture(scope="module")
def mix(spark):
    return mixing.mix_sources(
        table(spark, "documents", DOCUMENTS), WEIGHTS, block_size=16
    )


def test_targets_and_weights_match_hand_computed_values():
    sizes = {"a": 10, "b": 35, "c": 155, "empty": 0}
    weights = {"a": 5, "b": 2, "c": 1, "empty": 5}
    assert mixing.compute_capped_targets(sizes, weights, 200, 3) == {
        "a": 30,
        "b": 105,
        "c": 65,
        "empty": 0,
    }
    assert mixing.compute_capped_targets(sizes, {"a": 1, "b": 0}, 200, 3) == {
        "a": 30,
        "b": 0,
        "c": 0,
        "empty": 0,
    }
    assert mixing.cycled_weights(["b", None, "é", "B", ""]) == {
        "": 5,
        "B": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


@pytest.mark.parametrize("with_sample", [True, False], ids=["sample", "odd"])
def test_every_source_meets_its_target(spark, sample_dir, tmp_path, with_sample):
    documents = (
        read_rows(sample_dir, "documents", "doc_id", "text", "source")
        if with_sample
        else EDGE_CASE_DOCUMENTS
    )
    sizes = Counter()
    totals = Counter()
    sampled_words = Counter()
    for doc_id, text, source in documents:
        sizes[doc_id, source] += len((text or "").encode().split())
        totals[source] += len((text or "").encode().split())
    targets = reference_mixture_targets(
        totals, mixing.cycled_weights(totals), totals.total()
    )

    rows = mixing.run_source_mix(
        spark, write_data_dir(tmp_path, documents=documents)
    ).collect()
    expected = [
        (doc_id, size, totals[source], float(targets[source]))
        for (doc_id, source), size in sizes.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for row in rows:
        epochs = targets[row.source] / row.source_size
        assert (
            math.floor(epochs) * row.size
            <= row.taken
            <= math.ceil(epochs) * row.size
            <= 3 * row.size
        )
        sampled_words[row.source] += row.taken
    assert sampled_words == Counter(
        {source: math.floor(target) for source, target in targets.items()}
    )


def test_slots_follow_van_der_corput_sequence(mix):
    sources = dict(mix.pieces.select("slot", "source").distinct().collect())
    sorted_sources = sorted(sources.values(), key=list(WEIGHTS).index)
    points = [int(f"{step:08b}"[::-1], 2) for step in range(256)]
    assert 128 < len(sources) <= 256
    assert [sources[slot] for slot in range(len(sources))] == [
        sorted_sources[n] for n in points if n < len(sources)
    ]
    for end in range(len(sources)):
        num_book_slots = sum(sources[slot] == "books" for slot in range(end))
        assert (
            abs(num_book_slots - end * sorted_sources.count("books") / len(sources)) < 3
        )


def test_blocks_are_full_and_contiguous(mix):
    slot_sizes = Counter()
    words_read = Counter()
    last_slots = {}
    for piece in mix.pieces.orderBy("slot", "offset").collect():
        assert (
            piece.offset == slot_sizes[piece.slot]
            and piece.start == words_read[piece.doc_id, piece.epoch]
        )
        slot_sizes[piece.slot] += piece.length
        words_read[piece.doc_id, piece.epoch] += piece.length
        last_slots[piece.source] = piece.slot
    assert {slot for slot, word_count in slot_sizes.items() if word_count != 16} <= set(
        last_slots.values()
    )
    assert sum(
        word_count != doc_id % 23 for (doc_id, _), word_count in words_read.items()
    ) <= len(WEIGHTS)

    epochs = defaultdict(list)
    for doc_id, epoch in words_read:
        epochs[epoch] += [doc_id] * (doc_id % 6 == 0)
    assert (
        sorted(epochs[0]) == sorted(epochs[1])
        and sorted(epochs[0]) != epochs[0] != epochs[1]
    )


def test_mix_depends_on_seed_not_input_order(spark, mix):
    reordered_df = table(spark, "documents", DOCUMENTS[::-1]).repartition(5)
    assert_same_rows(
        mixing.mix_sources(reordered_df, WEIGHTS, block_size=16).pieces, mix.pieces
    )
    assert (
        not mixing.mix_sources(reordered_df, WEIGHTS, block_size=16, seed=1)
        .pieces.exceptAll(mix.pieces)
        .isEmpty()
    )


def test_resampled_documents_preserve_all_columns(spark, mix):
    copies = {
        row.doc_id: math.floor(row.taken / row.size + 0.5)
        for row in mix.documents.filter("size > 0").collect()
    }
    expected_df = table(
        spark,
        "documents",
        [row for row in DOCUMENTS for _ in range(copies.get(row[0], 0))],
    )
    assert set(copies.values()) >= {0, 1, 3}
    assert_same_rows(mix.rows, expected_df)


def test_supports_custom_sizes_and_downsampling(spark):
    documents_df = table(spark, "documents", DOCUMENTS)
    mixed_df = mixing.mix_sources(
        documents_df, WEIGHTS, share=0.25, max_epochs=1, size=lit(32)
    ).documents
    sampled_by_source = dict(mixed_df.groupBy("source").sum("taken").collect())
    assert sampled_by_source == {"books": 1500, "code": 600, None: 300, "unlisted": 0}


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["empty", "wordless"])
def test_input_without_words_produces_empty_mix(spark, rows):
    result = mixing.mix_sources(table(spark, "documents", rows), mixing.cycled_weights)
    assert result.pieces.isEmpty() and [
        row.taken for row in result.documents.collect()
    ] == [0] * len(rows)
