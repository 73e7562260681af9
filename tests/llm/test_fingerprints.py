"""Tests for multiset fingerprints: order independence, content sensitivity and incremental updates."""

import hashlib
import struct

import pytest
from pyspark.sql.functions import col, when

from shopstrata.llm.fingerprints import MultisetHash, with_fingerprints
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, table
from tests.support import assert_same_rows, make_df, collect_rows

SCHEME = MultisetHash()


def reference_fingerprint(text):
    lanes = [0] * 192
    for paragraph in filter(
        None, (line.strip(" \t\r\x0b\x0c") for line in (text or "").split("\n"))
    ):
        digest = hashlib.shake_128(paragraph.encode()).digest(144)
        signs = [
            1 if bit == "1" else -1
            for bit in f"{int.from_bytes(digest[128:], 'big'):0128b}"
        ]
        lanes = [
            (lane + delta) % 2**16
            for lane, delta in zip(
                lanes, [*struct.unpack("<64H", digest[:128]), *signs]
            )
        ]
    return struct.pack("<192H", *lanes)


def lines(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def compute_similarities(spark, pairs):
    df = make_df(spark, pairs, "one string, other string")
    return [
        row[0]
        for row in df.select(
            SCHEME.likeness(*map(SCHEME.fingerprint, df.columns))
        ).collect()
    ]


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_DOCUMENTS, (8, lines(range(5000)))], []], ids=["odd", "empty"]
)
def test_fingerprint_is_sum_of_paragraph_hashes(spark, rows):
    documents_df = table(spark, "documents", rows)
    result_df = with_fingerprints(documents_df)
    assert result_df.columns == documents_df.columns
    assert_same_rows(
        result_df.select("doc_id", "fingerprint"),
        [(row[0], reference_fingerprint(row[1])) for row in rows],
    )


def test_fingerprint_ignores_order_but_not_content_or_duplicates(spark):
    pairs = [
        ("a\nb\nb", "b\r\n\n a\nb\n"),
        (None, "\n"),
        ("a\nb\nb", "a\nb"),
        ("a\nb", "a\nB"),
        ("a\nb", "a b"),
    ]
    df = make_df(spark, pairs, "one string, other string")
    comparison_df = df.select(SCHEME.fingerprint("one") == SCHEME.fingerprint("other"))
    assert collect_rows(comparison_df) == [
        (True,),
        (True,),
        (False,),
        (False,),
        (False,),
    ]


@pytest.mark.parametrize(
    "scheme", [SCHEME, MultisetHash(lanes=1024, sign_lanes=3)], ids=["default", "wide"]
)
def test_incremental_update_matches_full_recompute(spark, scheme):
    edits = [
        ("a\nb\nb", "c", "b", "c\nb\na"),
        ("a", None, "a", ""),
        (None, "x\ny", None, "y\nx"),
        ("a", "b", "b", "a"),
    ]
    df = make_df(
        spark, edits, "before string, inserted string, deleted string, after string"
    )
    stored = when(col("before").isNotNull(), scheme.fingerprint("before"))
    updated = scheme.update(stored, "inserted", "deleted")
    assert (
        collect_rows(df.select(updated == scheme.fingerprint("after"))) == [(True,)] * 4
    )


def test_similarity_approximates_paragraph_overlap(spark):
    scores = compute_similarities(
        spark,
        [
            (lines(range(100)), lines(range(shift, 100 + shift)))
            for shift in (0, 10, 50, 100)
        ],
    )
    assert scores[0] == 1 and scores == sorted(scores, reverse=True) == pytest.approx(
        [1, 0.9, 0.5, 0], abs=0.2
    )
    assert compute_similarities(spark, [(None, ""), ("", "a")]) == [1, 0]
