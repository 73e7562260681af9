"""Tests for SimHash grouping against a brute-force comparison, and for the Golay key collision guarantee."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from shopstrata.llm import golay, simhash
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    brute_force_components,
    write_data_dir,
    generate_text,
    read_rows,
    table,
)
from tests.support import assert_same_rows, make_df


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
            for shingle in shingles
        ],
        "u8",
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def to_signed_int64(values):
    return np.array(values, np.uint64).view(np.int64)


def test_golay_code_is_perfect():
    errors = [
        sum(1 << bit for bit in bits)
        for weight in range(4)
        for bits in combinations(range(23), weight)
    ]
    assert sorted(golay.compute_syndromes(np.array(errors))) == list(range(2048))


@pytest.mark.parametrize(
    "value",
    [0, 2**64 - 1, *[random.Random(seed).getrandbits(64) for seed in range(10)]],
)
def test_values_within_hamming_distance_three_share_a_key(value):
    masks = [
        sum(1 << bit for bit in bits)
        for weight in (1, 2, 3)
        for bits in combinations(range(64), weight)
    ]
    keys, value_indices = golay.fuzzy_keys(
        to_signed_int64([value ^ mask for mask in masks])
    )
    assert len(
        np.unique(
            value_indices[np.isin(keys, golay.fuzzy_keys(to_signed_int64([value]))[0])]
        )
    ) == len(masks)


def test_random_values_have_few_key_collisions():
    keys, _ = golay.fuzzy_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    )
    assert (
        len(keys) == pytest.approx(20_000 * golay.MEAN_KEYS, rel=0.05)
        and len(keys) - len(np.unique(keys)) < 50
    )


def test_document_groups_match_brute_force(spark, sample_dir, tmp_path):
    documents = read_rows(sample_dir, "documents", "doc_id", "text") + [
        row[:2] for row in EDGE_CASE_DOCUMENTS
    ]
    ids = [doc_id for doc_id, _ in documents]
    fingerprints = [reference_simhash(text) for _, text in documents]
    groups = brute_force_components(
        ids,
        lambda left, right: (fingerprints[left] ^ fingerprints[right]).bit_count() <= 3,
    )
    expected = [
        (doc_id, f"{value:016x}", group)
        for doc_id, value, (_, group) in zip(ids, fingerprints, groups)
    ]
    assert_same_rows(
        simhash.run_near_duplicate_texts(
            spark, write_data_dir(tmp_path, documents=documents)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "max_distance, max_bucket", [(3, simhash.MAX_BUCKET), (3, 8), (1, 8)]
)
def test_groups_match_brute_force_for_chains_and_dense_clusters(
    spark, max_distance, max_bucket
):
    rng = random.Random(2)

    def flip_random_bits(value, distance):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), distance))

    fingerprints = [rng.getrandbits(64)]
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randint(0, 6)) for _ in range(600)
    ]
    for _ in range(400):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], rng.choice([1, 2, 3, 3, 3, 3, 4]))
        )
    ids = rng.sample(range(10_000), len(fingerprints))
    groups = brute_force_components(
        ids,
        lambda left, right: (fingerprints[left] ^ fingerprints[right]).bit_count()
        <= max_distance,
    )
    df = make_df(
        spark,
        zip(ids, to_signed_int64(fingerprints).tolist()),
        "doc_id long, fingerprint long",
    )
    result_df = simhash.group_fingerprints(df, max_distance, max_bucket).drop(
        "fingerprint"
    )
    assert_same_rows(
        result_df, [(doc_id, group) for doc_id, (_, group) in zip(ids, groups)]
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(3000, 1)
    duplicates = [
        (12, text.encode().upper().decode()),
        (13, text + " more"),
        (None, text),
    ]
    documents_df = table(
        spark,
        "documents",
        [*EDGE_CASE_DOCUMENTS, (11, text), *duplicates, (None, generate_text(40, 10))],
    )
    expected = {row for row in EDGE_CASE_DOCUMENTS if row[0] not in (1, 2)} | {
        (11, text),
        (None, generate_text(40, 10)),
    }
    assert_same_rows(
        simhash.drop_near_duplicates(documents_df), table(spark, "documents", expected)
    )


def test_empty_table_has_no_groups(spark):
    assert (
        simhash.find_near_duplicate_groups(table(spark, "documents", [])).collect()
        == []
    )


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="from 0 to 3"):
        simhash.find_near_duplicate_groups(
            table(spark, "documents", []), max_distance=4
        )
