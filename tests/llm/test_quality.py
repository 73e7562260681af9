"""Tests for the quality classifier: features, optimizer and accuracy on held-out labels."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from shopstrata.llm import quality, svm
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    write_data_dir,
    generate_text,
    read_rows,
    table,
)
from tests.support import assert_same_rows, make_df, collect_rows

# Every fourth document is deliberately corrupted to simulate low-quality text.
DOCUMENTS = [
    (
        n,
        (
            generate_text(60, n)
            if n % 4
            else generate_text(60, n).upper().replace(" ", "$$ ")
        ),
    )
    for n in range(100, 220)
]
LABELS = [(n, int(n % 4 > 0)) for n, _ in DOCUMENTS]


@pytest.fixture(scope="module")
def classifier(spark):
    return quality.train(
        table(spark, "documents", DOCUMENTS), table(spark, "labels", LABELS)
    )


def test_held_out_documents_are_classified_accurately(spark, sample_dir):
    scores = {
        row.doc_id: row
        for row in quality.run_quality_scores(spark, sample_dir).collect()
    }
    assert len(scores) == len(read_rows(sample_dir, "documents", "doc_id"))
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = read_rows(sample_dir, "labels", "doc_id", "quality")
    for target_class in (0, 1):
        is_correct = [
            scores[n].predicted == label
            for n, label in labels
            if scores[n].held_out and label == target_class
        ]
        assert np.mean(is_correct) >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    flipped = [
        (n, label if zlib.crc32(str(n).encode()) % 5 else 1 - label)
        for n, label in LABELS
    ]
    baseline_dir = write_data_dir(
        tmp_path / "true", documents=DOCUMENTS + EDGE_CASE_DOCUMENTS, labels=LABELS
    )
    flipped_dir = write_data_dir(
        tmp_path / "flipped",
        documents=EDGE_CASE_DOCUMENTS + DOCUMENTS[::-1],
        labels=flipped,
    )
    assert_same_rows(
        quality.run_quality_scores(spark, baseline_dir),
        quality.run_quality_scores(spark, flipped_dir),
    )


def test_feature_counts_include_every_example(spark):
    examples = [
        (label, text.encode()) for (_, label), (_, text) in zip(LABELS, DOCUMENTS)
    ] + [(0, b"")] * 2
    expected = np.zeros((2, quality.FEATURES), int)
    for label, text in examples:
        expected[label, sorted(set(quality.ngram_indicators(text)))] += 1
    counts = quality.count_indicators_by_class(
        make_df(spark, examples, "label int, text binary").repartition(4)
    )
    assert np.array_equal(counts, expected)


def test_label_join_keeps_all_matches_above_broadcast_limit(spark):
    labels_df = spark.range(-3000, 3000, 7).selectExpr(
        "int(id) AS doc_id", "abs(id) % 2 AS label"
    )
    joined_df = quality.join_labels(
        spark.range(-5000, 5000).toDF("doc_id"), labels_df, max_broadcast_rows=10
    )
    assert_same_rows(joined_df, labels_df)


def test_log_count_ratios_match_hand_computed_values():
    ratios = svm.log_count_ratios(np.array([[0, 2], [5, 1]]))
    assert ratios == pytest.approx(np.log([(6 / 8) / (1 / 4), (2 / 8) / (3 / 4)]))


def test_svm_fit_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(1)
    rows = [np.sort(rng.choice(12, 4, replace=False)) for _ in range(60)]
    labels = np.array([int((row[0] < 2) != (rng.random() < 0.15)) for row in rows])
    ratios = rng.normal(size=12)
    design_matrix = np.zeros((60, 13))
    for index, row in enumerate(rows):
        design_matrix[index, [*row, 12]] = [*svm.normalize_features(row, ratios), 1]

    def compute_loss(weights):
        return (
            weights @ weights / 2
            + 2.0
            * np.maximum(0, 1 - (2 * labels - 1) * (design_matrix @ weights)).sum()
        )

    model = svm.fit_linear_svm(
        rows, labels, ratios, cost=2.0, tolerance=1e-7, max_epochs=20_000
    )
    params = np.append(model.weights, model.bias)
    assert all(
        compute_loss(params)
        <= compute_loss(params + rng.normal(scale=0.01, size=13)) + 1e-5
        for _ in range(2000)
    )


def test_capped_training_set_still_computes_ratios_from_all_labels(spark, classifier):
    documents_df = table(spark, "documents", DOCUMENTS)
    labels_df = table(spark, "labels", LABELS)
    for fit_limit in ({"max_fit_rows": 30}, {"max_fit_indicators": 4000}):
        model = quality.train(documents_df, labels_df, **fit_limit)
        assert np.array_equal(model.ratios, classifier.ratios)
        assert 0 < np.count_nonzero(model.weights) <= 4500


def test_ignores_invalid_and_duplicate_labels(spark, classifier):
    bad_labels = [(None, 1), (3, None), (4, 7), (5, 0), (5, 1), (999, 0), *LABELS[:5]]
    model = quality.train(
        table(spark, "documents", DOCUMENTS + EDGE_CASE_DOCUMENTS),
        table(spark, "labels", LABELS + bad_labels),
    )
    assert np.array_equal(model.weights, classifier.weights)


def test_filter_keeps_high_quality_rows_with_all_columns_and_duplicates(
    spark, classifier
):
    documents_df = table(spark, "documents", DOCUMENTS + DOCUMENTS[:8])
    assert_same_rows(
        quality.filter_by_quality(documents_df, classifier),
        documents_df.filter(col("doc_id") % 4 > 0),
    )


def test_scores_edge_case_documents(spark, classifier):
    scores_df = table(spark, "documents", EDGE_CASE_DOCUMENTS).select(
        "doc_id", quality.quality_score("text", classifier)
    )
    scores = dict(collect_rows(scores_df))
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[-3] == scores[1]
        and scores[6] > 0.3
    )


@pytest.mark.parametrize(
    "documents, labels, expected",
    [
        ([], LABELS, 0.5),
        (DOCUMENTS, [], 0.5),
        (DOCUMENTS, [(101, 1), (102, 1)], 0.75),
        (DOCUMENTS, [(100, 0)], 1 / 3),
    ],
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, documents, labels, expected
):
    model = quality.train(
        table(spark, "documents", documents), table(spark, "labels", labels)
    )
    assert model.probability(quality.ngram_indicators(b"any text")) == pytest.approx(
        expected
    )
