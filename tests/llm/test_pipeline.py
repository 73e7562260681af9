"""Tests for the corpus pipeline stages. The low-quality documents and the secret token are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from shopstrata.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, write_data_dir, generate_text, table
from tests.support import assert_same_rows

CLEAN_DOCUMENTS = [(n, generate_text(300, n), "ab"[n % 4 > 0]) for n in range(100, 160)]
LOW_QUALITY_DOCUMENTS = [
    (n, generate_text(300, n).upper().replace(" ", "$$ "), "a") for n in range(200, 220)
]
DUPLICATE_DOCUMENTS = [
    (300, CLEAN_DOCUMENTS[0][1], "b"),
    (301, CLEAN_DOCUMENTS[1][1].replace(" ", "  "), "b"),
]
DOCUMENT_WITH_SECRET = (
    400,
    generate_text(300, 400) + " token = 9f3a61c07be24d58a1e6f0b3",
    "a",
    -1,
)
DOCUMENTS = [
    *CLEAN_DOCUMENTS,
    *LOW_QUALITY_DOCUMENTS,
    *DUPLICATE_DOCUMENTS,
    DOCUMENT_WITH_SECRET,
]
LABELS = [(row[0], 1) for row in CLEAN_DOCUMENTS[::2]] + [
    (row[0], 0) for row in LOW_QUALITY_DOCUMENTS[::2]
]


def run_stages(spark, df, data_dir):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, data_dir), name)
        results.append(df.collect())
    return results


def test_each_stage_produces_expected_output(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, documents=DOCUMENTS, labels=LABELS)
    filtered, deduped, redacted, mixed, pieces = run_stages(
        spark, table(spark, "documents", DOCUMENTS), data_dir
    )
    assert sorted(row.doc_id for row in filtered) == [*range(100, 160), 300, 301, 400]
    assert sorted(row.doc_id for row in deduped) == [*range(100, 160), 400]

    [changed_row] = set(redacted) - set(deduped)
    assert changed_row.text.endswith(
        " token = [REDACTED]"
    ) and changed_row.n_chars == len(changed_row.text)
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"a": 61 * 5 / 7, "b": 61 * 2 / 7}, abs=1
    )
    assert set(mixed) <= set(redacted)
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert_same_rows(corpus_pipeline.run(spark, data_dir), pieces)


def test_failed_build_resumes_after_last_completed_stage(
    spark, warehouse, tmp_path, monkeypatch, capsys
):
    data_dir = write_data_dir(tmp_path / "corpus", documents=DOCUMENTS, labels=LABELS)
    with monkeypatch.context() as patch, pytest.raises(
        ValueError, match="TOKENIZER_DIR"
    ):
        patch.delenv("TOKENIZER_DIR")
        corpus_pipeline.build(warehouse, data_dir, "monday")
    assert len(warehouse.tables()) == 4

    corpus_pipeline.main([data_dir, warehouse.root, "--run-id", "monday"])
    assert [warehouse.version(name).number for name in warehouse.tables()] == [1] * 6
    assert "staging.corpus_simhash_near_dedup: 61 rows" in capsys.readouterr().out
    packed_df = warehouse.read(corpus_pipeline.SEQUENCES_TABLE).selectExpr(
        "inline(arrays_zip(doc_ids, lengths))"
    )
    assert_same_rows(
        packed_df,
        corpus_pipeline.run(spark, data_dir).select("doc_id", "length").collect(),
    )


def test_build_does_not_reuse_output_from_other_runs(warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    for run_id, documents in [("monday", CLEAN_DOCUMENTS), ("tuesday", [])]:
        counts = corpus_pipeline.build(
            warehouse, write_data_dir(tmp_path / "corpus", documents=documents), run_id
        )
        assert [count > 0 for count in counts.values()] == [bool(documents)] * 2


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_each_stage_handles_edge_cases_and_empty_input(spark, tmp_path, rows):
    df = table(spark, "documents", rows)
    data_dir = write_data_dir(tmp_path, labels=[])
    filtered_df, deduped_df, redacted_df, mixed_df, packed_df = (
        stage(spark, df, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert (
        filtered_df.dtypes
        == deduped_df.dtypes
        == redacted_df.dtypes
        == mixed_df.dtypes
        == df.dtypes
    )
    assert_same_rows(filtered_df, df)
    assert_same_rows(redacted_df, df)
    assert deduped_df.count() == max(len(rows) - 3, 0)
    assert {row.doc_id for row in mixed_df.collect()} == {
        row[0] for row in rows if (row[1] or "").strip()
    }
    assert packed_df.filter("start = 0").count() == len(rows)
