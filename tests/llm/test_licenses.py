"""Tests for license scanning: agreement with a naive phrase search and fuzzy matching of reworded notices."""

import random
import re

import pytest

from shopstrata.llm import licenses
from shopstrata.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES, Template
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    write_data_dir,
    get_physical_plan,
    generate_text,
    read_rows,
    table,
)
from tests.support import assert_same_rows

LICENSE_FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
MIT_GRANT_TEXT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction'
)


def reference_license_search(doc_id, text):
    words = re.findall(
        r"[0-9a-z\x80-\U0010FFFF]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    matches = [
        (start, label)
        for phrase, label in (
            (phrase.split(), label) for phrase, label in LICENSE_FAMILIES.items()
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def find_license_matches(spark, texts, **options):
    result_df = licenses.scan_licenses(
        table(spark, "documents", enumerate(texts)), **options
    ).orderBy("doc_id")
    return [row.matches for row in result_df.collect()]


def test_license_families_match_reference_search(spark, sample_dir, tmp_path):
    rng, fragments = random.Random(
        0
    ), "GNU General public License cc BY by mit MİT apache é 2 - , _ \n".split(" ")
    fragments += list(LICENSE_FAMILIES)
    random_docs = [
        (-n, " ".join(rng.choices(fragments, k=rng.randint(1, 25))))
        for n in range(10, 400)
    ]
    word_boundary_docs = [
        (-1, "cc_by CC-BY ccby écc by mit license MIT licenses"),
        (-2, "cc by " * 20_000),
    ]
    documents = (
        read_rows(sample_dir, "documents", "doc_id", "text")
        + random_docs
        + word_boundary_docs
        + EDGE_CASE_DOCUMENTS
    )
    report = licenses.run_license_report(
        spark, write_data_dir(tmp_path, documents=documents)
    ).collect()
    assert_same_rows(
        [row[:6] for row in report],
        [reference_license_search(*document[:2]) for document in documents],
    )
    for row in report:
        assert set(filter(None, row.base_labels.split(","))) <= set(
            row.labels.split(",")
        )
        assert 0.6 <= row.score <= 1 if row.labels else row.score == 0


def test_every_template_matches_its_own_text(spark):
    templates = NAME_TEMPLATES + NOTICE_TEMPLATES
    results = find_license_matches(
        spark,
        [
            f"{generate_text(20, 0)} {template.wording} {generate_text(20, 1)}"
            for template in templates
        ],
    )
    for template_index, matches in enumerate(results):
        assert [
            match.coverage for match in matches if match.template == template_index
        ] == [1.0]


def test_notice_matching_tolerates_edits_outside_key_phrases(spark):
    exact, inserted, shortened, altered_key_phrase, large_gap, low_coverage = (
        find_license_matches(
            spark,
            [
                "Two words " + MIT_GRANT_TEXT,
                MIT_GRANT_TEXT.replace("any person", "any natural or legal person"),
                MIT_GRANT_TEXT.replace('(the "Software")', "").replace(
                    "associated ", ""
                ),
                MIT_GRANT_TEXT.replace("without restriction", "with restriction"),
                MIT_GRANT_TEXT.replace("to deal", generate_text(30, 0)),
                re.sub("obtaining.*Software", "obtaining " + "x " * 16, MIT_GRANT_TEXT),
            ],
        )
    )
    assert [
        (match.label, match.word, match.coverage) for match in exact + inserted
    ] == [("mit", 2, 1), ("mit", 0, 1)]
    assert [match.label for match in shortened] == ["mit"] and 0.9 < shortened[
        0
    ].coverage < 1
    assert altered_key_phrase == large_gap == low_coverage == []


def test_distinguishes_license_versions_and_restrictions(spark):
    results = find_license_matches(
        spark,
        ["Licensed under CC BY-NC 4.0.", "the GNU General Public License, version 3."],
    )
    assert [[match.label for match in matches] for matches in results] == [
        ["cc-by", "cc-by-nc"],
        ["gpl", "gpl-3.0"],
    ]


def test_custom_templates_match_and_require_key_phrases(spark):
    templates = [
        Template("house", "{Nur für} den {Hausgebrauch}"),
        Template("plain", "{to you}"),
    ]
    results = find_license_matches(
        spark, ["NUR für Hausgebrauch, to you", "nur für dich"], templates=templates
    )
    assert [[match.label for match in matches] for matches in results] == [
        ["house", "plain"],
        [],
    ]
    with pytest.raises(ValueError, match="key phrases"):
        licenses.TemplateIndex([Template("vague", "no braces here")])


def test_empty_table_has_no_matches(spark):
    assert find_license_matches(spark, []) == []


def test_scan_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = get_physical_plan(licenses.run_license_report(spark, sample_dir))
    assert (
        not re.search("Python|Arrow|Exchange", plan)
        and plan.count("regexp_extract_all") == 1
    )
