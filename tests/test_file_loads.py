"""Tests for loading CSV files from the landing zone. All data is synthetic, and much of it is intentionally invalid."""

import csv
import gzip
import random

import pytest

from shopstrata.plans import exports, raw
from shopstrata.sources import schemas
from shopstrata.sources.csv_multiline import read_records
from shopstrata.sources.landing import read_landing, scan_lines
from shopstrata.sources.reviews import clean_reviews
from shopstrata.sources.schemas import (
    CATEGORY_TRANSLATION,
    CLEAN_REVIEWS,
    REVIEWS,
    SELLERS,
)
from tests import brute_force
from tests.odd_data import generate_edge_case_csv
from tests.support import assert_same_rows, to_csv_text, make_df, settings, write_files

# Force Spark to read even the small test files as many input splits.
SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": 1500,
    "spark.sql.files.openCostInBytes": 0,
}


@pytest.mark.parametrize(
    "spec", [schemas.ORDER_ITEMS, schemas.GEOLOCATION], ids=lambda spec: spec.name
)
def test_every_line_is_loaded_quarantined_or_rejected_with_its_file(
    spark, warehouse, tmp_path, spec
):
    rng = random.Random(8)
    file_params = {
        "clean.csv": (150, 0),
        "2018/a b+%20.csv": (150, 0.04),
        "hopeless.csv": (150, 0.5),
        "bare.csv": (0, 0),
    }
    files = {
        name: generate_edge_case_csv(rng, spec, *params)
        for name, params in file_params.items()
    }
    landing_dir = write_files(
        tmp_path / "landing",
        {name: "\n".join(lines) + "\n" for name, lines in files.items()},
    )
    with settings(spark, SMALL_SPLIT_CONF):
        raw.load_files(warehouse, spec, landing_dir)

    expected_rows, expected_rejects, expected_audit = [], [], []
    for name, lines in files.items():
        data_lines = {
            line_no: line.removesuffix("\r")
            for line_no, line in enumerate(lines[1:], start=2)
        }
        parsed = {
            line_no: brute_force.parse_typed_line(text, spec)
            for line_no, text in data_lines.items()
            if text
        }
        rejects = [
            (name, line_no, reason, data_lines[line_no])
            for line_no, reason in parsed.items()
            if isinstance(reason, str)
        ]
        expected_rejects += rejects
        expected_audit.append((name, len(parsed), len(rejects), len(rejects) <= 10))
        expected_rows += [
            (name, *values)
            for values in parsed.values()
            if isinstance(values, tuple) and len(rejects) <= 10
        ]
    assert {reason for _, _, reason, _ in expected_rejects} == {
        "malformed",
        "bad_value",
        "too_long",
    }
    assert_same_rows(warehouse.read(f"raw.{spec.name}"), expected_rows)
    assert_same_rows(warehouse.read(raw.reject_table(spec)), expected_rejects)
    assert_same_rows(
        warehouse.read(raw.file_audit_table(spec)).drop("location"), expected_audit
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_load_preserves_special_characters(warehouse, tmp_path, quoting):
    rng = random.Random(9)
    texts = [
        "".join(rng.choices('a"",, \t\\\r#\0\'é😀', k=rng.randrange(6)))
        for _ in range(4000)
    ]
    records = list(zip(texts[::2], texts[1::2]))
    landing_dir = write_files(
        tmp_path / "landing",
        {"a.csv": to_csv_text([("name", "english"), *records], quoting=quoting)},
    )
    loaded_df = raw.load_files(warehouse, CATEGORY_TRANSLATION, landing_dir)
    assert_same_rows(
        loaded_df,
        [("a.csv", name or None, english or None) for name, english in records],
    )


def test_reject_limit_is_ten_rows_per_file(warehouse, tmp_path):
    files = {
        f"{num_rejects}.csv": "header\n"
        + "s1,01000,city,too long\n" * num_rejects
        + f"s{num_rejects},01000,city,AA"
        for num_rejects in (10, 11)
    }
    loaded_df = raw.load_files(
        warehouse, SELLERS, write_files(tmp_path / "landing", files)
    )
    assert_same_rows(loaded_df, [("10.csv", "s10", "01000", "city", "AA")])
    assert_same_rows(
        raw.build_load_report(warehouse, [SELLERS]), [("sellers", 2, 1, 1, 21)]
    )


def test_only_first_line_is_header_even_if_it_looks_like_data(warehouse, tmp_path):
    write_files(tmp_path, {"names.csv": "\ufeffa,b\r\na,b\r\n\r\nc,d"})
    loaded_df = raw.load_files(
        warehouse, CATEGORY_TRANSLATION, str(tmp_path / "names.csv")
    )
    assert_same_rows(loaded_df, [("names.csv", "a", "b"), ("names.csv", "c", "d")])


def test_multipart_and_compressed_files_have_consecutive_line_numbers(spark, tmp_path):
    landing_dir = write_files(
        tmp_path,
        {"orders/x.csv.parts/01": "h\na\n", "orders/x.csv.parts/02/more": "b\n"},
    )
    (tmp_path / "orders/y.csv.gz").write_bytes(gzip.compress(b"h\nc\n"))
    expected = [
        ("x.csv", 1, "h"),
        ("x.csv", 2, "a"),
        ("x.csv", 3, "b"),
        ("y.csv.gz", 1, "h"),
        ("y.csv.gz", 2, "c"),
    ]
    assert_same_rows(
        read_landing(spark, landing_dir, ["orders", "absent"]),
        [("orders", *line) for line in expected],
    )


def make_split_conf(split_bytes):
    return SMALL_SPLIT_CONF | {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.minPartitionNum": 1,
    }


@pytest.mark.parametrize("split_bytes", [150, 1500, 10**6])
def test_reassembles_multiline_records_across_splits(spark, tmp_path, split_bytes):
    rng = random.Random(10)

    def generate_records(count):
        field_counts = rng.choices([3] * 10 + [2, 4], k=count)
        return [
            [
                "".join(rng.choices('ab", \\\n\n😀', k=rng.randrange(12)))
                for _ in range(n)
            ]
            for n in field_counts
        ]

    files = {
        "plain.csv": to_csv_text(
            [["x", "y", "z"], *generate_records(150), ["long", "line\n" * 900, ""]],
            lineterminator="\n",
        ),
        "windows.csv": "\ufeff"
        + to_csv_text([["z", "x", "y"], *generate_records(150)], quoting=csv.QUOTE_ALL),
        "renamed.csv": '\n\nx,"other\nname",z\n1,5" screen,NULL\n\n4,5,6',
        "bare.csv": "x,y,z\n",
    }
    landing_dir = write_files(tmp_path, files)
    with settings(
        spark, make_split_conf(split_bytes) | {"spark.sql.files.maxPartitionNum": 100}
    ):
        result_df = read_records(
            scan_lines(spark, landing_dir), landing_dir, ["x", "y", "z"]
        ).drop("line_no", "record")
    expected = [
        (name, record.get("x"), record.get("y"), record.get("z"), True, "y" in record)
        for name, text in files.items()
        for record in brute_force.parse_csv_records(text)
    ]
    assert_same_rows(result_df.filter("well_formed"), expected)


@pytest.mark.parametrize("split_bytes", [3000, 10**6])
@pytest.mark.parametrize("comment", ["plain", 'two\n"lines", quoted'])
def test_quarantines_only_the_line_with_an_unclosed_quote(
    spark, warehouse, tmp_path, split_bytes, comment
):
    reviews = [[f"r{i}", "o", "5", "", comment, "", ""] for i in range(5001)]
    valid_prefix = to_csv_text([REVIEWS.names, reviews[0]])
    malformed_line = 'bad,o,5,,"never closed,,'
    landing_dir = write_files(
        tmp_path / "landing",
        {"a.csv": f"{valid_prefix}{malformed_line}\n{to_csv_text(reviews[1:])}"},
    )
    with settings(
        spark, make_split_conf(split_bytes) | {"spark.sql.files.maxPartitionNum": 40}
    ):
        loaded_df = raw.load_files(warehouse, REVIEWS, landing_dir)
    assert_same_rows(loaded_df.select("review_id"), [review[:1] for review in reviews])
    quarantined_df = warehouse.read(raw.reject_table(REVIEWS)).select(
        "file_name", "line_no", "skipped", "record"
    )
    assert_same_rows(
        quarantined_df,
        [("a.csv", valid_prefix.count("\n") + 1, "malformed", malformed_line)],
    )


@pytest.mark.parametrize("max_lines", [4, 1000])
def test_record_assembly_with_unbalanced_quotes_is_independent_of_split_boundaries(
    spark, max_lines
):
    rng = random.Random(11)
    scanned_lines = []
    expected = []
    for file_id in range(400):
        lines = [
            "x,y",
            *rng.choices(
                ["1,2", "", '3,"a', 'b"', '",4', '5,"', 'c","d', '"e"f,6', '7,""'], k=30
            ),
        ]
        expected += [
            (str(file_id), *record)
            for record in brute_force.assemble_multiline_records(lines, max_lines)[1:]
            if record[1]
        ]
        lines_per_split = 1 + file_id % 8 if file_id % 10 else 100
        scanned_lines += [
            (f"file:/landing/{file_id}", n // lines_per_split, line, n)
            for n, line in enumerate(lines)
        ]
    scanned_lines = make_df(
        spark, scanned_lines, "path string, offset long, line string, ordinal long"
    ).coalesce(1)
    result_df = read_records(scanned_lines, "/landing", ["x", "y"], max_lines=max_lines)
    assert_same_rows(result_df.select("file_name", "line_no", "record"), expected)


def test_typed_rows_are_rewritten_only_when_colocated_with_a_rejected_file(
    spark, warehouse, tmp_path, monkeypatch
):
    def count_and_write(table, df, **options):
        rewritten_counts[table] = df.count()
        return original_write(table, df, **options)

    rewritten_counts = {}
    original_write = warehouse.write
    monkeypatch.setattr(warehouse, "write", count_and_write)
    valid_csv = to_csv_text(
        [SELLERS.names, *[(f"s{i}", "01000", "city", "AA") for i in range(100)]]
    )
    files = {
        "good.csv": valid_csv,
        "refused.csv": valid_csv + "bad\n" * 11,
        "renamed.csv": "a,b,c,d\ns,,,\n",
    }
    assert (
        raw.load_files(
            warehouse, SELLERS, write_files(tmp_path / "landing", files)
        ).count()
        == 101
    )
    assert rewritten_counts["raw.sellers"] == 1


def test_clean_reviews_export_drops_comments_and_invalid_scores(spark, tmp_path):
    records = [
        REVIEWS.names,
        [
            ' r"1, ',
            "o\n1",
            " +05 ",
            "title",
            'one,\n"two"',
            "2018-01-02 03:04:05.678",
            "not a time",
        ],
        ["", "o2", "1", "", "", "", ""],
        ["r3", "o3", "5.0", "", "", "", ""],
        ["r4", "o4", "4"],
    ]
    files = {
        "good.csv": to_csv_text(records),
        "renamed.csv": to_csv_text(records).replace("order_id", "ORDER_ID"),
    }
    output_dir = str(tmp_path / "clean")
    assert (
        exports.export_clean_reviews(
            spark, write_files(tmp_path / "landing", files), output_dir
        )
        == 2
    )
    expected = [
        (' r"1, ', "o\n1", 5, "2018-01-02 03:04:05", "not a time"),
        (None, "o2", 1, None, None),
    ]
    assert_same_rows(exports.read_exported_reviews(spark, output_dir), expected)


@pytest.mark.parametrize(("rejects", "loaded"), [(1000, 1), (1001, 0)])
def test_reviews_table_is_empty_when_reject_limit_is_exceeded(
    spark, warehouse, rejects, loaded
):
    rows = [
        ("r", "o", "5"),
        ("dropped", "o", "9"),
        *[("r", "o", "5", None, None, "2018-02-30 00:00:00")] * rejects,
    ]
    assert (
        raw.load_reviews(
            clean_reviews(make_df(spark, rows, REVIEWS)), warehouse.write
        ).count()
        == loaded
    )
    assert warehouse.read(raw.reject_table(CLEAN_REVIEWS)).count() == rejects
