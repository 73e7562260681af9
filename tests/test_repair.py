"""Tests for duplicate load repair: stored rows, reported metrics and the amount of data read."""

from collections import Counter

import pytest

from shopstrata.plans.repair import (
    REPAIRABLE_SPECS,
    duplicates_table,
    repair_duplicate_loads,
)
from shopstrata.plans.staging import STAGING_TABLES, stage_all
from shopstrata.session import run_concurrently
from shopstrata.sources.schemas import PAYMENTS
from shopstrata.sources.tables import Tables, raw_table
from shopstrata.sources.warehouse import Warehouse
from tests import shop
from tests.support import assert_same_rows, collect_rows, write_tables

AMOUNT_COLUMNS = {"raw.order_items": "price", "raw.payments": "payment_value"}


def load(warehouse, data_dir):
    tables = Tables(warehouse.spark, data_dir)
    run_concurrently(
        warehouse.spark,
        lambda spec: warehouse.write(raw_table(spec), tables.read(spec)),
        REPAIRABLE_SPECS,
    )
    stage_all(warehouse, tables.read)
    return warehouse


def collect_table_rows(warehouse):
    return {
        table: warehouse.read(table).collect()
        for table in [*map(raw_table, REPAIRABLE_SPECS), *STAGING_TABLES]
    }


@pytest.mark.parametrize("data", ["odd_dir", "empty_dir"])
def test_repair_deduplicates_rows_and_report_matches_stored_tables(
    spark, tmp_path, request, data
):
    def build_expected_report_row(table):
        snapshots = before[table], after[table]
        amounts = [
            (
                sum(row[AMOUNT_COLUMNS[table]] or 0 for row in rows)
                if table in AMOUNT_COLUMNS
                else None
            )
            for rows in snapshots
        ]
        return *table.split("."), *map(len, snapshots), *amounts

    warehouse = load(
        Warehouse(spark, f"{tmp_path}/team's 100%+ data"), request.getfixturevalue(data)
    )
    before = collect_table_rows(warehouse)
    original_conf = spark.conf.getAll
    report = collect_rows(repair_duplicate_loads(warehouse))
    after = collect_table_rows(warehouse)

    assert Counter(report) == Counter(map(build_expected_report_row, before))
    for spec in REPAIRABLE_SPECS:
        counts = Counter(before[raw_table(spec)])
        assert_same_rows(after[raw_table(spec)], counts)
        if duplicates := [
            (*row, count - 1) for row, count in counts.items() if count > 1
        ]:
            assert_same_rows(warehouse.read(duplicates_table(spec)), duplicates)
        else:
            assert warehouse.version(
                raw_table(spec)
            ).number == 1 and not warehouse.version(duplicates_table(spec))
    assert spark.conf.getAll == original_conf
    assert not list(tmp_path.rglob("step-*"))


def test_repair_rewrites_only_duplicated_rows(warehouse, tmp_path, monkeypatch):
    payments = shop.TABLES["payments"]
    load(
        warehouse, write_tables(tmp_path / "data", payments=payments + payments[:1] * 2)
    )
    original_write = warehouse.write
    written_counts = {}

    def spy_write(table, df, *args, **kwargs):
        written_counts[table] = df.count()
        return original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(warehouse, "write", spy_write)
    warehouse.register("repaired_")
    assert "raw|payments|5|3|67.00|43.00" in shop.format_rows(
        repair_duplicate_loads(warehouse)
    )
    assert (
        written_counts[raw_table(PAYMENTS)]
        == written_counts[duplicates_table(PAYMENTS)]
        == 1
    )
    assert_same_rows(
        warehouse.spark.table("repaired_raw.payments"),
        warehouse.read(raw_table(PAYMENTS)),
    )


def test_report_does_not_rescan_unrepaired_raw_tables(warehouse, odd_dir, capsys):
    repair_duplicate_loads(load(warehouse, odd_dir)).explain()
    assert capsys.readouterr().out.count("FileScan") == len(REPAIRABLE_SPECS) + 2 * len(
        STAGING_TABLES
    )
