"""End-to-end tests of the build from CSV files to marts, through the Python API and the CLI."""

import pytest
from pyspark.sql.functions import col

from shopstrata.cli import main
from shopstrata.functions.collation import CASE_INSENSITIVE
from shopstrata.jobs import discover_jobs
from shopstrata.plans.etl import WarehouseBuild, build_warehouse
from shopstrata.plans.marts import (
    Mart,
    read_mart_key_metrics,
    publish,
    run_collated_mart_layer,
)
from shopstrata.plans.regions import summarize_regions
from shopstrata.plans.repair import duplicates_table, repair_duplicate_loads
from shopstrata.quality.results import QualityError
from shopstrata.reports import questions
from shopstrata.sources.schemas import EXPORTS, PAYMENTS, STATE_REGIONS
from shopstrata.sources.warehouse import Warehouse
from tests import shop
from tests.support import (
    assert_same_rows,
    to_csv_text,
    make_df,
    write_files,
    write_tables,
)

FILES = {
    f"{spec.name}/export.csv": to_csv_text([spec.names, *shop.TABLES[spec.name]])
    for spec in EXPORTS
}


class FailingWarehouse(Warehouse):
    """A warehouse that fails after writing the files of ``fatal_table`` but before publishing them."""

    def __init__(self, spark, root, fatal_table):
        super().__init__(spark, root)
        self.fatal_table = fatal_table

    def write(self, table, rows, label=None, audit=None, **options):
        def fail_audit(_):
            raise InterruptedError(table)

        return super().write(
            table,
            rows,
            label,
            fail_audit if table == self.fatal_table else audit,
            **options,
        )


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("landing"), FILES)


@pytest.fixture(scope="module")
def built(spark, landing, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("built"))
    counts = build_warehouse(spark, landing, root)
    assert len(counts) == 22
    assert (
        counts["raw.orders"],
        counts["raw.reviews_limpo"],
        counts["staging.orders_clientes"],
    ) == (8, 3, 6)
    return Warehouse(spark, root)


@pytest.mark.parametrize("mart", shop.EXPECTED_RESULTS)
def test_marts_match_expected_results(built, mart):
    assert sorted(shop.format_rows(built.read(f"mart.{mart}"))) == sorted(
        shop.EXPECTED_RESULTS[mart]
    )


def test_rejected_reviews_are_quarantined_with_reason(built):
    assert_same_rows(
        built.read("quarantine.reviews").select("review_id", "skipped"),
        [("r4", "bad_score")],
    )
    assert_same_rows(
        built.read("quarantine.reviews_limpo").select("review_id", "reason"),
        [("r5", "bad_date")],
    )


def test_interrupted_build_resumes_without_rewrites_or_duplicates(
    spark, landing, built, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    for table in (
        "quarantine.orders_files",
        "raw.orders",
        "staging.orders_clientes",
        "mart.q05_top_categories",
    ):
        with pytest.raises(InterruptedError):
            WarehouseBuild(
                FailingWarehouse(spark, warehouse.root, table), landing, "nightly"
            ).run()
        assert warehouse.unused_folders(table) and table not in warehouse.tables()

    WarehouseBuild(warehouse, landing, "nightly").run()
    assert warehouse.version("raw.customers").number == 1
    assert warehouse.tables() == built.tables()
    for table in built.tables():
        assert_same_rows(warehouse.read(table), built.read(table))


def test_rebuild_overwrites_only_selected_layers(spark, landing, tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    assert (
        main(
            [
                "build",
                landing,
                root,
                "--collation",
                CASE_INSENSITIVE,
                "--register",
                "folded_",
            ]
        )
        == 0
    )
    assert "orders_clientes" in capsys.readouterr().out
    assert (
        spark.sql(
            "SELECT qtd FROM folded_mart.q08_status_mix WHERE status = 'DELIVERED'"
        ).first()["qtd"]
        == 5
    )
    assert_same_rows(
        read_mart_key_metrics(Warehouse(spark, root)),
        run_collated_mart_layer(spark, root),
    )

    write_files(tmp_path, {"few.csv": "header\no1,c1,shipped,,,,,\n"})
    assert (
        main(
            [
                "build",
                landing,
                root,
                "--layers",
                "raw",
                "--file",
                f"orders={tmp_path}/few.csv",
            ]
        )
        == 0
    )
    warehouse = Warehouse(spark, root)
    counts = [
        warehouse.read(table).count()
        for table in ("raw.orders", "raw.customers", "staging.orders_clientes")
    ]
    assert counts == [1, 6, 6]


def test_ingest_command_loads_same_raw_layer_as_build(spark, landing, built, tmp_path):
    assert main(["ingest", landing, str(tmp_path)]) == 0
    warehouse = Warehouse(spark, str(tmp_path))
    for table in built.tables():
        if table.startswith(("raw.", "quarantine.")):
            assert_same_rows(warehouse.read(table), built.read(table))


def test_invalid_landing_dir_or_layer_leaves_warehouse_unchanged(built, landing):
    with pytest.raises(FileNotFoundError):
        WarehouseBuild(built, f"{landing}-typo").run()
    with pytest.raises(ValueError):
        WarehouseBuild(built, landing).run(["gold"])
    assert built.version("raw.orders").number == 1


def test_mart_with_invalid_percentages_is_not_published(spark, tmp_path):
    def halve_percentages(payments_df):
        return questions.payment_mix(payments_df).withColumn(
            "percentual", col("percentual") / 2
        )

    warehouse = Warehouse(spark, str(tmp_path))
    mart = Mart("payments", halve_percentages, (PAYMENTS,), is_distribution=True)
    with pytest.raises(QualityError):
        publish(
            warehouse, mart, lambda spec: make_df(spark, shop.TABLES[spec.name], spec)
        )
    assert warehouse.tables() == []


REVIEW_CHECKS = [
    "review_outcomes",
    "row_counts",
    "repeated_keys",
    "orphans",
    "column_profile",
    "complaint_terms",
]


@pytest.mark.parametrize(
    "name", ["satisfaction", "seller_scorecard", "delivery_by_distance", *REVIEW_CHECKS]
)
def test_jobs_return_same_rows_from_warehouse_and_data_dir(
    spark, built, tmp_path, name
):
    job = discover_jobs()[name]
    assert_same_rows(
        job(spark, built.root), job(spark, write_tables(tmp_path, **shop.TABLES))
    )


def test_region_lookup_in_landing_dir_adds_regional_marts(spark, tmp_path):
    lookup_files = {
        "state_regions/all.csv": to_csv_text(
            [STATE_REGIONS.names, *shop.TABLES["state_regions"]]
        )
    }
    root = str(tmp_path / "warehouse")
    counts = build_warehouse(
        spark, write_files(tmp_path / "landing", FILES | lookup_files), root
    )
    assert (
        counts["raw.state_regions"],
        counts["mart.delivery_disparity"],
        counts["mart.sales_rollup"],
    ) == (2, 1, 8)
    expected = [
        "south|3|3|60.00|4|25.01|AA|AA|1.00",
        "unknown|2|2|40.00|1|20.00|AA|AA|1.00",
    ]
    assert (
        sorted(shop.format_rows(summarize_regions(Warehouse(spark, root)))) == expected
    )
    for name in ("region_share", "delivery_disparity", "sales_rollup"):
        assert_same_rows(
            discover_jobs()[name](spark, root),
            Warehouse(spark, root).read(f"mart.{name}"),
        )


def test_repair_deduplicates_rows_from_resent_files(spark, built, tmp_path, capsys):
    resent_files = {
        name.replace("export", "resent"): text
        for name, text in FILES.items()
        if "geolocation" not in name
    }
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    WarehouseBuild(
        warehouse, write_files(tmp_path / "landing", FILES | resent_files)
    ).run(["raw", "staging"])
    report = set(shop.format_rows(repair_duplicate_loads(warehouse)))
    assert {
        "raw|payments|6|3|86.00|43.00",
        "staging|orders_clientes|24|6|None|None",
    } < report

    assert (
        main(["repair", warehouse.root]) == 0 and "86.00" not in capsys.readouterr().out
    )
    for table in built.tables():
        if table.startswith(("raw.", "staging.")):
            assert_same_rows(warehouse.read(table), built.read(table))
    assert_same_rows(
        warehouse.read(duplicates_table(PAYMENTS)).select("file_name", "copies"),
        [("resent.csv", 1)] * 3,
    )


def test_run_command_saves_report_as_mart(spark, built, tmp_path, capsys):
    assert main(["run", "payment_mix", built.root, "--target", str(tmp_path)]) == 0
    assert main(["run", "order_staging", built.root, "--target", str(tmp_path)]) == 0
    assert "credit_card" in capsys.readouterr().out
    assert Warehouse(spark, str(tmp_path)).tables() == [
        "staging.orders_clientes",
        "mart.payment_mix",
    ]


def test_sql_command_exposes_layers_as_databases(built, capsys):
    query = "SELECT sum(price) FROM raw.order_items JOIN staging.orders_clientes USING (order_id)"
    assert main(["sql", built.root, query]) == 0
    assert "145.02" in capsys.readouterr().out


def test_check_command_fails_on_renamed_column(spark, landing, tmp_path, capsys):
    assert main(["check", landing]) == 0
    invalid_files = {
        "payments/new.csv": FILES["payments/export.csv"].replace(
            "payment_type", "method"
        )
    }
    assert main(["check", write_files(tmp_path, invalid_files)]) == 1
    assert "[method]" in capsys.readouterr().out


def test_cli_prints_readable_error_messages(built, landing, tmp_path, capsys):
    assert main(["build", f"{landing}-typo", built.root]) == 2
    assert main(["build", landing, str(tmp_path), "--layers", "mart"]) == 2
    assert main(["run", "region_share", built.root]) == 2
    stderr = capsys.readouterr().err
    assert (
        "-typo does not exist" in stderr
        and "has not been built" in stderr
        and "state_regions.parquet" in stderr
    )


def test_list_command_describes_every_job(capsys):
    assert main(["list"]) == 0
    job_descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(job_descriptions) == list(discover_jobs())
