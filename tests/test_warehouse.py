"""Tests for table publishing, SQL catalog registration and the shared scratch directory."""

from types import SimpleNamespace

import pytest

from shopstrata.session import run_concurrently, tune_session
from shopstrata.sources import scratch
from shopstrata.sources.files import FileStore
from shopstrata.sources.tables import Tables
from shopstrata.sources.warehouse import Warehouse
from tests.support import assert_same_rows, make_df, settings

SALES_SCHEMA = "month string, amount int"


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    snapshot = warehouse.write("raw.numbers", spark.range(3))
    warehouse.write("raw.numbers", warehouse.read("raw.numbers").filter("id > 1"))
    assert (snapshot.count(), warehouse.read("raw.numbers").count()) == (3, 1)


def test_failed_write_preserves_previous_version(spark, warehouse):
    warehouse.write("raw.numbers", spark.range(3))
    with pytest.raises(Exception, match="disk is gone"):
        warehouse.write(
            "raw.numbers",
            spark.range(100).filter("assert_true(id < 99, 'disk is gone') IS NULL"),
        )
    assert warehouse.read("raw.numbers").count() == 3


def test_write_months_overwrites_only_specified_partitions(spark, warehouse):
    initial_sales = make_df(
        spark, [("2018-01", 1), ("2018-02", 2), ("2018-03", 3)], SALES_SCHEMA
    )
    warehouse.write_months("mart.sales", initial_sales, "month")
    updated_sales = make_df(spark, [("2018-02", 20), ("2018-04", 40)], SALES_SCHEMA)
    warehouse.write_months(
        "mart.sales",
        updated_sales,
        "month",
        replacing=["2018-02", "2018-03", "2018-04"],
    )
    assert_same_rows(
        warehouse.read("mart.sales"), [("2018-01", 1), ("2018-02", 20), ("2018-04", 40)]
    )
    assert_same_rows(
        warehouse.read("mart.sales", ["2018-03", "2018-04"]), [("2018-04", 40)]
    )
    assert warehouse.changed_months("mart.sales", since=1) == {
        "2018-02",
        "2018-03",
        "2018-04",
    }


def test_unused_folders_excludes_partitions_referenced_by_retained_versions(
    spark, warehouse
):
    for amount, month in enumerate(["2018-01", *["2018-02"] * 5], start=1):
        warehouse.write_months(
            "mart.sales",
            make_df(spark, [(month, amount)], SALES_SCHEMA),
            "month",
            replacing=[month],
        )
        assert warehouse.version("mart.sales").number == amount
    unused_folders = warehouse.unused_folders("mart.sales", keep=2)
    assert sorted(
        spark.read.parquet(folder).first()["amount"] for folder in unused_folders
    ) == [2, 3, 4]


@pytest.mark.parametrize("table", ["orders", "gold.orders", "raw.../orders", "raw."])
def test_location_rejects_invalid_table_names(warehouse, table):
    with pytest.raises(ValueError):
        warehouse.location(table)


def test_reading_missing_table_raises_lookup_error(warehouse):
    with pytest.raises(LookupError):
        warehouse.read("raw.orders")


def test_catalog_registers_all_table_types_and_refreshes_on_write(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/team's data")
    sales = make_df(spark, [("2018-01", 1), ("2018-02", 2)], SALES_SCHEMA)
    warehouse.write("raw.whole", sales)
    warehouse.write_months("mart.monthly", sales, "month")
    warehouse.declare("staging.declared", sales.schema)
    warehouse.stream_target("raw.streamed", sales.schema)

    counts = {view: spark.table(view).count() for view in warehouse.register("shop_")}
    assert counts == {
        "shop_raw.whole": 2,
        "shop_mart.monthly": 2,
        "shop_staging.declared": 0,
        "shop_raw.streamed": 0,
    }
    assert all(spark.table(view).dtypes == sales.dtypes for view in counts)

    warehouse.write("raw.whole", sales.limit(1))
    Warehouse(spark, warehouse.root).write("mart.added", sales)
    assert (
        spark.table("shop_raw.whole").count(),
        spark.table("shop_mart.added").count(),
    ) == (1, 2)

    new_warehouse = Warehouse(spark, f"{tmp_path}/successor")
    new_warehouse.write("raw.whole", sales)
    new_warehouse.register("shop_")
    warehouse.write("raw.whole", sales.limit(0))
    assert spark.table("shop_raw.whole").count() == 2


def test_opening_tables_does_not_change_session_config(spark, tmp_path):
    session = spark.newSession()
    original_conf = session.conf.getAll
    Tables(session, Warehouse(session, str(tmp_path)).root)
    assert session.conf.getAll == original_conf


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(5), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_temporary_scratch_deletes_only_its_own_intermediate_tables(spark):
    earlier_df = scratch.materialize(spark.range(5), "numbers")
    with scratch.temporary_scratch(spark):
        (temp_file,) = scratch.materialize(
            spark.range(0, 5, 1, 1), "numbers"
        ).inputFiles()
    later_df = scratch.materialize(spark.range(5), "numbers")
    assert not FileStore(spark, temp_file).exists(temp_file)
    assert earlier_df.count() == later_df.count() == 5


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_root(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(("rows", "is_broadcast"), [(10, True), (11, False)])
def test_materialize_for_join_broadcasts_only_within_row_limit(
    spark, monkeypatch, capsys, rows, is_broadcast
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 10)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        spark.range(100).join(
            scratch.materialize_for_join(spark.range(rows), "numbers"), "id"
        ).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


@pytest.mark.parametrize(
    ("master", "memory", "megabytes"),
    [
        ("local[4]", "2g", 16),
        ("local[4]", "4096M", 32),
        ("local[4]", "64gb", 64),
        ("yarn", "64g", 0),
    ],
)
def test_tune_session_enables_hash_joins_only_locally_and_preserves_existing_config(
    master, memory, megabytes
):
    skew_factor_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    conf_values = {"spark.driver.memory": memory, skew_factor_key: "9"}
    conf = SimpleNamespace(get=conf_values.get, set=conf_values.__setitem__)
    tune_session(
        SimpleNamespace(
            sparkContext=SimpleNamespace(master=master, defaultParallelism=4), conf=conf
        )
    )
    assert (
        int(
            conf_values.get(
                "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", 0
            )
        )
        == megabytes * 1024**2
    )
    assert conf_values[skew_factor_key] == "9"


def test_run_concurrently_preserves_result_order_and_propagates_exceptions(spark):
    assert run_concurrently(
        spark, lambda num_rows: spark.range(num_rows).count(), [5, 1, 3]
    ) == [5, 1, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda x: 1 / x, [1, 0, 2])
