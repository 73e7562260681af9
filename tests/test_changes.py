"""Test that merging order changes is idempotent and independent of batching and arrival order."""

import pytest
from pyspark.sql.functions import col

from shopstrata.definitions import load_sql_definition
from shopstrata.plans import changes
from shopstrata.sources import schemas, scratch
from shopstrata.sources.tables import Tables
from tests import shop
from tests.support import assert_matches_sql, assert_same_rows, make_df


@pytest.mark.parametrize("small_batch_rows", [0, 1000])
def test_merge_handles_out_of_order_and_replayed_batches(
    spark, warehouse, odd_dir, monkeypatch, small_batch_rows
):
    for module in (changes, scratch):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", small_batch_rows)
    tables = Tables(spark, odd_dir)
    changes.store_base_orders(warehouse, tables.orders)
    changes.refresh_monthly_orders(warehouse, tables.customers)
    for batch_ids in ([2], [0, 1]):
        for batch_id in batch_ids:
            changes.merge_changes(
                warehouse, tables.order_updates.filter(col("update_id") % 3 == batch_id)
            )
        changes.refresh_monthly_orders(warehouse, tables.customers)

    versions = [warehouse.version(table) for table in warehouse.tables()]
    changes.merge_changes(warehouse, tables.order_updates)
    mart_df = changes.refresh_monthly_orders(warehouse, tables.customers)
    assert [warehouse.version(table) for table in warehouse.tables()] == versions

    merged_df = changes.read_current_orders(warehouse).select(*schemas.ORDERS.names)
    assert_matches_sql(
        merged_df,
        odd_dir,
        f"SELECT * EXCLUDE (origin) FROM ({load_sql_definition('order_merge')})",
    )
    rebuild_sql = f"SELECT ano_mes, status, pedidos FROM ({load_sql_definition('monthly_refresh')}) WHERE pedidos > 0"
    assert_matches_sql(mart_df, odd_dir, rebuild_sql)


def test_order_month_change_rewrites_only_old_and_new_partitions(spark, warehouse):
    customers_df = make_df(spark, shop.TABLES["customers"], schemas.CUSTOMERS)
    changes.store_base_orders(
        warehouse, make_df(spark, shop.TABLES["orders"], schemas.ORDERS)
    )
    changes.refresh_monthly_orders(warehouse, customers_df)

    timestamp = "2018-10-02 00:00:00"
    update = (1, timestamp, timestamp, False, "o5", "c5", "shipped", timestamp)
    changes.merge_changes(warehouse, make_df(spark, [update], schemas.ORDER_UPDATES))
    mart_df = changes.refresh_monthly_orders(warehouse, customers_df)

    assert_same_rows(mart_df.filter("ano_mes >= '2018'"), [("2018-10", "shipped", 1)])
    for table in (changes.CURRENT_ORDERS_TABLE, changes.MONTHLY_TABLE):
        assert warehouse.changed_months(table, since=1) == {"2018-09", "2018-10"}


def test_chunked_status_history_matches_sql_definition(spark, odd_dir):
    history_df = changes.status_history(
        Tables(spark, odd_dir).order_updates, chunk_rows=3
    )
    assert_matches_sql(history_df, odd_dir, load_sql_definition("status_history"))
