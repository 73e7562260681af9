"""Change data capture (CDC) for late-arriving, corrected and deleted orders.

The change with the latest ``updated_at`` takes precedence, with ties broken by the highest
``update_id``. The table retains that change for every order, including tombstones for deletes, so
merges are idempotent and independent of arrival order and batching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from shopstrata import views
from shopstrata.functions.dates import month_label
from shopstrata.operators.sequences import ScanSpec, Scanner, transform_sequences
from shopstrata.operators.skew import MAX_GROUP_ROWS
from shopstrata.sources.schemas import ORDER_UPDATES, ORDERS
from shopstrata.sources.scratch import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    materialize_with_metric,
    temporary_scratch,
)
from shopstrata.sources.tables import Tables
from shopstrata.sources.warehouse import NO_MONTH, Warehouse

CURRENT_ORDERS_TABLE = "staging.orders_current"
HISTORY_TABLE = "mart.order_status_history"
MONTHLY_TABLE = "mart.monthly_orders"

_PRECEDENCE_COLUMNS = ("updated_at", "update_id")


def _with_storage_columns(rows: DataFrame, in_base: Column) -> DataFrame:
    month = coalesce(month_label("order_purchase_timestamp"), lit(NO_MONTH))
    return rows.withColumns({"in_base": in_base, "ano_mes": month})


def winning_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each order."""
    latest_changes = changes.groupBy("order_id").agg(
        max_by(struct(*changes.columns), struct(*_PRECEDENCE_COLUMNS)).alias("won")
    )
    return latest_changes.select("won.*")


def store_base_orders(warehouse: Warehouse, orders: DataFrame) -> None:
    """Overwrite the current orders table from a full export, partitioned by purchase month."""
    null_change_columns = {
        name: lit(None).cast(ORDER_UPDATES.schema[name].dataType)
        for name in _PRECEDENCE_COLUMNS
    }
    base_orders = (
        orders.select(*ORDERS.names)
        .distinct()
        .withColumns({**null_change_columns, "is_deleted": lit(False)})
    )
    warehouse.write_months(
        CURRENT_ORDERS_TABLE, _with_storage_columns(base_orders, lit(True)), "ano_mes"
    )


def merge_changes(warehouse: Warehouse, updates: DataFrame) -> None:
    """Apply upserts and soft deletes in a single write, rewriting only the affected month partitions."""
    affected_months = array_union(
        collect_set("ano_mes"), collect_set("old.ano_mes")
    ).alias("months")
    with temporary_scratch(warehouse.spark):
        newer_changes = _get_newer_changes(
            warehouse.read(CURRENT_ORDERS_TABLE), updates
        )
        newer_changes, (change_count, months) = materialize_with_metric(
            newer_changes, "changes", struct(count("*"), affected_months)
        )
        if not change_count:
            return
        changed_ids = broadcast_if_small(newer_changes.select("order_id"), change_count)
        unchanged_orders = warehouse.read(CURRENT_ORDERS_TABLE, months).join(
            changed_ids, "order_id", "left_anti"
        )
        merged = unchanged_orders.unionByName(
            newer_changes.drop("old").hint("rebalance", "ano_mes")
        )
        # For small batches, unchanged orders are rewritten without a shuffle.
        warehouse.write_months(
            CURRENT_ORDERS_TABLE,
            merged,
            "ano_mes",
            months,
            regroup=change_count > MAX_BROADCAST_ROWS,
        )


def _get_newer_changes(stored_orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each order's latest change if newer than any stored one, in the table schema plus an ``old`` metadata struct."""
    latest_changes = winning_changes(
        updates.select(*ORDERS.names, *_PRECEDENCE_COLUMNS, "is_deleted")
    )
    latest_changes = latest_changes.select("order_id", struct("*").alias("new"))
    # Semi-join first so Spark can avoid shuffling the stored table when the batch is small.
    matched_orders = stored_orders.join(
        updates.select("order_id").distinct(), "order_id", "left_semi"
    )
    stored_versions = matched_orders.select(
        "order_id", struct(*_PRECEDENCE_COLUMNS, "in_base", "ano_mes").alias("old")
    )

    old_version, new_version = (
        struct(*[col(side)[name].alias(name) for name in _PRECEDENCE_COLUMNS])
        for side in ("old", "new")
    )
    newer_changes = latest_changes.join(stored_versions, "order_id", "left").filter(
        col("old.update_id").isNull() | (new_version > old_version)
    )
    return _with_storage_columns(
        newer_changes.select("new.*", "old"), coalesce("old.in_base", lit(False))
    )


def read_current_orders(
    warehouse: Warehouse, months: set[str] | None = None
) -> DataFrame:
    """Read the current orders, excluding soft-deleted rows."""
    return warehouse.read(CURRENT_ORDERS_TABLE, months).filter(~col("is_deleted"))


def run_order_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the exported orders, merge all changes and return the current orders with their ``origin``."""
    warehouse = Warehouse.at(spark, target)
    tables = Tables(spark, data_dir)
    store_base_orders(warehouse, tables.orders)
    merge_changes(warehouse, tables.order_updates)
    origin = (
        when(col("update_id").isNull(), "base")
        .when(col("in_base"), "updated")
        .otherwise("inserted")
    )
    return read_current_orders(warehouse).select(*ORDERS.names, origin.alias("origin"))


def refresh_monthly_orders(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Incrementally refresh and return the mart of order counts by month and status.

    The mart records the orders version it was built from and recomputes only the months changed since.
    The refresh is therefore idempotent, and a failure between a merge and the refresh loses no changes.
    """
    orders_version = warehouse.version(CURRENT_ORDERS_TABLE).number
    mart_version = warehouse.version(MONTHLY_TABLE)
    stale_months = (
        warehouse.changed_months(CURRENT_ORDERS_TABLE, since=int(mart_version.label))
        if mart_version
        else None
    )
    if mart_version is None or stale_months:
        staged = views.staged_orders(
            read_current_orders(warehouse, stale_months), customers
        )
        counts = staged.groupBy("ano_mes", "status").agg(count("*").alias("pedidos"))
        warehouse.write_months(
            MONTHLY_TABLE,
            counts,
            "ano_mes",
            replacing=stale_months,
            label=str(orders_version),
        )
    return warehouse.read(MONTHLY_TABLE)


def run_monthly_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the monthly mart, refresh it with late-arriving changes, and return the counts before and after."""
    warehouse = Warehouse.at(spark, target)
    tables = Tables(spark, data_dir)
    store_base_orders(warehouse, tables.orders)
    before = refresh_monthly_orders(warehouse, tables.customers)
    merge_changes(warehouse, tables.order_updates)
    after = refresh_monthly_orders(warehouse, tables.customers)
    combined = before.withColumnRenamed("pedidos", "pedidos_before").unionByName(
        after, allowMissingColumns=True
    )
    return combined.groupBy("ano_mes", "status").agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in ("pedidos_before", "pedidos")]
    )


def status_history(updates: DataFrame, chunk_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Build an SCD Type 2 history of order statuses and deletions; the current version has a null ``valid_to``.

    Changes are ordered by event time, not arrival time. A duplicate change sorts next to its
    original, so it does not create a new version.
    """
    status = when(~col("is_deleted"), col("order_status")).alias("order_status")
    changes = updates.select("order_id", *_PRECEDENCE_COLUMNS, status, "is_deleted")
    state = struct("order_status", "is_deleted")
    previous_state_scan = ScanSpec(
        ["order_id"], _PRECEDENCE_COLUMNS, previous={"state_before": state}
    )
    version_scan = ScanSpec(
        ["order_id"],
        _PRECEDENCE_COLUMNS,
        running={"version": lit(1)},
        following={"valid_to": col("updated_at")},
    )

    def build_versions(rows: DataFrame, scanner: Scanner) -> DataFrame:
        transitions = scanner(rows, previous_state_scan).filter(
            ~state.eqNullSafe(col("state_before"))
        )
        return scanner(transitions.drop("state_before"), version_scan)

    return transform_sequences(changes, "order_id", build_versions, chunk_rows).select(
        "order_id",
        col("version").cast("int"),
        "order_status",
        "is_deleted",
        col("updated_at").alias("valid_from"),
        "valid_to",
    )


def run_status_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and write the order status history table."""
    return Warehouse.at(spark, target).write(
        HISTORY_TABLE, status_history(Tables(spark, data_dir).order_updates)
    )
