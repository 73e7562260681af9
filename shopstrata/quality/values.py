"""Data quality checks for values that match their declared type but are semantically invalid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    first,
    lit,
    to_date,
    trim,
    upper,
    when,
)

from shopstrata import views
from shopstrata.functions.collation import normalize_text
from shopstrata.functions.decimals import percent
from shopstrata.operators.frames import explode_cases, union_all
from shopstrata.sources import schemas
from shopstrata.sources.schemas import TableSpec
from shopstrata.sources.tables import Tables, table_name

STATE_COLUMNS = (
    (schemas.CUSTOMERS, "customer_state"),
    (schemas.SELLERS, "seller_state"),
    (schemas.GEOLOCATION, "geolocation_state"),
)
# Low-cardinality columns that reports filter or group by.
CODE_COLUMNS = (
    (schemas.ORDERS, "order_status"),
    (schemas.PAYMENTS, "payment_type"),
    (schemas.PRODUCTS, "product_category_name"),
    *STATE_COLUMNS,
)


def value_counts(tables: Tables, columns: Sequence[tuple[TableSpec, str]]) -> DataFrame:
    """Count the rows (``qtd``) for each non-null ``value`` in the given columns."""
    values = union_all(
        tables.read(spec)
        .select(lit(table_name(spec)), lit(name), name)
        .toDF("tabela", "column_name", "value")
        for spec, name in columns
    )
    return values.dropna().groupBy(*values.columns).agg(count("*").alias("qtd"))


def find_spelling_variants(counts: DataFrame) -> DataFrame:
    """Find values that differ from the most frequent spelling (``usual_value``) only in case or trailing spaces."""
    variant_window = Window.partitionBy(
        "tabela", "column_name", normalize_text("value")
    ).orderBy(desc("qtd"), "value")
    with_mode = counts.withColumn("usual_value", first("value").over(variant_window))
    return with_mode.filter(col("value") != col("usual_value"))


def run_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that reports group separately but a case-insensitive database would merge."""
    return find_spelling_variants(value_counts(Tables(spark, data_dir), CODE_COLUMNS))


def find_invalid_states(counts: DataFrame, regions: DataFrame) -> DataFrame:
    """Find state codes missing from ``regions``, suggesting a ``repair`` if trimming and uppercasing fixes them."""
    valid_states = regions.select(col("state_code").alias("repair"))
    invalid_states = counts.join(
        valid_states, col("value") == col("repair"), "left_anti"
    )
    return invalid_states.join(
        valid_states, upper(trim("value")) == col("repair"), "left"
    )


def run_invalid_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid state codes in the customer, seller and geolocation tables."""
    tables = Tables(spark, data_dir)
    return find_invalid_states(value_counts(tables, STATE_COLUMNS), tables.regions)


def count_timeline_conflicts(orders: DataFrame) -> DataFrame:
    """Count the distinct orders evaluated (``checked``) and failing (``broken``) for each timestamp ``rule``."""
    purchased_at, approved_at, shipped_at, delivered_at = map(
        col, ("data_compra", "data_aprovacao", "data_envio", "data_entrega")
    )
    # A rule evaluates to null for orders that lack the timestamps or status it applies to.
    rules = {
        "approved_before_purchase": approved_at < purchased_at,
        "handed_over_before_approval": shipped_at < approved_at,
        "delivered_before_handover": delivered_at < shipped_at,
        "promised_before_purchase": to_date("data_estimada") < to_date(purchased_at),
        "delivered_without_date": when(views.is_delivered(), delivered_at.isNull()),
        "lost_but_delivered": when(views.is_lost(), delivered_at.isNotNull()),
    }
    rule_results = views.distinct_orders(
        views.to_reporting_orders(orders).withColumns(rules), *rules
    )
    totals = rule_results.agg(
        *[array(count(rule), count_if(rule)).alias(rule) for rule in rules]
    )
    metrics = {
        rule: {"checked": col(rule)[0], "broken": col(rule)[1]} for rule in rules
    }
    rule_counts = totals.select(explode_cases("rule", metrics))
    return rule_counts.withColumn("broken_pct", percent(col("broken"), col("checked")))


def run_timeline_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders whose timestamps conflict with each other or with the order status."""
    return count_timeline_conflicts(Tables(spark, data_dir).orders)
