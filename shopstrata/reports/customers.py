"""Customer distribution, retention and value reports.

Customers are identified by ``cliente_id``; the raw ``customer_id`` identifies only one order's buyer record.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    months_between,
    struct,
    to_date,
    unix_date,
    xxhash64,
)

from shopstrata import views
from shopstrata.functions.collation import normalize_text
from shopstrata.functions.dates import days_between, month_label, start_of_month
from shopstrata.functions.decimals import money_or_zero, percent
from shopstrata.operators.frames import explode_cases
from shopstrata.operators.quantiles import compute_order_statistics, percentile_rank
from shopstrata.operators.sequences import ScanSpec, Scanner, transform_sequences
from shopstrata.operators.skew import MAX_GROUP_ROWS
from shopstrata.operators.summaries import with_share
from shopstrata.sources.scratch import materialize, materialize_with_metric
from shopstrata.sources.tables import Tables
from shopstrata.sources.warehouse import Warehouse

SKETCH_TABLE = "mart.active_customer_sketches"
# 2**14 registers give a standard error of 0.8% in at most 16 kB.
SKETCH_BITS = 14


def region_share(staged: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute distinct orders, distinct customers and order share per macro-region, excluding lost orders."""
    totals = (
        views.with_region(staged.filter(~views.is_lost()), regions)
        .groupBy("macro_region")
        .agg(
            count_distinct("order_id").alias("qtd_pedidos"),
            count_distinct("cliente_id").alias("qtd_clientes"),
        )
    )
    return with_share(totals, "qtd_pedidos")


def run_region_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of orders across macro-regions."""
    tables = Tables(spark, data_dir)
    return region_share(
        views.staged_orders(tables.orders, tables.customers, "cliente_id", "estado"),
        tables.regions,
    )


def customers_by_city(customers: DataFrame) -> DataFrame:
    """Count distinct customers and spelling variants per state and city, normalized for case and trailing spaces."""
    state = col("customer_state")
    city = col("customer_city")
    return customers.groupBy(
        normalize_text(state).alias("estado"), normalize_text(city).alias("cidade")
    ).agg(
        count_distinct("customer_unique_id").alias("qtd_clientes"),
        count_distinct(struct(state, city)).alias("spellings"),
    )


def run_customers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers per city, matching names as a case-insensitive database would."""
    return customers_by_city(Tables(spark, data_dir).customers)


def cohort_retention(staged: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    # Deduplicating by customer and month bounds each window partition by the number of months, not orders.
    activity = (
        staged.select("cliente_id", start_of_month("data_compra").alias("month"))
        .dropna()
        .distinct()
    )
    activity = activity.withColumn(
        "first_month", F.min("month").over(Window.partitionBy("cliente_id"))
    )
    cohort_counts = activity.groupBy("first_month", "month").agg(
        count("*").alias("active_customers")
    )
    cohort_counts = cohort_counts.withColumn(
        "cohort_size", F.max("active_customers").over(Window.partitionBy("first_month"))
    )
    return cohort_counts.select(
        month_label("first_month").alias("cohort"),
        months_between("month", "first_month").cast("int").alias("months_since"),
        "cohort_size",
        "active_customers",
        percent(col("active_customers"), col("cohort_size")).alias("retention_pct"),
    )


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each month's new customers purchase again in later months."""
    tables = Tables(spark, data_dir)
    return cohort_retention(
        views.staged_orders(tables.orders, tables.customers, "cliente_id")
    )


def repurchase_gaps(staged: DataFrame, chunk_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Return each repeat order with the customer's previous order and the calendar days between them."""
    customer_orders = views.distinct_orders(
        staged.dropna(subset="cliente_id"), "cliente_id", "estado", "data_compra"
    )
    scan_spec = ScanSpec(
        keys=["cliente_id"],
        order=["data_compra", "order_id"],
        running={"order_number": lit(1)},
        previous={"before": struct("order_id", "data_compra", "estado")},
    )

    def find_repeat_orders(df: DataFrame, scanner: Scanner) -> DataFrame:
        return scanner(df, scan_spec).filter(col("order_number") > 1)

    return transform_sequences(
        materialize(customer_orders, "person-orders"),
        "cliente_id",
        find_repeat_orders,
        chunk_rows,
    ).select(
        "order_id",
        "cliente_id",
        col("order_number").cast("int"),
        col("before.order_id").alias("previous_order_id"),
        days_between("before.data_compra", "data_compra").alias("gap_days"),
        (~col("estado").eqNullSafe(col("before.estado"))).alias("state_changed"),
    )


def run_repurchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time between consecutive orders for returning customers."""
    tables = Tables(spark, data_dir)
    return repurchase_gaps(
        views.staged_orders(tables.orders, tables.customers, "cliente_id", "estado")
    )


def customer_value(staged: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) metrics per customer, excluding lost orders.

    Spend and recency get quintile scores from 1 (worst) to 5, and ties get the same score. A score is
    one plus the number of exact quintile boundaries below the value, which avoids a global ranking.
    """
    eligible_orders = staged.filter(~views.is_lost() & col("cliente_id").isNotNull())
    order_payments = views.deduplicate_payments(payments, "payment_value")
    order_payments = order_payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid")
    )
    customer_metrics = (
        views.distinct_orders(eligible_orders, "cliente_id", "data_compra")
        .join(order_payments, "order_id", "left")
        .groupBy("cliente_id")
        .agg(
            count("*").alias("qtd_pedidos"),
            money_or_zero(F.sum("paid")).alias("spent"),
            unix_date(to_date(F.max("data_compra"))).alias("last_day"),
        )
    )
    customer_metrics, latest_day = materialize_with_metric(
        customer_metrics, "persons", F.max("last_day")
    )

    measures = {
        "spend_score": (col("spent") * 100).cast("long"),
        "recency_score": col("last_day").cast("long"),
    }
    quintiles = {f"p{pct}": percentile_rank(pct) for pct in (20, 40, 60, 80)}
    single_group = customer_metrics.withColumns({"everyone": lit(True), **measures})
    stats = compute_order_statistics(
        single_group, "everyone", list(measures), quintiles, grain=100
    ).first()
    boundaries = {
        score: [stats[score][name] for name in quintiles] if stats else []
        for score in measures
    }
    return customer_metrics.select(
        "cliente_id",
        "qtd_pedidos",
        "spent",
        (lit(latest_day) - col("last_day")).alias("recency_days"),
        *[
            _bucket_score(measure, boundaries[score]).alias(score)
            for score, measure in measures.items()
        ],
    )


def _bucket_score(value: Column, boundaries: Iterable[int]) -> Column:
    return sum(((value > boundary).cast("int") for boundary in boundaries), lit(1))


def run_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's RFM metrics and scores for a loyalty program."""
    tables = Tables(spark, data_dir)
    return customer_value(
        views.staged_orders(tables.orders, tables.customers, "cliente_id"),
        tables.payments,
    )


def active_customer_sketches(staged: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of customers per state and month, excluding lost orders."""
    return (
        staged.filter(~views.is_lost() & col("cliente_id").isNotNull())
        .groupBy("estado", start_of_month("data_compra").alias("ano_mes"))
        # Hash the ID first because hll_sketch_agg ignores empty strings.
        .agg(hll_sketch_agg(xxhash64("cliente_id"), SKETCH_BITS).alias("sketch"))
        .withColumn("ano_mes", month_label("ano_mes"))
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers per state and month, per state, per month and in total."""
    state = col("estado")
    month = col("ano_mes")
    null_string = lit(None).cast("string")
    grouping_sets = {
        "state_month": {"estado": state, "ano_mes": month},
        "state": {"estado": state, "ano_mes": null_string},
        "month": {"estado": null_string, "ano_mes": month},
        "total": {"estado": null_string, "ano_mes": null_string},
    }
    return (
        sketches.select(explode_cases("level", grouping_sets), "sketch")
        .groupBy("level", "estado", "ano_mes")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_clientes"))
    )


def run_active_customer_estimates(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write customer sketches and use them to estimate active customers at each aggregation level."""
    tables = Tables(spark, data_dir)
    sketches = active_customer_sketches(
        views.staged_orders(tables.orders, tables.customers, "cliente_id", "estado")
    )
    return estimate_active_customers(
        Warehouse.at(spark, target).write(SKETCH_TABLE, sketches)
    )
