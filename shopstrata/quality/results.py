"""Reconciliation checks, and coverage reports for data excluded from the marts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lead,
    lit,
    months_between,
    percentile,
    sequence,
    when,
    zeroifnull,
)

from shopstrata import views
from shopstrata.functions.dates import month_label
from shopstrata.functions.decimals import MONEY, money_or_zero
from shopstrata.operators.frames import count_classes, union_all
from shopstrata.operators.joins import COPIES
from shopstrata.operators.summaries import with_share
from shopstrata.reports import questions
from shopstrata.sources.reviews import clean_and_cast_reviews
from shopstrata.sources.scratch import materialize
from shopstrata.sources.tables import Tables

# Maximum rounding error of a percentage with two decimal places.
SHARE_ROUNDING_TOLERANCE = Decimal("0.005")
# Maximum allowed difference between an order's paid and billed amounts.
PAYMENT_TOLERANCE = Decimal("0.01")


class QualityError(Exception):
    """Raised when a result fails a data-quality check required for publishing."""


def reconcile_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row that reconciles orders with customer records and accounts for rows staging drops or duplicates."""
    has_purchase_time = col("dated")
    distinct_orders = orders.groupBy(
        "order_id", "customer_id", isnotnull("order_purchase_timestamp").alias("dated")
    ).count()
    order_counts = distinct_orders.groupBy("customer_id").agg(
        F.sum("count").alias("rows"),
        count("*").alias("ids"),
        F.sum(when(has_purchase_time, col("count"))).alias("dated_rows"),
        count_if(has_purchase_time).alias("dated_ids"),
    )
    customer_counts = customers.groupBy("customer_id").agg(count("*").alias("records"))
    has_customer = col("records").isNotNull()

    def sum_or_zero(column: Column | str) -> Column:
        return zeroifnull(F.sum(column))

    return order_counts.join(customer_counts, "customer_id", "full").agg(
        sum_or_zero("rows").alias("order_rows"),
        sum_or_zero("records").alias("customer_rows"),
        sum_or_zero("ids").alias("order_ids"),
        count("records").alias("customer_ids"),
        (sum_or_zero("ids") == count("records")).alias("counts_match"),
        sum_or_zero(col("ids") - col("dated_ids")).alias("no_purchase_time"),
        sum_or_zero(when(~has_customer, col("dated_ids"))).alias("no_customer"),
        sum_or_zero(when(has_customer, col("dated_ids"))).alias("staged_orders"),
        sum_or_zero(col("dated_rows") * col("records")).alias("staged_rows"),
    )


def run_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that there is one customer record per order, and count the orders that staging drops."""
    tables = Tables(spark, data_dir)
    return reconcile_orders(tables.orders, tables.customers)


def share_sum(name: str, distribution: DataFrame) -> DataFrame:
    """Return one row showing whether ``percentual`` sums to 100, within a per-group rounding tolerance."""
    total = F.sum("percentual")
    tolerance = count("*") * lit(SHARE_ROUNDING_TOLERANCE)
    return distribution.agg(
        lit(name).alias("mart"),
        count("*").alias("group_count"),
        total.cast("decimal(12,2)").alias("share_sum"),
        tolerance.cast("decimal(12,3)").alias("allowed_gap"),
        (total.isNull() | (F.abs(total - 100) <= tolerance)).alias("passed"),
    )


def validate_share_total(name: str, distribution: DataFrame) -> None:
    """Raise :class:`QualityError` unless the percentages in ``distribution`` sum to 100."""
    result = share_sum(name, distribution).first()
    if not result["passed"]:
        raise QualityError(f"the shares of {name} add up to {result['share_sum']}")


def run_share_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the percentage totals of the five published distributions, over all groups rather than the top ten."""
    tables = Tables(spark, data_dir)
    staged_orders = views.staged_orders(
        tables.orders, tables.customers, "cliente_id", "estado"
    )
    staged_orders = materialize(
        staged_orders.select("order_id", "cliente_id", "estado", "status", COPIES),
        "staged",
    )
    categories = views.product_categories(tables.products, tables.translations)
    distributions = {
        "q01_payment_mix": questions.payment_mix(tables.payments),
        "q03_top_states": questions.top_states(staged_orders, limit=None),
        "q05_top_categories": questions.top_categories(
            tables.items, staged_orders, categories, limit=None
        ),
        "q08_status_mix": questions.status_mix(staged_orders),
        "q10a_score_distribution": questions.score_distribution(
            clean_and_cast_reviews(tables.reviews)
        ),
    }
    return union_all(
        share_sum(name, distribution) for name, distribution in distributions.items()
    )


def flag_incomplete_months(
    staged_orders: DataFrame, min_share: Decimal = Decimal("0.1")
) -> DataFrame:
    """List every month from first to last, flagging those below ``min_share`` of the median monthly order count.

    Months without orders are included in the output but excluded from the median.
    """
    months = questions.monthly_orders(staged_orders).withColumns(
        {
            "median_pedidos": percentile("pedidos", 0.5)
            .over(Window.partitionBy())
            .cast("decimal(18,1)"),
            "until_next": months_between(
                lead("month").over(Window.orderBy("month")), "month"
            ).cast("int"),
        }
    )
    calendar = months.withColumn(
        "later", explode(sequence(lit(0), zeroifnull(col("until_next") - 1)))
    )
    order_count = when(col("later") == 0, col("pedidos")).otherwise(0)
    return calendar.select(
        month_label(add_months("month", "later")).alias("ano_mes"),
        order_count.alias("pedidos"),
        "median_pedidos",
        (order_count < col("median_pedidos") * lit(min_share)).alias("incomplete"),
    )


def run_incomplete_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the months in which the export appears truncated or missing."""
    tables = Tables(spark, data_dir)
    return flag_incomplete_months(views.staged_orders(tables.orders, tables.customers))


def delivery_time_coverage(staged_orders: DataFrame) -> DataFrame:
    """Count delivered rows by whether their delivery time in days is null, negative, zero or positive."""
    days = col("dias_entrega")
    conditions = {
        "missing": days.isNull(),
        "negative": days < 0,
        "same_day": days == 0,
        "positive": days > 0,
    }
    reason = coalesce(
        *[when(condition, name) for name, condition in conditions.items()]
    )
    delivered_orders = staged_orders.filter(views.is_delivered()).withColumn(
        "reason", reason
    )
    return with_share(
        count_classes(delivered_orders, "reason", list(conditions)), "qtd"
    )


def run_delivery_time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many delivered orders the delivery-time mart excludes, by reason."""
    tables = Tables(spark, data_dir)
    return delivery_time_coverage(views.staged_orders(tables.orders, tables.customers))


def find_payment_mismatches(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the orders whose payments differ from price plus freight, or that have no items or no payments."""
    billed_totals = (
        views.deduplicate_items(items, "price", "freight_value")
        .groupBy("order_id")
        .agg(
            (money_or_zero(F.sum("price")) + money_or_zero(F.sum("freight_value")))
            .cast(MONEY)
            .alias("billed")
        )
    )
    payment_totals = (
        views.deduplicate_payments(payments, "payment_value")
        .groupBy("order_id")
        .agg(money_or_zero(F.sum("payment_value")).alias("paid"))
    )
    difference = (money_or_zero("paid") - money_or_zero("billed")).cast(MONEY)
    issue = (
        when(col("billed").isNull(), "no_items")
        .when(col("paid").isNull(), "no_payment")
        .when(difference > PAYMENT_TOLERANCE, "overpaid")
        .when(difference < -PAYMENT_TOLERANCE, "underpaid")
    )
    comparison = billed_totals.join(payment_totals, "order_id", "full").withColumns(
        {"difference": difference, "issue": issue}
    )
    return comparison.filter(col("issue").isNotNull())


def run_payment_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the orders whose paid amount does not match the billed amount."""
    tables = Tables(spark, data_dir)
    return find_payment_mismatches(tables.items, tables.payments)


def find_untranslated_categories(
    products: DataFrame, translations: DataFrame, items: DataFrame
) -> DataFrame:
    """Return each source category without an English name, with the cause, product count, items sold and revenue."""
    category_column = "product_category_name"
    cause = (
        when(col(category_column).isNull(), "no_category")
        .when(col("listed"), "no_english_name")
        .otherwise("not_listed")
    )
    untranslated = (
        products.join(
            translations.withColumn("listed", lit(True)), category_column, "left"
        )
        .filter(col("product_category_name_english").isNull())
        .select("product_id", category_column, cause.alias("cause"))
        .distinct()
    )
    sales = (
        views.deduplicate_items(items, "product_id", "price")
        .groupBy("product_id")
        .agg(count("*").alias("items"), F.sum("price").alias("revenue"))
    )
    return (
        untranslated.join(sales, "product_id", "left")
        .groupBy(category_column, "cause")
        .agg(
            count("*").alias("products"),
            zeroifnull(F.sum("items")).alias("items_sold"),
            money_or_zero(F.sum("revenue")).alias("revenue"),
        )
    )


def run_untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing category translations and the sales they affect."""
    tables = Tables(spark, data_dir)
    return find_untranslated_categories(
        tables.products, tables.translations, tables.items
    )
