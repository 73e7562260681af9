"""Order-level prediction models for delivery time, dissatisfaction and repeat purchases.

Each model is trained on data before a cutoff date and scores data after it. The actual outcome is
returned alongside the prediction where available, so that accuracy can be monitored.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    exp,
    isnull,
    lag,
    lead,
    lit,
    log,
    log1p,
    struct,
    to_date,
    when,
)

from shopstrata import views
from shopstrata.functions.dates import Period, days_between, start_of_day
from shopstrata.functions.reviews import is_dissatisfied
from shopstrata.models.regression import fit_regression, sigmoid
from shopstrata.operators.joins import lookup
from shopstrata.reports.geography import (
    with_coordinates,
    shipping_km,
    get_or_compute_centroids,
)
from shopstrata.sources.scratch import materialize
from shopstrata.sources.tables import Tables

ORDER_CUTOFF = date(2018, 6, 1)
CUSTOMER_CUTOFF = date(2017, 9, 1)
NEW_CUSTOMER_PERIOD = Period(date(2018, 1, 1), date(2018, 5, 1))
MAX_PREDICTED_DAYS = 365


def _clamp(value: Column, low: float, high: float) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)


def _safe_log(value: Column) -> Column:
    """Apply ``log1p`` to reduce the effect of outliers, clamping negative values to 0 and preserving nulls."""
    return log1p(_clamp(value.cast("double"), 0, math.inf))


def _build_basket_features(items: DataFrame) -> DataFrame:
    """Return each order's ``items`` count, maximum ``price``, one ``seller_id`` and multi-seller flag (``split``).

    Duplicate rows do not affect min and max, so the input does not need to be deduplicated.
    """
    return items.groupBy("order_id").agg(
        F.max("order_item_id").alias("items"),
        F.max("price").alias("price"),
        F.min("seller_id").alias("seller_id"),
        (F.min("seller_id") != F.max("seller_id")).alias("split"),
    )


def _post_delivery_features() -> dict[str, Column]:
    """Return the order features that are available after delivery."""
    delay = days_between("data_estimada", "data_entrega")
    return {
        "late": delay > 0,
        "days_late": _safe_log(delay),
        "days_early": _clamp(-delay, 0, 14),
        "days": _safe_log(col("dias_entrega")),
        "items": _safe_log(col("items")),
        "split": col("split"),
        "price": _safe_log(col("price")),
    }


def predict_delivery_days(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    centroids: DataFrame,
    cutoff: date = ORDER_CUTOFF,
) -> DataFrame:
    """Return ``predicted_days`` for orders placed on or after ``cutoff``, using purchase-time features.

    The model is trained on deliveries completed before the cutoff. Log-transforming the label targets
    the median, which minimises the absolute error. Multi-seller orders use the location of the seller
    with the highest freight, which is usually the farthest.
    """
    label = when(views.has_delivery_time(), col("dias_entrega"))
    purchases = views.purchases(orders).select(
        "order_id",
        "customer_id",
        label.alias("dias_entrega"),
        days_between("data_compra", "data_estimada").alias("promised"),
        (col("data_compra") >= start_of_day(cutoff)).alias("is_new"),
        (label.isNotNull() & (col("data_entrega") < start_of_day(cutoff))).alias(
            "is_example"
        ),
    )
    purchases = purchases.filter(col("is_new") | col("is_example"))
    purchases = lookup(
        purchases,
        views.to_reporting_customers(customers, "estado", "zip_prefix"),
        "customer_id",
        "left",
    )
    purchases = views.distinct_orders(
        purchases, "dias_entrega", "promised", "is_new", "estado", "zip_prefix"
    )

    line_items = lookup(
        items, products.select("product_id", "product_weight_g"), "product_id", "left"
    )
    shipments = line_items.groupBy("order_id").agg(
        F.max(struct("freight_value", "seller_id"))["seller_id"].alias("seller_id"),
        (F.min("seller_id") != F.max("seller_id")).alias("split"),
        F.max("product_weight_g").alias("weight"),
        F.max("freight_value").alias("freight"),
    )
    seller_locations = sellers.select(
        "seller_id", "seller_state", "seller_zip_code_prefix"
    )
    routes = lookup(
        purchases.join(shipments, "order_id", "left"),
        seller_locations,
        "seller_id",
        "left",
    )
    routes = with_coordinates(
        with_coordinates(routes, "zip_prefix", centroids, "customer"),
        "seller_zip_code_prefix",
        centroids,
        "seller",
    )
    route_cols = [
        shipping_km().alias("km"),
        (col("seller_state") != col("estado")).alias("crosses_state"),
    ]
    features_df = materialize(
        routes.select(*purchases.columns, *shipments.columns[1:], *route_cols),
        "delivery-features",
    )

    km = col("km")
    log_promised_days = _safe_log(col("promised"))
    features = {
        "distance": _safe_log(km / 500),
        "long_haul": km / 1000,
        "promised": log_promised_days,
        "promised_without_distance": when(km.isNull(), log_promised_days),
        "crosses_state": col("crosses_state"),
        "split": col("split"),
        "weight": _safe_log(col("weight")),
        "freight": _safe_log(col("freight")),
    }
    model = fit_regression(
        features_df.filter("NOT is_new"),
        log("dias_entrega"),
        features,
        ["estado", "seller_id"],
    )
    predicted_days = exp(_clamp(col("margin"), 0, math.log(MAX_PREDICTED_DAYS)))
    return model.with_margin(features_df.filter("is_new")).select(
        "order_id", "dias_entrega", predicted_days.alias("predicted_days")
    )


def run_delivery_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new order's delivery time at the moment of purchase."""
    tables = Tables(spark, data_dir)
    return predict_delivery_days(
        tables.orders,
        tables.customers,
        tables.items,
        tables.sellers,
        tables.products,
        get_or_compute_centroids(tables),
    )


def predict_dissatisfaction(
    orders: DataFrame, items: DataFrame, reviews: DataFrame, cutoff: date = ORDER_CUTOFF
) -> DataFrame:
    """Predict the ``risk`` of a review score of 1 or 2 for orders delivered on or after ``cutoff``.

    Training uses only reviews of orders delivered before the cutoff, including for the per-seller effects.
    """
    delivered = views.to_reporting_orders(orders).filter(
        views.is_delivered() & col("data_entrega").isNotNull()
    )
    features_df = (
        views.distinct_orders(
            delivered, "data_entrega", "data_estimada", "dias_entrega"
        )
        .join(_build_basket_features(items), "order_id", "left")
        .join(views.get_lowest_order_scores(reviews), "order_id", "left")
        .withColumn("dissatisfied", is_dissatisfied(col("lowest_score")))
    )
    features_df = materialize(features_df, "review-features")

    is_new = col("data_entrega") >= start_of_day(cutoff)
    model = fit_regression(
        features_df.filter(~is_new),
        col("dissatisfied"),
        _post_delivery_features(),
        ["seller_id"],
        logistic=True,
    )
    scored = model.with_margin(features_df.filter(is_new))
    return scored.select(
        "order_id", "dissatisfied", sigmoid(col("margin")).alias("risk")
    )


def run_dissatisfaction_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which newly delivered orders will get a negative review, so support can intervene early."""
    tables = Tables(spark, data_dir)
    return predict_dissatisfaction(tables.orders, tables.items, tables.reviews)


def get_first_orders(staged_orders: DataFrame, within_days: int) -> DataFrame:
    """Return each customer's first order, flagged ``repeated`` if another followed within ``within_days`` calendar days."""
    order_cols = [
        "data_compra",
        "order_id",
        "data_entrega",
        "data_estimada",
        "dias_entrega",
    ]
    customer_orders = staged_orders.dropna(subset="cliente_id")
    # Aggregate to one row per customer and day to bound the window partition size regardless of order volume.
    daily_orders = customer_orders.groupBy(
        "cliente_id", to_date("data_compra").alias("day")
    ).agg(
        F.min(struct(*order_cols)).alias("first"),
        (F.min("order_id") != F.max("order_id")).alias("several"),
    )
    window = Window.partitionBy("cliente_id").orderBy("day")
    reordered_in_period = coalesce(
        datediff(lead("day").over(window), "day") <= within_days, lit(False)
    )
    daily_orders = daily_orders.withColumns(
        {
            "repeated": col("several") | reordered_in_period,
            "earlier_day": lag("day").over(window),
        }
    )
    return daily_orders.filter(isnull("earlier_day")).select(
        "cliente_id", "first.*", "repeated"
    )


def predict_repeat_purchase(
    staged_orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    cutoff: date = CUSTOMER_CUTOFF,
    scoring_period: Period = NEW_CUSTOMER_PERIOD,
    within_days: int = 120,
) -> DataFrame:
    """Predict the repeat-purchase ``propensity`` of customers whose first order falls in ``scoring_period``.

    The model is trained on customers who first ordered before ``cutoff``, using only first-order features.
    """
    installments = payments.groupBy("order_id").agg(
        F.max("payment_installments").alias("installments")
    )
    is_training = col("data_compra") < start_of_day(cutoff)
    is_new = scoring_period.contains(col("data_compra"))
    features_df = (
        get_first_orders(staged_orders, within_days)
        .filter(is_training | is_new)
        .join(_build_basket_features(items), "order_id", "left")
        .join(installments, "order_id", "left")
    )
    features_df = materialize(
        features_df.drop("order_id", "seller_id"), "customer-features"
    )

    features = _post_delivery_features() | {
        "installments": _safe_log(col("installments"))
    }
    model = fit_regression(
        features_df.filter(is_training), col("repeated"), features, logistic=True
    )
    scored = model.with_margin(features_df.filter(is_new))
    return scored.select(
        "cliente_id", "repeated", sigmoid(col("margin")).alias("propensity")
    )


def run_repeat_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which new customers will buy again, so retention offers can be targeted."""
    tables = Tables(spark, data_dir)
    staged_orders = views.staged_orders(tables.orders, tables.customers, "cliente_id")
    return predict_repeat_purchase(staged_orders, tables.items, tables.payments)
