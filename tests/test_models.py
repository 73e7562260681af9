"""Tests for model accuracy on held-out data, absence of data leakage, and prediction coverage of edge-case rows."""

import re
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from shopstrata import views
from shopstrata.definitions import load_sql_definition
from shopstrata.functions.dates import start_of_day
from shopstrata.models import categories, forecast, orders, recommendations
from shopstrata.models.regression import fit_regression
from shopstrata.reports.geography import get_or_compute_centroids
from shopstrata.sources.schemas import CATEGORY_TRANSLATION, ORDER_ITEMS, PRODUCTS
from shopstrata.sources.tables import Tables
from tests.support import assert_same_rows, make_df, collect_rows, run_sql, write_tables

DELIVERY_DAYS_SQL = (
    "order_delivered_customer_date::DATE - order_purchase_timestamp::DATE"
)

# Model name -> (job, SQL for the expected rows and ground-truth labels, valid prediction range).
OUTCOMES = {
    "delivery": (
        orders.run_delivery_prediction,
        f"""SELECT DISTINCT order_id, if(order_status = 'delivered' AND {DELIVERY_DAYS_SQL} > 0, {DELIVERY_DAYS_SQL}, NULL)
            FROM raw_orders WHERE order_purchase_timestamp >= '2018-06-01'""",
        (1, 366),
    ),
    "dissatisfaction": (
        orders.run_dissatisfaction_prediction,
        f"""SELECT order_id, min(score) <= 2
            FROM raw_orders LEFT JOIN ({load_sql_definition("scored_reviews")}) USING (order_id)
            WHERE order_status = 'delivered' AND order_delivered_customer_date >= '2018-06-01' GROUP BY order_id""",
        (0, 1),
    ),
    "repeat": (
        orders.run_repeat_prediction,
        f"""SELECT cliente_id, coalesce(lead(data_compra::DATE) OVER person - data_compra::DATE <= 120, false)
            FROM ({load_sql_definition("distinct_orders")}) WHERE cliente_id IS NOT NULL
            WINDOW person AS (PARTITION BY cliente_id ORDER BY data_compra, order_id)
            QUALIFY row_number() OVER person = 1 AND ano_mes BETWEEN '2018-01' AND '2018-04'""",
        (0, 1),
    ),
    "forecast": (
        forecast.run_order_forecast,
        f"""WITH placed AS ({load_sql_definition("distinct_orders")}),
            days AS (
                SELECT DISTINCT DATE '2018-08-01' + unnest(range(31))::INT AS dia, estado AS state
                FROM placed WHERE ano_mes < '2018-08'
            )
            SELECT dia, state, count(order_id)
            FROM days LEFT JOIN placed ON data_compra::DATE = dia AND estado IS NOT DISTINCT FROM state GROUP BY ALL""",
        (0, 10_000),
    ),
}


def get_validated_predictions(spark, model, data_dir) -> pd.DataFrame:
    """Run a model, validate its rows, labels and prediction range, and return the output as a pandas DataFrame."""
    job, expected_sql, (lower_bound, upper_bound) = OUTCOMES[model]
    result_df = job(spark, data_dir)
    rows = collect_rows(result_df)
    assert_same_rows([row[:-1] for row in rows], run_sql(data_dir, expected_sql)[1])
    assert rows and all(lower_bound <= row[-1] <= upper_bound for row in rows)
    return pd.DataFrame(rows, columns=result_df.columns)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def purchased_before(cutoff: date):
    return col("order_purchase_timestamp") < start_of_day(cutoff)


@pytest.mark.parametrize("model", OUTCOMES)
def test_predictions_cover_edge_case_rows(spark, odd_dir, model):
    get_validated_predictions(spark, model, odd_dir)


def test_delivery_prediction_beats_median_baseline(spark, large_dir):
    predictions_pdf = get_validated_predictions(spark, "delivery", large_dir).dropna()
    actual_days = predictions_pdf.dias_entrega
    model_mae, baseline_mae = (
        (actual_days - predicted).abs().mean()
        for predicted in (predictions_pdf.predicted_days, actual_days.median())
    )
    assert model_mae < 0.7 * baseline_mae


def test_dissatisfaction_risk_exceeds_auc_threshold(spark, large_dir):
    predictions_pdf = get_validated_predictions(
        spark, "dissatisfaction", large_dir
    ).dropna()
    assert compute_roc_auc(predictions_pdf.dissatisfied, predictions_pdf.risk) > 0.7


def test_repeat_propensity_exceeds_auc_threshold(spark, large_dir):
    predictions_pdf = get_validated_predictions(spark, "repeat", large_dir)
    assert compute_roc_auc(predictions_pdf.repeated, predictions_pdf.propensity) > 0.65


def test_forecast_beats_previous_month_mean_baseline(spark, large_dir):
    daily_pdf = (
        get_validated_predictions(spark, "forecast", large_dir)
        .groupby("dia")[["pedidos", "forecast"]]
        .sum()
    )
    query = f"SELECT count(*) FROM ({load_sql_definition('distinct_orders')}) WHERE ano_mes = '2018-07'"
    _, [(july_order_count,)] = run_sql(large_dir, query)
    assert (daily_pdf.pedidos - daily_pdf.forecast).abs().mean() < 0.75 * (
        daily_pdf.pedidos - july_order_count / 31
    ).abs().mean()


def test_delivery_prediction_has_no_leakage_from_post_purchase_columns(
    spark, sample_dir
):
    tables = Tables(spark, sample_dir)
    other_inputs = (
        tables.customers,
        tables.items,
        tables.sellers,
        tables.products,
        get_or_compute_centroids(tables),
    )
    post_purchase_cols = [
        "order_status",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    ]
    masked_df = tables.orders.withColumns(
        {
            name: when(purchased_before(orders.ORDER_CUTOFF), col(name))
            for name in post_purchase_cols
        }
    )
    results = [
        orders.predict_delivery_days(orders_df, *other_inputs)
        for orders_df in (tables.orders, masked_df)
    ]
    assert_same_rows(*(result_df.drop("dias_entrega") for result_df in results))


def test_dissatisfaction_risk_has_no_leakage_from_target_reviews(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    result_df = orders.predict_dissatisfaction(
        tables.orders, tables.items, tables.reviews
    )
    masked_result_df = orders.predict_dissatisfaction(
        tables.orders, tables.items, tables.reviews.join(result_df, "order_id", "anti")
    )
    assert_same_rows(
        result_df.drop("dissatisfied"), masked_result_df.drop("dissatisfied")
    )


def test_repeat_propensity_has_no_leakage_from_future_orders(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    histories = tables.orders, tables.orders.where(
        purchased_before(orders.NEW_CUSTOMER_PERIOD.end)
    )
    staged_dfs = [
        views.staged_orders(history_df, tables.customers, "cliente_id")
        for history_df in histories
    ]
    results = [
        orders.predict_repeat_purchase(df, tables.items, tables.payments)
        for df in staged_dfs
    ]
    assert_same_rows(*(result_df.drop("repeated") for result_df in results))


def test_forecast_has_no_leakage_from_forecast_period(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    histories = tables.orders, tables.orders.where(
        purchased_before(forecast.FORECAST_PERIOD.start)
    )
    staged_dfs = [
        views.staged_orders(history_df, tables.customers, "estado")
        for history_df in histories
    ]
    assert_same_rows(
        *(forecast.forecast_daily_orders(df).drop("pedidos") for df in staged_dfs)
    )


def test_predicts_masked_categories_with_calibrated_confidence(spark, large_dir):
    tables = Tables(spark, large_dir)
    category_col = "product_category_name"
    masked_df = tables.products.withColumn(
        category_col, when(xxhash64("product_id") % 5 != 0, col(category_col))
    )
    labels_df = views.product_categories(
        tables.products.dropna(subset=category_col), tables.translations
    ).distinct()
    proposals_df = categories.propose_categories(
        masked_df, tables.items, tables.translations
    )
    result_pdf = proposals_df.join(labels_df, "product_id").toPandas()
    accuracy = (result_pdf.proposed_category == result_pdf.categoria).mean()
    assert accuracy > 3 * result_pdf.categoria.value_counts(normalize=True).max()
    assert result_pdf.confidence.mean() == pytest.approx(accuracy, abs=0.08)


def test_every_uncategorised_product_gets_one_proposal(spark, odd_dir):
    proposals_pdf = categories.run_category_proposals(spark, odd_dir).toPandas()
    _, products = run_sql(
        odd_dir, f"SELECT DISTINCT * FROM ({load_sql_definition('product_categories')})"
    )
    assert sorted(proposals_pdf.product_id) == sorted(
        product_id for product_id, category in products if category == views.NO_CATEGORY
    )
    assert set(proposals_pdf.proposed_category) <= {
        category for _, category in products
    } - {views.NO_CATEGORY}
    assert np.all((proposals_pdf.confidence > 0) & (proposals_pdf.confidence <= 1))


def test_proposals_cover_all_categories_and_normalise_names(spark):
    products = [(f"known{n}-{i}", f"kind{n}") for n in range(1200) for i in range(2)]
    products += [("shouted", " KIND7 "), *[(f"new{n}", None) for n in range(1200)]]
    items = [
        (
            "o",
            1,
            product_id,
            f"seller{re.search('[0-9]+', product_id + str(category))[0]}",
        )
        for product_id, category in products
    ]
    inputs = (
        (products, PRODUCTS),
        (items, ORDER_ITEMS),
        ([("kind7", "seventh")], CATEGORY_TRANSLATION),
    )
    proposals_df = categories.propose_categories(
        *[make_df(spark, *table) for table in inputs]
    )
    expected = [
        (
            f"new{n}",
            "seventh" if n == 7 else f"kind{n}",
            "kind0" if n == 7 else "seventh",
        )
        for n in range(1200)
    ]
    assert_same_rows(
        proposals_df.select("product_id", "proposed_category", "runner_up"), expected
    )


def test_forecast_uses_older_history_when_recent_data_is_missing(spark):
    days = pd.date_range("2017-01-02", "2017-12-31")
    order_rows = [
        (f"{day}-{n}", str(day), "AA")
        for day in days
        for n in range(2 if day.weekday() > 4 else 9)
    ]
    staged_df = make_df(
        spark, order_rows, "order_id string, data_compra timestamp_ntz, estado string"
    )
    result_df = forecast.forecast_daily_orders(staged_df)
    assert result_df.count() == 31
    assert all(
        row.forecast == pytest.approx(2 if row.dia.weekday() > 4 else 9)
        for row in result_df.collect()
    )


def test_logistic_regression_separates_classes_on_small_scale_feature(spark):
    train_df = spark.range(200).selectExpr(
        "id / 2000 AS feature", "id >= 100 AS outcome"
    )
    model = fit_regression(
        train_df, col("outcome"), {"feature": col("feature")}, logistic=True
    )
    assert model.with_margin(train_df).where("(margin > 0) != outcome").count() <= 2


def purchases(tables, orders_df):
    other_inputs = tables.customers, tables.items, tables.products, tables.reviews
    return recommendations.get_purchased_products(orders_df, *other_inputs)


def test_recommends_up_to_five_unpurchased_products_per_customer(spark, odd_dir):
    query = """SELECT customer_unique_id, product_id FROM raw_customers JOIN raw_orders USING (customer_id)
        JOIN raw_order_items USING (order_id) JOIN raw_products USING (product_id)"""
    purchases_pdf = pd.DataFrame(
        run_sql(odd_dir, query)[1], columns=["cliente_id", "product_id"]
    ).dropna()
    result_pdf = (
        recommendations.run_recommendations(spark, odd_dir)
        .toPandas()
        .sort_values("rank")
    )
    for (customer_id,) in (
        Tables(spark, odd_dir)
        .customers.select("customer_unique_id")
        .dropna()
        .distinct()
        .collect()
    ):
        candidates = set(purchases_pdf.product_id) - set(
            purchases_pdf.product_id[purchases_pdf.cliente_id == customer_id]
        )
        recommended_pdf = result_pdf[result_pdf.cliente_id == customer_id]
        assert list(recommended_pdf["rank"]) == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert (
            recommended_pdf.product_id.is_unique
            and set(recommended_pdf.product_id) <= candidates
            and recommended_pdf.score.is_monotonic_decreasing
        )


def test_recommendations_exclude_products_purchased_with_null_timestamp(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        customers=[("c1", "ana"), ("c2", "bia")],
        orders=[
            ("undated", "c1", "delivered"),
            ("o2", "c2", "delivered", "2018-01-01 00:00:00"),
        ],
        order_items=[("undated", 1, "p1"), ("o2", 1, "p1"), ("o2", 2, "p2")],
        products=[("p1",), ("p2",)],
    )
    result_df = recommendations.run_recommendations(spark, data_dir)
    assert collect_rows(result_df.select("cliente_id", "product_id")) == [("ana", "p2")]


def make_liked_purchases(spark, history):
    df = make_df(
        spark,
        history,
        "cliente_id string, product_id string, shelf string, order_id string",
    )
    return df.withColumns(
        {"order_id": coalesce("order_id", "cliente_id"), "liked": lit(True)}
    )


def test_recommends_next_unpurchased_cooccurring_product_and_covers_all_liked_categories(
    spark,
):
    history = [
        (f"pair{n}-{m}", item)
        for n in range(31)
        for m in range(20)
        for item in ("camera", f"lens{n:02}")
    ]
    history += [
        ("ana", item, None, item)
        for item in ["camera", *[f"lens{n:02}" for n in range(30)]]
    ]
    history += [(f"other{n}", f"rarity{n}") for n in range(9000)]
    history += [
        (f"{item}{n}", *item)
        for n in range(15)
        for item in [("novel", "/books"), ("mug", "/home")]
    ]
    history += [("ana", "atlas", "/books", "first"), ("ana", "pan", "/home", "second")]
    purchases_df = make_liked_purchases(spark, history)
    result_df = recommendations.recommend_products(
        purchases_df, purchases_df, limit=3
    ).where("cliente_id = 'ana'")
    expected = [
        ("lens30", "bought_together"),
        ("mug", "same_category"),
        ("novel", "same_category"),
    ]
    assert_same_rows(result_df.select("product_id", "reason"), expected)


def test_cooccurring_or_same_category_product_outranks_slightly_more_popular_product(
    spark,
):
    history = [
        (f"pair{n}", product, None)
        for n in range(20)
        for product in ("camera", "tripod")
    ]
    history += [(f"reader{n}", "novel", "/books") for n in range(20)] + [
        (f"crowd{n}", "mug", None) for n in range(25)
    ]
    history += [(f"other{n}", f"rarity{n}", None) for n in range(900)]
    history += [("ana", "camera", None), ("bia", "atlas", "/books")]
    purchases_df = make_liked_purchases(spark, history)
    result_df = recommendations.recommend_products(
        make_df(spark, [("new",)], "cliente_id string"), purchases_df, limit=1
    )
    assert_same_rows(
        result_df.where("cliente_id IN ('ana', 'bia', 'new')").select(
            "cliente_id", "product_id", "reason"
        ),
        [
            ("ana", "tripod", "bought_together"),
            ("bia", "novel", "same_category"),
            ("new", "mug", "best_seller"),
        ],
    )


def test_recommendations_beat_best_seller_baseline_on_random_holdout(spark, large_dir):
    tables = Tables(spark, large_dir)
    key_cols = ["cliente_id", "product_id"]
    purchases_df = purchases(tables, tables.orders)
    pairs_pdf = (
        purchases_df.select(*key_cols).distinct().toPandas().sort_values(key_cols)
    )
    holdout_pdf = (
        pairs_pdf[pairs_pdf.duplicated("cliente_id", keep=False)]
        .groupby("cliente_id")
        .sample(1, random_state=0)
    )
    holdout_pdf = holdout_pdf.sample(frac=0.3, random_state=0)
    train_df = purchases_df.join(
        make_df(spark, holdout_pdf.values, "cliente_id string, product_id string"),
        key_cols,
        "anti",
    )

    result_pdf = (
        recommendations.recommend_products(train_df, train_df)
        .select(*key_cols)
        .toPandas()
    )
    best_sellers = pairs_pdf.drop(holdout_pdf.index).product_id.value_counts().index[:5]
    assert (
        len(result_pdf.merge(holdout_pdf))
        > 1.2 * holdout_pdf.product_id.isin(best_sellers).sum()
    )


def test_recommendations_are_comparable_to_best_seller_baseline_on_temporal_holdout(
    spark, large_dir
):
    tables = Tables(spark, large_dir)
    key_cols = ["cliente_id", "product_id"]
    is_train = purchased_before(date(2018, 3, 1))
    train_df, holdout = (
        purchases(tables, tables.orders.where(condition))
        for condition in (is_train, ~is_train)
    )
    train_pdf, holdout = (
        df.select(*key_cols).distinct().toPandas()
        for df in (train_df, holdout.join(train_df, key_cols, "anti"))
    )
    best_sellers = train_pdf.product_id.value_counts().index
    baseline = [
        (customer_id, product_id)
        for customer_id, purchased_ids in train_pdf[
            train_pdf.cliente_id.isin(holdout.cliente_id)
        ]
        .groupby("cliente_id")
        .product_id
        for product_id in best_sellers[~best_sellers.isin(purchased_ids)][:5]
    ]
    result_pdf = (
        recommendations.recommend_products(train_df, train_df)
        .select(*key_cols)
        .toPandas()
    )
    hits, baseline_hits = (
        len(recommended_pdf.merge(holdout))
        for recommended_pdf in (result_pdf, pd.DataFrame(baseline, columns=key_cols))
    )
    print(
        f"{hits} later purchases were recommended, and {baseline_hits} were among the best sellers"
    )
    assert hits >= baseline_hits - baseline_hits**0.5 > 0
