"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from shopstrata import views
from shopstrata.jobs import discover_jobs
from shopstrata.operators.joins import lookup, weighted_join, weighted_table_join
from shopstrata.operators.skew import adaptive_join
from shopstrata.reports import questions, sales, sellers
from shopstrata.sources.tables import Tables
from tests.support import assert_same_rows, settings

REPORT_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if job.__module__.startswith("shopstrata.reports")
}

# Disable automatic broadcast joins so Spark plans as if every table were large.
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_avoid_cross_joins_and_python_udfs(spark, odd_dir, plan_of, name):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        plan = plan_of(REPORT_JOBS[name](spark, odd_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir, plan_of):
    growth_plan = plan_of(questions.run_monthly_growth(spark, odd_dir), "formatted")
    assert "GreaterThanOrEqual(order_purchase_timestamp,2017-01-01" in growth_plan
    assert "ReadSchema: struct<customer_id:string>" in growth_plan
    categories_plan = plan_of(questions.run_top_categories(spark, odd_dir), "formatted")
    assert "EqualTo(order_status,delivered)" in categories_plan
    assert (
        "ReadSchema: struct<order_id:string,product_id:string,price:decimal(10,2)>"
        in categories_plan
    )


def test_rankings_apply_limit_before_shuffle(spark, odd_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(questions.run_top_sellers(spark, odd_dir))
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(sales.run_top_products_per_state(spark, odd_dir)),
    )


def test_order_level_views_join_without_extra_shuffle(spark, odd_dir, plan_of):
    tables = Tables(spark, odd_dir)
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        orders = views.distinct_orders(tables.orders, "order_status")
        scored_orders = orders.join(
            views.get_lowest_order_scores(tables.reviews), "order_id"
        )
        assert plan_of(scored_orders).count("Exchange") == 2


@pytest.mark.parametrize("join", [lookup, weighted_join])
@pytest.mark.parametrize("already_grouped", [False, True])
def test_skewed_join_key_is_split_across_tasks(spark, plan_of, join, already_grouped):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.shuffle.partitions": 32,
    }
    facts = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS fact"
    )
    dimension = spark.range(90_000).selectExpr("89999 - id AS key", "id AS label")
    if already_grouped:
        dimension = dimension.groupBy("key").agg(F.max("label").alias("label"))
    with settings(spark, NO_AUTO_BROADCAST_CONF | small_partition_conf):
        totals = join(facts, dimension, "key").agg(
            count("*"), F.max("fact"), F.max("label")
        )
        assert totals.collect()[0][0] == 90_000
        assert "skew=true" in plan_of(totals)


@pytest.mark.parametrize("job", [questions.run_status_mix, questions.run_delivery_time])
def test_orders_and_customers_are_shuffled_once_each(spark, odd_dir, plan_of, job):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        assert (
            plan_of(job(spark, odd_dir)).count("Exchange hashpartitioning(customer_id")
            == 2
        )


def test_rollup_does_not_shuffle_customers_per_grouping_level(spark, odd_dir, plan_of):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        plan_after_expand, _ = plan_of(sales.run_sales_rollup(spark, odd_dir)).split(
            "Expand"
        )
    (shuffle,) = re.findall("Exchange.*", plan_after_expand)
    assert "cliente_id" not in shuffle


def test_rollup_shuffles_items_and_delivered_orders_by_order_id_once_each(
    spark, odd_dir, plan_of
):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        assert (
            plan_of(sales.run_sales_rollup(spark, odd_dir)).count(
                "Exchange hashpartitioning(order_id"
            )
            == 2
        )


def test_seller_scorecard_shuffles_items_once(spark, odd_dir, plan_of):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        plan = plan_of(sellers.run_seller_scorecard(spark, odd_dir))
    # One shuffle each for items, orders, reviews and scored orders.
    assert plan.count("Exchange hashpartitioning(order_id") == 4


def test_item_aggregation_uses_one_shuffle_one_sort_and_no_hash_aggregate(
    spark, odd_dir, plan_of
):
    totals = views.aggregate_order_items(
        Tables(spark, odd_dir).items,
        ["price"],
        {"revenue": F.sum("price")},
        per=["seller_id"],
    )
    assert re.findall("Exchange|Sort|HashAggregate", plan_of(totals)) == [
        "Sort",
        "Exchange",
    ]


def test_item_aggregation_isolates_skewed_orders_and_drops_only_exact_duplicates(
    spark, plan_of
):
    items = spark.range(9000).selectExpr(
        "CASE id % 5 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 101 END AS order_id",
        "nullif(id % 4, 0) AS order_item_id",
        "nullif(id % 3, 0) AS seller_id",
        "nullif(id % 7, 0) AS price",
    )
    aggregations = {"items": count("*"), "revenue": F.sum("price")}
    totals = views.aggregate_order_items(
        items, ["price"], aggregations, per=["seller_id"], max_rows=500
    )
    assert "Union" in plan_of(totals)
    assert_same_rows(
        totals,
        items.distinct().groupBy("order_id", "seller_id").agg(*aggregations.values()),
    )


def test_weighted_table_join_uses_skew_join_only_for_hot_keys(spark, plan_of):
    facts = spark.range(9000).selectExpr(
        "CASE id % 6 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key", "id AS fact"
    )
    dimension = spark.range(9000).selectExpr(
        "if(id % 3 = 1, 2, id) AS key", "id % 2 AS label"
    )
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        joined = weighted_table_join(facts, dimension, "key", max_rows=500)
        assert re.search(r"IN \((0,2|2,0)\)", plan_of(joined))
        assert_same_rows(joined, weighted_join(facts, dimension, "key"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_adaptive_join_salts_hot_keys_when_too_large_to_broadcast(spark, how):
    facts = spark.range(0, 9000, 1, 16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id AS fact"
    )
    dimension = spark.range(6000).selectExpr("id AS key", "-id AS label")
    with settings(
        spark, NO_AUTO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": False}
    ):
        joined = adaptive_join(
            facts, dimension, "key", how, max_broadcast_rows=100, max_rows=500
        )
        assert (
            joined.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
            < 2500
        )
        assert_same_rows(joined, facts.join(dimension, "key", how))


def test_duplicates_on_both_join_sides_do_not_cause_row_explosion(spark):
    duplicate_customers = spark.range(1_000_000).selectExpr("'c' AS customer_id")
    orders = duplicate_customers.selectExpr(
        "*",
        "'delivered' AS order_status",
        "TIMESTAMP_NTZ '2018-01-01' AS order_purchase_timestamp",
        "TIMESTAMP_NTZ '2018-01-09' AS order_delivered_customer_date",
    )
    assert (
        questions.status_mix(views.staged_orders(orders, duplicate_customers)).first()[
            "qtd"
        ]
        == 10**12
    )
