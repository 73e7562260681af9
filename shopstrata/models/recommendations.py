"""Recommend products that a customer has not purchased yet.

A product's score is the maximum of three estimates of the probability that the customer buys it next:

* ``bought_together``: how often it is co-purchased with a product that the customer bought and liked;
* ``same_category``: its popularity, boosted because the customer liked a purchase in the same category;
* ``best_seller``: its popularity alone.

Popularity counts only buyers who left no negative review. The search depth adapts to each customer,
so even one who has bought all the best sellers and top co-purchased products gets the next-ranked ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    sequence,
    when,
)

from shopstrata import views
from shopstrata.functions.reviews import is_dissatisfied
from shopstrata.operators.cooccurrence import find_top_cooccurrences
from shopstrata.operators.frames import union_all
from shopstrata.operators.joins import lookup
from shopstrata.operators.sequences import ScanSpec, scan_in_chunks
from shopstrata.operators.skew import adaptive_join
from shopstrata.operators.summaries import top_n_per_group
from shopstrata.sources.scratch import broadcast_if_small, materialize_with_metric
from shopstrata.sources.tables import Tables

CATEGORY_BOOST = 2.0
# Smoothing term added to a product's order count, so chance co-purchases in small samples do not score highly.
PRIOR_ORDERS = 20
# A customer who did not add a co-purchased product to the original order is much less likely to buy it later.
PARTNER_DISCOUNT = 0.1

_ALL_PRODUCTS = ""
# The co-purchase search depth starts at this multiple of the limit and grows by this factor when candidates run out.
_DEPTH_GROWTH_FACTOR = 8


def get_purchased_products(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Return one row per customer order and catalogue product, with a ``liked`` flag.

    ``liked`` is true unless the order was lost or negatively reviewed. ``shelf`` is the category ranking key.
    Orders without a purchase timestamp are included.
    """
    customer_orders = lookup(
        views.to_reporting_orders(orders),
        views.to_reporting_customers(customers, "cliente_id").dropna(),
        "customer_id",
    )
    customer_orders = views.distinct_orders(customer_orders, "cliente_id", "status")
    is_disliked = coalesce(
        views.is_lost() | is_dissatisfied(col("lowest_score")), lit(False)
    )
    customer_orders = customer_orders.join(
        views.get_lowest_order_scores(reviews), "order_id", "left"
    ).withColumn("liked", ~is_disliked)
    categories = products.select(
        "product_id", concat(lit("/"), "product_category_name").alias("shelf")
    )
    line_items = lookup(
        items.select("order_id", "product_id").distinct(), categories, "product_id"
    )
    return lookup(
        line_items,
        customer_orders.select("order_id", "cliente_id", "liked"),
        "order_id",
    )


def recommend_products(
    customers: DataFrame, purchases: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top ``limit`` unpurchased products per ``cliente_id`` in ``customers``, with score and reason."""
    purchases, liked_count = materialize_with_metric(
        purchases, "purchases", count_if("liked")
    )
    # Add purchased products as candidates with a null reason, which excludes them after aggregation.
    already_purchased = purchases.select(
        "cliente_id", "product_id", lit(None).alias("reason"), lit(0.0).alias("score")
    )
    popular_candidates = _get_popular_candidates(
        customers, purchases, max(liked_count, 1), limit
    )
    all_candidates = union_all(
        [
            already_purchased,
            _get_copurchase_candidates(purchases, limit),
            popular_candidates,
        ]
    )

    reasons = ("bought_together", "same_category", "best_seller")
    scores = {
        reason: F.max(when(col("reason") == reason, col("score"))) for reason in reasons
    }
    max_score = greatest(*scores.values())
    candidates = all_candidates.groupBy("cliente_id", "product_id").agg(
        max_score.alias("score"),
        coalesce(
            *[when(score == max_score, reason) for reason, score in scores.items()]
        ).alias("reason"),
        bool_and(isnotnull("reason")).alias("is_new"),
    )
    ranked = top_n_per_group(
        candidates.filter("is_new"),
        ["cliente_id"],
        [desc("score"), "product_id"],
        limit,
        "rank",
    )
    return ranked.select("cliente_id", "rank", "product_id", "score", "reason")


def _get_copurchase_candidates(purchases: DataFrame, limit: int) -> DataFrame:
    """Return co-purchase candidates for each liked product, including at least ``limit`` unpurchased ones if available."""
    basket_items = purchases.selectExpr("order_id AS basket", "product_id AS item")
    already_purchased = purchases.selectExpr(
        "cliente_id", "product_id AS partner", "true AS is_owned"
    ).distinct()
    score = PARTNER_DISCOUNT * (col("shared") - 1) / (col("baskets") + PRIOR_ORDERS)
    pending = (
        purchases.filter("liked")
        .selectExpr("cliente_id", "product_id AS item")
        .distinct()
    )
    candidate_dfs = []
    depth = limit
    item_filter = None
    while True:
        depth *= _DEPTH_GROWTH_FACTOR
        rules = (
            find_top_cooccurrences(basket_items, depth, only=item_filter)
            .filter("shared > 1")
            .withColumn("score", score)
        )
        matches = lookup(
            pending, rules.select("item", "partner", "rank", "score"), "item"
        )
        matches, max_rank = materialize_with_metric(
            matches.join(already_purchased, ["cliente_id", "partner"], "left"),
            "met",
            F.max("rank"),
        )
        candidate_dfs.append(
            matches.selectExpr(
                "cliente_id",
                "partner AS product_id",
                "'bought_together' AS reason",
                "score",
            )
        )
        if max_rank != depth:
            return union_all(candidate_dfs)
        needs_more_candidates = (F.max("rank") == depth) & (
            count_if(isnull("is_owned")) < limit
        )
        pending = (
            matches.groupBy("cliente_id", "item")
            .agg(needs_more_candidates.alias("out"))
            .filter("out")
            .drop("out")
        )
        pending, pending_count = materialize_with_metric(pending, "wanting", count("*"))
        if not pending_count:
            return union_all(candidate_dfs)
        item_filter = broadcast_if_small(
            pending.select("item").distinct(), pending_count
        )


def _get_popular_candidates(
    customers: DataFrame, purchases: DataFrame, liked_count: int, limit: int
) -> DataFrame:
    # For a customer with n purchases in a ranking, its top limit + n entries include at least limit unpurchased products.
    customer_purchases = purchases.unionByName(
        customers.select("cliente_id").dropna(), allowMissingColumns=True
    )
    is_overall = col("shelf") == _ALL_PRODUCTS
    customer_scopes = _explode_ranking_scopes(customer_purchases).groupBy(
        "cliente_id", "shelf"
    )
    customer_scopes = customer_scopes.agg(
        (count("product_id") + limit).alias("depth"), bool_or("liked").alias("liked")
    )
    customer_scopes, max_depth = materialize_with_metric(
        customer_scopes.filter(is_overall | col("liked")), "visits", F.max("depth")
    )
    rankings = _rank_by_popularity(purchases, liked_count).filter(
        col("place") <= (max_depth or 0)
    )

    join_key = concat("page", "shelf")
    customer_scopes = customer_scopes.withColumn(
        "page", explode(sequence(lit(0), _page_for_rank("depth")))
    ).withColumn("page", join_key)
    rankings = (
        rankings.withColumn("page", _page_for_rank("place"))
        .withColumn("page", join_key)
        .drop("shelf")
    )
    candidates = adaptive_join(customer_scopes, rankings, "page").filter(
        "place <= depth"
    )
    reason = when(is_overall, "best_seller").otherwise("same_category").alias("reason")
    return candidates.select("cliente_id", "product_id", reason, "score")


def _explode_ranking_scopes(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "shelf", explode(array_compact(array(lit(_ALL_PRODUCTS), "shelf")))
    )


def _page_for_rank(rank_col: str) -> Column:
    """Return the page index for a rank. Pages end at ranks 8, 16, 32, etc., so even high-volume buyers need few."""
    return length(F.bin(greatest(col(rank_col) - 1, lit(7)))) - 3


def _rank_by_popularity(purchases: DataFrame, liked_count: int) -> DataFrame:
    """Return each sold product's rank (``place``) and ``score``, both overall and within its category."""
    popularity = purchases.groupBy("product_id", "shelf").agg(
        (count_if("liked") / liked_count).alias("share")
    )
    boost = when(col("shelf") == _ALL_PRODUCTS, 1.0).otherwise(CATEGORY_BOOST)
    scored = _explode_ranking_scopes(popularity).select(
        "shelf", "product_id", (boost * col("share")).alias("score")
    )
    return scan_in_chunks(
        scored,
        ScanSpec(["shelf"], [desc("score"), "product_id"], running={"place": lit(1)}),
    )


def run_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products to every customer, to improve the low repeat-purchase rate."""
    tables = Tables(spark, data_dir)
    purchases = get_purchased_products(
        tables.orders, tables.customers, tables.items, tables.products, tables.reviews
    )
    return recommend_products(
        views.to_reporting_customers(tables.customers, "cliente_id"), purchases
    )
