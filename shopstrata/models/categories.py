"""Predict categories for uncategorized products.

A naive Bayes classifier combines two signals: the likelihood of the product's weight, density and price
given a category, and the category distribution of its primary seller. Missing features are skipped.
Every category is a candidate; rare ones just have a low prior.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    flatten,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    lower,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    trim,
    var_pop,
    zeroifnull,
)

from shopstrata import views
from shopstrata.operators.joins import lookup
from shopstrata.sources.scratch import broadcast_if_small, materialize_with_metric
from shopstrata.sources.tables import Tables

FEATURES = ("weight", "density", "price")
# Categories are scored in pages of about this size, so row size does not grow with the number of categories.
PAGE_CATEGORIES = 256
# Pseudo-count that smooths each seller's category distribution towards that of the whole catalogue.
SELLER_PRIOR_PRODUCTS = 2.0
# Prior for a feature's variance within a category, and its weight as a pseudo-count of products.
PRIOR_VARIANCE, PRIOR_VARIANCE_PRODUCTS = 0.5, 3


def build_product_features(
    products: DataFrame, items: DataFrame, translations: DataFrame
) -> DataFrame:
    """Return one row per product with its ``categoria`` (null if missing), log-scaled features and primary seller."""
    # Deduplicate offers so that duplicate rows and sales volume do not bias the features.
    offers = items.select("product_id", "seller_id", "price").distinct()
    by_seller = offers.groupBy("product_id", "seller_id").agg(
        F.count("*").alias("offers"), avg(log("price")).alias("price")
    )
    by_product = by_seller.groupBy("product_id").agg(
        avg("price").alias("price"),
        max_by(
            "seller_id", struct(isnotnull("seller_id"), "offers", "seller_id")
        ).alias("seller_id"),
    )
    weight = log("product_weight_g")
    volume = (
        log("product_length_cm") + log("product_height_cm") + log("product_width_cm")
    )
    normalized = products.withColumn("spelling", _normalized_category_name())
    features = lookup(
        normalized,
        _build_canonical_categories(products, translations),
        "spelling",
        "left",
    )
    features = features.select(
        "product_id",
        "categoria",
        weight.alias("weight"),
        (weight - volume).alias("density"),
    )
    return features.distinct().join(by_product, "product_id", "left")


def _normalized_category_name() -> Column:
    return lower(trim("product_category_name"))


def _build_canonical_categories(
    products: DataFrame, translations: DataFrame
) -> DataFrame:
    """Map each trimmed, lowercased name to one category, preferring a translated variant, then the most frequent."""
    names = views.with_category(
        products.groupBy("product_category_name").count(), translations
    )
    precedence = struct(
        isnotnull("product_category_name_english"), "count", "categoria"
    )
    known = names.filter(col("categoria") != views.NO_CATEGORY)
    return known.groupBy(_normalized_category_name().alias("spelling")).agg(
        max_by("categoria", precedence).alias("categoria")
    )


def propose_categories(
    products: DataFrame, items: DataFrame, translations: DataFrame
) -> DataFrame:
    """Return the ``proposed_category``, its probability and the runner-up for each uncategorized product.

    The proposal is null only if there are no labelled products to train on.
    """
    metrics_expr = struct(F.count("categoria"), approx_count_distinct("categoria"))
    features, (num_labelled, num_categories) = materialize_with_metric(
        build_product_features(products, items, translations), "traits", metrics_expr
    )
    labelled = features.dropna(subset="categoria")
    unlabelled = features.filter(isnull("categoria")).drop("categoria")
    num_pages = max(math.ceil(num_categories / PAGE_CATEGORIES), 1)
    page = pmod(F.hash("categoria"), lit(num_pages)).alias("page")
    profiles = labelled.groupBy("categoria").agg(
        (F.count("*") / max(num_labelled, 1)).alias("prior"),
        *[_feature_stats(feature) for feature in FEATURES],
    )
    model = profiles.groupBy(page).agg(
        collect_list(struct(*profiles.columns)).alias("profiles")
    )
    seller_counts = (
        labelled.dropna(subset="seller_id").groupBy("seller_id", "categoria").count()
    )
    seller_counts = seller_counts.groupBy(struct("seller_id", page).alias("shelf"))
    seller_counts = seller_counts.agg(
        collect_list(struct("categoria", "count")).alias("range")
    )

    candidates = unlabelled.withColumn(
        "page", explode(sequence(lit(0), lit(num_pages - 1)))
    )
    candidates = lookup(
        candidates.withColumn("shelf", struct("seller_id", "page")),
        seller_counts,
        "shelf",
        "left",
    )
    candidates = candidates.join(
        broadcast_if_small(model, num_categories), "page", "left"
    )
    ranked = candidates.select(
        "product_id",
        sort_array(transform("profiles", _negative_log_score)).alias("ranked"),
    )
    product_scores = ranked.groupBy("product_id").agg(
        sort_array(flatten(collect_list(F.slice("ranked", 1, 2)))).alias("best"),
        collect_list(_combine_negative_log_scores(col("ranked.doubt"))).alias("doubts"),
    )
    return product_scores.select(
        "product_id",
        get("best", 0)["categoria"].alias("proposed_category"),
        exp(
            _combine_negative_log_scores(col("doubts")) - get("best", 0)["doubt"]
        ).alias("confidence"),
        get("best", 1)["categoria"].alias("runner_up"),
    )


def _negative_log_score(profile: Column) -> Column:
    """Return a struct of the unnormalized negative log posterior and the category, so the most likely sorts first."""
    product_count = get(
        F.filter("range", lambda entry: entry["categoria"] == profile["categoria"]), 0
    )["count"]
    log_prob = log(
        coalesce(product_count, lit(0)) + SELLER_PRIOR_PRODUCTS * profile["prior"]
    )
    log_prob = sum(
        (
            coalesce(_log_density(name, profile[f"usual_{name}"]), lit(0.0))
            for name in FEATURES
        ),
        log_prob,
    )
    return struct((-log_prob).alias("doubt"), profile["categoria"].alias("categoria"))


def _combine_negative_log_scores(scores: Column) -> Column:
    """Sum probabilities in negative log space, i.e. ``-logsumexp(-scores)``. Return null for an empty array."""

    def neg_logaddexp(acc: Column, score: Column) -> Column:
        return least(acc, score) - coalesce(log1p(exp(-F.abs(acc - score))), lit(0.0))

    return aggregate(scores, lit(None).cast("double"), neg_logaddexp)


def _feature_stats(feature: str) -> Column:
    """Return an aggregate expression for a feature's mean and smoothed variance within a category."""
    count = F.count(feature)
    variance = (var_pop(feature) * count + PRIOR_VARIANCE * PRIOR_VARIANCE_PRODUCTS) / (
        count + PRIOR_VARIANCE_PRODUCTS
    )
    # Give a category with no observed values a nearly flat distribution, as skipping the feature would favour it.
    stats = [
        zeroifnull(avg(feature)).alias("mean"),
        coalesce(variance, lit(100.0)).alias("variance"),
    ]
    return struct(*stats).alias(f"usual_{feature}")


def _log_density(feature: str, stats: Column) -> Column:
    """Return the Student's t log density (4 degrees of freedom), up to a constant.

    The heavy tails make it robust to outliers such as mistyped measurements.
    """
    return (
        -2.5 * log1p((col(feature) - stats["mean"]) ** 2 / (4 * stats["variance"]))
        - log(stats["variance"]) / 2
    )


def run_category_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a category for each uncategorized product, for the catalogue team to confirm."""
    tables = Tables(spark, data_dir)
    return propose_categories(tables.products, tables.items, tables.translations)
