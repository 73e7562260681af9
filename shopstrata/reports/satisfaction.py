"""Reports on the drivers of review scores. Every review with a valid score counts, including duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    flatten,
    lit,
    lower,
    posexplode,
    reflect,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from shopstrata import views
from shopstrata.functions.dates import days_between
from shopstrata.functions.reviews import score_aggregates
from shopstrata.sources.tables import Tables


def _aggregate_satisfaction(
    reviews: DataFrame, order_dimensions: DataFrame, dimension: str
) -> DataFrame:
    """Aggregate mean score and satisfaction rates by ``dimension``, given one row per order and dimension value."""
    # Pre-aggregate to one row per order so that a heavily reviewed order cannot cause join fan-out or skew.
    score_counts = array(
        *[count_if(col("review_score") == score) for score in range(1, 6)]
    ).alias("tallies")
    order_scores = views.scored_reviews(reviews).groupBy("order_id").agg(score_counts)
    return (
        order_scores.join(order_dimensions, "order_id")
        .select(dimension, posexplode("tallies").alias("index", "reviews"))
        .filter(col("reviews") > 0)
        .groupBy(dimension)
        .agg(*score_aggregates(col("index") + 1, col("reviews")))
        .select(
            dimension,
            "total_avaliacoes",
            "nota_media",
            "pct_satisfeitos",
            "pct_insatisfeitos",
        )
    )


def satisfaction_by_category(
    reviews: DataFrame, items: DataFrame, categories: DataFrame
) -> DataFrame:
    """Aggregate satisfaction by the product categories in each reviewed order."""
    order_categories = views.order_categories(items, categories).withColumn(
        "categoria", explode("categories")
    )
    return _aggregate_satisfaction(reviews, order_categories, "categoria")


def run_satisfaction_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer satisfaction by product category."""
    tables = Tables(spark, data_dir)
    categories = views.product_categories(tables.products, tables.translations)
    return satisfaction_by_category(tables.reviews, tables.items, categories)


def satisfaction_by_delay(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate satisfaction for delivered orders by ``band`` of calendar days past the estimated delivery date."""
    delay = days_between("data_estimada", "data_entrega")
    band = (
        when(delay < 0, "early")
        .when(delay == 0, "on_day")
        .when(delay <= 7, "late_1_7")
        .otherwise("late_8_plus")
    )
    delivered = views.to_reporting_orders(orders).filter(
        views.is_delivered() & delay.isNotNull()
    )
    return _aggregate_satisfaction(
        reviews,
        views.distinct_orders(delivered.withColumn("band", band), "band"),
        "band",
    )


def run_satisfaction_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how review scores vary with delivery delay."""
    tables = Tables(spark, data_dir)
    return satisfaction_by_delay(tables.reviews, tables.orders)


def complaint_terms(reviews: DataFrame) -> DataFrame:
    """Return the review count, mean score and dissatisfaction metrics for each unigram and bigram in the comments."""
    terms = array_union(
        _extract_terms("review_comment_title"), _extract_terms("review_comment_message")
    )
    commented_reviews = views.scored_reviews(reviews).dropna(
        "all", subset=["review_comment_title", "review_comment_message"]
    )
    review_terms = commented_reviews.select(
        "review_score", terms.alias("terms")
    ).withColumn("term", explode("terms"))
    term_metrics = review_terms.groupBy("term").agg(
        *score_aggregates(col("review_score"))
    )
    return term_metrics.select(
        "term", "total_avaliacoes", "nota_media", "insatisfeitos", "pct_insatisfeitos"
    )


def _extract_terms(column_name: str) -> Column:
    """Extract lowercase, NFC-normalized unigrams (runs of letters) and bigrams (two separated only by spaces)."""
    lowercased = lower(coalesce(column_name, lit("")))
    # Spark has no Unicode normalization function, so call its bundled ICU library.
    normalized = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), lowercased, lit(False)
    )

    def extract_ngrams(text: Column) -> Column:
        unigram_pattern = r"(\p{L}++)"
        bigram_pattern = r"(?=(\p{L}++ \p{L}++)?)\p{L}++"
        return concat(
            *[
                regexp_extract_all(text, lit(pattern))
                for pattern in (unigram_pattern, bigram_pattern)
            ]
        )

    return array_remove(
        flatten(
            transform(array(regexp_replace(normalized, "  +", " ")), extract_ngrams)
        ),
        "",
    )


def run_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which words and phrases in review comments are associated with low scores."""
    return complaint_terms(Tables(spark, data_dir).reviews)
