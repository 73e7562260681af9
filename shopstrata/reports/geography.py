"""Geospatial reports on customer and seller locations and the cost of shipping distance.

Each location is approximated by its zip prefix centroid: the median latitude and median longitude of
the prefix's address points. Medians are used because they are robust to outliers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    floor,
    min_by,
    struct,
    when,
    zeroifnull,
)

from shopstrata import views
from shopstrata.functions.decimals import mean
from shopstrata.functions.geo import great_circle_km
from shopstrata.operators.frames import create_literal_df
from shopstrata.operators.joins import lookup
from shopstrata.operators.kmeans import weighted_kmeans
from shopstrata.operators.nearby import compute_site_proximity
from shopstrata.operators.quantiles import MEDIAN_RANKS, compute_order_statistics
from shopstrata.sources.schemas import GEOLOCATION
from shopstrata.sources.scratch import materialize_for_join, materialize
from shopstrata.sources.tables import Tables
from shopstrata.sources.warehouse import Warehouse

CENTROID_TABLE = "staging.zip_centroids"
_AXES = ("lat", "lng")
# About 200 meters, which is small relative to the area a zip prefix covers.
_HISTOGRAM_BUCKET_DEGREES = 0.002


def _address_points(geolocation: DataFrame) -> DataFrame:
    renamed = geolocation.withColumnRenamed("geolocation_zip_code_prefix", "zip_prefix")
    return renamed.filter(col("zip_prefix").isNotNull())


def prefix_centres(geolocation: DataFrame) -> DataFrame:
    """Compute the centroid (``lat``, ``lng``) and ``points`` count for each ``zip_prefix`` with valid coordinates."""
    valid_points = _address_points(geolocation).filter(
        col("geolocation_lat").between(-90, 90)
        & col("geolocation_lng").between(-180, 180)
    )
    coordinates = valid_points.select(
        "zip_prefix",
        *[col(f"geolocation_{axis}").cast("double").alias(axis) for axis in _AXES],
    )
    stats = compute_order_statistics(
        coordinates, "zip_prefix", _AXES, MEDIAN_RANKS, _HISTOGRAM_BUCKET_DEGREES
    )
    medians = [
        ((col(f"{axis}.lower") + col(f"{axis}.upper")) / 2).alias(axis)
        for axis in _AXES
    ]
    return stats.select("zip_prefix", col("lat.count").alias("points"), *medians)


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Return each zip prefix's centroid and most frequent city and state, breaking ties lexicographically."""
    city_state_counts = (
        _address_points(geolocation)
        .groupBy("zip_prefix", "geolocation_city", "geolocation_state")
        .count()
    )
    name_counts = (
        city_state_counts.unpivot(
            ["zip_prefix", "count"],
            ["geolocation_city", "geolocation_state"],
            "field",
            "name",
        )
        .groupBy("zip_prefix", "field", "name")
        .agg(F.sum("count").alias("votes"))
    )

    def get_mode(field: str) -> Column:
        is_candidate = (col("field") == field) & col("name").isNotNull()
        return min_by("name", when(is_candidate, struct(-col("votes"), "name")))

    prefix_names = name_counts.groupBy("zip_prefix").agg(
        get_mode("geolocation_city").alias("city"),
        get_mode("geolocation_state").alias("state"),
    )
    locations = prefix_names.join(prefix_centres(geolocation), "zip_prefix", "left")
    return locations.select(
        "zip_prefix",
        zeroifnull("points").alias("points"),
        "lat",
        "lng",
        "city",
        "state",
    )


def run_zip_centroids(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage one location per zip prefix to prevent fan-out in geolocation joins."""
    tables = Tables(spark, data_dir)
    source_version = tables.edition(GEOLOCATION)
    return Warehouse.at(spark, target).write(
        CENTROID_TABLE, zip_centroids(tables.geolocation), source_version
    )


def with_coordinates(
    rows: DataFrame, prefix: str, centroids: DataFrame, role: str
) -> DataFrame:
    """Add ``<role>_lat`` and ``<role>_lng`` for the zip prefix in column ``prefix``, null if unknown."""
    column_mapping = {"zip_prefix": prefix, "lat": f"{role}_lat", "lng": f"{role}_lng"}
    return rows.join(
        centroids.select(*column_mapping).withColumnsRenamed(column_mapping),
        prefix,
        "left",
    )


def shipping_km() -> Column:
    """Return the great-circle distance from ``seller`` to ``customer``; requires :func:`with_coordinates` for both."""
    return great_circle_km(
        col("seller_lat"), col("seller_lng"), col("customer_lat"), col("customer_lng")
    )


def delivery_by_distance(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    centroids: DataFrame,
    band_km: int = 250,
) -> DataFrame:
    """Compute delivered item count, mean freight and mean delivery days per distance band (null if unknown)."""
    delivered = views.staged_orders(orders, customers, "zip_prefix").filter(
        views.has_delivery_time()
    )
    shipped = views.deduplicate_items(items, "seller_id", "freight_value")
    shipped = lookup(
        shipped, delivered.select("order_id", "zip_prefix", "dias_entrega"), "order_id"
    )
    shipped = lookup(
        shipped,
        sellers.select("seller_id", "seller_zip_code_prefix"),
        "seller_id",
        "left",
    )
    shipped = with_coordinates(
        with_coordinates(shipped, "zip_prefix", centroids, "customer"),
        "seller_zip_code_prefix",
        centroids,
        "seller",
    )
    return shipped.groupBy(
        (floor(shipping_km() / band_km) * band_km).cast("int").alias("band_km")
    ).agg(
        count("*").alias("qtd_itens"),
        mean("freight_value").alias("mean_freight"),
        mean("dias_entrega").alias("media_dias_entrega"),
    )


def get_or_compute_centroids(tables: Tables) -> DataFrame:
    """Materialize zip prefix centroids for joins, recomputing them if the staged table is missing or stale."""
    centroids = tables.derived(CENTROID_TABLE, GEOLOCATION)
    centroids = (
        prefix_centres(tables.geolocation)
        if centroids is None
        else centroids.filter("points > 0")
    )
    return materialize_for_join(centroids.select("zip_prefix", *_AXES), "centres")


def run_delivery_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report freight cost and delivery time by shipping distance."""
    tables = Tables(spark, data_dir)
    return delivery_by_distance(
        tables.orders,
        tables.customers,
        tables.items,
        tables.sellers,
        get_or_compute_centroids(tables),
    )


def _build_weighted_centroids(
    rows: DataFrame, role: str, centroids: DataFrame
) -> DataFrame:
    """Return known zip prefix centroids, weighted by their distinct customer or seller count."""
    counts = rows.groupBy(col(f"{role}_zip_code_prefix").alias("zip_prefix"))
    counts = counts.agg(count_distinct(f"{role}_id").alias("weight"))
    return counts.join(
        centroids.select("zip_prefix", "lat", "lng").dropna(), "zip_prefix"
    )


def seller_coverage(
    customers: DataFrame, sellers: DataFrame, centroids: DataFrame, radius_km: int = 100
) -> DataFrame:
    """Compute customer count, sellers within ``radius_km`` and nearest seller distance per customer zip prefix."""
    customer_points = _build_weighted_centroids(customers, "customer", centroids)
    seller_points = _build_weighted_centroids(sellers, "seller", centroids)
    return compute_site_proximity(
        customer_points.withColumnRenamed("weight", "customers"),
        seller_points,
        "zip_prefix",
        radius_km,
    ).select(
        "zip_prefix",
        "customers",
        col("weight_within").alias(f"sellers_within_{radius_km}km"),
        col("nearest_km").alias("nearest_seller_km"),
    )


def run_seller_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report seller coverage to identify areas with customers but no nearby seller."""
    tables = Tables(spark, data_dir)
    return seller_coverage(
        tables.customers, tables.sellers, get_or_compute_centroids(tables)
    )


def delivery_hubs(
    customers: DataFrame, centroids: DataFrame, num_hubs: int = 8, steps: int = 20
) -> DataFrame:
    """Locate hubs using weighted k-means over zip prefixes, initialized from those with the most customers."""
    points = _build_weighted_centroids(
        customers, "customer", centroids
    ).withColumnsRenamed({"lat": "x", "lng": "y"})
    points = materialize(points.hint("rebalance"), "hub-points")
    initial_centers = (
        points.orderBy(desc("weight"), "zip_prefix").select("x", "y").take(num_hubs)
    )
    clusters = weighted_kmeans(points, initial_centers, steps)
    hub_rows = [(hub_id, *cluster) for hub_id, cluster in enumerate(clusters, start=1)]
    return create_literal_df(
        points.sparkSession,
        hub_rows,
        "hub int, lat double, lng double, prefixes long, customers long",
    )


def run_delivery_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose locations for eight distribution hubs by clustering customer locations."""
    tables = Tables(spark, data_dir)
    return delivery_hubs(tables.customers, get_or_compute_centroids(tables))
