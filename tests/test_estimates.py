"""Test reports with no plain SQL equivalent against exact counts and brute-force implementations."""

import numpy as np
import pytest

from shopstrata.definitions import load_sql_definition
from shopstrata.reports import baskets, customers, geography, sales
from tests import brute_force
from tests.support import assert_same_rows, run_sql


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_customer_estimates_are_within_five_percent_at_every_level(
    spark, data_dir
):
    _, exact_counts = run_sql(
        data_dir,
        f"""SELECT ['state_month', 'state', 'month', 'total'][grouping(estado, ano_mes) + 1], estado, ano_mes,
                   count(DISTINCT cliente_id)
            FROM ({load_sql_definition("distinct_orders")})
            WHERE status NOT IN ('canceled', 'unavailable') AND cliente_id IS NOT NULL
            GROUP BY CUBE (estado, ano_mes)""",
    )
    estimates = {
        row[:3]: row[3]
        for row in customers.run_active_customer_estimates(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_counts)
    assert all(
        abs(estimates[row[:3]] - row[3]) <= max(2, 0.05 * row[3])
        for row in exact_counts
    )


def test_finds_all_heavy_hitters_with_counts_within_tolerance(spark, data_dir):
    heavy_hitters = sales.run_heavy_hitters(spark, data_dir).collect()
    for kind in ("product", "seller"):
        exact_counts = dict(
            run_sql(
                data_dir,
                f"SELECT {kind}_id, count({kind}_id) FROM raw_order_items GROUP BY 1",
            )[1]
        )
        total, reported = sum(exact_counts.values()), {
            row["heavy_id"]: row for row in heavy_hitters if row["kind"] == kind
        }
        assert {
            key for key, count in exact_counts.items() if count >= 0.002 * total
        } <= reported.keys()
        for key, row in reported.items():
            assert row["total_rows"] == total and exact_counts[key] >= 0.001 * total
            assert abs(row["approx_rows"] - exact_counts[key]) <= 0.001 * total


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_copurchase_groups_match_connected_components(spark, request, data):
    data_dir = request.getfixturevalue(data)
    query = "SELECT list(product_id) FROM raw_order_items WHERE product_id IS NOT NULL GROUP BY order_id"
    _, orders = run_sql(data_dir, query)
    components = brute_force.find_connected_components(
        products for (products,) in orders
    )
    expected = [
        (product, min(component), len(component))
        for component in components
        for product in component
    ]
    assert_same_rows(baskets.run_copurchase_groups(spark, data_dir), expected)


def test_delivery_hubs_match_weighted_kmeans_after_twenty_iterations(spark, data_dir):
    _, prefixes = run_sql(
        data_dir,
        f"""SELECT lat, lng, count(DISTINCT customer_id) AS weight
            FROM raw_customers JOIN ({load_sql_definition("prefix_centres")}) ON zip_prefix = customer_zip_code_prefix
            GROUP BY zip_prefix, lat, lng ORDER BY weight DESC, zip_prefix""",
    )
    points = np.array(prefixes)[:, :2]
    weights = np.array(prefixes)[:, 2]
    centroids = points[:8].copy()
    for _ in range(20):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for cluster in set(labels):
            centroids[cluster] = np.average(
                points[labels == cluster], axis=0, weights=weights[labels == cluster]
            )
    expected = [
        (
            cluster + 1,
            *centroid,
            int((labels == cluster).sum()),
            int(weights[labels == cluster].sum()),
        )
        for cluster, centroid in enumerate(centroids.tolist())
    ]
    assert_same_rows(geography.run_delivery_hubs(spark, data_dir), expected)
