"""Tests comparing reusable operators with brute-force results, using low thresholds to also cover large-input plans."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, lit, zeroifnull

from shopstrata.operators.components import connected_components
from shopstrata.operators.cooccurrence import find_top_cooccurrences
from shopstrata.operators.frequent import find_frequent_itemsets, find_heavy_hitters
from shopstrata.operators.joins import COPIES, lookup, weighted_join
from shopstrata.operators.kmeans import Cluster, weighted_kmeans
from shopstrata.operators.nearby import compute_site_proximity
from shopstrata.operators.quantiles import (
    MEDIAN_RANKS,
    compute_order_statistics,
    percentile_rank,
)
from shopstrata.operators.sequences import ScanSpec, transform_sequences, scan_in_chunks
from shopstrata.operators.skew import transform_by_group_size
from shopstrata.sources.scratch import scratch_folder, temporary_scratch
from tests import brute_force
from tests.support import assert_same_rows, make_df


def test_weighted_join_and_lookup_match_standard_joins(spark):
    fact_df = make_df(
        spark,
        [("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4)],
        "key string, fact int",
    )
    dim_df = make_df(
        spark,
        [("a", "x"), ("a", "x"), ("a", "y"), ("b", None), (None, "z")],
        "key string, label string",
    )
    weighted_rows = weighted_join(fact_df, dim_df, "key").collect()
    assert_same_rows(
        [row[:3] for row in weighted_rows for _ in range(row[COPIES])],
        fact_df.join(dim_df, "key"),
    )
    assert_same_rows(
        lookup(fact_df, dim_df, "key", "left"),
        fact_df.join(dim_df.distinct(), "key", "left"),
    )


@pytest.mark.parametrize(
    ("max_named", "expected"),
    [(2, {"huge": 20_000, "ordinary": 10_000}), (1, {"huge": 30_000})],
)
def test_skewed_keys_use_large_group_plan_without_losing_rows(
    spark, monkeypatch, max_named, expected
):
    monkeypatch.setattr("shopstrata.operators.skew.MAX_NAMED_GROUPS", max_named)
    df = spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END AS key"
    )

    def tag_with_plan(plan_name):
        return lambda groups_df: groups_df.withColumn("plan", lit(plan_name))

    result_df = transform_by_group_size(
        df, "key", tag_with_plan("ordinary"), tag_with_plan("huge"), max_rows=2000
    )
    assert_same_rows(result_df.groupBy("plan").count(), expected.items())


@pytest.mark.parametrize("chunk_rows", [1, 7, 1000])
def test_scan_computes_sums_lag_and_lead_across_chunks(spark, chunk_rows):
    rng = random.Random(2)
    groups = {
        key: [rng.choice([None, 1, 5]) for _ in range(size)]
        for key, size in zip("abcd", (60, 1, 3, 14))
    }
    rows = [
        (key, position, value)
        for key, values in groups.items()
        for position, value in enumerate(values)
    ]
    amount_col = zeroifnull("value")
    value_col = col("value")
    scan_spec = ScanSpec(
        ["key"],
        ["place"],
        {"so_far": amount_col},
        {"total": amount_col},
        {"before": value_col},
        {"after": value_col},
    )

    unordered_df = make_df(
        spark, rng.sample(rows, len(rows)), "key string, place int, value int"
    )
    result_df = transform_sequences(
        unordered_df, "key", lambda df, scan_fn: scan_fn(df, scan_spec), chunk_rows
    )

    expected = []
    for key, position, current_value in rows:
        amounts = [value or 0 for value in groups[key]]
        padded = [None, *groups[key], None]
        expected.append(
            (
                key,
                position,
                current_value,
                sum(amounts[: position + 1]),
                sum(amounts),
                padded[position],
                padded[position + 2],
            )
        )
    assert_same_rows(result_df, expected)


def test_scan_without_partition_keys_ranks_globally(spark):
    ranked_df = scan_in_chunks(
        spark.range(100),
        ScanSpec([], [desc("id")], running={"rank": lit(1)}),
        chunk_rows=9,
    )
    assert_same_rows(ranked_df, [(i, 100 - i) for i in range(100)])


@pytest.mark.parametrize("max_rows", [3, 50, 10_000])
def test_order_statistics_are_exact(spark, max_rows):
    rng = random.Random(3)
    groups = {
        "spread": [rng.uniform(-50, 50) for _ in range(400)],
        "crowded": [rng.gauss(0.5, 1e-7) for _ in range(300)] + [0.1, 0.9, 1e6],
        "equal": [2.0] * 80,
        "single": [-1.0],
        None: [float(rng.randrange(4)) for _ in range(101)],
    }
    rows = [
        (key, value, None)
        for key, values in groups.items()
        for value in [*values, None]
    ]
    ranks = {**MEDIAN_RANKS, "p90": percentile_rank(90)}
    df = make_df(spark, rows, "key string, a double, b double")
    result_df = compute_order_statistics(
        df, "key", ["a", "b"], ranks, grain=1, max_rows=max_rows
    )

    def compute_stats(values):
        p90 = sorted(values)[math.ceil(Fraction(9, 10) * len(values)) - 1]
        return (
            len(values),
            statistics.fmean(values),
            statistics.median_low(values),
            statistics.median_high(values),
            p90,
        )

    assert_same_rows(
        result_df.select("key", "a.*", "b"),
        [(key, *compute_stats(values), None) for key, values in groups.items()],
    )


@pytest.mark.parametrize("block_edges", [60, 100_000])
def test_connected_components_on_path_star_and_random_graphs(spark, block_edges):
    rng = random.Random(4)
    path_nodes = rng.sample(range(400), 400)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, leaf) for leaf in range(500, 600)),
        (900, 900),
    ]
    edges += [
        (rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(110)
    ] * 2

    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        make_df(spark, edges, "a long, b long"), block_edges
    ).collect():
        nodes_by_component[component].add(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    expected = [
        nodes
        for nodes in brute_force.find_connected_components(edges)
        if len(nodes) > 1
    ]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


@pytest.mark.parametrize("max_paired_rows", [1, 6, 1000])
def test_top_cooccurrences_are_exact_for_large_baskets(spark, max_paired_rows):
    rng = random.Random(5)
    basket_sizes = [45, 30, 30, *rng.choices([1, 2, 3, 5, 9], k=90)]
    baskets = [
        {*rng.sample(range(60), size), *rng.choice([[], [7]])} for size in basket_sizes
    ] + [{99}]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = make_df(
        spark, rows + rows[::5] + [(1, None), (None, 1)], "basket int, item int"
    )

    expected = []
    for item in set().union(*baskets):
        item_baskets = [basket for basket in baskets if item in basket]
        pair_counts = Counter(
            other_item for basket in item_baskets for other_item in basket - {item}
        )
        top_items = sorted(
            pair_counts, key=lambda other_item: (-pair_counts[other_item], other_item)
        )[:4]
        expected += [
            (item, other_item, pair_counts[other_item], len(item_baskets), rank)
            for rank, other_item in enumerate(top_items, start=1)
        ]
    result_df = find_top_cooccurrences(df, 4, max_paired_rows, tile_rows=150)
    assert_same_rows(
        result_df.select("item", "partner", "shared", "baskets", "rank"), expected
    )


def test_overlapping_large_baskets_are_counted_without_materialising_pairs(spark):
    incidence_matrix = (
        np.argsort(np.random.default_rng(0).random((200, 3000)), axis=1) < 400
    )
    pair_counts = (incidence_matrix.T.astype(float) @ incidence_matrix).astype(int)
    np.fill_diagonal(pair_counts, 0)
    top_items = np.argsort(-pair_counts, axis=1, kind="stable")[:, :5].tolist()
    with temporary_scratch(spark):
        result_df = find_top_cooccurrences(
            make_df(
                spark, np.argwhere(incidence_matrix).tolist(), "basket int, item int"
            ),
            5,
        )
        expected = [
            (item, other_item, int(pair_counts[item, other_item]))
            for item in range(3000)
            for other_item in top_items[item]
        ]
        assert_same_rows(result_df.select("item", "partner", "shared"), expected)
        scratch_files = Path(scratch_folder(spark, "probe")).parent.glob("*/*.parquet")
        assert (
            0
            < sum(pq.read_metadata(path).num_rows for path in scratch_files)
            < 3 * incidence_matrix.sum()
        )


@pytest.mark.parametrize("leaf_sites", [2, 1000])
def test_site_proximity_handles_dense_clusters_poles_and_antimeridian(
    spark, leaf_sites
):
    rng = random.Random(6)

    def generate_points(count):
        clustered_points = [
            (rng.gauss(-23, 0.7), rng.gauss(-46, 0.7)) for _ in range(count)
        ]
        global_points = [
            (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count // 4)
        ]
        return clustered_points + global_points

    sites = [
        (*point, rng.randint(1, 3))
        for point in [*generate_points(120), (0.0, -179.9), (89.9, 10.0), (89.9, 10.0)]
    ]
    query_points = [
        (key, *point)
        for key, point in enumerate(
            [*generate_points(60), (0.0, 179.9), (89.9, -170.0), sites[0][:2]]
        )
    ]
    result_df = compute_site_proximity(
        make_df(spark, query_points, "key int, lat double, lng double"),
        make_df(spark, sites, "lat double, lng double, weight long"),
        "key",
        radius_km=100,
        leaf_sites=leaf_sites,
    )

    expected = []
    for key, *coords in query_points:
        distances = [
            (brute_force.great_circle_distance_km(*coords, lat, lng), weight)
            for lat, lng, weight in sites
        ]
        expected.append(
            (
                key,
                sum(weight for km, weight in distances if km <= 100),
                min(distances)[0],
            )
        )
    assert_same_rows(result_df, expected)


def test_site_proximity_keeps_query_points_when_there_are_no_sites(spark):
    query_points_df = make_df(spark, [(1, 2.0, 3.0)], "key int, lat double, lng double")
    sites_df = make_df(spark, [], "lat double, lng double, weight long")
    assert_same_rows(
        compute_site_proximity(query_points_df, sites_df, "key", 100), [(1, 0, None)]
    )


def test_kmeans_assigns_ties_to_first_centroid_and_leaves_empty_cluster_unchanged(
    spark,
):
    points_df = make_df(
        spark,
        [(0.0, 0.0, 3), (4.0, 0.0, 1), (-1e-7, 50.0, 1)],
        "x double, y double, weight long",
    )
    clusters = weighted_kmeans(
        points_df, [(1.0, 1.0), (1.0, 1.0), (-1e-7, 40.0)], steps=1
    )
    assert clusters == [
        Cluster(1.0, 0.0, 2, 4),
        Cluster(1.0, 1.0, 0, 0),
        Cluster(-1e-7, 50.0, 1, 1),
    ]


def test_heavy_hitters_stay_within_tolerance_when_sketch_overflows(spark):
    df = spark.range(60_000).selectExpr(
        "'all' AS key", "string(if(id % 3 = 0, -(id % 5) - 1, id)) AS value"
    )
    heavy_hitters = find_heavy_hitters(
        df, "key", "value", share=0.04, tolerance=0.02
    ).collect()
    assert sorted(row["value"] for row in heavy_hitters) == [
        "-1",
        "-2",
        "-3",
        "-4",
        "-5",
    ]
    assert all(
        row["total"] == 60_000 and abs(row["estimate"] - 4000) <= 600
        for row in heavy_hitters
    )


@pytest.mark.parametrize(
    ("min_count", "min_share"),
    [(3, Fraction(0)), (1, Fraction(1, 10)), (500, Fraction(0))],
)
def test_finds_frequent_itemsets_of_every_size(spark, min_count, min_share):
    rng = random.Random(7)
    baskets = [sorted(rng.sample("abcdefg", rng.randint(1, 6))) for _ in range(70)]
    support = Counter(
        itemset
        for items in baskets
        for size in range(2, 7)
        for itemset in itertools.combinations(items, size)
    )
    result_df = find_frequent_itemsets(
        make_df(spark, [(items,) for items in baskets], "items array<string>"),
        min_count,
        min_share,
    )
    min_support = max(min_count, min_share * len(baskets))
    assert_same_rows(
        result_df,
        [
            (list(itemset), count)
            for itemset, count in support.items()
            if count >= min_support
        ],
    )
