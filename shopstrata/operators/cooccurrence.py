"""Exact top-N co-occurring items (partners) per item, ranked by the number of shared baskets.

Pairs are enumerated only for baskets of bounded size, which takes linear time. Larger baskets are
never exploded into pairs but are still fully counted. Items in the same set of large baskets have
identical overlaps, so they form an equivalence class, identified by its smallest item. Class overlaps
are counted within tasks, which emit only each class's top partners and the pairs that also co-occur
in a small basket.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    lit,
    pmod,
    sort_array,
    to_json,
)

from shopstrata.operators.frames import union_all
from shopstrata.operators.joins import lookup
from shopstrata.operators.summaries import top_n_per_group
from shopstrata.operators.tasks import map_groups
from shopstrata.sources.scratch import materialize, materialize_with_metric

MAX_PAIRED_ROWS = 64
# Each task compares two tiles of classes, each with about this many (class, large basket) rows.
TILE_ROWS = 500_000
# An item in more large baskets than this gets a singleton class, which bounds the size of the class key.
_MAX_CLASS_BASKETS = 256


def find_top_cooccurrences(
    basket_items: DataFrame,
    limit: int,
    max_paired_rows: int = MAX_PAIRED_ROWS,
    only: DataFrame | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find up to ``limit`` partners for each item in ``basket_items`` (``basket``, ``item``; duplicates allowed).

    Returns ``item``, ``partner``, ``shared`` (baskets containing both), ``baskets`` (baskets containing
    the item) and a 1-based ``rank``, ordered by ``shared`` descending, then ``partner`` ascending. If
    ``only`` is given, partners are computed only for the values in its ``item`` column.
    """
    basket_items = basket_items.select("basket", "item").dropna()
    large_baskets = (
        basket_items.groupBy("basket")
        .count()
        .filter(col("count") > max_paired_rows)
        .select("basket")
    )
    large_baskets, large_count = materialize_with_metric(
        large_baskets, "large-baskets", F.count("*")
    )
    if not large_count:
        pairs = _count_pairs(basket_items, only)
    else:
        large_basket_items = materialize(
            basket_items.join(large_baskets, "basket").distinct(), "large-basket-items"
        )
        small_basket_pairs = _count_pairs(
            basket_items.join(large_baskets, "basket", "left_anti"), only
        )
        pairs = _add_large_baskets(
            small_basket_pairs, large_basket_items, limit, only, tile_rows
        )

    # An item's self-pair holds its basket count. Rank it first so that the top-N filter retains it.
    is_partner = col("item") != col("partner")
    top_pairs = top_n_per_group(
        pairs, ["item"], [is_partner, desc("shared"), "partner"], limit + 1, "rank"
    )
    with_basket_counts = top_pairs.withColumn(
        "baskets", F.max("shared").over(Window.partitionBy("item"))
    )
    return with_basket_counts.filter(is_partner).withColumn("rank", col("rank") - 1)


def _filter_items(rows: DataFrame, only: DataFrame | None) -> DataFrame:
    return rows if only is None else rows.join(only, "item", "left_semi")


def _count_pairs(basket_items: DataFrame, only: DataFrame | None) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(collect_set("item").alias("items"))
    items = _filter_items(baskets.select(explode("items").alias("item"), "items"), only)
    pairs = items.select("item", explode("items").alias("partner"))
    return pairs.groupBy("item", "partner").agg(F.count("*").alias("shared"))


def _add_large_baskets(
    small_basket_pairs: DataFrame,
    large_basket_items: DataFrame,
    limit: int,
    only: DataFrame | None,
    tile_rows: int,
) -> DataFrame:
    """Add large-basket counts for every pair that could rank in an item's top ``limit``."""
    classes = materialize(
        _assign_equivalence_classes(large_basket_items), "item-classes"
    )
    query_classes = _filter_items(classes, only)
    partner_classes = classes.toDF("partner", "other")
    pairs_with_classes = lookup(
        lookup(small_basket_pairs, classes, "item"), partner_classes, "partner"
    )
    pairs_with_classes = materialize(pairs_with_classes, "classed-pairs")
    # Use limit + 1 because the results may include the item itself.
    overlaps = _compute_class_overlaps(
        large_basket_items,
        classes,
        query_classes,
        pairs_with_classes.select("class", "other"),
        limit + 1,
        tile_rows,
    )

    # Ties are broken by smallest ID, so the top items are among the lowest IDs of the top classes.
    top_classes = top_n_per_group(
        overlaps, ["class"], [desc("overlap"), "other"], limit + 1, "rank"
    )
    first_items = top_n_per_group(
        partner_classes, ["other"], ["partner"], limit + 1, "rank"
    ).drop("rank")
    top_partners = lookup(top_classes, first_items, "other")
    top_partners = top_n_per_group(
        top_partners, ["class"], [desc("overlap"), "partner"], limit + 1, "rank"
    )
    self_overlaps = lookup(query_classes, overlaps.filter("class = other"), "class")
    candidates = [
        small_basket_pairs.withColumn("overlap", lit(0)),
        pairs_with_classes.join(overlaps, ["class", "other"]).select(
            "item", "partner", "shared", "overlap"
        ),
        lookup(query_classes, top_partners, "class").selectExpr(
            "item", "partner", "0 AS shared", "overlap"
        ),
        self_overlaps.selectExpr("item", "item AS partner", "0 AS shared", "overlap"),
    ]
    shared_count = F.max("shared") + F.max("overlap")
    return (
        union_all(candidates)
        .groupBy("item", "partner")
        .agg(shared_count.alias("shared"))
    )


def _assign_equivalence_classes(large_basket_items: DataFrame) -> DataFrame:
    """Map each ``item`` to its ``class``: the smallest item that occurs in exactly the same large baskets."""
    item_counts = large_basket_items.groupBy("item").count()
    eligible_items = lookup(
        large_basket_items,
        item_counts.filter(col("count") <= _MAX_CLASS_BASKETS).select("item"),
        "item",
    )
    class_keys = eligible_items.groupBy("item").agg(
        to_json(sort_array(collect_list("basket"))).alias("baskets")
    )
    classes = lookup(
        class_keys,
        class_keys.groupBy("baskets").agg(F.min("item").alias("class")),
        "baskets",
    )
    return item_counts.join(classes, "item", "left").select(
        "item", coalesce("class", "item").alias("class")
    )


def _compute_class_overlaps(
    large_basket_items: DataFrame,
    classes: DataFrame,
    query_classes: DataFrame,
    required_pairs: DataFrame,
    limit: int,
    tile_rows: int,
) -> DataFrame:
    """Compute each query class's ``overlap`` with itself, its top ``other`` classes and those in ``required_pairs``."""
    query_flags = query_classes.select("class", lit(True).alias("asks")).distinct()
    representatives = classes.filter("item = class").join(query_flags, "class", "left")
    class_baskets, row_count = materialize_with_metric(
        lookup(large_basket_items, representatives, "item"),
        "class-baskets",
        F.count("*"),
    )
    num_tiles = math.ceil(row_count / tile_rows)

    def hash_to_tile(class_col: str) -> Column:
        return pmod(F.hash(class_col), lit(num_tiles))

    # Replicate each (class, basket) row only to the tiles that contain a class from the same basket.
    replicated = lookup(
        class_baskets,
        class_baskets.select("basket", hash_to_tile("class").alias("met")),
        "basket",
    )
    inputs = [
        replicated.filter("asks").select(
            "basket",
            "class",
            (hash_to_tile("class") * num_tiles + col("met")).alias("task"),
        ),
        replicated.select(
            "basket",
            col("class").alias("other"),
            (col("met") * num_tiles + hash_to_tile("class")).alias("task"),
        ),
        required_pairs.distinct().withColumn(
            "task", hash_to_tile("class") * num_tiles + hash_to_tile("other")
        ),
    ]
    task_rows = (
        inputs[0]
        .unionByName(inputs[1], allowMissingColumns=True)
        .unionByName(inputs[2], allowMissingColumns=True)
    )
    schema = f"{task_rows.select('class', 'other').schema.toDDL()}, overlap long"
    return materialize(
        map_groups(
            task_rows, "task", num_tiles**2, partial(_count_overlaps, limit), schema
        ),
        "overlaps",
    )


def _count_overlaps(limit: int, rows: pa.Table) -> pa.Table:
    """Count overlaps one class at a time, so a task holds only one class's full partner counts in memory."""
    other_ids = sorted(rows["other"].drop_null().unique().to_pylist())
    index_by_id = {other_id: index for index, other_id in enumerate(other_ids)}
    baskets_by_class = defaultdict(list)
    indices_by_basket = defaultdict(list)
    required_indices = defaultdict(list)
    for basket, class_id, other_id in zip(
        *rows.select(["basket", "class", "other"]).to_pydict().values()
    ):
        if other_id is None:
            baskets_by_class[class_id].append(basket)
        else:
            (
                indices_by_basket[basket]
                if class_id is None
                else required_indices[class_id]
            ).append(index_by_id[other_id])

    basket_arrays = {
        basket: np.array(indices, np.int32)
        for basket, indices in indices_by_basket.items()
    }
    overlaps = []
    for class_id, baskets in baskets_by_class.items():
        partner_indices, counts = np.unique(
            np.concatenate([basket_arrays[basket] for basket in baskets]),
            return_counts=True,
        )
        keep_mask = np.isin(
            partner_indices,
            [index_by_id.get(class_id, -1), *required_indices[class_id]],
        )
        keep_mask[np.argsort(-counts, kind="stable")[:limit]] = True
        overlaps += [
            (class_id, other_ids[index], count)
            for index, count in zip(partner_indices[keep_mask], counts[keep_mask])
        ]
    schema = rows.select(["class", "other"]).schema.append(
        pa.field("overlap", pa.int64())
    )
    return (
        pa.table(list(zip(*overlaps)), schema=schema)
        if overlaps
        else schema.empty_table()
    )
