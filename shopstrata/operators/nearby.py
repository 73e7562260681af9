"""Exact geospatial radius aggregation and nearest-neighbour search without a cross join.

Sites are aggregated into a hierarchical grid index, which each location traverses with one join per
level. Cells fully inside the radius are counted as a whole, cells that cannot affect either result
are pruned, and only the rest are expanded. In dense regions, cost scales with perimeter, not area.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from shopstrata.functions.geo import chord_to_km, km_to_chord, unit_vector
from shopstrata.sources.scratch import broadcast_if_small, materialize_with_metric

LEAF_SITES = 32

_AXES = ("x", "y", "z")
_AXIS_BITS_PER_LEVEL = 2
# The finest cells are about 12 metres wide; the next level holds individual sites.
_TREE_DEPTH = 10
_SITE_LEVEL = _TREE_DEPTH + 1
_BITS_PER_AXIS = _AXIS_BITS_PER_LEVEL * _TREE_DEPTH


def compute_site_proximity(
    locations: DataFrame,
    sites: DataFrame,
    key: str,
    radius_km: float,
    leaf_sites: int = LEAF_SITES,
) -> DataFrame:
    """Compute each location's total site weight within ``radius_km`` and distance to the nearest site at any range.

    ``locations`` has a unique ``key``, ``lat`` and ``lng``; its other columns are preserved. ``sites`` has
    ``lat``, ``lng`` and ``weight``. If ``sites`` is empty, ``weight_within`` is 0 and ``nearest_km`` is null.
    """
    max_dense_level = F.max(when(col("sites") > leaf_sites, col("level")))
    level_sizes = array(
        *[count_if(col("level") == level) for level in range(_SITE_LEVEL + 1)]
    )
    tree, (last_dense_level, level_sizes) = materialize_with_metric(
        _build_spatial_index(sites), "site-tree", struct(max_dense_level, level_sizes)
    )
    depth = min((last_dense_level or 0) + 1, _TREE_DEPTH)

    passthrough_columns = [
        name for name in locations.columns if name not in ("lat", "lng")
    ]
    radius_sq = km_to_chord(radius_km) ** 2
    initial_state = {
        "weight": lit(0),
        "near": lit(None).cast("double"),
        "far": lit(None).cast("double"),
    }
    candidates = locations.withColumns(unit_vector(col("lat"), col("lng"))).select(
        *passthrough_columns, *_AXES
    )
    # The joins fan out, so set an explicit partition count to stop small input partitions from being coalesced.
    num_partitions = int(
        locations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    candidates = candidates.repartition(num_partitions, key).withColumns(
        {"open": _cell_id(0), **initial_state}
    )
    for parent_level, level in enumerate([*range(1, depth + 1), _SITE_LEVEL]):
        children = tree.filter(col("level") == level).withColumn(
            "open", _cell_id(parent_level, "low_")
        )
        # Coarse levels, where all locations share a few join keys, are always small enough to broadcast.
        candidates = _descend(
            candidates, broadcast_if_small(children, level_sizes[level]), key, radius_sq
        )

    return candidates.groupBy(*passthrough_columns).agg(
        F.sum(when(col("far") <= radius_sq, col("weight")).otherwise(0)).alias(
            "weight_within"
        ),
        chord_to_km(sqrt(F.min("far"))).alias("nearest_km"),
    )


def _cell_id(level: int | str, prefix: str = "") -> Column:
    """Return the ID of the cell containing a point. ``level`` is a constant or a column name."""
    finest_indices = [
        f"least(floor(({prefix}{axis} + 1) * {2 ** (_BITS_PER_AXIS - 1)}), {2**_BITS_PER_AXIS - 1})"
        for axis in _AXES
    ]
    level_indices = [
        f"shiftright({index}, {_BITS_PER_AXIS} - {level} * {_AXIS_BITS_PER_LEVEL})"
        for index in finest_indices
    ]
    return expr(
        " + ".join(
            f"shiftleft({index}, {position * _BITS_PER_AXIS})"
            for position, index in enumerate(level_indices)
        )
    )


def _build_spatial_index(sites: DataFrame) -> DataFrame:
    """Return the non-empty cells at every level, with the total weight and bounding box of their sites."""
    points = sites.withColumns(unit_vector(col("lat"), col("lng")))
    points = points.groupBy(*_AXES).agg(F.sum("weight").alias("weight"))
    points_by_level = points.withColumn(
        "level", explode(sequence(lit(1), lit(_SITE_LEVEL)))
    )
    is_site = col("level") == _SITE_LEVEL
    node_keys = [
        when(~is_site, _cell_id("level")).alias("cell"),
        when(is_site, struct(*_AXES)).alias("site"),
    ]
    nodes = points_by_level.groupBy("level", *node_keys).agg(
        count("*").alias("sites"),
        F.sum("weight").alias("cell_weight"),
        *[F.min(axis).alias(f"low_{axis}") for axis in _AXES],
        *[F.max(axis).alias(f"high_{axis}") for axis in _AXES],
    )
    return nodes.drop("cell", "site")


def _descend(
    candidates: DataFrame, children: DataFrame, key: str, radius_sq: float
) -> DataFrame:
    """Expand each open cell into its children and prune them; ``near`` and ``far`` bound their squared distances."""
    min_deltas = [
        f"greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0D)" for axis in _AXES
    ]
    max_deltas = [
        f"greatest({axis} - low_{axis}, high_{axis} - {axis})" for axis in _AXES
    ]
    min_dist_sq, max_dist_sq = (
        expr(" + ".join(f"{delta} * {delta}" for delta in deltas))
        for deltas in (min_deltas, max_deltas)
    )

    has_child = col("cell_weight").isNotNull()
    child_columns = {
        "near": min_dist_sq,
        "far": max_dist_sq,
        "weight": col("cell_weight"),
    }
    # Resolved rows have null join keys, which would all go to one task. Salt them with values that match no cell.
    salted_key = coalesce("open", bitwise_not(shiftrightunsigned(xxhash64(key), 1)))
    cells = candidates.withColumn("open", salted_key).join(children, "open", "left")
    cells = cells.withColumns(
        {
            name: when(has_child, value).otherwise(col(name))
            for name, value in child_columns.items()
        }
    )
    cells = cells.withColumn("open", when(has_child, _cell_id("level", "low_"))).select(
        *candidates.columns
    )
    cells = cells.withColumn("best", F.min("far").over(Window.partitionBy(key)))

    may_be_nearest = col("near") <= col("best")
    relevant_cells = cells.filter(
        (col("near") <= radius_sq) | may_be_nearest | col("best").isNull()
    )
    needs_expansion = (col("near") < col("far")) & (
        may_be_nearest | (col("far") > radius_sq)
    )
    return relevant_cells.withColumn("open", when(needs_expansion, col("open"))).drop(
        "best"
    )
