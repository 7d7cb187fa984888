"""Exact k-nearest-neighbour search with no maximum radius.

A single distance join resolves the query shapes with enough nearby targets, which in built-up areas is nearly
all of them. The rest traverse a pyramid of grid squares that store their targets' count and bounds. At each level a
query prunes the squares that cannot contain one of its nearest neighbours, so a shape far from a city is compared
only with the city's near edge. Each square's row lists its children, which are pruned as soon as the query is joined
to that row, so only the few remaining candidates are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotsift.functions import geometry as geo
from plotsift.operators.bloom import apply_bloom_filter
from plotsift.operators.grid import CELL_SIZE, on_grid
from plotsift.operators.joins import distance_join
from plotsift.operators.layers import filter_non_empty
from plotsift.operators.rows import first_per_key
from plotsift.workspace import (
    Snapshot,
    checkpoint,
    map_concurrently,
    build_row_size_sql,
    snapshot,
)

INITIAL_SEARCH_RADIUS = 32.0

_MIN_SQUARE_SIZE = 64.0
_LEVEL_BITS = 3


def nearest_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], right_id: str, k: int
) -> DataFrame:
    """Return the ``k`` nearest right shapes per left shape, as ``keys``, ``place``, ``right_id``, ``distance``.

    Ties are broken by the smaller id. Null and empty shapes never match.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("distance", right_id))
    candidates = _nearest_candidates(left, right, keys, right_id, k, tie=0.0)
    return candidates.select(*keys, rank.alias("place"), right_id, "distance").filter(
        F.col("place") <= k
    )


def nearest_one(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    right_id: str,
    tie: float,
    max_distance: float | None = None,
) -> DataFrame:
    """Return each left shape's nearest right shape within ``max_distance``, as ``keys``, ``right_id``, ``distance``.

    Shapes at most ``tie`` further away than the nearest count as tied, and ties are broken by the smallest id.
    """
    if max_distance is None:
        candidates = _nearest_candidates(left, right, keys, right_id, 1, tie)
    else:
        pairs = _pairs_within_distance(
            left.select(*keys, "geometry"),
            _limit_duplicate_shapes(right, right_id, 1),
            max_distance,
        )
        candidates = _filter_nearest(pairs, keys, right_id, 1, tie)
    return first_per_key(candidates.drop("needed"), keys, [right_id])


def _nearest_candidates(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    right_id: str,
    k: int,
    tie: float,
) -> DataFrame:
    layers = [
        filter_non_empty(left).select(*keys, "geometry"),
        _limit_duplicate_shapes(right, right_id, k),
    ]
    queries, targets = map_concurrently(left.sparkSession, snapshot, layers)
    effective_k = max(1, min(k, targets.count))
    nearby = _filter_nearest(
        _pairs_within_distance(targets.rows, queries.rows, INITIAL_SEARCH_RADIUS),
        keys,
        right_id,
        effective_k,
        tie,
    )
    resolved = checkpoint(nearby.filter(F.col("needed") <= INITIAL_SEARCH_RADIUS))
    unresolved = snapshot(queries.rows.join(resolved, list(keys), "left_anti"))
    if not unresolved.count or not targets.count:
        return resolved
    pairs = find_distant_candidates(
        unresolved.rows, targets.rows, keys, effective_k, tie
    )
    distances = pairs.withColumn("distance", geo.distance("geometry", "target"))
    return resolved.unionByName(
        _filter_nearest(distances, keys, right_id, effective_k, tie)
    )


def find_distant_candidates(
    queries: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    k: int,
    tie: float = 0.0,
) -> DataFrame:
    """Pair each query row with every ``target`` that may be among its ``k`` nearest. Needs at least ``k`` targets."""
    x0, x1, y0, y1 = targets.selectExpr(
        *(f"{agg}(geometry.{a}min)" for a in "xy" for agg in ("min", "max"))
    ).first()
    num_levels = max(
        1,
        math.ceil(
            int(max(x1 - x0, y1 - y0) / _MIN_SQUARE_SIZE).bit_length() / _LEVEL_BITS
        ),
    )
    coords = {
        f"_{a}": F.floor((F.col(f"target.{a}min") - origin) / _MIN_SQUARE_SIZE)
        for a, origin in zip("xy", (x0, y0))
    }
    indexed_targets = targets.withColumnRenamed("geometry", "target").withColumns(
        coords
    )

    tolerance = f"{tie + geo.ROUNDING_TOLERANCE!r}D"
    children_sql = f"inline(geo_near_squares(_box, _children, {k}L, _bound, {tolerance})) AS (_x, _y, _count, _least, _most)"
    window = Window.partitionBy(*keys)
    bbox = F.array(*(f"geometry.{bound}" for bound in geo.BOUNDS)).alias("_box")
    frontier = queries.select(
        *keys,
        bbox,
        F.lit(math.inf).alias("_bound"),
        F.expr("0L AS _x"),
        F.expr("0L AS _y"),
    )
    for squares in reversed(_build_pyramid(indexed_targets, num_levels, k)):
        children = frontier.join(squares.lookup, ["_x", "_y"]).selectExpr(
            *keys, "_box", "_bound", children_sql
        )
        children = children.withColumn(
            "_sure", F.sum("_count").over(window.orderBy("_most"))
        )
        upper_bound = F.min(F.when(F.col("_sure") >= k, F.col("_most"))).over(window)
        candidates = children.withColumn(
            "_bound", F.least("_bound", upper_bound)
        ).filter(f"_least <= _bound + {tolerance}")
        frontier = candidates.select(frontier.columns)
    leaf_squares = snapshot(frontier.drop("_box", "_bound"))
    nearby = apply_bloom_filter(indexed_targets, leaf_squares, ["_x", "_y"])
    return (
        leaf_squares.rows.join(queries, list(keys))
        .join(nearby, ["_x", "_y"])
        .drop("_x", "_y")
    )


def _build_pyramid(
    indexed_targets: DataFrame, num_levels: int, k: int
) -> list[Snapshot]:
    """Build the levels bottom-up: each square ``_x``, ``_y`` with its ``_children`` in ``geo_near_squares`` format.

    A square's bounding box gives a lower bound on the distance to its targets. Its *witness*, a small box with a
    known target count, gives an upper bound on the distance needed to find that many.
    """
    bounds = [F.expr(f"{bound[1:]}({bound}) AS {bound}") for bound in geo.BOUNDS]
    default_witness = F.struct("count", *geo.BOUNDS)
    squares = (
        indexed_targets.select("_x", "_y", "target.*")
        .groupBy("_x", "_y")
        .agg(F.count("*").alias("count"), *bounds)
    )
    squares = squares.withColumn("witness", default_witness)

    fields = [
        "_x",
        "_y",
        *geo.BOUNDS,
        *(f"witness.{name}" for name in ("count", *geo.BOUNDS)),
    ]
    mask = (1 << _LEVEL_BITS) - 1
    child_columns = {
        "child": F.array(*fields),
        "off_centre": F.expr(
            " + ".join(f"abs(2 * (_{a} & {mask}) - {mask})" for a in "xy")
        ),
        **{f"_{a}": F.shiftright(f"_{a}", _LEVEL_BITS) for a in "xy"},
    }
    agg_exprs = [
        F.expr("flatten(collect_list(child)) AS _children"),
        F.expr(
            f"min_by(witness, off_centre) FILTER (WHERE witness.count >= {k}) AS witness"
        ),
        F.expr("sum(count) AS count"),
    ]
    pyramid = []
    for _ in range(num_levels):
        parents = (
            squares.withColumns(child_columns)
            .groupBy("_x", "_y")
            .agg(*agg_exprs, *bounds)
        )
        size = f"{build_row_size_sql(parents.drop('_children'))} + 24D + 8.125D * array_size(_children)"
        pyramid.append(
            snapshot(
                parents.withColumn("witness", F.coalesce("witness", default_witness)),
                size=size,
            )
        )
        squares = pyramid[-1].rows
    return [
        replace(level, rows=level.rows.select("_x", "_y", "_children"))
        for level in pyramid
    ]


def _limit_duplicate_shapes(right: DataFrame, right_id: str, k: int) -> DataFrame:
    """Keep the first ``k`` duplicates of each shape. Ties are broken by the smaller id, so no others can be chosen."""
    row_number = F.row_number().over(
        Window.partitionBy("geometry.wkb").orderBy(right_id)
    )
    ranked = filter_non_empty(right).select(
        right_id, "geometry", row_number.alias("_copy")
    )
    return ranked.filter(F.col("_copy") <= k).drop("_copy")


def _pairs_within_distance(
    large_df: DataFrame, small_df: DataFrame, radius: float
) -> DataFrame:
    return distance_join(
        large_df,
        on_grid(small_df, CELL_SIZE + 2 * radius, radius + geo.ROUNDING_TOLERANCE),
        radius,
    )


def _filter_nearest(
    pairs: DataFrame, keys: Sequence[str], right_id: str, k: int, tie: float
) -> DataFrame:
    """Keep pairs within ``needed``, the k-th smallest distance plus ``tie``. Drop keys with fewer than ``k`` pairs."""
    by_distance = Window.partitionBy(*keys).orderBy("distance")
    full_window = by_distance.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cutoff = (F.nth_value("distance", k).over(full_window) + tie).alias("needed")
    return pairs.select(*keys, right_id, "distance", cutoff).filter(
        "distance <= needed"
    )
