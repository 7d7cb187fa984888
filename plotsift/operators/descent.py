"""Computes clipped views of oversized geometries only in the cells occupied by another layer.

The occupied cells and their ancestors form a tree, stored as a table. An oversized geometry starts in its top-level
cells and descends the tree with one join per level: cells without occupied descendants are pruned, and the rest pass
a further clipped view to their occupied children. A geometry therefore costs one row per level for each occupied cell
it overlaps, regardless of how much empty area it covers, and the tree is never collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotsift.functions import geometry as geo
from plotsift.operators.cells import (
    GROWTH_FACTOR,
    GROWTH_BITS,
    HAS_SHAPE,
    CELL_ID_EXPR,
    TOP_LEVEL,
    Grid,
)
from plotsift.operators.rows import union_all
from plotsift.workspace import map_concurrently, snapshot, get_sort_partition_count

_CELL_COLUMNS = ["_level", "_x", "_y"]
_LOW_BITS = GROWTH_FACTOR - 1


def occupied_cells(df: DataFrame, grid: Grid) -> DataFrame:
    """Return ``_level``, ``_x`` and ``_y`` of the cells where a grid layer's rows can match a larger geometry."""
    return (
        df.filter(f"_flags & {TOP_LEVEL} > 0 AND {HAS_SHAPE}")
        .selectExpr(*grid.position)
        .distinct()
    )


def pack_occupied_cells(occupied: DataFrame) -> Column:
    """Pack occupied cells into one sorted binary value that tasks can search. It must be small enough to broadcast."""
    hex_fields = ", ".join(
        f"lpad(hex(bigint(cell.{name})), 16, '0')" for name in _CELL_COLUMNS
    )
    sorted_cells = f"sort_array(collect_list(struct({', '.join(_CELL_COLUMNS)})))"
    return occupied.selectExpr(
        f"unhex(array_join(transform({sorted_cells}, cell -> concat({hex_fields})), ''))"
    ).scalar()


def expand_to_occupied_cells(
    oversized_df: DataFrame, grid: Grid, top_level: int, occupied: DataFrame
) -> DataFrame:
    """Expand the top-level rows of oversized geometries, at levels up to ``top_level``, to the ``occupied`` cells."""
    input_dfs = [
        _ancestor_cells(occupied, top_level),
        oversized_df.selectExpr("*", *grid.position),
    ]
    tree, roots = map_concurrently(oversized_df.sparkSession, snapshot, input_dfs)
    output_cols = [f"`{name}`" for name in oversized_df.columns]
    in_bbox = " AND ".join(
        f"_{axis} BETWEEN {grid.index(axis, 'min')} AND {grid.index(axis, 'max')}"
        for axis in "xy"
    )
    view = F.expr(
        f"geo_cell_view(_wkb, _x, _y, {float(grid.cell_size)!r}D * pow({GROWTH_FACTOR}, _level), {grid.reach!r}D)"
    )

    column_has_branches = (
        f"(_branches >> {GROWTH_FACTOR} * x) & {(1 << GROWTH_FACTOR) - 1} > 0"
    )
    child_columns = F.expr(
        f"explode(filter(sequence(0, {_LOW_BITS}), x -> {column_has_branches}))"
    )
    indices_in_column = (
        f"sequence({GROWTH_FACTOR} * _column, {GROWTH_FACTOR} * _column + {_LOW_BITS})"
    )
    child_indices = F.expr(
        f"explode(filter({indices_in_column}, place -> bit_get(_branches, place) = 1))"
    )

    frontier = roots.rows.limit(0)
    frontier_bytes = 0.0
    views = [frontier]
    for level in range(top_level, 0, -1):
        parents = frontier.unionByName(roots.rows.filter(f"_level = {level}")).join(
            tree.lookup, _CELL_COLUMNS
        )
        # Repartition because clipping dominates the cost and one geometry may account for most rows. Views are large,
        # so shuffle one copy per grid column of children instead of one per child.
        num_partitions = get_sort_partition_count(
            oversized_df.sparkSession, GROWTH_FACTOR**2 * (frontier_bytes + roots.bytes)
        )
        repartitioned = parents.withColumn("_column", child_columns).repartition(
            num_partitions, "_x", "_y", "_column", "_area"
        )
        children = repartitioned.withColumn("_place", child_indices).selectExpr(
            *output_cols,
            "_level - 1 AS _level",
            f"(_x << {GROWTH_BITS}) + (_place >> {GROWTH_BITS}) AS _x",
            f"(_y << {GROWTH_BITS}) + (_place & {_LOW_BITS}) AS _y",
            "bit_get(_occupied, _place) = 1 AS _wanted",
        )
        clipped = children.filter(in_bbox).withColumn("_wkb", geo.evaluate_once(view))
        child_views = snapshot(clipped.filter("_wkb IS NOT NULL"), count_if="_wanted")
        frontier = child_views.rows.drop("_wanted")
        frontier_bytes = child_views.bytes
        if child_views.count:
            views.append(child_views.rows.filter("_wanted"))
    keyed_views = union_all(views).withColumns(
        {"_cell": F.expr(CELL_ID_EXPR), "_flags": F.expr(grid.corner_flags)}
    )
    return keyed_views.selectExpr(*output_cols)


def _ancestor_cells(occupied: DataFrame, top_level: int) -> DataFrame:
    """Return every ancestor of an occupied cell, with two bitmasks over its children.

    ``_occupied`` marks the occupied children. ``_branches`` also marks those with an occupied descendant.
    """
    below_top = occupied.filter(f"_level < {top_level}")
    path_cells = below_top.withColumn(
        "_up", F.expr(f"explode(sequence(0, {top_level - 1} - _level))")
    ).selectExpr(
        "_level + _up AS _level",
        *(f"_{axis} >> least(63, {GROWTH_BITS} * _up) AS _{axis}" for axis in "xy"),
        "_up",
    )
    child_bit = f"1L << int(((_x & {_LOW_BITS}) << {GROWTH_BITS}) + (_y & {_LOW_BITS}))"
    parent_keys = [
        "_level + 1 AS _level",
        *(f"_{axis} >> {GROWTH_BITS} AS _{axis}" for axis in "xy"),
    ]
    return path_cells.groupBy(*map(F.expr, parent_keys)).agg(
        F.expr(f"bit_or({child_bit}) AS _branches"),
        F.expr(f"bit_or(if(_up = 0, {child_bit}, 0L)) AS _occupied"),
    )
