"""Geometry unions and their areas, computed per tile so that no task holds all geometries of a large group.

Groups containing a very large geometry use larger tiles, so that the cost does not scale with its area.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotsift.functions import geometry as geo
from plotsift.operators.grid import coarse, expand_patches, with_splits
from plotsift.operators.groups import dissolve
from plotsift.operators.joins import LEFT, Layer, overlay_pairs
from plotsift.operators.layers import split_polygons, with_geometry
from plotsift.operators.rows import union_all, with_group_totals
from plotsift.workspace import checkpoint

TILE_SIZE = 1024.0
_TILES_ACROSS = 128

# Offset tile boundaries by an irrational distance so that they do not pass through input vertices.
_SEAM_OFFSET = 1 / math.pi

_TILE_COLUMNS = ("_origin_x", "_origin_y", "_size", "tile_x", "tile_y")


def clip_to_tiles(layer: DataFrame, size: float, spread: bool = False) -> DataFrame:
    """Clip each geometry to the square tiles ``tile_x``, ``tile_y``, keeping fragments with positive area.

    ``whole`` is true if the geometry lies entirely within its tile. Use ``spread`` for very large geometries.
    """
    views = _tile_views(
        _with_zero_origin(layer).withColumn("_size", F.lit(float(size))), spread
    )
    fragments = with_geometry(views, _tile_fragment()).filter("geometry.area > 0")
    return fragments.select(*layer.columns, "tile_x", "tile_y", "whole")


def union_area(
    layer: DataFrame, keys: Sequence[str], spread: bool = False
) -> DataFrame:
    """Return ``shape_count`` and ``covered_area`` per key, counting overlaps once. Geometries must have area."""
    return _union_area(
        _with_zero_origin(layer.selectExpr(*keys, "geometry", "1 AS _weight")),
        keys,
        spread,
    )


def cover(
    hosts: Layer,
    others: Layer,
    keys: Sequence[str],
    spread: bool = False,
    weight: str = "1",
) -> DataFrame:
    """Compute the coverage of each host by ``others``, as ``covered_area`` and ``shape_count`` per ``keys``.

    The keys identify a host and may include columns of ``others``. Uncovered hosts are omitted. The tile grid starts
    at the host's corner, so hosts smaller than a tile are never split and their areas are not rounded.
    ``weight`` is a SQL expression for the number of geometries that each row of ``others`` represents.
    """
    clips = _with_corner_origin(
        overlay_pairs(hosts, others, above=0), LEFT, [*keys, f"{weight} AS _weight"]
    )
    return _union_area(clips, keys, spread)


def apply_shape_changes(
    hosts: DataFrame, changes: DataFrame, keys: Sequence[str], size: float = TILE_SIZE
) -> DataFrame:
    """Union each host with its ``added`` changes and subtract its other changes. ``keys`` identify a host.

    The changes are applied per tile, and only the per-tile results are merged.
    """
    # Start the grid well outside the host, so that a small host and its additions fit in a single tile.
    anchored = _with_corner_origin(
        hosts,
        "geometry",
        [*keys, _tile_size_sql(_extent("geometry"), size)],
        margin=size / 8,
    )
    host_views = _tile_views(anchored, spread=True).withColumn("added", F.lit(True))
    host_changes = changes.select(*keys, "added", "geometry").join(
        anchored.drop("geometry"), list(keys)
    )
    tiles = (
        union_all([host_views, _tile_views(host_changes, spread=False)])
        .groupBy(*keys, *_TILE_COLUMNS)
        .agg(
            geo.union_agg(F.expr("if(added, geometry, NULL)")).alias("geometry"),
            geo.union_agg(F.expr("if(added, NULL, geometry)")).alias("removed"),
            F.every("whole").alias("whole"),
        )
    )
    updated = with_geometry(
        tiles, F.coalesce(geo.difference("geometry", "removed"), "geometry")
    )
    parts = with_geometry(updated, _tile_fragment())
    for block_keys in (["tile_x >> 3", "tile_y >> 3"], []):
        merge_aggs = geo.union_agg("geometry").alias("geometry"), F.every(
            "whole"
        ).alias("whole")
        parts = parts.groupBy(*keys, *map(F.expr, block_keys)).agg(*merge_aggs)
    simplified = F.when(F.col("whole"), F.col("geometry")).otherwise(
        geo.simplify("geometry", geo.ROUNDING_TOLERANCE)
    )
    return with_geometry(parts, simplified).drop("whole")


def uncovered_polygons(
    hosts: DataFrame, others: DataFrame, keys: Sequence[str], size: float = TILE_SIZE
) -> DataFrame:
    """Subtract ``others`` from each host and return one row per remaining polygon. ``keys`` identify a host."""
    hosts, others = (
        hosts.select(*keys, "geometry"),
        others.select("geometry").distinct(),
    )
    clips = overlay_pairs(coarse(hosts), coarse(others), above=0)
    host_views, clip_views = (
        _tile_views(
            _with_corner_origin(
                df, host_col, [*keys, _tile_size_sql(_extent(host_col), size)]
            ),
            spread=True,
        )
        for df, host_col in ((hosts, "geometry"), (clips, LEFT))
    )
    tiles = (
        union_all([host_views, clip_views.withColumnRenamed("geometry", "cover")])
        .groupBy(*keys, *_TILE_COLUMNS)
        .agg(
            geo.union_agg("geometry").alias("geometry"),
            geo.union_agg("cover").alias("cover"),
            F.every("whole").alias("whole"),
        )
    )
    uncovered = with_geometry(
        tiles, F.coalesce(geo.difference("geometry", "cover"), "geometry")
    )
    parts = split_polygons(with_geometry(uncovered, _tile_fragment()))

    xmin, ymin, xmax, ymax = _tile_bounds()
    geom = F.col("geometry")
    on_seam = (
        (geom.xmin <= xmin)
        | (geom.ymin <= ymin)
        | (geom.xmax >= xmax)
        | (geom.ymax >= ymax)
    )
    parts = checkpoint(parts.select(*keys, "geometry", on_seam.alias("on_seam")))
    dissolved = dissolve(parts.filter("on_seam").drop("on_seam"), keys)
    simplified = with_geometry(
        dissolved, geo.simplify("geometry", geo.ROUNDING_TOLERANCE)
    )
    return (
        parts.filter("NOT on_seam")
        .select(*keys, "geometry")
        .unionByName(simplified.select(*keys, "geometry"))
    )


def _union_area(layer: DataFrame, keys: Sequence[str], spread: bool) -> DataFrame:
    if spread:
        layer = with_group_totals(
            checkpoint(layer), keys, "geometry", _extent=("max", _extent("geometry"))
        )
    sized = layer.selectExpr(
        "*", _tile_size_sql("_extent" if spread else "0", TILE_SIZE)
    )
    tiles = (
        _tile_views(sized, spread)
        .groupBy(*keys, *_TILE_COLUMNS)
        .agg(
            geo.union_agg("geometry").alias("geometry"),
            F.every("whole").alias("whole"),
            F.expr("sum(if(_first, _weight, 0)) AS shapes"),
        )
    )
    area = geo.area(_tile_fragment())
    return tiles.groupBy(*keys).agg(
        F.sum("shapes").alias("shape_count"), F.sum(area).alias("covered_area")
    )


def _extent(geom_col: str) -> str:
    return f"greatest({geom_col}.xmax - {geom_col}.xmin, {geom_col}.ymax - {geom_col}.ymin)"


def _tile_size_sql(extent: str, min_size: float) -> str:
    return f"greatest({float(min_size)!r}D, {extent} / {_TILES_ACROSS}) AS _size"


def _with_zero_origin(layer: DataFrame) -> DataFrame:
    return layer.selectExpr("*", "0D AS _origin_x", "0D AS _origin_y")


def _with_corner_origin(
    layer: DataFrame, host_col: str, keys: Sequence[str], margin: float = 0.0
) -> DataFrame:
    origin_exprs = (
        f"{host_col}.{axis}min - {margin + _SEAM_OFFSET!r}D AS _origin_{axis}"
        for axis in "xy"
    )
    return layer.selectExpr(*keys, "geometry", *origin_exprs)


def _tile_views(layer: DataFrame, spread: bool) -> DataFrame:
    """Return one row per geometry and tile, with the geometry reduced to a tile-local view.

    ``_first`` marks one row per geometry. To guarantee that row exists, a split with no tiles yields a null view.
    """
    first_tile = {
        axis: f"floor((geometry.{axis}min - _origin_{axis}) / _size)" for axis in "xy"
    }
    fits_tile = " AND ".join(
        f"geometry.{axis}max <= _origin_{axis} + ({first_tile[axis]} + 1) * _size"
        for axis in "xy"
    )
    patches_sql = "geo_tile_patches(geometry.wkb, _share, _origin_x, _origin_y, _size)"
    splits = with_splits(layer, "_size", spread).selectExpr(
        "*", f"{fits_tile} AS whole"
    )
    patches = splits.selectExpr(
        "*", f"posexplode_outer(if(NOT whole, {patches_sql}, NULL)) AS (_index, _patch)"
    )

    passthrough_cols = [
        *(f"`{name}`" for name in layer.columns if name != "geometry"),
        "whole",
    ]
    measures = ", ".join(f"geometry.{name}" for name in geo.MEASURES)
    patches = patches.selectExpr(
        *passthrough_cols,
        *(
            f"coalesce(_patch.{axis}{end}, {first_tile[axis]}) AS _{axis}{end}"
            for axis in "xy"
            for end in "01"
        ),
        f"struct(if(whole, geometry.wkb, _patch.view) AS wkb, {measures}) AS geometry",
        "bit_count(_share) = 1 AND coalesce(_index, 0) = 0 AS _first",
    )
    return expand_patches(patches).selectExpr(
        *passthrough_cols,
        "geometry",
        "_x AS tile_x",
        "_y AS tile_y",
        "_first AND _x = _x0 AND _y = _y0 AS _first",
    )


def _tile_bounds() -> list[Column]:
    return [
        F.expr(f"_origin_{axis} + (tile_{axis} + {end}) * _size")
        for end in (0, 1)
        for axis in "xy"
    ]


def _tile_fragment() -> Column:
    clipped = geo.extract_polygons(
        geo.intersection("geometry", geo.box(*_tile_bounds()))
    )
    return F.when(F.col("whole"), F.col("geometry")).otherwise(clipped)
