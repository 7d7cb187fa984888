"""Subdivide each project's vacant land into house lots to estimate its future connections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotsift.functions import geometry as geo
from plotsift.functions.formats import coordinates_to_wkb
from plotsift.operators.grid import coarse, on_grid
from plotsift.operators.joins import LEFT, RIGHT, overlay_pairs
from plotsift.operators.layers import (
    distinct_features,
    filter_min_area,
    flatten,
    split_polygons,
    with_geometry,
)
from plotsift.operators.rows import last_per_key, with_group_totals
from plotsift.plans.pieces import PROJECT_PIECE_KEY, vacant_project_pieces
from plotsift.plans.staging import refused_zones
from plotsift.rules import MIN_AREA
from plotsift.sources.inputs import Inputs
from plotsift.workspace import checkpoint, get_parallelism

_PLOT_KEY = (*PROJECT_PIECE_KEY, "plot_no")


def resolve_overlaps(grounds: DataFrame) -> DataFrame:
    """Assign each overlap between a project's building grounds to the largest of them, to avoid double counting."""
    grounds = checkpoint(
        distinct_features(
            grounds.select(*PROJECT_PIECE_KEY, "geometry"), ["project_id"]
        )
    )
    grounds_grid = on_grid(
        grounds.select("project_id", "shape_key", "geometry")
    ).stored()
    other_has_priority = f"project_id = other_project_id AND ({LEFT}.area, shape_key) < ({RIGHT}.area, other_shape_key)"
    overlaps = overlay_pairs(
        grounds_grid, grounds_grid.prefixed("other_"), above=0
    ).filter(other_has_priority)
    merged_overlaps = overlaps.groupBy("project_id", "shape_key").agg(
        geo.union_agg("geometry").alias("taken")
    )
    remaining_geometry = F.coalesce(geo.difference("geometry", "taken"), "geometry")
    grounds_with_overlaps = grounds.join(
        merged_overlaps, ["project_id", "shape_key"], "left"
    )
    return with_geometry(grounds_with_overlaps, remaining_geometry).select(
        *PROJECT_PIECE_KEY, "geometry"
    )


def _with_bounding_rectangle(plots: DataFrame) -> DataFrame:
    """Add each plot's oriented bounding box: corner ``origin``, short side ``across`` and long side ``along``."""
    with_bbox = plots.withColumn(
        "frame", geo.evaluate_once(geo.oriented_box("geometry"))
    )
    with_corners = with_bbox.withColumn(
        "corners", geo.evaluate_once(geo.coordinates("frame")[0][0])
    )
    offsets = "transform(array(corners[1], corners[3]), p -> zip_with(p, corners[0], (a, b) -> a - b))"
    sides = f"sort_array(transform({offsets}, d -> struct(hypot(d[0], d[1]) AS length, d[0] AS x, d[1] AS y)))"
    origin = "struct(corners[0][0] AS x, corners[0][1] AS y) AS origin"
    return with_corners.selectExpr(
        *plots.columns, origin, f"{sides}[0] AS across", f"{sides}[1] AS along"
    )


def _generate_slots(
    plots_with_bbox: DataFrame, min_area: float, depth: float
) -> DataFrame:
    """Explode each plot into one record per candidate ``layout`` and slot (``row_no``, ``lot_no``).

    Repartitioning by row of lots distributes a single plot across tasks.
    """
    row_counts = [
        f"greatest(1, {round_fn}(across.length / {depth}))"
        for round_fn in ("floor", "ceil")
    ]
    layout_sizes = [
        ("1L", "1L"),
        *(
            (n, f"greatest(1, ceil(geometry.area / {n} / {min_area}) - 1)")
            for n in row_counts
        ),
    ]
    layouts = ", ".join(
        f"struct({row_count} AS row_count, {lots_per_row} AS per_row)"
        for row_count, lots_per_row in layout_sizes
    )
    return (
        plots_with_bbox.withColumn(
            "layout", F.expr(f"explode(array_distinct(array({layouts})))")
        )
        .withColumn("row_no", F.expr("explode(sequence(1, layout.row_count))"))
        .repartition(
            get_parallelism(plots_with_bbox.sparkSession),
            *_PLOT_KEY,
            "layout",
            "row_no",
        )
        .withColumn("lot_no", F.expr("explode(sequence(1, layout.per_row))"))
    )


def _slot_shape() -> Column:
    """Build a slot's rectangle within its plot's oriented bounding box."""

    def corner_expr(row_offset: int, lot_offset: int) -> str:
        across_fraction = f"(row_no - 1 + {row_offset}) / layout.row_count"
        along_fraction = f"(lot_no - 1 + {lot_offset}) / layout.per_row"
        x, y = (
            f"origin.{axis} + {across_fraction} * across.{axis} + {along_fraction} * along.{axis}"
            for axis in "xy"
        )
        return f"array({x}, {y})"

    ring = ", ".join(
        corner_expr(*offsets) for offsets in ((0, 0), (0, 1), (1, 1), (1, 0), (0, 0))
    )
    return geo.from_wkb(coordinates_to_wkb(F.expr(f"array(array(array({ring})))")))


def lay_out_lots(
    grounds: DataFrame, min_area: float, min_width: float, depth: float
) -> DataFrame:
    """Subdivide each polygon in ``grounds`` (a *plot*) into rows of lots along its longest side.

    A lot is a single polygon larger than ``min_area`` that fits a circle of diameter ``min_width``. The
    candidate layouts are the undivided plot and the two row counts that give a lot depth closest to
    ``depth``. The layout with the most lots is selected.
    """
    plots = grounds.select(
        *PROJECT_PIECE_KEY,
        F.posexplode(geo.polygons("geometry")).alias("plot_no", "geometry"),
    )
    slots = _generate_slots(
        _with_bounding_rectangle(filter_min_area(plots, min_area)), min_area, depth
    )
    is_undivided = F.expr("layout.row_count * layout.per_row = 1")
    clipped_geometry = F.when(is_undivided, F.col("geometry")).otherwise(
        geo.intersection("geometry", _slot_shape())
    )
    clipped_slots = with_geometry(slots, clipped_geometry).select(
        *_PLOT_KEY, "layout", "row_no", "lot_no", "geometry"
    )
    width = geo.evaluate_once(
        2 * geo.inscribed_circle("geometry", min_width / 16).radius
    )
    lots = filter_min_area(
        split_polygons(clipped_slots), min_area + geo.AREA_TOLERANCE
    ).withColumn("width", width)
    lots = checkpoint(lots.filter(F.col("width") >= min_width))

    layout_stats = lots.groupBy(*_PLOT_KEY, "layout").agg(
        F.count("*").alias("lots"), F.round(F.sum(geo.area()), 3).alias("used")
    )
    best_layouts = last_per_key(layout_stats, _PLOT_KEY, ["lots", "used", "layout"])
    return lots.join(best_layouts, [*_PLOT_KEY, "layout"], "left_semi").drop("layout")


def subdivide_grounds(
    spark: SparkSession,
    data_dir: str,
    min_area: float = MIN_AREA,
    min_width: float = 8.0,
    depth: float = 30.0,
) -> DataFrame:
    """Return one row per house lot on a project's building grounds, with the project's total in ``project_lots``.

    Lots within a project never overlap, and projects rejected by staging are excluded. Access roads are not
    modelled, so the total is an upper estimate.
    """
    inputs = Inputs(spark, data_dir)
    rejected_zones = refused_zones(inputs, coarse(inputs.zones()))
    accepted_zones = inputs.table("project_zones").join(
        rejected_zones.toDF("id"), "id", "left_anti"
    )
    grounds = resolve_overlaps(
        vacant_project_pieces(
            inputs.with_table("project_zones", accepted_zones), above=min_area
        )
    )
    lots = checkpoint(lay_out_lots(grounds, min_area, min_width, depth))
    lots_with_totals = with_group_totals(
        lots, ["project_id"], "parcel_id", project_lots=("sum", "1")
    )
    return flatten(
        lots_with_totals,
        *_PLOT_KEY,
        "row_no",
        "lot_no",
        "area",
        "width",
        "project_lots",
        "geometry",
    )
