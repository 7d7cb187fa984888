"""Zoning plan operations: dissolve residential areas, find coverage gaps and snap edges to parcels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotsift.functions import geometry as geo
from plotsift.operators.grid import coarse, grid_large_shapes
from plotsift.operators.groups import group_touching, merge_components
from plotsift.operators.joins import LEFT, overlay_pairs
from plotsift.operators.layers import flatten, split_polygons, with_geometry
from plotsift.operators.rows import union_all
from plotsift.operators.tiles import TILE_SIZE, apply_shape_changes, uncovered_polygons
from plotsift.sources.inputs import Inputs
from plotsift.sources.store import TableStore
from plotsift.workspace import checkpoint


def dissolve_residential_zoning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve residential zoning into one row per contiguous area. Areas that touch only at points are not merged."""
    polygons = split_polygons(Inputs(spark, data_dir).residential_zoning())
    grouped = checkpoint(group_touching(polygons, at_points=False, grid=coarse))
    shape_counts = grouped.groupBy("component").agg(
        F.count_distinct("zoning_id").alias("shape_count")
    )
    dissolved = (
        merge_components(grouped)
        .join(shape_counts, "component")
        .select("*", F.inline(F.array(geo.measure("geometry"))))
    )
    return flatten(
        dissolved, "area", "perimeter", "holes", "shape_count", *geo.BOUNDS, "geometry"
    )


def zoning_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the polygons in each project zone that have no zoning code and therefore cannot be screened."""
    inputs = Inputs(spark, data_dir)
    coded_zoning = inputs.zoning("hoofdcode").filter("rtrim(hoofdcode) != ''")
    gaps = uncovered_polygons(
        inputs.zones().withColumn("zone_area", geo.area()),
        coded_zoning,
        ["project_id", "zone_area"],
    )
    share = F.least(geo.area() / F.col("zone_area"), F.lit(1.0)).alias("share")
    return flatten(gaps, "project_id", "area", share, *geo.BOUNDS, "geometry")


def find_slivers(zoning: DataFrame, parcels: DataFrame, tolerance: float) -> DataFrame:
    """Find slivers at most ``tolerance`` wide between zoning edges and parcel boundaries, per ``zoning_id``.

    A sliver is flagged ``missing`` if the zoning geometry covers most of the parcel but not the sliver. Otherwise
    it is an overshoot of the zoning geometry into the parcel.
    """
    parcels = parcels.select("parcel_id", "geometry")
    pairs = overlay_pairs(
        parcels, grid_large_shapes(zoning.select("zoning_id", "geometry")), above=0
    )
    overlaps = pairs.select(
        "zoning_id", "parcel_id", geo.area(LEFT).alias("parcel_area"), "geometry"
    )
    overlaps = checkpoint(overlaps.filter("geometry.area < parcel_area"))
    mostly_covered = overlaps.filter("2 * geometry.area > parcel_area").join(
        parcels.toDF("parcel_id", "parcel"), "parcel_id"
    )
    uncovered = with_geometry(
        mostly_covered, geo.difference("parcel", "geometry")
    ).withColumn("missing", F.lit(True))
    parts = split_polygons(
        union_all([overlaps.withColumn("missing", F.lit(False)), uncovered])
    )

    # Prefilter on 2 * area / perimeter, a lower bound on the width that is much cheaper to compute.
    may_be_narrow = 2 * geo.area() <= tolerance * geo.measure("geometry").perimeter
    candidates = parts.filter("2 * geometry.area < parcel_area").filter(may_be_narrow)
    with_width = candidates.withColumn(
        "width",
        geo.evaluate_once(2 * geo.inscribed_circle("geometry", tolerance / 20).radius),
    )
    return with_width.filter(F.col("width") <= tolerance).select(
        "zoning_id", "parcel_id", "missing", "geometry"
    )


def snap_zoning(
    zoning: DataFrame,
    parcels: DataFrame,
    tolerance: float,
    tile_size: float = TILE_SIZE,
) -> DataFrame:
    """Snap zoning edges to nearby parcel boundaries by adding and removing slivers.

    Unlike vertex snapping, this cannot create self-intersecting rings, and the sliver removed from one geometry is
    exactly the one added to its neighbour. A geometry that would become empty is left unchanged.
    """
    slivers = checkpoint(
        find_slivers(zoning, parcels, tolerance).withColumnRenamed("missing", "added")
    )
    count_exprs = F.expr("count_if(added) AS added"), F.expr(
        "count_if(NOT added) AS spilt"
    )
    counts = slivers.groupBy("zoning_id").agg(*count_exprs)
    affected = zoning.select("zoning_id", "geometry").join(
        counts, "zoning_id", "left_semi"
    )
    snapped = (
        apply_shape_changes(affected, slivers, ["zoning_id"], tile_size)
        .filter("geometry.area > 0")
        .toDF("zoning_id", "snapped")
    )
    return zoning.join(
        snapped.join(counts, "zoning_id"), "zoning_id", "left"
    ).selectExpr(
        *zoning.drop("geometry").columns,
        "geometry.area AS area_before",
        "coalesce(added, 0) AS slivers_added",
        "coalesce(spilt, 0) AS slivers_removed",
        "coalesce(snapped, geometry) AS geometry",
    )


def snap_zoning_to_parcels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = 2.0,
) -> DataFrame:
    """Snap zoning edges to parcel boundaries within ``tolerance`` metres, then store and return the result."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.at(spark, output_dir, "snapped-zoning")
    source_zoning = inputs.zoning("hoofdcode", "voorschriften")
    snapped = store.replace(
        "zoning", snap_zoning(source_zoning, inputs.parcels(), tolerance)
    )
    metric_columns = ["slivers_added", "slivers_removed", "area_before", "area"]
    return flatten(
        snapped, "zoning_id", "hoofdcode", "voorschriften", *metric_columns, "geometry"
    )
