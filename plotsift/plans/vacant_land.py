"""Territory-wide analyses of vacant residential pieces. See :mod:`plotsift.plans.pieces` for terminology."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotsift.functions import geometry as geo
from plotsift.functions.text import is_residential
from plotsift.operators.grid import grid_large_shapes
from plotsift.operators.groups import (
    aggregate_duplicates,
    group_touching,
    distinct_outlines,
    with_outline_key,
)
from plotsift.operators.joins import (
    LEFT,
    aggregate_matches,
    intersect_pairs,
    overlay,
    spatial_join,
)
from plotsift.operators.layers import flatten, with_geometry
from plotsift.operators.nearest import nearest_join
from plotsift.operators.rows import join_lookup
from plotsift.operators.tiles import union_area
from plotsift.plans.loading import repair_to_polygons
from plotsift.plans.pieces import PIECE_KEY, residential_pieces, vacant_pieces
from plotsift.rules import MIN_AREA
from plotsift.sources.geojson import read_features, write_features
from plotsift.sources.inputs import Inputs
from plotsift.sources.store import TableStore
from plotsift.workspace import checkpoint


def territory_vacant_pieces(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_area: float = MIN_AREA,
) -> DataFrame:
    """Overwrite the register of all vacant pieces and return it."""
    attributes = ("capakey", "municipality", "hoofdcode", "voorschriften")
    pieces = vacant_pieces(Inputs(spark, data_dir), *attributes, above=min_area)
    store = TableStore.at(spark, output_dir, "register")
    register = store.replace(
        "vacant_pieces", pieces.withColumn("hoofdcode", F.rtrim("hoofdcode"))
    )
    return flatten(register, *PIECE_KEY, *attributes, "area", *geo.BOUNDS, "geometry")


def export_vacant_pieces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the vacant pieces as newline-delimited GeoJSON, partitioned by municipality, and read them back."""
    properties = ("municipality", "capakey", "voorschriften")
    store = TableStore.at(spark, output_dir, "export")
    pieces = vacant_pieces(Inputs(spark, data_dir), *properties).select(
        *PIECE_KEY, *properties, "geometry"
    )
    write_features(store, "vacant_pieces", pieces, folder_by="municipality")
    polygons = geo.measure("geometry").polygons.alias("polygons")
    return flatten(
        read_features(store, "vacant_pieces"), *PIECE_KEY, *properties, polygons, "area"
    )


def vacancy_after_repair(
    spark: SparkSession, data_dir: str, min_area: float = MIN_AREA
) -> DataFrame:
    """Classify vacant pieces as ``kept``, ``gained`` or ``lost`` when invalid geometries are repaired, not dropped.

    Both screenings are derived from a single overlay, using a repaired flag on each geometry.
    """
    inputs = Inputs(spark, data_dir)

    def load_repaired(layer_name: str) -> DataFrame:
        return repair_to_polygons(inputs.checked(layer_name)).filter(
            "geometry IS NOT NULL"
        )

    parcels = load_repaired("parcels").selectExpr(
        "parcel_id", "repaired AS repaired_parcel", "geometry"
    )
    zoning = (
        load_repaired("zoning")
        .filter(is_residential())
        .selectExpr("zoning_id", "repaired AS repaired_zoning", "geometry")
    )
    buildings = load_repaired("buildings").select("repaired", "geometry").distinct()
    candidates = overlay(parcels, grid_large_shapes(zoning), min_area)
    pieces = aggregate_matches(
        candidates,
        buildings,
        PIECE_KEY,
        geo.ROUNDING_TOLERANCE,
        only_repaired=F.every("repaired"),
    )
    vacant_after = F.col("only_repaired").isNull()
    vacant_before = F.expr(
        "NOT repaired_parcel AND NOT repaired_zoning AND only_repaired IS NOT FALSE"
    )
    effect = (
        F.when(~vacant_before, "gained")
        .when(~vacant_after, "lost")
        .otherwise("kept")
        .alias("effect")
    )
    return flatten(
        pieces.filter(vacant_before | vacant_after), *PIECE_KEY, effect, "area"
    )


def _building_intersections(pieces: DataFrame, buildings: DataFrame) -> DataFrame:
    """Intersect each distinct piece ``outline`` with each distinct building ``footprint`` it overlaps or touches.

    ``area`` is the area of the piece, and ``copies`` is the number of buildings with that footprint.
    """
    footprints = aggregate_duplicates(buildings).withColumn("footprint", geo.wkb_hash())
    intersections = intersect_pairs(
        spatial_join(distinct_outlines(pieces), footprints, geo.ROUNDING_TOLERANCE)
    )
    return intersections.select(
        "outline", geo.area(LEFT).alias("area"), "footprint", "copies", "geometry"
    )


def _covered_area() -> Column:
    """Return an aggregate that unions a piece's building intersections, or is null if the buildings only touch it."""
    return geo.union_agg(
        F.when(geo.area() > geo.AREA_TOLERANCE, F.col("geometry"))
    ).alias("covered")


def residual_building_land(
    spark: SparkSession, data_dir: str, min_area: float = MIN_AREA
) -> DataFrame:
    """Find infill land: built-on pieces with more than ``min_area`` left after subtracting building footprints."""
    inputs = Inputs(spark, data_dir)
    pieces = checkpoint(residential_pieces(inputs, above=min_area))
    built = _building_intersections(pieces, inputs.buildings()).groupBy("outline")
    built = join_lookup(
        with_outline_key(pieces),
        built.agg(F.sum("copies").alias("building_count"), _covered_area()),
        "outline",
    )
    free_area = F.expr("geometry.area - coalesce(covered.area, 0D)")
    infill = built.withColumn("free_area", free_area).filter(
        f"building_count > 0 AND free_area > {min_area}"
    )
    free_geometry = geo.wkb(
        F.coalesce(
            geo.difference("geometry", "covered"), geo.extract_polygons("geometry")
        )
    )
    piece_area = geo.area().alias("piece_area")
    return infill.select(
        *PIECE_KEY,
        "building_count",
        piece_area,
        "free_area",
        free_geometry.alias("geometry"),
    )


def near_miss_pieces(
    spark: SparkSession,
    data_dir: str,
    min_area: float = MIN_AREA,
    max_percent: float = 2.0,
) -> DataFrame:
    """Find pieces rejected only because buildings touch or slightly encroach on them, for manual review."""
    inputs = Inputs(spark, data_dir)
    pieces = checkpoint(residential_pieces(inputs, above=min_area))
    intersections = checkpoint(_building_intersections(pieces, inputs.buildings()))
    covered_area = F.coalesce(geo.area(_covered_area()), F.lit(0.0)).alias(
        "covered_area"
    )
    coverage = intersections.groupBy("outline", "area").agg(covered_area)
    low_coverage = coverage.filter(
        F.col("covered_area") * 100 <= F.col("area") * max_percent
    )
    cause = (
        F.when(F.col("covered_area") == 0, "touch")
        .otherwise("encroachment")
        .alias("cause")
    )
    buildings = inputs.buildings().select(
        "building_id", geo.wkb_hash().alias("footprint")
    )
    matches = (
        intersections.select("outline", "footprint")
        .join(low_coverage, "outline")
        .join(buildings, "footprint")
    )
    building_ids = F.sort_array(F.collect_list("building_id")).alias("building_ids")
    near_misses = matches.groupBy("outline", "area", "covered_area", cause).agg(
        building_ids
    )
    return join_lookup(
        with_outline_key(pieces).select(*PIECE_KEY, "outline"),
        near_misses,
        "outline",
        "inner",
    ).drop("outline")


def nearest_buildings(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Find the ``k`` nearest buildings to each vacant piece, as a proxy for distance to existing utility connections."""
    inputs = Inputs(spark, data_dir)
    return nearest_join(
        vacant_pieces(inputs), inputs.buildings(), PIECE_KEY, "building_id", k
    )


def piece_inscribed_circle(
    spark: SparkSession, data_dir: str, tolerance: float = 0.2
) -> DataFrame:
    """Compute each vacant piece's maximum inscribed circle to distinguish building plots from narrow strips."""
    pieces = vacant_pieces(Inputs(spark, data_dir))
    circles = pieces.select(
        "*", F.inline(F.array(geo.inscribed_circle("geometry", tolerance)))
    )
    return flatten(circles, *PIECE_KEY, "area", "centre_x", "centre_y", "radius")


def building_sites(
    spark: SparkSession, data_dir: str, min_area: float = MIN_AREA
) -> DataFrame:
    """Merge edge-adjacent vacant pieces of any size into sites, each identified by its lowest piece key."""
    polygons = with_geometry(
        vacant_pieces(Inputs(spark, data_dir), above=0),
        geo.extract_polygons("geometry"),
    )
    pieces = checkpoint(group_touching(polygons, at_points=False))
    sites = pieces.groupBy("component").agg(
        F.min(F.struct(*PIECE_KEY)).alias("first"),
        F.count("*").alias("piece_count"),
        F.count_distinct("parcel_id").alias("parcel_count"),
        F.max(geo.area()).alias("largest_piece"),
    )
    large_sites = union_area(pieces, ["component"]).filter(
        F.col("covered_area") > min_area + geo.AREA_TOLERANCE
    )
    return sites.join(large_sites, "component").selectExpr(
        "first.*",
        "piece_count",
        "parcel_count",
        "covered_area AS area",
        "largest_piece",
    )
