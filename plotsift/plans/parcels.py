"""Parcel-level reports on zoning, buildings and adjacency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plotsift.functions import geometry as geo
from plotsift.operators.graph import spatial_block_id, unweighted_shortest_paths
from plotsift.operators.grid import on_grid, grid_large_shapes
from plotsift.operators.groups import (
    distinct_shapes,
    aggregate_duplicates,
    snapshot_with_shape_key,
    distinct_outlines,
    expand_to_feature_pairs,
    self_overlay,
    with_outline_key,
)
from plotsift.operators.joins import (
    LEFT,
    aggregate_matches,
    distance_join,
    flag_matches,
    overlay,
    overlay_pairs,
    spatial_anti_join,
    spatial_left_join,
)
from plotsift.operators.layers import flatten, measure_area, with_shape_key
from plotsift.operators.rows import join_lookup, union_all
from plotsift.operators.tiles import cover
from plotsift.rules import MIN_AREA
from plotsift.sources.inputs import Inputs
from plotsift.workspace import checkpoint


def read_all_parcels(inputs: Inputs, *attributes: str) -> DataFrame:
    """Read all parcels as a layer, with a null geometry for those that fail validation."""
    valid_geometry = F.when(F.col("status") == "valid", F.col("geometry")).alias(
        "geometry"
    )
    return inputs.checked("parcels").select("parcel_id", *attributes, valid_geometry)


def parcel_zoning_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every intersection of a parcel with a zoning row, regardless of zoning code or dimension."""
    inputs = Inputs(spark, data_dir)
    pairs = overlay_pairs(
        inputs.parcels(),
        grid_large_shapes(inputs.layer("zoning", "hoofdcode", repeats=True)),
    )
    share = F.least(geo.area() / geo.area(LEFT), F.lit(1.0)).alias("share")
    return flatten(
        pairs,
        "parcel_id",
        "zoning_id",
        "hoofdcode",
        "dimension",
        "area",
        share,
        *geo.BOUNDS,
        "geometry",
    )


def parcel_building_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join parcels to the buildings they intersect. Unmatched parcels appear once."""
    inputs = Inputs(spark, data_dir)
    buildings = inputs.layer("buildings", "building_type", repeats=True)
    return spatial_left_join(
        read_all_parcels(inputs, "capakey"), buildings, ["parcel_id"]
    ).selectExpr(
        "parcel_id",
        "capakey",
        "building_id",
        "building_type",
        "NOT interiors_meet AS touch_only",
    )


def unbuilt_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parcels that intersect no building. Those without a valid geometry are included with a null area."""
    inputs = Inputs(spark, data_dir)
    unbuilt = spatial_anti_join(
        read_all_parcels(inputs, "capakey", "municipality"),
        inputs.footprints(),
        ["parcel_id"],
    )
    return flatten(unbuilt, "parcel_id", "capakey", "municipality", "area")


def parcel_screening_reasons(
    spark: SparkSession, data_dir: str, min_area: float = MIN_AREA
) -> DataFrame:
    """Return the first screening check that each parcel fails, or ``ground`` if it passes all of them."""
    inputs = Inputs(spark, data_dir)
    clipped_parcels = checkpoint(
        overlay(
            inputs.parcels(),
            grid_large_shapes(inputs.zones().select("geometry").distinct()),
        ).distinct()
    )
    pieces = overlay(
        with_shape_key(clipped_parcels),
        grid_large_shapes(inputs.residential_zoning()),
        above=0,
    )
    flagged_pieces = flag_matches(
        pieces,
        inputs.footprints(),
        ["parcel_id", "shape_key", "zoning_id"],
        "built",
        geo.ROUNDING_TOLERANCE,
    )
    check_results = [
        read_all_parcels(inputs, "capakey").selectExpr(
            "parcel_id", "capakey", "geometry IS NOT NULL AS usable"
        ),
        clipped_parcels.selectExpr("parcel_id", "true AS in_project"),
        flatten(flagged_pieces, "parcel_id", "area", "built"),
    ]
    reason = f"""CASE WHEN NOT any(usable) THEN 'unusable'
                      WHEN count(in_project) = 0 THEN 'outside_projects'
                      WHEN count(area) = 0 THEN 'not_residential'
                      WHEN max(area) <= {min_area} THEN 'too_small'
                      WHEN any(area > {min_area} AND NOT built) THEN 'ground' ELSE 'built' END"""
    return (
        union_all(check_results)
        .groupBy("parcel_id")
        .agg(
            F.max("capakey").alias("capakey"),
            F.expr(reason).alias("reason"),
            F.max("area").alias("largest_piece"),
        )
    )


def parcel_dominant_zoning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zoning code that covers the largest area of each parcel, breaking ties by the lowest code."""
    inputs = Inputs(spark, data_dir)
    zoning = (
        inputs.zoning("hoofdcode")
        .filter("hoofdcode IS NOT NULL")
        .withColumn("hoofdcode", F.rtrim("hoofdcode"))
    )
    coverage = cover(
        inputs.parcels(), grid_large_shapes(zoning), ["parcel_id", "hoofdcode"]
    )
    has_max_coverage = (
        F.col("covered_area")
        >= F.max("covered_area").over(Window.partitionBy("parcel_id"))
        - geo.AREA_TOLERANCE
    )
    candidates = coverage.withColumn(
        "contender", F.when(has_max_coverage, F.struct("hoofdcode", "covered_area"))
    )
    dominant_codes = candidates.groupBy("parcel_id").agg(
        F.count("*").alias("codes"), F.min("contender").alias("winner")
    )
    return (
        inputs.parcels()
        .join(dominant_codes, "parcel_id", "left")
        .selectExpr(
            "parcel_id",
            "int(coalesce(codes, 0)) AS code_count",
            "winner.hoofdcode",
            "if(codes > 0, least(winner.covered_area / geometry.area, 1D), NULL) AS share",
        )
    )


def with_building_cover(parcels: DataFrame, buildings: DataFrame) -> DataFrame:
    """Add ``building_count``, ``built_area`` and ``built_share``. Area under overlapping footprints counts once."""
    coverage = cover(
        distinct_outlines(parcels),
        aggregate_duplicates(buildings),
        ["outline"],
        weight="copies",
    )
    built_area = "least(coalesce(covered_area, 0D), geometry.area)"
    return join_lookup(with_outline_key(parcels), coverage, "outline").selectExpr(
        *parcels.columns,
        "coalesce(shape_count, 0) AS building_count",
        f"{built_area} AS built_area",
        f"{built_area} / geometry.area AS built_share",
    )


def parcel_building_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute building coverage per parcel, to identify underused land and estimate roof runoff."""
    inputs = Inputs(spark, data_dir)
    return with_building_cover(measure_area(inputs.parcels()), inputs.buildings()).drop(
        "geometry"
    )


def parcel_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of parcels that share a boundary segment without overlapping, with the shared length."""
    parcels = snapshot_with_shape_key(Inputs(spark, data_dir).parcels("municipality"))
    parcel_grid = on_grid(distinct_shapes(parcels)).stored()
    shared_boundaries = self_overlay(parcel_grid).filter("geometry.dimension = 1")
    lengths = shared_boundaries.select(
        "shape_key",
        "other_shape_key",
        geo.measure("geometry").perimeter.alias("shared_length"),
    )
    return expand_to_feature_pairs(lengths, parcels, "parcel_id").selectExpr(
        "feature.parcel_id",
        "other.parcel_id AS neighbour_id",
        "shared_length",
        "feature.municipality = other.municipality AS same_municipality",
    )


def parcel_steps_from_projects(
    spark: SparkSession, data_dir: str, max_gap: float = 12.0
) -> DataFrame:
    """Return each parcel's nearest project in the parcel adjacency graph and the hop count to it.

    Parcels at most ``max_gap`` metres apart count as adjacent. The default is enough to cross a street.
    """
    inputs = Inputs(spark, data_dir)
    parcels = snapshot_with_shape_key(inputs.parcels())
    nodes = aggregate_matches(
        distinct_shapes(parcels),
        grid_large_shapes(inputs.zones()),
        ["shape_key"],
        source=F.min("project_id"),
    )
    nodes = checkpoint(
        nodes.select(
            spatial_block_id(), F.col("shape_key").alias("node"), "source", "geometry"
        )
    )
    non_source_nodes = nodes.filter("source IS NULL").selectExpr(
        "node AS b", "block AS b_block", "geometry"
    )
    edges = distance_join(
        non_source_nodes, nodes.selectExpr("block", "node AS a", "geometry"), max_gap
    ).filter("a != b")
    shortest_paths = unweighted_shortest_paths(
        edges.select("block", "a", "b", "b_block"), nodes.filter("source IS NOT NULL")
    )
    return parcels.join(
        shortest_paths, F.col("shape_key") == F.col("node"), "left"
    ).selectExpr("parcel_id", "int(steps) AS step_count", "source AS project_id")
