"""Project-level reports. Each project zone is evaluated independently, even where zones overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plotsift.functions import geometry as geo
from plotsift.functions.text import is_residential
from plotsift.operators.grid import coarse, grid_large_shapes
from plotsift.operators.groups import (
    distinct_shapes,
    group_touching,
    snapshot_with_shape_key,
    expand_to_feature_pairs,
)
from plotsift.operators.joins import (
    LEFT,
    RIGHT,
    distance_join,
    relate_join,
    spatial_join,
)
from plotsift.operators.layers import flatten
from plotsift.operators.rows import union_all, with_group_totals
from plotsift.operators.tiles import cover, union_area
from plotsift.plans.loading import all_features
from plotsift.plans.pieces import PIECE_KEY, PROJECT_PIECE_KEY, vacant_project_pieces
from plotsift.sources.inputs import Inputs
from plotsift.sources.schemas import ALL_LAYERS
from plotsift.sources.store import TableStore
from plotsift.workspace import checkpoint, map_concurrently, run_concurrently

# 2^14 HyperLogLog registers keep the standard error of a distinct count below 1%, in at most 8 kB per project.
_SKETCH_BITS = 14


def zone_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join features to the zones they intersect, labelling the relation ``inside``, ``crosses`` or ``touches``."""
    inputs = Inputs(spark, data_dir)
    zones = inputs.zones("naam")
    join_inputs = [
        (all_features(inputs, ["parcels", "buildings"]), grid_large_shapes(zones)),
        (coarse(all_features(inputs, ["zoning"])), coarse(zones)),
    ]
    matches = map_concurrently(spark, lambda layers: relate_join(*layers), join_inputs)
    relation = "CASE WHEN left_inside THEN 'inside' WHEN interiors_meet THEN 'crosses' ELSE 'touches' END AS relation"
    return union_all(matches).selectExpr(
        "layer", "feature_id", "project_id", "naam", relation
    )


def project_screening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each project's residential area, intersecting parcel and building counts, and vacant land."""
    inputs = Inputs(spark, data_dir)
    inputs.require(*ALL_LAYERS)
    residential, features, vacant = run_concurrently(
        spark,
        lambda: cover(
            coarse(inputs.zones()),
            coarse(inputs.residential_zoning()),
            ["project_id"],
            spread=True,
        ),
        lambda: spatial_join(
            all_features(inputs, ["parcels", "buildings"]),
            grid_large_shapes(inputs.zones()).stored(),
        ),
        lambda: union_area(vacant_project_pieces(inputs), ["project_id"]),
    )
    metric_dfs = [
        residential.selectExpr("project_id", "covered_area AS residential_area"),
        features.groupBy("project_id").agg(
            F.expr("count_if(layer = 'parcels') AS parcel_count"),
            F.expr("count_if(layer = 'buildings') AS building_count"),
        ),
        vacant.selectExpr(
            "project_id", "shape_count AS vacant_pieces", "covered_area AS vacant_area"
        ),
    ]
    summary = inputs.zones("naam").select(
        "project_id", "naam", geo.area().alias("zone_area")
    )
    for metric_df in metric_dfs:
        summary = summary.join(metric_df, "project_id", "left")
    # Floating-point error can push sums over tiles slightly above the containing area, so clamp them.
    summary = summary.fillna(0).withColumn(
        "residential_area", F.least("residential_area", "zone_area")
    )
    return summary.withColumn("vacant_area", F.least("vacant_area", "residential_area"))


def largest_pieces_per_project(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return each project's ``top_n`` largest vacant pieces, with their share of its vacant area."""
    pieces = vacant_project_pieces(Inputs(spark, data_dir), "capakey")
    pieces = checkpoint(flatten(pieces, *PROJECT_PIECE_KEY, "capakey", "area"))
    # Spark also applies the rank limit before the shuffle, so a large project shuffles few rows per task.
    rank = F.row_number().over(
        Window.partitionBy("project_id").orderBy(F.round("area", 3).desc(), *PIECE_KEY)
    )
    top_pieces = pieces.withColumn("place", rank).filter(F.col("place") <= top_n)
    totals = pieces.groupBy("project_id").agg(F.sum("area").alias("total"))
    return top_pieces.join(totals, "project_id").selectExpr(
        "project_id", "place", *PIECE_KEY, "capakey", "area", "area / total AS share"
    )


def zoning_balance_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each zone's area by zoning code.

    Overlaps within a code count once; area covered by two codes counts towards both.
    """
    inputs = Inputs(spark, data_dir)
    zones = coarse(inputs.zones().withColumn("zone_area", geo.area()))
    zoning = coarse(
        inputs.zoning("hoofdcode").withColumn("hoofdcode", F.rtrim("hoofdcode"))
    )
    area = F.least("covered_area", "zone_area")
    return cover(
        zones, zoning, ["project_id", "zone_area", "hoofdcode"], spread=True
    ).select(
        "project_id",
        "hoofdcode",
        F.coalesce(is_residential(), F.lit(False)).alias("residential"),
        "shape_count",
        area.alias("area"),
        (area / F.col("zone_area")).alias("share"),
    )


def buildings_near_projects(
    spark: SparkSession, data_dir: str, band_limits: Sequence[int] = (0, 24, 48, 96)
) -> DataFrame:
    """Count the buildings in and around each zone by distance band, and how many of them are outside all zones."""
    inputs = Inputs(spark, data_dir)
    nearby_buildings = distance_join(
        inputs.buildings(),
        grid_large_shapes(inputs.zones(), reach=max(band_limits)),
        max(band_limits),
    )
    band = F.coalesce(
        *(
            F.when(F.col("distance") <= limit + geo.ROUNDING_TOLERANCE, limit)
            for limit in sorted(band_limits)
        )
    )
    is_unserved = (
        F.min("distance").over(Window.partitionBy("building_id"))
        > geo.ROUNDING_TOLERANCE
    )
    banded_buildings = nearby_buildings.select(
        "project_id",
        band.alias("reach"),
        is_unserved.alias("unserved"),
        geo.area(LEFT).alias("area"),
    )
    exploded_limits = F.explode(F.lit(list(band_limits))).alias("reach")
    all_bands = inputs.zones().select(
        "project_id", exploded_limits, F.lit(0.0).alias("area")
    )
    return (
        union_all([banded_buildings, all_bands])
        .groupBy("project_id", "reach")
        .agg(
            F.count("unserved").alias("building_count"),
            F.count_if("unserved").alias("unserved_count"),
            F.sum("area").alias("footprint_area"),
        )
    )


def _shared_parcels(outline_pairs: DataFrame, parcel_matches: DataFrame) -> DataFrame:
    """Count the parcels that intersect both outlines of each pair.

    The smaller outline's parcels are semi-joined against those of the larger one.
    """
    ordered_pairs = outline_pairs.selectExpr(
        "shape_key",
        "other_shape_key",
        "if(first_is_smaller, shape_key, other_shape_key) AS smaller",
        "if(first_is_smaller, other_shape_key, shape_key) AS larger",
    )
    in_smaller = ordered_pairs.join(
        parcel_matches.toDF("parcel_id", "smaller"), "smaller"
    )
    in_both = in_smaller.join(
        parcel_matches.toDF("parcel_id", "larger"), ["parcel_id", "larger"], "left_semi"
    )
    return in_both.groupBy("shape_key", "other_shape_key").agg(
        F.count("*").alias("shared_parcels")
    )


def project_zone_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of zones that overlap or touch, with the number of parcels staged for both."""
    inputs = Inputs(spark, data_dir)
    zones = snapshot_with_shape_key(inputs.zones())
    outlines = coarse(distinct_shapes(zones)).stored()
    outline_pairs = relate_join(outlines, outlines.prefixed("other_")).filter(
        "shape_key <= other_shape_key"
    )
    area_columns = {
        "overlap_area": geo.area(geo.intersection(LEFT, RIGHT)),
        "first_is_smaller": geo.area(LEFT) <= geo.area(RIGHT),
    }
    parcel_matches = spatial_join(
        inputs.parcels(), grid_large_shapes(distinct_shapes(zones))
    ).select("parcel_id", "shape_key")
    outline_pairs, parcel_matches = map_concurrently(
        spark,
        checkpoint,
        [outline_pairs.withColumns(area_columns).drop(LEFT, RIGHT), parcel_matches],
    )

    inner_outline = "CASE WHEN left_inside THEN shape_key WHEN right_inside THEN other_shape_key END AS inner_outline"
    shared_counts = _shared_parcels(outline_pairs, parcel_matches)
    shape_pairs = outline_pairs.join(
        shared_counts, ["shape_key", "other_shape_key"], "left"
    ).selectExpr("*", inner_outline)
    relation = """CASE WHEN feature.outline = other.outline THEN 'equal'
                       WHEN inner_outline = other.outline THEN 'contains'
                       WHEN inner_outline = feature.outline THEN 'within'
                       WHEN interiors_meet THEN 'overlaps' ELSE 'touches' END"""
    return expand_to_feature_pairs(
        shape_pairs, zones.withColumn("outline", F.col("shape_key")), "project_id"
    ).selectExpr(
        "feature.project_id",
        "other.project_id AS other_id",
        f"{relation} AS relation",
        "overlap_area",
        "coalesce(shared_parcels, 0) AS shared_parcels",
    )


def project_zone_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group overlapping or touching zones into connected components, as their results depend on each other."""
    zones = checkpoint(
        group_touching(Inputs(spark, data_dir).zones(), at_points=True, grid=coarse)
    )
    zones_with_group_id = with_group_totals(
        zones.drop("geometry"),
        ["component"],
        "project_id",
        group_id=("min", "project_id"),
    )
    group_stats = checkpoint(union_area(zones, ["component"], spread=True))
    return zones_with_group_id.join(group_stats, "component").selectExpr(
        "project_id",
        "group_id",
        "shape_count AS group_size",
        "covered_area AS group_area",
    )


def estimate_keys(sketches: DataFrame) -> DataFrame:
    """Merge stored project HLL sketches and return one row with the approximate distinct count, ``key_estimate``."""
    return sketches.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("key_estimate")
    )


def approx_parcel_keys_by_project(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store an HLL sketch of each project's parcel keys and estimate distinct counts per project and overall."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.at(spark, output_dir, "key-sketches")
    affected_parcels = spatial_join(
        inputs.parcels("capakey").filter("capakey IS NOT NULL"),
        grid_large_shapes(inputs.zones()),
    )
    # HLL sketches ignore empty strings, so hash the keys to have them counted.
    hashed_keys = affected_parcels.select(
        "project_id", F.xxhash64("capakey").alias("key")
    )
    keys_by_project = union_all(
        [hashed_keys, inputs.zones().select("project_id")]
    ).groupBy("project_id")
    sketches = store.replace(
        "key_sketches",
        keys_by_project.agg(F.hll_sketch_agg("key", _SKETCH_BITS).alias("sketch")),
    )
    project_estimates = sketches.selectExpr(
        "'project' AS scope",
        "project_id",
        "hll_sketch_estimate(sketch) AS key_estimate",
    )
    return union_all(
        [project_estimates, estimate_keys(sketches).withColumn("scope", F.lit("all"))]
    )
