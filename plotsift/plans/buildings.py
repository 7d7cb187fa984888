"""Per-building reports: host parcel, zoning and settlement cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plotsift.functions import geometry as geo
from plotsift.operators.graph import spatial_block_id, connected_components
from plotsift.operators.grid import grid_large_shapes
from plotsift.operators.groups import (
    aggregate_duplicates,
    snapshot_with_shape_key,
    distinct_outlines,
    split_by_uniqueness,
    with_outline_key,
)
from plotsift.operators.joins import aggregate_matches, distance_join, overlay
from plotsift.operators.layers import flatten
from plotsift.operators.rows import join_lookup, union_all, with_group_totals
from plotsift.operators.tiles import cover
from plotsift.rules import SLIVER_AREA
from plotsift.sources.inputs import Inputs
from plotsift.workspace import checkpoint


def building_host_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each building, return the parcel with the largest overlap and the number of overlapping parcels."""
    inputs = Inputs(spark, data_dir)
    parcels = aggregate_duplicates(
        inputs.parcels("capakey"), parcel=F.min(F.struct("parcel_id", "capakey"))
    )
    intersections = overlay(distinct_outlines(inputs.buildings()), parcels, SLIVER_AREA)
    overlaps = flatten(intersections, "outline", "copies", "parcel", "area")
    is_largest = (
        F.col("area")
        >= F.max("area").over(Window.partitionBy("outline")) - geo.AREA_TOLERANCE
    )
    candidates = overlaps.withColumn(
        "contender", F.when(is_largest, F.struct("parcel.*", "area"))
    )
    hosts = candidates.groupBy("outline").agg(
        F.sum("copies").alias("parcels"), F.min("contender").alias("host")
    )
    return join_lookup(
        with_outline_key(inputs.buildings()), hosts, "outline"
    ).selectExpr(
        "building_id",
        "coalesce(parcels, 0) AS parcel_count",
        "host.parcel_id",
        "host.capakey",
        "host.area / geometry.area AS share",
    )


def buildings_outside_residential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return main buildings located mostly outside residential zoning, with the projects they intersect."""
    inputs = Inputs(spark, data_dir)
    main_buildings = inputs.buildings("municipality", "building_type").filter(
        "building_type = 'main'"
    )
    coverage = cover(
        main_buildings, grid_large_shapes(inputs.residential_zoning()), ["building_id"]
    )
    with_coverage = main_buildings.join(coverage, "building_id", "left").fillna(
        0, ["covered_area"]
    )
    outside = with_coverage.filter("2 * covered_area < geometry.area")
    project_ids = F.sort_array(F.collect_list("project_id"))
    with_projects = aggregate_matches(
        outside,
        grid_large_shapes(inputs.zones()),
        ["building_id"],
        project_ids=project_ids,
    )
    outside_share = F.expr(
        "(geometry.area - covered_area) / geometry.area AS outside_share"
    )
    return flatten(
        with_projects,
        "building_id",
        "municipality",
        "area",
        outside_share,
        "project_ids",
    )


def building_clusters(
    spark: SparkSession, data_dir: str, radius: float = 24.0, min_neighbours: int = 4
) -> DataFrame:
    """Cluster buildings into settlements using DBSCAN on the distance between footprints.

    A ``core`` building has at least ``min_neighbours`` within ``radius``. Neighbouring cores form a cluster, identified
    by its lowest core building id. Other buildings are ``border`` if they neighbour a core and ``scattered`` otherwise.
    Identical footprints are deduplicated into one node, weighted by their building count.
    """
    buildings = snapshot_with_shape_key(Inputs(spark, data_dir).buildings())
    unique, possible_duplicates = split_by_uniqueness(buildings)
    deduplicated = possible_duplicates.groupBy("shape_key").agg(
        F.count("*").alias("copies"),
        F.min("building_id").alias("first_id"),
        F.any_value("geometry").alias("geometry"),
    )
    footprints = deduplicated.union(
        unique.selectExpr("shape_key", "1L", "building_id", "geometry")
    )
    # Pairs outnumber footprints and are shuffled several times, so use compact numeric ids instead of digests.
    footprints = checkpoint(footprints.withColumn("a", F.monotonically_increasing_id()))
    others = footprints.selectExpr("a AS b", "copies AS b_copies", "geometry")
    pairs = distance_join(
        footprints.select("a", "copies", spatial_block_id(), "geometry"), others, radius
    ).filter("a < b")
    pairs = checkpoint(pairs.select("a", "b", "copies", "b_copies", "block"))

    pair_counts = pairs.selectExpr(
        "stack(2, a, b_copies, b, copies) AS (a, neighbours)"
    )
    duplicate_counts = footprints.selectExpr(
        "a", "copies - 1 AS neighbours", "copies", "first_id"
    )
    counts = (
        union_all([pair_counts, duplicate_counts])
        .groupBy("a")
        .agg(
            F.sum("neighbours").alias("neighbour_count"),
            *(F.max(name).alias(name) for name in ("copies", "first_id")),
        )
    )
    nodes = checkpoint(
        counts.withColumn("core", F.col("neighbour_count") >= min_neighbours)
    )
    clustered = checkpoint(nodes.join(_assign_clusters(nodes, pairs), "a", "left"))
    size_agg = ("sum", "if(cluster_id IS NULL, NULL, copies)")
    sized = with_group_totals(clustered, ["cluster_id"], "a", cluster_size=size_agg)
    node_type = "CASE WHEN core THEN 'core' WHEN cluster_id IS NULL THEN 'scattered' ELSE 'border' END AS standing"
    duplicates = sized.filter("copies > 1").join(
        footprints.filter("copies > 1").select("a", "shape_key"), "a"
    )
    singletons = sized.filter("copies = 1").withColumnRenamed("first_id", "building_id")
    return union_all(
        [
            singletons,
            duplicates.join(
                possible_duplicates.select("shape_key", "building_id"), "shape_key"
            ),
        ]
    ).selectExpr(
        "building_id", "neighbour_count", node_type, "cluster_id", "cluster_size"
    )


def _assign_clusters(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Assign a ``cluster_id`` to core nodes. Border nodes get the lowest one among their neighbouring cores."""
    for end in "ab":
        pairs = pairs.join(
            nodes.filter("NOT core").selectExpr(f"a AS {end}", f"true AS sparse_{end}"),
            end,
            "left",
        )
    pairs = checkpoint(
        pairs.selectExpr(
            "a",
            "b",
            "block",
            "sparse_a IS NULL AS core_a",
            "sparse_b IS NULL AS core_b",
        )
    )

    # connected_components expects randomly ordered node ids. XXH64 is collision-free for 64-bit inputs.
    components = connected_components(
        pairs.filter("core_a AND core_b").withColumns({n: F.xxhash64(n) for n in "ab"})
    )
    cores = nodes.filter("core").join(
        components, F.xxhash64("a") == F.col("node"), "left"
    )
    cores = cores.withColumn("component", F.coalesce("component", F.xxhash64("a")))
    core_clusters = with_group_totals(
        cores, ["component"], "a", cluster_id=("min", "first_id")
    )
    core_clusters = checkpoint(core_clusters.select("a", "cluster_id"))

    border_edges = pairs.filter("core_a != core_b").selectExpr(
        "if(core_a, a, b) AS a", "if(core_a, b, a) AS border"
    )
    return core_clusters.union(
        border_edges.join(core_clusters, "a").groupBy("border").agg(F.min("cluster_id"))
    )
