"""Sewer impact of developing vacant land: the load on existing pipes and the network extensions required."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotsift.functions import geometry as geo
from plotsift.operators.flow import accumulate_downstream
from plotsift.operators.graph import spatial_block_id, shortest_paths
from plotsift.operators.grid import GridLayer, on_grid
from plotsift.operators.groups import aggregate_duplicates, with_outline_key
from plotsift.operators.joins import flag_matches, spatial_anti_join
from plotsift.operators.layers import centroids, with_geometry
from plotsift.operators.nearest import nearest_one
from plotsift.operators.networks import drainage_forest
from plotsift.operators.rows import join_lookup, union_all
from plotsift.plans.pieces import (
    PIECE_KEY,
    PROJECT_PIECE_KEY,
    vacant_pieces,
    vacant_project_pieces,
)
from plotsift.sources.inputs import Inputs
from plotsift.sources.store import TableStore, TableWrite
from plotsift.workspace import checkpoint, run_concurrently

# Nearest-neighbour distances that differ by at most this many metres are treated as ties.
TIE_TOLERANCE = 1e-6

_LOAD_COLUMNS = ("buildings", "pieces")


def sewer_load_forecast(
    spark: SparkSession, data_dir: str, connect_within: float = 50.0
) -> DataFrame:
    """Accumulate the load of main buildings and vacant pieces downstream to find current and future pipe overloads.

    Each main building and vacant piece connects to the nearest sewer within ``connect_within`` metres. A pipe's
    totals include its direct and upstream connections. ``overload`` is ``now`` if the buildings alone exceed its
    capacity, ``future`` if buildings and pieces together do, and ``no`` otherwise; it is null if the capacity is null.
    ``outfall_id`` is the last pipe downstream, or null if the flow enters a cycle.
    """
    inputs = Inputs(spark, data_dir)
    main_buildings = (
        inputs.buildings("building_type")
        .filter("building_type = 'main'")
        .select("building_id", "geometry")
    )
    pieces = with_geometry(
        vacant_pieces(inputs), geo.extract_polygons("geometry")
    ).select("parcel_id", "geometry")
    sources = aggregate_duplicates(
        union_all([main_buildings, pieces]),
        buildings=F.count("building_id"),
        pieces=F.count("parcel_id"),
    )
    connections = nearest_one(
        with_outline_key(sources),
        inputs.lines("sewers"),
        ["outline", *_LOAD_COLUMNS],
        "sewer_id",
        TIE_TOLERANCE,
        connect_within,
    )
    direct_loads = connections.groupBy("sewer_id").agg(
        *(F.sum(name).alias(f"own_{name}") for name in _LOAD_COLUMNS)
    )
    pipes = inputs.rows("sewers", "sewer_id", "downstream_id", "capacity").join(
        direct_loads, "sewer_id", "left"
    )
    pipes = checkpoint(pipes.fillna(0, direct_loads.columns[1:]))

    nodes = pipes.selectExpr(
        "sewer_id AS node",
        "downstream_id AS next",
        *(f"own_{name} AS total_{name}" for name in _LOAD_COLUMNS),
    )
    totals = accumulate_downstream(nodes, nodes.columns[2:]).withColumnRenamed(
        "node", "sewer_id"
    )
    overload_expr = """CASE WHEN total_buildings > capacity THEN 'now'
                       WHEN total_buildings + total_pieces > capacity THEN 'future'
                       WHEN capacity IS NOT NULL THEN 'no' END AS overload"""
    return pipes.join(totals, "sewer_id").selectExpr(
        *direct_loads.columns, *nodes.columns[2:], "outlet AS outfall_id", overload_expr
    )


@dataclass(frozen=True)
class StreetNetwork:
    """Undirected road graph. Roads connect at identical endpoints, the ``junctions``; those near a sewer are ``taps``.

    ``streets`` holds each road's ``length`` and its end nodes ``a`` and ``b``, in spatial blocks ``block`` and ``b_block``.
    """

    streets: DataFrame
    junctions: DataFrame
    taps: DataFrame

    @classmethod
    def of(
        cls, roads: DataFrame, sewers: GridLayer, tap_within: float
    ) -> StreetNetwork:
        with_endpoints = roads.withColumn(
            "ends", geo.evaluate_once(geo.end_points("geometry"))
        )
        columns = {
            "length": geo.measure("geometry").perimeter,
            "a": geo.wkb("ends[0]"),
            "b": geo.wkb("ends[1]"),
            "block": spatial_block_id("ends[0]"),
            "b_block": spatial_block_id("ends[1]"),
        }
        streets = checkpoint(with_endpoints.withColumns(columns))
        junctions = (
            streets.selectExpr("explode(ends) AS geometry")
            .distinct()
            .withColumn("node", geo.wkb("geometry"))
        )
        flagged = flag_matches(
            junctions, sewers, ["node"], "is_tap", tap_within + geo.ROUNDING_TOLERANCE
        )
        return cls(
            streets,
            junctions,
            flagged.filter("is_tap").select(spatial_block_id(), "node"),
        )


def shortest_paths_to_sewers(
    roads: DataFrame, sewers: GridLayer, tap_within: float
) -> DataFrame:
    """Return each road with its ``length`` and its shortest-path distances to a tap, ``from_start`` and ``from_end``."""
    network = StreetNetwork.of(roads, sewers, tap_within)
    streets = network.streets
    bidirectional_expr = (
        "stack(2, block, a, b, b_block, b_block, b, a, block) AS (block, a, b, b_block)"
    )
    grouped_edges = streets.selectExpr(bidirectional_expr, "length").groupBy(
        "block", "a", "b", "b_block"
    )
    start_nodes = network.taps.withColumn("source", F.lit(0))
    distances = shortest_paths(
        grouped_edges.agg(F.min("length").alias("length")), start_nodes
    )

    for node_col, distance_col in (("a", "from_start"), ("b", "from_end")):
        streets = join_lookup(
            streets,
            distances.select("node", "distance").toDF(node_col, distance_col),
            node_col,
        )
    return streets.select("road_id", "length", "from_start", "from_end", "geometry")


def ground_connection_routes(
    spark: SparkSession,
    data_dir: str,
    served_within: float = 12.0,
    tap_within: float = 5.0,
) -> DataFrame:
    """Return the sewer connection status of each project's vacant pieces and the length of any new pipe required.

    A piece within ``served_within`` metres of a sewer is ``served``. Otherwise it is an ``extension`` if a route runs
    from its centroid straight to the nearest road, ``road_id``, and then along roads to a junction within
    ``tap_within`` metres of a sewer. If no such route exists, it is ``unreachable``.
    """
    inputs = Inputs(spark, data_dir)
    key_columns = list(PROJECT_PIECE_KEY)
    sewers = on_grid(inputs.lines("sewers").select("geometry").distinct()).stored()
    pieces = with_geometry(
        vacant_project_pieces(inputs), geo.extract_polygons("geometry")
    )
    piece_centroids = checkpoint(
        centroids(
            flag_matches(
                pieces,
                sewers,
                key_columns,
                "served",
                served_within + geo.ROUNDING_TOLERANCE,
            )
        )
    )
    roads = checkpoint(
        shortest_paths_to_sewers(inputs.lines("roads"), sewers, tap_within)
    )

    unserved = piece_centroids.filter("NOT served")
    nearest_roads = nearest_one(
        unserved, roads, key_columns, "road_id", TIE_TOLERANCE
    ).join(unserved, key_columns)
    with_roads = nearest_roads.join(
        roads.withColumnRenamed("geometry", "road"), "road_id"
    )
    routes = with_roads.withColumn(
        "along", geo.evaluate_once(geo.along("road", "geometry"))
    ).selectExpr(
        *key_columns,
        "road_id",
        "distance + least(along + from_start, length - along + from_end) AS route",
    )
    status_expr = "CASE WHEN served THEN 'served' WHEN route IS NULL THEN 'unreachable' ELSE 'extension' END AS status"
    length_expr = "if(served, 0D, route) AS route_length"
    return piece_centroids.join(routes, key_columns, "left").selectExpr(
        *key_columns, status_expr, "road_id", length_expr
    )


def plan_sewer_extensions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    connect_within: float = 50.0,
    tap_within: float = 5.0,
) -> DataFrame:
    """Plan a short, shared network of new pipes along the roads for all unsewered main buildings and vacant pieces.

    A main building or vacant piece more than ``connect_within`` metres from every sewer is a *source*. It drains
    into the junction nearest its centroid, and from there along whole roads to a junction within ``tap_within``
    metres of a sewer. Returns each selected road with its ``length``, the ``next_road_id`` (null at a tap) and the
    number of ``connections`` that drain through it. The result is written to ``extensions``, and sources with no
    road path to a tap are written to ``unreachable_sources``.
    """
    inputs = Inputs(spark, data_dir)
    store = TableStore.at(spark, output_dir, "sewer-plan")
    # The join side with the search radius is replicated to more grid cells, so apply it to the sewers,
    # which are far less data than the buildings and pieces.
    search_radius = max(connect_within, tap_within) + geo.ROUNDING_TOLERANCE
    sewers = on_grid(
        inputs.lines("sewers").select("geometry").distinct(), reach=search_radius
    ).stored()
    sources, network = run_concurrently(
        spark,
        lambda: checkpoint(_unsewered_centroids(inputs, sewers, connect_within)),
        lambda: StreetNetwork.of(inputs.lines("roads"), sewers, tap_within),
    )

    # Break ties between equidistant junctions by x, then y.
    inlet = F.struct(
        "geometry.xmin", "geometry.ymin", spatial_block_id(), "node"
    ).alias("inlet")
    source_inlets = checkpoint(
        nearest_one(
            sources,
            network.junctions.select(inlet, "geometry"),
            ["source"],
            "inlet",
            TIE_TOLERANCE,
        )
    )
    inlet_loads = source_inlets.groupBy("inlet.block", "inlet.node").agg(
        F.count("*").alias("load")
    )
    edges = network.streets.withColumnRenamed("road_id", "link")
    forest = checkpoint(drainage_forest(edges, checkpoint(network.taps), inlet_loads))

    downstream_roads = forest.selectExpr("node AS next", "link AS next_road_id")
    pipes = join_lookup(forest.filter("link IS NOT NULL"), downstream_roads, "next")
    extensions = pipes.join(edges.select("link", "length"), "link").selectExpr(
        "link AS road_id", "length", "next_road_id", "load AS connections"
    )
    reachable = source_inlets.select("source", "inlet.node").join(
        forest, "node", "left_semi"
    )
    unreachable = sources.join(reachable, "source", "left_anti").select("source.*")
    output_tables = {"extensions": extensions, "unreachable_sources": unreachable}
    store.commit(
        None,
        *(TableWrite(name, df, overwrite=True) for name, df in output_tables.items()),
    )
    return store.read("extensions")


def _unsewered_centroids(
    inputs: Inputs, sewers: GridLayer, connect_within: float
) -> DataFrame:
    """Return centroids of main buildings and vacant pieces with no sewer in range, with ids in the ``source`` struct."""
    main_buildings = inputs.buildings("building_type").filter("building_type = 'main'")
    features = union_all(
        [
            main_buildings,
            with_geometry(vacant_pieces(inputs), geo.extract_polygons("geometry")),
        ]
    )
    keyed = features.select(
        F.struct("building_id", *PIECE_KEY).alias("source"), "geometry"
    )
    return centroids(
        spatial_anti_join(
            keyed, sewers, ["source"], connect_within + geo.ROUNDING_TOLERANCE
        )
    )
