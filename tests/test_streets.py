import heapq
import math
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest

from plotsift.operators.networks import spanning_forest
from plotsift.plans.sewers import plan_sewer_extensions
from plotsift.plans.streets import piece_street_frontage
from plotsift.sources.store import TableStore
from tests.support.brute import feature, find_neighbors, union_polygons
from tests.support.geometry import Shape
from tests.support.shapes import box, linestring, polygon, ring
from tests.support.tables import assert_rows_match, frame, write_tables
from tests.test_sewers import SEWER_TABLES, lines, project_onto_line, get_vertices

ZONING = [(1, "0100", "rules", box(-1000, -1000, 6000, 6000))]


def test_frontage_matches_expected_values(spark, tmp_path):
    shapes = [
        box(0, 5, 20, 25),
        box(40, 8, 60, 28),
        box(80, 9, 100, 29),
        box(204, -10, 224, 10),
    ]
    shapes += [
        polygon(ring(1000, 1000, 1100, 1100), ring(1045, 1045, 1055, 1055)),
        box(0, 5000, 20, 5020),
    ]
    roads = [
        linestring((-50, 0), (10, 0)),
        linestring((200, 0), (100, 0), (10, 0)),
        linestring((-50, 0), (200, 0)),
    ]
    roads += [
        linestring((1049, 1050), (1051, 1050)),
        linestring((0, 5000), (0, 5000)),
        None,
    ]
    tables = {
        "zoning": ZONING,
        "parcels": [(n, "key", 1, shape) for n, shape in enumerate(shapes)],
    }
    road_tables = {"roads": [(n, 1, road) for n, road in enumerate(roads)]}
    frontage_df = piece_street_frontage(
        spark, write_tables(tmp_path, tables | road_tables)
    )
    expected = [
        (0, 5.0, 26.0, False),
        (1, 8.0, 20.0, False),
        (2, 9.0, 0.0, True),
        (3, 4.0, 2 * math.sqrt(48), False),
    ]
    expected += [(4, 4.0, 40.0, False), (5, math.hypot(1029, 3950), 0.0, True)]
    assert_rows_match(frontage_df.drop("zoning_id", "area"), expected)

    without_roads_df = piece_street_frontage(spark, write_tables(tmp_path, tables))
    assert_rows_match(
        without_roads_df.drop("zoning_id", "area"),
        [(n, None, 0.0, True) for n in range(6)],
    )


def test_frontage_matches_boundary_length_within_road_buffers(spark, data, world):
    frontage_by_piece = {
        row[:2]: row for row in piece_street_frontage(spark, data).collect()
    }
    pieces = [feature(union_polygons([piece]), piece) for piece in world.vacant_pieces]
    roads = lines(world, "roads")
    assert len(frontage_by_piece) == len(pieces)
    for piece, nearby_roads in find_neighbors(pieces, roads, 9):
        row, boundary = (
            frontage_by_piece[piece.parcel_id, piece.zoning_id],
            piece.shape.java.getBoundary(),
        )
        # Buffer each segment separately, since buffering a whole line smooths out slight bends.
        segments = [
            Shape.read(linestring(*endpoints)).java
            for road in nearby_roads
            for endpoints in pairwise(get_vertices(road))
        ]

        def measure_frontage(buffer_distance):
            remaining_boundary = boundary
            for segment in segments:
                remaining_boundary = remaining_boundary.difference(
                    segment.buffer(buffer_distance, 64)
                )
            return boundary.getLength() - remaining_boundary.getLength()

        distance = min(
            piece.shape.distance(road.shape) for road in nearby_roads or roads
        )
        assert (row.street_distance, row.landlocked) == (
            pytest.approx(distance),
            distance > 8,
        )
        assert (
            measure_frontage(7.999) - 1e-6
            <= row.frontage
            <= measure_frontage(8.01) + 1e-6
        )


@pytest.mark.parametrize("max_task_links", [20, 10**6])
def test_spanning_forest_matches_kruskal(spark, max_task_links):
    rng = Random(0)
    edges = [
        (n, rng.randrange(9), *(100 * (n % 2) + rng.randrange(40) for _ in "ab"))
        for n in range(300)
    ]
    components = {node: {node} for node in range(140)}
    expected = []
    for edge_id, _, a, b in sorted(edges, key=lambda row: row[1]):
        if components[a] is not components[b]:
            expected.append((edge_id,))
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    edges_df = frame(spark, "link bigint, cost bigint, a bigint, b bigint", edges)
    assert_rows_match(spanning_forest(edges_df, max_task_links), expected)


def test_sewer_plan_prefers_shared_pipe_over_separate_shortest_paths(spark, tmp_path):
    # The two inlets are 100 m apart, and each is about 500 m by road from its nearest sewer tap.
    road_vertices = [
        [(0, 0), (0, 250)],
        [(0, 500), (0, 250)],
        [(100, 0), (110, 250), (100, 500)],
        [(0, 500), (100, 500)],
    ]
    road_vertices += [
        [(0, 0), (100, 0)],
        [(0, 250), (-300, 250)],
        [(0, 500), (9, 509), (0, 500)],
        [(3000, 0), (3100, 0)],
    ]
    houses = [(-20, 510), (110, 510), (120, 520), (0, 30), (40, 60), (3000, 20)]
    tables = {
        "roads": [(n, 1, linestring(*points)) for n, points in enumerate(road_vertices)]
        * 2,
        "sewers": [(1, None, 1, 9, linestring((0, 0), (100, 0)))],
        "buildings": [
            (n, 1, "main", box(x, y, x + 10, y + 10)) for n, (x, y) in enumerate(houses)
        ],
    }
    plan_df = plan_sewer_extensions(
        spark, write_tables(tmp_path, tables), str(tmp_path / "plan")
    )
    assert_rows_match(
        plan_df, [(0, 250.0, None, 3), (1, 250.0, 0, 3), (3, 100.0, 1, 2)]
    )
    assert_rows_match(
        TableStore(spark, tmp_path / "plan").read("unreachable_sources"),
        [(5, None, None)],
    )


def test_no_roads_yields_empty_plan_and_all_sources_unreachable(spark, tmp_path):
    data = write_tables(tmp_path, SEWER_TABLES | {"roads": [], "sewers": []})
    assert_rows_match(plan_sewer_extensions(spark, data, str(tmp_path / "plan")), [])
    expected = [(1, None, None), (2, None, None), *((None, n, 1) for n in range(4))]
    assert_rows_match(
        TableStore(spark, tmp_path / "plan").read("unreachable_sources"), expected
    )


def test_sewer_plan_connects_reachable_inlets_within_mst_length(spark, data, world):
    sewers = lines(world, "sewers")
    roads = {road.road_id: road for road in lines(world, "roads")}
    endpoints = {}
    adjacency = defaultdict(list)
    tap_nodes = set()
    for road, nearby_sewers in find_neighbors(roads.values(), sewers, 5):
        points = get_vertices(road)
        endpoints[road.road_id] = a, b = points[0], points[-1]
        adjacency[a].append((b, road.shape.length))
        adjacency[b].append((a, road.shape.length))
        tap_nodes |= {
            node
            for node in (a, b)
            if any(
                project_onto_line(get_vertices(sewer), *node)[0] <= 5 + 1e-9
                for sewer in nearby_sewers
            )
        }

    def compute_shortest_distances(start_nodes):
        queue = [(0.0, start) for start in start_nodes]
        distances = {}
        while queue:
            distance, node = heapq.heappop(queue)
            if distances.setdefault(node, distance) == distance:
                for neighbor, length in adjacency[node]:
                    heapq.heappush(queue, (distance + length, neighbor))
        return distances

    houses = [
        building for building in world.buildings if building.building_type == "main"
    ]
    sources_per_inlet = Counter()
    tap_distances = compute_shortest_distances(tap_nodes)
    for source, nearby_sewers in find_neighbors(
        [*houses, *(feature(union_polygons([p])) for p in world.vacant_pieces)],
        sewers,
        50,
    ):
        if not nearby_sewers:
            centroid = source.shape.java.getCentroid()
            centroid = centroid.getX(), centroid.getY()
            min_distance = min(math.dist(centroid, node) for node in adjacency)
            sources_per_inlet[
                min(
                    node
                    for node in adjacency
                    if math.dist(centroid, node) <= min_distance + 1e-6
                )
            ] += 1
    pending_inlets, mst_nodes, mst_length = (
        {inlet for inlet in sources_per_inlet if inlet in tap_distances},
        set(tap_nodes),
        0.0,
    )
    while pending_inlets:
        distance, inlet = min(
            (distance, node)
            for node, distance in compute_shortest_distances(mst_nodes).items()
            if node in pending_inlets
        )
        pending_inlets, mst_nodes, mst_length = (
            pending_inlets - {inlet},
            mst_nodes | {inlet},
            mst_length + distance,
        )

    plan = {row.road_id: row for row in plan_sewer_extensions(spark, data).collect()}
    downstream_road_by_node = dict.fromkeys(tap_nodes)
    frontier = list(tap_nodes)
    for node in frontier:
        for road_id in (
            road_id
            for road_id in plan
            if node in endpoints[road_id] and road_id != downstream_road_by_node[node]
        ):
            [neighbor] = set(endpoints[road_id]) - {node}
            assert (
                neighbor not in downstream_road_by_node
                and plan[road_id].next_road_id == downstream_road_by_node[node]
            )
            downstream_road_by_node[neighbor] = road_id
            frontier.append(neighbor)
    expected_connections = Counter()
    for inlet in sources_per_inlet.keys() & tap_distances.keys():
        road_id = downstream_road_by_node[inlet]
        while road_id is not None:
            expected_connections[road_id], road_id = (
                expected_connections[road_id] + sources_per_inlet[inlet],
                plan[road_id].next_road_id,
            )
    assert plan and expected_connections == {
        road_id: row.connections for road_id, row in plan.items()
    }
    assert sum(row.length for row in plan.values()) <= mst_length + 1e-6
