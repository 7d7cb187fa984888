import heapq
import math
from collections import Counter, defaultdict
from itertools import pairwise

from plotsift.plans.sewers import ground_connection_routes, sewer_load_forecast
from tests.support.brute import (
    trace_downstream,
    feature,
    find_neighbors,
    union_polygons,
)
from tests.support.shapes import box, linestring
from tests.support.tables import assert_rows_match, write_tables

# Three parcels along an L-shaped road connected to a sewer, and a fourth on a disconnected road.
SEWER_TABLES = {
    "project_zones": [(1, "all", box(-100, -100, 9000, 9000))],
    "zoning": [(1, "0100", "rules", box(-100, -100, 9000, 9000))],
    "parcels": [
        (n, "key", 1, box(x, y, x + 20, y + 20))
        for n, (x, y) in enumerate([(0, 12), (100, 50), (290, 500)])
    ]
    + [(3, "key", 1, box(5000, 0, 5020, 20))],
    "buildings": [
        (n, 1, "annex" if n == 3 else "main", box(60, 40, 70, 50)) for n in (1, 1, 2, 3)
    ],
    "roads": [
        (7, 1, linestring((105, 0), (200, 0), (300, 0))),
        (8, 1, linestring((300, 100), (300, 0))),
        (5, 1, linestring((300, 0), (300, 100))),
        (9, 1, linestring((5000, -10), (5100, -10))),
        (2, 1, linestring((300, 510), (300, 510))),
    ],
    "sewers": [
        (1, 2, 1, 1, linestring((0, 0), (50, 0))),
        (2, 3, 1, 3, linestring((50, 0), (100, 0))),
        (3, 99, 1, 1, None),
        (4, 4, 1, None, linestring((50, 0), (100, 0))),
    ],
}


def lines(world, table):
    rows = (
        row
        for row in world.distinct(table)
        if row.shape and row.shape.kind == "LineString"
    )
    return [row for row in rows if not row.shape.empty and row.shape.java.isValid()]


def get_vertices(row):
    return [tuple(point) for point in row.shape.vertices]


def project_onto_line(points, x, y):
    """Return the distance from (x, y) to a line and the offset along the line of the first nearest point."""
    candidates, offset = [], 0.0
    for a, b in pairwise(points):
        if length := math.dist(a, b):
            fraction = min(
                1,
                max(
                    0,
                    ((x - a[0]) * (b[0] - a[0]) + (y - a[1]) * (b[1] - a[1]))
                    / length**2,
                ),
            )
            projection = [start + fraction * (end - start) for start, end in zip(a, b)]
            candidates.append(
                (math.dist(projection, (x, y)), offset + fraction * length)
            )
            offset += length
    return min(candidates)


def test_sewer_loads_match_hand_computed_values(spark, tmp_path):
    expected = [
        (1, 0, 1, 0, 1, 3, "no"),
        (2, 2, 1, 2, 2, 3, "future"),
        (3, 0, 0, 2, 2, 3, "now"),
    ]
    assert_rows_match(
        sewer_load_forecast(spark, write_tables(tmp_path, SEWER_TABLES)),
        [*expected, (4, 0, 0, 0, 0, None, None)],
    )


def test_connection_routes_match_hand_computed_values(spark, tmp_path):
    routes_df = ground_connection_routes(
        spark, write_tables(tmp_path, SEWER_TABLES)
    ).drop("project_id", "zoning_id")
    expected = [
        (0, "served", None, 0.0),
        (1, "extension", 7, 60.0 + 5),
        (2, "extension", 5, 410.0 + 100 + 195),
    ]
    assert_rows_match(routes_df, [*expected, (3, "unreachable", 9, None)])


def test_all_grounds_are_unreachable_without_roads_and_sewers(spark, tmp_path):
    data = write_tables(tmp_path, SEWER_TABLES | {"roads": [], "sewers": []})
    assert_rows_match(
        ground_connection_routes(spark, data),
        [(1, n, 1, "unreachable", None, None) for n in range(4)],
    )
    assert_rows_match(sewer_load_forecast(spark, data), [])


def test_sewer_loads_match_brute_force_downstream_traversal(spark, data, world):
    sewers = world.distinct("sewers")
    downstream_by_id = {sewer.sewer_id: sewer.downstream_id for sewer in sewers}
    houses = [
        building for building in world.buildings if building.building_type == "main"
    ]
    direct_loads, total_loads = Counter(), Counter()
    for source_type, sources in enumerate(
        [houses, [feature(union_polygons([piece])) for piece in world.vacant_pieces]]
    ):
        for source, nearby_sewers in find_neighbors(
            sources, lines(world, "sewers"), 50
        ):
            if distances := {
                sewer.sewer_id: source.shape.distance(sewer.shape)
                for sewer in nearby_sewers
            }:
                nearest_id = min(
                    sewer_id
                    for sewer_id in distances
                    if distances[sewer_id] <= min(distances.values()) + 1e-6
                )
                direct_loads[nearest_id, source_type] += 1
                total_loads.update(
                    (sewer_id, source_type)
                    for sewer_id in trace_downstream(nearest_id, downstream_by_id)
                )

    def build_expected_row(sewer_id, capacity):
        last_id = trace_downstream(sewer_id, downstream_by_id)[-1]
        current_load = total_loads[sewer_id, 0]
        future_load = total_loads[sewer_id, 0] + total_loads[sewer_id, 1]
        overload = (
            None
            if capacity is None
            else (
                "now"
                if current_load > capacity
                else "future" if future_load > capacity else "no"
            )
        )
        outfall = None if downstream_by_id[last_id] in downstream_by_id else last_id
        return (
            sewer_id,
            direct_loads[sewer_id, 0],
            direct_loads[sewer_id, 1],
            current_load,
            total_loads[sewer_id, 1],
            outfall,
            overload,
        )

    assert_rows_match(
        sewer_load_forecast(spark, data),
        [build_expected_row(sewer.sewer_id, sewer.capacity) for sewer in sewers],
    )


def test_connection_routes_match_multi_source_dijkstra(spark, data, world):
    sewers = lines(world, "sewers")
    roads = {
        road.road_id: (get_vertices(road), road.shape.length)
        for road in lines(world, "roads")
    }
    adjacency = defaultdict(list)
    queue = []
    min_costs = {}
    for road, nearby_sewers in find_neighbors(lines(world, "roads"), sewers, 5):
        points, length = roads[road.road_id]
        for node, neighbor in ((points[0], points[-1]), (points[-1], points[0])):
            adjacency[node].append((neighbor, length))
            if any(
                project_onto_line(get_vertices(sewer), *node)[0] <= 5 + 1e-9
                for sewer in nearby_sewers
            ):
                heapq.heappush(queue, (0.0, node))
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in min_costs:
            min_costs[node] = cost
            for neighbor, length in adjacency[node]:
                heapq.heappush(queue, (cost + length, neighbor))

    def find_route(ground):
        centroid = ground.shape.java.getCentroid()
        x, y = centroid.getX(), centroid.getY()
        projections = {
            road_id: project_onto_line(points, x, y)
            for road_id, (points, _) in roads.items()
        }
        min_distance = min(projections.values())[0]
        road_id = min(
            road_id
            for road_id, (distance, _) in projections.items()
            if distance <= min_distance + 1e-6
        )
        (distance, offset), (points, length) = projections[road_id], roads[road_id]
        network_distance = min(
            offset + min_costs.get(points[0], math.inf),
            length - offset + min_costs.get(points[-1], math.inf),
        )
        return (
            ("extension", road_id, distance + network_distance)
            if network_distance < math.inf
            else ("unreachable", road_id, None)
        )

    grounds = [
        feature(union_polygons([piece]), piece) for piece in world.vacant_project_pieces
    ]
    expected = [
        (
            ground.project_id,
            ground.parcel_id,
            ground.zoning_id,
            *(("served", None, 0.0) if nearby_sewers else find_route(ground)),
        )
        for ground, nearby_sewers in find_neighbors(grounds, sewers, 12)
    ]
    assert_rows_match(ground_connection_routes(spark, data), expected)
