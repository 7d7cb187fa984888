"""Tests for the intersection fast path for polygons whose boundaries cross cleanly.

The fast path skips the general overlay and must produce byte-identical WKB.
"""

import math
from random import Random

from tests.support.shapes import polygon
from tests.support.tables import frame
from tests.test_small_shapes import (
    measure_allocated_bytes,
    create_wkb_decoder,
    get_static_method,
)


def generate_star_ring(rng, x, y, min_radius, max_radius):
    """Generate a star-shaped ring around a center point, with a random start angle and orientation."""
    num_vertices = rng.randint(5, 12)
    phase = rng.random()
    orientation = rng.choice([-1, 1])
    polar_coords = [
        (
            orientation * math.tau * (i / num_vertices + phase),
            rng.uniform(min_radius, max_radius),
        )
        for i in range(num_vertices)
    ]
    return [
        (150_000 + x + radius * math.cos(angle), 210_000 + y + radius * math.sin(angle))
        for angle, radius in polar_coords
    ]


def test_intersection_wkb_matches_general_overlay_with_and_without_holes(spark):
    rng = Random(2)
    read_wkb = create_wkb_decoder(spark)
    jts = spark._jvm.org.locationtech.jts
    general_overlay = jts.operation.overlayng.OverlayNGRobust.overlay
    write_wkb = jts.io.WKBWriter().write

    def generate_polygon():
        x, y = rng.uniform(0, 20), rng.uniform(0, 20)
        return polygon(
            *[generate_star_ring(rng, x, y, 90, 100)] * (rng.random() < 0.25),
            generate_star_ring(rng, x, y, 6, 20),
        )

    pairs = [
        (pair_id, generate_polygon(), generate_polygon()) for pair_id in range(800)
    ]
    crossing_pairs = [
        pair
        for pair in pairs
        if read_wkb(pair[1]).getBoundary().crosses(read_wkb(pair[2]))
    ]
    pairs_df = frame(spark, "id bigint, a binary, b binary", crossing_pairs)
    actual = dict(pairs_df.selectExpr("id", "geo_intersection(a, b).wkb").collect())
    assert len(crossing_pairs) > 700
    assert actual == {
        pair_id: write_wkb(general_overlay(read_wkb(a), read_wkb(b), 1))
        for pair_id, a, b in crossing_pairs
    }


def test_clipping_parcel_at_zone_boundary_avoids_topology_graph_allocation(spark):
    read_wkb = create_wkb_decoder(spark)
    fast_intersection = get_static_method(spark, "plotsift.Overlay", "cut")
    parcel = read_wkb(polygon([(0, 0), (30, 0), (30, 20), (0, 20)]))
    zone = read_wkb(polygon([(-9, 5), (40, 9), (15, 90)]))
    general_overlay = get_static_method(
        spark, "org.locationtech.jts.operation.overlayng.OverlayNGRobust", "overlay"
    )
    overhead_bytes = measure_allocated_bytes(
        spark,
        get_static_method(spark, "plotsift.Overlay", "makeValid"),
        None,
        read_wkb(polygon()),
    )
    general_overlay_bytes = (
        measure_allocated_bytes(spark, general_overlay, None, parcel, zone, 1)
        - overhead_bytes
    )
    assert (
        measure_allocated_bytes(spark, fast_intersection, None, parcel, zone)
        - overhead_bytes
        < general_overlay_bytes / 4
    )
