"""Tests that the fast paths for small geometries match the general JTS algorithms at lower cost."""

import math
from random import Random

from plotsift.functions import geometry as geo
from tests.support.shapes import polygon
from tests.support.tables import frame


def generate_lattice_ring(rng):
    """Generate a short ring on a tiny lattice, so that edges often touch, cross, overlap or have zero length."""
    return [(rng.randrange(5), rng.randrange(5)) for _ in range(rng.randint(3, 7))]


def create_wkb_decoder(spark):
    return spark._jvm.org.locationtech.jts.io.WKBReader().read


def get_static_method(spark, class_name, method_name):
    java_class = (
        spark._jsparkSession.sharedState().jarClassLoader().loadClass(class_name)
    )
    method = next(
        method
        for method in java_class.getDeclaredMethods()
        if method.getName() == method_name
    )
    method.setAccessible(True)
    return method


def measure_allocated_bytes(spark, method, target, *args):
    """Return the bytes allocated by one Java method call, excluding the Py4J call overhead."""
    java_lang = spark._jvm.java.lang
    thread_bean = java_lang.management.ManagementFactory.getThreadMXBean()
    methods = java_lang.Class.forName("com.sun.management.ThreadMXBean").getMethods()
    allocation_getter = next(
        method
        for method in methods
        if method.getName() == "getCurrentThreadAllocatedBytes"
    )
    empty_args, java_args = (
        spark.sparkContext._gateway.new_array(java_lang.Object, size)
        for size in (0, len(args))
    )
    for i, arg in enumerate(args):
        java_args[i] = arg

    def measure_min_allocation(*call):
        samples = []
        for _ in range(6):
            samples.append(allocation_getter.invoke(thread_bean, empty_args))
            call[0].invoke(*call[1:])
        return min(after - before for before, after in zip(samples, samples[1:]))

    return measure_min_allocation(method, target, java_args) - measure_min_allocation(
        allocation_getter, thread_bean, empty_args
    )


def test_short_ring_validity_matches_jts(spark):
    rng = Random(0)
    read_wkb = create_wkb_decoder(spark)
    polygons = [polygon(generate_lattice_ring(rng)) for _ in range(2000)] + [
        polygon([(0, 0), (4, 0), (float("inf"), 4)])
    ]
    df = frame(spark, "id bigint, shape binary", list(enumerate(polygons)))
    validity_by_id = dict(
        df.select("id", geo.parse("shape").status == "valid").collect()
    )
    assert validity_by_id == {
        i: read_wkb(wkb).isValid() for i, wkb in enumerate(polygons)
    }
    assert 300 < sum(validity_by_id.values()) < 1700


def test_simple_parcel_validation_avoids_index_allocation(spark):
    parcel = create_wkb_decoder(spark)(
        polygon([(0, 0), (20, 1), (21, 10), (10, 9), (11, 20), (1, 19)])
    )
    jts_is_valid = next(
        method
        for method in parcel.getClass().getMethods()
        if method.getName() == "isValid"
    )
    make_valid = get_static_method(spark, "plotsift.Overlay", "makeValid")
    empty_polygon = create_wkb_decoder(spark)(polygon())
    net_allocated_bytes = measure_allocated_bytes(
        spark, make_valid, None, parcel
    ) - measure_allocated_bytes(spark, make_valid, None, empty_polygon)
    assert (
        net_allocated_bytes < measure_allocated_bytes(spark, jts_is_valid, parcel) / 2
    )


def test_small_geometry_intersection_wkb_matches_jts_overlay(spark):
    rng = Random(1)
    read_wkb = create_wkb_decoder(spark)
    jts = spark._jvm.org.locationtech.jts
    jts_overlay = jts.operation.overlayng.OverlayNGRobust.overlay
    write_wkb = jts.io.WKBWriter().write

    def generate_valid_polygon(angle):
        cos, sin = math.cos(angle), math.sin(angle)
        while True:
            wkb = polygon(
                [
                    (150_000 + x * cos - y * sin, 210_000 + x * sin + y * cos)
                    for x, y in generate_lattice_ring(rng)
                ]
            )
            if read_wkb(wkb).isValid():
                return wkb

    pairs = [
        (i, generate_valid_polygon(i % 3), generate_valid_polygon(i % 3))
        for i in range(400)
    ]
    crossing_pairs = [
        pair
        for pair in pairs
        if read_wkb(pair[1]).getBoundary().crosses(read_wkb(pair[2]))
    ]
    df = frame(spark, "id bigint, a binary, b binary", crossing_pairs)
    actual = dict(df.selectExpr("id", "geo_intersection(a, b).wkb").collect())
    assert len(crossing_pairs) > 200
    assert actual == {
        i: write_wkb(jts_overlay(read_wkb(a), read_wkb(b), 1))
        for i, a, b in crossing_pairs
    }


def test_parcel_intersection_avoids_index_allocation(spark):
    read_wkb = create_wkb_decoder(spark)
    intersection = get_static_method(spark, "plotsift.Overlay", "intersection")
    sawtooth_edge = [(x, 20 + 5 * (x % 2)) for x in range(30, -1, -1)]
    parcel = read_wkb(polygon([(0, 0), (30, 0), *sawtooth_edge]))
    zone = read_wkb(polygon([(-9, 5), (40, 9), (40, 50), (-9, 50)]))
    jts_overlay = get_static_method(
        spark, "org.locationtech.jts.operation.overlayng.OverlayNGRobust", "overlay"
    )
    jts_allocated_bytes = measure_allocated_bytes(
        spark, jts_overlay, None, parcel, zone, 1
    )
    assert (
        measure_allocated_bytes(spark, intersection, None, parcel, zone)
        < 0.7 * jts_allocated_bytes
    )
