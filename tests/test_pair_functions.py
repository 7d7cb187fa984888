import math

from tests.support.shapes import box, polygon


def test_intersects_decodes_zone_once_for_all_parcels(spark):
    ring = [
        (100 * math.cos(math.tau * step / 480), 100 * math.sin(math.tau * step / 480))
        for step in range(480)
    ]
    java_lang = spark._jvm.java.lang
    no_args = spark.sparkContext._gateway.new_array(spark._jvm.java.lang.Object, 0)
    thread_bean = java_lang.management.ManagementFactory.getThreadMXBean()
    methods = java_lang.Class.forName("com.sun.management.ThreadMXBean").getMethods()
    allocated_bytes_method = next(
        method
        for method in methods
        if method.getName() == "getCurrentThreadAllocatedBytes"
    )
    num_parcels = 20_000

    def measure_allocated_bytes(zone_wkb):
        """Return the bytes allocated by the calling JVM thread, which is where a query on literal rows runs."""
        parcel_expr = "geo_box(n / 1000D, 0D, n / 1000D + 1, 1D).wkb"
        match_count_expr = f"size(filter(sequence(1, count), n -> geo_intersects({parcel_expr}, zone)))"
        query = spark.sql(
            f"SELECT {match_count_expr} FROM VALUES ({num_parcels}, X'{zone_wkb.hex()}') AS zones(count, zone)"
        )
        bytes_before = allocated_bytes_method.invoke(thread_bean, no_args)
        assert query.collect() == [(num_parcels,)]
        return allocated_bytes_method.invoke(thread_bean, no_args) - bytes_before

    baseline_bytes = min(
        measure_allocated_bytes(box(-100, -100, 100, 100)) for _ in range(2)
    )
    zone_wkb = polygon(ring)
    assert (
        measure_allocated_bytes(zone_wkb) - baseline_bytes
        < num_parcels * len(zone_wkb) / 2
    )
