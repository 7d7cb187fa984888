"""Tests that screening skips intersections, measurements and reads that cannot affect its result."""

import math
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from plotsift.functions import geometry as geo
from plotsift.operators.joins import spatial_anti_join
from plotsift.sources.store import TableStore
from tests.support.shapes import box, polygon
from tests.support.tables import assert_rows_match, frame, layer
from tests.test_crossings import generate_star_ring
from tests.test_small_shapes import generate_lattice_ring

NUM_SHEDS = 20_000


def geometry_pairs(spark):
    """Return valid pairs of star polygons and of rotated lattice polygons.

    Some stars are holes, and the lattice edges often coincide up to rounding error.
    """
    rng = Random(6)

    def generate_star_polygon():
        x, y = rng.uniform(0, 40), rng.uniform(0, 40)
        return polygon(
            *[generate_star_ring(rng, x, y, 90, 100)] * (rng.random() < 0.25),
            generate_star_ring(rng, x, y, 6, 20),
        )

    def generate_rotated_polygon(angle):
        cos = 9 * math.cos(angle)
        sin = 9 * math.sin(angle)
        return polygon(
            [
                (150_000 + x * cos - y * sin, 210_000 + x * sin + y * cos)
                for x, y in generate_lattice_ring(rng)[:4]
            ]
        )

    pairs = [
        pair
        for n in range(2000)
        for pair in (
            (generate_star_polygon(), generate_star_polygon()),
            (generate_rotated_polygon(n % 3), generate_rotated_polygon(n % 3)),
        )
    ]
    valid_df = frame(spark, "a binary, b binary", pairs).filter(
        "geo_is_valid(a) AND geo_is_valid(b)"
    )
    return valid_df.select(*(geo.from_wkb(name).alias(name) for name in "ab"))


def test_intersection_above_preserves_large_intersections_and_skips_most_small_ones(
    spark,
):
    intersections = (
        geometry_pairs(spark)
        .select(geo.intersection("a", "b"), geo.intersection_above("a", "b", 81))
        .collect()
    )
    large_preserved = [
        exact == pruned
        for exact, pruned in intersections
        if exact.area > 81 - geo.AREA_TOLERANCE
    ]
    small_skipped = [
        pruned.area == 0 for exact, pruned in intersections if 0 < exact.area < 40
    ]
    assert len(large_preserved) > 500 and all(large_preserved)
    assert sum(small_skipped) > 0.6 * len(small_skipped) > 200


def test_within_gap_matches_distance_comparison(spark):
    gaps_df = geometry_pairs(spark).withColumn(
        "gap", F.explode(F.lit([geo.ROUNDING_TOLERANCE, 2.0]))
    )
    result_df = gaps_df.selectExpr(
        "geo_within_gap(a.wkb, b.wkb, gap)", "geo_distance(a.wkb, b.wkb) <= gap"
    )
    assert_rows_match(result_df.distinct(), [(False, False), (True, True)])


def test_high_cardinality_keys_are_not_dictionary_encoded(spark, tmp_path):
    df = spark.range(0, 9000, 1, 1).selectExpr(
        "id div 3 AS id", "string(id div 3) AS capakey", "'rules' AS label"
    )
    assert (
        TableStore(spark, str(tmp_path)).replace("plots", df).collect() == df.collect()
    )
    [parquet_file] = tmp_path.rglob("*.parquet")
    columns = pq.read_metadata(parquet_file).row_group(0).to_dict()["columns"]
    assert [
        column["path_in_schema"] for column in columns if column["has_dictionary_page"]
    ] == ["label"]
