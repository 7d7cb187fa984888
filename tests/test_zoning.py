import pytest

from plotsift.operators.joins import overlay
from plotsift.operators.layers import usable_shapes
from plotsift.plans import zoning
from plotsift.sources.inputs import Inputs
from tests.support.brute import feature, find_neighbors, union_polygons
from tests.support.geometry import Shape
from tests.support.shapes import box, polygon
from tests.support.tables import assert_rows_match, layer


def test_dissolved_areas_match_global_union(spark, data, world):
    dissolved_areas = [
        feature(polygon) for polygon in union_polygons(world.residential).polygons
    ]
    expected = [
        (
            s.area,
            s.length,
            s.holes,
            sum((s & row.shape).area > 0 for row in neighbors),
            *s.bounds,
            s,
        )
        for s, neighbors in (
            (area.shape, neighbors)
            for area, neighbors in find_neighbors(dissolved_areas, world.residential)
        )
    ]
    assert_rows_match(zoning.dissolve_residential_zoning(spark, data), expected)


def test_gaps_match_per_zone_difference(spark, data, world):
    expected = [
        (zone.id, gap.area, gap.area / zone.shape.area, *gap.bounds, gap)
        for zone, neighbors in find_neighbors(
            world.zones, [row for row in world.zoning if row.code]
        )
        for gap in (zone.shape - union_polygons(neighbors)).polygons
    ]
    assert_rows_match(zoning.zoning_gaps(spark, data), expected)


@pytest.mark.parametrize("tile_size", [7, 1024])
def test_snapping_aligns_nearby_edges_and_preserves_parcel_splits(spark, tile_size):
    parcels_df = layer(
        spark, "parcel_id", [box(0, 0, 20, 30), box(20, 0, 40, 30), box(40, 0, 60, 30)]
    )
    zoning_shapes = [
        polygon([(0, 0), (19, 0), (21, 30), (0, 30)]),
        polygon([(19, 0), (50, 0), (50, 30), (21, 30)]),
        box(58, 0, 59, 30),
    ]
    snapped_df = zoning.snap_zoning(
        layer(spark, "zoning_id", zoning_shapes),
        parcels_df,
        tolerance=2,
        tile_size=tile_size,
    )
    expected = [
        (0, 1, 1, box(0, 0, 20, 30)),
        (1, 1, 1, box(20, 0, 50, 30)),
        (2, 0, 0, zoning_shapes[2]),
    ]
    assert_rows_match(
        snapped_df.select(
            "zoning_id", "slivers_added", "slivers_removed", "geometry.wkb"
        ),
        [(*attributes, Shape.read(shape)) for *attributes, shape in expected],
    )


def test_snapping_keeps_every_shape_valid_and_removes_most_slivers(spark, data, world):
    inputs = Inputs(spark, data)
    snapped_df = usable_shapes(zoning.snap_zoning_to_parcels(spark, data).drop("area"))
    assert_rows_match(
        snapped_df.select("zoning_id", "area_before"),
        [(row.zoning_id, row.shape.area) for row in world.zoning],
    )
    slivers_before, slivers_after = (
        overlay(inputs.parcels(), zoning_df, above=1e-6)
        .filter("geometry.area < 5")
        .count()
        for zoning_df in (inputs.zoning(), snapped_df)
    )
    assert slivers_after <= slivers_before / 10 and slivers_before > 0
