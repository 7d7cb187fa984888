import math
from itertools import product

import pytest

from plotsift.plans import loading
from plotsift.sources.map_tiles import read_tiles
from plotsift.sources.store import TableStore
from tests.support.brute import group
from tests.support.geometry import Shape
from tests.support.shapes import box
from tests.support.tables import assert_rows_match

FEATURE_LAYER_NAMES = ("buildings", "zoning", "parcels")
LAYERS = ("project_zones", *FEATURE_LAYER_NAMES)


def test_every_row_is_loaded_or_quarantined(spark, data, world, tmp_path):
    expected = [
        (
            name,
            row.feature_id,
            row.status,
            *((s.kind, s.srid, 31370, *s.bounds) if (s := row.shape) else [None] * 7),
        )
        for name in LAYERS
        for row in world.rows(name)
    ]
    assert_rows_match(loading.load_layers(spark, data, tmp_path), expected)
    store = TableStore(spark, tmp_path)
    rejected = [
        (name, row.feature_id, row.raw)
        for name in LAYERS
        for row in world.rows(name)
        if row.status != "valid"
    ]
    assert_rows_match(
        store.read("quarantine").select("layer", "feature_id", "original"), rejected
    )
    assert_rows_match(
        store.read("parcels").select("parcel_id", "capakey"),
        [(p.parcel_id, p.capakey) for p in world.parcels],
    )


def test_repair_preserves_valid_geometries_and_covers_vertices_of_invalid_ones(
    spark, data, world, tmp_path
):
    repaired = {
        (row.layer, row.feature_id): row
        for row in loading.repair_layers(spark, data, tmp_path).collect()
    }
    unrepairable = []
    for name in LAYERS:
        for source in world.distinct(name):
            if (
                source.status not in ("valid", "invalid")
                or "Polygon" not in source.shape.kind
            ):
                unrepairable.append((name, source.feature_id, source.status))
                continue
            row = repaired.pop((name, source.feature_id))
            shape = Shape.read(row.geometry)
            assert row.repaired == (source.status == "invalid") and row[
                3:9
            ] == pytest.approx(shape.measures)
            if row.repaired:
                vertices = [
                    Shape.read(f"POINT ({x} {y})") for x, y in source.shape.vertices
                ]
                assert shape.java.isValid() and all(
                    shape.distance(vertex) < 1e-9 for vertex in vertices
                )
            else:
                assert shape.vertices.tolist() == source.shape.vertices.tolist()
    assert not repaired
    assert_rows_match(
        TableStore(spark, tmp_path)
        .read("quarantine")
        .select("layer", "feature_id", "status"),
        unrepairable,
    )


def test_measures_match_brute_force(spark, data, world):
    def compute_measures(shape):
        centroid = Shape.of(shape.java.getCentroid()).bounds[:2]
        return (
            len(shape.polygons),
            shape.holes,
            shape.area,
            shape.length,
            *centroid,
            shape.area > 300,
            shape,
        )

    actual = loading.measure_layers(spark, data).collect()
    assert_rows_match(
        actual,
        [
            (name, row.feature_id, *compute_measures(row.shape))
            for name in FEATURE_LAYER_NAMES
            for row in world.usable(name)
        ],
    )
    assert {Shape.read(row.geometry).kind for row in actual} == {"MultiPolygon"}


def test_simplify_outlines_stays_within_tolerance_and_preserves_topology(
    spark, data, world
):
    def get_vertex_set(shape):
        return set(map(tuple, shape.vertices))

    originals = {
        (name, row.feature_id): row.shape
        for name in ("zoning", "project_zones")
        for row in world.usable(name)
    }
    rows = loading.simplify_outlines(spark, data).collect()
    assert len(rows) == len(originals)
    for row in rows:
        before = originals[row.layer, row.feature_id]
        after = Shape.read(row.geometry)
        assert after.java.isValid() and (len(after.polygons), after.holes) == (
            len(before.polygons),
            before.holes,
        )
        assert before.strays_from(after) <= 8
        assert get_vertex_set(after) <= get_vertex_set(before)
        assert (row.vertices_before, row.area_before) == pytest.approx(
            (len(before.vertices), before.area)
        )
        assert (row.vertices_after, row.area_after) == pytest.approx(
            (len(after.vertices), after.area)
        )
    assert (
        sum(row.vertices_after for row in rows)
        <= sum(row.vertices_before for row in rows) * 2 / 3
    )


def test_tiles_match_brute_force_and_can_be_read_by_range(spark, data, world, tmp_path):
    fragments = []
    for name in FEATURE_LAYER_NAMES:
        for row in world.usable(name):
            xmin, ymin, xmax, ymax = (
                math.floor(bound / 500) for bound in row.shape.bounds
            )
            for x, y in product(range(xmin, xmax + 1), range(ymin, ymax + 1)):
                tile = Shape.read(box(500 * x, 500 * y, 500 * x + 500, 500 * y + 500))
                if area := (row.shape & tile).area:
                    fragments.append(((name, x, y), tile.covers(row.shape), area))
    fragments_by_tile = group(fragments, lambda fragment: fragment[0])
    expected = [
        (*tile, len(parts), sum(p[1] for p in parts), sum(p[2] for p in parts))
        for tile, parts in fragments_by_tile.items()
    ]
    assert_rows_match(loading.tile_layers(spark, data, tmp_path), expected)

    # Corrupt the sheet partitions further east to verify that a range read prunes them.
    for path in tmp_path.glob("*/*/table=parcels/sheet_x=[1-9]*/*/*.parquet"):
        path.write_bytes(b"not parquet")
    in_range = [
        key
        for key, _, _ in fragments
        if key[0] == "parcels" and -1 <= key[1] <= 0 and -1 <= key[2] <= 0
    ]
    assert (
        read_tiles(TableStore(spark, tmp_path), "parcels", (-1, 0), (-1, 0)).count()
        == len(in_range)
        > 0
    )
