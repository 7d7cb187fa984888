from collections import Counter

import pytest

from plotsift.plans import lots, projects
from plotsift.sources.store import TableStore
from tests.support.brute import (
    RESIDENTIAL_CODES,
    find_connected_components,
    feature,
    group,
    find_pairs_within_distance,
    find_neighbors,
    total_area,
    union_polygons,
)
from tests.support.geometry import Shape
from tests.support.shapes import box, polygon
from tests.support.tables import assert_rows_match, write_tables


def group_by_project(records):
    return group(records, lambda record: record.project_id)


def test_zone_relations_match_brute_force(spark, data, world):
    def classify_relation(shape, zone):
        return (
            "inside"
            if zone.covers(shape)
            else "touches" if zone.java.touches(shape.java) else "crosses"
        )

    expected = [
        (
            name,
            row.feature_id,
            zone.id,
            zone.naam,
            classify_relation(row.shape, zone.shape),
        )
        for name in ("parcels", "zoning", "buildings")
        for row, zone in find_pairs_within_distance(world.usable(name), world.zones)
    ]
    assert_rows_match(projects.zone_join(spark, data), expected)


def test_screening_summary_matches_brute_force(spark, data, world):
    parcel_counts, building_counts = (
        Counter(zone.id for zone, _ in find_pairs_within_distance(world.zones, rows))
        for rows in (world.parcels, world.buildings)
    )
    pieces_by_project = group_by_project(world.vacant_project_pieces)
    expected = [
        (
            z.id,
            z.naam,
            z.shape.area,
            (z.shape & union_polygons(zoning_rows)).area,
            parcel_counts[z.id],
            building_counts[z.id],
        )
        + (len(pieces_by_project[z.id]), union_polygons(pieces_by_project[z.id]).area)
        for z, zoning_rows in find_neighbors(world.zones, world.residential)
    ]
    assert_rows_match(projects.project_screening_summary(spark, data), expected)


def test_largest_pieces_per_project_match_brute_force(spark, data, world):
    expected = [
        (
            project_id,
            rank,
            p.parcel_id,
            p.zoning_id,
            p.capakey,
            p.shape.area,
            p.shape.area / total_area(pieces),
        )
        for project_id, pieces in group_by_project(world.vacant_project_pieces).items()
        for rank, p in enumerate(
            sorted(
                pieces,
                key=lambda p: (-round(p.shape.area, 3), p.parcel_id, p.zoning_id),
            )[:5],
            1,
        )
    ]
    assert_rows_match(projects.largest_pieces_per_project(spark, data), expected)


def test_zoning_balance_matches_brute_force(spark, data, world):
    expected = []
    for zone, zoning_rows in find_neighbors(world.zones, world.zoning):
        for code, code_rows in group(
            (row for row in zoning_rows if (row.shape & zone.shape).area),
            lambda row: row.code,
        ).items():
            area = (zone.shape & union_polygons(code_rows)).area
            expected.append(
                (
                    zone.id,
                    code,
                    code in RESIDENTIAL_CODES,
                    len(code_rows),
                    area,
                    area / zone.shape.area,
                )
            )
    assert_rows_match(projects.zoning_balance_by_project(spark, data), expected)


def test_distance_bands_match_brute_force(spark, data, world):
    ids_in_project = {
        building.building_id
        for building, _ in find_pairs_within_distance(world.buildings, world.zones)
    }
    band_limits, expected = (0, 24, 48, 96), []
    for zone, nearby_buildings in find_neighbors(world.zones, world.buildings, 96):
        distances = [
            (building, zone.shape.distance(building.shape))
            for building in nearby_buildings
        ]
        bands = group(
            distances,
            lambda item: min(limit for limit in band_limits if item[1] <= limit + 1e-9),
        )
        for limit in band_limits:
            band_buildings = [building for building, _ in bands[limit]]
            expected.append(
                (
                    zone.id,
                    limit,
                    len(band_buildings),
                    sum(b.building_id not in ids_in_project for b in band_buildings),
                    total_area(band_buildings),
                )
            )
    assert_rows_match(projects.buildings_near_projects(spark, data), expected)


def test_zone_overlaps_match_brute_force(spark, data, world):
    def classify_relation(a, b):
        relations = {
            (True, True): "equal",
            (True, False): "contains",
            (False, True): "within",
        }
        return relations.get(
            (a.covers(b), b.covers(a)), "overlaps" if (a & b).area else "touches"
        )

    parcel_ids_by_zone = {
        zone.id: {p.parcel_id for p in parcels}
        for zone, parcels in find_neighbors(world.zones, world.parcels)
    }
    expected = [
        (
            a.id,
            b.id,
            classify_relation(a.shape, b.shape),
            (a.shape & b.shape).area,
            len(parcel_ids_by_zone[a.id] & parcel_ids_by_zone[b.id]),
        )
        for a, b in find_pairs_within_distance(world.zones, world.zones)
        if a.id < b.id
    ]
    assert_rows_match(projects.project_zone_overlaps(spark, data), expected)


def test_zone_groups_match_brute_force(spark, data, world):
    expected = []
    for zones in find_connected_components(
        world.zones, find_pairs_within_distance(world.zones, world.zones)
    ):
        group_stats = (
            min(zone.id for zone in zones),
            len(zones),
            union_polygons(zones).area,
        )
        expected += [(zone.id, *group_stats) for zone in zones]
    assert_rows_match(projects.project_zone_groups(spark, data), expected)


def test_distinct_key_estimates_are_within_tolerance_per_project_and_merged(
    spark, data, world, tmp_path
):
    keys_by_project = {
        zone.id: {p.capakey for p in parcels} - {None}
        for zone, parcels in find_neighbors(world.zones, world.parcels)
    }
    expected = {
        ("project", project_id): len(keys)
        for project_id, keys in keys_by_project.items()
    }
    expected["all", None] = len(set().union(*keys_by_project.values()))
    estimates = {
        row[:2]: row.key_estimate
        for row in projects.approx_parcel_keys_by_project(
            spark, data, tmp_path
        ).collect()
    }
    assert estimates == pytest.approx(expected, rel=0.05)

    selected_ids = sorted(keys_by_project)[::2]
    sketches_df = TableStore(spark, tmp_path).read("key_sketches")
    (estimate,) = projects.estimate_keys(
        sketches_df.filter(sketches_df.project_id.isin(selected_ids))
    ).first()
    assert estimate == pytest.approx(
        len(set().union(*(keys_by_project[project_id] for project_id in selected_ids))),
        rel=0.05,
    )


def test_lots_meet_minimum_size_lie_on_vacant_land_and_do_not_overlap(
    spark, data, world
):
    vacant_shapes = {
        (p.project_id, p.parcel_id, p.zoning_id): p.shape
        for p in world.vacant_project_pieces
    }
    actual_lots = [
        feature(Shape.read(row.geometry), **row.asDict())
        for row in lots.subdivide_grounds(spark, data).collect()
    ]
    assert not {lot.project_id for lot in actual_lots} & world.refused(world.zones)
    for lot in actual_lots:
        assert lot.shape.kind == "Polygon" and lot.area == pytest.approx(lot.shape.area)
        assert lot.area > 300 and lot.width >= 8
        assert lot.shape.java.buffer(-1e-4).within(
            Shape.union(
                vacant_shapes[lot.project_id, lot.parcel_id, lot.zoning_id].polygons
            ).java
        )
    for project_lots in group_by_project(actual_lots).values():
        assert {lot.project_lots for lot in project_lots} == {len(project_lots)}
        inset_lots = [
            feature(Shape.of(lot.shape.java.buffer(-1e-4))) for lot in project_lots
        ]
        assert all(
            a is b for a, b in find_pairs_within_distance(inset_lots, inset_lots)
        )
    available_area = sum(
        union_polygons(pieces).area
        for pieces in group_by_project(world.vacant_project_pieces).values()
    )
    assert total_area(actual_lots) > 0.8 * available_area


def test_rectangular_plots_yield_expected_lot_counts(spark, tmp_path):
    plots = [
        box(0, 0, 100, 30),
        polygon([(200, 0), (280, 60), (244, 108), (164, 48)]),
        box(0, 200, 200, 205),
        box(0, 300, 20, 320),
    ]
    tables = {
        "project_zones": [(1, "all", box(0, 0, 500, 500))],
        "zoning": [
            (1, "0100", None, box(0, 0, 500, 500)),
            (2, "0102", None, box(0, 0, 50, 50)),
        ],
        "parcels": [
            (parcel_id, None, None, plot) for parcel_id, plot in enumerate(plots)
        ],
    }
    assert_rows_match(
        lots.subdivide_grounds(spark, write_tables(tmp_path, tables))
        .groupBy("parcel_id")
        .count(),
        [(0, 9), (1, 18), (3, 1)],
    )
