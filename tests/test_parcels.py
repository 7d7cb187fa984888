from plotsift.plans import parcels
from tests.support.brute import (
    group,
    find_pairs_within_distance,
    find_neighbors,
    union_polygons,
)
from tests.support.tables import assert_rows_match


def test_zoning_overlay_matches_brute_force(spark, data, world):
    expected = []
    for parcel, row in find_pairs_within_distance(
        world.parcels, world.usable("zoning", repeats=True)
    ):
        intersection = parcel.shape & row.shape
        area_share = intersection.area / parcel.shape.area
        expected.append(
            (
                parcel.parcel_id,
                row.zoning_id,
                row.hoofdcode,
                *intersection.measures[:2],
                area_share,
                *intersection.bounds,
                intersection,
            )
        )
    assert_rows_match(parcels.parcel_zoning_overlay(spark, data), expected)


def test_building_left_join_and_unbuilt_parcels_match_brute_force(spark, data, world):
    matches = list(
        find_pairs_within_distance(
            world.parcels, world.usable("buildings", repeats=True)
        )
    )
    built_ids = {parcel.parcel_id for parcel, _ in matches}
    unbuilt = [
        parcel for parcel in world.rows("parcels") if parcel.parcel_id not in built_ids
    ]
    joined = [
        (
            p.parcel_id,
            p.capakey,
            b.building_id,
            b.building_type,
            p.shape.java.touches(b.shape.java),
        )
        for p, b in matches
    ]
    assert_rows_match(
        parcels.parcel_building_left_join(spark, data),
        joined + [(p.parcel_id, p.capakey, *[None] * 3) for p in unbuilt],
    )
    expected = [
        (
            p.parcel_id,
            p.capakey,
            p.municipality,
            p.shape.area if p.status == "valid" else None,
        )
        for p in unbuilt
    ]
    assert_rows_match(parcels.unbuilt_parcels(spark, data), expected)


def test_screening_reasons_match_brute_force(spark, data, world):
    ids_in_project = {
        parcel.parcel_id
        for parcel, _ in find_pairs_within_distance(world.parcels, world.zones)
    }
    ids_with_vacant_land = {piece.parcel_id for piece in world.vacant_project_pieces}
    pieces_by_parcel = group(world.project_pieces, lambda piece: piece.parcel_id)
    expected = []
    for parcel in world.rows("parcels"):
        max_area = max(
            (piece.shape.area for piece in pieces_by_parcel[parcel.parcel_id]),
            default=None,
        )
        reasons = {
            "unusable": parcel.status != "valid",
            "outside_projects": parcel.parcel_id not in ids_in_project,
            "not_residential": max_area is None,
            "too_small": (max_area or 0) <= 300,
            "built": parcel.parcel_id not in ids_with_vacant_land,
            "ground": True,
        }
        expected.append(
            (
                parcel.parcel_id,
                parcel.capakey,
                next(filter(reasons.get, reasons)),
                max_area,
            )
        )
    assert_rows_match(parcels.parcel_screening_reasons(spark, data), expected)


def test_dominant_zoning_matches_brute_force(spark, data, world):
    expected = []
    for parcel, zoning_rows in find_neighbors(
        world.parcels, [row for row in world.zoning if row.code is not None]
    ):
        area_by_code = {
            code: (parcel.shape & union_polygons(rows)).area
            for code, rows in group(zoning_rows, lambda row: row.code).items()
        }
        area_by_code = {code: area for code, area in area_by_code.items() if area}
        dominant_code = min(
            (
                code
                for code, area in area_by_code.items()
                if area >= max(area_by_code.values()) - 1e-6
            ),
            default=None,
        )
        expected.append(
            (
                parcel.parcel_id,
                len(area_by_code),
                dominant_code,
                (
                    area_by_code[dominant_code] / parcel.shape.area
                    if area_by_code
                    else None
                ),
            )
        )
    assert_rows_match(parcels.parcel_dominant_zoning(spark, data), expected)


def test_building_coverage_matches_brute_force(spark, data, world):
    expected = []
    for parcel, buildings in find_neighbors(world.parcels, world.buildings):
        built_area = (parcel.shape & union_polygons(buildings)).area
        building_count = sum((parcel.shape & b.shape).area > 0 for b in buildings)
        expected.append(
            (
                parcel.parcel_id,
                parcel.shape.area,
                building_count,
                built_area,
                built_area / parcel.shape.area,
            )
        )
    assert_rows_match(parcels.parcel_building_coverage(spark, data), expected)


def test_adjacency_matches_brute_force(spark, data, world):
    expected = [
        (
            a.parcel_id,
            b.parcel_id,
            intersection.length,
            (
                None
                if None in (a.municipality, b.municipality)
                else a.municipality == b.municipality
            ),
        )
        for a, b in find_pairs_within_distance(world.parcels, world.parcels)
        if a.parcel_id < b.parcel_id
        and (intersection := a.shape & b.shape).dimension == 1
    ]
    assert_rows_match(parcels.parcel_adjacency(spark, data), expected)


def test_steps_from_projects_match_breadth_first_search(spark, data, world):
    adjacency = {
        parcel.parcel_id: [p.parcel_id for p in neighbors]
        for parcel, neighbors in find_neighbors(world.parcels, world.parcels, 12)
    }
    candidates = [
        (parcel.parcel_id, zone.id)
        for parcel, zone in find_pairs_within_distance(world.parcels, world.zones)
    ]
    visited, steps = {}, 0
    while candidates:
        frontier = {
            parcel_id: min(parcel_candidates)[1]
            for parcel_id, parcel_candidates in group(
                candidates, lambda candidate: candidate[0]
            ).items()
        }
        visited |= {
            parcel_id: (steps, project_id) for parcel_id, project_id in frontier.items()
        }
        candidates = [
            (neighbor_id, project_id)
            for parcel_id, project_id in frontier.items()
            for neighbor_id in adjacency[parcel_id]
            if neighbor_id not in visited
        ]
        steps += 1
    expected = [
        (parcel_id, *visited.get(parcel_id, (None, None))) for parcel_id in adjacency
    ]
    assert_rows_match(parcels.parcel_steps_from_projects(spark, data), expected)
