from collections import Counter
from datetime import datetime

import pytest

from plotsift.plans import requests, steps
from plotsift.sources.store import TableStore
from tests.support.brute import (
    group_equal_shapes,
    find_pairs_within_distance,
    find_neighbors,
    total_area,
)
from tests.support.tables import assert_rows_match, query_duckdb, write_tables

WITH_SQL = [name.removesuffix("_SQL") for name in vars(steps) if name.endswith("_SQL")]

# A local time that does not exist in the session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 31, 2, 30, 0, 500)
INPUT_TABLES = {
    "project_zones": [(4, "North", None), (2, "North", None), (3, None, None)],
    "user_accounts": [
        ("u2", "ORG_ann.van dam"),
        ("u1", "ORG_ann.van dam"),
        ("u3", "ORG_Bo.Li"),
    ],
    "run_requests": [
        (1, DST_GAP_TIMESTAMP, " ANALYZE\t", "\u00a0Ann", "Van Dam\r", "North"),
        (2, datetime(2023, 1, 2), None, "Bo", "Li", "north"),
    ],
    "zone_edits": [
        (edit_id, project_id, None, DST_GAP_TIMESTAMP, None)
        for edit_id, project_id in enumerate([4, 3, 9, None])
    ],
    "zoning": [
        (zoning_id, code, None, None)
        for zoning_id, code in enumerate(["0100  ", "0106", "01", "01000", None])
    ],
}
EXPECTED_ROWS_BY_STEP = {
    "cleaned_entries": [(1, "analyze", "ann", "van dam"), (2, None, "bo", "li")],
    "account_names": [(1, "ORG_ann.van dam"), (2, "ORG_bo.li")],
    "caller_ids": [(1, "ORG_ann.van dam", "u1"), (2, "ORG_bo.li", None)],
    "request_stamps": [
        (1, "2024-03-31 02:30:00.000500"),
        (2, "2023-01-02 00:00:00.000000"),
    ],
    "project_ids": [(2,), (3,), (4,)],
    "first_project_per_name": [("North", 2), (None, 3)],
    "requested_project_ids": [(1, 2), (2, None)],
    "edits_with_project_name": [(0, 4, "North"), (1, 3, None)],
    "edits_of_unknown_projects": [(2, 9)],
    "stored_zoning_codes": [(0, "0100"), (1, "0106"), (2, "01  "), (4, None)],
    "residential_rows": [(0, "0100  ")],
    "stamped_residential_rows": [
        (0, "0100  ", "user-1", datetime(2024, 1, 1, 0, 0, 0, 123456))
    ],
}


def stored_code(clip):
    return None if clip.code is None else clip.code.ljust(4)


@pytest.mark.parametrize("name", WITH_SQL)
def test_step_matches_reference_sql(spark, data, name):
    assert_rows_match(
        getattr(steps, name.lower())(spark, data),
        query_duckdb(data, getattr(steps, f"{name}_SQL")),
    )


@pytest.mark.parametrize("name", EXPECTED_ROWS_BY_STEP)
def test_step_returns_expected_rows(spark, tmp_path, name):
    assert_rows_match(
        getattr(steps, name)(spark, write_tables(tmp_path, INPUT_TABLES)),
        EXPECTED_ROWS_BY_STEP[name],
    )


def test_requested_zones(spark, data, world):
    requested_ids = {
        project_id
        for _, project_id in query_duckdb(data, steps.REQUESTED_PROJECT_IDS_SQL)
    }
    assert_rows_match(
        steps.requested_zones(spark, data),
        [(z.id, z.naam, z.shape.area) for z in world.zones if z.id in requested_ids],
    )


def test_scan_and_srid_assignment_preserve_bounds(spark, data, world):
    expected_buildings = [
        (
            b.building_id,
            b.status,
            *((s.kind, s.srid, *s.bounds) if (s := b.shape) else [None] * 6),
        )
        for b in world.rows("buildings")
    ]
    assert_rows_match(steps.scanned_buildings(spark, data), expected_buildings)
    expected_parcels = [
        (
            p.parcel_id,
            p.shape and p.shape.srid,
            31370,
            *(p.shape.bounds if p.shape else [None] * 4),
        )
        for p in world.rows("parcels")
    ]
    assert_rows_match(steps.relabelled_parcels(spark, data), expected_parcels)


def test_parcel_filters_and_transforms(spark, data, world):
    def filter_by_status(*statuses):
        return [
            (p.parcel_id, p.status)
            for p in world.rows("parcels")
            if p.status in statuses
        ]

    valid_rows = [
        (p.parcel_id, p.status)
        for p in world.rows("parcels")
        if p.shape and p.shape.java.isValid()
    ]
    assert_rows_match(
        steps.valid_parcels(spark, data).select("parcel_id", "status"), valid_rows
    )
    assert_rows_match(
        steps.non_empty_parcels(spark, data).select("parcel_id", "status"),
        filter_by_status("valid", "invalid"),
    )
    areas = [(p.parcel_id, p.shape.area) for p in world.parcels]
    assert_rows_match(steps.parcel_areas(spark, data), areas)
    assert_rows_match(
        steps.large_parcels(spark, data), [row for row in areas if row[1] > 300]
    )
    assert_rows_match(
        steps.repaired_parcels(spark, data)
        .filter("status = 'valid'")
        .select("parcel_id", "area"),
        areas,
    )
    assert_rows_match(
        steps.multi_parcels(spark, data),
        [(p.parcel_id, "MultiPolygon", p.shape) for p in world.parcels],
    )


def test_deduplicates_zoning_by_key(spark, data, world):
    def get_lowest_id_row(duplicates):
        row = min(duplicates, key=lambda z: z.zoning_id)
        return row.zoning_id, row.hoofdcode, row.voorschriften, row.shape.area

    assert_rows_match(
        steps.distinct_zoning(spark, data),
        map(
            get_lowest_id_row,
            group_equal_shapes(world.zoning, lambda z: (z.hoofdcode, z.voorschriften)),
        ),
    )
    rows = world.usable("zoning", repeats=True)
    conflicts = group_equal_shapes(
        rows, lambda z: id(z) if z.hoofdcode is None else z.hoofdcode
    )
    assert_rows_match(
        steps.zoning_without_conflicts(spark, data), map(get_lowest_id_row, conflicts)
    )


def test_parcel_zoning_join_steps(spark, data, world):
    intersections = [
        (p.parcel_id, z.zoning_id, *(p.shape & z.shape).measures[:2])
        for p, z in find_pairs_within_distance(world.parcels, world.zoning)
    ]
    assert_rows_match(steps.candidate_intersections(spark, data), intersections)
    assert_rows_match(
        steps.parcels_intersecting_zoning(spark, data),
        [row[:2] for row in intersections],
    )
    assert_rows_match(
        steps.candidates_with_intersects_flag(spark, data).filter("intersects"),
        [(*row[:2], True) for row in intersections],
    )


def test_piece_building_join_steps(spark, data, world):
    expected = [
        (piece.parcel_id, piece.zoning_id, piece.shape.area, building_id)
        for piece, neighbors in find_neighbors(world.pieces, world.buildings)
        for building_id in [b.building_id for b in neighbors] or [None]
    ]
    assert_rows_match(steps.pieces_with_buildings(spark, data), expected)
    assert_rows_match(
        steps.pieces_without_buildings(spark, data),
        [row[:3] for row in expected if row[3] is None],
    )


def test_clip_steps_before_staging(spark, data, world):
    staged = world.staged
    assert_rows_match(
        steps.building_clips(spark, data),
        [(c.project_id, *c.shape.measures) for c in staged["buildings"]],
    )
    assert_rows_match(
        steps.parcel_clips(spark, data),
        [(c.project_id, c.capakey, *c.shape.measures) for c in staged["parcels"]],
    )
    expected_zoning = [
        (c.project_id, stored_code(c), c.voorschriften, *c.shape.measures)
        for c in staged["zoning"]
    ]
    assert_rows_match(steps.zoning_clips(spark, data), expected_zoning)


def test_staging_steps_publish_and_append_with_unique_ids(spark, data, world, tmp_path):
    project_ids = [zone.id for zone in world.rows("project_zones")]
    assert_rows_match(
        steps.staging_status(spark, data, tmp_path),
        [(project_id, 0, 0, 0) for project_id in project_ids],
    )
    counts = [
        Counter(clip.project_id for clip in clips) for clips in world.staged.values()
    ]
    assert_rows_match(
        steps.published_batch(spark, data, tmp_path),
        [(project_id, *(c[project_id] for c in counts)) for project_id in project_ids],
    )

    clips = [
        (c.project_id, stored_code(c), 31370, c.shape.area)
        for c in world.staged["zoning"]
    ]
    assert_rows_match(steps.appended_zoning_clips(spark, data, tmp_path), clips * 2)
    existing_ids = {
        row.id
        for row in TableStore(spark, tmp_path).read("zoning").select("id").collect()
    }
    assert len(
        existing_ids
        | {
            row.id
            for row in steps.numbered_zoning_clips(spark, data, tmp_path).collect()
        }
    ) == 3 * len(clips)


def test_first_analysis_uses_request_user_and_timestamp(spark, data, world):
    accepted_requests_sql = (
        f"FROM ({requests.RESOLVED_REQUESTS_SQL}) WHERE outcome = 'analyze'"
    )
    user_and_timestamp = query_duckdb(
        data,
        f"SELECT user_id, stamp::TIMESTAMP {accepted_requests_sql} ORDER BY stamp, request_id",
    )[0]
    results = {
        "building_grounds": world.grounds,
        "residential_zones": world.residential_zones,
    }
    expected = [
        (target, *user_and_timestamp, len(rows), total_area(rows))
        for target, rows in results.items()
    ]
    assert_rows_match(steps.first_requested_analysis(spark, data), expected)
