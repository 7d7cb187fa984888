"""Tests for edge intersections that doubles cannot represent exactly. Expected rows are calculated by hand."""

from datetime import datetime

import pytest

from plotsift.plans import analysis, parcels, staging, steps, supply, vacant_land
from plotsift.sources.inputs import Inputs
from plotsift.streaming.vacancy import PieceVacancy
from tests.support.shapes import box, multipolygon, polygon, ring
from tests.support.tables import assert_rows_match, write_tables

DAY = datetime(2024, 1, 1)
WALLED, CLEAR = range(40), 40
FULL_EXTENT = box(0, 0, 2e8, 2e8)


def make_deliveries(parcel_rows):
    return [
        (parcel_id, DAY, capakey, 1, False, shape.hex())
        for parcel_id, capakey, _, shape in parcel_rows
    ]


def run_job(job_class, inputs):
    job = job_class(inputs)
    job.process(inputs.table(job.feed), 0)
    return job.store


def write_boundary_wall_tables(output_dir, cut_by_zone):
    """Write tables of parcels with a building wall on a clipped oblique edge. The last wall is offset by 1 mm."""

    def make_polygon(parcel_id, points, south_offset=0.0):
        return polygon(
            [
                (150_000 + 1000 * parcel_id + x, 200_000 + y - south_offset)
                for x, y in points
            ]
        )

    parcel_ids = [*WALLED, CLEAR]
    clip_shapes = [make_polygon(n, ring(-5, -5, 40 + n, 100)) for n in parcel_ids]
    zones, zoning = (
        (clip_shapes, [FULL_EXTENT]) if cut_by_zone else ([FULL_EXTENT], clip_shapes)
    )
    footprint = [(9, 3), (9, -10), (21, -10), (21, 7)]
    parcel_rows = [
        (n, f"key {n}", 1, make_polygon(n, [(0, 0), (90, 30), (90, 90), (0, 90)]))
        for n in parcel_ids
    ]
    tables = {
        "project_zones": [(n, None, shape) for n, shape in enumerate(zones)],
        "zone_edits": [(n, n, None, DAY, shape) for n, shape in enumerate(zones)],
        "zoning": [(n, "0100", "rules", shape) for n, shape in enumerate(zoning)],
        "parcels": parcel_rows,
        "parcel_deliveries": make_deliveries(parcel_rows),
        "buildings": [
            (
                n,
                1,
                "main",
                make_polygon(n, footprint, south_offset=0.001 * (n == CLEAR)),
            )
            for n in parcel_ids
        ],
    }
    return write_tables(output_dir, tables)


def test_wall_on_clipped_edge_counts_as_touching_in_territory_wide_queries(
    spark, tmp_path
):
    data = write_boundary_wall_tables(tmp_path, cut_by_zone=False)
    assert_rows_match(
        vacant_land.territory_vacant_pieces(spark, data).select("parcel_id"), [(CLEAR,)]
    )
    assert_rows_match(
        vacant_land.vacancy_after_repair(spark, data).select("parcel_id"), [(CLEAR,)]
    )
    assert_rows_match(
        vacant_land.residual_building_land(spark, data).select("parcel_id"), zip(WALLED)
    )
    near_misses_df = vacant_land.near_miss_pieces(spark, data).select(
        "parcel_id", "cause", "building_ids"
    )
    assert_rows_match(near_misses_df, [(n, "touch", [n]) for n in WALLED])
    piece_buildings_df = steps.pieces_with_buildings(spark, data).select(
        "parcel_id", "building_id"
    )
    assert_rows_match(piece_buildings_df, [*zip(WALLED, WALLED), (CLEAR, None)])
    assert_rows_match(
        supply.vacant_supply_by_month(spark, data, months=1).select("vacant_pieces"),
        [(1,)],
    )
    status_counts_df = (
        PieceVacancy(Inputs(spark, data)).store.read("pieces").groupBy("status").count()
    )
    assert_rows_match(status_counts_df, [("built", 40), ("vacant", 1)])


def test_grounds_differing_only_by_gap_in_line_component_are_not_deduplicated(
    spark, tmp_path
):
    adjacent_parts = [[box(30, -5, 90, 0)], [box(30, -5, 40, 0), box(41, -5, 90, 0)]]
    tables = {
        "project_zones": [(1, None, box(-10, -10, 200, 200))],
        "zoning": [
            (n, "0100", "rules", multipolygon(box(0, 0, 20, 20), *parts))
            for n, parts in enumerate(adjacent_parts)
        ],
        "parcels": [(1, "key", 1, box(0, 0, 100, 20))],
    }
    assert_rows_match(
        analysis.building_grounds(spark, write_tables(tmp_path, tables)).select("area"),
        [(400.0,)] * 2,
    )
