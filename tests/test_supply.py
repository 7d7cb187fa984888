import math
import re
from datetime import date, datetime
from itertools import product

from plotsift.plans import supply
from tests.support.brute import (
    RESIDENTIAL_CODES,
    feature,
    group,
    find_pairs_within_distance,
    total_area,
    union_polygons,
)
from tests.support.geometry import Shape
from tests.support.shapes import box
from tests.support.tables import assert_rows_match, write_tables


def totals(pieces):
    return len(pieces), len({piece.parcel_id for piece in pieces}), total_area(pieces)


def test_rollup_matches_brute_force(spark, data, world):
    def extract_section(piece):
        return (
            piece.capakey[:7].upper()
            if re.match("[0-9]{6}[a-zA-Z]", piece.capakey or "")
            else None
        )

    rollup_key_fns = [
        lambda p: (0, None, None),
        lambda p: (1, p.municipality, None),
        lambda p: (2, p.municipality, extract_section(p)),
    ]
    expected = [
        (*group_key, *totals(pieces))
        for key_fn in rollup_key_fns
        for group_key, pieces in group(world.vacant_pieces, key_fn).items()
    ]
    assert_rows_match(supply.vacant_land_rollup(spark, data), expected)


def test_sensitivity_matches_brute_force(spark, data, world):
    expected = [
        (
            min_area,
            code,
            *totals(
                [
                    p
                    for p in world.free_pieces
                    if p.shape.area > min_area and code in (p.code, "all")
                ]
            ),
        )
        for min_area, code in product(
            (0, 100, 200, 300, 500, 1000), (*RESIDENTIAL_CODES, "all")
        )
    ]
    assert_rows_match(supply.min_area_sensitivity(spark, data), expected)


def test_grid_matches_brute_force(spark, data, world):
    fragments = []
    for piece in world.vacant_pieces:
        xmin, ymin, xmax, ymax = (
            math.floor(bound / 250) for bound in piece.shape.bounds
        )
        for x, y in product(range(xmin, xmax + 1), range(ymin, ymax + 1)):
            cell_shape = Shape.read(box(250 * x, 250 * y, 250 * x + 250, 250 * y + 250))
            if (piece.shape & cell_shape).area:
                fragments.append(feature(piece.shape, cell=(x, y), square=cell_shape))
    fragments_by_cell = group(fragments, lambda fragment: fragment.cell)
    areas = {
        cell: (union_polygons(parts) & parts[0].square).area
        for cell, parts in fragments_by_cell.items()
    }
    expected = [
        (
            x,
            y,
            len(parts),
            areas[x, y],
            sum(
                areas.get((x + dx, y + dy), 0)
                for dx, dy in product((-1, 0, 1), repeat=2)
            ),
        )
        for (x, y), parts in fragments_by_cell.items()
    ]
    assert_rows_match(supply.vacant_land_grid(spark, data), expected)


def test_monthly_supply_matches_full_recompute_per_month(spark, data, world):
    intersecting_pairs = list(
        find_pairs_within_distance(
            world.large_pieces,
            world.buildings + world.usable("building_changes", repeats=True),
        )
    )
    month_starts = [
        datetime(2023 + month // 12, month % 12 + 1, 1) for month in range(25)
    ]
    occupied_by_month = []
    for start in month_starts:
        active_buildings = set(map(id, world.standing(before=start)))
        occupied_by_month.append(
            {
                id(piece)
                for piece, building in intersecting_pairs
                if id(building) in active_buildings
            }
        )
    expected = []
    for municipality, pieces in group(
        world.large_pieces, lambda piece: piece.municipality
    ).items():
        piece_ids = set(map(id, pieces))
        for start, occupied_at_start, occupied_at_end in zip(
            month_starts, occupied_by_month, occupied_by_month[1:]
        ):
            vacant_pieces = [
                piece for piece in pieces if id(piece) not in occupied_at_end
            ]
            change_counts = len(piece_ids & occupied_at_end - occupied_at_start), len(
                piece_ids & occupied_at_start - occupied_at_end
            )
            expected.append(
                (
                    date(start.year, start.month, 1),
                    municipality,
                    len(vacant_pieces),
                    total_area(vacant_pieces),
                    *change_counts,
                )
            )
    assert_rows_match(supply.vacant_supply_by_month(spark, data), expected)


def test_quantile_rank_error_is_within_one_percent(spark, data, world):
    pieces_by_municipality = group(world.free_pieces, lambda piece: piece.municipality)
    rows = supply.approx_piece_area_quantiles(spark, data).collect()
    assert_rows_match(
        [row[:2] for row in rows],
        [
            (municipality, len(pieces))
            for municipality, pieces in pieces_by_municipality.items()
        ],
    )
    for row in rows:
        areas = sorted(
            piece.shape.area for piece in pieces_by_municipality[row.municipality]
        )
        for quantile, value in zip((0.1, 0.5, 0.9, 0.99), row[2:], strict=True):
            min_rank = math.floor((quantile - 0.01) * len(areas))
            max_rank = math.ceil((quantile + 0.01) * len(areas)) + 1
            assert (
                areas[max(min_rank, 1) - 1] - 1e-6
                <= value
                <= areas[min(max_rank, len(areas)) - 1] + 1e-6
            )


def test_vacant_share_estimate_is_within_tolerance_and_exact_for_full_sample(
    spark, data, world
):
    vacant_parcel_ids = {piece.parcel_id for piece in world.vacant_pieces}
    parcels_by_municipality = group(world.parcels, lambda parcel: parcel.municipality)
    exact_shares = {
        municipality: sum(p.parcel_id in vacant_parcel_ids for p in parcels)
        / len(parcels)
        for municipality, parcels in parcels_by_municipality.items()
    }
    expected_full = [
        (municipality, len(parcels), len(parcels), exact_shares[municipality])
        for municipality, parcels in parcels_by_municipality.items()
    ]
    assert_rows_match(
        supply.estimate_vacant_share(spark, data, one_in=1), expected_full
    )

    rows = supply.estimate_vacant_share(spark, data).collect()
    assert_rows_match(
        [row[:3] for row in rows],
        [
            (municipality, count, math.ceil(count / 10))
            for municipality, count, _, _ in expected_full
        ],
    )
    assert all(
        abs(row.share_estimate - exact_shares[row.municipality])
        <= 2 / math.sqrt(row.sample_size)
        for row in rows
    )


def test_monthly_supply_supports_long_date_ranges(spark, tmp_path):
    built_at = datetime(2027, 11, 5)
    demolished_at = datetime(2028, 2, 5)
    tables = {
        "parcels": [(1, "key", 7, box(0, 0, 20, 20))],
        "zoning": [(1, "0100", "rules", box(0, 0, 20, 20))],
        "building_changes": [
            (1, 1, "insert", built_at, built_at, 7, "main", box(1, 1, 5, 5)),
            (2, 1, "delete", demolished_at, demolished_at, 7, None, None),
        ],
    }
    monthly_rows = supply.vacant_supply_by_month(
        spark, write_tables(tmp_path, tables), months=130
    ).collect()
    actual = [(row.vacant_pieces, row.taken, row.freed) for row in sorted(monthly_rows)]
    assert (
        actual
        == [(1, 0, 0)] * 58
        + [(0, 1, 0), (0, 0, 0), (0, 0, 0), (1, 0, 1)]
        + [(1, 0, 0)] * 68
    )
