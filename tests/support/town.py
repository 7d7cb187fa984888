"""Handwritten rule-case and edge-case datasets. All names, keys and invalid records are synthetic."""

import json
from datetime import datetime

from tests.support.shapes import (
    box,
    comb_polygon,
    linestring,
    multipolygon,
    polygon,
    ring,
    sheared,
)

# Each parcel tests one screening rule; see tests/test_analysis.py for the expected results.
RULE_CASE_TABLES = {
    "project_zones": [
        (1, "west", box(0, 0, 200, 100)),
        (2, "east", box(180, 0, 300, 100)),
        (3, "remote", box(1000, 1000, 1100, 1100)),
    ],
    "user_accounts": [
        ("u2", "ORG_ann.van dam"),
        ("u1", "ORG_ann.van dam"),
        ("u3", "ORG_Bo.Berg"),
        ("u4", None),
    ],
    "buildings": [
        (1, 1, "main", box(30, 5, 40, 15)),
        (2, 1, "annex", box(70, 5, 74, 15)),
        (3, 1, "main", box(10, 45, 20, 55)),
        (4, 1, "main", box(235, 15, 245, 22)),
        (5, 1, None, box(285, 20, 293, 28)),
    ],
    "zoning": [
        (1, "0100", "housing", box(0, 0, 300, 40)),
        (2, "0102", "rural", box(0, 40, 100, 80)),
        (3, "0900", "farm", box(100, 40, 200, 80)),
        (4, "0105", None, box(200, 50, 260, 90)),
        (5, "0102", "rural", box(0, 80, 100, 100)),
        (6, "0102", "rural b", box(0, 80, 100, 100)),
    ],
    "parcels": [
        (1, "vacant", 1, box(0, 0, 20, 30)),
        (2, "built on", 1, box(25, 0, 45, 30)),
        (3, "wall on the boundary", 1, box(50, 0, 70, 30)),
        (4, "exactly the minimum", 1, box(80, 0, 90, 30)),
        (5, "just above the minimum", 1, box(100, 0, 143, 7)),
        (6, "half farmland", 1, box(146, 20, 176, 60)),
        (7, "one of two pieces built on", 1, box(0, 31, 50, 60)),
        (8, "farmland", 1, box(110, 45, 140, 75)),
        (9, "in two projects", 2, box(178, 0, 210, 30)),
        (10, "no rule text", 2, box(210, 55, 240, 75)),
        (11, "two small pieces", 1, box(60, 70, 85, 90)),
        (12, "outside all projects", None, box(400, 0, 430, 30)),
        (
            13,
            "building in its hole",
            2,
            polygon(ring(220, 0, 260, 38), ring(230, 10, 250, 28)),
        ),
        (14, "building in its box", 2, polygon([(265, 0), (295, 0), (265, 30)])),
    ],
}


def _make_sheared_polygon(*rings):
    return polygon(*map(sheared, rings))


def _make_invalid_geometries(x, y):
    """Return null, malformed, empty, invalid and non-polygon geometries near ``(x, y)``."""
    return [
        None,
        b"",
        box(x, y, x + 40, y + 40)[:-9],
        polygon(),
        multipolygon(),
        polygon([(x, y), (x + 40, y + 40), (x + 40, y), (x, y + 40)]),
        multipolygon(
            box(x + 50, y, x + 80, y + 30), box(x + 60, y + 10, x + 90, y + 40)
        ),
        polygon([(x, y + 50), (x + 40, y + 50), (x + 20, y + 50)]),
        linestring((x, y), (x + 5, y + 5)),
    ]


def _make_datetime(month, day, year=2023):
    return datetime(year, month, day)


def _assign_ids(rows):
    """Prepend sequential IDs that do not collide with those in the supplied tables."""
    return [(EDGE_CASE_BASE_ID + index, *row) for index, row in enumerate(rows)]


def _with_duplicates(rows):
    return [*rows, *rows[::4]]


def _get_rows_without_id(table):
    return [row[1:] for row in RULE_CASE_TABLES[table]]


EDGE_CASE_BASE_ID = 900_000_000

_EQUIVALENT_WKBS = [
    box(-60, -40, -30, -10),
    box(-60, -40, -30, -10, order=">", srid=4326),
    multipolygon(polygon([(-30, -10), (-30, -25), (-30, -40), (-60, -40), (-60, -10)])),
]
_RECTANGLE_COORDS = [[0, 0], [20, 0], [20, 30], [0, 30], [0, 0]]
_SPECIAL_CHARS_TEXT = 'two\nlines, "quotes", \\ and ünïcødé   🏠'

# The rule cases, plus a sheared region to their south-west with very large geometries, duplicates and invalid records.
EDGE_CASE_TABLES = {
    "project_zones": _assign_ids(
        [
            *_get_rows_without_id("project_zones"),
            (
                "vast",
                _make_sheared_polygon(
                    comb_polygon(-2600, -2600, -1000, -1400, 20),
                    ring(-2000, -2200, -1700, -1900),
                ),
            ),
            ("in the hole", _make_sheared_polygon(ring(-2000, -2200, -1800, -2000))),
            ("nested", _make_sheared_polygon(ring(-2500, -2500, -2400, -2400))),
            *(("west", wkb) for wkb in _EQUIVALENT_WKBS),
            (None, box(-100, -100, 0, 0)),
            ("refused", box(-300, -100, -200, 0)),
            *(
                (f"broken {index}", wkb)
                for index, wkb in enumerate(_make_invalid_geometries(0, 0))
            ),
        ]
    ),
    "user_accounts": RULE_CASE_TABLES["user_accounts"],
    "parcels": _assign_ids(
        [
            *_get_rows_without_id("parcels"),
            (
                "estate",
                3,
                _make_sheared_polygon(
                    comb_polygon(-2800, -3000, -1600, -2300, 10),
                    ring(-2300, -2700, -2200, -2500),
                ),
            ),
            (
                "123456a/far apart",
                3,
                multipolygon(
                    _make_sheared_polygon(ring(-2490, -2290, -2470, -2260)),
                    _make_sheared_polygon(ring(-900, -900, -880, -870)),
                ),
            ),
            *(
                (f"123456B{x}", 3, _make_sheared_polygon(ring(x, -1450, x + 30, -1390)))
                for x in range(-2700, -900, 30)
            ),
            *(
                (key, 4, wkb)
                for key in ("copy", "copy", None, "")
                for wkb in _EQUIVALENT_WKBS
            ),
            ("under a repaired building", 4, box(-100, -200, -40, -160)),
            *((None, None, wkb) for wkb in _make_invalid_geometries(-200, -200)),
        ]
    ),
    "zoning": _with_duplicates(
        _assign_ids(
            [
                *_get_rows_without_id("zoning"),
                (
                    "0110 ",
                    _SPECIAL_CHARS_TEXT,
                    _make_sheared_polygon(
                        comb_polygon(-2700, -2400, -1100, -1410, 8),
                        ring(-2100, -2300, -1500, -1700),
                    ),
                ),
                ("0101", "", _make_sheared_polygon(ring(-2500, -2900, -2450, -2850))),
                (
                    "0101",
                    "",
                    multipolygon(
                        _make_sheared_polygon(ring(-2450, -2850, -2400, -2800)),
                        _make_sheared_polygon(ring(-2300, -2700, -2200, -2500)),
                    ),
                ),
                ("0100", "housing", box(-250, -250, 0, 0)),
                (
                    "0100",
                    "housing",
                    polygon(
                        [
                            (-50, -40),
                            (-20, -40),
                            (-20, 0),
                            (-70, 0),
                            (-70, -10),
                            (-50, -10),
                        ]
                    ),
                ),
                *(
                    (code, None, box(-290, -90, -270, -70))
                    for code in ("01000", "0106", "100", "", "  ", None, "0100\t")
                ),
                *(("0104", "broken", wkb) for wkb in _make_invalid_geometries(390, -5)),
            ]
        )
    ),
    "buildings": _with_duplicates(
        _assign_ids(
            [
                *_get_rows_without_id("buildings"),
                *(
                    (3, "main", _make_sheared_polygon(ring(x, -1440, x + 10, -1430)))
                    for x in range(-2700, -1500, 70)
                ),
                *(
                    (3, "Main", _make_sheared_polygon(ring(x, -2380, x + 6, -2374)))
                    for x in range(-2650, -2550, 10)
                ),
                (3, "main", _make_sheared_polygon(ring(-2790, -2990, -2500, -2950))),
                *(
                    (4, "annex", box(-90, -90, -85, -85, srid=srid))
                    for srid in (None, None, 0, 4326, 31370)
                ),
                *((None, None, wkb) for wkb in _make_invalid_geometries(-110, -210)),
            ]
        )
    ),
    "run_requests": _assign_ids(
        [
            (
                datetime(2024, 3, 31, 2, 30, 0, 120),
                "\tANALYZE ",
                " Ann\r",
                "Van Dam ",
                "west",
            ),
            (_make_datetime(1, 1), "input", "Bo", "Berg", "West"),
            (_make_datetime(1, 1), "analyse", "ann", "van dam", "refused"),
            (_make_datetime(1, 1), None, None, "ÖZ", "broken 0"),
            (_make_datetime(1, 1), "", "ann", "van dam", "vast"),
        ]
    ),
    "zone_edits": _with_duplicates(
        _assign_ids(
            [
                (EDGE_CASE_BASE_ID, "u1", _make_datetime(5, 1), box(0, 0, 50, 50)),
                (EDGE_CASE_BASE_ID, "U1", _make_datetime(5, 1), box(0, 0, 150, 50)),
                (EDGE_CASE_BASE_ID, None, _make_datetime(4, 1), box(0, 0, 10, 10)),
                (EDGE_CASE_BASE_ID, "u1", _make_datetime(6, 1), None),
                (
                    EDGE_CASE_BASE_ID + 1,
                    "U1",
                    _make_datetime(6, 1),
                    box(-300, -100, -200, 0),
                ),
                (
                    EDGE_CASE_BASE_ID + 11,
                    "u2",
                    _make_datetime(6, 1),
                    box(100, 0, 300, 100),
                ),
                (-5, "nobody", _make_datetime(6, 1), box(0, 0, 10, 10)),
                (None, "u1", _make_datetime(6, 1), box(0, 0, 10, 10)),
            ]
        )
    ),
    "building_changes": _with_duplicates(
        _assign_ids(
            [
                (
                    EDGE_CASE_BASE_ID,
                    "delete",
                    _make_datetime(6, 1),
                    _make_datetime(6, 1),
                    1,
                    None,
                    None,
                ),
                (
                    EDGE_CASE_BASE_ID,
                    "update",
                    _make_datetime(2, 1),
                    _make_datetime(12, 1, 2024),
                    1,
                    "main",
                    box(30, 5, 42, 15),
                ),
                (
                    EDGE_CASE_BASE_ID + 1,
                    "update",
                    _make_datetime(3, 1),
                    _make_datetime(3, 2),
                    1,
                    "annex",
                    box(71, 5, 74, 15),
                ),
                (
                    EDGE_CASE_BASE_ID + 1,
                    "remeasured",
                    _make_datetime(3, 1),
                    _make_datetime(3, 1),
                    None,
                    None,
                    box(72, 5, 74, 15),
                ),
                (
                    EDGE_CASE_BASE_ID + 2,
                    "update",
                    _make_datetime(1, 1, 2022),
                    _make_datetime(1, 1),
                    1,
                    "main",
                    b"\x01",
                ),
                (
                    -1,
                    "insert",
                    datetime(2024, 3, 30, 2, 30),
                    datetime(2024, 3, 31, 2, 45),
                    1,
                    "main",
                    box(5, 5, 10, 10),
                ),
                (
                    -1,
                    "delete",
                    _make_datetime(9, 1, 2024),
                    _make_datetime(9, 1, 2024),
                    1,
                    None,
                    box(5, 5, 10, 10),
                ),
                (
                    -1,
                    "insert",
                    _make_datetime(1, 1, 2025),
                    _make_datetime(1, 1, 2025),
                    1,
                    "main",
                    box(200, 0, 205, 5),
                ),
                (
                    -2,
                    "delete",
                    _make_datetime(1, 1),
                    _make_datetime(1, 1),
                    None,
                    None,
                    None,
                ),
            ]
        )
    ),
    "parcel_deliveries": _with_duplicates(
        _assign_ids(
            [
                (
                    _make_datetime(1, 9),
                    "vacant",
                    1,
                    None,
                    json.dumps({"coordinates": [_RECTANGLE_COORDS], "type": "Polygon"}),
                ),
                (_make_datetime(1, 2), "vacant", 1, True, None),
                (
                    _make_datetime(1, 2),
                    "copy",
                    4,
                    True,
                    "POLYGON((0 0, 1 0, 1 1, 0 0))",
                ),
                (
                    _make_datetime(1, 2),
                    "half",
                    1,
                    False,
                    " srid=4326;polygon((0 0, 20 0, 20 16, 0 16, 0 0))\n",
                ),
                (
                    _make_datetime(1, 2),
                    "half",
                    1,
                    False,
                    multipolygon(box(0, 0, 20, 16)).hex(),
                ),
                (
                    _make_datetime(1, 2),
                    "both",
                    1,
                    False,
                    box(0, 0, 45, 30, srid=31370).hex().upper(),
                ),
                (
                    _make_datetime(1, 2),
                    "farmland",
                    1,
                    False,
                    box(110, 45, 141, 75).hex(),
                ),
                (_make_datetime(1, 2), None, None, False, _EQUIVALENT_WKBS[1].hex()),
                (
                    _make_datetime(1, 2),
                    None,
                    None,
                    False,
                    box(-20, -200, 0, -150).hex(),
                ),
                (
                    _make_datetime(1, 2),
                    None,
                    None,
                    None,
                    box(-20, -200, 0, -150, order=">").hex(),
                ),
                *(
                    (
                        _make_datetime(1, 2),
                        "built on",
                        1,
                        False,
                        wkb and wkb.hex() or None,
                    )
                    for wkb in _make_invalid_geometries(0, 0)
                ),
                *(
                    (_make_datetime(1, 2), "built on", 1, False, text)
                    for text in (" \t", "abc", '{"type": "Polygon", "coordinates": []}')
                ),
            ]
        )
    ),
}
