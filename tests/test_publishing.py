import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from plotsift.plans import analysis, publishing, staging
from plotsift.plans.cadastre import load_parcel_deliveries
from plotsift.plans.loading import store_layers
from plotsift.sources import sheets
from plotsift.sources.inputs import Inputs
from plotsift.sources.schemas import FEATURE_LAYERS, SchemaError
from plotsift.sources.store import TableStore
from tests.support.brute import group, total_area
from tests.support.geometry import signed_area
from tests.support.shapes import box, multipolygon, polygon, ring
from tests.support.tables import assert_rows_match, layer, write_tables

TIMESTAMP = datetime(2024, 1, 1, 0, 0, 0, 123456)
SPECIAL_CHARS_TEXT = ' two\r\nlines, "quotes", %s, \\ and ünï🏠 '
INPUT_TABLES = {
    "user_accounts": [("u1", "ORG_tobrin.quessel")],
    "project_zones": [(1, "", box(0, 0, 100, 100))],
    "zoning": [
        *[
            (
                1,
                "0100",
                SPECIAL_CHARS_TEXT,
                polygon(ring(0, 0, 100, 100)[::-1], ring(90, 90, 95, 95)),
            )
        ]
        * 2,
        (2, "0101", None, box(100, 0, 110, 10)),
        (3, "0102", "", box(100, 100, 110, 110)),
        (4, "0103", "mixed", multipolygon(box(0.1, 95, 5, 105), box(-10, 70, 0, 80))),
    ],
    "parcels": [
        (1, "bow tie", 1, polygon([(0, 0), (40, 40), (40, 0), (0, 40)])),
        (2, "under a bow tie", 1, box(50, 0, 90, 40)),
        (3, "collapsed", 1, polygon([(0, 50), (50, 50), (20, 50)])),
        (4, "missing", 1, None),
    ],
    "buildings": [(1, 1, "main", polygon([(60, 10), (70, 20), (70, 10), (60, 20)]))],
}
EXPECTED_STORED_ROWS = [
    (
        "building_grounds",
        "bow tie",
        None,
        SPECIAL_CHARS_TEXT,
        "MultiPolygon",
        800.0,
        0.0,
        0.0,
        40.0,
        40.0,
    ),
    (
        "residential_zones",
        "",
        "0100",
        SPECIAL_CHARS_TEXT,
        "MultiPolygon",
        9975.0,
        0.0,
        0.0,
        100.0,
        100.0,
    ),
    (
        "residential_zones",
        "",
        "0101",
        None,
        "MultiLineString",
        0.0,
        100.0,
        0.0,
        100.0,
        10.0,
    ),
    (
        "residential_zones",
        "",
        "0102",
        "",
        "MultiPoint",
        0.0,
        100.0,
        100.0,
        100.0,
        100.0,
    ),
    (
        "residential_zones",
        "",
        "0103",
        "mixed",
        "GeometryCollection",
        24.5,
        0.0,
        70.0,
        5.0,
        100.0,
    ),
]


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("town"), INPUT_TABLES)


@pytest.fixture(scope="module")
def screened(spark, town):
    table_names = {
        "parcels": "land_registry.plots",
        publishing.EXCLUDED_SHAPES_TABLE: "land_registry.rejects",
    }
    return publishing.screen_named_tables(spark, town, f"{town}/out", table_names)


def test_screening_includes_repaired_geometries_and_reports_rejects(spark, screened):
    assert_rows_match(
        screened,
        [(*row[:4], *row[5:], "u1", TIMESTAMP) for row in EXPECTED_STORED_ROWS],
    )
    assert_rows_match(
        spark.table("land_registry.plots").select("parcel_id"), [(1,), (2,)]
    )
    assert_rows_match(
        spark.table("land_registry.rejects"),
        [("parcels", 3, "invalid"), ("parcels", 4, "null")],
    )


def test_unknown_caller_stores_no_results(spark, town):
    assert_rows_match(
        publishing.screen_named_tables(spark, town, caller=("No", "Body")), []
    )


def test_missing_table_or_column_fails_before_staging(spark, town, tmp_path):
    for source, error in (
        ("nowhere.parcels", AnalysisException),
        (f"{town}/zoning.parquet", SchemaError),
    ):
        with pytest.raises(error):
            staging.stage(
                Inputs(spark, town, {"parcels": source}), TableStore(spark, tmp_path)
            )
    assert not list(tmp_path.iterdir())


def test_exports_preserve_special_chars_and_geometry_types_and_are_readable_without_spark(
    spark, town, screened, tmp_path
):
    results_store = TableStore(spark, f"{town}/out/results")
    publishing.export_results(results_store, str(tmp_path))
    export_dir = Path(publishing.export_results(results_store, str(tmp_path)))
    expected = [
        (file_format, *row[:4], "u1", TIMESTAMP, *row[4:])
        for file_format in ("parquet", "geojson")
        for row in EXPECTED_STORED_ROWS
    ]
    assert_rows_match(publishing.read_exported_results(spark, str(tmp_path)), expected)

    assert (
        pq.read_table(export_dir / "parquet/residential_zones").column_names
        == results_store.read(analysis.ZONES).columns
    )
    lines = b"".join(
        path.read_bytes()
        for path in export_dir.glob("geojson/residential_zones/part-*")
    ).splitlines()
    features = {
        feature["properties"]["hoofdcode"]: feature
        for feature in map(json.loads, lines)
    }
    assert len(lines) == 4 and features["0101"]["properties"]["voorschriften"] is None
    [(exterior, hole)] = features["0100"]["geometry"]["coordinates"]
    assert features["0100"]["type"] == "Feature" and signed_area(
        exterior
    ) > 0 > signed_area(hole)


def test_geometry_with_trailing_data_is_unreadable_in_every_format(spark, tmp_path):
    geojson = json.dumps(
        {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}
    )
    # Map each valid geometry string to the suffix used to corrupt it.
    suffix_by_text = {
        geojson: " junk }",
        box(0, 0, 1, 1, srid=31370).hex(): "deadbeef",
        "POLYGON((0 0,1 0,1 1,0 0))": " junk",
    }
    geometry_texts = [
        *suffix_by_text,
        *(text + suffix for text, suffix in suffix_by_text.items()),
    ]
    tables = {
        "parcel_deliveries": [
            (n, TIMESTAMP, "key", 1, False, text)
            for n, text in enumerate(geometry_texts)
        ]
    }
    loaded_df = load_parcel_deliveries(spark, write_tables(tmp_path, tables))
    assert_rows_match(
        loaded_df.select("delivery_id", "status"),
        enumerate(["loaded"] * 3 + ["unreadable"] * 3),
    )


def test_stage_by_id_cumulative_totals_match_brute_force(spark, data, world, tmp_path):
    zones = world.rows("project_zones")
    ids_per_call = [
        {max(zone.id for zone in zones)},
        {
            z.id
            for z in zones
            if z.naam is None
            or any(other.naam == z.naam and other.id < z.id for other in zones)
        },
        {edit.project_id for edit in world.rows("zone_edits")} - {None},
    ]
    statuses = {zone.id: "staged" for zone in zones} | dict.fromkeys(
        world.refused(world.zones), "refused"
    )
    layer_clips = [
        group(rows, lambda clip: clip.project_id) for rows in world.staged.values()
    ]
    expected, call_counts = [], Counter()
    for call_number, project_ids in enumerate(ids_per_call, 1):
        call_counts.update(project_ids)
        for project_id in project_ids:
            totals = [
                *(len(clips[project_id]) for clips in layer_clips),
                total_area(layer_clips[2][project_id]),
            ]
            expected.append(
                (
                    call_number,
                    project_id,
                    statuses.get(project_id, "unknown"),
                    *(call_counts[project_id] * total for total in totals),
                )
            )
    assert_rows_match(staging.stage_projects_by_id(spark, data, tmp_path), expected)
    assert_rows_match(
        staging.read_staged_rows(TableStore(spark, tmp_path))
        .groupBy("layer", "id")
        .count()
        .filter("count > 1"),
        [],
    )


def test_stage_by_id_without_ids_stages_no_rows(spark, town, tmp_path):
    assert_rows_match(
        staging.stage_by_id(
            Inputs(spark, town),
            TableStore(spark, tmp_path),
            staging.project_ids_df(spark, []),
        ),
        [],
    )
    assert_rows_match(staging.read_staged_rows(TableStore(spark, tmp_path)), [])


def test_staging_scans_each_feature_layer_once(spark, town, tmp_path, plans):
    staging.stage(Inputs(spark, town), TableStore(spark, tmp_path))
    plan_text = "".join(plans)
    assert (
        plan_text.count("FileScan parquet [parcel_id")
        == plan_text.count("FileScan parquet [building_id")
        == 1
    )
    assert plan_text.count("FileScan parquet [zoning_id") == 1


def test_staging_from_loaded_layers_prunes_distant_sheet_partitions(spark, tmp_path):
    shapes = [
        box(8200, 0, 8210, 10),
        box(8100, 20, 8210, 30),
        box(-90_000, 40, 8210, 50),
        box(50_000, 0, 50_010, 10),
    ]
    tables = {
        "project_zones": [
            (1, None, box(8200, 0, 8300, 100)),
            (2, None, box(50_000, 0, 50_100, 100)),
        ],
        "parcels": [
            (parcel_id, f"key {parcel_id}", 1, shape)
            for parcel_id, shape in enumerate(shapes)
        ],
    }
    data = write_tables(tmp_path, tables)
    layer_store = store_layers(
        Inputs(spark, data), TableStore(spark, tmp_path / "layers"), FEATURE_LAYERS
    )
    # Corrupt the distant sheet partition so that reading it would fail.
    [distant_file] = tmp_path.glob("layers/**/sheet_x=6/*/*.parquet")
    distant_file.write_bytes(b"spoilt")
    inputs = Inputs(spark, data, dict.fromkeys(FEATURE_LAYERS, layer_store.root))
    report_df = staging.stage_by_id(
        inputs,
        TableStore(spark, tmp_path / "staging"),
        staging.project_ids_df(spark, [1, 5]),
    )
    assert_rows_match(
        report_df, [(1, "staged", 0, 0, 3, 300.0), (5, "unknown", 0, 0, 0, 0.0)]
    )


@pytest.mark.parametrize("place", ["folder", "catalog"])
def test_staging_small_zone_skips_most_rows_of_dense_sheet(
    spark, tmp_path, work, place
):
    corners = [
        (40 * (i * 7919 % 40_000 // 200), 40 * (i * 7919 % 200)) for i in range(40_000)
    ]
    shapes = [
        *(box(x, y, x + 30, y + 30) for x, y in corners),
        box(0, 4035, 8000, 4036),
    ]
    tables = {
        "project_zones": [(1, None, box(4000, 4000, 4195, 4195))],
        "parcels": [
            (parcel_id, "key", 1, shape) for parcel_id, shape in enumerate(shapes)
        ],
    }
    raw_inputs = Inputs(spark, write_tables(tmp_path, tables))
    if place == "folder":
        source = store_layers(
            raw_inputs, TableStore(spark, tmp_path / "layers"), ["parcels"]
        ).root
    else:
        publishing.publish_tables(
            raw_inputs,
            {name: f"dense.{name}" for name in publishing.NAMESPACES},
            str(tmp_path),
        )
        source = "dense.parcels"
    with work() as metrics:
        staging_store = TableStore(spark, tmp_path / "staging")
        staging.stage(
            Inputs(spark, raw_inputs.folder, {"parcels": source}),
            staging_store,
            layers=["parcels"],
        )
    assert_rows_match(
        staging_store.read("parcels").groupBy("geometry.area").count(),
        [(900.0, 25), (195.0, 1)],
    )
    assert metrics.read_rows < len(shapes) / 10


def test_bounding_boxes_respect_max_boxes_and_cover_all_zones(spark, monkeypatch):
    monkeypatch.setattr(sheets, "MAX_BOXES", 4)
    corners = [(1e6 * (i % 3) + 900 * i, -50.0 * i) for i in range(12)]
    boxes = sheets.compute_bounding_boxes(
        layer(spark, "id", [box(x, y, x + 10, y + 10) for x, y in corners])
    )
    assert len(boxes) <= 4 and sum(xmax - xmin for xmin, _, xmax, _ in boxes) < 30_000
    assert all(
        any(x0 <= x <= x1 - 10 and y0 <= y <= y1 - 10 for x0, y0, x1, y1 in boxes)
        for x, y in corners
    )
