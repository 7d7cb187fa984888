from datetime import datetime

import pytest
from pyspark.sql import functions as F

from plotsift import workspace
from plotsift.plans import analysis, requests
from plotsift.plans.analysis import GROUNDS, ZONES, Run
from plotsift.sources.inputs import Inputs
from plotsift.sources.store import TableStore
from tests.support.brute import group_equal_shapes, find_neighbors
from tests.support.tables import assert_rows_match, query_duckdb, write_tables
from tests.support.town import RULE_CASE_TABLES

FIRST_RUN = ("user-1", datetime(2024, 1, 1, 0, 0, 0, 123456))
SECOND_RUN = ("user-2", datetime(2024, 2, 1))

EXPECTED_RULE_CASE_GROUNDS = [
    ("vacant", 600),
    ("just above the minimum", 301),
    ("half farmland", 600),
    ("one of two pieces built on", 450),
    ("in two projects", 660),
    ("in two projects", 600),
    ("in two projects", 900),
    ("no rule text", 600),
    ("building in its hole", 1160),
    ("building in its box", 450),
]
EXPECTED_RULE_CASE_ZONES = [
    ("west", "0100", "housing", 8000),
    ("east", "0100", "housing", 4800),
    ("west", "0102", "rural", 4000),
    ("west", "0102", "rural", 2000),
    ("east", "0105", None, 2400),
    ("west", "0105", None, 0),
]


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    return Inputs(
        spark, write_tables(tmp_path_factory.mktemp("town"), RULE_CASE_TABLES)
    )


@pytest.fixture(scope="module")
def staging(town):
    return analysis.stage_all_zones(town)


def test_analyze_applies_each_screening_rule(spark, town, staging, tmp_path):
    assert analysis.analyze(
        town, staging.root, tmp_path, " Analyze", "\tANN ", "Van Dam"
    ) == ("analyze", "u1")
    result_store = TableStore(spark, tmp_path)
    assert_rows_match(
        result_store.read(GROUNDS).select("capakey", "geometry.area"),
        EXPECTED_RULE_CASE_GROUNDS,
    )
    assert_rows_match(
        result_store.read(ZONES).select(
            "naam", "hoofdcode", "voorschriften", "geometry.area"
        ),
        EXPECTED_RULE_CASE_ZONES,
    )
    metadata_df = (
        analysis.read_results(result_store)
        .select("srid", "created_by", "created_at")
        .distinct()
    )
    assert_rows_match(metadata_df.drop("created_at"), [(0, "u1")])


@pytest.mark.parametrize(
    ("call", "answer"),
    [
        (("analyze", "Bo", "Berg"), ("unknown_user", None)),
        (("input", "Ann", "Van Dam"), ("input", "u1")),
        (("analyse", "Ann", "Van Dam"), ("invalid_mode", "u1")),
    ],
)
def test_unknown_user_or_non_analyze_mode_writes_nothing(
    town, staging, tmp_path, call, answer
):
    assert analysis.analyze(town, staging.root, tmp_path, *call) == answer
    assert not list(tmp_path.iterdir())


def test_building_grounds_are_unchanged_with_broadcast_disabled(
    town, settings, monkeypatch
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", -1)
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    grounds_df = analysis.find_building_grounds(analysis.stage_all_zones(town))
    assert_rows_match(
        grounds_df.select("capakey", "geometry.area"), EXPECTED_RULE_CASE_GROUNDS
    )


def test_analyze_requires_staged_tables(town, tmp_path):
    with pytest.raises(LookupError, match="no table parcels"):
        analysis.analyze(
            town,
            tmp_path / "staging",
            tmp_path / "results",
            "analyze",
            "Ann",
            "Van Dam",
        )


def test_zoning_codes_and_min_area_are_configurable(staging):
    grounds_df = analysis.find_building_grounds(
        staging, codes=["0102", "0900"], min_area=249.5
    )
    expected = [
        ("half farmland", 600),
        ("farmland", 900),
        ("two small pieces", 250),
        *[("two small pieces", 250)] * 2,
    ]
    assert_rows_match(grounds_df.select("capakey", "geometry.area"), expected)


def test_partially_failed_run_resumes_without_duplicates(
    spark, town, staging, tmp_path
):
    run = Run("u1")
    zones_df = town.table("project_zones")
    failing_df = zones_df.withColumn("naam", F.raise_error("disk lost").cast("string"))
    with pytest.raises(Exception, match="disk lost"):
        analysis.run_analysis(staging, failing_df, TableStore(spark, tmp_path), run)
    assert_rows_match(
        analysis.read_results(TableStore(spark, tmp_path)).groupBy("target").count(),
        [(GROUNDS, 10)],
    )
    for _ in range(2):
        analysis.run_analysis(staging, zones_df, TableStore(spark, tmp_path), run)
    assert_rows_match(
        analysis.read_results(TableStore(spark, tmp_path)).groupBy("target").count(),
        [(GROUNDS, 10), (ZONES, 6)],
    )


def test_residential_overlay_matches_brute_force(spark, data, world):
    expected = [
        (
            p.project_id,
            p.zoning_project_id,
            p.capakey,
            p.voorschriften,
            p.shape.multi_kind,
            *p.shape.measures[1:],
            p.shape,
        )
        for p in world.staged_pieces
    ]
    assert_rows_match(analysis.residential_overlay(spark, data), expected)


def test_building_grounds_match_brute_force(spark, data, world):
    expected = [
        (g.capakey, g.voorschriften, *g.shape.measures[1:], g.shape, *FIRST_RUN)
        for g in world.grounds
    ]
    assert_rows_match(analysis.building_grounds(spark, data), expected)


def test_residential_zones_match_brute_force(spark, data, world):
    expected = [
        (
            z.naam,
            z.code,
            z.voorschriften,
            z.shape.multi_kind,
            *z.shape.measures[1:],
            z.shape,
            *FIRST_RUN,
        )
        for z in world.residential_zones
    ]
    assert_rows_match(analysis.residential_zones(spark, data), expected)


def test_rerun_duplicates_only_rows_with_null_keys(spark, data, world):
    stored = [
        (GROUNDS, g.capakey, g, None in (g.capakey, g.voorschriften))
        for g in world.grounds
    ]
    stored += [(ZONES, z.naam, z, z.naam is None) for z in world.residential_zones]
    expected = [
        (
            target,
            label,
            row.voorschriften,
            row.shape.area,
            *row.shape.bounds[:2],
            *audit_values,
        )
        for target, label, row, has_null_key in stored
        for audit_values in ([FIRST_RUN, SECOND_RUN] if has_null_key else [FIRST_RUN])
    ]
    assert_rows_match(analysis.analyze_rerun(spark, data), expected)


def test_incremental_analysis_matches_full_run(spark, data, world):
    stored = [(GROUNDS, g.capakey, g) for g in world.grounds] + [
        (ZONES, z.naam, z) for z in world.residential_zones
    ]
    expected = [
        (target, label, r.voorschriften, r.shape.area, *r.shape.bounds[:2])
        for target, label, r in stored
    ]
    result_df = analysis.analyze_incrementally(spark, data)
    non_null_key_filter = (
        f"label IS NOT NULL AND (voorschriften IS NOT NULL OR target = '{ZONES}')"
    )
    assert_rows_match(
        result_df.filter(f"created_by = 'user-2' OR {non_null_key_filter}").drop(
            "created_by", "created_at"
        ),
        expected,
    )
    assert_rows_match(
        result_df.filter(non_null_key_filter)
        .select("created_by", "created_at")
        .distinct(),
        [FIRST_RUN, SECOND_RUN],
    )


def test_building_changes_add_grounds_and_make_others_stale(spark, data, world):
    current_buildings = world.standing()
    initial_grounds, rerun_grounds = world.grounds, [
        type(g)(**vars(g), rerun=True) for g in world.grounds_among(current_buildings)
    ]
    stored = []
    for duplicates in group_equal_shapes(
        [*initial_grounds, *rerun_grounds], lambda g: (g.capakey, g.voorschriften)
    ):
        stored += (
            duplicates
            if None in (duplicates[0].capakey, duplicates[0].voorschriften)
            else duplicates[:1]
        )
    expected = [
        (
            g.capakey,
            g.voorschriften,
            g.shape.area,
            *g.shape.bounds[:2],
            "user-2" if hasattr(g, "rerun") else "user-1",
            bool(intersecting_buildings),
        )
        for g, intersecting_buildings in find_neighbors(stored, current_buildings)
    ]
    assert_rows_match(analysis.analyze_after_building_changes(spark, data), expected)


def test_resolved_requests_match_duckdb(spark, data):
    assert_rows_match(
        requests.resolve_run_requests(spark, data),
        query_duckdb(data, requests.RESOLVED_REQUESTS_SQL),
    )
