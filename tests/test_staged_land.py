import re
import uuid

import pytest
from pyspark.sql import functions as F

from plotsift import workspace
from plotsift.plans import analysis
from plotsift.plans.analysis import GROUND_LABELS, GROUNDS, Run
from plotsift.plans.staging import select_zones, stage
from plotsift.sources.inputs import Inputs
from plotsift.sources.store import TableStore
from tests.support.shapes import box
from tests.support.tables import assert_rows_match, frame, write_tables

NUM_DISTANT_ROWS = 20_000

# Projects 1 and 2 overlap from x = 100 to 150.
INPUT_TABLES = {
    "project_zones": [
        (1, "west", box(0, 0, 150, 40)),
        (2, "east", box(100, 0, 300, 40)),
    ],
    "zoning": [(1, "0100", "rules", box(0, 0, 300, 40))],
    "parcels": [
        (1, "kept", 1, box(0, 0, 20, 40)),
        (2, None, 1, box(30, 0, 51, 40)),
        (3, None, 1, box(105, 0, 127, 40)),
        (4, "on the border", 1, box(140, 0, 163, 40)),
        (5, "new", 1, box(200, 0, 224, 40)),
        (6, "new and built on", 1, box(250, 0, 275, 40)),
    ],
}
LATER_BUILDINGS = [
    (1, 1, "main", box(110, 10, 115, 15)),
    (2, 1, "main", box(255, 10, 260, 15)),
]


@pytest.fixture
def village(spark, tmp_path):
    return Inputs(spark, write_tables(tmp_path, INPUT_TABLES))


@pytest.mark.parametrize("bucketed", [True, False])
def test_incremental_runs_insert_same_rows_as_full_run(
    spark, village, tmp_path, monkeypatch, bucketed
):
    if bucketed:
        monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 2000)
    staging = TableStore(spark, tmp_path / "staging")
    results = TableStore(spark, tmp_path / "results")

    def run_and_get_inserts(**run_options):
        user = uuid.uuid4().hex
        analysis.store_building_grounds(staging, results, Run(user, **run_options))
        return (
            results.read(GROUNDS)
            .filter(F.col("created_by") == user)
            .select("capakey", "geometry.area")
        )

    stage(village, staging, zones=select_zones(village.zones(), [1]))
    assert_rows_match(
        run_and_get_inserts(),
        [("kept", 800), (None, 840), (None, 880), ("on the border", 400)],
    )

    schema = (
        "building_id bigint, municipality bigint, building_type string, shape binary"
    )
    updated_inputs = village.with_table(
        "buildings", frame(spark, schema, LATER_BUILDINGS)
    )
    stage(updated_inputs, staging, zones=select_zones(village.zones(), [2]))
    expected = [(None, 840), ("on the border", 920), ("new", 960)]
    full_run_df = analysis.find_building_grounds(
        staging, known=results.read(GROUNDS).dropna(subset=list(GROUND_LABELS))
    )
    assert_rows_match(full_run_df.select("capakey", "geometry.area"), expected)
    assert_rows_match(run_and_get_inserts(), expected)
    assert (tmp_path / "results" / "cells").exists() == bucketed
    if not bucketed:
        # Restaging overwrites the staged building rows, so previously processed land becomes vacant.
        stage(village, staging, zones=select_zones(village.zones(), [2]), replace=True)
        assert_rows_match(
            run_and_get_inserts(),
            [(None, 840), (None, 880), ("new and built on", 1000)],
        )
        assert_rows_match(run_and_get_inserts(min_area=850), [(None, 880)])


def test_incremental_runs_insert_only_new_unnamed_or_renamed_zones(
    spark, village, tmp_path
):
    staging = TableStore(spark, tmp_path / "staging")
    results = TableStore(spark, tmp_path / "results")

    def run_and_get_inserts(*zone_names):
        user = uuid.uuid4().hex
        zones_df = frame(spark, "id bigint, naam string", enumerate(zone_names, 1))
        analysis.store_residential_zones(staging, zones_df, results, Run(user))
        return (
            results.read(analysis.ZONES)
            .filter(F.col("created_by") == user)
            .select("naam", "geometry.area")
        )

    stage(village, staging, zones=select_zones(village.zones(), [1]), layers=["zoning"])
    assert_rows_match(run_and_get_inserts("west", None), [("west", 6000)])
    stage(village, staging, layers=["zoning"])
    for _ in range(2):
        assert_rows_match(run_and_get_inserts("west", None), [(None, 8000)])
    assert_rows_match(
        run_and_get_inserts("renamed", "east"), [("renamed", 6000), ("east", 8000)]
    )
    candidates_df = analysis.find_residential_zones(
        staging, village.table("project_zones")
    )
    assert_rows_match(
        candidates_df.select("naam", "geometry.area"),
        [("west", 6000), ("west", 6000), ("east", 8000)],
    )
