"""Core screening analysis: builds the two result tables from the staged layers.

``building_grounds`` holds the residential parts of parcels that are large enough and intersect no building.
``residential_zones`` holds the residential zoning in each project. Both are append-only: a run inserts rows
with new keys, and existing rows keep their audit columns. Later runs on the same staging tables are incremental: they
process only newly staged land (:mod:`plotsift.plans.staged_land`) and give the same result as a full run.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotsift.functions import geometry as geo
from plotsift.operators.bloom import apply_bloom_filter
from plotsift.operators.grid import grid_large_shapes
from plotsift.operators.groups import drop_near_duplicates
from plotsift.operators.joins import overlay, spatial_join
from plotsift.operators.layers import (
    distinct_features,
    filter_zoning_codes,
    flatten,
    promote_to_multi,
    set_layer_srid,
    with_geometry,
    with_shape_key,
)
from plotsift.operators.rows import join_lookup, stamp_audit, union_all
from plotsift.plans.building_log import current_buildings
from plotsift.plans.requests import resolve_callers
from plotsift.plans.staged_land import Progress, StagedLand
from plotsift.plans.staging import clip_layers, stage
from plotsift.rules import (
    ANALYZE_MODE,
    MIN_AREA,
    OUTPUT_SRID,
    RESIDENTIAL_CODES,
    USER_PREFIX,
)
from plotsift.sources.inputs import Inputs
from plotsift.sources.schemas import FEATURE_LAYERS
from plotsift.sources.sinks import insert_if_absent
from plotsift.sources.store import Table, TableStore, TableWrite
from plotsift.workspace import (
    Snapshot,
    checkpoint,
    new_checkpoint_path,
    snapshot,
    run_concurrently,
)

log = logging.getLogger(__name__)

GROUNDS = "building_grounds"
ZONES = "residential_zones"

# Deduplication keys: a row is skipped if an existing row has the same geometry and equal, non-null values in these.
GROUND_LABELS = ("capakey", "voorschriften")
ZONE_KEY = ("naam", "hoofdcode", "shape_key")

_SHAPE_AND_AUDIT_COLUMNS = {
    "shape_key": "binary",
    "geometry": geo.SHAPE_TYPE,
    "srid": "int",
    "created_by": "string",
    "created_at": "timestamp_ntz",
}
RESULT_TABLES = {
    GROUNDS: Table(
        {"capakey": "string", "voorschriften": "string"} | _SHAPE_AND_AUDIT_COLUMNS
    ),
    ZONES: Table(
        {"naam": "string", "hoofdcode": "string", "voorschriften": "string"}
        | _SHAPE_AND_AUDIT_COLUMNS
    ),
}

# State for incremental runs: the last run's progress, and the grounds with a null label, which every run reinserts.
_PROGRESS = "screening_progress"
_ZONES_OFFERED = "zones_offered"
_UNKEYED = "unkeyed_grounds"
_STATE_TABLES = {
    _PROGRESS: Table({"progress": "string"}),
    _ZONES_OFFERED: Table({"last_id": "bigint", "checksum": "bigint"}),
    _UNKEYED: Table(
        dict.fromkeys(GROUND_LABELS, "string")
        | {"geometry": geo.SHAPE_TYPE, "shape_key": "binary"}
    ),
}


@dataclass(frozen=True)
class Run:
    """The user, timestamp and screening rules of an analysis run. Resubmit the same ``run_id`` to resume it."""

    user_id: str
    created_at: datetime = field(default_factory=datetime.now)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    codes: Sequence[str] = RESIDENTIAL_CODES
    min_area: float = MIN_AREA


# Fixed audit values for jobs started without a caller, so that their output is reproducible.
FIRST_RUN = Run("user-1", datetime(2024, 1, 1, microsecond=123456), "first")
SECOND_RUN = Run("user-2", datetime(2024, 2, 1), "second")


def overlay_residential_clips(
    parcels: DataFrame,
    zoning: DataFrame,
    codes: Sequence[str] = RESIDENTIAL_CODES,
    above: float | None = None,
) -> DataFrame:
    """Intersect parcel clips with residential zoning clips, including those from other projects.

    Staging keeps only valid, non-empty clips, so they are not revalidated.
    """
    return overlay(
        parcels, grid_large_shapes(filter_zoning_codes(zoning, codes)), above
    )


def _to_valid_multi(df: DataFrame) -> DataFrame:
    return with_geometry(df, geo.make_valid_multi("geometry"))


def find_building_grounds(
    staging: TableStore,
    codes: Sequence[str] = RESIDENTIAL_CODES,
    min_area: float = MIN_AREA,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return distinct pieces above ``min_area`` that no building overlaps or touches, excluding ``known`` ones."""
    land = StagedLand(
        staging, codes, min_area, new_checkpoint_path(staging.spark, "cells")
    )
    return _new_grounds(_distinct_grounds(land.vacant_pieces()), known)


def _distinct_grounds(*vacant_dfs: DataFrame) -> Snapshot:
    return snapshot(
        distinct_features(
            union_all(vacant_dfs).select(*GROUND_LABELS, "geometry"), GROUND_LABELS
        )
    )


def _new_grounds(candidates: Snapshot, known: DataFrame | None) -> DataFrame:
    existing = (
        candidates.rows.limit(0)
        if known is None
        else apply_bloom_filter(known, candidates, GROUND_LABELS)
    )
    return _to_valid_multi(
        drop_near_duplicates(candidates.rows, GROUND_LABELS, existing)
    )


def attach_project_name(df: DataFrame, zones: DataFrame) -> DataFrame:
    return df.join(zones.select(F.col("id").alias("project_id"), "naam"), "project_id")


def find_residential_zones(
    staging: TableStore, zones: DataFrame, codes: Sequence[str] = RESIDENTIAL_CODES
) -> DataFrame:
    """Return the staged residential zoning as multi-geometries, including lines and points, with project names."""
    return _to_zone_rows(_residential_clips_with_name(staging, zones, codes))


def _residential_clips_with_name(
    staging: TableStore, zones: DataFrame, codes: Sequence[str]
) -> DataFrame:
    return attach_project_name(
        filter_zoning_codes(staging.read("zoning"), codes), zones
    )


def _to_zone_rows(clips: DataFrame) -> DataFrame:
    return with_shape_key(
        promote_to_multi(clips.select("naam", "hoofdcode", "voorschriften", "geometry"))
    )


def store_building_grounds(staging: TableStore, results: TableStore, run: Run) -> None:
    """Insert new building grounds and record the screening progress in the same batch."""
    if not (batch_id := _pending_batch_id(results, GROUNDS, run)):
        return
    prev_progress = (
        Progress.from_json(results.read(_PROGRESS).first()[0])
        if results.folders(_PROGRESS)
        else None
    )
    land = StagedLand(
        staging, run.codes, run.min_area, f"{results.root}/cells", prev_progress
    )
    vacant_dfs = [land.vacant_pieces()]
    if land.continues:
        vacant_dfs.append(
            land.still_vacant(results.read(_UNKEYED), [*GROUND_LABELS, "shape_key"])
        )
    candidates, progress = run_concurrently(
        results.spark, lambda: _distinct_grounds(*vacant_dfs), land.progress
    )

    has_null_key = " OR ".join(f"{label} IS NULL" for label in GROUND_LABELS)
    known = (
        results.read(GROUNDS).filter(f"NOT ({has_null_key})")
        if results.folders(GROUNDS)
        else None
    )
    progress_df = results.spark.range(0, 1, 1, 1).select(
        F.lit(progress.to_json()).alias("progress")
    )
    results.commit(
        batch_id,
        TableWrite(GROUNDS, _with_srid_and_audit(_new_grounds(candidates, known), run)),
        TableWrite(_UNKEYED, candidates.rows.filter(has_null_key), overwrite=True),
        TableWrite(_PROGRESS, progress_df, overwrite=True),
    )


def store_residential_zones(
    staging: TableStore, zones: DataFrame, results: TableStore, run: Run
) -> None:
    """Insert new residential zones, skipping clips that the last run processed under the same project name."""
    if not (batch_id := _pending_batch_id(results, ZONES, run)):
        return
    digest = F.xxhash64(
        F.lit(staging.root),
        "id",
        "naam",
        "hoofdcode",
        *(f"geometry.{name}" for name in geo.MEASURES),
    )
    state_aggs = F.coalesce(F.max("id"), F.lit(0)).alias("last_id"), F.bit_xor(
        digest
    ).alias("checksum")
    clips = pending = _residential_clips_with_name(staging, zones, run.codes)
    prev_state = (
        results.read(_ZONES_OFFERED).first()
        if results.folders(_ZONES_OFFERED)
        else None
    )
    if (
        prev_state
        and prev_state
        == clips.filter(F.col("id") <= prev_state.last_id).agg(*state_aggs).first()
    ):
        pending = clips.filter(f"id > {prev_state.last_id} OR naam IS NULL")
    state_write = TableWrite(_ZONES_OFFERED, clips.agg(*state_aggs), overwrite=True)
    insert_if_absent(
        results,
        batch_id,
        ZONES,
        _with_srid_and_audit(_to_zone_rows(pending), run),
        ZONE_KEY,
        also=[state_write],
    )


def _pending_batch_id(results: TableStore, table: str, run: Run) -> str | None:
    """Return the batch id for this run and table, or None if the batch is already committed."""
    results.ensure_tables(RESULT_TABLES | _STATE_TABLES)
    if results.has_batch(batch_id := f"{run.run_id}/{table}"):
        log.info("Run %s has stored %s before; skipping it.", run.run_id, table)
        return None
    return batch_id


def _with_srid_and_audit(df: DataFrame, run: Run) -> DataFrame:
    return stamp_audit(set_layer_srid(df, OUTPUT_SRID), run.user_id, run.created_at)


def run_analysis(
    staging: TableStore, zones: DataFrame, results: TableStore, run: Run
) -> None:
    """Store the building grounds, then the residential zones. Each is committed separately, once per run."""
    store_building_grounds(staging, results, run)
    store_residential_zones(staging, zones, results, run)


def analyze(
    inputs: Inputs,
    staging_dir: str,
    results_dir: str,
    mode: str,
    first_name: str,
    last_name: str,
    prefix: str = USER_PREFIX,
    **settings,
) -> tuple[str, str | None]:
    """Run the analysis for a user-entered mode and name. Returns the outcome and the user id.

    Nothing is written for an unknown caller or in any mode but ``analyze``. ``settings`` are passed to :class:`Run`.
    """
    fields = {"run_mode": mode, "first_name": first_name, "last_name": last_name}
    request = inputs.spark.range(1).select(
        *(F.lit(value).cast("string").alias(name) for name, value in fields.items())
    )
    outcome, user_id = (
        resolve_callers(request, inputs.table("user_accounts"), prefix)
        .select("outcome", "user_id")
        .first()
    )
    if outcome == ANALYZE_MODE:
        staging = TableStore(inputs.spark, staging_dir)
        results = TableStore(inputs.spark, results_dir)
        run_analysis(
            staging, inputs.table("project_zones"), results, Run(user_id, **settings)
        )
    return outcome, user_id


def with_target_table(df: DataFrame, table: str) -> DataFrame:
    """Add ``target`` (the result table name) and ``label`` (the parcel key or project name)."""
    return df.withColumns(
        {
            "target": F.lit(table),
            "label": F.col("capakey" if table == GROUNDS else "naam"),
        }
    )


def read_results(results: TableStore) -> DataFrame:
    """Return the union of both result tables, with each row tagged by :func:`with_target_table`."""
    return union_all(
        with_target_table(results.read(table), table) for table in RESULT_TABLES
    )


def stage_all_zones(
    inputs: Inputs, layers: Sequence[str] = FEATURE_LAYERS
) -> TableStore:
    """Stage all zones into new tables in the shared directory."""
    staging = TableStore.at(inputs.spark, None, "staging")
    stage(inputs, staging, layers=layers)
    return staging


def residential_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all intersections of parcel clips and residential zoning clips, before filtering or deduplication."""
    clips = clip_layers(Inputs(spark, data_dir), ["parcels", "zoning"])
    parcels = clips["parcels"].withColumnRenamed("project_id", "parcel_project_id")
    zoning = clips["zoning"].withColumnRenamed("project_id", "zoning_project_id")
    labels = ["parcel_project_id", "zoning_project_id", "capakey", "voorschriften"]
    geom_type = geo.geometry_type("geometry").alias("geometry_type")
    return flatten(
        _to_valid_multi(overlay_residential_clips(parcels, zoning)),
        *labels,
        geom_type,
        "area",
        *geo.BOUNDS,
        "geometry",
    )


def building_grounds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: Run = FIRST_RUN,
) -> DataFrame:
    """Stage all projects, store their building grounds and return the stored table."""
    results = TableStore.at(spark, output_dir, "results")
    store_building_grounds(stage_all_zones(Inputs(spark, data_dir)), results, run)
    geom_cols = ["area", *geo.BOUNDS, "geometry"]
    return flatten(
        results.read(GROUNDS),
        "capakey",
        "voorschriften",
        *geom_cols,
        "created_by",
        "created_at",
    )


def residential_zones(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: Run = FIRST_RUN,
) -> DataFrame:
    """Stage the zoning of all projects, store its residential part and return the stored table."""
    inputs = Inputs(spark, data_dir)
    results = TableStore.at(spark, output_dir, "results")
    store_residential_zones(
        stage_all_zones(inputs, ["zoning"]), inputs.table("project_zones"), results, run
    )
    geom_cols = [
        geo.geometry_type("geometry").alias("geometry_type"),
        "area",
        *geo.BOUNDS,
        "geometry",
    ]
    return flatten(
        results.read(ZONES),
        "naam",
        "hoofdcode",
        "voorschriften",
        *geom_cols,
        "created_by",
        "created_at",
    )


def analyze_rerun(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Sequence[Run] = (FIRST_RUN, SECOND_RUN),
) -> DataFrame:
    """Analyse the same staged data repeatedly and return both tables. Reruns only insert rows with a null key."""
    inputs = Inputs(spark, data_dir)
    results = TableStore.at(spark, output_dir, "results")
    staging = stage_all_zones(inputs)
    for run in runs:
        run_analysis(staging, inputs.table("project_zones"), results, run)
    return _list_results(results)


def analyze_incrementally(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: Run = FIRST_RUN,
    second: Run = SECOND_RUN,
) -> DataFrame:
    """Screen the requested projects first and the remaining projects in a second run, then return both tables.

    The second run processes only newly staged land. Its audit values identify the rows added by those projects, plus
    the rows with a null key, which every run inserts.
    """
    inputs = Inputs(spark, data_dir)
    results = TableStore.at(spark, output_dir, "results")
    staging = TableStore.at(spark, None, "staging")
    zones = inputs.table("project_zones")
    requested = snapshot(
        inputs.table("run_requests")
        .select(F.col("project_name").alias("naam"))
        .distinct()
    )
    for run, join_type in ((first, "left_semi"), (second, "left_anti")):
        stage(
            inputs.with_table(
                "project_zones", zones.join(requested.lookup, "naam", join_type)
            ),
            staging,
        )
        run_analysis(staging, zones, results, run)
    return _list_results(results)


def _list_results(results: TableStore) -> DataFrame:
    columns = [
        "target",
        "label",
        "voorschriften",
        "area",
        "xmin",
        "ymin",
        "created_by",
        "created_at",
    ]
    return flatten(read_results(results), *columns)


def analyze_after_building_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    before: Run = FIRST_RUN,
    after: Run = SECOND_RUN,
) -> DataFrame:
    """Store the grounds before and after the building changes. Those now built on are kept and flagged ``stale``."""
    inputs = Inputs(spark, data_dir)
    results = TableStore.at(spark, output_dir, "results")
    store_building_grounds(stage_all_zones(inputs), results, before)
    updated_buildings = checkpoint(
        current_buildings(inputs.table("buildings"), inputs.table("building_changes"))
    )
    updated_inputs = inputs.with_table("buildings", updated_buildings)
    store_building_grounds(stage_all_zones(updated_inputs), results, after)

    grounds = results.read(GROUNDS)
    built_on = spatial_join(
        grounds.select("shape_key", "geometry").distinct(),
        updated_inputs.footprints(),
        geo.ROUNDING_TOLERANCE,
    )
    stale = built_on.select("shape_key", F.lit(True).alias("stale")).distinct()
    flagged = join_lookup(grounds, stale, "shape_key").fillna(False, ["stale"])
    return flatten(
        flagged,
        "capakey",
        "voorschriften",
        "area",
        "xmin",
        "ymin",
        "created_by",
        "stale",
    )
