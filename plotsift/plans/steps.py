"""Standalone jobs for each screening step, for inspecting intermediate results on real data.

To debug a building plot missing from the results, run the steps in order and find where its parcel is filtered out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotsift.functions import geometry as geo
from plotsift.functions import text
from plotsift.operators import joins, layers, rows
from plotsift.operators.grid import grid_large_shapes
from plotsift.operators.layers import flatten
from plotsift.plans import analysis, requests, staging
from plotsift.plans.loading import REPAIRABLE_FILTER
from plotsift.plans.pieces import PIECE_KEY, residential_pieces, vacant_pieces
from plotsift.rules import ANALYZE_MODE, RESIDENTIAL_CODES, WORKING_SRID
from plotsift.sources.inputs import Inputs, scan_layer
from plotsift.sources.schemas import FEATURE_LAYERS
from plotsift.sources.sinks import insert_if_absent
from plotsift.sources.store import TableStore
from plotsift.workspace import checkpoint

# Callers and projects


def cleaned_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lowercase each request's run mode, first name and last name."""
    columns = ["run_mode", "first_name", "last_name"]
    normalized = requests.normalize_names(
        Inputs(spark, data_dir).table("run_requests"), columns
    )
    return normalized.select("request_id", *columns)


def account_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the expected account name of each request's caller."""
    return requests.format_user_names(cleaned_entries(spark, data_dir)).select(
        "request_id", "user_name"
    )


def caller_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each request's user ID, which is null for unknown callers."""
    users = Inputs(spark, data_dir).table("user_accounts")
    return requests.user_id_by_name(users, account_names(spark, data_dir)).select(
        "request_id", "user_name", "user_id"
    )


def request_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each request's timestamp as a string with microsecond precision."""
    timestamp = text.format_timestamp(F.col("requested_at")).alias("stamp")
    return Inputs(spark, data_dir).table("run_requests").select("request_id", timestamp)


def project_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all project IDs."""
    return (
        Inputs(spark, data_dir)
        .table("project_zones")
        .select(F.col("id").alias("project_id"))
    )


def first_project_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate projects by name, keeping the lowest project ID."""
    zones = (
        Inputs(spark, data_dir)
        .table("project_zones")
        .selectExpr("naam", "id AS project_id")
    )
    return rows.first_per_key(zones, ["naam"], ["project_id"])


def requested_project_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each request's project ID, which is null for unknown project names."""
    inputs = Inputs(spark, data_dir)
    resolved = requests.project_id_by_name(
        inputs.table("project_zones"), inputs.table("run_requests")
    )
    return resolved.select("request_id", "project_id")


def requested_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable zones referenced by at least one request."""
    zones = staging.select_zones(
        Inputs(spark, data_dir).zones("naam"), requested_project_ids(spark, data_dir)
    )
    return flatten(zones, "project_id", "naam", "area")


def edits_with_project_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone edits of known projects, joined with the project name."""
    inputs = Inputs(spark, data_dir)
    edits = analysis.attach_project_name(
        inputs.table("zone_edits"), inputs.table("project_zones")
    )
    return edits.select("edit_id", "project_id", "naam")


def edits_of_unknown_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone edits that reference a nonexistent project."""
    inputs = Inputs(spark, data_dir)
    orphans = rows.find_orphan_rows(
        inputs.table("zone_edits"), "project_id", inputs.table("project_zones"), "id"
    )
    return orphans.select("edit_id", "project_id")


CLEANED_ENTRIES_SQL = f"SELECT request_id, run_mode, first_name, last_name FROM ({requests.CLEANED_REQUESTS_SQL})"
ACCOUNT_NAMES_SQL = (
    f"SELECT request_id, user_name FROM ({requests.RESOLVED_REQUESTS_SQL})"
)
CALLER_IDS_SQL = (
    f"SELECT request_id, user_name, user_id FROM ({requests.RESOLVED_REQUESTS_SQL})"
)
REQUEST_STAMPS_SQL = f"SELECT request_id, stamp FROM ({requests.RESOLVED_REQUESTS_SQL})"
PROJECT_IDS_SQL = "SELECT id AS project_id FROM project_zones"
FIRST_PROJECT_PER_NAME_SQL = (
    "SELECT naam, min(id) AS project_id FROM project_zones GROUP BY naam"
)
REQUESTED_PROJECT_IDS_SQL = (
    f"SELECT request_id, project_id FROM ({requests.RESOLVED_REQUESTS_SQL})"
)
EDITS_WITH_PROJECT_NAME_SQL = "SELECT edit_id, project_id, naam FROM zone_edits JOIN project_zones ON id = project_id"
EDITS_OF_UNKNOWN_PROJECTS_SQL = """
SELECT edit_id, project_id FROM zone_edits ANTI JOIN project_zones ON id = project_id WHERE project_id IS NOT NULL
"""


# Single-layer operations


def scanned_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every building row with the status, type, SRID and bounds of its parsed geometry."""
    scanned = scan_layer(spark, f"{data_dir}/buildings.parquet", "shape")
    return flatten(
        scanned, "building_id", "status", "geometry_type", "source_srid", *geo.BOUNDS
    )


def relabelled_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's source SRID, working SRID and bounds. Coordinates are not reprojected."""
    parcels = layers.set_layer_srid(
        Inputs(spark, data_dir).checked("parcels"), WORKING_SRID
    )
    return flatten(parcels, "parcel_id", "source_srid", "srid", *geo.BOUNDS)


def valid_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcels with an OGC-valid geometry. Empty geometries count as valid."""
    return flatten(
        layers.filter_valid(Inputs(spark, data_dir).checked("parcels")),
        "parcel_id",
        "status",
        "area",
    )


def non_empty_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcels with a non-empty geometry, regardless of validity."""
    parcels = layers.filter_non_empty(Inputs(spark, data_dir).checked("parcels"))
    return flatten(parcels, "parcel_id", "status", *geo.BOUNDS)


def repaired_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each parseable parcel polygon and report it with its original status."""
    repaired = layers.repair_layer(
        Inputs(spark, data_dir).checked("parcels").filter(REPAIRABLE_FILTER)
    )
    return flatten(repaired, "parcel_id", "status", "dimension", "area")


def multi_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each usable parcel to a multipolygon."""
    promoted = layers.promote_to_multi(Inputs(spark, data_dir).parcels())
    return flatten(
        promoted,
        "parcel_id",
        geo.geometry_type("geometry").alias("geometry_type"),
        "geometry",
    )


def parcel_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area of each usable parcel."""
    return layers.measure_area(Inputs(spark, data_dir).parcels()).drop("geometry")


def large_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcels that exceed the minimum area for a building plot."""
    return flatten(
        layers.filter_min_area(Inputs(spark, data_dir).parcels()), "parcel_id", "area"
    )


def stored_zoning_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zoning codes that fit the staging column, padded to its fixed width."""
    storable = (
        Inputs(spark, data_dir)
        .table("zoning")
        .filter(~text.is_too_long("hoofdcode").eqNullSafe(True))
    )
    return storable.select(
        "zoning_id", text.to_fixed_width("hoofdcode").alias("hoofdcode")
    )


def residential_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zoning rows with a residential code."""
    return layers.filter_zoning_codes(Inputs(spark, data_dir).table("zoning")).select(
        "zoning_id", "hoofdcode"
    )


def stamped_residential_rows(
    spark: SparkSession, data_dir: str, run: analysis.Run = analysis.FIRST_RUN
) -> DataFrame:
    """Return the residential zoning rows with the audit columns for ``run``."""
    return rows.stamp_audit(
        residential_rows(spark, data_dir), run.user_id, run.created_at
    )


def distinct_zoning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate zoning by code, regulation text and topologically equal geometry, keeping the first row."""
    keys = ["hoofdcode", "voorschriften"]
    return flatten(
        layers.distinct_features(Inputs(spark, data_dir).zoning(*keys), keys),
        "zoning_id",
        *keys,
        "area",
    )


STORED_ZONING_CODES_SQL = """
SELECT zoning_id, rpad(hoofdcode, 4, ' ') AS hoofdcode FROM zoning WHERE coalesce(length(rtrim(hoofdcode, ' ')), 0) <= 4
"""
RESIDENTIAL_ROWS_SQL = f"SELECT zoning_id, hoofdcode FROM zoning WHERE rtrim(hoofdcode, ' ') IN {RESIDENTIAL_CODES}"
STAMPED_RESIDENTIAL_ROWS_SQL = f"""
SELECT *, 'user-1' AS created_by, TIMESTAMP '2024-01-01 00:00:00.123456' AS created_at FROM ({RESIDENTIAL_ROWS_SQL})
"""


# Spatial joins


def _parcel_zoning_candidates(inputs: Inputs) -> DataFrame:
    return joins.candidate_pairs(inputs.parcels(), grid_large_shapes(inputs.zoning()))


def candidates_with_intersects_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcel-zoning candidate pairs from the grid join, flagging those that intersect."""
    return joins.flag_intersects(
        _parcel_zoning_candidates(Inputs(spark, data_dir))
    ).select(*PIECE_KEY, "intersects")


def candidate_intersections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty intersections of the parcel-zoning candidate pairs."""
    intersections = joins.intersect_pairs(
        _parcel_zoning_candidates(Inputs(spark, data_dir))
    )
    return flatten(
        layers.filter_non_empty(intersections), *PIECE_KEY, "dimension", "area"
    )


def parcels_intersecting_zoning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each parcel to the zoning geometries it intersects."""
    inputs = Inputs(spark, data_dir)
    return joins.spatial_join(
        inputs.parcels(), grid_large_shapes(inputs.zoning())
    ).select(*PIECE_KEY)


def pieces_with_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each residential piece to the intersecting buildings that disqualify it."""
    inputs = Inputs(spark, data_dir)
    pieces = checkpoint(residential_pieces(inputs, above=0))
    matched = joins.spatial_left_join(
        pieces, inputs.buildings(), PIECE_KEY, geo.ROUNDING_TOLERANCE
    )
    return flatten(matched, *PIECE_KEY, "area", "building_id")


def pieces_without_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the residential pieces of any size that do not intersect a building."""
    return flatten(vacant_pieces(Inputs(spark, data_dir), above=0), *PIECE_KEY, "area")


# Staging and storage


def _clips(inputs: Inputs, layer: str) -> DataFrame:
    return staging.clip_layers(inputs, [layer])[layer]


def building_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the building footprints as clipped for staging."""
    return flatten(
        _clips(Inputs(spark, data_dir), "buildings"), "project_id", *geo.MEASURES
    )


def zoning_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the zoning as clipped for staging."""
    return flatten(
        _clips(Inputs(spark, data_dir), "zoning"),
        "project_id",
        "hoofdcode",
        "voorschriften",
        *geo.MEASURES,
    )


def parcel_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the parcels as clipped for staging."""
    return flatten(
        _clips(Inputs(spark, data_dir), "parcels"),
        "project_id",
        "capakey",
        *geo.MEASURES,
    )


def numbered_zoning_clips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preview the row IDs of the zoning clips, continuing from the rows already staged."""
    store = TableStore.at(spark, output_dir, "staging")
    staging.ensure_staging_tables(store)
    numbered = rows.assign_row_ids(
        _clips(Inputs(spark, data_dir), "zoning"), store.read("zoning")
    )
    return flatten(numbered, "id", "project_id", "hoofdcode", "area")


def appended_zoning_clips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append only the zoning clips to staging and return the staged zoning table."""
    store = TableStore.at(spark, output_dir, "staging")
    staging.ensure_staging_tables(store)
    store.commit(
        None,
        staging.append_staged(
            store, "zoning", _clips(Inputs(spark, data_dir), "zoning")
        ),
    )
    return flatten(store.read("zoning"), "project_id", "hoofdcode", "srid", "area")


def staging_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create any missing staging tables and return their row counts per project."""
    store = TableStore.at(spark, output_dir, "staging")
    staging.ensure_staging_tables(store)
    staged = rows.union_all(
        [project_ids(spark, data_dir), staging.read_staged_rows(store)]
    )
    return staged.groupBy("project_id").agg(
        *(F.count_if(F.col("layer") == name).alias(name) for name in FEATURE_LAYERS)
    )


def published_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str = "all-zones",
) -> DataFrame:
    """Stage all zones unless ``batch_id`` is already committed, and return the row counts per project."""
    store = TableStore.at(spark, output_dir, "staging")
    staging.stage(Inputs(spark, data_dir), store, batch_id)
    return staging_status(spark, data_dir, store.root)


def zoning_without_conflicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert zoning rows, skipping conflicts on code and topologically equal geometry. Null codes never conflict."""
    store = TableStore.at(spark, output_dir, "zoning")
    zoning = layers.with_shape_key(
        Inputs(spark, data_dir).layer(
            "zoning", "hoofdcode", "voorschriften", repeats=True
        )
    )
    insert_if_absent(store, None, "zoning", zoning, ["hoofdcode", "shape_key"])
    return flatten(
        store.read("zoning"), "zoning_id", "hoofdcode", "voorschriften", "area"
    )


def first_requested_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the earliest authorized analysis request and aggregate the stored results by target and audit columns."""
    inputs = Inputs(spark, data_dir)
    result_store = TableStore.at(spark, output_dir, "results")
    result_store.ensure_tables(analysis.RESULT_TABLES)
    resolved = requests.resolve_callers(
        inputs.table("run_requests"), inputs.table("user_accounts")
    )
    request = (
        resolved.filter(F.col("outcome") == ANALYZE_MODE)
        .orderBy("requested_at", "request_id")
        .first()
    )
    if request:
        store_dirs = analysis.stage_all_zones(inputs).root, result_store.root
        run_metadata = {
            "created_at": request.requested_at,
            "run_id": f"request-{request.request_id}",
        }
        analysis.analyze(
            inputs,
            *store_dirs,
            request.run_mode,
            request.first_name,
            request.last_name,
            **run_metadata,
        )
    return (
        analysis.read_results(TableStore(spark, result_store.root))
        .groupBy("target", "created_by", "created_at")
        .agg(F.count("*").alias("stored_rows"), F.sum(geo.area()).alias("area"))
    )
