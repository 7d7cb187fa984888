"""Staging: clip buildings, zoning and parcels to the project zones, so that analyses read only those areas.

All selected zones are staged in one join per layer. A zone that intersects a zoning feature whose code is too long
for the staging table is *refused* and stages no rows in any layer; other zones are unaffected.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotsift.functions import geometry as geo
from plotsift.functions.text import to_fixed_width, is_too_long
from plotsift.operators.grid import GridLayer, coarse, grid_large_shapes
from plotsift.operators.joins import (
    LEFT,
    RIGHT,
    Layer,
    overlay_keep_nulls,
    spatial_join,
)
from plotsift.operators.layers import (
    flatten,
    read_shapes,
    set_layer_srid,
    usable_shapes,
)
from plotsift.operators.rows import (
    assign_row_ids,
    last_per_key,
    filter_newer_rows,
    partition_sizes,
    union_all,
)
from plotsift.plans.loading import store_layers
from plotsift.plans.requests import project_id_by_name
from plotsift.rules import WORKING_SRID
from plotsift.sources.inputs import Inputs
from plotsift.sources.pruning import KeyFilter
from plotsift.sources.schemas import FEATURE_LAYERS, TABLES
from plotsift.sources.sinks import require_foreign_key
from plotsift.sources.store import Table, TableStore, TableWrite
from plotsift.workspace import (
    Snapshot,
    checkpoint,
    map_concurrently,
    snapshot,
    run_concurrently,
)

# String columns retained on each layer's clipped features.
STAGED_ATTRIBUTES = {
    "buildings": (),
    "zoning": ("hoofdcode", "voorschriften"),
    "parcels": ("capakey",),
}

EDIT_ORDER = ("edited_at", "edit_id")

_REPORT_TABLES = {
    "refused_zones": Table({"project_id": "bigint", "batch_id": "string"}),
    "unusable_shapes": Table(
        {"layer": "string", "feature_id": "bigint", "status": "string"}
    ),
}


def ensure_staging_tables(store: TableStore) -> None:
    """Create the three staging tables, named after their layers, and the two report tables if they do not exist."""
    key_schema = {"id": "bigint", "project_id": "bigint"}
    geometry_schema = {"srid": "int", "geometry": geo.SHAPE_TYPE}
    staging_tables = {
        layer: Table(key_schema | dict.fromkeys(columns, "string") | geometry_schema)
        for layer, columns in STAGED_ATTRIBUTES.items()
    }
    store.ensure_tables(staging_tables | _REPORT_TABLES)


def select_zones(
    zones: DataFrame, project_ids: Sequence[int] | DataFrame | None = None
) -> DataFrame:
    """Filter zones by a sequence of ids or a DataFrame with a ``project_id`` column. Return all zones by default."""
    if isinstance(project_ids, DataFrame):
        return zones.join(
            project_ids.select("project_id").distinct(), "project_id", "left_semi"
        )
    return (
        zones
        if project_ids is None
        else zones.filter(F.col("project_id").isin(list(project_ids)))
    )


def clip_buildings(buildings: DataFrame, zones: Layer) -> DataFrame:
    return _clip(buildings, zones)


def clip_zoning(zoning: DataFrame, zones: Layer) -> DataFrame:
    """Clip zoning features of every code and pad the codes to the stored width. A longer code in a zone fails the job."""
    clips = _clip(coarse(zoning), zones)
    return clips.withColumn(
        "hoofdcode",
        geo.evaluate_once(
            F.when(F.col("geometry").isNotNull(), to_fixed_width("hoofdcode"))
        ),
    )


def clip_parcels(parcels: DataFrame, zones: Layer) -> DataFrame:
    return _clip(parcels, zones)


def _clip(features: Layer, zones: Layer) -> DataFrame:
    """Return one valid clip per intersecting pair of valid feature and zone; pairs that only touch yield a line or point.

    Most features are fully contained in their zone and are not revalidated. A feature with a null geometry passes
    through once, unchanged, so that it can be reported in the same pass.
    """
    is_null_or_valid = F.expr(
        f"geometry IS NULL OR geometry.wkb = {LEFT}.wkb"
    ) | geo.is_valid("geometry")
    return (
        overlay_keep_nulls(features, zones).filter(is_null_or_valid).drop(LEFT, RIGHT)
    )


def clips_and_rejects(
    inputs: Inputs, layers: Sequence[str], zones: DataFrame
) -> dict[str, DataFrame]:
    """Return each layer's clips, whose ``status`` is ``valid``, along with the ``feature_id`` of each unusable geometry.

    A layer is scanned once if the zones can be broadcast. Otherwise parcels and buildings are scanned twice, for a
    count and for the join. Duplicate rows are preserved. The result also has a ``refused_zones`` entry.
    """

    def read_features(layer: str) -> DataFrame:
        return inputs.with_status(layer, *STAGED_ATTRIBUTES[layer]).selectExpr(
            f"if(status = 'valid', NULL, {TABLES[layer].id}) AS feature_id",
            *STAGED_ATTRIBUTES[layer],
            "status",
            "if(status = 'valid', geometry, NULL) AS geometry",
        )

    def index_and_validate_zones() -> tuple[GridLayer, Snapshot]:
        grid = coarse(boundaries).stored()
        return grid, snapshot(refused_zones(inputs, grid))

    def clip_layer(layer: str) -> DataFrame:
        clip_fn = {
            "buildings": clip_buildings,
            "zoning": clip_zoning,
            "parcels": clip_parcels,
        }[layer]
        return clip_fn(
            read_features(layer),
            (coarse_grid if layer == "zoning" else fine_grid).without(refused.lookup),
        )

    boundaries = zones.select("project_id", "geometry")
    (coarse_grid, refused), fine_grid = run_concurrently(
        inputs.spark,
        index_and_validate_zones,
        lambda: (
            None
            if set(layers) == {"zoning"}
            else grid_large_shapes(boundaries).stored()
        ),
    )
    return dict(
        zip(layers, map_concurrently(inputs.spark, clip_layer, layers)),
        refused_zones=refused.rows,
    )


def clip_layers(inputs: Inputs, layers: Sequence[str]) -> dict[str, DataFrame]:
    """Clip the given input layers to all zones that are not refused, and return the clips keyed by layer."""
    inputs.require("project_zones", "zoning", *layers)
    clip_results = clips_and_rejects(inputs, layers, inputs.zones())
    return {
        name: clip_results[name]
        .filter("project_id IS NOT NULL")
        .drop("feature_id", "status")
        for name in layers
    }


def refused_zones(inputs: Inputs, zones: GridLayer) -> DataFrame:
    """Return the ids of zones that intersect a zoning feature whose code is too long to stage.

    ``zones`` must be indexed on the coarse grid.
    """
    overlong_code_features = usable_shapes(
        inputs.table("zoning").filter(is_too_long("hoofdcode")).select("geometry")
    )
    return spatial_join(overlong_code_features, zones).select("project_id").distinct()


def append_staged(
    store: TableStore,
    layer: str,
    clips: DataFrame,
    replace_keys: DataFrame | None = None,
    partition_counts: DataFrame | None = None,
) -> TableWrite:
    """Build the write that appends clips to a staging table with the next available row ids, without deduplicating."""
    df = assign_row_ids(
        set_layer_srid(clips, WORKING_SRID), store.read(layer), partition_counts
    )
    return TableWrite(layer, df, replaces=() if replace_keys is None else replace_keys)


def stage(
    inputs: Inputs,
    store: TableStore,
    batch_id: str | None = None,
    zones: DataFrame | None = None,
    layers: Sequence[str] = FEATURE_LAYERS,
    replace: bool = False,
    also: Sequence[TableWrite] = (),
) -> bool:
    """Stage ``zones`` (all zones by default) in one atomic batch.

    Rerunning a committed ``batch_id`` is a no-op and returns False. A new batch appends the zones again, or
    overwrites their existing rows if ``replace`` is set. The ``refused_zones`` and ``unusable_shapes`` tables
    report what was excluded. ``also`` holds additional writes to commit in the same batch.
    For layers partitioned by map sheet, reads are pruned to the area around the zones. The batch fails if a
    zone's project is not in ``project_zones``.
    """
    batch_id = batch_id or uuid.uuid4().hex
    if store.has_batch(batch_id):
        return False
    inputs.require("project_zones", "zoning", *layers)
    ensure_staging_tables(store)
    zones = inputs.zones() if zones is None else zones
    replace_keys = zones.select("project_id") if replace else None
    clip_results = clips_and_rejects(
        inputs.around(zones, {"zoning", *layers}), layers, zones
    )
    unusable_zones = inputs.with_status("project_zones").filter("status != 'valid'")
    unusable_zones = unusable_zones.selectExpr(
        "'project_zones' AS layer", "id AS feature_id", "status"
    )

    def prepare_layer_write(layer: str) -> tuple[TableWrite, DataFrame]:
        # Write twice: splitting off the few unusable rows in a single write would make Spark sort all clips.
        layer_df = checkpoint(clip_results[layer])
        # Clips have a null ``feature_id``, so one pass both counts them for id assignment and finds the unusable rows.
        partition_counts = checkpoint(partition_sizes(layer_df, "feature_id", "status"))
        is_clip = F.col("status") == "valid"
        unusable = partition_counts.filter(~is_clip).withColumn(
            "layer", F.expr(f"explode(array_repeat('{layer}', int(count)))")
        )
        write = append_staged(
            store,
            layer,
            layer_df.filter(is_clip),
            replace_keys,
            partition_counts.filter(is_clip),
        )
        return write, unusable.select("layer", "feature_id", "status")

    def require_known_projects() -> None:
        require_foreign_key(zones, "project_id", inputs.table("project_zones"), "id")

    _, *layer_results = run_concurrently(
        inputs.spark,
        require_known_projects,
        *(partial(prepare_layer_write, layer) for layer in layers),
    )
    return store.commit(
        batch_id,
        *(write for write, _ in layer_results),
        TableWrite(
            "refused_zones",
            clip_results["refused_zones"].withColumn("batch_id", F.lit(batch_id)),
        ),
        TableWrite(
            "unusable_shapes",
            union_all([unusable_zones, *(df for _, df in layer_results)]),
            overwrite=True,
        ),
        *also,
    )


def read_staged_rows(store: TableStore) -> DataFrame:
    """Return the union of the three staging tables, with a ``layer`` column."""
    return union_all(
        store.read(layer).withColumn("layer", F.lit(layer)) for layer in FEATURE_LAYERS
    )


def stage_projects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    project_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Stage every project zone, or those with the given ids, and return the stored clips."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.at(spark, output_dir, "staging")
    stage(inputs, store, zones=select_zones(inputs.zones(), project_ids))
    attribute_columns = [
        "layer",
        "id",
        "project_id",
        "capakey",
        "hoofdcode",
        "voorschriften",
    ]
    return flatten(
        read_staged_rows(store), *attribute_columns, *geo.MEASURES, "geometry"
    )


def project_names_df(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Build a DataFrame of project names for :func:`stage_by_name`."""
    return spark.range(1).select(
        F.explode(F.lit(list(names)).cast("array<string>")).alias("project_name")
    )


def project_ids_df(spark: SparkSession, project_ids: Sequence[int]) -> DataFrame:
    """Build a DataFrame of project ids for :func:`stage_by_id`."""
    return spark.range(1).select(
        F.explode(F.lit(list(project_ids)).cast("array<bigint>")).alias("project_id")
    )


def stage_by_name(
    inputs: Inputs, store: TableStore, names: DataFrame, batch_id: str | None = None
) -> DataFrame:
    """Stage the projects in the ``project_name`` column, and report each as unknown, refused or staged."""
    projects = project_id_by_name(
        inputs.table("project_zones"), names.select("project_name").dropna().distinct()
    )
    requested = projects.selectExpr(
        "project_name", "project_id", "project_id IS NOT NULL AS known"
    )
    return _stage_and_report(inputs, store, requested, batch_id).drop("parcel_area")


def stage_by_id(
    inputs: Inputs, store: TableStore, ids: DataFrame, batch_id: str | None = None
) -> DataFrame:
    """Stage the projects in the ``project_id`` column, and report each as unknown, refused or staged.

    This also covers zones that are unnamed or share a name with a lower-id zone. Empty input stages nothing.
    """
    zones = inputs.table("project_zones").selectExpr(
        "id AS project_id", "true AS known"
    )
    requested = (
        ids.select("project_id").dropna().distinct().join(zones, "project_id", "left")
    )
    return _stage_and_report(inputs, store, requested, batch_id)


def _stage_and_report(
    inputs: Inputs, store: TableStore, requested: DataFrame, batch_id: str | None
) -> DataFrame:
    """Stage the requested projects and return each with its ``status`` and totals over all its currently staged rows."""
    batch_id = batch_id or uuid.uuid4().hex
    requested_snapshot = snapshot(requested)
    requested = requested_snapshot.rows
    ids = requested_snapshot.lookup.select("project_id")
    selected_zones = inputs.table("project_zones").join(
        ids.toDF("id"), "id", "left_semi"
    )
    stage(
        inputs.with_table("project_zones", checkpoint(selected_zones)), store, batch_id
    )
    staged = KeyFilter(requested, "project_id")(read_staged_rows(store)).join(
        ids, "project_id", "left_semi"
    )

    metrics = {
        "building_rows": "count_if(layer = 'buildings')",
        "zoning_rows": "count_if(layer = 'zoning')",
        "parcel_rows": "count_if(layer = 'parcels')",
        "parcel_area": "sum(if(layer = 'parcels', geometry.area, 0))",
    }
    totals = staged.groupBy("project_id").agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in metrics.items())
    )
    refused = store.read("refused_zones").filter(F.col("batch_id") == batch_id)
    status_expr = "CASE WHEN known IS NOT TRUE THEN 'unknown' WHEN batch_id IS NULL THEN 'staged' ELSE 'refused' END"
    report = (
        requested.join(refused, "project_id", "left")
        .join(totals, "project_id", "left")
        .fillna(0, list(metrics))
    )
    return report.selectExpr(
        *requested.drop("known").columns, f"{status_expr} AS status", *metrics
    )


def stage_projects_by_id(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    id_batches: Sequence[Sequence[int]] | None = None,
) -> DataFrame:
    """Partition the layers by map sheet once, then stage each list in ``id_batches`` from them and report after each.

    The default batches are the newest zone, the zones that cannot be looked up by name, and the edited projects.
    """
    raw_inputs = Inputs(spark, data_dir)
    store = TableStore.at(spark, output_dir, "staging")
    partitioned = store_layers(
        raw_inputs, TableStore.at(spark, None, "layers"), FEATURE_LAYERS
    )
    inputs = Inputs(spark, data_dir, dict.fromkeys(FEATURE_LAYERS, partitioned.root))
    if id_batches is None:
        zones = raw_inputs.table("project_zones").withColumnRenamed("id", "project_id")
        ids_by_name = (
            zones.filter("naam IS NOT NULL")
            .groupBy("naam")
            .agg(F.min("project_id").alias("project_id"))
        )
        latest_zone = zones.agg(F.max("project_id").alias("project_id"))
        batch_dfs = [
            latest_zone,
            zones.join(ids_by_name, "project_id", "left_anti"),
            raw_inputs.table("zone_edits"),
        ]
    else:
        batch_dfs = [project_ids_df(spark, ids) for ids in id_batches]
    reports = (stage_by_id(inputs, store, ids) for ids in batch_dfs)
    return union_all(
        report.select(F.lit(batch_number).alias("call_no"), "*")
        for batch_number, report in enumerate(reports, 1)
    )


def stage_named_projects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Stage projects by name, defaulting to those in the run requests, and report on each name."""
    inputs = Inputs(spark, data_dir)
    requested = (
        inputs.table("run_requests")
        if names is None
        else project_names_df(spark, names)
    )
    return stage_by_name(inputs, TableStore.at(spark, output_dir, "staging"), requested)


def validate_edits(edits: DataFrame, zones: DataFrame) -> DataFrame:
    """Return zone edits as a layer whose ``status`` is ``valid``, ``unknown_project`` or the geometry validation error."""
    known_projects = zones.select(
        F.col("id").alias("project_id"), F.lit(True).alias("known")
    )
    joined = read_shapes(edits).join(known_projects, "project_id", "left")
    status = (
        F.when(F.col("known"), F.col("status"))
        .otherwise("unknown_project")
        .alias("status")
    )
    return joined.select(
        "edit_id",
        "project_id",
        "edited_by",
        "edited_at",
        status,
        "original",
        "geometry",
    )


def restage(
    inputs: Inputs, store: TableStore, edits: DataFrame, batch_id: str | None = None
) -> None:
    """Replace the staged rows of projects that have a newer boundary in ``edits``, in one batch.

    ``applied_edits`` tracks the latest edit applied to each project, so stale and duplicate edits have no effect.
    """
    applied_schema = {
        "project_id": "bigint",
        "edit_id": "bigint",
        "edited_at": "timestamp_ntz",
    }
    store.ensure_tables({"applied_edits": Table(applied_schema)})
    validated = checkpoint(
        validate_edits(edits.distinct(), inputs.table("project_zones"))
    )
    latest_edits = last_per_key(
        validated.filter("status = 'valid'").drop("original"),
        ["project_id"],
        EDIT_ORDER,
    )
    updated_zones = checkpoint(
        filter_newer_rows(
            latest_edits, store.read("applied_edits"), "project_id", EDIT_ORDER
        )
    )
    tracking_writes = [
        TableWrite("applied_edits", updated_zones, replaces=["project_id"]),
        TableWrite(
            "rejected_edits",
            validated.filter("status != 'valid'").drop("geometry"),
            replaces=["edit_id"],
        ),
    ]
    stage(inputs, store, batch_id, updated_zones, replace=True, also=tracking_writes)


def restage_edited_zones(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage all zones, apply the boundary edits, and compare each project's rows before and after."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.at(spark, output_dir, "staging")
    stage(inputs, store, "all-zones")
    before = read_staged_rows(store).selectExpr(
        "project_id", "layer", "1L AS rows_before"
    )
    restage(inputs, store, inputs.table("zone_edits"))
    after = read_staged_rows(store).selectExpr(
        "project_id", "layer", "1L AS rows_after", "geometry.area AS area_after"
    )

    metrics = ["rows_before", "rows_after", "area_after"]
    project_layers = inputs.table("project_zones").select(
        F.col("id").alias("project_id"),
        F.explode(F.lit(list(FEATURE_LAYERS))).alias("layer"),
    )
    combined = union_all([project_layers, before, after]).fillna(0, metrics)
    totals = combined.groupBy("project_id", "layer").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
    with_edit = totals.join(store.read("applied_edits"), "project_id", "left")
    return with_edit.select("project_id", "layer", "edit_id", *metrics)
