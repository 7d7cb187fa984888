"""Integration with external systems: run the screening on catalog tables and export results to standard file formats."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import functions as F

from plotsift.functions import geometry as geo
from plotsift.operators.layers import flatten
from plotsift.operators.rows import union_all
from plotsift.plans import analysis
from plotsift.plans.loading import with_feature_key, repair_to_polygons
from plotsift.plans.staging import stage
from plotsift.rules import ANALYZE_MODE
from plotsift.sources.exports import FORMATS, export_layers, read_export
from plotsift.sources.inputs import Inputs
from plotsift.sources.pruning import COMPACT_PARQUET_OPTIONS, PARQUET_PRUNING_OPTIONS
from plotsift.sources.schemas import ALL_LAYERS, TABLES
from plotsift.sources.sheets import SHEET_COLUMNS, SHEET_SORT_KEY, partition_by_sheet
from plotsift.sources.store import TableStore
from plotsift.workspace import checkpoint, map_concurrently, new_checkpoint_path

EXCLUDED_SHAPES_TABLE = "shapes_left_out"

# Default namespace of each published table, used unless the caller provides a table name.
NAMESPACES = {
    "user_accounts": "accounts",
    "project_zones": "planning",
    "zoning": "planning",
    "parcels": "cadastre",
    "buildings": "cadastre",
    EXCLUDED_SHAPES_TABLE: "planning",
}


def publish_tables(
    inputs: Inputs, table_names: Mapping[str, str], base_dir: str
) -> None:
    """Save the user accounts, repaired layers and excluded geometry report as new catalog tables.

    ``table_names`` maps each key of ``NAMESPACES`` to a table name. Missing namespaces are created under ``base_dir``,
    and the write fails if a table already exists. Layers are partitioned by map sheet, deduplicated, and limited to
    geometries with a non-zero area.
    """
    spark = inputs.spark
    inputs.require("user_accounts", *ALL_LAYERS)
    for namespace in {name.rpartition(".")[0] for name in table_names.values()} - {""}:
        location = f"{base_dir}/{namespace}".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) LOCATION '{location}'",
            {"name": namespace},
        )

    def publish_layer(layer: str) -> DataFrame:
        columns = [TABLES[layer].id, *TABLES[layer].attributes, "geometry"]
        repaired = checkpoint(
            repair_to_polygons(inputs.checked(layer)).select(*columns, "status")
        )
        usable = partition_by_sheet(
            repaired.filter("geometry IS NOT NULL").select(*columns)
        )
        writer = usable.sortWithinPartitions(
            *SHEET_COLUMNS, F.expr(SHEET_SORT_KEY)
        ).write.options(**PARQUET_PRUNING_OPTIONS)
        writer.format("parquet").options(**COMPACT_PARQUET_OPTIONS).partitionBy(
            *SHEET_COLUMNS
        ).saveAsTable(table_names[layer])
        return with_feature_key(repaired.filter("geometry IS NULL"), layer).select(
            "layer", "feature_id", "status"
        )

    union_all(map_concurrently(spark, publish_layer, ALL_LAYERS)).write.format(
        "parquet"
    ).saveAsTable(table_names[EXCLUDED_SHAPES_TABLE])
    inputs.table("user_accounts").write.format("parquet").saveAsTable(
        table_names["user_accounts"]
    )


def screen_named_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table_names: Mapping[str, str] | None = None,
    caller: tuple[str, str] = ("Tobrin", "Quessel"),
) -> DataFrame:
    """Publish the repaired layers to the catalog, run the full screening on those tables only, and return the results.

    Tables missing from ``table_names`` are created in new namespaces. No results are written if ``caller`` is unknown.
    """
    base_dir = output_dir or new_checkpoint_path(spark, "screening")
    suffix = uuid.uuid4().hex[:8]
    table_names = {
        table: f"{namespace}_{suffix}.{table}"
        for table, namespace in NAMESPACES.items()
    } | dict(table_names or {})
    publish_tables(Inputs(spark, data_dir), table_names, base_dir)

    catalog_inputs = Inputs(
        spark,
        tables={
            table: name
            for table, name in table_names.items()
            if table != EXCLUDED_SHAPES_TABLE
        },
    )
    staging_dir = f"{base_dir}/staging"
    results_dir = f"{base_dir}/results"
    stage(catalog_inputs, TableStore(spark, staging_dir))
    TableStore(spark, results_dir).ensure_tables(analysis.RESULT_TABLES)
    analysis.analyze(
        catalog_inputs,
        staging_dir,
        results_dir,
        ANALYZE_MODE,
        *caller,
        created_at=analysis.FIRST_RUN.created_at,
    )
    columns = [
        "target",
        "label",
        "hoofdcode",
        "voorschriften",
        "area",
        *geo.BOUNDS,
        "created_by",
        "created_at",
    ]
    return flatten(analysis.read_results(TableStore(spark, results_dir)), *columns)


def export_results(store: TableStore, destination: str) -> str:
    """Export the committed rows of both result tables in the layout defined by :mod:`plotsift.sources.exports`."""
    return export_layers(
        store.spark,
        {name: store.read(name) for name in analysis.RESULT_TABLES},
        destination,
    )


def read_exported_results(spark: SparkSession, destination: str) -> DataFrame:
    """Return one row per record in the latest export's files, with the type, area and bounds of the geometry read back."""

    def read_records(file_format: str, target: str) -> DataFrame:
        schema = {
            name: data_type
            for name, data_type in analysis.RESULT_TABLES[target].columns.items()
            if name != "geometry"
        }
        df = analysis.with_target_table(
            read_export(spark, destination, file_format, target, schema), target
        )
        return df.withColumn("file_format", F.lit(file_format))

    records = union_all(
        read_records(file_format, target)
        for file_format in FORMATS
        for target in analysis.RESULT_TABLES
    )
    attribute_columns = [
        "file_format",
        "target",
        "label",
        "hoofdcode",
        "voorschriften",
        "created_by",
        "created_at",
    ]
    return flatten(
        records,
        *attribute_columns,
        geo.geometry_type("geometry").alias("geometry_type"),
        "area",
        *geo.BOUNDS,
    )
