"""Layer ingestion and preparation: loading, repair, measurement, simplification and tiling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotsift.functions import geometry as geo
from plotsift.operators.layers import (
    flatten,
    promote_to_multi,
    read_shapes,
    usable_area,
    with_geometry,
)
from plotsift.operators.rows import union_all
from plotsift.operators.tiles import clip_to_tiles
from plotsift.rules import MIN_AREA, WORKING_SRID
from plotsift.sources.database import read_jdbc
from plotsift.sources.inputs import Inputs
from plotsift.sources.map_tiles import read_tiles, write_tiles
from plotsift.sources.schemas import (
    ALL_LAYERS,
    FEATURE_LAYERS,
    TABLES,
    conform_to_schema,
)
from plotsift.sources.sheets import SHEET_COLUMNS, SHEET_SORT_KEY, partition_by_sheet
from plotsift.sources.store import Table, TableStore, TableWrite
from plotsift.workspace import map_concurrently

# The column that holds the human-readable feature label in each layer.
LABEL_COLUMNS = {
    "project_zones": "naam",
    "parcels": "capakey",
    "zoning": "voorschriften",
    "buildings": "building_type",
}

QUARANTINE = Table(
    {
        "layer": "string",
        "feature_id": "bigint",
        "status": "string",
        "geometry_type": "string",
        "source_srid": "int",
        "srid": "int",
        "geometry": geo.SHAPE_TYPE,
        "original": "binary",
    }
)


def with_feature_key(df: DataFrame, layer: str) -> DataFrame:
    """Add the composite key (``layer``, ``feature_id``) so that rows from different layers can share a table."""
    return df.withColumns(
        {"layer": F.lit(layer), "feature_id": F.col(TABLES[layer].id)}
    )


def all_features(inputs: Inputs, layers: Sequence[str]) -> DataFrame:
    """Union the valid geometries of the given layers."""
    return union_all(
        with_feature_key(inputs.layer(name), name).select(
            "layer", "feature_id", "geometry"
        )
        for name in layers
    )


def _ingest_layers(
    store: TableStore, layers: Mapping[str, DataFrame], rejected: str
) -> None:
    """Write each validated layer in one pass, partitioned by sheet. Quarantine rejected rows with their raw bytes."""
    columns = {
        "srid": F.when(F.col("geometry").isNotNull(), WORKING_SRID),
        "original": F.when(F.expr(rejected), F.col("original")),
    }
    write_options = {"overwrite": True, "divert": ("quarantine", F.expr(rejected))}
    partitioned = {
        name: partition_by_sheet(with_feature_key(df, name).withColumns(columns))
        for name, df in layers.items()
    }
    tables = {
        name: Table(dict(df.dtypes), SHEET_COLUMNS, sorted_by=SHEET_SORT_KEY)
        for name, df in partitioned.items()
    }
    store.ensure_tables(tables | {"quarantine": QUARANTINE})
    store.commit(
        None,
        *(TableWrite(name, df, **write_options) for name, df in partitioned.items()),
    )


def store_layers(
    inputs: Inputs, store: TableStore, layers: Sequence[str] = ALL_LAYERS
) -> TableStore:
    """Write the layers' valid rows, decoded and partitioned by sheet. The store's root can then be used as input."""
    _ingest_layers(
        store,
        {name: inputs.checked(name, repeats=True) for name in layers},
        rejected="status != 'valid'",
    )
    return store


def load_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every geometry, store valid and rejected rows separately, and return all rows with their status."""
    store = store_layers(
        Inputs(spark, data_dir), TableStore.at(spark, output_dir, "layers")
    )
    columns = [
        "layer",
        "feature_id",
        "status",
        "geometry_type",
        "source_srid",
        "srid",
        *geo.BOUNDS,
    ]
    return union_all(
        flatten(store.read(name), *columns) for name in (*ALL_LAYERS, "quarantine")
    )


def load_from_database(
    store: TableStore,
    url: str,
    tables: Mapping[str, str],
    readers: int = 8,
    **options: str,
) -> DataFrame:
    """Ingest raw layers over JDBC and return a summary of each row. ``tables`` maps layers to source tables."""

    def extract_layer(layer: str) -> TableWrite:
        df = read_jdbc(
            store.spark, url, tables[layer], TABLES[layer].id, readers, **options
        )
        return TableWrite(layer, conform_to_schema(df, layer), overwrite=True)

    store.commit(None, *map_concurrently(store.spark, extract_layer, tables))
    shape_bytes = F.octet_length("original").cast("bigint").alias("shape_bytes")
    return union_all(
        with_feature_key(
            read_shapes(store.read(layer), TABLES[layer].shape), layer
        ).select(
            "layer",
            "feature_id",
            F.col(LABEL_COLUMNS[layer]).alias("label"),
            shape_bytes,
            usable_area(),
        )
        for layer in tables
    )


REPAIRABLE_FILTER = (
    "status IN ('valid', 'invalid') AND geometry_type IN ('Polygon', 'MultiPolygon')"
)


def repair_invalid(validated: DataFrame) -> DataFrame:
    """Repair the invalid polygons of a validated layer and flag them as ``repaired``. Other rows are unchanged."""
    flagged = validated.withColumn(
        "repaired", F.expr(f"{REPAIRABLE_FILTER} AND status = 'invalid'")
    )
    return with_geometry(
        flagged,
        F.when(F.col("repaired"), geo.make_valid("geometry")).otherwise(
            F.col("geometry")
        ),
    )


def repair_to_polygons(validated: DataFrame) -> DataFrame:
    """Apply :func:`repair_invalid` and keep only the polygon parts. Geometries with no area become null."""
    repaired = repair_invalid(validated)
    polygons = with_geometry(
        repaired,
        F.when(F.col("repaired"), geo.extract_polygons("geometry")).otherwise(
            F.col("geometry")
        ),
    )
    return polygons.withColumn(
        "geometry",
        F.expr(f"if({REPAIRABLE_FILTER} AND geometry.area > 0, geometry, NULL)"),
    )


def repair_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store all layers with invalid polygons repaired. Unrepairable geometries are quarantined."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.at(spark, output_dir, "repaired-layers")
    _ingest_layers(
        store,
        {name: repair_invalid(inputs.checked(name)) for name in ALL_LAYERS},
        rejected=f"NOT ({REPAIRABLE_FILTER})",
    )
    columns = ["layer", "feature_id", "repaired", *geo.MEASURES, "geometry"]
    return union_all(flatten(store.read(name), *columns) for name in ALL_LAYERS)


def measure_layers(
    spark: SparkSession, data_dir: str, min_area: float = MIN_AREA
) -> DataFrame:
    """Return every parcel, zoning shape and building as a multipolygon with its area, perimeter and centroid."""
    features = promote_to_multi(all_features(Inputs(spark, data_dir), FEATURE_LAYERS))
    measured = features.select("*", F.inline(F.array(geo.measure("geometry"))))
    metric_columns = [
        "polygons",
        "holes",
        "area",
        "perimeter",
        "centroid_x",
        "centroid_y",
    ]
    return flatten(
        measured,
        "layer",
        "feature_id",
        *metric_columns,
        (geo.area() > min_area).alias("above_minimum"),
        "geometry",
    )


def simplify_outlines(
    spark: SparkSession, data_dir: str, tolerance: float = 8.0
) -> DataFrame:
    """Simplify zoning and project geometries for overview maps, deviating by at most ``tolerance`` metres."""
    features = all_features(Inputs(spark, data_dir), ["zoning", "project_zones"])
    return features.withColumn(
        "thinned",
        geo.evaluate_once(geo.simplify("geometry", tolerance - geo.ROUNDING_TOLERANCE)),
    ).select(
        "layer",
        "feature_id",
        geo.measure("geometry").vertices.alias("vertices_before"),
        geo.area("geometry").alias("area_before"),
        geo.wkb("thinned").alias("geometry"),
        geo.measure("thinned").vertices.alias("vertices_after"),
        geo.area("thinned").alias("area_after"),
    )


def tile_layers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tile_size: float = 500.0,
) -> DataFrame:
    """Clip parcels, zoning and buildings to map tiles, store the fragments, and aggregate them per layer and tile."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.at(spark, output_dir, "tiles")
    layers = {
        name: inputs.layer(name, *TABLES[name].attributes) for name in FEATURE_LAYERS
    }
    write_tiles(
        store,
        {
            name: clip_to_tiles(layer, tile_size, spread=name == "zoning")
            for name, layer in layers.items()
        },
    )
    fragments = union_all(
        with_feature_key(read_tiles(store, name), name) for name in FEATURE_LAYERS
    )
    return fragments.groupBy("layer", "tile_x", "tile_y").agg(
        F.count("*").alias("fragments"),
        F.count_if("whole").alias("whole"),
        F.sum(geo.area()).alias("area"),
    )
