"""Reads the input tables as plain DataFrames or geometry layers, from one directory or from per-table sources."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotsift.functions import geometry as geo
from plotsift.jvm.loader import install
from plotsift.operators.layers import (
    filter_zoning_codes,
    read_shapes,
    usable_lines,
    usable_shapes,
    with_geometry,
)
from plotsift.sources.folders import Folder
from plotsift.sources.schemas import TABLES, conform_to_schema
from plotsift.sources.sheets import SHEET_COLUMNS, build_spatial_filter
from plotsift.sources.store import MANIFEST_DIR, TableStore
from plotsift.workspace import map_concurrently

# Spark's minimum file split size is 4 MB. Decoding geometries is expensive enough to justify one task per 128 kB.
_SPLIT_BYTES = 4 << 20
_BYTES_PER_TASK = 128 << 10


def scan_layer(
    spark: SparkSession, source: str, geometry_col: str = "geometry"
) -> DataFrame:
    """Read a Parquet path, catalog table or view with a WKB column as a layer with a ``status`` column."""
    df = spark.read.parquet(source) if "/" in source else spark.table(source)
    return read_shapes(df, geometry_col)


class Inputs:
    """A job's input tables, read from ``<name>.parquet`` in ``folder`` unless ``tables`` overrides the source.

    A source is a DataFrame, the name of a catalog table or view, a Parquet path, or the root of a store that has a
    table of that name; a path must contain a slash. A layer may be raw data or the stored output of a load or
    repair job.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        tables: Mapping[str, DataFrame | str] | None = None,
    ):
        install(spark)
        self.spark = spark
        self.folder = folder and str(folder).rstrip("/")
        if unknown_tables := set(tables or ()) - set(TABLES):
            raise LookupError(f"No input table is called {min(unknown_tables)}.")
        self._sources = dict(tables or {})
        self._tables: dict[str, DataFrame] = {}
        self._sizes: dict[str, int] = {}

    def with_table(self, name: str, df: DataFrame) -> Inputs:
        """Return a copy of these inputs with one table replaced."""
        updated_inputs = Inputs(self.spark, self.folder, {**self._sources, name: df})
        updated_inputs._sizes = {
            table: size for table, size in self._sizes.items() if table != name
        }
        return updated_inputs

    def around(self, geometries_df: DataFrame, layers: Iterable[str]) -> Inputs:
        """Return these inputs with any sheet-partitioned ``layers`` pruned to the area around the geometries."""
        partitioned_layers = [
            name
            for name in layers
            if set(SHEET_COLUMNS) <= set(self._open(name).columns)
        ]
        pruned_inputs = self
        spatial_filter = (
            build_spatial_filter(geometries_df) if partitioned_layers else None
        )
        for name in partitioned_layers:
            pruned_inputs = pruned_inputs.with_table(
                name, self._open(name).filter(spatial_filter)
            )
        return pruned_inputs

    def require(self, *names: str) -> None:
        """Fail fast if any of the tables or their declared columns is missing."""
        map_concurrently(self.spark, self.table, dict.fromkeys(names))

    def table(self, name: str) -> DataFrame:
        """Validate a table against its declared schema and return the declared columns."""
        if name not in self._tables:
            layer_df = self._loaded(name)
            df = (
                self._open(name)
                if layer_df is None
                else layer_df.withColumn(TABLES[name].shape, geo.wkb("geometry"))
            )
            self._tables[name] = conform_to_schema(df, name)
        return self._tables[name]

    def rows(self, name: str, *columns: str, repeats: bool = False) -> DataFrame:
        """Select ``columns`` (all by default), repartitioning small inputs to parallelize expensive work.

        Rows are deduplicated unless ``repeats`` is set.
        """
        df = self.table(name).select(*(columns or TABLES[name].columns))
        parallelism = self.spark.sparkContext.defaultParallelism
        size_bytes = self._sizes.get(name, 0)
        if 2 * _BYTES_PER_TASK <= size_bytes < parallelism * _SPLIT_BYTES:
            df = df.repartition(
                min(parallelism, size_bytes // _BYTES_PER_TASK), df.columns[0]
            )
        may_have_duplicates = TABLES[name].repeats or TABLES[name].id not in df.columns
        return df.distinct() if may_have_duplicates and not repeats else df

    def checked(self, name: str, repeats: bool = False) -> DataFrame:
        """Return a table as a layer, keeping invalid geometries and reporting validity in ``status``."""
        return read_shapes(self.rows(name, repeats=repeats), TABLES[name].shape)

    def with_status(self, name: str, *attributes: str) -> DataFrame:
        """Return the id, ``attributes``, ``status`` and geometry of every row. Stored layers are not decoded again."""
        schema = TABLES[name]
        layer_df = self._loaded(name)
        if layer_df is None:
            layer_df = read_shapes(
                self.rows(name, schema.id, *attributes, schema.shape, repeats=True),
                schema.shape,
            )
        return layer_df.select(schema.id, *attributes, "status", "geometry")

    def lines(self, name: str) -> DataFrame:
        """Return the id and geometry of rows with a valid, non-empty line string."""
        schema = TABLES[name]
        return usable_lines(self.rows(name, schema.id, schema.shape), schema.shape)

    def layer(self, name: str, *attributes: str, repeats: bool = False) -> DataFrame:
        """Return the id, ``attributes`` and geometry of rows with a valid, non-empty polygon or multipolygon."""
        schema = TABLES[name]
        return usable_shapes(
            self.rows(name, schema.id, *attributes, schema.shape, repeats=repeats),
            schema.shape,
        )

    def zones(self, *attributes: str) -> DataFrame:
        return self.layer("project_zones", *attributes).withColumnRenamed(
            "id", "project_id"
        )

    def parcels(self, *attributes: str) -> DataFrame:
        return self.layer("parcels", *attributes)

    def zoning(self, *attributes: str) -> DataFrame:
        return self.layer("zoning", *attributes)

    def residential_zoning(self, *attributes: str) -> DataFrame:
        zoning_df = self.zoning(*dict.fromkeys(["hoofdcode", *attributes]))
        return filter_zoning_codes(zoning_df).select(
            "zoning_id", *attributes, "geometry"
        )

    def buildings(self, *attributes: str) -> DataFrame:
        return self.layer("buildings", *attributes)

    def footprints(self) -> DataFrame:
        """Return deduplicated building geometries without attributes, for checking whether land is built on."""
        return usable_shapes(self.rows("buildings", "shape"), "shape")

    def _open(self, name: str) -> DataFrame:
        if name not in self._sources and not self.folder:
            raise LookupError(f"No source was given for the table {name}.")
        source = self._sources.get(name, f"{self.folder}/{name}.parquet")
        if isinstance(source, DataFrame):
            return source
        source = str(source)
        if "/" not in source:
            df = self.spark.table(source)
        elif name in self._sources and Folder(self.spark, source).exists(MANIFEST_DIR):
            df = TableStore(self.spark, source).read(name)
        else:
            df = self.spark.read.parquet(source)
            self._sizes[name] = int(
                str(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
            )
        self._sources[name] = df
        return df

    def _loaded(self, name: str) -> DataFrame | None:
        """Return a layer stored with validated geometries, or None for a raw table.

        Only the polygonal parts of repaired geometries are kept.
        """
        df = self._open(name)
        if dict(df.dtypes).get("geometry") != geo.SHAPE_TYPE:
            return None
        if "repaired" in df.columns:
            polygons = F.when(
                F.col("repaired"), geo.extract_polygons("geometry")
            ).otherwise(F.col("geometry"))
            df = with_geometry(df, polygons)
        return df.withColumn(
            "status", F.expr("if(geometry.area > 0, 'valid', 'invalid')")
        )
