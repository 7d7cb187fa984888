"""Row-level transformations on a layer: a DataFrame whose shape is in the column ``geometry``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotsift.functions import geometry as geo
from plotsift.functions.text import is_residential
from plotsift.jvm.loader import install
from plotsift.operators.rows import first_per_key
from plotsift.rules import MIN_AREA, RESIDENTIAL_CODES


def read_shapes(df: DataFrame, wkb_column: str = "geometry") -> DataFrame:
    """Parse untrusted WKB into a layer, keeping every row.

    Adds ``status``, ``geometry_type`` and ``source_srid`` (see :func:`plotsift.functions.geometry.parse`)
    and keeps the raw bytes as ``original``. An embedded SRID never triggers reprojection.
    """
    install(df.sparkSession)
    raw = df.withColumnRenamed(wkb_column, "original")
    return raw.withColumn("_parsed", geo.evaluate_once(geo.parse("original"))).select(
        *raw.columns, "_parsed.*"
    )


def usable_shapes(df: DataFrame, wkb_column: str = "geometry") -> DataFrame:
    """Return a layer of the rows whose WKB is a valid, non-empty polygon or multipolygon."""
    attributes = [name for name in df.columns if name != wkb_column]
    return (
        read_shapes(df, wkb_column)
        .filter("status = 'valid'")
        .select(*attributes, "geometry")
    )


def usable_lines(df: DataFrame, wkb_column: str = "geometry") -> DataFrame:
    """Return a layer of the rows whose WKB is a valid, non-empty line string."""
    attributes = [name for name in df.columns if name != wkb_column]
    lines = read_shapes(df, wkb_column).filter("geometry_type = 'LineString'")
    return filter_valid(filter_non_empty(lines)).select(*attributes, "geometry")


def usable_area() -> Column:
    """Return an ``area`` column that is null unless the shape is usable. Apply after :func:`read_shapes`."""
    return F.when(F.col("status") == "valid", geo.area()).alias("area")


def with_geometry(layer: DataFrame, shape: Column) -> DataFrame:
    return layer.withColumn("geometry", geo.evaluate_once(shape))


def filter_valid(layer: DataFrame) -> DataFrame:
    return layer.filter(geo.is_valid("geometry"))


def filter_non_empty(layer: DataFrame) -> DataFrame:
    return layer.filter("geometry.xmin IS NOT NULL")


def filter_min_area(layer: DataFrame, min_area: float = MIN_AREA) -> DataFrame:
    """Keep shapes whose total area across all parts is strictly greater than ``min_area``."""
    return layer.filter(geo.area() > min_area)


def filter_zoning_codes(
    df: DataFrame, codes: Sequence[str] = RESIDENTIAL_CODES
) -> DataFrame:
    return df.filter(is_residential("hoofdcode", codes))


def set_layer_srid(layer: DataFrame, srid: int) -> DataFrame:
    """Set the layer's SRID without reprojecting its coordinates."""
    return layer.withColumn("srid", F.lit(srid))


def repair_layer(layer: DataFrame) -> DataFrame:
    return with_geometry(layer, geo.make_valid("geometry"))


def promote_to_multi(layer: DataFrame) -> DataFrame:
    return with_geometry(layer, geo.to_multi("geometry"))


def centroids(layer: DataFrame) -> DataFrame:
    """Replace each shape with its centroid."""
    measured = layer.withColumn("_centre", geo.evaluate_once(geo.measure("geometry")))
    x = F.col("_centre.centroid_x")
    y = F.col("_centre.centroid_y")
    return with_geometry(measured, geo.box(x, y, x, y)).drop("_centre")


def split_polygons(layer: DataFrame) -> DataFrame:
    """Explode each shape into one row per polygon."""
    return layer.withColumn("geometry", F.explode(geo.polygons("geometry")))


def measure_area(layer: DataFrame) -> DataFrame:
    return layer.withColumn("area", geo.area())


def with_shape_key(layer: DataFrame) -> DataFrame:
    """Add ``shape_key``, a grouping and join key that is equal if and only if the point sets are equal."""
    return layer.withColumn(
        "shape_key", geo.evaluate_once(geo.point_set_hash("geometry"))
    )


def distinct_features(layer: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys`` and point set, adding ``shape_key``. Nulls compare equal; shapes are never merged."""
    non_key_columns = [name for name in layer.columns if name not in keys]
    return first_per_key(with_shape_key(layer), [*keys, "shape_key"], non_key_columns)


def flatten(layer: DataFrame, *columns: str | Column) -> DataFrame:
    """Select output columns, resolving measure names such as ``area`` to shape fields and ``geometry`` to its WKB."""
    shape_fields = {
        name: f"geometry.{name}" for name in geo.MEASURES if name not in layer.columns
    }
    shape_fields["geometry"] = F.expr("geometry.wkb AS geometry")
    return layer.select(
        *(
            shape_fields.get(name, name) if isinstance(name, str) else name
            for name in columns
        )
    )
