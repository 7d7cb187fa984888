"""Read and write layers as newline-delimited GeoJSON: one Feature per line, which GIS tools read as a sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotsift.functions import geometry as geo
from plotsift.functions.formats import coordinates_to_wkb
from plotsift.sources.store import Table, TableStore


def write_features(
    store: TableStore, name: str, layer: DataFrame, folder_by: str
) -> None:
    """Export a layer's polygons with its attributes as properties, partitioned by ``folder_by``.

    Any previous export is replaced once the write completes. Use ``store.folders(name)`` to locate the output.
    """
    geometry = F.struct(
        F.lit("MultiPolygon").alias("type"),
        geo.coordinates("geometry").alias("coordinates"),
    )
    features = layer.hint("rebalance", folder_by).select(
        F.lit("Feature").alias("type"),
        geometry.alias("geometry"),
        F.struct(*layer.drop("geometry").columns).alias("properties"),
        folder_by,
    )
    store.ensure_tables(
        {
            name: Table(
                dict(features.dtypes), partition_by=[folder_by], file_format="json"
            )
        }
    )
    store.replace(name, features)


def read_features(store: TableStore, name: str) -> DataFrame:
    """Read an export back as a layer. A record that does not match the declared schema fails the read."""
    geometry = geo.from_wkb(coordinates_to_wkb(F.col("geometry.coordinates")))
    return store.read(name).select(
        "properties.*", geo.evaluate_once(geometry).alias("geometry")
    )
