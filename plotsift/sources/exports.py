"""Export layers in standard formats that GIS and data tools can read without plotsift::

    <destination>/edition-00000002/parquet/<table>/part-*.parquet    geometries as WKB
    <destination>/edition-00000002/geojson/<table>/part-*.txt        one Feature per line, in UTF-8

Each export is a full snapshot (an edition), published atomically once all its files are written. The highest-numbered
edition supersedes earlier ones, which are retained for existing readers.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotsift.functions import geometry as geo
from plotsift.functions.formats import geojson_to_wkb, wkb_to_geojson
from plotsift.jvm.loader import install
from plotsift.operators.layers import with_geometry
from plotsift.sources.folders import Folder
from plotsift.workspace import map_concurrently

FORMATS = ("parquet", "geojson")

_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
    "mode": "FAILFAST",
}


def export_layers(
    spark: SparkSession, layers: Mapping[str, DataFrame], destination: str
) -> str:
    """Write all columns of each layer as Parquet and GeoJSON, and return the path of the new edition."""
    folder = Folder(spark, destination)
    temp_name = f"_draft-{uuid.uuid4().hex[:12]}"

    def write_layer(job: tuple[str, str]) -> None:
        file_format, name = job
        df = layers[name].withColumn("geometry", geo.wkb("geometry"))
        path = "/".join([folder.path, temp_name, *job])
        if file_format == "parquet":
            df.write.parquet(path)
        else:
            properties = F.to_json(
                F.struct(*df.drop("geometry").columns), _JSON_OPTIONS
            )
            feature_template = '{"type":"Feature","geometry":%s,"properties":%s}'
            df.select(
                F.format_string(
                    feature_template, wkb_to_geojson(F.col("geometry")), properties
                )
            ).write.text(path)

    map_concurrently(
        spark,
        write_layer,
        [(file_format, name) for file_format in FORMATS for name in layers],
    )
    edition = _edition_folder_name(_latest_edition_number(folder) + 1)
    folder.publish(temp_name, edition)
    return f"{folder.path}/{edition}"


def read_export(
    spark: SparkSession,
    destination: str,
    file_format: str,
    name: str,
    attributes: Mapping[str, str],
) -> DataFrame:
    """Read a layer from the latest edition.

    ``attributes`` maps column names to data types. A record that does not match this schema fails the read.
    """
    install(spark)
    folder = Folder(spark, destination)
    path = f"{folder.path}/{_edition_folder_name(_latest_edition_number(folder))}/{file_format}/{name}"
    columns_ddl = ", ".join(
        f"`{column}` {data_type}" for column, data_type in attributes.items()
    )
    if file_format == "parquet":
        df = spark.read.schema(f"{columns_ddl}, geometry binary").parquet(path)
    else:
        reader = spark.read.schema(
            f"properties struct<{columns_ddl}>, geometry string"
        ).options(**_JSON_OPTIONS)
        df = reader.json(path).select(
            "properties.*", geojson_to_wkb(F.col("geometry")).alias("geometry")
        )
    return with_geometry(df, geo.from_wkb("geometry"))


def _edition_folder_name(number: int) -> str:
    return f"edition-{number:08d}"


def _latest_edition_number(folder: Folder) -> int:
    matches = (re.fullmatch(r"edition-(\d+)", name) for name in folder.names())
    return max((int(match[1]) for match in matches if match), default=0)
