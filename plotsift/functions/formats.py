"""Conversions between well-known binary (WKB) and the text formats used to ingest and export geometries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_to_wkb(text: Column) -> Column:
    """Convert trimmed GeoJSON, hex WKB or WKT with an optional ``SRID=n;`` prefix to WKB. Other input returns null."""
    return (
        F.when(text.startswith("{"), geojson_to_wkb(text))
        .when(
            text.rlike("^[0-9A-Fa-f]+$"), F.when(F.length(text) % 2 == 0, F.unhex(text))
        )
        .otherwise(wkt_to_wkb(F.regexp_replace(text, r"(?i)^SRID\s*=\s*-?\d+\s*;", "")))
    )


def wkt_to_wkb(text: Column) -> Column:
    return F.call_function("geo_text_to_wkb", text)


def geojson_to_wkb(text: Column) -> Column:
    return F.call_function("geo_json_to_wkb", text)


def wkb_to_geojson(wkb: Column) -> Column:
    """Convert WKB to GeoJSON, preserving coordinates. Exterior rings are counter-clockwise and holes clockwise."""
    return F.call_function("geo_json", wkb)


def coordinates_to_wkb(coordinates: Column) -> Column:
    """Build a WKB multipolygon from arrays nested by polygon, ring, vertex and x/y coordinate."""
    return geojson_to_wkb(
        F.to_json(
            F.struct(
                F.lit("MultiPolygon").alias("type"), coordinates.alias("coordinates")
            )
        )
    )
