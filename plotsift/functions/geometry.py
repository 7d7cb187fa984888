"""Column functions for geometries.

A geometry (shape) is stored as a struct of its well-known binary (WKB) and the metrics used in filters::

    struct<wkb, dimension, area, xmin, ymin, xmax, ymax>

Predicates on size and bounds are therefore native Spark expressions that can be pushed down to Parquet. An empty
geometry has no bounds. The functions run in the executor JVM and return null for null input. They are registered by
:func:`plotsift.jvm.loader.install`, which every reader in :mod:`plotsift.sources` calls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Shape = Column | str

BOUNDS = ("xmin", "ymin", "xmax", "ymax")
MEASURES = ("dimension", "area", *BOUNDS)
SHAPE_TYPE = "struct<wkb:binary,dimension:int,area:double,xmin:double,ymin:double,xmax:double,ymax:double>"

# Tolerances in metres and square metres. Smaller differences are treated as floating-point error.
ROUNDING_TOLERANCE = 1e-8
AREA_TOLERANCE = 1e-6

# Simple Features geometry types, ordered by WKB type code starting at 1.
_GEOMETRY_TYPES = [
    "Point",
    "LineString",
    "Polygon",
    "MultiPoint",
    "MultiLineString",
    "MultiPolygon",
    "GeometryCollection",
]


def _get_field(shape: Shape, name: str) -> Column:
    return F.expr(f"{shape}.{name}") if isinstance(shape, str) else shape[name]


def wkb(shape: Shape) -> Column:
    return _get_field(shape, "wkb")


def area(shape: Shape = "geometry") -> Column:
    """Return the total planar area of all parts, excluding holes. Points and lines have area 0."""
    return _get_field(shape, "area")


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expensive expression once per row, regardless of how often it is referenced downstream.

    Catalyst inlines projected expressions into filters during predicate pushdown. It does not inline
    generator output, so exploding a single-element array acts as an optimization barrier.
    """
    return F.explode(F.array(expression))


def parse(raw_wkb: Column | str) -> Column:
    """Parse untrusted WKB or extended WKB into ``struct<status, geometry_type, source_srid, geometry>``.

    The status is the first match among ``null``, ``unreadable``, ``empty``, ``invalid`` (not an
    OGC-valid polygon or multipolygon) and ``valid``.
    """
    return F.call_function("geo_parse", raw_wkb)


def from_wkb(trusted_wkb: Column | str) -> Column:
    """Build a geometry struct from WKB that is known to be well-formed."""
    return F.call_function("geo_describe", trusted_wkb)


def box(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    return F.call_function(
        "geo_box", *(bound.cast("double") for bound in (xmin, ymin, xmax, ymax))
    )


def geometry_type(shape: Shape) -> Column:
    """Read the geometry type from the header without decoding. Stored WKB is always big-endian and never extended."""
    return F.try_element_at(
        F.lit(_GEOMETRY_TYPES), F.hex(F.substring(wkb(shape), 5, 1)).cast("int")
    )


def is_valid(shape: Shape) -> Column:
    return F.call_function("geo_is_valid", wkb(shape))


def measure(shape: Shape) -> Column:
    """Return geometry metrics as ``struct<polygons, holes, vertices, perimeter, centroid_x, centroid_y>``."""
    return F.call_function("geo_measure", wkb(shape))


def coordinates(shape: Shape) -> Column:
    """Return arrays nested by polygon, ring, vertex and x/y coordinate. Exterior rings are counter-clockwise."""
    return F.call_function("geo_coordinates", wkb(shape))


def point_set_hash(shape: Shape) -> Column:
    """Return a 128-bit hash that matches for topologically equal geometries, regardless of representation."""
    return F.unhex(
        F.substring(F.sha2(F.call_function("geo_canonical", wkb(shape)), 256), 1, 32)
    )


def wkb_hash(shape: Shape = "geometry") -> Column:
    """Return a 128-bit hash of the WKB bytes. Much cheaper than :func:`point_set_hash`."""
    return F.unhex(F.substring(F.sha2(wkb(shape), 256), 1, 32))


def to_multi(shape: Shape) -> Column:
    """Convert a point, line or polygon to its multipart type. Other geometries are returned unchanged."""
    return F.call_function("geo_multi", wkb(shape))


def extract_polygons(shape: Shape) -> Column:
    """Extract the polygons into a single multipolygon, dropping lines and points."""
    return F.call_function("geo_polygonal", wkb(shape))


def polygons(shape: Shape) -> Column:
    """Return the polygon parts as an array of geometries."""
    return F.call_function("geo_polygons", wkb(shape))


def make_valid(shape: Shape) -> Column:
    """Repair an invalid polygon using the even-odd rule, preserving any remaining lines."""
    return F.call_function("geo_make_valid", wkb(shape))


def make_valid_multi(shape: Shape) -> Column:
    """Apply :func:`make_valid` followed by :func:`to_multi`, decoding the WKB only once."""
    return F.call_function("geo_valid_multi", wkb(shape))


def end_points(line: Shape) -> Column:
    """Return a linestring's start and end points as an array of two geometries."""
    return F.call_function("geo_ends", wkb(line))


def edges(shape: Shape) -> Column:
    """Return the segments of all rings and lines, each as ``struct<ends: struct<x0, y0, x1, y1>, geometry>``."""
    return F.call_function("geo_edges", wkb(shape))


def along(line: Shape, point: Shape) -> Column:
    """Return the distance along ``line`` to the position closest to ``point``, using the first position on ties."""
    return F.call_function("geo_along", wkb(line), wkb(point))


def simplify(shape: Shape, tolerance: float) -> Column:
    """Simplify within ``tolerance`` to a subset of the original vertices, preserving all polygons and holes."""
    return F.call_function("geo_simplify", wkb(shape), F.lit(float(tolerance)))


def oriented_box(shape: Shape) -> Column:
    """Return the minimum rotated bounding rectangle."""
    return F.call_function("geo_oriented_box", wkb(shape))


def inscribed_circle(shape: Shape, tolerance: float) -> Column:
    """Approximate the maximum inscribed circle as ``struct<centre_x, centre_y, radius>``.

    The radius is at most ``tolerance`` below the true maximum.
    """
    return F.call_function("geo_inscribed_circle", wkb(shape), F.lit(float(tolerance)))


def boxes_intersect(a: str, b: str) -> Column:
    return F.expr(
        " AND ".join(
            f"{p}.{axis}min <= {q}.{axis}max"
            for p, q in ((a, b), (b, a))
            for axis in "xy"
        )
    )


def intersects(a: Shape, b: Shape) -> Column:
    """Return whether the geometries share any point, including on their boundaries."""
    return F.call_function("geo_intersects", wkb(a), wkb(b))


def relate(a: Shape, b: Shape) -> Column:
    """Return the DE-9IM intersection matrix as a nine-character string."""
    return F.call_function("geo_relate", wkb(a), wkb(b))


def distance(a: Shape, b: Shape) -> Column:
    return F.call_function("geo_distance", wkb(a), wkb(b))


def deviation(a: Shape, b: Shape) -> Column:
    """Return a lower bound on the vertex displacement needed to transform one geometry into the other."""
    return F.call_function("geo_deviation", wkb(a), wkb(b))


def intersection(a: Shape, b: Shape) -> Column:
    """Return the intersection, including lines and points where the geometries only touch."""
    return F.call_function("geo_intersection", wkb(a), wkb(b))


def intersection_above(a: Shape, b: Shape, min_area: float) -> Column:
    """Like :func:`intersection`, but may skip the overlay and return an empty geometry below ``min_area``."""
    return F.call_function(
        "thresholded_geo_intersection", wkb(a), wkb(b), F.lit(float(min_area))
    )


def difference(a: Shape, b: Shape) -> Column:
    """Subtract ``b`` from ``a`` and return a multipolygon without slivers caused by rounding error."""
    return F.call_function("geo_difference", wkb(a), wkb(b), F.lit(ROUNDING_TOLERANCE))


def union_agg(shape: Shape) -> Column:
    """Return the union of a group's geometries, using partial aggregation before the shuffle."""
    return from_wkb(F.call_function("geo_union_agg", wkb(shape)))
