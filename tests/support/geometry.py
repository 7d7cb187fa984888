"""Reference geometry implementation for tests, independent of the library's functions.

Measurements are computed directly from WKB. Set operations use JTS's legacy overlay and relate
implementations, whereas the library uses their successors.
"""

import struct
from functools import cache, cached_property
from io import BytesIO

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

GEOMETRY_TYPES = (
    None,
    "Point",
    "LineString",
    "Polygon",
    "MultiPoint",
    "MultiLineString",
    "MultiPolygon",
    "GeometryCollection",
)


@cache
def _create_jts_codec(name):
    return getattr(SparkSession.active()._jvm.org.locationtech.jts.io, name)()


class Shape:
    """A geometry parsed from WKB.

    ``rings`` holds the vertex arrays of a point, line or polygon; ``members`` holds the non-empty single parts.
    """

    def __init__(self, stream):
        start = stream.tell()
        byte_order = "<" if stream.read(1) == b"\x01" else ">"

        def read_uint32():
            return struct.unpack(f"{byte_order}I", stream.read(4))[0]

        def read_points(num_points):
            return np.array(
                struct.unpack(
                    f"{byte_order}{2 * num_points}d", stream.read(16 * num_points)
                )
            ).reshape(-1, 2)

        type_code = read_uint32()
        self.kind = GEOMETRY_TYPES[type_code & 7]
        self.srid = read_uint32() if type_code & 0x20000000 else 0
        if type_code & 7 > 3:
            self.members = [
                member for _ in range(read_uint32()) for member in Shape(stream).members
            ]
        else:
            num_rings = read_uint32() if self.kind == "Polygon" else 1
            self.rings = [
                read_points(1 if self.kind == "Point" else read_uint32())
                for _ in range(num_rings)
            ]
            self.members = (
                [self] if self.rings and np.isfinite(self.rings[0]).any() else []
            )
        self.wkb = stream.getvalue()[start : stream.tell()]

    @classmethod
    def read(cls, source):
        """Parse WKB or WKT. Return None if the input is missing or malformed."""
        try:
            return (
                cls.of(_create_jts_codec("WKTReader").read(source))
                if isinstance(source, str)
                else cls(BytesIO(source))
            )
        except (struct.error, Py4JJavaError, PySparkException):
            return None

    @classmethod
    def of(cls, jts_geometry):
        shape = cls(BytesIO(_create_jts_codec("WKBWriter").write(jts_geometry)))
        shape.java = jts_geometry
        return shape

    @classmethod
    def union(cls, shapes):
        members = [member for shape in shapes for member in shape.members]
        if len(members) <= 1:
            return members[0] if members else cls.read(struct.pack("<BII", 1, 3, 0))
        collection = cls.read(
            struct.pack("<BII", 1, 7, len(members))
            + b"".join(member.wkb for member in members)
        )
        return cls.of(collection.java.union())

    @cached_property
    def java(self):
        return _create_jts_codec("WKBReader").read(self.wkb)

    @cached_property
    def vertices(self):
        return np.vstack([ring for member in self.members for ring in member.rings])

    @cached_property
    def bounds(self):
        return (
            (None,) * 4
            if self.empty
            else (*self.vertices.min(0).tolist(), *self.vertices.max(0).tolist())
        )

    @cached_property
    def area(self):
        ring_areas = (
            [abs(signed_area(ring)) for ring in polygon.rings]
            for polygon in self.polygons
        )
        return float(sum(exterior - sum(holes) for exterior, *holes in ring_areas))

    @cached_property
    def length(self):
        return float(
            sum(
                np.hypot(*np.diff(ring, axis=0).T).sum()
                for member in self.members
                for ring in member.rings
            )
        )

    @property
    def empty(self):
        return not self.members

    @property
    def dimension(self):
        return max(
            (GEOMETRY_TYPES.index(member.kind) - 1 for member in self.members),
            default=None,
        )

    @property
    def polygons(self):
        return [member for member in self.members if member.kind == "Polygon"]

    @property
    def holes(self):
        return sum(len(polygon.rings) - 1 for polygon in self.polygons)

    @property
    def multi_kind(self):
        geometry_types = {member.kind for member in self.members}
        return (
            f"Multi{geometry_types.pop()}"
            if len(geometry_types) == 1
            else "GeometryCollection"
        )

    @property
    def measures(self):
        return (self.dimension, self.area, *self.bounds)

    def __and__(self, other):
        if self.empty or other.empty or "GeometryCollection" in (self.kind, other.kind):
            return Shape.union(a & b for a in self.members for b in other.members)
        return Shape.of(self.java.intersection(other.java))

    def __sub__(self, other):
        return Shape.of(
            Shape.union(self.polygons).java.difference(Shape.union(other.polygons).java)
        )

    def __repr__(self):
        return self.java.toText()[:400]

    def meets(self, other):
        return self.java.intersects(other.java)

    def covers(self, other):
        return self.java.covers(other.java)

    def distance(self, other):
        return self.java.distance(other.java)

    def strays_from(self, other):
        """Return the maximum distance from this geometry's vertices to the boundary of ``other``."""
        rings = [ring for member in other.members for ring in member.rings]
        starts = np.vstack(rings)
        edges = np.vstack([np.diff(ring, axis=0, append=ring[-1:]) for ring in rings])
        max_distance = 0.0
        for vertex in set(map(tuple, self.vertices.tolist())) - set(
            map(tuple, starts.tolist())
        ):
            projections = ((vertex - starts) * edges).sum(1) / np.maximum(
                (edges**2).sum(1), 1e-300
            )
            max_distance = max(
                max_distance,
                np.hypot(
                    *(starts + projections.clip(0, 1)[:, None] * edges - vertex).T
                ).min(),
            )
        return max_distance

    def resembles(self, other, tolerance=1e-6):
        """Return whether the two geometries are spatially equal within ``tolerance``."""
        metric_pairs = zip(
            *((*shape.bounds, shape.area, shape.length) for shape in (self, other))
        )
        if any(abs(a - b) >= tolerance for a, b in metric_pairs):
            return False
        return max(self.strays_from(other), other.strays_from(self)) < tolerance


def signed_area(ring):
    """Return the signed area of a ring, positive if it is counter-clockwise."""
    x, y = (np.array(ring) - ring[0]).T
    return float(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2
