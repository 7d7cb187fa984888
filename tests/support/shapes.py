"""Helpers that encode test geometries as well-known binary (WKB) without a geometry library."""

import struct


def ring(xmin, ymin, xmax, ymax):
    return [(xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax)]


def _encode_header(type_code, order, srid):
    srid_bytes = b"" if srid is None else struct.pack(order + "I", srid)
    return (
        struct.pack(
            order + "BI", order == "<", type_code | (0x20000000 if srid_bytes else 0)
        )
        + srid_bytes
    )


def _encode_points(points, order):
    return struct.pack(order + "I", len(points)) + b"".join(
        struct.pack(order + "dd", *point) for point in points
    )


def polygon(*rings, order="<", srid=None, close=True):
    """Encode a polygon as WKB. The first ring is the exterior and the rest are holes."""
    body = b"".join(
        _encode_points([*points, points[0]] if close else points, order)
        for points in rings
    )
    return _encode_header(3, order, srid) + struct.pack(order + "I", len(rings)) + body


def box(xmin, ymin, xmax, ymax, **wkb_options):
    return polygon(ring(xmin, ymin, xmax, ymax), **wkb_options)


def multipolygon(*polygons):
    return struct.pack("<BII", 1, 6, len(polygons)) + b"".join(polygons)


def linestring(*points):
    return _encode_header(2, "<", None) + _encode_points(points, "<")


def sheared(points):
    """Shear points so that geometries no longer fill their bounding boxes. Area and topology are preserved."""
    return [(2 * x + y, x + y) for x, y in points]


def comb_polygon(xmin, ymin, xmax, ymax, tooth_size):
    """Return a comb-shaped ring with three straight sides and square teeth along the top edge."""
    top_edge = []
    for right in range(xmax, xmin, -2 * tooth_size):
        top_edge += [
            (right, ymax),
            (right - tooth_size, ymax),
            (right - tooth_size, ymax - tooth_size),
            (right - 2 * tooth_size, ymax - tooth_size),
        ]
    return [(xmin, ymin), (xmax, ymin), *top_edge]
