"""Measures the length of a geometry's boundary that lies within a given distance of a set of lines.

No buffer geometry is built. The buffer of a straight segment is a convex capsule, so it intersects a straight edge in
a single interval whose endpoints can be computed in closed form. The intervals on each edge are then merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotsift.functions import geometry as geo
from plotsift.operators.joins import candidate_pairs


def boundary_length_within_distance(
    shapes: DataFrame, lines: DataFrame, keys: Sequence[str], max_distance: float
) -> DataFrame:
    """Return ``keys`` and the boundary ``length``, including holes, within ``max_distance`` of any line.

    Keys with no boundary in range are omitted.
    """
    edges = shapes.select(
        *keys, F.posexplode(geo.edges("geometry")).alias("_edge", "_own")
    )
    segments = lines.select(F.inline(geo.edges("geometry"))).distinct()
    pairs = candidate_pairs(
        edges.selectExpr(*keys, "_edge", "_own.ends AS _own", "_own.geometry"),
        segments,
        max_distance,
    )

    # Project the segment's endpoints to edge-local coordinates: along the edge (s) and perpendicular to it (h).
    dx = "(_own.x1 - _own.x0)"
    dy = "(_own.y1 - _own.y0)"
    length = f"hypot({dx}, {dy})"
    projected = pairs.selectExpr(
        *keys,
        "_edge",
        f"{length} AS _length",
        *(
            f"((ends.x{n} - _own.x0) * {dx} + (ends.y{n} - _own.y0) * {dy}) / {length} AS _s{n}"
            for n in "01"
        ),
        *(
            f"((ends.y{n} - _own.y0) * {dx} - (ends.x{n} - _own.x0) * {dy}) / {length} AS _h{n}"
            for n in "01"
        ),
    )
    crossings = projected.withColumn(
        "_at",
        geo.evaluate_once(
            F.expr(f"array({', '.join(_buffer_crossings_sql(max_distance))})")
        ),
    )
    intervals = crossings.filter(
        "array_min(_at) < _length AND array_max(_at) > 0"
    ).selectExpr(
        *keys,
        "_edge",
        "greatest(array_min(_at), 0) AS _from",
        "least(array_max(_at), _length) AS _to",
    )

    preceding_window = (
        Window.partitionBy(*keys, "_edge")
        .orderBy("_from")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    added_length = F.greatest(
        F.col("_to") - F.greatest("_from", F.max("_to").over(preceding_window)),
        F.lit(0.0),
    )
    return (
        intervals.withColumn("_added", added_length)
        .groupBy(*keys)
        .agg(F.sum("_added").alias("length"))
    )


def _buffer_crossings_sql(distance: float) -> list[str]:
    """Build SQL for where the edge's line crosses the capsule's two sides and end circles, or null where it does not."""
    radius = f"{float(distance)!r}D"
    ds = "(_s1 - _s0)"
    dh = "(_h1 - _h0)"
    crossings = []
    for sign in "+-":
        for s, h in (("_s0", "_h0"), ("_s1", "_h1")):
            crossings.append(
                f"if(abs({h}) <= {radius}, {s} {sign} sqrt({radius} * {radius} - {h} * {h}), NULL)"
            )
        normal_scale = f"try_divide({sign}{radius}, hypot({ds}, {dh}))"
        fraction = f"try_divide(-_h0 - {normal_scale} * {ds}, {dh})"
        crossings.append(
            f"if({fraction} >= 0 AND {fraction} <= 1, _s0 + {fraction} * {ds} - {normal_scale} * {dh}, NULL)"
        )
    return crossings
