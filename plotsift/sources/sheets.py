"""Partitions unclipped geometries by map sheet, so that a job on one area reads only nearby data.

Each sheet is a partition directory, pruned unless it is near the job's area. Within a sheet, geometries are sorted
along a Hilbert curve, so each row group and page covers a compact region and can be skipped using Parquet's
bounding box statistics.
"""

from __future__ import annotations

import math
from itertools import count
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotsift.functions.geometry import BOUNDS
from plotsift.operators.layers import filter_non_empty
from plotsift.workspace import checkpoint

SHEET_COLUMNS = ("sheet_x", "sheet_y")

# In metres. A geometry is assigned to the sheet of its lower-left corner and may extend up to MAX_OVERHANG beyond it.
SHEET_SIZE = 8192.0
MAX_OVERHANG = 1024.0
# Maximum number of bounding boxes in a filter. Above this limit, nearby geometries share a box.
MAX_BOXES = 256

# Every row is tested against each box in turn, so boxes that fill this fraction of their envelope are replaced by it.
_MIN_FILL_RATIO = 0.5
_HILBERT_LEVELS = 10
_WIDE_GEOMETRY_THRESHOLD = 256.0
_HILBERT_COORDS_SQL = ", ".join(
    f"int(floor(geometry.{axis}min / {SHEET_SIZE / 2**_HILBERT_LEVELS}) & {2**_HILBERT_LEVELS - 1})"
    for axis in "xy"
)
# SQL sort key within a sheet. Wide geometries sort last so they do not widen every row group's min/max statistics.
SHEET_SORT_KEY = (
    f"geo_hilbert({_HILBERT_LEVELS}, {_HILBERT_COORDS_SQL}) + {4**_HILBERT_LEVELS} * "
    f"int(greatest(geometry.xmax - geometry.xmin, geometry.ymax - geometry.ymin) > {_WIDE_GEOMETRY_THRESHOLD})"
)


def partition_by_sheet(layer: DataFrame) -> DataFrame:
    """Add the ``SHEET_COLUMNS`` and rebalance by them. They are null for a geometry that does not fit a sheet."""
    sheet_sql = {axis: f"floor(geometry.{axis}min / {SHEET_SIZE})" for axis in "xy"}
    fits_sheet = " AND ".join(
        f"geometry.{a}max <= {sheet_sql[a]} * {SHEET_SIZE}D + {SHEET_SIZE + MAX_OVERHANG}"
        for a in "xy"
    )
    sheet_cols = {
        f"sheet_{axis}": F.expr(f"if({fits_sheet}, {sheet_sql[axis]}, NULL)")
        for axis in "xy"
    }
    return layer.withColumns(sheet_cols).hint("rebalance", *SHEET_COLUMNS)


def build_spatial_filter(geometries_df: DataFrame) -> Column:
    """Build a predicate matching every row of a sheet-partitioned layer that may intersect ``geometries_df``.

    The entire predicate is pushed down to the scan.
    """

    def sheet_range_sql(axis: str, low: float, high: float) -> str:
        min_sheet = math.ceil((low - MAX_OVERHANG) / SHEET_SIZE) - 1
        max_sheet = math.floor(high / SHEET_SIZE)
        return f"sheet_{axis} BETWEEN {min_sheet}D AND {max_sheet}D"

    def overlap_sql(axis: str, low: float, high: float) -> str:
        return f"geometry.{axis}min <= {high!r}D AND geometry.{axis}max >= {low!r}D"

    boxes = compute_bounding_boxes(geometries_df)
    sheet_filters, bbox_filters = (
        dict.fromkeys(
            f"{to_sql('x', xmin, xmax)} AND {to_sql('y', ymin, ymax)}"
            for xmin, ymin, xmax, ymax in extents
        )
        for to_sql, extents in (
            (sheet_range_sql, sorted(boxes)),
            (overlap_sql, sorted(_merged(boxes), key=_area, reverse=True)),
        )
    )
    return F.expr(" OR ".join(["sheet_x IS NULL", *sheet_filters])) & F.expr(
        " OR ".join(["geometry.xmin IS NULL", *bbox_filters])
    )


def _merged(boxes: list[tuple[float, ...]]) -> list[tuple[float, ...]]:
    """Merge bounding boxes into their envelope where that adds little area. Distant boxes stay separate."""
    if len(boxes) < 2:
        return boxes
    envelope = tuple(
        agg(coords) for agg, coords in zip((min, min, max, max), zip(*boxes))
    )
    if sum(map(_area, boxes)) >= _MIN_FILL_RATIO * _area(envelope):
        return [envelope]
    sorted_by_axis = [sorted(boxes, key=itemgetter(axis)) for axis in (0, 1)]
    gaps = (
        (
            sorted_boxes[split_index][axis] - sorted_boxes[split_index - 1][axis],
            axis,
            split_index,
        )
        for axis, sorted_boxes in enumerate(sorted_by_axis)
        for split_index in range(1, len(boxes))
    )
    _, axis, split_index = max(gaps)
    return _merged(sorted_by_axis[axis][:split_index]) + _merged(
        sorted_by_axis[axis][split_index:]
    )


def _area(box: tuple[float, ...]) -> float:
    return (box[2] - box[0]) * (box[3] - box[1])


def compute_bounding_boxes(geometries_df: DataFrame) -> list[tuple[float, ...]]:
    """Return at most ``MAX_BOXES`` bounding boxes that cover all geometries.

    Uses one box per geometry if possible, otherwise aggregates them on the finest grid that stays within the limit.
    """
    bounds_df = filter_non_empty(geometries_df).select(
        *(f"geometry.{bound}" for bound in BOUNDS)
    )
    if len(boxes := bounds_df.take(MAX_BOXES + 1)) <= MAX_BOXES:
        return boxes
    bounds_df = checkpoint(bounds_df)
    for cell_size in (MAX_OVERHANG * 4.0**level for level in count()):
        by_cell = bounds_df.groupBy(
            F.floor(F.col("xmin") / cell_size), F.floor(F.col("ymin") / cell_size)
        )
        boxes = by_cell.agg(
            *(F.expr(f"{bound[1:]}({bound}) AS {bound}") for bound in BOUNDS)
        ).select(*BOUNDS)
        if len(boxes := boxes.take(MAX_BOXES + 1)) <= MAX_BOXES:
            return boxes
