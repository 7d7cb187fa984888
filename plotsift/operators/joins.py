"""Spatial joins of two layers.

A *layer* is a DataFrame whose shape is in the column ``geometry``. The other column names of the two
layers must differ. Either side may already be grid-indexed (see :mod:`plotsift.operators.grid`).

One side is materialized and its statistics collected before the join is planned: the right, unless only the left is
grid-indexed. If it is too large to broadcast, statistics are collected for the other side too, so every cell is
counted before it is shuffled. Hot cells are joined separately (:mod:`plotsift.operators.crowds`), the rest as usual.

Predicates on input shapes are exact. A computed shape has rounded vertices, which can move an edge away from
a shape it touched, so joins accept a ``gap`` tolerance within which shapes count as intersecting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plotsift.functions import geometry as geo
from plotsift.operators.cells import ALL_FLAGS, LEVEL_EXPR, TOP_LEVEL, square
from plotsift.operators.crowds import (
    find_hot_cells,
    join_hot_cells,
    flag_hits_in_hot_cells,
)
from plotsift.operators.grid import CELL_SIZE, GridLayer, on_grid, cell_shape_sql
from plotsift.sources.pruning import KeyFilter
from plotsift.workspace import Snapshot, get_parallelism, get_sort_partition_count

Layer = DataFrame | GridLayer

LEFT, RIGHT = "left_shape", "right_shape"

# Shuffles co-locate squares of 4 by 4 cells. With hot cells excluded, each square has a bounded number of rows.
_SHUFFLED_BITS = 2
# Squares vary in size, so one task per core would cause stragglers. The session's parallelism may lower this.
_BALANCED_TASKS = 64


def candidate_pairs(left: Layer, right: Layer, max_distance: float = 0.0) -> DataFrame:
    """Return each pair of rows that may lie within ``max_distance`` of each other, exactly once.

    A pair has both rows' attributes, ``left_shape`` and ``right_shape``. These carry the full shapes'
    measures, but the WKB of the larger one may be clipped to the area around the smaller. That is
    sufficient for any predicate or intersection between the two.
    """
    left, right = _align_grids(left, right, max_distance)
    return _select_pair_columns(_join_cells(left, right, "inner"), left, right)


def spatial_join(left: Layer, right: Layer, gap: float = 0.0) -> DataFrame:
    """Return the pairs that intersect, including those that only touch at their boundaries."""
    left, right = _align_grids(left, right, gap)
    # Avoid filtering the candidates: Catalyst would run the filter before the bbox tests, decoding every pair in a cell.
    return _select_pair_columns(_join_cells(left, right, "inner", gap), left, right)


def overlay(left: Layer, right: Layer, above: float | None = None) -> DataFrame:
    """Return a layer of pairwise intersections: areas, or lines and points where shapes only touch.

    If ``above`` is set, keep only intersections with a strictly larger area.
    """
    return overlay_pairs(left, right, above).drop(LEFT, RIGHT)


def overlay_pairs(left: Layer, right: Layer, above: float | None = None) -> DataFrame:
    """Like :func:`overlay`, keeping ``left_shape`` and ``right_shape`` for their measures."""
    pairs = candidate_pairs(left, right)
    if above is None:
        return intersect_pairs(pairs).filter("geometry.xmin IS NOT NULL")
    bbox_overlap_area = " * ".join(
        f"(least({LEFT}.{axis}max, {RIGHT}.{axis}max) - greatest({LEFT}.{axis}min, {RIGHT}.{axis}min))"
        for axis in "xy"
    )
    candidates = pairs.filter(
        f"{LEFT}.area > {above} AND {RIGHT}.area > {above} AND {bbox_overlap_area} > {above}"
    )
    intersections = candidates.withColumn(
        "geometry", geo.evaluate_once(geo.intersection_above(LEFT, RIGHT, above))
    )
    return intersections.filter(f"geometry.area > {above}")


def overlay_keep_nulls(left: Layer, right: Layer) -> DataFrame:
    """Like :func:`overlay_pairs`, but a left row with a null shape is returned once, with null right attributes.

    The right layer may cover only part of the left layer's extent. Left rows outside it are not shuffled. The left
    rows are read more than once, so checkpoint them if they are expensive to compute.
    """
    attributes = (
        left.attributes
        if isinstance(left, GridLayer)
        else left.drop("geometry").columns
    )
    left, right = _align_grids(left, right, park_by=["_share", *attributes], thin=True)
    cells = _join_cells(left, right, "left").filter(
        "r._cell IS NOT NULL OR l._wkb IS NULL"
    )
    intersections = intersect_pairs(_select_pair_columns(cells, left, right))
    return intersections.filter("geometry IS NULL OR geometry.xmin IS NOT NULL")


def relate_join(left: Layer, right: Layer, gap: float = 0.0) -> DataFrame:
    """Return intersecting pairs with flags ``interiors_meet``, ``share_edge``, ``left_inside``, ``right_inside``."""
    pairs = spatial_join(left, right, gap) if gap else candidate_pairs(left, right)
    pairs = pairs.withColumn("_matrix", geo.evaluate_once(geo.relate(LEFT, RIGHT)))
    flags = {
        "interiors_meet": F.expr("_matrix NOT LIKE 'F%'"),
        "share_edge": F.expr("_matrix LIKE '____1%'"),
        "left_inside": F.expr(
            f"_matrix LIKE '__F__F___' AND {_bbox_within_sql(LEFT, RIGHT)}"
        ),
        "right_inside": F.expr(
            f"_matrix LIKE '______FF_' AND {_bbox_within_sql(RIGHT, LEFT)}"
        ),
    }
    return (
        (pairs if gap else pairs.filter("_matrix NOT LIKE 'FF_FF____'"))
        .withColumns(flags)
        .drop("_matrix")
    )


def distance_join(left: Layer, right: Layer, max_distance: float) -> DataFrame:
    """Return the pairs at most ``max_distance`` apart, with their shortest planar ``distance``."""
    pairs = candidate_pairs(left, right, max_distance).withColumn(
        "distance", geo.evaluate_once(geo.distance(LEFT, RIGHT))
    )
    return pairs.filter(F.col("distance") <= max_distance + geo.ROUNDING_TOLERANCE)


def spatial_left_join(
    left: DataFrame, right: Layer, keys: Sequence[str], gap: float = 0.0
) -> DataFrame:
    """Left join on intersection, adding the flags of :func:`relate_join`. Unmatched rows get nulls.

    ``keys`` must uniquely identify a left row and be non-null.
    """
    matches = relate_join(left.select(*keys, "geometry"), right, gap).drop(LEFT, RIGHT)
    return left.join(matches, list(keys), "left")


def spatial_anti_join(
    left: Layer, right: Layer, keys: Sequence[str], gap: float = 0.0
) -> DataFrame:
    """Return the left rows that intersect no right shape. ``keys`` must uniquely identify a left row.

    Each cell of a shape short-circuits on its first match, and the shape is kept if none of its cells
    matched.
    """
    left, right = _align_grids(left, right, gap, park_by=keys)
    if left.spread:
        return (
            _with_match_flag(left, right, keys, "_met", gap)
            .filter("NOT _met")
            .drop("_met")
        )
    unmatched_cells = _join_cells(
        left, right.select(), "left_anti", gap, first_hit=True
    )
    return _filter_complete_shapes(
        _prune_repeated_payload(unmatched_cells, left, keys), left, keys
    )


def aggregate_matches(
    left: Layer,
    right: Layer,
    keys: Sequence[str],
    gap: float = 0.0,
    **aggregates: Column,
) -> DataFrame:
    """Return every left row with aggregates over the right rows it intersects. ``keys`` identify a left row.

    The aggregates must ignore rows whose right attributes are all null; those exist only to preserve the left row.
    """
    left, right = _align_grids(left, right, gap, park_by=keys)
    return _aggregate_cells(
        _join_cells(left, right, "left", gap), left, keys, **aggregates
    )


def flag_matches(
    left: Layer, right: Layer, keys: Sequence[str], flag: str, gap: float = 0.0
) -> DataFrame:
    """Add a boolean column, named by ``flag``, indicating whether each left row intersects any right shape."""
    return _with_match_flag(
        *_align_grids(left, right, gap, park_by=keys), keys, flag, gap
    )


def same_point_set() -> Column:
    """Test whether a pair's two shapes are equal. Shapes with equal bounding boxes are always paired unclipped."""
    same_bbox = F.expr(
        f"{_bbox_within_sql(LEFT, RIGHT)} AND {_bbox_within_sql(RIGHT, LEFT)}"
    )
    return same_bbox & (geo.point_set_hash(LEFT) == geo.point_set_hash(RIGHT))


def flag_intersects(pairs: DataFrame, a: str = LEFT, b: str = RIGHT) -> DataFrame:
    """Add ``intersects``. Shapes are decoded only if their bounding boxes overlap."""
    return pairs.withColumn(
        "intersects",
        F.when(~geo.boxes_intersect(a, b), False).otherwise(geo.intersects(a, b)),
    )


def intersect_pairs(pairs: DataFrame, a: str = LEFT, b: str = RIGHT) -> DataFrame:
    """Add the intersection of the two shapes as ``geometry``, which is empty if they are disjoint."""
    return pairs.withColumn("geometry", geo.evaluate_once(geo.intersection(a, b)))


def _with_match_flag(
    left: GridLayer, right: GridLayer, keys: Sequence[str], flag: str, gap: float
) -> DataFrame:
    cells = _join_cells(left, right.select(), "left", gap, first_hit=True)
    return _aggregate_cells(cells, left, keys, **{flag: F.count("r._cell") > 0})


def _prune_repeated_payload(
    cells: DataFrame, left: GridLayer, keys: Sequence[str]
) -> DataFrame:
    """Select the ``l`` rows, nulling the columns not needed for counting in all but a small shape's first row."""
    count_columns = [*keys, "_cells", "_flags"]
    keep_payload = (
        f"_flags = {ALL_FLAGS} OR _flags & {TOP_LEVEL} > 0 AND {LEVEL_EXPR} > 0"
    )
    payload = (
        f"if({keep_payload}, `{name}`, NULL) AS `{name}`"
        for name in left.rows.columns
        if name not in count_columns
    )
    return cells.select("l.*").selectExpr(
        *(f"`{name}`" for name in count_columns), *payload
    )


def _filter_complete_shapes(
    cells: DataFrame, left: GridLayer, keys: Sequence[str]
) -> DataFrame:
    """Return the left rows that still have all their cells. A window needs one sort; an aggregate would need two."""
    window = Window.partitionBy(*keys).orderBy(F.desc("_flags"))
    cell_count = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    flagged = cells.withColumn(
        "_complete",
        (F.row_number().over(window) == 1) & (cell_count == F.col("_cells")),
    )
    return flagged.filter("_complete").select(*left.attributes, _whole_shape())


def _aggregate_cells(
    cells: DataFrame, left: GridLayer, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate the left layer's cells back to one row per key. Only the top level holds the full shape."""
    passthrough = [
        *(name for name in left.attributes if name not in keys),
        *(f"_{name}" for name in geo.MEASURES),
    ]
    shapes = cells.groupBy(*keys).agg(
        *(F.expr(f"any_value(l.`{name}`, true) AS `{name}`") for name in passthrough),
        F.expr(
            f"any_value(if(l._flags & {TOP_LEVEL} > 0, l._wkb, NULL), true) AS _wkb"
        ),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return shapes.select(*left.attributes, _whole_shape(), *aggregates)


def _whole_shape() -> Column:
    return F.expr(f"if(_area IS NULL, NULL, {cell_shape_sql()}) AS geometry")


def _align_grids(
    left: Layer,
    right: Layer,
    max_distance: float = 0.0,
    park_by: Sequence[str] = (),
    thin: bool = False,
) -> tuple[GridLayer, GridLayer]:
    indexed = [side for side in (left, right) if isinstance(side, GridLayer)]
    cell_size = indexed[0].cell_size if indexed else CELL_SIZE
    if isinstance(left, DataFrame):
        left = on_grid(
            left,
            cell_size,
            max(0.0, max_distance - sum(side.reach for side in indexed)),
        )
    if isinstance(right, DataFrame):
        right = on_grid(right, cell_size, max(0.0, max_distance - left.reach))
    if (
        left.cell_size != right.cell_size
        or min(left.reach, right.reach) > 0
        or left.reach + right.reach < max_distance
    ):
        raise ValueError(
            "Both sides need the same cell size, and exactly one of them the whole reach."
        )

    if not right.census and (left.census or len(indexed) == 1 and indexed[0] is left):
        left, right = _align_oversized_shapes(left, right)
    else:
        right, left = _align_oversized_shapes(right, left, park_by, thin)
    return left, right


def _align_oversized_shapes(
    base: GridLayer, other: GridLayer, park_by: Sequence[str] = (), thin: bool = False
) -> tuple[GridLayer, GridLayer]:
    """Materialize ``base`` and align each side's oversized shapes with the other side's shapes.

    With ``thin``, unmatched cells may be pruned from ``other``. An oversized shape's cells are only known after it is
    aligned with ``other``, so in that case pruning runs after counting instead of before. That side is materialized
    only if it is ``spread``: the cells of small shapes are cheaper to recompute than to write and read back.
    """
    base = base.stored()
    thin = thin and not base.is_small
    has_oversized = base.census.has_vast
    aligned = other.following(
        base, park_by, thin and not has_oversized, store=other.spread or not thin
    )
    aligned = aligned.counted() if has_oversized else aligned
    base = base.following(aligned if aligned.census else other)
    return base, (aligned.among(base) if thin and has_oversized else aligned)


def _join_cells(
    left: GridLayer,
    right: GridLayer,
    how: str,
    gap: float | None = None,
    first_hit: bool = False,
) -> DataFrame:
    """Join rows ``l`` and ``r`` on bounding box overlap and, if ``gap`` is given, on shape intersection.

    With ``first_hit``, only the existence of a match matters, and ``r`` may contain just its ``_cell``.
    """
    condition = _pair_condition(
        left.reach + right.reach,
        "true" if gap is None else _intersects_sql("l._wkb, r._wkb", gap),
    )
    if not (right.is_small or how == "inner" and left.is_small):
        left, right = left.stored(), right.stored()
    hot_cells = find_hot_cells(left, right)
    if not hot_cells:
        return _join_whole_cells(left, right, how, condition)
    regular = _join_whole_cells(
        left.without(hot_cells.lookup), right.without(hot_cells.lookup), how, condition
    )
    hot_sides = [_filter_to_cells(side, hot_cells) for side in (left, right)]

    if how == "left_anti":
        cells = regular.selectExpr("struct(l.*) AS l").union(
            flag_hits_in_hot_cells(*hot_sides, gap).filter("NOT _hit").select("l")
        )
    elif first_hit:
        probed = flag_hits_in_hot_cells(*hot_sides, gap).selectExpr(
            "l", "struct(if(_hit, l._cell, NULL) AS _cell)"
        )
        cells = regular.selectExpr("struct(l.*) AS l", "struct(r._cell) AS r").union(
            probed
        )
    else:
        matched = join_hot_cells(*hot_sides, condition, outer=how == "left")
        cells = regular.selectExpr("struct(l.*) AS l", "struct(r.*) AS r").union(
            matched
        )
    attributes = {"l": left.attributes, "r": right.attributes}
    return cells.select(
        "*",
        *(f"{side}.`{name}`" for side, names in attributes.items() for name in names),
    )


def _filter_to_cells(layer: GridLayer, cells: Snapshot) -> GridLayer:
    """Filter a layer to the given cells. A bucketed table is sorted by cell, so the scan skips most of it."""
    rows = KeyFilter(cells.rows, "_cell")(layer.rows) if layer.bucketed else layer.rows
    return layer.with_rows(rows.join(cells.lookup, "_cell", "left_semi"))


def _join_whole_cells(
    left: GridLayer, right: GridLayer, how: str, condition: Column
) -> DataFrame:
    # Spark cannot estimate the size of exploded shapes, so only broadcast a side whose size was measured.
    # Otherwise use a sort-merge join, which can spill to disk.
    left_rows = left.rows.alias("l")
    right_rows = right.rows.alias("r")
    if how == "inner" and left.is_small and left.bytes <= right.bytes:
        return F.broadcast(left_rows).join(right_rows, condition, how)
    if right.is_small:
        return left_rows.join(F.broadcast(right_rows), condition, how)
    # Catalyst would push an anti join down past the repartition below, causing an extra shuffle.
    if left.bucketed or right.bucketed or how == "left_anti":
        return left_rows.join(right_rows.hint("merge"), condition, how)

    # Co-locate nearby cells in one partition, so the rows of a shape and its neighbours are compressed together.
    spark = left_rows.sparkSession
    num_partitions = max(
        get_sort_partition_count(spark, left.bytes + right.bytes),
        min(get_parallelism(spark), _BALANCED_TASKS),
    )
    partition_id = F.expr(f"pmod(hash({square(_SHUFFLED_BITS)}), {num_partitions})")
    left_rows, right_rows = (
        side.rows.withColumn("_task", partition_id)
        .repartitionById(num_partitions, "_task")
        .alias(name)
        for name, side in zip("lr", (left, right))
    )
    return left_rows.join(
        right_rows.hint("merge"), condition & F.expr("l._task = r._task"), how
    ).drop("_task")


def _pair_condition(max_distance: float, exact_predicate: str) -> Column:
    pad = f" + {float(max_distance)!r}D" if max_distance else ""
    return F.expr(
        f"""l._cell = r._cell AND (l._flags | r._flags) = {ALL_FLAGS}
        AND l._xmin <= r._xmax{pad} AND r._xmin <= l._xmax{pad}
        AND l._ymin <= r._ymax{pad} AND r._ymin <= l._ymax{pad} AND {exact_predicate}"""
    )


def _intersects_sql(shapes: str, gap: float) -> str:
    return (
        f"geo_within_gap({shapes}, {float(gap)!r}D)"
        if gap
        else f"geo_intersects({shapes})"
    )


def _select_pair_columns(
    cells: DataFrame, left: GridLayer, right: GridLayer
) -> DataFrame:
    return cells.selectExpr(
        *(f"l.`{name}`" for name in left.attributes),
        *(f"r.`{name}`" for name in right.attributes),
        f"{cell_shape_sql('l.')} AS {LEFT}",
        f"{cell_shape_sql('r.')} AS {RIGHT}",
    )


def _bbox_within_sql(inner: str, outer: str) -> str:
    """Build a containment test on the full bounding boxes: a clipped shape may be inside when the full one is not."""
    return " AND ".join(
        f"{inner}.{axis}min >= {outer}.{axis}min AND {inner}.{axis}max <= {outer}.{axis}max"
        for axis in "xy"
    )
