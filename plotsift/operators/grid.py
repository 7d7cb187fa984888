"""Indexes geometries on a grid, turning a spatial join into an equi-join on the cell ID.

The grid is hierarchical: cells at each level are ``GROWTH_FACTOR`` times as wide as those below. A geometry's
*top* level is the lowest whose cells are at least as wide as the geometry; there it is stored unclipped in at most
four cells. At lower levels it appears only in nearby cells, and only as a *view*: the part of the geometry around
that cell, with its original edges. Two geometries are joined at the top level of the smaller one. A zone covering a
province is therefore distributed over many tasks, and each parcel in it is compared with only a few vertices.

An *oversized* geometry, whose top level is at least ``OVERSIZED_LEVEL``, gets views only in cells occupied by the
other side of the join (:mod:`plotsift.operators.descent`). Its cost scales with the data, regardless of its extent.

Two geometries may share several cells. A pair is emitted only in the cell containing the lower-left corner of the
intersection of their bounding boxes. This avoids a deduplication shuffle and preserves duplicate input rows (the
reference point method of Dittrich and Seeger, ICDE 2000; with bit flags as in Tsitsigkos et al., ICDE 2021).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotsift import workspace
from plotsift.functions.geometry import MEASURES
from plotsift.operators import descent
from plotsift.operators.bloom import flag_bloom_matches
from plotsift.operators.cells import (
    FIRST_COLUMN,
    FIRST_ROW,
    GROWTH_FACTOR,
    HAS_SHAPE,
    IS_OVERSIZED,
    LEVEL_EXPR,
    CELL_ID_EXPR,
    SENTINEL_LEVEL,
    TOP_LEVEL,
    OVERSIZED_LEVEL,
    Grid,
    square,
)

# In metres. A cell holds a few dozen urban parcels or buildings, nearly all of which fit in a single cell.
CELL_SIZE = 128.0
# For joins where both sides are zones or zoning areas, which are several times wider.
COARSE_CELL_SIZE = 512.0

# Target cells and bytes per split of a geometry, and the limit on the total size of its replicas.
_CELLS_PER_SPLIT = 1 << 13
_BYTES_PER_SPLIT = 1 << 13
_MAX_REPLICATED_BYTES = 1 << 31
# Bloom filter capacity in cells. Above this, the filter is keyed on coarser squares of cells.
_FILTERED_CELLS = 1 << 22
# Each cell has one Bloom filter key, plus up to three more if geometries start in its grid column and row.
_KEYS_PER_CELL = 4

OVERSIZED_SHEET = -1
_SHAPE_LEVEL_SQL = f"if({HAS_SHAPE}, {LEVEL_EXPR}, 0)"
_PATCHES_TYPE = "array<struct<x0:bigint,x1:bigint,y0:bigint,y1:bigint,view:binary,level:int,cells:bigint>>"


@dataclass(frozen=True)
class CellStats:
    """A layer's cell statistics, used to choose a join strategy. Both counts are upper bounds."""

    cells: int
    fullest_cell: int
    top_level: int

    @property
    def has_vast(self) -> bool:
        return self.top_level >= OVERSIZED_LEVEL


@dataclass(frozen=True)
class GridLayer:
    """A layer with one row per geometry and cell.

    In addition to the layer's attributes, each row has ``_cell`` (the join key), ``_flags``, ``_wkb`` (the geometry
    or its view), the full geometry's measures (``_area`` etc.), and ``_cells`` (the geometry's row count, unless
    ``spread`` is set). Rows are built lazily from ``source``, once the other side of the join is known. After
    :meth:`stored`, ``census`` holds their statistics and ``bytes`` is an upper bound on their size.
    ``bucketed`` rows come from a table partitioned by cell. ``occupied`` is populated by :meth:`counted`.
    """

    attributes: tuple[str, ...]
    cell_size: float
    reach: float
    spread: bool
    source: DataFrame | None = None
    cells: DataFrame | None = None
    bytes: float = math.inf
    census: CellStats | None = None
    bucketed: bool = False
    occupied: DataFrame | None = None

    @cached_property
    def rows(self) -> DataFrame:
        return self.cells if self.source is None else _cells(self)

    @property
    def grid(self) -> Grid:
        return Grid(self.cell_size, float(self.reach))

    @property
    def is_small(self) -> bool:
        return self.bytes <= workspace.MAX_BROADCAST_BYTES

    def select(self, *attributes: str) -> GridLayer:
        drop_cols = [name for name in self.attributes if name not in attributes]
        return replace(
            self, cells=self.rows.drop(*drop_cols), attributes=attributes, source=None
        )

    def prefixed(self, prefix: str) -> GridLayer:
        """Prefix the attribute columns so that the layer can be self-joined."""
        renames = {name: prefix + name for name in self.attributes}
        return replace(
            self,
            cells=self.rows.withColumnsRenamed(renames),
            attributes=tuple(renames.values()),
            source=None,
        )

    def with_rows(self, df: DataFrame) -> GridLayer:
        return replace(
            self, cells=df, source=None, bytes=math.inf, census=None, occupied=None
        )

    def without(self, excluded_df: DataFrame) -> GridLayer:
        """Anti-join with ``excluded_df`` on all of its columns. Existing statistics remain valid upper bounds."""
        return replace(
            self,
            cells=self.rows.join(excluded_df, excluded_df.columns, "left_anti"),
            source=None,
        )

    def near(self, other: GridLayer) -> GridLayer:
        """Prune cells that cannot match a materialized layer, without a shuffle.

        If ``other`` is too large to broadcast, a few false positives remain.
        """
        if other.census.has_vast:
            return self
        if not other.is_small:
            return self.among(other)
        other_cells = other.rows.selectExpr("_cell AS _used").union(
            self.rows.sparkSession.range(OVERSIZED_SHEET, OVERSIZED_SHEET + 1)
        )
        join_condition = F.expr(f"if({IS_OVERSIZED}, {OVERSIZED_SHEET}, _cell) = _used")
        return self.with_rows(
            self.rows.join(F.broadcast(other_cells), join_condition, "left_semi")
        )

    def among(self, other: GridLayer) -> GridLayer:
        """Use a Bloom filter to drop most rows that cannot match ``other``, a layer of any size with statistics.

        Oversized, null and empty geometries are always kept. Outside its first grid column or row, a geometry only
        matches geometries that start there, so a parcel spanning several cells inside a zone keeps a single row.
        """
        shift_bits = math.ceil(
            math.log(max(1, other.census.cells / _FILTERED_CELLS), 4)
        )
        square_key = F.expr(square(shift_bits)).alias("_square")
        corner_mask = FIRST_COLUMN | FIRST_ROW
        key_cols = ["_square", "_lacking"]
        build_df = other.rows.select(
            square_key,
            "_flags",
            F.explode(F.lit(list(range(corner_mask + 1)))).alias("_lacking"),
        )
        build_df = build_df.filter("_lacking & _flags = _lacking")
        build_side = workspace.Snapshot(
            build_df,
            min(_KEYS_PER_CELL * other.census.cells, _FILTERED_CELLS),
            other.bytes,
        )
        probe_df = self.rows.select(
            "*", square_key, F.expr(f"{corner_mask} & ~_flags AS _lacking")
        )
        flagged = flag_bloom_matches(probe_df, build_side, key_cols, "_used")
        filtered = flagged.filter(f"_used OR {IS_OVERSIZED} OR NOT {HAS_SHAPE}").drop(
            *key_cols, "_used"
        )
        return replace(self, cells=filtered, source=None)

    def stored(self) -> GridLayer:
        """Materialize the cells for reuse across joins and compute their statistics.

        A small layer is broadcast, so the other side of those joins is not shuffled. Per-cell counts are skipped for
        a large layer: they require a shuffle, which the join performs anyway to detect hot cells.
        """
        if self.census:
            return self
        materialized = workspace.snapshot(self.rows, highest=_SHAPE_LEVEL_SQL)
        layer = replace(self.with_rows(materialized.rows), bytes=materialized.bytes)
        counts = materialized.count, materialized.count
        if materialized.count and layer.is_small:
            cell_counts = layer.gathered().filter(HAS_SHAPE).groupBy("_cell").count()
            counts = cell_counts.selectExpr(
                "count(*)", "coalesce(max(count), 0)"
            ).first()
        return replace(layer, census=CellStats(*counts, materialized.highest))

    def counted(self) -> GridLayer:
        """Compute statistics without materializing the rows. One pass detects skew and finds the ``occupied`` cells.

        A small or bucketed layer already has per-cell statistics and is returned unchanged.
        """
        if (
            self.occupied is not None
            or self.census
            and (self.is_small or self.bucketed)
        ):
            return self
        position_cols = ["_level", "_x", "_y"]
        by_position = self.rows.selectExpr("*", *self.grid.position).groupBy(
            *position_cols
        )
        position_stats = workspace.checkpoint(
            by_position.agg(*self._figures(), F.bit_or("_flags").alias("flags"))
        )
        agg_exprs = (
            "sum(shapes) AS shapes",
            "max(level) AS level",
            "sum(bytes) AS bytes",
        )
        layer = self._with_totals(
            position_stats.groupBy(F.expr(CELL_ID_EXPR)).agg(*map(F.expr, agg_exprs))
        )
        return replace(
            layer,
            occupied=position_stats.filter(
                f"shapes > 0 AND flags & {TOP_LEVEL} > 0"
            ).select(*position_cols),
        )

    def gathered(self) -> DataFrame:
        """Return the rows, coalesced to one partition if the layer is small so that aggregations avoid a shuffle."""
        return self.rows.coalesce(1) if self.is_small else self.rows

    def measured(self) -> GridLayer:
        """Like :meth:`stored`, but for rows already in a table. They are not copied and keep its partitioning."""
        return self._with_totals(self.rows.groupBy("_cell").agg(*self._figures()))

    def _figures(self) -> list[Column]:
        stat_exprs = [
            f"count_if({HAS_SHAPE}) AS shapes",
            f"max({_SHAPE_LEVEL_SQL}) AS level",
            f"sum({workspace.build_row_size_sql(self.rows)}) AS bytes",
        ]
        return [F.expr(expr) for expr in stat_exprs]

    def _with_totals(self, cell_stats: DataFrame) -> GridLayer:
        totals = cell_stats.selectExpr(
            "count(*)", "max(shapes)", "max(level)", "sum(bytes)"
        ).first()
        *counts, total_bytes = (total or 0 for total in totals)
        return replace(
            self.with_rows(self.rows), bytes=total_bytes, census=CellStats(*counts)
        )

    def following(
        self,
        other: GridLayer,
        null_salt_cols: Sequence[str] = (),
        prefilter: bool = False,
        store: bool = True,
    ) -> GridLayer:
        """Return this layer with views of its oversized geometries in the cells occupied by ``other``.

        If ``other`` is small, rows that have not been built yet stay lazy, and each task traverses its own copy of
        that layer's cells. Otherwise the rows are first materialized (or only counted, if ``store`` is false) to
        detect oversized geometries.

        Null and empty geometries are dropped unless ``null_salt_cols`` is given, in which case they are hashed by
        those columns across a sentinel level where they match nothing. With ``prefilter``, rows are pruned against
        the cells of ``other`` using :meth:`among`.
        """
        if self.source is not None and other.is_small:
            return self.with_rows(_cells(self, other, null_salt_cols))
        layer = (
            self
            if self.source is None
            else self.with_rows(_cells(self, None, null_salt_cols))
        )
        layer = layer.among(other) if prefilter else layer
        layer = layer.stored() if store else layer.counted()
        if not layer.census.has_vast:
            return layer
        occupied = (
            descent.occupied_cells(other.rows, other.grid)
            if other.occupied is None
            else other.occupied
        )
        views = descent.expand_to_occupied_cells(
            layer.rows.filter(IS_OVERSIZED), self.grid, layer.census.top_level, occupied
        )
        return replace(
            layer.with_rows(layer.rows.unionByName(views)), spread=True
        ).measured()


def on_grid(
    layer: DataFrame,
    cell_size: float = CELL_SIZE,
    reach: float = 0.0,
    spread: bool = False,
) -> GridLayer:
    """Assign each geometry to the grid cells within distance ``reach`` of it."""
    return GridLayer(
        tuple(name for name in layer.columns if name != "geometry"),
        cell_size,
        reach,
        spread,
        layer,
    )


def _cells(
    grid_layer: GridLayer,
    other: GridLayer | None = None,
    null_salt_cols: Sequence[str] = (),
) -> DataFrame:
    """Build a layer's rows. Oversized geometries get views only in the cells of a small ``other`` layer, if given."""
    layer = grid_layer.source
    attributes = grid_layer.attributes
    cell_size = grid_layer.cell_size
    reach = grid_layer.reach
    spread = grid_layer.spread
    passthrough_cols = [
        *(f"`{name}`" for name in attributes),
        *(f"_{name}" for name in MEASURES),
    ]
    size_sql = f"{float(cell_size)!r}D"
    padding_sql = f"{float(reach)!r}D"

    extent_in_cells = f"(greatest(geometry.xmax - geometry.xmin, geometry.ymax - geometry.ymin) + 2 * {padding_sql}) / {size_sql}"
    occupied = (
        descent.pack_occupied_cells(
            descent.occupied_cells(other.gathered(), other.grid)
        )
        if other
        else F.lit(b"")
    )
    top_level = f"if({extent_in_cells} <= 1, 0, int(ceil(log({GROWTH_FACTOR}, {extent_in_cells}))))"
    has_no_views = "false" if other else f"{top_level} >= {OVERSIZED_LEVEL}"
    shapes = with_splits(
        layer, size_sql, spread, other.census.cells if other else 0, has_no_views
    ).selectExpr(
        *(f"`{name}`" for name in attributes),
        "_share",
        *(f"geometry.{name} AS _{name}" for name in ("wkb", *MEASURES)),
        f"{top_level} AS _top",
        *(
            f"floor((geometry.{axis}min - {padding_sql}) / {size_sql}) AS _{axis}0"
            for axis in "xy"
        ),
        *(
            f"floor((geometry.{axis}max + {padding_sql}) / {size_sql}) AS _{axis}1"
            for axis in "xy"
        ),
    )
    shapes = shapes.withColumn(
        "_occupied", F.when(F.col("_top") >= OVERSIZED_LEVEL, occupied)
    )
    unclipped_patch = (
        "array(struct(_x0, _x1, _y0, _y1, _wkb, 0, (_x1 - _x0 + 1) * (_y1 - _y0 + 1)))"
    )
    multilevel_patches = f"geo_join_patches(_wkb, _share, {size_sql}, {GROWTH_FACTOR}, _top, {padding_sql}, _occupied)"
    salt = f"hash({', '.join(null_salt_cols)})"
    sentinel_patch = (
        f"array(struct({salt}, {salt}, 0, 0, _wkb, {SENTINEL_LEVEL}, 1))"
        if null_salt_cols
        else "NULL"
    )
    patches = shapes.selectExpr(
        *passthrough_cols,
        "_top",
        f"""inline(CASE WHEN _top = 0 THEN CAST({unclipped_patch} AS {_PATCHES_TYPE}) WHEN _top > 0 THEN {multilevel_patches}
            ELSE CAST({sentinel_patch} AS {_PATCHES_TYPE}) END) AS (_x0, _x1, _y0, _y1, _view, _level, _cells)""",
    )
    flags = (
        f"{grid_layer.grid.corner_flags} + if(_level < _top, 0, {TOP_LEVEL}) AS _flags"
    )
    return expand_patches(patches).selectExpr(
        *passthrough_cols, "_view AS _wkb", "_cells", f"{CELL_ID_EXPR} AS _cell", flags
    )


def grid_large_shapes(
    layer: DataFrame, cell_size: float = CELL_SIZE, reach: float = 0.0
) -> GridLayer:
    """Index a layer where one geometry may cover much of the territory, distributing its cells across tasks."""
    return on_grid(layer, cell_size, reach, spread=True)


def coarse(layer: DataFrame) -> GridLayer:
    """Like :func:`grid_large_shapes`, but with coarser cells for joining to another layer of large geometries."""
    return grid_large_shapes(layer, COARSE_CELL_SIZE)


def cell_shape_sql(qualifier: str = "") -> str:
    """Build SQL for the geometry struct of a grid layer row. ``qualifier`` is the row's alias, including the dot."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {qualifier}_{name}" for name in ("wkb", *MEASURES))
        + ")"
    )


def cell_sheet_id() -> Column:
    """Return the ID of a grid layer row's sheet (256 by 256 cells), or ``OVERSIZED_SHEET`` if it is oversized."""
    return F.expr(f"if({IS_OVERSIZED}, {OVERSIZED_SHEET}, {square(8)}) AS sheet")


def with_splits(
    layer: DataFrame,
    cell_size: str,
    spread: bool,
    max_cells: float = math.inf,
    skip_condition: str = "false",
) -> DataFrame:
    """Add ``_share``, a split ID that tells a task which of a geometry's cells to compute (1 means all of them).

    With ``spread``, a geometry with a large extent or a long boundary is replicated into 2, 4, 8, ... splits, and
    all rows are repartitioned evenly. ``max_cells`` is an approximate upper bound on the cells to compute per geometry.
    ``cell_size`` is a SQL expression, and ``skip_condition`` is a SQL predicate for geometries with no work to split.
    """
    if not spread:
        return layer.selectExpr("*", "1L AS _share")
    width, height = (
        f"(geometry.{axis}max - geometry.{axis}min) / {cell_size}" for axis in "xy"
    )
    wkb_bytes = "length(geometry.wkb)"
    boundary_splits = (
        f"least({wkb_bytes} / {_BYTES_PER_SPLIT}, greatest({width}, {height}))"
    )
    extent_splits = f"least({width} * {height} / {_CELLS_PER_SPLIT}, double('{max_cells / _CELLS_PER_SPLIT:.0f}'))"
    target_splits = (
        f"if({skip_condition}, 1, greatest({extent_splits}, {boundary_splits}))"
    )
    num_splits = f"shiftleft(1L, int(log2(greatest(1, least({target_splits}, {_MAX_REPLICATED_BYTES} / {wkb_bytes})))))"
    replicated = layer.selectExpr(
        "*", f"explode(sequence({num_splits}, 2 * {num_splits} - 1)) AS _share"
    )
    return workspace.repartition_evenly(replicated)


def expand_patches(patches: DataFrame) -> DataFrame:
    """Explode the ranges ``_x0`` to ``_x1`` and ``_y0`` to ``_y1`` into one row per cell ``(_x, _y)``."""
    exploded_x = patches.selectExpr("*", "explode(sequence(_x0, _x1)) AS _x")
    return exploded_x.selectExpr("*", "explode(sequence(_y0, _y1)) AS _y")
