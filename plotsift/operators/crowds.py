"""Skew handling for joins in hot cells, where comparing every pair in a single task would take quadratic time.

Each hot cell is subdivided by its own quadtree. Every iteration splits a *quad* at the median of its geometries, so
the tree adapts to any density. A geometry is replicated to every child that its bounding box overlaps, and its flags
are updated so that each pair is still emitted exactly once. A split is skipped if it prunes too few pairs, as with
heavily overlapping geometries. Quads that remain large are salted into buckets, and each pair of left and right
buckets forms a *tile* that can be processed by a separate task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotsift.operators.cells import FIRST_COLUMN, FIRST_ROW, HAS_SHAPE
from plotsift.operators.grid import GridLayer
from plotsift.operators.rows import union_all
from plotsift.workspace import Snapshot, checkpoint, snapshot, get_parallelism

# If one side of a cell has at most this many rows, the pair count is only linear in the other side's row count.
HOT_CELL_ROWS = 400
# Size limits for a single R-tree.
BUNDLE_ROWS, BUNDLE_BYTES = 16_384, 8 << 20

_TILE_ROWS = 128
_PAIRS_PER_TASK = 50_000
_MAX_TASKS = 20_000
# Maximum fraction of a quad's candidate pairs that may remain after a split. A perfect split leaves half.
_MAX_SPLIT_COST_RATIO = 0.75
_TILE_KEYS = ("_quad", "_l_run", "_r_run")
_SIDE_FILTERS = {"l": "_left", "r": "NOT _left"}


def find_hot_cells(*layers: GridLayer) -> Snapshot | None:
    """Return one row per hot cell and layer, or None if there are none. Layers without statistics are skipped."""
    candidate_dfs = [
        layer.rows
        for layer in layers
        if layer.census and layer.census.fullest_cell > HOT_CELL_ROWS
    ]
    if not candidate_dfs:
        return None
    counts = union_all(
        df.filter(HAS_SHAPE).groupBy("_cell").count() for df in candidate_dfs
    )
    hot_cells = snapshot(counts.filter(F.col("count") > HOT_CELL_ROWS).select("_cell"))
    return hot_cells if hot_cells.count else None


def join_hot_cells(
    left: GridLayer, right: GridLayer, condition: Column, outer: bool = False
) -> DataFrame:
    """Return the row pairs that satisfy ``condition`` as structs ``l`` and ``r``.

    With ``outer``, also emit every left row with a null ``r``.
    """
    combined_df = _union_sides(left, right).rows
    leaves, num_pairs = split_skewed_quads(combined_df, HOT_CELL_ROWS)
    num_partitions = max(
        get_parallelism(combined_df.sparkSession),
        min(int(num_pairs / _PAIRS_PER_TASK), _MAX_TASKS),
    )
    bucket_counts = {
        side: f"if(_{side}_rows > {HOT_CELL_ROWS}, ceil(_{side}_rows / {_TILE_ROWS}), 1)"
        for side in _SIDE_FILTERS
    }
    tiles = _replicate_to_tiles(leaves, bucket_counts)

    def partition_side(side: str) -> DataFrame:
        side_df = tiles.filter(_SIDE_FILTERS[side]).select(
            *_TILE_KEYS, F.col(side).withField("_flags", F.col("_flags")).alias(side)
        )
        return side_df.repartition(num_partitions, *_TILE_KEYS)

    matched = (
        partition_side("l")
        .join(partition_side("r").hint("merge"), list(_TILE_KEYS))
        .filter(condition)
        .select("l", "r")
    )
    return (
        matched.union(combined_df.filter("_left").select("l", "r"))
        if outer
        else matched
    )


def flag_hits_in_hot_cells(
    left: GridLayer, right: GridLayer, max_distance: float
) -> DataFrame:
    """Return each left row as struct ``l``, with ``_hit`` set if any right geometry is within ``max_distance``.

    Pairs are never materialized. Each tile indexes its right geometries in an R-tree, and each left probe stops at
    its first match. Buckets can therefore be a hundred times larger than in a join, and few rows are shuffled more
    than once.
    """
    combined = _union_sides(left, right.with_rows(right.select().rows.distinct()))
    leaves, _ = split_skewed_quads(combined.rows, BUNDLE_ROWS)
    bucket_counts = {
        side: f"ceil(greatest(_{side}_rows / {BUNDLE_ROWS}, _{side}_bytes / {BUNDLE_BYTES}))"
        for side in _SIDE_FILTERS
    }
    entries = _replicate_to_tiles(leaves, bucket_counts).selectExpr(
        *_TILE_KEYS, "_left", "struct(_row, _flags, nvl(l._wkb, r._wkb)) AS _entry"
    )
    num_partitions = max(
        get_parallelism(entries.sparkSession),
        min(combined.count // BUNDLE_ROWS, _MAX_TASKS),
    )
    agg_exprs = (
        F.expr(f"collect_list(_entry) FILTER (WHERE {side_filter}) AS {side}")
        for side, side_filter in _SIDE_FILTERS.items()
    )
    tiles = (
        entries.repartition(num_partitions, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .agg(*agg_exprs)
    )
    hits = tiles.selectExpr(
        f"explode(geo_first_hits(l, r, {float(max_distance)!r}D)) AS _row",
        "true AS _hit",
    )
    flagged = combined.rows.filter("_left").join(
        snapshot(hits.distinct()).lookup, "_row", "left"
    )
    return flagged.selectExpr("l", "_hit IS NOT NULL AS _hit")


def split_skewed_quads(df: DataFrame, max_rows: int) -> tuple[DataFrame, float]:
    """Split quads until one side has at most ``max_rows`` rows or no split helps. Drop quads with an empty side.

    Returns the rows with their leaf quad and its size statistics, and the total number of candidate pairs.
    """
    stat_exprs = [
        *(
            f"count_if({side_filter}) AS _{side}_rows"
            for side, side_filter in _SIDE_FILTERS.items()
        ),
        *(f"sum(length({side}._wkb)) AS _{side}_bytes" for side in _SIDE_FILTERS),
        *(
            f"percentile_approx(_{axis}0 / 2 + _{axis}1 / 2, 0.5, 100) AS _{axis}_cut"
            for axis in "xy"
        ),
    ]
    leaves, num_pairs = [], 0.0
    while True:
        quads = (
            df.groupBy("_quad")
            .agg(*map(F.expr, stat_exprs))
            .filter("least(_l_rows, _r_rows) > 0")
        )
        quad_stats = snapshot(
            quads.selectExpr("*", f"least(_l_rows, _r_rows) > {max_rows} AS _full"),
            count_if="_full",
        )
        with_stats = df.join(quad_stats.lookup, "_quad")
        splits = (
            snapshot(_find_quad_splits(with_stats.filter("_full")))
            if quad_stats.count
            else None
        )
        leaf_stats = (
            quad_stats.rows.join(splits.lookup, "_quad", "left_anti")
            if splits
            else quad_stats.rows
        )
        num_pairs += (
            leaf_stats.selectExpr("sum(double(_l_rows) * _r_rows)").first()[0] or 0
        )
        if not splits or not splits.count:
            return union_all([*leaves, with_stats]), num_pairs
        leaves.append(with_stats.join(splits.lookup, "_quad", "left_anti"))
        split_df = _split_along_axis(
            _split_along_axis(df.join(splits.lookup, "_quad"), "x", FIRST_COLUMN),
            "y",
            FIRST_ROW,
        )
        df = checkpoint(
            split_df.withColumn(
                "_quad", F.xxhash64("_quad", "_x_half", "_y_half")
            ).select(df.columns)
        )


def _union_sides(left: GridLayer, right: GridLayer) -> Snapshot:
    """Union both sides as struct ``l`` or ``r``, with bounding boxes and row IDs that are stable across task retries."""

    def project_side(layer: GridLayer, side: str) -> DataFrame:
        bbox_exprs = (
            f"{layer.grid.bound(axis, bound)} AS _{axis}{i}"
            for axis in "xy"
            for i, bound in enumerate(("min", "max"))
        )
        row_struct = f"struct(*) AS {side}"
        return layer.rows.selectExpr(
            "_cell AS _quad",
            "_flags",
            f"{side == 'l'} AS _left",
            *bbox_exprs,
            row_struct,
        )

    combined_df = union_all([project_side(left, "l"), project_side(right, "r")])
    return snapshot(combined_df.withColumn("_row", F.monotonically_increasing_id()))


def _find_quad_splits(df: DataFrame) -> DataFrame:
    """Return the quads worth splitting, with split points ``_x_cut`` and ``_y_cut``. One of the two may be null."""

    def pair_count_sql(predicate: str) -> str:
        return " * ".join(
            f"double(count_if({side_filter} AND {predicate}))"
            for side_filter in _SIDE_FILTERS.values()
        )

    def split_point(axis: str) -> Column:
        remaining_pairs = f"{pair_count_sql(f'_{axis}0 < _{axis}_cut')} + {pair_count_sql(f'_{axis}1 >= _{axis}_cut')}"
        return F.expr(
            f"if({remaining_pairs} <= {_MAX_SPLIT_COST_RATIO} * {pair_count_sql('true')}, min(_{axis}_cut), NULL) AS _{axis}_cut"
        )

    return (
        df.groupBy("_quad")
        .agg(*map(split_point, "xy"))
        .filter("coalesce(_x_cut, _y_cut) IS NOT NULL")
    )


def _split_along_axis(df: DataFrame, axis: str, flag: int) -> DataFrame:
    """Emit each row once per half it overlaps, clearing ``flag`` in the upper half if it starts in the lower."""
    first_half, last_half = (
        f"coalesce(int(_{axis}{bound} >= _{axis}_cut), 0)" for bound in "01"
    )
    halves = df.withColumn(
        f"_{axis}_half", F.expr(f"explode(sequence({first_half}, {last_half}))")
    )
    return halves.withColumn(
        "_flags", F.expr(f"if(_{axis}_half > {first_half}, _flags & ~{flag}, _flags)")
    )


def _replicate_to_tiles(leaves: DataFrame, bucket_counts: dict[str, str]) -> DataFrame:
    """Hash each row into one of its side's salt buckets and replicate it for every bucket of the other side."""
    num_buckets, num_other_buckets = (
        f"if(_left, {bucket_counts[a]}, {bucket_counts[b]})" for a, b in ("lr", "rl")
    )
    salted = leaves.selectExpr("*", f"pmod(xxhash64(_row), {num_buckets}) AS _own")
    replicated = salted.selectExpr(
        "*", f"explode(sequence(0, {num_other_buckets} - 1)) AS _turn"
    )
    return replicated.selectExpr(
        "*", "if(_left, _own, _turn) AS _l_run", "if(_left, _turn, _own) AS _r_run"
    )
