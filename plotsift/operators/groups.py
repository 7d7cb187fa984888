"""Spatial operations within one layer: shape pairs and connected components of touching shapes.

Geometry operations run once per distinct point set. Without this deduplication, a shape that occurs a million
times would be paired with each of its own duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotsift.functions import geometry as geo
from plotsift.operators.bloom import flag_bloom_matches
from plotsift.operators.graph import spatial_block_id, connected_components
from plotsift.operators.grid import GridLayer, coarse, on_grid
from plotsift.operators.joins import LEFT, overlay, relate_join
from plotsift.operators.layers import split_polygons, with_shape_key
from plotsift.workspace import checkpoint, snapshot


def snapshot_with_shape_key(layer: DataFrame) -> DataFrame:
    """Add ``shape_key`` and checkpoint the layer so that downstream steps do not recompute it."""
    return checkpoint(with_shape_key(layer))


def distinct_shapes(keyed_df: DataFrame, *attributes: str) -> DataFrame:
    """Deduplicate by ``shape_key``, which must determine the ``attributes``. The input is read more than once."""
    unique_df, possible_duplicates = split_by_uniqueness(
        keyed_df.select("shape_key", *attributes, "geometry")
    )
    return unique_df.union(possible_duplicates.dropDuplicates(["shape_key"]))


def split_by_uniqueness(keyed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into rows with a guaranteed unique ``shape_key`` and possible duplicates. Only the keys are shuffled."""
    duplicate_keys = snapshot(
        keyed_df.groupBy("shape_key").count().filter("count > 1").select("shape_key")
    )
    if not duplicate_keys.count:
        return keyed_df, keyed_df.limit(0)
    flagged = flag_bloom_matches(keyed_df, duplicate_keys, ["shape_key"], "_suspect")
    return flagged.filter("NOT _suspect").drop("_suspect"), flagged.filter(
        "_suspect"
    ).drop("_suspect")


def self_overlay(cells: GridLayer, above: float | None = None) -> DataFrame:
    """Intersect a stored layer's distinct shapes pairwise, as ``shape_key``, ``other_shape_key``, ``geometry``."""
    # Prefixing both sides makes their plans match, so Spark shuffles the cells once and reuses the exchange.
    pairs = overlay(cells.prefixed("own_"), cells.prefixed("other_"), above).filter(
        "own_shape_key < other_shape_key"
    )
    return pairs.withColumnRenamed("own_shape_key", "shape_key")


def aggregate_duplicates(layer: DataFrame, **aggregates: Column) -> DataFrame:
    """Group identically encoded shapes, returning the row count as ``copies`` along with any other aggregates."""
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return layer.groupBy("geometry").agg(F.count("*").alias("copies"), *agg_exprs)


def distinct_outlines(layer: DataFrame) -> DataFrame:
    """Return the distinct shapes with their ``outline`` key from :func:`with_outline_key`."""
    return with_outline_key(layer.select("geometry").distinct())


def with_outline_key(layer: DataFrame) -> DataFrame:
    return layer.withColumn("outline", geo.wkb_hash())


def drop_near_duplicates(
    keyed_df: DataFrame, labels: Sequence[str], existing_df: DataFrame
) -> DataFrame:
    """Deduplicate computed shapes per ``labels`` within rounding tolerance, dropping any already in ``existing_df``.

    Clipping the same area along different edges changes the last digits of its coordinates. Labels are compared
    null-safely. The input must be unique by labels and ``shape_key``, and is read twice.
    """

    def bucket_sql(axis: str, offset: float = 0.0) -> str:
        return f"floor(geometry.{axis}min + 1 / pi() + {offset!r}D)"

    candidates = keyed_df.select(*labels, "geometry", "shape_key").union(
        existing_df.selectExpr(*labels, "geometry", "X''")
    )
    for axis in "xy":
        buckets = f"sequence({bucket_sql(axis, -geo.ROUNDING_TOLERANCE)}, {bucket_sql(axis, geo.ROUNDING_TOLERANCE)})"
        candidates = candidates.withColumn(axis, F.explode(F.expr(buckets)))
    candidates = candidates.select(F.struct("*").alias("rival"))
    conditions = [
        *(f"rival.{axis} = {bucket_sql(axis)}" for axis in "xy"),
        *(f"rival.{label} <=> {label}" for label in labels),
        "rival.shape_key < shape_key",
        *(
            f"abs(rival.geometry.{bound} - geometry.{bound}) <= {geo.ROUNDING_TOLERANCE!r}D"
            for bound in geo.BOUNDS
        ),
    ]
    within_tolerance = (
        geo.deviation("geometry", "rival.geometry") <= geo.ROUNDING_TOLERANCE
    )
    return keyed_df.join(
        candidates.hint("merge"),
        F.expr(" AND ".join(conditions)) & within_tolerance,
        "left_anti",
    )


def with_self_pairs(shapes: DataFrame) -> DataFrame:
    """Pair each distinct shape with itself to represent the pairs among its duplicates."""
    return shapes.withColumn("other_shape_key", F.col("shape_key"))


def expand_to_feature_pairs(
    shape_pairs: DataFrame, keyed_df: DataFrame, id_column: str
) -> DataFrame:
    """Expand unordered ``shape_key``, ``other_shape_key`` pairs into pairs of the features with those shapes.

    The ``feature`` struct holds the attributes of the feature with the smaller id, and ``other`` those of its match.
    """
    attributes = [
        id_column,
        *(
            name
            for name in keyed_df.columns
            if name not in (id_column, "shape_key", "geometry")
        ),
    ]
    features = keyed_df.select("shape_key", F.struct(*attributes).alias("_a"))
    pairs = shape_pairs.join(features, "shape_key").join(
        features.toDF("other_shape_key", "_b"), "other_shape_key"
    )
    unique_pairs = pairs.filter(
        f"shape_key != other_shape_key OR _a.{id_column} < _b.{id_column}"
    )
    ordered = unique_pairs.withColumns(
        {"feature": F.least("_a", "_b"), "other": F.greatest("_a", "_b")}
    )
    return ordered.drop("_a", "_b", "shape_key", "other_shape_key")


def group_touching(
    layer: DataFrame,
    at_points: bool,
    within: Sequence[str] = (),
    grid: Callable[[DataFrame], GridLayer] = on_grid,
) -> DataFrame:
    """Add ``component``, the connected component id of adjacent polygons with equal ``within`` values.

    Polygons are adjacent if they overlap or share an edge segment. With ``at_points``, any shared point also counts.
    """
    keyed_df = with_shape_key(layer)
    if within:
        keyed_df = keyed_df.withColumn(
            "shape_key", F.unhex(F.sha2(F.to_json(F.struct(*within, "shape_key")), 256))
        )
    keyed_df = checkpoint(keyed_df)
    cells = grid(distinct_shapes(keyed_df, *within)).stored()
    conditions = [
        "shape_key < other_shape_key",
        *(f"{name} <=> other_{name}" for name in within),
    ]
    pairs = relate_join(cells, cells.prefixed("other_")).filter(
        " AND ".join(conditions)
    )
    if not at_points:
        pairs = pairs.filter("interiors_meet OR share_edge")
    edges = pairs.select(
        F.col("shape_key").alias("a"),
        F.col("other_shape_key").alias("b"),
        spatial_block_id(LEFT),
    )
    labelled = keyed_df.join(
        connected_components(edges).withColumnRenamed("node", "shape_key"),
        "shape_key",
        "left",
    )
    return labelled.select(
        *layer.columns, F.coalesce("component", "shape_key").alias("component")
    )


def merge_components(grouped: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Union each ``component``. Pre-aggregates by block, so the final step only merges partial unions."""
    blocks = grouped.groupBy(*keys, "component", spatial_block_id()).agg(
        geo.union_agg("geometry").alias("geometry")
    )
    return split_polygons(
        blocks.groupBy(*keys, "component").agg(
            geo.union_agg("geometry").alias("geometry")
        )
    )


def dissolve(layer: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Union the shapes per key and return one row per polygon. Areas that touch only at points stay separate."""
    grouped = group_touching(
        split_polygons(layer.select(*keys, "geometry")),
        at_points=False,
        within=keys,
        grid=coarse,
    )
    return merge_components(grouped, keys).drop("component")
