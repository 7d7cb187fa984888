"""Deduplication, lookup and audit helpers. All aggregate before shuffling, so they tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plotsift.workspace import checkpoint

_SALT_BUCKETS = 256
# monotonically_increasing_id() stores the row offset in this many low bits and the partition id in the upper bits.
_ROW_OFFSET_BITS = 33


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by`` with nulls first."""
    return _select_one_per_key(df, keys, order_by, F.min, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return _select_one_per_key(df, keys, order_by, F.max, F.max_by)


def _select_one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_fn, agg_by_fn
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    row = F.struct(*value_cols)
    # When the value columns are also the sort key, avoid shuffling them twice.
    row_agg = (
        agg_fn(row)
        if list(order_by) == value_cols
        else agg_by_fn(row, F.struct(*order_by))
    )
    selected = df.groupBy(*keys).agg(row_agg.alias("_row"))
    return selected.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | Column, how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to an aggregate with one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. Spark would
    reuse the aggregate's existing partitioning, so it is rebalanced first.
    """
    return df.join(lookup.hint("rebalance"), on, how)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], row_id: str, **totals: tuple[str, str]
) -> DataFrame:
    """Add group aggregates to each row, such as ``size=("sum", "1")``. Also supports ``min`` and ``max``.

    A window over the key would process a large group in a single task. Instead, each group is salted with a hash of
    ``row_id``; the window runs only over the partial aggregates, which are joined back on key and salt. ``df`` is
    read twice, so checkpoint it if it is expensive to compute.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(row_id), F.lit(_SALT_BUCKETS)))
    partial_totals = salted.groupBy(*keys, "_salt").agg(
        *(F.expr(f"{func}({expr}) AS {name}") for name, (func, expr) in totals.items())
    )
    window = Window.partitionBy(*keys)
    group_totals = partial_totals.select(
        F.struct(*keys, "_salt").alias("_split"),
        *(
            F.expr(f"{func}({name})").over(window).alias(name)
            for name, (func, _) in totals.items()
        ),
    )
    return (
        salted.withColumn("_split", F.struct(*keys, "_salt"))
        .join(group_totals, "_split")
        .drop("_split", "_salt")
    )


def filter_new_keys(
    df: DataFrame, existing: DataFrame, keys: Sequence[str], nulls_distinct: bool = True
) -> DataFrame:
    """Return rows whose key is not in ``existing``. With ``nulls_distinct``, keys containing a null never match."""
    eq_op = "=" if nulls_distinct else "<=>"
    same_key = F.expr(
        " AND ".join(f"offered.`{key}` {eq_op} stored.`{key}`" for key in keys)
    )
    return join_lookup(
        df.alias("offered"),
        existing.select(*keys).distinct().alias("stored"),
        same_key,
        "left_anti",
    )


def filter_newer_rows(
    df: DataFrame, existing: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return rows that have a new key or sort after the existing row with the same key."""
    versions = existing.select(
        F.col(key).alias("_key"), F.struct(*order_by).alias("_version")
    )
    return df.join(
        versions,
        (F.col(key) == F.col("_key")) & (F.struct(*order_by) <= F.col("_version")),
        "left_anti",
    )


def find_orphan_rows(
    child: DataFrame, column: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return child rows whose foreign key has no matching parent. Null foreign keys are ignored."""
    return child.filter(F.col(column).isNotNull()).join(
        parent.select(F.col(key).alias(column)), column, "left_anti"
    )


def partition_sizes(df: DataFrame, *by: str) -> DataFrame:
    """Return the row ``count`` of a checkpointed DataFrame, grouped by ``_partition`` and the ``by`` columns."""
    return (
        df.withColumn("_partition", F.spark_partition_id().cast("long"))
        .groupBy("_partition", *by)
        .count()
    )


def assign_row_ids(
    df: DataFrame, existing: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    """Add a consecutive ``id`` that continues from the highest existing id, without shuffling the rows.

    Each id is the row's offset within its partition plus the prefix sum of the partition sizes. The input is
    checkpointed first, so task retries produce the same ids. If it is already checkpointed, pass its
    :func:`partition_sizes` as ``sizes``.
    """
    if sizes is None:
        df = checkpoint(df)
        sizes = partition_sizes(df)
    indexed = df.withColumn("_place", F.monotonically_increasing_id())
    indexed = indexed.withColumn("_partition", F.shiftright("_place", _ROW_OFFSET_BITS))
    max_id = existing.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    # There is one row per partition, which bounds both the window and the broadcast.
    preceding_count = F.sum("count").over(
        Window.partitionBy(F.lit(0)).orderBy("_partition")
    ) - F.col("count")
    offsets = sizes.coalesce(1).select("_partition", preceding_count.alias("_base"))
    row_id = max_id + 1 + F.col("_base") + F.col("_place") % (1 << _ROW_OFFSET_BITS)
    return indexed.join(F.broadcast(offsets), "_partition").select(
        row_id.alias("id"), *df.columns
    )


def stamp_audit(
    df: DataFrame, user_id: str, created_at: datetime | None = None
) -> DataFrame:
    """Add the audit columns ``created_by`` and ``created_at`` (local time, defaulting to the time of this call)."""
    timestamp = F.lit((created_at or datetime.now()).isoformat()).cast("timestamp_ntz")
    return df.withColumns({"created_by": F.lit(user_id), "created_at": timestamp})
