"""Skew-resistant joins and running totals for data in which a hot key accounts for a large fraction of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotsift import workspace
from plotsift.workspace import Snapshot, checkpoint, snapshot

HOT_KEY_ROWS = 250_000


def find_hot_keys(df: DataFrame, keys: Sequence[str], rows_per_salt: int) -> Snapshot:
    """Return the keys with more than ``rows_per_salt`` rows and the number of ``salts`` each one needs."""
    num_salts = F.ceil(F.count("*") / rows_per_salt).cast("int")
    return snapshot(df.groupBy(*keys).agg(num_salts.alias("salts")).filter("salts > 1"))


def with_salt_counts(df: DataFrame, hot_keys: Snapshot) -> DataFrame:
    """Add ``salts``, the number of salts for each row's key, which is 1 unless it is a hot key."""
    join_keys = hot_keys.rows.drop("salts").columns
    return df.join(hot_keys.lookup, join_keys, "left").withColumn(
        "salts", F.expr("coalesce(salts, 1)")
    )


def salt_rows(df: DataFrame, hot_keys: Snapshot, spread_by: str) -> DataFrame:
    """Add ``salts`` and a ``salt`` in ``[0, salts)`` derived from a hash of the ``spread_by`` column."""
    return with_salt_counts(df, hot_keys).withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), "salts").cast("int")
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Left join a lookup table with one row per key, broadcasting it if it is small and salting hot keys otherwise."""
    lookup_snapshot = snapshot(lookup_df)
    if lookup_snapshot.bytes <= workspace.MAX_BROADCAST_BYTES:
        return df.join(lookup_snapshot.lookup, join_key, "left")
    hot_keys = find_hot_keys(df, [join_key], hot_key_rows)
    replicated = with_salt_counts(lookup_snapshot.rows, hot_keys).withColumn(
        "salt", F.expr("explode(sequence(0, salts - 1))")
    )
    # Null keys never match, so their rows can go to any partition.
    salt = F.when(F.col(join_key).isNull(), F.hash(spread_by)).otherwise(F.col("salt"))
    salted = salt_rows(df, hot_keys, spread_by).withColumn("salt", salt)
    return salted.join(replicated.drop("salts"), [join_key, "salt"], "left").drop(
        "salt", "salts"
    )


def with_row_numbers(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add ``place``, a zero-based row number within each non-null ``key``. Intended for a few keys with very many rows.

    Rows are range-partitioned and sorted locally, and the window runs only over per-partition counts. Rows with equal
    sort keys can also span partitions.
    """
    with_source = df.withColumn("_source", F.spark_partition_id())
    sorted_df = with_source.repartitionByRange(
        key, *order_by, "_source"
    ).sortWithinPartitions(key, *order_by)
    indexed = checkpoint(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy(key, "_range").agg(
        F.count("*").alias("_rows"), F.max("_at").alias("_last")
    )
    last_row_number = F.sum("_rows").over(Window.partitionBy(key).orderBy("_range")) - 1
    offsets = snapshot(
        partition_stats.select(
            key, "_range", (last_row_number - F.col("_last")).alias("_shift")
        )
    )
    return indexed.join(offsets.lookup, [key, "_range"]).select(
        *df.columns, F.expr("_at + _shift AS place")
    )


def with_running_totals(df: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Add ``before``, the exclusive running total of ``size`` within each ``group``.

    Each group is ordered by the 64-bit hash ``draw``. A group of n rows is split into sqrt(n) buckets by hash range,
    so neither the window across buckets nor the window within a bucket puts more than about sqrt(n) rows in one task.
    If duplicate hashes push a bucket more than ``hot_key_rows`` over that size, it is split recursively and its rows
    are ordered arbitrarily.
    """
    bucket_counts = snapshot(
        df.groupBy("group").agg(F.expr("ceil(sqrt(count(*))) AS ranges"))
    )
    bucketed = df.join(bucket_counts.lookup, "group").withColumn(
        "range", F.expr("((draw >> 32) * ranges) >> 32")
    )

    def sum_preceding(*keys: str, order_by: str):
        window = (
            Window.partitionBy(*keys)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - F.col("size")

    is_skewed = (F.count("*") > F.max("ranges") + hot_key_rows).alias("overfilled")
    totals = bucketed.groupBy("group", "range").agg(
        F.sum("size").alias("size"), is_skewed
    )
    offsets = snapshot(
        totals.withColumn("before", sum_preceding("group", order_by="range")).drop(
            "size"
        ),
        count_if="overfilled",
    )
    with_offsets = bucketed.join(offsets.lookup, ["group", "range"])
    running_total = F.col("before") + sum_preceding("group", "range", order_by="draw")
    unskewed_totals = with_offsets.filter("NOT overfilled").select(
        *df.columns, running_total.alias("before")
    )
    if not offsets.count:
        return unskewed_totals

    # Duplicate rows differ only by position, so hash that. Checkpoint the hashes so task retries see the same values.
    rehashed = with_offsets.filter("overfilled").select(
        F.struct(*df.columns).alias("row"),
        F.col("before").alias("start"),
        F.struct("group", "range").alias("group"),
        F.xxhash64(F.monotonically_increasing_id()).alias("draw"),
        "size",
    )
    skewed_totals = with_running_totals(checkpoint(rehashed), hot_key_rows)
    return unskewed_totals.union(skewed_totals.selectExpr("row.*", "start + before"))
