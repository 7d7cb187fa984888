"""Stratified sampling with an exact sample size per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_BITS = 14


def sample_one_in(
    df: DataFrame, key: str, row_id: str, one_in: int, seed: int
) -> DataFrame:
    """Sample ``ceil(n / one_in)`` of the ``n`` rows for each key, and add ``n`` as ``group_size``.

    Rows are ordered by a seeded hash of their unique id, so the sample is independent of partitioning. Row counts
    per hash range determine which ranges are needed, and only those are ranked, each in its own window partition.
    """
    row_hash = F.xxhash64(F.lit(seed), row_id)
    bucket = F.shiftright(row_hash, 64 - _BUCKET_BITS).alias("bucket")
    bucketed = df.withColumns({"_draw": row_hash, "_range": F.struct(key, bucket)})
    window = Window.partitionBy(f"_range.{key}")
    group_size = F.sum("count").over(window)
    preceding_count = F.sum("count").over(window.orderBy("_range.bucket")) - F.col(
        "count"
    )
    quotas = (
        bucketed.groupBy("_range")
        .count()
        .select(
            "_range",
            group_size.alias("group_size"),
            (F.ceil(group_size / one_in) - preceding_count).alias("_quota"),
        )
    )
    rank = F.row_number().over(Window.partitionBy("_range").orderBy("_draw", row_id))
    ranked = bucketed.join(quotas.filter("_quota > 0"), "_range").withColumn(
        "_rank", rank
    )
    return ranked.filter("_rank <= _quota").select(*df.columns, "group_size")
