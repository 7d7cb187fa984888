"""Utilities for checkpointing intermediate data, sizing partitions and running Spark actions concurrently."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

T = TypeVar("T")
R = TypeVar("R")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 32 << 20
_SMALL_TASK_BYTES = 32 << 20
_SORT_TASK_BYTES = 64 << 20
_UNKNOWN_SIZE = 1 << 60


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="plotsift-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a reliable checkpoint that survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@dataclass(frozen=True)
class Snapshot:
    """A checkpointed DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    count: int
    bytes: float
    highest: int = 0

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame to use in joins, with a broadcast hint if it fits within ``MAX_BROADCAST_BYTES``."""
        return (
            F.broadcast(self.rows) if self.bytes <= MAX_BROADCAST_BYTES else self.rows
        )


def snapshot(
    rows: DataFrame, count_if: str = "true", highest: str = "0", size: str | None = None
) -> Snapshot:
    """Checkpoint the DataFrame and collect metrics in the same pass.

    The metrics are the size in bytes, the number of rows matching ``count_if`` and the maximum of the integer
    expression ``highest``. ``size`` is a SQL expression for the bytes per row, for schemas that
    :func:`build_row_size_sql` cannot measure.
    """
    size = size or build_row_size_sql(rows)
    metric_exprs = [
        f"count_if({count_if})",
        f"coalesce(sum({size}), 0D)",
        f"coalesce(max({highest}), 0L)",
    ]
    observed_df = rows.observe("snapshot", *map(F.expr, metric_exprs))
    checkpointed_df = checkpoint(observed_df)
    # Avoid Observation: in Spark 4.1 using one makes the session unserializable, which breaks MLlib models.
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("snapshot")
    return Snapshot(
        checkpointed_df, metrics.getLong(0), metrics.getDouble(1), metrics.getLong(2)
    )


def build_row_size_sql(rows: DataFrame) -> str:
    """Build a SQL expression that estimates a row's in-memory size in bytes."""
    return " + ".join(
        _build_value_size_sql(f"`{field.name}`", field.dataType)
        for field in rows.schema
    )


def _build_value_size_sql(value: str, kind: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes.

    Arrays and maps are not measured. Their size is treated as infinite, so they never count as small.
    """
    if isinstance(kind, StructType):
        return " + ".join(
            _build_value_size_sql(f"{value}.`{field.name}`", field.dataType)
            for field in kind
        )
    if isinstance(kind, (BinaryType, StringType)):
        return f"16D + coalesce(octet_length({value}), 0)"
    return "8D" if isinstance(kind, AtomicType) else "double('inf')"


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for small but compute-heavy data that AQE would coalesce into a few tasks."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_sort_partition_count(spark: SparkSession, size: float) -> int:
    """Return the partition count to sort ``size`` bytes without spilling, as a multiple of the core count."""
    if math.isinf(size):
        return get_parallelism(spark)
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(size / _SORT_TASK_BYTES / cores))


def estimate_input_bytes(rows: DataFrame) -> int | None:
    """Estimate the total size of the DataFrame's inputs from plan statistics, or return None if it is unknown."""
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    size = sum(
        int(str(scans.apply(index).stats().sizeInBytes()))
        for index in range(scans.size())
    )
    return size if size < _UNKNOWN_SIZE else None


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Shuffle into evenly sized partitions. Input too small to fill the cluster gets one partition per core."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size = estimate_input_bytes(rows)
    return (
        rows.hint("rebalance")
        if size is None or size > cores * _SMALL_TASK_BYTES
        else rows.repartition(cores)
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run a Spark action on each item concurrently, waiting for all to finish before returning or raising."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], R]) -> list[R]:
    """Run several Spark actions concurrently and return their results in order. See :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)
