"""Helpers that reduce executor memory overhead (off-heap usage) while Python workers process text."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa
from pyspark.sql import SparkSession

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession, batch_bytes: int) -> None:
    """Limit Arrow batches to about ``batch_bytes``, unless the session already sets a limit. Rows are never split.

    Each batch has several off-heap copies: in the Arrow vectors, the socket buffer and the Python worker.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, batch_bytes)


def release_freed_memory() -> None:
    """Return freed pages to the OS. Workers are reused across tasks and would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
