"""Data skipping for sorted Parquet files: prunes row groups and pages outside the requested key ranges."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotsift.functions.geometry import BOUNDS
from plotsift.workspace import estimate_input_bytes

# Parquet writer options. Small row groups and pages of sorted data have tight min/max statistics.
PARQUET_PRUNING_OPTIONS = {
    "parquet.block.row.count.limit": 4096,
    "parquet.page.row.count.limit": 512,
}
# Geometries, areas and bounds have high cardinality, so dictionary encoding costs time and saves no space.
_GEOMETRY_NO_DICTIONARY_OPTIONS = {
    f"parquet.enable.dictionary#{prefix}{name}": "false"
    for prefix in ("geometry.", "_")
    for name in ("wkb", "area", *BOUNDS)
}
# The same applies to row ids and parcel keys.
_KEY_NO_DICTIONARY_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false"
    for name in ("id", "parcel_row", "building_row", "capakey", "shape_key")
}
# No predicate compares WKB bytes, so min/max statistics are not worth collecting for them.
_WKB_NO_STATISTICS_OPTIONS = {
    f"parquet.column.statistics.enabled#{name}": "false"
    for name in ("geometry.wkb", "_wkb")
}
# Adjacent geometries share coordinates, which zstd compresses better than the default codec.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}
COMPACT_PARQUET_OPTIONS = (
    _COMPRESSION_OPTIONS
    | _GEOMETRY_NO_DICTIONARY_OPTIONS
    | _KEY_NO_DICTIONARY_OPTIONS
    | _WKB_NO_STATISTICS_OPTIONS
)

# Below this table size, a full scan is faster than collecting the keys.
MIN_PRUNED_BYTES = 32 << 20
MAX_IN_LIST_KEYS = 100_000
MAX_RANGES = 256


@dataclass(frozen=True)
class KeyFilter:
    """Pushdown filter that keeps rows whose integer or string ``key`` is in ``wanted``, or that satisfy ``spare``.

    Other rows may also pass, so the result is a superset of the matches.
    """

    wanted: DataFrame
    key: str
    spare: str = "false"

    def __call__(self, rows: DataFrame) -> DataFrame:
        return (
            rows
            if (estimate_input_bytes(rows) or 0) < MIN_PRUNED_BYTES
            else rows.filter(self.condition)
        )

    @cached_property
    def condition(self) -> Column:
        """Range predicate covering the keys, split at the largest gaps. Always true if there are too many keys."""
        is_string = dict(self.wanted.dtypes)[self.key] == "string"
        keys_df = self.wanted.select(
            F.col(self.key).cast("binary" if is_string else "long")
        ).distinct()
        collected_keys = [key for (key,) in keys_df.take(MAX_IN_LIST_KEYS + 1)]
        if len(collected_keys) > MAX_IN_LIST_KEYS:
            return F.lit(True)
        keys = sorted(key for key in collected_keys if key is not None)
        numeric_keys = (
            [int.from_bytes(key[:32].ljust(32, b"\0"), "big") for key in keys]
            if is_string
            else keys
        )
        literals = [
            f"string(X'{key.hex()}')" if is_string else f"{key}L" for key in keys
        ]

        indices_by_gap = sorted(
            range(1, len(keys)), key=lambda i: numeric_keys[i - 1] - numeric_keys[i]
        )
        bounds = sorted({0, *indices_by_gap[: MAX_RANGES - 1], len(keys)})
        ranges = [
            f"`{self.key}` BETWEEN {literals[start]} AND {literals[end - 1]}"
            for start, end in pairwise(bounds)
        ]
        return F.expr(
            " OR ".join(
                [
                    self.spare,
                    *ranges,
                    *[f"`{self.key}` IS NULL"] * (None in collected_keys),
                ]
            )
        )
