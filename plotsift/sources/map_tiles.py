"""Partitioned storage for tile fragments, so that one area can be read without a full table scan."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotsift.sources.store import Table, TableStore, TableWrite

# Each partition holds a sheet of 32 by 32 tiles. Partitioning by tile would create millions of small files.
_SHEET_BITS = 5
_SHEET_COLUMNS = ("sheet_x", "sheet_y")


def write_tiles(store: TableStore, layers: Mapping[str, DataFrame]) -> None:
    """Write layers with ``tile_x`` and ``tile_y`` columns, partitioned by sheet and sorted by tile."""
    sheet_cols = {
        f"sheet_{axis}": F.shiftright(f"tile_{axis}", _SHEET_BITS) for axis in "xy"
    }
    partitioned = {
        name: df.withColumns(sheet_cols)
        .hint("rebalance", *_SHEET_COLUMNS)
        .sortWithinPartitions(*_SHEET_COLUMNS, "tile_x", "tile_y")
        for name, df in layers.items()
    }
    store.ensure_tables(
        {
            name: Table(dict(df.dtypes), partition_by=_SHEET_COLUMNS)
            for name, df in partitioned.items()
        }
    )
    store.commit(
        None,
        *(TableWrite(name, df, overwrite=True) for name, df in partitioned.items()),
    )


def read_tiles(
    store: TableStore,
    layer: str,
    x_range: tuple[int, int] | None = None,
    y_range: tuple[int, int] | None = None,
) -> DataFrame:
    """Read a layer's fragments within an inclusive tile range, pruning sheet partitions outside it."""
    fragments_df = store.read(layer)
    for axis, tile_range in (("x", x_range), ("y", y_range)):
        if tile_range:
            min_tile, max_tile = tile_range
            partition_filter = F.col(f"sheet_{axis}").between(
                min_tile >> _SHEET_BITS, max_tile >> _SHEET_BITS
            )
            fragments_df = fragments_df.filter(
                partition_filter & F.col(f"tile_{axis}").between(min_tile, max_tile)
            )
    return fragments_df.drop(*_SHEET_COLUMNS)
