"""Tests for checkpoint and count passes when clipping plots to a zone table too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from plotsift import workspace
from plotsift.functions import geometry as geo
from plotsift.operators.grid import on_grid, grid_large_shapes
from plotsift.operators.joins import overlay_keep_nulls
from tests.support.shapes import box
from tests.support.tables import assert_rows_match, layer

NUM_PLOTS = 3600


@pytest.mark.parametrize("width", [2000, 20_000], ids=["town", "district"])
def test_overlay_does_not_checkpoint_plots(spark, monkeypatch, width):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 0)
    x, y = (
        30 * grid_index + 5
        for grid_index in (F.floor(F.col("id") / 60), F.col("id") % 60)
    )
    plots_df = spark.range(NUM_PLOTS + 1).select(
        "id", F.when(F.col("id") < NUM_PLOTS, geo.box(x, y, x + 20, y + 20))
    )
    zones = grid_large_shapes(layer(spark, "zone", [box(0, 0, width, width)])).stored()
    checkpointed_dfs = []
    original_checkpoint = type(plots_df).checkpoint
    monkeypatch.setattr(
        type(plots_df),
        "checkpoint",
        lambda df: checkpointed_dfs.append(original_checkpoint(df))
        or checkpointed_dfs[-1],
    )
    clipped_df = overlay_keep_nulls(plots_df.toDF("id", "geometry"), zones).select(
        "id", "geometry.area"
    )
    assert_rows_match(
        clipped_df,
        [*((plot_id, 400.0) for plot_id in range(NUM_PLOTS)), (NUM_PLOTS, None)],
    )
    assert sum(df.count() for df in checkpointed_dfs) < NUM_PLOTS / 4


def test_single_count_pass_finds_max_cell_count_and_occupied_cells(spark):
    cells = on_grid(
        layer(
            spark, "plot", [*[box(1, 1, 9, 9)] * 3, box(-9, 1, 9, 9), box(1, 1, 300, 9)]
        )
    ).counted()
    assert (cells.census.fullest_cell, cells.census.top_level) == (5, 1)
    assert_rows_match(cells.occupied, [(0, -1, 0), (0, 0, 0), (1, 0, 0)])
