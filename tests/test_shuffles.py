"""Tests for the shuffle volume of joins between large layers."""

from pyspark.sql import functions as F

from plotsift import workspace
from plotsift.functions import geometry as geo
from plotsift.operators.grid import on_grid
from plotsift.operators.joins import overlay, spatial_anti_join

NUM_PLOTS = 1600


def create_squares_df(spark, id_col, offset, width):
    """Create squares offset from the corners where four grid cells meet, each with a long, incompressible note."""
    x, y = (
        256 * index + 128 + offset
        for index in (F.floor(F.col("id") / 40), F.col("id") % 40)
    )
    note = F.expr(
        "array_join(transform(sequence(1, 16), part -> sha2(concat(id, '/', part), 256)), '')"
    )
    geometry = geo.box(x, y, x + width, y + width).alias("geometry")
    return spark.range(0, NUM_PLOTS, 1, 1).select(
        F.col("id").alias(id_col), note.alias(f"{id_col}_note"), geometry
    )


def test_geometry_spanning_four_cells_shuffles_bytes_of_about_one_copy(
    spark, work, monkeypatch
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 0)
    plots = on_grid(create_squares_df(spark, "plot", -10, 20)).stored()
    sheds = on_grid(create_squares_df(spark, "shed", 2, 3)).select("shed").stored()
    with work() as metrics:
        rows = (
            overlay(plots, sheds)
            .select("plot", "shed", "plot_note", "geometry.area")
            .collect()
        )
    assert sorted((row.plot, row.shed, row.area) for row in rows) == [
        (i, i, 9) for i in range(NUM_PLOTS)
    ]
    assert metrics.shuffled_bytes < 2 * sum(len(row.plot_note) for row in rows)


def test_anti_join_does_not_shuffle_attributes_for_unmatched_cells_of_matched_plots(
    spark, work
):
    plots = create_squares_df(spark, "plot", -10, 20)
    sheds = on_grid(
        create_squares_df(spark, "shed", -8, 3).filter("shed >= 5")
    ).stored()
    with work() as metrics:
        unmatched_rows = spatial_anti_join(plots, sheds, ["plot"]).collect()
    assert sorted(unmatched_rows) == plots.filter("plot < 5").collect()
    assert metrics.shuffled_bytes < NUM_PLOTS * len(unmatched_rows[0].plot_note) / 4


def test_sort_partition_count_scales_with_data_size(spark):
    cores = spark.sparkContext.defaultParallelism
    gigabyte = 1 << 30
    assert workspace.get_sort_partition_count(spark, 0) == cores
    assert workspace.get_sort_partition_count(
        spark, 6 * cores * gigabyte
    ) == 6 * workspace.get_sort_partition_count(spark, cores * gigabyte)
