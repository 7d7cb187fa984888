"""Tests for data skew, where one location or key holds a third of all rows."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from plotsift import workspace
from plotsift.functions import geometry as geo
from plotsift.operators import flow, joins
from plotsift.operators.grid import CELL_SIZE, on_grid
from plotsift.operators.groups import (
    distinct_shapes,
    group_touching,
    snapshot_with_shape_key,
)
from plotsift.operators.tiles import union_area
from plotsift.plans import (
    buildings,
    parcels,
    projects,
    quality,
    staging,
    vacant_land,
    zoning,
)
from plotsift.plans.lots import lay_out_lots
from plotsift.plans.requests import project_id_by_name
from plotsift.sources.inputs import Inputs
from tests.support.shapes import box, polygon
from tests.support.tables import assert_rows_match, layer, write_tables

NUM_ROWS = 30_000


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Configure many partitions and tiny size thresholds so that a few megabytes are planned like terabytes."""
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", -1)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 128,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )


@pytest.fixture
def unaided(settings):
    """Configure many partitions and disable AQE skew handling, partition coalescing and automatic broadcasts."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.enabled": False,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


def create_skewed_df(spark):
    return spark.range(0, NUM_ROWS, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS place"
    )


def create_squares_df(df):
    """Replace ``place`` with a 10 x 10 m square that is identical for equal values and disjoint otherwise."""
    x = F.col("place") % 200 * 40
    y = F.floor(F.col("place") / 200) * 40
    return df.withColumn(
        "geometry", geo.evaluate_once(geo.box(x, y, x + 10, y + 10))
    ).drop("place")


def count_rows_per_partition(df):
    return list(
        Counter(
            df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
        ).values()
    )


def test_skewed_cell_is_split_across_partitions(spark, as_if_large):
    right_df = create_squares_df(
        spark.range(NUM_ROWS).selectExpr("id AS other_id", "id AS place")
    )
    partition_sizes = count_rows_per_partition(
        joins.spatial_join(create_squares_df(create_skewed_df(spark)), right_df).select(
            "id", "other_id"
        )
    )
    assert sum(partition_sizes) == NUM_ROWS and max(partition_sizes) < NUM_ROWS / 10


def test_skewed_cell_is_split_when_other_side_is_too_large_to_broadcast(
    spark, unaided, work, monkeypatch
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 1 << 20)
    right_df = create_squares_df(
        spark.range(NUM_ROWS).selectExpr("id AS other_id", "id AS place")
    )
    with work() as metrics:
        assert (
            joins.spatial_join(
                create_squares_df(create_skewed_df(spark)), right_df
            ).count()
            == NUM_ROWS
        )
    assert metrics.fullest_task < NUM_ROWS / 6


def test_skewed_cell_on_nullable_side_of_outer_join_is_split(
    spark, unaided, work, monkeypatch
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 1 << 20)
    plots = on_grid(
        create_squares_df(spark.range(4).selectExpr("id AS plot", "id AS place"))
    )
    with work() as metrics:
        counts_df = joins.aggregate_matches(
            plots,
            create_squares_df(create_skewed_df(spark)),
            ["plot"],
            met=F.count("id"),
        )
        assert_rows_match(
            counts_df.select("plot", "met"),
            [(0, NUM_ROWS // 3), (1, 1), (2, 1), (3, 0)],
        )
    assert metrics.fullest_task < NUM_ROWS / 6


def test_pipes_draining_into_one_trunk_are_split_across_tasks(
    spark, unaided, work, monkeypatch
):
    monkeypatch.setattr(flow, "TRUNK_ARRIVALS", 1000)
    downstream_expr = "CASE WHEN id = 0 THEN 1 WHEN id % 3 = 0 THEN 0 WHEN id % 3 = 1 THEN id + 1 END AS next"
    pipes_df = spark.range(0, NUM_ROWS, 1, 8).selectExpr(
        "id AS node", downstream_expr, "1 AS load"
    )
    with work() as metrics:
        totals = flow.accumulate_downstream(pipes_df, ["load"]).collect()
    expected_trunk = [(node, 2, NUM_ROWS // 3 + node) for node in range(3)]
    expected_non_trunk = [
        (node, node - node % 3 + 2 if node % 3 else 2, max(1, node % 3))
        for node in range(3, NUM_ROWS)
    ]
    assert sorted(map(tuple, totals)) == expected_trunk + expected_non_trunk
    assert metrics.fullest_task < NUM_ROWS / 6


def test_pipes_with_same_unknown_downstream_id_are_split_across_tasks(
    spark, unaided, work, monkeypatch
):
    monkeypatch.setattr(flow, "TRUNK_ARRIVALS", 1000)
    pipes_df = spark.range(0, NUM_ROWS, 1, 8).selectExpr(
        "id AS node", "-1L AS next", "1 AS load"
    )
    with work() as metrics:
        assert (
            flow.accumulate_downstream(pipes_df, ["load"])
            .filter("outlet = node AND load = 1")
            .count()
            == NUM_ROWS
        )
    assert metrics.fullest_task < NUM_ROWS / 6


def test_cell_skewed_on_both_sides_is_split_with_default_skew_settings(spark):
    left_df, right_df = (
        create_squares_df(
            spark.range(0, 2100, 1, 1).selectExpr(
                f"id AS {id_col}", "greatest(0, id - 1999) AS place"
            )
        )
        for id_col in "ab"
    )
    partition_sizes = (
        joins.spatial_join(left_df, right_df)
        .groupBy(F.spark_partition_id())
        .count()
        .toArrow()["count"]
        .to_pylist()
    )
    assert (
        sum(partition_sizes) == 2000 * 2000 + 100
        and max(partition_sizes) < sum(partition_sizes) / 10
    )


def test_outer_and_anti_joins_are_correct_in_skewed_cell(spark):
    left_df = layer(
        spark,
        "a",
        [box(0, 0, 9, 9)] * 500 + [box(20, 20, 29, 29)] * 500 + [box(900, 0, 909, 9)],
    )
    right_df = layer(spark, "b", [box(9, 9, 12, 12)] * 500)
    assert_rows_match(
        joins.spatial_anti_join(left_df, right_df, ["a"]).select("a"),
        zip(range(500, 1001)),
    )
    counts_df = joins.aggregate_matches(left_df, right_df, ["a"], met=F.count("b"))
    assert_rows_match(
        counts_df.select("a", "met"), [(a, 500 * (a < 500)) for a in range(1001)]
    )


def test_skewed_cell_does_not_force_shuffle_of_other_cells(spark, work):
    left_df = create_squares_df(spark.range(NUM_ROWS).selectExpr("id", "id AS place"))
    right_df = create_squares_df(
        spark.range(NUM_ROWS + 500).selectExpr(
            "id AS other_id", "greatest(0, id - 500) AS place"
        )
    )
    with work() as metrics:
        joined_df = joins.spatial_join(left_df, right_df)
        assert joined_df.count() == NUM_ROWS + 500
    assert metrics.shuffled_rows < NUM_ROWS / 5
    assert re.search(
        r"BroadcastHashJoin \[_cell.*Inner",
        joined_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_shuffle_join_computes_cell_counts_only_once(spark, work, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 1 << 20)

    def create_square_per_cell_df(id_col, num_duplicates):
        x = F.expr(f"greatest(0, id - {num_duplicates}) * {CELL_SIZE} + 1")
        square = geo.evaluate_once(geo.box(x, F.lit(1), x + 10, F.lit(11)))
        return (
            spark.range(NUM_ROWS + num_duplicates)
            .select("id", square)
            .toDF(id_col, "geometry")
        )

    with work() as metrics:
        assert (
            joins.spatial_join(
                create_square_per_cell_df("a", 499), create_square_per_cell_df("b", 499)
            ).count()
            == NUM_ROWS - 1 + 500 * 500
        )
    # Each row on either side is shuffled once for the count and once for the join.
    assert metrics.shuffled_rows < 2.2 * 2 * NUM_ROWS


def create_dense_squares_df(spark, id_col, x_offset, size):
    """Create ``NUM_ROWS`` distinct squares on a half-metre lattice, all in one grid cell."""
    x = F.expr(f"1 + id % 200 / 2 + {x_offset}")
    y = F.expr("1 + (id div 200) / 2")
    return (
        spark.range(NUM_ROWS)
        .select("id", geo.evaluate_once(geo.box(x, y, x + size, y + size)))
        .toDF(id_col, "geometry")
    )


def test_quadtree_partitions_dense_distinct_geometries_without_replication(spark, work):
    with work() as metrics:
        joined_df = joins.spatial_join(
            create_dense_squares_df(spark, "a", 0, 0.125),
            create_dense_squares_df(spark, "b", 0.125, 0.125),
        )
        assert_rows_match(
            joined_df.selectExpr("count(*)", "count_if(a = b)"), [(NUM_ROWS, NUM_ROWS)]
        )
    assert metrics.shuffled_rows < 3 * 2 * NUM_ROWS


@pytest.mark.parametrize(
    "size, free", [(0.125, NUM_ROWS // 3), (25, 0)], ids=["apart", "piled up"]
)
def test_anti_join_of_dense_layers_shuffles_small_multiple_of_input_rows(
    spark, work, size, free
):
    right_df = create_dense_squares_df(spark, "b", "if(id % 3 = 0, 0.25, 0.125)", size)
    with work() as metrics:
        unmatched_df = joins.spatial_anti_join(
            create_dense_squares_df(spark, "a", 0, size), right_df, ["a"]
        )
        assert_rows_match(
            unmatched_df.selectExpr("count(*)", "count_if(a % 3 = 0)"), [(free, free)]
        )
    assert metrics.shuffled_rows < 5 * 2 * NUM_ROWS


def test_reports_deduplicate_geometries_to_avoid_join_explosion(spark, tmp_path):
    tables = {
        "parcels": [(n, "key", 1, box(0, 0, 40, 40)) for n in range(NUM_ROWS)],
        "buildings": [(n, 1, "main", box(0, 0, 10, 10)) for n in range(NUM_ROWS)],
        "zoning": [(1, "0100", "rules", box(0, 0, 40, 40))],
    }
    data = write_tables(tmp_path, tables)

    def count_by(df, *columns):
        return df.groupBy(*columns).count()

    hosts_df = buildings.building_host_parcel(spark, data)
    assert_rows_match(
        count_by(hosts_df, "parcel_count", "parcel_id", "share"),
        [(NUM_ROWS, 0, 1.0, NUM_ROWS)],
    )
    coverage_df = parcels.parcel_building_coverage(spark, data)
    assert_rows_match(
        count_by(coverage_df, "building_count", "built_area"),
        [(NUM_ROWS, 100.0, NUM_ROWS)],
    )
    residual_df = vacant_land.residual_building_land(spark, data)
    assert_rows_match(
        count_by(residual_df, "building_count", "free_area"),
        [(NUM_ROWS, 1500.0, NUM_ROWS)],
    )
    assert_rows_match(vacant_land.near_miss_pieces(spark, data), [])


def test_oversized_zone_cost_depends_on_features_not_extent(spark, tmp_path):
    tables = {
        "project_zones": [(1, "all", box(0, 0, 2e8, 2e8))],
        "parcels": [(1, "key", 1, box(-10, 500, 30, 540))],
        "zoning": [(2, "0100", "rules", box(5e6, 5e6, 2e8, 2e8))],
    }
    data = write_tables(tmp_path, tables)
    assert_rows_match(
        projects.zone_join(spark, data).select("feature_id", "relation"),
        [(1, "crosses"), (2, "inside")],
    )
    assert_rows_match(
        staging.stage_projects(spark, data).select("area"), [(1200.0,), (1.95e8**2,)]
    )
    assert_rows_match(projects.project_zone_groups(spark, data), [(1, 1, 1, 4e16)])
    assert_rows_match(
        projects.zoning_balance_by_project(spark, data).select("area"), [(1.95e8**2,)]
    )
    assert_rows_match(
        zoning.zoning_gaps(spark, data).select("area"), [(4e16 - 1.95e8**2,)]
    )


def test_large_plot_is_subdivided_across_multiple_tasks(spark):
    plot_df = layer(spark, "parcel_id", [box(0, 0, 900, 600)]).selectExpr(
        "*", "1L AS project_id", "1L AS zoning_id"
    )
    lots_df = lay_out_lots(plot_df, min_area=300, min_width=8, depth=30)
    leaf_rdd = lots_df._jdf.queryExecution().analyzed().collectLeaves().head().rdd()
    assert (
        lots_df.count() == 20 * 89
        and sum(len(partition) > 0 for partition in leaf_rdd.glom().collect()) > 3
    )


def test_skewed_project_name_is_split_across_partitions(spark, as_if_large):
    zones_df = spark.range(NUM_ROWS).selectExpr("id", "string(id) AS naam")
    requests_df = create_skewed_df(spark).selectExpr(
        "xxhash64(id) AS request_id", "string(place) AS project_name"
    )
    partition_sizes = count_rows_per_partition(
        project_id_by_name(zones_df, requests_df)
    )
    assert sum(partition_sizes) == NUM_ROWS and max(partition_sizes) < NUM_ROWS / 10


def test_duplicate_geometries_are_grouped_without_pairwise_join(spark):
    grouped_df = group_touching(
        create_squares_df(create_skewed_df(spark)), at_points=True
    )
    sizes_df = (
        union_area(grouped_df, ["component"])
        .groupBy("shape_count", F.round("covered_area", 6))
        .count()
    )
    assert sorted(map(tuple, sizes_df.collect())) == [
        (1, 100, NUM_ROWS * 2 // 3),
        (NUM_ROWS // 3, 100, 1),
    ]


def test_deduplication_shuffles_only_duplicate_geometries(spark, work):
    keyed_df = snapshot_with_shape_key(create_squares_df(create_skewed_df(spark)))
    with work() as metrics:
        distinct_df = workspace.checkpoint(distinct_shapes(keyed_df))
    assert_rows_match(
        distinct_df.selectExpr("count(*)", "count(DISTINCT geometry)"),
        [(NUM_ROWS * 2 // 3 + 1,) * 2],
    )
    assert metrics.shuffled_bytes < 35 * NUM_ROWS * 2 // 3


def make_jagged_plot(index):
    """Build the 10 x 10 m plot at ``index`` in a row of plots, with random, incompressible top-edge vertices."""
    rng, x = Random(index), 10 * index
    top_edge = [(x + 10 - step / 5, 20 + rng.random()) for step in range(1, 50)]
    return polygon([(x, 10), (x + 10, 10), (x + 10, 20), *top_edge, (x, 20)])


def measure_single_shuffle_bytes(spark, work, data):
    with work() as metrics:
        workspace.checkpoint(Inputs(spark, data).parcels().repartition("geometry"))
    return metrics.shuffled_bytes


def test_parcel_adjacency_shuffles_geometries_once(spark, tmp_path, work, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", -1)
    data = write_tables(
        tmp_path, {"parcels": [(n, "key", 1, make_jagged_plot(n)) for n in range(300)]}
    )
    with work() as metrics:
        assert_rows_match(
            parcels.parcel_adjacency(spark, data),
            [(n, n + 1, 10.0, True) for n in range(299)],
        )
    assert metrics.shuffled_bytes < 1.8 * measure_single_shuffle_bytes(
        spark, work, data
    )


def test_dense_building_cluster_shuffles_few_bytes_per_neighbor_pair(
    spark, tmp_path, work, unaided
):
    houses = [(n, 1, "main", box(n, 0, n + 1, 1)) for n in range(2000)]
    data = write_tables(tmp_path, {"buildings": [*houses, (2000, *houses[0][1:])]})
    neighbor_counts = [
        min(n, 25) + min(1999 - n, 25) + (n <= 25) for n in range(2000)
    ] + [26]
    with work() as metrics:
        clusters_df = buildings.building_clusters(spark, data)
        assert_rows_match(
            clusters_df,
            [(n, count, "core", 0, 2001) for n, count in enumerate(neighbor_counts)],
        )
    assert metrics.shuffled_bytes < 70 * sum(neighbor_counts) / 2


def test_layer_overlaps_shuffles_geometries_once(spark, tmp_path, work, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", -1)
    plots = [(n, "key", 1, make_jagged_plot(n)) for n in range(300)]
    data = write_tables(
        tmp_path, {"parcels": [*plots, (300, "other", 1, box(2, 12, 6, 16))]}
    )
    with work() as metrics:
        assert_rows_match(
            quality.layer_overlaps(spark, data),
            [("parcels", 0, 300, 16.0, False, False)],
        )
    assert metrics.shuffled_bytes < 1.8 * measure_single_shuffle_bytes(
        spark, work, data
    )
