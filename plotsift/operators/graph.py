"""Connected components and shortest paths for graphs whose edges connect nearby features.

Paths through parcels can be thousands of edges long, so running one Spark job per hop is impractical. Instead, each
task processes all edges in its spatial blocks locally, and only cross-block updates need another iteration.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotsift.operators import graph_tasks
from plotsift.operators.rows import union_all
from plotsift.workspace import checkpoint, snapshot

# Serialize the task code with the job so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(graph_tasks)

BLOCK_SIZE = 4096.0
MAX_EDGES_PER_TASK = 1_000_000
MAX_BROADCAST_BLOCKS = 1_000_000
_PASSES_BETWEEN_MERGES = 8


def spatial_block_id(
    geometry_col: str = "geometry", block_size: float = BLOCK_SIZE
) -> Column:
    """Return the ID of the square block containing the lower-left corner of a geometry's bounding box."""
    return F.expr(
        f"xxhash64(floor({geometry_col}.xmin / {block_size}), floor({geometry_col}.ymin / {block_size})) AS block"
    )


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` and its ``component`` (smallest node ID), given edges with ``a``, ``b`` and ``block``.

    Each iteration contracts every task-local component to its smallest node, then continues with the edges between
    roots chosen by different tasks. Node IDs should be hashes: with random ordering, each iteration removes a constant
    fraction of the nodes (Bögeholz et al., ICDE 2020). No task holds more than about ``max_edges_per_task`` edges.
    """
    node_type = dict(edges.dtypes)["a"]
    find_local_roots = partial(graph_tasks.local_roots, max_links=max_edges_per_task)
    partitioned_edges = edges.hint("rebalance", "block").sortWithinPartitions("block")
    label_history, is_last_iteration = [], False
    while True:
        roots = partitioned_edges.select("a", "b").mapInArrow(
            find_local_roots, f"node {node_type}, root {node_type}"
        )
        if is_last_iteration:
            label_history.append(roots.withColumnRenamed("root", "component"))
            break
        roots_by_node = roots.groupBy("node").agg(F.collect_set("root").alias("roots"))
        roots_by_node = checkpoint(
            roots_by_node.withColumn("component", F.array_min("roots"))
        )
        label_history.append(roots_by_node.drop("roots"))
        remaining_edges = snapshot(
            roots_by_node.selectExpr("component AS a", "explode(roots) AS b")
            .filter("a != b")
            .distinct()
        )
        if not remaining_edges.count:
            break
        is_last_iteration = remaining_edges.count <= max_edges_per_task
        if is_last_iteration:
            partitioned_edges = remaining_edges.rows.repartition(1)
        else:
            symmetric_edges = remaining_edges.rows.selectExpr(
                "stack(2, a, b, b, a) AS (a, b)"
            )
            partitioned_edges = symmetric_edges.hint(
                "rebalance", "a"
            ).sortWithinPartitions("a")

    labels = label_history.pop()
    for prev_labels in reversed(label_history):
        merged = prev_labels.join(
            labels.selectExpr("node AS component", "component AS merged"),
            "component",
            "left",
        )
        labels = checkpoint(
            merged.selectExpr("node", "coalesce(merged, component) AS component")
        )
    return labels


def unweighted_shortest_paths(
    edges: DataFrame, sources: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Run :func:`shortest_paths` with unit edge weights and return the hop count as ``steps``."""
    paths = shortest_paths(
        edges.withColumn("length", F.lit(1.0)), sources, max_edges_per_task
    )
    return paths.selectExpr("node", "bigint(distance) AS steps", "source")


def shortest_paths(
    edges: DataFrame, sources: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and ``distance``. Ties go to the smallest source.

    ``edges`` are directed from ``a`` in ``block`` to ``b`` in ``b_block`` and weighted by ``length``. ``sources`` has
    ``block``, ``node`` and a numeric ``source``. Blocks with more than ``max_edges_per_task`` edges are split. Each
    iteration shuffles only the blocks that received a new label and writes only the labels that improved.
    """
    edge_snapshot = snapshot(edges.select("block", "a", "b", "b_block", "length"))
    edges = edge_snapshot.rows
    if edge_snapshot.count > max_edges_per_task:
        split_counts = edges.groupBy("block").agg(
            F.ceil(F.count("*") / max_edges_per_task).alias("parts")
        )
        skewed_blocks = snapshot(split_counts.filter("parts > 1")).lookup

        def salt_blocks(df: DataFrame, block_col: str, node_col: str) -> DataFrame:
            salted_block = F.expr(
                f"if(parts IS NULL, {block_col}, xxhash64({block_col}, pmod(xxhash64({node_col}), parts)))"
            )
            return (
                df.join(skewed_blocks.toDF(block_col, "parts"), block_col, "left")
                .withColumn(block_col, salted_block)
                .drop("parts")
            )

        edges = checkpoint(
            salt_blocks(salt_blocks(edges, "block", "a"), "b_block", "b")
        )
        sources = salt_blocks(sources, "block", "node")

    def select_best_labels(label_dfs: list[DataFrame]) -> DataFrame:
        by_node = union_all(label_dfs).groupBy("block", "node", "fresh")
        return by_node.agg(F.expr("min(struct(distance, source)) AS best")).select(
            "block", "node", "best.*", "fresh"
        )

    updates = snapshot(
        sources.selectExpr(
            "block", "node", "0D AS distance", "bigint(source)", "true AS fresh"
        )
    )
    label_schema = updates.rows.schema.toNullable()
    processed_labels = [updates.rows.limit(0)]
    while updates.count:
        frontier = updates.rows.filter("fresh")
        active_blocks = frontier.select("block")
        active_blocks = (
            F.broadcast(active_blocks)
            if updates.count <= MAX_BROADCAST_BLOCKS
            else active_blocks.distinct()
        )
        # Edges and sources may share lineage. Re-alias the label columns to avoid ambiguous column references.
        block_edges = edges.join(active_blocks, "block", "left_semi").groupBy("block")
        labels = union_all([frontier, *processed_labels]).join(
            active_blocks, "block", "left_semi"
        )
        block_labels = labels.toDF(*labels.columns).groupBy("block")
        improved = block_edges.cogroup(block_labels).applyInArrow(
            graph_tasks.relax_block, label_schema
        )
        updates = snapshot(improved, count_if="fresh")
        processed_labels.append(updates.rows.filter("NOT fresh"))
        if len(processed_labels) > _PASSES_BETWEEN_MERGES:
            processed_labels = [checkpoint(select_best_labels(processed_labels))]
    return select_best_labels(processed_labels).select("node", "distance", "source")
