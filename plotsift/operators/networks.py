"""Minimum spanning forests and approximate Steiner forests on graphs whose edges connect nearby nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotsift.operators import graph_tasks
from plotsift.operators.flow import accumulate_downstream
from plotsift.operators.graph import (
    MAX_EDGES_PER_TASK,
    connected_components,
    unweighted_shortest_paths,
    shortest_paths,
)
from plotsift.operators.rows import first_per_key, join_lookup, union_all
from plotsift.workspace import checkpoint, snapshot


def spanning_forest(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return the ``link`` ids of the minimum spanning forest of the edges ``a``, ``b``, weighted by ``cost``.

    Each Boruvka round contracts every node's cheapest edge, which at least halves the node count. Once at most
    ``max_edges_per_task`` edges remain, Kruskal's algorithm finishes the forest. Ties are broken by the smaller id.
    """

    def simplify_edges(df: DataFrame) -> DataFrame:
        ordered = df.filter("a != b").selectExpr(
            "link", "cost", "least(a, b) AS a", "greatest(a, b) AS b"
        )
        return first_per_key(ordered, ["a", "b"], ["cost", "link"])

    forest_parts = []
    remaining = snapshot(simplify_edges(edges))
    while remaining.count > max_edges_per_task:
        incident_edges = remaining.rows.withColumn("node", F.explode(F.array("a", "b")))
        min_edges = checkpoint(
            first_per_key(incident_edges, ["node"], ["cost", "link"])
            .drop("node")
            .distinct()
        )
        components = snapshot(
            connected_components(min_edges.withColumn("block", F.col("a")))
        )
        contracted = remaining.rows
        for endpoint in "ab":
            contracted = contracted.join(
                components.lookup.toDF(endpoint, "_merged"), endpoint
            ).drop(endpoint)
            contracted = contracted.withColumnRenamed("_merged", endpoint)
        forest_parts.append(min_edges.select("link"))
        remaining = snapshot(simplify_edges(contracted))
    return union_all(
        [
            *forest_parts,
            remaining.rows.repartition(1).mapInArrow(
                graph_tasks.cheapest_forest, "link bigint"
            ),
        ]
    )


def drainage_forest(
    edges: DataFrame,
    outlets: DataFrame,
    inlets: DataFrame,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Approximate a Steiner forest connecting each inlet to an outlet, if one is reachable (Mehlhorn, IPL 1988).

    ``edges`` are undirected, with a unique ``link`` id, a positive ``length``, and endpoints ``a`` in ``block`` and
    ``b`` in ``b_block``. ``outlets`` and ``inlets`` have one row per ``block`` and ``node``, and inlets have a positive
    integer ``load``. Returns each ``node`` that carries flow, with its accumulated ``load`` and, unless it is an
    outlet, the ``link`` to the ``next`` node.

    Each node is assigned to the Voronoi region of its nearest inlet, with all outlets forming one region. The minimum
    spanning tree of the regions is as long as that of the inlets' distance graph, so the forest is at most that long,
    and at most twice the optimum. It is acyclic and never connects two outlets.
    """
    both_directions = (
        "stack(2, block, a, b, b_block, b_block, b, a, block) AS (block, a, b, b_block)"
    )
    directed_edges = edges.filter("a != b").selectExpr(
        both_directions, "length", "link"
    )
    arcs = checkpoint(first_per_key(directed_edges, ["a", "b"], ["length", "link"]))
    roots = outlets.selectExpr("block", "node", "0L AS source")
    inlet_sources = inlets.select(
        "block", "node", (F.monotonically_increasing_id() + 1).alias("source")
    )
    nearest_sources = checkpoint(
        shortest_paths(arcs, roots.union(inlet_sources), max_edges_per_task)
    )
    labelled = checkpoint(_join_endpoint_labels(arcs, nearest_sources))

    arcs_to_source = labelled.filter(
        "at_a.source = at_b.source AND at_b.distance < at_a.distance"
    )
    parent_edges = first_per_key(
        arcs_to_source.selectExpr("a", "link", "at_b.distance + length AS way"),
        ["a"],
        ["way", "link"],
    )
    region_edges = labelled.filter("a < b").selectExpr(
        "link",
        "at_a.source AS a",
        "at_b.source AS b",
        "at_a.distance + length + at_b.distance AS cost",
    )
    tree_edge_ids = parent_edges.select("link").union(
        spanning_forest(region_edges, max_edges_per_task)
    )
    tree = checkpoint(arcs.join(tree_edge_ids, "link", "left_semi"))

    # Orient each edge by its hop count from the outlets, then prune the branches that carry no flow.
    depths = checkpoint(unweighted_shortest_paths(tree, roots, max_edges_per_task))
    downstream = (
        _join_endpoint_labels(tree, depths)
        .filter("at_b.steps < at_a.steps")
        .selectExpr("a AS node", "b AS next", "link")
    )
    nodes = checkpoint(depths.select("node").join(downstream, "node", "left"))
    node_loads = nodes.join(inlets.select("node", "load"), "node", "left").fillna(
        0, ["load"]
    )
    return nodes.join(
        accumulate_downstream(node_loads, ["load"]).filter("load > 0").drop("outlet"),
        "node",
    )


def _join_endpoint_labels(arcs: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join node labels onto both endpoints of each arc, as ``at_a`` and ``at_b``."""
    for endpoint in "ab":
        lookup = labels.select("node", F.struct(*labels.drop("node").columns)).toDF(
            endpoint, f"at_{endpoint}"
        )
        arcs = join_lookup(arcs, lookup, endpoint, "inner")
    return arcs
