"""Merge linked groups of exact duplicates into connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotsift.llm.spread import lookup_join
from plotsift.operators.graph import connected_components
from plotsift.workspace import checkpoint


def find_duplicate_components(groups_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return ``node``, ``copies`` and ``component_id`` for each group whose component contains more than one row.

    ``groups_df`` has one row per exact-duplicate group: its hash (``node``), row count (``copies``) and minimum id
    (``first``). ``edges_df`` links a ``node`` to a ``root``. The component id is the minimum id reachable over
    these edges.
    """
    groups_df = groups_df.select("node", "copies", "first")
    labels_df = connected_components(
        edges_df.filter("node != root").selectExpr(
            "node AS a", "root AS b", "node AS block"
        )
    )
    linked_df = checkpoint(labels_df.join(groups_df, "node"))
    min_ids_df = linked_df.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    joined_df = lookup_join(
        linked_df, min_ids_df, "component", spread_by="node"
    ).select("node", "copies", "component_id")
    unlinked_duplicates_df = groups_df.filter("copies > 1").join(
        linked_df, "node", "left_anti"
    )
    return joined_df.unionByName(
        unlinked_duplicates_df.withColumnRenamed("first", "component_id")
    )
