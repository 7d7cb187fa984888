"""Flow accumulation in networks where each node has at most one downstream node, such as sewers.

Uses pointer jumping (Wyllie 1979): each iteration doubles how far downstream a node points, so a path of n nodes
takes about log2(n) iterations and no task has to hold an entire network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotsift.operators.rows import join_lookup
from plotsift.workspace import checkpoint, snapshot

# A node with more than this many incoming jumps in one iteration is a *trunk* (a hot join key). To avoid skew, rows
# that point to it are not shuffled to its partition.
TRUNK_ARRIVALS = 250_000


def accumulate_downstream(nodes: DataFrame, load_cols: Sequence[str]) -> DataFrame:
    """Return each ``node`` with its ``outlet`` and each load summed over the node and all nodes upstream of it.

    ``nodes`` has one row per ``node``, with its ``next`` node and integer values in ``load_cols``. Flow ends at the
    outlet, whose next node is null or unknown. Flow that enters a cycle has no outlet and is counted once for each
    node in the cycle.
    """
    pointers = nodes.selectExpr("node", "next AS jump", *load_cols)
    resolved = _with_jump_target_value(
        pointers, F.col("node"), has_trunks=_count_jump_targets(pointers)[1] > 0
    )
    jump_expr = "if(jump IS NULL, NULL, ahead) AS jump"
    # Totals in a cycle grow with every traversal. They are replaced at the end, but must not overflow before then.
    total_exprs = (f"CAST({name} AS decimal(38)) AS {name}" for name in load_cols)
    state = checkpoint(
        resolved.selectExpr(
            "node", jump_expr, "node AS last", "node AS lowest", *total_exprs
        )
    )

    stride, prev_num_targets, (num_targets, num_trunks) = (
        1,
        None,
        _count_jump_targets(state),
    )
    # Once the set of jump targets stops shrinking, it contains only cycle nodes, so its size bounds the cycle length.
    while num_targets and (num_targets != prev_num_targets or stride < num_targets):
        state = checkpoint(_double_stride(state, load_cols, has_trunks=num_trunks > 0))
        stride, prev_num_targets, (num_targets, num_trunks) = (
            2 * stride,
            num_targets,
            _count_jump_targets(state),
        )

    if num_targets:
        cycle_totals = _cycle_totals(nodes, state, load_cols)
        state = state.join(cycle_totals, "node", "left").withColumns(
            {name: F.coalesce(f"loop_{name}", name) for name in load_cols}
        )
    return state.selectExpr(
        "node",
        "if(jump IS NULL, last, NULL) AS outlet",
        *(f"bigint({name}) AS {name}" for name in load_cols),
    )


def _jump_targets(state: DataFrame) -> DataFrame:
    by_target = state.filter("jump IS NOT NULL").groupBy(F.col("jump").alias("reached"))
    return by_target.agg((F.count("*") > TRUNK_ARRIVALS).alias("is_trunk"))


def _count_jump_targets(state: DataFrame) -> tuple[int, int]:
    """Return the number of distinct jump targets and how many of them are trunks."""
    return _jump_targets(state).selectExpr("count(*)", "count_if(is_trunk)").first()


def _with_jump_target_value(
    state: DataFrame, value: Column, has_trunks: bool
) -> DataFrame:
    """Add an ``ahead`` column with ``value`` at each node's jump target, or null if the target does not exist."""
    target_values = state.select(
        F.col("node").alias("reached"), value.alias("ahead")
    ).hint("merge")
    # A node whose flow has ended joins to itself, which is a no-op and keeps null keys out of the shuffle.
    join_condition = F.expr("coalesce(jump, node) = reached")
    if not has_trunks:
        return state.join(target_values, join_condition, "left")
    trunk_values = snapshot(
        _jump_targets(state)
        .filter("is_trunk")
        .select("reached")
        .join(target_values, "reached", "left")
    ).lookup
    non_trunk_df = state.join(trunk_values, join_condition, "left_anti").join(
        target_values, join_condition, "left"
    )
    return non_trunk_df.unionByName(state.join(trunk_values, join_condition))


def _double_stride(
    state: DataFrame, load_cols: Sequence[str], has_trunks: bool
) -> DataFrame:
    """Run one pointer-jumping iteration, doubling the stride from n nodes to 2n.

    ``jump`` is the node one stride downstream, if there is one. ``last`` and ``lowest`` are the last and the
    smallest node on the path before it. ``load_cols`` hold totals over the nodes less than one stride upstream.
    """
    advanced = _with_jump_target_value(
        state, F.struct("jump", "last", "lowest"), has_trunks
    ).selectExpr(
        "node",
        "ahead.jump",
        "ahead.last",
        "least(lowest, ahead.lowest) AS lowest",
        *load_cols,
    )
    propagated_loads = state.filter("jump IS NOT NULL").selectExpr(
        "jump AS node", *load_cols
    )
    return (
        advanced.unionByName(propagated_loads, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *(F.max(name).alias(name) for name in ("jump", "last", "lowest")),
            *(F.sum(name).alias(name) for name in load_cols),
        )
    )


def _cycle_totals(
    nodes: DataFrame, state: DataFrame, load_cols: Sequence[str]
) -> DataFrame:
    """Return each ``node`` in a cycle with that cycle's total inflow. A cycle is identified by its smallest node."""
    unterminated = state.filter("jump IS NOT NULL").select("node", "jump")
    cycle_nodes = unterminated.selectExpr("jump AS node").distinct()
    members = snapshot(
        state.join(cycle_nodes, "node", "left_semi").selectExpr(
            "node AS jump", "lowest AS loop"
        )
    )
    inflow = (
        unterminated.join(nodes, "node")
        .groupBy("jump")
        .agg(*(F.sum(name).alias(name) for name in load_cols))
    )
    totals = (
        inflow.join(members.lookup, "jump")
        .groupBy("loop")
        .agg(*(F.sum(name).alias(f"loop_{name}") for name in load_cols))
    )
    return join_lookup(members.rows.toDF("node", "loop"), totals, "loop").drop("loop")
