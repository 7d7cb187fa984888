import random
from types import SimpleNamespace

import pytest

from plotsift.operators import graph_tasks
from plotsift.operators.flow import accumulate_downstream
from plotsift.operators.graph import connected_components, unweighted_shortest_paths
from plotsift.workspace import checkpoint
from tests.support.brute import find_connected_components, trace_downstream
from tests.support.tables import assert_rows_match, frame


@pytest.mark.parametrize("max_task_links", [20, 1_000_000])
def test_connected_components_handles_chains_and_hubs_at_any_task_limit(
    spark, settings, max_task_links
):
    node_ids = random.Random(1).sample(range(10**9), 900)
    nodes = [SimpleNamespace(id=node_id) for node_id in node_ids]
    edges = [
        *zip(nodes[:499], nodes[1:500]),
        *((nodes[500], spoke) for spoke in nodes[501:800]),
        *zip(nodes[800:850], nodes[850:]),
    ]
    edges_df = frame(
        spark,
        "a bigint, b bigint, block bigint",
        [(a.id, b.id, b.id % 50) for a, b in edges],
    )
    expected = [
        (node.id, min(member.id for member in component))
        for component in find_connected_components(nodes, edges)
        for node in component
    ]
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    assert_rows_match(connected_components(edges_df, max_task_links), expected)


def test_connected_components_is_empty_without_edges(spark):
    assert_rows_match(
        connected_components(frame(spark, "a binary, b binary, block bigint", [])), []
    )


@pytest.mark.parametrize("max_task_links", [2, 1_000_000])
def test_shorter_cross_block_path_replaces_longer_path(spark, max_task_links):
    block_by_node = {**dict.fromkeys(range(7), 0), 7: 1, 8: 2, 9: 3}
    edges = [*zip(range(6), range(1, 7)), (0, 7), (7, 5), (8, 7), (9, 0)]
    paths_df = unweighted_shortest_paths(
        frame(
            spark,
            "block bigint, a bigint, b bigint, b_block bigint",
            [(block_by_node[a], a, b, block_by_node[b]) for a, b in edges],
        ),
        frame(
            spark, "block bigint, node bigint, source bigint", [(0, 0, 20), (2, 8, 10)]
        ),
        max_task_links,
    )
    assert_rows_match(
        paths_df,
        [
            *((node, node, 20) for node in range(5)),
            (5, 2, 10),
            (6, 3, 10),
            (7, 1, 10),
            (8, 0, 10),
        ],
    )


def test_dense_block_edges_are_split_across_tasks(spark, monkeypatch):
    original_relax_block = graph_tasks.relax_block

    def relax_block_with_limit(edges, labels):
        if edges.num_rows > 600:
            raise MemoryError(f"One task got {edges.num_rows} links.")
        return original_relax_block(edges, labels)

    monkeypatch.setattr(graph_tasks, "relax_block", relax_block_with_limit)
    tree_df = spark.range(1, 3661).selectExpr(
        "0L AS block", "(id - 1) div 60 AS a", "id AS b", "0L AS b_block"
    )
    paths_df = unweighted_shortest_paths(
        tree_df,
        frame(spark, "block bigint, node bigint, source bigint", [(0, 0, 7)]),
        200,
    )
    assert_rows_match(paths_df.groupBy("steps").count(), [(0, 1), (1, 60), (2, 3600)])


def test_shortest_paths_traverses_chain_across_many_blocks(spark):
    edges = [
        (a, a, b, b)
        for node in range(11)
        for a, b in ((node, node + 1), (node + 1, node))
    ]
    paths_df = unweighted_shortest_paths(
        frame(spark, "block bigint, a bigint, b bigint, b_block bigint", edges),
        frame(spark, "block bigint, node bigint, source bigint", [(0, 0, 7)]),
    )
    assert_rows_match(paths_df, [(node, node, 7) for node in range(12)])


def test_loads_accumulate_along_chains_and_hubs_and_count_once_in_cycles(spark):
    rng = random.Random(2)
    successors = {node: node + 1 for node in range(100)} | {
        node: 50 for node in range(200, 300)
    }
    successors |= {node: 400 + (node - 399) % 37 for node in range(400, 437)} | {
        500: 500,
        501: 500,
        502: None,
    }
    successors |= {
        node: rng.choice([410, 502, *range(600, 700)]) for node in range(600, 700)
    }
    loads = {node: rng.randrange(5) for node in successors}
    paths = {node: trace_downstream(node, successors) for node in successors}
    expected = [
        (
            node,
            None if successors[path[-1]] in successors else path[-1],
            sum(loads[n] for n in paths if node in paths[n]),
        )
        for node, path in paths.items()
    ]
    nodes_df = frame(
        spark,
        "node bigint, next bigint, load bigint",
        [(n, successors[n], loads[n]) for n in successors],
    )
    assert_rows_match(accumulate_downstream(nodes_df, ["load"]), expected)


def test_edges_and_sources_can_derive_from_same_dataframe(spark):
    nodes_df = checkpoint(
        spark.range(5).selectExpr(
            "id div 3 AS block", "id AS node", "if(id = 0, 7, NULL) AS source"
        )
    )
    edges_df = nodes_df.selectExpr(
        "block", "node AS a", "node + 1 AS b", "(node + 1) div 3 AS b_block"
    )
    paths_df = unweighted_shortest_paths(
        edges_df, nodes_df.filter("source IS NOT NULL")
    )
    assert_rows_match(paths_df, [(node, node, 7) for node in range(6)])
