"""Array-based algorithms that each task runs on its partition of a graph. See :mod:`plotsift.operators.graph`."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def local_roots(
    batches: Iterator[pa.RecordBatch], max_links: int
) -> Iterator[pa.RecordBatch]:
    """For each chunk of about ``max_links`` edges, yield every node with the smallest node in its local component."""
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_edges += batch.num_rows
        if num_edges >= max_links:
            yield _find_roots(pa.Table.from_batches(chunk))
            chunk, num_edges = [], 0
    if num_edges:
        yield _find_roots(pa.Table.from_batches(chunk))


def _find_roots(links: pa.Table) -> pa.RecordBatch:
    nodes, (src, dst) = _factorize(links["a"], links["b"])
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
        src, dst = root[src], root[dst]
        src, dst = src[src != dst], dst[src != dst]
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})


def relax_block(links: pa.Table, labels: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm from a block's ``fresh`` labels over its outgoing edges and return the improved labels.

    Labels for nodes in other blocks are marked ``fresh``, because those blocks still need to propagate them.
    """
    nodes, (src, dst, labelled_nodes) = _factorize(
        links["a"], links["b"], labels["node"]
    )
    order = np.argsort(src)
    edge_offsets = np.searchsorted(src[order], np.arange(len(nodes) + 1)).tolist()
    targets = dst[order].tolist()
    lengths = links["length"].to_numpy()[order].tolist()

    best = [(math.inf, 0)] * len(nodes)
    improved = []
    queue = []
    label_columns = (
        labels[name].to_pylist() for name in ("distance", "source", "fresh")
    )
    for node, distance, source, is_fresh in zip(
        labelled_nodes.tolist(), *label_columns
    ):
        if is_fresh:
            heapq.heappush(queue, (distance, source, node))
        else:
            best[node] = min(best[node], (distance, source))
    while queue:
        distance, source, node = heapq.heappop(queue)
        if (distance, source) < best[node]:
            best[node] = distance, source
            improved.append(node)
            for edge in range(edge_offsets[node], edge_offsets[node + 1]):
                if (distance + lengths[edge], source) < best[targets[edge]]:
                    heapq.heappush(
                        queue, (distance + lengths[edge], source, targets[edge])
                    )

    current_block = labels["block"][0].as_py()
    node_blocks = np.full(len(nodes), current_block)
    node_blocks[dst] = links["b_block"].to_numpy()
    return pa.table(
        {
            "block": node_blocks[improved],
            "node": nodes.take(np.array(improved, np.int64)),
            "distance": np.array([best[node][0] for node in improved], np.float64),
            "source": np.array([best[node][1] for node in improved], np.int64),
            "fresh": node_blocks[improved] != current_block,
        }
    )


def cheapest_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the ``link`` IDs of a minimum spanning forest of edges ``a``-``b`` by ``cost`` (Kruskal's algorithm)."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches).sort_by(
        [("cost", "ascending"), ("link", "ascending")]
    )
    nodes, (src, dst) = _factorize(edges["a"], edges["b"])
    parent = list(range(len(nodes)))
    in_forest = np.zeros(edges.num_rows, bool)

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge, endpoints in enumerate(zip(src.tolist(), dst.tolist())):
        src_root, dst_root = map(find_root, endpoints)
        parent[src_root], in_forest[edge] = dst_root, src_root != dst_root
    yield from edges.select(["link"]).filter(in_forest).to_batches()


def _factorize(*columns: pa.ChunkedArray) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the sorted distinct values, and each column encoded as indices into them."""
    values = pc.unique(
        pa.chunked_array([chunk for column in columns for chunk in column.chunks])
    ).sort()
    return values, [pc.index_in(column, values).to_numpy() for column in columns]
