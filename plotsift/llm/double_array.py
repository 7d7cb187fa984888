"""A double-array trie (Aoe, IEEE Transactions on Software Engineering 1989).

Each node occupies a *slot*, with the root at slot 0. The edge with label c leads from slot s to slot
``t = base[s] + c`` and exists if ``check[t] = s``. The children of all nodes are interleaved in the same arrays, so
they need about one entry per node even though any node may use any label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ROOT, NOWHERE = 0, -1

_POSITIONS_PER_BATCH = 1024
_CHILDREN_PER_BATCH = 32


def iter_levels(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth, yield the indices of the ragged paths that reach it and their offsets in the flat array."""
    paths = np.arange(len(bounds) - 1)
    offsets = bounds[:-1]
    while (is_active := offsets < bounds[paths + 1]).any():
        paths = paths[is_active]
        offsets = offsets[is_active]
        yield paths, offsets
        offsets = offsets + 1


@dataclass(frozen=True)
class DoubleArray:
    base: np.ndarray
    check: np.ndarray

    @classmethod
    def of(cls, labels: np.ndarray, bounds: np.ndarray) -> DoubleArray:
        """Build a trie from ragged paths of dense, zero-based labels. It is most compact if sibling labels are adjacent."""
        parents, edge_labels = _build_edges(labels, bounds)
        fan_out = np.bincount(parents, minlength=len(parents) + 1)
        first_edge = np.cumsum(fan_out) - fan_out
        base = np.zeros(len(fan_out), np.int64)
        allocator = _SlotAllocator(len(fan_out))

        # First-fit decreasing (Tarjan and Yao, CACM 1979). A single child fits in any free slot, so those fill the gaps.
        branch_nodes = np.flatnonzero(fan_out > 1)
        for node in branch_nodes[
            np.argsort(-fan_out[branch_nodes], kind="stable")
        ].tolist():
            child_labels = edge_labels[
                first_edge[node] : first_edge[node] + fan_out[node]
            ]
            base[node] = (
                allocator.take(child_labels - child_labels[0]) - child_labels[0]
            )
        unary_nodes = np.flatnonzero(fan_out == 1)
        base[unary_nodes] = (
            np.flatnonzero(allocator.free)[: len(unary_nodes)]
            - edge_labels[first_edge[unary_nodes]]
        )

        slots = np.append(ROOT, base[parents] + edge_labels)
        trie = cls(
            np.zeros(slots.max() + 1, np.int32),
            np.full(slots.max() + 1, NOWHERE, np.int32),
        )
        trie.base[slots], trie.check[slots[1:]] = base, slots[parents]
        return trie

    def follow(self, slots: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the child slot for each slot and label, or ``NOWHERE`` if there is no such edge."""
        target = self.base[slots] + labels
        in_range = (slots != NOWHERE) & (target >= 0) & (target < len(self.check))
        return np.where(
            in_range & (self.check.take(target, mode="clip") == slots), target, NOWHERE
        )

    def walk(self, labels: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Traverse each path from the root and return the slot reached at every step."""
        current_slots = np.full(len(bounds) - 1, ROOT)
        visited_slots = np.zeros(len(labels), np.int64)
        for paths, offsets in iter_levels(bounds):
            current_slots[paths] = visited_slots[offsets] = self.follow(
                current_slots[paths], labels[offsets]
            )
        return visited_slots

    def fan_outs(self) -> np.ndarray:
        return np.bincount(self.check[self.check != NOWHERE], minlength=len(self.check))

    def subtree_sums(self, values: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each slot and its descendants. Unused slots must have depth 0."""
        totals = values.copy()
        order = np.argsort(-depths, kind="stable")
        for level in np.split(order, np.flatnonzero(np.diff(depths[order])) + 1)[:-1]:
            np.add.at(totals, self.check[level], totals[level])
        return totals


def _build_edges(
    labels: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent and edge label of each node from 1 onwards, sorted by (parent, label). Node 0 is the root."""
    alphabet_size = int(labels.max(initial=0)) + 1
    current_nodes = np.zeros(len(bounds) - 1, np.int64)
    edges = [np.zeros(0, np.int64)]
    num_nodes = 1
    for paths, offsets in iter_levels(bounds):
        unique_edges, edge_indices = np.unique(
            current_nodes[paths] * alphabet_size + labels[offsets], return_inverse=True
        )
        current_nodes[paths] = num_nodes + edge_indices
        edges.append(unique_edges)
        num_nodes += len(unique_edges)
    return np.divmod(np.concatenate(edges), alphabet_size)


class _SlotAllocator:
    """Allocates free slots. Each search resumes from the last allocation, restarting when the size class changes."""

    def __init__(self, num_nodes: int):
        self.free = np.arange(num_nodes) != ROOT
        self._start = self._size_class = 0

    def take(self, offsets: np.ndarray) -> int:
        """Allocate slots at the ascending ``offsets`` from a start position where all are free, and return that position."""
        if len(offsets).bit_length() != self._size_class:
            self._start, self._size_class = 0, len(offsets).bit_length()
        while not len(candidates := self._fitting(offsets)):
            self._start += _POSITIONS_PER_BATCH
        self._start = int(candidates[0])
        self.free[self._start + offsets] = False
        return self._start

    def _fitting(self, offsets: np.ndarray) -> np.ndarray:
        end = self._start + _POSITIONS_PER_BATCH
        if end + offsets[-1] > len(self.free):
            self.free = np.append(self.free, np.ones(end + offsets[-1], bool))
        candidates = self._start + np.flatnonzero(self.free[self._start : end])
        for batch_start in range(1, len(offsets), _CHILDREN_PER_BATCH):
            if not len(candidates):
                break
            candidates = candidates[
                self.free[
                    offsets[batch_start : batch_start + _CHILDREN_PER_BATCH, None]
                    + candidates
                ].all(axis=0)
            ]
        return candidates
