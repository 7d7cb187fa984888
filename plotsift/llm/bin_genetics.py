"""Grouping genetic algorithm for bin packing (Falkenauer, J. Heuristics 1996), run per island between migrations.

A *packing* is an array mapping each item to a bin id, with bins numbered consecutively. Each gene is an entire bin.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

DISPLACED = -1
_MAX_INJECTED_BINS = 6
_ELIMINATED_BINS = 3


class Island:
    """Evolves packings of items with the given lengths."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self.lengths = lengths.astype(np.int64)
        self.capacity = capacity
        self.random = rng

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population with best-fit decreasing, adding more noise to the sort key for each packing."""
        unassigned = np.full(len(self.lengths), DISPLACED)
        noisy_lengths = (
            self.lengths * self.random.normal(1, 0.005 * i, len(self.lengths))
            for i in range(count)
        )
        return [
            self._best_fit(unassigned, np.argsort(-lengths, kind="stable"))
            for lengths in noisy_lengths
        ]

    def evolve(
        self, packings: list[np.ndarray], population_size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Run steady-state evolution and return up to ``population_size`` of the fittest packings, best first."""
        population = {self.cost(bins): bins for bins in packings}
        lower_bound = self.fewest_bins()
        for _ in range(num_offspring):
            ranking = sorted(population)[:population_size]
            if ranking[0][0] <= lower_bound:
                break
            population = {cost: population[cost] for cost in ranking}
            parent_ranks = self.random.integers(len(ranking), size=(2, 2)).min(axis=1)
            child = self.mutate(
                self.cross(*(population[ranking[rank]] for rank in parent_ranks))
            )
            population[self.cost(child)] = child
        return [population[cost] for cost in sorted(population)[:population_size]]

    def cost(self, bins: np.ndarray) -> tuple[int, int]:
        """Return a sort key favouring fewer bins, then uneven loads, as a nearly empty bin is easier to eliminate."""
        loads = self._loads(bins)
        return len(loads), -int(loads @ loads)

    def fewest_bins(self) -> int:
        """Return the Martello-Toth L2 lower bound on the number of bins."""
        lengths = np.sort(self.lengths)
        prefix_sums = np.concatenate([[0], np.cumsum(lengths)])
        thresholds = np.unique(np.append(lengths[2 * lengths <= self.capacity], 0))
        low = np.searchsorted(lengths, thresholds)
        high = np.searchsorted(lengths, self.capacity - thresholds, "right")
        lower_bounds = (
            len(lengths)
            - high
            - (prefix_sums[low] - prefix_sums[high]) // self.capacity
        )
        return int(max(lower_bounds.max(), np.sum(2 * lengths > self.capacity)))

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject some of the donor's fullest bins, drop conflicting bins, and reinsert their items."""
        loads = self._loads(donor)
        candidate_bins = np.flatnonzero(loads >= np.median(loads))
        injected_bins = np.zeros(len(loads), bool)
        injected_bins[
            self.random.choice(
                candidate_bins, self.random.integers(1, _MAX_INJECTED_BINS + 1)
            )
        ] = True
        injected_items = injected_bins[donor]
        child = self._without(recipient, recipient[injected_items])
        child[injected_items] = recipient.max() + 1 + donor[injected_items]
        return self._refill(child)

    def mutate(self, bins: np.ndarray) -> np.ndarray:
        """Remove a few random bins, weighted by remaining capacity, and reinsert their items."""
        slack = self.capacity - self._loads(bins) + 0.1
        return self._refill(
            self._without(
                bins,
                self.random.choice(len(slack), _ELIMINATED_BINS, p=slack / slack.sum()),
            )
        )

    def _loads(self, bins: np.ndarray) -> np.ndarray:
        return np.bincount(bins + 1, self.lengths)[1:].astype(np.int64)

    @staticmethod
    def _without(bins: np.ndarray, dropped_bins: np.ndarray) -> np.ndarray:
        bin_ids = np.arange(bins.max() + 1)
        bin_ids[dropped_bins] = DISPLACED
        return bin_ids[bins]

    def _displaced(self, bins: np.ndarray) -> np.ndarray:
        items = np.flatnonzero(bins == DISPLACED)
        return items[np.argsort(-self.lengths[items], kind="stable")]

    def _refill(self, bins: np.ndarray) -> np.ndarray:
        """Swap displaced items with shorter ones where capacity allows, then assign the remainder using best fit."""
        slack = self.capacity - self._loads(bins)
        candidates = np.flatnonzero(np.append(slack > 0, False)[bins])
        candidate_bins = bins[candidates]
        candidate_lengths = self.lengths[candidates]
        for item in self._displaced(bins):
            gain = self.lengths[item] - candidate_lengths
            feasible = np.flatnonzero((gain > 0) & (gain <= slack[candidate_bins]))
            if len(feasible):
                best = feasible[
                    np.argmin(slack[candidate_bins[feasible]] - gain[feasible])
                ]
                bins[item], bins[candidates[best]] = candidate_bins[best], DISPLACED
                candidates[best], candidate_lengths[best] = item, self.lengths[item]
                slack[candidate_bins[best]] -= gain[best]
        return self._best_fit(bins, self._displaced(bins))

    def _best_fit(self, bins: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item to the fullest bin that can hold it, opening a new bin if none can."""
        in_use = np.bincount(bins + 1)[1:] > 0
        bins = np.append(np.cumsum(in_use) - 1, DISPLACED)[bins]
        slack = self.capacity - self._loads(bins)
        # Encode each open bin as slack * base + bin id, so a single integer key sorts by remaining capacity.
        base, num_bins = len(bins), len(slack)
        open_bins = np.sort((slack * base + np.arange(num_bins))[slack > 0]).tolist()
        assignments = []
        for scaled_length in (self.lengths[items] * base).tolist():
            index = bisect_left(open_bins, scaled_length)
            if index < len(open_bins):
                bin_key = open_bins.pop(index)
            else:
                bin_key = self.capacity * base + num_bins
                num_bins = num_bins + 1
            assignments.append(bin_key % base)
            if bin_key - scaled_length >= base:
                insort(open_bins, bin_key - scaled_length)
        bins[items] = assignments
        return bins
