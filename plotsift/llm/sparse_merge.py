"""Compute the divergence between two smoothed term distributions from sparse counts, using exact integer arithmetic."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Fixed-point scale: probabilities are stored as integer billionths.
SCALE = 10**9

_RUN = 8


def galloping_search(needles: np.ndarray, haystack: np.ndarray) -> np.ndarray:
    """Return the leftmost insertion index of each needle in ``haystack``. Both arrays must be sorted ascending.

    Each search starts at the previous result, doubles its stride until it overshoots, and then binary searches the
    last stride (Bentley and Yao 1976), so its cost is logarithmic in the gap between results. The needles are split
    into runs that are searched in vectorized lockstep; the first needle of each run uses a plain binary search.
    """
    indices = np.zeros(len(needles), np.int64)
    indices[::_RUN] = np.searchsorted(haystack, needles[::_RUN])
    # Append a sentinel so that every search terminates.
    padded = np.append(haystack.astype(np.int64), np.iinfo(np.int64).max)
    for offset in range(1, _RUN):
        targets = needles[offset::_RUN]
        low = indices[offset - 1 :: _RUN][: len(targets)].copy()
        high, stride = low.copy(), 1
        active = np.flatnonzero(padded[high] < targets)
        while len(active):
            low[active] = high[active] + 1
            high[active] = np.minimum(high[active] + stride, len(haystack))
            active = active[padded[high[active]] < targets[active]]
            stride = 2 * stride
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = padded[middle] < targets[active]
            low[active[is_below]], high[active[~is_below]] = (
                middle[is_below] + 1,
                middle[~is_below],
            )
            active = active[low[active] < high[active]]
        indices[offset::_RUN] = low
    return indices


def intersect(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the common values in two strictly ascending arrays, by galloping search of the longer."""
    if len(a) > len(b):
        return intersect(b, a)[::-1]
    insertion_indices = galloping_search(a, b)
    common_indices = np.flatnonzero(b[np.minimum(insertion_indices, len(b) - 1)] == a)
    return common_indices, insertion_indices[common_indices]


@dataclass(frozen=True)
class SparseCounts:
    """One group's ``counts`` of its observed ``terms`` (ascending). ``mass`` is the smoothed total over all terms."""

    terms: np.ndarray
    counts: np.ndarray
    mass: int
    smoothing: int

    def share(self, counts: np.ndarray) -> np.ndarray:
        fits_int64 = (
            max((int(counts.max(initial=0)) + self.smoothing) * SCALE, self.mass)
            < 2**63
        )
        smoothed = counts.astype(np.int64 if fits_int64 else object) + self.smoothing
        return (1 + smoothed * SCALE // max(self.mass, 1)).astype(np.int64)


def compute_divergences(
    a: SparseCounts, b: SparseCounts, vocab_size: int
) -> tuple[int, int]:
    """Return the chi-squared divergence ``sum((p - q) ** 2 // q)`` of ``a`` (p) from ``b`` (q), and the reverse.

    All unseen terms in a group have the same smoothed probability, so the contribution of a term missing from both
    groups is computed once and multiplied by the number of such terms in the vocabulary.
    """
    a_indices, b_indices = intersect(a.terms, b.terms)
    p, q = a.share(a.counts), b.share(b.counts)
    unseen_p, unseen_q = (group.share(np.zeros(1, np.int64)) for group in (a, b))
    cases = [
        (p[a_indices], q[b_indices], 1),
        (np.delete(p, a_indices), unseen_q, 1),
        (unseen_p, np.delete(q, b_indices), 1),
        (unseen_p, unseen_q, vocab_size - len(p) - len(q) + len(a_indices)),
    ]
    forward = backward = 0
    for a_probs, b_probs, multiplicity in cases:
        squared_diffs = (a_probs - b_probs) ** 2
        forward += multiplicity * int((squared_diffs // b_probs).sum())
        backward += multiplicity * int((squared_diffs // a_probs).sum())
    return forward, backward
