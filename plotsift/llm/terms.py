"""Count the terms of a corpus by group, with map-side aggregation before the shuffle.

A *term* is a run of ASCII letters and non-ASCII characters. Only A-Z are lowercased, so that the terms do not depend
on the Unicode version.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plotsift.llm.arrays import parent_indices, raw_bytes
from plotsift.llm.text import Segments, batch_by_bytes, sanitize_utf8

# A task flushes its buffered counts once they reach this size.
COUNT_BUFFER_BYTES = 48 << 20


def extract_terms(texts: pa.Array) -> Segments:
    """Extract the terms of each text in order of occurrence."""
    data, bounds = raw_bytes(texts)
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    in_term = is_letter | (data >= 0x80)
    is_boundary = np.append(True, ~in_term)
    is_boundary[bounds] = True
    is_term_start = in_term & is_boundary[:-1]
    term_bytes = np.where(is_letter, lowercased, data)[in_term]
    offsets = np.append(np.flatnonzero(is_term_start[in_term]), len(term_bytes))
    terms = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(term_bytes)
    )
    encoded = terms.dictionary_encode()
    term_bounds = np.searchsorted(np.flatnonzero(is_term_start), bounds)
    return Segments(
        encoded.dictionary, np.asarray(encoded.indices, np.int64), term_bounds
    )


def partial_term_counts(
    docs: DataFrame, keys: Sequence[str], buffer_bytes: int = COUNT_BUFFER_BYTES
) -> DataFrame:
    """Return partial term frequencies (``uses``) and document frequencies (``documents``) by ``keys`` and ``term``.

    Sum both counts by ``keys`` and ``term`` to get the totals. ``docs`` must have ``text`` and the non-null string key
    columns. However frequent a term is, a task emits it only once per group for every ``buffer_bytes`` of counts.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _TermCounter(keys)
        for batch in batches:
            offset = 0
            for texts in batch_by_bytes(batch["text"]):
                counter.add(batch.slice(offset, len(texts)))
                offset += len(texts)
                if counter.bytes >= buffer_bytes:
                    yield from counter.totals()
                    counter = _TermCounter(keys)
        yield from counter.totals()

    schema = ", ".join(
        [*(f"{key} string" for key in keys), "term string, uses long, documents long"]
    )
    return docs.select(*keys, sanitize_utf8("text").alias("text")).mapInArrow(
        count_terms, schema
    )


class _TermCounter:
    """Accumulates term counts across batches. Term ids are local to each batch until ``totals`` merges them."""

    _ROWS_AT_ONCE = 1 << 16

    def __init__(self, keys: Sequence[str]):
        self._keys, self._groups = keys, {}
        self._terms: list[pa.Array] = []
        self._counts: list[np.ndarray] = []
        self.bytes = 0

    def add(self, docs: pa.RecordBatch) -> None:
        group_keys = zip(*(docs[key].to_pylist() for key in self._keys))
        doc_groups = np.array(
            [
                self._groups.setdefault(group_key, len(self._groups))
                for group_key in group_keys
            ]
        )
        terms = extract_terms(docs["text"])
        # Rank the documents by group so that a single sort orders all occurrences by term, group and document.
        doc_order = np.argsort(doc_groups, kind="stable")
        occurrences = np.sort(
            terms.index << 32 | np.argsort(doc_order)[parent_indices(terms.bounds)]
        )
        doc_starts = _find_run_starts(occurrences)
        term_ids = occurrences[doc_starts] >> 32
        group_ids = doc_groups[doc_order][occurrences[doc_starts] & 0xFFFFFFFF]
        starts = _find_run_starts(term_ids << 32 | group_ids)
        counts = np.diff(doc_starts[starts], append=len(occurrences)), np.diff(
            starts, append=len(term_ids)
        )
        self._counts.append(
            np.array(
                [
                    term_ids[starts] + sum(map(len, self._terms)),
                    group_ids[starts],
                    *counts,
                ],
                np.int32,
            )
        )
        self._terms.append(terms.distinct)
        self.bytes += (
            self._counts[-1].nbytes
            + terms.distinct.nbytes
            + 256 * len(set(doc_groups.tolist()))
        )

    def totals(self) -> Iterator[pa.RecordBatch]:
        if not sum(map(len, self._terms)):
            return
        merged = pa.concat_arrays(self._terms).dictionary_encode()
        term_ids, group_ids, term_freqs, doc_freqs = np.concatenate(
            self._counts, axis=1
        )
        pairs = np.asarray(merged.indices, np.int64)[term_ids] << 32 | group_ids
        order = np.argsort(pairs)
        starts = _find_run_starts(pairs[order])
        pairs = pairs[order[starts]]
        term_freqs, doc_freqs = (
            np.add.reduceat(counts[order], starts, dtype=np.int64)
            for counts in (term_freqs, doc_freqs)
        )

        vocabulary = merged.dictionary.cast(pa.string())
        key_arrays = {
            key: pa.array(values, pa.string())
            for key, values in zip(self._keys, zip(*self._groups))
        }
        for offset in range(0, len(pairs), self._ROWS_AT_ONCE):
            rows = slice(offset, offset + self._ROWS_AT_ONCE)
            key_columns = {
                key: values.take(pairs[rows] & 0xFFFFFFFF)
                for key, values in key_arrays.items()
            }
            counts = {
                "term": vocabulary.take(pairs[rows] >> 32),
                "uses": term_freqs[rows],
                "documents": doc_freqs[rows],
            }
            yield pa.record_batch(key_columns | counts)


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. The values must be non-negative."""
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))
