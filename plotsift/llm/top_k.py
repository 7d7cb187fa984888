"""Exact maximum inner product search using the threshold algorithm (Fagin, Lotem and Naor, PODS 2001).

Candidates are hash-partitioned into blocks of bounded size. Each block is sorted once along every dimension and
written to shared storage. Each task holds a group of queries and streams the blocks, which avoids replicating both
sides in a shuffle. A query scans a block's sorted lists from the highest-scoring end and scores each row it visits.
It stops as soon as no unseen row can beat or tie its k-th result, and that threshold carries over to the next block.

The scan terminates early when a few dimensions dominate the score. On dense, unstructured vectors it visits nearly
every row; queries are scanned in batches, so this costs no more than one matrix multiplication.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from plotsift.llm.arrays import to_matrix
from plotsift.llm.files import resolve_filesystem, qualify_path
from plotsift.workspace import checkpoint, new_checkpoint_path

BLOCK_ROWS = 16_384

_BLOCK_COMPONENTS = 1 << 22
_QUERIES_PER_SCAN = 128
_NO_SCORE = np.iinfo(np.int64).min + 1


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_self: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (1-based), ``id_col`` and ``score``.

    Ids and components are integers (see :func:`plotsift.llm.vectors.quantize`), so scores are exact; a score that
    could overflow 63 bits raises an error. Ties go to the smaller id. Rows with a null id, vector or component are
    dropped, and shorter vectors are zero-padded. Rows are deduplicated; different queries with the same id share
    one ranking. The result is empty if either input is empty, and other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    query_df, candidate_df = (
        checkpoint(_filter_valid_vectors(df, id_col, vector_col))
        for df in (queries, candidates)
    )
    shapes = [
        df.selectExpr("count(*)", "max(size(vector))").first()
        for df in (query_df, candidate_df)
    ]
    dim = max(size or 1 for _, size in shapes)
    block_rows = max(1, min(block_rows, _BLOCK_COMPONENTS // dim))
    (n_queries, _), (n_candidates, _) = shapes
    n_blocks = max(1, math.ceil(n_candidates / block_rows))
    folder = _write_blocks(candidate_df, n_blocks, dim)

    # If there are too few queries to use all cores, replicate them and have each replica search a subset of the blocks.
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_groups = max(
        1,
        math.ceil(n_queries / block_rows),
        min(n_cores, n_queries // _QUERIES_PER_SCAN),
    )
    n_replicas = max(1, min(n_blocks, n_cores // n_groups))

    def search_blocks(query_group: pa.Table) -> pa.Table:
        query_ids = query_group["id"].to_numpy()
        vectors = to_matrix(query_group["vector"], dim)
        ids, scores = _empty_results(len(vectors), k)
        for block in _read_blocks(
            folder, slice(query_group["task"][0].as_py() % n_replicas, None, n_replicas)
        ):
            ids, scores, _ = block.search(
                vectors, k, query_ids if exclude_self else None, (ids, scores)
            )
        row, col = np.nonzero(scores != _NO_SCORE)
        return pa.table(
            {"query_id": query_ids[row], "id": ids[row, col], "score": scores[row, col]}
        )

    first_task_sql = f"int(pmod(xxhash64(id, vector), {n_groups})) * {n_replicas}"
    tasks_df = query_df.selectExpr(
        "*",
        f"explode(sequence({first_task_sql}, {first_task_sql} + {n_replicas - 1})) AS task",
    )
    by_task = tasks_df.repartitionById(n_groups * n_replicas, "task").groupBy("task")
    local_top_k_df = by_task.applyInArrow(
        search_blocks, "query_id long, id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked_df = local_top_k_df.withColumn("rank", rank).filter(F.col("rank") <= k)
    return ranked_df.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _write_blocks(candidates: DataFrame, n_blocks: int, dim: int) -> str:
    """Write each block's sorted lists to its own file in a new shared folder, and return the folder's URI."""

    def sort_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        return pa.table(
            {
                "lists": [
                    SortedLists(
                        block["id"].to_numpy(), to_matrix(block["vector"], dim)
                    ).to_bytes()
                ]
            }
        )

    folder = new_checkpoint_path(candidates.sparkSession, "sorted-lists")
    bucketed_df = candidates.selectExpr(
        "*", f"int(pmod(xxhash64(id, vector), {n_blocks})) AS block"
    )
    lists_df = (
        bucketed_df.repartitionById(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(sort_block, "lists binary")
    )
    lists_df.write.option("maxRecordsPerFile", 1).parquet(folder)
    return qualify_path(candidates.sparkSession, folder)


def _read_blocks(folder: str, block_slice: slice) -> Iterator[SortedLists]:
    filesystem, root = resolve_filesystem(folder)
    listing = filesystem.get_file_info(fs.FileSelector(root))
    for path in sorted(
        entry.path for entry in listing if entry.base_name.startswith("part-")
    )[block_slice]:
        with filesystem.open_input_file(path) as file:
            serialized_blocks = (
                pq.ParquetFile(file).read(use_threads=False)["lists"].to_pylist()
            )
        yield from map(SortedLists.from_bytes, serialized_blocks)


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    if not isinstance(
        df.select(vector_col).schema[0].dataType.elementType, IntegralType
    ):
        raise TypeError(f"The components of {vector_col} must be integers.")
    typed_df = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<long>").alias("vector"),
    )
    return typed_df.filter(
        "id IS NOT NULL AND size(array_compact(vector)) = array_size(vector)"
    ).distinct()


class SortedLists:
    """A block of candidates ordered by id, with row indices sorted along each dimension."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, rows: np.ndarray | None = None
    ):
        self.ids = ids
        self.vectors = vectors.astype(np.int64)
        self.rows = np.argsort(vectors, axis=0) if rows is None else rows

    def to_bytes(self) -> bytes:
        min_dtype = np.min_scalar_type(min(self.vectors.min(), ~self.vectors.max()))
        rows = self.rows.astype(np.min_scalar_type(len(self.ids)))
        buffer = io.BytesIO()
        np.savez(
            buffer, ids=self.ids, vectors=self.vectors.astype(min_dtype), rows=rows
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> SortedLists:
        return cls(**np.load(io.BytesIO(data)))

    def search(
        self,
        queries: np.ndarray,
        k: int,
        skip: np.ndarray | None = None,
        best: tuple[np.ndarray, ...] | None = None,
    ) -> tuple[np.ndarray, ...]:
        """Return each query's top-k ids and scores, highest score first, and the number of rows scored for it.

        ``skip`` holds one id to exclude per query. ``best`` holds the top ids and scores from previous blocks.
        """
        max_abs_scores = np.abs(queries.astype(float)) @ np.abs(
            self.vectors.astype(float)
        ).max(axis=0, initial=0)
        if max_abs_scores.max(initial=0) >= 2.0**63 * (1 - 1e-9):
            raise OverflowError(
                "An inner product may not fit 63 bits; scale the vectors down."
            )
        # Multiplication is much faster in float64, and is exact for integers below 2 ** 53.
        vectors = (
            self.vectors.astype(float)
            if max_abs_scores.max(initial=0) < 2.0**52
            else self.vectors
        )
        ids, scores = map(np.copy, best or _empty_results(len(queries), k))
        n_scored = np.zeros(len(queries), np.int64)

        for start in range(0, len(queries), _QUERIES_PER_SCAN):
            active = np.arange(start, min(start + _QUERIES_PER_SCAN, len(queries)))
            seen, depth = np.zeros(len(self.ids), bool), 0
            while len(active) and not seen.all():
                weights = queries[active]
                next_depth = min(len(self.ids), max(4, 2 * depth))
                new_rows = np.flatnonzero(self._met(weights, depth, next_depth) & ~seen)
                seen[new_rows], depth = True, next_depth
                new_scores = (
                    weights.astype(vectors.dtype) @ vectors[new_rows].T
                ).astype(np.int64)
                if skip is not None:
                    new_scores[skip[active, None] == self.ids[new_rows]] = _NO_SCORE
                ids[active], scores[active] = _merged(
                    ids[active], scores[active], self.ids[new_rows], new_scores
                )
                n_scored[active] += len(new_rows)
                high, low = np.take_along_axis(
                    self.vectors, self.rows[[-depth, depth - 1]], axis=0
                )
                upper_bound = np.maximum(weights * high, weights * low).sum(axis=1)
                active = active[scores[active, -1] <= upper_bound]
        return ids, scores, n_scored

    def _met(self, weights: np.ndarray, depth: int, next_depth: int) -> np.ndarray:
        """Return a mask of rows between two depths of the lists the queries scan. A zero query scans every list."""
        mask = np.zeros(len(self.ids), bool)
        mask[self.rows[::-1][depth:next_depth, (weights > 0).any(axis=0)]] = True
        mask[
            self.rows[
                depth:next_depth,
                (weights < 0).any(axis=0) | (~weights.any(axis=1)).any(),
            ]
        ] = True
        return mask


def _empty_results(n_queries: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    return np.zeros((n_queries, k), np.int64), np.full((n_queries, k), _NO_SCORE)


def _merged(
    ids: np.ndarray, scores: np.ndarray, new_ids: np.ndarray, new_scores: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge newly scored candidates into each query's current top-k results."""
    n_queries, k = scores.shape
    row, col = np.nonzero(new_scores >= scores[:, -1:])
    query_idx = np.concatenate([np.repeat(np.arange(n_queries), k), row])
    all_ids = np.append(ids, new_ids[col])
    all_scores = np.append(scores, new_scores[row, col])
    order = np.lexsort((all_ids, -all_scores, query_idx))
    top_idx = order[
        np.searchsorted(query_idx[order], np.arange(n_queries))[:, None] + np.arange(k)
    ]
    return all_ids[top_idx], all_scores[top_idx]
