"""Builds a trie of shared conversation prefixes to measure the savings from prefix caching or tree-structured batching.

1. Each turn is hashed to a 128-bit digest at scan time, so no text is shuffled. A conversation is a path of digests,
   split into several chunks if it is very long (:mod:`plotsift.llm.stretches`).
2. Paths are sorted and split into shards with a bounded number of turns. Each shard covers a range of prefixes, so a
   prefix or entire conversation shared by a third of the corpus spans many shards instead of causing skew.
3. Each shard dictionary-encodes its turns, builds a double-array trie of its paths (:mod:`plotsift.llm.double_array`),
   and traverses it to compute the nodes and their totals.
4. Only nodes on a shard's first or last path can also appear in another shard. These few *upper* nodes are merged
   globally; the *inner* nodes need no merging.

A chunk's *stem* is the node it starts from. For long conversations, all chunks after the first go through steps 2 to 4
in a preliminary pass, which computes the subtree totals below each stem.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plotsift.llm.arrays import (
    sizes_to_bounds,
    flat,
    parent_indices,
    batch_slices,
    to_binary,
    to_matrix,
)
from plotsift.llm.double_array import ROOT, DoubleArray
from plotsift.llm.spread import lookup_join
from plotsift.llm.stretches import DIGEST_BYTES, split_into_chunks, unpack_chunks
from plotsift.workspace import checkpoint

TURNS_PER_SHARD = 1 << 18
TURNS_PER_CHUNK = 1 << 12
STAT_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)

_ZERO_SUBTREE_TOTALS = "array(0L, 0L, 0L) AS below"
_SHARD_NODES_SCHEMA = """shard long, node binary, parent binary, upper boolean, conv_id long, depth long, parent_conv_id long,
    length long, leaf boolean, n_convs long, n_children long, n_leaves long, saved_tokens long, ends array<long>"""


@dataclass(frozen=True)
class PrefixTrie:
    """``inner`` and ``upper`` hold the final nodes. ``parts`` has one row per node and shard, with the ids ending there."""

    inner: DataFrame
    upper: DataFrame
    parts: DataFrame

    @property
    def nodes(self) -> DataFrame:
        """One row per distinct prefix of ``depth`` turns, including the empty prefix at the root.

        ``node`` and ``parent`` are prefix digests. ``n_convs`` counts the conversations that start with the prefix,
        ``conv_id`` is their minimum id, and ``parent_conv_id`` is the parent's ``conv_id``. ``n_leaves`` counts the
        leaves at or below the node. ``saved_tokens`` is the total length of the turns at or below it that need no
        reprocessing because another conversation shares them.
        """
        columns = ["node", "parent", *STAT_COLUMNS]
        return self.inner.select(*columns).union(self.upper.select(*columns))

    @property
    def endings(self) -> DataFrame:
        """One row per ``conv_id``, with the terminal ``node`` of that conversation."""
        return self.parts.selectExpr("explode(ends) AS conv_id", "node")

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the SHA-256 of the ascending, comma-separated ids ending at each node.

        An upper node's ids are serialized per shard and hashed incrementally, so they are never all in memory at once.
        """
        ids_csv = F.array_join(F.col("ends").cast("array<string>"), ",")
        partial_ids = self.parts.filter("upper AND size(ends) > 0").select(
            "node", "shard", ids_csv.alias("ids")
        )
        sorted_ids = partial_ids.repartition("node").sortWithinPartitions(
            "node", "shard"
        )
        hashed_upper = self.upper.join(
            sorted_ids.mapInArrow(_hash_ids, "node binary, digest string"),
            "node",
            "left",
        )
        columns = ["node", "parent", *STAT_COLUMNS]
        hashed_inner = self.inner.select(
            *columns, F.sha2(ids_csv, 256).alias("ends_sha256")
        )
        return hashed_inner.union(
            hashed_upper.selectExpr(*columns, "coalesce(digest, sha2('', 256))")
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    length: str | None = None,
    turns_per_shard: int = TURNS_PER_SHARD,
    turns_per_chunk: int = TURNS_PER_CHUNK,
) -> PrefixTrie:
    """Build the trie of all conversations in ``turns``, plus any ids in ``conversations`` that have no turns.

    Turns are compared by role and full text, regardless of length; null is treated as empty. A turn's length comes from
    the ``length`` column, such as a token count, and defaults to the number of code points in its text. Turns are sorted
    by ``order``, nulls first. Ties are broken by digest, so identical conversations get the same path. A duplicate row
    counts as an additional turn. Rows without an integer id are skipped, empty input gives no nodes, and other columns
    are ignored.

    A shard holds about ``turns_per_shard`` turns and a row at most ``turns_per_chunk``, so skewed input where one
    conversation has most of the turns is supported. Neither setting changes the result.
    """
    normalized_turns = turns.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(order).alias("turn"),
        *(
            F.coalesce(column, F.lit("")).alias(name)
            for name, column in (("role", role), ("text", text))
        ),
        F.coalesce(F.col(length) if length else F.length(text), F.lit(0))
        .cast("long")
        .alias("length"),
    )
    digest_expr = f"left(sha2(concat(octet_length(role), ':', role, text), 256), {2 * DIGEST_BYTES})"
    steps = normalized_turns.selectExpr(
        "id", f"struct(turn, unhex({digest_expr}) AS digest, length) AS step"
    )
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(F.col(id_col).cast("long").alias("id")), True
        )
    unsplit_paths, chunks = split_into_chunks(
        steps.filter("id IS NOT NULL"), turns_per_chunk
    )
    paths = unsplit_paths.selectExpr("*", _ZERO_SUBTREE_TOTALS)
    if chunks is not None:
        paths = checkpoint(
            paths.unionByName(
                _with_subtree_totals(chunks, turns_per_shard, turns_per_chunk)
            )
        )

    shard_nodes = checkpoint(_build_shard_nodes(paths, turns_per_shard))
    # Drop non-root stems: each is also the last node of an earlier chunk, which has its complete statistics.
    upper = checkpoint(
        _merged(shard_nodes.filter("upper")).filter("parent IS NOT NULL OR depth = 0")
    )

    # Backfill parent_conv_id for children of upper nodes, since it is only known after the merge.
    combined = shard_nodes.filter("NOT upper").unionByName(upper, True)
    unresolved = combined.filter("parent_conv_id IS NULL").drop("parent_conv_id")
    resolved = lookup_join(
        unresolved,
        upper.selectExpr("node AS parent", "conv_id AS parent_conv_id"),
        "parent",
        "node",
    )
    nodes = combined.filter("parent_conv_id IS NOT NULL").unionByName(resolved)
    return PrefixTrie(nodes.filter("NOT upper"), nodes.filter("upper"), shard_nodes)


def _build_shard_nodes(paths: DataFrame, turns_per_shard: int) -> DataFrame:
    def build_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard in enumerate(
            _split_into_shards(batches, turns_per_shard),
            TaskContext.get().partitionId() << 32,
        ):
            yield _traverse_shard(shard, shard_id)

    return (
        paths.repartitionByRange("path", "id")
        .sortWithinPartitions("path", "id")
        .mapInArrow(build_nodes, _SHARD_NODES_SCHEMA)
    )


def _with_subtree_totals(
    chunks: DataFrame, turns_per_shard: int, turns_per_chunk: int
) -> DataFrame:
    """Add ``below``: the children, leaves and saved tokens that deeper chunks contribute to each chunk's last node.

    A stem's totals propagate only through its minimum conversation id, so every ancestor counts them exactly once.
    """
    continuation_nodes = _build_shard_nodes(
        chunks.filter("start > 0").selectExpr("*", _ZERO_SUBTREE_TOTALS),
        turns_per_shard,
    )
    stems = _merged(checkpoint(continuation_nodes.filter("upper"))).filter(
        "parent IS NULL"
    )
    stem_totals = stems.selectExpr(
        "conv_id AS id",
        f"depth - {turns_per_chunk} AS start",
        "n_children",
        "n_leaves - 1 AS n_leaves",
        "saved_tokens",
    )
    bottom_up_window = Window.partitionBy("id").orderBy(F.desc("start"))
    subtree_totals = F.array(
        "n_children",
        F.sum("n_leaves").over(bottom_up_window),
        F.sum("saved_tokens").over(bottom_up_window),
    )
    chunk_totals = (
        chunks.select("id", "start")
        .join(stem_totals.hint("merge"), ["id", "start"], "left")
        .fillna(0)
    )
    return chunks.join(
        chunk_totals.select("id", "start", subtree_totals.alias("below")).hint("merge"),
        ["id", "start"],
    )


def _merged(shard_nodes: DataFrame) -> DataFrame:
    """Aggregate the per-shard statistics of the upper nodes, correcting for double counting across shards.

    The nodes a shard shares with an earlier shard are a prefix of its first path. Each repeated node saves its turn one
    more time and must not count as a new child of its parent. If it was a leaf in the earlier shard, that leaf is
    subtracted, because it was either counted twice or is not a leaf in the full trie.
    """
    was_leaf = F.lag("leaf").over(Window.partitionBy("node", "parent").orderBy("shard"))
    flagged = shard_nodes.withColumn("was_leaf", was_leaf).withColumn(
        "repeated", F.col("was_leaf").isNotNull()
    )
    bottom_up_window = Window.partitionBy("shard", "repeated").orderBy(F.desc("depth"))

    def sum_over_repeated(value_expr: str) -> Column:
        return F.sum(F.expr(f"if(repeated, {value_expr}, 0)")).over(bottom_up_window)

    corrected = flagged.withColumns(
        {
            "saved_tokens": F.col("saved_tokens") + sum_over_repeated("length"),
            "n_children": F.col("n_children")
            - (sum_over_repeated("1") > 1).cast("long"),
            "n_leaves": F.col("n_leaves") - sum_over_repeated("int(was_leaf)"),
        }
    )
    sum_aggs = (
        F.sum(name).alias(name)
        for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")
    )
    min_aggs = (F.min(name).alias(name) for name in ("conv_id", "parent_conv_id"))
    return corrected.groupBy("node", "parent", "upper", "depth").agg(
        *min_aggs, *sum_aggs
    )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], turns_per_shard: int
) -> Iterator[pa.Table]:
    """Split a partition's sorted paths into shards of ``turns_per_shard`` turns, or up to twice that. Stems count as turns."""
    buffer, num_turns = [], 0
    for batch in batches:
        bounds = flat(batch["lengths"])[1]
        for row_slice in batch_slices(bounds, turns_per_shard):
            buffer.append(batch[row_slice])
            num_turns += bounds[row_slice.stop] - bounds[row_slice.start]
            if num_turns >= turns_per_shard:
                yield pa.Table.from_batches(buffer)
                buffer, num_turns = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _traverse_shard(shard: pa.Table, shard_id: int) -> pa.RecordBatch:
    """Return one shard's nodes with their shard-local statistics. Stems are children of the double array's root."""
    conv_ids = shard["id"].to_numpy()
    lengths = flat(shard["lengths"])[0]
    digests, step_depths, step_node_ids, bounds = unpack_chunks(shard)
    path_index = parent_indices(bounds)
    step_levels = np.arange(len(path_index)) - bounds[path_index] + 1
    labels = _dense_ids(digests, np.argsort(step_levels, kind="stable"))
    trie = DoubleArray.of(labels, bounds)
    step_slots = trie.walk(labels, bounds)
    last_slots = step_slots[bounds[1:] - 1]
    is_final = ~shard["continues"].to_numpy()

    def scatter_to_slots(step_values: np.ndarray) -> np.ndarray:
        values = np.zeros((len(trie.check), *step_values.shape[1:]), step_values.dtype)
        values[step_slots] = step_values
        return values

    depth = scatter_to_slots(step_depths)
    length = scatter_to_slots(lengths)
    node_ids = scatter_to_slots(step_node_ids)
    conv_counts = np.bincount(step_slots, minlength=len(trie.check))
    min_conv_ids = np.full(len(trie.check), conv_ids.max())
    np.minimum.at(min_conv_ids, step_slots, conv_ids[path_index])
    fan_outs = trie.fan_outs()
    stats = np.column_stack([fan_outs, fan_outs == 0, (conv_counts - 1) * length])
    np.add.at(stats, last_slots, to_matrix(shard["below"], 3))
    child_counts, (leaf_counts, saved_tokens) = (
        stats[:, 0],
        trie.subtree_sums(stats[:, 1:], scatter_to_slots(step_levels)).T,
    )

    is_upper = trie.check == ROOT
    is_upper[
        np.concatenate(
            [
                [ROOT],
                step_slots[: bounds[1]],
                step_slots[bounds[-2] :],
                last_slots[~is_final],
            ]
        )
    ] = True
    slots = np.flatnonzero(conv_counts)
    parents = trie.check[slots]
    end_bounds = sizes_to_bounds(
        np.bincount(last_slots[is_final], minlength=len(trie.check))[slots]
    )
    return pa.record_batch(
        {
            "shard": np.full(len(slots), shard_id),
            "node": _digests_to_binary(node_ids[slots]),
            "parent": _digests_to_binary(node_ids).take(
                pa.array(parents, mask=parents == ROOT)
            ),
            "upper": is_upper[slots],
            "conv_id": min_conv_ids[slots],
            "depth": depth[slots],
            "parent_conv_id": pa.array(min_conv_ids[parents], mask=is_upper[parents]),
            "length": length[slots],
            "leaf": fan_outs[slots] == 0,
            "n_convs": conv_counts[slots],
            "n_children": child_counts[slots],
            "n_leaves": leaf_counts[slots],
            "saved_tokens": saved_tokens[slots],
            "ends": pa.ListArray.from_arrays(
                end_bounds,
                conv_ids[is_final][np.argsort(last_slots[is_final], kind="stable")],
            ),
        }
    )


def _dense_ids(digests: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Dictionary-encode turn digests by first appearance in ``order``. Level order gives siblings adjacent ids."""
    labels = np.zeros(len(order), np.int64)
    labels[order] = _digests_to_binary(digests[order]).dictionary_encode().indices
    return labels


def _digests_to_binary(digests: np.ndarray) -> pa.Array:
    return to_binary(digests.ravel(), 2 * np.arange(len(digests) + 1))


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        zip(batch["node"].to_pylist(), batch["ids"]) for batch in batches
    )
    for node, node_rows in groupby(rows, itemgetter(0)):
        digest = hashlib.sha256()
        for i, (_, ids) in enumerate(node_rows):
            digest.update(b"," if i else b"")
            digest.update(ids.as_buffer())
        yield pa.record_batch({"node": [node], "digest": [digest.hexdigest()]})
