"""Split conversations into chunks of bounded length, each carrying the id of its parent node in the trie.

A node's id is the XOR of the 128-bit hashes of every (turn, depth) pair leading to it (Zobrist 1970). Every task
therefore computes the same ids, and the ids of a long conversation follow from a single running XOR over its
*chunks*, without any task seeing all its turns. A chunk's parent node is also referred to as its ``stem``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plotsift.llm.arrays import parent_indices, raw_bytes, splitmix64
from plotsift.llm.spread import find_hot_keys, with_row_numbers
from plotsift.workspace import checkpoint

DIGEST_BYTES = 16


def split_into_chunks(
    steps: DataFrame, turns_per_chunk: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the single-chunk conversations and the chunks of longer conversations (``None`` if there are none).

    ``steps`` has a conversation ``id`` and a nullable ``step`` struct that sorts in turn order and holds the turn's
    ``digest`` and ``length``. Each chunk has that ``id``, its parent node's depth as ``start``, the parent id and turn
    digests as ``path``, their ``lengths``, and whether the conversation ``continues`` after it.
    """
    steps = checkpoint(steps)
    long_conversations = find_hot_keys(
        steps.filter("step IS NOT NULL"), ["id"], turns_per_chunk
    )
    short_conversations = (
        steps.join(long_conversations.lookup, "id", "left_anti")
        if long_conversations.count
        else steps
    )
    single_chunks = _collect_chunks(short_conversations, F.lit(0))
    if not long_conversations.count:
        return single_chunks, None

    numbered_steps = with_row_numbers(
        steps.filter("step IS NOT NULL").join(
            long_conversations.lookup, "id", "left_semi"
        ),
        "id",
        ["step"],
    )
    chunks = checkpoint(
        _collect_chunks(
            numbered_steps, F.col("place") - F.col("place") % turns_per_chunk
        )
    )
    totals = chunks.mapInArrow(
        _compute_digest_totals, "id long, start long, high long, low long"
    )
    window = Window.partitionBy("id").orderBy("start")
    parent_id_halves = (
        F.bit_xor(half).over(window).bitwiseXOR(F.col(half)) for half in ("high", "low")
    )
    parents = totals.select(
        "id",
        "start",
        F.unhex(
            F.concat(
                *(F.lpad(F.hex(half), DIGEST_BYTES, "0") for half in parent_id_halves)
            )
        ).alias("stem"),
        F.lead("start").over(window).isNotNull().alias("continues"),
    )
    with_parents = chunks.drop("continues").join(parents.hint("merge"), ["id", "start"])
    return single_chunks, checkpoint(
        with_parents.withColumn("path", F.overlay("path", "stem", 1)).drop("stem")
    )


def unpack_chunks(
    chunks: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the digest, depth and node id of each step in the chunks, including parent nodes, and the chunk bounds."""
    paths, byte_bounds = raw_bytes(chunks["path"])
    digests = paths.view(np.uint64).reshape(-1, 2)
    bounds = byte_bounds // DIGEST_BYTES
    chunk_indices = parent_indices(bounds)
    chunk_starts = bounds[:-1]
    depths = (
        np.arange(len(chunk_indices))
        + (chunks["start"].to_numpy() - chunk_starts)[chunk_indices]
    )

    hashes = splitmix64(digests ^ splitmix64(depths)[:, None])
    hashes[chunk_starts] = digests[chunk_starts]
    running_xor = np.bitwise_xor.accumulate(hashes)
    return (
        digests,
        depths,
        running_xor ^ (running_xor[chunk_starts] ^ hashes[chunk_starts])[chunk_indices],
        bounds,
    )


def _collect_chunks(steps: DataFrame, start: Column) -> DataFrame:
    """Aggregate steps into chunks, treating each as a complete conversation attached to the root (node id zero)."""
    grouped = steps.groupBy("id", start.cast("long").alias("start"))
    return grouped.agg(F.sort_array(F.collect_list("step")).alias("steps")).selectExpr(
        "id",
        "start",
        f"unhex(repeat('00', {DIGEST_BYTES}) || array_join(transform(steps, step -> hex(step.digest)), '')) AS path",
        "array(0L) || steps.length AS lengths",
        "false AS continues",
    )


def _compute_digest_totals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's XOR contribution to a node id as two integers, read big-endian so hex preserves byte order."""
    for batch in batches:
        _, _, node_ids, bounds = unpack_chunks(batch)
        high, low = node_ids[bounds[1:] - 1].view(">i8").astype(np.int64).T
        yield pa.record_batch(
            {"id": batch["id"], "start": batch["start"], "high": high, "low": low}
        )
