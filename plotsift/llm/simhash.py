"""Group near-duplicate texts by the Hamming distance between their 64-bit SimHash fingerprints.

If two fingerprints differ in at most k bits, they differ in at most one bit in one of ``k // 2 + 1`` segments.
Masking that bit with a wildcard makes the segment values equal, so an equi-join on single-wildcard variants finds
them (Zhang et al., SSDBM 2013). For even k, the last segment needs no wildcard: if all other segments differ in two
bits, it must match exactly (Qin et al., ICDE 2018). Every candidate is verified, and there are no false negatives.

The join runs on distinct segment values, and each variant matches at most two of them, so it has no hot keys and its
size is bounded by the number of possible values. Fingerprints that share a value are verified in blocks of bounded
size; large blocks are prefiltered by matching subsets of their remaining bits. Each task emits a spanning forest of
its matches instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotsift.llm.arrays import (
    sizes_to_bounds,
    flat,
    parent_indices,
    ranges,
    raw_bytes,
    batch_slices,
)
from plotsift.llm.components import find_duplicate_components
from plotsift.llm.spread import lookup_join, salt_rows
from plotsift.llm.text import apply_text_udf
from plotsift.operators.graph import MAX_EDGES_PER_TASK
from plotsift.operators.graph_tasks import local_roots
from plotsift.workspace import checkpoint, snapshot

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_SIZE = 512
MAX_BLOCK_SIZE = 32_768

# Two fingerprint arrays of the same shape, to be compared element-wise.
Comparison = tuple[np.ndarray, np.ndarray]

_SEED = 42
_SPACE_BYTE = 0x20
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_SHINGLES_PER_BATCH = 1 << 16
_COMPARISONS_PER_BATCH = 1 << 18
# Block pairs with at most this many comparisons are batched together to amortize array operation overhead.
_BRUTE_FORCE_THRESHOLD = 1 << 10
# Approximate cost of a random-access fingerprint comparison relative to a sequential one.
_LOOKUP_COST = 8


def fingerprint(
    text_col: str | Column = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute each text's SimHash as a signed long: the bits set in over half the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. Null, empty and whitespace-only texts hash to zero.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        normalized, starts, ends, bounds = _extract_shingles(texts, shingle_words)
        text_indices = parent_indices(bounds)
        hash_fn = xxhash.xxh64_intdigest
        byte_to_bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        ).astype(float)
        bit_counts = np.zeros((len(texts), 8, 8))
        for offset in range(0, len(starts), _SHINGLES_PER_BATCH):
            batch = slice(offset, offset + _SHINGLES_PER_BATCH)
            hashes = [
                hash_fn(normalized[a:b], _SEED)
                for a, b in zip(starts[batch].tolist(), ends[batch].tolist())
            ]
            low = text_indices[offset]
            high = text_indices[batch][-1] + 1
            bin_offsets = (text_indices[batch] - low) * 256
            for byte_index, byte_values in enumerate(
                np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8).T
            ):
                histogram = np.bincount(
                    bin_offsets + byte_values, minlength=(high - low) * 256
                ).reshape(-1, 256)
                bit_counts[low:high, byte_index] += histogram @ byte_to_bits
        majority = 2 * bit_counts.reshape(-1, 64) > np.diff(bounds)[:, None]
        return pa.array(
            np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
        )

    return apply_text_udf(simhash, text_col, "long")


def find_near_duplicate_texts(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, as defined by :func:`group_fingerprints`.

    Texts without words have fingerprint zero and are grouped like any other text. Empty input produces empty output.
    Other columns are ignored.
    """
    fingerprints = checkpoint(
        docs.select(
            F.col(id_col).alias("id"),
            fingerprint(text_col, shingle_words).alias("fingerprint"),
        )
    )
    return group_fingerprints(fingerprints, max_distance).withColumnRenamed(
        "id", id_col
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicate_texts` group, preserving all columns.

    Null ids sort last. If rows in a group share an id, the smallest text breaks the tie.
    """
    groups = checkpoint(
        find_near_duplicate_texts(
            docs, shingle_words, max_distance, id_col, text_col
        ).toDF("id", "print", "of")
    )
    id_flags = groups.groupBy("id").agg(
        F.expr("count(*) > 1 AS repeated"), F.expr("bool_or(id <=> of) AS wins")
    )
    flagged_ids = snapshot(
        id_flags.filter("repeated OR NOT wins").select("id", "wins"), count_if="wins"
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("key"))
    same_id = F.expr("key <=> id")
    unambiguous = keyed_docs.join(flagged_ids.lookup, same_id, "left_anti").select(
        "row"
    )
    if not flagged_ids.count:
        return unambiguous.select("row.*")

    # A non-unique id does not identify the row to keep, so match on the fingerprint as well.
    ambiguous = keyed_docs.join(flagged_ids.lookup.filter("wins"), same_id, "left_semi")
    ambiguous = ambiguous.withColumn("text", F.col("row")[text_col]).withColumn(
        "own", fingerprint("text", shingle_words)
    )
    candidates = ambiguous.join(
        groups.filter("id <=> of").distinct(), same_id & F.expr("own = print")
    )
    resolved = candidates.groupBy("of", F.expr("if(of IS NULL, print, 0)")).agg(
        F.min_by("row", "text").alias("row")
    )
    return unambiguous.union(resolved.select("row")).select("row.*")


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``component_id``, the smallest id in the connected component, to rows of ``id`` and ``fingerprint``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Duplicate rows are preserved. Rows with
    a null id still connect other rows but are ignored when choosing the component id. The input is read several
    times, so it should be materialized. Fingerprints with a hot segment value are split into blocks of ``block_size``
    or :func:`estimate_block_size`, whichever is larger. The block size does not affect the result.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be between 0 and 63 bits.")
    members = fingerprints.selectExpr("id", "fingerprint AS node")
    nodes = snapshot(
        members.groupBy("node").agg(
            F.count("*").alias("copies"), F.min("id").alias("first")
        )
    )
    block_size = max(block_size, estimate_block_size(nodes.count, max_distance))
    forest = _verify_candidates(
        _find_candidate_blocks(nodes.rows.select("node"), max_distance, block_size),
        max_distance,
    )
    grouped = lookup_join(
        members,
        find_duplicate_components(nodes.rows, forest).drop("copies"),
        "node",
        spread_by="id",
    )
    return grouped.selectExpr(
        "id", "node AS fingerprint", "coalesce(component_id, id) AS component_id"
    )


def segment_masks(max_distance: int) -> np.ndarray:
    """Return the bitmask of each segment. The first ``(max_distance + 1) // 2`` segments use wildcards.

    Wildcards increase the collision rate, so those segments are widened to minimize the expected number of collisions.
    """
    wildcard_segments = (max_distance + 1) // 2

    def estimate_collision_rate(bits: int) -> float:
        return (bits + wildcard_segments) / 2 ** (
            bits / max(wildcard_segments, 1)
        ) + 2 ** (bits - 64)

    wildcard_bits = (
        64
        if max_distance % 2
        else min(range(wildcard_segments, 64), key=estimate_collision_rate)
    )
    bounds = sorted(
        {*np.linspace(0, wildcard_bits, wildcard_segments + 1).astype(int).tolist(), 64}
    )
    return np.array(
        [(1 << high) - (1 << low) for low, high in pairwise(bounds)], np.uint64
    ).view(np.int64)


def estimate_block_size(num_fingerprints: int, max_distance: int) -> int:
    """Estimate a block size with headroom for unrelated fingerprints that collide on a segment value.

    Every pair of a value's blocks is shuffled, so only truly skewed values should be split into multiple blocks.
    """
    min_segment_bits = int(
        np.bitwise_count(segment_masks(max_distance).view(np.uint64)).min()
    )
    return min(2 * (num_fingerprints >> min_segment_bits), MAX_BLOCK_SIZE)


def iter_block_comparisons(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[Comparison]:
    """Yield batches of candidate fingerprint pairs from two blocks that may be within ``max_distance``.

    If the constant bits leave a distance budget of k, a matching pair must agree on one of k + 1 partitions of the
    varying bits. If that filter is not selective enough to save work, as with near duplicates, all pairs are yielded.
    """
    num_pairs = len(left) * len(right)
    if num_pairs > _COMPARISONS_PER_BATCH:
        matches = [
            _find_matching_ranges(mask, left, right)
            for mask in _parts(left, right, max_distance)
        ]
        if (
            _LOOKUP_COST * sum(match_counts.sum() for *_, match_counts in matches)
            < num_pairs
        ):
            for match in matches:
                yield from _expand_matching_ranges(*match)
            return
    for left_batch in np.array_split(left, -(-num_pairs // _COMPARISONS_PER_BATCH)):
        yield np.broadcast_arrays(left_batch[:, None], right)


def _extract_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the space-joined words, each shingle's start and end byte offsets, and each text's shingle bounds."""
    data, bounds = raw_bytes(texts)
    data = np.frombuffer(
        data.tobytes().lower().translate(_WHITESPACE_TO_SPACE), np.uint8
    )
    data = np.insert(data, bounds[1:], _SPACE_BYTE)
    bounds = bounds + np.arange(len(bounds))
    in_word = data != _SPACE_BYTE
    after_word = ~in_word & np.roll(in_word, 1)
    word_bounds = np.searchsorted(np.flatnonzero(after_word), bounds)
    normalized = data[in_word | after_word]
    word_starts = np.append(0, np.flatnonzero(normalized == _SPACE_BYTE) + 1)

    word_counts = np.diff(word_bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    start_indices = ranges(word_bounds[:-1], shingle_counts)
    end_indices = start_indices + np.repeat(
        np.minimum(word_counts, shingle_words), shingle_counts
    )
    return (
        normalized.tobytes(),
        word_starts[start_indices],
        word_starts[end_indices] - 1,
        sizes_to_bounds(shingle_counts),
    )


def _find_candidate_blocks(
    nodes: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return pairs of fingerprint blocks, ``left`` and ``right``, that cover every pair within ``max_distance``."""
    masks = segment_masks(max_distance)
    segments = nodes.select("node", F.explode(F.lit(masks)).alias("mask")).selectExpr(
        "*", "node & mask AS value"
    )
    segment_stats = checkpoint(
        segments.groupBy("value", "mask").agg(
            F.expr("bit_and(node) AS ones"),
            F.expr("bit_and(node) ^ bit_or(node) AS mixed"),
            F.expr(f"int(ceil(count(*) / {block_size})) AS salts"),
        )
    )
    hot_keys = snapshot(
        segment_stats.filter("salts > 1").select("value", "mask", "salts")
    )
    blocks = (
        salt_rows(segments, hot_keys, "node")
        .groupBy("value", "mask", "salt")
        .agg(F.collect_list("node").alias("all"))
    )

    join_keys = ["value", "mask", "salt"]
    pairs = _find_wildcard_matches(segment_stats, max_distance).withColumn(
        "salt", F.expr("explode(sequence(0, salts - 1))")
    )
    with_left = pairs.join(blocks, join_keys).selectExpr(
        "all AS left",
        "other AS value",
        "mask",
        "explode(sequence(if(other = value, salt, 0), other_salts - 1)) AS salt",
    )
    return with_left.join(blocks, join_keys).selectExpr("left", "all AS right")


def _find_wildcard_matches(segment_stats: DataFrame, max_distance: int) -> DataFrame:
    """Find pairs of segment values that differ only in a wildcard bit, pruning those whose fingerprints cannot match.

    Two values that share a variant have a one and a zero at the wildcard position, so each side of the join needs only
    half of the variants. A value with multiple fingerprints is also paired with itself.
    """
    wildcard_segments = segment_stats.filter(
        F.col("mask").isin(
            segment_masks(max_distance)[: (max_distance + 1) // 2].tolist()
        )
    )
    low_bit = "bit_count(~mask & (mask - 1))"
    wildcards = wildcard_segments.selectExpr(
        "*",
        f"explode(sequence({low_bit}, {low_bit} + bit_count(mask) - 1)) AS wildcard",
    )

    def build_variants(bit: int) -> DataFrame:
        filtered = wildcards.filter(f"getbit(value, wildcard) = {bit}")
        return filtered.withColumn(
            "variant", F.expr("value & ~shiftleft(1L, wildcard)")
        ).drop("value")

    joined = (
        build_variants(1)
        .alias("l")
        .join(build_variants(0).alias("r").hint("merge"), ["variant", "wildcard"])
    )
    neighbors = joined.filter(
        f"bit_count((l.ones ^ r.ones) & ~(l.mixed | r.mixed)) <= {max_distance}"
    ).selectExpr(
        "l.mask",
        "l.ones & l.mask AS value",
        "l.salts",
        "variant AS other",
        "r.salts AS other_salts",
    )
    return neighbors.union(
        segment_stats.filter("mixed != 0").select(
            "mask", "value", "salts", "value", "salts"
        )
    )


def _verify_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    def iter_matching_pairs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for a, b in _iter_comparisons(batch, max_distance):
            is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            if is_match.any():
                yield pa.record_batch({"a": a[is_match], "b": b[is_match]})

    def build_spanning_forest(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from local_roots(iter_matching_pairs(batch), MAX_EDGES_PER_TASK)

    return candidates.mapInArrow(build_spanning_forest, "node long, root long")


def _iter_comparisons(
    blocks: pa.RecordBatch, max_distance: int
) -> Iterator[Comparison]:
    """Yield the fingerprint comparisons for a batch of left and right block pairs."""
    (left, left_bounds), (right, right_bounds) = map(flat, blocks.columns)
    is_small = np.diff(left_bounds) * np.diff(right_bounds) <= _BRUTE_FORCE_THRESHOLD
    sizes = np.diff(left_bounds)[is_small]
    starts, match_counts = (
        np.repeat(values[is_small], sizes)
        for values in (right_bounds[:-1], np.diff(right_bounds))
    )
    yield from _expand_matching_ranges(
        left[ranges(left_bounds[:-1][is_small], sizes)], right, starts, match_counts
    )
    for row in np.flatnonzero(~is_small):
        left_slice, right_slice = (
            slice(*bounds[row : row + 2]) for bounds in (left_bounds, right_bounds)
        )
        yield from iter_block_comparisons(
            left[left_slice], right[right_slice], max_distance
        )


def _parts(left: np.ndarray, right: np.ndarray, max_distance: int) -> list[np.int64]:
    """Return bitmasks such that any pair from the two blocks within ``max_distance`` agrees on at least one."""
    varying_bits = np.bitwise_or.reduce(left ^ left[0]) | np.bitwise_or.reduce(
        right ^ right[0]
    )
    num_masks = (
        max_distance
        + 1
        - int(np.bitwise_count(((left[0] ^ right[0]) & ~varying_bits).view(np.uint64)))
    )
    bits = np.int64(1) << np.arange(64)
    return [
        np.bitwise_or.reduce(bits[bits & varying_bits != 0][i::num_masks])
        for i in range(num_masks)
    ]


def _find_matching_ranges(
    mask: np.int64, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return both blocks sorted by masked bits, and the start and count of each left value's matches in ``right``."""
    left, right = (block[np.argsort(block & mask)] for block in (left, right))
    starts, ends = (
        np.searchsorted(right & mask, left & mask, side) for side in ("left", "right")
    )
    return left, right, starts, ends - starts


def _expand_matching_ranges(
    left: np.ndarray, right: np.ndarray, starts: np.ndarray, match_counts: np.ndarray
) -> Iterator[Comparison]:
    for batch in batch_slices(sizes_to_bounds(match_counts), _COMPARISONS_PER_BATCH):
        yield np.repeat(left[batch], match_counts[batch]), right[
            ranges(starts[batch], match_counts[batch])
        ]
