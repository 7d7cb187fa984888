"""Packs documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Pieces are sorted by length and assigned to shards round-robin. All shards therefore have the same length
distribution, and packing them independently costs little efficiency. Each shard is packed by an island-model genetic
algorithm: islands evolve packings in separate tasks, and after each epoch a shuffle migrates every island's best
packing to the next island. The search uses only lengths; token ids are never sent to the islands.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotsift.llm.arrays import (
    sizes_to_bounds,
    parent_indices,
    to_binary,
    to_list_array,
    to_matrix,
)
from plotsift.llm.bin_genetics import Island
from plotsift.llm.spread import with_running_totals
from plotsift.llm.text import apply_text_udf
from plotsift.llm.tokenizer import broadcast_encoder
from plotsift.workspace import checkpoint, snapshot

WINDOW_DOCUMENTS = 256

_PIECES_TYPE = "array<struct<piece: int, start: long, length: long, ids: binary>>"
_PACKINGS_SCHEMA = "shard long, island int, lengths array<int>, bins array<int>, n_bins long, evenness long"
_ISLANDS_PER_TASK = 64


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Each shard generates at most ``islands * epochs * children`` new packings."""

    shard_size: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 30
    seed: int = 0


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary: str,
    capacity: int,
    eos_id: int,
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the result into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Returns the id, ``piece`` (zero-based), ``start``
    (token offset), ``length`` and ``ids`` (little-endian, 32 bits each); other columns are ignored. Null or empty
    text produces only the EOS token. Each row is treated as one document, even if its id is duplicated or null.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        ids, bounds = get_encoder().ids(texts)
        ids = np.insert(ids, bounds[1:], eos_id)
        doc_lengths = np.diff(bounds) + 1
        piece_bounds = sizes_to_bounds(-(-doc_lengths // capacity))
        doc_index = parent_indices(piece_bounds)
        piece_index = np.arange(len(doc_index)) - piece_bounds[doc_index]
        end = (doc_lengths[doc_index] - 1) % capacity + 1 + piece_index * capacity
        start = np.maximum(end - capacity, 0)
        fields = [
            piece_index.astype(np.int32),
            start,
            end - start,
            to_binary(ids, sizes_to_bounds(end - start)),
        ]
        pieces = pa.StructArray.from_arrays(fields, ["piece", "start", "length", "ids"])
        return pa.ListArray.from_arrays(piece_bounds, pieces)

    return docs.select(
        id_col, F.inline(apply_text_udf(tokenize_batch, text, _PIECES_TYPE))
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    keys: tuple[str, ...] = ("doc_id", "piece"),
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence. Pieces in a sequence are contiguous.

    No shard uses more sequences than best-fit decreasing would. A hash of ``keys`` breaks ties, so with unique keys
    the result does not depend on partitioning. Duplicate rows are each packed, a null ``length`` is treated as zero,
    and empty input gives empty output. A length outside 0 to ``capacity`` raises an error. Existing ``sequence_id``
    and ``offset`` columns are replaced; all other columns are preserved.
    """
    length = F.coalesce("length", F.lit(0))
    validated_length = F.when(length.between(0, capacity), length).otherwise(
        F.raise_error("A piece does not fit a sequence.")
    )
    items = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"),
        validated_length.cast("int").alias("length"),
        F.xxhash64(*keys).alias("draw"),
    )
    ranked = snapshot(
        _rank_by_length(checkpoint(items)), count_if=f"length < {capacity}"
    )
    num_shards = max(1, math.ceil(ranked.count / evolution.shard_size))
    short_items = ranked.rows.filter(f"length < {capacity}").selectExpr(
        "row",
        "length",
        f"rank % {num_shards} AS shard",
        f"int(rank div {num_shards}) AS item",
    )

    binned = short_items.join(
        _optimize_bins(short_items, num_shards, capacity, evolution), ["shard", "item"]
    )
    offset_window = (
        Window.partitionBy("shard", "bin")
        .orderBy(F.desc("item"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # A shard has no more bins than items, so these sequence ids stay below the ranks used for full-length pieces.
    packed_short = binned.select(
        "row",
        (F.col("bin").cast("long") * num_shards + F.col("shard")).alias("sequence_id"),
        (F.sum("length").over(offset_window) - F.col("length")).alias("offset"),
    )
    packed_full = ranked.rows.filter(f"length = {capacity}").selectExpr(
        "row", "rank AS sequence_id", "0L AS offset"
    )
    return packed_short.unionByName(packed_full).select(
        "row.*", "sequence_id", "offset"
    )


def pack_in_order(
    pieces: DataFrame,
    capacity: int,
    window: int = WINDOW_DOCUMENTS,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Like :func:`pack`, but preserve document order. Each document has a unique ``position`` shared by its pieces.

    Each range of ``window`` positions forms a shard, so no piece moves further than that. This wastes about half a
    sequence per window. Sequence ids come from each sequence's earliest piece and are not consecutive. A null or
    negative position raises an error.
    """
    length = F.coalesce("length", F.lit(0))
    is_valid = length.between(0, capacity) & (F.col("position") >= 0)
    validated_length = F.when(is_valid, length).otherwise(
        F.raise_error("A piece has no position or does not fit a sequence.")
    )
    rows = pieces.drop("sequence_id", "offset")
    items = checkpoint(
        rows.select(
            F.struct("*").alias("row"), validated_length.cast("int").alias("length")
        )
    )
    max_position, max_piece = (
        value or 0
        for value in items.agg(F.max("row.position"), F.max("row.piece")).first()
    )
    items = items.withColumn(
        "place", F.expr(f"bigint(row.position) * {max_piece + 1} + row.piece")
    )

    short_items = items.filter(f"length < {capacity}").withColumn(
        "shard", F.expr(f"row.position div {window}")
    )
    short_items = short_items.withColumn(
        "item",
        F.row_number().over(Window.partitionBy("shard").orderBy("length", "place")) - 1,
    )
    binned = short_items.join(
        _optimize_bins(short_items, max_position // window + 1, capacity, evolution),
        ["shard", "item"],
    )
    sequence_window = Window.partitionBy("shard", "bin")
    offset_window = sequence_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, 0
    )
    packed_short = binned.select(
        "row",
        F.min("place").over(sequence_window).alias("sequence_id"),
        (F.sum("length").over(offset_window) - F.col("length")).alias("offset"),
    )
    packed_full = items.filter(f"length = {capacity}").selectExpr(
        "row", "place AS sequence_id", "0L AS offset"
    )
    return packed_short.unionByName(packed_full).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with token ``ids`` and piece start ``offsets``."""
    parts = packed.groupBy("sequence_id").agg(
        F.expr("array_sort(collect_list(struct(offset, ids))) AS parts")
    )
    ids_expr = (
        "aggregate(parts, X'', (joined, part) -> concat(joined, part.ids)) AS ids"
    )
    return parts.selectExpr("sequence_id", ids_expr, "parts.offset AS offsets")


def _rank_by_length(items: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` by ascending length. The driver collects at most one count per possible length."""
    counts = items.groupBy("length").count().toArrow().sort_by("length")
    offsets_table = pa.table(
        {
            "length": counts["length"],
            "shorter": sizes_to_bounds(counts["count"].to_numpy())[:-1],
        }
    )
    offsets_df = items.sparkSession.createDataFrame(offsets_table)
    numbered = with_running_totals(
        items.selectExpr("*", "length AS group", "1L AS size")
    )
    return numbered.join(F.broadcast(offsets_df), "length").selectExpr(
        "row", "length", "shorter + before AS rank"
    )


def _optimize_bins(
    items: DataFrame, num_shards: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Return the ``bin`` for each ``shard`` and ``item``, using the best packing across the shard's islands."""
    lengths = items.groupBy("shard").agg(
        F.sort_array(F.collect_list("length")).alias("lengths")
    )
    packings = lengths.selectExpr(
        "*",
        f"explode(sequence(0, {evolution.islands - 1})) AS island",
        "CAST(NULL AS array<int>) AS bins",
    )
    # The rows are small but expensive to process, so set the partition count explicitly rather than by data size.
    num_tasks = max(
        items.sparkSession.sparkContext.defaultParallelism,
        num_shards * evolution.islands // _ISLANDS_PER_TASK,
    )
    for epoch in range(evolution.epochs):
        islands = packings.repartition(num_tasks, "shard", "island").groupBy(
            "shard", "island"
        )
        packings = islands.applyInArrow(
            _make_epoch_fn(epoch, capacity, evolution), _PACKINGS_SCHEMA
        )
    best_packings = packings.groupBy("shard").agg(
        F.expr("min(struct(n_bins, evenness, bins)).bins AS bins")
    )
    return best_packings.selectExpr("shard", "posexplode(bins) AS (item, bin)")


def _make_epoch_fn(
    epoch: int, capacity: int, evolution: EvolutionConfig
) -> Callable[[pa.Table], pa.Table]:
    def evolve_island(population: pa.Table) -> pa.Table:
        shard_id = population["shard"][0].as_py()
        island_id = population["island"][0].as_py()
        lengths = np.asarray(population["lengths"][0].values)
        island = Island(
            lengths,
            capacity,
            np.random.default_rng([evolution.seed, shard_id, island_id, epoch]),
        )
        if epoch:
            packings = sorted(
                to_matrix(population["bins"], len(lengths)).astype(np.int64),
                key=np.ndarray.tobytes,
            )
        else:
            packings = island.founders(evolution.population)
        packings = island.evolve(packings, evolution.population, evolution.children)

        with_migrant = [*packings, packings[0]]
        n_bins, evenness = zip(*map(island.cost, with_migrant))
        return pa.table(
            {
                "shard": [shard_id] * len(with_migrant),
                "island": pa.array(
                    [island_id] * len(packings) + [(island_id + 1) % evolution.islands],
                    pa.int32(),
                ),
                "lengths": to_list_array(np.tile(lengths, (len(with_migrant), 1))),
                "bins": to_list_array(np.array(with_migrant, np.int32)),
                "n_bins": n_bins,
                "evenness": evenness,
            }
        )

    return evolve_island
