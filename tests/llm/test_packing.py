import zlib
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings, strategies

from plotsift.llm import packing
from plotsift.llm.bin_genetics import Island
from plotsift.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    tokenize_into_pieces,
    pack,
)
from plotsift.llm.queries import PACKING_VOCABULARY, packed_documents
from plotsift.llm.tokenizer import get_tokenizer_path
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    frame,
    read_table,
    assert_rows_equal,
    create_text_df,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def expected_pieces(documents, capacity):
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(PACKING_VOCABULARY))
    for doc_id, text in documents:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def count_gapless_sequences(packed, capacity):
    sequence_lengths = defaultdict(int)
    for seq_id, offset, length in sorted(
        collect_sorted_tuples(
            packed.selectExpr("sequence_id", "offset", "nvl(length, 0)")
        )
    ):
        assert offset == sequence_lengths[seq_id] and offset + length <= capacity
        sequence_lengths[seq_id] += length
    return len(sequence_lengths)


def generate_triplet_lengths(num_bins):
    """Generate lengths that exactly fill bins of capacity 1,000 in triplets, a hard case for greedy packing."""
    rng = np.random.default_rng(1)
    first = rng.integers(380, 491, num_bins)
    second = rng.integers(251, (1000 - first) // 2 + 1)
    return np.sort(np.concatenate([first, second, 1000 - first - second]))


def create_lengths_df(spark, lengths):
    return frame(
        spark,
        "doc_id long, piece int, length long",
        [(n, 0, length) for n, length in enumerate(lengths)],
    )


def test_full_table_is_packed_close_to_lower_bound(spark, corpus):
    pieces = list(
        expected_pieces(
            ((row["doc_id"], row["text"]) for row in read_table(corpus, "documents")),
            1024,
        )
    )
    packed = packed_documents(spark, corpus).checkpoint()
    assert_rows_equal(
        packed.drop("sequence_id", "offset"),
        [(*piece, zlib.crc32(ids)) for *piece, ids in pieces],
    )
    assert (
        count_gapless_sequences(packed, 1024)
        <= 1.01 * sum(piece[3] for piece in pieces) / 1024
    )


def test_edge_case_long_and_duplicate_documents_round_trip(spark):
    documents = [
        *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT[:200_000], "a" + " a" * 62]),
        (5, EDGE_CASE_TEXTS[5]),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(
        frame(spark, "doc_id long, text string", documents), "piece", "length", "ids"
    )
    pieces = tokenize_into_pieces(docs, get_tokenizer_path(PACKING_VOCABULARY), 64, 2)
    packed = pack(
        with_conflicting_columns(pieces, "offset", "shard", "rank", "bin"), 64
    ).checkpoint()
    count_gapless_sequences(packed, 64)
    sequences = {
        seq_id: ids
        for seq_id, ids, _ in collect_sorted_tuples(assemble_sequences(packed))
    }
    assert collect_sorted_tuples(packed.select("shard", "rank", "bin").distinct()) == [
        ("mine",) * 3
    ]
    placements = collect_sorted_tuples(
        packed.select("doc_id", "piece", "start", "length", "sequence_id", "offset")
    )
    actual = [
        (*piece, size, sequences[seq_id][4 * offset : 4 * (offset + size)])
        for *piece, size, seq_id, offset in placements
    ]
    assert sorted(actual, key=repr) == sorted(expected_pieces(documents, 64), key=repr)


def test_island_model_beats_best_fit_decreasing_regardless_of_partitioning(spark):
    lengths = generate_triplet_lengths(120)
    island = Island(lengths, 1000, np.random.default_rng(0))
    pieces = create_lengths_df(spark, lengths.tolist())
    config = EvolutionConfig(shard_size=180, children=150)
    packed = pack(pieces, 1000, evolution=config).checkpoint()
    assert (
        count_gapless_sequences(packed, 1000)
        <= island.cost(island.founders(1)[0])[0] - 10
    )
    assert_rows_equal(
        pack(pieces.repartition(5), 1000, evolution=config),
        collect_sorted_tuples(packed),
    )


def test_best_packing_migrates_to_next_island():
    lengths = pa.array([generate_triplet_lengths(20).tolist()], pa.list_(pa.int32()))
    run_epoch = packing._make_epoch_fn(0, 1000, replace(EvolutionConfig(), islands=3))
    *population, migrant = run_epoch(
        pa.table({"shard": [7], "island": [2], "lengths": lengths})
    ).to_pylist()
    assert {row["island"] for row in population} == {2}
    assert migrant == min(
        population, key=lambda row: (row["n_bins"], row["evenness"])
    ) | {"island": 0}


@settings(max_examples=150, deadline=None, database=None)
@given(
    strategies.lists(strategies.integers(0, 20), min_size=1, max_size=40),
    strategies.integers(0, 99),
)
def test_crossover_and_mutation_assign_each_item_once_within_capacity(lengths, seed):
    island = Island(np.array(lengths), 20, np.random.default_rng(seed))
    offspring = island.cross(np.arange(len(lengths)), island.founders(1)[0])
    for child in (offspring, island.mutate(offspring)):
        assert np.bincount(child, lengths).max() <= 20 and np.bincount(child).min() > 0
        assert child.max() + 1 >= island.fewest_bins()


def test_handles_equal_null_and_full_lengths_and_empty_input(spark):
    assert (
        count_gapless_sequences(
            pack(create_lengths_df(spark, [5] * 40 + [None, 0, 10, 10]), 10), 10
        )
        <= 23
    )
    assert_rows_equal(
        pack(
            tokenize_into_pieces(
                create_text_df(spark, []), get_tokenizer_path(PACKING_VOCABULARY), 10, 2
            ),
            10,
        ),
        [],
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(Exception, match="does not fit"):
        pack(create_lengths_df(spark, [11]), 10)


def brute_force_min_bins(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    feasible_bins = (
        n
        for n, load in enumerate(loads)
        if load + first <= capacity and load not in loads[:n]
    )
    choices = [
        (*loads, first),
        *((*loads[:n], loads[n] + first, *loads[n + 1 :]) for n in feasible_bins),
    ]
    return min(brute_force_min_bins(rest, capacity, choice) for choice in choices)


def test_small_packings_are_usually_optimal_and_at_most_one_bin_over(spark):
    rng = np.random.default_rng(0)
    cases = rng.integers(15, 60, (100, 9))
    optimal_bins = np.array(
        [
            brute_force_min_bins(sorted(case, reverse=True), 100)
            for case in cases.tolist()
        ]
    )
    greedy_bins = np.array(
        [Island(case, 100, rng).founders(1)[0].max() + 1 for case in cases]
    )
    # The window size equals the case length, so each case is packed independently on its own islands.
    pieces = create_lengths_df(spark, cases.ravel().tolist()).selectExpr(
        "*", "doc_id AS position"
    )
    sequences = (
        packing.pack_in_order(pieces, 100, window=9)
        .selectExpr("position div 9", "sequence_id")
        .distinct()
    )
    excess = (
        np.bincount([case for case, _ in collect_sorted_tuples(sequences)])
        - optimal_bins
    )
    assert (
        set(excess) <= {0, 1}
        and excess.sum() <= 3
        and excess.sum() < (greedy_bins - optimal_bins).sum() / 2
    )
    assert (
        count_gapless_sequences(
            pack(create_lengths_df(spark, cases[0].tolist()), 100), 100
        )
        == optimal_bins[0]
    )


def test_pack_in_order_keeps_pieces_within_their_window(spark):
    lengths = np.random.default_rng(0).integers(0, 100, 600).tolist()
    rows = [
        (n, piece, 100 if piece else first_length)
        for n, first_length in enumerate(lengths)
        for piece in range(1 + n % 3)
    ]
    pieces = with_conflicting_columns(
        frame(spark, "position long, piece int, length long", rows),
        "place",
        "shard",
        "offset",
    )
    packed = packing.pack_in_order(pieces, 100, window=50).checkpoint()
    assert_rows_equal(packed.select("position", "piece", "length"), rows)
    lower_bound = (
        sum(
            Island(window, 100, None).fewest_bins()
            for window in np.reshape(lengths, (12, 50))
        )
        + len(rows)
        - 600
    )
    assert lower_bound <= count_gapless_sequences(packed, 100) <= lower_bound + 6
    windows = sorted(
        collect_sorted_tuples(
            packed.selectExpr("sequence_id", "position div 50").distinct()
        )
    )
    assert len(windows) == len(dict(windows)) and windows == sorted(
        windows, key=lambda pair: pair[1]
    )
    assert_rows_equal(packing.pack_in_order(pieces.limit(0), 100), [])
