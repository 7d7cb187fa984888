import heapq
import math
import re
from collections import Counter
from fractions import Fraction

import pytest

from plotsift.llm.mixing import (
    mix_sources,
    get_mixed_rows,
    filter_selected_rows,
    tempered_weights,
    to_integer_shares,
)
from plotsift.llm.queries import mixing_schedule
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    frame,
    get_physical_plan,
    read_table,
    assert_rows_equal,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def create_sources_df(spark, sizes):
    return frame(
        spark, "doc_id long, source string", enumerate(Counter(sizes).elements())
    )


def schedule_until_exhausted(weights, sizes):
    """Return the earliest-deadline-first source order, stopping when an exhausted source is due."""
    weights = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in sorted(weights.items())
    }
    counts, order = Counter(), []
    while True:
        released = [
            name
            for name, weight in weights.items()
            if math.floor(counts[name] / weight) <= len(order)
        ]
        name = min(
            released, key=lambda name: math.ceil((counts[name] + 1) / weights[name])
        )
        if counts[name] == sizes[name]:
            return order
        counts[name] += 1
        order.append(name)


def schedule_all_blocks(weights, sizes):
    """Yield (source, block, release, deadline, slot). An exhausted source leaves one slot empty and is then dropped."""
    total_weight = sum(weights.values())
    blocks = [
        (name, block) for name, size in sizes.items() for block in range(size + 1)
    ]
    pending = [
        (
            n * total_weight // weights[name],
            -(-(n + 1) * total_weight // weights[name]),
            name,
            n,
        )
        for name, n in blocks
    ]
    pending.sort(reverse=True)
    ready, slot = [], 0
    while pending or ready:
        slot = slot if ready else max(slot, pending[-1][0])
        while pending and pending[-1][0] <= slot:
            release, *block = pending.pop()
            heapq.heappush(ready, (*block, release))
        deadline, name, block_index, release = heapq.heappop(ready)
        if block_index < sizes[name]:
            yield name, block_index, release, deadline, slot
        slot += 1


def compute_max_deviation(order, weights):
    counts, max_deviation = Counter(), 0
    for length, name in enumerate(order, 1):
        counts[name] += 1
        max_deviation = max(
            max_deviation,
            *(
                abs(counts[source] - length * weight)
                for source, weight in weights.items()
            ),
        )
    return max_deviation


@pytest.mark.parametrize(
    "weights",
    [
        {"a": 1},
        {"a": 5, "b": 3, "c": 2},
        {"a": 10} | dict.fromkeys("bcdefghijk", 1),
        {"a": 97, "b": 31, "c": 3},
    ],
)
def test_order_is_earliest_deadline_first_with_deviation_below_one_block(
    spark, weights
):
    sizes = dict.fromkeys(weights, 300)
    mixed = get_mixed_rows(create_sources_df(spark, sizes).repartition(3), weights)
    order = mixed.toArrow()["source"].to_pylist()
    assert order == schedule_until_exhausted(weights, sizes)
    assert (
        compute_max_deviation(
            order,
            {name: Fraction(w, sum(weights.values())) for name, w in weights.items()},
        )
        < 1
    )


def test_full_table_is_scheduled_with_builtin_functions_only(spark, corpus):
    schedule = mixing_schedule(spark, corpus)
    rows = schedule.toArrow().sort_by("slot").to_pylist()
    selected = [row for row in rows if row["selected"]]
    assert len(rows) == len(read_table(corpus, "documents")) and len(
        selected
    ) > 0.6 * len(rows)
    assert [row["slot"] for row in selected] == list(range(len(selected)))
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)
    assert (
        compute_max_deviation(
            [row["source"] for row in selected],
            {row["source"]: row["weight"] for row in rows},
        )
        < 1
    )
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", get_physical_plan(schedule)
    )


def test_blocks_can_be_measured_in_tokens(spark):
    docs = create_sources_df(spark, {"long": 100, "short": 1000}).selectExpr(
        "*", "if(source = 'long', 50, 10) AS tokens"
    )
    mixed = mix_sources(
        docs, {"long": 0.5, "short": 0.5}, block_size=100, size="tokens"
    ).where("selected")
    assert_rows_equal(
        mixed.groupBy("slot", "source").sum("tokens"),
        [(n, ["long", "short"][n % 2], 100) for n in range(100)],
    )


def test_handles_null_unlisted_absent_and_zero_weight_sources(spark):
    docs = create_sources_df(spark, {"a": 4, "off": 2, "unlisted": 2, None: 2})
    mixed = (
        mix_sources(docs, {"a": 1, "off": 0, "absent": 5, None: 1})
        .groupBy("source", "weight", "selected")
        .count()
    )
    assert_rows_equal(
        mixed,
        [
            ("a", 0.5, True, 4),
            ("off", None, False, 2),
            ("unlisted", 0.5, True, 2),
            (None, 0.5, True, 2),
        ],
    )
    assert_rows_equal(get_mixed_rows(docs, {}), [])


def test_preserves_edge_case_texts_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (None if n == 3 else n, text, "a")
        for n, text in enumerate([*EDGE_CASE_TEXTS, LONG_TEXT])
    ] * 2
    docs = with_conflicting_columns(
        frame(spark, "doc_id long, text string, source string", rows),
        "slot",
        "whole",
        "before",
    )
    assert_rows_equal(
        get_mixed_rows(docs, tempered_weights(docs)), collect_sorted_tuples(docs)
    )
    assert_rows_equal(
        mix_sources(docs, {"a": 1}).select("slot", "before"),
        [(slot, "mine") for slot in range(len(rows))],
    )


def test_empty_input_returns_empty_weights_and_mix(spark):
    assert_rows_equal(tempered_weights(create_sources_df(spark, {})), [])
    assert_rows_equal(mix_sources(create_sources_df(spark, {}), {"a": 1}), [])


def test_tempering_downweights_dominant_source_and_caps_tiny_source_weights(spark):
    weights = tempered_weights(
        create_sources_df(spark, {"hot": 900, "b": 400, "c": 400, "tiny": 3, None: 1})
    )
    sqrt_sum = 30 + 20 + 20 + math.sqrt(3) + 1
    expected = {
        "hot": 30 / sqrt_sum,
        "b": 20 / sqrt_sum,
        "c": 20 / sqrt_sum,
        "tiny": 1.5 * 3 / 1704,
        None: 1.5 / 1704,
    }
    assert dict(collect_sorted_tuples(weights)) == pytest.approx(expected, rel=1e-12)


def test_many_small_sources_keep_their_weights_under_skew(spark):
    sizes = {"hot": 1500} | {f"small{n}": 10 for n in range(300)}
    docs = create_sources_df(spark, sizes)
    order = get_mixed_rows(docs, tempered_weights(docs)).toArrow()["source"].to_pylist()
    sqrt_sum = sum(map(math.sqrt, sizes.values()))
    assert len(order) - order.count("hot") == 3000
    assert order.count("hot") / len(order) == pytest.approx(0.039, abs=0.001)
    assert (
        compute_max_deviation(
            order, {name: math.sqrt(size) / sqrt_sum for name, size in sizes.items()}
        )
        < 1
    )


def test_selects_all_rows_of_rare_and_null_sources_in_large_input(spark):
    source_expr = "CASE WHEN id < 10 THEN 'rare' WHEN id >= 20 THEN concat('big', id % 2) END AS source"
    docs = spark.range(100_000).selectExpr("id AS doc_id", source_expr)
    rare_docs = mix_sources(docs, tempered_weights(docs)).where(
        "doc_id < 20 AND release <= slot AND slot < deadline"
    )
    assert_rows_equal(
        rare_docs.groupBy("source", "selected").count(),
        [("rare", True, 10), (None, True, 10)],
    )


@pytest.mark.parametrize("sources, parts", [(40, 5), (2500, 128)])
def test_slots_match_single_queue_regardless_of_range_partitioning(
    spark, monkeypatch, sources, parts
):
    monkeypatch.setattr("plotsift.llm.deadlines._RANGE_PARTS", parts)
    sizes = {f"s{n}": 1 + n % 3 + 2000 // n**2 for n in range(1, sources + 1)}
    weights = {name: 10 * size + n % 17 for n, (name, size) in enumerate(sizes.items())}
    mixed = mix_sources(
        create_sources_df(spark, sizes),
        frame(spark, "source string, weight long", weights.items()),
    )
    assert_rows_equal(
        mixed.select("source", "block", "release", "deadline", "slot"),
        schedule_all_blocks(weights, sizes),
    )


@pytest.mark.parametrize(
    "weights",
    [[("a", -1.0)], [("a", math.nan)], [("a", None)], [(None, 1.0), (None, 2.0)]],
)
def test_rejects_table_with_invalid_or_duplicate_weights(spark, weights):
    with pytest.raises(ValueError, match="one weight"):
        mix_sources(
            create_sources_df(spark, {"a": 1}),
            frame(spark, "source string, weight double", weights),
        )


def test_converts_weights_to_smallest_integer_shares():
    assert to_integer_shares([0.5, 0.3, 0.2]) == [5, 3, 2] and to_integer_shares(
        [2 / 3, 1 / 3]
    ) == [2, 1]
    assert to_integer_shares([1, 1e-9]) == [10**9, 1]


def test_long_mix_does_not_drift_from_target_weights(spark):
    weights = {"a": 0.50024, "b": 0.49976}
    order = (
        get_mixed_rows(create_sources_df(spark, {"a": 10_000, "b": 10_000}), weights)
        .toArrow()["source"]
        .to_pylist()
    )
    assert order.count("a") == 10_000 and compute_max_deviation(order, weights) < 1


def test_tiny_weight_is_preserved_exactly_or_rejected(spark):
    sizes = {"a": 50, "b": 3}
    mixed = mix_sources(create_sources_df(spark, sizes), {"a": 1, "b": 1e-9})
    assert_rows_equal(
        mixed.select("source", "block", "release", "deadline", "slot"),
        schedule_all_blocks({"a": 10**9, "b": 1}, sizes),
    )
    with pytest.raises(ValueError, match="too far apart"):
        mix_sources(create_sources_df(spark, sizes), {"a": 1, "b": 1e-30})


def test_filter_selected_rows_does_not_shuffle_text(spark, corpus, plans):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    selected = filter_selected_rows(docs, tempered_weights(docs))
    assert "text#" not in "".join(plans) and "Exchange hash" not in get_physical_plan(
        selected
    )
    assert_rows_equal(
        selected, collect_sorted_tuples(get_mixed_rows(docs, tempered_weights(docs)))
    )


def test_filter_selected_rows_keeps_scheduled_row_count_for_duplicate_ids(spark):
    rows = [(None, "pile")] * 50 + [(n, None) for n in range(10)] + [(1, "off")]
    selected = filter_selected_rows(
        frame(spark, "doc_id long, source string", rows), {"pile": 2, None: 1, "off": 0}
    )
    assert_rows_equal(selected.groupBy("source").count(), [("pile", 21), (None, 10)])
