import random
import re
from itertools import combinations_with_replacement

import numpy as np
import pytest
import xxhash

from plotsift.llm.queries import document_groups
from plotsift.llm.simhash import (
    MAX_BLOCK_SIZE,
    iter_block_comparisons,
    estimate_block_size,
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_texts,
    segment_masks,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    read_table,
    assert_rows_equal,
    brute_force_components,
    create_text_df,
    with_conflicting_columns,
)


def reference_simhash(text, shingle_words=4):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    bits = [
        f"{xxhash.xxh64_intdigest(b' '.join(words[start : start + shingle_words]), 42):064b}"
        for start in starts
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def signed(value):
    return value - (value >> 63 << 64)


def brute_force_groups(ids, fingerprints, max_distance=4):
    groups = brute_force_components(
        ids,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )
    return [(key, value, groups[key]) for key, value in zip(ids, fingerprints)]


def test_full_table_matches_brute_force(spark, corpus):
    rows = read_table(corpus, "documents")
    expected = brute_force_groups(
        [row["doc_id"] for row in rows],
        [reference_simhash(row["text"]) for row in rows],
    )
    assert_rows_equal(
        document_groups(spark, corpus),
        [(key, f"{value:016x}", group) for key, value, group in expected],
    )


@pytest.mark.parametrize("shingle_words", [1, 4])
def test_edge_case_and_long_texts_match_brute_force(spark, shingle_words):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT[:500_000],
        LONG_TEXT[9:500_000].upper(),
        "ONE\ttwo  three",
    ]
    expected = brute_force_groups(
        range(len(texts)), [reference_simhash(text, shingle_words) for text in texts]
    )
    docs = with_conflicting_columns(
        create_text_df(spark, texts), "fingerprint", "component_id"
    )
    assert_rows_equal(
        find_near_duplicate_texts(docs, shingle_words),
        [(key, signed(value), group) for key, value, group in expected],
    )


@pytest.mark.parametrize(
    "max_distance, block_size", [(0, 512), (1, 3), (4, 3), (4, 512), (7, 16)]
)
def test_groups_match_brute_force_for_chains_and_skewed_segments(
    spark, max_distance, block_size
):
    rng, fingerprints = random.Random(max_distance), [0, 2**64 - 1, 2**63]
    for _ in range(120):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(3):
            fingerprints.append(
                fingerprints[-1]
                ^ sum(
                    1 << bit
                    for bit in rng.sample(range(64), max_distance + rng.randint(0, 1))
                )
            )
    fingerprints += [
        fingerprints[5] ^ (rng.getrandbits(20) << 30) ^ rng.getrandbits(2)
        for _ in range(250)
    ]
    ids = rng.sample(range(10_000), len(fingerprints))
    df = frame(spark, "id long, fingerprint long", zip(ids, map(signed, fingerprints)))
    expected = [
        (key, signed(value), group)
        for key, value, group in brute_force_groups(ids, fingerprints, max_distance)
    ]
    assert_rows_equal(group_fingerprints(df, max_distance, block_size), expected)


@pytest.mark.parametrize("max_distance", range(64))
def test_segment_masks_partition_all_bits(max_distance):
    masks = [mask % 2**64 for mask in segment_masks(max_distance).tolist()]
    assert len(masks) == max_distance // 2 + 1 and all(masks)
    assert sum(masks) == 2**64 - 1 and sum(mask.bit_count() for mask in masks) == 64


@pytest.mark.parametrize("max_distance", [2, 4])
def test_finds_pairs_for_any_distribution_of_bit_flips_across_segments(
    spark, max_distance
):
    rng, fingerprints = random.Random(0), []
    segments = [
        [bit for bit in range(64) if mask >> bit & 1]
        for mask in segment_masks(max_distance).tolist()
    ]
    for flipped_segments in (
        list(combinations_with_replacement(segments, max_distance)) * 20
    ):
        flip_mask = sum(
            1 << bit
            for bits in segments
            for bit in rng.sample(bits, flipped_segments.count(bits))
        )
        fingerprints += [original := rng.getrandbits(64), original ^ flip_mask]
    df = frame(spark, "id long, fingerprint long", enumerate(map(signed, fingerprints)))
    groups = group_fingerprints(df, max_distance).select("id", "component_id")
    assert_rows_equal(groups, [(n, n - n % 2) for n in range(len(fingerprints))])


def find_close_pairs(comparisons, max_distance):
    pairs = set()
    for a, b in comparisons:
        is_close = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
        pairs.update(zip(a[is_close].tolist(), b[is_close].tolist()))
    return pairs


@pytest.mark.parametrize(
    "max_distance, spent", [(0, 0), (1, 1), (1, 2), (4, 0), (4, 1), (7, 1)]
)
@pytest.mark.parametrize(
    "varying", [range(23, 64), range(41), range(48, 64)], ids=["high", "low", "few"]
)
def test_large_block_comparisons_include_all_close_pairs(max_distance, spent, varying):
    rng = random.Random(0)
    fixed_bits = [bit for bit in range(63, -1, -1) if bit not in varying]
    left = [rng.getrandbits(len(varying)) << varying.start for _ in range(700)]
    flipped_bits = (
        fixed_bits[:spent] + rng.sample(varying, rng.randint(0, max_distance + 1))
        for _ in left
    )
    right = [
        value ^ sum(1 << bit for bit in bits) for value, bits in zip(left, flipped_bits)
    ]
    left, right = np.array([left, right], np.uint64).view(np.int64)
    expected = find_close_pairs(
        [np.broadcast_arrays(left[:, None], right)], max_distance
    )
    assert (
        find_close_pairs(
            iter_block_comparisons(left, right, max_distance), max_distance
        )
        == expected
    )
    assert bool(expected) == (spent <= max_distance)


def test_large_block_comparisons_prune_most_unrelated_pairs():
    block = np.random.default_rng(0).integers(2**46, size=MAX_BLOCK_SIZE)
    assert (
        sum(a.size for a, _ in iter_block_comparisons(block, block, 4))
        < MAX_BLOCK_SIZE**2 / 100
    )


def test_block_size_grows_with_corpus_up_to_maximum():
    assert [
        estimate_block_size(count, 4) for count in (0, 2**20, 2**30, 2**40)
    ] == [0, 8, 8192, MAX_BLOCK_SIZE]


def test_finds_pairs_when_many_fingerprints_share_a_segment(spark):
    rng, fingerprints = random.Random(1), []
    for _ in range(1000):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(23), 2) + rng.sample(range(23, 46), 2)
        )
        fingerprints += [original := rng.getrandbits(46), original ^ flip_mask]
    groups = group_fingerprints(
        frame(spark, "id long, fingerprint long", enumerate(fingerprints)),
        block_size=1024,
    )
    assert_rows_equal(
        groups.select("id", "component_id"),
        [(n, n - n % 2) for n in range(len(fingerprints))],
    )


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    a, b, c, d, e = (generate_text(seed) for seed in range(5))
    rows = [(3, a), (1, a), (1, a), (2, b), (2, a), (7, None), (6, ""), (9, e)]
    rows += [(None, text) for text in (b, c, c, d)]
    docs = with_conflicting_columns(
        frame(spark, "doc_id long, text string", rows), "print", "of", "wins"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        [(1, a), (2, b), (6, ""), (None, c), (None, d), (9, e)],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(drop_near_duplicates(create_text_df(spark, [])), [])
