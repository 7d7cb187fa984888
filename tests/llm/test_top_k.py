import math

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from plotsift.llm.queries import BEST_MATCHES_SQL, best_matches
from plotsift.llm.top_k import SortedLists, top_k
from plotsift.llm.vectors import quantize
from tests.llm.support import frame, assert_rows_equal, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def test_full_table_matches_sql(spark, corpus, in_duckdb):
    assert_rows_equal(
        best_matches(spark, corpus), in_duckdb(BEST_MATCHES_SQL, corpus, "embeddings")
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    strategies.integers(0, 9999),
    strategies.integers(6, 200),
    strategies.integers(1, 4),
    strategies.integers(1, 5),
)
def test_early_termination_preserves_ties(seed, count, dimensions, k):
    vectors = np.random.default_rng(seed).integers(-2, 3, (count, dimensions))
    ids = np.arange(count)
    top_ids, scores, _ = SortedLists(ids, vectors).search(vectors[:3], k, skip=ids[:3])
    rows = list(enumerate(vectors.tolist()))
    assert list(zip(top_ids.ravel(), scores.ravel())) == [
        row[2:] for row in brute_force_top_k(rows[:3], rows, k)
    ]


def test_scores_few_rows_when_few_dimensions_dominate():
    vectors = (np.random.default_rng(0).pareto(1.5, (20_000, 16)) * 100).astype(
        np.int64
    )
    query = np.array([[9, 5, 1] + [0] * 13])
    _, scores, num_scored = SortedLists(np.arange(20_000), vectors).search(query, 10)
    assert (
        scores[0].tolist() == sorted(vectors @ query[0], reverse=True)[:10]
        and num_scored[0] < 500
    )


def test_matches_brute_force_across_blocks_with_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).integers(-9, 10, (300, 5)).tolist()
    rows = [
        (n, [9, 9, 9, 0, 0] if n % 3 == 0 else vector)
        for n, vector in enumerate(vectors)
    ]
    actual = top_k(
        frame(spark, VECTOR_SCHEMA, rows[:70]),
        frame(spark, VECTOR_SCHEMA, rows),
        7,
        block_rows=25,
    )
    assert_rows_equal(actual, brute_force_top_k(rows[:70], rows, 7))


def test_handles_null_short_zero_large_and_duplicate_vectors(spark):
    valid_rows = [
        (1, [2**30 + 1, 3]),
        (2, [2**30 + 1, 4]),
        (3, [0, 0]),
        (4, []),
        (5, [-7]),
        (6, [1] * 5000),
    ]
    df = frame(
        spark,
        VECTOR_SCHEMA,
        [*valid_rows, valid_rows[0], (7, None), (8, [1, None]), (None, [5, 5])],
    )
    assert_rows_equal(
        top_k(with_conflicting_columns(df, "rank", "vector"), df, 20),
        brute_force_top_k(valid_rows, valid_rows, 20),
    )
    assert_rows_equal(top_k(df.limit(0), df, 3), [])
    assert_rows_equal(top_k(df, df.limit(0), 3), [])


def test_rejects_scores_that_overflow_int64():
    with pytest.raises(OverflowError):
        SortedLists(np.arange(1), np.array([[2**40]])).search(np.array([[2**40]]), 1)


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.01], [math.nan], [1, -math.inf], [None], None]
    df = frame(spark, "vec_id long, embedding array<float>", enumerate(vectors))
    assert_rows_equal(
        df.select(quantize("embedding", 64)), [([32, -1],), *[(None,)] * 4]
    )


def test_results_from_previous_block_terminate_search_early():
    vectors = np.random.default_rng(2).integers(0, 100, (5000, 8))
    query = np.ones((1, 8), np.int64)
    previous_best = SortedLists(np.arange(5000, 5003), np.full((3, 8), 100)).search(
        query, 3
    )[:2]
    serialized = SortedLists(np.arange(5000), vectors).to_bytes()
    ids, _, num_scored = SortedLists.from_bytes(serialized).search(
        query, 3, best=previous_best
    )
    assert ids.tolist() == [[5000, 5001, 5002]] and num_scored[0] <= 32


def test_shuffle_bytes_scale_linearly_with_row_count(spark, work):
    def measure_shuffle_bytes(count):
        embedding_expr = (
            "transform(sequence(1, 16), i -> pmod(xxhash64(id, i), 99)) AS embedding"
        )
        df = spark.range(count).selectExpr("id AS vec_id", embedding_expr)
        with work() as metrics:
            assert (
                top_k(df.filter("vec_id % 4 = 0"), df, 5, block_rows=500).count()
                == count // 4 * 5
            )
        return metrics.shuffled_bytes

    assert measure_shuffle_bytes(20_000) < 4.4 * measure_shuffle_bytes(5000)
