import math

import numpy as np
import pytest

from plotsift.llm.binary_codes import BinaryQuantizer
from plotsift.llm.embedding_dedup import (
    EmbeddingIndex,
    SearchConfig,
    find_near_duplicate_vectors,
)
from plotsift.llm.queries import EMBEDDING_GROUPS_SQL, embedding_groups
from tests.llm.support import (
    frame,
    read_table,
    assert_rows_equal,
    brute_force_components,
    collect_sorted_tuples,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors_at_cosine(unit_vectors, cosine, rng):
    """For each unit vector, generate a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.normal(size=unit_vectors.shape)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * unit(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )


def test_embedding_groups_match_reference_sql_with_injected_near_duplicates(
    spark, corpus, in_duckdb, tmp_path
):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_table(corpus, "embeddings")
    ]
    originals = unit(np.array([vector for _, vector in rows if vector][:40]))
    rng = np.random.default_rng(0)
    near_duplicates = generate_vectors_at_cosine(originals, 0.97, rng)
    injected = np.vstack(
        [
            originals[:5] * 3,
            near_duplicates,
            generate_vectors_at_cosine(near_duplicates, 0.97, rng),
            generate_vectors_at_cosine(originals, 0.949, rng),
        ]
    )
    vectors_df = frame(
        spark,
        "vec_id long, embedding array<float>",
        [*rows, *enumerate(injected.tolist(), 10**6)],
    )
    vectors_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = in_duckdb(EMBEDDING_GROUPS_SQL, tmp_path, "embeddings")
    assert sum(not is_kept for *_, is_kept in expected) >= 85
    assert_rows_equal(embedding_groups(spark, tmp_path), expected)


def test_cosine_estimates_are_unbiased_and_match_reported_standard_error():
    rng = np.random.default_rng(0)
    left = unit(rng.normal(size=(1, 24)) ** 3)
    right = generate_vectors_at_cosine(left, 0.9, rng)
    errors, standard_errors = [], []
    for _ in range(1500):
        quantizer = BinaryQuantizer.draw(24, 64, rng)
        codes = quantizer.encode(left), quantizer.encode(right)
        errors.append(quantizer.estimates(*codes).item() - 0.9)
        standard_errors.append(quantizer.standard_errors(*codes, 0.9).item())
    assert abs(np.mean(errors)) < 3 * np.std(errors) / math.sqrt(1500)
    assert np.std(errors) == pytest.approx(np.mean(standard_errors), rel=0.1)
    assert np.max(np.abs(errors) / standard_errors) < SearchConfig.confidence


def test_confidence_bounds_prune_nearly_all_unrelated_pairs():
    rng = np.random.default_rng(1)
    quantizer = BinaryQuantizer.draw(64, SearchConfig.code_bits, rng)
    left, right = (quantizer.encode(unit(rng.normal(size=(500, 64)))) for _ in range(2))
    upper_bounds = (
        quantizer.estimates(left, right)
        + SearchConfig.confidence
        * quantizer.standard_errors(left, right, 0.95)[:, None]
    )
    assert (upper_bounds >= 0.95).mean() < 1e-4


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(2)
    originals = unit(rng.normal(size=(6000, 48)))
    neighbours = [
        generate_vectors_at_cosine(originals[:3000], 0.950001, rng),
        generate_vectors_at_cosine(originals[3000:], 0.949999, rng),
    ]
    vectors_df = frame(
        spark, VECTOR_SCHEMA, enumerate(np.vstack([originals, *neighbours]).tolist())
    )
    link_counts = dict(
        collect_sorted_tuples(
            find_near_duplicate_vectors(vectors_df).select("vec_id", "n_links")
        )
    )
    assert (
        np.mean([link_counts[n] for n in range(3000)]) >= 0.995
        and max(link_counts.values()) == 1
    )
    assert not any(link_counts[n] for n in range(3000, 6000))


def test_tiled_duplicate_cluster_counts_each_link_once(spark):
    rng = np.random.default_rng(3)
    originals = unit(rng.normal(size=(200, 16)))
    vectors = np.vstack(
        [
            originals,
            generate_vectors_at_cosine(originals[[0] * 150], 0.975, rng),
            originals[[0] * 100],
            originals[[1] * 3],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    adjacency = vectors @ vectors.T >= 0.95
    components = brute_force_components(ids, lambda i, j: adjacency[i, j])
    expected = [
        (vec_id, int(row.sum()) - 1, components[vec_id], vec_id == components[vec_id])
        for vec_id, row in zip(ids, adjacency)
    ]
    config = SearchConfig(recall=0.999999, bucket_rows=50, tile_rows=40)
    assert_rows_equal(
        find_near_duplicate_vectors(
            frame(spark, VECTOR_SCHEMA, zip(ids, vectors.tolist())), search=config
        ),
        expected,
    )


@pytest.mark.parametrize("tile_rows", [40, 1024])
def test_overlapping_cliques_and_border_points_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(4)
    centre = unit(rng.normal(size=(1, 16)))
    centres = np.vstack(
        [
            centre,
            generate_vectors_at_cosine(centre, 0.94, rng),
            unit(rng.normal(size=(1, 16))),
        ]
    )
    vectors = np.vstack(
        [
            generate_vectors_at_cosine(centres[[0, 1, 2] * 30], cosine, rng)
            for cosine in (0.9999, 0.999, 0.988, 0.96)
        ]
    )
    vectors = np.vstack([vectors, vectors[:20]])
    adjacency = vectors @ vectors.T >= 0.95
    components = brute_force_components(
        range(len(vectors)), lambda i, j: adjacency[i, j]
    )
    expected = [
        (vec_id, int(row.sum()) - 1, components[vec_id], vec_id == components[vec_id])
        for vec_id, row in enumerate(adjacency)
    ]
    config = SearchConfig(recall=0.999999, tile_rows=tile_rows)
    assert_rows_equal(
        find_near_duplicate_vectors(
            frame(spark, VECTOR_SCHEMA, enumerate(vectors.tolist())), search=config
        ),
        expected,
    )


def test_counts_five_billion_clique_links_without_enumerating_pairs(spark):
    embedding_expr = "transform(sequence(1, 8), i -> i + sin(id * i) / 10) AS embedding"
    result_df = find_near_duplicate_vectors(
        spark.range(100_000).selectExpr("id AS vec_id", embedding_expr)
    )
    assert_rows_equal(
        result_df.groupBy("n_links", "component_id").count(), [(99_999, 0, 100_000)]
    )


def test_handles_edge_case_vectors_duplicate_rows_and_similarity_at_threshold(spark):
    singletons = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, None],
        [1, math.nan],
        [math.inf, 0],
        [-1],
        [0] * 600 + [1],
    ]
    linked_rows = [
        (20, [1]),
        (21, [19, 5, 3, 2, 1]),
        (30, [0, 1e300]),
        (30, [0, 1e300]),
        (None, [0, 1e-300]),
    ]
    vectors_df = with_conflicting_columns(
        frame(spark, VECTOR_SCHEMA, [*enumerate(singletons), *linked_rows]),
        "vector",
        "n_links",
        "kept",
    )
    expected = [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (30, 2, 30, True),
        (30, 2, 30, True),
        (None, 2, 30, False),
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(vectors_df),
        expected + [(n, 0, n, True) for n in range(len(singletons))],
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(find_near_duplicate_vectors(frame(spark, VECTOR_SCHEMA, [])), [])


def generate_correlated_vectors(num_vectors, cosine, rng):
    """Generate unit vectors whose pairwise cosine similarity is approximately ``cosine``."""
    return unit(
        math.sqrt(cosine) * np.eye(64)[0]
        + math.sqrt((1 - cosine) / 64) * rng.normal(size=(num_vectors, 64))
    )


@pytest.mark.parametrize("count", [3000, 77_000_000])
def test_correlated_vectors_produce_few_candidate_pairs(count):
    rng = np.random.default_rng(5)
    index = EmbeddingIndex.draw(
        generate_correlated_vectors(4096, 0.75, rng), count, False, 0.95, SearchConfig()
    )
    vectors = generate_correlated_vectors(1500, 0.75, rng)
    same_bucket = np.zeros((1500, 1500), bool)
    for band in index.bands.buckets(vectors).T:
        same_bucket |= band[:, None] == band
    codes = index.coder.encode(vectors)
    assert (
        np.triu(same_bucket & index.possible(codes, codes), 1).sum()
        < 0.01 * 1500 * 1499 / 2
    )
    assert index.bands.crowding(vectors) * count < 20 * SearchConfig.bucket_rows


def test_recall_holds_for_correlated_vectors(spark):
    rng = np.random.default_rng(6)
    originals = generate_correlated_vectors(2000, 0.75, rng)
    # Neighbours with the same projection onto the shared direction are the hardest to separate from unrelated vectors.
    projections = originals[:1000, :1]
    residuals = originals[:1000, 1:]
    rotated_residuals = [
        generate_vectors_at_cosine(unit(row[None]), (0.950001 - a**2) / (1 - a**2), rng)
        for (a,), row in zip(projections, residuals)
    ]
    hard_positives = np.hstack(
        [projections, np.sqrt(1 - projections**2) * np.vstack(rotated_residuals)]
    )
    vectors = np.vstack(
        [
            originals,
            hard_positives,
            generate_vectors_at_cosine(originals[1000:], 0.950001, rng),
        ]
    )
    vectors_df = frame(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    link_counts = dict(
        collect_sorted_tuples(
            find_near_duplicate_vectors(vectors_df).select("vec_id", "n_links")
        )
    )
    missed_links = (
        (vectors @ vectors.T >= 0.95).sum(axis=1)
        - 1
        - [link_counts[n] for n in range(len(vectors))]
    )
    assert missed_links.min() == 0 and missed_links.mean() <= 0.005


def generate_clustered_vectors(num_vectors, num_topics, rng):
    """Generate unit vectors with cosine similarity of about 0.75 within a topic and about 0 between topics."""
    return np.vstack(
        [
            np.roll(
                generate_correlated_vectors(num_vectors // num_topics, 0.75, rng),
                n,
                axis=1,
            )
            for n in range(num_topics)
        ]
    )


@pytest.mark.parametrize("topics", [3, 16])
def test_splits_dense_topic_buckets_without_losing_recall(topics):
    rng = np.random.default_rng(8)
    num_vectors = 77_000_000
    bands = EmbeddingIndex.draw(
        generate_clustered_vectors(4096, topics, rng),
        num_vectors,
        False,
        0.95,
        SearchConfig(),
    ).bands
    vectors = generate_clustered_vectors(2000, topics, rng)
    buckets = bands.buckets(vectors)
    neighbour_buckets = bands.buckets(
        generate_vectors_at_cosine(vectors, 0.950001, rng)
    )
    assert (buckets == neighbour_buckets).any(axis=1).mean() >= 0.995
    assert (
        bands.crowding(vectors) * num_vectors < 10 * SearchConfig.bucket_rows
        and buckets.max() < 2 * num_vectors / SearchConfig.bucket_rows
    )


def test_uniform_vectors_need_no_extra_bucket_splits():
    sample = unit(np.random.default_rng(9).normal(size=(4096, 64)))
    bands = EmbeddingIndex.draw(sample, 77_000_000, False, 0.95, SearchConfig()).bands
    _, num_hashes, _, num_directions = bands.directions.shape
    assert num_directions**num_hashes == bands.size


def test_links_match_brute_force_with_extra_bucket_splits(spark, monkeypatch):
    monkeypatch.setattr("plotsift.llm.bands._PAIRS_PER_ENTRY", 1)
    rng = np.random.default_rng(10)
    config = SearchConfig(recall=0.999999, bucket_rows=2)
    originals = generate_clustered_vectors(900, 3, rng)
    vectors = np.vstack(
        [originals, generate_vectors_at_cosine(originals[::3], 0.951, rng)]
    )
    bands = EmbeddingIndex.draw(vectors, len(vectors), False, 0.95, config).bands
    assert bands.directions.shape[3] ** bands.directions.shape[1] > bands.size
    result_df = find_near_duplicate_vectors(
        frame(spark, VECTOR_SCHEMA, enumerate(vectors.tolist())), search=config
    )
    assert_rows_equal(
        result_df.select("vec_id", "n_links"),
        list(enumerate(((vectors @ vectors.T >= 0.95).sum(1) - 1).tolist())),
    )


def test_high_dimensional_vectors_link_on_all_dimensions_without_padding_others(spark):
    rng = np.random.default_rng(7)
    low_dim = unit(rng.normal(size=(300, 64)))
    high_dim = unit(rng.normal(size=(2, 20_000)))
    extended_vector = np.append(
        0.96 * low_dim[0], 0.28 * unit(rng.normal(size=(1, 19_936)))
    )
    all_high_dim = [
        *high_dim,
        *generate_vectors_at_cosine(high_dim[:1], 0.951, rng),
        *generate_vectors_at_cosine(high_dim[1:], 0.949, rng),
        extended_vector,
    ]
    vectors_df = frame(
        spark,
        VECTOR_SCHEMA,
        enumerate(vector.tolist() for vector in [*low_dim, *all_high_dim]),
    )
    result_df = (
        find_near_duplicate_vectors(vectors_df)
        .filter("n_links > 0 OR vec_id >= 300")
        .select("vec_id", "component_id")
    )
    assert_rows_equal(
        result_df, [(0, 0), (300, 300), (301, 301), (302, 300), (303, 303), (304, 0)]
    )
