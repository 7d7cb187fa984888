import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from plotsift.llm.divergence import SourceProfiles, profile_sources
from plotsift.llm.queries import SOURCE_DIVERGENCE_SQL, source_divergence
from plotsift.llm.sparse_merge import (
    SparseCounts,
    compute_divergences,
    galloping_search,
)
from plotsift.llm.terms import extract_terms, partial_term_counts
from plotsift.workspace import snapshot
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    frame,
    get_physical_plan,
    generate_text,
    assert_rows_equal,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "lang string, source string, text string"
count_strategy = strategies.sampled_from([0, 0, 0, 1, 7, 10**10, 10**15])
ascending = strategies.sets(strategies.integers(0, 400)).map(
    lambda values: np.array(sorted(values), np.int64)
)


def terms_of(text):
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def compute_smoothed_shares(counts, smoothing=1):
    mass = sum(counts) + smoothing * len(counts)
    return [1 + 10**9 * (count + smoothing) // mass for count in counts]


def cost(shares, reference_shares):
    return sum((p - q) ** 2 // q for p, q in zip(shares, reference_shares))


def brute_force_divergence(rows, min_documents=3, smoothing=1, top=200):
    """Compute the expected pairwise divergences and distinctive terms from dense per-source term counts."""
    term_freqs = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        term_freqs[lang or ""][source or ""].update(terms_of(text))
        doc_freqs[lang or ""].update(set(terms_of(text)))

    def rank_by_score(group_key, scores):
        sorted_items = sorted(scores, key=lambda item: (-scores[item], item.encode()))
        return [
            (*group_key, item, scores[item], rank)
            for rank, item in enumerate(sorted_items, 1)
        ]

    pairs, terms = [], []
    for lang, sources in term_freqs.items():
        vocabulary = [
            term for term, count in doc_freqs[lang].items() if count >= min_documents
        ]
        shares = {
            source: compute_smoothed_shares(
                [counts[term] for term in vocabulary], smoothing
            )
            for source, counts in sources.items()
        }
        lang_shares = compute_smoothed_shares(
            [sum(counts[term] for counts in sources.values()) for term in vocabulary],
            smoothing,
        )
        for source, counts in sources.items():
            pairs += rank_by_score(
                (lang, source),
                {
                    other: cost(shares[source], shares[other])
                    for other in shares
                    if other != source
                },
            )
            term_scores = {
                t: cost([p], [q])
                for t, p, q in zip(vocabulary, shares[source], lang_shares)
                if counts[t] and p > q
            }
            terms += rank_by_score((lang, source), term_scores)[:top]
    return pairs, terms


def test_source_divergence_matches_reference_sql(spark, corpus, in_duckdb):
    result_df = source_divergence(spark, corpus)
    assert_rows_equal(result_df, in_duckdb(SOURCE_DIVERGENCE_SQL, corpus, "documents"))
    assert not re.search(
        "CartesianProduct|NestedLoop", get_physical_plan(result_df)
    ) and "WindowGroupLimit" in get_physical_plan(result_df)


@settings(max_examples=300, deadline=None, database=None)
@given(ascending, ascending)
def test_galloping_search_matches_binary_search(needles, haystack):
    assert (
        galloping_search(needles, haystack).tolist()
        == np.searchsorted(haystack, needles).tolist()
    )


@settings(max_examples=300, deadline=None, database=None)
@given(strategies.lists(strategies.tuples(count_strategy, count_strategy), max_size=40))
def test_sparse_divergences_match_dense_in_both_directions_without_overflow(counts):
    dense = np.array(counts, np.int64).reshape(-1, 2).T
    a, b = (
        SparseCounts(np.flatnonzero(row), row[row > 0], int(row.sum()) + len(row), 1)
        for row in dense
    )
    p, q = (compute_smoothed_shares(row.tolist()) for row in dense)
    assert compute_divergences(a, b, len(counts)) == (cost(p, q), cost(q, p))


@settings(max_examples=300, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.text("aZ@[`{ 1\x00\x7f\x80Éé漢🙂", max_size=8), min_size=1
    )
)
def test_extract_terms_matches_reference_regex(texts):
    result = extract_terms(pa.array(texts))
    terms = result.distinct.take(result.index).to_pylist()
    assert [
        terms[start:end] for start, end in zip(result.bounds, result.bounds[1:])
    ] == list(map(terms_of, texts))


def test_partial_counts_sum_to_totals_regardless_of_flush_frequency(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rows = [("aa", f"s{n % 3}", generate_text(n % 40)) for n in range(60)]
    term_freqs = Counter(
        (source, term) for _, source, text in rows for term in terms_of(text)
    )
    doc_freqs = Counter(
        (source, term) for _, source, text in rows for term in set(terms_of(text))
    )
    for flush_bytes in (1, 1 << 20):
        partial_df = partial_term_counts(
            frame(spark, DOCUMENT_SCHEMA, rows).coalesce(1), ["source"], flush_bytes
        )
        assert_rows_equal(
            partial_df.groupBy("source", "term").sum(),
            [(*key, term_freqs[key], doc_freqs[key]) for key in term_freqs],
        )
    assert partial_df.count() == len(term_freqs)


@pytest.mark.parametrize(
    "slice_terms, min_documents, smoothing", [(150, 3, 1), (10**6, 1, 5)]
)
def test_edge_cases_skew_and_ties_match_brute_force_for_any_slice_size(
    spark, slice_terms, min_documents, smoothing
):
    rows = [
        (lang, "hot" if n % 3 else f"s{n % 4}", generate_text(n, 3, lang))
        for n in range(90)
        for lang in ("aa", "bb")
    ]
    rows += [
        (None, source, text)
        for text in EDGE_CASE_TEXTS
        for source in (None, "", "é", "\U0001f642", "￿")
    ]
    rows += [
        ("aa", "silent", None),
        ("aa", "long", LONG_TEXT[:400_000]),
        ("alone", "only", "x x"),
        *rows[:5],
    ]
    rows += [("termless", "a", "1 2"), ("termless", "b", "")]
    docs_df = with_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, rows), "term", "uses", "documents", "rank"
    )
    profiles = profile_sources(
        docs_df, min_documents=min_documents, smoothing=smoothing
    )
    expected_pairs, expected_terms = brute_force_divergence(
        rows, min_documents, smoothing, top=9
    )
    assert_rows_equal(profiles.pair_divergences(slice_terms), expected_pairs)
    assert_rows_equal(profiles.distinctive_terms(9), expected_terms)


def test_shares_are_exact_for_very_large_counts(spark):
    term_freq, mass = 7 * 10**12 + 1, 3 * 10**13 + 7
    schema = "lang string, term string, term_id long, lang_uses long, sources array<struct<source:string,uses:long>>"
    vocabulary_df = frame(
        spark,
        schema,
        [("aa", "the", 0, term_freq, [{"source": "web", "uses": term_freq}])],
    )
    groups_df = spark.range(1).select(*map(F.lit, ("aa", "web", 9, mass, 5 * mass)))
    profiles = SourceProfiles(
        vocabulary_df,
        snapshot(groups_df.toDF("lang", "source", "terms", "mass", "lang_mass")),
        1,
    )
    p, q = (1 + 10**9 * (term_freq + 1) // total for total in (mass, 5 * mass))
    assert_rows_equal(
        profiles.distinctive_terms(), [("aa", "web", "the", cost([p], [q]), 1)]
    )


def test_empty_input_returns_empty_results(spark):
    profiles = profile_sources(frame(spark, DOCUMENT_SCHEMA, []))
    assert_rows_equal(profiles.pair_divergences(), [])
    assert_rows_equal(profiles.distinctive_terms(), [])
