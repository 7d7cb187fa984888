import zlib

import numpy as np
import pytest

import corpus_pipeline
from plotsift.llm import queries
from plotsift.llm.packing import WINDOW_DOCUMENTS
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    frame,
    junk,
    generate_text,
    assert_rows_equal,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.llm.test_packing import count_gapless_sequences, expected_pieces

CLEAN_DOCS = [
    (
        n,
        generate_text(n, 5 + n % 50, language),
        language,
        "hot" if n % 5 else f"small{n % 2}",
        0,
    )
    for n, language in enumerate(["aa", "bb", "cc"] * 80)
]
JUNK_DOCS = [(n, junk(n), "aa", "hot", 0) for n in range(300, 360)]
DUPLICATE_DOCS = [
    (400, *CLEAN_DOCS[0][1:]),
    (401, CLEAN_DOCS[49][1].replace(" ", "  ", 3), *CLEAN_DOCS[49][2:]),
]
UNKNOWN_LANGUAGE_DOC = (
    500,
    generate_text(500).translate(
        str.maketrans("kalomitnursKLMTNRS", "καλομιτνυρσΚΛΜΤΝΡΣ")
    ),
    None,
    "hot",
    0,
)
LABELS = [
    *((row[0], 1, 0) for row in CLEAN_DOCS[:200]),
    *((row[0], 0, 1) for row in JUNK_DOCS[:40]),
]


def write_corpus(spark, data_dir, documents, labels):
    frame(spark, DOCUMENT_SCHEMA, documents).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    frame(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*CLEAN_DOCS, *JUNK_DOCS, *DUPLICATE_DOCS, UNKNOWN_LANGUAGE_DOC],
        LABELS,
    )


def test_each_stage_removes_only_targeted_documents(spark, folder, tmp_path):
    packed_df = corpus_pipeline.run(spark, folder, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name)) for name, _ in corpus_pipeline.STAGES
    ]
    assert_rows_equal(
        stage_dfs[0], [*CLEAN_DOCS, *DUPLICATE_DOCS, UNKNOWN_LANGUAGE_DOC]
    )
    assert_rows_equal(stage_dfs[1], [*CLEAN_DOCS, *DUPLICATE_DOCS])
    assert_rows_equal(stage_dfs[2], CLEAN_DOCS)
    mixed_rows = collect_sorted_tuples(stage_dfs[3])
    hot_count = sum(row[3] == "hot" for row in mixed_rows)
    assert (
        set(mixed_rows) <= set(CLEAN_DOCS)
        and len(mixed_rows) - hot_count == 48
        and 90 <= hot_count <= 100
    )
    assert_rows_equal(
        packed_df.select("doc_id").distinct(), [row[:1] for row in mixed_rows]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, folder, name, stage
):
    edge_case_rows = [
        (n, text, None, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, LONG_TEXT[:300_000]], 1000)
    ]
    docs_df = frame(
        spark,
        DOCUMENT_SCHEMA,
        [*CLEAN_DOCS[:60], *edge_case_rows, CLEAN_DOCS[1], (None, *CLEAN_DOCS[61][1:])],
    )
    docs_df = with_conflicting_columns(
        docs_df, "quality", "accepted", "component_id", "selected", "position", "length"
    )
    result_df = stage(spark, docs_df, folder)
    if name == "packing":
        assert result_df.filter("piece = 0").count() == docs_df.count()
    else:
        retained_rows = collect_sorted_tuples(result_df)
        assert (
            result_df.columns == docs_df.columns
            and len(retained_rows) >= 50
            and set(retained_rows) <= set(collect_sorted_tuples(docs_df))
        )
    assert_rows_equal(stage(spark, docs_df.limit(0), folder), [])


@pytest.mark.parametrize(
    "query",
    [queries.document_quality, queries.document_toxicity, queries.document_languages],
)
def test_held_out_labels_do_not_affect_scores(spark, folder, tmp_path, query):
    before = query(spark, folder).toArrow().sort_by("doc_id")
    held_out_ids = set(before.filter(before["held_out"])["doc_id"].to_pylist())
    documents = [
        (doc_id, text, "xx" if doc_id in held_out_ids else lang, "other", n_chars)
        for doc_id, text, lang, _, n_chars in [
            *CLEAN_DOCS,
            *JUNK_DOCS,
            *DUPLICATE_DOCS,
            UNKNOWN_LANGUAGE_DOC,
        ]
    ]
    labels = [
        (doc_id, toxic, quality) if doc_id in held_out_ids else (doc_id, quality, toxic)
        for doc_id, quality, toxic in LABELS
    ]
    after = (
        query(spark, write_corpus(spark, tmp_path, documents, labels))
        .toArrow()
        .sort_by("doc_id")
    )
    assert held_out_ids and after["score"].to_pylist() == pytest.approx(
        before["score"].to_pylist()
    )


BLANK_DOCS = [
    (1000, None, "aa", "hot", None),
    (1001, "", None, "hot", 0),
    (1002, " \n", "aa", "hot", 2),
]
NON_ALPHABETIC_DOC = (1003, "12345 !!! ---", "aa", "hot", 0)
NULL_ID_DOC = (None, generate_text(1004, 20), None, "hot", None)
VERY_LONG_DOC = (1005, LONG_TEXT[:1_000_000], "aa", "hot", 0)


@pytest.mark.parametrize(
    "name, gone",
    [
        (
            "quality",
            [
                *BLANK_DOCS,
                (2000, *JUNK_DOCS[0][1:]),
                (2001, (JUNK_DOCS[0][1] + "!! ") * 1000, *JUNK_DOCS[0][2:]),
            ],
        ),
        (
            "language",
            [
                *BLANK_DOCS,
                NON_ALPHABETIC_DOC,
                UNKNOWN_LANGUAGE_DOC,
                UNKNOWN_LANGUAGE_DOC,
            ],
        ),
        (
            "near_duplicates",
            [
                *BLANK_DOCS[1:],
                CLEAN_DOCS[1],
                (2000, *VERY_LONG_DOC[1:]),
                (None, *CLEAN_DOCS[2][1:]),
            ],
        ),
    ],
)
def test_filter_stage_drops_only_expected_edge_case_rows(spark, folder, name, gone):
    expected = [*CLEAN_DOCS, NULL_ID_DOC] + {
        "quality": [CLEAN_DOCS[1]],
        "language": [CLEAN_DOCS[1], VERY_LONG_DOC],
        "near_duplicates": [BLANK_DOCS[0], NON_ALPHABETIC_DOC, VERY_LONG_DOC],
    }[name]
    labelled_junk = JUNK_DOCS if name == "quality" else []
    docs_df = frame(spark, DOCUMENT_SCHEMA, [*gone, *expected, *labelled_junk])
    assert_rows_equal(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder), expected
    )


def test_mixing_and_packing_preserve_edge_case_rows_when_sources_are_balanced(
    spark, folder
):
    edge_case_rows = [
        *BLANK_DOCS,
        NON_ALPHABETIC_DOC,
        NULL_ID_DOC,
        NULL_ID_DOC,
        VERY_LONG_DOC,
    ]
    rows = [
        (*row[:3], source, row[4]) for row in edge_case_rows for source in ("hot", None)
    ]
    mixed_df = corpus_pipeline.mix_to_target_weights(
        spark, frame(spark, DOCUMENT_SCHEMA, rows), folder
    )
    assert_rows_equal(mixed_df, rows)
    packed_df = corpus_pipeline.pack_into_sequences(
        spark, mixed_df, folder
    ).checkpoint()
    pieces = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in expected_pieces([row[:2] for row in rows], 1024)
    ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), pieces)
    count_gapless_sequences(packed_df, 1024)


def test_keeps_language_with_only_very_long_texts(spark, folder):
    rows = [row for row in CLEAN_DOCS if row[2] != "cc"] + [
        (900 + n, generate_text(n, 7000, "cc"), "cc", "s", 0) for n in range(5)
    ]
    assert_rows_equal(
        corpus_pipeline.keep_known_languages(
            spark, frame(spark, DOCUMENT_SCHEMA, rows), folder
        ),
        rows,
    )


def test_sequence_order_keeps_source_proportions_near_weights(spark, folder):
    source_expr = (
        "CASE WHEN id % 10 < 6 THEN 'hot' WHEN id % 10 < 9 THEN 'warm' END AS source"
    )
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat('la ', pmod(hash(id), 1500)) AS text", source_expr
    )
    packed_df = (
        corpus_pipeline.pack_into_sequences(spark, docs_df, folder)
        .filter("piece = 0")
        .join(docs_df, "doc_id")
    )
    ordered_sources = np.array(
        packed_df.select("sequence_id", "source")
        .toArrow()
        .sort_by("sequence_id")["source"]
        .to_pylist()
    )
    for source, weight in {"hot": 0.6, "warm": 0.3, None: 0.1}.items():
        deviation = np.abs(np.cumsum((ordered_sources == source) - weight))
        assert (
            deviation[WINDOW_DOCUMENTS - 1 :: WINDOW_DOCUMENTS].max() < 1
            and deviation.max() < WINDOW_DOCUMENTS / 12
        )
