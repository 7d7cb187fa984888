import random
from functools import cache
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings, strategies

from plotsift.llm.queries import document_lengths
from plotsift.llm.text import batch_by_bytes
from plotsift.llm.token_counts import count_tokens
from plotsift.llm.tokenizer import (
    Encoder,
    JsonTokenizer,
    SentencePieceTokenizer,
    get_tokenizer_path,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    get_physical_plan,
    read_table,
    assert_rows_equal,
    create_text_df,
    with_conflicting_columns,
)

VOCABULARIES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    *" \n\t\r'.,!<|>1a▁é漢🙂 \u0085 　\x1c",
    "  ",
    "the",
    "'s",
    "'ll",
    "<|endoftext|>",
    "</s>",
]


@cache
def whole_text_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def cutting_tokenizer(name):
    return (SentencePieceTokenizer if name.endswith(".model") else JsonTokenizer)(
        Path(get_tokenizer_path(name)).read_bytes()
    )


@cache
def forgetful_encoder(name):
    return Encoder(cutting_tokenizer(name), memory_bytes=2000)


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=400, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
    )
)
def test_splitting_preserves_token_ids(name, texts):
    ids, offsets = forgetful_encoder(name).ids(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(whole_text_encoder(name), texts)
    )


@pytest.mark.parametrize("name", VOCABULARIES[:2])
def test_long_text_is_split_into_small_segments(name):
    assert (
        max(
            map(
                len,
                cutting_tokenizer(name).cut(pa.array([LONG_TEXT])).distinct.to_pylist(),
            )
        )
        < 50
    )


def test_batches_are_balanced_by_bytes():
    texts = ["x" * 40_000] * 6 + ["x" * 500_000] + ["x" * 4_000] * 46
    assert [len(batch) for batch in batch_by_bytes(pa.array(texts), 100_000)] == [
        2,
        2,
        2,
        1,
        23,
        23,
    ]


@pytest.mark.parametrize("name", VOCABULARIES[:2])
def test_counts_match_reference_for_edge_case_long_and_duplicate_texts(spark, name):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, LONG_TEXT[:600_000]]
    docs = with_conflicting_columns(create_text_df(spark, texts), "n_tokens", "n_bytes")
    counts = count_tokens(docs, get_tokenizer_path(name), batch_bytes=2000).select(
        "doc_id", "id", "n_bytes", "n_tokens"
    )
    encode = whole_text_encoder(name)
    assert_rows_equal(
        counts,
        [
            (n, "mine", len((t or "").encode()), len(encode(t or "")))
            for n, t in enumerate(texts)
        ],
    )


def test_empty_input_returns_no_counts(spark):
    assert_rows_equal(
        count_tokens(create_text_df(spark, []), get_tokenizer_path(VOCABULARIES[0])), []
    )


def test_full_table_is_counted_without_shuffle(spark, corpus):
    texts = {
        row["doc_id"]: row["text"] or "" for row in read_table(corpus, "documents")
    }
    expected_counts = {
        doc_id: len(whole_text_encoder(VOCABULARIES[0])(text))
        for doc_id, text in texts.items()
    }
    counts = document_lengths(spark, corpus)
    assert_rows_equal(
        counts,
        [
            (doc_id, len(texts[doc_id].encode()), count, count > 4096)
            for doc_id, count in expected_counts.items()
        ],
    )
    assert (
        "Exchange" not in get_physical_plan(counts)
        and get_physical_plan(counts).count("token_count(") == 1
    )


@pytest.mark.parametrize("name", VOCABULARIES[:2])
@settings(max_examples=400, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from([*FRAGMENTS, *"の。—"])).map("".join),
        min_size=1,
    )
)
def test_splitting_inside_words_preserves_token_ids(name, texts):
    with mock.patch("plotsift.llm.tokenizer.LONG_SEGMENT_BYTES", 2):
        ids, offsets = forgetful_encoder(name).ids(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(whole_text_encoder(name), texts)
    )


@pytest.mark.parametrize(
    "name, lines", [(VOCABULARIES[0], 200_000), (VOCABULARIES[1], 20_000)]
)
@pytest.mark.parametrize("line_end", ["。\n", "。"])
def test_large_text_without_spaces_is_counted_exactly_in_bounded_segments(
    name, lines, line_end
):
    rng = random.Random(0)
    text = "".join(
        "".join(rng.choices("日本語の文章はひらがなとカタカナで書く", k=7)) + line_end
        for _ in range(lines)
    )
    assert (
        max(
            len(segment.encode())
            for segment in cutting_tokenizer(name)
            .cut(pa.array([text]))
            .distinct.to_pylist()
        )
        < 1024
    )
    assert Encoder(cutting_tokenizer(name)).lengths(pa.array([text])).tolist() == [
        len(whole_text_encoder(name)(text))
    ]
