import random
import re

import numpy as np
import pytest

from plotsift.llm.language import TrainingConfig, fit_language_model, identify_languages
from plotsift.llm.queries import document_languages
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    frame,
    get_physical_plan,
    generate_text,
    read_table,
    create_text_df,
    collect_sorted_tuples,
    with_conflicting_columns,
    word,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, language=language), language)
        for n, language in enumerate([*SYLLABLES] * 40)
    ]
    edge_case_rows = [
        rows[0],
        (None, "kalo", "bb"),
        (200, None, "aa"),
        (201, "kalo", None),
        (202, "1 2", "zz"),
        (203, "x", "und"),
    ]
    return fit_language_model(
        with_conflicting_columns(
            frame(spark, LABELLED_SCHEMA, rows + edge_case_rows), "place"
        ),
        training=TrainingConfig(steps=400),
    )


def results(spark, model, texts):
    predictions_df = identify_languages(
        with_conflicting_columns(create_text_df(spark, texts), "lang_pred", "accepted"),
        model,
    )
    return [
        row[1:]
        for row in sorted(
            collect_sorted_tuples(
                predictions_df.select("doc_id", "lang_pred", "score", "accepted")
            )
        )
    ]


def test_classifies_held_out_documents_in_one_pass_without_shuffle(spark, corpus):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_table(corpus, "documents")
        if row["lang"] and row["text"]
    }
    predictions_df = document_languages(spark, corpus)
    assert (
        np.mean(
            [
                labels[doc_id] == predicted
                for doc_id, held_out, predicted, _, _ in collect_sorted_tuples(
                    predictions_df
                )
                if held_out and doc_id in labels
            ]
        )
        > 0.98
    )
    assert (
        "Exchange" not in get_physical_plan(predictions_df)
        and get_physical_plan(predictions_df).count("language(") == 1
    )


def test_returns_valid_predictions_for_edge_case_long_and_duplicate_texts(spark, model):
    *edge_case_predictions, long_text_prediction = results(
        spark, model, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, LONG_TEXT]
    )
    assert model.languages == tuple(SYLLABLES) and long_text_prediction[::2] == (
        "aa",
        True,
    )
    assert (
        edge_case_predictions[: len(EDGE_CASE_TEXTS)]
        == edge_case_predictions[len(EDGE_CASE_TEXTS) :]
    )
    for text, (language, score, accepted) in zip(
        EDGE_CASE_TEXTS, edge_case_predictions
    ):
        if any(character.isalpha() for character in text or ""):
            assert language in SYLLABLES and 0 <= score <= 1
        else:
            assert (language, score, accepted) == ("und", 0, False)


def test_weights_start_and_end_of_text_equally(spark, model):
    assert (
        results(
            spark,
            model,
            [generate_text(1, 500, "aa") + " " + generate_text(2, 3000, "cc")],
        )[0][0]
        == "cc"
    )


def test_rejects_unknown_script_and_unwanted_language(spark, model):
    [(language, score, accepted)] = results(
        spark, model, ["αυτό είναι ένα άλλο αλφάβητο " * 20]
    )
    assert language in SYLLABLES and score < 0.65 and not accepted
    docs_df = create_text_df(
        spark, [generate_text(1, language="aa"), generate_text(1, language="bb")]
    )
    assert collect_sorted_tuples(
        docs_df.filter(model.identify(wanted=["bb"])["accepted"]).select("doc_id")
    ) == [(1,)]


def test_confidence_is_calibrated_on_single_words(spark, model):
    rng, labels = random.Random(5), [*SYLLABLES] * 500
    predictions = results(spark, model, [word(rng, language) for language in labels])
    is_correct = np.array(
        [
            language == predicted
            for language, (predicted, _, _) in zip(labels, predictions)
        ]
    )
    assert np.mean([score for _, score, _ in predictions]) == pytest.approx(
        is_correct.mean(), abs=0.03
    )
    assert (
        is_correct[[accepted for _, _, accepted in predictions]].mean()
        >= is_correct.mean()
    )


def test_handles_single_language_no_labels_and_empty_input(spark, model):
    single_language_model = fit_language_model(
        frame(spark, LABELLED_SCHEMA, [(1, "kalo", "aa")])
    )
    assert results(spark, single_language_model, ["loka", "xyzo"]) == [
        ("aa", 1, True),
        ("aa", 0.25, False),
    ]
    untrained_model = fit_language_model(frame(spark, LABELLED_SCHEMA, []))
    assert results(spark, untrained_model, ["kalo", "1"]) == [
        ("und", 0, True),
        ("und", 0, False),
    ]
    assert results(spark, model, []) == []


@pytest.mark.parametrize("max_bytes", [8 << 20, 300_000])
def test_learns_language_with_only_very_long_texts(spark, max_bytes):
    rows = [
        (n, generate_text(n, language=language), language)
        for n, language in enumerate(["aa", "bb"] * 40)
    ]
    rows += [(100 + n, generate_text(n, 7000, "cc"), "cc") for n in range(5)]
    trained_model = fit_language_model(
        frame(spark, LABELLED_SCHEMA, rows),
        training=TrainingConfig(max_bytes=max_bytes),
    )
    assert [
        row[::2] for row in results(spark, trained_model, [row[1] for row in rows])
    ] == [(row[2], True) for row in rows]


def test_scores_match_reference_implementation(spark, model):
    def hash_to_bucket(ngram):
        hash_value = 1
        for code_point in ngram:
            hash_value = (
                ((hash_value ^ hash_value >> 15) + code_point) * 0x9E3779B1 % 2**32
            )
        return max(1, hash_value >> 32 - model.bucket_bits)

    def compute_expected_prediction(text):
        buckets = []
        for token in re.findall(r"[^\W\d_]+", text.lower()):
            code_points = [0, *map(ord, token), 0]
            ngrams = (
                code_points[start : start + size]
                for size in range(1, 5)
                for start in range(len(code_points) - size + 1)
            )
            buckets += [hash_to_bucket(ngram) for ngram in ngrams if any(ngram)]
        logits = model.embeddings[buckets].astype(float).mean(axis=0) @ model.output
        logits *= model.sharpness * min(len(buckets), model.most_ngrams) ** model.growth
        alphabet_coverage = np.mean(
            [
                ord(letter) in model.alphabet
                for letter in text.lower()
                if letter.isalpha()
            ]
        )
        return model.languages[logits.argmax()], pytest.approx(
            alphabet_coverage / np.exp(logits - logits.max()).sum(), abs=1e-4
        )

    rng = random.Random(7)
    mixed_word_lists = (
        [word(rng, language) for language in rng.choices([*SYLLABLES], k=n % 4 + 1)]
        for n in range(200)
    )
    texts = [rng.choice([" ", "-", ", 7\n"]).join(words) for words in mixed_word_lists]
    texts += ["lo", "LO lo", "kalo ξένο", generate_text(3, 300)]
    assert [row[:2] for row in results(spark, model, texts)] == list(
        map(compute_expected_prediction, texts)
    )
