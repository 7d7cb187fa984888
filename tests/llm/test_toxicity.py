import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from plotsift.llm.queries import document_toxicity
from plotsift.llm.text import Characters
from plotsift.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    read_table,
    create_text_df,
    collect_sorted_tuples,
    with_conflicting_columns,
)

# Made-up words used as placeholders for abusive language.
INSULTS = ["grobnak", "zurvil", "plugwort"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    insults = [rng.choice(INSULTS) + rng.choice(["", "s", "ed"]) for _ in range(60)]
    texts = [
        (
            generate_text(n)
            if n % 4
            else f"{generate_text(n)} Kalo {insults[n // 4]} mi. {generate_text(-n)}"
        )
        for n in range(240)
    ]
    labels = [
        *((n, int(n % 4 == 0)) for n in range(240)),
        (0, 1),
        (None, 1),
        (240, 0),
        (241, None),
    ]
    docs = with_conflicting_columns(
        create_text_df(spark, [*texts, None, "grobnak"]), "toxic"
    )
    return fit_toxicity_model(
        docs, with_conflicting_columns(frame(spark, LABEL_SCHEMA, labels), "text")
    )


def results(spark, model, texts):
    scored = score_toxicity(
        with_conflicting_columns(create_text_df(spark, texts), "sentences"), model
    )
    return [
        row[1:]
        for row in sorted(
            collect_sorted_tuples(scored.select("doc_id", "score", "sentences"))
        )
    ]


def test_classifies_held_out_documents_accurately(spark, corpus):
    data_dir = corpus.replace("sf0.01", "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_table(data_dir, "labels")}
    rows = collect_sorted_tuples(document_toxicity(spark, data_dir))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3) == bool(sentences)
        for *_, score, predicted, sentences in rows
    )
    positive_rates = [
        np.mean([row[3] for row in rows if row[1] and labels.get(row[0]) == label])
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.85


def test_locates_toxic_sentences_using_only_document_labels(spark, model):
    text = "Ünïcode kalo 🙂 mita. Sa GROBNAK, lo!  Nuri kalo\nko zurvilish\nTa mi."
    [(score, sentences)] = results(spark, model, [text])
    sentence_texts = [
        text[sentence["start"] :][: sentence["length"]].strip()
        for sentence in sentences
    ]
    assert sentence_texts == ["Sa GROBNAK, lo!", "ko zurvilish"]
    assert 1 - score == pytest.approx(
        np.exp(-model.leak) * np.prod([1 - sentence["score"] for sentence in sentences])
    )


def test_long_clean_text_is_flagged_only_after_appending_toxic_sentence(spark, model):
    clean, toxic = results(spark, model, [LONG_TEXT, LONG_TEXT + " Plugwort."])
    assert clean[0] < 0.05 and not clean[1]
    assert toxic[0] > 0.9 and [sentence["start"] for sentence in toxic[1]] == [
        len(LONG_TEXT) + 1
    ]


def test_edge_case_and_duplicate_texts_get_baseline_score(spark, model):
    assert results(spark, model, EDGE_CASE_TEXTS * 2) == [
        (pytest.approx(-np.expm1(-model.leak)), [])
    ] * (2 * len(EDGE_CASE_TEXTS))


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)]])
def test_score_is_zero_when_training_labels_lack_a_class(spark, labels):
    untrained_model = fit_toxicity_model(
        create_text_df(spark, ["grobnak"]), frame(spark, LABEL_SCHEMA, labels)
    )
    assert results(spark, untrained_model, ["grobnak"]) == [(0, [])]


def test_handles_labels_without_predictive_words_and_empty_input(spark):
    baseline_model = fit_toxicity_model(
        create_text_df(spark, ["", "kalo"]),
        frame(spark, LABEL_SCHEMA, [(0, 1), (1, 0)]),
    )
    [(score, sentences)] = results(spark, baseline_model, ["kalo"])
    assert (
        0 < score < 0.6 and not sentences and results(spark, baseline_model, []) == []
    )


def test_learns_toxic_words_found_only_in_very_long_texts(spark):
    texts = [
        *(generate_text(n, 60) for n in range(60)),
        *(f"{generate_text(n)} Sa grobnak mi. " * 2700 for n in range(3)),
    ]
    labels = frame(spark, LABEL_SCHEMA, [(n, int(n >= 60)) for n in range(len(texts))])
    assert min(map(len, texts[60:])) > 1_600_000
    clean, toxic = results(
        spark,
        fit_toxicity_model(create_text_df(spark, texts), labels),
        [generate_text(99), texts[-1]],
    )
    assert clean[0] < 0.3 < toxic[0]


def test_scores_and_sentences_match_reference_implementation(spark):
    weights = {"grobnak": 7.0, "zurvil": 4.0, "plugwort": 3.5, "kalo": 0.5}
    hashes = Characters.of(pa.array(list(weights))).spellings()[0]
    model = ToxicityModel(
        np.sort(hashes), np.array(list(weights.values()))[np.argsort(hashes)], leak=0.01
    )

    def compute_expected(text):
        doc_clean_prob = math.exp(-model.leak)
        span_scores = {}
        for sentence in re.finditer(r"[^.\n]+(?:[.\n]\s*|$)", text):
            weight_sum = sum(
                weights.get(word, 0)
                for word in set(re.findall(r"\w+", sentence[0].lower()))
            )
            clean_prob = (1 + math.exp(-6)) / (1 + math.exp(weight_sum - 6))
            if clean_prob <= math.exp(-0.05):
                doc_clean_prob, span_scores[sentence.span()] = (
                    doc_clean_prob * clean_prob,
                    1 - clean_prob,
                )
        threshold = (
            min(0.3, max(span_scores.values(), default=1))
            if doc_clean_prob <= 0.7
            else 2
        )
        return pytest.approx(1 - doc_clean_prob), [
            span for span, score in span_scores.items() if score >= threshold
        ]

    rng = random.Random(1)
    words = [*weights, "Zurvil", *["mita", "sa"] * 6]
    separators = [" ", " ", ", ", ". ", "\n"]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(n % 25))
        for n in range(300)
    ]
    actual = results(spark, model, texts)
    spans = [
        (score, [(s["start"], s["start"] + s["length"]) for s in sentences])
        for score, sentences in actual
    ]
    assert spans == list(map(compute_expected, texts))
