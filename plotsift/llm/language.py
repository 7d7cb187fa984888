"""Identifies the language of a text from its character n-grams (based on Joulin et al., EACL 2017).

N-grams are hashed into an embedding table, each text is represented by its mean n-gram embedding, and a linear softmax
classifier predicts the language. The model is trained by stochastic gradient descent on a bounded sample. Part of the
sample is held out to calibrate the confidence, so that it can be thresholded as a probability. A softmax always
predicts a known language, so the confidence is also discounted by the fraction of letters not seen in the sample.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotsift.llm.arrays import sizes_to_bounds, parent_indices, ranges, row_sums
from plotsift.llm.text import MARK, UPPER, Characters, Segments, apply_text_udf
from plotsift.llm.training import sample_labelled_texts

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.65

_MAX_NGRAM_LENGTH = 4
_NO_NGRAM = 0
# Training examples are word spans of varying length up to this limit, so the model learns both short and long texts.
_MAX_SPAN_WORDS = 64
_CALIBRATION_SPANS = 4000


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The language-balanced sample is capped at ``max_documents`` full texts and about ``max_bytes``."""

    max_documents: int = 4000
    max_bytes: int = 8 << 20
    bucket_bits: int = 17
    dimensions: int = 16
    steps: int = 1500
    batch: int = 32
    learning_rate: float = 0.4
    seed: int = 0


@dataclass(frozen=True)
class Subwords:
    """Hash buckets of the words' character n-grams, indexed by n-gram length and start position."""

    buckets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, characters: Characters, bucket_bits: int) -> Subwords:
        # Zero marks word boundaries and replaces any character that is not a letter or combining mark.
        codes = np.where(characters.kinds <= MARK, characters.codes, 0)
        codes = np.insert(
            codes, np.concatenate([characters.bounds[:-1], characters.bounds[1:]]), 0
        )
        buckets = np.zeros((_MAX_NGRAM_LENGTH, len(codes)), np.uint32)
        hashes = np.ones(len(codes), np.uint32)
        is_word_char = codes > 0
        within_word = np.ones(len(codes), bool)
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = ((hashes ^ (hashes >> 15)) + np.roll(codes, -offset)) * np.uint32(
                0x9E3779B1
            )
            if offset >= 2:
                within_word &= np.roll(is_word_char, 1 - offset)
            is_ngram = (
                within_word
                if offset >= 2
                else is_word_char | np.roll(is_word_char, -offset)
            )
            buckets[offset] = np.where(
                is_ngram, np.maximum(hashes >> (32 - bucket_bits), 1), _NO_NGRAM
            )
        return cls(buckets, characters.bounds + 2 * np.arange(len(characters.bounds)))


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. The logits of a text with n n-grams are scaled by ``sharpness * min(n, most_ngrams) ** growth``."""

    languages: tuple[str, ...]
    alphabet: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    most_ngrams: float = 1.0

    def identify(
        self,
        text_col: str | Column = "text",
        min_confidence: float = MIN_CONFIDENCE,
        wanted: Sequence[str] | None = None,
    ) -> Column:
        """Classify each full text, returning a struct of ``lang_pred``, its calibrated ``score``, and ``accepted``.

        A text is rejected if its score is below ``min_confidence`` or its language is not in ``wanted`` (all languages
        by default). Null texts and texts with no letters are labelled ``und`` with score 0 and rejected. Ties are broken
        alphabetically by language. A model fitted on no data predicts ``und`` with score 0 and accepts any text with
        letters, as it has no basis for rejecting it.
        """
        labels = np.array([*self.languages, UNDETERMINED])
        is_wanted = np.isin(labels, list(self.languages if wanted is None else wanted))

        def predict_language(texts: pa.Array) -> pa.Array:
            words = Segments.words(texts)
            characters = Characters.of(words.distinct)
            letter_counts = _count_letters(words, characters)
            has_letter = letter_counts > 0
            predicted = np.full(len(texts), -1)
            score = np.zeros(len(texts))
            accepted = has_letter
            if self.languages:
                probabilities = self.calibrated(
                    *self.logits(words, Subwords.of(characters, self.bucket_bits))
                )
                predicted = np.where(has_letter, probabilities.argmax(axis=1), -1)
                known_letter_counts = _count_letters(
                    words, characters, np.isin(characters.codes, self.alphabet)
                )
                score = probabilities.max(axis=1) * (
                    known_letter_counts / np.maximum(letter_counts, 1)
                )
                accepted = has_letter & is_wanted[predicted] & (score >= min_confidence)
            return pa.StructArray.from_arrays(
                [labels[predicted], score, accepted], ["lang_pred", "score", "accepted"]
            )

        return apply_text_udf(
            predict_language,
            text_col,
            "struct<lang_pred: string, score: double, accepted: boolean>",
        )

    @property
    def bucket_bits(self) -> int:
        return len(self.embeddings).bit_length() - 1

    def logits(
        self, words: Segments, subwords: Subwords
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logits (mean embedding times the output layer) and its n-gram count."""
        embeddings, output_weights = self.embeddings, self.output
        if len(self.languages) < embeddings.shape[1]:
            # Both steps are linear, so apply the output layer first and average over fewer dimensions.
            embeddings, output_weights = embeddings @ output_weights, np.eye(
                len(self.languages)
            )
        totals = [
            words.totals(
                row_sums(sum(column[row] for row in subwords.buckets), subwords.bounds),
                np.float64,
            )
            for column in np.ascontiguousarray(embeddings.T)
        ]
        ngram_counts = words.totals(
            row_sums((subwords.buckets != _NO_NGRAM).sum(axis=0), subwords.bounds)
        )
        return (
            np.column_stack(totals)
            / np.maximum(ngram_counts, 1)[:, None]
            @ output_weights,
            ngram_counts,
        )

    def calibrated(self, logits: np.ndarray, ngram_counts: np.ndarray) -> np.ndarray:
        return _softmax(
            logits
            * (
                self.sharpness
                * np.clip(ngram_counts, 1, self.most_ngrams) ** self.growth
            )[:, None]
        )


def fit_language_model(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train a classifier for the languages in ``label_col`` on a sample bounded by ``training``.

    Rows with a null id, a null or ``und`` label, or no letters are skipped, and texts are deduplicated. A language with
    only very long texts is still trained on them (see :func:`plotsift.llm.training.sample_labelled_texts`).
    """
    df = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.col(label_col).alias("label"),
    )
    labels = df.select("id", "label").filter(F.col("label") != UNDETERMINED)
    sample = sample_labelled_texts(
        df.drop("label"), labels, training.max_documents, training.max_bytes
    )

    words = Segments.words(sample["text"])
    characters = Characters.of(words.distinct)
    valid_indices = np.flatnonzero(_count_letters(words, characters))
    languages, label_ids = np.unique(
        sample["label"].to_numpy()[valid_indices], return_inverse=True
    )
    rng = np.random.default_rng(training.seed)
    # Zero-initialize the embeddings so that unseen n-grams do not favour any language.
    model = LanguageModel(
        tuple(languages),
        np.unique(characters.codes),
        np.zeros((1 << training.bucket_bits, training.dimensions), np.float32),
        rng.normal(
            0, training.dimensions**-0.5, (training.dimensions, len(languages))
        ).astype(np.float32),
    )
    if len(languages) < 2:
        return model

    targets = np.zeros(sample.num_rows, np.int64)
    targets[valid_indices] = label_ids
    holdout_indices = np.concatenate(
        [
            valid_indices[label_ids == label_id][4::5]
            for label_id in range(len(languages))
        ]
    )
    subwords = Subwords.of(characters, training.bucket_bits)
    _run_gradient_descent(
        model,
        words,
        subwords,
        np.setdiff1d(valid_indices, holdout_indices),
        targets,
        training,
        rng,
    )
    if not len(holdout_indices):
        return model
    calibration_indices = rng.choice(holdout_indices, _CALIBRATION_SPANS)
    return _calibrate(
        model,
        *model.logits(_sample_spans(words, calibration_indices, rng), subwords),
        targets[calibration_indices],
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Add the three fields of :meth:`LanguageModel.identify` as columns, replacing any columns of the same name.

    No shuffle is needed. Duplicate rows are preserved, and empty input gives empty output.
    """
    prediction = model.identify(text_col, min_confidence)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "accepted")}
    )


def _count_letters(
    words: Segments, characters: Characters, mask: np.ndarray | bool = True
) -> np.ndarray:
    return words.totals(
        row_sums((characters.kinds <= UPPER) & mask, characters.bounds, np.int64)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _sample_spans(
    words: Segments, text_indices: np.ndarray, rng: np.random.Generator
) -> Segments:
    """Sample one random span of consecutive words from each of the given texts."""
    word_counts = np.diff(words.bounds)[text_indices]
    sizes = np.minimum(
        word_counts,
        np.round(_MAX_SPAN_WORDS ** rng.random(len(text_indices))).astype(np.int64),
    )
    starts = words.bounds[text_indices] + rng.integers(word_counts - sizes + 1)
    return Segments(
        words.distinct, words.index[ranges(starts, sizes)], sizes_to_bounds(sizes)
    )


def _run_gradient_descent(
    model: LanguageModel,
    words: Segments,
    subwords: Subwords,
    train_indices: np.ndarray,
    targets: np.ndarray,
    training: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Minimise cross-entropy, updating the model in place. Each step updates only the embeddings used by its batch."""
    embeddings = model.embeddings
    output_weights = model.output
    positions_per_word = np.diff(subwords.bounds)
    for step in range(training.steps):
        batch = rng.choice(train_indices, training.batch)
        examples = _sample_spans(words, batch, rng)
        sizes = positions_per_word[examples.index]
        buckets = subwords.buckets[:, ranges(subwords.bounds[examples.index], sizes)]
        example_indices = np.broadcast_to(
            np.repeat(parent_indices(examples.bounds), sizes), buckets.shape
        )[buckets != _NO_NGRAM]
        active_buckets, column_indices = np.unique(
            buckets[buckets != _NO_NGRAM], return_inverse=True
        )
        counts = np.bincount(
            example_indices * len(active_buckets) + column_indices,
            minlength=len(batch) * len(active_buckets),
        ).reshape(len(batch), -1)
        pooling_weights = (
            counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        ).astype(np.float32)

        hidden = pooling_weights @ embeddings[active_buckets]
        error = _softmax(hidden @ output_weights)
        error[np.arange(len(batch)), targets[batch]] -= 1
        learning_rate = training.learning_rate * (1 - step / training.steps)
        embeddings[active_buckets] -= (
            learning_rate * pooling_weights.T @ (error @ output_weights.T)
        )
        output_weights -= learning_rate / len(batch) * hidden.T @ error


def _calibrate(
    model: LanguageModel,
    logits: np.ndarray,
    ngram_counts: np.ndarray,
    targets: np.ndarray,
) -> LanguageModel:
    """Calibrate by temperature scaling (Guo et al., ICML 2017), allowing confidence to grow with the n-gram count."""
    max_ngrams = float(max(ngram_counts.max(), 1))
    median_ngrams = max(np.median(ngram_counts), 1)
    candidates = (
        replace(
            model,
            sharpness=scale / median_ngrams**exponent,
            growth=exponent,
            most_ngrams=max_ngrams,
        )
        for scale in np.geomspace(0.05, 20, 40)
        for exponent in np.linspace(0, 1, 11)
    )

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.calibrated(logits, ngram_counts)[np.arange(len(targets)), targets]
            + 1e-12
        ).mean()

    return min(candidates, key=log_loss)
