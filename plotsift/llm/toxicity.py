"""Detect toxic documents and their toxic sentences using only document-level labels.

A document is a bag of sentences and is toxic if any sentence is. Each sentence gets a probability from the weights
of its words and word stems, and a leaky noisy-or combines them: ``1 - score = (1 - leak) * prod(1 - p)``. The weights
are fitted through that formula (multiple-instance learning), so a sentence that accounts for its document's label
explains away the others. Scoring treats negligible sentence probabilities as zero; otherwise thousands of them
would accumulate and flag a document for its length alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotsift.llm.arrays import sizes_to_bounds, parent_indices, row_sums
from plotsift.llm.text import (
    NEWLINE,
    STOP,
    Characters,
    Segments,
    batch_by_bytes,
    apply_text_udf,
)
from plotsift.llm.training import sample_labelled_texts

THRESHOLD = 0.3

# Word prefixes of these lengths are also features, to match inflected forms of abusive words.
_STEM_LENGTHS = range(3, 9)
# A sentence's weights must sum to about this value for a probability of 0.5.
_LOGIT_OFFSET = 6.0
_NEGLIGIBLE_HAZARD = 0.05
# Scoring ignores negligible sentences, so training caps their total hazard to stop it explaining a long text's label.
_MAX_WEAK_HAZARD = 1.0
# Initial hazard reserved for label noise, so that wrong labels are not attributed to unrelated words.
_INITIAL_LEAK = 0.02
_TRAINING_BATCH_BYTES = 2 << 20
_RESULT_TYPE = "struct<score: double, sentences: array<struct<start: long, length: long, score: double>>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for the toxicity model.

    The sample holds at most ``max_documents`` whole texts totalling about ``max_bytes``, balanced across both labels.
    A word or stem is selected as a feature if it is overrepresented in toxic texts with a p-value below about
    ``significance``. ``sparsity`` is the L1 penalty on the weights and ``shrinkage`` the L2 penalty, which
    prevents overfitting to rare words.
    """

    max_documents: int = 8000
    max_bytes: int = 24 << 20
    significance: float = 0.2
    sparsity: float = 0.3
    shrinkage: float = 0.05
    steps: int = 400
    learning_rate: float = 0.3


@dataclass(frozen=True)
class Sentences:
    """Texts split into sentences at line breaks and at words ending in terminal punctuation.

    ``features`` holds the hashes of each distinct word and its stems. ``word_bounds`` holds the sentence boundaries
    as word offsets, and ``bounds`` the text boundaries as sentence offsets.
    """

    words: Segments
    word_lengths: np.ndarray
    features: np.ndarray
    word_bounds: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        words = Segments.words(texts)
        characters = Characters.of(words.distinct)
        ends_sentence = characters.ends_with(STOP) | (characters.counts(NEWLINE) > 0)
        is_boundary = np.append(True, ends_sentence[words.index])
        is_boundary[words.bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        features = characters.spellings(_STEM_LENGTHS)
        return cls(
            words,
            np.diff(characters.bounds),
            features,
            word_bounds,
            np.searchsorted(word_bounds, words.bounds),
        )

    def occurrences(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (feature index, sentence index) pairs for the sorted hashes in ``vocabulary``."""
        vocab_idx = _lookup_indices(self.features, vocabulary)
        word_idx = np.flatnonzero(
            (vocab_idx < len(vocabulary)).any(axis=0)[self.words.index]
        )
        feature_idx = vocab_idx[:, self.words.index[word_idx]]
        sentence_idx = np.searchsorted(self.word_bounds, word_idx, "right") - 1
        pairs = np.unique(
            (feature_idx * len(self.word_bounds) + sentence_idx)[
                feature_idx < len(vocabulary)
            ]
        )
        return np.divmod(pairs, len(self.word_bounds))

    def character_bounds(self) -> np.ndarray:
        """Return the sentence boundaries as character offsets into the concatenated texts."""
        return sizes_to_bounds(
            row_sums(self.word_lengths[self.words.index], self.word_bounds)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes with their positive weights. ``leak`` is the baseline hazard that no sentence explains."""

    features: np.ndarray
    weights: np.ndarray
    leak: float

    def assess(
        self, text: str | Column = "text", threshold: float = THRESHOLD
    ) -> Column:
        """Return a struct column with the text's overall ``score`` and its flagged ``sentences``.

        Sentences that reach ``threshold`` are flagged. If only the overall score does, the highest-scoring ones are
        flagged, including ties. Each has a zero-based ``start`` and a ``length`` in characters, and its own
        ``score``. A null or empty text gets no sentences and the minimum score.
        """

        def toxicity(texts: pa.Array) -> pa.Array:
            sentences = Sentences.of(texts)
            feature_idx, sentence_idx = sentences.occurrences(self.features)
            hazards = _hazard(
                np.bincount(
                    sentence_idx, self.weights[feature_idx], sentences.bounds[-1]
                )
            )
            hazards[hazards < _NEGLIGIBLE_HAZARD] = 0
            scores = -np.expm1(-self.leak - row_sums(hazards, sentences.bounds))
            probs = -np.expm1(-hazards)

            doc_idx = parent_indices(sentences.bounds)
            max_probs = np.zeros(len(texts))
            np.maximum.at(max_probs, doc_idx, probs)
            flagged = (
                (probs > 0)
                & (probs >= np.minimum(max_probs, threshold)[doc_idx])
                & (scores >= threshold)[doc_idx]
            )
            offsets = sentences.character_bounds()
            fields = [
                offsets[:-1] - offsets[sentences.bounds[doc_idx]],
                np.diff(offsets),
                probs,
            ]
            spans = pa.StructArray.from_arrays(
                [field[flagged] for field in fields], ["start", "length", "score"]
            )
            spans_by_doc = pa.ListArray.from_arrays(
                sizes_to_bounds(flagged)[sentences.bounds], spans
            )
            return pa.StructArray.from_arrays(
                [scores + 0.0, spans_by_doc], ["score", "sentences"]
            )

        return apply_text_udf(toxicity, text, _RESULT_TYPE)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents labelled 1 (toxic) or 0 in ``labels``.

    Null ids and other labels are ignored, and duplicate texts count once. Unless both labels have examples, the
    model scores every text 0. If a label has only very long texts, those are used for training (see
    :func:`plotsift.llm.training.sample_labelled_texts`).
    """
    texts_df = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labels_df = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
    )
    sample = sample_labelled_texts(
        texts_df,
        labels_df.filter("label IN (0, 1)"),
        config.max_documents,
        config.max_bytes,
    )
    return _fit(
        sample["text"].combine_chunks(), sample["label"].to_numpy() == 1, config
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add the ``score`` and ``sentences`` columns from :meth:`ToxicityModel.assess`, replacing any existing ones.

    Requires no shuffle. Duplicate rows are each scored, and an empty input gives an empty result.
    """
    result = model.assess(text_col, threshold)
    return docs.withColumns({name: result[name] for name in ("score", "sentences")})


def _hazard(evidence: np.ndarray) -> np.ndarray:
    """Return ``-log(1 - p)`` for a logistic p, shifted to be zero without evidence. A noisy-or sums these hazards."""
    return np.where(
        evidence > 0,
        np.logaddexp(0, evidence - _LOGIT_OFFSET) - np.logaddexp(0, -_LOGIT_OFFSET),
        0.0,
    )


def _lookup_indices(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return each hash's index in the sorted ``vocabulary``, or ``len(vocabulary)`` if it is missing."""
    indices = np.searchsorted(vocabulary, hashes)
    return np.where(
        np.append(vocabulary, np.uint64(0))[indices] == hashes, indices, len(vocabulary)
    )


def _fit(
    texts: pa.Array, is_toxic: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    features = _select_toxic_features(
        texts.filter(is_toxic), texts.filter(~is_toxic), config.significance
    )
    feature_idx, sentence_idx, doc_idx = _find_occurrences(texts, features)
    instances, sentence_idx = np.unique(sentence_idx, return_inverse=True)
    weights, leak = _fit_noisy_or(
        feature_idx, sentence_idx, doc_idx[instances], is_toxic, config
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], leak)


def _select_toxic_features(
    toxic_texts: pa.Array, clean_texts: pa.Array, significance: float
) -> np.ndarray:
    """Return the sorted hashes overrepresented in toxic texts, using the Chernoff bound for a binomial tail."""
    features, n_toxic = _document_frequencies(toxic_texts)
    clean_features, counts = _document_frequencies(clean_texts)
    n_clean = np.append(counts, 0)[_lookup_indices(features, clean_features)]
    expected = (n_toxic.sum() + 1) / (n_toxic.sum() + counts.sum() + 2)
    observed = n_toxic / (n_toxic + n_clean)
    log_ratio = n_toxic * np.log(observed / expected) + n_clean * np.log(
        (1 - observed + 1e-12) / (1 - expected)
    )
    return features[
        (features != 0) & (observed > expected) & (log_ratio >= -np.log(significance))
    ]


def _document_frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of all words and stems, and the document frequency of each."""
    hashes = np.zeros(0, np.uint64)
    counts = np.zeros(0)
    for batch in batch_by_bytes(texts, _TRAINING_BATCH_BYTES):
        sentences = Sentences.of(batch)
        batch_hashes, inverse = np.unique(sentences.features, return_inverse=True)
        pairs = np.sort(
            inverse[:, sentences.words.index] * len(batch)
            + parent_indices(sentences.words.bounds),
            axis=None,
        )
        batch_counts = np.bincount(
            pairs[np.diff(pairs, prepend=-1) > 0] // len(batch),
            minlength=len(batch_hashes),
        )
        hashes, merged_idx = np.unique(
            np.append(hashes, batch_hashes), return_inverse=True
        )
        counts = np.bincount(merged_idx, np.append(counts, batch_counts))
    return hashes, counts


def _find_occurrences(texts: pa.Array, features: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the feature and sentence index of each occurrence, and the document index of each sentence."""
    parts, sentence_offset, doc_offset = [], 0, 0
    for batch in batch_by_bytes(texts, _TRAINING_BATCH_BYTES):
        sentences = Sentences.of(batch)
        feature_idx, sentence_idx = sentences.occurrences(features)
        doc_idx = parent_indices(sentences.bounds) + doc_offset
        parts.append((feature_idx, sentence_idx + sentence_offset, doc_idx))
        sentence_offset = sentence_offset + len(doc_idx)
        doc_offset = doc_offset + len(batch)
    return tuple(map(np.concatenate, zip(*parts)))


def _fit_noisy_or(
    feature_idx: np.ndarray,
    sentence_idx: np.ndarray,
    doc_idx: np.ndarray,
    is_toxic: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimise document-level log loss plus L1 and L2 penalties with Adam. The last parameter is ``log(leak)``."""
    n_features = int(feature_idx.max(initial=-1)) + 1
    parameters = np.append(np.zeros(n_features), np.log(_INITIAL_LEAK))
    momentum = np.zeros(n_features + 1)
    variance = np.zeros(n_features + 1)
    for step in range(config.steps):
        evidence = np.bincount(sentence_idx, parameters[feature_idx], len(doc_idx))
        leak = np.exp(parameters[-1])
        hazards = _hazard(evidence)
        is_weak = (hazards < _NEGLIGIBLE_HAZARD) & is_toxic[doc_idx]
        weak_hazards = np.bincount(doc_idx, hazards * is_weak, len(is_toxic))
        scale = np.where(
            is_weak,
            _MAX_WEAK_HAZARD / np.maximum(weak_hazards, _MAX_WEAK_HAZARD)[doc_idx],
            1.0,
        )
        doc_hazards = leak + np.bincount(doc_idx, hazards * scale, len(is_toxic))
        hazard_grad = np.where(
            is_toxic, np.exp(-doc_hazards) / np.expm1(-doc_hazards), 1.0
        )
        evidence_grad = (
            scale * hazard_grad[doc_idx] / (1 + np.exp(_LOGIT_OFFSET - evidence))
        )
        penalty_grad = config.sparsity + config.shrinkage * parameters[:-1]
        weight_grad = (
            np.bincount(feature_idx, evidence_grad[sentence_idx], n_features)
            + penalty_grad
        )
        # Freeze the leak for the first half of training, or it would explain every label before any weight could.
        gradient = np.append(
            weight_grad, hazard_grad.sum() * leak * (2 * step >= config.steps)
        )

        momentum = 0.8 * momentum + 0.2 * gradient
        variance = 0.9 * variance + 0.1 * gradient**2
        parameters -= (
            config.learning_rate
            * (1 - step / config.steps)
            * momentum
            / (np.sqrt(variance) + 1)
        )
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters[:-1], float(np.exp(parameters[-1]))
