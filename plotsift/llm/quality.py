"""Scores text quality (well-formed prose vs. junk) with kernel ridge regression on document statistics.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, NIPS 2007), which makes the fit linear:
each partition computes a partial sum of the normal equations, Spark aggregates them, and only the resulting small
system is collected to the driver. Isotonic regression then calibrates the ridge scores into probabilities. Training
uses all labelled rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotsift import workspace
from plotsift.llm.arrays import to_list_array, to_matrix
from plotsift.llm.text import apply_text_udf
from plotsift.llm.text_statistics import STATISTICS, text_statistics
from plotsift.workspace import checkpoint, snapshot

THRESHOLD = 0.7

_ROWS_PER_PARTIAL_SUM = 20_000
# Keeps a statistic with near-zero variance in the training data from scaling to extreme values on other texts.
_MIN_STDDEV = 0.05
# Bucket width for calibration. Ridge scores are clipped to [-1, 2] before bucketing.
_SCORE_STEP = 0.001


@dataclass(frozen=True)
class KernelConfig:
    """``width`` is the kernel bandwidth in standard deviations per statistic; ``ridge`` is the L2 penalty."""

    features: int = 384
    width: float = 1.5
    ridge: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class FourierFeatureMap:
    """Random Fourier features whose inner products approximate a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, stddevs: np.ndarray, kernel: KernelConfig) -> FourierFeatureMap:
        rng = np.random.default_rng(kernel.seed)
        bandwidths = stddevs * kernel.width * math.sqrt(len(stddevs))
        frequencies = (
            rng.normal(size=(len(stddevs), kernel.features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * math.pi, kernel.features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        features = np.cos(statistics @ self.frequencies + self.phases) * math.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and a non-decreasing calibration curve that maps scores at ``knots`` to ``probabilities``."""

    fourier: FourierFeatureMap
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def predict(self, statistics: np.ndarray) -> np.ndarray:
        calibrated = np.interp(
            self.fourier(statistics) @ self.weights, self.knots, self.probabilities
        )
        return np.where(statistics[:, 0] > 0, calibrated.clip(0, 1), 0.0)

    def score(self, text: str | Column = "text") -> Column:
        """Return the probability that the full text is high quality. Null, empty or blank text scores 0."""

        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(self.predict(text_statistics(texts)))

        return apply_text_udf(quality_score, text, "double")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    kernel: KernelConfig = KernelConfig(),
) -> QualityModel:
    """Fit a model on all documents that ``labels`` marks 1 (high quality) or 0. Text is never shuffled.

    Null ids and other label values are skipped, and duplicate rows count once per occurrence. If there are no
    labelled documents, the model scores every non-blank text as 1.
    """
    valid_labels = snapshot(_known(labels, id_col, label))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    if valid_labels.bytes <= workspace.MAX_BROADCAST_BYTES:
        texts = texts.join(valid_labels.lookup, "id", "left_semi")
    return _fit(
        texts.select("id", _statistics_column("text")).join(valid_labels.lookup, "id"),
        kernel,
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    kernel: KernelConfig = KernelConfig(),
) -> DataFrame:
    """Return each row's id and ``score``, combining :func:`fit_quality_model` and :meth:`QualityModel.score` in one scan.

    Identical texts get identical scores, even with null or duplicate ids. Empty input gives empty output, and other
    columns are ignored.
    """
    doc_stats = checkpoint(
        docs.select(F.col(id_col).alias("id"), _statistics_column(text))
    )
    model = _fit(doc_stats.join(_known(labels, id_col, label), "id"), kernel)

    @F.arrow_udf("double")
    def quality_score(statistics: pa.Array) -> pa.Array:
        return pa.array(model.predict(to_matrix(statistics, len(STATISTICS))))

    return doc_stats.select(
        F.col("id").alias(id_col), quality_score("statistics").alias("score")
    )


def fit_isotonic(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on ascending scores. Return each pool's boundary scores and their positive rates."""
    pools: list[tuple[int, float, float]] = []
    for start, (num_positive, count) in enumerate(
        zip(positives.tolist(), counts.tolist())
    ):
        while pools and pools[-1][1] * count >= num_positive * pools[-1][2]:
            start, pooled_positive, pooled_count = pools.pop()
            num_positive = num_positive + pooled_positive
            count = count + pooled_count
        pools.append((start, num_positive, count))
    starts, num_positive, count = map(np.array, zip(*pools))
    boundaries = np.unique([starts, np.append(starts[1:], len(scores)) - 1])
    return (
        scores[boundaries],
        (num_positive / count)[np.searchsorted(starts, boundaries, "right") - 1],
    )


def _known(labels: DataFrame, id_col: str, label: str) -> DataFrame:
    return labels.select(
        F.col(id_col).alias("id"), F.col(label).cast("double").alias("label")
    ).filter("label IN (0, 1)")


def _statistics_column(text: str) -> Column:
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return to_list_array(text_statistics(texts))

    return apply_text_udf(compute_statistics, text, "array<double>").alias("statistics")


def _fit(labelled: DataFrame, kernel: KernelConfig) -> QualityModel:
    training_data = snapshot(labelled.select("statistics", "label"))
    stddevs = training_data.rows.select(
        *(F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS)))
    ).first()
    feature_map = FourierFeatureMap.draw(
        np.fmax(np.array(stddevs, float), _MIN_STDDEV), kernel
    )
    if not training_data.count:
        return QualityModel(
            feature_map, np.zeros(kernel.features + 1), np.zeros(1), np.ones(1)
        )

    # Each partition emits a fixed-size partial sum, so coalesce to amortize that cost over many rows.
    examples = training_data.rows.coalesce(
        math.ceil(training_data.count / _ROWS_PER_PARTIAL_SUM)
    )
    equations = _normal_equations(examples, feature_map)
    gram_inverse = np.linalg.inv(
        equations[:, :-1] + np.diag([kernel.ridge] * kernel.features + [1e-6])
    )
    weights = gram_inverse @ equations[:, -1]
    return QualityModel(
        feature_map,
        weights,
        *_fit_calibration(examples, feature_map, gram_inverse, weights),
    )


def _normal_equations(
    examples: DataFrame, feature_map: FourierFeatureMap
) -> np.ndarray:
    """Return the Gram matrix ``Z.T @ Z`` of the features ``Z``, with ``Z.T @ y`` appended as the last column."""
    num_features = len(feature_map.phases) + 1

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((num_features, num_features + 1))
        for batch in batches:
            features = feature_map(to_matrix(batch["statistics"], len(STATISTICS)))
            total += np.column_stack(
                [features.T @ features, features.T @ np.asarray(batch["label"])]
            )
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    cells = (
        examples.mapInArrow(compute_partial_sum, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("sum"))
    )
    return (
        cells.toArrow()
        .sort_by("cell")["sum"]
        .to_numpy()
        .reshape(num_features, num_features + 1)
    )


def _fit_calibration(
    examples: DataFrame,
    feature_map: FourierFeatureMap,
    gram_inverse: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the calibration curve on leave-one-out scores, which have a closed form for ridge regression."""

    @F.arrow_udf("double")
    def leave_one_out_score(statistics: pa.Array, label: pa.Array) -> pa.Array:
        features = feature_map(to_matrix(statistics, len(STATISTICS)))
        leverage = np.einsum("ij,ij->i", features @ gram_inverse, features)
        scores = (features @ weights - leverage * np.asarray(label)) / np.maximum(
            1 - leverage, 1e-9
        )
        return pa.array(np.round(scores.clip(-1, 2) / _SCORE_STEP) * _SCORE_STEP)

    score_buckets = examples.select(
        leave_one_out_score("statistics", "label").alias("score"), "label"
    ).groupBy("score")
    histogram = (
        score_buckets.agg(F.sum("label"), F.count("*")).toArrow().sort_by("score")
    )
    return fit_isotonic(*(column.to_numpy() for column in histogram.columns))
