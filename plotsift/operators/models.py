"""Classifier training, scoring and persistence."""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotsift.sources.store import TableStore, TableWrite
from plotsift.workspace import Snapshot, checkpoint, snapshot

log = logging.getLogger(__name__)

_TRAINING_FILTER = "target IS NOT NULL AND NOT held_out"
_ROWS_PER_TASK = 1_000_000
_MIN_ROWS_PER_TASK = 5_000
_SMALL_TASKS = 8


def with_features(
    df: DataFrame, features: Sequence[str], count_if: str = "true"
) -> Snapshot:
    """Materialize the feature columns, filling nulls with 0 and rounding off noise caused by summation order."""
    cleaned = {
        name: F.expr(f"round(coalesce(double({name}), 0), 6)") for name in features
    }
    return snapshot(df.withColumns(cleaned), count_if)


def repartition_deterministically(df: DataFrame, row_count: int) -> DataFrame:
    """Collapse duplicate rows into one with a ``weight``, then partition and sort by value.

    Spark ML estimators draw random numbers per partition, so this makes the model depend only on the data.
    """
    num_partitions = max(
        min(_SMALL_TASKS, math.ceil(row_count / _MIN_ROWS_PER_TASK)),
        math.ceil(row_count / _ROWS_PER_TASK),
        1,
    )
    weighted = df.groupBy(*df.columns).agg(F.count("*").alias("weight"))
    return checkpoint(
        weighted.repartition(num_partitions, *df.columns).sortWithinPartitions(
            *df.columns
        )
    )


def classify(
    df: DataFrame,
    features: Sequence[str],
    num_classes: int,
    store: TableStore,
    seed: int = 0,
) -> DataFrame:
    """Train on the rows not ``held_out`` to predict ``target`` (0 to ``num_classes - 1``, or null), and score all rows.

    Adds the ``probabilities`` array, which is uniform if there are no training rows. The model is saved,
    and its path and holdout metrics are appended to the store's ``models`` table.
    """
    prepared = with_features(df, features, _TRAINING_FILTER)
    if not prepared.count:
        log.warning("There are no rows to learn from; no model is saved.")
        return prepared.rows.withColumn(
            "probabilities", F.array_repeat(F.lit(1 / num_classes), num_classes)
        )

    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    target = F.col("target").cast("double").alias("target", metadata=label_metadata)
    training = repartition_deterministically(
        prepared.rows.filter(_TRAINING_FILTER).select(*features, target), prepared.count
    )
    classifier = RandomForestClassifier(
        labelCol="target",
        weightCol="weight",
        numTrees=24,
        maxDepth=6,
        minInstancesPerNode=10,
        seed=seed,
    )
    model = PipelineModel([assembler, classifier.fit(assembler.transform(training))])
    probabilities = vector_to_array("probability").alias("probabilities")
    scored = checkpoint(
        model.transform(prepared.rows).select(*df.columns, probabilities)
    )
    save_model(store, model, evaluate_holdout(scored, num_classes))
    return scored


def evaluate_holdout(scored: DataFrame, num_classes: int) -> DataFrame:
    """Return one row of metrics: labelled ``held_out_rows``, ``accuracy`` and, for binary models, ``roc_area`` (AUC).

    Scores are rounded to four decimals before ranking, so the ranking has at most 10,001 rows.
    """
    predicted_class = "array_position(probabilities, array_max(probabilities)) - 1"
    holdout = scored.filter("held_out AND target IS NOT NULL")
    score_bins = holdout.groupBy(
        "held_out", F.expr("round(probabilities[1], 4) AS score")
    ).agg(
        F.expr("double(count_if(target = 1)) AS positives"),
        F.expr("double(count_if(target != 1)) AS negatives"),
        F.expr(f"count_if(target = {predicted_class}) AS hits"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.partitionBy("held_out").orderBy("score"))
        - F.col("negatives") / 2
    )
    return score_bins.withColumn("outranked", negatives_below).selectExpr(
        "bigint(coalesce(sum(positives + negatives), 0)) AS held_out_rows",
        "try_divide(sum(hits), sum(positives + negatives)) AS accuracy",
        f"if({num_classes} = 2, try_divide(sum(positives * outranked), sum(positives) * sum(negatives)), NULL) AS roc_area",
    )


def save_model(store: TableStore, model: PipelineModel, metrics: DataFrame) -> None:
    path = f"{store.root}/model-{uuid.uuid4().hex[:12]}"
    model.save(path)
    store.commit(None, TableWrite("models", metrics.withColumn("path", F.lit(path))))
    log.info(
        "Saved a model at %s; its quality is in the table 'models' of %s.",
        path,
        store.root,
    )
