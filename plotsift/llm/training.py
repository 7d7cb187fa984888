"""Bounded sampling of labelled texts for training small models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotsift.llm.text import sanitize_utf8
from plotsift.workspace import checkpoint, snapshot


def sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample at most ``max_rows`` distinct (``text``, ``label``) pairs totalling about ``max_bytes``.

    The inputs are joined on ``id``; rows with a null id or label are ignored. Each label gets an equal share of the
    row and byte budgets, and any unused share goes to the other labels. The text that exhausts a label's budget is
    not truncated, so every label keeps an example however long its texts are. A text larger than ``max_bytes`` is
    used only if its label has no non-empty sampled text within that limit.

    Sampling depends only on the ids, not on partitioning, and happens before any text is read, so no text outside
    the sample is shuffled.
    """
    valid_labels = labels.dropna().join(texts.select("id"), "id", "left_semi")
    valid_labels = checkpoint(valid_labels.distinct())
    label_counts = snapshot(valid_labels.groupBy("label").count())
    # Estimate each row's rank in a random ordering of the rows with its label.
    ranked = valid_labels.join(label_counts.lookup, "label").selectExpr(
        "id", "label", "count * (xxhash64(id, label) / pow(2, 64) + 0.5) AS place"
    )
    sampled_ids = (
        ranked.filter(F.col("place") <= max_rows).orderBy("place").limit(max_rows)
    )
    joined = texts.join(F.broadcast(sampled_ids), "id").select(
        "label", sanitize_utf8("text").alias("text"), "place"
    )
    sample = checkpoint(
        joined.groupBy("label", "text").agg(F.min("place").alias("place"))
    )
    sample = sample.withColumn("key", F.xxhash64("label", "text"))

    text_sizes = sample.select(
        "place", "key", "label", F.octet_length("text").alias("bytes")
    )
    ordered = text_sizes.orderBy("place", "key").limit(max_rows).toArrow()
    mask = _select_within_budget(
        ordered["label"].to_numpy(),
        ordered["bytes"].to_numpy().astype(np.int64),
        max_bytes,
    )
    keys = texts.sparkSession.createDataFrame(ordered.filter(mask).select(["key"]))
    selected = sample.join(F.broadcast(keys), "key", "left_semi").toArrow()
    return selected.sort_by([("place", "ascending"), ("key", "ascending")]).select(
        ["text", "label"]
    )


def _select_within_budget(
    labels: np.ndarray, sizes: np.ndarray, max_bytes: int
) -> np.ndarray:
    """Return a mask of the sampled texts to keep. Labels are allocated budget in ascending order of total size."""
    by_label = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    mask = np.zeros(len(sizes), bool)
    remaining_bytes = max_bytes
    for i, indices in enumerate(
        sorted(by_label, key=lambda indices: sizes[indices].sum())
    ):
        budget = remaining_bytes / (len(by_label) - i)
        if ((sizes[indices] > 0) & (sizes[indices] <= max_bytes)).any():
            indices = indices[sizes[indices] <= max_bytes]
        # Texts that exceed the label's budget on their own sort last, so shorter ones are selected first.
        indices = indices[np.argsort(np.maximum(sizes[indices], budget), kind="stable")]
        indices = indices[np.cumsum(sizes[indices]) - sizes[indices] < budget]
        mask[indices] = True
        remaining_bytes -= min(budget, sizes[indices].sum())
    return mask
