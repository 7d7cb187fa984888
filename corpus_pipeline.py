"""Pipeline from raw documents to packed training sequences, built on the operators in :mod:`plotsift.llm`.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except
the last return a subset of their input rows with the same schema. Empty input produces empty output. No stage
truncates long texts or treats rows with a null id differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plotsift.llm import quality
from plotsift.llm.language import fit_language_model
from plotsift.llm.mixing import filter_selected_rows, tempered_weights
from plotsift.llm.queries import packed_mix, table, load_training_labels
from plotsift.llm.simhash import drop_near_duplicates
from plotsift.workspace import new_checkpoint_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including null and blank texts.

    The threshold is inclusive. Duplicate texts get the same score, and long texts are scored without truncation.
    """
    model = quality.fit_quality_model(docs, load_training_labels(spark, sf_dir))
    return docs.filter(model.score("text") >= quality.THRESHOLD)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out texts that are null, contain no letters, or have an uncertain language prediction, such as a tie.

    A null ``lang`` does not exclude a row, and duplicate texts get the same prediction. Long texts are not
    truncated for training or inference.
    """
    return docs.filter(fit_language_model(docs).identify("text")["accepted"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping exactly one row with the smallest id from each near-duplicate group.

    Null texts and texts without words form a single group. Long texts are fingerprinted without truncation.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave sources, weighted by the square root of their size, until one is exhausted; drop the remaining rows.

    Each source has its own weight, and null is treated as a source. Text content and length do not affect selection.
    Duplicate rows are scheduled separately, and deadline ties are broken by source name. The output matches the
    target weights, and the final stage arranges it in interleaved order.
    """
    return filter_selected_rows(docs, tempered_weights(docs))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence so that ascending ``sequence_id`` follows the mixing order.

    A null or empty text yields only the end token, a long text spans multiple sequences, and duplicate rows are
    packed separately.
    """
    return packed_mix(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks.

    Each stage's output is written to a new directory named after the stage and read back as the next stage's input.
    These directories are created under ``output_dir``, which defaults to a new path in the shared checkpoint directory.
    """
    base_path = output_dir or new_checkpoint_path(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_path}/{name}")
        docs = spark.read.parquet(f"{base_path}/{name}")
    return docs
