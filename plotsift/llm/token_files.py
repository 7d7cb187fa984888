"""Write a corpus as a single stream of token ids, in flat files that a training job can memory-map::

    <folder>/shards/*.json    manifest, one line per shard: name, sizes, and global document and token offsets
    <folder>/<name>.bin       token ids, little-endian and unsigned: 16 bits if the vocabulary fits, otherwise 32
    <folder>/<name>.idx       unsigned 64-bit token offsets: the start of each document, then the end of the last
    <folder>/<name>.keys      document keys, as an Arrow file

A shard is a key range encoded and written by one task. Offsets are relative to the shard, so tasks run
independently; a shard's global offset is a prefix sum of the sizes the tasks report. Each task attempt writes
under a unique name and the manifest is written last, so output from failed attempts is never read.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plotsift.llm.arrays import batch_slices, to_binary
from plotsift.llm.files import resolve_filesystem, qualify_path
from plotsift.llm.text import batch_by_bytes, sanitize_utf8
from plotsift.llm.tokenizer import Encoder, broadcast_encoder
from plotsift.sources.folders import Folder
from plotsift.workspace import build_row_size_sql, estimate_input_bytes

SHARD_BYTES = 32 << 20

_MANIFEST_NAME = "shards"
_SHARD_STATS_SCHEMA = (
    "shard int, name string, id_bytes int, documents long, tokens long"
)
_MANIFEST_SCHEMA = f"{_SHARD_STATS_SCHEMA}, documents_before long, tokens_before long"
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocab_path: str,
    eos_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and write the results in ascending order of the integer ``id_col``.

    Returns the manifest (see :func:`list_shards`). Each shard covers about ``shard_bytes`` of input, and a task holds
    only one batch at a time. If Spark cannot estimate the input size, as with a database table, an extra scan
    measures it. Fails if the folder already contains a manifest; nothing is ever overwritten.

    A null or empty text produces only ``eos_id``, and very long texts are encoded in chunks. Null keys sort first.
    Every row is a document: rows with duplicate keys are ordered by text hash, and a skewed key is spread across
    shards. Empty input produces no shards, and other columns are ignored.
    """
    if not 0 <= eos_id < 1 << 32:
        raise ValueError("The end id must fit 32 unsigned bits.")
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, vocab_path)
    root = qualify_path(spark, folder)
    df = docs.select(
        F.col(id_col).cast("long").alias("key"), sanitize_utf8(text_col).alias("text")
    )
    n_bytes = (
        estimate_input_bytes(docs)
        or df.selectExpr(f"coalesce(sum({build_row_size_sql(df)}), 0)").first()[0]
    )
    n_shards = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / shard_bytes)
    )

    df = df.withColumns({"tie": F.xxhash64("text"), "origin": F.spark_partition_id()})
    sorted_df = df.repartitionByRange(
        n_shards, "key", "tie", "origin"
    ).sortWithinPartitions("key", "tie")
    shard_stats_df = sorted_df.select("key", "text").mapInArrow(
        lambda batches: _write_shard(batches, root, get_encoder(), eos_id),
        _SHARD_STATS_SCHEMA,
    )

    # There is only one row per task, so a single-partition window is safe.
    window = (
        Window.partitionBy(F.lit(0))
        .orderBy("shard")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_cols = {
        f"{name}_before": F.sum(name).over(window) - F.col(name)
        for name in ("documents", "tokens")
    }
    shard_stats_df.withColumns(offset_cols).write.json(f"{folder}/{_MANIFEST_NAME}")
    return list_shards(spark, folder)


def list_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: each ``shard``'s ``name``, ``id_bytes``, ``documents``, ``tokens`` and global offsets."""
    if not any(
        name.endswith(".json")
        for name in Folder(spark, f"{folder}/{_MANIFEST_NAME}").names()
    ):
        raise FileNotFoundError(f"{folder} holds no finished token files.")
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .option("mode", "FAILFAST")
        .json(f"{folder}/{_MANIFEST_NAME}")
    )


def read_token_files(
    spark: SparkSession, folder: str, id_col: str = "doc_id"
) -> DataFrame:
    """Read each document's key, ``position`` (0-based), ``start`` (global token offset), ``n_tokens`` and ``ids``.

    The ids are returned as packed 32-bit little-endian integers, regardless of their width on disk.
    """
    root = qualify_path(spark, folder)
    manifest_df = list_shards(spark, folder)

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenShard(root, entry) as shard:
                yield from shard.documents()

    tasks_df = manifest_df.repartition(max(1, manifest_df.count()))
    docs_df = tasks_df.mapInArrow(
        read_documents, "key long, position long, start long, n_tokens long, ids binary"
    )
    return docs_df.withColumnRenamed("key", id_col)


class TokenShard:
    """Random-access reader for one shard that does not need Spark. ``entry`` is the shard's manifest entry.

    Local files are memory-mapped for zero-copy reads. For remote files, only the requested byte ranges are fetched.
    """

    def __init__(self, folder: str, entry: Mapping):
        self.entry = entry
        self._kind = np.dtype(f"<u{entry['id_bytes']}")
        self._files, root = resolve_filesystem(folder, mapped=True)
        self._stem = f"{root}/{entry['name']}"
        with self._files.open_input_file(f"{self._stem}.idx") as index_file:
            self.offsets = np.frombuffer(index_file.read_buffer(), "<u8")
        self._ids = self._files.open_input_file(f"{self._stem}.bin")
        if (len(self), self._ids.size()) != (
            entry["documents"],
            entry["tokens"] * entry["id_bytes"],
        ):
            self._ids.close()
            raise ValueError(
                f"The files {self._stem}.* do not have their listed sizes."
            )

    def __enter__(self) -> TokenShard:
        return self

    def __exit__(self, *_) -> None:
        self._ids.close()

    def __len__(self) -> int:
        return max(0, len(self.offsets) - 1)

    def __getitem__(self, index: int) -> np.ndarray:
        position = range(len(self))[index]
        return self.tokens(int(self.offsets[position]), int(self.offsets[position + 1]))

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in ``[start, stop)``. The range may span documents."""
        self._ids.seek(start * self._kind.itemsize)
        return np.frombuffer(
            self._ids.read_buffer((stop - start) * self._kind.itemsize), self._kind
        )

    def documents(self) -> Iterator[pa.RecordBatch]:
        """Yield this shard's rows for :func:`read_token_files` in batches of bounded size."""
        with self._files.open_input_file(f"{self._stem}.keys") as key_file:
            keys = pa.ipc.open_file(key_file).read_all()["key"].combine_chunks()
        offsets = self.offsets.astype(np.int64)
        for batch_slice in batch_slices(offsets, _TOKENS_PER_BATCH):
            bounds = offsets[batch_slice.start : batch_slice.stop + 1]
            yield pa.record_batch(
                {
                    "key": keys[batch_slice],
                    "position": self.entry["documents_before"]
                    + np.arange(batch_slice.start, batch_slice.stop),
                    "start": self.entry["tokens_before"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_binary(
                        self.tokens(bounds[0], bounds[-1]).astype("<u4"),
                        bounds - bounds[0],
                    ),
                }
            )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, encoder: Encoder, eos_id: int
) -> Iterator[pa.RecordBatch]:
    """Write one partition as a shard and yield its statistics. Empty partitions are skipped."""
    if (first_batch := next(batches, None)) is None:
        return
    filesystem, root = resolve_filesystem(folder)
    filesystem.create_dir(root)
    shard_id = TaskContext.get().partitionId()
    name = f"{shard_id:06d}-{uuid.uuid4().hex[:12]}"
    dtype = np.dtype("<u2" if max(encoder.largest_id, eos_id) < 1 << 16 else "<u4")

    n_documents = n_tokens = 0
    with ExitStack() as stack:
        id_file, index_file, key_file = (
            stack.enter_context(filesystem.open_output_stream(f"{root}/{name}.{ext}"))
            for ext in ("bin", "idx", "keys")
        )
        key_writer = stack.enter_context(
            pa.ipc.new_file(key_file, first_batch.select(["key"]).schema)
        )
        index_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            key_writer.write(batch.select(["key"]))
            for texts in batch_by_bytes(batch["text"]):
                ids, bounds = encoder.ids(texts)
                end_offsets = n_tokens + bounds[1:] + np.arange(1, len(bounds))
                id_file.write(np.insert(ids, bounds[1:], eos_id).astype(dtype))
                index_file.write(end_offsets.astype("<u8"))
                n_documents, n_tokens = n_documents + len(texts), int(end_offsets[-1])
    stats = {
        "id_bytes": np.int32([dtype.itemsize]),
        "documents": [n_documents],
        "tokens": [n_tokens],
    }
    yield pa.record_batch({"shard": np.int32([shard_id]), "name": [name]} | stats)
