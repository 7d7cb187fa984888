"""Storage for result tables with atomic multi-table commits.

A job writes ordinary Spark output to new directories and then publishes one small manifest that lists
them. Readers only see listed directories, so a failed job exposes no partial output, and a batch
whose id is already in a manifest is not written again. Files are never modified or deleted::

    <root>/batch=2/write=<random>/table=<name>/part-*.parquet
    <root>/_manifests/00000002.json

Publishing relies on a rename that fails if the destination exists, as on HDFS. On file systems without that
guarantee, use a single writer per root.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import dropwhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotsift.jvm.loader import install
from plotsift.operators.rows import join_lookup
from plotsift.sources.folders import Folder
from plotsift.sources.pruning import (
    COMPACT_PARQUET_OPTIONS,
    PARQUET_PRUNING_OPTIONS,
    KeyFilter,
)
from plotsift.sources.schemas import require_columns
from plotsift.workspace import map_concurrently, new_checkpoint_path

MANIFEST_DIR = "_manifests"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed a batch after this store was opened. Reopen it and retry the job."""


@dataclass(frozen=True)
class Table:
    """A stored table's definition. ``columns`` maps names to types.

    ``sorted_by`` is a SQL expression for the sort order within each file, which lets filters skip most row groups.
    It may only reference columns that are part of every key used to replace rows.
    """

    columns: dict[str, str]
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    sorted_by: str | None = None


@dataclass(frozen=True)
class TableWrite:
    """Rows to append to a table, which is created from their schema if it does not exist.

    ``replaces`` is either the key columns to upsert on, or a DataFrame of keys whose existing rows are logically
    deleted. ``overwrite`` logically deletes all existing rows. ``divert`` gives another table and a condition;
    matching rows are routed there instead, in the same pass. ``merges_from`` marks this write as a compaction
    of all batches from that batch number onward.
    """

    table: str
    rows: DataFrame
    replaces: Sequence[str] | DataFrame = ()
    overwrite: bool = False
    divert: tuple[str, Column] | None = None
    merges_from: int | None = None


@dataclass(frozen=True)
class _TablePart:
    """A manifest entry that records one write to one table."""

    batch: int
    table: str
    folder: str | None
    overwrite: bool = False
    replaced_keys: Sequence[str] = ()
    replaced_folder: str | None = None
    merges_from: int | None = None


class TableStore:
    """A snapshot of the tables under one root, taken when the store is opened, plus this instance's own commits."""

    def __init__(self, spark: SparkSession, root: str):
        install(spark)
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self._batches: list[str | None] = []
        self._tables: dict[str, Table] = {}
        self._parts: list[_TablePart] = []
        while self._folder.exists(self._next_manifest()):
            self._apply(json.loads(self._folder.read_text(self._next_manifest())))

    @classmethod
    def at(cls, spark: SparkSession, root: str | None, purpose: str) -> TableStore:
        """Open the store at ``root``, or create one in the shared checkpoint directory if no root is given."""
        return cls(spark, root or new_checkpoint_path(spark, purpose))

    def has_batch(self, batch_id: str | None) -> bool:
        return batch_id is not None and batch_id in self._batches

    def ensure_tables(self, tables: Mapping[str, Table]) -> None:
        """Create any missing tables, leaving existing ones unchanged."""
        missing = {
            name: table for name, table in tables.items() if name not in self._tables
        }
        if missing:
            self._publish(None, missing, [])

    def commit(self, batch_id: str | None, *writes: TableWrite) -> bool:
        """Run the writes concurrently and commit them atomically.

        Returns False without writing if a batch with this id is already committed.
        """
        if self.has_batch(batch_id):
            return False
        tables = dict(self._tables)
        for write in writes:
            for name in (write.table, *(write.divert or ())[:1]):
                require_columns(
                    write.rows,
                    tables.setdefault(name, Table(dict(write.rows.dtypes))).columns,
                    name,
                )
        parts_per_write = map_concurrently(
            self.spark, lambda write: self._write(write, tables[write.table]), writes
        )
        parts = [part for parts in parts_per_write for part in parts]
        self._publish(
            batch_id,
            {name: table for name, table in tables.items() if name not in self._tables},
            parts,
        )
        return True

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Return a table's current rows. The DataFrame is not affected by later commits.

        If the table is sorted by a column, rows whose value in that column does not occur in ``like`` may be pruned.
        """
        if name not in self._tables:
            raise LookupError(f"There is no table {name} under {self.root}.")
        table = self._tables[name]
        key_filter = (
            KeyFilter(like, table.sorted_by)
            if like is not None and table.sorted_by in table.columns
            else None
        )
        return self._rows(table, name, self._parts, key_filter)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows`` and return the stored result."""
        self.commit(None, TableWrite(name, rows, overwrite=True))
        return self.read(name)

    def folders(self, name: str) -> list[str]:
        """Return a table's active data directories, for tools that read the files directly."""
        return [
            f"{self.root}/{part.folder}"
            for part in _get_active_parts(name, self._parts)
            if part.folder
        ]

    def only_appended(self, name: str, after: str) -> bool:
        """Return whether a table has only had appends since ``after`` was the last of its :meth:`folders`."""
        parts = list(
            dropwhile(
                lambda part: f"{self.root}/{part.folder}" != after,
                _get_active_parts(name, self._parts),
            )
        )
        return bool(parts) and not any(part.replaced_folder for part in parts[1:])

    def compact(self, *names: str, last: int | None = None) -> None:
        """Compact each table's batches into one. If ``last`` is set, compact only that many recent batches."""
        self.commit(None, *(self._merged(name, last) for name in names))

    def _merged(self, name: str, last: int | None) -> TableWrite:
        table = self._tables[name]
        parts = _get_active_parts(name, self._parts)
        first_batch = parts[-last].batch if last and last < len(parts) else 0
        recent_parts = [part for part in parts if part.batch >= first_batch]
        key_sets = {
            tuple(part.replaced_keys) for part in recent_parts if part.replaced_folder
        }
        if recent_parts == parts or len(key_sets) > 1:
            return TableWrite(name, self.read(name).hint("rebalance"), overwrite=True)
        replaces = ()
        for keys in key_sets:
            folders = [
                part.replaced_folder for part in recent_parts if part.replaced_folder
            ]
            replaces = self._load(table, keys, folders).select(*keys).distinct()
        return TableWrite(
            name,
            self._rows(table, name, recent_parts).hint("rebalance"),
            replaces,
            merges_from=first_batch,
        )

    def _write(self, write: TableWrite, table: Table) -> list[_TablePart]:
        batch = len(self._batches) + 1
        base = f"batch={batch}/write={uuid.uuid4().hex[:12]}"
        folder = f"{base}/table={write.table}"
        diverted_parts = []
        if write.divert:
            divert_table, condition = write.divert
            routed_df = write.rows.withColumn(
                "table", F.when(condition, divert_table).otherwise(write.table)
            )
            self._save(routed_df, base, table, ["table", *table.partition_by])
            diverted_parts.append(
                _TablePart(
                    batch,
                    divert_table,
                    self._if_written(f"{base}/table={divert_table}"),
                    write.overwrite,
                )
            )
            folder = self._if_written(folder)
        else:
            self._save(
                write.rows.select(*table.columns), folder, table, table.partition_by
            )
        keys, key_folder = write.replaces, folder
        if isinstance(keys, DataFrame):
            keys = keys.columns
            key_folder = f"{base}/table={write.table}.replaced"
            self._save(write.replaces, key_folder, table, ())
        main_part = _TablePart(
            batch,
            write.table,
            folder,
            write.overwrite,
            keys,
            key_folder if keys else None,
            write.merges_from,
        )
        return [main_part, *diverted_parts]

    def _save(
        self, rows: DataFrame, folder: str, table: Table, partition_by: Sequence[str]
    ) -> None:
        options = {"ignoreNullFields": False}
        if table.sorted_by:
            rows = rows.sortWithinPartitions(*partition_by, F.expr(table.sorted_by))
            options = PARQUET_PRUNING_OPTIONS
        if table.file_format == "parquet":
            options = options | COMPACT_PARQUET_OPTIONS
        writer = (
            rows.write.format(table.file_format)
            .options(**options)
            .partitionBy(list(partition_by))
        )
        writer.save(f"{self.root}/{folder}")

    def _if_written(self, folder: str) -> str | None:
        return folder if self._folder.exists(folder) else None

    def _rows(
        self,
        table: Table,
        name: str,
        parts: Sequence[_TablePart],
        key_filter: KeyFilter | None = None,
    ) -> DataFrame:
        parts = _get_active_parts(name, parts)
        df = self._load(
            table,
            table.columns,
            [part.folder for part in parts if part.folder],
            key_filter,
        )
        replacing_parts = [part for part in parts[1:] if part.replaced_folder]
        for keys in sorted({tuple(part.replaced_keys) for part in replacing_parts}):
            folders = [
                part.replaced_folder
                for part in replacing_parts
                if tuple(part.replaced_keys) == keys
            ]
            deletes_df = (
                self._load(table, keys, folders, key_filter)
                .groupBy(*keys)
                .agg(F.max("batch").alias("batch"))
            )
            is_superseded = " AND ".join(
                [
                    *(f"old.`{key}` <=> new.`{key}`" for key in keys),
                    "old.batch < new.batch",
                ]
            )
            df = join_lookup(
                df.alias("old"),
                deletes_df.alias("new"),
                F.expr(is_superseded),
                "left_anti",
            )
        return df.select(*table.columns)

    def _load(
        self,
        table: Table,
        columns: Sequence[str],
        folders: Sequence[str],
        key_filter: KeyFilter | None = None,
    ) -> DataFrame:
        dtypes = {
            **{name: table.columns[name] for name in columns},
            "batch": "int",
            "write": "string",
        }
        if not folders:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in dtypes.items()
            )
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        reader = (
            self.spark.read.format(table.file_format)
            .option("basePath", self.root)
            .option("mode", "FAILFAST")
        )
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in dtypes.items())
        df = reader.schema(schema).load([f"{self.root}/{folder}" for folder in folders])
        return key_filter(df) if key_filter else df

    def _next_manifest(self) -> str:
        return f"{MANIFEST_DIR}/{len(self._batches) + 1:08d}.json"

    def _publish(
        self,
        batch_id: str | None,
        tables: Mapping[str, Table],
        parts: Sequence[_TablePart],
    ) -> None:
        manifest = {
            "batch_id": batch_id,
            "tables": {name: asdict(table) for name, table in tables.items()},
            "parts": [asdict(part) for part in parts],
        }
        try:
            self._folder.publish_text(
                self._next_manifest(), json.dumps(manifest, indent=1)
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(f"Another writer has published {exc}") from None
        self._apply(manifest)

    def _apply(self, manifest: dict) -> None:
        self._batches.append(manifest["batch_id"])
        self._tables.update(
            {name: Table(**table) for name, table in manifest["tables"].items()}
        )
        self._parts.extend(_TablePart(**part) for part in manifest["parts"])


def _get_active_parts(name: str, parts: Sequence[_TablePart]) -> list[_TablePart]:
    """Return a table's parts from its last overwrite onward, excluding those superseded by compaction."""
    active_parts: list[_TablePart] = []
    for part in (part for part in parts if part.table == name):
        if first_superseded := 1 if part.overwrite else part.merges_from:
            active_parts = [
                earlier
                for earlier in active_parts
                if not first_superseded <= earlier.batch < part.batch
            ]
        active_parts.append(part)
    return active_parts
