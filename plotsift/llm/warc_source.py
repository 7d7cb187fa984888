"""The ``warc`` data source for reading and writing web archives.

Every column except ``http_head``, ``payload`` and ``file`` maps to a record header. ``HEADERS`` defines the standard
ones; any other string or integer column maps to the header of the same name, with dashes for underscores. Predicates
on header columns passed to :func:`read_warc` are pushed down and evaluated on the headers alone. Content blocks are
skipped for non-matching records, and for all records if the schema has neither ``http_head`` nor ``payload``.

Spark 4.1 keeps one reader per load, holding the filters of the most recently planned query, so a reused DataFrame
could get the wrong filters. A plain ``spark.read.format("warc")`` therefore leaves all filtering to Spark.

Paths resolve as they do in Spark, on any file system that Arrow also supports (local, ``hdfs``, ``s3``, ``gs``).
"""

from __future__ import annotations

import io
import operator
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from plotsift.llm.files import resolve_filesystem, qualify_path
from plotsift.llm.warc_records import (
    Record,
    format_record,
    gzip_member,
    scan_records,
    split_http,
)

# Maps column names to standard WARC headers.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
SCHEMA = (
    ", ".join(f"{name} string" for name in HEADERS)
    + ", content_length long, http_head string, payload binary"
)
PARTITION_BYTES = 32 << 20

_BLOCK_COLUMNS = ("http_head", "payload")
_UNCOMMITTED_SUFFIX = ".unfinished"
_SPLIT_BYTES = 4 << 20
_BATCH_BYTES = 4 << 20
_BUFFER_BYTES = 64 << 10
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def register(spark: SparkSession) -> None:
    """Register ``format("warc")`` in a session and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    # Spark looks up Python data sources in the calling thread's active session, and a new thread has none.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    if (
        not spark._jsparkSession.sessionState()
        .dataSourceManager()
        .dataSourceExists(WarcSource.name())
    ):
        spark.dataSource.register(
            type(
                "WarcSource",
                (WarcSource,),
                {"working_folder": qualify_path(spark, ".")},
            )
        )


def read_warc(
    spark: SparkSession,
    path: str,
    predicate: str | Column = "true",
    schema: str = SCHEMA,
    partition_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Read records matching ``predicate`` from an archive or all ``.warc`` and ``.warc.gz`` files under a directory.

    Missing headers are null, as are non-integer values in integer columns. A directory without archives gives no
    rows. A malformed archive raises an error that names the file. Only ``predicate`` is pushed down; Spark applies
    any later filter after the scan.
    """
    register(spark)
    reader = (
        spark.read.format("warc")
        .schema(schema)
        .options(partitionBytes=partition_bytes, filtersAreFixed=True)
    )
    # The last filter is a pushdown barrier, so all queries on the result push the same filters to the reader.
    return (
        reader.load(qualify_path(spark, path))
        .where(predicate)
        .where(F.spark_partition_id() >= 0)
    )


def write_warc(
    records: DataFrame,
    path: str,
    compression: str = "gzip",
    split_bytes: int = _SPLIT_BYTES,
) -> None:
    """Atomically append one archive per partition to a directory, without overwriting existing files.

    A sidecar index lists record offsets about ``split_bytes`` apart, at which readers can split the archive.
    """
    register(records.sparkSession)
    writer = records.write.format("warc").options(
        compression=compression, splitBytes=split_bytes
    )
    writer.mode("append").save(qualify_path(records.sparkSession, path))


class WarcSource(datasource.DataSource):
    """WARC data source. Its process has no session, so ``working_folder`` supplies Spark's base for relative paths."""

    working_folder = "file:/"

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        partition_bytes = int(self.options.get("partitionBytes", PARTITION_BYTES))
        return WarcReader(
            self._uri(),
            schema,
            partition_bytes,
            self.options.get("filtersAreFixed") == "true",
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        compression = self.options.get("compression", "gzip")
        if overwrite or compression not in ("gzip", "none"):
            raise ValueError(
                "Archives can only be appended, with the compression 'gzip' or 'none'."
            )
        if missing := {"record_type", "record_id", "date"} - set(schema.names):
            raise ValueError(f"Every record needs the columns {sorted(missing)}.")
        split_bytes = int(self.options.get("splitBytes", _SPLIT_BYTES))
        return WarcWriter(self._uri(), compression == "gzip", split_bytes)

    def _uri(self) -> str:
        path = self.options["path"]
        base = urlsplit(self.working_folder)
        return (
            path
            if urlsplit(path).scheme
            else base._replace(path=posixpath.join(base.path, quote(path))).geturl()
        )


@dataclass
class FileRanges(datasource.InputPartition):
    """An input partition made up of (path, start offset, end offset) byte ranges."""

    ranges: list[tuple[str, int, int]]


class WarcReader(datasource.DataSourceReader):
    def __init__(
        self,
        path: str,
        schema: StructType,
        partition_bytes: int = PARTITION_BYTES,
        pushdown: bool = True,
    ):
        self.path = path
        self.partition_bytes = partition_bytes
        self.pushdown = pushdown
        self.schema = to_arrow_schema(schema)
        self.headers = {
            name: _column_to_header(name).lower()
            for name in schema.names
            if name not in (*_BLOCK_COLUMNS, "file")
        }
        self.numbers = {
            field.name for field in schema if isinstance(field.dataType, IntegralType)
        }
        self.filters: list[datasource.Filter] = []

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        if not self.pushdown:
            return filters
        self.filters = [
            predicate for predicate in filters if self._is_on_header(predicate)
        ]
        return [predicate for predicate in filters if not self._is_on_header(predicate)]

    def partitions(self) -> list[FileRanges]:
        """Split large archives at their indexed offsets, and pack splits and small archives into partitions by size."""
        filesystem, root = resolve_filesystem(self.path)
        root_info = filesystem.get_file_info(root)
        listing = (
            [root_info]
            if root_info.is_file
            else filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        )
        partitions = [FileRanges([])]
        size = 0
        uncommitted = _find_uncommitted_archives(filesystem, listing)
        for info in sorted(listing, key=lambda info: info.path):
            is_hidden = (
                "/." in info.path[len(root) :]
                or "/_" in info.path[len(root) :]
                or info.path in uncommitted
            )
            if (
                is_hidden
                or not info.is_file
                or not (root_info.is_file or info.path.endswith((".warc", ".warc.gz")))
            ):
                continue
            for start, end in pairwise(
                [0, *self._split_points(filesystem, info), info.size]
            ):
                if size and size + end - start > self.partition_bytes:
                    partitions.append(FileRanges([]))
                    size = 0
                partitions[-1].ranges.append((info.path, start, end))
                size += end - start
        return partitions

    def read(self, partition: FileRanges) -> Iterator[pa.RecordBatch]:
        filesystem, _ = resolve_filesystem(self.path)
        rows, size = [], 0
        for row in chain.from_iterable(
            self._rows(filesystem, *file_range) for file_range in partition.ranges
        ):
            rows.append(row)
            size += 1024 + len(row.get("payload", b""))
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _is_on_header(self, predicate: datasource.Filter) -> bool:
        if isinstance(predicate, datasource.Not):
            return self._is_on_header(predicate.child)
        supported = (
            datasource.IsNull,
            datasource.IsNotNull,
            datasource.EqualNullSafe,
            datasource.In,
            *_COMPARISONS,
        )
        return (
            isinstance(predicate, supported) and predicate.attribute[0] in self.headers
        )

    def _split_points(
        self, filesystem: fs.FileSystem, archive: fs.FileInfo
    ) -> list[int]:
        """Return the split offsets. An archive without an index is not split, as a payload may look like a record."""
        if (
            archive.size <= self.partition_bytes
            or not filesystem.get_file_info(_splits_path(archive.path)).is_file
        ):
            return []
        with filesystem.open_input_file(_splits_path(archive.path)) as index_file:
            return [int(offset) for offset in index_file.read().split()]

    def _rows(
        self, filesystem: fs.FileSystem, path: str, start: int, end: int
    ) -> Iterator[dict]:
        needs_block = any(name in self.schema.names for name in _BLOCK_COLUMNS)
        with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as file:
            try:
                for record in scan_records(file, start, end):
                    row = self._header_values(record) | {"file": path}
                    if all(
                        _evaluate_filter(predicate, row) for predicate in self.filters
                    ):
                        yield row | _read_block_values(record) if needs_block else row
            except (ValueError, EOFError, zlib.error) as error:
                raise ValueError(f"{path} is malformed: {error}") from error

    def _header_values(self, record: Record) -> dict:
        row = {
            name: record.headers.get(header) for name, header in self.headers.items()
        }
        for name in self.numbers:
            row[name] = (
                int(row[name])
                if (row[name] or "").removeprefix("-").isdecimal()
                else None
            )
        return row


@dataclass
class WarcCommitMessage(datasource.WriterCommitMessage):
    """The final file name of a task's archive, or None if the task wrote no records."""

    name: str | None


class WarcWriter(datasource.DataSourceArrowWriter):
    """Stages each task attempt in its own hidden file, so output from failed or duplicate attempts is never read."""

    def __init__(self, path: str, compressed: bool, split_bytes: int):
        self.path = path
        self.compressed = compressed
        self.split_bytes = split_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        records = chain.from_iterable(map(_format_records, iterator))
        if (first := next(records, None)) is None:
            return WarcCommitMessage(None)
        filesystem, folder = self._folder()
        name = f"{uuid.uuid4().hex}.warc{'.gz' * self.compressed}"
        offset, splits = 0, [0]
        with filesystem.open_output_stream(
            f"{folder}/.{name}", compression=None, buffer_size=_BUFFER_BYTES
        ) as archive:
            for record in chain([first], records):
                if offset - splits[-1] >= self.split_bytes:
                    splits.append(offset)
                offset += archive.write(
                    gzip_member(record, level=1) if self.compressed else record
                )
        if splits[1:]:
            with filesystem.open_output_stream(
                _splits_path(f"{folder}/{name}")
            ) as index_file:
                index_file.write("".join(f"{split}\n" for split in splits[1:]).encode())
        return WarcCommitMessage(name)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        """Publish the staged archives. Readers skip those listed in a marker file, so a partial commit exposes none."""
        filesystem, folder = self._folder()
        names = [msg.name for msg in messages if msg.name]
        marker = f"{folder}/_{uuid.uuid4().hex}{_UNCOMMITTED_SUFFIX}"
        with filesystem.open_output_stream(marker) as marker_file:
            marker_file.write("\n".join(names).encode())
        for name in names:
            filesystem.move(f"{folder}/.{name}", f"{folder}/{name}")
        filesystem.delete_file(marker)

    def _folder(self) -> tuple[fs.FileSystem, str]:
        filesystem, folder = resolve_filesystem(self.path)
        filesystem.create_dir(folder)
        return filesystem, folder


def _find_uncommitted_archives(
    filesystem: fs.FileSystem, listing: list[fs.FileInfo]
) -> set[str]:
    """Return the archive paths listed in the marker files of incomplete commits."""
    archives = set()
    for marker in (
        info.path for info in listing if info.path.endswith(_UNCOMMITTED_SUFFIX)
    ):
        with filesystem.open_input_file(marker) as marker_file:
            archives.update(
                f"{posixpath.dirname(marker)}/{name}"
                for name in marker_file.read().decode().split()
            )
    return archives


def _splits_path(archive_path: str) -> str:
    return f"{archive_path}.splits"


def _column_to_header(column: str) -> str:
    return HEADERS.get(column) or column.replace("_", "-").title()


def _read_block_values(record: Record) -> dict:
    is_http = (
        record.headers.get("content-type", "").lower().startswith("application/http")
    )
    return dict(
        zip(
            _BLOCK_COLUMNS,
            split_http(record.block()) if is_http else (None, record.block()),
        )
    )


def _format_records(batch: pa.RecordBatch) -> Iterator[bytes]:
    headers = {name: _column_to_header(name) for name in batch.schema.names}
    headers = {
        name: headers[name]
        for name in headers
        if name not in (*_BLOCK_COLUMNS, "content_length", "file")
    }
    for start in range(0, batch.num_rows, 256):
        for row in batch.slice(start, 256).to_pylist():
            head = (
                b""
                if row.get("http_head") is None
                else row["http_head"].encode() + b"\r\n\r\n"
            )
            block = head + (row.get("payload") or b"")
            yield format_record(
                ((header, row[name]) for name, header in headers.items()), block
            )


def _evaluate_filter(predicate: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, returning None for unknown."""
    if isinstance(predicate, datasource.Not):
        return {True: False, False: True, None: None}[
            _evaluate_filter(predicate.child, row)
        ]
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (datasource.IsNull, datasource.IsNotNull)):
        return (value is None) == isinstance(predicate, datasource.IsNull)
    if isinstance(predicate, datasource.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    if isinstance(predicate, datasource.In):
        return value in predicate.value or (None if None in predicate.value else False)
    return _COMPARISONS[type(predicate)](value, predicate.value)
