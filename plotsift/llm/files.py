"""Resolves paths so that Python code on executors opens the same files as Spark."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to.

    Spark resolves a path without a scheme against the cluster's default file system, whereas Arrow uses local disk.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    if hadoop_path.toUri().getScheme() is None:
        hadoop_path = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).makeQualified(hadoop_path)
    return hadoop_path.toUri().toASCIIString()


def resolve_filesystem(uri: str, mapped: bool = False) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI. If ``mapped`` is set, local files are memory-mapped."""
    # Translate Hadoop's s3a scheme to Arrow's s3.
    filesystem, path = fs.FileSystem.from_uri(
        f"s3{uri[3:]}" if uri.startswith("s3a:") else uri
    )
    return (
        fs.LocalFileSystem(use_mmap=True)
        if mapped and isinstance(filesystem, fs.LocalFileSystem)
        else filesystem
    ), path
