"""Small file-system queries through Hadoop's FileSystem, so any URI scheme works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path`` (empty when it is absent)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def stream_source(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch for ``path``.

    A file stream watches a folder (or a glob).  A table stored as one file
    is matched by a glob that names exactly that file.
    """
    if is_dir(spark, path):
        return path
    head, _, last = path.rstrip("/").rpartition("/")
    return f"{head}/{last[:-1]}[{last[-1]}]"
