"""ORC export and import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_orc(
    df: DataFrame,
    path: str,
    compression: str = "snappy",
    single_file: bool = False,
) -> None:
    """Write ``df`` as ORC into the new folder ``path``.

    An existing folder is an error, never overwritten.  ``single_file``
    merges the output into one file, which funnels the write through one
    task; leave it off for large tables.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").option("compression", compression).orc(path)


def read_orc(spark: SparkSession, path: str) -> DataFrame:
    """Read an ORC folder; names, types and NULLs come back as written."""
    return spark.read.orc(path)
