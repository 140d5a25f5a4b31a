"""Plain text: one record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line of the files at ``path``, in a column ``line``.

    Lines end at '\\n' only, which is not kept.  Carriage returns, tabs,
    leading spaces, empty lines and non-ASCII text are kept as they are.
    """
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def write_lines(df: DataFrame, path: str, column: str = "line", single_file: bool = False) -> None:
    """Write one string column as newline-terminated text; fails if ``path`` exists."""
    out = df.select(column)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").option("lineSep", "\n").text(path)
