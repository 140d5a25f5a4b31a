"""Intermediate tables, written once and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tally.sources import fresh_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it back.

    The result no longer depends on what made it, survives lost executors,
    and has a measured size by which Spark picks its joins.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
