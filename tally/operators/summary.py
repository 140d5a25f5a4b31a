"""Value counts, modes, second-largest values and stacked field profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value of ``column`` (NULL is a value) -> value, count."""
    return df.groupBy(F.col(column).alias("value")).count()


def most_frequent(df: DataFrame, column: str) -> DataFrame:
    """The commonest value and its count; ties go to the lowest value, NULL last.

    The counts are aggregated first, then one row is taken, so only one
    count per distinct value ever reaches the final step.
    """
    counts = value_counts(df, column)
    return counts.orderBy(F.desc("count"), F.asc_nulls_last("value")).limit(1)


def second_highest(df: DataFrame, column: str) -> DataFrame:
    """The largest non-NULL value strictly below the maximum, as one row ``value``.

    No row when fewer than two distinct values exist.  Two partial
    aggregates (the maximum, then the maximum below it); nothing is sorted.
    """
    top = df.select(F.max(column)).scalar()
    below = df.filter(F.col(column) < top).agg(F.max(column).alias("value"))
    return below.filter(F.col("value").isNotNull())


def stacked_value_counts(df: DataFrame, columns: Sequence[str], labels: Sequence[str] | None = None) -> DataFrame:
    """Value counts of several columns in one table -> value, count, label.

    Values are cast to text; NULL is a value.  Each row is expanded into one
    (label, value) pair per column and counted by a single aggregate, so the
    input is scanned once and shuffled once, after map-side combining.
    """
    labels = list(labels) if labels is not None else list(columns)
    if len(labels) != len(columns):
        raise ValueError("one label per column")
    pairs = F.array(
        *[
            F.struct(F.lit(lbl).alias("label"), F.col(c).cast("string").alias("value"))
            for c, lbl in zip(columns, labels)
        ]
    )
    return (
        df.select(F.inline(pairs))
        .groupBy("label", "value")
        .count()
        .select("value", "count", "label")
    )
