"""Operators over ordered lists stored as rows (a list key, a position, a value).

A window over a whole list would send the list to one task, so a list
holding a large share of all rows would stall the job.  Each list is cut
instead into position ranges ``[k * chunk_rows, (k + 1) * chunk_rows)``;
positions are unique within a list, so no range holds more than
``chunk_rows`` rows, and no statistics pass is needed to size them.  The
rows are repartitioned once by (list, range) and windows run inside
ranges.  A second window over the range summaries, a few rows per list,
carries each range's last value and its running row count to the next
range, so results equal those of one window per list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 1_000_000


def _chunked(df: DataFrame, by: str, order: str, chunk_rows: int) -> DataFrame:
    """``df`` with ``_chunk`` (a position range of its list) and ``_rn`` (row in the range)."""
    if chunk_rows < 1:
        raise ValueError("chunk_rows must be positive")
    # Floor division in 64-bit integers: taking the remainder off first
    # leaves a multiple of chunk_rows, which integer division keeps exact.
    pos = F.col(order).cast("long")
    start = pos - F.pmod(pos, F.lit(chunk_rows).cast("long"))
    tagged = df.withColumn("_chunk", start).withColumn("_chunk", F.expr(f"_chunk div {int(chunk_rows)}"))
    # Partition on both keys, so a long list is spread over many tasks.
    tagged = tagged.repartition(by, "_chunk")
    in_chunk = Window.partitionBy(by, "_chunk").orderBy(order)
    return tagged.withColumn("_rn", F.row_number().over(in_chunk))


def _attach(rows: DataFrame, summary: DataFrame, by: str, extra: str) -> DataFrame:
    """``rows`` with ``summary``'s column ``extra`` matched on (list, range).

    The match is null-safe, so Spark infers no extra filters on either side
    and both read the same repartitioned rows, shuffled once.
    """
    right = summary.select(F.col(by).alias("_by"), F.col("_chunk").alias("_ch"), extra)
    cond = F.col(by).eqNullSafe(F.col("_by")) & F.col("_chunk").eqNullSafe(F.col("_ch"))
    return rows.join(right, cond).drop("_by", "_ch")


def consecutive_flags(
    df: DataFrame, by: str, order: str, value: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Add ``is_consecutive``: ``value`` equals the previous row's ``value`` plus 1.

    False when both are non-NULL and it does not; NULL on each list's first
    row or when either value is NULL.  ``order`` must be unique within ``by``
    and never NULL.
    """
    rows = _chunked(df, by, order, chunk_rows)
    in_chunk = Window.partitionBy(by, "_chunk").orderBy(order)
    rows = rows.withColumn("_prev", F.lag(value).over(in_chunk))
    last = rows.groupBy(by, "_chunk").agg(F.max(F.struct(F.col(order), F.col(value))).alias("_last"))
    across = Window.partitionBy(by).orderBy("_chunk")
    carried = last.select(by, "_chunk", F.lag(F.col(f"_last.{value}")).over(across).alias("_carry"))
    joined = _attach(rows, carried, by, "_carry")
    prev = F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_prev"))
    out = joined.withColumn("is_consecutive", F.col(value) == prev.cast("long") + 1)
    return out.drop("_chunk", "_rn", "_prev", "_carry")


def drop_nth(df: DataFrame, by: str, order: str, n: int, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Remove the ``n``th row (counting from 1) of each list; shorter lists are unchanged."""
    if n < 1:
        raise ValueError("n counts from 1")
    rows = _chunked(df, by, order, chunk_rows)
    sizes = rows.groupBy(by, "_chunk").agg(F.count("*").alias("_size"))
    across = Window.partitionBy(by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(by, "_chunk", F.coalesce(F.sum("_size").over(across), F.lit(0)).alias("_before"))
    joined = _attach(rows, offsets, by, "_before")
    return joined.filter(F.col("_before") + F.col("_rn") != n).drop("_chunk", "_rn", "_before")
