"""Longest runs of consecutive successes in per-entity ordered sequences.

A single window over all of one entity's rows would put that entity's
whole history in one task.  Instead each entity's sequence is cut into
calendar-month chunks: runs are found inside each chunk with a window
partitioned by (entity, chunk), every chunk is summarised by its length,
its leading and its trailing run, and a second small window over the chunk
summaries (a handful of rows per entity and month) carries a run across
chunk boundaries.  The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def longest_streaks(
    events: DataFrame, key: str, date: str, tiebreak: str, success: str
) -> DataFrame:
    """Per ``key``, the longest run of consecutive ``success`` rows in order.

    Rows are ordered by ``date`` (never NULL), then ``tiebreak`` (unique
    within a key).  ``success`` is a boolean column; NULL counts as a
    failure.  Output: ``key``, ``longest_streak`` (0 when there is no
    success) and ``streak_end``, the ``tiebreak`` value of the last row of
    the earliest longest run (NULL when 0).
    """
    rows = events.select(
        F.col(key).alias("k"),
        F.col(date).alias("d"),
        F.col(tiebreak).alias("t"),
        F.coalesce(F.col(success), F.lit(False)).alias("win"),
        F.date_trunc("month", F.col(date)).alias("chunk"),
    )
    in_chunk = Window.partitionBy("k", "chunk").orderBy("d", "t")
    rows = rows.withColumn("rn", F.row_number().over(in_chunk)).withColumn(
        "losses", F.sum(F.when(F.col("win"), 0).otherwise(1)).over(in_chunk)
    )

    # One row per chunk: its length and the positions of its first and last loss.
    chunks = rows.groupBy("k", "chunk").agg(
        F.count("*").alias("n"),
        F.min(F.when(~F.col("win"), F.col("rn"))).alias("first_loss"),
        F.max(F.when(~F.col("win"), F.col("rn"))).alias("last_loss"),
    )
    chunks = chunks.select(
        "k",
        "chunk",
        "n",
        F.col("first_loss").isNull().alias("all_win"),
        (F.col("n") - F.coalesce(F.col("last_loss"), F.lit(0))).alias("suffix"),
    )
    by_chunk = Window.partitionBy("k").orderBy("chunk")
    before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("n_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    last_break = F.last(
        F.when(
            ~F.col("all_win"),
            F.struct((F.col("n_before") + F.col("n")).alias("through"), F.col("suffix").alias("suffix")),
        ),
        ignorenulls=True,
    ).over(before)
    chunks = chunks.withColumn("_break", last_break).select(
        "k",
        "chunk",
        F.when(F.col("_break").isNull(), F.col("n_before"))
        .otherwise(F.col("n_before") - F.col("_break.through") + F.col("_break.suffix"))
        .alias("carry_in"),
    )

    # One row per run of wins inside a chunk; a run opening its chunk extends the carry.
    runs = (
        rows.filter("win")
        .groupBy("k", "chunk", "losses")
        .agg(
            F.count("*").alias("len"),
            F.min("rn").alias("start_rn"),
            F.max(F.struct("d", "t")).alias("end"),
        )
    )
    candidates = runs.join(chunks, ["k", "chunk"]).select(
        "k",
        (F.col("len") + F.when(F.col("start_rn") == 1, F.col("carry_in")).otherwise(0)).alias("total"),
        F.col("end"),
    )
    # Longest first, then the earliest end: negate the order fields inside one max.
    best = candidates.groupBy("k").agg(
        F.max(
            F.struct(
                F.col("total"),
                (-F.unix_date(F.col("end.d"))).alias("neg_d"),
                (-F.col("end.t")).alias("neg_t"),
            )
        ).alias("b")
    )
    keys = events.select(F.col(key).alias("k")).distinct()
    return keys.join(best, "k", "left").select(
        F.col("k").alias(key),
        F.coalesce(F.col("b.total"), F.lit(0)).cast("int").alias("longest_streak"),
        (-F.col("b.neg_t")).alias("streak_end"),
    )
