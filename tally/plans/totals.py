"""Totals of the cricket tables at several levels at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.sources import read_table

LEVELS = ("league", "season", "city")


def league_totals(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches, batters, runs and wickets by league, season and city, with all subtotals.

    ``level`` names the columns that a row is grouped by, such as
    ``league,city``, and is empty for the grand total; the other columns are
    NULL.  So a NULL city is told from a subtotal over cities.  Balls that a
    feed sent twice count once; matches without deliveries don't count.

    Balls are summed per match and batter before the join, and each of the
    eight groupings is formed from those sums.
    """
    sums = (
        deliveries.distinct()
        .groupBy("match_id", "batter")
        .agg(F.sum(F.col("batter_runs") + F.col("extra_runs")).alias("runs"), F.count_if(F.col("player_out") != "NA").alias("wickets"))
    )
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in LEVELS])
    totals = sums.join(matches.select("match_id", *LEVELS), "match_id").cube(*LEVELS)
    return totals.agg(
        level.alias("level"),
        F.countDistinct("match_id").alias("matches"),
        F.countDistinct("batter").alias("batters"),
        F.sum("runs").alias("runs"),
        F.sum("wickets").alias("wickets"),
    ).select("level", *LEVELS, "matches", "batters", "runs", "wickets")


def league_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return league_totals(read_table(spark, root, "deliveries"), read_table(spark, root, "matches"))
