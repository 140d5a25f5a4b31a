"""What is known about two sides before they meet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.sources import read_table


def match_previews(matches: DataFrame, last: int = 5) -> DataFrame:
    """Preview of every match: each side's recent wins, days of rest and earlier wins against this opponent.

    Only matches of earlier days count, so no result of the same day or later
    changes a row.  ``recent_wins`` is over a side's latest ``last`` matches;
    ``rest_days`` is NULL before a side's first match.

    A side's matches are first reduced to its last few results a day, and the
    windows run over those days.  So they stay short for a side that plays a
    large part of all matches.
    """
    sides = F.explode(F.array_distinct(F.array("team1", "team2")))
    played = matches.select("match_id", "match_date", "team1", "team2", "winner", sides.alias("team")).select(
        "match_id",
        "match_date",
        "team",
        F.when(F.col("team") == F.col("team1"), F.col("team2")).otherwise(F.col("team1")).alias("opponent"),
        F.coalesce(F.col("winner") == F.col("team"), F.lit(False)).cast("bigint").alias("won"),
    )
    latest_of_day = Window.partitionBy("team", "match_date").orderBy(F.desc("match_id"))
    results = (
        played.withColumn("place", F.row_number().over(latest_of_day))
        .filter(F.col("place") <= last)
        .groupBy("team", "match_date")
        .agg(F.sort_array(F.collect_list(F.struct("match_id", "won"))).alias("results"))
    )
    days = Window.partitionBy("team").orderBy("match_date")
    earlier = F.flatten(F.collect_list("results.won").over(days.rowsBetween(-last, -1)))
    latest = F.slice("earlier", F.greatest(F.size("earlier") - (last - 1), F.lit(1)), last)
    form = results.select(
        "team", "match_date", earlier.alias("earlier"), F.datediff("match_date", F.lag("match_date").over(days)).alias("rest_days")
    ).select("team", "match_date", "rest_days", F.aggregate(latest, F.lit(0).cast("bigint"), lambda total, won: total + won).alias("recent_wins"))

    days_met = Window.partitionBy("team", "opponent").orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
    meetings = played.groupBy("team", "opponent", "match_date").agg(F.sum("won").alias("won"))
    known = meetings.withColumn("meetings_won", F.coalesce(F.sum("won").over(days_met), F.lit(0))).join(form, ["team", "match_date"])

    facts = ("recent_wins", "rest_days", "meetings_won")

    def about(side: str, other: str) -> DataFrame:
        return known.select("match_date", F.col("team").alias(side), F.col("opponent").alias(other), *[F.col(c).alias(f"{side}_{c}") for c in facts])

    keys = ["match_date", "team1", "team2"]
    return (
        matches.select("match_id", *keys)
        .join(about("team1", "team2"), keys)
        .join(about("team2", "team1"), keys)
        .select("match_id", *keys, *[f"{side}_{c}" for c in facts for side in ("team1", "team2")])
    )


def match_previews_job(spark: SparkSession, root: str) -> DataFrame:
    return match_previews(read_table(spark, root, "matches"))
