"""Scorecards of matches: batting, bowling and innings totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.plans.cricket import BOWLER_EXTRAS, BOWLER_WICKET_KINDS
from tally.plans.feeds import delivery_feed_dedup
from tally.sources import fresh_dir, read_table

EXTRAS = ("wides", "noballs", "byes", "legbyes")


def batting_card(balls: DataFrame) -> DataFrame:
    """What each player scored and how they got out, a row for everyone at the crease or dismissed.

    ``balls`` leaves out wides.  ``how_out`` has a text such as
    ``caught | A Fielder | B Bowler`` for each dismissal, and is empty for a
    player who was not out.  Each ball gives its batter, the non-striker and a
    dismissed player a part of their row, and these are added up map-side.
    """
    faced = F.coalesce(F.col("extras_kind") != "wides", F.lit(True))

    def part(player, runs, ball, four, six, out):
        fields = {"player": player, "runs": runs, "balls": ball, "fours": four, "sixes": six}
        numbers = [F.coalesce(c.cast("bigint"), F.lit(0)).alias(n) for n, c in fields.items() if n != "player"]
        return F.struct(player.alias("player"), *numbers, out.cast("string").alias("out"))

    none, runs = F.lit(0), F.col("batter_runs")
    how = F.concat_ws(" | ", "wicket_kind", "fielder", "bowler")
    parts = F.array(
        part(F.col("batter"), runs, faced, runs == 4, runs == 6, F.lit(None)),
        part(F.col("non_striker"), none, none, none, none, F.lit(None)),
        part(F.when(F.col("player_out") != "NA", F.col("player_out")), none, none, none, none, how),
    )
    return (
        balls.select("match_id", "inning", "batting_team", F.inline(parts))
        .filter(F.col("player").isNotNull())
        .groupBy("match_id", "inning", "batting_team", "player")
        .agg(
            *[F.sum(c).alias(c) for c in ("runs", "balls", "fours", "sixes")],
            F.array_sort(F.collect_list("out")).alias("how_out"),
        )
    )


def bowling_card(balls: DataFrame) -> DataFrame:
    """Each bowler's legal balls, runs charged (no byes or leg byes) and wickets (no run-outs)."""
    legal = F.coalesce(~F.col("extras_kind").isin(*BOWLER_EXTRAS), F.lit(True))
    charged = F.when(F.col("extras_kind").isin(*BOWLER_EXTRAS), F.col("extra_runs")).otherwise(0)
    wicket = (F.col("player_out") != "NA") & F.col("wicket_kind").isin(*BOWLER_WICKET_KINDS)
    return balls.groupBy("match_id", "inning", "bowler").agg(
        F.count_if(legal).alias("balls"), F.sum(F.col("batter_runs") + charged).alias("runs"), F.count_if(wicket).alias("wickets")
    )


def innings_card(balls: DataFrame) -> DataFrame:
    """Each innings' total, wickets and extra runs by kind."""
    by_kind = [F.sum(F.when(F.col("extras_kind") == kind, F.col("extra_runs")).otherwise(0)).alias(kind) for kind in EXTRAS]
    return balls.groupBy("match_id", "inning", "batting_team").agg(
        F.sum(F.col("batter_runs") + F.col("extra_runs")).alias("total"), F.count_if(F.col("player_out") != "NA").alias("wickets"), *by_kind
    )


def match_scorecards(spark: SparkSession, deliveries: DataFrame, out: str) -> DataFrame:
    """Write the scorecards of all matches to the new folder ``out``; returns the batting card as read back.

    The tables are ``batting``, ``bowling`` and ``innings``.  Balls that the
    feed sent twice count once: they are removed in one pass, written as
    ``balls``, and the three cards read only the columns they need from there.
    """
    balls = delivery_feed_dedup(spark, deliveries, f"{out}/balls")
    for name, card in (("batting", batting_card), ("bowling", bowling_card), ("innings", innings_card)):
        card(balls).write.mode("errorifexists").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/batting")


def match_scorecards_job(spark: SparkSession, root: str) -> DataFrame:
    return match_scorecards(spark, read_table(spark, root, "deliveries"), fresh_dir(spark, "scorecards"))
