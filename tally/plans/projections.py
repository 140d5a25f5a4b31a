"""Projected totals of innings in progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.plans.feeds import distinct_deliveries
from tally.sources import read_table

# Innings with the same wickets down weigh against this many with any number of wickets.
PRIOR_INNINGS = 20
OVERS = 20


def projected_totals(deliveries: DataFrame) -> DataFrame:
    """After every over, the total that the innings will probably reach.

    The projection is the runs so far plus what other matches' innings added
    from that over on.  Innings with as many wickets down count fully; the mean
    over any number of wickets steadies it where these are few.  The match
    itself is left out of both means, so nothing that happens later in it shows
    in an earlier row.  Without any other match that reached the over, the
    rate so far is carried on.

    Balls are summed per over before anything else; the means are two small
    tables, one row per over and wickets.
    """
    runs, wickets = F.col("batter_runs") + F.col("extra_runs"), F.count_if(F.col("player_out") != "NA")
    overs = distinct_deliveries(deliveries).groupBy("match_id", "inning", "over_no").agg(F.sum(runs).alias("runs"), wickets.alias("wickets"))
    innings = Window.partitionBy("match_id", "inning")
    # Balls without an over count only towards the final total.
    so_far = innings.orderBy(F.asc_nulls_last("over_no")).rowsBetween(Window.unboundedPreceding, 0)
    states = (
        overs.select(
            "match_id",
            "inning",
            "over_no",
            F.sum("runs").over(so_far).alias("scored"),
            F.sum("wickets").over(so_far).alias("down"),
            F.sum("runs").over(innings).alias("total"),
        )
        .filter(F.col("over_no").isNotNull())
        .withColumn("added", F.col("total") - F.col("scored"))
    )

    by_wickets = states.groupBy("over_no", "down").agg(F.sum("added").alias("added_alike"), F.count("*").alias("alike"))
    by_over = by_wickets.groupBy("over_no").agg(F.sum("added_alike").alias("added_any"), F.sum("alike").alias("any"))
    own_alike, own_any = Window.partitionBy("match_id", "over_no", "down"), Window.partitionBy("match_id", "over_no")
    others = (
        states.withColumn("own_added_alike", F.sum("added").over(own_alike))
        .withColumn("own_alike", F.count("*").over(own_alike))
        .withColumn("own_added_any", F.sum("added").over(own_any))
        .withColumn("own_any", F.count("*").over(own_any))
        .join(by_wickets, ["over_no", "down"])
        .join(by_over, "over_no")
    )
    without_own = lambda c: F.col(c) - F.col(f"own_{c}")
    mean_any = F.try_divide(without_own("added_any"), without_own("any"))
    to_come = (without_own("added_alike") + PRIOR_INNINGS * mean_any) / (without_own("alike") + PRIOR_INNINGS)
    same_rate = F.col("scored") * F.greatest(OVERS / F.greatest("over_no", F.lit(1)), F.lit(1.0))
    return others.select("match_id", "inning", "over_no", F.coalesce(F.col("scored") + to_come, same_rate).alias("projected_total"))


def projected_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return projected_totals(read_table(spark, root, "deliveries"))
