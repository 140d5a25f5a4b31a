"""Gaps in the live feeds of cricket grounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.sources import read_table

# A feed is down when nothing arrives for this long although balls are bowled.
SILENCE = "INTERVAL '5' MINUTE"
# A ball bowled this shortly before an arrival is in transit, not held back.
TRANSIT = "INTERVAL '1' MINUTE"


def _held_back(feed: DataFrame) -> DataFrame:
    """Each match's silences that held back balls -> match_id, down_from, down_to, balls_held."""
    arrivals = Window.partitionBy("match_id").orderBy("ingest_ts")
    silences = (
        feed.select("match_id", F.lag("ingest_ts").over(arrivals).alias("down_from"), F.col("ingest_ts").alias("down_to"))
        .filter(F.col("down_to") > F.col("down_from") + F.expr(SILENCE))
    )
    held = (F.col("ball_ts") > F.col("down_from")) & (F.col("ball_ts") < F.col("down_to") - F.expr(TRANSIT))
    return (
        silences.join(feed.select("match_id", "ball_ts"), "match_id")
        .filter(held)
        .groupBy("match_id", "down_from", "down_to")
        .agg(F.count("*").alias("balls_held"))
    )


def _by_day(outages: DataFrame) -> DataFrame:
    """Outages cut at midnight, so that those that overlap have pieces that overlap on one day."""
    days = F.sequence(F.to_date("down_from"), F.to_date("down_to"), F.expr("INTERVAL '1' DAY"))
    midnight = lambda day: day.cast("timestamp_ntz")
    return (
        outages.withColumn("day", F.explode(days))
        .withColumn("piece_from", F.greatest("down_from", midnight(F.col("day"))))
        .withColumn("piece_to", F.least("down_to", midnight(F.date_add("day", 1))))
        .filter(F.col("piece_from") < F.col("piece_to"))
    )


def _times_down(pieces: DataFrame) -> DataFrame:
    """Per venue and day, the times with any outage, each once -> day, other, other_from, other_to."""
    in_time = Window.partitionBy("venue", "day").orderBy("piece_from", "piece_to")
    earlier_end = F.max("piece_to").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("piece_from") <= earlier_end, 0).otherwise(1)
    return (
        pieces.filter(F.col("venue").isNotNull())
        .withColumn("starts", starts)
        .withColumn("part", F.sum("starts").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("day", F.col("venue").alias("other"), "part")
        .agg(F.min("piece_from").alias("other_from"), F.max("piece_to").alias("other_to"))
        .drop("part")
    )


def feed_outages(feed: DataFrame, matches: DataFrame) -> DataFrame:
    """When a ground's feed was down, the balls it held back, and how many other grounds were down too.

    An outage is a silence of over five minutes between two arrivals of a
    match in which at least one of its balls was bowled.  ``other_venues``
    counts the other venues with an outage that overlaps it; a venue that
    isn't known is never counted.

    Overlaps are found day by day, and a venue's outages of a day are merged
    first.  So an outage meets each venue a few times a day, however many
    matches were played there, and a very long one is cut into days.
    """
    outages = _held_back(feed).join(matches.select("match_id", "venue"), "match_id", "left")
    pieces = _by_day(outages)
    overlap = (F.col("piece_from") < F.col("other_to")) & (F.col("other_from") < F.col("piece_to"))
    elsewhere = F.col("venue").isNull() | (F.col("venue") != F.col("other"))
    return (
        pieces.join(_times_down(pieces), "day", "left")
        .groupBy("match_id", "venue", "down_from", "down_to", "balls_held")
        .agg(F.countDistinct(F.when(overlap & elsewhere, F.col("other"))).alias("other_venues"))
        .select("match_id", "venue", "down_from", "down_to", "balls_held", "other_venues")
    )


def feed_outages_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_outages(read_table(spark, root, "scorer_feed"), read_table(spark, root, "matches"))
