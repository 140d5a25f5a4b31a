"""Work on the match and delivery tables that needs each ball or change once: resend removal, change feeds, audits, form, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.plans.cricket import enriched_deliveries, match_losers
from tally.sources import fresh_dir, read_orc, read_table, write_orc
from tally.sources import versioned

# Match columns a change carries; the others come from the existing row.
CHANGED = ("season", "city", "team1", "team2", "toss_winner", "toss_decision", "winner", "mom", "is_final")
KEPT = ("league", "match_date", "venue", "result", "win_by_runs", "win_by_wickets")
MATCH_COLUMNS = (
    "match_id", "league", "season", "match_date", "city", "venue", "team1", "team2",
    "toss_winner", "toss_decision", "result", "winner", "win_by_runs", "win_by_wickets",
    "mom", "is_final",
)


def distinct_deliveries(deliveries: DataFrame) -> DataFrame:
    """Each distinct delivery row once; rows equal in every column, NULLs alike, collapse.

    Copies collapse in each map partition before the shuffle, so a row
    resent very many times ships at most once per partition.
    """
    return deliveries.dropDuplicates()


def delivery_feed_dedup(spark: SparkSession, deliveries: DataFrame, out: str) -> DataFrame:
    """Write the resend-free delivery table to the new folder ``out`` and read it back."""
    distinct_deliveries(deliveries).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def apply_match_updates(matches: DataFrame, updates: DataFrame) -> DataFrame:
    """The matches table after its change feed: inserts, updates and deletes.

    Per match the deciding change is the latest ``updated_at``, ties to the
    highest ``update_id`` (exact repeated rows are one change).  A deciding
    'delete' removes the match.  An 'upsert' takes the changed columns from
    the change, NULLs included, and the rest from the existing row, or NULL
    for a new match.  Matches without changes pass unchanged.  The latest
    change is a partial aggregate of structs, and the merge is one full
    outer join on ``match_id``.
    """
    change = F.max(
        F.struct(
            F.col("updated_at"),
            F.col("update_id"),
            F.col("op"),
            *[F.col(c) for c in CHANGED],
        )
    )
    latest = updates.groupBy(F.col("match_id").alias("_id")).agg(change.alias("_c"))
    merged = matches.join(latest, F.col("match_id") == F.col("_id"), "full_outer")
    has_change = F.col("_id").isNotNull()
    out = merged.filter(~has_change | (F.col("_c.op") != "delete"))

    def pick(c: str) -> F.Column:
        if c == "match_id":
            return F.coalesce(F.col("match_id"), F.col("_id")).alias(c)
        if c in CHANGED:
            return F.when(has_change, F.col(f"_c.{c}")).otherwise(F.col(c)).alias(c)
        return F.col(c)

    return out.select(*[pick(c) for c in MATCH_COLUMNS])


def match_history(matches: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each match's record, with the time span in which it was valid.

    The row in ``matches`` is the first version, from an unknown time on
    (``valid_from`` NULL).  Each 'upsert' starts a version with its own values,
    NULLs included; a 'delete' only ends one.  Of changes at the same time the
    one with the highest ``update_id`` counts, and other kinds of change are
    ignored.  ``valid_to`` is NULL for the version that still holds.
    """
    counting = (
        updates.filter(F.col("op").isin("upsert", "delete"))
        .groupBy("match_id", F.col("updated_at").alias("valid_from"))
        .agg(F.max(F.struct("update_id", "op", *CHANGED)).alias("change"))
        .select("match_id", "valid_from", "change.op", *[f"change.{c}" for c in CHANGED])
    )
    no_time = F.lit(None).cast(updates.schema["updated_at"].dataType)
    first = matches.select("match_id", no_time.alias("valid_from"), F.lit("upsert").alias("op"), *CHANGED)
    in_time = Window.partitionBy("match_id").orderBy(F.asc_nulls_first("valid_from"))
    versions = first.unionByName(counting).withColumn("valid_to", F.lead("valid_from").over(in_time))
    return versions.filter(F.col("op") == "upsert").select("match_id", "valid_from", "valid_to", *CHANGED)


def match_result_audit(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Recorded winners checked against the balls -> match_id, team1_runs, team2_runs, finding.

    Lists every match of either table.  ``finding`` is 'no match' (only balls
    exist), 'no deliveries', 'no result', 'agrees' (the winner made more runs,
    or nobody won and the totals are equal) or 'differs'.  Resent balls count
    once.  Balls are totalled per match and team before they meet the matches.
    """
    totals = distinct_deliveries(deliveries).groupBy("match_id", "batting_team").agg(F.sum(F.col("batter_runs") + F.col("extra_runs")).alias("runs"))
    record = matches.select("match_id", "team1", "team2", "result", "winner", F.lit(True).alias("known"))
    runs_of = lambda team: F.when(F.first("known"), F.coalesce(F.sum(F.when(F.col("batting_team") == F.col(team), F.col("runs"))), F.lit(0)))
    audited = (
        record.join(totals.withColumn("bowled", F.lit(True)), "match_id", "full_outer")
        .groupBy("match_id")
        .agg(
            runs_of("team1").alias("team1_runs"),
            runs_of("team2").alias("team2_runs"),
            F.first("known").alias("known"),
            F.first("bowled").alias("bowled"),
            *[F.first(c).alias(c) for c in ("team1", "team2", "result", "winner")],
        )
    )
    more = F.when(F.col("team1_runs") > F.col("team2_runs"), F.col("team1")).when(F.col("team2_runs") > F.col("team1_runs"), F.col("team2"))
    finding = (
        F.when(F.col("known").isNull(), "no match")
        .when(F.col("bowled").isNull(), "no deliveries")
        .when(F.col("result") == "no result", "no result")
        .when(F.col("winner").eqNullSafe(more), "agrees")
        .otherwise("differs")
    )
    return audited.select("match_id", "team1_runs", "team2_runs", finding.alias("finding"))


def batter_form(matches: DataFrame, deliveries: DataFrame, last: int = 5) -> DataFrame:
    """Each batter's mean runs over their latest ``last`` matches -> match_id, batter, match_date, runs, form.

    Only matches in which the batter faced a ball count, in order of date and
    match_id.  Resent balls count once.  A batter's matches are cut by day, and
    every day is given the last few scores of the days before it, so a batter
    who plays in very many matches is spread over many tasks.
    """
    scores = distinct_deliveries(deliveries).groupBy("match_id", "batter").agg(F.sum("batter_runs").alias("runs"))
    scores = scores.join(matches.select("match_id", "match_date"), "match_id")
    day = Window.partitionBy("batter", "match_date")
    ending = scores.withColumn("place", F.row_number().over(day.orderBy(F.desc("match_id")))).filter(F.col("place") < last)
    ending = ending.groupBy("batter", "match_date").agg(F.sort_array(F.collect_list(F.struct("match_id", "runs"))).alias("scores"))
    days_before = Window.partitionBy("batter").orderBy("match_date").rowsBetween(1 - last, -1)
    earlier = ending.select("batter", "match_date", F.flatten(F.collect_list("scores.runs").over(days_before)).alias("earlier"))
    same_day = F.collect_list("runs").over(day.orderBy("match_id").rowsBetween(1 - last, 0))
    known = scores.withColumn("same_day", same_day).join(earlier, ["batter", "match_date"]).withColumn("all", F.concat("earlier", "same_day"))
    latest = F.slice("all", F.greatest(F.size("all") - (last - 1), F.lit(1)), last)
    form = F.aggregate(latest, F.lit(0).cast("bigint"), lambda total, runs: total + runs) / F.size(latest)
    return known.select("match_id", "batter", "match_date", "runs", form.alias("form"))


def merge_match_updates(spark: SparkSession, table: str, updates: DataFrame) -> DataFrame:
    """Replace the versioned matches table at ``table`` by its merge with ``updates``.

    The merge is written as the table's next version (see
    :mod:`tally.sources.versioned`) and returned as read back.  Applying
    the same feed again gives the same table, so a rerun, or a restart
    after a stop, is safe.
    """
    current = versioned.read_current(spark, table)
    path = versioned.write_next(apply_match_updates(current, updates), table)
    return spark.read.parquet(path)


def export_enriched_orc(
    spark: SparkSession, deliveries: DataFrame, matches: DataFrame, out: str, single_file: bool = False
) -> DataFrame:
    """Write the joined deliveries with losers as snappy ORC to the new folder ``out``.

    An existing folder is an error, never overwritten.  Returns the rows
    read back from the folder.
    """
    write_orc(match_losers(enriched_deliveries(deliveries, matches)), out, single_file=single_file)
    return read_orc(spark, out)


def delivery_feed_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "deliveries-distinct")
    return delivery_feed_dedup(spark, read_table(spark, root, "deliveries"), out)


def match_history_job(spark: SparkSession, root: str) -> DataFrame:
    return match_history(read_table(spark, root, "matches"), read_table(spark, root, "match_updates"))


def match_result_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return match_result_audit(read_table(spark, root, "matches"), read_table(spark, root, "deliveries"))


def batter_form_job(spark: SparkSession, root: str) -> DataFrame:
    return batter_form(read_table(spark, root, "matches"), read_table(spark, root, "deliveries"))


def export_enriched_orc_job(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "enriched-orc")
    return export_enriched_orc(
        spark, read_table(spark, root, "deliveries"), read_table(spark, root, "matches"), out
    )
