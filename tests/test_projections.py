"""Projected totals: how near they come, and that they know nothing of later overs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tally.plans.projections import projected_totals
from tally.sources import read_table


def _projections(deliveries):
    return {(r.match_id, r.inning, r.over_no): r.projected_total for r in projected_totals(deliveries).collect()}


def test_projections_come_near_the_final_totals(spark, tables_root):
    deliveries = read_table(spark, f"{tables_root}/sf0.01", "deliveries")
    totals = deliveries.distinct().groupBy("match_id", "inning").agg(F.sum(F.col("batter_runs") + F.col("extra_runs")).alias("total"))
    errors = projected_totals(deliveries).join(totals, ["match_id", "inning"])
    mean_error, rows = errors.agg(F.avg(F.abs(F.col("projected_total") - F.col("total"))), F.count("projected_total")).first()
    assert rows == deliveries.filter("over_no IS NOT NULL").select("match_id", "inning", "over_no").distinct().count()
    assert mean_error <= 12


def test_later_overs_leave_earlier_projections_unchanged(spark, tables_root):
    deliveries = read_table(spark, f"{tables_root}/sf0.001", "deliveries")
    match_id = deliveries.agg(F.min("match_id")).first()[0]
    later = (F.col("match_id") == match_id) & (F.col("inning") == 1) & (F.col("over_no") > 8)
    changed = deliveries.withColumn("batter_runs", F.when(later, 6).otherwise(F.col("batter_runs"))).withColumn(
        "player_out", F.when(later, "NA").otherwise(F.col("player_out"))
    )
    before, after = _projections(deliveries), _projections(changed)
    for over in range(1, 9):
        assert before[match_id, 1, over] == after[match_id, 1, over]
    assert before[match_id, 1, 12] != after[match_id, 1, 12]


def test_a_single_match_is_projected_at_its_own_rate(spark):
    columns = "match_id bigint, inning int, over_no int, ball int, batter_runs int, extra_runs int, player_out string"
    balls = spark.createDataFrame([(1, 1, 1, 1, 4, 0, "NA"), (1, 1, 2, 1, 6, 0, None), (1, 1, None, 1, 1, 0, "NA")], columns)
    assert _projections(balls) == {(1, 1, 1): 80.0, (1, 1, 2): 100.0}
    assert _projections(balls.limit(0)) == {}
