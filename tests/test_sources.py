"""Round trips through CSV, pipe-delimited text, plain text and ORC; quarantine; versions."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from helpers import rows, same_rows
from tally.plans import feeds, reports
from tally.sources import read_delimited, read_lines, read_orc, write_delimited, write_lines, write_orc
from tally.sources import versioned
from tally.sources.delimited import read_delimited_checked

AWKWARD = [
    (1, " lead", "a, b", "", None, 'say "hi"', dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
    (2, "trail  ", None, "x|y", "NA", "", dt.datetime(2024, 1, 2, 3, 4, 5, 1)),
    (3, "tab\tinside", "é ü", ",", "%", "line", None),
]
SCHEMA = "id long, `a b` string, `c%` string, d string, e string, `select` string, ts timestamp_ntz"


@pytest.mark.parametrize("sep", [",", "|"])
def test_delimited_round_trip_keeps_values(spark, scratch, sep):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    write_delimited(df, f"{scratch}/out", sep=sep)
    back = read_delimited(spark, f"{scratch}/out", schema=df.schema, sep=sep)
    assert same_rows(rows(back), rows(df))
    with pytest.raises(Exception):
        write_delimited(df, f"{scratch}/out", sep=sep)


def test_quarantine_keeps_bad_lines_out(spark, scratch):
    path = f"{scratch}/bad.csv"
    # A file made up for the test, with deliberately broken lines.
    with open(path, "w") as f:
        f.write('id,a,b\n1,x,y\nzz,x,y\n3,x\n4,x,y,extra\n5,"q,w",z\n')
    loaded = read_delimited_checked(spark, path, "id long, a string, b string", f"{scratch}/parsed")
    assert same_rows(rows(loaded.rows), [(1, "x", "y"), (5, "q,w", "z")])
    bad = rows(loaded.rejected.select("raw"))
    assert sorted(r[0] for r in bad) == ["3,x", "4,x,y,extra", "zz,x,y"]
    assert all(r[0].endswith("bad.csv") for r in rows(loaded.rejected.select("file")))


def test_text_round_trip_keeps_empty_and_tabbed_lines(spark, scratch):
    lines = ["", "  lead", "\ttab", "café", "last"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    write_lines(df.repartition(3), f"{scratch}/txt")
    assert sorted(r[0] for r in rows(read_lines(spark, f"{scratch}/txt"))) == sorted(lines)


def test_many_tasks_share_a_large_file(spark, scratch):
    df = spark.range(3000).selectExpr("id", "concat('x, ', id) AS a")
    write_delimited(df, f"{scratch}/large", single_file=True)
    limit = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "4096")
    try:
        back = read_delimited(spark, f"{scratch}/large", schema=df.schema)
        assert back.rdd.getNumPartitions() > 5 and same_rows(rows(back), rows(df))
        assert read_delimited(spark, f"{scratch}/large", schema=df.schema, multi_line=True).rdd.getNumPartitions() == 1
    finally:
        spark.conf.set(limit, before)


def test_line_breaks_in_values_and_carriage_returns_are_kept(spark, scratch):
    df = spark.createDataFrame([(1, "two\nlines", "z"), (2, "a\rb", None)], "id int, a string, b string")
    write_delimited(df, f"{scratch}/csv")
    assert same_rows(rows(read_delimited(spark, f"{scratch}/csv", schema=df.schema, multi_line=True)), rows(df))
    assert same_rows(rows(read_delimited(spark, f"{scratch}/csv", multi_line=True)), rows(df))  # types inferred
    loaded = read_delimited_checked(spark, f"{scratch}/csv", df.schema, f"{scratch}/parsed", multi_line=True)
    assert same_rows(rows(loaded.rows), rows(df)) and rows(loaded.rejected) == []
    write_lines(spark.createDataFrame([("a\rb",), ("c",)], "line string"), f"{scratch}/lines")
    assert sorted(r[0] for r in rows(read_lines(spark, f"{scratch}/lines"))) == ["a\rb", "c"]


def test_orc_export_round_trip_and_no_overwrite(spark, scratch):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    write_orc(df, f"{scratch}/orc", single_file=True)
    files = [f for f in os.listdir(f"{scratch}/orc") if f.endswith(".orc")]
    assert len(files) == 1 and "snappy" in files[0]
    back = read_orc(spark, f"{scratch}/orc")
    assert back.schema == df.schema and same_rows(rows(back), rows(df))
    with pytest.raises(Exception):
        write_orc(df, f"{scratch}/orc")


def test_versioned_merge_is_repeatable(spark, scratch):
    matches = spark.createDataFrame(
        [(1, "L", 2020, dt.date(2020, 1, 1), "c", "v", "A", "B", "A", "bat", "normal", "A", 1, 0, "p", 0),
         (2, "L", 2020, dt.date(2020, 1, 2), "c", "v", "A", "B", "A", "bat", "normal", "B", 0, 1, "q", 0),
         (3, "L", 2020, dt.date(2020, 1, 3), "c", "v", "A", "B", "A", "bat", "normal", "B", 0, 1, "r", 0)],
        ", ".join(f"{c} {t}" for c, t in [
            ("match_id", "long"), ("league", "string"), ("season", "int"), ("match_date", "date"),
            ("city", "string"), ("venue", "string"), ("team1", "string"), ("team2", "string"),
            ("toss_winner", "string"), ("toss_decision", "string"), ("result", "string"),
            ("winner", "string"), ("win_by_runs", "int"), ("win_by_wickets", "int"), ("mom", "string"),
            ("is_final", "int")]),
    )
    t = dt.datetime
    updates = spark.createDataFrame(
        [
            (10, 1, "upsert", 2021, "z", "A", "B", "B", "field", None, "m", 1, t(2021, 1, 1)),
            (11, 1, "upsert", 2022, "y", "A", "B", "B", "field", "B", "m", 1, t(2021, 1, 1)),
            (11, 1, "upsert", 2022, "y", "A", "B", "B", "field", "B", "m", 1, t(2021, 1, 1)),
            (12, 2, "delete", None, None, None, None, None, None, None, None, None, t(2021, 1, 1)),
            (13, 2, "upsert", 2023, "w", "A", "B", "A", "bat", "A", "n", 0, t(2020, 6, 1)),
            (14, 9, "upsert", 2024, "new", "C", "D", "C", "bat", "D", None, 0, t(2021, 1, 1)),
        ],
        "update_id long, match_id long, op string, season int, city string, team1 string, team2 string, "
        "toss_winner string, toss_decision string, winner string, mom string, is_final int, updated_at timestamp_ntz",
    )
    table = f"{scratch}/matches"
    versioned.write_next(matches, table)
    first = rows(feeds.merge_match_updates(spark, table, updates))
    again = rows(feeds.merge_match_updates(spark, table, updates))
    assert same_rows(first, again)
    by_id = {r[0]: r for r in first}
    assert sorted(by_id) == [1, 3, 9]
    assert by_id[1][2] == 2022 and by_id[1][11] == "B" and by_id[1][1] == "L"
    assert by_id[9][1] is None and by_id[9][4] == "new" and by_id[9][14] is None
    assert by_id[3] == rows(matches.filter("match_id = 3"))[0]
    assert versioned.current_version(spark, table) == 3


def test_reports_read_their_files(spark, scratch):
    clients = spark.createDataFrame(
        [(1, 30, "admin", "single", "primary", "no", 900, " Yes", "no", "c", 1, "may", 10, 1, -1, 0, "u", "no")],
        "client_id long, age int, job string, marital string, education string, in_default string, "
        "balance int, housing string, loan string, contact string, day int, month string, duration int, "
        "campaign int, pdays int, previous int, poutcome string, subscribed string",
    )
    write_delimited(clients, f"{scratch}/bank", sep="|")
    back = reports.read_clients_file(spark, f"{scratch}/bank")
    assert rows(back) == rows(clients)
    report = reports.bank_client_report(spark, f"{scratch}/bank", f"{scratch}/reports")
    assert rows(spark.read.parquet(report.credit_share_path)) == [(0.0, "0.0%")]
    assert rows(spark.read.parquet(report.housing_share_by_job_path)) == []  # " Yes" isn't "yes"
    assert rows(report.top_balances) == [(30, "primary", 900)]


def test_cricket_reports_write_their_side_reports(spark, scratch):
    ball = "1 match_id, {inning} inning, {over} over_no, 1 ball, '{side}' batting_team, 'B' bowling_team, '{batter}' batter, 'n' non_striker, 'w' bowler, {runs} batter_runs, 0 extra_runs, cast(null as string) extras_kind, {runs} total_runs, 'NA' player_out, cast(null as string) wicket_kind, cast(null as string) fielder, timestamp_ntz'2016-05-01 10:00:00' ingest_ts"
    balls = [dict(inning=1, over=16, side="A", batter="late", runs=6), dict(inning=2, over=3, side="B", batter="early", runs=4)]
    deliveries = spark.sql(" UNION ALL ".join("SELECT " + ball.format(**b) for b in balls))
    matches = spark.sql(
        "SELECT 1 match_id, 'L' league, 2016 season, date'2016-05-01' match_date, 'Bergen' city, 'v' venue, 'A' team1, 'B' team2, 'B' toss_winner,"
        " 'field' toss_decision, 'normal' result, 'B' winner, 0 win_by_runs, 3 win_by_wickets, 'early' mom, 0 is_final"
    )
    write_delimited(deliveries, f"{scratch}/balls")
    write_delimited(matches, f"{scratch}/matches")
    league = reports.league_season_report(spark, f"{scratch}/balls", f"{scratch}/matches", f"{scratch}/export")
    assert [r["mom"] for r in spark.read.parquet(league.award_winners_path).collect()] == ["early"]
    toss = reports.toss_and_economy_report(spark, f"{scratch}/matches", f"{scratch}/balls", f"{scratch}/work")
    assert rows(spark.read.parquet(toss.late_over_scorers_path)) == [("late", 6)]
    assert rows(spark.read.parquet(toss.chasing_wins_by_city_path)) == [("Bergen", 1)]
    assert spark.read.parquet(toss.toss_field_wins_path).count() == 1
