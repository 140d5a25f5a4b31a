"""Streaming jobs: results equal the batch answer, and restarts neither lose nor repeat input."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from helpers import rows, same_rows
from tally.plans import text
from tally.sources import write_delimited
from tally.sources.schemas import schema_of
from tally.streaming import deliveries as feed
from tally.streaming import sinks, words

T0 = dt.datetime(2024, 5, 1, 10, 0, 0)


def _ball(match_id, inning, minute, runs, out="NA", extra=None, team="T1"):
    return (
        match_id, inning, 1, 1, team, "T2", "bat", "non", "bowl", runs, 0, extra, runs, out, None, None,
        T0 + dt.timedelta(minutes=minute, microseconds=7),
    )


def _frame(spark, balls):
    return spark.createDataFrame(balls, schema_of("deliveries"))


def test_live_innings_totals_dedups_and_resumes(spark, scratch):
    first = [_ball(1, 1, 0, 4), _ball(1, 1, 1, 1, out="x"), _ball(1, 1, 1, 1, out="x"), _ball(1, 2, 2, 0, extra="wides")]
    second = [_ball(1, 1, 3, None, extra="noballs"), _ball(2, 1, 4, 6), _ball(1, 1, 1, 1, out="x")]
    src, out, ck = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ck"
    _frame(spark, first).coalesce(1).write.parquet(f"{src}/part=1")
    feed.live_innings_totals(spark, src, out, ck)
    _frame(spark, second).coalesce(1).write.parquet(f"{src}/part=2")
    got = rows(feed.live_innings_totals(spark, src, out, ck))
    # The resend of ball (1, 1, minute 1) arrives in both files and counts once.
    assert same_rows(got, [(1, 1, 5, 1, 2), (1, 2, 0, 0, 0), (2, 1, 6, 0, 1)])


def test_deliveries_per_window(spark, scratch):
    balls = [_ball(1, 1, m, 1) for m in (0, 14, 15, 44)] + [_ball(1, 1, 5, None, team="T9")]
    _frame(spark, balls).write.parquet(f"{scratch}/feed")
    got = rows(feed.deliveries_per_window(spark, f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ck"))
    m = dt.timedelta(minutes=1)
    assert same_rows(got, [
        (T0, T0 + 15 * m, "T1", 2, 2),
        (T0 + 15 * m, T0 + 30 * m, "T1", 1, 1),
        (T0 + 30 * m, T0 + 45 * m, "T1", 1, 1),
        (T0, T0 + 15 * m, "T9", 1, 0),
    ])


def test_late_balls_are_dropped_by_their_own_times(spark, scratch):
    m = dt.timedelta(minutes=1)
    balls = [  # bowled and arrived, in minutes after T0
        (0, 0, 4), (14, 45, 2),  # exactly half an hour after the window's end is in time
        (14, 46, 6), (16, 61, 1), (29, 60, None),
    ]
    for n, (bowled, arrived, runs) in enumerate(balls):
        row = [(n, 1, 1, "T1", runs, T0 + bowled * m, T0 + arrived * m)]
        spark.createDataFrame(row, feed.SCORER_FEED).coalesce(1).write.parquet(f"{scratch}/feed/part={n}")
    got = rows(feed.late_ball_watermark(spark, f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1))
    assert same_rows(got, [(T0, T0 + 15 * m, "T1", 2, 6), (T0 + 15 * m, T0 + 30 * m, "T1", 1, 0)])


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_shuffled_files_one_per_batch_equal_the_whole_table(spark, scratch, zone):
    # The hours around a clock change, in six files whose order is not the order of arrival.
    night = dt.datetime(2024, 3, 10, 1, 0)
    balls = [(*_ball(n % 3, 1, 0, n % 5, out="x" if n % 7 == 0 else "NA")[:-1], night + dt.timedelta(minutes=7 * n)) for n in range(40)]
    balls += balls[::9]  # resends, which mostly land in other files
    for n in range(6):
        _frame(spark, balls[(5 * n) % 6 :: 6]).coalesce(1).write.parquet(f"{scratch}/feed/part={n}")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        totals = rows(feed.live_innings_totals(spark, f"{scratch}/feed", f"{scratch}/a", f"{scratch}/ck1", max_files_per_trigger=1))
        windows = rows(feed.deliveries_per_window(spark, f"{scratch}/feed", f"{scratch}/b", f"{scratch}/ck2", max_files_per_trigger=1))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want_totals, want_windows = {}, {}
    for b in set(balls):
        t = want_totals.setdefault(b[:2], [0, 0, 0])
        t[0], t[1], t[2] = t[0] + b[12], t[1] + (b[13] != "NA"), t[2] + 1
    for b in balls:
        start = b[-1].replace(minute=b[-1].minute // 15 * 15)
        w = want_windows.setdefault(start, [0, 0])
        w[0], w[1] = w[0] + 1, w[1] + b[12]
    assert same_rows(totals, [(*k, *v) for k, v in want_totals.items()])
    assert same_rows(windows, [(k, k + dt.timedelta(minutes=15), "T1", *v) for k, v in want_windows.items()])


def test_totals_survive_replays_and_full_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "FULL_EVERY", 2)
    write = sinks.publish_totals(f"{scratch}/t", ["k"], lambda b: b.groupBy("k").agg(F.sum("v").alias("v")))
    batch = lambda *r: spark.createDataFrame(list(r), "k string, v long")
    for n, rows_in in enumerate([[("a", 1), (None, 2)], [("a", 3)], [("b", 5)], [(None, 7)]]):
        write(batch(*rows_in), n)
        write(batch(*rows_in), n)  # replayed after a restart
    assert same_rows(rows(sinks.read_totals(spark, f"{scratch}/t", ["k"])), [("a", 4), (None, 9), ("b", 5)])


def test_ingest_delivery_feed_loads_each_file_once(spark, scratch):
    src, table, quarantine, ck = (f"{scratch}/{n}" for n in ("src", "table", "quarantine", "ck"))
    good = _frame(spark, [_ball(1, 1, 0, 4), _ball(1, 1, 1, 1, extra="wides")])
    write_delimited(good, f"{src}/a")
    # A broken file made up for the test.
    with open(f"{src}/a/broken.csv", "w") as f:
        f.write("match_id,inning\nnot-a-number,1\n")
    load = feed.ingest_delivery_feed(spark, f"{src}/a", table, quarantine, ck)
    load = feed.ingest_delivery_feed(spark, f"{src}/a", table, quarantine, ck)
    assert same_rows(rows(load.rows(spark)), rows(good))
    assert sorted(r[0] for r in rows(load.rejected(spark).select("raw"))) == ["match_id,inning", "not-a-number,1"]


def test_streaming_word_count_equals_batch_and_resumes(spark, scratch):
    src, out, ck = f"{scratch}/lines", f"{scratch}/out", f"{scratch}/ck"
    part1 = spark.createDataFrame([(1, 1, "A cat, a hat"), (1, 2, "")], "doc_id long, line_no int, line string")
    part2 = spark.createDataFrame([(2, 1, "...cat"), (2, 2, "A cat, a hat")], part1.schema)
    part1.write.parquet(f"{src}/p=1")
    words.streaming_word_count(spark, src, out, ck)
    part2.write.parquet(f"{src}/p=2")
    got = rows(words.streaming_word_count(spark, src, out, ck))
    assert same_rows(got, rows(text.word_count(part1.union(part2))))
