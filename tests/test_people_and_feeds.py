"""Small cases of name variants, cast circles, feed outages and scorecards with known results."""

from __future__ import annotations

import datetime as dt

from helpers import rows
from tally.plans.outages import feed_outages
from tally.plans.scorecards import match_scorecards
from tally.sources.schemas import schema_of

TITLES = "show_id long, cast_list string, director string"


def test_outages_of_days_meet_short_ones(spark):
    at = lambda day, hour, minute=0: dt.datetime(2024, 3, day, hour, minute)
    feed = spark.createDataFrame(
        [
            (1, at(1, 10), at(1, 10)), (1, at(1, 11), at(4, 10)),  # down for three days
            (2, at(2, 10), at(2, 10)), (2, at(2, 10, 5), at(2, 10, 20)),
            (3, at(2, 12), at(2, 12)), (3, at(2, 12, 5), at(2, 12, 20)),  # the same ground as match 2
            (4, at(4, 10), at(4, 10)), (4, at(4, 10, 5), at(4, 10, 20)),  # begins as the long one ends; ground not known
            (5, at(2, 10), at(2, 10)), (5, None, at(2, 11)),  # silence without a ball
        ],
        "match_id long, ball_ts timestamp_ntz, ingest_ts timestamp_ntz",
    )
    matches = spark.createDataFrame([(1, "North"), (2, "South"), (3, "South"), (5, "East")], "match_id long, venue string")
    found = feed_outages(feed, matches).select("match_id", "venue", "balls_held", "other_venues")
    assert sorted(rows(found)) == [(1, "North", 1, 1), (2, "South", 1, 1), (3, "South", 1, 1), (4, None, 1, 0)]


def test_scorecards_write_three_tables_without_resends(spark, scratch):
    ball = {"match_id": 1, "inning": 1, "batting_team": "T", "batter": "A", "non_striker": "B", "bowler": "X", "batter_runs": 0, "extra_runs": 0}
    balls = [
        ball | {"ball": 1, "batter_runs": 4},
        ball | {"ball": 1, "batter_runs": 4},  # sent twice
        ball | {"ball": 2, "extra_runs": 1, "extras_kind": "wides"},
        ball | {"ball": 2, "extra_runs": 2, "extras_kind": "byes"},
        ball | {"ball": 3, "player_out": "B", "wicket_kind": "run out", "fielder": "F"},
        ball | {"ball": 4, "player_out": "A", "wicket_kind": "bowled"},
    ]
    schema = schema_of("deliveries")
    deliveries = spark.createDataFrame([tuple(b.get(c) for c in schema.fieldNames()) for b in balls], schema)
    batting = match_scorecards(spark, deliveries, f"{scratch}/cards")
    assert sorted(rows(batting.drop("match_id", "inning", "batting_team"))) == [
        ("A", 4, 4, 1, 0, ["bowled | X"]), ("B", 0, 0, 0, 0, ["run out | F | X"]),
    ]
    assert rows(spark.read.parquet(f"{scratch}/cards/bowling")) == [(1, 1, "X", 4, 5, 1)]
    assert rows(spark.read.parquet(f"{scratch}/cards/innings")) == [(1, 1, "T", 7, 2, 1, 0, 2, 0)]
