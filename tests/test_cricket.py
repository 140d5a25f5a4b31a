"""Cricket analyses on a small hand-made league with NULLs and a match without balls."""

from __future__ import annotations

import pytest

from helpers import rows, same_rows
from tally.plans import cricket

MATCHES = [
    # match_id, season, city, team1, team2, winner, toss_winner, toss_decision, mom, is_final
    (1, 2015, "X", "A", "B", "A", "A", "field", "p1", 0),
    (2, 2015, "X", "A", "B", "B", "A", "bat", "p2", 0),
    (3, 2015, "Y", "B", "A", "A", "A", "bat", "p2", 1),
    (4, 2016, "Y", "A", "B", None, "B", "field", None, 0),
    (5, 2016, "Y", "A", "B", "A", "A", "field", "p1", 1),
]
DELIVERIES = [
    # match_id, over_no, batter, bowler, batter_runs, total_runs, player_out
    (1, 1, "p1", "b1", 4, 4, "NA"),
    (1, 14, "p1", "b1", 6, 6, "NA"),
    (1, 15, "p1", "b1", 1, 2, "p1"),
    (1, 16, "p2", "b1", 2, 2, None),
    (2, 1, "p2", "b1", 4, 5, "NA"),
    (3, 15, "p2", "b2", 0, 0, "p2"),
    (4, 20, "p1", "b2", 6, 6, "NA"),
]


@pytest.fixture(scope="module")
def league(spark):
    matches = spark.createDataFrame(
        MATCHES,
        "match_id long, season int, city string, team1 string, team2 string, winner string, "
        "toss_winner string, toss_decision string, mom string, is_final int",
    )
    deliveries = spark.createDataFrame(
        DELIVERIES,
        "match_id long, over_no int, batter string, bowler string, batter_runs int, "
        "total_runs int, player_out string",
    )
    return matches, deliveries, cricket.enriched_deliveries(deliveries, matches)


def test_join_drops_match_without_deliveries(league):
    _, _, md = league
    assert md.count() == 7
    assert md.filter("match_id = 5").count() == 0
    assert md.columns.count("match_id") == 1


def test_team1_win_scores(league):
    got = rows(cricket.team1_win_scores(league[2]))
    assert got == [(2015, "A", "p1", 12), (2015, "A", "p2", 2)]


def test_match_losers(league):
    out = cricket.match_losers(league[2])
    assert "team1" not in out.columns and "team2" not in out.columns
    losers = dict(rows(out.select("match_id", "loser").distinct()))
    assert losers == {1: "B", 2: "A", 3: "B", 4: "B"}


def test_top_award_winners(league, spark):
    matches, deliveries, md = league
    assert same_rows(rows(cricket.top_award_winners(md)), [(2015, "p1", 4, 1), (2016, None, 1, 1)])
    per_match = cricket.top_award_winners_per_match(matches, deliveries)
    assert same_rows(rows(per_match), [(2015, "p2", 2, 1), (2016, None, 1, 1)])


def test_season_champions(league):
    matches, deliveries, _ = league
    assert rows(cricket.season_champions(matches, deliveries)) == [("A", 2015)]


def test_top_wicket_takers(league):
    assert same_rows(rows(cricket.top_wicket_takers(league[2])), [(2015, "b1", 1), (2015, "b2", 1)])


def test_toss_field_wins(league):
    matches, deliveries, _ = league
    assert [r[0] for r in rows(cricket.toss_field_wins(matches, deliveries))] == [1]


def test_late_over_scorers(league):
    assert rows(cricket.late_over_scorers(league[2])) == [("p1", 6)]
    assert rows(cricket.late_over_scorers(league[2], season=2015)) == [("p2", 2), ("p1", 1)]


def test_chasing_wins_by_city(league):
    matches, deliveries, _ = league
    assert rows(cricket.chasing_wins_by_city(matches, deliveries)) == [("X", 2)]


def test_bowler_economy_repeats_per_over(league):
    got = rows(cricket.bowler_economy(league[2]))
    assert same_rows(got, [("X", "b1", 4, 19, 4.75)] * 4 + [("Y", "b2", 1, 0, 0.0)])


def test_economy_leaders(league):
    assert rows(cricket.economy_leaders(league[2])) == [("X", "b1", 4, 19, 4.75)]
    assert rows(cricket.economy_leaders(league[2], per_match=True)) == [("X", "b1", 5, 19, 3.8)]


def test_batter_season_summary_counts_non_striker_outs(spark):
    matches = spark.createDataFrame([(1, 2020)], "match_id long, season int")
    deliveries = spark.createDataFrame(
        [
            (1, "a", 4, None, "NA"),
            (1, "a", 0, "wides", "NA"),
            (1, "b", 1, None, "a"),  # a is run out as non-striker
            (1, "b", 0, None, "NA"),
        ],
        "match_id long, batter string, batter_runs int, extras_kind string, player_out string",
    )
    got = rows(cricket.batter_season_summary(cricket.enriched_deliveries(deliveries, matches)))
    assert same_rows(got, [(2020, "a", 4, 1, 1, 400.0), (2020, "b", 1, 2, 0, 50.0)])


def test_winning_streaks_cross_month_boundaries(spark):
    import datetime as dt

    d = dt.date
    games = [
        # A wins three in a row across a month end, loses, then wins three again later.
        (1, d(2020, 1, 30), "A", "B", "A"),
        (2, d(2020, 1, 31), "A", "C", "A"),
        (3, d(2020, 2, 1), "B", "A", "A"),
        (4, d(2020, 2, 2), "A", "B", "B"),
        (5, d(2020, 3, 1), "A", "C", "A"),
        (6, d(2020, 3, 1), "C", "A", "A"),
        (7, d(2020, 4, 9), "A", "B", "A"),
        (8, d(2020, 4, 10), "B", "C", None),
    ]
    matches = spark.createDataFrame(games, "match_id long, match_date date, team1 string, team2 string, winner string")
    got = {r[0]: (r[1], r[2]) for r in rows(cricket.winning_streaks(matches))}
    assert got == {"A": (3, 3), "B": (1, 4), "C": (0, None)}


def test_team_elo_ratings_two_matches(spark):
    import datetime as dt

    games = [
        (1, "L", dt.date(2020, 1, 1), "A", "B", "normal", "A"),
        (2, "L", dt.date(2020, 1, 2), "B", "A", "tie", None),
        (3, "L", dt.date(2020, 1, 3), "C", "A", "no result", None),
    ]
    matches = spark.createDataFrame(
        games, "match_id long, league string, match_date date, team1 string, team2 string, result string, winner string"
    )
    got = {r[0]: (r[1], r[2]) for r in rows(cricket.team_elo_ratings(matches))}
    a = 1500 + 16.0
    b = 1500 - 16.0
    expected_b = 1 / (1 + 10 ** ((a - b) / 400))
    b2 = b + 32 * (0.5 - expected_b)
    a2 = a - 32 * (0.5 - expected_b)
    assert got["A"][1] == 2 and got["B"][1] == 2 and got["C"] == (1500.0, 0)
    assert abs(got["A"][0] - a2) < 1e-9 and abs(got["B"][0] - b2) < 1e-9


def test_cross_labels(spark):
    teams = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "team_code string")
    matches = spark.createDataFrame([(1,), (2,), (3,), (3,)], "season int")
    want = sorted(f"{t}{s}" for t in "abcd" for s in (1, 2, 3))
    # 3 broadcasts the seasons, 2 the team codes, 1 neither side.
    for bound in (3, 2, 1):
        out = cricket.cross_labels(teams, matches, broadcast_rows=bound)
        assert sorted(r[0] for r in rows(out)) == want


def test_bowler_season_summary_charges_wides_and_no_balls_only(spark):
    md = spark.createDataFrame(
        [
            # season, bowler, batter_runs, extra_runs, extras_kind, player_out, wicket_kind
            (2015, "b1", 4, 0, None, "NA", None),
            (2015, "b1", 0, 1, "wides", "NA", None),
            (2015, "b1", 1, 1, "noballs", "NA", None),
            (2015, "b1", 0, 4, "byes", "NA", None),
            (2015, "b1", 0, 1, "legbyes", "p1", "run out"),
            (2015, "b1", 0, 0, None, "p2", "caught and bowled"),
            (2015, "b1", 0, 0, None, None, None),
            (2015, "b2", 0, 1, "wides", "NA", None),
            (2016, "b1", 6, 0, None, "p3", "lbw"),
        ],
        "season int, bowler string, batter_runs int, extra_runs int, extras_kind string, "
        "player_out string, wicket_kind string",
    )
    got = rows(cricket.bowler_season_summary(md))
    # b1 in 2015: 5 legal balls; 4 + 1 + 1 + 1 runs charged (byes and leg byes are not).
    assert same_rows(
        got,
        [
            (2015, "b1", 5, 7, 1, 8.4),
            (2015, "b2", 0, 1, 0, None),
            (2016, "b1", 1, 6, 1, 36.0),
        ],
    )


def test_batting_partnerships_pair_either_way_round(spark):
    deliveries = spark.createDataFrame(
        [
            # match_id, inning, batting_team, batter, non_striker, total_runs, extras_kind
            (1, 1, "A", "p1", "p2", 4, None),
            (1, 1, "A", "p2", "p1", 1, None),
            (1, 1, "A", "p2", "p1", 1, "wides"),
            (1, 1, "A", "p1", "p3", None, None),
            (1, 2, "B", "p1", "p2", 2, "byes"),
        ],
        "match_id long, inning int, batting_team string, batter string, non_striker string, "
        "total_runs int, extras_kind string",
    )
    got = rows(cricket.batting_partnerships(deliveries))
    assert same_rows(
        got,
        [
            (1, 1, "A", "p1", "p2", 6, 2),
            (1, 1, "A", "p1", "p3", None, 1),
            (1, 2, "B", "p1", "p2", 2, 1),
        ],
    )


def test_venue_toss_advantage(spark):
    matches = spark.createDataFrame(
        [
            ("V1", "A", "A"),
            ("V1", "A", "B"),
            ("V1", "B", "B"),
            ("V2", "A", None),
            ("V3", "B", "A"),
        ],
        "venue string, toss_winner string, winner string",
    )
    got = rows(cricket.venue_toss_advantage(matches))
    assert got == [("V1", 3, 2, 66.67), ("V3", 1, 0, 0.0)]


def test_season_points_table(spark):
    matches = spark.createDataFrame(
        [
            (1, "L", 2020, "A", "B", "normal", "A"),
            (2, "L", 2020, "B", "C", "tie", None),
            (3, "L", 2020, "A", "C", "no result", None),
        ],
        "match_id long, league string, season int, team1 string, team2 string, result string, winner string",
    )
    ball = "match_id long, inning int, batting_team string, bowling_team string, total_runs int, extras_kind string, player_out string"
    rows_ = []
    # Match 1: A makes 12 off 6 legal balls (one wide adds a run, no legal ball).
    rows_ += [(1, 1, "A", "B", 2, None, "NA")] * 5 + [(1, 1, "A", "B", 1, "wides", "NA"), (1, 1, "A", "B", 1, None, "NA")]
    # B is bowled out: ten wickets in 12 legal balls, 6 runs, charged 120 balls.
    rows_ += [(1, 2, "B", "A", 0, None, f"b{i}") for i in range(10)] + [(1, 2, "B", "A", 3, None, "NA")] * 2
    # Match 2 (tie): 6 runs off 6 balls each way.
    rows_ += [(2, 1, "B", "C", 1, None, "NA")] * 6 + [(2, 2, "C", "B", 1, None, "NA")] * 6
    # Match 3 has no result: its balls do not count towards the rate.
    rows_ += [(3, 1, "A", "C", 6, None, "NA")] * 6
    deliveries = spark.createDataFrame(rows_, ball)
    got = rows(cricket.season_points_table(matches, deliveries))
    # A: 6*12/6 - 6*6/120 = 12 - 0.3; B: (6+6)/(120+6) vs (12+6)/(6+6) per ball; C: 6/6 - 6/6.
    b_rate = round(6 * (12 / 126 - 18 / 12), 3)
    assert got == [
        ("L", 2020, "A", 2, 1, 0, 0, 1, 3, 11.7),
        ("L", 2020, "C", 2, 0, 0, 1, 1, 2, 0.0),
        ("L", 2020, "B", 2, 0, 1, 1, 0, 1, b_rate),
    ]


def test_batter_bowler_matchups(spark):
    deliveries = spark.createDataFrame(
        [
            # batter, bowler, batter_runs, extras_kind, player_out, wicket_kind
            ("p1", "b1", 4, None, "NA", None),
            ("p1", "b1", 0, "wides", "NA", None),
            ("p1", "b1", 1, "noballs", "NA", None),
            ("p1", "b1", 0, None, "p1", "run out"),
            ("p1", "b2", 0, None, "p1", "bowled"),
            ("p2", "b1", 2, "legbyes", "p1", "run out"),
            ("p2", "b1", 0, None, None, None),
        ],
        "batter string, bowler string, batter_runs int, extras_kind string, player_out string, wicket_kind string",
    )
    got = rows(cricket.batter_bowler_matchups(deliveries))
    assert same_rows(got, [("p1", "b1", 5, 3, 0), ("p1", "b2", 0, 1, 1), ("p2", "b1", 2, 2, 0)])


def test_phase_run_rates_keeps_unknown_overs(spark):
    md = spark.createDataFrame(
        [
            (2020, "A", 1, 4, None),
            (2020, "A", 6, 2, None),
            (2020, "A", 7, 1, "wides"),
            (2020, "A", 15, 3, None),
            (2020, "A", 16, 6, None),
            (2020, "A", 20, None, None),
            (2020, "A", None, 1, None),
            (2020, "A", 21, 1, None),
        ],
        "season int, batting_team string, over_no int, total_runs int, extras_kind string",
    )
    got = rows(cricket.phase_run_rates(md))
    assert same_rows(
        got,
        [
            (2020, "A", "powerplay", 6, 2, 18.0),
            (2020, "A", "middle", 4, 1, 24.0),
            (2020, "A", "death", 6, 2, 18.0),
            (2020, "A", None, 2, 2, 6.0),
        ],
    )


def test_head_to_head_pairs_either_order(spark):
    matches = spark.createDataFrame(
        [("A", "B", "A"), ("B", "A", "B"), ("B", "A", "A"), ("A", "B", None), ("C", "A", "C"), ("A", "C", "Z")],
        "team1 string, team2 string, winner string",
    )
    got = rows(cricket.head_to_head(matches))
    assert same_rows(got, [("A", "B", 4, 2, 1, 1), ("A", "C", 2, 0, 1, 1)])


@pytest.mark.parametrize(
    "name",
    [
        "team1_win_scores", "late_over_scorers", "batter_season_summary", "top_batters_per_season",
        "top_award_winners", "top_wicket_takers", "dismissal_kinds_by_season", "bowler_economy",
        "economy_leaders", "bowler_season_summary", "phase_run_rates", "approx_distinct_batters",
        "boundary_counts", "extras_conceded", "bowler_dot_ball_share",
    ],
)
def test_per_match_totals_equal_totals_over_the_join(spark, tables_root, name):
    root = f"{tables_root}/odd"
    deliveries = spark.read.parquet(f"{root}/deliveries.parquet")
    matches = spark.read.parquet(f"{root}/matches.parquet")
    fn = getattr(cricket, name)
    joined = fn(cricket.enriched_deliveries(deliveries, matches))
    split = fn(cricket.League(deliveries, matches))
    assert split.schema == joined.schema
    assert same_rows(rows(split), rows(joined))


def test_boundary_counts(spark):
    md = spark.createDataFrame(
        [(2020, "p1", 4), (2020, "p1", 6), (2020, "p1", 1), (2020, "p1", 4), (2020, "p2", 0), (2021, "p1", 6)],
        "season int, batter string, batter_runs int",
    )
    got = rows(cricket.boundary_counts(md))
    assert same_rows(got, [(2020, "p1", 2, 1, 15, 93.33), (2020, "p2", 0, 0, 0, None), (2021, "p1", 0, 1, 6, 100.0)])


def test_innings_progression_leaves_unknown_overs_out_of_totals(spark):
    deliveries = spark.createDataFrame(
        [
            (1, 1, "A", 1, 4, "NA"), (1, 1, "A", 1, 1, "p1"), (1, 1, "A", 2, 6, "NA"),
            (1, 1, "A", None, 3, "p2"), (1, 1, "A", 3, None, "NA"), (1, 2, "B", 1, 2, "NA"),
        ],
        "match_id long, inning int, batting_team string, over_no int, total_runs int, player_out string",
    )
    got = rows(cricket.innings_progression(deliveries))
    assert same_rows(
        got,
        [
            (1, 1, "A", 1, 5, 1, 5, 1),
            (1, 1, "A", 2, 6, 0, 11, 1),
            (1, 1, "A", 3, None, 0, 11, 1),
            (1, 1, "A", None, 3, 1, None, None),
            (1, 2, "B", 1, 2, 0, 2, 0),
        ],
    )
