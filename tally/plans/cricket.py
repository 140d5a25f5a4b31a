"""Ball-by-ball cricket analyses.

Two tables: ``deliveries`` (one row per ball, the large fact table) and
``matches`` (one row per match).  Most analyses start from their inner join
on ``match_id`` (:func:`enriched_deliveries`), so a match without deliveries
is invisible and a repeated delivery row counts again.  Filters on match
columns (season, decisions) are pushed by Catalyst below the join into the
matches scan, and the join strategy is left to Spark: the matches side is
broadcast when its measured size is under the broadcast threshold and
shuffled otherwise.  Aggregations run map-side first, so a batter who faces
a large share of all balls does not skew any shuffle.

The per-season analyses take either that joined table or a :class:`League`
of the two tables.  Given a ``League`` they total the deliveries per match
and key before joining, which keeps the join small when the matches table
is too large to broadcast.

Each analysis is a function of DataFrames; the ``*_job`` functions read the
tables from a folder and run it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions import round_ratio
from tally.operators.graph import pagerank
from tally.operators.ranking import first_per_key, max_per_group, top_dense_ranks
from tally.operators.ratings import elo_ratings, independent_groups
from tally.operators.streaks import longest_streaks
from tally.sources import read_table, work_root


# ---------------------------------------------------------------- joins


def enriched_deliveries(
    deliveries: DataFrame, matches: DataFrame, drop: Sequence[str] = ()
) -> DataFrame:
    """Each delivery with its match's columns (inner join, ``match_id`` once).

    Columns named in ``drop`` are removed; absent names are ignored.
    """
    return deliveries.join(matches, "match_id", "inner").drop(*drop)


def matches_with_deliveries(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Matches that have at least one delivery row (a semi join).

    The delivery side is reduced to distinct match ids by a partial
    aggregate before it is joined, so only one id per match and partition
    is shuffled, never whole delivery rows.
    """
    present = deliveries.select("match_id").distinct()
    return matches.join(present, "match_id", "left_semi")


def match_losers(md: DataFrame) -> DataFrame:
    """Joined deliveries with ``loser`` in place of ``team1`` and ``team2``.

    ``loser`` is team1 when ``team1 <> winner`` is true, otherwise team2: a
    NULL winner gives team2 and a winner that is neither team gives team1.
    """
    loser = F.when(F.col("team1") != F.col("winner"), F.col("team1")).otherwise(F.col("team2"))
    return md.withColumn("loser", loser).drop("team1", "team2")


@dataclass(frozen=True)
class League:
    """The two cricket tables, unjoined.

    The per-season analyses accept either the joined deliveries or a
    ``League``.  Given a ``League`` they aggregate the deliveries per match
    and key next to the scan, then join the much smaller result to the
    matches: when the matches table is too large to broadcast, the join
    shuffles one row per match and key instead of one row per ball.
    """

    deliveries: DataFrame
    matches: DataFrame


Source = DataFrame | League


def _totals(
    source: Source,
    match_keys: Sequence[str],
    ball_keys: Sequence[str | Column],
    sums: Mapping[str, Column],
    balls: Column | None = None,
    games: Column | None = None,
) -> DataFrame:
    """Additive totals of deliveries per match columns and delivery keys.

    ``sums`` maps output names to sums or counts over deliveries; ``balls``
    filters deliveries and ``games`` filters matches.  Output: the match
    keys, the delivery keys (named), then the totals.  Totals equal those
    of one aggregate over the inner join, since each is a sum of per-match
    sums.
    """
    keys = [F.col(k) if isinstance(k, str) else k for k in ball_keys]
    if isinstance(source, DataFrame):
        rows = source
        for cond in (balls, games):
            if cond is not None:
                rows = rows.filter(cond)
        return rows.groupBy(*match_keys, *keys).agg(*[agg.alias(n) for n, agg in sums.items()])
    deliveries = source.deliveries if balls is None else source.deliveries.filter(balls)
    matches = source.matches if games is None else source.matches.filter(games)
    per_match = deliveries.groupBy("match_id", *keys).agg(*[agg.alias(n) for n, agg in sums.items()])
    key_names = per_match.columns[1 : 1 + len(keys)]
    wanted = ["match_id"] + [k for k in match_keys if k != "match_id"]
    joined = per_match.join(matches.select(*wanted), "match_id")
    # A sum of counts is never NULL; say so, as a count over the join would.
    never_null = {f.name for f in per_match.schema.fields if not f.nullable}
    merged = [
        (F.coalesce(F.sum(n), F.lit(0).cast("long")) if n in never_null else F.sum(n)).alias(n)
        for n in sums
    ]
    return joined.groupBy(*match_keys, *key_names).agg(*merged)


def _map_balls(source: Source, fn) -> Source:
    # Apply a row-wise change to the deliveries, joined or not.
    if isinstance(source, League):
        return League(fn(source.deliveries), source.matches)
    return fn(source)


def _runs_type(source: Source) -> str:
    # The type of batter_runs, so NULL credits line up with real ones.
    df = source.deliveries if isinstance(source, League) else source
    return df.schema["batter_runs"].dataType.simpleString()


# ---------------------------------------------------------------- scores


def team1_win_scores(md: Source) -> DataFrame:
    """Per season, first-listed team and batter: runs in matches team1 won.

    ``score`` sums ``total_runs`` (extras included), not the batter's own
    runs, and nothing filters on the batting side, so batters of both
    sides appear under the winning team1.  Highest score first.
    """
    won = F.col("team1") == F.col("winner")
    scores = _totals(md, ["season", "team1"], ["batter"], {"score": F.sum("total_runs")}, games=won)
    return scores.orderBy(F.desc("score"))


def late_over_scorers(md: Source, season: int = 2016, after_over: int = 14) -> DataFrame:
    """Batters' own runs in overs after ``after_over`` of ``season``, highest first."""
    runs = _totals(
        md, [], ["batter"], {"runs": F.sum("batter_runs")},
        balls=F.col("over_no") > after_over, games=F.col("season") == season,
    )
    return runs.orderBy(F.desc("runs"))


def batter_season_summary(md: Source) -> DataFrame:
    """Per season and batter: runs, balls faced, dismissals and strike rate.

    ``balls`` counts rows that are not wides; ``outs`` counts the season's
    rows whose ``player_out`` is the batter, as striker or non-striker;
    ``strike_rate`` is 100 * runs / balls, two places half to even.
    """
    # One pass: each ball credits its striker with the runs and the ball
    # faced, and its dismissed player (striker or not) with the dismissal.
    not_wide = F.coalesce(F.col("extras_kind") != "wides", F.lit(True))
    striker = F.struct(
        F.col("batter").alias("player"),
        F.col("batter_runs").alias("runs"),
        F.lit(True).alias("faced"),
        not_wide.alias("ball"),
        F.coalesce(F.col("player_out") == F.col("batter"), F.lit(False)).alias("out"),
    )
    other = F.when(
        F.col("player_out").isNotNull() & ~F.col("player_out").isin("NA", F.col("batter")),
        F.struct(
            F.col("player_out").alias("player"),
            F.lit(None).cast(_runs_type(md)).alias("runs"),
            F.lit(False).alias("faced"),
            F.lit(False).alias("ball"),
            F.lit(True).alias("out"),
        ),
    )
    credits = F.explode(F.filter(F.array(striker, other), lambda c: c.isNotNull())).alias("_c")
    totals = _totals(
        _map_balls(md, lambda balls: balls.select("*", credits)),
        ["season"],
        [F.col("_c.player").alias("batter")],
        {
            "runs": F.sum("_c.runs"),
            "balls": F.count_if(F.col("_c.ball")),
            "outs": F.count_if(F.col("_c.out")),
            "_faced": F.count_if(F.col("_c.faced")),
        },
    )
    # Only players who faced a ball that season have a row.
    return totals.filter(F.col("_faced") > 0).select(
        "season",
        "batter",
        "runs",
        "balls",
        "outs",
        round_ratio("runs", "balls", scale=100).alias("strike_rate"),
    )


def top_batters_per_season(md: Source, ranks: int = 3) -> DataFrame:
    """Per season, the batters holding the ``ranks`` highest distinct run totals."""
    runs = _totals(md, ["season"], ["batter"], {"runs": F.sum("batter_runs")})
    return top_dense_ranks(runs, ["season"], [F.desc("runs")], ranks, rank_col="rank").select(
        "season", "batter", "runs", "rank"
    )


# ---------------------------------------------------------------- awards


def top_award_winners(md: Source) -> DataFrame:
    """Per season, the player of the match with the most joined delivery rows.

    This counts deliveries in the matches a player was named in, not
    awards.  A NULL player is a group.  Ties are all kept; ``rank`` is 1.
    """
    counts = _totals(md, ["season", "mom"], [], {"count": F.count("*")})
    return max_per_group(counts, ["season"], "count").withColumn("rank", F.lit(1))


def top_award_winners_per_match(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per season, the player of the match in the most distinct matches with deliveries."""
    counts = matches_with_deliveries(matches, deliveries).groupBy("season", "mom").count()
    return max_per_group(counts, ["season"], "count").withColumn("rank", F.lit(1))


def season_champions(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per season, the winner of its final with the lowest match id -> winner, season.

    Only finals with at least one delivery row count.
    """
    finals = matches.filter(F.col("is_final") == 1)
    return first_per_key(matches_with_deliveries(finals, deliveries), ["season"], "match_id", "winner")


# ---------------------------------------------------------------- bowling


def _wicket() -> Column:
    # A wicket row names a dismissed player; 'NA' and NULL mean none.
    return F.col("player_out") != "NA"


def top_wicket_takers(md: Source) -> DataFrame:
    """Per season, the bowlers with the most dismissals, ties kept.

    Every dismissal kind, run outs too, is credited to the bowler.
    """
    counts = _totals(md, ["season"], ["bowler"], {"wickets": F.count("*")}, balls=_wicket())
    return max_per_group(counts, ["season"], "wickets")


def dismissal_kinds_by_season(md: Source) -> DataFrame:
    """Per season and dismissal kind: count and share of the season's dismissals."""
    kinds = _totals(md, ["season"], ["wicket_kind"], {"dismissals": F.count("*")}, balls=_wicket())
    season_total = F.sum("dismissals").over(Window.partitionBy("season"))
    return kinds.withColumn("share_pct", round_ratio(F.col("dismissals"), season_total, scale=100))


def _over_groups(md: Source, season: int, per_match: bool) -> DataFrame:
    match_keys = ["city"] + (["match_id"] if per_match else [])
    return _totals(
        md, match_keys, ["bowler", "over_no"], {"_runs": F.sum("total_runs")},
        games=F.col("season") == season,
    )


def bowler_economy(md: Source, season: int = 2015) -> DataFrame:
    """Per city and bowler in ``season``: distinct overs, runs and runs per over.

    Over numbers are pooled across matches, so over 3 of two matches is one
    over while both matches' runs add, and a NULL over adds runs but no
    over.  One row per (city, bowler, over number), each carrying its city
    and bowler's values; the over number itself is not output.
    """
    overs = _over_groups(md, season, per_match=False)
    w = Window.partitionBy("city", "bowler")
    return overs.select(
        "city",
        "bowler",
        F.count("over_no").over(w).alias("overs_bowled"),
        F.sum("_runs").over(w).alias("runs_conceded"),
    ).withColumn("economy_rate", round_ratio("runs_conceded", "overs_bowled"))


def economy_leaders(
    md: Source, season: int = 2015, min_overs: int = 4, per_match: bool = False
) -> DataFrame:
    """Bowlers with at least ``min_overs`` over numbers in ``season``, lowest rate first.

    One row per city and bowler.  By default an over number counts once per
    city and bowler however many matches it was bowled in; with
    ``per_match`` each (match, over) pair counts.
    """
    overs = _over_groups(md, season, per_match)
    per_bowler = overs.groupBy("city", "bowler").agg(
        F.count("over_no").alias("overs_bowled"),
        F.sum("_runs").alias("runs_conceded"),
    )
    return (
        per_bowler.filter(F.col("overs_bowled") >= min_overs)
        .withColumn("economy_rate", round_ratio("runs_conceded", "overs_bowled"))
        .orderBy("economy_rate")
    )


# Dismissal kinds that the laws of cricket credit to the bowler.
BOWLER_WICKET_KINDS = ("bowled", "caught", "caught and bowled", "lbw", "stumped", "hit wicket")

# Extras that are charged to the bowler and do not count as a legal ball.
BOWLER_EXTRAS = ("wides", "noballs")


def _is_legal_ball() -> Column:
    return F.coalesce(~F.col("extras_kind").isin(*BOWLER_EXTRAS), F.lit(True))


def bowler_season_summary(md: Source) -> DataFrame:
    """Per season and bowler: legal balls, runs conceded, wickets and economy.

    A legal ball is any delivery that is not a wide or a no-ball.  Runs
    conceded are the batters' runs plus wide and no-ball extras (byes and
    leg byes are not charged to the bowler).  Wickets count dismissals of a
    kind credited to the bowler, so run outs are left out.  ``economy`` is
    runs per six legal balls, two places half to even, which counts every
    match's overs separately.  One aggregate, combined map-side.
    """
    charged = F.when(F.col("extras_kind").isin(*BOWLER_EXTRAS), F.col("extra_runs")).otherwise(F.lit(0))
    wicket = (F.col("player_out") != "NA") & F.col("wicket_kind").isin(*BOWLER_WICKET_KINDS)
    totals = _totals(
        md, ["season"], ["bowler"],
        {
            "legal_balls": F.count_if(_is_legal_ball()),
            "runs_conceded": (F.sum("batter_runs") + F.sum(charged)).cast("long"),
            "wickets": F.count_if(wicket),
        },
    )
    return totals.withColumn("economy", round_ratio("runs_conceded", "legal_balls", scale=6))


def batting_partnerships(deliveries: DataFrame) -> DataFrame:
    """Per match innings, runs added by each pair of batters while together.

    The pair is unordered (``batter_a`` sorts before ``batter_b``), so balls
    faced by either partner count.  ``runs`` sums total runs, extras
    included; ``legal_balls`` leaves out wides and no-balls.  The match and
    innings are part of the key, so one batter who faces a large share of
    all balls still spreads over many groups.
    """
    a = F.least("batter", "non_striker")
    b = F.greatest("batter", "non_striker")
    return deliveries.groupBy(
        "match_id", "inning", "batting_team", a.alias("batter_a"), b.alias("batter_b")
    ).agg(
        F.sum("total_runs").alias("runs"),
        F.count_if(_is_legal_ball()).alias("legal_balls"),
    )


# ---------------------------------------------------------------- matches


def toss_field_wins(matches: DataFrame, deliveries: DataFrame, after: int = 2014) -> DataFrame:
    """Matches after season ``after`` whose toss winner chose to field and won.

    Comparisons are exact ('Field' fails); only matches with deliveries count.
    """
    chosen = matches.filter(
        (F.col("season") > after)
        & (F.col("toss_decision") == "field")
        & (F.col("toss_winner") == F.col("winner"))
    )
    return matches_with_deliveries(chosen, deliveries)


def chasing_wins_by_city(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per city, matches won by the side batting second according to the toss.

    A fielding toss winner who won, or a batting toss winner who lost.  A
    NULL winner never counts; a NULL city is a group.  Highest count first.
    """
    toss_won = F.col("toss_winner") == F.col("winner")
    chased = matches.filter(
        ((F.col("toss_decision") == "field") & toss_won)
        | ((F.col("toss_decision") == "bat") & (F.col("toss_winner") != F.col("winner")))
    )
    return (
        matches_with_deliveries(chased, deliveries)
        .groupBy("city")
        .agg(F.count("*").alias("win_count"))
        .orderBy(F.desc("win_count"))
    )


def _team_matches(matches: DataFrame) -> DataFrame:
    # One row per match and participating team (a team listed twice counts once).
    teams = F.array_distinct(F.array("team1", "team2"))
    return matches.select("*", F.explode(teams).alias("team"))


def team_season_win_share(matches: DataFrame) -> DataFrame:
    """Per season and team: matches played, matches won and percent won."""
    return (
        _team_matches(matches)
        .groupBy("season", "team")
        .agg(
            F.count("*").alias("played"),
            F.count_if(F.col("winner") == F.col("team")).alias("won"),
        )
        .withColumn("win_pct", round_ratio("won", "played", scale=100))
    )


def toss_decision_outcomes(matches: DataFrame) -> DataFrame:
    """Per toss decision as stored, how often the toss winner won the match."""
    return (
        matches.filter(F.col("winner").isNotNull())
        .groupBy("toss_decision")
        .agg(
            F.count("*").alias("matches"),
            F.count_if(F.col("toss_winner") == F.col("winner")).alias("toss_winner_won"),
        )
        .withColumn("pct", round_ratio("toss_winner_won", "matches", scale=100))
    )


def venue_toss_advantage(matches: DataFrame) -> DataFrame:
    """Per venue, how often the toss winner won the decided matches played there.

    Ties and no results (a NULL winner) are left out; ``decided`` is the
    number of matches behind each share, so small samples can be read as
    such.  Highest share first, then most matches.
    """
    return (
        matches.filter(F.col("winner").isNotNull())
        .groupBy("venue")
        .agg(
            F.count("*").alias("decided"),
            F.count_if(F.col("toss_winner") == F.col("winner")).alias("toss_winner_won"),
        )
        .withColumn("toss_win_pct", round_ratio("toss_winner_won", "decided", scale=100))
        .orderBy(F.desc("toss_win_pct"), F.desc("decided"), "venue")
    )


def batter_bowler_matchups(deliveries: DataFrame) -> DataFrame:
    """Per batter and bowler over all matches: runs, balls faced and dismissals.

    ``balls`` counts deliveries that are not wides; ``dismissals`` counts
    the batter's dismissals of a kind credited to the bowler (so not run
    outs).  One partial aggregate: a batter who faces a large share of all
    balls is combined map-side before the shuffle, and their rows spread
    over one group per bowler.
    """
    dismissed = (F.col("player_out") == F.col("batter")) & F.col("wicket_kind").isin(*BOWLER_WICKET_KINDS)
    return deliveries.groupBy("batter", "bowler").agg(
        F.sum("batter_runs").alias("runs"),
        F.count_if(F.coalesce(F.col("extras_kind") != "wides", F.lit(True))).alias("balls"),
        F.count_if(dismissed).alias("dismissals"),
    )


# Phases of a twenty-over innings: first and last over of each.
PHASES = (("powerplay", 1, 6), ("middle", 7, 15), ("death", 16, 20))


def phase_run_rates(md: Source) -> DataFrame:
    """Per season, batting side and innings phase: runs, legal balls and runs per over.

    Phases are overs 1-6 (powerplay), 7-15 (middle) and 16-20 (death); a
    delivery with a NULL or other over number has a NULL phase and is still
    counted.  ``run_rate`` is total runs per six legal balls, two places
    half to even.
    """
    phase = F.lit(None).cast("string")
    for name, first, last in reversed(PHASES):
        phase = F.when(F.col("over_no").between(first, last), F.lit(name)).otherwise(phase)
    totals = _totals(
        md, ["season"], ["batting_team", phase.alias("phase")],
        {"runs": F.sum("total_runs"), "legal_balls": F.count_if(_is_legal_ball())},
    )
    return totals.withColumn("run_rate", round_ratio("runs", "legal_balls", scale=6))


def boundary_counts(md: Source) -> DataFrame:
    """Per season and batter: fours, sixes, runs and the percent of runs from boundaries.

    A four or six is a delivery on which the batter scored exactly 4 or 6.
    ``boundary_pct`` is 100 * (4 * fours + 6 * sixes) / runs, two places
    half to even, NULL when the batter scored no runs.
    """
    totals = _totals(
        md, ["season"], ["batter"],
        {
            "fours": F.count_if(F.col("batter_runs") == 4),
            "sixes": F.count_if(F.col("batter_runs") == 6),
            "runs": F.sum("batter_runs"),
        },
    )
    from_boundaries = 4 * F.col("fours") + 6 * F.col("sixes")
    return totals.withColumn("boundary_pct", round_ratio(from_boundaries, F.col("runs"), scale=100))


def extras_conceded(md: Source) -> DataFrame:
    """Per season, bowling side and kind of extra: deliveries and extra runs given away."""
    return _totals(
        md, ["season"], ["bowling_team", "extras_kind"],
        {"deliveries": F.count("*"), "extra_runs": F.sum("extra_runs")},
        balls=F.col("extras_kind").isNotNull(),
    )


def bowler_dot_ball_share(md: Source) -> DataFrame:
    """Per season and bowler: legal balls, dot balls and the percent of legal balls that were dots.

    A dot ball is a legal ball with no run off the bat and no extra run.
    ``dot_pct`` is two places half to even.
    """
    dot = _is_legal_ball() & (F.col("batter_runs") == 0) & (F.col("extra_runs") == 0)
    totals = _totals(
        md, ["season"], ["bowler"],
        {"legal_balls": F.count_if(_is_legal_ball()), "dot_balls": F.count_if(dot)},
    )
    return totals.withColumn("dot_pct", round_ratio("dot_balls", "legal_balls", scale=100))


def innings_progression(deliveries: DataFrame) -> DataFrame:
    """Per match innings and over: the over's runs and wickets, and the totals so far.

    ``cum_runs`` and ``cum_wickets`` add up the innings' overs through this
    one, in over order.  Balls whose over number is NULL form an over row of
    their own with NULL running totals (it has no place in the order), and
    are not added into the other overs' totals.  Each innings has at most
    one row per over, so the running window is small whatever the data size.
    """
    overs = deliveries.groupBy("match_id", "inning", "batting_team", "over_no").agg(
        F.sum("total_runs").alias("over_runs"),
        F.count_if(F.col("player_out") != "NA").alias("over_wickets"),
    )
    known = F.col("over_no").isNotNull()
    so_far = (
        Window.partitionBy("match_id", "inning", "batting_team")
        .orderBy("over_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return overs.select(
        "match_id",
        "inning",
        "batting_team",
        "over_no",
        "over_runs",
        "over_wickets",
        F.when(known, F.sum(F.when(known, F.col("over_runs"))).over(so_far)).alias("cum_runs"),
        F.when(known, F.sum(F.when(known, F.col("over_wickets"))).over(so_far)).alias("cum_wickets"),
    )


# League points: a win, and a tie or a match without a result.
WIN_POINTS = 2
SHARED_POINTS = 1
# Balls of a full twenty-over innings, charged to a side bowled out early.
FULL_INNINGS_BALLS = 120


def _innings_rates(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    # Per league, season and team: runs and balls for and against, over
    # innings of matches with a result.  Deliveries are first reduced to one
    # row per innings (a partial aggregate), then joined to the matches.
    innings = deliveries.groupBy("match_id", "batting_team", "bowling_team", "inning").agg(
        F.sum(F.coalesce(F.col("total_runs"), F.lit(0))).alias("runs"),
        F.count_if(_is_legal_ball()).alias("balls"),
        F.count_if(F.col("player_out") != "NA").alias("wickets"),
    )
    charged = F.when(
        F.col("wickets") >= 10, F.greatest(F.col("balls"), F.lit(FULL_INNINGS_BALLS))
    ).otherwise(F.col("balls"))
    played = matches.filter(F.col("result") != "no result").select("match_id", "league", "season")
    sides = innings.join(played, "match_id").select(
        "league",
        "season",
        F.explode(
            F.array(
                F.struct(
                    F.col("batting_team").alias("team"),
                    F.col("runs").alias("rf"),
                    charged.alias("bf"),
                    F.lit(0).cast("long").alias("ra"),
                    F.lit(0).cast("long").alias("bb"),
                ),
                F.struct(
                    F.col("bowling_team").alias("team"),
                    F.lit(0).cast("long").alias("rf"),
                    F.lit(0).cast("long").alias("bf"),
                    F.col("runs").alias("ra"),
                    charged.alias("bb"),
                ),
            )
        ).alias("s"),
    )
    totals = sides.groupBy("league", "season", F.col("s.team").alias("team")).agg(
        *[F.sum(f"s.{c}").alias(c) for c in ("rf", "bf", "ra", "bb")]
    )
    # 6 * (rf / bf - ra / bb) as one integer ratio, rounded exactly.
    # Products of two totals outgrow 64 bits, so they are decimals.
    rf, bf, ra, bb = (F.col(c).cast("decimal(18,0)") for c in ("rf", "bf", "ra", "bb"))
    num = F.lit(6).cast("decimal(1,0)") * (rf * bb - ra * bf)
    return totals.select("league", "season", "team", round_ratio(num, bf * bb, places=3, wide=True).alias("net_run_rate"))


def season_points_table(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per league, season and team: results, points and net run rate.

    ``played`` counts the matches a team is listed in; ``won`` and ``lost``
    those with a winner; ``tied`` and ``no_result`` follow ``result``.
    ``points`` gives two for a win and one for a tie or no result.
    ``net_run_rate`` is runs scored per six legal balls faced minus runs
    conceded per six legal balls bowled, over matches with a result; a side
    bowled out (ten wickets) is charged a full innings of 120 balls.  Three
    places, half to even; NULL when a team has no balls on either side.
    Highest points first within each league and season, then net run rate.
    """
    standings = (
        _team_matches(matches)
        .groupBy("league", "season", "team")
        .agg(
            F.count("*").alias("played"),
            F.count_if(F.col("winner") == F.col("team")).alias("won"),
            F.count_if(F.col("winner") != F.col("team")).alias("lost"),
            F.count_if(F.col("result") == "tie").alias("tied"),
            F.count_if(F.col("result") == "no result").alias("no_result"),
        )
        .withColumn(
            "points",
            WIN_POINTS * F.col("won") + SHARED_POINTS * (F.col("tied") + F.col("no_result")),
        )
    )
    rates = _innings_rates(matches, deliveries)
    return standings.join(rates, ["league", "season", "team"], "left").orderBy(
        "league", "season", F.desc("points"), F.desc_nulls_last("net_run_rate"), "team"
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Per pair of teams that met: matches, wins of each side and undecided matches.

    ``team_a`` sorts before ``team_b``; ``undecided`` counts ties, no
    results and winners naming neither team.  Only pairs that played each
    other appear, one group per pair.
    """
    a = F.least("team1", "team2")
    b = F.greatest("team1", "team2")
    return (
        matches.select(a.alias("team_a"), b.alias("team_b"), "winner")
        .groupBy("team_a", "team_b")
        .agg(
            F.count("*").alias("matches"),
            F.count_if(F.col("winner") == F.col("team_a")).alias("team_a_wins"),
            F.count_if(F.col("winner") == F.col("team_b")).alias("team_b_wins"),
        )
        .withColumn("undecided", F.col("matches") - F.col("team_a_wins") - F.col("team_b_wins"))
    )


# A side of the label product is broadcast only when it has at most this many rows.
CROSS_BROADCAST_ROWS = 100_000


def _at_most(df: DataFrame, rows: int) -> bool:
    # Counts no further than one row past the bound.
    return df.limit(rows + 1).count() <= rows


def cross_labels(
    teams: DataFrame, matches: DataFrame, broadcast_rows: int = CROSS_BROADCAST_ROWS
) -> DataFrame:
    """Every team code followed by every distinct season played -> label.

    The product is what is asked for: its size is codes times seasons.
    Whichever side a bounded count shows to hold at most ``broadcast_rows``
    rows (seasons first) is broadcast, so the other side is never shuffled;
    when both are larger, Spark pairs partitions of the two sides instead.
    """
    codes = teams.select("team_code")
    seasons = matches.select("season").distinct()
    if _at_most(seasons, broadcast_rows):
        seasons = F.broadcast(seasons)
    elif _at_most(codes, broadcast_rows):
        codes = F.broadcast(codes)
    return codes.crossJoin(seasons).select(
        F.concat("team_code", F.col("season").cast("string")).alias("label")
    )


def winning_streaks(matches: DataFrame) -> DataFrame:
    """Per team, the longest run of consecutive wins in date order -> team, longest_streak, streak_end.

    A team's matches are those it is team1 or team2 in, ordered by date
    then match id; a loss, tie or no result ends a run.  ``streak_end`` is
    the last match of the earliest longest run (NULL when the team never
    won).
    """
    games = _team_matches(matches).withColumn("won", F.col("winner") == F.col("team"))
    return longest_streaks(games, "team", "match_date", "match_id", "won")


def team_elo_ratings(matches: DataFrame, start: float = 1500.0, k_factor: float = 32.0) -> DataFrame:
    """Each team's Elo rating after replaying decided and tied matches in date order.

    Replayed: result 'normal' with a winner equal to team1 or team2, and
    result 'tie'.  Teams start at ``start``; both ratings move by
    ``k_factor * (actual - expected)``.  Leagues are replayed in parallel
    when no team plays in two of them.  Teams without a rated match keep
    ``start`` with 0 matches.
    """
    decided = (F.col("result") == "normal") & (
        (F.col("winner") == F.col("team1")) | (F.col("winner") == F.col("team2"))
    )
    games = matches.filter(decided | (F.col("result") == "tie")).select(
        "league",
        "match_date",
        "match_id",
        F.col("team1").alias("team_a"),
        F.col("team2").alias("team_b"),
        F.when(F.col("result") == "tie", F.lit(0.5))
        .when(F.col("winner") == F.col("team1"), F.lit(1.0))
        .otherwise(F.lit(0.0))
        .alias("score_a"),
    )
    ratings = elo_ratings(independent_groups(games, "league"), "_group", ["match_date", "match_id"], start, k_factor)
    teams = _team_matches(matches).select("team").distinct()
    return teams.join(ratings, "team", "left").select(
        "team",
        F.coalesce(F.col("rating"), F.lit(float(start))).alias("rating"),
        F.coalesce(F.col("matches"), F.lit(0)).cast("long").alias("matches"),
    )


def team_pagerank(matches: DataFrame, damping: float = 0.85) -> DataFrame:
    """Teams ranked by PageRank where each loss links the loser to the winner -> team, score.

    Nodes are the teams named in team1 or team2; a match whose winner is
    one of its teams adds weight 1 to the edge from the other team.
    """
    work_root(matches.sparkSession)
    decided = matches.filter((F.col("winner") == F.col("team1")) | (F.col("winner") == F.col("team2")))
    edges = decided.select(
        F.when(F.col("winner") == F.col("team1"), F.col("team2")).otherwise(F.col("team1")).alias("src"),
        F.col("winner").alias("dst"),
        F.lit(1).alias("weight"),
    )
    nodes = _team_matches(matches).select(F.col("team").alias("node"))
    scores = pagerank(nodes, edges, damping=damping)
    return scores.select(F.col("node").alias("team"), "score")


def approx_distinct_batters(md: Source, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct batters per season (HyperLogLog++, relative error ``rsd``).

    Given a ``League``, each match's distinct batters are formed before the
    join, so the join carries about a dozen rows per match instead of every
    ball; the sketch ignores repeated values, so the estimate is the same.
    """
    if isinstance(md, League):
        pairs = md.deliveries.select("match_id", "batter").distinct()
        md = pairs.join(md.matches.select("match_id", "season"), "match_id")
    return md.groupBy("season").agg(F.approx_count_distinct("batter", rsd).alias("batters_est"))


# ---------------------------------------------------------------- jobs


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "deliveries"), read_table(spark, root, "matches")


def _joined(spark: SparkSession, root: str) -> DataFrame:
    deliveries, matches = _tables(spark, root)
    return enriched_deliveries(deliveries, matches)


def _league(spark: SparkSession, root: str) -> League:
    deliveries, matches = _tables(spark, root)
    return League(deliveries, matches)


def enriched_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    return _joined(spark, root)


def match_losers_job(spark: SparkSession, root: str) -> DataFrame:
    return match_losers(_joined(spark, root))


def team1_win_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return team1_win_scores(_league(spark, root))


def late_over_scorers_job(spark: SparkSession, root: str) -> DataFrame:
    return late_over_scorers(_league(spark, root))


def batter_season_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return batter_season_summary(_league(spark, root))


def top_batters_per_season_job(spark: SparkSession, root: str) -> DataFrame:
    return top_batters_per_season(_league(spark, root))


def top_award_winners_job(spark: SparkSession, root: str) -> DataFrame:
    return top_award_winners(_league(spark, root))


def top_award_winners_per_match_job(spark: SparkSession, root: str) -> DataFrame:
    deliveries, matches = _tables(spark, root)
    return top_award_winners_per_match(matches, deliveries)


def season_champions_job(spark: SparkSession, root: str) -> DataFrame:
    deliveries, matches = _tables(spark, root)
    return season_champions(matches, deliveries)


def top_wicket_takers_job(spark: SparkSession, root: str) -> DataFrame:
    return top_wicket_takers(_league(spark, root))


def dismissal_kinds_by_season_job(spark: SparkSession, root: str) -> DataFrame:
    return dismissal_kinds_by_season(_league(spark, root))


def bowler_economy_job(spark: SparkSession, root: str) -> DataFrame:
    return bowler_economy(_league(spark, root))


def economy_leaders_job(spark: SparkSession, root: str) -> DataFrame:
    return economy_leaders(_league(spark, root))


def economy_leaders_per_match_job(spark: SparkSession, root: str) -> DataFrame:
    return economy_leaders(_league(spark, root), per_match=True)


def toss_field_wins_job(spark: SparkSession, root: str) -> DataFrame:
    deliveries, matches = _tables(spark, root)
    return toss_field_wins(matches, deliveries)


def chasing_wins_by_city_job(spark: SparkSession, root: str) -> DataFrame:
    deliveries, matches = _tables(spark, root)
    return chasing_wins_by_city(matches, deliveries)


def team_season_win_share_job(spark: SparkSession, root: str) -> DataFrame:
    return team_season_win_share(read_table(spark, root, "matches"))


def toss_decision_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    return toss_decision_outcomes(read_table(spark, root, "matches"))


def cross_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return cross_labels(read_table(spark, root, "teams"), read_table(spark, root, "matches"))


def winning_streaks_job(spark: SparkSession, root: str) -> DataFrame:
    return winning_streaks(read_table(spark, root, "matches"))


def team_elo_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    return team_elo_ratings(read_table(spark, root, "matches"))


def team_pagerank_job(spark: SparkSession, root: str) -> DataFrame:
    return team_pagerank(read_table(spark, root, "matches"))


def approx_distinct_batters_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_batters(_league(spark, root))


def bowler_season_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return bowler_season_summary(_league(spark, root))


def batting_partnerships_job(spark: SparkSession, root: str) -> DataFrame:
    return batting_partnerships(read_table(spark, root, "deliveries"))


def venue_toss_advantage_job(spark: SparkSession, root: str) -> DataFrame:
    return venue_toss_advantage(read_table(spark, root, "matches"))


def season_points_table_job(spark: SparkSession, root: str) -> DataFrame:
    deliveries, matches = _tables(spark, root)
    return season_points_table(matches, deliveries)


def batter_bowler_matchups_job(spark: SparkSession, root: str) -> DataFrame:
    return batter_bowler_matchups(read_table(spark, root, "deliveries"))


def phase_run_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return phase_run_rates(_league(spark, root))


def head_to_head_job(spark: SparkSession, root: str) -> DataFrame:
    return head_to_head(read_table(spark, root, "matches"))


def boundary_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return boundary_counts(_league(spark, root))


def extras_conceded_job(spark: SparkSession, root: str) -> DataFrame:
    return extras_conceded(_league(spark, root))


def bowler_dot_ball_share_job(spark: SparkSession, root: str) -> DataFrame:
    return bowler_dot_ball_share(_league(spark, root))


def innings_progression_job(spark: SparkSession, root: str) -> DataFrame:
    return innings_progression(read_table(spark, root, "deliveries"))
