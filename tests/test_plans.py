"""Physical plan checks: pushdown, pruning, single scans, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tally.plans import bank, cricket, text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def root(tables_root):
    return f"{tables_root}/sf0.01"


JVM_ONLY = [
    cricket.economy_leaders_job,
    cricket.bowler_economy_job,
    cricket.top_wicket_takers_job,
    cricket.winning_streaks_job,
    cricket.batter_season_summary_job,
    bank.top_balances_job,
    bank.credit_share_job,
    text.word_count_job,
    text.top_words_per_doc_job,
    text.column_profile_job,
]


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda j: j.__name__)
def test_no_python_evaluation_and_no_global_window(spark, root, job):
    p = plan(job(spark, root))
    assert not any(node in p for node in PYTHON_NODES)
    # A window without a partition key would run in a single task.
    assert not re.search(r"Window \[.*\], \[\], ", p)


def test_season_filter_reaches_the_match_scan_and_columns_are_pruned(spark, root):
    p = plan(cricket.economy_leaders_job(spark, root))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(season,2015\)", p)
    deliveries_schema = re.search(r"ReadSchema: (struct<match_id:bigint,over_no[^\n]*)", p).group(1)
    assert deliveries_schema == "struct<match_id:bigint,over_no:int,bowler:string,total_runs:int>"


def test_small_match_table_is_broadcast(spark, root):
    assert "BroadcastHashJoin" in plan(cricket.enriched_deliveries_job(spark, root))


@pytest.mark.parametrize(
    "job", [bank.credit_share_job, bank.housing_share_by_job_job, bank.client_field_profile_job, text.column_profile_job],
    ids=lambda j: j.__name__,
)
def test_one_scan(spark, root, job):
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan(job(spark, root)), re.M)) == 1


def test_rank_limit_applies_before_the_shuffle(spark, root):
    p = plan(bank.top_balances_job(spark, root))
    assert "WindowGroupLimit" in p


# Columns only the deliveries table has: a shuffle reading them straight
# from a scan moves every ball.
DELIVERY_ONLY = ("batter", "bowler", "player_out", "over_no", "extras_kind", "batting_team")
STOPS = ("HashAggregate", "Exchange", "Join", "FileScan")


def shuffles_raw_deliveries(df) -> bool:
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    for i, line in enumerate(lines):
        if "Exchange" not in line:
            continue
        for below in lines[i + 1 :]:
            stop = next((s for s in STOPS if s in below), None)
            if stop is None:
                continue
            if stop == "FileScan":
                columns = below[below.index("[") : below.index("]")]
                if any(re.search(rf"\b{c}#", columns) for c in DELIVERY_ONLY):
                    return True
            break
    return False


@pytest.fixture
def no_broadcast(spark):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    saved = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for k, v in saved.items():
        spark.conf.set(k, v)


PER_MATCH_TOTALS = [
    cricket.team1_win_scores_job,
    cricket.late_over_scorers_job,
    cricket.batter_season_summary_job,
    cricket.top_batters_per_season_job,
    cricket.top_award_winners_job,
    cricket.top_wicket_takers_job,
    cricket.dismissal_kinds_by_season_job,
    cricket.bowler_economy_job,
    cricket.economy_leaders_job,
    cricket.bowler_season_summary_job,
    cricket.phase_run_rates_job,
    cricket.approx_distinct_batters_job,
    cricket.boundary_counts_job,
    cricket.extras_conceded_job,
    cricket.bowler_dot_ball_share_job,
]


@pytest.mark.parametrize("job", PER_MATCH_TOTALS, ids=lambda j: j.__name__)
def test_unbroadcast_join_shuffles_per_match_totals_not_balls(spark, root, no_broadcast, job):
    assert not shuffles_raw_deliveries(job(spark, root))


def test_the_joined_table_form_does_shuffle_balls(spark, root, no_broadcast):
    deliveries = spark.read.parquet(f"{root}/deliveries.parquet")
    matches = spark.read.parquet(f"{root}/matches.parquet")
    assert shuffles_raw_deliveries(cricket.top_wicket_takers(cricket.enriched_deliveries(deliveries, matches)))
