"""Approximate, iterative and learned queries, checked against brute-force answers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import duckdb_tables, rows
from tally.operators.graph import pagerank
from tally.operators.sketches import heavy_hitters
from tally.plans import bank, cricket, models, text


@pytest.fixture(scope="module")
def sf(tables_root):
    return f"{tables_root}/sf0.01"


def test_heavy_hitters_bounds_on_skewed_values(spark):
    # One value holds a third of all rows; a long tail of rare values follows.
    values = ["hot"] * 3000 + [f"w{i % 40}" for i in range(4000)] + [f"rare{i}" for i in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "word string").repartition(7)
    n = len(values)
    found = dict(rows(heavy_hitters(df, "word", support=0.02, error=0.005)))
    truth = {v: values.count(v) for v in set(values)}
    assert {v for v, c in truth.items() if c >= 0.02 * n} <= set(found)
    assert all(truth[v] >= (0.02 - 2 * 0.005) * n for v in found)
    assert all(truth[v] - 0.005 * n <= c <= truth[v] for v, c in found.items())


def test_approx_heavy_words(spark, sf):
    lines = spark.read.parquet(f"{sf}/doc_lines.parquet")
    found = dict(rows(text.approx_heavy_words(lines)))
    truth = dict(rows(text.word_count(lines, drop_empty=True)))
    n = sum(truth.values())
    assert {w for w, c in truth.items() if c >= 0.001 * n} <= set(found)
    assert all(truth[w] >= 0.0005 * n and abs(found[w] - truth[w]) <= 0.0001 * n for w in found)


def test_approx_distinct_batters_within_five_percent(spark, sf):
    md = cricket.enriched_deliveries(spark.read.parquet(f"{sf}/deliveries.parquet"), spark.read.parquet(f"{sf}/matches.parquet"))
    est = dict(rows(cricket.approx_distinct_batters(md)))
    exact = dict(rows(md.groupBy("season").agg(F.count_distinct("batter"))))
    assert set(est) == set(exact) and all(abs(est[s] - exact[s]) <= 0.05 * exact[s] for s in exact)


def test_approx_balance_quartiles_rank_bounds(spark, sf):
    clients = spark.read.parquet(f"{sf}/account_holders.parquet")
    got = rows(bank.approx_balance_quartiles(clients))
    pdf = clients.filter("job IS NOT NULL AND balance IS NOT NULL").select("job", "balance").toPandas()
    assert len(got) == 3 * pdf["job"].nunique()
    for job, q, value in got:
        b = pdf.loc[pdf["job"] == job, "balance"]
        assert (b == value).any()
        assert (b < value).sum() <= (q + 0.01) * len(b) and (b <= value).sum() >= (q - 0.01) * len(b)


def _power_solution(edges, nodes, damping=0.85):
    index = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for s, d, x in edges:
        w[index[s], index[d]] += x
    p = np.array([row / row.sum() if row.sum() > 0 else np.full(len(nodes), 1 / len(nodes)) for row in w])
    x = np.linalg.solve(np.eye(len(nodes)) - damping * p.T, np.full(len(nodes), (1 - damping) / len(nodes)))
    return dict(zip(nodes, x / x.sum()))


def test_pagerank_equals_linear_solution(spark):
    edges = [("a", "b", 1), ("a", "b", 1), ("b", "c", 1), ("c", "a", 2), ("d", "a", 1)]
    nodes = ["a", "b", "c", "d", "e"]  # e has no links at all
    e = spark.createDataFrame(edges, "src string, dst string, weight int")
    n = spark.createDataFrame([(x,) for x in nodes], "node string")
    got = dict(rows(pagerank(n, e, tol=1e-9)))
    want = _power_solution(edges, nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[k] - want[k]) < 1e-7 for k in nodes)
    with pytest.raises(ArithmeticError):
        pagerank(n, e, tol=1e-9, max_iter=10)


def test_team_elo_matches_python_replay(spark, sf):
    matches = spark.read.parquet(f"{sf}/matches.parquet")
    got = {t: (r, m) for t, r, m in rows(cricket.team_elo_ratings(matches))}
    pdf = matches.toPandas().sort_values(["match_date", "match_id"])
    rating, played = {}, {}
    for r in pdf.itertuples():
        decided = r.result == "normal" and r.winner in (r.team1, r.team2)
        if not (decided or r.result == "tie"):
            continue
        a, b = r.team1, r.team2
        ra, rb = rating.get(a, 1500.0), rating.get(b, 1500.0)
        score = 0.5 if r.result == "tie" else float(r.winner == a)
        change = 32 * (score - 1 / (1 + 10 ** ((rb - ra) / 400)))
        rating[a], rating[b] = ra + change, rb - change
        played[a], played[b] = played.get(a, 0) + 1, played.get(b, 0) + 1
    teams = set(pdf.team1) | set(pdf.team2)
    assert set(got) == teams
    assert all(abs(got[t][0] - rating.get(t, 1500.0)) < 1e-9 and got[t][1] == played.get(t, 0) for t in teams)


def test_subscription_model_matches_newton(spark, sf):
    clients = spark.read.parquet(f"{sf}/account_holders.parquet")
    got = dict(rows(models.subscription_model(clients)))
    con = duckdb_tables(sf)
    pdf = con.sql(
        "SELECT * FROM account_holders WHERE subscribed IN ('yes','no') AND age IS NOT NULL AND balance IS NOT NULL "
        "AND duration IS NOT NULL AND campaign IS NOT NULL AND previous IS NOT NULL AND housing IS NOT NULL "
        "AND loan IS NOT NULL"
    ).df()
    names = ["age", "balance", "duration", "campaign", "previous"]
    x = np.column_stack([pdf[c].astype(float) for c in names] + [(pdf[c] == "yes").astype(float) for c in ("housing", "loan")])
    sd = x.std(0)
    x = np.where(sd > 0, (x - x.mean(0)) / np.where(sd > 0, sd, 1), 0.0)
    y = (pdf["subscribed"] == "yes").astype(float).to_numpy()
    a = np.column_stack([x, np.ones(len(y))])
    w = np.zeros(a.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ w))
        g = a.T @ (p - y) / len(y)
        g[:-1] += 0.01 * w[:-1]
        h = (a * (p * (1 - p))[:, None]).T @ a / len(y)
        h[np.arange(7), np.arange(7)] += 0.01
        w -= np.linalg.solve(h, g)
    want = dict(zip(names + ["housing", "loan", "intercept"], w))
    assert set(got) == set(want) and all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_subscription_model_needs_both_labels(spark):
    df = spark.createDataFrame(
        [(30, 100, 5, 1, 0, "yes", "no", "no")] * 3,
        "age int, balance int, duration int, campaign int, previous int, housing string, loan string, subscribed string",
    )
    assert rows(models.subscription_model(df)) == []


def test_subscription_scores_find_likely_clients_without_their_own_answers(spark, tables_root):
    clients = spark.read.parquet(f"{tables_root}/sf0.1/account_holders.parquet")
    scores = models.subscription_scores(clients).toPandas().set_index("client_id")["probability"]
    answers = clients.select("client_id", "subscribed").dropDuplicates(["client_id"]).toPandas().set_index("client_id")["subscribed"] == "yes"
    assert scores.index.is_unique and set(scores.index) == set(answers.index) and scores.between(0, 1).all()
    best = scores.nlargest(len(scores) // 10).index
    assert answers[best].mean() >= 1.5 * answers.mean() and abs(scores.mean() - answers.mean()) <= 0.01
    # Another answer of one client, and other call durations of all, leave its score as it was.
    one = int(best[0])
    other = F.when(F.col("subscribed") == "yes", "no").otherwise("yes")
    changed = clients.withColumn("subscribed", F.when(F.col("client_id") == one, other).otherwise(F.col("subscribed"))).withColumn("duration", F.lit(7))
    again = dict(rows(models.subscription_scores(changed)))
    assert abs(again[one] - scores[one]) < 1e-6


def test_subscription_scores_of_few_or_bare_clients(spark, tables_root):
    clients = spark.read.parquet(f"{tables_root}/odd/account_holders.parquet")
    assert rows(models.subscription_scores(clients.limit(0))) == []
    single = clients.limit(1).select(*[F.col(c) if c == "client_id" else F.lit(None).cast(t).alias(c) for c, t in clients.dtypes])
    assert [p for _, p in rows(models.subscription_scores(single))] == [0.5]
    got = rows(models.subscription_scores(clients))
    assert len(got) == clients.select("client_id").distinct().count() and all(0 <= p <= 1 for _, p in got)


def test_client_segments_assign_nearest_centre(spark, sf):
    clients = spark.read.parquet(f"{sf}/account_holders.parquet")
    seg = models.client_segments(clients, k=4).toPandas()
    assert len(seg) == clients.select("client_id").distinct().count() == seg["client_id"].nunique()
    complete = seg.dropna(subset=list(models.SEGMENT_FEATURES))
    assert complete["segment"].notna().all() and seg.loc[seg.index.difference(complete.index), "segment"].isna().all()
    x = complete[list(models.SEGMENT_FEATURES)].astype(float).to_numpy()
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    centres = np.array([z[complete["segment"].to_numpy() == k].mean(0) for k in range(4)])
    nearest = np.argmin(((z[:, None, :] - centres[None]) ** 2).sum(-1), axis=1)
    assert (nearest == complete["segment"].to_numpy()).mean() > 0.99


def test_genre_model_learns_words_that_decide_the_genre(spark):
    # Titles made up for the test: one word in six tells the genre, the others are common to all.
    genres = ["Dramas", "Comedies", "Westerns", "Docs", "Horror", "Anime"]
    title = lambda n: (n, genres[n % 6], f"the story of some {genres[n % 6].lower()}word{n % 3} people")
    titles = spark.createDataFrame([title(n) for n in range(360)], "show_id long, listed_in string, description string")
    best = {r.show_id: r.genre for r in models.genre_from_description(titles, top=1).collect()}
    hits = sum(best[n] == genres[n % 6] for n in range(360)) / 360
    assert hits > 0.9  # a constant answer reaches 1/6
