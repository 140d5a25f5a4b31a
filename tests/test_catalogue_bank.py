"""Catalogue and bank analyses on hand-made rows with NULLs, junk years and untrimmed lists."""

from __future__ import annotations

from collections import Counter

import pytest

from helpers import rows, same_rows
from tally.plans import bank, catalogue

TITLES = [
    (1, "Movie", "d1", "a1, a2", "India", "Dramas, Comedies", "May 1, 2019", "2017"),
    (2, "Movie", None, "a1", "India", "Dramas", "May 1, 2019", "2017"),
    (3, "Movie", "d1", "a1", "France, India", "Dramas", " May 1, 2019", "2017"),
    (4, "Movie", "d1", "a1", "India, France", "Dramas, Dramas", None, "2017"),
    (5, "Movie", "d1", "a1", "India", "Dramas", "May 1, 2019", "junk"),
    (6, "Movie", "d1", "a1", "India", "Dramas", "May 1, 2019", "2016"),
    (7, "TV Show", "d1", "a1", "India", "Dramas", "May 1, 2019", "2018"),
]
CLIENTS = [
    (30, "admin", "single", "primary", 900, "no", "yes", "no"),
    (31, "admin", "single", "primary", 900, "no", "no", "no"),
    (32, "admin", "single", "primary", 800, "no", "no", "yes"),
    (33, "tech", "single", "primary", 700, "no", "yes", "no"),
    (34, "tech", "single", "primary", 600, "no", "no", "no"),
    (35, "chef", "single", "primary", 500, "yes", "no", "no"),
    (36, "chef", "single", "primary", 400, "no", "no", "no"),
    (40, "chef", "single", "primary", 999, "no", None, "no"),
    (25, None, "single", "unknown", 950, "no", "yes", "no"),
]


@pytest.fixture(scope="module")
def titles(spark):
    df = spark.createDataFrame(
        TITLES,
        "show_id long, kind string, director string, cast_list string, country string, "
        "listed_in string, date_added string, release_year string",
    )
    return df.selectExpr("*", "'t' AS title", "'PG' AS rating", "'90 min' AS duration", "'x' AS description")


@pytest.fixture(scope="module")
def clients(spark):
    return spark.createDataFrame(
        CLIENTS,
        "age int, job string, marital string, education string, balance int, "
        "in_default string, housing string, loan string",
    )


def test_title_facets(titles):
    out = catalogue.title_facets(titles)
    per_title = dict(rows(out.groupBy("show_id").count()))
    assert per_title == {1: 4, 3: 2, 4: 4, 5: 1, 6: 1, 7: 1}
    months = dict(rows(out.select("show_id", "month").distinct()))
    assert months[3] == "" and months[4] is None and months[1] == "May"


def test_title_facets_clean_keeps_titles(titles):
    out = catalogue.title_facets(titles, clean=True)
    per_title = dict(rows(out.groupBy("show_id").count()))
    assert per_title[2] == 1 and per_title[3] == 2
    assert rows(out.filter("show_id = 3").select("made_in").orderBy("made_in")) == [("France",), ("India",)]
    assert dict(rows(out.select("show_id", "month").distinct()))[3] == "May"


def test_valid_years(titles):
    got = dict(rows(catalogue.valid_years(titles)))
    assert sorted(got) == [1, 2, 3, 4, 6, 7] and got[6] == 2016


def test_genre_counts(titles):
    assert same_rows(rows(catalogue.genre_counts(titles)), [(2017, "Dramas", 3), (2017, "Comedies", 1)])


def test_country_title_counts(titles):
    got = dict(((c, k), n) for c, k, n in rows(catalogue.country_title_counts(titles)))
    assert got[("India", "Movie")] == 6 and got[("France", "Movie")] == 2 and got[("India", "TV Show")] == 1


def test_credit_share(clients, spark):
    assert rows(bank.credit_share(clients)) == [(55.56, "55.56%")]
    empty = spark.createDataFrame([], clients.schema)
    assert rows(bank.credit_share(empty)) == [(None, None)]


def test_housing_share_by_job(clients):
    assert rows(bank.housing_share_by_job(clients)) == [("tech", 50.0), ("admin", 33.33)]


def test_top_balances(clients):
    got = sorted(r[0] for r in rows(bank.top_balances(clients)))
    assert got == [30, 31, 32, 33, 34, 35]


def test_top_balances_null_balance_ranks_last(spark):
    df = spark.createDataFrame(
        [(20, "single", "primary", b) for b in (5, 4, 3, 2, None, 1)] + [(21, "single", "tertiary", None)],
        "age int, marital string, education string, balance int",
    )
    got = sorted(rows(bank.top_balances(df)), key=lambda r: (r[1], r[2] is None, r[2] or 0))
    # In primary, NULL is the sixth distinct value and drops out; tertiary holds only NULL.
    assert [(r[1], r[2]) for r in got] == [("primary", b) for b in (1, 2, 3, 4, 5)] + [("tertiary", None)]


def test_client_field_profile(clients):
    got = {(lbl, v): c for v, c, lbl in rows(bank.client_field_profile(clients, fields=("job", "housing")))}
    assert got[("job", None)] == 1 and got[("housing", None)] == 1 and got[("job", "chef")] == 3


def test_title_duration_profile_counts_unreadable_durations(spark):
    titles = spark.createDataFrame(
        [
            ("Movie", "95 min"),
            ("Movie", "100 min"),
            ("Movie", "90  min"),
            ("Movie", "min"),
            ("TV Show", "1 Season"),
            ("TV Show", "4 Seasons"),
            ("TV Show", "2 seasons"),
            ("TV Show", "12345678901 Seasons"),
        ],
        "kind string, duration string",
    )
    got = rows(catalogue.title_duration_profile(titles))
    assert sorted(got, key=lambda r: (r[0], r[1] or "")) == [
        ("Movie", None, 2, None, None, None),
        ("Movie", "minutes", 2, 95, 100, 97.5),
        ("TV Show", None, 2, None, None, None),
        ("TV Show", "seasons", 2, 1, 4, 2.5),
    ]


def test_titles_added_by_month_counts_unreadable_dates(spark):
    titles = spark.createDataFrame(
        [
            ("Movie", "March 4, 2019"),
            ("Movie", " March 28, 2019"),
            ("Movie", "December 1, 2019  "),
            ("Movie", "Marc 4, 2019"),
            ("Movie", None),
            ("TV Show", "January 10, 2020"),
            ("TV Show", "January 10,2020"),
        ],
        "kind string, date_added string",
    )
    got = rows(catalogue.titles_added_by_month(titles))
    assert same_rows(
        got,
        [
            ("Movie", 2019, 3, 2),
            ("Movie", 2019, 12, 1),
            ("Movie", None, None, 2),
            ("TV Show", 2020, 1, 1),
            ("TV Show", None, None, 1),
        ],
    )


def test_balance_by_age_band(spark):
    clients = spark.createDataFrame(
        [(25, 100), (29, -51), (30, 10), (39, None), (None, 7), (None, None)],
        "age int, balance int",
    )
    got = rows(bank.balance_by_age_band(clients))
    assert same_rows(
        got,
        [(20, 2, 2, 24.5, 1), (30, 2, 1, 10.0, 0), (None, 2, 1, 7.0, 0)],
    )


def test_subscription_by_outcome_and_contact(spark):
    clients = spark.createDataFrame(
        [("success", "cellular", "yes"), ("success", "cellular", "no"), ("success", "cellular", "yes"),
         (None, "cellular", "yes"), ("failure", None, "Yes")],
        "poutcome string, contact string, subscribed string",
    )
    got = rows(bank.subscription_by_outcome_and_contact(clients))
    assert same_rows(
        got,
        [("success", "cellular", 3, 2, 66.67), (None, "cellular", 1, 1, 100.0), ("failure", None, 1, 0, 0.0)],
    )


def test_director_title_counts_trims_and_counts_once_per_title(spark):
    titles = spark.createDataFrame(
        [("Movie", "Ann Lee, Bo Chan"), ("Movie", "Ann Lee,Ann Lee"), ("TV Show", " Ann Lee , "), ("Movie", None)],
        "kind string, director string",
    )
    got = rows(catalogue.director_title_counts(titles))
    assert same_rows(got, [("Ann Lee", "Movie", 2), ("Bo Chan", "Movie", 1), ("Ann Lee", "TV Show", 1)])


def test_costar_distance_equals_a_plain_search(spark, tables_root):
    titles = spark.read.parquet(f"{tables_root}/odd/titles.parquet").select("show_id", "cast_list", "director")
    # Made up: two people whom nobody else shares a title with.
    titles = titles.unionByName(spark.createDataFrame([(-1, " Ada Testperson ,, Bo Testperson", None)], titles.schema))
    casts = [{n.strip(" ") for n in f"{r.cast_list or ''},{r.director or ''}".split(",")} - {""} for r in titles.collect()]
    counts = Counter(name for cast in casts for name in cast)
    latest = {min(counts, key=lambda n: (-counts[n], n))}
    expected = dict.fromkeys(counts)
    distance = 0
    while latest:
        expected.update(dict.fromkeys(latest, distance))
        latest = {n for cast in casts if cast & latest for n in cast if expected[n] is None}
        distance += 1
    assert expected["Ada Testperson"] is None
    assert sorted(rows(catalogue.costar_distance(titles)), key=str) == sorted(expected.items(), key=str)
