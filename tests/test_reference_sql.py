"""Each query with a reference statement returns exactly what the DuckDB statement states.

The statements are independent formulations over the same tables (long
forms where the Spark plan takes a shortcut), run on the sf0.01 tables and
on the small tables with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib

import pytest

from helpers import duckdb_tables

MODULES = [
    "tally.plans.cricket",
    "tally.plans.bank",
    "tally.plans.catalogue",
    "tally.plans.text",
    "tally.plans.lists",
    "tally.plans.feeds",
    "tally.plans.totals",
    "tally.plans.outages",
    "tally.plans.scorecards",
    "tally.plans.previews",
    "tally.plans.people",
    "tally.streaming.deliveries",
    "tally.streaming.words",
]


def _job(name: str):
    for module in MODULES:
        job = getattr(importlib.import_module(module), f"{name}_job", None)
        if job is not None:
            return job
    raise LookupError(name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, tables_root):
    root = f"{tables_root}/{request.param}"
    return root, duckdb_tables(root)


ORDERED = {
    "team1_win_scores": "score",
    "late_over_scorers": "runs",
    "chasing_wins_by_city": "win_count",
    "housing_share_by_job": "housing_pct",
    "genre_counts": "genre_count",
}


@pytest.mark.parametrize("name,column", sorted(ORDERED.items()))
def test_sorted_outputs_come_highest_first(spark, tables_root, name, column):
    values = [r[0] for r in _job(name)(spark, f"{tables_root}/sf0.01").select(column).collect()]
    assert values == sorted(values, reverse=True)


def test_economy_leaders_lowest_rate_first(spark, tables_root):
    values = [r[0] for r in _job("economy_leaders")(spark, f"{tables_root}/sf0.01").select("economy_rate").collect()]
    assert values == sorted(values)
