"""Elo ratings replayed over matches in time order.

A rating depends on every earlier match of the teams involved, so a replay
is sequential within a group of teams that play each other.  Groups that
never meet are independent: their matches are hash-partitioned by group,
sorted within each partition, and replayed in one streaming pass per
partition.  Only the current ratings of the partition's teams are held in
memory; the matches stream through in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATINGS_SCHEMA = "team string, rating double, matches long"


def _replay(start: float, k_factor: float, scale: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rating: dict[str, float] = {}
        played: dict[str, int] = {}
        for batch in batches:
            for a, b, score in zip(batch["team_a"], batch["team_b"], batch["score_a"]):
                ra = rating.get(a, start)
                rb = rating.get(b, start)
                expected = 1.0 / (1.0 + 10.0 ** ((rb - ra) / scale))
                change = k_factor * (score - expected)
                rating[a] = ra + change
                rating[b] = rb - change
                played[a] = played.get(a, 0) + 1
                played[b] = played.get(b, 0) + 1
        if rating:
            teams = list(rating)
            yield pd.DataFrame(
                {"team": teams, "rating": [rating[t] for t in teams], "matches": [played[t] for t in teams]}
            )

    return run


def elo_ratings(
    games: DataFrame,
    group: str,
    order: list[str],
    start: float = 1500.0,
    k_factor: float = 32.0,
    scale: float = 400.0,
) -> DataFrame:
    """Final ratings from replaying ``games`` -> team, rating, matches.

    ``games`` has ``team_a``, ``team_b`` and ``score_a`` (1 win, 0 loss, 0.5
    tie for team_a), a ``group`` column naming independent groups of teams,
    and ``order`` columns giving the replay order within a group.  Both
    teams' ratings move by ``k_factor * (actual - expected)`` from their
    ratings before the game.
    """
    ordered = games.repartition(group).sortWithinPartitions(group, *order)
    return ordered.select("team_a", "team_b", "score_a").mapInPandas(
        _replay(start, k_factor, scale), RATINGS_SCHEMA
    )


def independent_groups(games: DataFrame, label: str) -> DataFrame:
    """Tag each game with ``label`` as its replay group when that is safe.

    ``label`` (such as a league) may serve as the group only if no team
    appears under two labels; otherwise every game goes to one group.  The
    test is one small aggregate over (team, label) pairs.
    """
    pairs = games.select(F.col("team_a").alias("t"), F.col(label).alias("g")).union(
        games.select(F.col("team_b").alias("t"), F.col(label).alias("g"))
    )
    crossing = pairs.distinct().groupBy("t").count().filter(F.col("count") > 1)
    mixed = crossing.select(F.count("*") > 0).scalar()
    return games.withColumn("_group", F.when(mixed, F.lit(None).cast("string")).otherwise(F.col(label)))
