"""Declared schemas of the tables, for reading text formats without inference."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Column names and types of each table, in stored order (Spark DDL).
DELIVERIES_DDL = (
    "match_id bigint, inning int, over_no int, ball int, batting_team string, "
    "bowling_team string, batter string, non_striker string, bowler string, "
    "batter_runs int, extra_runs int, extras_kind string, total_runs int, "
    "player_out string, wicket_kind string, fielder string, ingest_ts timestamp_ntz"
)
MATCHES_DDL = (
    "match_id bigint, league string, season int, match_date date, city string, "
    "venue string, team1 string, team2 string, toss_winner string, "
    "toss_decision string, result string, winner string, win_by_runs int, "
    "win_by_wickets int, mom string, is_final int"
)
TITLES_DDL = (
    "show_id bigint, kind string, title string, director string, cast_list string, "
    "country string, date_added string, release_year string, rating string, "
    "duration string, listed_in string, description string"
)
ACCOUNT_HOLDERS_DDL = (
    "client_id bigint, age int, job string, marital string, education string, "
    "in_default string, balance int, housing string, loan string, contact string, "
    "day int, month string, duration int, campaign int, pdays int, previous int, "
    "poutcome string, subscribed string"
)

MATCH_UPDATES_DDL = (
    "update_id bigint, match_id bigint, op string, season int, city string, "
    "team1 string, team2 string, toss_winner string, toss_decision string, "
    "winner string, mom string, is_final int, updated_at timestamp_ntz"
)

DDL = {
    "match_updates": MATCH_UPDATES_DDL,
    "deliveries": DELIVERIES_DDL,
    "matches": MATCHES_DDL,
    "titles": TITLES_DDL,
    "account_holders": ACCOUNT_HOLDERS_DDL,
}


def schema_of(name: str) -> StructType:
    """The declared schema of table ``name``."""
    return StructType.fromDDL(DDL[name])
