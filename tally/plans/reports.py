"""End-to-end reports that start from files: CSV, pipe-delimited and plain text.

Text files are read with the declared schema of their table, never
inferred, so no extra pass over the data is spent on guessing types.  Where
a report is followed by several others, the joined table is written once to
a work folder and read back, instead of being recomputed from the text for
each report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tally.plans import bank, catalogue, cricket, text
from tally.sources import read_delimited, read_lines, read_orc, write_orc
from tally.sources.delimited import Loaded, read_delimited_checked
from tally.sources.schemas import schema_of

# Feed columns the league report never uses; dropped before the join.
UNUSED_FEED_COLUMNS = ("extras_kind", "extra_runs", "wicket_kind", "fielder", "non_striker", "ingest_ts")


def _written(report: DataFrame, path: str) -> str:
    """Write a side report to the new folder ``path`` -> ``path``."""
    report.write.mode("errorifexists").parquet(path)
    return path


@dataclass
class LeagueReport:
    """The report's own table, and the folders of the side report and the export."""

    wicket_takers: DataFrame
    award_winners_path: str
    export: str


def league_season_report(
    spark: SparkSession,
    deliveries_path: str,
    matches_path: str,
    export_dir: str,
    drop: tuple[str, ...] = UNUSED_FEED_COLUMNS,
) -> LeagueReport:
    """Join the delivery and match files, export deliveries with losers, rank players.

    Both files have a header row.  The joined table, with ``loser`` in
    place of the team columns, is written as snappy ORC to the new folder
    ``export_dir``; both reports read that export: each season's leading
    wicket takers, and its most frequent player of the match (by joined
    delivery rows), which is written as Parquet to the new folder
    ``export_dir``-award-winners.
    """
    deliveries = read_delimited(spark, deliveries_path, schema=schema_of("deliveries")).drop(*drop)
    matches = read_delimited(spark, matches_path, schema=schema_of("matches"))
    write_orc(cricket.match_losers(cricket.enriched_deliveries(deliveries, matches)), export_dir)
    exported = read_orc(spark, export_dir)
    return LeagueReport(
        wicket_takers=cricket.top_wicket_takers(exported),
        award_winners_path=_written(cricket.top_award_winners(exported), f"{export_dir}-award-winners"),
        export=export_dir,
    )


@dataclass
class TossEconomyReport:
    """The report's own table, and the folders of its side reports."""

    economy_leaders: DataFrame
    toss_field_wins_path: str
    late_over_scorers_path: str
    chasing_wins_by_city_path: str


def toss_and_economy_report(
    spark: SparkSession, matches_path: str, deliveries_path: str, work_dir: str
) -> TossEconomyReport:
    """Join the match and delivery files and run the toss, batting and bowling reports.

    The join is written once to ``work_dir``/joined, where ``work_dir`` is a
    new folder, and every report reads it back.  The toss, late-over and
    chasing reports are written as Parquet beside it.
    """
    matches = read_delimited(spark, matches_path, schema=schema_of("matches"))
    deliveries = read_delimited(spark, deliveries_path, schema=schema_of("deliveries"))
    cricket.enriched_deliveries(deliveries, matches).write.mode("errorifexists").parquet(f"{work_dir}/joined")
    joined = spark.read.parquet(f"{work_dir}/joined")
    return TossEconomyReport(
        economy_leaders=cricket.economy_leaders(joined),
        toss_field_wins_path=_written(cricket.toss_field_wins(matches, joined), f"{work_dir}/toss_field_wins"),
        late_over_scorers_path=_written(cricket.late_over_scorers(joined), f"{work_dir}/late_over_scorers"),
        chasing_wins_by_city_path=_written(cricket.chasing_wins_by_city(matches, joined), f"{work_dir}/chasing_wins_by_city"),
    )


def read_titles_csv(spark: SparkSession, path: str, staging: str) -> Loaded:
    """The title catalogue CSV, values kept exactly; unparsable rows set aside.

    ``staging`` is a new folder that receives the parsed file once.  Titles and
    descriptions may hold line breaks.
    """
    return read_delimited_checked(spark, path, schema_of("titles"), staging, multi_line=True)


def catalogue_genre_report(spark: SparkSession, titles_path: str) -> DataFrame:
    """Genre counts of Indian movies after 2016 from the catalogue CSV file."""
    titles = read_delimited(spark, titles_path, schema=schema_of("titles"), multi_line=True).drop("description")
    return catalogue.genre_counts(titles)


def read_clients_file(spark: SparkSession, path: str) -> DataFrame:
    """The pipe-delimited client file with its declared schema; text kept exactly."""
    return read_delimited(spark, path, schema=schema_of("account_holders"), sep="|")


@dataclass
class BankReport:
    """The report's own table, and the folders of its side reports."""

    top_balances: DataFrame
    credit_share_path: str
    housing_share_by_job_path: str


def bank_client_report(spark: SparkSession, path: str, out_dir: str) -> BankReport:
    """Top balances from the client file; credit share and housing share per job are written to ``out_dir``."""
    clients = read_clients_file(spark, path)
    return BankReport(
        top_balances=bank.top_balances(clients),
        credit_share_path=_written(bank.credit_share(clients), f"{out_dir}/credit_share"),
        housing_share_by_job_path=_written(bank.housing_share_by_job(clients), f"{out_dir}/housing_share_by_job"),
    )


def status_file_profile(spark: SparkSession, path: str) -> DataFrame:
    """Parse a text file of status lines and profile its three fields.

    A line with fewer than three fields fails the job.
    """
    return text.column_profile(text.parse_fields(read_lines(spark, path), keep=()))


def file_word_count(spark: SparkSession, path: str) -> DataFrame:
    """Case-folded word counts of a text file."""
    return text.word_count(read_lines(spark, path))
