"""Film and TV catalogue analyses over ``titles`` (one row per title).

``director``, ``cast_list``, ``country`` and ``listed_in`` hold comma-joined
lists.  Parts are kept untrimmed unless an analysis says otherwise, so
'France, India' holds ' India', not 'India'.  ``release_year`` is text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import parse_year, round_ratio, split_list
from tally.sources import read_table, work_root

PASS_THROUGH = ("show_id", "kind", "title", "release_year", "rating", "duration")
FACETS = (("cast_list", "actor"), ("director", "made_by"), ("country", "made_in"), ("listed_in", "genre"))


def title_facets(titles: DataFrame, clean: bool = False) -> DataFrame:
    """One row per title and combination of actor, director, country and genre.

    ``month`` is the text of ``date_added`` before its first space.  By
    default parts are untrimmed, a NULL list removes the title and a
    leading space gives an empty month.  With ``clean`` parts are trimmed,
    a NULL list contributes one NULL part, and the month is the first token
    after leading spaces.  The row count is the product of the list lengths
    (the expansion is the result); each explode is a generator in the
    scan's stage, with no shuffle.
    """
    date = F.ltrim(F.col("date_added")) if clean else F.col("date_added")
    out = titles.select(
        *PASS_THROUGH,
        *[split_list(src, trim=clean).alias(f"_{dst}") for src, dst in FACETS],
        F.get(F.split(date, " ", -1), 0).alias("month"),
    )
    explode = F.explode_outer if clean else F.explode
    for _, dst in FACETS:
        out = out.withColumn(dst, explode(f"_{dst}")).drop(f"_{dst}")
    return out.select(*PASS_THROUGH, *[dst for _, dst in FACETS], "month")


def costar_distance(titles: DataFrame) -> DataFrame:
    """Degrees of separation from the most credited person -> person, distance.

    People are the trimmed names in ``cast_list`` and ``director``; two are
    linked when a title names both.  The start, with distance 0, is the person
    in most titles, the first by code point among equals.  People whom no chain
    of links reaches have a NULL distance.

    Each step goes from the people reached last to their titles and on to those
    titles' people, so pairs of people are never formed.
    """
    work_root(titles.sparkSession)  # makes sure that there is a checkpoint folder
    names = [F.coalesce(split_list(c, trim=True), F.array().cast("array<string>")) for c in ("cast_list", "director")]
    credits = titles.select("show_id", F.explode(F.array_distinct(F.concat(*names))).alias("person"))
    credits = credits.filter(F.col("person") != "").checkpoint()
    counts = credits.groupBy("person").count()
    reached = counts.orderBy(F.desc("count"), "person").limit(1).select("person", F.lit(0).alias("distance")).checkpoint()
    latest, distance = reached, 0
    while not latest.isEmpty():
        distance += 1
        shared = credits.join(latest, "person", "left_semi").select("show_id").distinct()
        people = credits.join(shared, "show_id", "left_semi").select("person").distinct()
        latest = people.join(reached, "person", "left_anti").withColumn("distance", F.lit(distance)).checkpoint()
        reached = reached.unionByName(latest)
    return counts.select("person").join(reached, "person", "left")


def valid_years(titles: DataFrame) -> DataFrame:
    """Titles whose release year reads as a number -> show_id, release_year (int)."""
    year = parse_year("release_year")
    return titles.select("show_id", year.alias("release_year")).filter(
        F.col("release_year").isNotNull()
    )


def genre_counts(
    titles: DataFrame, country: str = "India", kind: str = "Movie", after: int = 2016
) -> DataFrame:
    """Per release year and genre, titles of ``kind`` listing ``country``, after ``after``.

    The country must be an untrimmed list element.  Titles missing any of
    the four lists are left out.  Each distinct untrimmed genre of a title
    counts once, then is trimmed, so 'Dramas, Dramas' adds two.  Only the
    genre list is expanded; the other lists are tested, not multiplied.
    """
    year = parse_year("release_year")
    chosen = titles.filter(
        (F.col("kind") == kind)
        & (year > after)
        & F.array_contains(split_list("country"), country)
        & F.col("cast_list").isNotNull()
        & F.col("director").isNotNull()
        & F.col("listed_in").isNotNull()
    )
    genres = chosen.select(
        year.alias("release_year"),
        F.explode(F.array_distinct(split_list("listed_in"))).alias("_genre"),
    )
    return (
        genres.groupBy("release_year", F.trim("_genre").alias("genre"))
        .agg(F.count("*").alias("genre_count"))
        .orderBy(F.desc("genre_count"))
    )


def country_title_counts(titles: DataFrame) -> DataFrame:
    """Titles per producing country and kind; co-productions count under each country."""
    countries = F.array_distinct(
        F.filter(split_list("country", trim=True), lambda c: c != F.lit(""))
    )
    return (
        titles.select(F.explode(countries).alias("country"), "kind")
        .groupBy("country", "kind")
        .agg(F.count("*").alias("titles"))
    )


# Duration text: "<n> min" for films, "<n> Season" or "<n> Seasons" for shows.
DURATION_PATTERN = r"^(\d{1,9}) (min|Seasons?)$"


def title_duration_profile(titles: DataFrame) -> DataFrame:
    """Per kind and duration unit: titles, shortest, longest and mean length.

    ``unit`` is ``minutes`` or ``seasons`` as read from ``duration``; titles
    whose duration does not read (other words, extra spaces, no number)
    form the group with a NULL unit and NULL lengths, so they are counted,
    not dropped.  ``mean_value`` is two places half to even, from the
    exact sum.
    """
    unit_text = F.regexp_extract("duration", DURATION_PATTERN, 2)
    unit = F.when(unit_text == "min", F.lit("minutes")).when(unit_text != "", F.lit("seasons"))
    value = F.when(unit_text != "", F.regexp_extract("duration", DURATION_PATTERN, 1).cast("long"))
    return (
        titles.select("kind", unit.alias("unit"), value.alias("_value"))
        .groupBy("kind", "unit")
        .agg(
            F.count("*").alias("titles"),
            F.min("_value").alias("min_value"),
            F.max("_value").alias("max_value"),
            F.sum("_value").alias("_total"),
            F.count("_value").alias("_parsed"),
        )
        .select(
            "kind",
            "unit",
            "titles",
            "min_value",
            "max_value",
            round_ratio("_total", "_parsed").alias("mean_value"),
        )
    )


# Month names as written in ``date_added`` ("March 4, 2019"), January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
ADDED_PATTERN = r"^ *(" + "|".join(MONTH_NAMES) + r") ([0-9]{1,2}), ([0-9]{4}) *$"


def titles_added_by_month(titles: DataFrame) -> DataFrame:
    """Titles added to the catalogue per kind, year and month of ``date_added``.

    Dates read as "<Month> <day>, <year>" with surrounding spaces allowed;
    a missing or unreadable date gives NULL year and month, and those
    titles are counted in that group rather than dropped.
    """
    month_name = F.regexp_extract("date_added", ADDED_PATTERN, 1)
    readable = F.coalesce(month_name != "", F.lit(False))
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    year = F.when(readable, F.regexp_extract("date_added", ADDED_PATTERN, 3).cast("int"))
    month = F.when(readable, F.array_position(names, month_name).cast("int"))
    return (
        titles.select("kind", year.alias("year_added"), month.alias("month_added"))
        .groupBy("kind", "year_added", "month_added")
        .agg(F.count("*").alias("titles"))
    )


def director_title_counts(titles: DataFrame) -> DataFrame:
    """Titles per director and kind; a title with several directors counts under each.

    Names are trimmed, empty names dropped and a name repeated in one
    title counted once; titles without a director list add nothing.
    """
    directors = F.array_distinct(F.filter(split_list("director", trim=True), lambda d: d != F.lit("")))
    return (
        titles.select(F.explode(directors).alias("director"), "kind")
        .groupBy("director", "kind")
        .agg(F.count("*").alias("titles"))
    )


def _titles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "titles")


def title_facets_job(spark: SparkSession, root: str) -> DataFrame:
    return title_facets(_titles(spark, root))


def title_facets_clean_job(spark: SparkSession, root: str) -> DataFrame:
    return title_facets(_titles(spark, root), clean=True)


def valid_years_job(spark: SparkSession, root: str) -> DataFrame:
    return valid_years(_titles(spark, root))


def genre_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_counts(_titles(spark, root))


def country_title_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return country_title_counts(_titles(spark, root))


def title_duration_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return title_duration_profile(_titles(spark, root))


def titles_added_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return titles_added_by_month(_titles(spark, root))


def costar_distance_job(spark: SparkSession, root: str) -> DataFrame:
    return costar_distance(_titles(spark, root))


def director_title_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return director_title_counts(_titles(spark, root))
