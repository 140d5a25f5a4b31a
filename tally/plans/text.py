"""Word counts and status-line profiles over text lines.

Words are maximal runs of ASCII letters, digits and underscore (see
:mod:`tally.functions.words`).  Tokenising is a JVM expression followed by
an explode, and counting is a partial-then-final aggregate, so a common
word never concentrates rows in one task before it is combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions import word_tokens
from tally.operators.sketches import heavy_hitters
from tally.operators.summary import stacked_value_counts
from tally.sources import read_table

STATUS_LABELS = ("random", "type", "status")


def words(lines: DataFrame, column: str = "line", keep_empty: bool = True, lower: bool = True) -> DataFrame:
    """One row per word occurrence -> word (other columns dropped)."""
    found = lines.select(F.explode(word_tokens(column, keep_empty=keep_empty, lower=False)).alias("word"))
    # Folding after the explode is compiled with the aggregate that follows.
    return found.select(F.lower("word").alias("word")) if lower else found


def word_count(lines: DataFrame, column: str = "line", drop_empty: bool = False) -> DataFrame:
    """Occurrences of each case-folded word over all lines -> word, count.

    An empty line, or one whose first word follows separators, adds one
    empty word '' unless ``drop_empty``.
    """
    return words(lines, column, keep_empty=not drop_empty).groupBy("word").count()


def top_words(lines: DataFrame, k: int = 3, column: str = "line") -> DataFrame:
    """The ``k`` commonest words with case kept; ties go to the lower code point order."""
    counts = words(lines, column, lower=False).groupBy("word").count()
    return counts.orderBy(F.desc("count"), F.asc("word")).limit(k)


def top_words_per_doc(lines: DataFrame, k: int = 5) -> DataFrame:
    """Per document, its ``k`` commonest case-folded words -> doc_id, word, count, rank.

    Counts per (document, word) are aggregated first; the per-document
    ranking then runs on those counts with the limit applied before the
    shuffle.
    """
    tokens = lines.select("doc_id", F.explode(word_tokens("line", keep_empty=False, lower=False)).alias("word"))
    counts = tokens.groupBy("doc_id", F.lower("word").alias("word")).count()
    w = Window.partitionBy("doc_id").orderBy(F.desc("count"), F.asc("word"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("doc_id", "word", "count", "rank")
    )


def approx_heavy_words(lines: DataFrame, support: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Words making up at least ``support`` of all words, found in one bounded-memory pass.

    Words are case folded, with no empty word.  Each listed word's
    ``est_count`` is at most ``error`` times the word total below its true
    count.
    """
    found = heavy_hitters(words(lines, keep_empty=False), "word", support, error)
    return found.select(F.col("item").alias("word"), "est_count")


def parse_fields(lines: DataFrame, column: str = "line", keep=("line_id",)) -> DataFrame:
    """Split each line on single spaces into its first three fields -> col1, col2, col3.

    Trailing empty parts are dropped first; two adjacent spaces give an
    empty field and parts past the third are ignored.  A line left with
    fewer than three parts fails the query.
    """
    parts = F.split(F.rtrim(F.col(column)), " ", -1)
    check = F.when(
        F.size(parts) < 3,
        F.raise_error(F.concat(F.lit("line has fewer than three fields: "), F.col(column))),
    ).otherwise(F.lit(True))
    return lines.filter(check).select(
        *keep, *[F.get(parts, i).alias(f"col{i + 1}") for i in range(3)]
    )


def column_profile(fields: DataFrame, labels=STATUS_LABELS) -> DataFrame:
    """Value counts of col1, col2 and col3, stacked and labelled -> value, count, label."""
    return stacked_value_counts(fields, ["col1", "col2", "col3"], list(labels))


def bigram_counts(lines: DataFrame, column: str = "line") -> DataFrame:
    """Counts of adjacent word pairs within each line -> first, second, count.

    Words as in :func:`word_count` without the empty word, case folded;
    pairs never span two lines.  Each line's pairs are zipped from two
    offset slices of its words (plain array functions, compiled with the
    rest of the stage), words are folded after the explode, and the counts
    combine map-side before the shuffle.
    """
    # The words are a column of their own, so that they are found only once.
    lines, w = lines.select(word_tokens(column, keep_empty=False, lower=False).alias("w")), F.col("w")
    pairs = F.greatest(F.size(w) - 1, F.lit(0))
    zipped = F.arrays_zip(F.slice(w, 1, pairs).alias("first"), F.slice(w, 2, pairs).alias("second"))
    return (
        lines.select(F.explode(zipped).alias("p"))
        .groupBy(F.lower("p.first").alias("first"), F.lower("p.second").alias("second"))
        .count()
    )


def word_index(lines: DataFrame) -> DataFrame:
    """Where each case-folded word occurs -> word, doc_id, occurrences, line_nos.

    ``line_nos`` lists the document's lines that hold the word, ascending and
    each once.  Common words are spread over as many groups as they have
    documents, and each group is combined before the shuffle.
    """
    tokens = lines.select("doc_id", "line_no", F.explode(word_tokens("line", keep_empty=False, lower=False)).alias("word"))
    return tokens.groupBy(F.lower("word").alias("word"), "doc_id").agg(
        F.count("*").alias("occurrences"), F.sort_array(F.collect_set("line_no")).alias("line_nos")
    )


def _doc_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "doc_lines")


def word_count_job(spark: SparkSession, root: str) -> DataFrame:
    return word_count(_doc_lines(spark, root))


def word_count_drop_empty_job(spark: SparkSession, root: str) -> DataFrame:
    return word_count(_doc_lines(spark, root), drop_empty=True)


def top_words_job(spark: SparkSession, root: str) -> DataFrame:
    return top_words(_doc_lines(spark, root))


def top_words_per_doc_job(spark: SparkSession, root: str) -> DataFrame:
    return top_words_per_doc(_doc_lines(spark, root))


def parse_fields_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_fields(read_table(spark, root, "status_lines"))


def column_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return column_profile(parse_fields(read_table(spark, root, "status_lines"), keep=()))


def approx_heavy_words_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_heavy_words(_doc_lines(spark, root))


def word_index_job(spark: SparkSession, root: str) -> DataFrame:
    return word_index(_doc_lines(spark, root))


def bigram_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return bigram_counts(_doc_lines(spark, root))
