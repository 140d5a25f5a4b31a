"""Analyses of ordered number lists, staff records and exam scores.

``number_lists`` stores many ordered lists as rows: ``grp`` names the list,
``pos`` orders it (unique within the list) and ``v`` is the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import sequence, summary
from tally.operators.ranking import rows_at_group_max, top_k
from tally.sources import read_table


def value_counts(numbers: DataFrame) -> DataFrame:
    """Rows per distinct ``v`` (NULL is a value) -> value, count."""
    return summary.value_counts(numbers, "v")


def most_frequent(numbers: DataFrame) -> DataFrame:
    """The commonest ``v`` and its count; ties to the lowest value, NULL last."""
    return summary.most_frequent(numbers, "v")


def second_highest(numbers: DataFrame) -> DataFrame:
    """The largest ``v`` strictly below the maximum; no row with fewer than two values."""
    return summary.second_highest(numbers, "v")


def consecutive_flags(numbers: DataFrame) -> DataFrame:
    """Each row with ``is_consecutive``: its value is the previous one in its list plus 1."""
    return sequence.consecutive_flags(numbers, "grp", "pos", "v").select(
        "grp", "pos", "v", "is_consecutive"
    )


def drop_nth(numbers: DataFrame, n: int = 6) -> DataFrame:
    """Every row except the ``n``th of each list."""
    return sequence.drop_nth(numbers, "grp", "pos", n).select("grp", "pos", "v")


def top_paid_over_40(staff: DataFrame, min_age: int = 40, k: int = 2) -> DataFrame:
    """Names of the ``k`` best-paid staff older than ``min_age``, best first.

    Salary descending with NULL last, then ``emp_id``; each partition keeps
    only its own top ``k`` before the final merge.
    """
    older = staff.filter(F.col("age") > min_age)
    return top_k(older, [F.desc_nulls_last("salary"), F.asc("emp_id")], k).select("name")


def top_scores(people: DataFrame) -> DataFrame:
    """Per department, every person and score equal to the department's best score.

    Score arrays are expanded (NULL and empty arrays give no rows).  NULL
    department is a group; a NULL score is kept only where the department
    has no other score.  A best score repeated in one array gives two rows.
    """
    scores = people.select("department", "name", F.explode("scores").alias("score"))
    return rows_at_group_max(scores, ["department"], "score").orderBy("department")


def _numbers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "number_lists")


def value_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return value_counts(_numbers(spark, root))


def most_frequent_job(spark: SparkSession, root: str) -> DataFrame:
    return most_frequent(_numbers(spark, root))


def second_highest_job(spark: SparkSession, root: str) -> DataFrame:
    return second_highest(_numbers(spark, root))


def consecutive_flags_job(spark: SparkSession, root: str) -> DataFrame:
    return consecutive_flags(_numbers(spark, root))


def drop_nth_job(spark: SparkSession, root: str) -> DataFrame:
    return drop_nth(_numbers(spark, root))


def top_paid_over_40_job(spark: SparkSession, root: str) -> DataFrame:
    return top_paid_over_40(read_table(spark, root, "staff"))


def top_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return top_scores(read_table(spark, root, "exam_scores"))
