"""Bank client analyses over ``account_holders`` (one row per client record).

Repeated rows are copies of one client and count each time, as they do in
the source file.  Flags are compared exactly: ' Yes' and 'NO' are not
'yes', and NULL never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import percent_label, round_ratio
from tally.operators.ranking import rows_at_top_values
from tally.operators.summary import stacked_value_counts
from tally.sources import read_table

PROFILE_FIELDS = ("job", "marital", "education", "housing", "loan", "poutcome")


def credit_share(clients: DataFrame) -> DataFrame:
    """Percent of all rows in default or holding a housing or personal loan.

    ``pct`` is rounded half up to two places from the exact quotient and
    ``label`` is the same number as text with a '%' suffix.  One global
    aggregate: a single pass with map-side combining.  Empty input gives
    one row of NULLs.
    """
    hit = (F.col("in_default") == "yes") | (F.col("housing") == "yes") | (F.col("loan") == "yes")
    totals = clients.agg(F.count_if(hit).alias("hits"), F.count("*").alias("rows"))
    pct = round_ratio("hits", "rows", scale=100, mode="half_up")
    return totals.select(pct.alias("pct")).select("pct", percent_label("pct").alias("label"))


def housing_share_by_job(clients: DataFrame) -> DataFrame:
    """Per job, percent of its rows with a housing loan, highest first.

    Jobs with no housing loan and the NULL job are left out.  One aggregate
    computes both counts, so the table is scanned once.
    """
    per_job = clients.groupBy("job").agg(
        F.count_if(F.col("housing") == "yes").alias("hits"), F.count("*").alias("rows")
    )
    return (
        per_job.filter((F.col("hits") > 0) & F.col("job").isNotNull())
        .select("job", round_ratio("hits", "rows", scale=100).alias("housing_pct"))
        .orderBy(F.desc("housing_pct"))
    )


def top_balances(
    clients: DataFrame, marital: str = "single", under_age: int = 40, ranks: int = 5
) -> DataFrame:
    """Clients holding one of their education level's ``ranks`` highest distinct balances.

    Only rows with the given marital status and ``age < under_age``.  A NULL
    balance ranks after every value as one more distinct value.  Education
    'unknown' and NULL are dropped after ranking.  Ties and repeats all
    appear.  Only the distinct balances of a level are ranked, so many ties
    in a large level don't meet in one task.
    """
    chosen = clients.filter((F.col("marital") == marital) & (F.col("age") < under_age))
    ranked = rows_at_top_values(chosen, "education", "balance", ranks)
    return ranked.filter(F.col("education") != "unknown").select("age", "education", "balance")


def client_field_profile(clients: DataFrame, fields=PROFILE_FIELDS) -> DataFrame:
    """Value counts of several client attributes, stacked -> value, count, label."""
    return stacked_value_counts(clients, list(fields))


def subscription_rate_by_month(clients: DataFrame) -> DataFrame:
    """Per contact month: clients, subscribers and percent subscribed."""
    return (
        clients.groupBy("month")
        .agg(
            F.count("*").alias("clients"),
            F.count_if(F.col("subscribed") == "yes").alias("subscribed"),
        )
        .withColumn("pct", round_ratio("subscribed", "clients", scale=100))
    )


def approx_balance_quartiles(
    clients: DataFrame, quantiles=(0.25, 0.5, 0.75), accuracy: int = 10000
) -> DataFrame:
    """Approximate balance quantiles per job -> job, q, balance.

    Each quantile is a balance present in the job's rows whose rank is
    within ``1 / accuracy`` of the exact one.  The sketch per job has a
    fixed size, so memory does not grow with the number of rows.
    """
    probs = [float(q) for q in quantiles]
    sketch = F.percentile_approx("balance", probs, accuracy)
    per_job = (
        clients.filter(F.col("job").isNotNull() & F.col("balance").isNotNull())
        .groupBy("job")
        .agg(sketch.alias("_values"))
    )
    return per_job.select(
        "job",
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(p) for p in probs]).alias("q"),
                F.col("_values").alias("balance"),
            )
        ),
    )


def subscription_by_outcome_and_contact(clients: DataFrame) -> DataFrame:
    """Per previous campaign outcome and contact channel: clients, subscribers, percent.

    Shows whether clients won over before, or reached by a given channel,
    subscribe more often.  NULL values form groups of their own; ``pct`` is
    two places half to even.
    """
    return (
        clients.groupBy("poutcome", "contact")
        .agg(
            F.count("*").alias("clients"),
            F.count_if(F.col("subscribed") == "yes").alias("subscribed"),
        )
        .withColumn("pct", round_ratio("subscribed", "clients", scale=100))
    )


def balance_by_age_band(clients: DataFrame, width: int = 10) -> DataFrame:
    """Per age band of ``width`` years: clients, known balances, mean balance, clients in debt.

    ``age_band`` is the band's first age (30 for ages 30-39); a NULL age is
    its own band.  ``mean_balance`` is over non-NULL balances, two places
    half to even from the exact sum; ``in_debt`` counts negative balances.
    """
    if width < 1:
        raise ValueError("width must be positive")
    band = (F.floor(F.col("age") / width) * width).cast("int")
    per_band = clients.groupBy(band.alias("age_band")).agg(
        F.count("*").alias("clients"),
        F.count("balance").alias("with_balance"),
        F.sum("balance").alias("_total"),
        F.count_if(F.col("balance") < 0).alias("in_debt"),
    )
    return per_band.select(
        "age_band",
        "clients",
        "with_balance",
        round_ratio("_total", "with_balance").alias("mean_balance"),
        "in_debt",
    )


def _clients(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "account_holders")


def credit_share_job(spark: SparkSession, root: str) -> DataFrame:
    return credit_share(_clients(spark, root))


def housing_share_by_job_job(spark: SparkSession, root: str) -> DataFrame:
    return housing_share_by_job(_clients(spark, root))


def top_balances_job(spark: SparkSession, root: str) -> DataFrame:
    return top_balances(_clients(spark, root))


def client_field_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return client_field_profile(_clients(spark, root))


def subscription_rate_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return subscription_rate_by_month(_clients(spark, root))


def approx_balance_quartiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_balance_quartiles(_clients(spark, root))


def subscription_by_outcome_and_contact_job(spark: SparkSession, root: str) -> DataFrame:
    return subscription_by_outcome_and_contact(_clients(spark, root))


def balance_by_age_band_job(spark: SparkSession, root: str) -> DataFrame:
    return balance_by_age_band(_clients(spark, root))
