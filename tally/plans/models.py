"""Learned models: subscription odds, client segments, genres from descriptions.

All fitting is done by Spark ML, whose optimisers aggregate gradients and
statistics over the partitions, so the training rows never leave the
executors.  Only the fitted parameters (a few numbers per feature, centre
or class) come back to the Spark driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, HashingTF, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import split_list, word_tokens
from tally.sources import read_table

NUMERIC_FEATURES = ("age", "balance", "duration", "campaign", "previous")
FLAG_FEATURES = ("housing", "loan")
# What is known of a client before a call; the call's duration is not.
KNOWN_LABELS = ("job", "marital", "education", "in_default", "housing", "loan", "contact", "month", "poutcome")
KNOWN_NUMBERS = ("age", "balance", "campaign", "pdays", "previous")
SEGMENT_FEATURES = ("age", "balance", "duration", "campaign", "pdays", "previous")


def subscription_model(clients: DataFrame, l2: float = 0.005) -> DataFrame:
    """Coefficients of a regularised logistic model of subscription -> feature, coefficient.

    Rows: subscribed 'yes' (1) or 'no' (0) with none of the features NULL;
    repeated rows count.  Features: age, balance, duration, campaign and
    previous, plus housing and loan as 1 when exactly 'yes'.  Each feature
    is standardised to mean 0 and population standard deviation 1 (a
    constant one becomes 0).  The coefficients minimise the mean log loss
    plus ``l2`` times the sum of squared feature coefficients; the
    intercept is not penalised.  No rows when all labels are equal.
    """
    spark = clients.sparkSession
    names = list(NUMERIC_FEATURES) + list(FLAG_FEATURES)
    usable = clients.filter(F.col("subscribed").isin("yes", "no") & ~_any_null(names))
    rows = usable.select(
        (F.col("subscribed") == "yes").cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
        *[(F.col(c) == "yes").cast("double").alias(c) for c in FLAG_FEATURES],
    )
    stats = rows.agg(
        F.count("*").alias("n"),
        F.sum("label").alias("positives"),
        *[F.avg(c).alias(f"mean_{c}") for c in names],
        *[F.stddev_pop(c).alias(f"sd_{c}") for c in names],
    ).first()
    empty = spark.createDataFrame([], "feature string, coefficient double")
    if stats["n"] == 0 or stats["positives"] in (0, stats["n"]):
        return empty
    scaled = rows.select(
        "label",
        *[
            ((F.col(c) - F.lit(stats[f"mean_{c}"])) / F.lit(stats[f"sd_{c}"])).alias(c)
            if stats[f"sd_{c}"] and stats[f"sd_{c}"] > 0
            else F.lit(0.0).alias(c)
            for c in names
        ],
    )
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(scaled)
    # Spark's penalty is reg_param / 2 * ||w||^2 on the unstandardised scale.
    fit = LogisticRegression(
        regParam=2.0 * l2,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=1000,
        tol=1e-12,
        family="binomial",
    ).fit(assembled)
    values = [(name, float(v)) for name, v in zip(names, fit.coefficients.toArray())]
    values.append(("intercept", float(fit.intercept)))
    return spark.createDataFrame(values, "feature string, coefficient double")


def subscription_scores(clients: DataFrame) -> DataFrame:
    """Each client's chance of subscribing, from what is known before the call -> client_id, probability.

    Rows with the same client_id are copies and count once.  Clients are
    split in two halves by a hash of their id, and each half is scored by a
    logistic model fitted on the other one, so a client's own answer never
    enters its score.  A missing attribute counts as a value of its own.
    Where the other half holds only one answer, or none, its share of
    subscribers, drawn a little towards one half, is everyone's score.
    """
    label = lambda c: F.coalesce(F.lower(F.trim(c)), F.lit("missing")).alias(c)
    number = lambda c: F.coalesce(F.signum(c) * F.log1p(F.abs(F.col(c).cast("double"))), F.lit(0.0)).alias(c)
    missing = [F.col(c).isNull().cast("string").alias(f"no_{c}") for c in ("age", "balance")]
    features = [*map(label, KNOWN_LABELS), *map(number, KNOWN_NUMBERS), *missing]
    people = clients.dropDuplicates(["client_id"]).select(
        "client_id",
        F.pmod(F.xxhash64("client_id"), F.lit(2)).alias("half"),
        F.when(F.col("subscribed").isin("yes", "no"), (F.col("subscribed") == "yes").cast("double")).alias("label"),
        *features,
    )
    names = [*KNOWN_LABELS, *KNOWN_NUMBERS, *[f"no_{c}" for c in ("age", "balance")]]
    hashed = FeatureHasher(inputCols=names, outputCol="features", numFeatures=1 << 12).transform(people)
    hashed = hashed.select("client_id", "half", "label", "features")
    answers = {r["half"]: r for r in people.groupBy("half").agg(F.count("label").alias("n"), F.sum("label").alias("yes")).collect()}

    def scored(half: int) -> DataFrame:
        own, other = hashed.where(F.col("half") == half), answers.get(1 - half)
        n, yes = (other["n"], other["yes"] or 0.0) if other else (0, 0.0)
        if yes in (0, n):
            return own.select("client_id", F.lit((yes + 0.5) / (n + 1)).alias("probability"))
        teachers = hashed.where((F.col("half") != half) & F.col("label").isNotNull())
        model = LogisticRegression(regParam=0.002, family="binomial").fit(teachers)
        return model.transform(own).select("client_id", vector_to_array("probability")[1].alias("probability"))

    return scored(0).unionByName(scored(1))


def client_segments(clients: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """Segments of clients by age, balance and call behaviour (k-means on scaled values).

    One row per client (repeated rows are copies of one client).  Clients
    missing any of the attributes get a NULL segment rather than being
    dropped.  Output: client_id, the attributes, and ``segment``.
    """
    names = list(SEGMENT_FEATURES)
    distinct = clients.select("client_id", *names).dropDuplicates(["client_id"])
    complete = distinct.filter(~_any_null(names))
    incomplete = distinct.filter(_any_null(names))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=names, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed, maxIter=50),
        ]
    )
    model = pipeline.fit(complete)
    assigned = model.transform(complete).select("client_id", *names, F.col("segment").cast("int"))
    return assigned.unionByName(incomplete.withColumn("segment", F.lit(None).cast("int")))


def _any_null(names) -> F.Column:
    out = F.lit(False)
    for c in names:
        out = out | F.col(c).isNull()
    return out


def _genres() -> F.Column:
    # A title's distinct, trimmed, non-empty genres.
    return F.array_distinct(F.filter(split_list("listed_in", trim=True), lambda g: g != F.lit("")))


def title_genres(titles: DataFrame) -> DataFrame:
    """Each title's distinct trimmed genres -> show_id, genres (array)."""
    return titles.select("show_id", _genres().alias("genres"))


def genre_model(titles: DataFrame, features: int = 1 << 14, smoothing: float = 1.0):
    """Fit a multinomial naive Bayes model of genre from description words.

    Each (title, genre) pair is a training example, so a title with three
    genres teaches all three.  Returns the fitted pipeline model.
    """
    examples = titles.select(
        word_tokens("description", keep_empty=False).alias("words"),
        F.explode(_genres()).alias("genre"),
    )
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="tf", numFeatures=features),
            StringIndexer(inputCol="genre", outputCol="label"),
            NaiveBayes(featuresCol="tf", labelCol="label", modelType="multinomial", smoothing=smoothing),
        ]
    )
    return pipeline.fit(examples)


def predict_genres(model, titles: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` most probable genres per title -> show_id, rank, genre, probability."""
    labels = model.stages[1].labels
    words = titles.select("show_id", word_tokens("description", keep_empty=False).alias("words"))
    tf = model.stages[0].transform(words)
    scored = model.stages[2].transform(tf).select("show_id", vector_to_array("probability").alias("p"))
    ranked = scored.select(
        "show_id",
        F.slice(
            F.sort_array(
                F.transform(F.col("p"), lambda p, i: F.struct(p.alias("probability"), i.alias("index"))),
                asc=False,
            ),
            1,
            top,
        ).alias("best"),
    )
    names = F.array(*[F.lit(label) for label in labels])
    return ranked.select("show_id", F.posexplode("best").alias("pos", "b")).select(
        "show_id",
        (F.col("pos") + 1).alias("rank"),
        F.element_at(names, F.col("b.index") + 1).alias("genre"),
        F.col("b.probability").alias("probability"),
    )


def genre_from_description(titles: DataFrame, top: int = 3) -> DataFrame:
    """List each title's ``top`` predicted genres, from a model that did not see the title.

    Titles are split in two halves by a hash of their id; each half is
    predicted by the model fitted on the other one.
    """
    half = F.pmod(F.xxhash64("show_id"), F.lit(2))
    first, second = titles.filter(half == 0), titles.filter(half == 1)
    if first.isEmpty() or second.isEmpty():
        raise ValueError("too few titles to hold some out")
    return predict_genres(genre_model(second), first, top).unionByName(predict_genres(genre_model(first), second, top))


def _clients(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "account_holders")


def subscription_model_job(spark: SparkSession, root: str) -> DataFrame:
    return subscription_model(_clients(spark, root))


def subscription_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return subscription_scores(_clients(spark, root))


def client_segments_job(spark: SparkSession, root: str) -> DataFrame:
    return client_segments(_clients(spark, root))


def genre_from_description_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_from_description(read_table(spark, root, "titles"))
