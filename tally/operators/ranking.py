"""Per-group ranking: best rows, top distinct values, first row per key, top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.sources import work_root


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def top_dense_ranks(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    ranks: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Rows whose dense rank within each ``by`` group, by ``order``, is at most ``ranks``.

    Ties share a rank and all come out, so rank ``ranks`` may hold many rows.
    The rank is compared with a literal, which lets Spark apply the limit
    on each map partition before the shuffle (a window group limit), so the
    shuffle carries only the candidate rows of every group.  The rank is kept
    as ``rank_col`` when given.
    """
    w = Window.partitionBy(*by).orderBy(*_cols(order))
    name = rank_col or "_dense_rank"
    out = df.withColumn(name, F.dense_rank().over(w)).filter(F.col(name) <= ranks)
    return out if rank_col else out.drop(name)


def rows_at_top_values(df: DataFrame, by: str, value: str, ranks: int) -> DataFrame:
    """Rows holding one of the ``ranks`` highest distinct values of their group; NULL ranks last.

    Ranks the distinct (group, value) pairs, which an aggregate forms before
    the shuffle, and joins them back to the rows.  Rows tied on a top value
    are never gathered in one task, however many there are.
    """
    pairs = df.select(F.col(by).alias("_by"), F.col(value).alias("_value")).distinct()
    best = top_dense_ranks(pairs, ["_by"], [F.desc_nulls_last("_value")], ranks)
    match = F.col(by).eqNullSafe(F.col("_by")) & F.col(value).eqNullSafe(F.col("_value"))
    return df.join(best, match, "left_semi")


# The per-group maxima are broadcast only when they have at most this many rows.
BROADCAST_GROUPS = 100_000


def rows_at_group_max(
    df: DataFrame, by: Sequence[str], value: str, broadcast_groups: int = BROADCAST_GROUPS
) -> DataFrame:
    """Rows whose ``value`` equals the highest ``value`` of their ``by`` group.

    NULL keys form groups of their own.  Where a group has no non-NULL
    value its NULL-valued rows are kept.  The maxima come from a partial
    aggregate, and the rows are matched against them with an equi-join
    rather than a window, so a group holding a large share of all rows is
    not funnelled through one task.  The maxima (one row per group) are
    checkpointed once and broadcast when a bounded count shows at most
    ``broadcast_groups`` rows, so the rows are never shuffled; with more
    groups the join is shuffled on the group keys.
    """
    keys = [f"_key{i}" for i in range(len(by))]
    best = df.groupBy(*[F.col(k).alias(a) for k, a in zip(by, keys)]).agg(
        F.max(value).alias("_best")
    )
    work_root(df.sparkSession)  # a local session may have no checkpoint folder yet
    best = best.checkpoint()
    if best.limit(broadcast_groups + 1).count() <= broadcast_groups:
        best = F.broadcast(best)
    cond = [F.col(k).eqNullSafe(F.col(a)) for k, a in zip(by, keys)]
    joined = df.join(best, cond, "inner")
    return joined.filter(F.col(value).eqNullSafe(F.col("_best"))).drop(*keys, "_best")


def max_per_group(counts: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Rows of an aggregated table whose ``value`` ties for its group's maximum.

    Meant for small, already aggregated tables (one row per group and
    member): a window computes each group's maximum in one pass.
    """
    w = Window.partitionBy(*by)
    return (
        counts.withColumn("_best", F.max(value).over(w))
        .filter(F.col(value) == F.col("_best"))
        .drop("_best")
    )


def first_per_key(df: DataFrame, by: Sequence[str], order: str, value: str) -> DataFrame:
    """For each ``by`` group, ``value`` from the row with the lowest non-NULL ``order``.

    A partial aggregate of (order, value) structs: no sort and no window.
    """
    best = F.min(F.struct(F.col(order).alias("o"), F.col(value).alias("v")))
    return (
        df.filter(F.col(order).isNotNull())
        .groupBy(*by)
        .agg(best.alias("_first"))
        .select(F.col("_first.v").alias(value), *by)
    )


def top_k(df: DataFrame, order: Sequence[str | Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; each partition keeps its own top k first."""
    return df.orderBy(*_cols(order)).limit(k)
