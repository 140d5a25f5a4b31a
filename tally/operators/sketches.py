"""Frequent items in one pass with bounded memory (Misra-Gries summaries).

Each partition streams its values in Arrow batches and keeps at most
``capacity`` counters: a batch's exact counts are added, and whenever more
than ``capacity`` counters exist the (capacity+1)-th largest count is
subtracted from all of them and non-positive ones are dropped.  Every
estimate then undercounts by at most (partition rows) / (capacity + 1).
Partition summaries are summed by an ordinary aggregate, so the total
undercount stays below N / (capacity + 1) for N values overall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.sources import work_root

_SUMMARY_SCHEMA = "item string, est long"


def _summarise(column: str, capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            values = batch[column]
            total += len(values)
            counters = counters.add(values.value_counts(), fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = int(counters.nlargest(capacity + 1).iloc[-1])
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"item": counters.index.astype(str), "est": counters.to_numpy(dtype="int64")})
        # The partition's value count travels as a row with a NULL item.
        yield pd.concat([out, pd.DataFrame({"item": [None], "est": [total]})], ignore_index=True)

    return run


def heavy_hitters(
    values: DataFrame,
    column: str,
    support: float = 0.001,
    error: float = 0.0001,
) -> DataFrame:
    """Items whose frequency is at least ``support`` of all values -> item, est_count.

    Every item with a true count of at least ``support * N`` is listed; no
    item with a count below ``(support - 2 * error) * N`` is; and each
    estimate lies within ``error * N`` below the true count.  NULL values
    are not items.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    capacity = math.ceil(1.0 / error)
    summaries = values.select(F.col(column).cast("string").alias(column)).filter(F.col(column).isNotNull())
    merged = (
        summaries.mapInPandas(_summarise(column, capacity), _SUMMARY_SCHEMA)
        .groupBy("item")
        .agg(F.sum("est").alias("est_count"))
    )
    # At most capacity + 1 rows per partition: written once, so the pass over
    # the values runs once for both the total and the result.
    work_root(values.sparkSession)  # a local session may have no checkpoint folder yet
    merged = merged.checkpoint()
    total = merged.filter(F.col("item").isNull()).select("est_count").scalar()
    # Listed items' estimates exceed support*N - error*N; excluded ones stay below it.
    threshold = (support - error) * total
    return merged.filter(F.col("item").isNotNull() & (F.col("est_count") >= threshold))
