"""Result tables of streams: totals per key, brought up to date batch by batch.

A micro-batch's rows are summed up on their own, so the stream keeps no state
per key and late rows count like any others.  The sums are added to the totals
that the table already has, and the new totals of the touched keys are stored
under the batch's number.  Every ``FULL_EVERY``-th batch stores the totals of
all keys, so readers never go further back than that.  Writing a batch
overwrites only its own folder, and reads only earlier ones, so a batch that is
replayed after a restart gives the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tally.sources.fs import child_dirs

BATCH_COLUMN = "batch_id"
FULL_EVERY = 20


def stored_batches(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the batches stored under ``path``, ascending."""
    prefix = f"{BATCH_COLUMN}="
    return sorted(int(d[len(prefix) :]) for d in child_dirs(spark, path) if d.startswith(prefix))


def read_totals(spark: SparkSession, out: str, keys: Sequence[str], before: int | None = None) -> DataFrame | None:
    """Current totals per key of a table written by :func:`publish_totals`; None when it is empty.

    ``before`` leaves out batches from that number on.  A NULL key is one key.
    """
    batches = [b for b in stored_batches(spark, out) if before is None or b < before]
    if not batches:
        return None
    full = max(b for b in batches if b % FULL_EVERY == 0)
    rows = spark.read.option("basePath", out).parquet(*[f"{out}/{BATCH_COLUMN}={b}" for b in batches if b >= full])
    columns = [c for c in rows.columns if c != BATCH_COLUMN]
    latest = F.max(F.struct(BATCH_COLUMN, *[F.col(c) for c in columns if c not in keys])).alias("_row")
    return rows.groupBy(*keys).agg(latest).select(*[c if c in keys else F.col(f"_row.{c}").alias(c) for c in columns])


def publish_totals(
    out: str, keys: Sequence[str], summarise: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds ``summarise`` of each batch to the totals in ``out``.

    ``summarise`` must return the keys and additive values (sums and counts).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        sums = summarise(batch).persist()
        totals = sums
        before = read_totals(batch.sparkSession, out, keys, before=batch_id)
        if before is not None:
            if batch_id % FULL_EVERY:
                touched = sums.select(*[F.col(k).alias(f"_{k}") for k in keys])
                same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
                before = before.join(touched, same, "left_semi")
            values = [F.sum(c).alias(c) for c in sums.columns if c not in keys]
            totals = before.unionByName(sums).groupBy(*keys).agg(*values).select(*sums.columns)
        totals.write.mode("overwrite").parquet(f"{out}/{BATCH_COLUMN}={batch_id}")
        sums.unpersist()

    return write


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop (resumable via ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
