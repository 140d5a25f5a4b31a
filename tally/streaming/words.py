"""Word counts kept current over text lines arriving as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import word_tokens
from tally.sources import fresh_dir
from tally.sources.fs import stream_source
from tally.sources.tables import table_path
from tally.streaming.sinks import publish_totals, read_totals, run_available


def stream_word_counts(lines: DataFrame, column: str = "line") -> DataFrame:
    """Case-folded word counts of lines: of a batch, or running over a stream (update mode)."""
    words = lines.select(F.explode(word_tokens(column, lower=False)).alias("word"))
    return words.groupBy(F.lower("word").alias("word")).count()


def streaming_word_count(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Count words over the Parquet line files at ``source`` as they arrive.

    Each micro-batch's new lines are counted on their own and added to the
    totals in ``out``, so the stream keeps no state per word.  The checkpoint keeps
    the files read, so a restart neither loses nor repeats lines.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(stream_source(spark, source)).select("line")
    writer = lines.writeStream.outputMode("append").foreachBatch(publish_totals(out, ["word"], stream_word_counts))
    run_available(writer, checkpoint)
    totals = read_totals(spark, out, ["word"])
    return stream_word_counts(spark.createDataFrame([], "line string")) if totals is None else totals


def streaming_word_count_job(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_dir(spark, "streaming-word-count")
    return streaming_word_count(spark, table_path(root, "doc_lines"), f"{work}/counts", f"{work}/checkpoint")
