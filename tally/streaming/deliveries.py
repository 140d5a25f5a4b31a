"""Streaming analyses of the ball-by-ball delivery feed and the scorers' feed.

Both store times without a time zone, and windows are taken on them as they
are, so the session's time zone has no effect.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tally.sources import fresh_dir
from tally.sources.delimited import NULL_MARKER, TIMESTAMP_FORMAT, TIMESTAMP_NTZ_FORMAT
from tally.sources.fs import exists, stream_source
from tally.sources.schemas import schema_of
from tally.sources.tables import table_path
from tally.streaming.sinks import BATCH_COLUMN, publish_totals, read_totals, run_available, stored_batches

INNINGS_COLUMNS = ["match_id", "inning", "runs", "wickets", "legal_balls"]
WINDOW_COLUMNS = ["window_start", "window_end", "batting_team", "balls", "runs"]
INNINGS_KEYS, WINDOW_KEYS = INNINGS_COLUMNS[:2], WINDOW_COLUMNS[:3]

# Files of one micro-batch, which bounds its size when a backlog has piled up.
FILES_PER_BATCH = 200
SCORER_FEED = "ball_id long, match_id long, inning int, batting_team string, total_runs int, ball_ts timestamp_ntz, ingest_ts timestamp_ntz"


def read_feed(
    spark: SparkSession, source: str, max_files_per_trigger: int = FILES_PER_BATCH, schema: StructType | None = None
) -> DataFrame:
    """A feed stored as Parquet files in ``source``, as a stream; the delivery feed unless ``schema`` says otherwise."""
    schema = schema or schema_of("deliveries")
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    # Only the declared columns: folder names such as part=2 add none.
    return reader.parquet(stream_source(spark, source)).select(*schema.fieldNames())


def innings_sums(balls: DataFrame) -> DataFrame:
    """Runs, wickets and legal balls per match innings of a set of deliveries."""
    legal = F.col("extras_kind").isNull() | ~F.col("extras_kind").isin("wides", "noballs")
    return balls.groupBy("match_id", "inning").agg(
        F.coalesce(F.sum("total_runs"), F.lit(0)).cast("long").alias("runs"),
        F.count_if(F.col("player_out") != "NA").alias("wickets"),
        F.count_if(legal).alias("legal_balls"),
    )


def _store_new_balls(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Store the rows of a batch that no earlier batch had, and return them.

    Resends carry the same arrival time, so only rows of the batch's own span
    of time are searched, however late it is: Parquet's statistics rule out the
    files of batches that lie outside it.
    """
    spark, columns = batch.sparkSession, batch.columns
    fresh = batch.distinct()
    if any(b < batch_id for b in stored_batches(spark, path)):
        # As text, because Python's times would take on the session's time zone.
        span = [limit("ingest_ts").cast("string") for limit in (F.min, F.max)]
        first, last = (F.lit(t).cast(batch.schema["ingest_ts"].dataType) for t in batch.agg(*span).first())
        stored = StructType([*batch.schema.fields]).add(BATCH_COLUMN, "long")
        seen = spark.read.schema(stored).parquet(path).where(F.col(BATCH_COLUMN) < batch_id)
        at = F.col("ingest_ts")
        seen = seen.where(at.isNull() | at.between(first, last))
        seen = seen.select(*[F.col(c).alias(f"_{c}") for c in columns])
        fresh = fresh.join(seen, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]), "left_anti")
    target = f"{path}/{BATCH_COLUMN}={batch_id}"
    fresh.write.mode("overwrite").parquet(target)
    return spark.read.schema(batch.schema).parquet(target)


def live_innings_totals(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Keep per-innings runs, wickets and legal balls of the feed at ``source`` current.

    Rows equal in every column count once, whichever batches they come in:
    each batch's new rows are kept in ``out``/balls, and later batches are
    compared with those of the same arrival times.  ``out``/totals holds the
    current totals after every batch.  ``checkpoint`` holds the stream's
    progress, so a restarted run neither loses nor double counts rows.
    """

    def new_sums(batch_id: int):
        return lambda batch: innings_sums(_store_new_balls(batch, batch_id, f"{out}/balls"))

    def update(batch: DataFrame, batch_id: int) -> None:
        publish_totals(f"{out}/totals", INNINGS_KEYS, new_sums(batch_id))(batch, batch_id)

    run_available(read_feed(spark, source, max_files_per_trigger).writeStream.foreachBatch(update), checkpoint)
    totals = read_totals(spark, f"{out}/totals", INNINGS_KEYS)
    return innings_sums(spark.createDataFrame([], schema_of("deliveries"))) if totals is None else totals


def window_sums(balls: DataFrame, time: str = "ingest_ts", width: str = "15 minutes") -> DataFrame:
    """Balls and runs per batting team in consecutive windows of the column ``time``.

    Windows are aligned to the hour for widths that divide it; the start is
    inclusive, the end exclusive.  Rows without a time are in no window.
    """
    return (
        balls.where(F.col(time).isNotNull())
        .groupBy(F.window(time, width).alias("w"), "batting_team")
        .agg(F.count("*").alias("balls"), F.coalesce(F.sum("total_runs"), F.lit(0)).cast("long").alias("runs"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "batting_team", "balls", "runs")
    )


def _stream_windows(feed: DataFrame, out: str, checkpoint: str, summarise) -> DataFrame:
    spark = feed.sparkSession
    run_available(feed.writeStream.foreachBatch(publish_totals(out, WINDOW_KEYS, summarise)), checkpoint)
    totals = read_totals(spark, out, WINDOW_KEYS)
    return summarise(spark.createDataFrame([], feed.schema)) if totals is None else totals


def deliveries_per_window(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    width: str = "15 minutes",
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Balls and runs per batting team and arrival window of the feed at ``source``, kept current in ``out``.

    Every row counts, in whatever order and batches the files are read.
    """
    feed = read_feed(spark, source, max_files_per_trigger)
    return _stream_windows(feed, out, checkpoint, lambda batch: window_sums(batch, "ingest_ts", width))


def late_ball_watermark(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    width: str = "15 minutes",
    delay: str = "30 minutes",
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Balls and runs per batting team and bowling window of the scorers' feed, without late balls.

    A ball is late when it arrived more than ``delay`` after the end of its
    window.  Its own two times decide that while the stream runs, so the result
    doesn't depend on how the stream is cut into batches, as it would with a
    watermark over the rows seen so far.
    """

    def in_time(batch: DataFrame) -> DataFrame:
        end = F.window("ball_ts", width)["end"]
        return window_sums(batch.where(F.col("ball_ts").isNotNull()).where(F.col("ingest_ts") <= end + F.expr(f"INTERVAL {delay}")), "ball_ts", width)

    feed = read_feed(spark, source, max_files_per_trigger, StructType.fromDDL(SCORER_FEED))
    return _stream_windows(feed, out, checkpoint, in_time)


@dataclass
class FeedLoad:
    """Where a feed load put its rows and its rejected lines."""

    table: str
    quarantine: str

    def rows(self, spark: SparkSession) -> DataFrame:
        return _read_batches(spark, self.table, schema_of("deliveries"))

    def rejected(self, spark: SparkSession) -> DataFrame:
        schema = StructType.fromDDL("file string, raw string")
        return _read_batches(spark, self.quarantine, schema).select("file", "raw")


def _read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch_id")


def ingest_delivery_feed(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> FeedLoad:
    """Load ball-by-ball CSV files from ``source`` into the table ``table``.

    Files have a header row and are read with the declared deliveries
    schema, never inferred.  A line whose field count is wrong or whose
    field does not parse as its type goes to ``quarantine`` with its file
    name and raw text instead, and so do all lines of a file whose header
    isn't the declared columns in their order.  Fields hold no line breaks, so
    many tasks can share a large file.  The file stream's log in ``checkpoint``
    records which files were loaded, so rerunning after a stop loads each
    file exactly once; each micro-batch's output replaces only its own
    folder, so a replayed batch is not duplicated.
    """
    corrupt = "_corrupt_record"
    fields = [f.name for f in schema_of("deliveries").fields]
    schema = StructType.fromJson(schema_of("deliveries").jsonValue()).add(corrupt, "string")
    options = {
        "escape": '"',
        "nullValue": NULL_MARKER,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": TIMESTAMP_FORMAT,
        "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": corrupt,
    }
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(source).select(F.col("value").alias("raw"), F.col("_metadata.file_path").alias("file")).where("raw <> ''")

    def load(batch: DataFrame, batch_id: int) -> None:
        # Both outputs come from one read of the batch's files.
        batch = batch.persist()
        header = F.col("raw") == ",".join(fields)
        right = batch.where(header).select(F.col("file").alias("_right")).distinct()
        row = F.from_csv("raw", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema), options)
        parsed = batch.where(~header).join(right, F.col("file") == F.col("_right"), "left").withColumn("row", row)
        good = F.col("_right").isNotNull() & F.col(f"row.{corrupt}").isNull()
        parsed.where(good).select(*[f"row.{f}" for f in fields]).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        parsed.where(~good).select("file", "raw").write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        batch.unpersist()

    run_available(lines.writeStream.foreachBatch(load), checkpoint)
    return FeedLoad(table=table, quarantine=quarantine)


# ---------------------------------------------------------------- jobs


def _feed_path(root: str) -> str:
    return table_path(root, "deliveries")


def live_innings_totals_job(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_dir(spark, "live-innings-totals")
    return live_innings_totals(spark, _feed_path(root), f"{work}/innings", f"{work}/checkpoint")


def deliveries_per_window_job(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_dir(spark, "deliveries-per-window")
    return deliveries_per_window(spark, _feed_path(root), f"{work}/totals", f"{work}/checkpoint")


def late_ball_watermark_job(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_dir(spark, "late-ball-watermark")
    return late_ball_watermark(spark, table_path(root, "scorer_feed"), f"{work}/windows", f"{work}/checkpoint")
