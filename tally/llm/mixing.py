"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a row of slots of equally many words.  Slot k belongs to the
source in whose share of [0, 1) the k-th point of the golden-ratio sequence
falls, so every stretch of the mix holds the sources in nearly their target
shares.  The documents of a source, in a fixed random order, form one line of
words that is cut into blocks as long as a slot.  The r-th slot of a source
takes its r-th block, starting over when the blocks run out.

Only DataFrame functions are used.  Ranks and running totals over a source are
taken in two steps, within buckets and over the buckets' totals, so no task
holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.staging import staged
from tally.sources import read_table

GOLDEN = 0.6180339887498949
BLOCK_WORDS = 256
SLOT_RANGE = 1 << 14  # slots whose ranks are taken together
BUCKET_WORDS = 1 << 20  # of a source's documents whose places are taken together
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def weighted_sources(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Total size and weight per source -> number, source, source_size, weight.

    Sources are numbered from 0 by code point, null last; ``weights`` repeat
    along the numbers.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("number"), F.lit(len(weights))) + 1)
    return sources.withColumn("number", number).select("number", "source", "source_size", weight.alias("weight"))


def add_targets(sources: DataFrame, share: float = SHARE, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add to each source its ``target``, the words that it gives to the mix.

    ``share`` times the sum of all sizes is dealt out by weight.  No source
    gets more than ``most_repeats`` times its size; what it can't take goes to
    the others by weight, until none has too much.  In closed form: in order of
    cap over weight, the first sources get their cap, all others one rate times
    their weight.
    """
    cap = F.col("source_size") * F.lit(float(most_repeats))
    order = Window.orderBy(cap / F.col("weight"), "number")  # one row per source
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    left = total * F.lit(float(share)) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    rate = left / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # The first source that its rate doesn't fill sets the rate of all after it.
    rated = sources.withColumn("rate", rate)
    open_rate = F.when(F.col("rate") * F.col("weight") < cap, F.col("rate"))
    final = F.first(open_rate, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rated.withColumn("target", F.coalesce(F.least(final * F.col("weight"), cap), cap)).drop("rate")


def schedule(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix -> slot, number, block, words.

    ``sources`` has number, source_size and target.  A slot takes the first
    ``words`` words of block ``block`` of source ``number``.  Every source
    gets exactly the slots that its target needs: those the sequence deals it
    beyond that are left out, and the few it lacks, because the points aren't
    perfectly even, follow at the end.
    """
    spark = sources.sparkSession
    size, target = F.col("source_size"), F.round("target").cast("bigint")
    passes = F.floor(F.col("words") / size)
    needs = (
        sources.select("number", "source_size", target.alias("words"))
        .where("words > 0")
        .withColumn("blocks", F.ceil(size / block_words))
        .withColumn("need", passes * F.col("blocks") + F.ceil((F.col("words") - passes * size) / block_words))
    )
    line = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per source
    needs = staged(needs.withColumn("stop", F.sum("need").over(line)), "mix-needs")
    total = needs.agg(F.max("stop")).first()[0] or 0

    # A point is matched with the sources in its thousandth of [0, 1), then with their exact shares.
    cell = lambda x: F.floor(x * 1000).cast("int")
    share = needs.select("number", ((F.col("stop") - F.col("need")) / F.lit(max(total, 1))).alias("low"), (F.col("stop") / F.lit(max(total, 1))).alias("high"))
    cells = share.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))))
    points = spark.range(total).select(F.col("id").alias("slot"), F.pmod((F.col("id") + 1) * F.lit(GOLDEN), F.lit(1.0)).alias("at"))
    dealt = points.withColumn("cell", cell(F.col("at"))).join(cells, "cell").where("at >= low AND at < high")
    dealt = dealt.select("slot", "number", F.floor(F.col("slot") / SLOT_RANGE).alias("range"))

    counts = staged(dealt.groupBy("number", "range").agg(F.count("*").alias("n")), "mix-ranges")
    earlier = Window.partitionBy("number").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    counts = counts.select("number", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), "n")
    inside = F.row_number().over(Window.partitionBy("number", "range").orderBy("slot")) - 1
    ranked = dealt.withColumn("inside", inside).join(counts, ["number", "range"])
    ranked = ranked.select("slot", "number", (F.col("before") + F.col("inside")).alias("rank"))

    got = needs.join(counts.groupBy("number").agg(F.sum("n").alias("got")), "number", "left").select("number", "need", F.coalesce("got", F.lit(0)).alias("got"))
    lacking = got.where("got < need").select("number", F.explode(F.sequence("got", F.col("need") - 1)).alias("rank"))
    ranked = ranked.unionByName(lacking.select((F.lit(total) + F.col("rank")).alias("slot"), "number", "rank"))

    block = F.pmod("rank", "blocks")
    start = F.floor(F.col("rank") / F.col("blocks")) * F.col("source_size") + block * block_words
    taken = F.least(F.lit(block_words), F.col("source_size") - block * block_words, F.col("words") - start)
    return ranked.join(needs, "number").where("rank < need").select("slot", "number", block.alias("block"), taken.alias("words"))


def source_lines(sizes: DataFrame, sources: DataFrame, seed: int = 0) -> DataFrame:
    """Where each document lies in its source's line of words.

    ``sizes`` has doc_id, source and size.  Returns its rows of a size above 0
    with number, source_size, target and ``start``, the words of the source's
    documents before this one in an order fixed by ``seed``.
    """
    shuffled = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))  # in [0, 1)
    rows = (
        sizes.where("size > 0")
        .join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .drop("name")
        .withColumn("key", shuffled)
        .withColumn("bucket", F.floor(F.col("key") * F.ceil(F.col("source_size") / BUCKET_WORDS)))
    )
    totals = rows.groupBy("number", "bucket").agg(F.sum("size").alias("n"))
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier("number").orderBy("bucket")), F.lit(0))  # one row per bucket
    inside = F.coalesce(F.sum("size").over(earlier("number", "bucket").orderBy("key", "doc_id", "size")), F.lit(0))
    placed = rows.withColumn("inside", inside).join(totals.select("number", "bucket", before.alias("before")), ["number", "bucket"])
    return placed.withColumn("start", F.col("before") + F.col("inside")).drop("key", "bucket", "inside", "before")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mix as pieces of documents, and what each document gives to it.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  Returns a row per row of ``docs``: doc_id, source, size (its
    words), source_size, target (of its source), taken (its words in the mix,
    repeats counted) and slots (array of slot, from, to: where in the mix
    which of its words lie, in order of slots).  A null or empty text has size
    0 and isn't taken.  Documents without a source are a source of their own.
    Rows that share a doc_id are separate documents.  The same documents and
    seed always give the same mix.
    """
    sizes = staged(docs.select("doc_id", "source", word_count(F.col("text").cast("string")).alias("size")), "mix-sizes")
    sources = staged(add_targets(weighted_sources(sizes, weights), share), "mix-sources")
    lines = source_lines(sizes, sources, seed)
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = lines.withColumn("block", F.explode(F.sequence(first, last)))
    low = F.greatest(F.col("start") - F.col("block") * block_words, F.lit(0))
    high = F.least(F.col("start") + F.col("size") - F.col("block") * block_words, F.col("words"))
    offset = F.col("block") * block_words - F.col("start")
    used = F.col("slot").isNotNull() & (high > low)
    piece = F.when(used, F.struct("slot", (low + offset).alias("from"), (high + offset).alias("to")))
    found = (
        pieces.join(schedule(sources, block_words), ["number", "block"], "left")
        .groupBy("doc_id", "source", "size", "source_size", "target", "number", "start")
        .agg(F.coalesce(F.sum(F.when(used, high - low)), F.lit(0)).alias("taken"), F.sort_array(F.collect_list(piece)).alias("slots"))
    )
    empty = sizes.where("size = 0").join(
        sources.select(F.col("source").alias("name"), "source_size", "target"), F.col("source").eqNullSafe(F.col("name"))
    )
    columns = ["doc_id", "source", "size", "source_size", "target"]
    none = F.array().cast(found.schema["slots"].dataType)
    return found.select(*columns, "taken", "slots").unionByName(empty.select(*columns, F.lit(0).cast("bigint").alias("taken"), none.alias("slots")))


def mix_job(spark: SparkSession, root: str) -> DataFrame:
    """What each document of the folder ``root`` gives to the mix of its sources."""
    return mix(read_table(spark, root, "documents")).drop("slots", "source")
