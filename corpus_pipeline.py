"""Prepare a folder's documents for training: filter, deduplicate, mix and tokenise.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables, and returns the documents it keeps with all their
columns.  The last one writes token files and returns one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import decontamination, mixing, near_dedup, token_store, toxicity
from tally.llm.staging import staged
from tally.sources import fresh_dir, read_table


def _with_ids(docs: DataFrame) -> DataFrame:
    """Move ``doc_id`` to ``given_id`` and give rows without one an id made from their text.

    Such ids are greater than any other, and rows of equal text share one.
    """
    made = F.lit(1 << 62) + F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(1 << 62))
    return docs.withColumn("given_id", F.col("doc_id")).withColumn("doc_id", F.coalesce(F.col("doc_id").cast("bigint"), made))


def _without(docs: DataFrame, ids: DataFrame, label: str) -> DataFrame:
    """Rows of :func:`_with_ids` less those whose doc_id is in ``ids``, with their own doc_id again.

    The number of ids grows with the input, so they are never broadcast.
    """
    kept = docs.join(staged(ids.select("doc_id").distinct(), label).hint("merge"), "doc_id", "left_anti")
    return kept.withColumn("doc_id", F.col("given_id")).select(*[c for c in docs.columns if c != "given_id"])


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that the toxicity model, trained on the folder's labels, rejects."""
    model = toxicity.train_toxicity(docs, read_table(spark, root, "labels"))
    return toxicity.score_toxicity(docs, model).where(F.col("toxicity") < toxicity.THRESHOLD).drop("toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    A document without an id stays if no other one has its words; of equal
    texts without an id, one stays.  Texts without words are no copies.
    """
    rows = _with_ids(docs)
    single = F.col("given_id").isNotNull() | ~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    rows = rows.where(single).unionByName(rows.where(~single).dropDuplicates(["doc_id"]))
    return _without(rows, near_dedup.near_duplicates(rows).where("NOT kept"), "near-copies")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that hold ten words in a row of a benchmark item."""
    rows = _with_ids(docs)
    found = decontamination.find_benchmark_passages(rows, read_table(spark, root, "benchmark"))
    return _without(rows, found.where("contaminated"), "contaminated")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Bring sources to their target shares: a document comes as often as the mix takes it, rounded.

    Rows are sorted by the slot of the mix where each copy of a document
    begins, so that the written files hold the sources interleaved.
    """
    rows = _with_ids(docs)
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    taken = mixing.mix(rows).groupBy("doc_id").agg(F.max(times).alias("times"), F.max("slots.slot").alias("slots"))
    chosen = rows.join(taken.where("times > 0"), "doc_id").withColumn("nth", F.explode(F.sequence(F.lit(0), F.col("times") - 1)))
    # All passes over a source take a document's pieces in the same order.
    first = F.element_at("slots", F.floor(F.col("nth") * F.size("slots") / F.col("times")).cast("int") + 1)
    return chosen.orderBy(first, "doc_id").withColumn("doc_id", F.col("given_id")).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write token files in the order of the files of ``docs``.

    Returns each document's place, length and checksum in the token files, and their folder.
    """
    path = fresh_dir(spark, "token-files")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    file = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("bigint")
    placed = docs.select("doc_id", "text", file.alias("file"), F.col("_metadata.row_index").alias("row"))
    return token_store.token_files_summary(placed, vocabulary, path, order=("file", "row")).withColumn("path", F.lit(path))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of the folder ``root``; each result is written before the next stage."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
