"""One document of each group of equal texts, by Grace hash deduplication.

Texts are dealt to buckets by a hash.  Each bucket fills an open-addressing
table of bounded size that compares complete contents.  What no longer fits
goes to spill files in the shared work folder, is dealt out again by another
hash, and so on until every bucket fits.  A content that got into a table
meets all its copies there, because tables never evict, so no level has to
look back at an earlier one.

Copies within one Arrow batch are merged before the shuffle, so a text that
makes up a large part of all rows does not fill its bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.staging import staged
from tally.sources import read_table

TABLE_BYTES = 96 << 20  # of contents in one task's table


def one_space(text: bytes) -> bytes:
    """Replace each run of ASCII white space by one space."""
    words = text.split()
    if not words:
        return b" " if text else b""
    head = b" " if text[:1] in (b" ", b"\t", b"\n", b"\v", b"\f", b"\r") else b""
    tail = b" " if text[-1:] in (b" ", b"\t", b"\n", b"\v", b"\f", b"\r") else b""
    return head + b" ".join(words) + tail


class ContentTable:
    """Open-addressing hash table from complete contents to group totals.

    Slots are probed one after another from the place that the content's
    digest names.  ``add`` returns False when a new content would exceed the
    table's size in bytes; the first content is always admitted.
    """

    def __init__(self, max_bytes: int):
        self.max_bytes, self.bytes = max_bytes, 0
        self.slots = [-1] * 1024
        self.contents: list[bytes] = []
        self.digests: list[bytes] = []
        self.least: list[int | None] = []
        self.sizes: list[int] = []

    def _slot(self, digest: bytes, content: bytes) -> int:
        mask = len(self.slots) - 1
        at = int.from_bytes(digest[-8:], "little") & mask
        while (entry := self.slots[at]) >= 0 and self.contents[entry] != content:
            at = (at + 1) & mask
        return at

    def add(self, digest: bytes, content: bytes, doc_id: int | None, n: int) -> bool:
        at = self._slot(digest, content)
        entry = self.slots[at]
        if entry >= 0:
            old = self.least[entry]
            self.least[entry] = doc_id if old is None else old if doc_id is None else min(old, doc_id)
            self.sizes[entry] += n
            return True
        if self.contents and self.bytes + len(content) > self.max_bytes:
            return False
        self.slots[at] = len(self.contents)
        self.contents.append(content)
        self.digests.append(digest)
        self.least.append(doc_id)
        self.sizes.append(n)
        self.bytes += len(content) + 200
        if 2 * len(self.contents) > len(self.slots):
            self.slots = [-1] * (2 * len(self.slots))
            for i, (d, c) in enumerate(zip(self.digests, self.contents)):
                self.slots[self._slot(d, c)] = i
        return True


_GROUPS = pa.schema([("digest", pa.binary()), ("content", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64())])
_GROUP_FIELDS = "digest binary, content binary, keep_id bigint, group_size bigint"


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(_GROUPS)], schema=_GROUPS)


def _contents(batch: pa.RecordBatch) -> Iterator[tuple[int | None, bytes]]:
    texts = batch.column("text").cast(pa.large_binary())
    for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts):
        yield doc_id, one_space(text.as_py() or b"")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of every row's content."""
    for batch in batches:
        found = [hashlib.sha256(content).digest() for _, content in _contents(batch)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], names=["doc_id", "digest"])


def _merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per content of each batch."""
    for batch in batches:
        table = ContentTable(1 << 62)
        for doc_id, content in _contents(batch):
            table.add(hashlib.sha256(content).digest(), content, doc_id, 1)
        yield _batch(list(zip(table.digests, table.contents, table.least, table.sizes)))


def _fill_table(max_bytes: int):
    """Groups of one bucket (content null), and rows that didn't fit (content kept)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ContentTable(max_bytes)
        for batch in batches:
            spilled = [r for r in zip(*(c.to_pylist() for c in batch.columns)) if not table.add(*r)]
            if spilled:
                yield _batch(spilled)
        for i in range(0, len(table.digests), 10_000):
            part = slice(i, i + 10_000)
            yield _batch([(d, None, k, n) for d, k, n in zip(table.digests[part], table.least[part], table.sizes[part])])

    return run


def deduplicate(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Groups of equal texts -> doc_id, keep_id, group_size, kept, text_sha256.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Texts are
    equal when they are after replacing each run of ASCII white space by one
    space; a null text is an empty one.  Returns a row per row of ``docs``.
    Of a group, the row with the smallest doc_id is ``kept``; rows that repeat
    that doc_id are kept too.  A row without a doc_id is kept only when no row
    of its group has one.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pending, groups, level = texts.mapInArrow(_merge_copies, _GROUP_FIELDS), None, 0
    while True:
        bucket = F.xxhash64("digest", F.lit(level))
        done = staged(pending.repartition(bucket).mapInArrow(_fill_table(table_bytes), _GROUP_FIELDS), "buckets")
        fitted = done.where("content IS NULL").drop("content")
        groups = fitted if groups is None else groups.unionByName(fitted)
        pending, level = done.where("content IS NOT NULL"), level + 1
        if pending.isEmpty():
            break
    rows = texts.mapInArrow(_digests, "doc_id bigint, digest binary")
    return rows.join(groups, "digest", "left").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def deduplicate_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts among all documents of the folder ``root``."""
    return deduplicate(read_table(spark, root, "documents"))
