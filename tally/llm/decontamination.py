"""Benchmark passages inside documents, found by a prefix-filtered join.

Every benchmark item is cut into windows of ten words.  A document contains a
window only if it contains each of the window's short word runs, so it is
enough to look for one of them: the run that is rarest in the documents.  A
hit leaves one place where the window can lie; it must fit between the
document's first and last word, and is then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.words import ALPHANUMERIC, find_words, hash_runs, hash_spans, text_slices
from tally.sources import read_table

WINDOW = 10  # words
SHINGLE = 3  # words of the runs that are joined on

# Items are broadcast in blocks of about this many characters.  Each further
# block adds one more pass over the documents to the same stage.
BLOCK_CHARS = 8_000_000


class WindowIndex:
    """The windows of one block of items, ready to be looked up by shingle."""

    def __init__(self, items: list[tuple[str, str]], window: int, shingle: int):
        texts = pa.array([text for _, text in items], pa.string())
        self.names = [name for name, _ in items]
        found: dict[tuple, set[int]] = {}
        for row, data, offsets in text_slices(texts):
            starts, ends, first = find_words(data, offsets, ALPHANUMERIC)
            words = hash_spans(data, starts, ends)[0].tolist()
            for i in range(len(offsets) - 1):
                lo, hi = first[i], first[i + 1]
                for at in range(lo, max(hi - window, lo) + 1 if hi > lo else lo):
                    found.setdefault(tuple(words[at : min(at + window, hi)]), set()).add(row + i)
        self.windows = list(found)
        self.items = [sorted(found[w]) for w in self.windows]
        self.length = np.array([len(w) for w in self.windows], dtype=np.int64)
        self.words = np.zeros((len(self.windows), window), np.uint64)
        for i, w in enumerate(self.windows):
            self.words[i, : len(w)] = w
        self.width = np.minimum(self.length, shingle)
        self.shingles = [hash_runs(np.array(w, np.uint64), int(n)) for w, n in zip(self.windows, self.width)]
        self._sort(np.concatenate([*self.shingles, np.zeros(0, np.uint64)]))

    def _sort(self, keys: np.ndarray) -> None:
        self.keys = np.unique(keys)
        self.marked = np.zeros(1 << 20, bool)  # most runs of a document are ruled out here
        self.marked[self.keys >> np.uint64(44)] = True

    def look_up(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``shingles`` that hold a key, and which key."""
        at = np.flatnonzero(self.marked[shingles >> np.uint64(44)])
        if len(self.keys) == 0 or len(at) == 0:
            return at[:0], at[:0]
        key = np.minimum(np.searchsorted(self.keys, shingles[at]), len(self.keys) - 1)
        same = self.keys[key] == shingles[at]
        return at[same], key[same]

    def choose_rarest(self, counts: dict[int, int]) -> None:
        """Keep each window's rarest shingle as the only one it is found by."""
        chosen, self.place = [], np.zeros(len(self.windows), np.int64)
        for i, options in enumerate(self.shingles):
            self.place[i] = min(range(len(options)), key=lambda k: (counts.get(int(options[k]), 0), int(options[k])))
            chosen.append(options[self.place[i]])
        chosen = np.array(chosen, np.uint64)
        self.order = np.argsort(chosen, kind="stable")
        self._sort(chosen)
        self.begin = np.searchsorted(chosen[self.order], self.keys)
        self.number = np.searchsorted(chosen[self.order], self.keys, side="right") - self.begin
        self.shingles = None

    def find(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences in rows of words -> position of the first word, window."""
        places, windows = [], []
        ends = first[1:]
        for width in np.unique(self.width):
            at, key = self.look_up(hash_runs(words, int(width)))
            at, key = np.repeat(at, self.number[key]), np.repeat(key, self.number[key])  # one entry per window
            window = self.order[self.begin[key] + _nth(at)]
            start = at - self.place[window]
            row = np.searchsorted(first, at, side="right") - 1
            fits = (self.width[window] == width) & (start >= first[row]) & (start + self.length[window] <= ends[row])
            start, window = start[fits], window[fits]
            for k in range(self.words.shape[1]):
                inside = k < self.length[window]
                same = ~inside | (words[np.where(inside, start + k, 0)] == self.words[window, k])
                start, window = start[same], window[same]
            places.append(start)
            windows.append(window)
        if not places:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(places), np.concatenate(windows)


def _nth(at: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each run of equal values."""
    new = np.r_[True, at[1:] != at[:-1]][: len(at)]
    starts = np.flatnonzero(new)
    return np.arange(len(at)) - starts[np.cumsum(new) - 1] if len(at) else at


def _count_shingles(index):
    """Occurrences of the index's shingles in the documents of one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = index.value
        widths = [int(w) for w in np.unique(windows.width)]
        total = np.zeros(len(windows.keys), np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text")):
                starts, ends, _ = find_words(data, offsets, ALPHANUMERIC)
                words = hash_spans(data, starts, ends)[0]
                for width in widths:
                    _, key = windows.look_up(hash_runs(words, width))
                    total += np.bincount(key, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(windows.keys[seen].view(np.int64)), pa.array(total[seen])], names=["shingle", "n"])

    return run


def _mark(index):
    """Add one block's occurrences to each document's hit words and items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = index.value
        for batch in batches:
            counts, totals, hits, items = [], [], [], []
            bits, names, known = (batch.column(c) for c in ("hits", "items", "n_hit"))
            for row, data, offsets in text_slices(batch.column("text")):
                starts, ends, first = find_words(data, offsets, ALPHANUMERIC)
                words = hash_spans(data, starts, ends)[0]
                place, window = windows.find(words, first)
                inside = np.zeros(len(words) + 1, np.int64)
                np.add.at(inside, place, 1)
                np.add.at(inside, place + windows.length[window], -1)
                hit = np.cumsum(inside)[:-1] > 0
                owner = np.searchsorted(first, place, side="right") - 1
                by_row: dict[int, set[int]] = {}
                for r, w in set(zip(owner.tolist(), window.tolist())):
                    by_row.setdefault(r, set()).update(windows.items[w])
                for r in range(len(offsets) - 1):
                    n = int(first[r + 1] - first[r])
                    counts.append(n)
                    old = bits[row + r].as_py()
                    if r not in by_row:
                        totals.append(known[row + r].as_py())
                        hits.append(old)
                        items.append(names[row + r].as_py())
                        continue
                    mine = hit[first[r] : first[r + 1]]
                    if old:
                        mine = mine | np.unpackbits(np.frombuffer(old, np.uint8), count=n).astype(bool)
                    totals.append(int(mine.sum()))
                    hits.append(np.packbits(mine).tobytes())
                    items.append(sorted({*names[row + r].as_py(), *(windows.names[i] for i in by_row[r])}))
            done = {"n_words": counts, "n_hit": totals, "hits": hits, "items": items}
            yield pa.RecordBatch.from_arrays(
                [pa.array(done[f.name], f.type) if f.name in done else batch.column(f.name) for f in batch.schema], schema=batch.schema
            )

    return run


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, shingle: int = SHINGLE, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Benchmark items that occur in each document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  Returns one row per row of ``docs``:
    doc_id, n_words, n_hit (words inside any occurrence of a window), items
    (ids as strings, sorted by code point) and contaminated.

    Words are runs of ASCII letters and digits and non-ASCII characters, with
    A-Z lower-cased.  A window is ``window`` words of an item in a row, or all
    words of a shorter item.  Null and empty texts have no words: such a
    document is clean, such an item occurs nowhere.  Items without an id count
    as ``null``; items that share an id count as one.
    """
    spark = docs.sparkSession
    rows = docs.select(
        "doc_id",
        F.col("text").cast("string").alias("text"),
        F.lit(None).cast("bigint").alias("n_words"),
        F.lit(0).cast("bigint").alias("n_hit"),
        F.lit(None).cast("binary").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    for items in _item_blocks(benchmark, block_chars):
        index = WindowIndex(items, window, shingle)
        shared = spark.sparkContext.broadcast(index)
        counts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_count_shingles(shared), "shingle bigint, n bigint")
        # At most one row per shingle of the block comes back.
        counts = counts.groupBy("shingle").agg(F.sum("n").alias("n")).collect()
        index.choose_rarest({r.shingle % (1 << 64): r.n for r in counts})
        rows = rows.mapInArrow(_mark(spark.sparkContext.broadcast(index)), rows.schema)
    return rows.select("doc_id", "n_words", "n_hit", "items", (F.col("n_hit") > 0).alias("contaminated"))


def _item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in lists of about ``block_chars`` characters; at least one list."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")), F.coalesce(F.col("text").cast("string"), F.lit("")))
    block, size = [], 0
    for name, text in items.toLocalIterator():
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((name, text))
        size += len(text)
    yield block


def benchmark_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items in all documents of the folder ``root``, items as a count and a digest.

    ``items_sha256`` is the digest of the comma-joined item ids.
    """
    found = find_benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
