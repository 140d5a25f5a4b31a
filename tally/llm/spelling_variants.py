"""Spelling variants of words: frequent forms and the rare words one edit away.

The vocabulary is counted over all texts.  Two words that differ by one edit
agree before and after it, so each word is filed under what it has outside of
a few ranges of places, and near words meet in the range that holds the edit.

Files are sorted lists, and every list is searched for the near words of each
of its members by dynamic programming.  Members that share their first letters
lie in one stretch of the list, so a row of the edit matrix is computed once
for the stretch, from the row of the letters before; only the three entries
beside the diagonal can be 1 or less.  A stretch whose row exceeds one edit is
skipped.  The rows of all searches are computed at the same time with numpy.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.staging import staged
from tally.sources import read_table

MIN_LENGTH = 7  # letters
MIN_COUNT = 2
RATIO = 10  # how many times more frequent a word's form is, at least
DROPPED = 31  # one in so many words of a document loses a letter
RANGES = 4  # ranges of places in which a word's edit can lie

# Counts that a task holds before it passes them on.
HELD_WORDS = 200_000
# Letters of a list that are compared at once, and searches begun at once.
SLAB_LETTERS, SEARCHES = 1 << 21, 1 << 15

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))  # A-Z as a-z


def _count(min_length: int, dropped: int):
    find = re.compile(f"[a-zÀ-ÿ]{{{min_length},}}").findall

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                words = Counter(find((text.as_py() or "").encode(errors="replace").translate(_LOWER).decode()))
                prefix = zlib.crc32(f"{'' if doc_id.as_py() is None else doc_id}:".encode())
                for word, n in words.items():
                    number = zlib.crc32(word.encode(), prefix)
                    if number % dropped == 0:
                        at = number % len(word)
                        word = word[:at] + word[at + 1 :]
                        if len(word) < min_length:
                            continue
                    total[word] += n
                if len(total) > HELD_WORDS:
                    yield rows(total)
                    total.clear()
        yield rows(total)

    return run


def vocabulary(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, dropped: int = DROPPED) -> DataFrame:
    """Words of at least ``min_length`` letters and ``min_count`` occurrences in all texts -> word, n.

    Words are runs of ASCII letters and U+00C0 to U+00FF with A-Z lower-cased.
    One in ``dropped`` words of a document, chosen by a checksum of doc_id and
    word, is read with a letter missing, all its occurrences there alike, so
    the corpus holds misspellings whose right form is known.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    counted = texts.mapInArrow(_count(min_length, dropped), "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _lists(word: Column) -> Column:
    """The lists that a word belongs to -> array of (list, middle, longer, final).

    A list is for words of some length and those one letter ``longer``, and
    for edits in one range of places, of which one is the ``final`` one.  Its
    members agree outside the ``middle``.
    """
    size = F.length(word)

    def of_range(length: Column, k: int) -> Column:
        low, high = (F.floor((length + 1) * i / RANGES).cast("int") for i in (k, k + 1))
        behind = F.greatest(length - high, F.lit(0))
        outside = F.concat(F.substring(word, F.lit(1), low), F.lit("|"), F.substring(word, size - behind + 1, behind))
        return F.struct(
            F.concat_ws("|", length.cast("string"), F.lit(str(k)), outside).alias("list"),
            F.substring(word, low + 1, size - behind - low).alias("middle"),
            (size > length).alias("longer"),
            F.lit(k == RANGES - 1).alias("final"),
        )

    return F.array(*[of_range(size - less, k) for less in (0, 1) for k in range(RANGES)])


def near_in_lists(middles: np.ndarray, lists: np.ndarray, longer: np.ndarray, final: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of list members that are one edit apart -> positions of both.

    ``middles`` (fixed-width text) must be distinct and sorted within each of
    the ``lists`` (ascending numbers).  Searches start from members that
    aren't ``longer``.  Equally long pairs come in both orders, others with the
    shorter first.  A letter inserted behind the middle belongs to the next
    range of places, unless this is the final one.
    """
    n, width = len(middles), middles.dtype.itemsize // 4
    letters = np.zeros((n, width + 2), np.uint32)
    letters[:, :width] = middles.view(np.uint32).reshape(n, width)
    size = np.char.str_len(middles)
    # Letters that a member shares with the one before it; -1 at the start of a list.
    differs = letters[1:] != letters[:-1]
    shared = np.r_[-1, np.where(lists[1:] != lists[:-1], -1, differs.argmax(axis=1))]
    bounds = np.r_[np.flatnonzero(shared < 0), n]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    starters = np.flatnonzero(~longer)
    for part in range(0, len(starters), SEARCHES):
        probe = starters[part : part + SEARCHES]
        own = np.searchsorted(bounds, probe, side="right")
        first, last = bounds[own - 1], bounds[own]  # the stretch that may still hold near words
        # The matrix row's entries before, on and behind the diagonal; 2 stands for more, too.
        left, on, right = (np.full(len(probe), value, np.int8) for value in (2, 0, 1))
        for depth in range(width + 1):
            # A member that ends here comes first in its stretch.
            ends = size[first] == depth
            beside = size[probe] - depth
            hit = ends & (np.abs(beside) <= 1) & (np.choose(np.clip(beside + 1, 0, 2), [left, on, right]) == 1)
            found.append((probe[hit], first[hit]))
            first = first + ends
            probe, first, last, left, on, right = (x[first < last] for x in (probe, first, last, left, on, right))
            if len(probe) == 0:
                break
            # Part each stretch by the next letter.
            heads = np.r_[np.flatnonzero(shared <= depth), n]
            begin = np.searchsorted(heads, first)
            times = np.searchsorted(heads, last) - begin
            owner = np.repeat(np.arange(len(probe)), times)
            head = begin[owner] + np.arange(len(owner)) - (np.cumsum(times) - times)[owner]
            probe, left, on, right = probe[owner], left[owner], on[owner], right[owner]
            first, last = heads[head], heads[head + 1]
            letter = letters[first, depth]
            before = np.minimum(on + 1, left + (letters[probe, depth - 1] != letter)) if depth else on + 1
            same = np.minimum(np.minimum(right, before) + 1, on + (letters[probe, depth] != letter))
            after = np.minimum(same + 1, right + (letters[probe, depth + 1] != letter))
            alive = np.minimum(np.minimum(before, same), after) <= 1
            probe, first, last = probe[alive], first[alive], last[alive]
            left, on, right = (np.minimum(x[alive], 2).astype(np.int8) for x in (before, same, after))
    a, b = (np.concatenate([np.zeros(0, np.int64), *(f[k] for f in found)]) for k in (0, 1))
    behind = (size[b] > size[a]) & ((letters[a, :width] == letters[b, :width]) | (np.arange(width) >= size[a][:, None])).all(axis=1)
    own_range = ~behind | final[a]
    return a[own_range], b[own_range]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of rows sorted by list and middle -> word, near, near_n."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        # The last list of a batch may go on in the next one.
        names = batch.column("list")
        cut = pc.index(names, names[-1]).as_py()
        if cut:
            yield from _search_lists([*held, batch.slice(0, cut)])
            held = []
        elif held and held[-1].column("list")[-1] != names[0]:
            yield from _search_lists(held)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield from _search_lists(held)


def _search_lists(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches).combine_chunks()
    names = rows.column("list").chunk(0)
    starts = np.r_[True, pc.not_equal(names[1:], names[:-1]).to_numpy(zero_copy_only=False)]
    number = np.cumsum(starts) - 1
    several = np.bincount(number)[number] > 1
    rows, number = rows.filter(pa.array(several)), number[several]
    if len(number) == 0:
        return
    size = pc.utf8_length(rows.column("middle")).to_numpy()
    stops = np.r_[np.flatnonzero(number[1:] != number[:-1]) + 1, len(number)]
    widest = np.maximum.reduceat(size, np.r_[0, stops[:-1]])
    low = list_at = 0
    while low < len(number):
        # As many whole lists as the limit allows, one at least.
        letters = np.maximum.accumulate(widest[list_at:]) * (stops[list_at:] - low)
        list_at += max(1, int(np.searchsorted(letters, SLAB_LETTERS)))
        part = rows.slice(low, stops[list_at - 1] - low)
        middles = np.array(part.column("middle").to_pylist(), dtype=np.str_)
        longer, final = (part.column(c).to_numpy() for c in ("longer", "final"))
        a, b = near_in_lists(middles, number[low : stops[list_at - 1]], longer, final)
        unequal = longer[b]
        a, b = np.r_[a, b[unequal]], np.r_[b, a[unequal]]
        near = part.take(pa.array(b))
        columns = [part.column("word").take(pa.array(a)), near.column("word"), near.column("n")]
        yield from pa.Table.from_arrays(columns, names=["word", "near", "near_n"]).to_batches()
        low = stops[list_at - 1]


def near_words(words: DataFrame) -> DataFrame:
    """Ordered pairs of ``words`` (word, n) that are one edit apart -> word, near, near_n.

    An edit inserts, deletes or replaces one letter.  ``word`` must be unique
    and hold ``MIN_LENGTH`` letters or so: the shorter a word, the less tells
    its lists apart.  A list's members differ within a quarter of their
    length only, so its size is limited by the alphabet, not by the input.
    """
    # A word's lists are many times its size, so few tasks would read too many words each.
    filed = words.repartition("word").select("word", "n", F.explode(_lists(F.col("word"))).alias("filed")).select("filed.*", "word", "n")
    dealt = filed.repartition("list").sortWithinPartitions("list", "middle")
    return dealt.mapInArrow(_search, "word string, near string, near_n bigint")


def group_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Group ``words`` (word, n) around their frequent forms -> word, form, root, n, n_near, form_n.

    ``n_near`` counts the words that are one edit away.  The most frequent of
    them, at a tie the first by code points, is the word's ``form`` if it is at
    least ``ratio`` times as frequent; ``form_n`` is its frequency.  ``root``
    is the last word when forms are followed from ``word``, or ``word`` itself.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"),
        F.when(frequent, -F.col("best.less")).alias("form_n"),
    )
    found = staged(found, "variants")
    roots = staged(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    # Each form is ``ratio`` times as frequent, which limits how many can follow each other; a round doubles the steps taken.
    most = found.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, ratio) + 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants of the words of ``docs`` (doc_id, text); see :func:`vocabulary` and :func:`group_variants`.

    Other columns are ignored.  Null and empty texts have no words, repeated
    rows count each, and a row without a doc_id has an empty one.
    """
    return group_variants(staged(vocabulary(docs), "vocabulary"))


def spelling_variants_job(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants of the words of all documents in the folder ``root``."""
    return spelling_variants(read_table(spark, root, "documents"))
