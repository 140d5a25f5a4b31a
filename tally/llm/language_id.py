"""Language of a text by rank-order profiles of letter n-grams.

A profile lists a language's most frequent runs of one to three letters, most
frequent first (Cavnar and Trenkle, 1994).  A text gets a profile of its own,
and the language whose profile puts the same n-grams in the most similar places
is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.sources import read_table

PROFILE = 400  # n-grams
UNKNOWN = "und"
_PIECE = 1 << 20  # characters of a text that are counted together


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of all texts together and how often each occurs.

    Capitals count as small letters.  An n-gram is a number that holds the code
    points of its letters, 21 bits each; 1 stands for the edge of a word.
    """
    found = []
    for text in texts:
        for at in range(0, len(text), _PIECE):
            points = np.frombuffer(text[at : at + _PIECE].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
            letters = np.where(_letters()[points], points, 1).astype(np.uint64)
            letters = np.concatenate([[1], letters, [1]]).astype(np.uint64)
            letters = letters[np.r_[True, (letters[1:] != 1) | (letters[:-1] != 1)]]  # one edge between words
            if len(letters) < 3:
                continue
            pairs = letters[:-1] << np.uint64(21) | letters[1:]
            found += [letters[letters != 1], pairs, pairs[:-1] << np.uint64(21) | letters[2:]]
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.unique(np.concatenate(found), return_counts=True)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts per language, summed over some hundred rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            by_language: dict[str, list[str]] = {}
            for text, lang in zip(part.column("text").to_pylist(), part.column("lang").to_pylist()):
                by_language.setdefault(lang, []).append(text)
            for lang, texts in by_language.items():
                grams, counts = ngram_counts(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts, pa.int64())],
                    names=["lang", "gram", "n"],
                )


def learn_profiles(docs: DataFrame, size: int = PROFILE) -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams of each language, over all rows of ``docs``.

    ``docs`` has ``text`` and ``lang``; rows with a null in either are left
    out.  N-grams that occur equally often are ordered by their code points.
    """
    rows = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counts = rows.mapInArrow(_count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", place).where(F.col("place") <= size)
    found: dict[str, list] = {}
    for row in top.orderBy("lang", "place").collect():  # at most ``size`` rows per language
        found.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(grams, np.int64).view(np.uint64) for lang, grams in found.items()}


class Profiles:
    """Languages' profiles, ready to be compared with texts."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.names = sorted(profiles)
        self.size = max(map(len, profiles.values()), default=1)
        self.grams = np.unique(np.concatenate([*profiles.values(), np.zeros(0, np.uint64)]))
        # The place of each n-gram in each profile; the last column is for n-grams in none.
        self.places = np.full((len(self.names), len(self.grams) + 1), self.size, np.int64)
        for i, name in enumerate(self.names):
            self.places[i, np.searchsorted(self.grams, profiles[name])] = np.arange(len(profiles[name]))

    def guess(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how far it is ahead of the next, from 0 to 1.

        Without a letter or a profile, the language is ``und`` and the lead 0.
        """
        grams, counts = ngram_counts([text or ""])
        if len(grams) == 0 or not self.names:
            return UNKNOWN, 0.0
        own = grams[np.lexsort((grams, -counts))[: self.size]]
        at = np.minimum(np.searchsorted(self.grams, own), max(len(self.grams) - 1, 0))
        at = np.where(self.grams[at] == own, at, len(self.grams))
        places = self.places[:, at]
        away = np.where(places == self.size, self.size, np.abs(places - np.arange(len(own)))).sum(axis=1)
        order = np.argsort(away, kind="stable")
        second = away[order[1]] if len(order) > 1 else self.size * len(own)
        return self.names[order[0]], float((second - away[order[0]]) / max(second, 1))


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Language of each text -> doc_id, lang_pred, score.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Whole
    texts count.  A text that is null or has no letter gets ``und`` and score 0.
    Between languages at the same distance, the first by name is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Profiles(profiles))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.guess(text.as_py()) for text in batch.column("text")]
            columns = [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document only tests the profiles: crc32 of its id, as text, leaves 2 when divided by 4."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def identify_language_job(spark: SparkSession, root: str) -> DataFrame:
    """Language of all documents of the folder ``root``, learnt from those that aren't held out."""
    docs = read_table(spark, root, "documents")
    found = identify_language(docs, learn_profiles(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
