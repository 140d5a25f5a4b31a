"""Toxicity of texts by a convolutional classifier, trained in numpy.

Words are embedded by hashing: a word's vector is the sum of the vectors of
its own hash and the hashes of its first letters, so that unseen forms of a
known word are recognised.  Filters of several widths slide over a text's word
vectors; each keeps its highest response anywhere in the text, and a linear
layer turns those maxima into a score.  Whole texts are scored.

A threshold is chosen for each language on rows kept out of the training, and
scores are shifted so that it always lies at ``THRESHOLD``.  The language is
recognised from the text itself, by the same hashed words.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.staging import staged
from tally.llm.words import ALPHANUMERIC, find_words, hash_spans, text_slices
from tally.sources import read_table

THRESHOLD = 0.3
SAMPLE_ROWS = 6000  # labelled documents of each label that the model is fitted on, at most
PREFIXES = (3, 4, 5, 6)  # bytes; the whole word comes on top
# Buckets are 16-bit numbers.
BUCKETS, DIM, WIDTHS, FILTERS = 1 << 16, 8, (1, 2, 3), 8
EPOCHS, RATE = 6, 0.02


def text_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed features of runs of rows -> features (words x kinds), first word of each row."""
    for _, data, offsets in text_slices(column):
        starts, ends, first = find_words(data, offsets, ALPHANUMERIC)
        hashes = hash_spans(data, starts, ends, *(np.minimum(starts + n, ends) for n in PREFIXES))
        kinds = [((h + np.uint64(k)) >> np.uint64(48)).astype(np.uint16) for k, h in enumerate(hashes)]
        yield np.stack(kinds, axis=1) if len(starts) else np.zeros((0, len(hashes)), np.uint16), first


@dataclass
class Model:
    """Weights of the classifier; see the module's description."""

    table: np.ndarray  # hashed embeddings
    filters: list[np.ndarray]  # per width: (width, DIM, FILTERS)
    bias: np.ndarray  # of all filters
    out: np.ndarray  # weights of the maxima, and last the intercept
    languages: np.ndarray  # hashed log odds of each language
    shifts: np.ndarray = field(default_factory=lambda: np.zeros(1))  # per language, taken from the logit

    def maxima(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest response of each filter in each row, and the word where it begins (-1: none)."""
        rows = len(first) - 1
        best = np.zeros((rows, len(self.bias)), np.float32)
        where = np.full((rows, len(self.bias)), -1, np.int64)
        vectors = self.table[features[:, 0]]
        for k in range(1, features.shape[1]):
            vectors = vectors + self.table[features[:, k]]
        for number, (width, weights) in enumerate(zip(WIDTHS, self.filters)):
            own = slice(number * FILTERS, (number + 1) * FILTERS)
            n = len(vectors) - width + 1
            if n <= 0:
                continue
            response = sum(vectors[k : k + n] @ weights[k] for k in range(width)) + self.bias[own]
            for r in np.flatnonzero(np.diff(first) >= width):
                part = response[first[r] : first[r + 1] - width + 1]
                at = part.argmax(axis=0)
                top = part[at, np.arange(FILTERS)]
                best[r, own] = np.maximum(top, 0)
                where[r, own] = np.where(top > 0, at + first[r], -1)
        return best, where

    def language(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The likeliest language of each row, as an index into ``shifts``."""
        total = np.zeros((len(features) + 1, self.languages.shape[1]))
        np.cumsum(self.languages[features[:, 0]], axis=0, out=total[1:])
        return (total[first[1:]] - total[first[:-1]]).argmax(axis=1)

    def logits(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self.maxima(features, first)[0] @ self.out[:-1] + self.out[-1]

    def scores(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1, with each language's threshold at ``THRESHOLD``."""
        shifted = self.logits(features, first) - self.shifts[self.language(features, first)]
        return 1.0 / (1.0 + np.exp(-np.clip(shifted + np.log(THRESHOLD / (1 - THRESHOLD)), -40, 40)))


def _log_odds(features: list[np.ndarray], labels: np.ndarray, groups: int) -> np.ndarray:
    """Smoothed log odds of each hashed feature occurring in rows of each label."""
    counts = np.zeros((BUCKETS, groups))
    for f, y in zip(features, labels):
        counts[np.unique(f), y] += 1
    rows = np.bincount(labels, minlength=groups)
    share = (counts + 0.5) / (rows + 1.0)
    rest = (counts.sum(axis=1, keepdims=True) - counts + 0.5) / (rows.sum() - rows + 1.0)
    return np.log(share) - np.log(rest)


def fit(texts: pa.Array, toxic: np.ndarray, languages: np.ndarray, seed: int = 0) -> Model:
    """Train on labelled texts; every fifth row only serves to choose thresholds.

    The first dimension of the embeddings starts as the log odds of a feature
    in toxic texts, which the first filters of width one pass on; all else
    starts at random.  Training is stochastic gradient descent with Adagrad
    steps on the logistic loss, with both labels weighing the same.
    """
    rng = np.random.default_rng(seed)
    rows = [f[a:b] for f, first in text_features(texts) for a, b in zip(first[:-1], first[1:])]
    names, language = np.unique(languages.astype(str), return_inverse=True)
    held = np.arange(len(rows)) % 5 == 4
    train = [i for i in np.flatnonzero(~held) if len(rows[i])]
    n_filters = FILTERS * len(WIDTHS)
    model = Model(
        table=rng.normal(0, 0.05, (BUCKETS, DIM)).astype(np.float32),
        filters=[rng.normal(0, 0.3 / width, (width, DIM, FILTERS)).astype(np.float32) for width in WIDTHS],
        bias=np.zeros(n_filters, np.float32),
        out=np.r_[rng.normal(0, 0.1, n_filters), 0.0].astype(np.float32),
        languages=np.zeros((BUCKETS, max(1, len(names))), np.float32),
        shifts=np.zeros(max(1, len(names))),
    )
    if not train or len(set(toxic[train])) < 2:
        model.out[:] = 0  # nothing to tell apart: every text scores the threshold's half
        model.shifts[:] = 2.0
        return model
    odds = _log_odds([rows[i] for i in train], toxic[train], 2)[:, 1]
    model.table[:, 0] = np.clip(odds, -3, 6) / 4
    model.filters[0][0, 0, : FILTERS // 2] += 1.0
    model.out[: FILTERS // 2] += 1.0
    if len(names) > 1:
        model.languages = np.clip(_log_odds([rows[i][:, :1] for i in train], language[train], len(names)), -4, 4).astype(np.float32)
    _descend(model, rows, toxic, train, rng)
    _calibrate(model, [rows[i] for i in np.flatnonzero(held)], toxic[held], language[held])
    return model


def _descend(model: Model, rows: list[np.ndarray], toxic: np.ndarray, train: list[int], rng) -> None:
    share = toxic[train].mean()
    weight = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    parameters = [model.table, *model.filters, model.bias, model.out]
    squares = [np.full_like(p, 1e-2) for p in parameters]

    def step(k: int, gradient, at=slice(None)) -> None:
        squares[k][at] += gradient**2
        parameters[k][at] -= RATE * gradient / np.sqrt(squares[k][at])

    for _ in range(EPOCHS):
        rng.shuffle(train)
        for lo in range(0, len(train), 32):
            batch = train[lo : lo + 32]
            features = np.concatenate([rows[i] for i in batch])
            first = np.r_[0, np.cumsum([len(rows[i]) for i in batch])]
            best, where = model.maxima(features, first)
            logit = best @ model.out[:-1] + model.out[-1]
            error = (weight[batch] * (1 / (1 + np.exp(-np.clip(logit, -40, 40))) - toxic[batch])).astype(np.float32) / len(batch)
            back = np.where(where >= 0, error[:, None] * model.out[:-1], 0).astype(np.float32)
            table_rows, table_steps = [], []
            filter_steps = [np.zeros_like(w) for w in model.filters]
            for number, width in enumerate(WIDTHS):
                for j in range(FILTERS):
                    column = number * FILTERS + j
                    on = np.flatnonzero(where[:, column] >= 0)
                    for k in range(width):
                        ids = features[where[on, column] + k]
                        filter_steps[number][k, :, j] = back[on, column] @ model.table[ids].sum(axis=1)
                        table_rows.append(ids.ravel())
                        table_steps.append(np.repeat(back[on, column, None] * model.filters[number][k, :, j], ids.shape[1], axis=0))
            touched, inverse = np.unique(np.concatenate(table_rows), return_inverse=True)
            gradient = np.zeros((len(touched), DIM), np.float32)
            np.add.at(gradient, inverse, np.concatenate(table_steps))
            step(0, gradient, touched)
            for number, gradient in enumerate(filter_steps):
                step(1 + number, gradient)
            step(len(parameters) - 2, back.sum(axis=0))
            step(len(parameters) - 1, np.r_[error @ best, error.sum()])


def best_threshold(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the widest gap between logits at which F1 is highest."""
    order = np.argsort(-logits, kind="stable")
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + toxic.sum())
    ranked = np.r_[logits[order], logits.min() - 2]
    gaps = ranked[:-1] - ranked[1:]
    k = max(np.flatnonzero((f1 >= f1.max() - 1e-9) & (gaps > 0)), key=lambda i: gaps[i], default=int(f1.argmax()))
    return float((ranked[k] + ranked[k + 1]) / 2)


def _calibrate(model: Model, rows: list[np.ndarray], toxic: np.ndarray, language: np.ndarray) -> None:
    """Choose each language's threshold; one with few toxic rows takes that of all."""
    if not toxic.any():
        return
    logits = np.concatenate([model.logits(r, np.array([0, len(r)])) for r in rows])  # one text's vectors at a time
    overall = best_threshold(logits, toxic)
    for k in range(len(model.shifts)):
        own = language == k
        model.shifts[k] = best_threshold(logits[own], toxic[own]) if toxic[own].sum() >= 20 else overall


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` documents of each label, chosen by a hash of the id -> at, doc_id, text, toxic, lang."""
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi").withColumn("at", F.xxhash64("doc_id"))
    parts = [known.where(F.col("toxic") == y).orderBy("at", "doc_id").limit(rows) for y in (0, 1)]
    chosen = staged(parts[0].unionByName(parts[1]), "toxicity-sample")  # at most 2 * rows ids, so it is broadcast
    return docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id").select("at", "doc_id", "text", "toxic", "lang")


def _fit_sample(sample: pa.Table) -> pa.Table:
    sample = sample.sort_by([("at", "ascending"), ("doc_id", "ascending")])
    texts = pa.concat_arrays([pa.array([], pa.large_string()), *sample.column("text").cast(pa.large_string()).chunks])
    languages = np.array([x or "" for x in sample.column("lang").to_pylist()], dtype=object)
    model = fit(texts, sample.column("toxic").to_numpy().astype(np.int64), languages)
    return pa.table({"model": [pickle.dumps(model)]})


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to documents with a ``text``.

    Only the text matters.  A null text is an empty one, which scores low.
    ``docs`` must not have a column ``toxicity``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.scores(f, first) for f, first in text_features(batch.column("text"))]
            column = pa.array(np.concatenate(scores) if scores else np.zeros(0), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, "toxicity"])

    schema = docs.limit(0).withColumn("toxicity", F.lit(0.0)).schema
    return docs.mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document only tests the model: crc32 of its id, as text, leaves 2 when divided by 4."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Model:
    """Fit a model on a bounded sample of the labelled documents that aren't held out.

    One task receives the sample and fits the model; only the weights come back.
    """
    known = F.coalesce(~held_out(F.col("doc_id")), F.lit(False))
    sample = labelled_sample(docs.where(known), labels, rows)
    found = sample.withColumn("all", F.lit(0)).groupBy("all").applyInArrow(_fit_sample, "model binary").first()
    if found is None:  # no labelled document
        return fit(pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(0, object))
    return pickle.loads(found.model)


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents of the folder ``root``, learnt from its labels."""
    docs = read_table(spark, root, "documents")
    scored = score_toxicity(docs.select("doc_id", "text"), train_toxicity(docs, read_table(spark, root, "labels")))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
