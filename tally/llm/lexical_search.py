"""Ranked lexical search over a length-stratified index.

Documents are dealt into segments by their length normaliser, a whole number,
so that documents of the same normaliser (a stratum) lie together.  A segment
holds, for each term, the places of its documents by stratum and then by the
term's count, highest first.  A term's impact is the same wherever stratum and
count are, so it is computed once for them.

A query looks up its terms' rows only.  In each segment the strata are visited
in the order of the highest score that a document in them could reach, until
no other stratum can reach the k best found.  The segments' best documents are
ranked at the end.  Results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.staging import staged
from tally.llm.words import ALPHANUMERIC, find_words, hash_spans, text_slices
from tally.sources import read_table

TOP = 10
SEGMENT_POSTINGS = 1 << 20  # of a segment, about; a longer document has one to itself
QUERY_BLOCK = 256  # queries that a task answers together

# A document's score is the sum of weight * (SCALE * tf div (1000 * tf + 8 * normaliser)) over the query's terms.
SCALE = 10**9
NORMALISER = "10 + (90 * n * {documents}) div {terms}"
WEIGHT = "floor(1000 * ln((2 * {documents} + 2) / (2 * df + 1)))"


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct terms of each text, as hashes, with their counts."""
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text")):
            starts, ends, first = find_words(data, offsets, ALPHANUMERIC)
            if len(starts) == 0:
                continue
            hashes = hash_spans(data, starts, ends)[0].view(np.int64)
            owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
            order = np.lexsort((hashes, owner))
            hashes, owner = hashes[order], owner[order]
            new = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])])
            counts = np.diff(np.r_[new, len(hashes)]).astype(np.int32)
            some = np.flatnonzero(np.diff(first))
            cuts = pa.array(np.r_[np.searchsorted(owner[new], some), len(new)].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(row, len(offsets) - 1).take(pa.array(some)),
                    pa.array(np.diff(first)[some]),
                    pa.ListArray.from_arrays(cuts, pa.array(hashes[new])),
                    pa.ListArray.from_arrays(cuts, pa.array(counts)),
                ],
                names=["doc_id", "n", "terms", "counts"],
            )


def document_terms(texts: DataFrame, key: str) -> DataFrame:
    """Terms of ``texts`` (``key`` and text) -> ``key``, n, terms, counts; rows without a term are left out.

    Terms are runs of ASCII letters and digits and non-ASCII characters with
    A-Z lower-cased, each known by a 64-bit hash.  ``n`` counts repeats.
    """
    rows = texts.select(F.col(key).cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_terms, "doc_id bigint, n bigint, terms array<bigint>, counts array<int>").withColumnRenamed("doc_id", key)


_SEGMENTS = pa.schema(
    [("segment", pa.int64()), ("term", pa.int64()), ("places", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))]
    + [("doc_ids", pa.list_(pa.int64())), ("normalisers", pa.list_(pa.int64()))]
)
SEGMENT_FIELDS = "segment bigint, term bigint, places array<int>, counts array<int>, doc_ids array<bigint>, normalisers array<bigint>"


def _segment(rows: list[pa.RecordBatch], number: int) -> Iterator[pa.RecordBatch]:
    """One segment: a row with its documents in order of normaliser, then a row for each term."""
    table = pa.Table.from_batches(rows).sort_by("normaliser").combine_chunks()
    columns = {name: table.column(name).chunk(0) for name in table.column_names}
    normalisers = columns["normaliser"]
    documents = [[number], [None], [None], [None], [columns["doc_ids"]], [normalisers]]
    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(documents, _SEGMENTS)], schema=_SEGMENTS)
    counts, terms = columns["counts"].flatten().to_numpy(), columns["terms"].flatten().to_numpy()
    place = np.repeat(np.arange(len(table), dtype=np.int32), columns["terms"].value_lengths().to_numpy())
    order = np.lexsort((-counts, normalisers.to_numpy()[place], terms))
    terms = terms[order]
    heads = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]])
    cuts = pa.array(np.r_[heads, len(terms)].astype(np.int32))
    empty = pa.nulls(len(heads), pa.list_(pa.int64()))
    lists = [pa.ListArray.from_arrays(cuts, pa.array(x[order])) for x in (place, counts)]
    rest = pa.RecordBatch.from_arrays([pa.array(np.full(len(heads), number)), pa.array(terms[heads]), *lists, empty, empty], schema=_SEGMENTS)
    yield from (rest.slice(i, 10_000) for i in range(0, len(heads), 10_000))


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build the segments of rows sorted by segment."""
    number, held = None, []
    for batch in batches:
        segments = batch.column("segment").to_numpy()
        cuts = np.r_[0, np.flatnonzero(segments[1:] != segments[:-1]) + 1, len(segments)] if len(segments) else []
        for start, stop in zip(cuts[:-1], cuts[1:]):
            if held and segments[start] != number:
                yield from _segment(held, number)
                held = []
            number = int(segments[start])
            held.append(batch.slice(start, stop - start))
    if held:
        yield from _segment(held, number)


@dataclass
class Index:
    """Segments as a table, and the number of documents and of terms with repeats."""

    segments: DataFrame
    documents: int
    terms: int


def build_index(docs: DataFrame) -> Index:
    """Index all ``docs`` (doc_id, text) that have a term; other columns are ignored.

    Two steps write tables: the terms of each document, which give the means
    that normalisers need, and the segments.  A stratum with more postings than
    a segment holds is split by a hash of its documents, small ones share one.
    """
    rows = staged(document_terms(docs, "doc_id"), "document-terms")
    documents, terms = rows.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    normaliser = F.expr(NORMALISER.format(documents=f"{documents}L", terms=f"{max(terms, 1)}L")).alias("normaliser")
    columns = rows.select(normaliser, F.col("doc_id").alias("doc_ids"), "terms", "counts")

    strata = rows.select(normaliser, F.size("terms").alias("postings")).groupBy("normaliser").agg(F.sum("postings").alias("postings"))
    earlier = Window.orderBy("normaliser").rowsBetween(Window.unboundedPreceding, -1)  # one row per stratum
    strata = staged(strata.withColumn("before", F.coalesce(F.sum("postings").over(earlier), F.lit(0))), "strata")
    share = F.shiftrightunsigned(F.xxhash64("doc_ids", "terms"), 11) / F.lit(float(1 << 53))  # in [0, 1)
    segment = F.floor((F.col("before") + share * F.col("postings")) / SEGMENT_POSTINGS)
    dealt = columns.join(strata, "normaliser").select(segment.alias("segment"), *columns.columns)
    ordered = dealt.repartition("segment").sortWithinPartitions("segment")
    return Index(staged(ordered.mapInArrow(_segments, SEGMENT_FIELDS), "segments"), documents, terms)


def best_documents(
    postings: list[tuple[np.ndarray, np.ndarray, int]], normalisers: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of a segment's documents for one query -> places, scores.

    ``postings`` has each term's places and impacts and the term's weight.
    Equal scores are ranked by ``ids``.
    """
    places = np.concatenate([p for p, _, _ in postings])
    gains = np.concatenate([impact * weight for _, impact, weight in postings])
    term = np.repeat(np.arange(len(postings)), [len(p) for p, _, _ in postings])
    strata = normalisers[places]
    # A term's highest count in a stratum comes first there.
    heads = np.flatnonzero(np.r_[True, (strata[1:] != strata[:-1]) | (term[1:] != term[:-1])])
    names, stratum = np.unique(strata[heads], return_inverse=True)
    bounds = np.zeros(len(names), np.int64)
    np.add.at(bounds, stratum, gains[heads])
    turn = np.empty(len(names), np.int64)  # when each stratum is visited
    by_bound = np.argsort(-bounds, kind="stable")
    turn[by_bound] = np.arange(len(names))
    turn_of_posting = np.repeat(turn[stratum], np.diff(np.r_[heads, len(places)]))
    best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    done, step = 0, 16
    while done < len(names) and (len(best) < k or bounds[by_bound[done]] >= scores[-1]):
        now = (turn_of_posting >= done) & (turn_of_posting < done + step)
        found, owner = np.unique(places[now], return_inverse=True)
        total = np.zeros(len(found), np.int64)
        np.add.at(total, owner, gains[now])
        good = allowed[found] & (total > 0)
        best, scores = np.r_[best, found[good]], np.r_[scores, total[good]]
        order = np.lexsort((ids[best], -scores))[:k]
        best, scores = best[order], scores[order]
        done, step = done + step, step * 4
    return best, scores


_FOUND = pa.schema([("query", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def _search(k: int):
    def run(table: pa.Table) -> pa.Table:
        terms = table.filter(table.column("term").is_valid()).combine_chunks()
        documents = table.filter(table.column("term").is_null()).combine_chunks()
        ids = documents.column("doc_ids").combine_chunks().flatten()
        allowed, ids = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
        normalisers = documents.column("normalisers").combine_chunks().flatten().to_numpy()
        if len(terms) == 0:
            return _FOUND.empty_table()
        places, counts = (terms.column(c).combine_chunks() for c in ("places", "counts"))
        cuts = np.r_[0, np.cumsum(places.value_lengths().to_numpy())]
        places, counts = places.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        strata = normalisers[places]
        # Postings of equal stratum and count lie side by side and share an impact.
        heads = np.flatnonzero(np.r_[True, (strata[1:] != strata[:-1]) | (counts[1:] != counts[:-1])])
        impacts = SCALE * counts[heads] // (1000 * counts[heads] + 8 * strata[heads])
        impacts = np.repeat(impacts, np.diff(np.r_[heads, len(places)]))
        weights = terms.column("weight").to_pylist()
        queries: dict[int, list[tuple[np.ndarray, np.ndarray, int]]] = {}
        for i, asked in enumerate(terms.column("queries").to_pylist()):
            own = slice(cuts[i], cuts[i + 1])
            for query in asked:
                queries.setdefault(query, []).append((places[own], impacts[own], weights[i]))
        rows = [(query, *best_documents(postings, normalisers, allowed, ids, k)) for query, postings in queries.items()]
        columns = [np.repeat([r[0] for r in rows], [len(r[1]) for r in rows]), ids[np.concatenate([r[1] for r in rows])], np.concatenate([r[2] for r in rows])]
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=_FOUND)

    return run


def search(index: Index, queries: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` best documents of the index for each query -> item_id, rank, doc_id, score.

    ``queries`` has ``item_id`` and ``text``; other columns are ignored.  Rows
    that share an item_id are one query with the terms of all; a null item_id
    is one, too.  Only scores above 0 count, so a query may have fewer results
    or none; ranks start at 1, and equal scores are ranked by doc_id.
    Documents without a doc_id count in all frequencies but are never results.
    """
    names = queries.select("item_id").distinct().withColumn("query", F.monotonically_increasing_id())
    names = staged(names, "queries")
    numbered = queries.select(F.col("item_id").alias("name"), "text").join(names, F.col("name").eqNullSafe(F.col("item_id")))
    asked = document_terms(numbered, "query").select("query", F.explode("terms").alias("term")).distinct()
    blocks = max(1, -(-names.count() // QUERY_BLOCK))
    asked = asked.groupBy("term", F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block")).agg(F.collect_list("query").alias("queries"))
    asked = staged(asked, "query-terms")

    postings = index.segments.where("term IS NOT NULL").select("segment", "term", "places", "counts")
    found = postings.join(asked.select("term").distinct(), "term", "left_semi")
    weights = found.groupBy("term").agg(F.sum(F.size("places")).alias("df"))
    weight = F.expr(WEIGHT.format(documents=f"{index.documents}L")).cast("bigint")
    weights = weights.join(asked, "term").select("term", weight.alias("weight"), "block", "queries")
    every_block = F.explode(F.expr(f"sequence(0L, {blocks - 1}L)"))
    documents = index.segments.where("term IS NULL").select("segment", "doc_ids", "normalisers", every_block.alias("block"))
    rows = postings.join(staged(weights, "query-weights"), "term").unionByName(documents, allowMissingColumns=True)
    best = rows.groupBy("segment", "block").applyInArrow(_search(k), "query bigint, doc_id bigint, score bigint")
    # Tasks keep their own k best of a query before any are brought together.
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = best.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")


def search_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents of the folder ``root`` for each item of its benchmark."""
    return search(build_index(read_table(spark, root, "documents")), read_table(spark, root, "benchmark"))
