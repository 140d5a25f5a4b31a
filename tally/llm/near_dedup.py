"""Near-duplicate documents by SetSketch registers, with every link verified.

A document is the set of its runs of five words.  Two documents are linked
when the sets' Jaccard similarity reaches the threshold; linked documents,
directly or through others, form a component.

1. Each set is summed up by SetSketch registers (Ertl, 2021): minima of
   exponentially distributed hashes, kept as truncated logarithms.  Bands of
   registers are hashed to keys.
2. Documents with equal sets count as one from here on.
3. Documents that share a band key are compared by their registers: a joint
   likelihood estimate from these and the set sizes discards pairs that can't be
   similar enough, such as documents that share a common passage only.
   What the other pairs connect is one candidate cluster.
4. Pairs within a cluster are confirmed on the full sets.  A pair whose
   documents are already connected needs no comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.components import connected_components
from tally.llm.staging import staged
from tally.llm.words import NOT_SPACE, find_words, hash_runs, hash_spans, mix, text_slices
from tally.sources import read_table

WIDTH = 5  # words in a run
SIMILARITY = 75  # percent

# 32 bands of 4 registers miss a pair of similarity 0.75 with probability
# (1 - 0.75^4)^32, or five in a million; more similar pairs, less often.
BANDS, BAND_SIZE = 32, 4
REGISTERS = BANDS * BAND_SIZE
BASE, RATE, TOP = 1.001, 20.0, (1 << 16) - 1

# Rows with the same band key that one task compares by registers.  More have
# mostly copies of one text among them, and all go to one candidate cluster.
BUCKET_ROWS = 1 << 14

# Rows of one verification group.  Larger clusters are dealt out to several.
GROUP_ROWS = 250
PIVOTS = 24

# A pair is discarded when its registers are e^12 times likelier under some
# smaller similarity than under any that would link it.
DISCARD = 12.0

_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, size=(2, REGISTERS), dtype=np.uint64)
_FACTORS, _SHIFTS = _SEEDS[0] | np.uint64(1), _SEEDS[1]


def word_runs(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each row's runs of ``width`` words."""
    starts, ends, first = find_words(data, offsets, NOT_SPACE)
    words = hash_spans(data, starts, ends)[0]
    runs = hash_runs(words, width)
    sets = []
    for lo, hi in zip(first[:-1], first[1:]):
        if hi - lo >= width:
            sets.append(np.unique(runs[lo : hi - width + 1]))
        else:
            sets.append(hash_runs(words[lo:hi], hi - lo) if hi > lo else words[:0])
    return sets


def registers(items: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set of 64-bit hashes."""
    least = np.full(REGISTERS, ~np.uint64(0), dtype=np.uint64)
    for i in range(0, len(items), 1024):
        part = items[i : i + 1024]
        np.minimum(least, (part * _FACTORS[:, None] + _SHIFTS[:, None]).min(axis=1), out=least)
    exponential = -np.log1p(-(least.astype(np.float64) + 1.0) / 2.0**64 * (1 - 1e-12)) / RATE
    return np.clip(np.floor(1.0 - np.log(exponential) / np.log(BASE)), 0, TOP).astype(np.uint16)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of registers."""
    bands = sketch.reshape(BANDS, BAND_SIZE).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_SIZE):
        key = mix(key * np.uint64(1 << 16) + bands[:, k] + np.uint64(1))
    return key.view(np.int64)


_SKETCHES = pa.schema(
    [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("bands", pa.list_(pa.int64())), ("registers", pa.binary())]
)


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                sets = word_runs(data, offsets, width)
                found = [registers(s) if len(s) else None for s in sets]
                keys = [[] if r is None else band_keys(r).tolist() for r in found]
                sums = np.array([[s.sum(), mix(s ^ np.uint64(1)).sum()] for s in sets], dtype=np.uint64).view(np.int64)
                columns = [batch.column("doc_id").slice(row, len(sets)), [len(s) for s in sets], sums[:, 0], sums[:, 1], keys, [r if r is None else r.tobytes() for r in found]]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) if not isinstance(c, pa.Array) else c for c, f in zip(columns, _SKETCHES)], schema=_SKETCHES)

    return run


# Shares of the union that both sets have, at which likelihoods are compared.
_GRID = np.linspace(0.0, 1.0, 101)


def _plausible(mine: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Which other documents may reach ``similarity``, by register likelihood.

    With u and v the sets' shares of both sizes and J their similarity, a
    register of the first is the larger with probability p(u - vJ), of the
    second with p(v - uJ), where p(x) = -log_b(1 - x (b - 1) / b).
    """
    greater = (mine > others).sum(axis=1)[:, None]
    less = (mine < others).sum(axis=1)[:, None]
    u = (size / (size + sizes))[:, None]
    v = 1.0 - u
    p = lambda x: -np.log1p(-np.clip(x, 0.0, 1.0) * (BASE - 1) / BASE) / np.log(BASE)
    up, down = p(u - v * _GRID), p(v - u * _GRID)
    tiny = 1e-9
    fit = greater * np.log(up + tiny) + less * np.log(down + tiny) + (REGISTERS - greater - less) * np.log(np.maximum(1.0 - up - down, tiny))
    fit = np.where(_GRID <= np.minimum(u / v, v / u) + 0.01, fit, -np.inf)
    linked = _GRID >= similarity - 0.011
    return fit[:, linked].max(axis=1) > fit.max(axis=1) - DISCARD


def alike(ids: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, similarity: int) -> list[tuple[int, int]]:
    """Links from every document that is connected with others by plausible pairs to the smallest of them."""
    links, rest = [], np.arange(len(ids))
    while len(rest) > 1:
        group, rest = [int(rest[0])], rest[1:]
        for i in group:  # grows while it is read
            if len(rest) == 0:
                break
            # A pair of the similarity sought has half of its registers in common but for one in a billion.
            near = ((sketches[rest] == sketches[i]).sum(axis=1) >= min(similarity, 75) * REGISTERS // 150) & (
                np.minimum(sizes[rest], sizes[i]) * 100 >= similarity * np.maximum(sizes[rest], sizes[i])
            )
            at = np.flatnonzero(near)
            if len(at):
                near[at] = _plausible(sketches[i], sizes[i], sketches[rest[at]], sizes[rest[at]], similarity / 100)
            group += rest[near].tolist()
            rest = rest[~near]
        least = int(ids[group].min())
        links += [(int(ids[i]), least) for i in group if ids[i] != least]
    return links


def _screen(similarity: int):
    """Links of rows sorted by band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def links() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            ids, sizes = table.column("doc_id").to_numpy(), table.column("n_shingles").to_numpy()
            sketches = np.frombuffer(b"".join(table.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
            found = alike(ids, sizes, sketches, similarity)
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], schema=_LINKS)

        for batch in batches:
            bands = batch.column("band").to_numpy()
            cuts = np.r_[0, np.flatnonzero(bands[1:] != bands[:-1]) + 1, len(bands)] if len(bands) else []
            for start, stop in zip(cuts[:-1], cuts[1:]):
                if held and held[0].column("band")[0].as_py() != bands[start]:
                    yield links()
                    held = []
                held.append(batch.slice(start, stop - start))
        if held:
            yield links()

    return run


def candidate_links(classes: DataFrame, similarity: int) -> DataFrame:
    """Links a, b that join all documents which may be connected by similar pairs.

    ``classes`` has doc_id, n_shingles, bands and registers.
    """
    keys = classes.select("doc_id", F.explode("bands").alias("band"))
    buckets = keys.groupBy("band").agg(F.count("*").alias("n"), F.min("doc_id").alias("b"), F.bit_xor(F.xxhash64("doc_id")).alias("members"))
    buckets = staged(buckets.where("n > 1"), "buckets")
    # Similar documents share many bands; of buckets with the same members, one is enough.
    small = buckets.where(F.col("n") <= BUCKET_ROWS).groupBy("n", "b", "members").agg(F.min("band").alias("band"))
    rows = keys.join(small.select("band").hint("merge"), "band").join(classes.select("doc_id", "n_shingles", "registers").hint("merge"), "doc_id")
    rows = rows.select("band", "doc_id", "n_shingles", "registers").repartition("band").sortWithinPartitions("band")
    links = rows.mapInArrow(_screen(similarity), "a bigint, b bigint")
    large = keys.join(buckets.where(F.col("n") > BUCKET_ROWS).select("band", "b"), "band").where("doc_id <> b")
    return links.unionByName(large.select(F.col("doc_id").alias("a"), "b"))


def spanning_links(ids: np.ndarray, labels: np.ndarray, sets: list[np.ndarray], similarity: int, from_rows: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all documents which any links among ``ids`` connect.

    Documents with equal ``labels`` are connected already.  Only pairs with at
    least one row of ``from_rows`` are compared.
    """
    sketches = np.array([registers(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    _, group = np.unique(labels, return_inverse=True)
    links = []
    order = np.argsort(~from_rows, kind="stable")  # rows that are compared with all others come first
    seen = np.zeros(len(ids), bool)
    for i in order:
        rest = np.flatnonzero(seen & (from_rows | from_rows[i]) & (group != group[i]))
        seen[i] = True
        rest = rest[np.minimum(sizes[rest], sizes[i]) * 100 >= similarity * np.maximum(sizes[rest], sizes[i])]
        if len(rest) == 0:
            continue
        rest = rest[_plausible(sketches[i], sizes[i], sketches[rest], sizes[rest], similarity / 100)]
        for j in rest[np.argsort(-(sketches[rest] == sketches[i]).sum(axis=1), kind="stable")]:
            if group[j] == group[i]:
                continue
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= similarity * (sizes[i] + sizes[j] - both):
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[i]] = group[j]
    return links


_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _verify(width: int, similarity: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets: list[np.ndarray] = []
        for chunk in table.column("text").chunks:
            for _, data, offsets in text_slices(chunk):
                sets += word_runs(data, offsets, width)
        ids, labels = table.column("doc_id").to_numpy(), table.column("label").to_numpy()
        links = spanning_links(ids, labels, sets, similarity, table.column("compare").to_numpy())
        return pa.table([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], schema=_LINKS)

    return run


def _links(members: DataFrame, texts: DataFrame, keys: list[str], width: int, similarity: int) -> DataFrame:
    """Confirmed links within each group of ``members`` (doc_id, keys, label, compare)."""
    return (
        members.hint("merge").join(texts, "doc_id")
        .select(*keys, "doc_id", "text", "label", "compare")
        .groupBy(*keys)
        .applyInArrow(_verify(width, similarity), "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, width: int = WIDTH, similarity: int = SIMILARITY) -> DataFrame:
    """Components of near-duplicate documents -> doc_id, n_shingles, component_id, kept.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words are
    runs without ASCII white space, with A-Z lower-cased.  A text of fewer than
    ``width`` words is one run of all its words; an empty or null text has no
    runs and is its own component.  ``component_id`` is the smallest doc_id of
    the component, whose document is ``kept``.  Rows with the same doc_id are
    taken to be copies and share a result row each.  A row without a doc_id
    keeps a null component and is kept.

    Any number of rows may be near copies of each other: clusters of more than
    ``GROUP_ROWS`` rows are dealt out to groups that share some pivot rows,
    which joins nearly all that belongs together; the few rows left outside the
    cluster's main component are then compared with every row of the cluster.

    Tables whose rows grow with the documents are joined by sorting and merging,
    never by a broadcast, which would pass through the driver.
    """
    columns = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    fields = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, registers binary"
    sketches = staged(columns.mapInArrow(_sketch(width), fields), "sketches")

    # Documents with equal sets are one class, known by its smallest id.
    same = ["n_shingles", "set_a", "set_b"]
    usable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = usable.groupBy(*same).agg(F.min_by(F.struct("doc_id", "bands", "registers"), "doc_id").alias("one"))
    classes = staged(classes.select(*same, "one.*"), "classes")

    clusters = connected_components(candidate_links(classes, similarity))
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("parts")).where("parts > 1")
    members = clusters.join(sizes, "component", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    members = staged(members.withColumnRenamed("node", "doc_id"), "clusters")

    # Only rows in a cluster are compared.
    texts = columns.join(members.select("doc_id").hint("merge"), "doc_id")
    texts = staged(texts.dropDuplicates(["doc_id"]) if _repeats(sketches) else texts, "texts")
    part = lambda seed, n: F.pmod(F.xxhash64("doc_id", F.lit(seed)), n).cast("int")
    pivot = part(1, F.ceil(F.col("parts") * GROUP_ROWS / PIVOTS)) == 0
    dealt = members.withColumn(
        "part", F.explode(F.when(pivot, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(part(2, F.col("parts")))))
    )
    first = dealt.select("doc_id", "component", "part", F.col("doc_id").alias("label"), F.lit(True).alias("compare"))
    links = staged(_links(first, texts, ["component", "part"], width, similarity), "verified")

    large = members.where("parts > 1")
    if not large.isEmpty():
        links = links.unionByName(staged(_left_over(large, links, texts, part, width, similarity), "verified"))

    joined = connected_components(links).select(F.col("node").alias("class_id"), "component")
    found = classes.select(*same, F.col("doc_id").alias("class_id")).join(joined.hint("merge"), "class_id", "left")
    found = found.select(*same, F.coalesce("component", "class_id").alias("component_id"))
    return (
        sketches.select("doc_id", *same)
        .join(found.hint("merge"), same, "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        )
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _repeats(sketches: DataFrame) -> bool:
    """Whether any doc_id occurs twice."""
    return not sketches.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").isEmpty()


def _left_over(large: DataFrame, links: DataFrame, texts: DataFrame, part, width: int, similarity: int) -> DataFrame:
    """Links of large clusters' rows outside the main component with all rows of other components."""
    inside = links.join(large.select(F.col("doc_id").alias("a")).hint("merge"), "a", "left_semi")
    found = connected_components(inside).select(F.col("node").alias("doc_id"), F.col("component").alias("label"))
    rows = staged(large.join(found.hint("merge"), "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id")), "large")
    counts = rows.groupBy("component", "label").count()
    main = counts.groupBy("component").agg(F.max(F.struct("count", "label")).alias("m"), F.sum("count").alias("n"))
    main = main.select("component", F.col("m.label").alias("main"), (F.col("n") - F.col("m.count")).alias("others"))
    rows = rows.join(main.where("others > 0"), "component").withColumn("compare", F.col("label") != F.col("main"))
    rows = rows.withColumn("blocks", F.ceil(F.col("others") / GROUP_ROWS).cast("int"))
    every = lambda n: F.sequence(F.lit(0), n - 1)
    # A group is a block of left-over rows beside one part of the cluster.
    left = rows.where("compare").select("*", part(3, F.col("blocks")).alias("block"), F.explode(every(F.col("parts"))).alias("part"))
    right = rows.select("*", F.explode(every(F.col("blocks"))).alias("block"), part(2, F.col("parts")).alias("part"))
    right = right.withColumn("compare", F.lit(False))
    keys = ["component", "block", "part"]
    groups = left.unionByName(right).groupBy(*keys, "doc_id").agg(F.first("label").alias("label"), F.max("compare").alias("compare"))
    return _links(groups, texts, keys, width, similarity)


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all documents in the folder ``root``."""
    return near_duplicates(read_table(spark, root, "documents"))
