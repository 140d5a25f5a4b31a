"""Token ids of documents in a compressed file format, and back.

Documents are range-partitioned and sorted by id, and each task tokenises its
range.  Ids are stored in chunks of whole documents.  A chunk is cut into
blocks of a fixed number of ids, and each block is transposed into planes: all
low bytes, then all high bytes, or the same bit of all ids.  Like planes of
all blocks lie end to end and are compressed together with zstandard.

The files are Parquet, one row per chunk: the compressed planes and their
index (part, chunk, number of ids, ids and lengths of its documents), by which
a reader finds the chunks it needs without decompressing others.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.words import NOT_SPACE, find_words, hash_spans, text_slices
from tally.sources import fresh_dir, read_table

BLOCK_IDS = 4096
CHUNK_IDS = 1 << 20
END_ID = 1
TABLE_SLOTS = 1 << 21  # for twice as many words as a Python worker knows at most
SLICE_BYTES = 1 << 20  # of text that is looked up at once

CHUNK_FIELDS = (
    "part int, chunk int, first_doc bigint, n_docs bigint, n_ids bigint, width int, bits boolean, doc_ids binary, planes array<binary>"
)


def to_planes(ids: np.ndarray, width: int, bits: bool) -> list[bytes]:
    """Transpose ids of ``width`` bytes, in blocks, into byte or bit planes.

    The last block is filled up with zeros; a bit plane packs eight ids a byte.
    """
    blocks = np.zeros(-(-len(ids) // BLOCK_IDS) * BLOCK_IDS, np.dtype("<u4"))
    blocks[: len(ids)] = ids
    octets = blocks.view(np.uint8).reshape(-1, BLOCK_IDS, 4)[:, :, :width]
    if bits:
        octets = np.unpackbits(octets, axis=2, bitorder="little")
        return [np.packbits(octets[:, :, k], axis=1).tobytes() for k in range(8 * width)]
    return [octets[:, :, k].tobytes() for k in range(width)]


def from_planes(planes: list[bytes], n: int, width: int, bits: bool) -> np.ndarray:
    """The first ``n`` ids of what ``to_planes`` made."""
    octets = np.zeros((-(-n // BLOCK_IDS) * BLOCK_IDS, 4), np.uint8)
    for k, plane in enumerate(planes):
        values = np.frombuffer(plane, np.uint8)
        if bits:
            octets[:, k // 8] |= np.unpackbits(values) << (k % 8)
        else:
            octets[:, k] = values
    return octets.view("<u4").reshape(-1)[:n]


_LETTERS = re.compile(rb"([a-z\x80-\xff]+)([.,:;!?%$&*#]*)")

# Bytes of words whose capitals must be told from small letters: ``<`` may begin
# a special token such as ``<|endoftext|>``, which is found before the tokenizer
# lower-cases, and bytes from 0xCC on may be marks that combine with a capital.
_CASED = np.zeros(256, bool)
_CASED[ord("<")] = _CASED[0xCC:] = True


class TokenTable:
    """Token ids of words, found by the words' hashes for many words at once.

    The tokenizer drops white space and never joins words across it, so a
    text's ids are those of its words.  Hashes lie in an open-addressing table
    that starts anew when it is half full.
    """

    def __init__(self, path: str, end_id: int, slots: int = TABLE_SLOTS):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenize = self.tokenizer.model.tokenize
        self.end_id, self.slots = end_id, slots
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.symbols = {c: byte_level.pre_tokenize_str(chr(c))[0][0] for c in range(0x80, 0x300)}
        self.signs: dict[bytes, list[int]] = {}
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(self.slots, np.uint64)
        self.begin, self.size = np.zeros(self.slots, np.int32), np.zeros(self.slots, np.int32)
        self.ids, self.used = np.array([self.end_id], "<u4"), 0  # the end id comes first

    def _places(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or the free slot where it belongs."""
        at = (keys >> np.uint64(20)).astype(np.int64) & (self.slots - 1)
        there = self.keys[at]
        open_ = np.flatnonzero((there != keys) & (there != 0))
        while len(open_):
            at[open_] = (at[open_] + 1) & (self.slots - 1)
            there = self.keys[at[open_]]
            open_ = open_[(there != keys[open_]) & (there != 0)]
        return at

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``ids`` each word's ids begin, and their number."""
        keys = hash_spans(data, starts, ends)[0]
        cased = np.zeros(len(starts), bool)
        cased[np.searchsorted(starts, np.flatnonzero(_CASED[data]), side="right") - 1] = True
        if cased.any():
            keys[cased] = ~hash_spans(data, starts[cased], ends[cased], fold=False)[0]
        keys = np.maximum(keys, np.uint64(1))
        at = self._places(keys)
        new = np.flatnonzero(self.keys[at] == 0)
        if len(new):
            names, one = np.unique(keys[new], return_index=True)
            if self.used + len(names) > self.slots // 2:
                if self.used == 0:
                    self.slots *= 2
                self.clear()
                return self.look_up(data, starts, ends)
            one = new[one]
            text = data.tobytes()
            words = [text[a:b] if c else text[a:b].lower() for a, b, c in zip(starts[one].tolist(), ends[one].tolist(), cased[one].tolist())]
            self._add(names, words)
            at = self._places(keys)
        return self.begin[at], self.size[at]

    def _add(self, keys: np.ndarray, words: list[bytes]) -> None:
        ids: list[int] = []
        stops = []
        for word in words:
            ids += self._tokenise(word)
            stops.append(len(ids))
        stops = np.array(stops)
        begin, size = np.r_[0, stops[:-1]] + len(self.ids), np.diff(stops, prepend=0)
        left = np.arange(len(keys))
        while len(left):  # of several keys that want one free slot, one gets it
            at = self._places(keys[left])
            self.keys[at] = keys[left]
            got = self.keys[at] == keys[left]
            self.begin[at[got]], self.size[at[got]] = begin[left[got]], size[left[got]]
            left = left[~got]
        self.ids = np.r_[self.ids, np.array(ids, "<u4")]
        self.used += len(keys)

    def _tokenise(self, word: bytes) -> list[int]:
        parts = _LETTERS.fullmatch(word)
        if parts:
            letters, signs = parts[1].decode(), parts[2]
            if not letters.isascii():
                letters = letters.lower()
                # Latin letters need no other normalising.
                letters = letters.translate(self.symbols) if letters.isalpha() and max(letters) < "\u0300" else ""
            if letters:
                found = [t.id for t in self.tokenize(letters)]
                if signs:  # they are a token of their own
                    if signs not in self.signs:
                        self.signs[signs] = self.tokenizer.encode(signs.decode(), add_special_tokens=False).ids
                    found += self.signs[signs]
                return found
        return self.tokenizer.encode(word.decode(errors="replace"), add_special_tokens=False).ids


_TABLES: dict[tuple[str, int], TokenTable] = {}  # of this Python worker, by vocabulary file and end id


def _chunk(part: int, chunk: int, held: list[tuple[pa.Array, np.ndarray, np.ndarray]], bits: bool) -> pa.RecordBatch:
    """One row of a token file from runs of documents: their doc_ids, lengths and ids."""
    compress = zstandard.ZstdCompressor(level=3).compress
    docs = pa.concat_arrays([d for d, _, _ in held])
    lengths, ids = (np.concatenate([h[k] for h in held]) for k in (1, 2))
    width = max(1, (int(ids.max()).bit_length() + 7) // 8)
    index = np.stack([docs.is_valid().to_numpy(zero_copy_only=False), docs.fill_null(0).to_numpy(), lengths], axis=1).astype("<i8")
    row = {
        "part": part, "chunk": chunk, "first_doc": docs[0].as_py(), "n_docs": len(docs), "n_ids": len(ids), "width": width,
        "bits": bits, "doc_ids": compress(index.tobytes()), "planes": [compress(p) for p in to_planes(ids, width, bits)],
    }
    return pa.RecordBatch.from_pylist([row], schema=_CHUNKS)


def _encode(vocabulary: str, end_id: int, chunk_ids: int, bits: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        if (vocabulary, end_id) not in _TABLES:
            _TABLES[vocabulary, end_id] = TokenTable(vocabulary, end_id)
        table = _TABLES[vocabulary, end_id]
        part, chunk, held, n_held = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                starts, ends, first = find_words(data, offsets, NOT_SPACE)
                begin, size = table.look_up(data, starts, ends)
                begin, size = np.insert(begin, first[1:], 0), np.insert(size, first[1:], 1)  # the end id after each document
                total = np.cumsum(size)
                ids = table.ids[np.repeat(begin - total + size, size) + np.arange(total[-1])]
                stops = total[first[1:] + np.arange(len(first) - 1)]  # where each document's ids end
                done = at = 0
                while at < len(stops):
                    to = min(int(np.searchsorted(stops, done + chunk_ids - n_held)) + 1, len(stops))
                    docs = batch.column("doc_id").slice(row + at, to - at)
                    held.append((docs, np.diff(stops[at:to], prepend=done), ids[done : stops[to - 1]]))
                    n_held += int(stops[to - 1]) - done
                    done, at = int(stops[to - 1]), to
                    if n_held >= chunk_ids:
                        yield _chunk(part, chunk, held, bits)
                        chunk, held, n_held = chunk + 1, [], 0
        if held:
            yield _chunk(part, chunk, held, bits)

    return run


_CHUNKS = pa.schema(
    [("part", pa.int32()), ("chunk", pa.int32()), ("first_doc", pa.int64()), ("n_docs", pa.int64()), ("n_ids", pa.int64()), ("width", pa.int32())]
    + [("bits", pa.bool_()), ("doc_ids", pa.binary()), ("planes", pa.list_(pa.binary()))]
)


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: str,
    end_id: int = END_ID,
    chunk_ids: int = CHUNK_IDS,
    bits: bool = False,
    order: tuple[str, ...] = ("doc_id", "text"),
) -> None:
    """Tokenise ``docs`` (doc_id, text) and write the ids to the new folder ``path``.

    ``vocabulary`` is a file of the tokenizers library that every executor can
    read.  Its tokenizer must drop white space, as word-level BPE does.  Each
    document ends with ``end_id``; a null text is an empty one.  Documents lie
    in order of the columns ``order``: by default in ascending doc_id order,
    those without an id first, and those that share an id in order of their
    texts.  ``bits`` stores bit planes instead of byte planes.
    """
    rows = docs.withColumn("doc_id", F.col("doc_id").cast("bigint")).withColumn("text", F.col("text").cast("string"))
    # Ranges of the first two columns at most, without texts, so that equal values don't fill one task.
    ranges = [c for c in order[:2] if c != "text"]
    ordered = rows.select(*{"doc_id": 0, "text": 0} | dict.fromkeys(order)).repartitionByRange(*ranges).sortWithinPartitions(*order)
    ordered.mapInArrow(_encode(vocabulary, end_id, chunk_ids, bits), CHUNK_FIELDS).write.parquet(path)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    expand = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):  # one chunk at a time
            ids = from_planes([expand(p) for p in row["planes"]], row["n_ids"], row["width"], row["bits"])
            index = np.frombuffer(expand(row["doc_ids"]), "<i8").reshape(-1, 3)
            ends = np.cumsum(index[:, 2])
            for at in range(0, len(index), 1000):  # a bounded number of documents at a time
                some = index[at : at + 1000]
                stops = ends[at : at + 1000]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(some[:, 1], pa.int64(), mask=some[:, 0] == 0),
                        pa.array(stops - some[:, 2] + row["start"], pa.int64()),
                        pa.array([ids[b - n : b] for b, n in zip(stops, some[:, 2])], pa.list_(pa.uint32())).cast(pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "start", "ids"],
                )


def _starts(chunks: DataFrame) -> DataFrame:
    """The number of ids before each chunk -> part, chunk, start."""
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))  # one row per file
    inside = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    own = chunks.select("part", "chunk", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)).alias("chunk_start"))
    return own.join(parts, "part").select("part", "chunk", (F.col("part_start") + F.col("chunk_start")).alias("start"))


def _placed_chunks(spark: SparkSession, path: str) -> DataFrame:
    chunks = spark.read.schema(CHUNK_FIELDS).parquet(path)
    return chunks.join(_starts(chunks), ["part", "chunk"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of token files -> doc_id, start, ids.

    ``start`` is the number of ids of all documents before this one.
    """
    return _placed_chunks(spark, path).mapInArrow(_decode, "doc_id bigint, start bigint, ids array<bigint>")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length and checksum of each document of the chunks, decoded in the same Python process."""
    for batch in _decode(batches):
        ids = batch.column("ids")
        values, ends = ids.flatten().to_numpy().astype("<u4"), np.cumsum([0, *ids.value_lengths().to_pylist()])
        sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        columns = [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_files_summary(docs: DataFrame, vocabulary: str, path: str | None = None, order: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """Write token files of ``docs``, read them back and sum up each document.

    The files go to the new folder ``path``, else to one in the shared work folder.

    Returns doc_id, start, n_tokens (with the end id) and ids_crc32, the
    checksum of the ids as little-endian unsigned 32-bit integers.
    """
    path = path or fresh_dir(docs.sparkSession, "token-files")
    write_token_files(docs, path, vocabulary, order=order)
    return _placed_chunks(docs.sparkSession, path).mapInArrow(_checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Token files of all documents of the folder ``root``, summed up.

    The vocabulary file lies in the folder that ``TOKENIZER_DIR`` names.
    """
    return token_files_summary(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
