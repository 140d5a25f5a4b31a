"""Licence notices and licence expressions in texts.

One Aho-Corasick automaton runs over the words of a text and finds notice
phrases, such as "all rights reserved", and the tags that announce a licence
identifier.  What follows a tag is an expression such as
``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``; a shunting-yard parser
evaluates it to one number, how much the licence restricts reuse.  With ``OR``
the reader may choose, so the least restriction counts, with ``AND`` the
greatest, and ``WITH`` grants an exception.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.sources import read_table

#: The phrases that are counted, and their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: More phrases of notices; they add labels.
MORE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "bsd license": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "creative commons zero": "cc0",
    "creative commons attribution": "cc-by",
    "dedicated to the public domain": "public-domain",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
}
#: Tags that a licence expression follows.
TAGS = ("spdx license identifier", "license expression")

#: How much licences restrict reuse, from 0 to 1, by how their identifier starts.
RESTRICTIONS = {
    "public-domain": 0.05,
    "cc0": 0.05,
    "unlicense": 0.05,
    "0bsd": 0.05,
    "mit": 0.1,
    "isc": 0.1,
    "bsd": 0.1,
    "zlib": 0.1,
    "apache": 0.15,
    "cc-by": 0.2,
    "mpl": 0.4,
    "epl": 0.4,
    "lgpl": 0.5,
    "cc-by-sa": 0.6,
    "gpl": 0.7,
    "agpl": 0.8,
    "cc-by-nc": 0.85,
    "cc-by-nd": 0.9,
    "reserved": 1.0,
}
UNKNOWN = 0.5
EXCEPTION = 0.5  # what an exception leaves of a restriction

# Bytes of a text as words: A-Z become a-z, and ASCII signs become spaces.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def restriction(identifier: str) -> float:
    """How much the licence with this identifier restricts reuse."""
    known = [start for start in RESTRICTIONS if identifier.startswith(start)]
    return RESTRICTIONS[max(known, key=len)] if known else UNKNOWN


def _is_identifier(token: str) -> bool:
    """Whether a token names a licence, not a word of the sentence that goes on behind an expression."""
    return any(token.startswith(start) for start in RESTRICTIONS) or any(c in "0123456789-" for c in token)


def expression_tokens(text: str) -> list[str]:
    """The longest licence expression at the start of ``text``, lower-cased; [] if there is none.

    It ends with the line, or where no operator or identifier follows.
    """
    tokens, complete, depth, at, operand_next = [], 0, 0, 0, True
    while found := _TOKEN.match(text, at):
        token = found[1].lower()
        if operand_next:
            if token == "(":
                depth += 1
            elif token == ")" or token in _PRECEDENCE or (tokens and not _is_identifier(token)):
                break
            else:
                operand_next = False
        elif token == ")" and depth:
            depth -= 1
        elif token in _PRECEDENCE:
            operand_next = True
        else:
            break
        tokens.append(token)
        at = found.end()
        if not operand_next and depth == 0:
            complete = len(tokens)
    return tokens[:complete]


def evaluate(tokens: list[str]) -> tuple[float, set[str]]:
    """The restriction of a licence expression, and the identifiers in it."""
    values: list[tuple[float, str]] = []
    operators: list[str] = []
    names: set[str] = set()

    def apply() -> None:
        operator, right, left = operators.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append((left[0] * EXCEPTION, left[1]))
            names.discard(right[1])
        else:
            values.append(min(left, right) if operator == "or" else max(left, right))

    for token in tokens:
        if token == "(":
            operators.append(token)
        elif token == ")":
            while operators[-1] != "(":
                apply()
            operators.pop()
        elif token in _PRECEDENCE:
            while operators and operators[-1] != "(" and _PRECEDENCE[operators[-1]] >= _PRECEDENCE[token]:
                apply()
            operators.append(token)
        else:
            names.add(token)
            values.append((restriction(token), token))
    while operators:
        apply()
    return values[0][0], names


@dataclass
class Notices:
    """What one text says about its licence."""

    n_words: int = 0
    n_base: int = 0
    first_word: int | None = None
    last_word: int | None = None
    base_labels: frozenset[str] = frozenset()
    labels: frozenset[str] = frozenset()
    score: float = 0.0


@cache
def _automaton():
    """The automaton over all phrases and tags; one for each Python worker."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in {*BASE_PHRASES, *MORE_PHRASES, *TAGS}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def find_notices(text: str) -> Notices:
    """Licence notices in one text; see :func:`scan_licenses`."""
    plain = text.encode(errors="replace").translate(_WORDS)
    words = plain.split(b" ")
    words = [w for w in words if w]
    line = f" {b' '.join(words).decode(errors='replace')} "
    places, labels, base, score, seen, number = [], set(), set(), 0.0, 0, 0
    offsets: list[int] | None = None
    for end, phrase in _automaton().iter(line):
        start = end - len(phrase) - 1  # of the space before the phrase
        # Phrases are found by where they end, so a longer one may start before the last.
        number += line.count(" ", seen, start) if start >= seen else -line.count(" ", start, seen)
        seen = start
        if phrase in TAGS:
            if offsets is None:
                offsets = [m.end() for m in _WORD.finditer(plain)]
            rest = text.encode(errors="replace")[offsets[number + phrase.count(" ")] :]
            line_end = rest.find(b"\n")
            rest = (rest if line_end < 0 else rest[:line_end]).decode(errors="replace")
            tokens = expression_tokens(rest[1:]) if rest.startswith(":") else []
            if tokens:
                value, names = evaluate(tokens)
                labels |= names
                score = max(score, value)
            continue
        if phrase in BASE_PHRASES:
            places.append(number)
            base.add(BASE_PHRASES[phrase])
        label = BASE_PHRASES.get(phrase) or MORE_PHRASES[phrase]
        labels.add(label)
        score = max(score, restriction(label))
    return Notices(len(words), len(places), min(places, default=None), max(places, default=None), frozenset(base), frozenset(labels), score)


_RESULT = pa.schema(
    [(name, pa.int64()) for name in ("n_words", "n_base", "first_word", "last_word")]
    + [("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64())]
)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find_notices(text.as_py() or "") for text in batch.column("text")]
        columns = [[sorted(v) if isinstance(v, frozenset) else v for v in (getattr(n, f.name) for n in found)] for f in _RESULT]
        arrays = [pa.array(c, f.type) for c, f in zip(columns, _RESULT)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names=["doc_id", *_RESULT.names])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices in each text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns a
    row per row of ``docs``: doc_id, n_words, n_base (places of
    ``BASE_PHRASES``), first_word and last_word (where the first and the last
    of them start, counted from 0; null without any), base_labels and labels
    (arrays, ascending; the second with those of all phrases and expressions)
    and score, how much the notices restrict reuse, from 0 (no notice) to 1.

    Words are runs of ASCII letters and digits and non-ASCII characters, with
    A-Z lower-cased; a phrase may span signs and lines.  A null or empty text
    has no words.  Repeated rows are scanned each.  Texts are scanned whole,
    one at a time.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels array<string>, labels array<string>, score double"
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(_scan, fields)


def scan_licenses_job(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents of the folder ``root``, with comma-joined labels."""
    found = scan_licenses(read_table(spark, root, "documents"))
    return found.withColumns({name: F.array_join(name, ",") for name in ("base_labels", "labels")})
