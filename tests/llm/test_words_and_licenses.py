"""Licence notices, ranked search and spelling variants, against plain versions."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tally.llm import lexical_search, spelling_variants
from tally.llm.lexical_search import build_index, search
from tally.llm.license_scan import evaluate, expression_tokens, find_notices, restriction, scan_licenses
from tally.llm.spelling_variants import group_variants, near_in_lists, vocabulary

ODD = [None, "", " ", "\n.", "é", "×÷", "x" * 50_000, "word " * 30_000]
TO_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _docs(spark, texts):
    # Columns that clash with names the operators use themselves.
    rows = [(i, t, i, "s", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n long, word string, term long").repartition(3)


# ---------------------------------------------------------------- licences


@pytest.mark.parametrize(
    ("expression", "value", "names"),
    [
        ("MIT", restriction("mit"), {"mit"}),
        ("MIT OR GPL-2.0-only", restriction("mit"), {"mit", "gpl-2.0-only"}),
        ("mit and gpl-2.0+", restriction("gpl"), {"mit", "gpl-2.0+"}),
        ("MIT OR Apache-2.0 AND GPL-3.0-only", restriction("mit"), {"mit", "apache-2.0", "gpl-3.0-only"}),
        ("(MIT OR Apache-2.0) AND GPL-3.0-only", restriction("gpl"), {"mit", "apache-2.0", "gpl-3.0-only"}),
        ("GPL-2.0-only WITH Classpath-exception-2.0", restriction("gpl") / 2, {"gpl-2.0-only"}),
        ("MPL-2.0 AND GPL-2.0-only WITH Classpath-exception-2.0", restriction("mpl"), {"mpl-2.0", "gpl-2.0-only"}),
    ],
)
def test_licence_expressions(expression, value, names):
    assert evaluate(expression_tokens(expression)) == (value, names)


def test_an_expression_ends_where_the_sentence_goes_on():
    assert expression_tokens(" MIT and nothing else") == ["mit"]
    assert expression_tokens("MIT OR") == ["mit"]
    assert expression_tokens("(MIT OR ISC") == []
    assert expression_tokens("MIT */ OR ISC") == ["mit"]
    assert expression_tokens("OR MIT") == expression_tokens(")") == expression_tokens("") == []


def test_notices_of_one_text():
    text = "// SPDX-License-Identifier: GPL-2.0-only OR MIT\nReleased under the\nLesser General  Public-License. All rights (reserved)"
    found = find_notices(text)
    assert (found.n_words, found.n_base, found.first_word, found.last_word) == (19, 2, 13, 16)
    assert found.base_labels == {"gpl", "reserved"} and found.labels == {"gpl", "lgpl", "reserved", "gpl-2.0-only", "mit"}
    assert found.score == 1.0
    assert find_notices("SPDX-License-Identifier\nMIT").labels == set()


def _base_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(TO_LOWER))
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    places = [(i, label) for i in range(len(words)) for p, label in phrases.items() if words[i : i + p.count(" ") + 1] == p.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), sorted({label for _, label in places})


def test_licence_scan_equals_plain_search(spark):
    rng = random.Random(3)
    parts = ["CC", "by", "general", "Public", "license", "lesser", "all", "rights", "reserved", "é", "x"]
    texts = ODD + ["".join(rng.choice(parts) + rng.choice([" ", "-", "\n", " (c) "]) for _ in range(60)) for _ in range(40)]
    got = {r.doc_id: tuple(r)[1:6] for r in scan_licenses(_docs(spark, texts)).collect()}
    assert got == {i: _base_places(t) for i, t in enumerate(texts)}
    assert scan_licenses(_docs(spark, texts).limit(0)).collect() == []


# ---------------------------------------------------------------- search


def _ranking(texts, queries, k=10):
    """Every document scored for every query, term by term."""
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(TO_LOWER))
    docs = {i: Counter(found) for i, t in enumerate(texts) if (found := find(t))}
    df = Counter(w for d in docs.values() for w in d)
    total, n = sum(d.total() for d in docs.values()), len(docs)
    rows = []
    for item, text in queries.items():
        scores = []
        for i, d in docs.items():
            m = 10 + (90 * d.total() * n) // total
            gains = [math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * ((10**9 * d[w]) // (1000 * d[w] + 8 * m)) for w in {*find(text)} if w in d]
            scores.append((-sum(gains), i))
        rows += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k]) if s < 0]
    return rows


@pytest.mark.parametrize(("postings", "block"), [(40, 3), (1 << 20, 256)])
def test_search_equals_scoring_every_document(spark, prose, monkeypatch, postings, block):
    monkeypatch.setattr(lexical_search, "SEGMENT_POSTINGS", postings)  # many segments, and one
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", block)
    texts = ODD + [" ".join(prose(n % 90, 5 + n % 7 * 9)) for n in range(150)]  # with repeated texts, so scores tie
    queries = {n: " ".join(prose(n, 12)) for n in range(8)} | {100: None, 101: "", 102: "unheard", 103: "É é word"}
    items = spark.createDataFrame([(*q, 0) for q in queries.items()], "item_id long, text string, query long")
    assert sorted(tuple(r) for r in search(build_index(_docs(spark, texts)), items).collect()) == _ranking(texts, queries)


def test_search_without_documents_queries_or_ids(spark):
    items = spark.createDataFrame([(1, "a b"), (None, "b"), (1, "c")], "item_id long, text string")
    assert search(build_index(_docs(spark, ["a"]).limit(0)), items).collect() == []
    rows = spark.createDataFrame([(None, "a b"), (5, "b c"), (6, "d"), (7, "e")], "doc_id long, text string")
    index = build_index(rows)
    assert search(index, items.limit(0)).collect() == []
    found = search(index, items).collect()
    assert sorted((r.item_id or 0, r["rank"], r.doc_id) for r in found) == [(0, 1, 5), (1, 1, 5)]


# ---------------------------------------------------------------- spelling


def _edits_are_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _grouped(counts):
    rows, form = set(), {}
    near = {w: [v for v in counts if _edits_are_one(w, v)] for w in counts}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * n else None
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), counts[form[w]] if form[w] else None))
    return rows


def test_variants_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "SLAB_LETTERS", 50)
    monkeypatch.setattr(spelling_variants, "SEARCHES", 7)
    rng = random.Random(5)
    counts = {"a" * n: 3**n for n in range(7, 14)} | {"ab" * 2_000: 90, "ab" * 2_000 + "a": 3}
    for _ in range(60):
        word = "".join(rng.choice("abÿ") for _ in range(rng.randint(7, 9)))
        counts[word] = rng.choice([2, 3, 40, 500, 6000])
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    assert {tuple(r) for r in group_variants(words).collect()} == _grouped(counts)


def test_a_sorted_list_is_searched_by_edits():
    words = sorted({"", "a", "ab", "abc", "abcd", "b", "bc", "xbc", "acb"})
    none = np.zeros(len(words), bool)
    a, b = near_in_lists(np.array(words), np.zeros(len(words), np.int64), none, ~none)
    assert sorted((words[i], words[j]) for i, j in zip(a, b)) == sorted((v, w) for v in words for w in words if _edits_are_one(v, w))


def test_vocabulary_counts_whole_texts(spark):
    texts = ODD + ["Deletion deletion DELETION élevage Élevage short " * 3, "naïveté×÷ NAÏVETÉ x_deletion", "deletion"]
    want = Counter()
    for i, t in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
            word = run.translate(TO_LOWER)
            number = zlib.crc32(f"{i}:{word}".encode())
            if number % 3 == 0:
                word = word[: number % len(word)] + word[number % len(word) + 1 :]
            want[word] += 1
    want = {(w, n) for w, n in want.items() if len(w) >= 7 and n >= 2}
    assert {tuple(r) for r in vocabulary(_docs(spark, texts), dropped=3).collect()} == want
    assert vocabulary(_docs(spark, texts).limit(0)).collect() == []
