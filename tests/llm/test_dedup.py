"""Exact and near duplicates, against brute force."""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np
import pytest

from tally.llm import near_dedup
from tally.llm.components import _large_star, _small_star, connected_components
from tally.llm.exact_dedup import ContentTable, deduplicate, one_space
from tally.llm.near_dedup import near_duplicates, registers
from tally.llm.staging import staged

ODD = [None, "", " ", "\n\n", "a", "A", " a", "a  b\tc", "a b c", "a b", "é ü", "x " * 40_000]


def _docs(spark, texts, first=0):
    # Columns that clash with names the operators use themselves.
    rows = [(first + i, t, i, "s", "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component long, digest string, keep_id string").repartition(3)


@pytest.mark.parametrize("table_bytes", [1, 5_000, 1 << 26])
def test_exact_groups_with_and_without_spills(spark, prose, table_bytes):
    texts = ODD + [" ".join(prose(n % 7, 60)) for n in range(60)] + [None]
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = {(i, min(g), len(g), i == min(g), hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for i in g}
    if table_bytes == 1:  # one content per table and level: few texts suffice
        texts, want = texts[:5], None
    got = {tuple(r) for r in deduplicate(_docs(spark, texts), table_bytes).collect()}
    assert len(got) == len(texts) and (want is None or got == want)


def test_content_table_compares_contents_not_digests():
    table = ContentTable(1 << 20)
    for n in range(3000):
        assert table.add(b"same digest!", str(n % 1500).encode(), n, 1)
    assert len(table.contents) == 1500 and set(table.sizes) == {2}
    assert one_space(b"\t a \n") == b" a "


def test_exact_dedup_of_an_empty_table_and_rows_without_id(spark):
    assert deduplicate(_docs(spark, ["a"]).limit(0)).collect() == []
    rows = spark.createDataFrame([(None, "t"), (4, "t"), (None, "u")], "doc_id long, text string")
    assert {(r.doc_id, r.keep_id, r.kept) for r in deduplicate(rows).collect()} == {(None, 4, False), (4, 4, True), (None, None, True)}


def _components(texts, width=5):
    """Smallest row reachable over links, by comparing all pairs."""
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set())
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return {(i, len(sets[i]), label[i], label[i] == i) for i in range(len(texts))}


def _edited(words, seed, edits):
    out = list(words)
    for k in range(edits):
        out[(seed * 37 + k * 53) % len(out)] = f"edit{seed}x{k}"
    return " ".join(out)


def test_near_duplicates_equal_brute_force(spark, prose, monkeypatch):
    monkeypatch.setattr(near_dedup, "GROUP_ROWS", 12)  # the large cluster is dealt out to several groups
    monkeypatch.setattr(near_dedup, "PIVOTS", 4)
    base = prose("base", 150)
    texts = [_edited(base, n, n % 6) for n in range(70)]  # from copies to pairs below the threshold
    texts += [_edited(prose(n // 3, 80), n, n % 3) for n in range(30)] + ODD + ["One Two", "one two", "one two three"]
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(_docs(spark, texts)).collect()}
    assert got == _components(texts)


def test_texts_that_share_a_passage_are_told_apart_by_registers(spark, prose, monkeypatch):
    verified = []
    confirm = near_dedup._links
    monkeypatch.setattr(near_dedup, "_links", lambda members, *rest: verified.append(members.count()) or confirm(members, *rest))
    passage = " ".join(prose("passage", 130))
    texts = [f"{passage} {' '.join(prose(f'own {n}', 150))}" for n in range(400)]
    texts += [f"{texts[0]} end", f"{texts[1]} end"]
    rows = near_duplicates(_docs(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows if not r.kept} == {400: 0, 401: 1}
    assert sum(verified) <= 8  # of full texts; all others share many bands but no plausible partner


def test_near_duplicates_without_rows_or_ids(spark):
    assert near_duplicates(_docs(spark, ["a"]).limit(0)).collect() == []
    rows = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(rows).collect()) == [(0, None, True), (3, 3, True), (3, 3, True)]


def test_registers_merge_and_estimate():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    a, b = items[:2500], items[500:]
    assert (np.maximum(registers(a), registers(b)) == registers(items)).all()
    assert abs((registers(a) == registers(b)).mean() - 2000 / 3000) < 0.15


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(n, n + 1) for n in range(1, 40)] + [(100, n) for n in range(101, 130)] + [(7, 7), (None, 3), (500, 500)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{n: 1 for n in range(1, 41)}, **{n: 100 for n in range(100, 130)}}


def test_tables_that_grow_with_the_documents_are_never_broadcast(spark, prose):
    links = staged(spark.range(9).selectExpr("id + 1 AS a", "id AS b"), "links")
    texts = [" ".join(prose(n % 3, 40)) for n in range(6)]
    for df in (_large_star(links), _small_star(links), near_duplicates(_docs(spark, texts))):
        df.collect()
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()
