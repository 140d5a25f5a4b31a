"""Operators on single texts, against plain Python versions, round trips and held-out rows."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tally.llm import chat_format, secret_scan, toxicity
from tally.llm.decontamination import find_benchmark_passages
from tally.llm.html_text import containers, extract_text, main_text
from tally.llm.language_id import identify_language, learn_profiles

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block_chars", [1, 1 << 20])
def test_benchmark_passages_equal_brute_force(spark, prose, block_chars):
    items = [(n, " ".join(prose(f"item{n}", 30))) for n in range(6)] + [(6, "Short item"), (7, ""), (8, None), (9, "word"), (1, "second text of one")]
    passage = lambda n, a, b: " ".join(items[n][1].split()[a:b])
    docs = [None, "", "word", "SHORT-item!", passage(0, 3, 13), passage(0, 3, 12), f"{passage(1, 0, 15)} x {passage(2, 5, 30)}", "second text of one"]
    docs += [" ".join(prose(n, 50)) for n in range(5)] + [" ".join([passage(3, 0, 30)] * 400)]
    windows = {}
    for n, text in items:
        w = _words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(n))
    want = set()
    for i, text in enumerate(docs):
        w, hit, found = _words(text), set(), set()
        for window, names in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= names
        want.add((i, len(w), len(hit), tuple(sorted(found)), bool(hit)))
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(docs)], "doc_id long, text string, hits int, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r[0], r[1], r[2], tuple(r[3]), r[4]) for r in find_benchmark_passages(rows, bench, block_chars=block_chars).collect()}
    assert got == want
    assert find_benchmark_passages(rows, bench.limit(0)).where("contaminated").count() == 0


def test_secret_spans(spark):
    # All credentials here are made up for the test.
    texts = {
        0: "é PASSWORD = 'hunter2hunter2', token: short, api_key=abcdefgh", 1: None, 2: "", 3: "AKIA" + "Q7" * 8 + " AKIAX",
        4: "0123456789abcdef" * 2, 5: "key zX9qL2mN8vB4kT7wR1pY5sD3 end", 6: "id 123e4567-e89b-12d3-a456-426614174000", 7: "a1" * 15,
    }
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.scan_secrets(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert got == {
        0: [("assign", 2, 28), ("assign", 45, 61)], 1: [], 2: [], 3: [("access", 0, 20)], 4: [("hex", 0, 32)], 5: [("entropy", 4, 28)], 6: [], 7: [],
    }


def test_keys_of_letters_or_digits_only(spark):
    # All keys here are made up for the test.
    keys = ["qZvTbKxWmRjLpYdNsGhC", "hWqPzLrKvXbTnMdJcYgFsUaE", "83650719428365174920", "zqvtbkxwmrjlpydnsghc"]
    ordinary = ["internationalisierungen", "getElementsByTagNameAndClass", "tests/unit/some_long_name", "00000000000000000001", "2024-01-10/2024-02-28", "20240110093000000000"]
    docs = spark.createDataFrame(list(enumerate(keys + ordinary)), "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.spans] for r in secret_scan.scan_secrets(docs).collect()}
    assert found == {n: ["entropy"] if n < len(keys) else [] for n in range(len(keys + ordinary))}


def test_placeholder_words_and_runs_hide_no_key(spark):
    # All keys here are made up for the test.
    key = "zX9qL2mN8vB4kT7wR1pY5sD3"
    keys = [f"com/example/{key}", f"{key}AAAAAAAAAAAA{key}", f"xxxxxx{key}", f"{key}_dummy"]
    placeholders = ["your-example-key-1234567890", "xxxxxxxxxxxxxxxxxxxxxxxx1", "dummy_placeholder_A1b2C3d4", "A1AAAAAAAAAAAAAAAAAAAAAAAAAA"]
    docs = spark.createDataFrame(list(enumerate(keys + placeholders)), "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.match) for s in r.spans] for r in secret_scan.scan_secrets(docs).collect()}
    assert found == {n: [(0, text)] if n < len(keys) else [] for n, text in enumerate(keys + placeholders)}


def test_sliding_entropy_equals_direct_entropy(spark):
    strings = ["abcabcabcabcabcabcabcabc", "zX9qL2mN8vB4kT7wR1pY5sD3", "aaaaaaaaaaaaaaaaaaaa", "aB3" * 9 + "qwertyuiop"]
    for string, got in spark.createDataFrame([(s,) for s in strings], "s string").select("s", secret_scan.highest_entropy(F.col("s"))).collect():
        entropy = lambda w: -sum(n / 20 * np.log2(n / 20) for n in (w.count(c) for c in set(w)))
        assert got == pytest.approx(max(entropy(string[k : k + 20]) for k in range(len(string) - 19)))


pieces = st.lists(st.sampled_from([*chat_format.CONTROL, "\\", "<", "|", "/s>", "\n", "x", "[", "<\\/s>"]), max_size=6).map("".join)


@given(st.lists(st.tuples(pieces, pieces), max_size=5))
def test_any_conversation_reads_back(turns):
    assert [t[:2] for t in chat_format.parse(chat_format.render(turns))] == turns


def test_conversations_in_order_with_nulls(spark):
    # Chat turns made up for the test.
    rows = [(1, 2, "assistant", "b</s>"), (1, 1, "user", None), (1, 1, "user", None), (1, None, None, "first"), (None, 0, "assistant", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat_format.format_conversations(turns).collect()}
    assert [t[:2] for t in chat_format.parse(found[1].formatted)] == [("", "first"), ("user", ""), ("user", ""), ("assistant", "b</s>")]
    assert [chat_format.unescape(found[1].formatted[m.start : m.end]) for m in found[1].loss_mask] == ["b</s>"]
    assert chat_format.summarise_formatted(chat_format.format_conversations(turns.limit(0))).collect() == []


def test_languages_of_held_out_texts(spark):
    letters = {"aa": "abcde", "bb": "abcfg", "жж": "жзийк"}
    rng = np.random.default_rng(3)
    text = lambda lang: " ".join("".join(rng.choice(list(letters[lang]), 5)) for _ in range(40))
    rows = [(n, text(lang), lang) for n in range(60) for lang in letters]
    profiles = learn_profiles(spark.createDataFrame([*rows[:90], (0, None, "aa"), (0, "abc", None)], "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([*rows[90:], (-1, None, None), (-2, "12 !", None), (-3, "", "aa")], "doc_id long, text string, lang string")
    got = [(r.lang_pred, r.score) for r in identify_language(docs, profiles).collect()]
    assert [g[0] for g in got[-3:]] == ["und"] * 3
    assert [g[0] for g in got[:-3]] == [r[2] for r in rows[90:]] and all(0 <= g[1] <= 1 for g in got)


def test_toxicity_of_held_out_texts(prose):
    # "vile" stands for the words of toxic texts; its endings differ between texts.
    texts = [" ".join([*prose(n, 40), *([f"vile{n % 9}"] if n % 4 == 0 else [])]) for n in range(400)]
    toxic = np.array([int(n % 4 == 0) for n in range(400)])
    model = toxicity.fit(pa.array(texts[:300]), toxic[:300], np.array(["en"] * 300, dtype=object))
    scores = np.concatenate([model.scores(f, first) for f, first in toxicity.text_features(pa.array([*texts[300:], "", None]))])
    assert ((scores[:-2] >= toxicity.THRESHOLD) == toxic[300:]).mean() > 0.97 and (scores[-2:] < toxicity.THRESHOLD).all()


PAGE = """<html><head><title>T</title><script>var a="<p>no</p>"</script></head><body><nav><a href=x>Menu</a></nav>
<div class="post-{n}"><h2>Title {n}</h2><p>Fish &amp; chips,\n  cooked<br>well and <b>served</b> hot every day<p>Second &eacute;</div>
<div class="comments"><p>I disagree with all of this at great length, again and again and again</p></div><aside>Ad</aside><footer>&copy;</footer></body></html>"""


def test_main_text_by_host(spark):
    pages = [(n, f"http://h.example/{n}", PAGE.replace("{n}", str(n)), "x") for n in range(5)] + [(7, None, None, ""), (8, "http://h.example/e", "", ""), (9, "odd", "plain &lt; text", "")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string, path string")).collect()}
    assert got == {**{n: f"Title {n}\n\nFish & chips, cooked well and served hot every day\n\nSecond é" for n in range(5)}, 7: "", 8: "", 9: "plain < text"}
    assert main_text(containers("<p>unclosed <div>x</p></div></div><"), None) != ""


@pytest.mark.parametrize(
    "page, want",
    [
        ('<body><div class="content no-sidebar"><p>All of it</p></div></body>', ["All of it"]),
        ('<body><div class="a"><h2 id="search-algorithms">Search</h2><p id="related">By halves</p></div></body>', ["Search", "By halves"]),
        ('<body><form class="search"><p>A long enough text</p></form><p>x</p></body>', ["A long enough text", "x"]),
        ('<body><div class="widget">One half</div><div class="widget">The rest</div><nav><a>Menu</a></nav></body>', ["One half", "The rest"]),
        ('<body><article><header><h1>Title</h1></header><p>Text</p></article><div class="comments">Longer than the text</div></body>', ["Title", "Text"]),
    ],
)
def test_class_names_hide_no_main_text(page, want):
    assert main_text(containers(page), None).split("\n\n") == want


@pytest.mark.parametrize("outer", ['<div class="page">', "<main>", '<div class="a"><div class="b">'])
def test_title_and_lead_outside_the_longest_part(spark, outer):
    page = lambda lead: f"<body><div class='links'><a>Some other page</a></div>{outer}<h1>Title</h1>{lead}<div class='text'><p>{'Long text. ' * 30}</p></div></div></main></div></body>"
    pages = [(n, f"http://h.example/{n}", page("<div class='lead'>A lead</div>" if n == 0 else "")) for n in range(3)]
    pages += [(n, f"http://h.example/{n}", page("").replace("<h1>Title</h1>", "")) for n in range(3, 9)]
    got = {r.page_id: r.text.split("\n\n")[:-1] for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {0: ["Title", "A lead"], 1: ["Title"], 2: ["Title"], **{n: [] for n in range(3, 9)}}


@pytest.mark.parametrize("start", ["", "<!DOCTYPE html><title>T</title>", "<html><head><title>T</title>", "<html><head><title>T</title></head>"])
def test_pages_without_a_body_tag(start):
    found = containers(f"{start}<h1>Title</h1><p>First text<div>A box</div><p>Second text")
    assert main_text(found, None).split("\n\n") == ["Title", "First text", "A box", "Second text"]
