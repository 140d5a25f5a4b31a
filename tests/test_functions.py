"""Column expressions: exact rounding, word splitting, year reading, lists."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tally.functions import parse_year, percent_label, round_ratio, word_tokens


def _exact(num, den, scale, mode):
    q = Decimal(num * scale) / Decimal(den)
    return float(q.quantize(Decimal("0.01"), rounding=mode))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**6)), min_size=1, max_size=40))
def test_round_ratio_matches_exact_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    out = df.select(
        "n",
        "d",
        round_ratio("n", "d").alias("even"),
        round_ratio("n", "d", scale=100, mode="half_up").alias("up"),
    ).collect()
    for r in out:
        assert r.even == _exact(r.n, r.d, 1, ROUND_HALF_EVEN)
        assert r.up == _exact(r.n, r.d, 100, ROUND_HALF_UP)


def test_round_ratio_ties_and_zero(spark):
    df = spark.createDataFrame([(23, 40), (1, 8), (3, 8), (5, 0), (None, 3), (-1, 8)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d")).collect()]
    # 0.575, 0.125 and 0.375 are exact ties; division by zero and NULL give NULL.
    assert got == [0.58, 0.12, 0.38, None, None, -0.12]
    pct = df.select(round_ratio("n", "d", scale=100)).first()[0]
    assert pct == 57.5


def _split_words(line: str) -> list[str]:
    # Splitting on runs of non-word characters, dropping trailing empty parts.
    parts = re.split(r"[^A-Za-z0-9_]+", line)
    while parts and parts[-1] == "":
        parts.pop()
    if line == "":
        return [""]
    return parts


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="ab_Z9 .,'-\tçİ", max_size=12), min_size=1, max_size=20))
def test_word_tokens_match_regex_split(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(word_tokens("line", lower=False)).collect()]
    assert got == [_split_words(x) for x in lines]


def test_word_tokens_edge_lines(spark):
    df = spark.createDataFrame([("",), (" a b.",), ("...",), ("Café it's a_b",)], "line string")
    got = [r[0] for r in df.select(word_tokens("line")).collect()]
    assert got == [[""], ["", "a", "b"], [], ["caf", "it", "s", "a_b"]]
    no_empty = [r[0] for r in df.select(word_tokens("line", keep_empty=False)).collect()]
    assert no_empty == [[], ["a", "b"], [], ["caf", "it", "s", "a_b"]]


def test_parse_year(spark):
    values = ["2017", " 2017.0 ", "2017.", "", "unknown", "N/A", "+12", "-3", "99999999999", None, "\t2019\n"]
    df = spark.createDataFrame([(v,) for v in values], "y string")
    got = [r[0] for r in df.select(parse_year("y")).collect()]
    assert got == [2017, 2017, None, None, None, None, 12, -3, None, None, 2019]


def test_percent_label(spark):
    df = spark.createDataFrame([(55.56,), (50.0,), (None,)], "p double")
    assert [r[0] for r in df.select(percent_label("p")).collect()] == ["55.56%", "50.0%", None]
