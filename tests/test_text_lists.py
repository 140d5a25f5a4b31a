"""Word counts, status-line parsing, number lists, staff and exam scores."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from helpers import rows, same_rows
from tally.plans import lists, text


def _lines(spark, values, name="line"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_word_count_adds_up_over_lines_and_folds_case(spark):
    got = dict(rows(text.word_count(_lines(spark, ["Rain fell on Oslo", "rain, then snow: RAIN", "snow on snow"]))))
    assert got == {"rain": 3, "fell": 1, "on": 2, "oslo": 1, "then": 1, "snow": 3}


def test_word_count_empty_word_rules(spark):
    lines = _lines(spark, ["", " a b.", "...", "Café it's a_b"])
    assert dict(rows(text.word_count(lines))) == {"": 2, "a": 1, "b": 1, "caf": 1, "it": 1, "s": 1, "a_b": 1}
    assert "" not in dict(rows(text.word_count(lines, drop_empty=True)))


def test_top_words_keeps_case_and_breaks_ties_by_code_point(spark):
    lines = _lines(spark, ["Kiln kiln kiln", "Oven; oven. Oven", "bread Kiln"])
    # kiln, Kiln and Oven occur twice; capitals come first.
    assert rows(text.top_words(lines)) == [("Kiln", 2), ("Oven", 2), ("kiln", 2)]


def test_top_words_per_doc(spark):
    df = spark.createDataFrame(
        [(1, 1, "b a a c"), (1, 2, "c b"), (2, 1, "z"), (3, 1, "...")], "doc_id long, line_no int, line string"
    )
    got = rows(text.top_words_per_doc(df, k=2))
    assert got and same_rows(got, [(1, "a", 2, 1), (1, "b", 2, 2), (2, "z", 1, 1)])


def test_parse_fields_and_profile(spark):
    df = spark.createDataFrame([(1, "r1 x ok"), (2, "r2 x ok extra"), (3, "r1  fail")], "line_id long, line string")
    assert rows(text.parse_fields(df)) == [(1, "r1", "x", "ok"), (2, "r2", "x", "ok"), (3, "r1", "", "fail")]
    got = {(lbl, v): c for v, c, lbl in rows(text.column_profile(text.parse_fields(df)))}
    assert got == {
        ("random", "r1"): 2, ("random", "r2"): 1,
        ("type", "x"): 2, ("type", ""): 1,
        ("status", "ok"): 2, ("status", "fail"): 1,
    }


@pytest.mark.parametrize("line", ["r1 x", "r1 x ", "r1 x  "])
def test_parse_fields_fails_on_short_line(spark, line):
    df = spark.createDataFrame([(1, "a b c"), (2, line)], "line_id long, line string")
    with pytest.raises((PySparkException, Py4JJavaError)):
        text.parse_fields(df).collect()


NUMBERS = [52, 17, 52, 30, 17, 99, 64, 30, 5]


@pytest.fixture(scope="module")
def numbers(spark):
    return spark.createDataFrame([(0, i, v) for i, v in enumerate(NUMBERS)], "grp long, pos long, v int")


def test_value_counts(numbers):
    assert dict(rows(lists.value_counts(numbers))) == {5: 1, 17: 2, 30: 2, 52: 2, 64: 1, 99: 1}


def test_most_frequent_and_second_highest(numbers, spark):
    assert rows(lists.most_frequent(numbers)) == [(17, 2)]
    assert rows(lists.second_highest(numbers)) == [(64,)]
    only = spark.createDataFrame([(0, 0, 5), (0, 1, 5), (0, 2, None)], numbers.schema)
    assert rows(lists.second_highest(only)) == []
    nulls = spark.createDataFrame([(0, i, None) for i in range(3)] + [(0, 9, 4)], numbers.schema)
    assert rows(lists.most_frequent(nulls)) == [(None, 3)]


def test_consecutive_flags_and_drop_nth(spark):
    values = [20, 21, 21, 30, 31, 32, 2147483646, 2147483647, 5]
    df = spark.createDataFrame(
        [(7, 10 * i + 3, v) for i, v in enumerate(values)] + [(8, 1, 5), (8, 2, None), (8, 3, 7)],
        "grp long, pos long, v int",
    )
    flags = [r[3] for r in rows(lists.consecutive_flags(df).filter("grp = 7").orderBy("pos"))]
    assert flags == [None, True, False, False, True, True, False, True, False]
    assert [r[3] for r in rows(lists.consecutive_flags(df).filter("grp = 8").orderBy("pos"))] == [None, None, None]
    kept = [r[2] for r in rows(lists.drop_nth(df).filter("grp = 7").orderBy("pos"))]
    assert kept == [20, 21, 21, 30, 31, 2147483646, 2147483647, 5]
    assert lists.drop_nth(df).filter("grp = 8").count() == 3


def test_top_paid_over_40(spark):
    staff = spark.createDataFrame(
        [(n, f"employee {n}", age, salary) for n, age, salary in [
            (11, 40, 91000),  # not older than 40
            (12, 41, 64500), (13, 58, 72000), (14, 63, 64500),  # 12 and 14 tie
            (15, None, 99000), (16, 45, None),
        ]],
        "emp_id long, name string, age int, salary int",
    )
    assert rows(lists.top_paid_over_40(staff)) == [("employee 13",), ("employee 12",)]


def test_top_scores(spark):
    people = spark.createDataFrame(
        [
            ("p1", 8, [61, 74]), ("p2", 8, [74]), ("p3", 8, [12, 73]),  # two people share the best score
            ("p4", 9, [55, 55, 20]),  # one reached it twice
            ("p5", 10, [None]), ("p6", 11, []), ("p7", None, [33, 48]),
        ],
        "name string, department int, scores array<int>",
    )
    got = rows(lists.top_scores(people))
    assert [r[0] for r in got] == [None, 8, 8, 9, 9, 10]
    assert same_rows(got, [(None, "p7", 48), (8, "p1", 74), (8, "p2", 74), (9, "p4", 55), (9, "p4", 55), (10, "p5", None)])


def test_chunked_lists_equal_one_window_per_list(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tally.operators import sequence

    rng = random.Random(5)
    data = []
    for grp, size in ((1, 400), (2, 3), (3, 1), (4, 57), (None, 20)):  # list 1 holds most rows
        pos = sorted(rng.sample(range(10_000), size))
        for p in pos:
            data.append((grp, p, None if rng.random() < 0.05 else rng.choice([0, 1, 1, 1, 2, 5])))
    df = spark.createDataFrame(data, "grp long, pos long, v int")
    w = Window.partitionBy("grp").orderBy("pos")
    want_flags = rows(df.withColumn("is_consecutive", F.col("v") == F.lag("v").over(w) + 1))
    want_drop = rows(df.withColumn("r", F.row_number().over(w)).filter("r <> 6").drop("r"))
    for chunk_rows in (7, 50, 1_000_000):
        assert same_rows(rows(sequence.consecutive_flags(df, "grp", "pos", "v", chunk_rows)), want_flags)
        assert same_rows(rows(sequence.drop_nth(df, "grp", "pos", 6, chunk_rows)), want_drop)


def test_bigram_counts_stay_within_lines(spark):
    lines = spark.createDataFrame(
        [("The cat, the CAT",), ("",), ("single",), ("--- the cat",), ("cat",), ("the",)], "line string"
    )
    got = rows(text.bigram_counts(lines))
    assert same_rows(got, [("the", "cat", 3), ("cat", "the", 1)])


@pytest.mark.parametrize("bound", [0, 1_000])
def test_rows_at_group_max_broadcast_or_shuffled(spark, bound):
    from tally.operators.ranking import rows_at_group_max

    data = [(1, i % 7) for i in range(300)] + [(2, 5), (2, 5), (2, None), (None, 3), (None, 3), (3, None)]
    df = spark.createDataFrame(data, "g int, v int")
    best = {}
    for g, v in data:
        if v is not None:
            best[g] = max(best.get(g, v), v)
    want = [(g, v) for g, v in data if v == best.get(g) or (g not in best and v is None)]
    got = rows(rows_at_group_max(df, ["g"], "v", broadcast_groups=bound))
    assert same_rows(got, want)
