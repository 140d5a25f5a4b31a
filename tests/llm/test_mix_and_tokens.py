"""Source mixing and token files."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, drop_benchmark_passages, drop_near_copies, run
from tally.llm.mixing import add_targets, mix
from tally.llm.token_store import from_planes, read_token_files, to_planes, token_files_summary, write_token_files


def test_targets_are_filled_by_weight_up_to_twice_the_size(spark):
    sizes = {0: (100, 3), 1: (10, 1), 2: (400, 2), 3: (0, 3), 4: (7, 1)}
    rows = spark.createDataFrame([(n, str(n), s, w) for n, (s, w) in sizes.items()], "number int, source string, source_size long, weight int")
    got = {r.number: r.target for r in add_targets(rows).collect()}
    left, capped = 1.5 * 517, {}
    while True:  # deal out by weight, cap, and deal out the excess again
        weight = sum(w for n, (_, w) in sizes.items() if n not in capped)
        over = {n: 2 * s for n, (s, w) in sizes.items() if n not in capped and left * w / weight > 2 * s}
        if not over:
            break
        capped |= over
        left -= sum(over.values())
    want = capped | {n: left * w / weight for n, (_, w) in sizes.items() if n not in capped}
    assert got == pytest.approx(want)


def test_mix_meets_targets_and_repeats_itself(spark, prose):
    docs = [(n, " ".join(prose(n, 5 + n % 90)), [None, "a", "b", "b", "b", "c"][n % 6], 1) for n in range(300)] + [(900, None, "a", 1), (901, " ", None, 1)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, source string, block int").repartition(4)
    rows = mix(docs, block_words=16).collect()
    assert len(rows) == 302 and all(r.taken <= 2 * r.size for r in rows)
    by_source = {}
    for r in rows:
        by_source.setdefault((r.source, r.target), []).append(r.taken)
        assert r.taken == sum(s["to"] - s["from"] for s in r.slots)
    assert all(abs(sum(taken) - target) <= 1 for (_, target), taken in by_source.items())
    places = sorted((s.slot, r.source) for r in rows for s in r.slots)
    half = places[: len(places) // 2]
    assert abs(sum(s == "b" for _, s in half) / len(half) - sum(s == "b" for _, s in places) / len(places)) < 0.1
    assert sorted(map(str, mix(docs.repartition(2), block_words=16).collect())) == sorted(map(str, rows))
    assert mix(docs.limit(0)).collect() == []


@given(st.lists(st.integers(0, (1 << 24) - 1), min_size=1, max_size=50), st.booleans(), st.sampled_from([1, 100]))
def test_planes_round_trip(ids, bits, times):
    ids = np.array(ids * times)
    assert (from_planes(to_planes(ids, 3, bits), len(ids), 3, bits) == ids).all()


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_hold_what_the_tokenizer_gives(spark, scratch, prose, bits):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "It's ONE day, isn't it?", "H̱ ẖ É é\x1cx", "a<|endoftext|>b", "A <|ENDOFTEXT|> b<|EndOfText|>C", "İI ΣΑΣ 12345", *(" ".join(prose(n, 300)) for n in range(30))]
    docs = spark.createDataFrame([(7 * n - 9, t, n) for n, t in enumerate(texts)], "doc_id long, text string, ids int").repartition(5)
    write_token_files(docs, f"{scratch}/ids", vocabulary, chunk_ids=1000, bits=bits)
    tokenizer, start, want = Tokenizer.from_file(vocabulary), 0, []
    for n, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((7 * n - 9, start, ids))
        start += len(ids)
    assert sorted(tuple(r) for r in read_token_files(spark, f"{scratch}/ids").collect()) == want
    write_token_files(docs.limit(0), f"{scratch}/none", vocabulary)
    assert read_token_files(spark, f"{scratch}/none").collect() == []


def test_benchmark_passages_leave_without_an_id(spark, scratch, prose):
    item = " ".join(prose("item", 12))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/tables/benchmark.parquet")
    rows = [(None, f"so {item}"), (None, "clean"), (None, None), (1, f"{item} then"), (2, "clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = drop_benchmark_passages(spark, docs, f"{scratch}/tables")
    assert kept.schema["doc_id"].dataType == docs.schema["doc_id"].dataType
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[2], rows[4]], key=str)


def test_near_copies_leave_without_an_id(spark, prose):
    text = " ".join(prose("copy", 60))
    rows = [(None, text), (None, text), (None, f"{text} end"), (None, " "), (None, " "), (3, f"so {text}"), (4, "other")]
    kept = drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows[3:], key=str)


def test_token_summary_in_a_given_order(spark, prose):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [" ".join(prose(n, 20 + n)) for n in range(20)]
    docs = spark.createDataFrame([(n, t, -n) for n, t in enumerate(texts)], "doc_id long, text string, place int").repartition(3)
    tokenizer, start, want = Tokenizer.from_file(vocabulary), 0, []
    for n, text in reversed([*enumerate(texts)]):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        want.append((n, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files_summary(docs, vocabulary, order=("place",)).collect())) == sorted(want)


def test_all_stages_on_a_small_folder(spark, scratch, prose):
    item = " ".join(prose("item", 12))
    # Toxic texts are made up: "vile" stands for their words.
    texts = [" ".join(prose(n, 40) + ["vile"] * (n % 4 == 0)) for n in range(160)]
    texts += [f"{texts[1]} end", f"{texts[2]} {item}"]
    rows = [(n, t, "en", "ab"[n % 2]) for n, t in enumerate(texts)] + [(None, texts[3], "en", "a")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch}/t/documents.parquet")
    spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(160)], "doc_id long, toxic int").write.parquet(f"{scratch}/t/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/t/benchmark.parquet")
    tokens = sorted(run(spark, f"{scratch}/t").collect(), key=lambda r: r.start)
    assert [name for name, _ in STAGES][-1] == "token files"
    assert {r.doc_id for r in tokens} == {n for n in range(160) if n % 4}
    assert all(a.start + a.n_tokens == b.start for a, b in zip(tokens, tokens[1:]))
    half = [r.doc_id % 2 for r in tokens[: len(tokens) // 2]]  # sources lie interleaved, as in the whole
    assert abs(np.mean(half) - np.mean([r.doc_id % 2 for r in tokens])) < 0.15
