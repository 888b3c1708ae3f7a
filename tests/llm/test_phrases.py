"""Phrases and their scores, against counting every sequence of words."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import phrases

SCHEMA = "text string, lang string, phrase string, count string, n string"


def sequences(rows, longest):
    """{lang: number of words}, {(lang, words): count}."""
    total, counts = Counter(), Counter()
    for text, lang in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    return total, counts


def best_phrases(rows, min_count, longest, most):
    total, counts = sequences(rows, longest)
    frequent = {key: a for key, a in counts.items() if a >= min_count and len(key[1]) > 1}
    inside = {(lang, w[i : i + k]) for (lang, w), f in frequent.items() for k in range(2, len(w)) for i in range(len(w) - k + 1)
              if f >= counts[lang, w[i : i + k]]}
    out = []
    for lang in total:
        scored = []
        for (own, w), a in frequent.items():
            if own == lang and (lang, w) not in inside:
                cuts = [(counts[lang, w[:k]], counts[lang, w[k:]]) for k in range(1, len(w))]
                score, _, (left, right) = min((1000 * a * total[lang] // (x * y), k, (x, y)) for k, (x, y) in enumerate(cuts))
                scored.append((-score, -a, " ".join(w).encode(), left, right))
        out += [(lang, n, p.decode(), -a, left, right, total[lang], -s)
                for n, (s, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return out


@pytest.mark.parametrize("shard_bytes, bits", [(300, 26), (10**6, 26), (300, 17)])
def test_equals_counting_every_sequence(spark, shard_bytes, bits):
    """With few bits, rare words pass too, and results stay the same."""
    rnd = random.Random(shard_bytes)
    words = ["The", "cat", "sat", "ÉTÉ", "été", "mat", "\x85", "a\x1cb", "x\xa0y", "ox"] + [f"w{i}" for i in range(200)]
    made = []
    for _ in range(400):
        text = [rnd.choice(words[:10] if rnd.random() < 0.8 else words) for _ in range(rnd.randint(0, 30))]
        text.insert(len(text) // 2, rnd.choice(["new  york\tcity hall park", "on the other hand,", "Wait! What?\r\nof course\x0bno", "cat cat cat cat"]))
        made.append((" ".join(text), rnd.choice(["en", "en", "fr", None, "und"])))
    made += [(None, "en"), ("", "xx"), (" \t.,", None), made[0], made[0]]
    df = spark.createDataFrame([(*r, "", "", "") for r in made], SCHEMA)
    counts = phrases.phrase_counts(df, min_count=9, shard_bytes=shard_bytes, filter_bits=bits)
    found = phrases.collocations(counts, most=150).collect()
    assert sorted(tuple(r) for r in found) == sorted(best_phrases(made, 9, 5, 150))
    assert any(r.phrase == "new york city hall park" for r in found)


def test_index_counts_long_repeats():
    rng = np.random.default_rng(3)
    runs = [rng.integers(0, 3, n) for n in (1, 2, 40, 40)] + [np.zeros(300, int)] * 2
    index = phrases.PhraseIndex(np.concatenate([np.append(r, -1) for r in runs]))
    for length, (at, counts) in enumerate(index.phrases(6), 1):
        found = {tuple(index.words[a : a + length].tolist()): int(n) for a, n in zip(at, counts)}
        assert len(found) == len(at)
        assert found == Counter(tuple(r[i : i + length].tolist()) for r in runs for i in range(len(r) - length + 1))


def test_a_task_hands_over_common_phrases_once():
    shard = pa.RecordBatch.from_pydict({"lang": ["en", "en", "fr"], "phrase": ["a b", "b c", "a b"], "count": [1, 2, 3]})
    found = [r for b in phrases.added_up(iter([shard] * 50), most_held=10) for r in b.to_pylist()]
    assert sorted(tuple(r.values()) for r in found) == [("en", "a b", 50), ("en", "b c", 100), ("fr", "a b", 150)]


def test_no_count_is_lost_when_phrases_are_too_many_to_hold():
    made = [pa.RecordBatch.from_pydict({"lang": ["en"] * 4, "phrase": [f"a {(i + j) % 30}" for j in range(4)], "count": [1] * 4})
            for i in range(60)]
    sums = Counter()
    for batch in phrases.added_up(iter(made), most_held=10):
        for row in batch.to_pylist():
            sums[row["phrase"]] += row["count"]
    assert sums == {f"a {i}": 8 for i in range(30)}


def test_common_phrases_stay_while_rare_ones_are_handed_over():
    made = [pa.RecordBatch.from_pydict({"lang": ["en"] * 4, "phrase": ["of the", "of the", f"a {i}", f"b {i}"], "count": [1] * 4})
            for i in range(60)]
    found = [r for b in phrases.added_up(iter(made), most_held=10) for r in b.to_pylist()]
    assert [r["count"] for r in found if r["phrase"] == "of the"] == [120]
    assert len(found) == 121


def test_more_partitions_do_not_hand_over_more_rows(spark):
    texts = spark.range(640).selectExpr("'en' as lang", "concat('a ', id % 5) as text").repartition(64)

    def each_text(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([1] * batch.num_rows)], names=["lang", "phrase", "count"])

    found = phrases.summed_by_task(texts, each_text).collect()
    assert len(found) <= 5 * spark.sparkContext.defaultParallelism < 5 * 64
    assert sum(r["count"] for r in found) == 640


def test_empty_table(spark):
    assert phrases.collocations(phrases.phrase_counts(spark.createDataFrame([], SCHEMA))).count() == 0


def test_single_words_are_not_held_while_a_shard_is_counted():
    text = " ".join(f"w{i}" for i in range(200_000))  # made up for the test
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [text]})
    tracemalloc.start()
    shard = phrases.shards(iter([batch]), 10_000_000)
    assert len(next(shard)[1]) == 200_002
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 4 * len(text)
