"""Benchmark passages in documents, against every window compared in plain Python."""

from __future__ import annotations

import random

from blotter.llm import decontaminate
from blotter.llm.decontaminate import (
    HammingIndex, ItemIndex, contaminated_passages, shingles, simhash, similarity, words_of,
)

SCHEMA = "doc_id long, text string, item_id string, similarity string"


def plain_search(text: str | None, item: str | None) -> float:
    words, wanted = words_of(text), words_of(item)
    if not words or not wanted:
        return 0.0
    bag, n = shingles(wanted, 5), len(wanted)
    return max(similarity(shingles(words[i : i + n], 5), bag) for i in range(max(1, len(words) - n + 1)))


def test_equals_all_windows(spark):
    r = random.Random(3)
    word = lambda: "".join(r.choice("abcdefgé") for _ in range(r.randrange(1, 6)))
    prose = lambda n: [word() for _ in range(n)]
    items = [prose(n) for n in (1, 3, 5, 6, 20, 40, 41, 60)] + [["ha"] * 30]
    texts: list[str | None] = [None, "", "...", " ".join(items[5])]
    for item in items:
        for edits in (0, 1, 2, 6):
            copy = list(item)
            for _ in range(edits if len(item) > 5 else 0):
                at = r.randrange(len(copy))
                copy[at : at + r.randrange(2)] = r.choice([[], prose(1)])
            texts.append(" ".join(prose(r.randrange(40)) + copy + prose(r.randrange(40))).upper() + "!")
    benchmark = [(i, " ".join(w)) for i, w in enumerate(items)] + [(100, None), (101, "?"), (5, " ".join(items[5]))]
    docs = spark.createDataFrame([(i, t, "used", "used") for i, t in enumerate(texts)], SCHEMA)
    table = spark.createDataFrame(benchmark, "item_id long, text string")
    want = {(d, i): s for d, t in enumerate(texts) for i, b in benchmark if (s := plain_search(t, b)) >= 0.8}
    for at_once in (5000, 4):
        got = {(x.doc_id, x.item_id): x.similarity for x in contaminated_passages(docs, table, items_at_once=at_once).collect()}
        assert got.keys() == want.keys()
        assert all(abs(got[k] - want[k]) < 0.07 for k in got)
    assert len(want) > 20


def test_alike_passage_with_distant_fingerprint(spark):
    """Made-up words: one of 49 is replaced, which leaves a similarity of 0.8 but moves 20 bits of the fingerprint."""
    r = random.Random(10)
    item = [f"w{r.randrange(10**6)}" for _ in range(49)]
    docs = spark.createDataFrame([(1, " ".join([*item[:20], "other", *item[21:]]), "", "")], SCHEMA)
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert [(x.bits_apart, x.similarity) for x in contaminated_passages(docs, benchmark).collect()] == [(20, 0.8)]


def test_common_phrase_opens_no_windows(monkeypatch):
    """Made-up items that start alike: a text with that start is compared with none, one that quotes an item with that item."""
    r = random.Random(4)
    start = "which of the following is "
    items = [(i, start + " ".join(f"w{r.randrange(10**6)}" for _ in range(30))) for i in range(200)]
    index = ItemIndex(items, 5, 23)
    compared = []
    monkeypatch.setattr(decontaminate, "simhash", lambda bag: compared.append(bag) or simhash(bag))
    assert index.search(f"{start} true " * 5 + "more " * 50, 0.8) == [] and not compared
    assert [hit[0] for hit in index.search(f"so {items[7][1]} or {start} it", 0.8)] == [7]


def test_index_returns_all_within_radius():
    r = random.Random(1)
    prints = [r.getrandbits(64) for _ in range(300)]
    for _ in range(200):
        prints.append(prints[r.randrange(300)] ^ sum(1 << b for b in r.sample(range(64), r.randrange(25))))
    for radius in (3, 8, 19, 23):
        index = HammingIndex(prints, radius)
        for q in prints[::25]:
            assert index.within(q).tolist() == [i for i, p in enumerate(prints) if (p ^ q).bit_count() <= radius]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "a b c d e f g", "", "")], SCHEMA)
    benchmark = spark.createDataFrame([(1, "a b c d e f g")], "item_id long, text string")
    assert contaminated_passages(none, benchmark).count() == 0
    assert contaminated_passages(some, benchmark.limit(0)).count() == 0
    assert contaminated_passages(some, benchmark).count() == 1
