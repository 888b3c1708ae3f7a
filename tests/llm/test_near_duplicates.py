"""SimHash groups, against all pairs compared in plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from blotter.llm import near_duplicates
from blotter.llm.near_duplicates import _links, fingerprints, near_duplicate_groups
from blotter.operators.components import connected_components

SCHEMA = "doc_id long, text string, fingerprint string, component_id string"


def plain_fingerprint(text: str | None, k: int) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict, max_bits: int) -> dict:
    label = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_equals_all_pairs(spark):
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdeÉfg\x1c") for _ in range(r.randrange(1, 7)))
    texts: list[str | None] = [None, "", " \t\n", "One", "one", "ONE two", "one  two\nthree", "É", "é"]
    for _ in range(12):
        base = [word() for _ in range(r.choice([4, 5, 30, 200]))]
        for _ in range(r.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(r.randrange(3)):
                copy[r.randrange(len(copy))] = word()
            texts.append(r.choice([" ", "\n", "  "]).join(copy))
    r.shuffle(texts)
    rows = dict(enumerate(texts))
    df = spark.createDataFrame([(k, t, "used", "used") for k, t in rows.items()], SCHEMA)
    prints = {k: plain_fingerprint(t, 4) for k, t in rows.items()}
    got = {x.doc_id: (x.fingerprint % 2**64, x.component_id) for x in near_duplicate_groups(df).collect()}
    groups = plain_groups(prints, 4)
    assert got == {k: (prints[k], groups[k]) for k in rows}
    assert len(set(groups.values())) < len(groups)


def test_links_connect_what_close_pairs_connect(spark):
    """Fingerprints made dense on purpose: whole neighbourhoods and chains of four-bit steps."""
    r = random.Random(8)
    values = {0, 15, 2**64 - 1}
    for _ in range(6):
        centre = r.getrandbits(64)
        for _ in range(60):
            v = centre
            for b in r.sample(range(64), r.randrange(9)):
                v ^= 1 << b
            values.add(v)
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    want = plain_groups({s: s % 2**64 for s in signed}, 4)
    for blocks in (5, 7):
        links = _links(df, 4, blocks)
        found = connected_components(df.select(F.col("fingerprint").alias("id")), links)
        assert {x.id: x.component for x in found.collect()} == want


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = [(3, "a b c d e", None, None), (3, "a b c d e", None, None), (None, "a b c d e", None, None), (None, "zz", None, None)]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((x.doc_id or 0, x.component_id or 0) for x in got) == [(0, 0), (0, 3), (3, 3), (3, 3)]
    assert fingerprints(spark.createDataFrame([], SCHEMA)).count() == 0
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_common_and_rare_fingerprints_are_labelled_alike(spark, monkeypatch):
    """Made-up texts: one is half of all rows, and the others occur once or twice."""
    texts = ["the same words again and again"] * 40 + [f"text {i // 2} of its own kind {i // 2 * 7919}" for i in range(39)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = []
    for large in (1, 4, 1000):  # none, one and all fingerprints are common
        monkeypatch.setattr(near_duplicates, "LARGE", large)
        found.append(sorted(map(tuple, near_duplicates.near_duplicate_groups(docs).collect())))
    assert len(found[0]) == len(texts) and found[0] == found[1] == found[2]
    assert {r[2] for r in found[0][:40]} == {0}
