"""Counts after edits, against the tokenizer on the edited text."""

from __future__ import annotations

import os
import random

import pytest

from blotter.llm import token_counts
from blotter.llm.token_counts import CountTree, PieceCounter, count_after_edits, edit


@pytest.fixture(scope="module")
def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_edits_equal_counting_anew(ranks_file, monkeypatch):
    monkeypatch.setattr(token_counts, "LEAF", 4)
    counter = PieceCounter(ranks_file)
    whole = lambda t: len(counter.encoding.encode_ordinary(t))
    r = random.Random(6)
    parts = ["'", "r", "e", "re", "'s", " ", "  ", "\n", "\n\n", "\t", "word", "Wörter", "12", "!?", "日本", "x", " " * 90, "ll"]
    text = lambda n: "".join(r.choice(parts) for _ in range(n))
    for _ in range(400):
        t = text(r.choice([0, 1, 5, 60, 300]))
        tree = CountTree(counter.leaves(t))
        assert tree.tokens == whole(t)
        for _ in range(5):
            start, removed, new = r.randrange(len(t) + 3), r.choice([0, 1, 2, 30]), text(r.choice([0, 1, 3, 20]))
            want = t[:start] + new + t[start + removed :]
            t, tree, _ = edit(t, tree, start, removed, new, counter)
            assert t == want and tree.tokens == whole(t)


def test_small_edit_encodes_little(ranks_file):
    counter = PieceCounter(ranks_file)
    t = "some words of a long text " * 20_000
    _, tree, again = edit(t, CountTree(counter.leaves(t)), 250_000, 3, "new", counter)
    assert again < 1000


def test_tables(spark, ranks_file):
    schema = "doc_id long, text string, tokens string, step string"
    docs = spark.createDataFrame([(1, "a b c", "", ""), (1, "a b c", "", ""), (2, None, "", ""), (3, "", "", ""), (None, "x", "", "")], schema)
    edits = spark.createDataFrame([(1, 2, 1, 0, " more"), (1, 1, 0, 1, ""), (2, 1, None, None, None), (9, 1, 0, 0, "lost")],
                                  "doc_id long, step int, start int, removed int, inserted string")
    rows = sorted((r.doc_id or 0, r.tokens_before, r.tokens, r.edits, r.characters) for r in count_after_edits(docs, edits, ranks_file).collect())
    assert rows == [(0, 1, 1, 0, 1), (1, 3, 4, 2, 9), (1, 3, 4, 2, 9), (2, 0, 0, 1, 0), (3, 0, 0, 0, 0)]
    assert count_after_edits(docs.limit(0), edits, ranks_file).count() == 0
