"""Removal of repeated passages, against a brute-force search of every substring."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from blotter.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, kept string"


def brute_force(texts: dict[int, str | None], size: int) -> dict[int, tuple[bytes, int, int]]:
    bodies = {k: (t or "").encode() for k, t in texts.items()}
    seen = Counter(b[i : i + size] for b in bodies.values() for i in range(len(b) - size + 1))
    out = {}
    for k, b in bodies.items():
        gone = bytearray(len(b))
        for i in range(len(b) - size + 1):
            if seen[b[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(b)))
        out[k] = (bytes(c for c, g in zip(b, gone) if not g), sum(gone), spans)
    return out


def made_up_texts(seed: int) -> dict[int, str | None]:
    """Random prose with planted copies, shared passages, periodic stretches and odd rows."""
    r = random.Random(seed)
    prose = lambda n: "".join(r.choice("abcdé fgh\n") for _ in range(n))
    passages = [prose(n) for n in (30, 49, 50, 51, 90, 400)]
    texts: dict[int, str | None] = {i: prose(r.randrange(0, 300)) for i in range(40)}
    for i in range(40, 80):
        texts[i] = prose(r.randrange(60)) + r.choice(passages) + prose(r.randrange(60)) + r.choice(passages)
    base = prose(500)
    for i in range(80, 95):
        at = r.randrange(500)
        texts[i] = base[:at] + prose(3) + base[at:]
    texts |= {95: None, 96: "", 97: "a" * 300, 98: "ab" * 120, 99: base, 100: base, 101: "x" * 50, 102: "é" * 40}
    return texts


@pytest.mark.parametrize("size", [16, 50, 200])
def test_equals_brute_force(spark, size):
    texts = made_up_texts(size)
    df = spark.createDataFrame([(k, t, "name in use") for k, t in texts.items()], SCHEMA)
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in remove_repeats(df, min_bytes=size).collect()}
    assert got == brute_force(texts, size)


def test_repeated_and_missing_ids(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(300)) + "end"
    rows = [(1, text, ""), (1, text, ""), (1, "short", ""), (None, "z" * 10 + text, ""), (None, None, "")]
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(0, 0, 0), (0, 313, 303), (1, 5, 0), (1, 303, 303), (1, 303, 303)]


def test_long_text_in_pieces():
    """A text beyond the block size is parsed in overlapping pieces that cover every start once."""
    import pyarrow as pa

    from blotter.llm import repeats

    body = bytes(random.Random(1).randrange(256) for _ in range(repeats.BLOCK_BYTES * 2 + 500))
    batch = pa.RecordBatch.from_pydict({"doc": [7], "body": [body]})
    covered = 0
    for out in repeats._phrase_scan(200)([batch]):
        first, last = out.column("first").to_numpy(), out.column("last").to_numpy()
        covered += int((last - first + 1).sum())
    assert covered == len(body) - 199


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
