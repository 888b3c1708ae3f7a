"""Packing: token ids against the tokenizer itself, and sequences that are full, gapless and few."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm.packing import WordEncoder, pack, plan_sequences

SCHEMA = "doc_id long, text string, length string, offset string"


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts() -> list[str | None]:
    r = random.Random(2)
    words = ["the", "cat's", "Don't", "straße", "ÉCOLE.", "étude,", "x.", "a,b", "3.14", "...", "<|endoftext|>", "<|ENDOFTEXT|>",
             " ", " x", "ΟΔΟΣ", "日本語", "🙂", "naïve.,", "i̇", "İ."]
    texts = ["".join(r.choice(words) + r.choice([" ", "\n", "  ", "\x1c", "\x0b"]) for _ in range(r.choice([3, 40, 300]))) for _ in range(150)]
    return [None, "", " ", "word " * 9000, *texts, texts[0]]


def first_fit_decreasing(lengths: list[int], capacity: int) -> int:
    gaps: list[int] = []
    for n in sorted(lengths, reverse=True):
        at = next((i for i, gap in enumerate(gaps) if gap >= n), None)
        if at is None:
            gaps.append(capacity - n)
        else:
            gaps[at] -= n
    return len(gaps)


def test_round_trip(spark, tokenizer_file):
    from tokenizers import Tokenizer

    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, "used", "used") for i, t in enumerate(texts)], SCHEMA)
    rows = pack(df, tokenizer_file, capacity=512).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    want = {}
    for i, t in enumerate(texts):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
        for p, a in enumerate(range(0, len(ids), 512)):
            piece = ids[a : a + 512]
            want[i, p] = (a, len(piece), zlib.crc32(np.array(piece, "<u4").tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512
    assert len(ends) <= first_fit_decreasing([r.length for r in rows], 512)


def test_plan_places_all_pieces_in_few_sequences():
    r = random.Random(4)
    for capacity, top in ((100, 100), (100, 60), (4096, 4096), (4096, 900)):
        counts = {r.randrange(1, top + 1): r.choice([1, 2, 7, 5000]) for _ in range(200)}
        plan = plan_sequences(counts, capacity)
        placed: dict[int, int] = {}
        for times, content in plan:
            assert times > 0 and sum(k * n for k, n in content.items()) <= capacity
            for k, n in content.items():
                placed[k] = placed.get(k, 0) + times * n
        assert placed == counts
        alone = sum(n for k, n in counts.items() if k > capacity // 2)
        bound = max(alone, -(-sum(k * n for k, n in counts.items()) // capacity))
        assert sum(t for t, _ in plan) <= 1.1 * bound + 2


def test_two_replace_the_smallest():
    """Greedy filling leaves 60 + 30 with a gap of 10; 21 and 19 fill it in place of 30."""
    assert plan_sequences({60: 1, 30: 1, 21: 1, 19: 1}, 100)[0] == (1, {60: 1, 21: 1, 19: 1})


def test_empty_table(spark, tokenizer_file):
    assert pack(spark.createDataFrame([], SCHEMA), tokenizer_file).count() == 0


def test_encoder_that_forgets_words(tokenizer_file):
    encoder = WordEncoder(tokenizer_file, remember=12)
    texts = made_up_texts()
    for text in texts * 2:
        found = encoder.encode(pa.array([text, None, "the end."], pa.string()))
        expected = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in (text, None, "the end.")]
        assert [ids.tolist() for ids in found] == expected
        assert len(encoder.words) < 60


def test_a_full_word_memory_keeps_words_that_return(tokenizer_file):
    encoder = WordEncoder(tokenizer_file, remember=12)
    for text in ("common word", "common word", "once.", "a b c d", "e f g h", "i j k"):  # made up for the test
        assert [i.tolist() for i in encoder.encode(pa.array([text]))] == [encoder.tokenizer.encode(text, add_special_tokens=False).ids]
    assert "common" in encoder.words.to_pylist() and "once" not in encoder.words.to_pylist()
