"""Pack tokenised documents into training sequences of fixed capacity.

Method: best-two-fit. A sequence is filled greedily, always with the longest
piece that fits. Then its smallest piece is exchanged for two pieces not packed
yet, if they fill the expanded gap more tightly.

The plan depends only on how many pieces there are of each length, which is at
most `capacity` numbers however large the corpus. Equal sequences are planned
together. Pieces then find their places by their number within their length.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import materialize

REMEMBERED_WORDS = 600_000
SLICE_BYTES = 4_000_000


class WordEncoder:
    """Token ids of texts, encoding each distinct word once.

    For tokenizers that drop white space, so that words are encoded alike
    wherever they stand. Texts that spell out a special token go through whole.
    Beyond `remember` words, those met once are forgotten, except in the latest texts.
    """

    def __init__(self, tokenizer_file: str, remember: int = REMEMBERED_WORDS):
        import os

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.remember = remember
        self.words = pa.array([], pa.string())  # with as many `sizes`, and their `ids` one after another
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)
        self.again = np.zeros(0, bool)  # which of them were looked up after they were added

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Where each word stands among the known ones, or -1."""
        return np.array(pc.fill_null(pc.index_in(words, value_set=self.words), -1), np.int64)

    def _ids_of(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of these words, one after another."""
        sizes = self.sizes[numbers]
        first = (np.cumsum(self.sizes) - self.sizes)[numbers]
        return self.ids[np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _add(self, words: pa.Array, sizes: np.ndarray, ids: np.ndarray) -> None:
        self.words = pa.concat_arrays([self.words, words])
        self.sizes, self.ids = np.concatenate([self.sizes, sizes]), np.concatenate([self.ids, ids])
        self.again = np.append(self.again, np.zeros(len(words), bool))

    def _forget(self, current: np.ndarray) -> np.ndarray:
        """Keep words that more than one call met, or only those at `current` if that leaves little room. Returns their new places."""
        kept = self.again.copy()
        kept[current] = True
        if kept.sum() > self.remember // 2:
            kept[:] = False
            kept[current] = True
        places = np.flatnonzero(kept)
        self.words, self.sizes, self.ids = self.words.take(pa.array(places)), self.sizes[places], self._ids_of(places)
        self.again = np.zeros(len(places), bool)
        return np.cumsum(kept) - 1

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Where each of these distinct words stands among the known ones, after adding those that are new."""
        # "word." is "word" and "."; most words with a stop are known without it. All are looked up at once,
        # as each search goes through everything remembered.
        stopped = np.flatnonzero(pc.match_substring_regex(words, r"[^\x00-@\[-`{-\x7f][.,]$").to_numpy(zero_copy_only=False))
        stems = pc.utf8_slice_codeunits(words.take(pa.array(stopped)), 0, -1)
        at = self._numbers(pa.concat_arrays([words, stems, pa.array([".", ","])]))
        self.again[at[at >= 0]] = True
        if len(self.words) + (at < 0).sum() > self.remember:
            at[at >= 0] = self._forget(at[at >= 0])[at[at >= 0]]
        at, parts = at[: len(words)], at[len(words) :]
        whole = at < 0
        split = whole[stopped] & np.array([s[-1:].lower()[-1:].isalpha() for s in stems.to_pylist()], bool)
        whole[stopped[split]] = False
        needed = np.append(split, [True, True]) & (parts < 0)
        pieces = pa.concat_arrays([stems, pa.array([".", ","])])
        plain = pa.concat_arrays([words.filter(pa.array(whole)), pieces.filter(pa.array(needed))]).unique()
        place = lambda some: len(self.words) + pc.index_in(some, value_set=plain).to_numpy(zero_copy_only=False)
        at[whole], parts[needed] = place(words.filter(pa.array(whole))), place(pieces.filter(pa.array(needed)))
        found = self._encode(plain.to_pylist())
        self._add(plain, np.array([len(i) for i in found], np.int64), np.concatenate([np.zeros(0, np.uint32), *found]))

        new = words.take(pa.array(stopped[split]))
        stops = np.where(pc.ends_with(new, ".").to_numpy(zero_copy_only=False), parts[-2], parts[-1])
        both = np.stack([parts[:-2][split], stops], axis=1).ravel()
        at[stopped[split]] = len(self.words) + np.arange(len(new))
        self._add(new, self.sizes[both].reshape(-1, 2).sum(axis=1), self._ids_of(both))
        return at

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; NULL has none."""
        lower = pc.fill_null(pc.ascii_lower(texts), "")
        whole = np.zeros(len(texts), bool)
        for token in self.special:
            whole |= pc.match_substring(lower, token).to_numpy(zero_copy_only=False)
        split = pc.ascii_split_whitespace(pc.if_else(pa.array(whole), "", lower))
        coded = pc.drop_null(pc.list_flatten(split)).dictionary_encode()
        # Splitting leaves an empty word at the ends of some texts, which has no number.
        filled = pc.not_equal(coded.dictionary, "")
        numbers = np.full(len(coded.dictionary), -1)
        numbers[filled.to_numpy(zero_copy_only=False)] = self._learn(coded.dictionary.filter(filled))
        number = numbers[coded.indices.to_numpy()]
        places = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())[number >= 0]
        number = number[number >= 0]
        lengths = np.bincount(places, self.sizes[number], len(texts)).astype(np.int64)
        found = np.split(self._ids_of(number), np.cumsum(lengths)[:-1])
        for i in np.flatnonzero(whole):
            found[i] = self._encode([texts[int(i)].as_py()])[0]
        return found


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this worker process, which later tasks find with the words it knows."""
    return WordEncoder(tokenizer_file)


def _slices(batch: pa.RecordBatch):
    """Rows of about SLICE_BYTES of text together."""
    before = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64)) // SLICE_BYTES
    starts = [0, *(np.flatnonzero(np.diff(before)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(starts, starts[1:]) if b > a)


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 4096, end_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """Documents as token ids followed by `end_id`, cut where they are longer than `capacity`.

    Returns `id_col`, `piece` (from 0), `start` (ids before it), `length` and
    `ids_crc32` (of its ids as little-endian unsigned 32-bit numbers), and `ids`
    if asked for. NULL and empty texts are one piece that holds `end_id`.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches):
        encoder = _encoder(tokenizer_file)
        for part in (part for batch in batches for part in _slices(batch)):
            rows = []
            for i, ids in enumerate(encoder.encode(part.column("text"))):
                ids = np.append(ids, np.uint32(end_id))
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    rows.append((i, start // capacity, start, len(piece), zlib.crc32(piece.astype("<u4")), piece))
            owner, *numbers, pieces = zip(*rows)
            columns = [part.column("id").take(pa.array(owner)), *(pa.array(n, pa.int64()) for n in numbers)]
            names = [id_col, "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns.append(pa.array([p.astype(np.int64) for p in pieces], pa.list_(pa.int64())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"`{id_col}` {id_type}, piece long, start long, length long, ids_crc32 long" + ", ids array<long>" * keep_ids
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(scan, schema)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Best-two-fit over piece counts by length: (how many sequences, {length: pieces in each})."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    lengths = np.flatnonzero(left)
    while len(lengths):
        content: dict[int, int] = {}
        gap = capacity

        def take(length: int, n: int = 1) -> None:
            nonlocal gap
            content[length] = content.get(length, 0) + n
            left[length] -= n
            gap -= n * length

        while True:  # greedily the longest that fits
            at = int(np.searchsorted(lengths, gap, "right")) - 1
            while at >= 0 and left[lengths[at]] == 0:
                at -= 1
            if at < 0:
                break
            longest = int(lengths[at])
            take(longest, int(min(left[longest], gap // longest)))
        smallest = min(content)
        if gap and sum(content.values()) > 1:
            pair = _best_pair(left, lengths, gap + smallest)
            if pair and sum(pair) > smallest:
                take(smallest, -1)
                content = {k: n for k, n in content.items() if n}
                take(pair[0])
                take(pair[1])
        times = 1 + int(min(left[length] // n for length, n in content.items()))
        for length, n in content.items():
            left[length] -= n * (times - 1)
        plan.append((times, content))
        lengths = lengths[left[lengths] > 0]
    return plan


def _best_pair(left: np.ndarray, lengths: np.ndarray, room: int) -> tuple[int, int] | None:
    """Two lengths still to be had that fill `room` best."""
    have = lengths[(left[lengths] > 0) & (lengths < room)]
    if not len(have):
        return None
    other = np.searchsorted(have, room - have, "right") - 1
    same = (other == np.arange(len(have))) & (left[have] < 2)
    other = other - same
    total = np.where(other >= 0, have + have[np.maximum(other, 0)], -1)
    best = int(total.argmax())
    return (int(have[best]), int(have[other[best]])) if total[best] > 0 else None


def _places(plan: list[tuple[int, dict[int, int]]], capacity: int) -> tuple[np.ndarray, ...]:
    """For each length, blocks of piece numbers: key, pieces in a sequence, first sequence, offset there."""
    taken = np.zeros(capacity + 1, np.int64)
    rows, sequence = [], 0
    for times, content in plan:
        offset = 0
        for length, n in sorted(content.items(), reverse=True):
            rows.append((length, int(taken[length]), n, sequence, offset))
            taken[length] += times * n
            offset += n * length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return tuple(table.T)


def assign_sequences(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`: each sequence is filled from 0 without gaps.

    `pieces` needs `length` (1 to `capacity`) and must give the same rows each
    time it is read. Its other columns may hold anything.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = spark.sparkContext.broadcast(_places(plan_sequences(counts, capacity), capacity))

    # Number pieces within their length; salts keep a very common length from one task.
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*pieces.columns), F.lit(salts)))
    before = (
        salted.groupBy("length", "_salt").count()
        .withColumn("_before", F.sum("count").over(Window.partitionBy("length").orderBy("_salt")) - F.col("count"))
        .drop("count")
    )
    own = F.row_number().over(Window.partitionBy("length", "_salt").orderBy(*pieces.columns)) - 1
    numbered = salted.withColumn("_own", own).join(before, ["length", "_salt"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, number):
        import pandas as pd

        lengths, first, each, sequence, offset = places.value
        key = lengths * (1 << 48) + first
        at = np.searchsorted(key, length.to_numpy() * (1 << 48) + number.to_numpy(), "right") - 1
        turn = number.to_numpy() - first[at]
        return pd.DataFrame({"sequence_id": sequence[at] + turn // each[at],
                             "offset": offset[at] + turn % each[at] * length.to_numpy()})

    placed = numbered.withColumn("_place", place("length", F.col("_before") + F.col("_own")))
    return placed.select(*[F.col(f"`{c}`") for c in pieces.columns], "_place.*")


def pack(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Where every piece of every document goes: `token_pieces` with `sequence_id` and `offset`."""
    return assign_sequences(materialize(token_pieces(docs, tokenizer_file, id_col, text_col, capacity, end_id)), capacity)
