"""Phrases whose words keep company: word sequences far more frequent than their parts suggest.

Method: each task indexes its texts in shards, with an FM-index over word
numbers. Intervals of the index are extended by a word at a time, which counts
every phrase up to a few words at once. A task adds up the counts of its shards,
so that it hands over a common phrase once, and Spark adds up those of the tasks.
There are as many of these tasks as cores: with more texts come more phrases that
are frequent, and were there more tasks too, each of those would hand them all over.

Most sequences are rare everywhere, so words, then pairs and triples of words are
counted first. No frequent phrase holds a rare one, so the index leaves these out.
What is frequent goes to the tasks as a table of bits, of one size for any
corpus. It may let rare words pass, but never stops a frequent one.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.ranking import rank_within
from blotter.session import materialize

PART_BITS = 16  # the table of bits is put together from parts of this size

UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
NORMAL = bytes.maketrans(UPPER + b".,;:!?\v\f\r\t", LOWER + b"\n" * 9 + b" ")
BREAK = b"\xff"  # stands in no UTF-8 text
ROWS_TOGETHER = 50_000  # of phrases that a task hands over at once
ROWS_HELD = 1_000_000  # of phrases that a task keeps to add up their counts


def _numbered(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """The texts' words as numbers, and the words they stand for."""
    # The list of single words is by far the largest thing here, and ends with this call.
    words = pa.array([BREAK, *b"\n".join([*texts, b""]).replace(b"\n", b" " + BREAK + b" ").split()], pa.binary())
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def _in_parts(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (rows.slice(first, ROWS_TOGETHER) for first in range(0, rows.num_rows, ROWS_TOGETHER))


def added_up(counted: Iterator[pa.RecordBatch], most_held: int = ROWS_HELD) -> Iterator[pa.RecordBatch]:
    """The counts of each phrase added up: one row per `lang` and `phrase`, if no more than half of `most_held` differ.

    With more of them, the lower sums are handed over whenever all fill that half, and their phrases can return.
    The highest stay, a quarter of `most_held`.
    """
    held, rows = [], 0

    def sums() -> pa.Table:
        summed = pa.Table.from_batches(held).group_by(["lang", "phrase"], use_threads=False).aggregate([("count", "sum")])
        return summed.select(["lang", "phrase", "count_sum"]).rename_columns(["lang", "phrase", "count"])

    for batch in counted:
        held.append(batch)
        rows += batch.num_rows
        if rows >= most_held:
            summed = sums()
            held, rows = summed.to_batches(), summed.num_rows
            if rows > most_held // 2:
                summed = summed.take(pc.sort_indices(summed, [("count", "descending")]))
                rows = most_held // 4
                yield from summed.slice(rows).to_batches(ROWS_TOGETHER)
                held = summed.slice(0, rows).combine_chunks().to_batches()
    if held:
        yield from sums().to_batches(ROWS_TOGETHER)


def summed_by_task(texts: DataFrame, count_shards: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """What `count_shards` counts in the texts, added up by tasks that are no more than the cluster's cores."""

    def count_phrases(batches):
        return added_up(count_shards(batches))

    few = texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism)
    return few.mapInArrow(count_phrases, "lang string, phrase string, count long")


def shards(batches: Iterator[pa.RecordBatch], shard_bytes: int) -> Iterator[tuple[str, np.ndarray, pa.Array]]:
    """Texts of one language at a time: the language, word numbers in order, and the words they stand for.

    Word 0 is the break between pieces. Texts are cut into shards of about `shard_bytes`, at breaks only.
    """
    waiting, size = defaultdict(list), 0

    def ready():
        while waiting:
            lang = next(iter(waiting))
            yield lang, *_numbered(waiting.pop(lang))

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            data = text.as_py().encode().translate(NORMAL)
            while data:
                end = data.find(b"\n", shard_bytes) + 1 or len(data)
                waiting[lang].append(data[:end])
                size += end
                data = data[end:]
                if size >= shard_bytes:
                    yield from ready()
                    size = 0
    yield from ready()


class PhraseIndex:
    """FM-index of runs of words: `words` holds numbers from 0, and -1 after every run.

    Rows are suffixes in order. The rows that start with a phrase are an
    interval, and `following` leads from a row to that of the suffix one word on.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        ends = words < 0
        # Ends differ from one another, so that no comparison runs on into the next run.
        rank = np.where(ends, np.cumsum(ends) - 1, words.astype(np.int64) + int(ends.sum()))
        size, step = len(words), 1
        while True:
            later = np.zeros(size, np.int64)
            later[:-step] = rank[step:] + 1
            key = rank * (int(rank.max(initial=0)) + int(later.max(initial=0)) + 2) + later
            self.order = np.argsort(key, kind="stable")
            ordered = key[self.order]
            rank = np.empty(size, np.int64)
            rank[self.order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]])[:size])
            step *= 2
            if not size or rank.max() == size - 1:
                break
        self.following = rank[np.minimum(self.order + 1, size - 1)]
        self.first = words[self.order]

    def phrases(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For phrases of 1, 2, ... words: a place in `words` where each stands, and how often it occurs.

        An interval is extended to the left by every word that stands before it:
        rows with the same first word, whose next suffixes share an interval.
        """
        interval = np.where(self.first < 0, -1, 0)
        for length in range(1, longest + 1):
            rest = interval[self.following] if length > 1 else interval
            inside = (self.first >= 0) & (rest >= 0)
            starts = inside.copy()
            starts[1:] &= ~inside[:-1] | (self.first[1:] != self.first[:-1]) | (rest[1:] != rest[:-1])
            interval = np.where(inside, np.cumsum(starts) - 1, -1)
            counts = np.bincount(interval[inside])
            if not len(counts):
                return
            yield self.order[starts], counts


def _keys(lang: str, words: pa.Array) -> np.ndarray:
    seed = zlib.crc32(lang.encode())
    return np.array([zlib.crc32(w, seed) for w in words.to_pylist()], np.uint64)


def _places(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where a key's bit lies in a table of 2^`bits` bits."""
    return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64)


def _table_of_bits(keys: DataFrame, size: int):
    """A broadcast table with the bits of all `key`s set, of 2^`size` bits however many keys there are."""

    def place(batches):
        for batch in batches:
            at = np.unique(_places(batch.column("key").to_numpy().view(np.uint64), size))
            yield pa.RecordBatch.from_arrays([pa.array(at >> PART_BITS), pa.array(at & (1 << PART_BITS) - 1)], names=["part", "bit"])

    def pack(part: pa.Table) -> pa.Table:
        bits = np.zeros(1 << PART_BITS, bool)
        bits[part.column("bit").to_numpy()] = True
        return pa.table({"part": part.column("part")[:1], "bits": pa.array([np.packbits(bits).tobytes()])})

    placed = keys.select("key").mapInArrow(place, "part long, bit long").distinct()
    table = np.zeros(1 << size, bool)
    for row in placed.groupBy("part").applyInArrow(pack, "part long, bits binary").toLocalIterator():
        table[row["part"] << PART_BITS : (row["part"] + 1) << PART_BITS] = np.unpackbits(np.frombuffer(row["bits"], np.uint8))
    return keys.sparkSession.sparkContext.broadcast(np.packbits(table))


def _has(table, keys: np.ndarray) -> np.ndarray:
    at = _places(keys, (len(table.value) * 8).bit_length() - 1)
    return (table.value[at >> 3] >> (7 - (at & 7)) & 1).astype(bool)


def _next(values: np.ndarray, steps: int = 1) -> np.ndarray:
    return np.append(values[steps:], np.zeros(min(steps, len(values)), values.dtype))


def _starts(lang: str, numbers: np.ndarray, words: pa.Array, tables: list) -> tuple[list[np.ndarray], np.ndarray]:
    """For phrases of 1, 2, ... words: whether one that may be frequent starts at each place. Also keys of the longest.

    `tables` hold the frequent ones of 1, 2, ... words. The last answer is about
    phrases one word longer than these, whose parts are all frequent.
    """
    own = keys = _keys(lang, words)[numbers]
    passes = numbers > 0
    found = []
    for length, table in enumerate(tables, 1):
        passes[passes] = _has(table, keys[passes])
        found.append(passes)
        passes = passes & _next(passes)
        keys = keys * np.uint64(0x9FB21C651E98DF25) + _next(own, length)
    return [*found, passes], keys


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 100,
                  longest: int = 5, shard_bytes: int = 6_000_000, filter_bits: int = 26) -> DataFrame:
    """How often words and phrases occur in each language: those that do at least `min_count` times.

    Letters A-Z are lower-cased. Texts are split into pieces at `.,;:!?` and line
    breaks, and pieces into words at spaces and tabs. Phrases of up to `longest`
    words lie within a piece; overlapping places all count. A NULL text is empty,
    and a NULL language is `und`. Returns `lang`, `phrase`, `n_words` and `count`;
    the row of each language whose phrase is NULL counts all its words.

    Tasks index about `shard_bytes` of text at a time; a piece without a break is
    never split. Each task holds three tables of 2^`filter_bits` bits.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )

    def count_words(batches):
        for lang, numbers, words in shards(batches, shard_bytes):
            counts = np.bincount(numbers, minlength=len(words))
            counts[0] = len(numbers) - counts[0]  # the break's place holds the number of all words
            named = pa.concat_arrays([pa.array([None], pa.string()), words[1:].cast(pa.string())])
            langs = pa.repeat(pa.scalar(lang, pa.string()), len(words))
            yield from _in_parts(pa.RecordBatch.from_arrays([langs, named, pa.array(counts)], names=["lang", "phrase", "count"]))

    counted = texts.mapInArrow(count_words, "lang string, phrase string, count long")
    enough = F.col("count") >= min_count
    words = materialize(counted.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where(enough | F.col("phrase").isNull()))

    def word_keys(batches):
        for batch in batches:
            keys = [zlib.crc32(w.encode(), zlib.crc32(x.encode())) for x, w in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64())], names=["key"])

    frequent = words.where("phrase is not null").select("lang", "phrase").mapInArrow(word_keys, "key long")
    tables = [_table_of_bits(frequent, filter_bits)]

    def count_keys(batches):
        for shard in shards(batches, shard_bytes):
            passes, keys = _starts(*shard, tables)
            found, counts = np.unique(keys[passes[-1]], return_counts=True)
            yield from _in_parts(pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["key", "count"]))

    for _ in ("pairs", "triples"):
        keyed = texts.mapInArrow(count_keys, "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))
        tables.append(_table_of_bits(keyed.where(enough), filter_bits))

    def count_shards(batches):
        for lang, numbers, vocabulary in shards(batches, shard_bytes):
            _, pair, triple, _ = _starts(lang, numbers, vocabulary, tables)[0]
            kept = np.flatnonzero(pair | np.append(False, pair[:-1]))
            ends = np.flatnonzero(~pair[kept]) + 1
            index = PhraseIndex(np.insert(numbers[kept].astype(np.int64), ends, -1))
            triple = np.insert(triple[kept], ends, False)
            names = pa.concat_arrays([pa.array([""]), vocabulary[1:].cast(pa.string())])
            for length, (at, counts) in enumerate(index.phrases(longest), 1):
                if length > 1:
                    good = np.all([triple[at + i] for i in range(length - 2)], axis=0) if length > 2 else np.ones(len(at), bool)
                    at, counts = at[good], counts[good]
                    for first in range(0, len(at), ROWS_TOGETHER):
                        some = at[first : first + ROWS_TOGETHER]
                        parts = [names.take(pa.array(index.words[some + i])) for i in range(length)]
                        columns = [pa.repeat(pa.scalar(lang, pa.string()), len(some)), pc.binary_join_element_wise(*parts, " ")]
                        numbered = pa.array(counts[first : first + ROWS_TOGETHER])
                        yield pa.RecordBatch.from_arrays([*columns, numbered], names=["lang", "phrase", "count"])

    phrases = summed_by_task(texts, count_shards).groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where(enough)
    return words.unionByName(phrases).select("lang", "phrase", F.size(F.split("phrase", " ")).alias("n_words"), "count")


def collocations(counts: DataFrame, most: int = 2000) -> DataFrame:
    """The `most` phrases of each language that exceed chance by most; `counts` is what `phrase_counts` returns.

    A phrase that occurs `a` times is cut in two parts, which occur `l` and `r`
    times among `n` words. Its score, a * n / (l * r) in thousandths, is that of
    the cut that explains it best. Phrases that only occur as part of a longer
    one are left out. Returns `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and
    `score`; equal scores go by `a`, then by phrase.
    """
    counts = materialize(counts)
    totals = counts.where("phrase is null").select("lang", F.col("count").alias("n"))
    known = counts.where("phrase is not null")
    phrases = known.where("n_words > 1").select("lang", "phrase", "n_words", F.col("count").alias("a"))

    def part(start, length):
        return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")

    # Extended by a word to the left or right, a phrase that always stands in a longer one occurs as often.
    ends = F.explode(F.array(part(1, F.col("n_words") - 1), part(2, F.col("n_words") - 1)))
    extended = phrases.select("lang", ends.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("extended"))
    own = phrases.join(extended, ["lang", "phrase"], "left").where("extended is null or extended < a")

    cuts = own.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    cuts = cuts.withColumn("left", part(1, F.col("cut"))).withColumn("right", part(F.col("cut") + 1, F.col("n_words")))
    of = lambda side, name: known.select("lang", F.col("phrase").alias(side), F.col("count").alias(name))
    sized = cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"]).join(totals, "lang")
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}  # products may pass 64 bits
    sized = sized.withColumn("_above", exact["a"] * exact["n"] * 1000).withColumn("_below", exact["l"] * exact["r"])
    scored = sized.withColumn("score", F.expr("_above div _below"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    ranked = rank_within(
        best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score"),
        [F.desc("score"), F.desc("a"), F.asc("phrase")], partition_by=["lang"], ties="row_number", k=most,
    )
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
