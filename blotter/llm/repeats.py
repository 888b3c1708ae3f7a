"""Remove passages that repeat anywhere in a corpus, exactly, at byte level.

Method: prefix-free parsing. A rolling hash of eight bytes triggers a phrase
start wherever it is the least within a stretch, so equal text is cut at equal
places whatever surrounds it. The parse then stands in for the text: instead of
ordering the suffix at every byte, Spark orders one row per phrase, by the text
that follows its trigger and then by the phrase's whole context. Suffixes that
share `min_bytes` bytes are neighbours in that order. Only equality over
`min_bytes` matters here, so ranks are 64-bit hashes of fixed-length text and
not the alphabetic ranks of a full suffix array.

1. Phrases whose following text occurs once cannot start a repeat: most end here.
2. Phrases whose whole context occurs twice repeat entirely.
3. For the rest (phrases at the edge of a repeat) each byte position is compared,
   in the same way, by the hash of its `min_bytes` bytes.

Each order is a range of one shuffle that tasks stream through with two rows in
hand, so a passage that very many documents share needs no more memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import materialize

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
GRAM = 8
BLOCK_BYTES = 2_000_000
BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(20).integers(0, 1 << 64, 256, dtype=np.uint64) | np.uint64(1)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 200) -> DataFrame:
    """Each document without the bytes that lie in a repeated string of `min_bytes` bytes.

    A string repeats if it starts at another place too, in the same document or
    another; matches never cross documents and are judged on the input. Returns
    one row per input row: `id_col`, `n_bytes`, `kept` (binary: the remaining
    bytes, concatenated), `n_removed`, `n_spans` (maximal removed runs). NULL and
    empty texts give empty `kept`. Ids may be NULL, repeat, or have any type; rows
    alike in id and text count as one another's copies. `min_bytes` is 16 at least.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16")
    body = F.col(text_col).cast("binary").alias("body")
    source = docs.select(F.xxhash64(id_col, text_col).alias("doc"), F.col(id_col).alias("id"), body)
    long_enough = source.where(F.octet_length("body") >= min_bytes).drop("id")
    with _shuffle_files_deleted(docs.sparkSession):
        compared = materialize(_ordered_phrases(long_enough, min_bytes))
        single = materialize(_ordered_positions(long_enough, compared, min_bytes))
    runs = compared.where("repeated").select("doc", "first", "last").unionByName(single)
    spans = _by_document(runs, "runs")
    id_type = docs.schema[id_col].dataType.simpleString()
    return source.join(spans, "doc", "left").mapInArrow(
        _cut(min_bytes, id_col), f"`{id_col}` {id_type}, n_bytes long, kept binary, n_removed long, n_spans long"
    )


def _ordered_phrases(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Phrases that repeat whole, and edges of repeats."""
    phrases = texts.mapInArrow(
        _phrase_scan(min_bytes), "following long, context long, doc long, first int, last int, times int"
    )
    ordered = phrases.repartition("following").sortWithinPartitions("following", "context")
    return ordered.mapInArrow(_compare_phrases, "doc long, first int, last int, repeated boolean, edge boolean")


def _ordered_positions(texts: DataFrame, compared: DataFrame, min_bytes: int) -> DataFrame:
    """Single positions under edges whose string repeats."""
    known = F.when(F.col("repeated"), -1).otherwise(1)  # a phrase that repeats whole only serves to compare with
    edges = compared.where("edge").select("doc", (F.col("first") + 1) * known, "last").toDF("doc", "first", "last")
    edges = _by_document(edges, "edges")
    positions = texts.join(edges, "doc").mapInArrow(_edge_scan(min_bytes), "hash long, doc long, first int")
    ordered = positions.repartition("hash").sortWithinPartitions("hash")
    return ordered.mapInArrow(_repeated_positions, "doc long, first int, last int")


def _by_document(ranges: DataFrame, name: str) -> DataFrame:
    """Ranges of each document as one list; dealt out first, as lists begun in many tasks are larger than their rows."""
    return ranges.repartition("doc").groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias(name))


@contextmanager
def _shuffle_files_deleted(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query run here when it ends, as the next one needs the disk."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        step = min(done, n - done)
        out[done : done + step] = out[:step] * np.uint64(pow(base, done, 1 << 64))
        done += step
    return out


class _Text:
    """Pieces of documents laid end to end, with hashes of any substring."""

    def __init__(self, bodies: list[bytes]):
        self.text = np.frombuffer(b"".join(bodies), np.uint8)
        size = len(self.text)
        self.lengths = np.array([len(b) for b in bodies], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.inverse = _powers(pow(BASE, -1, 1 << 64), size + 1)
        self.prefix = np.zeros(size + 1, np.uint64)
        np.cumsum(BYTE_CODES[self.text] * _powers(BASE, size), out=self.prefix[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.prefix[end] - self.prefix[start]) * self.inverse[start])


def _phrases(t: _Text, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Owner, first and last start, hash of the following text and of the context, for each phrase.

    Every start of `min_bytes` bytes belongs to the least eight-byte hash among
    the next `reach` places, its trigger; starts of one trigger form a phrase.
    """
    reach = min(100, min_bytes // 2)
    grams = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(t.text, GRAM)).view(np.uint64).ravel()
    least = ((grams * np.uint64(BASE)) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    owner, at = _expand(t.starts, t.starts + t.lengths - min_bytes)
    trigger = (least[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    cut = np.ones(len(at), bool)
    cut[1:] = (trigger[1:] != trigger[:-1]) | (owner[1:] != owner[:-1])
    begin = np.flatnonzero(cut)
    first, last = at[begin], at[np.r_[begin[1:], len(at)] - 1]
    trigger = trigger[begin]
    following = t.hashes(trigger, trigger + min_bytes - reach + 1)
    context = t.hashes(first, last + min_bytes) ^ _mix((trigger - first + 77).astype(np.uint64))
    return owner[begin], first, last, following, context


def _expand(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place from first to last of each range, and the range it comes from."""
    counts = last - first + 1
    which = np.repeat(np.arange(len(first)), counts)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts - first, counts)


def _table(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v) for v in columns.values()], names=list(columns))


def _phrase_scan(min_bytes: int):
    def emit(pieces):
        docs, offsets, bodies = zip(*pieces)
        t = _Text(bodies)
        owner, first, last, following, context = _phrases(t, min_bytes)
        # Neighbouring phrases with one context are a periodic stretch: one row that repeats by itself.
        cut = np.ones(len(first), bool)
        cut[1:] = (following[1:] != following[:-1]) | (context[1:] != context[:-1]) | (owner[1:] != owner[:-1])
        at = np.flatnonzero(cut)
        end = np.r_[at[1:], len(cut)] - 1
        base = (t.starts - np.array(offsets))[owner[at]]
        return _table(
            following=following[at].view(np.int64), context=context[at].view(np.int64), doc=np.array(docs)[owner[at]],
            first=(first[at] - base).astype(np.int32), last=(last[end] - base).astype(np.int32),
            times=(end - at + 1).astype(np.int32),
        )

    def scan(batches):
        pieces: list[tuple[int, int, bytes]] = []
        size = 0
        for batch in batches:
            for doc, body in zip(batch.column("doc").to_pylist(), batch.column("body")):
                body = body.as_py()
                for offset in range(0, len(body) - min_bytes + 1, BLOCK_BYTES):  # long texts go in overlapping pieces
                    pieces.append((doc, offset, body[offset : offset + BLOCK_BYTES + min_bytes - 1]))
                    size += len(pieces[-1][2])
                    if size >= BLOCK_BYTES:
                        yield emit(pieces)
                        pieces, size = [], 0
        if pieces:
            yield emit(pieces)

    return scan


def _with_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict[str, np.ndarray], int, int]]:
    """Columns of sorted batches, each with the row before it and the row after.

    Gives the columns and the range of rows to judge; rows outside it are only neighbours.
    """
    held: dict[str, np.ndarray] | None = None
    lead = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        new = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in batch.schema.names}
        joined = new if held is None else {n: np.concatenate([held[n], v]) for n, v in new.items()}
        rows = len(next(iter(joined.values())))
        if rows - 1 > lead:
            yield joined, lead, rows - 1
        held = {n: v[max(0, rows - 2) :].copy() for n, v in joined.items()}
        lead = min(1, rows - 1)
    if held is not None:
        yield held, lead, lead + 1


def _compare_phrases(batches):
    """Of phrases in order: those that repeat whole, and those whose following text has other contexts too."""
    for c, low, high in _with_neighbours(batches):
        following = np.r_[False, c["following"][1:] == c["following"][:-1], False]
        context = following & np.r_[False, c["context"][1:] == c["context"][:-1], False]
        repeated = context[:-1] | context[1:] | (c["times"] > 1)
        border = following & ~context  # each context of a shared following text has a row beside one
        edge = border[:-1] | border[1:]
        at = low + np.flatnonzero((repeated | edge)[low:high])
        if len(at):
            yield _table(doc=c["doc"][at], first=c["first"][at], last=c["last"][at], repeated=repeated[at], edge=edge[at])


def _ranges(value: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    first, last = (x.to_numpy().astype(np.int64) for x in value.values.flatten())
    order = np.argsort(first, kind="stable")
    return first[order], last[order]


def _edge_scan(min_bytes: int):
    def emit(pieces):
        docs, offsets, bodies, first, last, asked = zip(*pieces)
        t = _Text(bodies)
        move = t.starts - np.array(offsets)
        piece = np.repeat(np.arange(len(pieces)), [len(x) for x in first])
        which, at = _expand(np.concatenate(first) + move[piece], np.concatenate(last) + move[piece])
        piece = piece[which]
        place = np.where(np.concatenate(asked)[which], at - move[piece], -1)
        return _table(
            hash=t.hashes(at, at + min_bytes).view(np.int64), doc=np.array(docs)[piece], first=place.astype(np.int32)
        )

    def scan(batches):
        pieces = []
        size = 0
        for batch in batches:
            for doc, body, edges in zip(batch.column("doc").to_pylist(), batch.column("body"), batch.column("edges")):
                body = body.as_py()
                signed, last = _ranges(edges)
                order = np.argsort(np.abs(signed), kind="stable")
                first, last, asked = np.abs(signed[order]) - 1, last[order], signed[order] > 0
                for a in range(0, len(first), 1000):  # only the text under the edges, in pieces
                    some = slice(a, a + 1000)
                    low, high = int(first[a]), int(last[some].max()) + min_bytes
                    pieces.append((doc, low, body[low:high], first[some], last[some], asked[some]))
                    size += high - low
                    if size >= BLOCK_BYTES:
                        yield emit(pieces)
                        pieces, size = [], 0
        if pieces:
            yield emit(pieces)

    return scan


def _repeated_positions(batches):
    for c, low, high in _with_neighbours(batches):
        same = np.r_[False, c["hash"][1:] == c["hash"][:-1], False]
        at = low + np.flatnonzero(((same[:-1] | same[1:]) & (c["first"] >= 0))[low:high])
        if len(at):
            yield _table(doc=c["doc"][at], first=c["first"][at], last=c["first"][at])


def _cut(min_bytes: int, id_name: str):
    def cut(batches):
        for batch in batches:
            rows = []
            for body, runs in zip(batch.column("body"), batch.column("runs")):
                body = body.as_py() or b""
                size, removed, spans = len(body), 0, 0
                if runs.is_valid:
                    first, last = _ranges(runs)
                    end = np.maximum.accumulate(last + min_bytes)
                    new = np.flatnonzero(np.r_[True, first[1:] > end[:-1]])
                    begins, ends = first[new].tolist(), end[np.r_[new[1:], len(end)] - 1].tolist()
                    removed, spans = sum(ends) - sum(begins), len(new)
                    body = b"".join(body[a:z] for a, z in zip([0, *ends], [*begins, size]))
                rows.append((size, body, removed, spans))
            if rows:
                types = (pa.int64(), pa.binary(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), *(pa.array(x, t) for x, t in zip(zip(*rows), types))],
                    names=[id_name, "n_bytes", "kept", "n_removed", "n_spans"],
                )

    return cut
