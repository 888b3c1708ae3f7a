"""Near-duplicate texts by SimHash fingerprints.

Method: pigeonhole blocks. A 64-bit fingerprint is split into `blocks` blocks;
two that differ in at most `max_bits` bits agree in at least
`blocks - max_bits` whole blocks. Every choice of so many blocks is a key, and
fingerprints meet where a key is equal. Their Hamming distance is then verified.

Equal fingerprints are one vertex throughout, so a large group of copies costs
one row per document and no pairs. Within a key, links come as a star around the
least fingerprint of each connected group: as many rows as members, not pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.components import connected_components
from blotter.session import materialize

HASH_SEED = 42
SLICE = 1 << 16
LARGE = 1000  # a fingerprint is common if over one in so many rows has it, so there are fewer of these


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """`id_col` and `fingerprint` (long) of every row.

    Words are the runs between ASCII white space, with A-Z in lower case; each
    run of `shingle_words` words is a shingle, repeats included, and a shorter
    text is one shingle. A bit is set if it is set in over half of the shingles'
    XXH64 hashes. Texts without words, NULL among them, have fingerprint 0.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("body"))
    return texts.mapInArrow(_fingerprint_scan(id_col, shingle_words), f"`{id_col}` {id_type}, fingerprint long")


def simhash(body: bytes | None, shingle_words: int) -> int:
    """The fingerprint of one text, as an unsigned integer."""
    words = (body or b"").lower().split()
    if not words:
        return 0
    text = b" ".join(words)
    if len(words) <= shingle_words:
        starts, ends = [0], [len(text)]
    else:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        after = np.cumsum(lengths + 1)
        starts = (after - lengths - 1)[: len(words) - shingle_words + 1].tolist()
        ends = (after - 1)[shingle_words - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for a in range(0, len(starts), SLICE):
        hashes = [digest(text[i:j], HASH_SEED) for i, j in zip(starts[a : a + SLICE], ends[a : a + SLICE])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def _fingerprint_scan(id_name: str, shingle_words: int):
    def scan(batches):
        for batch in batches:
            prints = np.array([simhash(x.as_py(), shingle_words) for x in batch.column("body")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))],
                                             names=[id_name, "fingerprint"])

    return scan


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
    blocks: int = 7,
) -> DataFrame:
    """`id_col`, `fingerprint` (long) and `component_id` of every row.

    Rows whose fingerprints differ in at most `max_bits` bits are linked, and
    `component_id` is the least id that links lead to, the row's own included.
    `blocks` changes the work and not the result: more blocks give longer keys
    and more of them, for larger corpora (7 for some hundred million texts, 8
    beyond). Rows without an id link others but lend no component id.
    """
    if not max_bits < blocks <= 32:
        raise ValueError("blocks must exceed max_bits")
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    classes = materialize(prints.groupBy("fingerprint").agg(F.min(id_col).alias("least_id"), F.count("*").alias("n")))
    links = materialize(_links(classes.select("fingerprint"), max_bits, blocks))
    linked = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    groups = connected_components(linked, links).withColumnRenamed("id", "fingerprint")
    grouped = groups.join(classes, "fingerprint")
    named = grouped.join(grouped.groupBy("component").agg(F.min("least_id").alias("group_id")), "component")
    labels = classes.join(named.select("fingerprint", "group_id"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_id", "least_id").alias("component_id"), "n"
    )
    return _labelled(prints, materialize(labels)).select(id_col, "fingerprint", "component_id")


def _labelled(prints: DataFrame, labels: DataFrame) -> DataFrame:
    """Joins on `fingerprint`. Rows of common fingerprints stay where they are, so no task gets all copies of a text."""
    total = labels.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    is_common = F.col("n") * LARGE > total
    common = F.broadcast(labels.where(is_common))
    rest = prints.join(common, "fingerprint", "left_anti").join(labels.where(~is_common), "fingerprint")
    return prints.join(common, "fingerprint").unionByName(rest)


def _links(prints: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """Links (src, dst) that connect exactly the fingerprints which chains of close pairs connect."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - max_bits):
        mask = sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    return (
        prints.select("fingerprint", F.explode(keys).alias("key"))
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_link_scan(max_bits), "src long, dst long")
        .distinct()
    )


def _link_scan(max_bits: int):
    def scan(batches):
        key = np.zeros(0, np.int64)
        value = np.zeros(0, np.int64)
        for batch in batches:
            key = np.concatenate([key, batch.column("key").to_numpy()])
            value = np.concatenate([value, batch.column("fingerprint").to_numpy()])
            done = int(np.searchsorted(key, key[-1])) if len(key) else 0  # the last key may go on
            yield from _stars(key[:done], value[:done], max_bits)
            key, value = key[done:], value[done:]
        yield from _stars(key, value, max_bits)

    return scan


def _bits_apart(a: np.ndarray, b) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of a signed number it would count the absolute value's bits


def _stars(key: np.ndarray, value: np.ndarray, max_bits: int):
    if not len(key):
        return
    begins = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    sizes = np.diff(np.r_[begins, len(key)])
    pairs = begins[sizes == 2]
    near = pairs[_bits_apart(value[pairs], value[pairs + 1]) <= max_bits]
    found = [(np.minimum(value[near], value[near + 1]), np.maximum(value[near], value[near + 1]))]
    for begin, size in zip(begins[sizes > 2], sizes[sizes > 2]):
        found += _connected(value[begin : begin + size], max_bits)
    src, dst = (np.concatenate(x) for x in zip(*found))
    if len(src):
        yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], names=["src", "dst"])


def _connected(members: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Stars of the connected groups among distinct fingerprints.

    Each search step compares one fingerprint with those not reached yet. Dense
    groups are reached in a few steps, so the work stays near the group's size.
    """
    found = []
    rest = members
    while len(rest) > 1:
        group, waiting, rest = [rest[:1]], [rest[0]], rest[1:]
        while waiting and len(rest):
            near = _bits_apart(rest, waiting.pop()) <= max_bits
            if near.any():
                group.append(rest[near])
                waiting.extend(rest[near])
                rest = rest[~near]
        if len(group) > 1:
            joined = np.sort(np.concatenate(group))
            found.append((np.full(len(joined) - 1, joined[0]), joined[1:]))
    return found
