"""Find passages of documents that restate benchmark items.

Method: SimHash over windows as long as the item, in words. A multi-index over
the items' fingerprints, in blocks of sixteen bits, returns every item within a
given Hamming radius of a window; an exact similarity of weighted word shingles
then verifies each candidate.

Windows are taken wherever a document and an item share a word shingle. A window
that shares none has similarity 0, so it need not be fingerprinted. Nor need any
window for an item of which the whole document holds too few shingles.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
BLOCK_BITS = 16


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def shingles(words: list[str], size: int) -> Counter:
    """Runs of `size` words and how often each occurs; a shorter text is one run."""
    return Counter(" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard: what two bags of shingles share, by what either holds."""
    shared = sum(min(n, b[s]) for s, n in a.items() if s in b)
    return shared / (a.total() + b.total() - shared)


def simhash(weighted: Counter) -> int:
    hashes = np.array([xxhash.xxh64_intdigest(s) for s in weighted], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.array(list(weighted.values())) @ bits
    return int(np.packbits(2 * ones > weighted.total(), bitorder="little").view("<u8")[0])


class HammingIndex:
    """Fingerprints within `radius` bits of a query, all of them.

    Two that differ in at most `radius` of 64 bits differ in at most `radius // 4`
    bits of one of four blocks, so each block is looked up with that many flips.
    """

    def __init__(self, prints: list[int], radius: int):
        self.radius, self.prints = radius, np.array(prints, np.uint64)
        flips = [sum(1 << b for b in c) for n in range(radius // 4 + 1) for c in combinations(range(BLOCK_BITS), n)]
        self.flips = np.array(flips, np.int64)
        self.blocks = []
        for k in range(4):
            block = ((self.prints >> np.uint64(k * BLOCK_BITS)) & np.uint64(0xFFFF)).astype(np.int64)
            order = np.argsort(block, kind="stable")
            self.blocks.append((order, np.searchsorted(block[order], np.arange((1 << BLOCK_BITS) + 1))))

    def within(self, fingerprint: int) -> np.ndarray:
        found = []
        for k, (order, begins) in enumerate(self.blocks):
            probes = self.flips ^ (fingerprint >> (k * BLOCK_BITS) & 0xFFFF)
            first, last = begins[probes], begins[probes + 1]
            found += [order[a:z] for a, z in zip(first[last > first], last[last > first])]
        near = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        return near[np.bitwise_count(self.prints[near] ^ np.uint64(fingerprint)) <= self.radius]


class ItemIndex:
    """A block of benchmark items, ready to be searched for in documents."""

    def __init__(self, items: list[tuple[int, str | None]], size: int, radius: int):
        split = [(i, words_of(t)) for i, t in items]
        split = [(i, w) for i, w in split if w]
        self.size = size
        self.ids = [i for i, _ in split]
        self.lengths = [len(w) for _, w in split]
        self.bags = [shingles(w, size) for _, w in split]
        self.hamming = HammingIndex([simhash(b) for b in self.bags], radius)
        self.codes: dict[str, int] = {}
        for _, words in split:
            for w in words:
                self.codes.setdefault(w, xxhash.xxh64_intdigest(w) | 1)
        # Rolling hashes of item shingles, by shingle length: items under `size` words are one short shingle.
        self.runs = np.minimum(size, np.array(self.lengths, np.int64))
        self.places = {int(run): self._places_of(split, int(run)) for run in np.unique(self.runs)}

    def _places_of(self, split: list, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct hashes in order, where each one's places begin, and the item and first word of every place."""
        own = np.flatnonzero(self.runs == run)
        hashes = [self._rolling(split[n][1], run) for n in own]
        sizes = [len(h) for h in hashes]
        joined = np.concatenate(hashes)
        order = np.argsort(joined, kind="stable")
        known, begins = np.unique(joined[order], return_index=True)
        first_words = np.concatenate([np.arange(n) for n in sizes])
        return known, np.append(begins, len(joined)), np.repeat(own, sizes)[order], first_words[order]

    def _rolling(self, words: list[str], run: int) -> np.ndarray:
        """A hash of each run of words; 0 where a word is in no item."""
        get = self.codes.get
        code = np.fromiter((get(w, 0) for w in words), np.uint64, len(words))
        if len(code) < run:
            return np.zeros(0, np.uint64)
        total, whole = np.zeros(len(code) - run + 1, np.uint64), np.ones(len(code) - run + 1, bool)
        for k in range(run):
            part = code[k : len(code) - run + 1 + k]
            total = total * np.uint64(0x9E3779B97F4A7C15) + part
            whole &= part != 0
        return np.where(whole, total, np.uint64(0))

    def search(self, text: str, least: float) -> list[tuple[int, int, int, int, float]]:
        """(item id, first word, words, bits apart, similarity) of the best window for each item found."""
        words = words_of(text)
        windows = set()
        for run, (known, begins, items, first_words) in self.places.items():
            rolling = self._rolling(words, run)
            at = np.minimum(np.searchsorted(known, rolling), len(known) - 1)
            hits = np.flatnonzero((known[at] == rolling) & (rolling != 0))
            if not len(hits):
                continue
            # A window shares at most the item's shingles that the document holds, and must share `least` of them.
            shared = np.zeros(len(self.ids), np.int64)
            for k in np.unique(at[hits]):
                np.add.at(shared, items[begins[k] : begins[k + 1]], 1)
            enough = shared >= least * (self.lengths - self.runs + 1) - 1e-6
            wanted: dict[int, list[tuple[int, int]]] = {}
            for k in np.unique(at[hits]).tolist():
                places = np.arange(begins[k], begins[k + 1])
                places = places[enough[items[places]]]
                wanted[k] = [(self.lengths[n], p) for n, p in zip(items[places].tolist(), first_words[places].tolist())]
            for i in hits.tolist():
                for length, place in wanted[int(at[i])]:
                    windows.add((max(0, min(i - place, len(words) - length)), length))
        best: dict[int, tuple] = {}
        for first, length in sorted(windows):
            bag = shingles(words[first : first + length], self.size)
            fingerprint = simhash(bag)
            for n in self.hamming.within(fingerprint).tolist():
                alike = similarity(bag, self.bags[n])
                if alike >= least and alike > best.get(n, (0, 0, 0, 0, 0.0))[4]:
                    apart = (int(self.hamming.prints[n]) ^ fingerprint).bit_count()
                    best[n] = (self.ids[n], first, min(length, len(words)), apart, alike)
        return list(best.values())


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          item_id_col: str = "item_id", item_text_col: str = "text", shingle_words: int = 5,
                          least_similarity: float = 0.8, radius: int = 23, items_at_once: int = 5000) -> DataFrame:
    """One row per document and benchmark item it restates: the most similar passage.

    Returns `id_col`, `item_id_col`, `first_word`, `n_words`, `bits_apart` and
    `similarity`. Words are runs of letters and digits in lower case. Texts and
    items without words match nothing. At a similarity of 0.8 fingerprints are
    about ten bits apart, and more than 23 for about one passage in 100,000.

    A benchmark of any size is taken in blocks of about `items_at_once` items,
    each sent to all tasks and searched for in one scan of the documents.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id_col).alias("item"), F.col(item_text_col).alias("text"))
    items = items.where("text is not null").distinct()
    blocks = max(1, -(-items.count() // items_at_once))
    types = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_id_col].dataType.simpleString()
    names = [id_col, item_id_col, "first_word", "n_words", "bits_apart", "similarity"]
    schema = (f"`{id_col}` {types[0]}, `{item_id_col}` {types[1]}, first_word long, n_words long, bits_apart long, "
              "similarity double")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    found = None
    for k in range(blocks):
        table = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).orderBy("item", "text").toArrow()
        block = list(zip(table.column("item").to_pylist(), table.column("text").to_pylist()))
        shared = spark.sparkContext.broadcast(block)
        part = texts.mapInArrow(_search_scan(shared, shingle_words, least_similarity, radius, names), schema)
        found = part if found is None else found.unionByName(part)
    return found


def _search_scan(shared, size: int, least: float, radius: int, names: list[str]):
    def scan(batches):
        index = ItemIndex(shared.value, size, radius) if shared.value else None
        for batch in batches:
            owner, rows = [], []
            for i, text in enumerate(batch.column("text")):
                for hit in index.search(text.as_py(), least) if index and index.ids else ():
                    owner.append(i)
                    rows.append(hit)
            if rows:
                columns = [batch.column("id").take(pa.array(owner)), *map(pa.array, zip(*rows))]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return scan
