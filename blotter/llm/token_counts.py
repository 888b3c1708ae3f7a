"""Token counts that follow edits without counting whole documents again.

Method: every document keeps a segment tree over runs of pre-tokens (the words
and marks that a byte-level tokenizer splits text into before merging). A leaf
holds its characters and tokens, a node the sums below it. An edit finds its
leaves through the tree; they are encoded again, with as much text after them as
it takes until old and new splits meet, and sums are updated upwards.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAF = 64  # pre-tokens
BEFORE, AFTER = 3, 64  # characters around a leaf that its split can depend on
REMEMBERED = 400_000
# The published split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class PieceCounter:
    """Tokens of single pre-tokens, each distinct one encoded once."""

    def __init__(self, ranks_file: str):
        import regex
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, int] = {}

    def counts(self, pieces: list[str]) -> list[int]:
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        for p in set(pieces).difference(known):
            known[p] = len(self.encoding.encode_ordinary(p))
        return [known[p] for p in pieces]

    def leaves(self, text: str, pieces: list[str] | None = None) -> list[tuple[int, int]]:
        """(characters, tokens) of each run of `LEAF` pre-tokens."""
        pieces = self.split(text) if pieces is None else pieces
        counts = self.counts(pieces)
        return [(sum(map(len, pieces[i : i + LEAF])), sum(counts[i : i + LEAF])) for i in range(0, len(pieces), LEAF)]


class CountTree:
    """A segment tree over leaves of (characters, tokens). `sums[1]` is the whole document."""

    def __init__(self, leaves: list[tuple[int, int]]):
        self.size = 1 << max(0, (len(leaves) - 1).bit_length())
        self.used = len(leaves)
        self.sums = np.zeros((2 * self.size, 2), np.int64)
        if leaves:
            self.sums[self.size : self.size + len(leaves)] = leaves
        for i in range(self.size - 1, 0, -1):
            self.sums[i] = self.sums[2 * i] + self.sums[2 * i + 1]

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, the last one at the end, and where the leaf starts."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if place >= start + self.sums[node, 0] and self.sums[node + 1, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.size, start

    def replace(self, first: int, last: int, leaves: list[tuple[int, int]]) -> CountTree:
        """Put leaves in place of first to last. The tree is laid out anew only if their number changes."""
        if len(leaves) != last - first + 1:
            own = [tuple(x) for x in self.sums[self.size : self.size + self.used].tolist()]
            return CountTree(own[:first] + leaves + own[last + 1 :])
        self.sums[self.size + first : self.size + last + 1] = leaves
        low, high = (self.size + first) // 2, (self.size + last) // 2
        while low:
            for i in range(low, high + 1):
                self.sums[i] = self.sums[2 * i] + self.sums[2 * i + 1]
            low, high = low // 2, high // 2
        return self


def edit(text: str, tree: CountTree, start: int, removed: int, inserted: str, counter: PieceCounter) -> tuple[str, CountTree, int]:
    """Replace `removed` characters at `start`; returns text, tree and the characters encoded again."""
    start = min(max(0, start), len(text))
    end = min(len(text), start + max(0, removed))
    new = text[:start] + inserted + text[end:]
    if not tree.used:
        return new, CountTree(counter.leaves(new)), len(new)
    first, begin = tree.find(max(0, start - BEFORE))
    last, last_begin = tree.find(end)
    stop = last_begin + int(tree.sums[tree.size + last, 0])  # in the old text
    moved = len(inserted) - (end - start)
    while True:
        region, pieces, length = new[begin : stop + moved + AFTER], [], 0
        for p in counter.split(region):
            if length >= stop + moved - begin:
                break
            pieces.append(p)
            length += len(p)
        if length == stop + moved - begin or last + 1 >= tree.used:
            break  # old and new splits meet, or the text ends
        last += 1
        stop += int(tree.sums[tree.size + last, 0])
    return new, tree.replace(first, last, counter.leaves("", pieces)), length


def count_after_edits(docs: DataFrame, edits: DataFrame, ranks_file: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Token counts of every document before and after its edits.

    `edits` has `id_col`, `step`, `start`, `removed` and `inserted`: in the order
    of `step` (then of the other columns), so many characters from `start` on give
    way to the inserted text. Places beyond the text mean its end; NULL numbers
    count as 0 and NULL texts as empty. Returns `id_col`, `tokens_before`,
    `tokens`, `edits`, `characters` (of the new text) and `encoded_again`, the
    characters that edits made it encode. Rows that share an id get the same edits.
    """
    number = lambda c: F.coalesce(F.col(c).cast("long"), F.lit(0)).alias(c)
    change = F.struct(number("step"), number("start"), number("removed"), F.coalesce("inserted", F.lit("")).alias("inserted"))
    grouped = edits.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(change)).alias("changes"))
    id_type = docs.schema[id_col].dataType.simpleString()
    names = [id_col, "tokens_before", "tokens", "edits", "characters", "encoded_again"]
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(grouped, "id", "left")
        .mapInArrow(_count_scan(ranks_file, names), f"`{id_col}` {id_type}, " + ", ".join(f"{n} long" for n in names[1:]))
    )


def _count_scan(ranks_file: str, names: list[str]):
    def scan(batches):
        counter = PieceCounter(ranks_file)
        for batch in batches:
            rows = []
            for text, changes in zip(batch.column("text"), batch.column("changes")):
                text, changes = text.as_py() or "", changes.as_py() or []
                tree = CountTree(counter.leaves(text))
                before, again = tree.tokens, 0
                for c in changes:
                    text, tree, read = edit(text, tree, c["start"], c["removed"], c["inserted"], counter)
                    again += read
                rows.append((before, tree.tokens, len(changes), len(text), again))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(x, pa.int64()) for x in zip(*rows))], names=names)

    return scan
