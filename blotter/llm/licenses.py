"""Finds licence wording in texts.

Method: template markup. A template is a licence's wording, in which
`<<beginOptional>>` and `<<endOptional>>` enclose what may be missing, and
`<<var;original="...";words="1-20">>` stands for any words, as many as it says.
Each template becomes an automaton over words, which accepts a passage only if
all mandatory wording is there, word for word.

Case, punctuation and line breaks don't matter: words are runs of ASCII letters,
digits and any characters beyond ASCII.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_APART = bytes(c for c in range(128) if not chr(c).isalnum())
_UPPER = bytes(range(65, 91))
NORMAL = bytes.maketrans(_APART + _UPPER, b" " * len(_APART) + _UPPER.lower())


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(NORMAL).split()


class TemplateAutomaton:
    """Accepts the passages that fit one template.

    States of the automaton are sets of places in the template. They are worked
    out when a text first leads there, and remembered.
    """

    def __init__(self, template: str):
        self.by_word: list[dict[bytes, int]] = [{}]  # for each place: the next one after a word
        self.by_any: list[int | None] = [None]  # the next one after any word
        self.skips: dict[int, list[int]] = defaultdict(list)  # places that need no word to reach
        opened, at = [], 0
        for i, piece in enumerate(re.split(r"<<(.*?)>>", template, flags=re.S)):
            if i % 2 == 0:
                for word in words_of(piece):
                    self.by_word[at][word] = at = self._place()
            elif piece == "beginOptional":
                opened.append(at)
                self.skips[at].append(at := self._place())
            elif piece == "endOptional" and opened:
                self.skips[opened.pop()].append(at)
            elif found := re.search(r'^var;.*\bwords="(\d+)-(\d+)"', piece, re.S):
                least, most = map(int, found.groups())
                passed = [at]
                for _ in range(most):
                    self.by_any[at] = at = self._place()
                    passed.append(at)
                end = self._place()
                for place in passed[least:]:
                    self.skips[place].append(end)
                at = end
            else:
                raise ValueError(f"unknown or unmatched mark <<{piece}>>")
        if opened:
            raise ValueError("a part that begins as optional has no end")
        self.end = at
        self.states = [self._reachable({0})]
        self.numbers = {self.states[0]: 0}
        self.steps: list[dict[bytes | None, int]] = [{}]
        self.vocabulary = {w for words in self.by_word for w in words}
        self.starts = {w for place in self.states[0] for w in self.by_word[place]}
        if self.end in self.states[0] or any(self.by_any[p] is not None for p in self.states[0]):
            raise ValueError("a template must begin with wording of its own")

    def _place(self) -> int:
        self.by_word.append({})
        self.by_any.append(None)
        return len(self.by_any) - 1

    def _reachable(self, places: set[int]) -> frozenset[int]:
        waiting, found = list(places), set(places)
        while waiting:
            new = [p for p in self.skips.get(waiting.pop(), ()) if p not in found]
            found.update(new)
            waiting += new
        return frozenset(found)

    def _step(self, state: int, word: bytes | None) -> int:
        places = self.states[state]
        after = {self.by_word[p].get(word) for p in places} | {self.by_any[p] for p in places}
        reached = self._reachable(after - {None})
        if reached not in self.numbers:
            self.numbers[reached] = len(self.states)
            self.states.append(reached)
            self.steps.append({})
        self.steps[state][word] = self.numbers[reached]
        return self.numbers[reached]

    def match(self, words: list[bytes], start: int) -> int | None:
        """Where the longest passage from `start` ends that fits the template."""
        state, end = 0, None
        for i in range(start, len(words)):
            word = words[i] if words[i] in self.vocabulary else None
            state = self.steps[state].get(word) or self._step(state, word)
            if not self.states[state]:
                break
            if self.end in self.states[state]:
                end = i + 1
        return end


def find_templates(words: list[bytes], automata: Mapping[str, TemplateAutomaton],
                   starts: Mapping[bytes, Iterable[str]]) -> list[tuple[str, int, int]]:
    """Template, start and end of every passage; of those of one template that end alike, the longest."""
    found = {}
    for i in [i for i, w in enumerate(words) if w in starts]:
        for name in starts[words[i]]:
            end = automata[name].match(words, i)
            if end is not None:
                found.setdefault((name, end), i)
    return sorted((name, start, end) for (name, end), start in found.items())


def license_passages(docs: DataFrame, templates: Mapping[str, str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where the wording of `templates` (name: markup) stands in each text.

    Returns for every row `id_col`, `n_words`, `n_covered` (words within any
    passage) and `passages`: template, first word from 0, and the word after the
    last. A NULL text is empty, and repeated rows are each returned.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    list(map(TemplateAutomaton, templates.values()))  # faults in a template show here, not in tasks

    def scan(batches):
        automata = {name: TemplateAutomaton(markup) for name, markup in templates.items()}
        starts = defaultdict(list)
        for name, automaton in automata.items():
            for word in automaton.starts:
                starts[word].append(name)
        for batch in batches:
            sizes, covered, passages = [], [], []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                found = find_templates(words, automata, starts)
                inside = np.zeros(len(words) if found else 0, bool)
                for _, start, end in found:
                    inside[start:end] = True
                sizes.append(len(words))
                covered.append(int(inside.sum()))
                passages.append([{"template": name, "start": start, "end": end} for name, start, end in found])
            kind = pa.list_(pa.struct([("template", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            columns = [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(covered, pa.int64()), pa.array(passages, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "n_words", "n_covered", "passages"])

    schema = f"`{id_col}` {id_type}, n_words long, n_covered long, passages array<struct<template: string, start: long, end: long>>"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(scan, schema)
