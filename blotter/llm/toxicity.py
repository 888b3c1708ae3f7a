"""Toxicity scores by multiple-instance learning.

A document is a bag of sentences. Each sentence gets a probability from its
words, and the document's is their noisy-or: one toxic sentence is enough. Only
documents carry labels; the gradient reaches the sentences through the noisy-or,
so the same model also says which sentence offends.

What words don't explain is one base rate, the same for short and long documents.
When a document is scored, sentences that are likelier harmless than not don't
add up, however many there are: without a worse one, the likeliest alone counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.sampling import bounded_sample

SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
WORD = re.compile(r"\w+")
MIN_CHI_SQUARE, MIN_DOCUMENTS = 20.0, 3
SHRINK = 0.02
BEGINNINGS = (4, 6)
REMEMBERED_WORDS = 300_000


def features(word: str) -> list[str]:
    """The word and its beginnings, so that inflected and compound forms share what is learnt."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)]


class WordLogits(dict):
    """Remembers the summed weight of words it was asked for, up to a bounded number."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = sum(self.weights.get(f, 0.0) for f in features(word))
        return value


class ToxicityModel:
    """A weight for each word or beginning that matters.

    `bias` is added to the weights of a sentence's words, and `base` is the logit of a document without any.
    """

    def __init__(self, weights: dict[str, float], bias: float, base: float):
        self.weights, self.bias, self.base = weights, bias, base
        self._logits = WordLogits(weights)

    def __reduce__(self):
        return ToxicityModel, (self.weights, self.bias, self.base)

    def score(self, text: str | None) -> tuple[float, str | None, float]:
        """The document's probability, its likeliest sentence (None if no word is known) and that one's probability."""
        text = text or ""
        value = self._logits
        worst, highest, safe = None, self.base, 0.0  # -log of the chance that no offending sentence is toxic
        if any(value[w] for w in set(WORD.findall(text.lower()))):
            for sentence in SENTENCE_END.split(text):
                weights = [value[w] for w in set(WORD.findall(sentence.lower()))]
                if any(weights):
                    logit = self.bias + sum(weights)
                    safe += float(np.logaddexp(0, logit)) if logit >= 0 else 0.0
                    if worst is None or logit > highest:
                        worst, highest = sentence, logit
        likeliest = float(1 / (1 + np.exp(-highest)))
        return (1 - float(np.exp(-safe)) if safe else likeliest), worst, likeliest


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          max_rows: int = 6000) -> ToxicityModel:
    """Fit a model on at most `max_rows` labelled documents, up to half of them toxic.

    `labels` holds `id_col` and `label_col` (0 or 1; other rows are left out).
    Labels are sampled before texts are read, so at most `max_rows` of them are
    broadcast to the scan of `docs`. Each sampled document counts for as many as
    it stands for, so that scores follow the share of toxic documents among all
    labels and not among the sampled ones. With one label or none the model has
    no words and scores everything as that label, or as not toxic.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    halves = [bounded_sample(known.where(F.col("label") == y), "id", max_rows // 2) for y in (0, 1)]
    chosen = halves[0].unionByName(halves[1])
    n_all, n_chosen = ({r["label"]: r["count"] for r in t.groupBy("label").count().collect()} for t in (known, chosen))
    stands_for = [n_all[y] / n_chosen[y] if y in n_chosen else 1.0 for y in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    table = texts.join(F.broadcast(chosen), "id").select("text", "label").orderBy("text", "label").toArrow()
    return fit(table.column("text").to_pylist(), table.column("label").to_pylist(), stands_for)


def fit(texts: list[str], labels: list[int], stands_for: Sequence[float] = (1.0, 1.0), max_words: int = 20_000,
        epochs: int = 150, step: float = 0.2) -> ToxicityModel:
    """Minimise the cross-entropy of the documents' noisy-or by Adam.

    A document with label 0 or 1 counts in proportion to `stands_for` of that label.
    Words take part whose share among toxic and other documents differs by more
    than chance would give (a chi-square of `MIN_CHI_SQUARE`), strongest first.
    """
    y = np.array(labels, float)
    if len(set(labels)) < 2:
        return ToxicityModel({}, 0.0, 5.0 if labels and labels[0] else -12.0)
    toxic, other = Counter(), Counter()
    for text, label in zip(texts, labels):
        (toxic if label else other).update({f for w in set(WORD.findall(text.lower())) for f in features(w)})
    chi = _chi_square(toxic, other, int(y.sum()), int((1 - y).sum()))
    words = sorted((w for w in chi if chi[w] >= MIN_CHI_SQUARE), key=lambda w: (-chi[w], w))[:max_words]
    index = {w: i for i, w in enumerate(words)}
    owner, hits = [], []
    for bag, text in enumerate(texts):
        for sentence in SENTENCE_END.split(text):
            found = {f for w in WORD.findall(sentence.lower()) for f in features(w) if f in index}
            if found:
                hits += [(len(owner), index[f]) for f in sorted(found)]
                owner.append(bag)
    owner = np.array(owner, np.int64)
    weight = np.where(y == 1, stands_for[1], stands_for[0])
    weight = weight / weight.mean()
    row, col = np.array(hits, np.int64).reshape(-1, 2).T
    parameters = np.append(np.zeros(len(words)), [-5.0, -5.0])  # weights, bias and base
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for t in range(1, epochs + 1):
        logits = parameters[-2] + np.bincount(row, parameters[col], len(owner))
        base = parameters[-1]
        safe = np.logaddexp(0, base) + np.bincount(owner, np.logaddexp(0, logits), len(texts))  # -log P(nothing toxic)
        pull = np.where(y == 1, -1 / np.maximum(np.expm1(np.minimum(safe, 500)), 1e-3), 1.0)
        slope = (weight * pull)[owner] / (1 + np.exp(-logits))
        of_words = np.bincount(col, slope[row], len(words)) + SHRINK * parameters[:-2]
        gradient = np.concatenate([of_words, [slope.sum(), (weight * pull).sum() / (1 + np.exp(-base))]])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        parameters -= step * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-9)
    return ToxicityModel(dict(zip(words, parameters[:-2].tolist())), *parameters[-2:].tolist())


def _chi_square(toxic: Counter, other: Counter, n_toxic: int, n_other: int) -> dict[str, float]:
    """How far each word's document counts are from independence of the label."""
    out = {}
    for w in toxic.keys() | other.keys():
        a, b = toxic[w], other[w]
        if a + b >= MIN_DOCUMENTS:
            cross = a * (n_other - b) - b * (n_toxic - a)
            total = n_toxic + n_other
            out[w] = cross * cross * total / (n_toxic * n_other * (a + b) * max(1, total - a - b))
    return out


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """`docs` with `toxicity` (0 to 1), `worst_sentence` and `worst_sentence_toxicity`.

    Every sentence of the whole text counts. NULL and empty texts score as one
    sentence without known words. `worst_sentence` is NULL where no sentence has
    a known word. Columns of `docs` with these names are replaced.
    """
    names = ["toxicity", "worst_sentence", "worst_sentence_toxicity"]

    @F.pandas_udf("toxicity double, worst_sentence string, worst_sentence_toxicity double")
    def scored(texts):
        import pandas as pd

        return pd.DataFrame([model.score(t) for t in texts], columns=names)

    kept = docs.drop(*[n for n in names if n != text_col])
    own = [F.col(f"`{c}`") for c in kept.columns]
    return kept.withColumn("_scored", scored(F.col(text_col))).select(*own, "_scored.*")
