"""Language identification by a small convolutional network over bytes.

Each byte is embedded; filters of several widths slide over a fixed-length
window; every filter keeps its largest response (max pooling) and a softmax
turns these into language probabilities. The network is trained in numpy on
labelled texts. A text is cut into windows that cover all of it, and its
probabilities are the mean over windows, weighted by the bytes in them.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.sampling import place_of

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16  # of each width
EMBEDDING = 8
TOGETHER = 64  # windows in one matrix product
LEAST_TEXTS = 300  # with fewer, a language of one text in some thousand is hardly learnt
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Weights of a trained network; `languages` names its outputs."""

    languages: tuple[str, ...]
    embedding: np.ndarray  # (256, EMBEDDING)
    filters: np.ndarray  # (max width * EMBEDDING, filters of all widths); narrower ones end in zeros
    output: np.ndarray  # (filters + 1, languages); the last row is the bias

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Largest response of each filter in each window, where it is, and the slices it saw."""
        width = max(WIDTHS)
        embedded = self.embedding[windows].reshape(len(windows), -1)
        slices = np.lib.stride_tricks.sliding_window_view(embedded, width * EMBEDDING, axis=1)[:, ::EMBEDDING]
        slices = np.ascontiguousarray(slices)
        responses = slices @ self.filters
        return responses.max(axis=1), responses, slices

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for a in range(0, len(windows), TOGETHER):
            features = np.maximum(self.pooled(windows[a : a + TOGETHER])[0], 0)
            out[a : a + TOGETHER] = softmax(features @ self.output[:-1] + self.output[-1])
        return out


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def windows_of(bodies: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Fixed-length windows that cover the texts, zero-padded at each end, and how many each text has."""
    counts = np.array([max(1, -(-len(b) // WINDOW)) for b in bodies], np.int64)
    padded = b"".join(b.ljust(int(n) * WINDOW, b"\0") for b, n in zip(bodies, counts))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), counts


def train(
    labelled: DataFrame, text_col: str = "text", language_col: str = "lang", max_rows: int = 3000
) -> LanguageModel | None:
    """Fit a network on about `max_rows` distinct texts; None if no row has both a text and a language.

    Languages are sampled at one rate, except that each gives about `LEAST_TEXTS`
    texts at least, or all it has. The network's prior is that of all distinct texts.
    """
    usable = labelled.select(F.col(text_col).alias("text"), F.col(language_col).alias("language")).dropna()
    counts = usable.groupBy("language").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()
    if not counts:
        return None
    total = sum(r.n for r in counts)
    rates = [(F.lit(r.language), F.lit(max(max_rows / total, LEAST_TEXTS / r.n))) for r in counts]
    rate = F.create_map(*[c for pair in rates for c in pair])[F.col("language")]
    sample = usable.where(place_of("text") < rate).distinct().orderBy("text", "language").toArrow()
    languages = sample.column("language").to_pylist()
    chosen = Counter(languages)
    stands_for = {r.language: r.n / chosen[r.language] for r in counts if r.language in chosen}
    return fit([t.encode() for t in sample.column("text").to_pylist()], languages, stands_for)


def fit(
    texts: list[bytes], languages: list[str], stands_for: dict[str, float] | None = None, epochs: int = 4,
    per_text: int = 3, seed: int = 3
) -> LanguageModel | None:
    """Adam on the cross-entropy of single windows, up to `per_text` of each text.

    `stands_for` says how many texts each one of a language was sampled from. It
    moves the biases after training, so that rare languages are still learnt.
    """
    names = sorted(set(languages))
    if not names:
        return None
    rng = np.random.default_rng(seed)
    chosen, labels = [], []
    for i in range(len(texts)):
        windows, _ = windows_of([texts[i]])
        pick = rng.permutation(len(windows))[:per_text]
        chosen.append(windows[pick])
        labels += [names.index(languages[i])] * len(pick)
    x, y = np.concatenate(chosen), np.array(labels)
    total = FILTERS * len(WIDTHS)
    live = np.zeros((max(WIDTHS) * EMBEDDING, total), np.float32)
    for k, width in enumerate(WIDTHS):
        live[: width * EMBEDDING, k * FILTERS : (k + 1) * FILTERS] = 1
    weights = [
        rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
        rng.normal(0, 0.3, live.shape).astype(np.float32) * live,
        np.zeros((total + 1, len(names)), np.float32),
    ]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for epoch in range(epochs):
        for batch in np.array_split(rng.permutation(len(x)), max(1, len(x) // TOGETHER)):
            step += 1
            model = LanguageModel(tuple(names), *weights)
            gradients = _gradients(model, x[batch], y[batch], live)
            rate = 0.01 * (1 - epoch / epochs)
            for w, g, m, s in zip(weights, gradients, means, squares):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
    if stands_for:
        weights[-1][-1] += np.log([stands_for[n] for n in names])
    return LanguageModel(tuple(names), *weights)


def _gradients(model: LanguageModel, x: np.ndarray, y: np.ndarray, live: np.ndarray) -> list[np.ndarray]:
    """Of the mean cross-entropy. Through max pooling only the slice with the largest response counts."""
    largest, responses, slices = model.pooled(x)
    features = np.maximum(largest, 0)
    error = softmax(features @ model.output[:-1] + model.output[-1])
    error[np.arange(len(y)), y] -= 1
    error /= len(y)
    output = np.vstack([features.T @ error, error.sum(axis=0)])
    back = (error @ model.output[:-1].T) * (largest > 0)
    at = responses.argmax(axis=1)
    row = np.arange(len(x))[:, None]
    seen = slices[row, at]  # (windows, filters, width * EMBEDDING)
    filters = np.einsum("nf,nfd->df", back, seen) * live
    to_bytes = (back[:, :, None] * model.filters.T[None]).reshape(-1, EMBEDDING)
    touched = x[row[:, :, None], at[:, :, None] + np.arange(max(WIDTHS))].ravel()
    embedding = np.stack([np.bincount(touched, to_bytes[:, d], 256) for d in range(EMBEDDING)], axis=1)
    return [embedding.astype(np.float32), filters, output]


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """`docs` with `lang_pred` and `lang_score`, its probability (0 to 1).

    Whole texts are read. Texts without a letter, empty and NULL ones among them,
    are `und` with score 0, and so is everything without a model. Columns of
    `docs` with these names are replaced.
    """

    @F.pandas_udf("lang_pred string, lang_score double")
    def identified(texts):
        import pandas as pd

        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        at = [i for i, t in enumerate(texts) if model and t and any(map(str.isalpha, t))]
        for a in range(0, len(at), TOGETHER):
            some = at[a : a + TOGETHER]
            bodies = [texts.iloc[i].encode() for i in some]
            windows, counts = windows_of(bodies)
            weight = (windows != 0).sum(axis=1, keepdims=True) + 1e-3
            begins = np.cumsum(counts) - counts
            mean = np.add.reduceat(model.probabilities(windows) * weight, begins) / np.add.reduceat(weight, begins)
            for i, best, p in zip(some, mean.argmax(axis=1), mean.max(axis=1)):
                names[i], scores[i] = model.languages[best], float(min(1.0, p))
        return pd.DataFrame({"lang_pred": names, "lang_score": scores})

    kept = docs.drop("lang_pred", "lang_score")
    own = [F.col(f"`{c}`") for c in kept.columns]
    return kept.withColumn("_found", identified(F.col(text_col))).select(*own, "_found.*")
