"""Text quality classifier: a support vector machine on Naive Bayes features.

Each document is a set of n-grams: its words, and the runs of one to three
word shapes (letter case, digits, marks, "same word again"), which carry over
to words never seen in training.  The indicators are scaled by the log ratio
of their frequencies in good and bad documents and a linear hinge-loss model
is fitted on them by dual coordinate descent.  Training uses a bounded sample
of labelled rows; scoring covers every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.llm.tables import corpus_table, documents
from kinfold.llm.training import fit_logistic, held_out, probability, training_sample

SAMPLE_PER_CLASS = 3000
FEATURES = 1 << 18
_CACHED_WORDS = 200_000


def word_shape(word: str) -> str:
    """Classes of a word's characters, each run once: ``"Ab12!!"`` gives ``"Aa0!"``."""
    kinds = ("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word)
    return "".join(kind for kind, _ in groupby(kinds))[:8]


class NgramIndicators:
    """Turns texts into sorted arrays of hashed n-gram indicators."""

    def __init__(self) -> None:
        self._words: dict[str, tuple[int, int]] = {}

    def _codes(self, word: str) -> tuple[int, int]:
        codes = crc32(word.lower().encode()), crc32(word_shape(word).encode())
        if len(self._words) >= _CACHED_WORDS:
            self._words.clear()
        self._words[word] = codes
        return codes

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        if not words:
            return np.array([0], np.int64)
        known = self._words.get
        codes = np.array([known(w) or self._codes(w) for w in words], np.uint64)
        word, shape = codes[:, 0], codes[:, 1]
        shape[1:][word[1:] == word[:-1]] = 1  # the same word again
        prime = np.uint64(0x9E3779B97F4A7C15)
        two = shape[:-1] * prime + shape[1:]
        three = two[:-1] * prime + shape[2:]
        size = np.array([2 + len(words).bit_length()], np.uint64)
        grams = np.concatenate([word * prime, shape * prime + np.uint64(1), two * prime, three * prime, size * prime])
        return np.unique(grams >> np.uint64(64 - FEATURES.bit_length() + 1)).astype(np.int64)


def descend(rows: list[np.ndarray], y: np.ndarray, scale: np.ndarray, cost: np.ndarray, epochs: int = 12) -> np.ndarray:
    """Hinge-loss weights by dual coordinate descent over rows of indicators scaled by ``scale``."""
    values = [scale[r] / max(1e-9, np.sqrt(np.square(scale[r]).sum())) for r in rows]
    w, alpha = np.zeros(len(scale)), np.zeros(len(rows))
    order, random = np.arange(len(rows)), np.random.default_rng(7)
    for _ in range(epochs):
        random.shuffle(order)
        for i in order:
            r, v = rows[i], values[i]
            step = min(cost[i], max(0.0, alpha[i] - (y[i] * (w[r] @ v) - 1))) - alpha[i]  # |v| = 1
            if step:
                alpha[i] += step
                w[r] += step * y[i] * v
    return w


def margins(rows: list[np.ndarray], scale: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.array([scale[r] @ w[r] / max(1e-9, np.sqrt(np.square(scale[r]).sum())) for r in rows])


def _fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    sample = pd.concat(frames).sort_values("doc_id", ignore_index=True)
    rows = [np.asarray(r, np.int64) for r in sample["grams"]]
    label, weight = sample["label"].to_numpy(), sample["weight"].to_numpy(float)
    if len(set(label)) < 2:
        return
    tuning = np.arange(len(rows)) % 5 == 0  # a fifth of the sample sets the probabilities
    count = np.ones((2, FEATURES))
    for r, y in zip([r for r, t in zip(rows, tuning, strict=True) if not t], label[~tuning], strict=True):
        count[y, r] += 1
    scale = np.log(count[1] / count[1].sum()) - np.log(count[0] / count[0].sum())
    learned = np.flatnonzero(~tuning)
    y = np.where(label[learned] == 1, 1.0, -1.0)
    w = descend([rows[i] for i in learned], y, scale, np.ones(len(learned)))
    checked = np.flatnonzero(tuning)
    margin = margins([rows[i] for i in checked], scale, w)
    slope, level = fit_logistic(margin[:, None], label[checked], weight[checked], np.array([2.0, 0.0]), 0.1)
    yield pd.DataFrame({"scale": [scale.astype(np.float32).tobytes()], "w": [w.astype(np.float32).tobytes()],
                        "slope": [float(slope)], "level": [float(level)]})


def train_quality_model(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> dict:
    """Fit on at most ``per_class`` labelled documents of each class; the result is about 2 MB whatever the corpus."""

    def grams(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        indicators = NgramIndicators()
        for texts in batches:
            yield pd.Series([indicators(t) for t in texts])

    sample = training_sample(docs, labels, "quality", per_class).select(
        "doc_id", "label", "weight", F.pandas_udf(grams, "array<long>")("text").alias("grams"))
    fitted = sample.repartition(1).mapInPandas(_fit, "scale binary, w binary, slope double, level double").collect()
    if not fitted:
        return {"scale": np.zeros(FEATURES, np.float32), "w": np.zeros(FEATURES, np.float32), "slope": 1.0, "level": 0.0}
    row = fitted[0].asDict()
    return row | {k: np.frombuffer(bytes(row[k]), np.float32) for k in ("scale", "w")}


def quality_score(text: Column | str, model: dict) -> Column:
    """Probability that a text is of good quality; null counts as empty, and an empty text is scored like any other."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m, indicators = shared.value, NgramIndicators()
        for texts in batches:
            margin = margins([indicators(t) for t in texts], m["scale"], m["w"])
            yield pd.Series(probability(m["slope"] * margin + m["level"]))

    return F.pandas_udf(scores, "double")(text)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents outside the held-out third."""
    docs = documents(spark, folder)
    model = train_quality_model(docs, corpus_table(spark, folder, "labels"))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_score("text", model).alias("score")).select(
        "*", (F.col("score") >= 0.5).cast("int").alias("predicted"))
