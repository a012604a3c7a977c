"""Text quality learnt from trusted positives and unlabelled text.

Good documents are easy to name, while bad ones come in too many kinds to
collect.  So the classifier learns from positives and unlabelled documents.  It
minimises the non-negative unbiased risk: the unlabelled text stands for the
negatives after the share that the positives are known to have, the class
prior, has been taken off, and that remainder is never let below zero.

A text is described by its shape, such as the share of capitals, symbols,
repeated words and sentence ends, and not by its words.  So one model serves
all languages.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000  # of each kind, at most; the features of these rows reach the driver
ROUNDS = 1_500
RATE = 0.05
HIDDEN = 16
SENTENCE_ENDS = b".!?"
COMMON_MARKS = b".,;:!?'\"()-"


def _bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    inside = np.zeros(256, bool)
    for low, high in ranges:
        inside[low:high + 1] = True
    return inside


UPPER, LOWER, DIGIT = _bytes_in((65, 90)), _bytes_in((97, 122)), _bytes_in((48, 57))
SPACE, HIGH = _bytes_in((9, 13), (32, 32)), _bytes_in((128, 255))
MARKS = _bytes_in(*[(b, b) for b in COMMON_MARKS])
SYMBOLS = ~(UPPER | LOWER | DIGIT | SPACE | HIGH | MARKS)
MARKED_WORD = re.compile(rb"[^\sA-Za-z0-9\x80-\xff.,;:'\"()-]{2,}(?:\s|$)")
FEATURES = 15


def shape(text: bytes | None) -> np.ndarray:
    """Features of a whole text; NULL counts as empty."""
    text = text or b""
    words = text.split()
    counts = np.zeros(256)
    for start in range(0, len(text), 2**22):
        counts += np.bincount(np.frombuffer(text[start:start + 2**22], np.uint8), minlength=256)
    n, w = max(1, len(text)), max(1, len(words))
    letters = max(1, counts[UPPER | LOWER | HIGH].sum())
    twice = sum(a == b for a, b in zip(words, words[1:]))
    lines = text.split(b"\n")
    return np.array([
        np.log1p(len(words)),
        counts[UPPER].sum() / letters,
        counts[DIGIT].sum() / n,
        counts[SYMBOLS].sum() / n,
        np.sqrt(counts[SYMBOLS].sum() / n),
        counts[MARKS].sum() / n,
        counts[list(SENTENCE_ENDS)].sum() / w,
        counts[ord("!")] / w,
        counts[HIGH].sum() / n,
        len(text) / w / 10,
        len(set(words)) / w,
        twice / w,
        len(MARKED_WORD.findall(text)) / w,
        len(set(lines)) / len(lines),
        sum(len(x) == 1 for x in words) / w,
    ], np.float64)


def shapes(texts: pd.Series) -> np.ndarray:
    return np.stack([shape(t) for t in texts]) if len(texts) else np.zeros((0, FEATURES))


class Network:
    """One hidden layer over standardised features; the output is the log odds of a good text."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = mean, spread
        self.weights = [rng.normal(0, 1 / np.sqrt(len(mean)), (len(mean), HIDDEN)), np.zeros(HIDDEN),
                        rng.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN), np.zeros(1)]

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.spread, -8, 8)

    def odds(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh(x @ a + b) @ c + d[0]

    def slope(self, x: np.ndarray, by_odds: np.ndarray) -> list[np.ndarray]:
        """Gradient of a loss whose derivative by each row's log odds is given."""
        a, b, c, _ = self.weights
        h = np.tanh(x @ a + b)
        inner = by_odds[:, None] * c * (1 - h * h)
        return [x.T @ inner, inner.sum(0), h.T @ by_odds, np.array([by_odds.sum()])]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.odds(self.scaled(x))))


def fit_from_positives(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> Network:
    """Minimise the non-negative risk with the logistic loss, by Adam over all rows."""
    net = Network(unlabelled.mean(0), unlabelled.std(0) + 1e-6)
    p, u = net.scaled(positive), net.scaled(unlabelled)
    first, second = ([np.zeros_like(w) for w in net.weights] for _ in range(2))
    for step in range(1, ROUNDS + 1):
        odds_p, odds_u = net.odds(p), net.odds(u)
        sure_p, sure_u = 1 / (1 + np.exp(-odds_p)), 1 / (1 + np.exp(-odds_u))
        # Loss as a negative is log(1 + e^odds), with the derivative sure.
        negative_risk = np.logaddexp(0, odds_u).mean() - prior * np.logaddexp(0, odds_p).mean()
        as_negative = [a - b for a, b in zip(net.slope(u, sure_u / len(u)), net.slope(p, prior * sure_p / len(p)))]
        if negative_risk >= 0:
            slope = [a + b for a, b in zip(net.slope(p, prior * (sure_p - 1) / len(p)), as_negative)]
        else:  # step back until the remainder is a possible risk again
            slope = [-a for a in as_negative]
        rate = RATE * (1 - step / (ROUNDS + 1))
        for w, g, m, v in zip(net.weights, slope, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def sample_shapes(docs: DataFrame, ids: DataFrame, rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Features of at most ``rows`` documents among ``ids``, chosen by a hash of the id; repeated rows count once."""

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(shapes(texts)))

    # Only ids are joined and sorted; at most ``rows`` of them are broadcast, so text stays in place.
    chosen = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    found = (docs.join(F.broadcast(chosen), "doc_id", "left_semi")
             .select("doc_id", features(F.col("text").cast("binary")).alias("x"))
             .groupBy("doc_id").agg(F.min("x").alias("x")).toPandas()["x"])
    return np.stack(found.to_list()) if len(found) else np.zeros((0, FEATURES))


def learn_quality(docs: DataFrame, labels: DataFrame) -> Network | None:
    """Learn from the rows of ``docs`` that ``labels`` marks good, and from all of ``docs``.

    The class prior is the share of good rows among the labelled ones.  Without
    any positive there is no model.
    """
    labels = labels.where("quality is not null").select("doc_id", "quality")
    prior = labels.agg(F.avg("quality")).first()[0]
    good = docs.select("doc_id").join(labels.where("quality = 1"), "doc_id", "left_semi")
    positive = sample_shapes(docs, good)
    return fit_from_positives(positive, sample_shapes(docs, docs), prior) if len(positive) else None


def quality_score(model: Network | None, docs: DataFrame):
    """Column of the score, from 0 to 1, of the whole ``text``; 0.5 without a model.

    NULL text is scored as empty text.
    """
    net = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if net.value is None or not len(texts):
            return pd.Series(np.full(len(texts), 0.5))
        return pd.Series(net.value.score(shapes(texts)))

    return score(F.col("text").cast("binary"))
