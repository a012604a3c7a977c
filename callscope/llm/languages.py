"""Languages of documents as a mixture, by expectation-maximisation.

A document may hold several languages.  Its character trigrams are taken as
draws from a mixture of language models, and expectation-maximisation finds
the share of each language.  Every further language must raise the likelihood
by more than its penalty, which grows with the logarithm of the text's length,
so stray words do not add one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 8192
SMOOTHING = 0.5
ROUNDS = 12
PENALTY = 3.0  # times half the logarithm of the number of trigrams, for each further language
TRIGRAMS_AT_ONCE = 2**22
NO_LANGUAGE = "und"


def trigram_counts(texts: list[bytes]) -> np.ndarray:
    """Counts of hashed byte trigrams, one row per text, whole texts."""
    counts = np.zeros((len(texts), BINS), np.float32)
    for row, text in enumerate(texts):
        for start in range(0, len(text), TRIGRAMS_AT_ONCE):
            b = np.frombuffer(text[start:start + TRIGRAMS_AT_ONCE + 2], np.uint8).astype(np.uint32)
            if len(b) > 2:
                code = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435769)
                counts[row] += np.bincount(code >> np.uint32(32 - BINS.bit_length() + 1), minlength=BINS)
    return counts


def plain(text: bytes) -> bytes:
    """Lower-case UTF-8 with a space at both ends, so that short words have trigrams."""
    return f" {text.decode('utf-8', 'replace').lower()} ".encode()


def learn_languages(examples: DataFrame) -> tuple[list[str], np.ndarray]:
    """Trigram model of each ``lang`` from all rows of ``examples`` with a ``text`` and a ``lang``.

    Tasks count, Spark adds up, and only one row of counts per language reaches
    the driver.
    """

    def count(batches):
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                total = np.zeros(BINS)
                for text in rows["text"]:
                    total += trigram_counts([plain(text)])[0]
                bins = np.nonzero(total)[0]
                yield pd.DataFrame({"lang": lang, "bin": bins, "n": total[bins].astype(np.int64)})

    rows = examples.where("lang is not null and text is not null").select("lang", F.col("text").cast("binary").alias("text"))
    found = (rows.mapInPandas(count, "lang string, bin int, n long")
             .groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(found["lang"].unique())
    model = np.full((len(languages), BINS), SMOOTHING)
    model[found["lang"].map({lang: k for k, lang in enumerate(languages)}).to_numpy(int),
          found["bin"].to_numpy(int)] += found["n"].to_numpy(float)
    return languages, (model / model.sum(axis=1, keepdims=True)).astype(np.float32)


def mix_likelihood(counts: np.ndarray, model: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares after expectation-maximisation from ``shares``, and their log likelihood.

    A language whose share starts at 0 stays out.
    """
    total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    for _ in range(ROUNDS):
        shares = shares * ((counts / np.maximum(shares @ model, 1e-12)) @ model.T) / total
    return shares, (counts * np.log(np.maximum(shares @ model, 1e-12))).sum(axis=1)


def language_shares(counts: np.ndarray, model: np.ndarray) -> np.ndarray:
    """Share of each language in each text; the set of languages is chosen by penalised likelihood."""
    n, k = len(counts), len(model)
    alone = counts @ np.log(model).T
    first = alone.argmax(axis=1)
    best, likelihood = np.eye(k, dtype=np.float32)[first], alone.max(axis=1)
    if k == 1:
        return best
    penalty = PENALTY / 2 * np.log(np.maximum(counts.sum(axis=1), 2))
    shares, _ = mix_likelihood(counts, model, np.full((n, k), 1 / k, np.float32))
    shares[np.arange(n), first] = 2  # the best single language is always in the set
    order = np.argsort(-shares, axis=1, kind="stable")
    open_ = np.arange(n)
    for size in range(2, k + 1):
        start = np.zeros((len(open_), k), np.float32)
        np.put_along_axis(start, order[open_, :size], np.float32(1 / size), axis=1)
        mixed, value = mix_likelihood(counts[open_], model, start)
        better = value - penalty[open_] > likelihood[open_]
        open_, mixed, value = open_[better], mixed[better], value[better]
        best[open_], likelihood[open_] = mixed, value - penalty[open_]
        if not len(open_):
            break
    return best


def detect_languages(docs: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (its share) and ``shares`` (language to share).

    ``docs`` has ``text``, and only the text is used.  NULL text and text without
    a letter, or any text when no language was learnt, is ``und`` with score 0.
    Equal shares go to the first language in alphabetical order.  Repeated rows get
    equal results, and bytes that are not valid UTF-8 count as unknown characters.  Input columns
    with the new names are replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast((languages, model))

    @F.pandas_udf("lang string, score double, shares map<string, double>")
    def detect(texts: pd.Series) -> pd.DataFrame:
        names, model = known.value
        rows = []
        for start in range(0, len(texts), 128):
            part = texts.iloc[start:start + 128]
            read = [t is not None and len(names) > 0 for t in part]
            shares = np.zeros((len(part), max(1, len(names))))
            if any(read):
                shares[read] = language_shares(trigram_counts([plain(t) for t in part[read]]), model)
            for row, ok in zip(shares, read):
                top = int(row.argmax())
                rows.append((names[top], min(1.0, float(row[top])),
                             {names[k]: float(row[k]) for k in np.nonzero(row > 0.001)[0]}) if ok
                            else (NO_LANGUAGE, 0.0, {}))
        return pd.DataFrame(rows, columns=["lang", "score", "shares"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score", "shares")]
    letters = F.when(F.col("text").rlike(r"\p{L}"), F.col("text").cast("binary"))
    found = docs.select(*kept, detect(letters).alias("_found"))
    return found.select(*found.columns[:-1], F.col("_found.lang").alias("lang_pred"),
                        F.col("_found.score").alias("score"), F.col("_found.shares").alias("shares"))
