"""Documents drawn so that they resemble a target collection.

Features are single words and pairs of neighbouring words, hashed into buckets.
A bucket's gain is the logarithm of how much likelier the target uses it than
the documents do, and a document's weight is the mean gain of its features.
Adding Gumbel noise to the weights and keeping the highest scores draws without
replacement, with chances that grow with the exponential of the weight.

Finding the cutoff needs no sort of all scores.  A quantile sketch brackets it,
exact counts of the rows outside confirm the bracket or widen it, and only the
rows inside are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.tables import saved
from callscope.operators.ordering import with_positions

BUCKETS = 10_000
BYTES_AT_ONCE = 2**19  # texts hashed together
WORDS_AT_ONCE = 2**20  # bounds the memory for one very long text
LONG_WORD = 64  # the first bytes of all words are hashed side by side, those beyond word by word
MARGIN = 0.02  # share of the rows by which the first bracket reaches out to each side

# Digits, letters and every byte of a character outside ASCII.
IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC_TABLE = _crc_table()


def _extended(state: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 states after one more word each, ``sizes`` bytes of ``data`` from ``starts``."""
    short = np.minimum(sizes, LONG_WORD + 1).astype(np.uint8)
    order = np.argsort(LONG_WORD + 1 - short, kind="stable")
    state, at = state[order], starts[order]
    longer = len(state) - np.cumsum(np.bincount(short, minlength=LONG_WORD + 2))  # words of more than k bytes
    for k in range(LONG_WORD):
        n = int(longer[k])
        if not n:
            break
        state[:n] = CRC_TABLE[state[:n].astype(np.uint8) ^ data[at[:n]]] ^ state[:n] >> 8
        at[:n] += 1
    for n in range(int(longer[LONG_WORD])):
        rest = data[at[n]:at[n] + sizes[order[n]] - LONG_WORD].tobytes()
        state[n] = zlib.crc32(rest, int(~state[n])) ^ 0xFFFFFFFF
    out = np.empty_like(state)
    out[order] = state
    return out


def feature_buckets(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and bucket of every feature, in parts of bounded size."""
    data = np.frombuffer(b"\0".join(texts).lower(), np.uint8)  # bytes: only A-Z changes
    edges = np.flatnonzero(np.diff(IN_WORD[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    for first in range(0, len(starts), WORDS_AT_ONCE):
        part = slice(first, first + WORDS_AT_ONCE + 1)  # the last word only ends a pair
        at, sizes = starts[part], ends[part] - starts[part]
        owner = np.searchsorted(text_ends, at, side="right")
        single = _extended(np.full(len(at), 0xFFFFFFFF, np.uint32), data, at, sizes)
        n = min(len(at), WORDS_AT_ONCE)
        yield owner[:n], ~single[:n] % np.uint32(BUCKETS)
        pairs = np.flatnonzero(owner[1:] == owner[:-1])
        if len(pairs):
            spaced = CRC_TABLE[(single[pairs] ^ np.uint32(32)) & 255] ^ single[pairs] >> 8
            both = _extended(spaced, data, at[pairs + 1], sizes[pairs + 1])
            yield owner[pairs], ~both % np.uint32(BUCKETS)


def in_groups(texts: Iterable[bytes | None]) -> Iterator[list[bytes]]:
    """Texts in a row, in groups of about ``BYTES_AT_ONCE``; NULL is an empty text."""
    group, size = [], 0
    for text in texts:
        group.append(text or b"")
        size += len(group[-1])
        if size >= BYTES_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the column ``text``, over all rows and whole texts."""

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for group in in_groups(batch["text"]):
                for _, buckets in feature_buckets(group):
                    total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    found = (texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of how much likelier the target uses each bucket, rounded down."""
    of_source, of_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * of_source / ((s + 1) * of_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(text: Column, gains: np.ndarray) -> Column:
    """``n_features`` and ``weight``, their mean gain rounded down, or 0 without a feature."""

    @F.pandas_udf("n_features long, weight long")
    def mean_gain(texts: pd.Series) -> pd.DataFrame:
        numbers, sums = [], []
        for group in in_groups(texts):
            n, total = np.zeros(len(group), np.int64), np.zeros(len(group), np.int64)
            for owner, buckets in feature_buckets(group):
                n += np.bincount(owner, minlength=len(group))
                # Sums of whole numbers this small are exact in doubles.
                total += np.bincount(owner, gains[buckets], len(group)).astype(np.int64)
            numbers.append(n)
            sums.append(total)
        n, total = np.concatenate(numbers or [[]]).astype(np.int64), np.concatenate(sums or [[]]).astype(np.int64)
        return pd.DataFrame({"n_features": n, "weight": total // np.maximum(n, 1)})

    return mean_gain(text.cast("binary"))


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousand times a Gumbel draw, rounded down, from a hash of ``seed`` and ``key``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    number = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 2.0**32)))


def bracket(scores: DataFrame, draws: int, rows: int, margin: float = MARGIN) -> tuple[int, int, int]:
    """(low, high, above): the ``draws``-th highest ``score`` is in low..high, with ``above`` rows over high.

    The sketch proposes the bracket and exact counts decide.  A bracket that
    misses the cutoff is made wider, in the end to all scores.
    """
    sketch = scores.agg(F.kll_sketch_agg_bigint("score").alias("s"), F.min("score").alias("low"),
                        F.max("score").alias("high")).first()
    known = scores.sparkSession.createDataFrame([tuple(sketch)], "s binary, low long, high long")
    while True:
        ranks = [1 - draws / rows - margin, 1 - draws / rows + margin]
        low, high = known.select(
            F.kll_sketch_get_quantile_bigint("s", F.lit(ranks[0])) if ranks[0] > 0 else F.col("low"),
            F.kll_sketch_get_quantile_bigint("s", F.lit(ranks[1])) if ranks[1] < 1 else F.col("high")).first()
        above, from_low = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < draws <= from_low:
            return low, high, above
        margin *= 2


def rank_highest(scored: DataFrame, eligible: Column, share: float) -> DataFrame:
    """``scored`` with ``rank``, 1 for the highest ``score``, in the drawn ``share`` of the eligible rows.

    Other rows have a NULL rank.  The number drawn is rounded down, and equal
    scores go to the smaller ``doc_id``, NULL last.
    """
    able = F.coalesce(eligible, F.lit(False))
    pool = scored.where(able)
    rows = pool.count()
    draws = math.floor(rows * share + 1e-9)
    none = F.lit(None).cast("long")
    if not draws:
        return scored.withColumn("rank", none)
    low, high, above = bracket(pool, draws, rows)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    inside = with_positions(pool.where(F.col("score").between(low, high)).select("score", "doc_id"), order)
    score, last = inside.where(F.col("position") == draws - above).select("score", "doc_id").first()
    tied = F.lit(True) if last is None else F.coalesce(F.col("doc_id") <= F.lit(last), F.lit(False))
    drawn = able & ((F.col("score") > score) | ((F.col("score") == score) & tied))
    # Rows that repeat the last one drawn may exceed the number.
    ranked = with_positions(scored.where(drawn), order, "rank")
    return (ranked.withColumn("rank", F.when(F.col("rank") <= draws, F.col("rank")))
            .unionByName(scored.where(~drawn).withColumn("rank", none)))


def resample(docs: DataFrame, target: DataFrame, share: float = 0.25, min_words: int = 20,
             seed: int = 7) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every row of ``docs``; drawn rows have a rank.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``.  Drawn is the
    ``share`` of the documents with at least ``min_words`` words that scores highest.
    Repeated rows count and are drawn one by one, with equal scores.  NULL and
    empty texts have no feature and weight 0.  With an empty target all gains
    come from the documents alone; an empty ``docs`` gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weighed = docs.select("doc_id", weigh(F.col("text"), gains).alias("w")).select("doc_id", "w.*")
    scored = saved(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "scored")
    # n words have 2 n - 1 features.
    return rank_highest(scored, F.col("n_features") >= max(0, 2 * min_words - 1), share)
