"""Importance resampling against a plain version of the same rules."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from callscope.llm import resampling
from callscope.llm.resampling import bracket, feature_buckets, rank_highest, resample

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def plain_buckets(text):
    words = WORD.findall((text or "").encode().lower())
    return [zlib.crc32(f) % 10_000 for f in words + [a + b" " + b for a, b in zip(words, words[1:])]]


def plain_draws(docs, target, share=25, seed=7):
    """doc_id to (features, weight, score, rank), with unique ids."""
    features = {i: plain_buckets(t) for i, t in docs}
    source, wanted = Counter(b for f in features.values() for b in f), Counter(b for t in target for b in plain_buckets(t))
    s, t = sum(source.values()), sum(wanted.values())
    rows = {}
    for i, found in features.items():
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((source[b] + 1) * (t + 10_000))))
                 for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    able = sorted((-score, i) for i, (n, _, score) in rows.items() if (n + 1) // 2 >= 20)
    ranks = {i: k + 1 for k, (_, i) in enumerate(able[:len(able) * share // 100])}
    return {i: (*row, ranks.get(i)) for i, row in rows.items()}


def made_up_texts(n, seed=1):
    rng = random.Random(seed)
    words = [f"word{k}" for k in range(300)] + ["É", "ção", "Ab", "x" * 200, "-", "K"]
    return [" ".join(rng.choices(words, k=rng.choice((0, 1, 19, 20, 60)))) for _ in range(n)]


@pytest.mark.parametrize("at_once", [2**20, 5])
def test_features_of_texts_hashed_in_parts(monkeypatch, at_once):
    monkeypatch.setattr(resampling, "WORDS_AT_ONCE", at_once)
    texts = made_up_texts(200)
    got = [[] for _ in texts]
    for owners, buckets in feature_buckets([t.encode() for t in texts]):
        for owner, bucket in zip(owners.tolist(), buckets.tolist()):
            got[owner].append(bucket)
    assert [sorted(g) for g in got] == [sorted(plain_buckets(t)) for t in texts]


def test_draws_equal_the_plain_version(spark):
    docs = list(enumerate(made_up_texts(700))) + [(1000, None), (1001, ""), (1002, "long text " * 400_000)]
    target = [t for t in made_up_texts(40, seed=9)] + [None]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("rank", F.lit("old"))
    got = resample(df, spark.createDataFrame([(t,) for t in target], "text string"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r["doc_id"]: tuple(r)[1:] for r in got.collect()} == plain_draws(docs, target)


def test_repeated_rows_and_empty_tables(spark):
    text = "twenty words are the least " * 5
    rows = [(1, text)] * 5 + [(None, text)] * 3 + [(2, text), (3, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = resample(docs, docs.limit(0), share=0.5).collect()
    assert len(got) == 10 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4]
    assert all(r["rank"] is None for r in got if r["doc_id"] == 3)
    assert resample(docs.limit(0), docs).count() == 0


def test_a_bracket_that_misses_the_cutoff_is_widened(spark):
    scores = spark.range(10_000).select(F.when(F.col("id") < 6000, 5).otherwise(F.col("id")).alias("score"))
    for draws in (1, 10, 3999, 4000, 4001, 9999, 10_000):
        low, high, above = bracket(scores, draws, 10_000, margin=1e-6)
        assert above < draws <= scores.where(F.col("score") >= low).count()
        assert above == scores.where(F.col("score") > high).count()


def test_ties_go_to_the_smaller_id(spark):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit(3).cast("long").alias("score"))
    got = rank_highest(rows.repartition(5), F.col("doc_id") >= 100, 0.25).where("rank is not null").collect()
    assert {r["doc_id"]: r["rank"] for r in got} == {100 + n: n + 1 for n in range(225)}
