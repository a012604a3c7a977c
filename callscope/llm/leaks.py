"""Benchmark passages in documents, found by greedy string tiling.

A copied test is not always copied in order.  So each document is covered with
tiles of a test: the longest run of equal words is marked first, then the
longest run among the unmarked words, until none of five or more words is left.
The share of the test's words under tiles says how much of it has leaked,
however its sentences were moved.

Runs grow from seeds, windows of five words that a document and a test share.
Running Karp-Rabin hashes find them.  The windows of documents and tests are hashed
in tasks and joined, so neither side passes through the driver.  Of each test only
the rarest windows are looked up: the others cover too little of it to make a leak.
An opening phrase that thousands of tests share therefore brings nothing together.
The pairs found are compared word by word and tiled.

A test of fewer than five words stands in many texts by chance, so it is reported apart.

Scripts without spaces between words are compared by character.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.tables import saved
from callscope.llm.urls import bloom_masks, build_filter

SEED_WORDS = 5
WORDS_AT_ONCE = 2**18  # words hashed in one go
TESTS_AT_ONCE = 1000  # tests that a document is compared with in one go
BASE = np.uint64(6364136223846793005)  # odd, so that powers do not vanish modulo 2**64

# Letters and digits stay; ASCII marks and white space part words.
_PARTS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
# Typographic and full-width marks and spaces.
_MARKS = re.compile(r"[\u00a0\u2000-\u206f\u3000-\u3004\u3008-\u303f\u00ab\u00bb"
                    r"\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")
# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese characters.
_UNSPACED = re.compile(r"[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff"
                       r"\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")


def split_words(text: str | bytes) -> list[bytes]:
    """Lower-case words without punctuation; characters in scripts that put no spaces between words."""
    text = (text.decode("utf-8", "replace") if isinstance(text, bytes) else text).lower()
    if not text.isascii():
        text = _UNSPACED.sub(r" \g<0> ", _MARKS.sub(" ", text))
    return text.encode().translate(_PARTS).split()


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hash of every window of ``size`` word numbers, modulo 2**64."""
    n = len(words) - size + 1
    total = np.zeros(max(0, n), np.uint64)
    for k in range(size if n > 0 else 0):
        total = total * BASE + words[k:k + n].astype(np.uint64)
    return total


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of the base and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(BASE), -1, 2**64))
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(2**bits - 1, base)])) for base in (BASE, inverse))


def text_hashes(words: Sequence[bytes], sizes: Sequence[int]) -> Iterator[np.ndarray]:
    """Karp-Rabin hashes of all windows of each of ``sizes`` words, in parts, by place.

    The hash is taken over the bytes of the window.  Equal windows have equal hashes
    in any text.
    """
    for first in range(0, len(words), WORDS_AT_ONCE):
        part = words[first:first + WORDS_AT_ONCE + max(sizes) - 1]
        data = np.frombuffer(b" ".join(part) + b" ", np.uint8)
        power, inverse = _powers(max(16, len(data).bit_length()))
        ends = np.cumsum([len(w) + 1 for w in part])
        sums = np.cumsum(data * power[:len(data)])[ends - 1]  # up to each word's end
        starts = np.concatenate([[0], ends[:-1]])
        before = np.concatenate([[np.uint64(0)], sums[:-1]])
        for size in sizes:
            n = min(WORDS_AT_ONCE, len(part) - size + 1)
            if n > 0:
                found = (sums[size - 1:size - 1 + n] - before[:n]) * inverse[starts[:n]]
                yield (found ^ found >> np.uint64(29)).view(np.int64)


@dataclass
class Tests:
    """A block of tests: word numbers of all tests in a row, parted by unused numbers."""

    ids: list
    numbers: dict[bytes, int]
    words: np.ndarray
    owner: np.ndarray  # test of each word
    hashes: np.ndarray  # sorted hashes of the windows
    places: np.ndarray  # where each of them begins
    short: dict[int, dict[tuple, list[int]]]  # tests of too few words for a window, by length and words

    @classmethod
    def of(cls, ids: list, texts: list[str]) -> Tests:
        numbers: dict[bytes, int] = {}
        rows, owner, short = [], [], {}
        for k, text in enumerate(texts):
            row = [numbers.setdefault(w, len(numbers) + 1) for w in split_words(text)]
            if 0 < len(row) < SEED_WORDS:
                short.setdefault(len(row), {}).setdefault(tuple(row), []).append(k)
            rows += row + [0]  # no document word has the number 0 here
            owner += [k] * (len(row) + 1)
        words, owner = np.array(rows, np.int64), np.array(owner, np.int64)
        starts = np.arange(max(0, len(words) - SEED_WORDS + 1))
        inside = np.array([0 not in words[s:s + SEED_WORDS] for s in starts], bool)
        hashes = window_hashes(words, SEED_WORDS)[inside]
        order = np.argsort(hashes, kind="stable")
        return cls(ids, numbers, words, owner, hashes[order], starts[inside][order], short)

    def lengths(self) -> np.ndarray:
        return np.bincount(self.owner[self.words > 0], minlength=len(self.ids))

    def short_tests(self, words: np.ndarray) -> list[int]:
        """Tests of fewer than five words that the document holds whole."""
        found = []
        for size, tests in self.short.items():
            if len(words) >= size:
                windows = np.lib.stride_tricks.sliding_window_view(words, size)
                seen = set(map(tuple, windows[(windows > 0).all(1)].tolist()))
                found += [k for row in seen & tests.keys() for k in tests[row]]
        return found

    def seeds(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in the document and in the tests of all shared windows."""
        n = len(words) - SEED_WORDS + 1
        if n < 1 or not len(self.hashes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        known = np.ones(n, bool)
        for k in range(SEED_WORDS):
            known &= words[k:k + n] > 0
        at = np.nonzero(known)[0]
        hashes = window_hashes(words, SEED_WORDS)[at]
        low, high = (np.searchsorted(self.hashes, hashes, side=s) for s in ("left", "right"))
        times = high - low
        doc = np.repeat(at, times)
        step = np.arange(len(doc)) - np.repeat(np.cumsum(times) - times, times)
        test = self.places[np.repeat(low, times) + step]
        same = np.ones(len(doc), bool)
        for k in range(SEED_WORDS):
            same &= words[doc + k] == self.words[test + k]
        return doc[same], test[same]


def tiled_words(doc: np.ndarray, test: np.ndarray) -> int:
    """Words under tiles, given the places of all windows that a document and one test share."""
    covered = 0
    order = np.lexsort((doc, doc - test))
    doc, test = doc[order], test[order]
    while len(doc):
        # Windows that follow each other on one diagonal form a run of equal words.
        new = np.ones(len(doc), bool)
        new[1:] = (np.diff(doc) != 1) | (np.diff(doc - test) != 0)
        first = np.nonzero(new)[0]
        sizes = np.diff(np.append(first, len(doc)))
        best = np.lexsort((doc[first], test[first], -sizes))[0]
        length = sizes[best] + SEED_WORDS - 1
        d, t = doc[first[best]], test[first[best]]
        covered += int(length)
        clear = ((doc + SEED_WORDS <= d) | (doc >= d + length)) & ((test + SEED_WORDS <= t) | (test >= t + length))
        doc, test = doc[clear], test[clear]
    return covered


def leaked_tests(text: str | bytes | None, tests: Tests, least: float) -> list[tuple[int, float]]:
    """Tests of which at least the share ``least`` of words is tiled in ``text``, with that share."""
    if text is None:
        return []
    number = tests.numbers.get
    words = np.array([number(w, 0) for w in split_words(text)], np.int64)
    doc, test = tests.seeds(words)
    lengths, found = tests.lengths(), [(k, 1.0) for k in tests.short_tests(words)]
    order = np.argsort(tests.owner[test], kind="stable")
    doc, test = doc[order], test[order]
    owners, starts = np.unique(tests.owner[test], return_index=True)
    for k, start, end in zip(owners.tolist(), starts, [*starts[1:], len(doc)]):
        # Windows cannot cover more than this, so most pairs need no tiling.
        if len(np.unique(test[start:end])) * SEED_WORDS >= least * lengths[k]:
            share = tiled_words(doc[start:end], test[start:end]) / lengths[k]
            if share >= least:
                found.append((k, float(share)))
    return found


def telling_windows(rows: list[int], hashes: list[int], places: list[int], length: int, least: float) -> list[int]:
    """Hashes of the windows of a test without which no text covers the share ``least`` of it.

    ``rows`` says how many tests hold each window.  The commonest windows are left
    out as long as they cover less than that share together.
    """
    covered, words = np.zeros(length, bool), 0
    order = sorted(range(len(hashes)), key=lambda n: (-rows[n], hashes[n]))
    for n, window in enumerate(order):
        under = covered[places[window]:places[window] + SEED_WORDS]
        words += SEED_WORDS - int(under.sum())
        under[:] = True
        if words >= least * length - 1e-9:
            return sorted({hashes[w] for w in order[n:]})
    return []


def search_keys(tests: DataFrame, least: float) -> tuple[DataFrame, list[int]]:
    """``hash`` and ``test`` of the windows to look up, and the sizes of these windows in words."""

    def windows(batches):
        for batch in batches:
            for test, text in zip(batch["test"], batch["text"]):
                words = split_words(text)
                if words:
                    size = min(SEED_WORDS, len(words))
                    found = np.concatenate(list(text_hashes(words, [size])))
                    yield pd.DataFrame({"test": test, "length": len(words), "place": np.arange(len(found)), "hash": found})

    @F.pandas_udf("array<long>")
    def telling(rows: pd.Series, hashes: pd.Series, places: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series([telling_windows(list(r), list(h), list(p), n, least) if n >= SEED_WORDS else list(h)
                          for r, h, p, n in zip(rows, hashes, places, lengths)], dtype=object)

    found = saved(tests.select("test", F.col("text").cast("binary").alias("text")).mapInPandas(
        windows, "test long, length int, place int, hash long"), "test-windows")
    counts = found.groupBy("hash").agg(F.count_distinct("test").alias("tests"))
    per_test = found.join(counts, "hash").groupBy("test", "length").agg(
        F.collect_list(F.struct("tests", "hash", "place")).alias("w"))
    keys = per_test.select("test", F.explode(telling("w.tests", "w.hash", "w.place", "length")).alias("hash"))
    sizes = found.select(F.least("length", F.lit(SEED_WORDS))).distinct().collect()
    return saved(keys, "test-keys"), sorted(r[0] for r in sizes)


def text_key() -> list:
    """Two hashes that stand for a text, so that its copies are searched as one and joins move no text."""
    return [F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b")]


def search_texts(docs: DataFrame, benchmark: DataFrame, least: float) -> DataFrame:
    """``leaks`` and ``short_leaks`` of every different text that has any, by its key ``a`` and ``b``."""
    item = benchmark.schema["item_id"].dataType.simpleString()
    kind = f"array<struct<item_id:{item},coverage:double>>"
    tests = saved(benchmark.where("text is not null").select("item_id", "text").withColumn(
        "test", F.monotonically_increasing_id()), "tests")
    keys, sizes = search_keys(tests, least)
    if not sizes:
        return docs.sparkSession.createDataFrame([], f"a long, b long, leaks {kind}, short_leaks {kind}")
    known = docs.sparkSession.sparkContext.broadcast(build_filter(keys.select(F.col("hash").alias("key")).distinct()))

    def hits(batches):
        table = known.value
        for batch in batches:
            rows = []
            for n, text in enumerate(batch["text"]):
                for found in text_hashes(split_words(text), sizes):
                    masks = bloom_masks(found)
                    found = np.unique(found[table[found % len(table)] & masks == masks])
                    if len(found):
                        rows.append((np.full(len(found), n), found))
            if rows:
                at, found = (np.concatenate(part) for part in zip(*rows))
                yield pd.DataFrame({"a": batch["a"].to_numpy()[at], "b": batch["b"].to_numpy()[at], "hash": found})

    possible = docs.where("text is not null").select(*text_key(), F.col("text").cast("binary").alias("text"))
    pairs = saved(possible.mapInPandas(hits, "a long, b long, hash long").join(keys, "hash")
                  .select("a", "b", "test").distinct(), "test-pairs")
    # A text with very many tests is compared with some of them at a time.
    sizes_of = pairs.groupBy("a", "b").agg(F.ceil(F.count("*") / TESTS_AT_ONCE).alias("parts"))
    groups = (pairs.join(sizes_of, ["a", "b"]).join(tests, "test")
              .groupBy("a", "b", F.pmod(F.xxhash64("test"), "parts").alias("part"))
              .agg(F.collect_list(F.struct("item_id", F.col("text").cast("binary").alias("text"))).alias("tests")))
    searched = (possible.join(sizes_of.select("a", "b"), ["a", "b"], "left_semi").groupBy("a", "b")
                .agg(F.first("text").alias("text")))

    @F.pandas_udf(f"leaks {kind}, short_leaks {kind}")
    def tiled(texts: pd.Series, ids: pd.Series, tests: pd.Series) -> pd.DataFrame:
        out = []
        for text, names, bodies in zip(texts, ids, tests):
            block = Tests.of(list(names), list(bodies))
            found, lengths = leaked_tests(text, block, least), block.lengths()
            out.append([[{"item_id": block.ids[k], "coverage": share} for k, share in found
                         if (lengths[k] < SEED_WORDS) == short] for short in (False, True)])
        return pd.DataFrame(out, columns=["leaks", "short_leaks"])

    def in_order(name: str):
        listed = F.flatten(F.collect_list(f"found.{name}"))
        return F.array_sort(listed, lambda x, y: F.when(x["coverage"] > y["coverage"], -1)
                            .when(x["coverage"] < y["coverage"], 1)
                            .when(x["item_id"] < y["item_id"], -1).when(x["item_id"] > y["item_id"], 1).otherwise(0)).alias(name)

    return saved(groups.join(searched, ["a", "b"])
                 .select("a", "b", tiled("text", "tests.item_id", "tests.text").alias("found"))
                 .groupBy("a", "b").agg(in_order("leaks"), in_order("short_leaks"))
                 .where("size(leaks) + size(short_leaks) > 0"), "leaks")


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` with ``leaks`` and ``short_leaks``, arrays of (``item_id``, ``coverage``) by falling coverage.

    ``docs`` has ``text``, of which the whole is searched; ``benchmark`` has
    ``item_id`` and ``text``.  A test counts when at least the share ``least`` of its
    words is covered.  One of fewer than five words counts when it stands there whole,
    and is listed in ``short_leaks`` as it may stand there by chance.  A test without
    words is never found; a repeated one is listed as often as it comes.  The arrays are
    empty for clean, empty and NULL texts and for an empty benchmark.  Repeated
    documents get equal arrays.  Input columns with the new names are replaced.
    """
    found = search_texts(docs, benchmark, least)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("leaks", "short_leaks")])
    return docs.select(row.alias("row"), *text_key()).join(found, ["a", "b"], "left").select(
        "row.*", *[F.coalesce(c, F.array().cast(found.schema[c].dataType)).alias(c) for c in ("leaks", "short_leaks")])


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, short: bool = False) -> DataFrame:
    """``docs`` without the documents that hold a test; with ``short`` also those with one of a few words."""
    found = search_texts(docs, benchmark, least)
    leaked = found if short else found.where("size(leaks) > 0")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return docs.select(row.alias("row"), *text_key()).join(leaked, ["a", "b"], "left_anti").select("row.*")
