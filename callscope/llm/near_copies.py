"""Near copies of documents by SimHash fingerprints and pivot distance tables.

Two fingerprints that differ in few bits have nearly the same distance to any
third one.  So each fingerprint gets a row of Hamming distances to a set of
reference fingerprints, the pivots.  A pair whose rows differ anywhere by more
than the allowed bits is discarded, and the survivors are compared bit by bit.

A table scan alone would still look at every pair.  The 64 bits are therefore
cut into blocks, two more than the allowed bits.  Fingerprints within that
distance agree in at least two whole blocks, so only those that share two
blocks meet at all, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.blocks import meet_in_blocks
from callscope.llm.tables import saved
from callscope.operators.components import connected_components

HASH_SEED = 42
PIVOTS = np.array([xxhash.xxh64_intdigest(b"pivot", n) for n in range(16)], np.uint64)
BLOCK_ROWS = 4096


def simhash(text: bytes | None, words_per_shingle: int) -> int:
    """Fingerprint of the word shingles: each bit is the majority of their hashes' bits.

    Only A-Z are lower-cased and only ASCII white space parts words.  A text
    with fewer words is one shingle; without any the fingerprint is 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= words_per_shingle:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    first = (ends - sizes)[: 1 - words_per_shingle].tolist()
    last = ends[words_per_shingle - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(first, last)], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(np.uint64)[0])


def fingerprints(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """``doc_id`` and its ``fingerprint``, 64 bits in a long."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        found = np.fromiter((simhash(t, words_per_shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return docs.select("doc_id", fingerprint(F.col("text").cast("binary")).alias("fingerprint"))


def block_masks(bits: int) -> list[int]:
    """Masks, as signed longs, of every two of ``bits + 2`` blocks of the 64 bits."""
    edges = np.linspace(0, 64, bits + 3).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [(m - 2**64 if m >= 2**63 else m) for m in (a | b for a, b in combinations(blocks, 2))]


def lowest_linked(run: np.ndarray, prints: np.ndarray, nodes: np.ndarray, bits: int) -> np.ndarray:
    """For each row the smallest node that it reaches by links within its run of rows."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], run))
    run, prints, table, lowest = run[order], prints[order], table[order], nodes[order].copy()
    end = np.searchsorted(run, run, side="right")
    changed = True
    while changed:
        changed, step, at = False, 1, np.arange(len(run))
        while len(at):
            at = at[at + step < end[at]]
            # Rows of a run are in the order of the first distance: later rows differ even more.
            at = at[table[at + step, 0] - table[at, 0] <= bits]
            near = at[np.abs(table[at + step] - table[at]).max(axis=1, initial=0) <= bits]
            near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= bits]
            if len(near):
                low = np.minimum(lowest[near], lowest[near + step])
                if (low < lowest[near]).any() or (low < lowest[near + step]).any():
                    changed = True
                    np.minimum.at(lowest, near, low)
                    np.minimum.at(lowest, near + step, low)
            step += 1
    out = np.empty_like(lowest)
    out[order] = lowest
    return out


def fingerprint_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` rows within ``bits`` bits.

    ``prints`` has one ``node`` for each fingerprint.  Not every near pair is
    returned, but any two are connected through the links.
    """
    keys = F.array(*[F.struct(F.lit(n).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("value"))
                     for n, mask in enumerate(block_masks(bits))])
    rows = prints.select("node", "fingerprint", F.inline(keys))
    block = ["table", "value", "low", "high"]
    rows = meet_in_blocks(rows, ["table", "value"], "fingerprint", BLOCK_ROWS)
    rows = rows.repartition(*block).sortWithinPartitions(*block)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None

        def links(part: pd.DataFrame, run: np.ndarray) -> pd.DataFrame:
            nodes = part["node"].to_numpy(np.int64)
            low = lowest_linked(run, part["fingerprint"].to_numpy(np.int64).view(np.uint64), nodes, bits)
            return pd.DataFrame({"a": nodes, "b": low})[nodes != low]

        for batch in batches:
            batch = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            keys = batch[block].to_numpy(np.int64)
            run = np.concatenate([[0], np.cumsum((keys[1:] != keys[:-1]).any(axis=1))])
            whole = np.searchsorted(run, run[-1])  # the last run may go on in the next batch
            waiting = batch.iloc[whole:]
            if whole:
                yield links(batch.iloc[:whole], run[:whole])
        if waiting is not None:
            yield links(waiting, np.zeros(len(waiting), np.int64))

    return rows.select("node", "fingerprint", *block).mapInPandas(link, "a long, b long")


def group_near_copies(docs: DataFrame, words_per_shingle: int = 4, bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``docs`` has ``doc_id`` and ``text``.  Documents link at ``bits`` or fewer
    differing bits; ``component_id`` is the smallest ``doc_id`` reachable.
    NULL and empty texts all have the fingerprint 0 and link like any others.
    Repeated rows are returned as often as they come.  A row without ``doc_id``
    joins the group of its own fingerprint only.
    """
    prints = saved(fingerprints(docs, words_per_shingle), "fingerprints")
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(nodes.where("node is not null"), bits))
    known = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(known, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, words_per_shingle: int = 4, bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id.

    Of equal rows one stays.  Different rows that share a ``doc_id`` are one document and
    stay together.
    """
    dropped = group_near_copies(docs, words_per_shingle, bits).where("doc_id <> component_id").select("doc_id")
    kept = docs.join(saved(dropped.distinct(), "dropped-copies"), "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.groupBy(F.col("doc_id").alias("id")).count().where("count > 1").select("id")
    repeated = saved(repeated, "repeated-ids")
    if repeated.isEmpty():
        return kept
    # Only rows that share an id are compared as a whole.
    same = F.col("doc_id").eqNullSafe(F.col("id"))
    return kept.join(repeated, same, "left_anti").unionAll(kept.join(repeated, same, "left_semi").distinct())
