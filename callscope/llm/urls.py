"""URL rules: a blocked Bloom filter in front of an exact join.

A listed entry is a canonical URL prefix, a host and a path.  It fits its
host and all subdomains, for every path that starts with its own.  Each URL
first asks for the suffixes of its host.  Those that are listed tell which path
lengths to try, and the host with the start of the path cut to each of them is the
second key.  Nearly all keys of a large crawl are unlisted.  The Bloom filter stops
them inside the task, and only possible hits reach the joins with the list, which
remove false positives.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.tables import saved

BITS_PER_KEY, PROBES = 16, 8
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MAX_BLOCKS = 2**22  # 32 MB: a longer list gives more false positives, never wrong results


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, CAPITALS, CAPITALS.lower())


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def bloom_masks(keys: np.ndarray) -> np.ndarray:
    """Eight bits of a 64-bit block for each key hash."""
    masks = np.zeros(len(keys), np.uint64)
    mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for probe in range(PROBES):
        masks |= np.uint64(1) << ((mixed >> np.uint64(6 * probe + 16)) & np.uint64(63))
    return masks


def build_filter(listed: DataFrame) -> np.ndarray:
    """Blocked Bloom filter of the ``key`` hashes, as an array of 64-bit blocks.

    Partitions build partial blocks and Spark joins them with a bitwise or, so
    only the filter, of bounded size, reaches the driver.
    """
    n = max(1, min(MAX_BLOCKS, -(-listed.count() * BITS_PER_KEY // 64)))

    def blocks(batches):
        for batch in batches:
            keys = batch["key"].to_numpy(np.int64)
            yield pd.DataFrame({"block": keys % n, "bits": bloom_masks(keys).view(np.int64)})

    merged = (listed.select("key").mapInPandas(blocks, "block long, bits long")
              .groupBy("block").agg(F.bit_or("bits").alias("bits")).toPandas())
    table = np.zeros(n, np.int64)
    table[merged["block"].to_numpy(np.int64)] = merged["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def entry_key(host: Column, path: Column) -> Column:
    return F.xxhash64(host, path)


def host_suffixes(host: Column) -> Column:
    """A host and all domains above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def possible_entries(sites: DataFrame, listed: DataFrame) -> DataFrame:
    """Every (``suffix``, ``prefix``) of the ``sites`` that the list may hold, by the filter.

    ``sites`` has ``host`` and ``start``, the beginning of the path.  Only path lengths
    that are listed for a suffix are tried with it.
    """
    hosts = listed.groupBy(F.col("host").alias("suffix")).agg(F.collect_set(F.length("path")).alias("lengths"))
    whole = entry_key(F.col("suffix"), F.lit(None).cast("string"))
    keys = listed.select(entry_key(F.col("host"), F.col("path")).alias("key")).unionAll(hosts.select(whole)).distinct()
    bloom = sites.sparkSession.sparkContext.broadcast(build_filter(keys))

    @F.pandas_udf("boolean")
    def possible(keys: pd.Series) -> pd.Series:
        table, keys = bloom.value, keys.to_numpy(np.int64)
        masks = bloom_masks(keys)
        return pd.Series(table[keys % len(table)] & masks == masks)

    known = sites.withColumn("suffix", F.explode(host_suffixes(F.col("host")))).where(possible(whole)).join(hosts, "suffix")
    tried = known.withColumn("length", F.explode("lengths")).where(F.length("start") >= F.col("length"))
    return (tried.select("host", "start", "suffix", F.expr("left(start, length)").alias("prefix"))
            .where(possible(entry_key(F.col("suffix"), F.col("prefix")))))


def judge_urls(pages: DataFrame, listed: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``pages`` has ``page_id`` and ``url``; ``listed`` has ``host``, ``path`` and
    ``verdict``.  The longest fitting entry decides; of equal lengths the one
    with the longer host.  Without one, ``rule`` is NULL and the verdict is
    ``default``.  A NULL url or one without ``://`` has an empty host and path.
    Hosts match in any case.  If equal entries differ in their verdict, ``block``
    wins.  With an empty list every page gets the default; repeated pages are returned
    as often as they come.
    """
    sure = F.max(F.struct(F.col("verdict") == "block", "verdict")).alias("v")
    listed = listed.groupBy(F.translate("host", CAPITALS, CAPITALS.lower()).alias("host"), "path").agg(sure).select(
        "host", "path", "v.verdict")
    listed = saved(listed, "listed-urls")
    longest = listed.agg(F.max(F.length("path"))).first()[0]
    pages = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    if longest is None:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    # Pages of one site and path start share their verdict, so each is judged once.
    start = F.substring("path", 1, longest)
    hits = possible_entries(pages.select("host", start.alias("start")).distinct(), listed)
    entry = listed.select(F.col("host").alias("suffix"), F.col("path").alias("prefix"), "verdict")
    fits = hits.join(entry, ["suffix", "prefix"]).groupBy("host", "start").agg(
        F.max(F.struct(F.length(F.concat("suffix", "prefix")).alias("n"), F.length("suffix").alias("m"),
                       F.concat("suffix", "prefix").alias("rule"), "verdict")).alias("best"))
    return (pages.withColumn("start", start).join(fits, ["host", "start"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
