"""Mixing, sharding, URL rules and the whole pipeline."""

import math
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from callscope.llm import jobs, mixing, sharding, urls


def sources(spark):
    """Made-up documents of 10 words: 900 of one source, 90, 10 and 20 without a source."""
    rows = [(n, "ten words " * 5, "big" if n < 900 else "mid" if n < 990 else "low" if n < 1000 else None)
            for n in range(1020)]
    rows += [(5000, None, "big"), (5001, "", "mid"), (5002, " ", "no words")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("_s", F.lit(1))


def drawn(df):
    words = Counter()
    for r in df.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect():
        words[r["source"]] = r["n"]
    return words


def test_every_document_is_used_and_none_too_often(spark):
    docs = sources(spark)
    mixed = mixing.mix_sources(docs, mixing.Target(max_repeats=3.0), block_words=100)
    assert mixed.columns == [*docs.columns, "draw_pass", "draw_block", "draw_order"]
    times = Counter(r["doc_id"] for r in mixed.collect())
    assert set(times) == {r["doc_id"] for r in docs.collect()}
    assert max(times.values()) == 3
    words = drawn(mixed)
    assert words["big"] == 9000 and 290 <= words["low"] <= 300
    assert words["mid"] / 900 == pytest.approx((9000 / 900) ** (math.log(3) / math.log(90)), abs=0.03)


def test_entropy_and_budget_are_met(spark):
    docs = sources(spark).where("source is not null and length(text) > 1")
    for entropy in (0.6, 1.0):
        words = drawn(mixing.mix_sources(docs, mixing.Target(entropy=entropy, budget=5000), block_words=100))
        total = sum(words.values())
        assert total == pytest.approx(5000, abs=40)
        assert -sum(n / total * math.log(n / total) for n in words.values()) == pytest.approx(entropy, abs=0.02)


def test_targets_that_cannot_be_met(spark):
    docs = sources(spark)
    for target in (mixing.Target(max_repeats=2.0, budget=10**6), mixing.Target(entropy=0.01), mixing.Target(entropy=5.0)):
        with pytest.raises(ValueError, match="cannot be met"):
            mixing.mix_sources(docs, target)


def test_mixing_is_repeatable_and_takes_empty_tables(spark):
    docs = sources(spark)
    a, b = ([tuple(r) for r in mixing.mix_sources(d).orderBy("doc_id", "draw_pass").collect()]
            for d in (docs, docs.repartition(7)))
    assert a == b
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_slots_are_even_and_stable():
    names = [f"s{n}" for n in range(20)]
    full = sharding.fill_slots(names, 2003)
    counts = Counter(full)
    assert max(counts.values()) - min(counts.values()) <= 1
    fewer = sharding.fill_slots(names[:-1], 2003)
    moved = sum(a != b for a, b in zip(full, fewer) if a != 19)
    assert moved < 0.15 * 2003
    with pytest.raises(ValueError):
        sharding.fill_slots(names, 2000)
    with pytest.raises(ValueError):
        sharding.fill_slots(["a", "a"], 7)


def test_equal_keys_share_a_shard(spark):
    rows = [(n % 500, "a") for n in range(1000)] + [(None, "b")] * 3
    df = spark.createDataFrame(rows, "doc_id long, Slot string").withColumn("_slot", F.lit(5))
    placed = sharding.assign_shards(df, ["doc_id"], ["x", "y", "z"])
    assert placed.columns == ["doc_id", "_slot", "slot", "shard"]
    owners = defaultdict(set)
    for r in placed.collect():
        owners[r["doc_id"]].add(r["shard"])
    assert len(owners) == 501 and all(len(v) == 1 for v in owners.values())
    assert set.union(*owners.values()) == {0, 1, 2}
    gathered = sharding.gather_shards(placed, 3).select("shard", F.spark_partition_id().alias("p")).distinct()
    assert sorted(tuple(r) for r in gathered.collect()) == [(0, 0), (1, 1), (2, 2)]
    assert sharding.assign_shards(df.limit(0), ["doc_id"], ["x"]).count() == 0


def test_repeats_of_a_document_are_parted_within_a_shard(spark):
    rows = spark.range(0, 2000, 1, 4).select(F.floor(F.col("id") / 2).alias("doc_id"))
    placed = sharding.assign_shards(rows, ["doc_id"], ["x", "y"])
    first, again = ([(r["shard"], r["doc_id"]) for r in sharding.gather_shards(placed, 2).collect()] for _ in range(2))
    assert first == again and Counter(d for _, d in first) == {n: 2 for n in range(1000)}
    assert sum(a == b for a, b in zip(first, first[1:])) < 10


def test_large_shards_are_written_in_parts(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("ten bytes.").alias("text"))
    assert sharding.parts_per_shard(docs, 2) == sharding.parts_per_shard(docs.limit(0), 2) == 1
    parts = sharding.parts_per_shard(docs, 2, part_bytes=5000)
    assert parts == 3
    gathered = sharding.gather_shards(sharding.assign_shards(docs, ["doc_id"], ["x", "y"]), 2, parts)
    rows = gathered.groupBy(F.spark_partition_id().alias("p"), "shard").count().collect()
    assert sorted((r["p"], r["shard"]) for r in rows) == [(p, p // 3) for p in range(6)]
    assert sum(r["count"] for r in rows) == 3000 and max(r["count"] for r in rows) < 700


def plain_verdict(url, rules, default="allow"):
    if url is None or "://" not in url:
        return "", "", None, default
    parts = urlsplit(url.replace("://", "://", 1))
    host, path = parts.netloc.lower(), parts.path
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, default)))


def test_urls_equal_trying_every_rule(spark, data_dir):
    pages = [r[0] for r in spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").select("url").collect()]
    pages += [None, "", "no scheme.com/", "http://example.com", "HTTP://WWW.Example.COM/en/", "https://com/",
              "https://xexample.com/en/1", "https://a.b.net/es/?q=/fr/", "https://net/fr", "http://a.com?x=1", "http://"]
    pages = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string").withColumn("host", F.lit("old"))
    rules = spark.createDataFrame(jobs.SITE_RULES, "host string, path string, verdict string")
    got = {r["page_id"]: tuple(r)[1:] for r in urls.judge_urls(pages, rules).collect()}
    assert got == {r["page_id"]: plain_verdict(r["url"], jobs.SITE_RULES) for r in pages.collect()}
    assert len({v[2] for v in got.values()}) == 6
    nothing = urls.judge_urls(pages, rules.limit(0), default="block").select("verdict").distinct().collect()
    assert [r[0] for r in nothing] == ["block"]


def test_listed_hosts_in_capitals_and_entries_listed_twice(spark):
    pages = spark.createDataFrame([(1, "http://a.Example.com/x/1"), (1, "http://a.Example.com/x/1"), (2, "http://b.org/")],
                                  "page_id long, url string")
    rules = [("EXAMPLE.com", "/x", "allow"), ("example.com", "/x", "block"), ("Example.com", "/x", "allow"), ("b.org", "", "block")]
    got = urls.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert sorted((r["page_id"], r["rule"], r["verdict"]) for r in got) == [(1, "example.com/x", "block")] * 2 + [(2, "b.org", "block")]
    assert urls.judge_urls(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0


def test_only_listed_lengths_of_a_host_are_tried(spark):
    """A list of 300 path lengths on one host costs pages of other hosts nothing."""
    rules = [("long.org", "/" + "x" * n) for n in range(300)] + [("a.com", "/yes")]
    listed = spark.createDataFrame([(*r, "block") for r in rules], "host string, path string, verdict string")
    sites = spark.createDataFrame([(f"s{n}.a.com", "/" + "x" * 299) for n in range(50)], "host string, start string")
    assert urls.possible_entries(sites, listed).count() <= 50
    assert urls.possible_entries(sites.limit(1).withColumn("host", F.lit("long.org")), listed).count() == 300


def test_the_filter_passes_all_listed_keys_and_few_others(spark):
    listed = spark.range(20_000).select(F.xxhash64("id").alias("key"))
    table = urls.build_filter(listed)
    for first, low, high in ((0, 1.0, 1.0), (20_000, 0.0, 0.05)):
        keys = spark.range(first, first + 20_000).select(F.xxhash64("id").alias("k")).toPandas()["k"].to_numpy()
        masks = urls.bloom_masks(keys)
        assert low <= (table[keys % len(table)] & masks == masks).mean() <= high


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    done = corpus_pipeline.run(spark, folder)
    assert done.columns == [*docs.columns, "slot", "shard"]
    kept = {r["doc_id"] for r in done.collect()}
    leaked = {r["doc_id"] for r in jobs.find_leaks(spark, folder).where("leaked").collect()}
    bad = {r["doc_id"] for r in jobs.score_quality(spark, folder).where("predicted = 0").collect()}
    copies = {r["doc_id"] for r in jobs.group_near_copies(spark, folder).where("doc_id <> component_id").collect()}
    clean = {r["doc_id"] for r in docs.collect()} - leaked - bad - copies
    assert not kept & (leaked | bad) and clean <= kept
