"""From raw documents to shards of training data.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, sf_dir)``, where
``sf_dir`` holds the tables as Parquet, and works on all documents that the step
before it kept.  ``run`` writes the result of each step to the shared folder and
reads it back, so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.llm import jobs, leaks, mixing, near_copies, quality, sharding
from callscope.llm.tables import saved


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = jobs.learn_quality(docs, jobs.table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(model, docs) >= jobs.GOOD_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark test."""
    return leaks.drop_leaks(docs, jobs.table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, at most twice, so that large ones weigh less."""
    return mixing.mix_sources(docs, mixing.Target(max_repeats=2.0)).select(*docs.columns)


def split_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard and gather each shard, shuffled, in as many parts as its size asks for."""
    placed = sharding.assign_shards(docs, ["doc_id"], jobs.SHARDS)
    parts = sharding.parts_per_shard(docs, len(jobs.SHARDS))
    return sharding.gather_shards(placed, len(jobs.SHARDS), parts)


STAGES = [
    ("quality", keep_good_text),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", split_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
