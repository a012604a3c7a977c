"""The corpus operators applied to the standard tables.

Every job takes ``(spark, folder)``, where ``folder`` holds the tables as
Parquet, and returns the result over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import (boilerplate, languages, leaks, licences, manifest, mixing, near_copies, quality,
                           resampling, secrets, sharding, urls, vectors)

GOOD_FROM = 0.3  # score from which a document counts as good
SHARDS = tuple(f"shard-{n:03}" for n in range(64))

# Host, path and verdict of the site rules, from general to special.
SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int) -> Column:
    """Fold of a document by its id, for holding out rows from learning."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffled draws of documents, no source used more than twice."""
    docs = table(spark, folder, "documents")
    return mixing.mix_sources(docs, mixing.Target(max_repeats=2.0)).drop("text", "lang", "n_chars")


def detect_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The languages of every document; a quarter of them is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    names, model = languages.learn_languages(docs.where(fold(4) != 2))
    found = languages.detect_languages(docs.select("doc_id", (fold(4) == 2).alias("held_out"), "text"), names, model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "shares")


def remove_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more sources share."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return boilerplate.remove_shared_lines(docs)


def learn_quality(docs: DataFrame, labels: DataFrame) -> quality.Network | None:
    """Quality model from the labels of four fifths of the documents."""
    return quality.learn_quality(docs, labels.where(fold(5) != 0))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = learn_quality(docs, table(spark, folder, "labels"))
    scored = docs.select("doc_id", (fold(5) == 0).alias("held_out"), quality.quality_score(model, docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark tests that every document holds, with the share of the test covered."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = leaks.find_leaks(docs, table(spark, folder, "benchmark"))
    return found.select("doc_id", (F.size("leaks") > 0).alias("leaked"), "leaks", "short_leaks")


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "source")
    return sharding.assign_shards(docs, ["doc_id"], SHARDS)


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_copies.group_near_copies(table(spark, folder, "documents").select("doc_id", "text"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document."""
    return secrets.find_secrets(table(spark, folder, "documents"))


def link_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The near copies of every embedding vector with the same label."""
    return vectors.link_vectors(table(spark, folder, "embeddings"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the site rules."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return urls.judge_urls(table(spark, folder, "pages"), rules)


def find_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return licences.find_licences(table(spark, folder, "documents"))


def resample(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts."""
    return resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def verify_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, checked against texts of which every other one lost its line ends.

    A document is verified when its digest and its proof still lead to the root.
    """
    docs = table(spark, folder, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 2 == 0
    stripped = manifest.row_digest(*fields, F.replace("text", F.lit("\n"), F.lit("")))
    leaf = manifest.row_digest(*fields, F.col("text"))
    leaves = docs.select("doc_id", "source", leaf.alias("leaf"), F.when(tampered, stripped).alias("found"))
    proven = manifest.build_manifest(leaves)
    folded = manifest.fold_proof(F.coalesce("found", "leaf"), F.col("proof"))
    return (proven.select("doc_id", "leaf", "subroot", "root",
                          F.sha2(manifest.proof_siblings(F.col("proof")), 256).alias("proof_sha256"),
                          folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
