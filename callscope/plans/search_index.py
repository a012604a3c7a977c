"""Full-text search over calls through a stored word index.

The index holds how often each call says each word.  Searches read only the
buckets of their words, never the transcripts.  Every addition writes its own
part of the index, and a call's counts are added up over all parts, so late
utterances of a known call need no rebuild.

Calls are ranked by BM25: rare words weigh more, repeats of a word weigh less and
less, and long calls must say a word more often than short ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.text import words_of
from callscope.sources.warehouse import Warehouse

BUCKETS = 16
SATURATION = 1.2  # how fast repeats of a word lose weight
LENGTH_WEIGHT = 0.75  # how much a call's length counts


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def add_utterances(wh: Warehouse, segments: DataFrame, load: int) -> None:
    """Index the rows of ``segments`` as addition number ``load``.

    Equal rows count once, also when an earlier addition held them.  Only their
    hashes are read for that.  Repeating an addition after a stop replaces what the
    first attempt wrote; a new addition needs a new number.
    """
    wh.ensure_tables(("index_words", "index_utterances"))
    # A hash skips NULLs, so it also takes in where they are.
    row_hash = F.xxhash64(*segments.columns, *[F.isnull(c) for c in segments.columns])
    row = segments.select("uniqueid", row_hash.alias("row_hash"), F.col("text").alias("w"))
    known = wh.table("index_utterances").where(F.col("load") != load).select("uniqueid", "row_hash")

    def new(rows: DataFrame) -> DataFrame:
        """The new utterances among ``rows``, with the columns given, so that sizes are found without moving the words."""
        return rows.dropDuplicates(["uniqueid", "row_hash"]).join(known, ["uniqueid", "row_hash"], "left_anti")

    number = F.lit(load).alias("load")
    # Texts are much smaller than lists of their words, so they are moved and then cut into words.  The number of
    # tasks is fixed, as parts merged by the size of the texts would hold too many words.
    tasks = int(wh.spark.conf.get("spark.sql.shuffle.partitions"))
    said = new(row.repartition(tasks, "uniqueid", "row_hash"))
    words = said.select("uniqueid", F.explode(words_of(F.col("w"))).alias("word")).groupBy("word", "uniqueid").agg(
        F.count("*").alias("times"))
    wh.write_days("index_words", words.select("*", number, _bucket(F.col("word")).alias("bucket")),
                  sort_within=("word", "uniqueid"))
    sizes = new(row.withColumn("words", F.size(words_of(F.col("w")))).where(F.col("words") > 0).drop("w"))
    wh.write_days("index_utterances", sizes.withColumn("load", number))


def search(wh: Warehouse, searches: Sequence[str], most: int = 10) -> DataFrame:
    """``search, rank, uniqueid, score`` of the ``most`` best calls for each search.

    A call is found when it says at least one of the words.  Equal scores, rounded
    to 6 decimals, go to the smaller ``uniqueid``.
    """
    spark = wh.spark
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string").select(
        "search", F.explode(F.array_distinct(words_of(F.col("search")))).alias("word"))
    wanted = asked.select("word", _bucket(F.col("word")).alias("bucket")).distinct().collect()
    said = wh.table("index_words").where(
        F.col("bucket").isin([r["bucket"] for r in wanted]) & F.col("word").isin([r["word"] for r in wanted]))
    said = said.groupBy("word", "uniqueid").agg(F.sum("times").alias("f"))
    sizes = wh.table("index_utterances").groupBy("uniqueid").agg(F.sum("words").alias("length"))
    calls, mean = sizes.agg(F.count("*"), F.avg("length")).first()
    rarity = said.groupBy("word").agg(F.log(1 + (calls - F.count("*") + 0.5) / (F.count("*") + 0.5)).alias("rarity"))
    relative = F.col("length") / F.lit(mean or 1.0)
    part = F.col("rarity") * (SATURATION + 1) * F.col("f") / (
        F.col("f") + SATURATION * (1 - LENGTH_WEIGHT) + SATURATION * LENGTH_WEIGHT * relative)
    scores = (said.join(rarity, "word").join(sizes, "uniqueid").join(F.broadcast(asked), "word")
              .groupBy("search", "uniqueid").agg(F.round(F.sum(part), 6).alias("score")))
    best = Window.partitionBy("search").orderBy(F.desc("score"), "uniqueid")
    return (scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .select("search", "rank", "uniqueid", "score"))


def merge_additions(wh: Warehouse, into: Warehouse) -> None:
    """Copy the index to the warehouse ``into`` as one addition, number 0.

    Many small additions slow searches down.  Searches can go on with the old
    warehouse until the copy is complete.
    """
    into.ensure_tables(("index_words", "index_utterances"))
    words = wh.table("index_words").groupBy("word", "uniqueid", "bucket").agg(F.sum("times").alias("times"))
    into.write_days("index_words", words.withColumn("load", F.lit(0)), sort_within=("word", "uniqueid"))
    into.write_days("index_utterances", wh.table("index_utterances").withColumn("load", F.lit(0)))
