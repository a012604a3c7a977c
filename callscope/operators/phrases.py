"""Phrases that agents or customers use in many calls.

Most pairs of words are rare, so pairs are first counted in groups, formed by a hash
(the method of Park, Chen and Yu).  A pair can only be frequent if its group is said often
enough, and only pairs of such groups are counted one by one.

Phrases then grow word by word.  A phrase can only be frequent if the phrase without its
last word and the one without its first word are, so each round looks at the places
where two frequent phrases of the round before follow each other.  As every frequent
phrase takes up a share of all calls, the number of phrases and groups depends on how much
is said in a call and not on how many calls there are.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.text import AGENT_CODES, CUSTOMER_CODES, words_of
from callscope.session import stored

# Groups of pairs for each frequent pair that could exist: at most one group in so many is said often enough.
SPREAD = 16


def frequent_phrases(segments: DataFrame, min_calls: int = 5, min_share: float = 0.01) -> DataFrame:
    """``side, phrase, n_calls`` of every phrase of two or more words that is frequent on its side.

    ``n_calls`` counts the calls in which the side says the phrase within one
    utterance.  It must reach ``min_calls`` and the share ``min_share`` of the calls
    in which the side says anything.  A phrase is left out if a longer one with the
    same count contains it.  Phrases may have any length.
    """
    side = F.when(F.col("speaker").isin(*AGENT_CODES), "agent").when(F.col("speaker").isin(*CUSTOMER_CODES), "customer")
    # Finding the words costs more than reading them, and every step below needs them.
    spoken = stored(segments.select(side.alias("side"), "uniqueid", words_of(F.col("text")).alias("words"))
                    .where(F.col("side").isNotNull()), "spoken-words").where(F.size("words") > 0)
    calls = spoken.groupBy("side").agg(F.count_distinct("uniqueid"), F.sum(F.size("words"))).collect()
    least = {s: max(min_calls, math.ceil(n * min_share - 1e-9)) for s, n, _ in calls}
    enough = reduce(lambda c, s: c.when(F.col("side") == s, least[s]), least, F.when(F.lit(False), 0))
    n_groups = 1 + max((SPREAD * n_words // max(least[s], 1) for s, _, n_words in calls), default=0)

    # An utterance is known by its call and a hash of its words, so repeated rows fall together.
    after = F.slice("words", 2, F.size("words"))
    pairs = spoken.withColumn("after", after).select(
        "side", "uniqueid", F.xxhash64("words").alias("utterance"),
        F.posexplode(F.arrays_zip("words", "after")).alias("place", "pair")).where(F.col("pair.after").isNotNull())
    pairs = pairs.withColumn("group", F.pmod(F.xxhash64("pair.words", "pair.after"), F.lit(n_groups)))
    groups = stored(pairs.groupBy("side", "group").agg(F.count("*").alias("n")).where(F.col("n") >= enough), "pair-groups")
    places = stored(pairs.join(groups, ["side", "group"], "left_semi").select(
        "side", "uniqueid", "utterance", "place", F.col("pair.after").alias("last"),
        F.concat_ws(" ", "pair.words", "pair.after").alias("phrase")).distinct(), "phrase-places")
    next_place = Window.partitionBy("side", "uniqueid", "utterance").orderBy("place")
    found = []
    while True:
        counts = places.groupBy("side", "phrase").agg(F.count_distinct("uniqueid").alias("n_calls"))
        known = stored(counts.where(F.col("n_calls") >= enough), "phrases")
        found.append(known)
        if known.isEmpty():
            break
        # The next phrase begins one word later and adds its last word.
        follows = F.lead(F.struct("place", "last")).over(next_place)
        places = stored(places.join(known, ["side", "phrase"], "left_semi")
                        .withColumn("next", follows).where(F.col("next.place") == F.col("place") + 1)
                        .select("side", "uniqueid", "utterance", "place", F.col("next.last").alias("last"),
                                F.concat_ws(" ", "phrase", "next.last").alias("phrase")), "phrase-places")

    all_found = reduce(DataFrame.unionAll, found)
    # If a longer phrase has the same count, so has one with a single word more.
    parts = all_found.select("side", "n_calls", F.explode(F.array(
        F.regexp_replace("phrase", " [^ ]+$", ""), F.regexp_replace("phrase", "^[^ ]+ ", ""))).alias("phrase"))
    return all_found.join(parts, ["side", "phrase", "n_calls"], "left_anti").select("side", "phrase", "n_calls")
