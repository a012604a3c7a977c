"""Problem descriptions compared by their words.

* :func:`suggest_solutions`: for each call still open, the solutions of the most
  similar resolved calls;
* :func:`recurring_problems`: groups of descriptions that say nearly the same.

The likeness of two descriptions is the number of different words they share
divided by the number of words in either.  Nearly equal descriptions are found through
shared words, the rarest first: two descriptions that are alike enough cannot differ in
all of their first few rare words, so the frequent words need no join.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.text import strip_ws, words_of
from callscope.operators.components import connected_components
from callscope.operators.ordering import with_positions
from callscope.session import stored

OPEN_CALLS, SOLVED_CALLS = 8_192, 65_536  # calls compared by one task
KEY_SETS = 50  # sets compared pair by pair because they share a key


def different_words(text: Column) -> Column:
    return F.array_distinct(words_of(text))


def _rarest_first(rows: DataFrame, key: str, most_rows: float | None = None) -> DataFrame:
    """``key`` and its ``words``, as numbers that rise with the frequency of the word.

    Words in more than ``most_rows`` rows are dropped.
    """
    single = rows.select(key, F.explode("words").alias("word"))
    known = single.groupBy("word").agg(F.count("*").alias("n"))
    if most_rows is not None:
        known = known.where(F.col("n") <= most_rows)
    numbered = with_positions(known, [F.col("n"), F.col("word")], "number")
    return single.join(numbered, "word").groupBy(key).agg(F.array_sort(F.collect_list("number")).alias("words"))


def _likeness(a: str, b: str) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def _most_similar(open_calls: pd.DataFrame, solved: pd.DataFrame, most: int) -> pd.DataFrame:
    """The ``most`` rows of ``solved`` that are most like each open call; ties go to the smaller id."""
    found = []
    if len(open_calls) and len(solved):
        solved = solved.sort_values("solved_callid")
        ids, sizes = solved["solved_callid"].to_numpy(), solved["words"].map(len).to_numpy()
        held = np.concatenate(solved["words"].to_list())
        order = np.argsort(held, kind="stable")
        holders = np.repeat(np.arange(len(solved)), sizes)[order]
        words, starts = np.unique(held[order], return_index=True)
        with_word = dict(zip(words.tolist(), np.split(holders, starts[1:])))
        for callid, own in zip(open_calls["callid"], open_calls["words"]):
            rows = [with_word[w] for w in own.tolist() if w in with_word]
            if not rows:
                continue
            shared = np.bincount(np.concatenate(rows))
            rows = np.flatnonzero(shared)
            likeness = shared[rows] / (len(own) + sizes[rows] - shared[rows])
            if len(rows) > most:
                near = likeness >= np.partition(likeness, -most)[-most]
                rows, likeness = rows[near], likeness[near]
            best = np.argsort(-likeness, kind="stable")[:most]
            found += zip([callid] * len(best), ids[rows[best]], likeness[best])
    return pd.DataFrame(found, columns=["callid", "solved_callid", "likeness"])


def suggest_solutions(call_analyses: DataFrame, most: int = 3, common_share: float = 0.1) -> DataFrame:
    """``callid, rank, solved_callid, likeness, solution``: up to ``most`` suggestions per open call.

    A call counts through its stored row with the smallest id.  Words in more
    than ``common_share`` of these rows are ignored.  Equal likeness goes to the
    smaller ``solved_callid``.

    Open and solved calls are dealt into parts, and each task compares one part of
    either.  Only the best of a task leave it, so pairs of calls are never stored.
    """
    rows = call_analyses.groupBy("callid").agg(
        F.min_by(F.struct("descricao_problema", "descricao_solucao", "problema_resolvido"), "id").alias("r"))
    rows = rows.select("callid", different_words(F.col("r.descricao_problema")).alias("words"),
                       F.col("r.descricao_solucao").alias("solution"),
                       F.coalesce(F.lower(strip_ws(F.col("r.problema_resolvido"))) == "sim", F.lit(False)).alias("ok"))
    words = _rarest_first(rows, "callid", rows.count() * common_share)
    rows = stored(rows.drop("words").join(words, "callid"), "solutions")
    open_calls = rows.where(~F.col("ok")).select("callid", "words")
    solved = rows.where(F.col("ok") & (strip_ws(F.col("solution")) != "")).select(
        F.col("callid").alias("solved_callid"), "words", "solution")

    open_parts, solved_parts = (max(1, math.ceil(calls.count() / size))
                                for calls, size in ((open_calls, OPEN_CALLS), (solved, SOLVED_CALLS)))

    def dealt(calls: DataFrame, callid: str, own: str, parts: int, other: str, other_parts: int) -> DataFrame:
        """Each call in its own part, once for every part of the other side."""
        return calls.select(callid, "words", F.pmod(F.xxhash64(callid), F.lit(parts)).cast("int").alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))).alias(other)).repartition(
            open_parts * solved_parts, "open_part", "solved_part")

    parts = ("open_part", "solved_part")
    near = (dealt(open_calls, "callid", "open_part", open_parts, "solved_part", solved_parts).groupBy(*parts)
            .cogroup(dealt(solved, "solved_callid", "solved_part", solved_parts, "open_part", open_parts).groupBy(*parts))
            .applyInPandas(lambda a, b: _most_similar(a, b, most), "callid string, solved_callid string, likeness double"))
    best = Window.partitionBy("callid").orderBy(F.desc("likeness"), "solved_callid")
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .join(solved.select("solved_callid", "solution"), "solved_callid")
            .select("callid", "rank", "solved_callid", "likeness", "solution"))


def _shared_keys(sets: DataFrame, least: float, min_words: int) -> DataFrame:
    """``sets`` with the ``key``s that bring all pairs of likeness ``least`` or more together.

    A key holds the first words that two sets may share, the rarest first, and ``at``
    is the place of its last word.  It begins with one word.  Where more than
    ``KEY_SETS`` sets have a key, it takes in one more word, as long as all sets so
    similar have that many words in common.
    """
    def places(taken: int) -> Column:
        """In how many of its first words a set has the first ``taken`` words that it shares with any similar set."""
        # The small margin keeps a product such as 0.7 * 10 from being rounded up.
        return F.least(F.col("n"), F.col("n") - F.ceil(F.col("n") * least - 1e-9) + taken).cast("int")

    keys = sets.select("node", "words", "n", F.posexplode(F.slice("words", F.lit(1), places(1))).alias("at", "word"))
    keys = keys.select("node", "words", "n", "at", F.array("word").alias("key"))
    found = []
    for taken in range(2, math.ceil(min_words * least - 1e-9) + 1):
        frequent = stored(keys.groupBy("key").agg(F.count("*").alias("sets")).where(F.col("sets") > KEY_SETS).select("key"),
                          "frequent-keys")
        found.append(keys.join(frequent, "key", "left_anti").select(*keys.columns))
        longer = keys.join(frequent, "key", "left_semi").select(
            "node", "words", "n", "key", F.col("at").alias("before"),
            F.posexplode(F.slice("words", F.col("at") + 2, places(taken) - F.col("at") - 1)).alias("step", "word"))
        keys = longer.select("node", "words", "n", (F.col("before") + F.col("step") + 1).alias("at"),
                             F.concat("key", F.array("word")).alias("key"))
    return reduce(DataFrame.unionAll, found, keys)


def recurring_problems(reports: DataFrame, least: float = 0.7, min_words: int = 5) -> DataFrame:
    """``report_id, problem_id, n_reports`` of every report with at least ``min_words`` different words.

    ``reports`` has unique ``report_id`` strings and ``text``.  Reports of likeness
    ``least`` or more belong to one problem, also through others in between.
    ``problem_id`` is the smallest report id of the problem.  Reports with the
    same words are compared once.
    """
    rows = reports.select("report_id", F.array_sort(different_words(F.col("text"))).alias("same"))
    rows = rows.where(F.size("same") >= min_words)
    distinct = rows.groupBy("same").agg(F.min("report_id").alias("node"))
    sets = stored(_rarest_first(distinct.withColumnRenamed("same", "words"), "node"), "word-sets")
    keys = _shared_keys(sets.withColumn("n", F.size("words")), least, min_words)
    other = keys.select(*[F.col(c).alias(f"{c}_2") for c in ("node", "words", "n", "at")], "key")
    # Of two sets the shorter has at least this share of the other's words, and the
    # key's words and those behind it must suffice for the likeness.
    most = F.size("key") - 1 + F.least(F.col("n") - F.col("at"), F.col("n_2") - F.col("at_2"))
    possible = ((F.col("n") <= F.col("n_2")) & (F.col("node") != F.col("node_2"))
                & (F.col("n") >= F.col("n_2") * least - 1e-9)
                & (most * (1 + least) >= (F.col("n") + F.col("n_2")) * least - 1e-9))
    # The first words that a pair shares meet this test, and other keys need not.
    links = (keys.join(other, "key").where(possible & (_likeness("words", "words_2") >= least))
             .select(F.col("node").alias("a"), F.col("node_2").alias("b")))
    groups = connected_components(links)
    named = (rows.join(distinct, "same").join(groups, "node", "left")
             .select("report_id", F.coalesce("component", "node").alias("problem_id")))
    sizes = named.groupBy("problem_id").agg(F.count("*").alias("n_reports"))
    return named.join(sizes, "problem_id").select("report_id", "problem_id", "n_reports")
