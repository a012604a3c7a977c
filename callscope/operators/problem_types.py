"""Problem types suggested from descriptions, by naive Bayes.

The model is nothing but counts: how many calls each type has and how many of them
use a word.  A call's own row is taken out of the counts before it is judged, so
the suggestion for a typed call shows whether the others would have typed it alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.text import strip_ws, words_of

TYPES = ("Cadastro", "Configuração", "Erro de Sistema", "Processo")
TOLERANCE = 1e-9  # scores this close are equal


def predict_problem_type(call_analyses: DataFrame, types: Sequence[str] = TYPES) -> DataFrame:
    """``callid, stored, suggested``: the stored type of each call and the one its description suggests.

    A call counts through its stored row with the smallest id.  A missing
    description has no words, which leaves the commonest type of the other calls.
    Equal scores go to the first type in binary order.
    """
    types = sorted(types, key=str.encode)
    row = F.min_by(F.struct("tipo_problema", "descricao_problema"), "id")
    rows = call_analyses.groupBy("callid").agg(row.alias("r")).select(
        "callid", F.col("r.tipo_problema").alias("stored"),
        F.array_distinct(words_of(F.coalesce("r.descricao_problema", F.lit("")))).alias("words"))
    name = F.lower(strip_ws(F.col("stored")))
    known = reduce(lambda c, k: c.when(name == types[k].lower(), k), range(1, len(types)), F.when(name == types[0].lower(), 0))
    rows = rows.withColumn("type", known).withColumn("size", F.size("words"))

    typed = rows.where(F.col("type").isNotNull())
    of_type = [F.col("type") == k for k in range(len(types))]
    totals = typed.agg(*[F.count_if(t) for t in of_type],
                       *[F.coalesce(F.sum(F.when(t, F.col("size"))), F.lit(0)) for t in of_type]).first()
    n_rows, n_words = totals[:len(types)], totals[len(types):]
    words = typed.select("type", F.explode("words").alias("word")).groupBy("word").agg(
        *[F.count_if(t).alias(f"c{k}") for k, t in enumerate(of_type)])
    different = words.count()

    # A row's own share of the counts; NULL types have none.
    own = [F.coalesce(t.cast("int"), F.lit(0)) for t in of_type]
    said = rows.select("callid", "type", "size", F.explode("words").alias("word")).join(words, "word")
    logs = said.groupBy("callid").agg(*[
        F.sum(F.log((F.col(f"c{k}") - own[k] + 1) / (n_words[k] - own[k] * F.col("size") + different))).alias(f"s{k}")
        for k in range(len(types))])
    others = sum(n_rows) - F.col("type").isNotNull().cast("int")
    scores = [F.log((n_rows[k] - own[k] + 1) / (others + len(types))) + F.coalesce(f"s{k}", F.lit(0.0))
              for k in range(len(types))]
    scored = rows.join(logs, "callid", "left").select("callid", "stored", F.array(*scores).alias("scores"))
    first = F.array_position(F.transform("scores", lambda s: s >= F.array_max("scores") - TOLERANCE), True)
    return scored.select("callid", "stored", F.element_at(F.array(*map(F.lit, types)), first.cast("int")).alias("suggested"))
