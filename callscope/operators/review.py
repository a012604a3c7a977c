"""Analysed calls drawn for people to score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def review_sample(report: DataFrame, review: str, per_team: int = 20) -> DataFrame:
    """``equipe, id, weight``: up to ``per_team`` dated calls of every team in the report.

    Calls are drawn by a hash of ``review``, the name of this review, and their id.  So
    the draw of a team depends on its own calls only and can be repeated.  Weights are the
    calls that each drawn one stands for.  Calls without a team form one of their own;
    a call of two teams counts in both, and repeated report rows count once.
    """
    calls = report.where("data is not null").select("equipe", "id").distinct()
    sizes = calls.groupBy("equipe").agg(F.count("*").alias("calls")).withColumnRenamed("equipe", "team")
    by_hash = Window.partitionBy("equipe").orderBy(F.sha2(F.concat(F.lit(f"{review}/"), "id"), 256), "id")
    drawn = calls.withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= per_team)
    return drawn.join(sizes, F.col("equipe").eqNullSafe(F.col("team"))).select(
        "equipe", "id", (F.col("calls") / F.least("calls", F.lit(per_team))).alias("weight"))
