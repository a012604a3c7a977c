"""Data-quality checks over the sources and the stage outputs.

Each check aggregates before it joins, so the large tables are reduced on
the map side and only per-key counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope import schemas
from callscope.functions.dates import DateRange
from callscope.operators.ingest import calls_in_range
from callscope.operators.report import analyst_match, join_analyses_calls


def import_counts(queue_calls: DataFrame, validated: DataFrame, rng: DateRange) -> DataFrame:
    """Per call date: queue rows in range, joined, staged and rejected rows."""
    q = (calls_in_range(queue_calls, rng).groupBy(F.to_date("timestamp").alias("date"))
         .agg(F.count(F.lit(1)).alias("queue_rows")))
    v = validated.groupBy("date").agg(
        F.count(F.lit(1)).alias("joined_rows"),
        F.count_if(F.size("reasons") == 0).alias("staged_rows"),
        F.count_if(F.size("reasons") > 0).alias("rejected_rows"))
    out = q.join(v, "date", "left")
    return out.select("date", "queue_rows",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("joined_rows", "staged_rows", "rejected_rows")])


def rejection_reasons(rejected: DataFrame) -> DataFrame:
    return (rejected.select(F.explode("reasons").alias("reason"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows")))


def orphan_segments(segments: DataFrame, queue_calls: DataFrame) -> DataFrame:
    """Transcribed calls with no queue record, and their utterance count."""
    per_call = segments.groupBy("uniqueid").agg(F.count(F.lit(1)).alias("n_segments"))
    queued = queue_calls.select(F.col("callid").alias("uniqueid")).distinct()
    return per_call.join(queued, "uniqueid", "left_anti")


def calls_without_transcript(segments: DataFrame, queue_calls: DataFrame,
                             rng: DateRange) -> DataFrame:
    """Queue calls in range with no utterance, with their distinct statuses."""
    per_call = calls_in_range(queue_calls, rng).groupBy("callid").agg(
        F.array_sort(F.collect_set("status")).alias("statuses"))
    spoken = segments.select(F.col("uniqueid").alias("callid")).distinct()
    return per_call.join(spoken, "callid", "left_anti")


def duplicate_callids(queue_calls: DataFrame) -> DataFrame:
    """Call ids with several queue records: rows, distinct rows and distinct call groups."""
    cols = [f.name for f in schemas.QUEUE_CALLS]
    keyed = queue_calls.withColumn("date", F.to_date("timestamp"))
    grouped = keyed.groupBy("callid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*cols)).alias("n_distinct"),
        F.count_distinct(F.struct(*schemas.CALL_KEYS)).alias("n_groups"))
    return grouped.where(F.col("n_rows") >= 2)


def repeated_segments(segments: DataFrame) -> DataFrame:
    """Utterance ids extracted more than once: rows and distinct rows.

    Repeated ids are found from the id column alone; only their rows are then
    compared in full.
    """
    cols = [f.name for f in schemas.SEGMENTS]
    ids = (segments.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
           .where(F.col("n") >= 2).select("id"))
    repeated = segments.join(ids, "id", "left_semi")
    distinct_rows = repeated.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return distinct_rows.groupBy("id").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))


def not_sent_calls(calls: DataFrame, excluded=("ABANDON",)) -> DataFrame:
    return calls.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("callid").alias("n_calls")).select(
        "status", (~F.col("status").isin(*excluded)).alias("sent"), "n_rows", "n_calls")


def duplicate_analyses(call_analyses: DataFrame) -> DataFrame:
    grouped = call_analyses.groupBy("callid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*schemas.ANSWER_COLUMNS)).alias("n_distinct"))
    return grouped.where(F.col("n_rows") >= 2)


def orphan_analyses(call_analyses: DataFrame, calls: DataFrame) -> DataFrame:
    return (call_analyses.select("id", "callid")
            .join(calls.select("callid").distinct(), "callid", "left_anti")
            .select("id", "callid"))


def unmatched_agents(analyses: DataFrame, calls: DataFrame, analysts: DataFrame) -> DataFrame:
    """Agent dial strings of report rows that match no analyst, with the row count."""
    rows = analyst_match(join_analyses_calls(analyses, calls), analysts)
    return (rows.where(F.col("analyst_id").isNull())
            .groupBy("agente").agg(F.count(F.lit(1)).alias("n_rows")))


def report_row_counts(report: DataFrame) -> DataFrame:
    """One row: report rows, and those lacking a call, an analyst or a team."""
    return report.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("data").isNull()).alias("no_call"),
        F.count_if(F.col("analista").isNull()).alias("no_analyst"),
        F.count_if(F.col("equipe").isNull()).alias("no_team"))
