"""Summaries the help desk reads the analyses for.

* :func:`report_by_team`: report rows per team and problem type, with how
  many were marked resolved, the figures a supervisor takes from the export;
* :func:`reply_latency`: per analysed call, how long after the call entered
  the queue its first usable model reply came, and on which attempt;
* :func:`analysis_backlog`: per call date, eligible calls split into stored,
  answered but not stored yet, and still pending;
* :func:`analyst_outcomes`: per analyst and call date, calls answered, analysed
  and resolved, the per-person view of the report.

All aggregate per key before they join, so only per-call or per-group
rows are shuffled, and every join is on the call id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.text import strip_ws
from callscope.operators.answers import extract_reply
from callscope.operators.enrich import EXCLUDED_STATUSES, eligible_calls
from callscope.operators.report import analyst_match

# Answers to question 6 counted as resolved and as not resolved, after trimming
# and upper-casing (the model writes them in mixed case, with or without accent).
RESOLVED_ANSWERS = ("SIM",)
UNRESOLVED_ANSWERS = ("NÃO", "NAO")


def resolved_answer(answer: str = "problema_resolvido"):
    """The stored answer to question 6, trimmed and upper-cased."""
    return F.upper(F.trim(F.col(answer)))


def report_by_team(report: DataFrame) -> DataFrame:
    """Per team and problem type: report rows, calls, resolved and unresolved rows, share resolved.

    ``report`` has the internal report names (``equipe``, ``tipo``,
    ``problema_resolvido``, ``id``).  A report row without a team or type
    counts under NULL.  The share is of report rows, as the export shows them.
    """
    answer = resolved_answer()
    grouped = report.groupBy("equipe", "tipo").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id").alias("n_calls"),
        F.count_if(answer.isin(*RESOLVED_ANSWERS)).alias("n_resolved"),
        F.count_if(answer.isin(*UNRESOLVED_ANSWERS)).alias("n_unresolved"))
    return grouped.withColumn(
        "resolved_share", (F.col("n_resolved") / F.col("n_rows")).cast("double"))


def reply_latency(queue_calls: DataFrame, model_replies: DataFrame) -> DataFrame:
    """Per call with a queue record and a usable reply: the wait from queue entry to that reply.

    The call's time is its earliest queue record; the reply is the earliest
    usable attempt (by request time, then attempt number).  ``reply_attempt``
    is that attempt's number, so ``reply_attempt - 1`` requests failed before it.
    """
    queued = queue_calls.groupBy("callid").agg(F.min("timestamp").alias("queued_at"))
    replies = extract_reply(model_replies)
    ok = F.col("outcome") == "ok"
    first = (replies.groupBy("callid")
             .agg(F.min(F.when(ok, F.struct("requested_at", "attempt"))).alias("first"))
             .where(F.col("first").isNotNull()))
    joined = queued.join(first, "callid", "inner")
    micros = F.timestamp_diff("MICROSECOND", F.col("queued_at"), F.col("first.requested_at"))
    return joined.select(
        "callid",
        F.to_date("queued_at").alias("date"),
        "queued_at",
        F.col("first.requested_at").alias("first_reply_at"),
        F.col("first.attempt").alias("reply_attempt"),
        (micros / F.lit(1_000_000)).cast("double").alias("latency_seconds"))


def analysis_backlog(call_rows: DataFrame, call_analyses: DataFrame, model_replies: DataFrame,
                     excluded=EXCLUDED_STATUSES) -> DataFrame:
    """Per call date: eligible calls, and how many are stored, answered only, or pending.

    ``call_rows`` are assembled call rows (or their nine keys).  A call counts
    once, on the earliest date of its eligible rows, as it is chosen for
    analysis.  Stored wins over answered; pending calls are those the
    analysis stage would send next.
    """
    calls = eligible_calls(call_rows, excluded).groupBy("callid").agg(F.min("date").alias("date"))
    stored = call_analyses.select("callid").distinct().withColumn("stored", F.lit(True))
    # A flag per call rather than a row filter keeps each body parsed once.
    replied = extract_reply(model_replies).groupBy("callid").agg(F.max(F.col("outcome") == "ok").alias("replied"))
    joined = calls.join(stored, "callid", "left").join(replied, "callid", "left")
    is_stored = F.coalesce(F.col("stored"), F.lit(False))
    is_replied = F.coalesce(F.col("replied"), F.lit(False))
    return joined.groupBy("date").agg(
        F.count(F.lit(1)).alias("eligible_calls"),
        F.count_if(is_stored).alias("stored_calls"),
        F.count_if(~is_stored & is_replied).alias("replied_calls"),
        F.count_if(~is_stored & ~is_replied).alias("pending_calls"))


def analyst_outcomes(queue_calls: DataFrame, calls: DataFrame, analyses: DataFrame,
                     analysts: DataFrame) -> DataFrame:
    """Per analyst and call date: distinct calls answered, analysed and marked resolved.

    A call is answered when one of its queue records names the analyst, and
    analysed when an assembled row of it does and an analysis is stored.
    """
    def per_analyst(rows: DataFrame, *counts):
        matched = analyst_match(rows, analysts).where(F.col("analyst_id").isNotNull())
        return matched.groupBy("date", "analyst_id", F.col("analyst_name").alias("analista")).agg(*counts)

    answered = per_analyst(queue_calls.select("callid", F.to_date("timestamp").alias("date"), "agente"),
                           F.count_distinct("callid").alias("answered"))
    stored = analyses.groupBy("callid").agg(
        F.max(F.coalesce(F.lower(strip_ws(F.col("problema_resolvido"))) == "sim", F.lit(False))).alias("ok"))
    rows = calls.select("callid", "date", "agente").distinct().join(stored, "callid")
    analysed = per_analyst(rows, F.count_distinct("callid").alias("analysed"),
                           F.count_distinct(F.when(F.col("ok"), F.col("callid"))).alias("resolved"))
    out = answered.join(analysed.drop("analista"), ["date", "analyst_id"], "left")
    return out.select("date", "analyst_id", "analista", "answered",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("analysed", "resolved")])
