"""Replies: reply text, the latest usable reply per call and its six answers.

``model_replies`` holds one row per request attempt.  A row is usable when
its body is valid JSON with a string ``choices[0].message.content``.  Per
call the latest usable row (by request time, then attempt) is kept; it is
chosen with a ``max`` over a struct, which Spark aggregates partially on the
map side, so no call's attempts are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.replies import (body_content, body_count, body_text, missing_sections, parse_body,
                                         reply_outcome, with_answers)
from callscope.schemas import ANSWER_COLUMNS


def extract_reply(model_replies: DataFrame) -> DataFrame:
    """Every reply row with its ``content`` (or NULL) and ``outcome``.

    The body is parsed once, in its own projection, and both columns read
    that parse.
    """
    parsed = model_replies.withColumn("_body", parse_body(F.col("response_json")))
    with_content = parsed.withColumn("content", body_content(F.col("_body")))
    return with_content.withColumn(
        "outcome", reply_outcome(F.col("response_json"), F.col("status_code"), F.col("content"),
                                 F.col("_body"))).drop("_body")


def usable_replies(model_replies: DataFrame) -> DataFrame:
    """Reply rows whose body holds a usable ``content``, with the body parsed once.

    The parsed body comes out of ``inline`` over a one-element array.  Filters
    on what a generator yields stay above it, so the optimizer cannot push the
    usability test (or a later test on the answers) below the parse and
    evaluate the parse again inside the filter.
    """
    body = F.inline(F.array(F.struct(parse_body(F.col("response_json")).alias("_body"))))
    parsed = model_replies.select(*[F.col(c) for c in model_replies.columns], body)
    rows = parsed.withColumn("content", body_content(F.col("_body")))
    return rows.where(F.col("content").isNotNull()).drop("_body")


def parse_answers(model_replies: DataFrame) -> DataFrame:
    """Usable reply rows with ``parsed`` and the six answers (NULL when not parsed)."""
    ok = usable_replies(model_replies)
    return with_answers(ok.select("callid", "requested_at", "attempt", "content"))


def missing_by_reply(model_replies: DataFrame) -> DataFrame:
    """Usable replies that do not parse, with the sections whose marker is absent."""
    bad = parse_answers(model_replies).where(~F.col("parsed"))
    return bad.select("callid", "requested_at", "attempt",
                      missing_sections(F.col("content")).alias("missing"))


def latest_replies(model_replies: DataFrame) -> DataFrame:
    """Per call, the content of its latest usable reply: ``callid, response_text``.

    The pick is a conditional ``max`` rather than a filter before the
    aggregate, so the optimizer has no filter to push below the body parse.
    """
    rows = extract_reply(model_replies)
    usable = F.when(F.col("outcome") == "ok", F.struct("requested_at", "attempt", "content"))
    latest = rows.groupBy("callid").agg(F.max(usable).alias("pick"))
    return latest.where(F.col("pick").isNotNull()).select(
        "callid", F.col("pick.content").alias("response_text"))


def parse_latest(replies: DataFrame) -> DataFrame:
    """Parse ``callid, response_text`` rows: ``parsed``, six answers and ``missing``."""
    parsed = with_answers(replies.withColumnRenamed("response_text", "content"))
    return parsed.withColumn(
        "missing", F.when(~F.col("parsed"), missing_sections(F.col("content"))))


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(analyses, quarantine) from :func:`parse_latest` output."""
    good = parsed.where(F.col("parsed")).select("callid", *ANSWER_COLUMNS)
    bad = parsed.where(~F.col("parsed")).select("callid", "content", "missing")
    return good, bad


def parse_replies(model_replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Analyses of calls whose latest usable reply parses, and the quarantine of the rest."""
    return split_parsed(parse_latest(latest_replies(model_replies)))


def reply_outcomes(model_replies: DataFrame) -> DataFrame:
    """Per call: attempts, errors, final state and the status of the latest attempt.

    Identical rows count once.  Among rows tied on request time and attempt,
    the latest status is the highest known one.
    """
    rows = extract_reply(model_replies.dropDuplicates())
    per_call = rows.groupBy("callid").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("outcome") == "failed").alias("errors"),
        F.count_if(F.col("outcome").isin("empty", "invalid")).alias("n_empty"),
        F.max(F.when(F.col("outcome") == "ok",
                     F.struct("requested_at", "attempt", "content"))).alias("pick"),
        F.max(F.struct("requested_at", "attempt", F.col("status_code").isNotNull().alias("known"),
                       "status_code")).alias("last"))
    parsed = with_answers(per_call.withColumn("content", F.col("pick.content")))
    state = (F.when(F.col("parsed"), F.lit("parsed"))
             .when(F.col("content").isNotNull(), F.lit("unparsed"))
             .when(F.col("n_empty") > 0, F.lit("empty"))
             .otherwise(F.lit("failed")))
    return parsed.select("callid", "attempts", "errors", state.alias("state"),
                         F.col("last.status_code").alias("last_status"))


def model_usage(model_replies: DataFrame) -> DataFrame:
    """Per day and model: requests, those without an answer, and the tokens they used.

    ``wasted_tokens`` are those of replies that no answers are taken from: unusable
    ones, those that do not parse and all but the latest usable one of a call.
    Identical rows count once.  A body that names no model counts under NULL.
    """
    body = F.inline(F.array(F.struct(parse_body(F.col("response_json")).alias("_body"))))
    rows = model_replies.dropDuplicates().select("*", body).withColumn("content", body_content(F.col("_body")))
    usable = F.when(F.col("content").isNotNull(), F.struct("requested_at", "attempt", "content"))
    rows = rows.select(
        "callid", "content", F.to_date("requested_at").alias("date"), body_text(F.col("_body"), ".model").alias("model"),
        body_count(F.col("_body"), ".usage.prompt_tokens").alias("prompt"),
        body_count(F.col("_body"), ".usage.completion_tokens").alias("completion"), usable.alias("usable"))
    rows = with_answers(rows.withColumn("latest", F.max("usable").over(Window.partitionBy("callid"))))
    taken = F.coalesce(F.col("parsed") & (F.col("usable") == F.col("latest")), F.lit(False))
    return rows.groupBy("date", "model").agg(
        F.count("*").alias("requests"), F.count_if(F.col("content").isNull()).alias("unanswered"),
        F.sum("prompt").alias("prompt_tokens"), F.sum("completion").alias("completion_tokens"),
        F.sum(F.when(taken, 0).otherwise(F.col("prompt") + F.col("completion"))).alias("wasted_tokens"))


def merge_analyses(stored: DataFrame, parsed: DataFrame) -> DataFrame:
    """Parsed analyses of calls not stored yet (exact call id match)."""
    return parsed.join(stored.select("callid").distinct(), "callid", "left_anti")
