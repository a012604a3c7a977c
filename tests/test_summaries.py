"""Summaries: resolved share per team, reply latency and the analysis backlog."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from callscope import jobs, schemas
from callscope.operators import summaries

# Reply bodies below are made up for the tests.
OK = json.dumps({"choices": [{"message": {"content": "1 - a 2 - b 3 - c 4 - d 5 - e 6 - SIM"}}]})
RATE_LIMITED = json.dumps({"error": {"message": "rate limit"}})


def test_report_by_team_counts_answers_in_any_case(spark):
    rows = spark.createDataFrame(
        [("Suporte", "Cadastro", "SIM", "c1"), ("Suporte", "Cadastro", " sim ", "c2"),
         ("Suporte", "Cadastro", "não", "c3"), ("Suporte", "Cadastro", "NAO", "c3"),
         ("Suporte", "Cadastro", None, "c4"), ("Suporte", "Cadastro", "talvez", "c4"),
         (None, "Processo", "Sim", "c5"), (None, None, "NÃO", "c6")],
        "equipe string, tipo string, problema_resolvido string, id string")
    got = {(r["equipe"], r["tipo"]): r for r in summaries.report_by_team(rows).collect()}
    assert set(got) == {("Suporte", "Cadastro"), (None, "Processo"), (None, None)}
    sup = got[("Suporte", "Cadastro")]
    assert (sup["n_rows"], sup["n_calls"], sup["n_resolved"], sup["n_unresolved"]) == (6, 4, 2, 2)
    assert sup["resolved_share"] == 2 / 6
    assert got[(None, "Processo")]["resolved_share"] == 1.0
    assert got[(None, None)]["n_unresolved"] == 1 and got[(None, None)]["resolved_share"] == 0.0


def test_reply_latency_takes_first_usable_reply_and_first_queue_entry(spark):
    t = dt.datetime
    queue = spark.createDataFrame(
        [(cid, "551", None, "COMPLETEAGENT", ts, "600", 1, 1, None, 0, 30, "SIP/101")
         for cid, ts in [("a", t(2024, 3, 1, 9)), ("a", t(2024, 3, 1, 9, 5)),
                         ("b", t(2024, 3, 2, 9)), ("c", t(2024, 3, 3, 9))]],
        schemas.QUEUE_CALLS)
    replies = spark.createDataFrame(
        [("a", t(2024, 3, 2, 9, 0, 0, 500000), 1, 429, RATE_LIMITED, "429"),
         ("a", t(2024, 3, 2, 9, 1), 2, 200, OK, None),
         ("a", t(2024, 3, 2, 9, 1), 2, 200, OK, None),        # the same row written twice
         ("a", t(2024, 3, 3, 9), 3, 200, OK, None),
         ("b", t(2024, 3, 4, 9), 1, 200, OK, None),
         ("b", t(2024, 3, 4, 9), 2, 200, OK, None),           # tie on request time
         ("c", t(2024, 3, 5, 9), 1, 500, None, "server error"),
         ("x", t(2024, 3, 5, 9), 1, 200, OK, None)],          # no queue record
        schemas.MODEL_REPLIES)
    got = {r["callid"]: r for r in summaries.reply_latency(queue, replies).collect()}
    assert set(got) == {"a", "b"}
    assert got["a"]["queued_at"] == t(2024, 3, 1, 9)
    assert got["a"]["first_reply_at"] == t(2024, 3, 2, 9, 1)
    assert got["a"]["reply_attempt"] == 2
    assert got["a"]["latency_seconds"] == 24 * 3600 + 60
    assert got["a"]["date"] == dt.date(2024, 3, 1)
    assert got["b"]["reply_attempt"] == 1 and got["b"]["latency_seconds"] == 2 * 24 * 3600


def test_analysis_backlog_splits_eligible_calls(spark):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    calls = spark.createDataFrame(
        [("s", d1, "COMPLETEAGENT"), ("r", d1, "COMPLETECALLER"), ("p", d1, "TRANSFER"),
         ("p", d2, "COMPLETEAGENT"), ("q", d2, "COMPLETEAGENT"), ("q", d1, "ABANDON"),
         ("ab", d1, "ABANDON"), ("low", d2, "abandon")],
        "callid string, date date, status string")
    analyses = spark.createDataFrame(
        [(1, "s", "p", "s", "t", "x", "f", "SIM"), (2, "old", "p", "s", "t", "x", "f", "SIM")],
        schemas.CALL_ANALYSES)
    replies = spark.createDataFrame(
        [("r", dt.datetime(2024, 3, 5), 1, 200, OK, None),
         ("s", dt.datetime(2024, 3, 5), 1, 200, OK, None),
         ("p", dt.datetime(2024, 3, 5), 1, 200, '{"choices": []}', None)],
        schemas.MODEL_REPLIES)
    got = {r["date"]: tuple(r)[1:] for r in
           summaries.analysis_backlog(calls, analyses, replies).collect()}
    # d1: s stored, r answered, p pending (its earliest date); d2: q (abandoned row skipped), low.
    assert got == {d1: (3, 1, 1, 1), d2: (2, 0, 0, 2)}


def test_backlog_pending_equals_pending_calls(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    backlog = jobs.analysis_backlog(spark, folder)
    totals = backlog.agg(*[F.sum(c).alias(c) for c in
                           ("eligible_calls", "stored_calls", "replied_calls", "pending_calls")]).collect()[0]
    assert totals["pending_calls"] == jobs.pending_calls(spark, folder).count()
    assert totals["eligible_calls"] == jobs.one_row_per_call(spark, folder).count()
    assert totals["eligible_calls"] == (totals["stored_calls"] + totals["replied_calls"]
                                        + totals["pending_calls"])
