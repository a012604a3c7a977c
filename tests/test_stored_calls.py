"""Calls deleted from and replaced in the stored tables: forgotten callers and new questions."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from callscope import schemas
from callscope.functions.dates import MARCH_2024, DateRange
from callscope.operators.enrich import ModelResponse, RetryPolicy
from callscope.plans import pipeline, search_index
from callscope.plans.forget import forget_callers
from callscope.plans.reanalysis import reanalyze_calls
from callscope.session import fresh_folder
from callscope.sources.tables import Sources
from callscope.sources.warehouse import CALL_COLUMN, Warehouse

RANGE = DateRange.of(*MARCH_2024)
KEPT = ("staged_segments", "rejected_segments", "calls", "analyses", "unparsed_replies", "replies", "index_words")


def test_forgotten_callers_leave_every_table_and_stay_away(spark, data_dir):
    src = Sources.from_folder(spark, os.path.join(data_dir, "sf0.001"))
    wh = Warehouse(spark, fresh_folder(spark, "forget"))

    def run():
        pipeline.run_all(src, wh, RANGE, f"{wh.root}/_report")
        wh.append("replies", src.model_replies)
        search_index.add_utterances(wh, src.segments, load=1)

    def rows(name):
        column = "uniqueid" if name == "index_words" else "callid"
        return sorted((r[column], str(r)) for r in wh.table(name).collect())

    run()
    before = {name: rows(name) for name in KEPT}
    asking = src.queue_calls.where(F.col("caller_id").endswith("7")).select("caller_id")
    gone = {r["callid"] for r in src.queue_calls.join(asking, "caller_id", "left_semi").collect()}
    lost = {r["callid"]: r for r in forget_callers(wh, src.queue_calls, asking).collect()}
    assert lost and set(lost) <= gone
    for name in KEPT:
        assert rows(name) == [r for r in before[name] if r[0] not in gone], name
    for callid, row in lost.items():
        assert row["calls"] == sum(r[0] == callid for r in before["calls"])
        assert row["analyses"] == sum(r[0] == callid for r in before["analyses"])
    run()
    for name in CALL_COLUMN:
        if wh.exists(name):
            assert not gone & {r[0] for r in wh.table(name).select(CALL_COLUMN[name]).collect()}, name
    assert rows("staged_segments") == [r for r in before["staged_segments"] if r[0] not in gone]
    assert forget_callers(wh, src.queue_calls, asking).count() == 0


class NewQuestions:
    """Made-up endpoint: call a gets six answers, b none that parse, c an error."""

    def complete(self, request, timeout):
        callid = json.loads(json.loads(request)["messages"][1]["content"].split("\n\n")[0])["callid"]
        if callid == "c":
            return ModelResponse(500, None, "HTTP 500")
        reply = "1-new 2-b 3-c 4-d 5-e 6-f" if callid == "a" else "no answer"
        return ModelResponse(200, json.dumps({"choices": [{"message": {"content": reply}}]}))


def test_new_answers_replace_all_stored_ones_of_a_call(spark):
    wh = Warehouse(spark, fresh_folder(spark, "again"))
    wh.ensure_tables()
    old = [(n, c, "old", "s", "t", "e", "f", "SIM") for n, c in enumerate("aabbcd")]
    wh.append("analyses", spark.createDataFrame(old, schemas.CALL_ANALYSES))
    earlier = (dt.datetime(2024, 1, 1), 1, 200, '{"choices": [{"message": {"content": "1-x"}}]}', None)
    wh.append("replies", spark.createDataFrame([("a", *earlier)], schemas.MODEL_REPLIES))
    calls = spark.createDataFrame([(c, "ANSWERED", dt.date(2024, 3, 1), "oi") for c in "abce"],
                                  "callid string, status string, date date, text string")

    def stop(slices_stored):
        raise KeyError("stopped")

    def run(**options):
        return reanalyze_calls(wh, calls, NewQuestions, dt.datetime(2024, 6, 1), policy=RetryPolicy(max_attempts=1),
                               slices=2, **options)

    with pytest.raises(KeyError):
        run(after_slice=stop)
    assert {r["descricao_problema"] for r in wh.table("analyses").collect()} == {"old"}
    for _ in range(2):
        assert [r["callid"] for r in run().collect()] == ["a"]
        stored = sorted((r["callid"], r["descricao_problema"]) for r in wh.table("analyses").collect())
        assert stored == [("a", "new"), ("b", "old"), ("b", "old"), ("c", "old"), ("d", "old")]
        assert [r["callid"] for r in wh.table("unparsed_replies").collect()] == ["b"]
    sent = [r["callid"] for r in wh.table("replies").where("requested_at > '2024-06-01'").collect()]
    assert sorted(c for c in sent if c != "c") == ["a", "b"]


def test_the_quarantine_follows_the_latest_reply(spark):
    wh = Warehouse(spark, fresh_folder(spark, "quarantine"))
    wh.ensure_tables()

    def store(*contents):
        rows = [("a", dt.datetime(2024, 4, day + 1), 1, 200, json.dumps({"choices": [{"message": {"content": c}}]}), None)
                for day, c in enumerate(contents)]
        pipeline.store_analyses(wh, spark.createDataFrame(rows, schemas.MODEL_REPLIES))
        return [r["content"] for r in wh.table("unparsed_replies").collect()]

    assert store("first") == ["first"]
    assert store("first", "second") == store("first", "second") == ["second"]
    assert store("first", "second", "1-a 2-b 3-c 4-d 5-e 6-f") == []
