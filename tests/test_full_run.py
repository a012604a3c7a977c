"""The whole run: stops, restarts, a second run of the same range, and the model stage."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from callscope import schemas
from callscope.functions.dates import MARCH_2024, DateRange
from callscope.operators.enrich import ModelResponse, RetryPolicy, reset_time
from callscope.plans import pipeline
from callscope.session import fresh_folder
from callscope.sources.tables import Sources
from callscope.sources.warehouse import Warehouse

RANGE = DateRange.of(*MARCH_2024)


class MadeUpModel:
    """Answers every request with the same invented reply."""

    def complete(self, request, timeout):
        reply = "1 - inventado 2 - nenhuma 3 - Processo 4 - 1 min 5 - nada 6 - SIM"
        return ModelResponse(200, json.dumps({"choices": [{"message": {"content": reply}}]}))


def test_a_range_resumes_and_runs_again(spark, data_dir):
    sources = Sources.from_folder(spark, os.path.join(data_dir, "sf0.001"))
    wh = Warehouse(spark, fresh_folder(spark, "full-run"))
    out = f"{wh.root}/_report"
    assert pipeline.run_all(sources, wh, RANGE, out, stop_after="import") == ["dimensions", "import"]
    assert pipeline.run_all(sources, wh, RANGE, out) == ["assemble", "requests", "analyses", "report"]
    before = wh.table("analyses").count()
    assert pipeline.run_all(sources, wh, RANGE, out, client_factory=MadeUpModel) == list(pipeline.STAGES)
    added = wh.table("analyses").where(F.col("descricao_problema") == "inventado")
    assert added.count() == wh.table("replies").count() == wh.table("analyses").count() - before > 0


def test_reset_headers():
    assert [reset_time(h) for h in (None, "", "12.5", "6m0s")] == [None, None, 12.5, None]


def test_a_new_import_replaces_its_whole_range(spark):
    def sources(durations, speaker="A"):
        days = [dt.datetime(2024, 3, day, 9) for day in (1, 2)]
        queue = [(f"c{n}", "1", None, "COMPLETEAGENT", day, "600", 1, d, None)
                 for n, (day, d) in enumerate(zip(days, durations))]
        calls = spark.createDataFrame(queue, "callid string, caller_id string, transfer string, status string, "
                                             "timestamp timestamp_ntz, queue string, holdtime int, duration int, agente string")
        said = spark.createDataFrame([(n, f"c{n}", speaker, 0.0, 1.0, "oi") for n in range(2)], schemas.SEGMENTS)
        return Sources(said, calls, *[None] * 4)

    wh = Warehouse(spark, fresh_folder(spark, "again"))
    for durations, staged in (((5, None), ["c0"]), ((None, 5), ["c1"]), ((5,), ["c0"]), ((), [])):
        pipeline.import_segments(sources(durations), wh, RANGE)
        pipeline.assemble_calls(wh, RANGE)
        assert [r["callid"] for r in wh.table("staged_segments").collect()] == staged
        assert [r["callid"] for r in wh.table("calls").collect()] == staged
        assert wh.table("rejected_segments").count() == len(durations) - len(staged)


class FailsOnOne(MadeUpModel):
    """Made-up endpoint that breaks on one call."""

    def complete(self, request, timeout):
        if "c3" in request:
            raise ValueError("broken header")
        return super().complete(request, timeout)


def test_capped_runs_keep_every_reply(spark):
    calls = spark.createDataFrame([(f"c{n}", "ANSWERED", dt.date(2024, 3, 1), "oi") for n in range(6)],
                                  "callid string, status string, date date, text string")
    none = [spark.createDataFrame([], s) for s in (schemas.CALL_ANALYSES, schemas.MODEL_REPLIES)]
    wh = Warehouse(spark, fresh_folder(spark, "capped"))

    def stop(slices_stored):
        raise KeyError("stopped")

    def send(**options):
        pipeline.request_analyses(calls, *none, wh, FailsOnOne, RetryPolicy(max_attempts=1), partitions=1, slices=2,
                                  **options)
        return sorted(r["callid"] for r in wh.table("replies").collect())

    with pytest.raises(KeyError):
        send(after_slice=stop, max_calls=4)
    kept = {r["callid"] for r in wh.table("replies").collect()}
    assert 0 < len(kept) < 4
    # The calls not tried yet come before the one that failed.
    assert set(send(max_calls=4)) >= kept | set(sorted({f"c{n}" for n in range(6)} - kept)[:4])
    assert set(send()) == {f"c{n}" for n in range(6)}
    sent = [c for c in send() if c != "c3"]
    assert sent == ["c0", "c1", "c2", "c4", "c5"]
