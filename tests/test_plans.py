"""Plan shape: filters and columns reach the scans, dimensions are broadcast,
transcripts cross one exchange, and no query other than the model runner runs Python."""

import contextlib
import io
import os
import re

import pytest

from callscope import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scan_sections(plan: str, table: str) -> list[str]:
    """The formatted-plan sections of the Parquet scans of ``table``."""
    sections = re.split(r"\n(?=\(\d+\) )", plan)
    return [s for s in sections if "Scan parquet" in s and f"/{table}.parquet" in s]


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_range_filter_and_columns_reach_the_scans(spark, folder):
    plan = plan_of(jobs.call_transcripts(spark, folder))
    (queue,) = scan_sections(plan, "queue_calls")
    assert "GreaterThanOrEqual(timestamp" in queue and "LessThan(timestamp" in queue
    for unused in ("position", "key_pressed"):
        assert f"{unused}:" not in queue.split("ReadSchema:")[1]


def test_report_prunes_transcript_text_and_broadcasts_dimensions(spark, folder):
    plan = plan_of(jobs.build_report(spark, folder))
    (segments,) = scan_sections(plan, "segments")
    read = segments.split("ReadSchema:")[1].splitlines()[0]
    assert "text:" not in read and "uniqueid:" in read
    for dim in ("analysts", "teams"):
        assert scan_sections(plan, dim)
    assert plan.count("BroadcastExchange") >= 2


def test_pending_calls_shuffle_transcript_lines_once(spark, folder):
    plan = plan_of(jobs.pending_calls(spark, folder))
    exchanges = [line for line in plan.splitlines() if re.match(r"\(\d+\) Exchange", line)]
    details = re.findall(r"\(\d+\) Exchange\n(?:.*\n)*?Arguments: ([^\n]*)", plan)
    assert len(exchanges) == len(details)
    by_call_only = [a for a in details if re.match(r"hashpartitioning\(callid#\d+, \d+\), REPARTITION_BY_COL", a)]
    nine_keys = [a for a in details if "caller_id" in a]
    assert len(by_call_only) == 1 and not nine_keys


@pytest.mark.parametrize("name", ["call_transcripts", "build_report", "parse_replies", "pending_calls",
                                  "reply_outcomes", "analysis_backlog", "split_long_calls"])
def test_queries_stay_in_the_jvm(spark, folder, name):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    assert not [n for n in PYTHON_NODES if n in plan]


@pytest.mark.parametrize("name", ["extract_reply", "parse_answers", "missing_sections", "parse_replies",
                                  "pending_calls"])
def test_reply_bodies_are_parsed_once(spark, folder, name):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    physical = plan.split("== Physical Plan ==")[-1]
    assert physical.count("parseJson") == 1
