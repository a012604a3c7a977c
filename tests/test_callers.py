"""Journeys of callers and overlapping calls on small rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from callscope.operators import overlaps, talk

DAY = dt.datetime(2024, 3, 1, 9)


def plain_journeys(rows, resolved):
    """A state machine over each caller's calls in order; rows of (callid, caller, time, duration)."""
    calls = {}
    for callid, caller, at, duration in rows:
        if caller and caller != "anonymous":
            first, answered = calls.get(callid, ((at, caller), False))
            calls[callid] = (min(first, (at, caller)), answered or (duration or 0) > 0)
    found = []
    for caller in {first[1] for first, _ in calls.values()}:
        mine = sorted((first[0], c, a) for c, (first, a) in calls.items() if first[1] == caller)
        run = []
        for at, callid, answered in mine:
            if not answered:
                run.append((at, callid))
            else:
                if run:
                    found.append((run[0][1], len(run), callid, int((at - run[0][0]).total_seconds()), resolved.get(callid)))
                run = []
        if run:
            found.append((run[0][1], len(run), None, None, None))
    return found


def test_journeys_equal_a_state_machine(spark):
    rng = random.Random(5)
    rows = [(f"{n:03}", rng.choice(["11", "22", "22", "33", None, "anonymous"]),
             DAY + dt.timedelta(minutes=rng.randrange(600), milliseconds=rng.choice([0, 900])), rng.choice([None, 0, 0, 0, 50]))
            for n in range(260)]
    rows += rows[:30] + [("001", "22", DAY, 9), ("900", "44", DAY, 0), ("901", "55", DAY, 7)]
    stored = [(f"{n:03}", rng.choice(["Sim ", "não", None])) for n in range(0, 260, 2)]
    resolved = {callid: text == "Sim " for callid, text in stored}
    queue = spark.createDataFrame(rows, "callid string, caller_id string, timestamp timestamp_ntz, duration int")
    analyses = spark.createDataFrame(stored + stored[:5], "callid string, problema_resolvido string")
    got = [tuple(r) for r in talk.caller_journeys(queue, analyses).collect()]
    want = plain_journeys(rows, resolved)
    assert len(want) > 20 and sorted(map(str, got)) == sorted(map(str, want))
    assert talk.caller_journeys(queue.limit(0), analyses).count() == 0


@pytest.mark.parametrize("bin_seconds", [7, 900, 10**7])
def test_overlaps_equal_all_pairs(spark, bin_seconds):
    rng = random.Random(6)
    rows = [(f"{n:03}", DAY + dt.timedelta(seconds=rng.randrange(4000)), rng.choice([None, 0, 30]),
             rng.choice([None, 0, 10, 60, 2000]), rng.choice(["SIP/101", "102", "x/9101", "SIP/05", None])) for n in range(90)]
    rows += rows[:20] + [("long", DAY - dt.timedelta(days=3), 0, 400_000, "101"), ("end", DAY - dt.timedelta(days=3), 0, 5, "103"),
                         ("next", DAY - dt.timedelta(days=3, seconds=-5), 0, 5, "103")]
    queue = spark.createDataFrame(rows, "callid string, timestamp timestamp_ntz, holdtime int, duration int, agente string")
    analysts = spark.createDataFrame([(n, f"n{n}", "700", None) for n in (101, 102, 103)],
                                     "id int, name string, team string, extension string")
    talks = {}
    for callid, at, hold, duration, agent in rows:
        if duration and agent and agent[-3:] in ("101", "102", "103"):
            start = at + dt.timedelta(seconds=hold or 0)
            key = (int(agent[-3:]), callid)
            talks[key] = min(talks.get(key, (start, -duration)), (start, -duration))
    spans = {k: (t0, t0 - dt.timedelta(seconds=minus)) for k, (t0, minus) in talks.items()}
    want = {}
    for (a, c), (a0, a1) in spans.items():
        for (b, d), (b0, b1) in spans.items():
            shared = (min(a1, b1) - max(a0, b0)).total_seconds()
            if a == b and c < d and shared > 0:
                want[a, c, d] = shared
    got = overlaps.overlapping_calls(queue, analysts, bin_seconds).collect()
    assert len(got) == len(want) > 50 and {tuple(r)[:3]: r["shared_s"] for r in got} == want
    assert overlaps.overlapping_calls(queue.where(F.lit(False)), analysts).count() == 0
