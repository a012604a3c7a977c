"""Assembly: the transcript fold against a plain Python version."""

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from callscope import schemas
from callscope.functions.dates import MARCH_2024, DateRange
from callscope.operators import assemble, ingest
from callscope.sources.tables import Sources

KEYS = schemas.CALL_KEYS


def label(speaker):
    if speaker in ("A", "1"):
        return "Atendente:"
    if speaker in ("B", "2"):
        return "Cliente:"
    return None if speaker is None else speaker.rstrip(" ")


def brute_force(rows):
    groups = {}
    for r in rows:
        groups.setdefault(tuple(r[k] for k in KEYS), []).append(r)
    out = {}
    for key, members in groups.items():
        lines = []
        for r in members:
            lab = label(r["speaker"])
            if lab is None:
                continue
            line = f"({lab}, Start: {r['start_time']}, End: {r['end_time']}) {r['text'] or ''}\n"
            lines.append(((r["start_time"], r["segment_id"], line), line))
        text = "".join(line for _, line in sorted(lines)) if lines else None
        out[key] = (min(r["start_time"] for r in members), max(r["end_time"] for r in members), text)
    return out


def make_rows(seed=7, n=400):
    rnd = random.Random(seed)
    day = dt.date(2024, 3, 4)
    rows = []
    for i in range(n):
        call = rnd.choice(["hot", "hot", "hot", "c1", "c2", "c3"])
        rows.append(dict(
            segment_id=rnd.randint(1, n // 2), callid=call, caller_id="551",
            transfer=rnd.choice([None, "201"]), status="COMPLETEAGENT", date=day,
            queue="600", holdtime=0, duration=30, agente=rnd.choice([None, "SIP/105"]),
            speaker=rnd.choice(["A", "1", "B", "2", "S", "a", "", None, "C "]),
            start_time=rnd.choice([-2, 0, 0, 5, 61, 61, 130, 200]),
            end_time=rnd.randint(-3, 300),
            text=rnd.choice([None, "", "bom dia", "  com espaços ", "linha\nquebrada", "ação 😀"])))
    # A group whose every utterance lacks a speaker.
    rows.append(dict(rows[0], callid="mute", speaker=None, segment_id=999))
    return rows


def run(spark, rows, chunk_seconds=60):
    df = spark.createDataFrame([tuple(r[f.name] for f in schemas.STAGED_SEGMENTS) for r in rows],
                               schemas.STAGED_SEGMENTS).repartition(3)
    out = assemble.assemble(df, chunk_seconds=chunk_seconds).collect()
    return {tuple(r[k] for k in KEYS): (r["start_time"], r["end_time"], r["text"]) for r in out}


@pytest.mark.parametrize("chunk_seconds", [1, 50, 10_000])
def test_fold_matches_python(spark, chunk_seconds):
    rows = make_rows(seed=11)
    assert run(spark, rows, chunk_seconds) == brute_force(rows)


def test_line_format_and_null_transcript(spark):
    rows = make_rows(seed=3, n=40)
    got = run(spark, rows)
    mute = [v for k, v in got.items() if k[0] == "mute"]
    assert mute and all(text is None for _, _, text in mute)
    example = spark.createDataFrame(
        [(1, "c", "x", None, "S", dt.date(2024, 3, 1), "600", 0, 1, None, "A", 0, 3, "Bom dia")],
        schemas.STAGED_SEGMENTS)
    text = assemble.assemble(example).collect()[0]["text"]
    assert text == "(Atendente:, Start: 0, End: 3) Bom dia\n"


def test_tied_start_calls(spark):
    rows = [(1, "t", 5), (2, "t", 5), (2, "t", 5), (3, "t", 9), (4, "u", 1), (4, "u", 1)]
    base = dict(caller_id="1", transfer=None, status="S", date=dt.date(2024, 3, 1), queue="600",
                holdtime=0, duration=1, agente=None, speaker="A", end_time=1, text="x")
    data = [tuple({**base, "segment_id": i, "callid": c, "start_time": s}[f.name]
                  for f in schemas.STAGED_SEGMENTS) for i, c, s in rows]
    df = spark.createDataFrame(data, schemas.STAGED_SEGMENTS)
    got = [tuple(r) for r in assemble.tied_start_calls(df).collect()]
    assert got == [("t", 1, 3)]


def test_tied_start_calls_count_every_queue_record(spark):
    said = spark.createDataFrame([(1, "t", 5), (2, "t", 5), (2, "t", 5), (3, "t", 9), (4, "u", 1), (4, "u", 1), (5, "v", 2), (6, "v", 2)],
                                 "segment_id long, callid string, start_time int")
    calls = spark.createDataFrame([("t",), ("t",), ("u",), ("w",)], "callid string")
    assert [tuple(r) for r in assemble.tied_start_calls(said, calls).collect()] == [("t", 1, 6)]


@pytest.mark.parametrize("seed,partitions", [(1, 1), (2, 7), (3, 13)])
def test_transcripts_do_not_depend_on_row_order_or_partitions(spark, data_dir, seed, partitions):
    src = Sources.from_folder(spark, os.path.join(data_dir, "odd"))
    rng = DateRange.of(*MARCH_2024)
    staged = ingest.staged_rows(ingest.import_rows(src.segments, src.queue_calls, rng))
    baseline = Counter(tuple(r) for r in assemble.assemble(staged).collect())
    shuffled = staged.orderBy(F.rand(seed)).repartition(partitions)
    assert Counter(tuple(r) for r in assemble.assemble(shuffled).collect()) == baseline
