"""Import: range rules, defaults, whole seconds and validation of joined rows."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from callscope import schemas
from callscope.functions.dates import DateRange, parse_day
from callscope.functions.offsets import whole_seconds
from callscope.operators import ingest
from callscope.sources.tables import Sources

RANGE = DateRange.of("2024-03-01", "2024-03-31")

def test_parse_day_and_range_checks():
    assert parse_day("2024-3-1") == dt.date(2024, 3, 1)
    assert parse_day(" 2024-03-31 ") == dt.date(2024, 3, 31)
    with pytest.raises(ValueError):
        parse_day("2024-02-30")
    with pytest.raises(ValueError):
        parse_day("31/03/2024")
    with pytest.raises(ValueError):
        DateRange.of("2024-03-31", "2024-03-01")
    with pytest.raises(ValueError):
        DateRange.of("2024-03-01", "2024-03-02", end_bound="noon")


def test_whole_seconds_truncates_toward_zero(spark):
    values = [12.7, -1.7, 0.99, 0.0, float("nan"), float("inf"), -float("inf"),
              3e9, 2147483647.9, -2147483648.9, -2147483649.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(whole_seconds(F.col("x"))).collect()]
    assert got == [12, -1, 0, 0, None, None, None, None, 2147483647, -2147483648, None]
    text = spark.createDataFrame([(" 12 ",), ("12.7",), ("abc",), (None,)], "x string")
    got = [r[0] for r in text.select(whole_seconds(F.col("x"), text.schema[0].dataType)).collect()]
    assert got == [12, None, None, None]


def _queue(spark, rows):
    return spark.createDataFrame(rows, schemas.QUEUE_CALLS)


def _segments(spark, rows):
    return spark.createDataFrame(rows, schemas.SEGMENTS)


def q_row(callid, ts, **kw):
    base = dict(callid=callid, caller_id="5511", transfer=None, status="COMPLETEAGENT",
                timestamp=ts, queue="600", position=1, original_position=1, key_pressed=None,
                holdtime=5, duration=60, agente="SIP/105")
    base.update(kw)
    return tuple(base[f.name] for f in schemas.QUEUE_CALLS)


def test_range_rules(spark):
    ts = [dt.datetime(2024, 3, 9, 23, 59, 59), dt.datetime(2024, 3, 10), dt.datetime(2024, 3, 12),
          dt.datetime(2024, 3, 12, 0, 0, 1), dt.datetime(2024, 3, 12, 23, 59, 59),
          dt.datetime(2024, 3, 13)]
    q = _queue(spark, [q_row(f"c{i}", t) for i, t in enumerate(ts)])
    whole = {r[0] for r in ingest.calls_in_range(q, DateRange.of("2024-03-10", "2024-03-12")).collect()}
    midnight = {r[0] for r in ingest.calls_in_range(
        q, DateRange.of("2024-03-10", "2024-03-12", "midnight")).collect()}
    assert whole == {"c1", "c2", "c3", "c4"}
    assert midnight == {"c1", "c2"}


def test_validation_reasons_in_check_order(spark):
    t = dt.datetime(2024, 3, 5, 10)
    q = _queue(spark, [
        q_row("ok", t, holdtime=None),
        q_row("nulls", t, caller_id=None, status=None, queue=None, duration=None),
        q_row("long", t, transfer="x" * 31, agente="y" * 31, queue="q" * 26),
        q_row("x" * 33, t),
        q_row("ok", t, queue="601"),   # the call was re-queued: every utterance pairs twice
    ])
    s = _segments(spark, [
        (1, "ok", "A", None, 3.5, None),
        (2, "ok", "", -1.5, float("nan"), "oi"),
        (3, "nulls", "AB", 1.0, 2.0, "a"),
        (4, "long", "b", 1.0, 2.0, "a"),
        (5, "x" * 33, None, 1e12, 2.0, "a"),
    ])
    rows = ingest.import_rows(s, q, DateRange.of("2024-03-01", "2024-03-31")).collect()
    reasons = sorted((r["segment_id"], r["queue"], tuple(r["reasons"])) for r in rows)
    assert reasons == [
        (1, "600", ()), (1, "601", ()),
        (2, "600", ("end_time",)), (2, "601", ("end_time",)),
        (3, None, ("caller_id", "status", "queue", "duration", "speaker")),
        (4, "q" * 26, ("transfer", "queue", "agente")),
        (5, "600", ("callid", "start_time")),
    ]
    first = next(r for r in rows if r["segment_id"] == 1 and r["queue"] == "600")
    assert (first["holdtime"], first["start_time"], first["end_time"]) == (0, 0, 3)
    staged = ingest.staged_rows(ingest.import_rows(s, q, DateRange.of("2024-03-01", "2024-03-31")))
    assert staged.columns == [f.name for f in schemas.STAGED_SEGMENTS]
    assert staged.count() == 2


def test_semi_join_does_not_fan_out(spark):
    t = dt.datetime(2024, 3, 6, 8)
    q = _queue(spark, [q_row("a", t), q_row("a", t, queue="601"), q_row("b", dt.datetime(2024, 2, 1))])
    s = _segments(spark, [(1, "a", "A", 0.0, 1.0, "x"), (1, "a", "A", 0.0, 1.0, "x"),
                          (2, "b", "B", 0.0, 1.0, "y"), (3, "A", "B", 0.0, 1.0, "case differs")])
    rng = DateRange.of("2024-03-05", "2024-03-20")
    assert sorted(r["id"] for r in ingest.semi_join_segments(s, q, rng).collect()) == [1, 1]
    assert ingest.join_segments_calls(s, q).count() == 5
    raw = ingest.copy_raw_segments(s, q, rng).collect()
    assert raw[0]["speaker"] == "A" and "end_time" in raw[0].asDict()


def test_text_offsets_default_then_convert(spark):
    t = dt.datetime(2024, 3, 5, 10)
    q = _queue(spark, [q_row("c", t)])
    s = spark.createDataFrame(
        [(1, "c", "A", "", " 7 "), (2, "c", "B", None, "12"), (3, "c", "A", "abc", "1"),
         (4, "c", "A", "12.7", "20")],
        "id bigint, uniqueid string, speaker string, start string, end string")
    s = s.withColumn("text", F.lit("oi"))
    rows = ingest.import_rows(s, q, DateRange.of("2024-03-01", "2024-03-31")).collect()
    got = {r["segment_id"]: (r["start_time"], r["end_time"], tuple(r["reasons"])) for r in rows}
    assert got == {1: (0, 7, ()), 2: (0, 12, ()), 3: (None, 1, ("start_time",)),
                   4: (None, 20, ("start_time",))}


def test_rejected_text_offsets_fit_the_quarantine_schema(spark):
    q = _queue(spark, [q_row("c", dt.datetime(2024, 3, 5, 10))])
    s = spark.createDataFrame([(1, "c", "A", "abc", "2.5", "oi")],
                              "id bigint, uniqueid string, speaker string, start string, "
                              "end string, text string")
    rejected = ingest.rejected_rows(ingest.import_rows(s, q, DateRange.of("2024-03-01", "2024-03-31")))
    row = rejected.collect()[0]
    assert (row["start"], row["end"], row["reasons"]) == (None, 2.5, ["start_time", "end_time"])
    assert rejected.schema["start"].dataType.typeName() == "double"


def test_staged_and_rejected_rows_partition_the_joined_rows(spark, data_dir):
    """Every joined row is either staged or rejected, once, on the tables with odd rows."""
    src = Sources.from_folder(spark, os.path.join(data_dir, "odd"))
    validated = ingest.import_rows(src.segments, src.queue_calls, RANGE)
    joined = ingest.join_segments_calls(src.segments, ingest.calls_in_range(src.queue_calls, RANGE))

    def keyed(df, seg, call):
        return Counter((r[0], r[1]) for r in df.select(seg, call).collect())

    staged = keyed(ingest.staged_rows(validated), "segment_id", "callid")
    rejected = keyed(ingest.rejected_rows(validated), "segment_id", "callid")
    assert staged + rejected == keyed(joined, "id", "uniqueid")
    assert rejected and staged
