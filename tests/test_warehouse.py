"""Warehouse writes: day overwrite, append parity, key-checked appends and table creation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callscope import schemas
from callscope.functions.dates import DateRange
from callscope.plans import pipeline
from callscope.session import fresh_folder
from callscope.sources.tables import Sources
from callscope.sources.warehouse import CORE_TABLES, Warehouse


def local(path):
    """The local file path of a ``file:`` URI."""
    return path[len("file:"):] if path.startswith("file:") else path


def calls(spark, days, text="x"):
    rows = [(f"k{i}", f"c{i}", "1", None, "S", d, "600", 0, 1, None, 0, 1, text)
            for i, d in enumerate(days)]
    return spark.createDataFrame(rows, schemas.CALLS)


def test_ensure_tables_twice(spark):
    wh = Warehouse(spark, fresh_folder(spark, "ensure-test"))
    assert sorted(wh.ensure_tables()) == sorted(CORE_TABLES)
    assert wh.ensure_tables() == []


def test_overwrite_replaces_only_written_days(spark):
    wh = Warehouse(spark, fresh_folder(spark, "days-test"))
    rng = DateRange.of("2024-03-01", "2024-03-03")
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    wh.write_days("calls", calls(spark, [d1, d2, d2]), rng)
    wh.write_days("calls", calls(spark, [d2], text="new"), rng)
    rows = wh.table("calls").collect()
    assert sorted((r["date"], r["text"]) for r in rows) == [(d1, "x"), (d2, "new")]
    wh.write_days("calls", calls(spark, [d1]), rng, mode="append")
    assert wh.table("calls").where(F.col("date") == d1).count() == 2
    with pytest.raises(ValueError):
        wh.write_days("calls", calls(spark, [d1]),
                      DateRange.of("2024-03-01", "2024-03-03", "midnight"))


def test_import_writes_one_table_read_as_staged_and_rejected(spark):
    wh = Warehouse(spark, fresh_folder(spark, "import-test"))
    wh.ensure_tables()
    rng = DateRange.of("2024-03-01", "2024-03-31")
    queue = spark.createDataFrame(
        [("a", "551", None, "COMPLETEAGENT", dt.datetime(2024, 3, 1, 9), "600", 1, 1, None, 0, 30, "SIP/101"),
         ("b", "551", None, "COMPLETEAGENT", dt.datetime(2024, 3, 2, 9), "600", 1, 1, None, 0, None, "SIP/101")],
        schemas.QUEUE_CALLS)
    segments = spark.createDataFrame(
        [(1, "a", "A", 0.5, 2.0, "oi"), (2, "a", "AB", 1.0, 2.0, "longo"), (3, "b", "B", 0.0, 1.0, "sem duração")],
        schemas.SEGMENTS)
    pipeline.import_segments(Sources(segments, queue, None, None, None, None), wh, rng)
    staged = wh.table("staged_segments")
    assert staged.columns == [f.name for f in schemas.STAGED_SEGMENTS]
    assert [(r["segment_id"], r["start_time"]) for r in staged.collect()] == [(1, 0)]
    rejected = {r["segment_id"]: r["reasons"] for r in wh.table("rejected_segments").collect()}
    assert rejected == {2: ["speaker"], 3: ["duration"]}
    with pytest.raises(ValueError):
        wh.write_days("staged_segments", staged, rng)

    # A row that was rejected is corrected and a valid one broken: both leave their old place.
    swapped = segments.withColumn("speaker", F.when(F.col("id") == 2, "A").otherwise("AB"))
    pipeline.import_segments(Sources(swapped, queue, None, None, None, None), wh, rng)
    assert [r["segment_id"] for r in wh.table("staged_segments").collect()] == [2]
    assert sorted(r["segment_id"] for r in wh.table("rejected_segments").collect()) == [1, 3]


def test_dimensions_and_analyses_merge_are_idempotent(spark):
    wh = Warehouse(spark, fresh_folder(spark, "merge-test"))
    wh.ensure_tables()
    analysts = spark.createDataFrame([(1, "Ana ", "700", None), (2, "Bia", "701", "2")], schemas.ANALYSTS)
    teams = spark.createDataFrame([(700, "Suporte")], schemas.TEAMS)
    pipeline.seed_dimensions(wh, analysts, teams)
    pipeline.seed_dimensions(wh, analysts, teams)
    assert sorted(tuple(r) for r in wh.table("analysts").collect()) == sorted(tuple(r) for r in analysts.collect())
    stored = spark.createDataFrame([(10, "old", "p", "s", "t", "e", "f", "SIM")] * 2, schemas.CALL_ANALYSES)
    pipeline.seed_analyses(wh, stored)
    reply = '{"choices": [{"message": {"content": "1-a 2-b 3-c 4-d 5-e 6-f"}}]}'
    replies = spark.createDataFrame(
        [(c, dt.datetime(2024, 4, 1), 1, 200, reply, None) for c in ("old", "new1", "new2")],
        schemas.MODEL_REPLIES)
    pipeline.store_analyses(wh, replies)
    pipeline.store_analyses(wh, replies)
    rows = wh.table("analyses").collect()
    assert sorted(r["callid"] for r in rows) == ["new1", "new2", "old", "old"]
    added = [r["id"] for r in rows if r["callid"] != "old"]
    assert len(set(added)) == 2 and min(added) > 10


def test_days_are_stored_in_small_files(spark):
    wh = Warehouse(spark, fresh_folder(spark, "codec-test"))
    wh.write_days("calls", calls(spark, [dt.date(2024, 3, 1)]))
    assert all(".zstd." in name for name in wh.table("calls").inputFiles())
