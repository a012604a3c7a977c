"""Continuous import with a replayed batch, and the rebuild of days touched by late rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from callscope import schemas
from callscope.functions.dates import DateRange
from callscope.plans import late_days, pipeline
from callscope.session import fresh_folder
from callscope.sources.tables import Sources
from callscope.sources.warehouse import Warehouse

RANGE = DateRange.of("2024-03-01", "2024-03-31")
KEYS = list(schemas.CALL_KEYS)


def queue(spark):
    rows = [("a", dt.datetime(2024, 3, 1, 9)), ("b", dt.datetime(2024, 3, 2, 9)),
            ("c", dt.datetime(2024, 3, 3, 9)), ("c", dt.datetime(2024, 3, 3, 9))]
    full = [(cid, "551", None, "COMPLETEAGENT", ts, "600", 1, 1, None, None, 30, "SIP/101")
            for cid, ts in rows]
    return spark.createDataFrame(full, schemas.QUEUE_CALLS)


def drops(spark):
    """Three arrivals: the second carries late lines of call a; one line is invalid."""
    first = [(1, "a", "A", 0.0, 2.0, "oi"), (2, "b", "B", 1.0, 3.0, "bom dia"),
             (3, "a", "B", 2.5, 4.0, None)]
    second = [(4, "a", "A", 5.0, 6.0, "linha tardia"), (5, "b", None, 7.0, 8.0, "sem falante"),
              (6, "b", "AB", 1.0, 2.0, "rejeitada")]
    third = [(7, "c", "1", 0.0, 1.0, "olá"), (8, "x", "A", 0.0, 1.0, "sem fila")]
    return [spark.createDataFrame(d, schemas.SEGMENTS) for d in (first, second, third)]


def local(path):
    """The local file path of a ``file:`` URI, as the checkpoint folder is named."""
    return path[len("file:"):] if path.startswith("file:") else path


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def batch_calls(spark, segments):
    src = Sources(segments, queue(spark), None, None, None, None)
    return pipeline.calls_from_sources(src, RANGE)


def test_late_days_rebuild_only_touched_days(spark):
    wh = Warehouse(spark, fresh_folder(spark, "late-test"))
    wh.ensure_tables()
    parts = drops(spark)
    early = parts[0].unionByName(parts[2])
    src_early = Sources(early, queue(spark), None, None, None, None)
    pipeline.import_segments(src_early, wh, RANGE)
    pipeline.assemble_calls(wh, RANGE)
    day3_dir = local(f"{wh.path('calls')}/date=2024-03-03")
    day3_files = sorted(os.listdir(day3_dir))

    everything = early.unionByName(parts[1])
    src = Sources(everything, queue(spark), None, None, None, None)
    days = late_days.reassemble_late_days(src, parts[1], wh, RANGE)
    assert days == [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    assert sorted(os.listdir(day3_dir)) == day3_files
    cols = KEYS + ["start_time", "end_time", "text"]
    assert rows_of(wh.table("calls").drop("id"), cols) == rows_of(batch_calls(spark, everything), cols)
    with pytest.raises(ValueError):
        late_days.reassemble_late_days(src, parts[1], wh, DateRange.of("2024-03-01", "2024-03-31", "midnight"))


class RecordingWarehouse(Warehouse):
    """Remembers which tables were written from where their rows lay, and whether each part lay in one task."""

    def write_days(self, name, df, *args, together=False, **kwargs):
        if together:
            tasks = df.select("date", "bucket", F.spark_partition_id().alias("task"))
            places = tasks.groupBy("date", "bucket").agg(F.count_distinct("task").alias("n"))
            self.__dict__.setdefault("parts", {})[name] = {r["n"] for r in places.collect()}
        super().write_days(name, df, *args, together=together, **kwargs)


def test_assembled_days_are_written_without_moving_calls_again(spark):
    wh = RecordingWarehouse(spark, fresh_folder(spark, "together-test"))
    wh.ensure_tables()
    src = Sources(drops(spark)[0], queue(spark), None, None, None, None)
    pipeline.import_segments(src, wh, RANGE)
    pipeline.assemble_calls(wh, RANGE)
    assert wh.parts == {"calls": {1}}


def test_late_days_are_written_without_moving_calls_again(spark):
    wh = RecordingWarehouse(spark, fresh_folder(spark, "together-test"))
    wh.ensure_tables()
    src = Sources(drops(spark)[0], queue(spark), None, None, None, None)
    late_days.reassemble_late_days(src, drops(spark)[0], wh, RANGE)
    assert wh.parts == {"calls": {1}}
