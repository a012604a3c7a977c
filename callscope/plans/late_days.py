"""Rebuild only the call days touched by late utterances.

Late utterances are joined to the queue records of the range to find the
call days they belong to.  Those days are imported again from the sources
and re-assembled; staged rows, rejects and calls of other days stay as
stored, because each write replaces only the days present in its output.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.dates import DateRange
from callscope.operators import assemble, ingest
from callscope.plans.pipeline import CALL_ORDER, day_buckets, with_call_keys
from callscope.sources.tables import Sources
from callscope.sources.warehouse import Warehouse


def touched_days(late_segments: DataFrame, queue_calls: DataFrame, rng: DateRange) -> list[dt.date]:
    """Call days of the range that late utterances belong to (at most the range length)."""
    q = ingest.calls_in_range(queue_calls, rng).select("callid", F.to_date("timestamp").alias("date"))
    late = late_segments.select(F.col("uniqueid").alias("callid")).distinct()
    return sorted(r["date"] for r in q.join(late, "callid", "left_semi").select("date").distinct().collect())


def reassemble_late_days(sources: Sources, late_segments: DataFrame, wh: Warehouse,
                         rng: DateRange) -> list[dt.date]:
    """Re-import and re-assemble the days late utterances touch; return those days."""
    if not rng.whole_days:
        raise ValueError("rebuilding days overwrites them and needs whole days, "
                         "not the midnight rule")
    days = touched_days(late_segments, sources.queue_calls, rng)
    if not days:
        return days
    in_days = F.col("date").isin(*days)
    # One timestamp window per touched day, so the day filter reaches the scan.
    windows = [DateRange.of(d, d).timestamp_filter("timestamp") for d in days]
    queue = sources.queue_calls.where(reduce(lambda a, b: a | b, windows))
    validated = ingest.import_rows(sources.segments, queue, rng).where(in_days)
    wh.write_days("imported_segments", ingest.imported_rows(validated), rng)
    staged = wh.table("staged_segments").where(in_days)
    calls = with_call_keys(assemble.assemble(staged, buckets=day_buckets(wh, rng)))
    wh.write_days("calls", calls, rng, sort_within=CALL_ORDER, together=True)
    return days
