"""Erase what is stored about callers who ask for it, and keep it from coming back.

A call is forgotten as a whole: its utterances, valid or not, its transcript, the
model's replies and answers, and its part of the search index.  Daily waiting-time
summaries hold no single calls and stay.  The source tables are not changed, so the
ids of forgotten calls are kept, and every later write leaves these calls out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.plans.pipeline import CALL_ORDER, STAGED_ORDER
from callscope.session import stored
from callscope.sources.warehouse import CALL_COLUMN, Warehouse

# Tables whose lost rows are reported, and the column that counts them.
COUNTED = {"staged_segments": "staged", "rejected_segments": "rejected", "calls": "calls",
           "replies": "replies", "analyses": "analyses"}
SORTED = {"imported_segments": STAGED_ORDER, "calls": CALL_ORDER, "calls_stream": CALL_ORDER,
          "index_words": ("word", "uniqueid")}


def forget_callers(wh: Warehouse, queue_calls: DataFrame, callers: DataFrame) -> DataFrame:
    """Erase all calls of ``callers`` (column ``caller_id``); count the rows that each call loses.

    A call belongs to a caller if any of its queue records, of any date, names
    them; ids match exactly, and a NULL matches nothing.  Calls that lose no counted
    row are not returned.  The calls are barred from later writes first, so
    after a stop the job can simply run again; it then counts what was left.
    """
    callids = stored(queue_calls.join(callers.select("caller_id"), "caller_id", "left_semi")
                     .select("callid").distinct(), "forgotten")
    wh.append_new("forgotten_calls", callids, "callid")
    counts = stored(_rows_per_call(wh, callids), "forgotten-rows")
    for name in CALL_COLUMN:
        if wh.exists(name):
            wh.replace_calls(name, callids, sort_within=SORTED.get(name, ()))
    return counts


def _rows_per_call(wh: Warehouse, callids: DataFrame) -> DataFrame:
    found = [wh.table(name).select("callid", F.lit(label).alias("label"))
             for name, label in COUNTED.items() if wh.exists(name)]
    lost = reduce(DataFrame.unionAll, found).join(callids, "callid", "left_semi")
    return lost.groupBy("callid").agg(*[F.count_if(F.col("label") == c).alias(c) for c in COUNTED.values()])
