"""Analyse stored calls again after the questions to the model have changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope import schemas
from callscope.operators import answers
from callscope.plans import pipeline
from callscope.session import stored
from callscope.sources.warehouse import Warehouse


def reanalyze_calls(wh: Warehouse, calls: DataFrame, client_factory, since: dt.datetime,
                    **request_options) -> DataFrame:
    """Send the analysed calls among ``calls`` again; return the ``callid`` of those with new answers.

    ``since`` is the time (UTC) at which the questions changed: only replies
    requested from then on count.  They are stored slice by slice, so after a stop
    the same call sends only what has no reply yet.  Where the new reply parses,
    one row takes the place of all stored analyses of the call.  Otherwise these stay,
    and a reply that does not parse goes to the quarantine.
    ``request_options`` are those of :func:`callscope.plans.pipeline.request_analyses`.
    """
    analysed = wh.table("analyses").select("callid").distinct()
    nothing = [wh.spark.createDataFrame([], s) for s in (schemas.CALL_ANALYSES, schemas.MODEL_REPLIES)]
    replies = pipeline.request_analyses(calls.join(analysed, "callid", "left_semi"), *nothing, wh, client_factory,
                                        since=since, **request_options)
    new = replies.where(F.col("requested_at") >= F.lit(since).cast("timestamp_ntz"))
    parsed = answers.parse_latest(answers.latest_replies(new)).join(analysed, "callid", "left_semi")
    parsed = stored(parsed, "new-answers")
    good, bad = answers.split_parsed(parsed)
    wh.replace_calls("analyses", good, pipeline.with_new_ids(wh.table("analyses"), good))
    pipeline.quarantine(wh, parsed, bad)
    return good.select("callid")
