"""Time-ordered measures of calls and callers.

* :func:`talk_balance`: how long each side of a call spoke, both at once and nobody;
* :func:`repeat_contacts`: whether a caller rang again soon after an analysed call;
* :func:`caller_journeys`: how often a caller tried before an agent answered.

All need a later row in time.  One call or caller may hold a large share of all
rows, so rows are ordered within slices of time, in parallel, and only one row per
slice is ordered for the whole call or caller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.text import AGENT_CODES, CUSTOMER_CODES, strip_ws

SLICE_MS = 600_000
INT_MIN, INT_MAX = -2147483648.0, 2147483647.0


def talk_balance(segments: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """``uniqueid, agent_ms, customer_ms, both_ms, silence_ms`` of every call with a usable utterance.

    An utterance is usable when both offsets are finite and fit a 32-bit int, and
    it ends after it starts.  Time that one side covers several times counts
    once.  Silence lies between the first start and the last end; an utterance of
    any speaker, NULL included, breaks it.
    """
    def side(codes: tuple[str, ...]) -> Column:
        return F.coalesce(F.col("speaker").isin(*codes), F.lit(False)).cast("int")

    usable = F.lit(True)
    for name in ("start", "end"):  # NaN is above every number, so the range excludes it
        usable = usable & F.col(name).between(INT_MIN, INT_MAX)
    spoken = segments.where(usable).select(
        "uniqueid", side(AGENT_CODES).alias("agent"), side(CUSTOMER_CODES).alias("customer"),
        *[F.round(F.col(c) * 1000).cast("long").alias(c) for c in ("start", "end")]).where("end > start")
    # Speakers at work change by one at each start and end.
    changes = spoken.select("uniqueid", "agent", "customer",
                            F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
                                             F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))))
    points = changes.groupBy("uniqueid", F.floor(F.col("at") / slice_ms).alias("slice"), "at").agg(
        F.sum(F.col("agent") * F.col("step")).alias("agent"),
        F.sum(F.col("customer") * F.col("step")).alias("customer"), F.sum("step").alias("any"))

    sides = ("agent", "customer", "any")
    in_call = Window.partitionBy("uniqueid").orderBy("slice")
    earlier = in_call.rowsBetween(Window.unboundedPreceding, -1)
    slices = points.groupBy("uniqueid", "slice").agg(F.min("at").alias("first"), *[F.sum(c).alias(c) for c in sides])
    slices = slices.select("uniqueid", "slice", F.lead("first").over(in_call).alias("next_slice"),
                           *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in sides])
    in_slice = Window.partitionBy("uniqueid", "slice").orderBy("at")
    active = points.join(slices, ["uniqueid", "slice"]).select(
        "uniqueid", (F.coalesce(F.lead("at").over(in_slice), "next_slice") - F.col("at")).alias("ms"),
        *[(F.sum(c).over(in_slice) + F.col(f"{c}_before") > 0).alias(c) for c in sides])

    def total(when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col("ms"))), F.lit(0)).cast("long")

    return active.groupBy("uniqueid").agg(
        total(F.col("agent")).alias("agent_ms"), total(F.col("customer")).alias("customer_ms"),
        total(F.col("agent") & F.col("customer")).alias("both_ms"), total(~F.col("any")).alias("silence_ms"))


def _calls_of_callers(queue_calls: DataFrame, caller: Column | None, *more: Column) -> DataFrame:
    """``callid, at, caller, hour`` of every call with a known caller, by its earliest queue record.

    ``more`` are sums over all queue records of a call.
    """
    caller = F.col("caller_id") if caller is None else caller
    known = queue_calls.where(F.col("caller_id") != "anonymous")
    return (known.groupBy("callid").agg(F.min(F.struct("timestamp", "caller_id")).alias("r"), *more)
            .select("*", F.col("r.timestamp").alias("at"), F.col("r.caller_id").alias("caller_id")).drop("r")
            .select("*", caller.alias("caller"), F.date_trunc("hour", "at").alias("hour")).drop("caller_id"))


def _resolved(call_analyses: DataFrame) -> DataFrame:
    """``callid, resolved``: whether one of the stored analyses of a call says so."""
    return call_analyses.groupBy("callid").agg(
        F.max(F.coalesce(F.lower(strip_ws(F.col("problema_resolvido"))) == "sim", F.lit(False))).alias("resolved"))


def repeat_contacts(queue_calls: DataFrame, call_analyses: DataFrame, caller: Column | None = None,
                    days: int = 7) -> DataFrame:
    """``callid, resolved, next_callid`` of every analysed call with a known caller.

    ``next_callid`` is the caller's next call when it came within ``days``, else
    NULL.  A call counts once, through its earliest queue record.  ``caller``
    tells whose calls belong together, by default the calling number; records
    without a number or with a hidden one are left out.
    """
    calls = _calls_of_callers(queue_calls, caller)
    of_caller = Window.partitionBy("caller").orderBy("hour")
    hours = (calls.groupBy("caller", "hour").agg(F.min(F.struct("at", "callid")).alias("first"))
             .select("caller", "hour", F.lead("first").over(of_caller).alias("later")))
    in_hour = Window.partitionBy("caller", "hour").orderBy("at", "callid")
    follow = calls.join(hours, ["caller", "hour"]).select(
        "callid", "at", F.coalesce(F.lead(F.struct("at", "callid")).over(in_hour), "later").alias("next"))
    soon = F.col("next.at") <= F.col("at") + F.make_dt_interval(F.lit(days))
    return follow.join(_resolved(call_analyses), "callid").select(
        "callid", "resolved", F.when(soon, F.col("next.callid")).alias("next_callid"))


def caller_journeys(queue_calls: DataFrame, call_analyses: DataFrame, caller: Column | None = None) -> DataFrame:
    """``first_callid, tries, answered_callid, wait_s, resolved`` of every run of unanswered calls.

    A run of one caller ends with the call that an agent answered; without one,
    ``answered_callid`` and ``wait_s`` are NULL.  ``wait_s`` are the whole seconds
    between the first call and that call.  ``resolved`` is NULL if it has no stored
    analysis.  Calls and callers count as in :func:`repeat_contacts`.

    Unanswered calls belong together when the same answered call comes next, so they
    are counted without putting all calls of a caller in order.
    """
    answered = F.max(F.coalesce(F.col("duration") > 0, F.lit(False))).alias("answered")
    calls = _calls_of_callers(queue_calls, caller, answered)
    reached = F.when(F.col("answered"), F.struct("at", "callid"))
    later_hours = Window.partitionBy("caller").orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    hours = calls.groupBy("caller", "hour").agg(F.min(reached).alias("reached")).select(
        "caller", "hour", F.first("reached", ignorenulls=True).over(later_hours).alias("later"))
    rest_of_hour = (Window.partitionBy("caller", "hour").orderBy("at", "callid")
                    .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    runs = (calls.withColumn("reached", F.first(reached, ignorenulls=True).over(rest_of_hour))
            .join(hours, ["caller", "hour"]).where(~F.col("answered"))
            .groupBy("caller", F.coalesce("reached", "later").alias("reached"))
            .agg(F.min(F.struct("at", "callid")).alias("first"), F.count("*").alias("tries")))
    found = runs.select(F.col("first.callid").alias("first_callid"), "tries", F.col("reached.callid").alias("callid"),
                        F.timestamp_diff("SECOND", F.col("first.at"), F.col("reached.at")).alias("wait_s"))
    return found.join(_resolved(call_analyses), "callid", "left").select(
        "first_callid", "tries", F.col("callid").alias("answered_callid"), "wait_s", "resolved")
