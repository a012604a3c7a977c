"""Calls that one analyst seems to have held at the same time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.operators.report import analyst_match

BIN_SECONDS = 900


def overlapping_calls(queue_calls: DataFrame, analysts: DataFrame, bin_seconds: int = BIN_SECONDS) -> DataFrame:
    """``analyst_id, callid_a, callid_b, shared_s`` of every pair of calls whose talks share time.

    A talk starts when the hold time is over and lasts the record's duration.  A
    call counts once per analyst, through the talk that starts first, then the
    longest.  Records without an analyst or without talk are left out.

    Two talks overlap when the later one starts during the other.  So a talk is
    looked up in the one time bin in which it starts, among the talks that reach
    into that bin, and each pair meets once.  The bins also part the calls of an
    analyst with very many of them.
    """
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    second = 1_000_000
    rows = analyst_match(queue_calls.where("duration > 0"), analysts).where("analyst_id is not null").select(
        "analyst_id", "callid", (F.col("duration").cast("long") * second).alias("us"),
        (F.timestamp_diff("MICROSECOND", epoch, F.col("timestamp"))
         + F.coalesce("holdtime", F.lit(0)).cast("long") * second).alias("start"))
    talks = rows.groupBy("analyst_id", "callid").agg(F.min(F.struct("start", -F.col("us"))).alias("t")).select(
        "analyst_id", "callid", F.col("t.start").alias("start"), (F.col("t.start") - F.col("t.col2")).alias("end"))

    size = bin_seconds * second
    first_bin = F.floor(F.col("start") / size)
    reaching = talks.withColumn("bin", F.explode(F.sequence(first_bin, F.floor((F.col("end") - 1) / size))))
    starting = talks.select("analyst_id", first_bin.alias("bin"), F.col("callid").alias("later"),
                            F.col("start").alias("later_start"), F.col("end").alias("later_end"))
    before = F.struct("start", "callid") < F.struct("later_start", "later")
    pairs = reaching.join(starting, ["analyst_id", "bin"]).where(before & (F.col("later_start") < F.col("end")))
    return pairs.select("analyst_id", F.least("callid", "later").alias("callid_a"),
                        F.greatest("callid", "later").alias("callid_b"),
                        ((F.least("end", "later_end") - F.col("later_start")) / second).alias("shared_s"))
