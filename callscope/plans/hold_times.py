"""Waiting times per queue for any range of days, from small daily summaries.

Each queue and day has one KLL quantile sketch.  Sketches merge, so the quantiles
of a month need 31 small rows per queue instead of all its calls, and loading a day
again replaces that day's sketches only.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.dates import DateRange
from callscope.sources.warehouse import Warehouse

# Ranks are then off by less than 0.5% of the rows in 99 of 100 merged sketches.
SKETCH_SIZE = 1024
SHARES = (0.5, 0.9, 0.99)


def summarise_days(queue_calls: DataFrame) -> DataFrame:
    """``date, queue, calls, sketch`` of the different queue records; a missing hold time is 0."""
    rows = queue_calls.dropDuplicates().select(
        F.to_date("timestamp").alias("date"), "queue", F.coalesce("holdtime", F.lit(0)).cast("long").alias("holdtime"))
    return rows.groupBy("date", "queue").agg(
        F.count("*").alias("calls"), F.kll_sketch_agg_bigint("holdtime", SKETCH_SIZE).alias("sketch"))


def store_hold_times(wh: Warehouse, queue_calls: DataFrame, rng: DateRange) -> None:
    """Replace the stored summaries of every day of the range."""
    rows = queue_calls.where(rng.timestamp_filter("timestamp"))
    wh.write_days("hold_times", summarise_days(rows), rng, every_day=True)


def hold_time_quantiles(wh: Warehouse, ranges: Sequence[DateRange]) -> DataFrame:
    """``first_day, last_day, queue, calls, p50, p90, p99`` from the stored summaries alone."""
    def answer(rng: DateRange) -> DataFrame:
        merged = wh.table("hold_times").where(rng.date_filter("date")).groupBy("queue").agg(
            F.sum("calls").alias("calls"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
        return merged.select(
            F.lit(rng.first).alias("first_day"), F.lit(rng.last).alias("last_day"), "queue", "calls",
            *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("int").alias(f"p{q * 100:.0f}") for q in SHARES])

    return reduce(DataFrame.unionAll, [answer(rng) for rng in ranges])
