"""Lasting changes in how often a problem type comes up, such as after a release."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.dates import DateRange
from callscope.functions.text import strip_ws
from callscope.operators.problem_types import TYPES

LEAST_DAYS = 7  # on both sides, so that weekends do not look like changes
LEAST_SCORE = 12.0  # reached by chance in one month of two hundred, for each type


def _fit(calls: Column, days: Column) -> Column:
    """Log-likelihood of ``calls`` spread evenly over ``days``, but for terms that no split changes."""
    return F.when(calls > 0, calls * F.log(calls / days)).otherwise(0.0)


def problem_shifts(queue_calls: DataFrame, call_analyses: DataFrame, rng: DateRange,
                   types: Sequence[str] = TYPES) -> DataFrame:
    """Per problem type, the day of the range from which its daily number of calls differs most from before.

    Columns: ``tipo_problema, first_day, calls_before, calls_after`` (per day),
    ``score`` and ``changed``.  The score compares one rate for all days with one
    on each side of the day; ``changed`` is true if it is too high for chance.  A
    call counts once per type, on the day of its first queue record in the range.
    Equal scores go to the earlier day.  Types without calls in the range, other
    types than ``types``, and ranges of less than two weeks give no rows.
    """
    first_days = queue_calls.where(rng.timestamp_filter("timestamp")).groupBy("callid").agg(
        F.to_date(F.min("timestamp")).alias("day"))
    names = F.create_map(*[F.lit(part) for name in types for part in (name.lower(), name)])
    typed = call_analyses.select("callid", names[F.lower(strip_ws(F.col("tipo_problema")))].alias("tipo_problema"))
    per_day = (typed.where(F.col("tipo_problema").isNotNull()).distinct().join(first_days, "callid")
               .groupBy("tipo_problema", "day").agg(F.count("*").alias("calls")))

    # From here on there is at most one row per type and day.
    every_day = F.explode(F.sequence(F.lit(rng.first), F.lit(rng.last)))
    counts = per_day.groupBy("tipo_problema").agg(F.map_from_entries(F.collect_list(F.struct("day", "calls"))).alias("calls"))
    days = counts.select("tipo_problema", "calls", every_day.alias("first_day")).withColumn(
        "calls", F.coalesce(F.col("calls")[F.col("first_day")], F.lit(0)))
    of_type = Window.partitionBy("tipo_problema")
    earlier = of_type.orderBy("first_day").rowsBetween(Window.unboundedPreceding, -1)
    sides = days.select("tipo_problema", "first_day", F.sum("calls").over(earlier).alias("a"), F.count("*").over(earlier).alias("m"),
                        F.sum("calls").over(of_type).alias("all"), F.count("*").over(of_type).alias("days"))
    sides = sides.withColumn("b", F.col("all") - F.col("a")).withColumn("n", F.col("days") - F.col("m"))
    a, b, m, n = (F.col(c) for c in "abmn")
    score = F.round(2 * (_fit(a, m) + _fit(b, n) - _fit(F.col("all"), F.col("days"))), 6)
    best = Window.partitionBy("tipo_problema").orderBy(F.desc("score"), "first_day")
    return (sides.where((m >= LEAST_DAYS) & (n >= LEAST_DAYS)).withColumn("score", score)
            .withColumn("place", F.row_number().over(best)).where("place = 1")
            .select("tipo_problema", "first_day", (a / m).alias("calls_before"), (b / n).alias("calls_after"), "score",
                    (F.col("score") >= LEAST_SCORE).alias("changed")))
