"""Date ranges of a stage run.

A run covers whole calendar days from ``first`` to ``last``.  Queue records
are selected on their timestamp: by default every moment of the last day is
inside the range; ``end_bound="midnight"`` stops at 00:00:00 of the last day.
Stored tables, which hold dates, are selected with an inclusive date range.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = re.compile(r"^\s*(\d{4})-(\d{1,2})-(\d{1,2})\s*$")
END_BOUNDS = ("day", "midnight")


def parse_day(value: str | dt.date) -> dt.date:
    """A calendar day from ``yyyy-M-d`` text (parts may be unpadded) or a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    match = _DAY.match(str(value))
    if not match:
        raise ValueError(f"not a date in yyyy-M-d form: {value!r}")
    year, month, day = (int(g) for g in match.groups())
    return dt.date(year, month, day)


def parse_date(c: Column) -> Column:
    """Column version of :func:`parse_day`; NULL for text that is not a date."""
    return F.try_to_date(F.trim(c), F.lit("yyyy-M-d"))


@dataclass(frozen=True)
class DateRange:
    first: dt.date
    last: dt.date
    end_bound: str = "day"

    @classmethod
    def of(cls, first: str | dt.date, last: str | dt.date, end_bound: str = "day") -> "DateRange":
        lo, hi = parse_day(first), parse_day(last)
        if lo > hi:
            raise ValueError(f"range starts after it ends: {lo} > {hi}")
        if end_bound not in END_BOUNDS:
            raise ValueError(f"end_bound must be one of {END_BOUNDS}, got {end_bound!r}")
        return cls(lo, hi, end_bound)

    @property
    def whole_days(self) -> bool:
        return self.end_bound == "day"

    def start_ts(self) -> dt.datetime:
        return dt.datetime.combine(self.first, dt.time())

    def end_ts(self) -> dt.datetime:
        """Exclusive end for whole days, inclusive end for the midnight rule."""
        if self.whole_days:
            return dt.datetime.combine(self.last + dt.timedelta(days=1), dt.time())
        return dt.datetime.combine(self.last, dt.time())

    def timestamp_filter(self, ts: Column | str) -> Column:
        """Predicate on a ``timestamp_ntz`` column; literals keep it pushable to Parquet."""
        c = F.col(ts) if isinstance(ts, str) else ts
        lo = F.lit(self.start_ts()).cast("timestamp_ntz")
        hi = F.lit(self.end_ts()).cast("timestamp_ntz")
        return (c >= lo) & ((c < hi) if self.whole_days else (c <= hi))

    def date_filter(self, d: Column | str) -> Column:
        c = F.col(d) if isinstance(d, str) else d
        return c.between(F.lit(self.first), F.lit(self.last))

    def days(self) -> list[dt.date]:
        return [self.first + dt.timedelta(days=i) for i in range((self.last - self.first).days + 1)]


MARCH_2024 = ("2024-03-01", "2024-03-31")
