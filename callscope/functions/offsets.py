"""Utterance offsets as whole seconds.

An offset is truncated toward zero (``12.7 -> 12``, ``-1.7 -> -1``).  A value
that is not finite, or whose truncation does not fit a 32-bit int, has no
whole-second form and gives NULL, which staging rejects.  Text offsets are
accepted when they hold an integer, optionally padded with spaces; a
fractional text such as ``'12.7'`` is not an integer and gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT_MIN = -2147483648.0
_INT_MAX = 2147483647.0


def whole_seconds(c: Column, dtype: T.DataType = T.DoubleType()) -> Column:
    """Truncate an offset column toward zero to ``int``; NULL when it cannot be."""
    if isinstance(dtype, T.StringType):
        text = F.trim(c)
        is_int = text.rlike(r"^[+-]?[0-9]+$")
        return F.when(is_int, text.try_cast("int"))
    if isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("int")
    x = c.cast("double")
    fits = (~F.isnan(x)) & (x > F.lit(_INT_MIN - 1.0)) & (x < F.lit(_INT_MAX + 1.0))
    return F.when(fits, x.cast("int"))


def zero_if_missing(c: Column, zero: object = 0) -> Column:
    """NULL becomes ``zero`` (the defaults of staging)."""
    return F.coalesce(c, F.lit(zero))
