"""Parallel reads of the telephony database over JDBC.

The utterance view is split on its numeric ``id`` into ``num_partitions``
ranges; the queue view is split with one predicate per calendar day of the
requested range, so each task reads one day and the range filter runs in
the database.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from callscope import schemas


def typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` in its types.

    Databases may spell column names in capitals.  Some extracts deliver offsets as text.  Text stays text, for the import to
    fill in defaults and reject what is not a number; other values that do not fit
    become NULL.
    """
    found = {f.name.lower(): f.dataType for f in df.schema}

    def column(field: T.StructField):
        keep = isinstance(found[field.name], T.StringType) and field.name in ("start", "end")
        value = df[field.name] if keep else df[field.name].try_cast(field.dataType)
        return value.alias(field.name)

    return df.select(*[column(f) for f in schema])


def read_segments_jdbc(spark: SparkSession, url: str, table: str, lower_id: int,
                       upper_id: int, num_partitions: int,
                       properties: dict[str, str] | None = None) -> DataFrame:
    """Utterances read in ``num_partitions`` id ranges."""
    df = spark.read.jdbc(url, table, column="id", lowerBound=lower_id, upperBound=upper_id,
                         numPartitions=num_partitions, properties=properties or {})
    return typed(df, schemas.SEGMENTS)


def read_queue_calls_jdbc(spark: SparkSession, url: str, table: str, first_day: dt.date,
                          last_day: dt.date,
                          properties: dict[str, str] | None = None) -> DataFrame:
    """Queue records read with one predicate per day from ``first_day`` to ``last_day``."""
    days = (last_day - first_day).days + 1
    predicates = []
    for i in range(days):
        day = first_day + dt.timedelta(days=i)
        nxt = day + dt.timedelta(days=1)
        predicates.append(f"timestamp >= '{day:%Y-%m-%d} 00:00:00' "
                          f"AND timestamp < '{nxt:%Y-%m-%d} 00:00:00'")
    df = spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})
    return typed(df, schemas.QUEUE_CALLS)
