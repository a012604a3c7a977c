"""The warehouse: path-based Parquet tables written by the stages.

Every write is safe to repeat:

* imported segments and calls are partitioned by ``date`` and written with
  dynamic partition overwrite, so a rerun of a range replaces exactly its
  days and leaves other days untouched.  ``staged_segments`` and
  ``rejected_segments`` are the valid and invalid rows of the imported
  segments, so an import replaces both in one pass;
* analyses, replies and dimensions are appended only for keys not yet present
  (an anti join on the key before the append).  The raw copy is appended as it is;
* ``replace_calls`` deletes or replaces all rows of some calls by rewriting the
  days that hold them.  Appended tables are partitioned by the day of the load for this.

Rows of forgotten calls, listed in ``forgotten_calls``, are never written again.

``mode="append"`` on the partitioned tables appends every run instead,
doubling rows on a rerun.  Overwriting
days is refused under the midnight rule, which covers only a sliver of the
last day and would replace that whole day with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope import schemas
from callscope.functions.dates import DateRange

LOAD_DAY = T.StructField("loaded_on", T.DateType())


def _by_load_day(schema: T.StructType) -> tuple[T.StructType, tuple[str, ...]]:
    return T.StructType([*schema.fields, LOAD_DAY]), (LOAD_DAY.name,)


# Columns as stored, and those that partition the table.
TABLES: dict[str, tuple[T.StructType, tuple[str, ...]]] = {
    "imported_segments": (schemas.IMPORTED_SEGMENTS, ("date",)),
    "calls": (schemas.CALLS, ("date",)),
    "analyses": _by_load_day(schemas.CALL_ANALYSES),
    "responses": _by_load_day(schemas.RESPONSES),
    "unparsed_replies": _by_load_day(schemas.UNPARSED_REPLIES),
    "analysts": (schemas.ANALYSTS, ()),
    "teams": (schemas.TEAMS, ()),
    "raw_segments": _by_load_day(schemas.RAW_SEGMENTS),
    "replies": _by_load_day(schemas.MODEL_REPLIES),
    "staged_stream": (schemas.STAGED_STREAM, ("date", "bucket", "batch_id")),
    "rejected_stream": (schemas.REJECTED_STREAM, ("date", "batch_id")),
    "calls_stream": (schemas.CALLS_STREAM, ("date", "bucket")),
    "hold_times": (schemas.HOLD_TIMES, ("date",)),
    "index_words": (schemas.INDEX_WORDS, ("load", "bucket")),
    "index_utterances": (schemas.INDEX_UTTERANCES, ("load",)),
    "forgotten_calls": (schemas.FORGOTTEN_CALLS, ()),
}

# The column that holds the call id, in every table with rows about single calls.
CALL_COLUMN = {
    "imported_segments": "callid",
    "calls": "callid",
    "analyses": "callid",
    "responses": "callid",
    "unparsed_replies": "callid",
    "replies": "callid",
    "staged_stream": "callid",
    "rejected_stream": "callid",
    "calls_stream": "callid",
    "raw_segments": "uniqueid",
    "index_words": "uniqueid",
    "index_utterances": "uniqueid",
}

# Tables read as one part of the imported segments: (valid, schema).
IMPORTED = "imported_segments"
IMPORT_VIEWS: dict[str, tuple[bool, T.StructType]] = {
    "staged_segments": (True, schemas.STAGED_SEGMENTS),
    "rejected_segments": (False, schemas.REJECTED_SEGMENTS),
}

# Tables every stage expects to exist before it writes.
CORE_TABLES = ("staged_segments", "calls", "analyses", "analysts", "teams")


# A partition that loses all its rows is stored as one row of NULLs, so that it can be replaced.
# This column tells such rows from others.
MARKED = {**CALL_COLUMN, "hold_times": "queue"}


class Warehouse:
    """Tables under one root folder, one sub-folder per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @staticmethod
    def stored(name: str) -> str:
        """The stored table behind ``name`` (itself, or the imported segments)."""
        return IMPORTED if name in IMPORT_VIEWS else name

    def path(self, name: str) -> str:
        return f"{self.root}/{self.stored(name)}"

    def schema(self, name: str) -> T.StructType:
        """The columns that readers see and writers provide."""
        if name in IMPORT_VIEWS:
            return IMPORT_VIEWS[name][1]
        return T.StructType([f for f in TABLES[name][0] if f != LOAD_DAY])

    def exists(self, name: str) -> bool:
        stored = self.stored(name)
        try:
            self.spark.read.schema(TABLES[stored][0]).parquet(self.path(stored)).limit(0).collect()
            return True
        except AnalysisException:
            return False

    def ensure_tables(self, names=CORE_TABLES) -> list[str]:
        """Create each missing table empty, with its schema; return the names created."""
        made: set[str] = set()
        created = []
        for name in names:
            stored = self.stored(name)
            if stored not in made and not self.exists(stored):
                schema, parts = TABLES[stored]
                empty = self.spark.createDataFrame([], schema)
                writer = empty.write.mode("append")
                if parts:
                    writer = writer.partitionBy(*parts)
                writer.parquet(self.path(stored))
                made.add(stored)
            if stored in made:
                created.append(name)
        return created

    def table(self, name: str) -> DataFrame:
        """The table as stored, with its declared column order.

        ``staged_segments`` and ``rejected_segments`` filter the imported
        segments, whose files are sorted by ``valid``.
        """
        df = self._rows(self.stored(name))
        if name in IMPORT_VIEWS:
            df = df.where(F.col("valid") == F.lit(IMPORT_VIEWS[name][0]))
        return df.select(*[f.name for f in self.schema(name)])

    def _rows(self, name: str) -> DataFrame:
        """The rows of a stored table, with all its columns."""
        df = self.spark.read.schema(TABLES[name][0]).parquet(self.path(name))
        return df.where(F.col(MARKED[name]).isNotNull()) if name in MARKED else df

    def without_forgotten(self, df: DataFrame, column: str = "callid") -> DataFrame:
        """``df`` without the rows whose call, named by ``column``, must not be stored again."""
        if not self.exists("forgotten_calls"):
            return df
        return df.join(self.table("forgotten_calls").select(F.col("callid").alias(column)), column, "left_anti")

    def _to_store(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` with the declared columns, without forgotten calls."""
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema(name)])
        return self.without_forgotten(out, CALL_COLUMN[name]).select(*out.columns) if name in CALL_COLUMN else out

    def write_days(self, name: str, df: DataFrame, rng: DateRange | None = None,
                   mode: str = "overwrite", sort_within: tuple[str, ...] = (), every_day: bool = False,
                   together: bool = False) -> None:
        """Write a date-partitioned table, replacing only the days present in ``df``.

        With ``every_day`` all days of ``rng`` are replaced, also those for which
        ``df`` has no rows any more.  Rows that already lie ``together`` by day are
        written from where they are.
        """
        if name in IMPORT_VIEWS:
            raise ValueError(f"{name} is read from {IMPORTED}; write that table")
        if mode not in ("overwrite", "append"):
            raise ValueError(f"mode must be 'overwrite' or 'append', got {mode!r}")
        if mode == "overwrite" and rng is not None and not rng.whole_days:
            raise ValueError("overwriting days needs whole days; the midnight rule covers "
                             "only part of the last day (use mode='append')")
        out = self._to_store(name, df)
        if every_day and mode == "overwrite":
            days = self.spark.createDataFrame([(day,) for day in rng.days()], "date date")
            out = out.unionByName(days, allowMissingColumns=True)
        # Leaving out forgotten calls may deal the rows out anew.
        self._write_parts(name, out, mode, sort_within, together and not self.exists("forgotten_calls"))

    def _write_parts(self, name: str, out: DataFrame, mode: str, sort_within: tuple[str, ...],
                     together: bool = False) -> None:
        # Rebalance on the partition columns: adaptive execution splits each
        # day into tasks of the advisory size, so a day is written as a few
        # large files rather than one small file per upstream task.
        parts = TABLES[name][1]
        if not together:
            out = out.hint("rebalance", *parts)
        if sort_within:
            out = out.sortWithinPartitions(*parts, *[c for c in sort_within if c not in parts])
        (out.write.mode(mode).option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
            .partitionBy(*parts).parquet(self.path(name)))

    def replace_calls(self, name: str, callids: DataFrame, new: DataFrame | None = None,
                      sort_within: tuple[str, ...] = ()) -> None:
        """Delete all rows of the calls in the column ``callid`` of ``callids``, and add the rows ``new``.

        Only the days (or loads) that hold such rows are rewritten.  Spark writes
        the new files first and swaps them in at the end, so a run that fails
        before leaves the table as it was.
        """
        parts, column = TABLES[name][1], CALL_COLUMN[name]
        rows = self._rows(name)
        leaving = callids.select(F.col("callid").alias(column)).distinct()
        emptied = rows.join(leaving, column, "left_semi").select(*parts).distinct()
        days = [r[0] for r in emptied.select(parts[0]).distinct().collect()]
        if new is not None:
            today = dt.date.today()
            days.append(today)
            new = self._to_store(name, new).withColumn(LOAD_DAY.name, F.lit(today))
        if not days:
            return
        out = (rows.where(F.col(parts[0]).isin(days)).join(leaving, column, "left_anti")
               .unionByName(emptied, allowMissingColumns=True))
        self._write_parts(name, out if new is None else out.unionByName(new), "overwrite", sort_within)

    def append_new(self, name: str, df: DataFrame, key: str) -> None:
        """Append rows whose ``key`` is not stored yet (input keys must be unique)."""
        stored = self.table(name).select(key).distinct() if self.exists(name) else None
        self.append(name, df if stored is None else df.join(stored, key, "left_anti"))

    def append(self, name: str, df: DataFrame, checked: bool = False) -> None:
        """Append ``df``; ``checked`` rows are known to hold no forgotten calls and are written as they come."""
        path = self.path(name)
        if LOAD_DAY.name in TABLES[name][1]:
            path = f"{path}/{LOAD_DAY.name}={dt.date.today()}"
        out = df.select(*self.schema(name).names) if checked else self._to_store(name, df)
        out.write.mode("append").parquet(path)
