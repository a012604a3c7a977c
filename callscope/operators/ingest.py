"""Import: join utterances to queue records, clean, validate and stage them.

The import selects queue records of a date range, pairs every utterance with
every queue record of its call (an inner join, so repeated rows multiply),
fills missing hold times and offsets with zero, truncates offsets to whole
seconds and checks each joined row.  Valid rows are staged; invalid rows go
to a quarantine with the list of columns that failed.

At scale the queue side is filtered at the Parquet scan and the join is a
shuffle join on the call id; adaptive execution splits the partition of a
call that holds a large share of all utterances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope import schemas
from callscope.functions.dates import DateRange
from callscope.functions.offsets import whole_seconds, zero_if_missing

QUEUE_COLUMNS = ("caller_id", "transfer", "status", "timestamp", "queue",
                 "holdtime", "duration", "agente")
UTTERANCE_CHECKS = ("speaker", "start_time", "end_time")


def calls_in_range(queue_calls: DataFrame, rng: DateRange) -> DataFrame:
    """Queue records whose timestamp lies in the range (rule set by ``rng.end_bound``)."""
    return queue_calls.where(rng.timestamp_filter("timestamp"))


def join_segments_calls(segments: DataFrame, queue_calls: DataFrame) -> DataFrame:
    """Every pairing of an utterance with a queue record of the same call."""
    s = segments.select("id", "uniqueid", "speaker", "start", "end", "text")
    q = queue_calls.select("callid", *QUEUE_COLUMNS)
    return s.join(q, s["uniqueid"] == q["callid"], "inner").drop("callid")


def semi_join_segments(segments: DataFrame, queue_calls: DataFrame, rng: DateRange) -> DataFrame:
    """Utterances whose call has a queue record in range; no fan-out."""
    q = calls_in_range(queue_calls, rng).select("callid")
    return segments.join(q, segments["uniqueid"] == q["callid"], "left_semi")


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def fill_defaults(joined: DataFrame) -> DataFrame:
    """Missing hold time and offsets become zero; transfer and agent stay NULL.

    Offsets held as text (as some database extracts deliver them) count as
    missing when empty or blank; other text is kept for :func:`validate`,
    which rejects what is not a whole number.
    """
    return _fill_offsets(joined.withColumn("holdtime", zero_if_missing(F.col("holdtime"), 0).cast("int")))


def _fill_offsets(out: DataFrame) -> DataFrame:
    for name in ("start", "end"):
        if _is_text(out, name):
            blank = F.nullif(F.trim(F.col(name)), F.lit(""))
            out = out.withColumn(name, zero_if_missing(blank, "0"))
        else:
            out = out.withColumn(name, zero_if_missing(F.col(name), 0.0))
    return out


def _reasons(columns: tuple[str, ...] = schemas.CHECK_ORDER) -> Column:
    """Those of ``columns`` that fail in a row, in check order; empty when the row is valid."""
    checks: dict[str, Column] = {}
    for name in columns:
        failing: list[Column] = []
        if name in schemas.REQUIRED:
            failing.append(F.col(name).isNull())
        if name in schemas.STRING_LIMITS:
            failing.append(F.length(F.col(name)) > schemas.STRING_LIMITS[name])
        if name in ("start_time", "end_time"):
            failing.append(F.col(name).isNull())
        if failing:
            cond = failing[0]
            for extra in failing[1:]:
                cond = cond | extra
            checks[name] = F.coalesce(cond, F.lit(False))
    return F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks.items()]))


def validate(joined: DataFrame) -> DataFrame:
    """Joined rows with defaults, staged column names and a ``reasons`` array."""
    filled = fill_defaults(joined)
    return (filled
            .select(
                F.col("id").alias("segment_id"),
                F.col("uniqueid").alias("callid"),
                "caller_id", "transfer", "status", "timestamp",
                F.to_date("timestamp").alias("date"),
                "queue", "holdtime", "duration", "agente", "speaker", "start", "end",
                *_offsets(filled),
                "text")
            .withColumn("reasons", _reasons()))


def _offsets(filled: DataFrame) -> list[Column]:
    return [whole_seconds(F.col(name), filled.schema[name].dataType).alias(f"{name}_time") for name in ("start", "end")]


def valid_utterances(segments: DataFrame) -> DataFrame:
    """Utterances that can be staged, if their call has a valid queue record."""
    filled = _fill_offsets(segments)
    rows = filled.select(F.col("id").alias("segment_id"), F.col("uniqueid").alias("callid"), "speaker", "text",
                         *_offsets(filled))
    return rows.where(F.size(_reasons(UTTERANCE_CHECKS)) == 0)


def valid_calls(queue_calls: DataFrame, rng: DateRange) -> DataFrame:
    """The nine keys of the queue records in range whose utterances can be staged."""
    rows = (calls_in_range(queue_calls, rng).withColumn("date", F.to_date("timestamp"))
            .withColumn("holdtime", zero_if_missing(F.col("holdtime"), 0).cast("int")).select(*schemas.CALL_KEYS))
    return rows.where(F.size(_reasons(schemas.CALL_KEYS)) == 0)


def staged_rows(validated: DataFrame) -> DataFrame:
    """Valid rows in the staged layout."""
    return (validated.where(F.size("reasons") == 0)
            .select(*[f.name for f in schemas.STAGED_SEGMENTS]))


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Invalid rows with their source values and the reasons they failed.

    Offsets that came as text are stored as numbers where they are numbers
    and NULL otherwise; ``reasons`` names the offset that failed.
    """
    cols = [F.col(f.name).try_cast(f.dataType).alias(f.name) if f.name in ("start", "end")
            else F.col(f.name) for f in schemas.REJECTED_SEGMENTS]
    return validated.where(F.size("reasons") > 0).select(*cols)


def imported_rows(validated: DataFrame) -> DataFrame:
    """Every validated row in the import layout, with ``valid`` when it has no reasons.

    Written once, partitioned by date and validity, it holds both the staged
    rows (valid) and the quarantine (invalid), so the import is one pass.
    """
    cols = [F.col(f.name).try_cast(f.dataType).alias(f.name) if f.name in ("start", "end")
            else F.col(f.name) for f in schemas.IMPORTED_SEGMENTS if f.name != "valid"]
    return validated.select(*cols, (F.size("reasons") == 0).alias("valid"))


def import_rows(segments: DataFrame, queue_calls: DataFrame, rng: DateRange) -> DataFrame:
    """Validated joined rows of the range; split with :func:`staged_rows` / :func:`rejected_rows`."""
    return validate(join_segments_calls(segments, calls_in_range(queue_calls, rng)))


def copy_raw_segments(segments: DataFrame, queue_calls: DataFrame, rng: DateRange,
                      missing_speaker: str = "N/A") -> DataFrame:
    """Unjoined copy of the utterances of calls in range, ``end`` renamed ``end_time``."""
    return (semi_join_segments(segments, queue_calls, rng)
            .select("id", "uniqueid",
                    F.coalesce("speaker", F.lit(missing_speaker)).alias("speaker"),
                    "start", F.col("end").alias("end_time"), "text"))
