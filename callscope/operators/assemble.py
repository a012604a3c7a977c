"""Assembly: fold each call's staged utterances into one labelled transcript.

Rows group on the nine call attributes (NULLs group together).  Each group
gets its earliest start, latest end and the concatenation of one line per
utterance, ordered by start second, then utterance id (then line text, so
equal keys never leave the order open).  A NULL speaker drops the line but
still counts for the bounds; a group with no line has a NULL transcript.

One call may hold a large share of all utterances (an open line recorded all
day).  So every call is folded in two levels: first per ``chunk_seconds`` window
of start time, in parallel, then the ordered chunks are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.text import speaker_label, transcript_line
from callscope.schemas import CALL_KEYS

CHUNK_SECONDS = 600

_ORDERED_LINES = "listagg(line, '') WITHIN GROUP (ORDER BY start_time, segment_id, line)"
_ORDERED_CHUNKS = "listagg(chunk_text, '') WITHIN GROUP (ORDER BY chunk)"


def with_lines(staged: DataFrame) -> DataFrame:
    """Staged rows with their speaker label and formatted transcript line."""
    label = speaker_label(F.col("speaker"))
    return (staged
            .withColumn("label", label)
            .withColumn("line", transcript_line(F.col("label"), F.col("start_time"),
                                                F.col("end_time"), F.col("text"))))


def call_bucket(buckets: int) -> Column:
    """One of ``buckets`` parts of a day, by a hash of the call id."""
    return F.pmod(F.xxhash64("callid"), F.lit(buckets)).cast("int")


def assemble(staged: DataFrame, chunk_seconds: int = CHUNK_SECONDS, buckets: int | None = None) -> DataFrame:
    """One row per nine-key group with ``start_time``, ``end_time`` and ``text``.

    The first exchange is on call id and chunk: without it the partitioning of a
    join on the call id would satisfy the grouping and keep a call in one task.
    The second, on the call id alone, is reused by later per-call steps.  With
    ``buckets`` it brings each of so many parts of a day together, named in the column
    ``bucket``, so that the calls can be written by date without another exchange.
    """
    lines = with_lines(staged).select(
        *CALL_KEYS, "segment_id", "start_time", "end_time", "line",
        F.floor(F.col("start_time") / F.lit(chunk_seconds)).alias("chunk"))
    chunks = lines.repartition("callid", "chunk").groupBy(*CALL_KEYS, "chunk").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.expr(_ORDERED_LINES).alias("chunk_text"))
    if buckets is None:
        keys, together = CALL_KEYS, ("callid",)
    else:
        chunks = chunks.withColumn("bucket", call_bucket(buckets))
        keys, together = (*CALL_KEYS, "bucket"), ("date", "bucket")
    return chunks.repartition(*together).groupBy(*keys).agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.expr(_ORDERED_CHUNKS).alias("text"))


def call_totals(utterances: DataFrame, calls: DataFrame) -> DataFrame:
    """The nine keys of every call row with the size of its transcript, which is not built.

    ``utterances`` and ``calls`` are the valid ones.  Utterances are added up per
    call before they meet the queue records, so one row per call is joined.
    Equal queue records repeat the utterances of a call, as in the import.
    """
    lines = with_lines(utterances)
    spoken = lines.groupBy("callid").agg(
        F.count(F.lit(1)).alias("n_segments"), F.count("speaker").alias("n_lines"),
        F.sum(F.char_length("line")).alias("n_chars"),
        F.sum(F.regexp_count("line", F.lit("\n"))).alias("n_newlines"),
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"))
    rows = calls.groupBy(*CALL_KEYS).agg(F.count(F.lit(1)).alias("copies"))
    sums = [(F.col(c) * F.col("copies")).alias(c) for c in ("n_segments", "n_lines", "n_chars", "n_newlines")]
    return rows.join(spoken, "callid").select(*CALL_KEYS, *sums, "start_time", "end_time")


def tied_start_calls(utterances: DataFrame, calls: DataFrame | None = None) -> DataFrame:
    """Calls with a start second shared by two or more distinct utterances.

    ``utterances`` are staged rows, or the valid utterances if the valid ``calls`` are
    given too.  The latter are added up before they meet the queue records, which
    repeat the utterances of a call as in the import.
    """
    per_second = (utterances.groupBy("callid", "start_time")
                  .agg((F.min("segment_id") < F.max("segment_id")).alias("tied"), F.count(F.lit(1)).alias("rows"))
                  .where("tied"))
    ties = per_second.groupBy("callid").agg(
        F.count(F.lit(1)).alias("tied_seconds"),
        F.sum("rows").alias("tied_rows"))
    if calls is None:
        return ties
    copies = calls.groupBy("callid").agg(F.count(F.lit(1)).alias("copies"))
    return ties.join(copies, "callid").select(
        "callid", "tied_seconds", (F.col("tied_rows") * F.col("copies")).alias("tied_rows"))


def null_transcript_calls(totals: DataFrame) -> DataFrame:
    """Call rows whose transcript is NULL: no staged row of the group has a speaker."""
    return totals.where(F.col("n_lines") == 0).select(*CALL_KEYS, "n_segments")


def longest_transcripts(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` call rows with the most characters of transcript (a top-k report)."""
    sized = totals.where(F.col("n_lines") > 0).select("callid", "date", "n_chars", F.col("n_newlines").alias("n_lines"))
    return sized.orderBy(F.desc("n_chars"), "callid", "date").limit(k)
