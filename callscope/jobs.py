"""Ready-made jobs: each takes a session and the folder holding the source
tables (``segments``, ``queue_calls``, ``model_replies``, ``call_analyses``,
``analysts``, ``teams`` as ``<name>.parquet``) and returns a DataFrame.

Jobs that write tables use a fresh warehouse folder under the session's
checkpoint directory and return what they read back from it.  The stage
range is March 2024 unless a job says otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope import schemas
from callscope.functions.dates import MARCH_2024, DateRange
from callscope.functions.keys import row_key
from callscope.functions.offsets import whole_seconds as whole_seconds_of
from callscope.functions.text import agent_extension as extension_of
from callscope.functions.text import speaker_label, transcript_line
from callscope.operators import (addresses, answers, assemble, diagnostics, enrich, ingest, overlaps, phrases,
                                 problem_types, problems, report, review, shifts, summaries, talk)
from callscope.operators.ordering import with_positions
from callscope.plans import hold_times, pipeline, search_index
from callscope.session import fresh_folder
from callscope.sources.export import export_report as write_report
from callscope.sources.export import read_csv_report
from callscope.sources.tables import Sources, read_table
from callscope.sources.warehouse import CORE_TABLES, Warehouse

RANGE = DateRange.of(*MARCH_2024)
SEARCHES = ("não tra", "Ção, men gue", "ber lha bre xi")


def _src(spark: SparkSession, folder: str) -> Sources:
    return Sources.from_folder(spark, folder)


def _validated(src: Sources, rng: DateRange = RANGE) -> DataFrame:
    return ingest.import_rows(src.segments, src.queue_calls, rng)


def _staged(src: Sources, rng: DateRange = RANGE) -> DataFrame:
    return ingest.staged_rows(_validated(src, rng)).where(rng.date_filter("date"))


def _calls(src: Sources, rng: DateRange = RANGE) -> DataFrame:
    return pipeline.calls_from_sources(src, rng)


def _pending(src: Sources, retry_unparsed: bool = False) -> DataFrame:
    """Pending calls; answered ones leave the queue side first, so only the others are assembled."""
    open_calls = _calls(pipeline.unanswered(src, retry_unparsed))
    return enrich.one_row_per_call(enrich.eligible_calls(open_calls)).select("callid", "text")


def _call_rows(src: Sources, rng: DateRange = RANGE) -> DataFrame:
    """The nine keys of every call row: queue records of calls with a valid utterance."""
    spoken = ingest.valid_utterances(src.segments).select("callid").distinct()
    return ingest.valid_calls(src.queue_calls, rng).join(spoken, "callid", "left_semi").distinct()


def _totals(src: Sources, rng: DateRange = RANGE) -> DataFrame:
    return assemble.call_totals(ingest.valid_utterances(src.segments), ingest.valid_calls(src.queue_calls, rng))


def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    wh = Warehouse(spark, fresh_folder(spark, name))
    wh.ensure_tables()
    return wh


# --- import ---------------------------------------------------------------

def join_segments_calls(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return ingest.join_segments_calls(src.segments, src.queue_calls)


def calls_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """Queue records of 2024-03-10..12 under both rules."""
    src = _src(spark, folder)
    whole = DateRange.of("2024-03-10", "2024-03-12")
    midnight = DateRange.of("2024-03-10", "2024-03-12", end_bound="midnight")
    return (ingest.calls_in_range(src.queue_calls, whole)
            .select("callid", "timestamp", F.lit(True).alias("whole_day"),
                    midnight.timestamp_filter("timestamp").alias("midnight")))


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    filled = ingest.fill_defaults(ingest.join_segments_calls(src.segments, src.queue_calls))
    return filled.select("id", "uniqueid", "holdtime", "start", "end", "transfer", "agente")


def whole_seconds(spark: SparkSession, folder: str) -> DataFrame:
    seg = _src(spark, folder).segments
    out = seg.select("id",
                     whole_seconds_of(F.coalesce("start", F.lit(0.0))).alias("start_time"),
                     whole_seconds_of(F.coalesce("end", F.lit(0.0))).alias("end_time"))
    return out.withColumn("convertible", F.col("start_time").isNotNull() & F.col("end_time").isNotNull())


def semi_join_segments(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return ingest.semi_join_segments(src.segments, src.queue_calls,
                                     DateRange.of("2024-03-05", "2024-03-20"))


def rejected_segments(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.rejected_rows(_validated(_src(spark, folder))).select("segment_id", "callid", "reasons")


def import_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Stage March 2024 into a fresh warehouse; return the staged table."""
    wh = _warehouse(spark, "import")
    pipeline.import_segments(_src(spark, folder), wh, RANGE)
    return wh.table("staged_segments")


def copy_raw_segments(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    wh = _warehouse(spark, "raw-copy")
    wh.append("raw_segments", ingest.copy_raw_segments(src.segments, src.queue_calls, RANGE))
    return wh.table("raw_segments")


def ensure_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the warehouse tables, load stored analyses and dimensions, then create again.

    Per core table: whether each pass created it, and the rows it holds at the
    end, so a second pass is seen to create nothing and keep what was loaded.
    """
    src = _src(spark, folder)
    wh = Warehouse(spark, fresh_folder(spark, "ensure"))
    first = set(wh.ensure_tables())
    pipeline.seed_dimensions(wh, src.analysts, src.teams)
    pipeline.seed_analyses(wh, src.call_analyses)
    second = set(wh.ensure_tables())
    per_table = [
        wh.table(name).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"),
            F.lit(name in first).alias("created_first"),
            F.lit(name in second).alias("created_second"),
            F.lit(wh.path(name)).alias("path"),
            "n_rows")
        for name in CORE_TABLES]
    return reduce(DataFrame.unionByName, per_table)


def seed_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    wh = _warehouse(spark, "dimensions")
    pipeline.seed_dimensions(wh, src.analysts, src.teams)
    pipeline.seed_dimensions(wh, src.analysts, src.teams)
    return wh.table("analysts")


def import_counts(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return diagnostics.import_counts(src.queue_calls, _validated(src), RANGE)


def rejection_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.rejection_reasons(ingest.rejected_rows(_validated(_src(spark, folder))))


def orphan_segments(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return diagnostics.orphan_segments(src.segments, src.queue_calls)


def calls_without_transcript(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return diagnostics.calls_without_transcript(src.segments, src.queue_calls, RANGE)


def duplicate_callids(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.duplicate_callids(_src(spark, folder).queue_calls)


def repeated_segments(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.repeated_segments(_src(spark, folder).segments)


# --- assembly -------------------------------------------------------------

def call_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled transcript of every queue call of March 2024, stored nowhere."""
    return _calls(_src(spark, folder))


def assemble_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Import and assemble March 2024 into a fresh warehouse; return the calls table."""
    wh = _warehouse(spark, "assemble")
    src = _src(spark, folder)
    pipeline.import_segments(src, wh, RANGE)
    pipeline.assemble_calls(wh, RANGE)
    return wh.table("calls").drop("id")


def speaker_labels(spark: SparkSession, folder: str) -> DataFrame:
    staged = _staged(_src(spark, folder))
    return staged.select("segment_id", "callid", "speaker",
                         speaker_label(F.col("speaker")).alias("label"))


def transcript_lines(spark: SparkSession, folder: str) -> DataFrame:
    staged = _staged(_src(spark, folder))
    line = transcript_line(speaker_label(F.col("speaker")), F.col("start_time"),
                           F.col("end_time"), F.col("text"))
    return staged.select("segment_id", "callid", "start_time", line.alias("line"))


def call_groups(spark: SparkSession, folder: str) -> DataFrame:
    return _totals(_src(spark, folder)).select(*schemas.CALL_KEYS, "n_segments", "n_lines")


def call_speech_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return _totals(_src(spark, folder)).select(*schemas.CALL_KEYS, "start_time", "end_time")


def tied_start_calls(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return assemble.tied_start_calls(ingest.valid_utterances(src.segments), ingest.valid_calls(src.queue_calls, RANGE))


def null_transcript_calls(spark: SparkSession, folder: str) -> DataFrame:
    return assemble.null_transcript_calls(_totals(_src(spark, folder)))


def longest_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    return assemble.longest_transcripts(_totals(_src(spark, folder)))


def sorted_calls(spark: SparkSession, folder: str) -> DataFrame:
    keyed = _totals(_src(spark, folder)).select("callid", "date", "start_time", "queue")
    # The queue breaks the remaining ties, so positions are fixed for the columns shown.
    out = with_positions(keyed, [F.col("date"), F.col("callid"), F.col("start_time"), F.col("queue")])
    return out.select("position", "callid", "date", "start_time", "queue")


def row_keys(spark: SparkSession, folder: str) -> DataFrame:
    rows = _call_rows(_src(spark, folder))
    return rows.withColumn("id", row_key(*schemas.CALL_KEYS))


def not_sent_calls(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.not_sent_calls(_call_rows(_src(spark, folder)))


def talk_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per call, how long each side spoke, both at once and nobody."""
    return talk.talk_balance(_src(spark, folder).segments)


def search_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Index all utterances in a fresh warehouse, then find the ten best calls for each search."""
    wh = Warehouse(spark, fresh_folder(spark, "search"))
    search_index.add_utterances(wh, _src(spark, folder).segments, load=1)
    return search_index.search(wh, SEARCHES)


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases that agents or customers use in at least one call of a hundred."""
    return phrases.frequent_phrases(_src(spark, folder).segments)


# --- analysis -------------------------------------------------------------

def one_row_per_call(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.one_row_per_call(enrich.eligible_calls(_calls(_src(spark, folder))))


def pending_calls(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return _pending(src)


def pending_calls_retry_unparsed(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return _pending(src, retry_unparsed=True)


def next_calls(spark: SparkSession, folder: str) -> DataFrame:
    """The next 100 pending calls after call id ``1710000000.0``."""
    src = _src(spark, folder)
    pending = _pending(src)
    return enrich.next_calls(pending, "1710000000.0", 100)


def serialize_call(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return enrich.serialize_call(_pending(src))


def build_requests(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return enrich.build_requests(_pending(src))


def split_long_calls(spark: SparkSession, folder: str) -> DataFrame:
    """The transcript of every eligible call in parts that fit one request."""
    return enrich.split_texts(one_row_per_call(spark, folder).select("callid", "text"))


def extract_reply(spark: SparkSession, folder: str) -> DataFrame:
    return answers.extract_reply(_src(spark, folder).model_replies).select(
        "callid", "requested_at", "attempt", "content", "outcome")


def parse_answers(spark: SparkSession, folder: str) -> DataFrame:
    return answers.parse_answers(_src(spark, folder).model_replies).drop("content")


def missing_sections(spark: SparkSession, folder: str) -> DataFrame:
    return answers.missing_by_reply(_src(spark, folder).model_replies)


def parse_replies(spark: SparkSession, folder: str) -> DataFrame:
    return answers.parse_replies(_src(spark, folder).model_replies)[0]


def unparsed_replies(spark: SparkSession, folder: str) -> DataFrame:
    return answers.parse_replies(_src(spark, folder).model_replies)[1]


def store_replies(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, "replies")
    pipeline.store_replies(wh, _src(spark, folder).model_replies)
    return wh.table("responses")


def reply_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return answers.reply_outcomes(_src(spark, folder).model_replies)


def model_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per day and model, and how many of them brought no answers."""
    return answers.model_usage(_src(spark, folder).model_replies)


def retry_schedule(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.retry_schedule(_src(spark, folder).model_replies)


def store_analyses(spark: SparkSession, folder: str) -> DataFrame:
    """Stored analyses plus newly parsed calls, merged twice into a fresh warehouse."""
    src = _src(spark, folder)
    wh = _warehouse(spark, "analyses")
    pipeline.seed_analyses(wh, src.call_analyses)
    pipeline.store_analyses(wh, src.model_replies)
    pipeline.store_analyses(wh, src.model_replies)
    return wh.table("analyses").drop("id")


# --- report ---------------------------------------------------------------

def _report_rows(src: Sources) -> DataFrame:
    return report.report_rows(src.call_analyses, _call_rows(src), src.analysts, src.teams)


def join_analyses_calls(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    joined = report.join_analyses_calls(src.call_analyses, _call_rows(src))
    return joined.select(F.col("id").alias("analysis_id"), "callid", "date", "duration", "agente")


def agent_extension(spark: SparkSession, folder: str) -> DataFrame:
    q = _src(spark, folder).queue_calls
    agents = q.select("agente").where(F.col("agente").isNotNull()).distinct()
    return agents.select("agente", extension_of(F.col("agente")).alias("extension"))


def join_analyst(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    agents = src.queue_calls.select("agente").distinct()
    return report.analyst_match(agents, src.analysts).select(
        "agente", "analyst_id", F.col("analyst_name").alias("name"))


def join_team(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return report.team_match(src.analysts.select("id", "team"), src.teams, "team").select(
        "id", "team", "team_name")


def unmatched_agents(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return diagnostics.unmatched_agents(src.call_analyses, _call_rows(src), src.analysts)


def build_report(spark: SparkSession, folder: str) -> DataFrame:
    return report.with_headers(report.sort_report(_report_rows(_src(spark, folder))))


def report_headers(spark: SparkSession, folder: str) -> DataFrame:
    return report.with_headers(_report_rows(_src(spark, folder)))


def sort_report(spark: SparkSession, folder: str) -> DataFrame:
    rows = _report_rows(_src(spark, folder)).select("data", "id")
    out = with_positions(rows, [F.asc_nulls_last("data"), F.asc_nulls_last("id")])
    return out.select("position", F.col("data").alias("Data"), F.col("id").alias("ID"))


def export_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report as CSV into a fresh folder and read it back."""
    path = fresh_folder(spark, "report-csv")
    write_report(build_report(spark, folder), path, "csv")
    return read_csv_report(spark, path, report.NAMES)


def orphan_analyses(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return diagnostics.orphan_analyses(src.call_analyses, _call_rows(src))


def duplicate_analyses(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.duplicate_analyses(_src(spark, folder).call_analyses)


def report_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.report_row_counts(_report_rows(_src(spark, folder)))


# --- summaries ------------------------------------------------------------

def report_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows per team and problem type, with the share marked resolved."""
    return summaries.report_by_team(_report_rows(_src(spark, folder)))


def reply_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per call, the wait from queue entry to its first usable model reply."""
    src = _src(spark, folder)
    return summaries.reply_latency(src.queue_calls, src.model_replies)


def analysis_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per call date of March 2024, eligible calls stored, answered only and pending."""
    src = _src(spark, folder)
    return summaries.analysis_backlog(_call_rows(src), src.call_analyses, src.model_replies)


def analyst_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per analyst and call date of March 2024, calls answered, analysed and resolved."""
    src = _src(spark, folder)
    return summaries.analyst_outcomes(ingest.calls_in_range(src.queue_calls, RANGE), _call_rows(src),
                                      src.call_analyses, src.analysts)


def suggest_solutions(spark: SparkSession, folder: str) -> DataFrame:
    """For each unresolved call, the solutions of the most similar resolved ones."""
    return problems.suggest_solutions(_src(spark, folder).call_analyses)


def predict_problem_type(spark: SparkSession, folder: str) -> DataFrame:
    """The problem type that each analysed call's description suggests, beside the stored one."""
    return problem_types.predict_problem_type(_src(spark, folder).call_analyses)


def problem_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Per problem type, the day of March 2024 on which its number of calls changed most."""
    src = _src(spark, folder)
    return shifts.problem_shifts(src.queue_calls, src.call_analyses, RANGE)


def overlapping_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of calls that one analyst seems to have held at once."""
    src = _src(spark, folder)
    return overlaps.overlapping_calls(src.queue_calls, src.analysts)


def hold_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Waiting times per queue of March 2024 and of its third week, from stored daily summaries."""
    wh = _warehouse(spark, "hold-times")
    hold_times.store_hold_times(wh, _src(spark, folder).queue_calls, RANGE)
    return hold_times.hold_time_quantiles(wh, [RANGE, DateRange.of("2024-03-11", "2024-03-17")])


def review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty analysed calls of every team, drawn for the review of March 2024."""
    return review.review_sample(_report_rows(_src(spark, folder)), "2024-03")


def listed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the list of blocked addresses covers, and through which entry."""
    return addresses.listed_pages(read_table(spark, folder, "pages"), read_table(spark, folder, "blocked_urls"))


# --- whole runs -----------------------------------------------------------

def end_to_end_report(spark: SparkSession, folder: str) -> DataFrame:
    """Import, assemble, merge analyses and export in one warehouse; return the report."""
    src = _src(spark, folder)
    wh = Warehouse(spark, fresh_folder(spark, "end-to-end"))
    pipeline.run_all(src, wh, RANGE, f"{wh.root}/_report")
    calls = wh.table("calls").where(RANGE.date_filter("date"))
    return report.build_report(wh.table("analyses"), calls, wh.table("analysts"), wh.table("teams"))


def rerun_unchanged(spark: SparkSession, folder: str) -> DataFrame:
    """Import, assemble and merge March 2024 twice; compare each table after both runs."""
    src = _src(spark, folder)
    wh = _warehouse(spark, "rerun")
    pipeline.seed_analyses(wh, src.call_analyses)
    prints = {}
    for run in (1, 2):
        pipeline.import_segments(src, wh, RANGE)
        pipeline.assemble_calls(wh, RANGE)
        pipeline.store_analyses(wh, src.model_replies)
        for name in ("staged_segments", "calls", "analyses"):
            prints.setdefault(name, []).append(pipeline.table_fingerprint(wh.table(name)))
    rows = [(name, once[0], twice[0], once == twice) for name, (once, twice) in prints.items()]
    return spark.createDataFrame(rows, "table_name string, rows_once bigint, rows_twice bigint, "
                                       "same boolean")
