"""The stages as warehouse jobs, and the end-to-end run.

Each stage reads its inputs, writes its tables and can be repeated:
``import_segments`` and ``assemble_calls`` replace the days of their range,
``store_analyses`` appends only calls not stored yet.  ``run_all`` records
each finished stage in a small stage log, so a restart after a stop redoes
only the stages that did not finish.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope import schemas
from callscope.functions.dates import DateRange
from callscope.functions.keys import row_fingerprint, row_key
from callscope.operators import answers, assemble, enrich, ingest
from callscope.operators.report import build_report
from callscope.session import fresh_folder
from callscope.sources.export import export_report
from callscope.sources.tables import Sources
from callscope.sources.warehouse import Warehouse

CALL_ORDER = ("date", "callid", "start_time")
# Staged files are sorted by call so a read of a few calls skips row groups.
STAGED_ORDER = ("valid", "callid", "start_time", "segment_id")


def import_segments(sources: Sources, wh: Warehouse, rng: DateRange, mode: str = "overwrite") -> None:
    """Stage the valid joined rows of the range by date; quarantine the rest.

    All validated rows are written in one pass, partitioned by date, so a row
    that has become valid or invalid since the last import leaves its old place.
    """
    validated = ingest.import_rows(sources.segments, sources.queue_calls, rng)
    wh.write_days("imported_segments", ingest.imported_rows(validated), rng, mode,
                  sort_within=STAGED_ORDER, every_day=True)


def staged_in_range(wh: Warehouse, rng: DateRange) -> DataFrame:
    return wh.table("staged_segments").where(rng.date_filter("date"))


def with_call_keys(calls: DataFrame) -> DataFrame:
    return calls.withColumn("id", row_key(*schemas.CALL_KEYS))


def day_buckets(wh: Warehouse, rng: DateRange) -> int:
    """Parts of a day in which calls are written: for all days, about as many as a shuffle has partitions."""
    return math.ceil(int(wh.spark.conf.get("spark.sql.shuffle.partitions")) / len(rng.days()))


def assemble_calls(wh: Warehouse, rng: DateRange, mode: str = "overwrite") -> None:
    """Assemble the staged days of the range into calls, replacing those days."""
    calls = with_call_keys(assemble.assemble(staged_in_range(wh, rng), buckets=day_buckets(wh, rng)))
    wh.write_days("calls", calls, rng, mode, sort_within=CALL_ORDER, every_day=True, together=True)


def calls_from_sources(sources: Sources, rng: DateRange) -> DataFrame:
    """Assembled call rows computed from the sources, without writing anything."""
    validated = ingest.import_rows(sources.segments, sources.queue_calls, rng)
    return assemble.assemble(ingest.staged_rows(validated).where(rng.date_filter("date")))


def unanswered(sources: Sources, retry_unparsed: bool = False) -> Sources:
    """``sources`` without the queue records of answered calls, so that only the others are assembled."""
    done = enrich.answered_calls(sources.call_analyses, sources.model_replies, retry_unparsed)
    return replace(sources, queue_calls=sources.queue_calls.join(done, "callid", "left_anti"))


def with_new_ids(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Unique ids above every stored id: the stored maximum plus a distributed unique id."""
    top = stored.agg(F.max("id")).collect()[0][0] or 0
    return added.withColumn("id", F.lit(top) + F.monotonically_increasing_id() + 1)


def store_analyses(wh: Warehouse, model_replies: DataFrame) -> None:
    """Parse the latest usable reply per call; append calls not stored; quarantine the rest.

    The parsed replies (one row per call) are kept for the two writes, so the
    reply bodies are read and parsed once; a lost block is recomputed.
    """
    parsed = answers.parse_latest(answers.latest_replies(model_replies))
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, bad = answers.split_parsed(parsed)
        stored = wh.table("analyses")
        added = answers.merge_analyses(stored, good)
        wh.append("analyses", with_new_ids(stored, added))
        quarantine(wh, parsed, bad)
    finally:
        parsed.unpersist()


def quarantine(wh: Warehouse, parsed: DataFrame, bad: DataFrame) -> None:
    """Keep the replies ``bad``; drop those that a later reply of the same call, in ``parsed``, has replaced."""
    if wh.exists("unparsed_replies"):
        latest = parsed.select("callid", F.when(~F.col("parsed"), F.col("content")).alias("latest"))
        stale = (wh.table("unparsed_replies").join(latest, "callid")
                 .where(~F.col("content").eqNullSafe(F.col("latest"))).select("callid"))
        wh.replace_calls("unparsed_replies", stale)
    wh.append_new("unparsed_replies", bad, "callid")


def seed_analyses(wh: Warehouse, call_analyses: DataFrame) -> None:
    """Load analyses stored by earlier runs, once: only if the table is still empty."""
    if wh.table("analyses").limit(1).count() == 0:
        wh.append("analyses", call_analyses)


def seed_dimensions(wh: Warehouse, analysts: DataFrame, teams: DataFrame) -> None:
    """Add analysts and teams whose id is not present yet."""
    wh.append_new("analysts", analysts.dropDuplicates(["id"]), "id")
    wh.append_new("teams", teams.dropDuplicates(["id"]), "id")


def store_replies(wh: Warehouse, model_replies: DataFrame) -> None:
    """Keep the latest usable reply per call, once per call."""
    wh.append_new("responses", answers.latest_replies(model_replies), "callid")


def request_analyses(calls: DataFrame, call_analyses: DataFrame, model_replies: DataFrame,
                     wh: Warehouse, client_factory, policy=None, partitions: int = 4,
                     requests_per_second: float | None = None, clock_factory=None,
                     retry_unparsed: bool = False, max_calls: int | None = None, slices: int = 10,
                     after_slice: Callable[[int], None] | None = None,
                     since: dt.datetime | None = None) -> DataFrame:
    """Send pending calls to the model, at most ``max_calls``, and append the raw replies.

    The requests are sent in ``slices`` that are stored one by one, so a stop
    loses the replies of one slice at most.  They run inside the write, so each is
    paid for once; the returned DataFrame reads the stored replies back.  A
    rerun sends only calls still pending, because calls with a usable reply
    stored are no longer pending.  ``after_slice`` is called with the number of
    slices stored so far.  Stored replies requested before ``since`` (UTC) do not count.
    """
    stored = wh.table("replies") if wh.exists("replies") else None
    if stored is not None and since is not None:
        stored = stored.where(F.col("requested_at") >= F.lit(since).cast("timestamp_ntz"))
    calls = wh.without_forgotten(calls)
    replies = model_replies if stored is None else model_replies.unionByName(stored)
    if max_calls is not None:
        done = enrich.answered_calls(call_analyses, replies, retry_unparsed)
        calls = calls.join(enrich.calls_to_send(calls, done, replies, max_calls), "callid", "left_semi")
    pending = enrich.pending_calls(calls, call_analyses, replies, retry_unparsed)
    path = fresh_folder(wh.spark, "requests")
    (enrich.build_requests(pending).withColumn("slice", F.pmod(F.xxhash64("callid"), F.lit(slices)).cast("int"))
     .write.partitionBy("slice").parquet(path))
    requests = wh.spark.read.schema("callid string, request string, slice int").parquet(path)
    kwargs = {"partitions": partitions, "requests_per_second": requests_per_second}
    if policy is not None:
        kwargs["policy"] = policy
    if clock_factory is not None:
        kwargs["clock_factory"] = clock_factory
    for n in range(slices):
        wh.append("replies", enrich.request_replies(requests.where(F.col("slice") == n), client_factory, **kwargs),
                  checked=True)
        if after_slice is not None:
            after_slice(n + 1)
    return wh.table("replies")


def table_fingerprint(df: DataFrame, skip: tuple[str, ...] = ("id",)) -> tuple[int, int, int]:
    """Row count and two order-free hash sums: equal for equal multisets of rows."""
    cols = [c for c in df.columns if c not in skip]
    fp = row_fingerprint(*cols)
    row = df.select(fp.alias("fp")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("fp.h1").cast("decimal(38,0)")).alias("s1"),
        F.sum(F.col("fp.h2").cast("decimal(38,0)")).alias("s2")).collect()[0]
    return int(row["n"]), int(row["s1"] or 0), int(row["s2"] or 0)


# ---------------------------------------------------------------------------
# End-to-end run with restart

STAGES = ("dimensions", "import", "assemble", "requests", "analyses", "report")


@dataclass
class StageLog:
    """Finished stages of a run, kept as a small Parquet table beside the warehouse.

    Once the last stage has finished, the next run starts with the first one.
    """

    spark: SparkSession
    path: str
    run_key: str

    def done(self) -> set[str]:
        try:
            log = self.spark.read.schema("run_key string, stage string, finished_at timestamp_ntz") \
                .parquet(self.path)
        except AnalysisException:
            return set()
        times = {r["stage"]: r["count"] for r in log.where(F.col("run_key") == self.run_key)
                 .groupBy("stage").count().collect()}
        whole_runs = times.get(STAGES[-1], 0)
        return {stage for stage, n in times.items() if n > whole_runs}

    def finish(self, stage: str) -> None:
        row = [(self.run_key, stage, dt.datetime.now())]
        self.spark.createDataFrame(row, "run_key string, stage string, finished_at timestamp_ntz") \
            .write.mode("append").parquet(self.path)


def run_all(sources: Sources, wh: Warehouse, rng: DateRange, report_path: str,
            stop_after: str | None = None, client_factory=None, **request_options) -> list[str]:
    """Import, assemble, merge analyses and export the report; return the stages run.

    With a ``client_factory`` the pending calls are sent to the model, with the
    options of :func:`request_analyses`.  Replies stored by this or an earlier
    run are merged like those of the sources.  ``stop_after`` ends the run after
    that stage, as a stop would.  A range can be run again after it is complete.
    """
    wh.ensure_tables()
    log = StageLog(wh.spark, f"{wh.root}/_stage_log",
                   f"{rng.first}:{rng.last}:{rng.end_bound}")
    finished = log.done()
    ran = []
    for stage in STAGES:
        if stage in finished:
            continue
        if stage == "dimensions":
            seed_dimensions(wh, sources.analysts, sources.teams)
            seed_analyses(wh, sources.call_analyses)
        elif stage == "import":
            import_segments(sources, wh, rng)
        elif stage == "assemble":
            assemble_calls(wh, rng)
        elif stage == "requests":
            if client_factory is not None:
                calls = wh.table("calls").where(rng.date_filter("date"))
                request_analyses(calls, wh.table("analyses"), sources.model_replies, wh, client_factory,
                                 **request_options)
        elif stage == "analyses":
            replies = sources.model_replies
            if wh.exists("replies"):
                replies = replies.unionByName(wh.table("replies"))
            store_analyses(wh, replies)
        elif stage == "report":
            report = build_report(wh.table("analyses"), wh.table("calls").where(rng.date_filter("date")),
                                  wh.table("analysts"), wh.table("teams"))
            export_report(report, report_path, "csv", mode="overwrite")
        log.finish(stage)
        ran.append(stage)
        if stage == stop_after:
            break
    return ran
