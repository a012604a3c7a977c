"""Analysis requests: choose the calls to send, build requests, call the model.

Selection is declarative: eligible call rows (status other than the excluded
ones, compared exactly), one row per call, minus calls already stored or
already answered.  The model call runs in Python:
``request_replies`` runs the requests in a fixed number of partitions with
``mapInPandas``, one client per partition, under :class:`RetryPolicy`, and
returns one row per attempt in the layout of ``model_replies``.  Write that
output once and derive everything from the written table: a lazy plan would
repeat paid requests on every action.
"""

from __future__ import annotations

import datetime as dt
import http.client
import os
import time
import urllib.error
import urllib.request
from dataclasses import dataclass, field
from typing import Callable, Iterator, Protocol

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope import schemas
from callscope.operators.answers import extract_reply, latest_replies, parse_latest

EXCLUDED_STATUSES = ("ABANDON",)
MODEL = "gpt-4o-mini"

# System message: business context and the reply format asked for.
SYSTEM_PROMPT = (
    "Você analisa ligações de suporte técnico de uma empresa de software. "
    "As ligações foram transcritas e cada linha indica quem falou e quando. "
    "Responda de forma simples, sem formatação especial, sempre no mesmo padrão: "
    "uma resposta por pergunta, começando pelo número da pergunta e um hífen."
)

# The six questions, in the order of the answer columns.
QUESTIONS = (
    "1 - Qual foi o problema relatado pelo cliente?",
    "2 - Qual foi a solução dada pelo atendente?",
    "3 - Qual o tipo do problema: Cadastro, Configuração, Processo ou Erro de Sistema?",
    "4 - Quanto tempo foi gasto para identificar e para resolver o problema?",
    "5 - O cliente deu alguma sugestão ou feedback?",
    "6 - O problema foi resolvido? Responda SIM ou NÃO.",
)


def eligible_calls(calls: DataFrame, excluded=EXCLUDED_STATUSES) -> DataFrame:
    return calls.where(~F.col("status").isin(*excluded))


def one_row_per_call(calls: DataFrame) -> DataFrame:
    """Per call id: earliest date, then a non-NULL text, then the smallest text; and the row count."""
    picked = calls.groupBy("callid").agg(
        F.min(F.struct("date", F.col("text").isNull().alias("no_text"), "text")).alias("pick"),
        F.count(F.lit(1)).alias("n_rows"))
    return picked.select("callid", F.col("pick.date").alias("date"),
                         F.col("pick.text").alias("text"), "n_rows")


def answered_calls(call_analyses: DataFrame, model_replies: DataFrame,
                   retry_unparsed: bool = False) -> DataFrame:
    """Call ids that need no request: stored, or answered with a usable reply.

    With ``retry_unparsed`` a usable reply counts only when it parses.
    """
    stored = call_analyses.select("callid")
    if retry_unparsed:
        parsed = parse_latest(latest_replies(model_replies))
        replied = parsed.where(F.col("parsed")).select("callid")
    else:
        # A per-call flag rather than a row filter keeps the body parsed once.
        usable = extract_reply(model_replies).groupBy("callid").agg(
            F.max(F.col("outcome") == "ok").alias("usable"))
        replied = usable.where(F.col("usable")).select("callid")
    return stored.unionByName(replied).distinct()


def pending_calls(calls: DataFrame, call_analyses: DataFrame, model_replies: DataFrame,
                  retry_unparsed: bool = False, excluded=EXCLUDED_STATUSES) -> DataFrame:
    """``callid, text`` of each eligible call still to be sent."""
    chosen = one_row_per_call(eligible_calls(calls, excluded)).select("callid", "text")
    done = answered_calls(call_analyses, model_replies, retry_unparsed)
    return chosen.join(done, "callid", "left_anti")


def calls_to_send(calls: DataFrame, done: DataFrame, replies: DataFrame, k: int) -> DataFrame:
    """``callid`` of ``k`` eligible calls not in ``done``, those with the fewest stored attempts first.

    So calls that keep failing do not hold up the others.
    """
    tried = replies.groupBy("callid").agg(F.count("*").alias("attempts"))
    open_calls = eligible_calls(calls).select("callid").distinct().join(done, "callid", "left_anti")
    return (open_calls.join(tried, "callid", "left").orderBy(F.coalesce("attempts", F.lit(0)), "callid")
            .limit(k).select("callid"))


def next_calls(pending: DataFrame, after: str | None, k: int) -> DataFrame:
    """The first ``k`` pending call ids above ``after`` in binary order, ranked from 1."""
    rows = pending if after is None else pending.where(F.col("callid") > F.lit(after))
    top = rows.select("callid").orderBy("callid").limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy("callid")).cast("int"))


def serialize_call(pending: DataFrame) -> DataFrame:
    """The call record placed in the prompt, as a JSON object; a NULL text stays ``null``."""
    return pending.select("callid", F.to_json(F.struct("callid", "text"),
                                              {"ignoreNullFields": "false"}).alias("record"))


def split_texts(calls: DataFrame, most_chars: int = 20_000) -> DataFrame:
    """``callid, part, text``: each text in parts of at most ``most_chars`` characters.

    A part ends at the last line end that fits, or at the limit when a single
    line is longer.  The parts joined in order give the text back; NULL and empty
    texts have none.
    """
    # What is left if it fits; else up to the last line end, sought backwards in short stretches, as Java's
    # matcher goes one call deeper for each change between characters of one and two units; else a full part.
    stretch = 1000
    ends = [(max(end - stretch, 0), min(end, stretch)) for end in range(most_chars, 0, -stretch)]
    part = "|".join([rf".{{1,{most_chars}}}+\z", *[rf".{{{skip}}}+.{{0,{n - 1}}}\n" for skip, n in ends],
                     f".{{{most_chars}}}+"])
    parts = F.regexp_extract_all("text", F.lit(f"(?s){part}"), F.lit(0))
    return (calls.where(F.col("text").isNotNull()).select("callid", F.posexplode(parts).alias("part", "text"))
            .withColumn("part", F.col("part") + 1))


def build_requests(pending: DataFrame, model: str = MODEL, system_prompt: str = SYSTEM_PROMPT,
                   questions=QUESTIONS) -> DataFrame:
    """One chat-completion request body per call: ``callid, request``."""
    prompt = F.concat(F.col("record"), F.lit("\n\n" + "\n".join(questions)))
    messages = F.array(
        F.struct(F.lit("system").alias("role"), F.lit(system_prompt).alias("content")),
        F.struct(F.lit("user").alias("role"), prompt.alias("content")))
    body = F.to_json(F.struct(F.lit(model).alias("model"), messages.alias("messages")))
    return serialize_call(pending).select("callid", body.alias("request"))


# ---------------------------------------------------------------------------
# The model call


@dataclass(frozen=True)
class ModelResponse:
    status_code: int | None
    body: str | None = None
    error: str | None = None
    reset_epoch: float | None = None


class ChatClient(Protocol):
    def complete(self, request: str, timeout: float) -> ModelResponse: ...


class Clock(Protocol):
    def now(self) -> float: ...
    def sleep(self, seconds: float) -> None: ...


class SystemClock:
    def now(self) -> float:
        return time.time()

    def sleep(self, seconds: float) -> None:
        if seconds > 0:
            time.sleep(seconds)


@dataclass(frozen=True)
class RetryPolicy:
    """When to retry a request and how long to wait first.

    Retries 429, 5xx and transport errors (no status) with exponential
    back-off until ``budget_seconds`` have passed since the first attempt.
    After a 429 it first waits until the reset time the server sends (at
    least 0 s), or ``rate_limit_wait`` without one.  Other statuses, such as
    401, are final.  Waits never exceed the budget left.
    """

    budget_seconds: float = 300.0
    base_delay: float = 1.0
    factor: float = 2.0
    max_delay: float = 60.0
    rate_limit_wait: float = 60.0
    timeout_seconds: float = 60.0
    max_attempts: int | None = None

    def retryable(self, status: int | None) -> bool:
        return status is None or status == 429 or status >= 500

    def backoff(self, attempt: int) -> float:
        return min(self.max_delay, self.base_delay * self.factor ** (attempt - 1))

    def wait_before_retry(self, status: int | None, attempt: int, elapsed: float,
                          reset_in: float | None = None) -> float | None:
        """Seconds to wait before attempt ``attempt + 1``, or None to give up."""
        if not self.retryable(status):
            return None
        if self.max_attempts is not None and attempt >= self.max_attempts:
            return None
        remaining = self.budget_seconds - elapsed
        if remaining <= 0:
            return None
        wait = self.backoff(attempt)
        if status == 429:
            limit = self.rate_limit_wait if reset_in is None else max(0.0, reset_in)
            wait += limit
        return min(wait, remaining)


def reset_time(header: str | None) -> float | None:
    """Reset time in seconds since 1970; None without a header or when it is no number."""
    try:
        return float(header) if header else None
    except ValueError:
        return None


@dataclass
class HttpChatClient:
    """Chat-completion endpoint over HTTPS; the key is read on the executor."""

    url: str
    api_key_env: str = "MODEL_API_KEY"
    extra_headers: dict[str, str] = field(default_factory=dict)

    def complete(self, request: str, timeout: float) -> ModelResponse:
        headers = {"Content-Type": "application/json",
                   "Authorization": f"Bearer {os.environ.get(self.api_key_env, '')}",
                   **self.extra_headers}
        req = urllib.request.Request(self.url, data=request.encode("utf-8"), headers=headers)
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return ModelResponse(resp.status, resp.read().decode("utf-8", "replace"))
        except urllib.error.HTTPError as err:
            reset = err.headers.get("X-RateLimit-Reset") if err.headers else None
            body = err.read().decode("utf-8", "replace") if err.fp else None
            return ModelResponse(err.code, body, f"HTTP {err.code}: {err.reason}", reset_time(reset))
        except (OSError, http.client.HTTPException) as err:
            return ModelResponse(None, None, f"transport error: {err}")


def _send_all(rows, client: ChatClient, policy: RetryPolicy, clock: Clock,
              min_interval: float) -> list[dict]:
    out: list[dict] = []
    last_sent = None
    for callid, request in rows:
        first = clock.now()
        attempt = 0
        while True:
            attempt += 1
            if last_sent is not None and min_interval > 0:
                clock.sleep(last_sent + min_interval - clock.now())
            sent_at = clock.now()
            last_sent = sent_at
            try:
                resp = client.complete(request, policy.timeout_seconds)
            except Exception as err:  # replies already paid for must not be lost with this one
                resp = ModelResponse(None, None, f"client error: {err!r}")
            out.append({
                "callid": callid,
                "requested_at": dt.datetime.fromtimestamp(sent_at, dt.timezone.utc).replace(tzinfo=None),
                "attempt": attempt,
                "status_code": resp.status_code,
                "response_json": resp.body,
                "error": resp.error,
            })
            if resp.status_code == 200:
                break
            reset_in = None if resp.reset_epoch is None else resp.reset_epoch - clock.now()
            wait = policy.wait_before_retry(resp.status_code, attempt, clock.now() - first, reset_in)
            if wait is None:
                break
            clock.sleep(wait)
    return out


def request_replies(requests: DataFrame, client_factory: Callable[[], ChatClient],
                    policy: RetryPolicy = RetryPolicy(), partitions: int = 4,
                    requests_per_second: float | None = None,
                    clock_factory: Callable[[], Clock] = SystemClock) -> DataFrame:
    """Send every ``callid, request`` row; one output row per attempt.

    ``partitions`` fixes how many clients run at once; a total
    ``requests_per_second`` is divided evenly among them, since executors
    share no limiter.  Speculative execution must stay off.
    """
    min_interval = 0.0 if not requests_per_second else partitions / requests_per_second
    columns = [f.name for f in schemas.MODEL_REPLIES]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        clock = clock_factory()
        for pdf in batches:
            rows = _send_all(zip(pdf["callid"], pdf["request"]), client, policy, clock, min_interval)
            yield pd.DataFrame(rows, columns=columns).astype(
                {"attempt": "int32", "status_code": "Int32"})

    return requests.select("callid", "request").repartition(partitions).mapInPandas(
        run, schemas.MODEL_REPLIES)


def _seconds_between(later: str, earlier: str):
    return F.timestamp_diff("MICROSECOND", F.col(earlier), F.col(later)) / F.lit(1e6)


def retry_schedule(model_replies: DataFrame, policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """Wait before each retry: as the policy prescribes it and as it was observed.

    Per call, attempts are ordered by time, and each attempt number 1 starts
    afresh, as a later run does.  For every further attempt, the previous status decides the prescribed wait (the server's reset
    time is not stored, so a 429 takes the default rate-limit wait).
    ``elapsed`` is the time since the first attempt of that run.
    """
    rows = model_replies.dropDuplicates(["callid", "attempt", "requested_at"])
    runs = F.count_if(F.col("attempt") == 1).over(Window.partitionBy("callid").orderBy("requested_at", "attempt"))
    rows = rows.withColumn("run", runs)
    w = Window.partitionBy("callid", "run").orderBy("requested_at", "attempt")
    first = F.min("requested_at").over(Window.partitionBy("callid", "run"))
    prev = rows.select(
        "callid", "attempt", "requested_at", "status_code",
        F.lag("status_code").over(w).alias("previous_status"),
        F.lag("attempt").over(w).alias("previous_attempt"),
        F.lag("requested_at").over(w).alias("previous_at"),
        first.alias("first_at"))
    retries = prev.where(F.col("previous_attempt").isNotNull())
    backoff = F.least(F.lit(policy.max_delay),
                      F.lit(policy.base_delay) * F.pow(F.lit(policy.factor),
                                                       F.col("previous_attempt") - 1))
    ps = F.col("previous_status")
    retryable = ps.isNull() | (ps == 429) | (ps >= 500)
    wait = F.when(ps == 429, backoff + F.lit(policy.rate_limit_wait)).otherwise(backoff)
    elapsed = _seconds_between("previous_at", "first_at")
    remaining = F.lit(policy.budget_seconds) - elapsed
    prescribed = F.when(retryable & (remaining > 0), F.least(wait, remaining))
    return retries.select(
        "callid", "attempt", "previous_status",
        prescribed.alias("policy_wait_seconds"),
        _seconds_between("requested_at", "previous_at").alias("observed_wait_seconds"),
        elapsed.alias("elapsed_seconds"))
