"""Call selection, request bodies and the model runner under the retry policy."""

import datetime as dt
import email.message
import http.client
import io
import json
import urllib.error

import pytest

from callscope import schemas
from callscope.operators import enrich
from callscope.operators.enrich import HttpChatClient, ModelResponse, RetryPolicy
from callscope.plans import pipeline
from callscope.sources.tables import Sources


def test_one_row_per_call_rule(spark):
    rows = [("a", dt.date(2024, 3, 2), "z"), ("a", dt.date(2024, 3, 1), None),
            ("a", dt.date(2024, 3, 1), "b"), ("a", dt.date(2024, 3, 1), "a"),
            ("n", dt.date(2024, 3, 5), None)]
    calls = spark.createDataFrame(rows, "callid string, date date, text string")
    got = {r["callid"]: (r["date"], r["text"], r["n_rows"]) for r in enrich.one_row_per_call(calls).collect()}
    assert got == {"a": (dt.date(2024, 3, 1), "a", 4), "n": (dt.date(2024, 3, 5), None, 1)}


def test_next_calls_in_string_order(spark):
    pending = spark.createDataFrame([("9",), ("10",), ("100",), ("2",), ("1",)], "callid string")
    got = [(r["callid"], r["rank"]) for r in enrich.next_calls(pending, "10", 2).collect()]
    assert got == [("100", 1), ("2", 2)]


def test_request_body(spark):
    pending = spark.createDataFrame([("c1", 'diz "oi"\n'), ("c2", None)], "callid string, text string")
    rows = {r["callid"]: json.loads(r["request"]) for r in enrich.build_requests(pending).collect()}
    body = rows["c2"]
    assert body["model"] == "gpt-4o-mini"
    assert [m["role"] for m in body["messages"]] == ["system", "user"]
    record = json.loads(body["messages"][1]["content"].split("\n\n")[0])
    assert record == {"callid": "c2", "text": None}
    record1 = json.loads(rows["c1"]["messages"][1]["content"].split("\n\n")[0])
    assert record1 == {"callid": "c1", "text": 'diz "oi"\n'}
    for k in range(1, 7):
        assert f"\n{k} - " in body["messages"][1]["content"]


def test_retry_policy_waits():
    p = RetryPolicy(budget_seconds=300, base_delay=1, factor=2, max_delay=60, rate_limit_wait=60)
    assert p.wait_before_retry(500, 1, 0) == 1
    assert p.wait_before_retry(500, 3, 0) == 4
    assert p.wait_before_retry(None, 1, 0) == 1
    assert p.wait_before_retry(429, 1, 0) == 61
    assert p.wait_before_retry(429, 1, 0, reset_in=-5) == 1
    assert p.wait_before_retry(401, 1, 0) is None
    assert p.wait_before_retry(500, 1, 299.5) == 0.5
    assert p.wait_before_retry(500, 1, 300) is None


class SimulatedClock:
    def __init__(self):
        self.t = 1_700_000_000.0

    def now(self):
        return self.t

    def sleep(self, seconds):
        self.t += max(0.0, seconds)


class ScriptedClient:
    """Made-up endpoint for the test: replies follow a fixed script per call."""

    SCRIPT = {"ok": [200], "limited": [429, 200], "denied": [401], "down": [500] * 100}

    def __init__(self):
        self.calls = {}

    def complete(self, request, timeout):
        callid = json.loads(json.loads(request)["messages"][1]["content"].split("\n\n")[0])["callid"]
        n = self.calls.get(callid, 0)
        self.calls[callid] = n + 1
        status = self.SCRIPT[callid][min(n, len(self.SCRIPT[callid]) - 1)]
        body = json.dumps({"choices": [{"message": {"content": "1-a 2-b 3-c 4-d 5-e 6-f"}}]})
        return ModelResponse(status, body if status == 200 else None,
                             None if status == 200 else f"HTTP {status}")


def test_runner_retries_under_policy(spark):
    pending = spark.createDataFrame([(c, "t") for c in ScriptedClient.SCRIPT], "callid string, text string")
    requests = enrich.build_requests(pending)
    policy = RetryPolicy(budget_seconds=100, base_delay=1, factor=2, max_delay=60, rate_limit_wait=60)
    out = enrich.request_replies(requests, ScriptedClient, policy, partitions=2,
                                 clock_factory=SimulatedClock).collect()
    by_call = {}
    for r in out:
        by_call.setdefault(r["callid"], []).append((r["attempt"], r["status_code"]))
    assert sorted(by_call["ok"]) == [(1, 200)]
    assert sorted(by_call["limited"]) == [(1, 429), (2, 200)]
    assert sorted(by_call["denied"]) == [(1, 401)]
    # 1 + 2 + 4 + 8 + 16 + 32 = 63 s, then 60 s more would pass the 100 s budget: cut to 37 s.
    assert [s for _, s in sorted(by_call["down"])] == [500] * 8


class Answer(io.BytesIO):
    """An HTTP answer that ends early when ``cut``."""

    status = 200

    def __init__(self, body, cut=False):
        super().__init__(body)
        self.cut = cut

    def read(self, *size):
        if self.cut:
            raise http.client.IncompleteRead(b"{")
        return super().read(*size)


def http_error(code, reset=None, body=b"{}"):
    headers = email.message.Message()
    if reset:
        headers["X-RateLimit-Reset"] = reset
    return urllib.error.HTTPError("https://model.test", code, "made up", headers, body and io.BytesIO(body))


@pytest.mark.parametrize("answer,expected", [
    (Answer("{\"a\": \"ç\"}".encode()), ModelResponse(200, '{"a": "ç"}')),
    (Answer(b"\xff"), ModelResponse(200, "\ufffd")),
    (http_error(429, "1700000060.5"), ModelResponse(429, "{}", "HTTP 429: made up", 1700000060.5)),
    (http_error(429, "soon"), ModelResponse(429, "{}", "HTTP 429: made up")),
    (http_error(500), ModelResponse(500, "{}", "HTTP 500: made up")),
    (Answer(b"", cut=True), ModelResponse(None, None, "transport error: IncompleteRead(1 bytes read)")),
    (TimeoutError("timed out"), ModelResponse(None, None, "transport error: timed out")),
])
def test_http_client(monkeypatch, answer, expected):
    sent = []

    def urlopen(request, timeout):
        sent.append((request, timeout))
        if isinstance(answer, Exception):
            raise answer
        return answer

    monkeypatch.setattr("urllib.request.urlopen", urlopen)
    monkeypatch.setenv("MODEL_KEY", "made-up-key")
    assert HttpChatClient("https://model.test/chat", "MODEL_KEY").complete('{"é": 1}', 7.0) == expected
    request, timeout = sent[0]
    assert (request.full_url, request.data, timeout) == ("https://model.test/chat", '{"é": 1}'.encode(), 7.0)
    assert request.get_header("Authorization") == "Bearer made-up-key"


def test_retry_schedule_restarts_with_each_run(spark):
    at = dt.datetime(2024, 4, 1, 12)
    after = lambda seconds: at + dt.timedelta(seconds=seconds)
    rows = [("a", at, 1, 429), ("a", after(61.5), 2, 500), ("a", after(64), 3, 200), ("a", after(64), 3, 200),
            ("a", after(900), 1, 401), ("a", after(901), 2, 200), ("b", at, 1, None), ("b", after(299.5), 2, 503),
            ("b", after(400), 3, None), ("b", after(401), 4, 200), ("c", at, 1, 200)]
    replies = spark.createDataFrame([(*r, None, None) for r in rows], schemas.MODEL_REPLIES)
    got = {(r["callid"], r["previous_status"], r["attempt"]): tuple(r)[3:] for r in enrich.retry_schedule(replies).collect()}
    assert got == {("a", 429, 2): (61.0, 61.5, 0.0), ("a", 500, 3): (2.0, 2.5, 61.5), ("a", 401, 2): (None, 1.0, 0.0),
                   ("b", None, 2): (1.0, 299.5, 0.0), ("b", 503, 3): (0.5, 100.5, 299.5), ("b", None, 4): (None, 1.0, 400.0)}


def test_answered_calls_are_not_assembled(spark):
    queue = spark.createDataFrame([("a",), ("b",), ("c",), ("c",)], "callid string")
    stored = spark.createDataFrame([("a",)], "callid string")
    sent = dt.datetime(2024, 3, 2)
    # This reply is made up for the test.
    body = '{"choices": [{"message": {"content": "1 - x"}}]}'
    replies = spark.createDataFrame([("b", sent, 1, 200, body, None), ("c", sent, 1, 500, None, "HTTP 500")],
                                    schemas.MODEL_REPLIES)
    left = pipeline.unanswered(Sources(None, queue, replies, stored, None, None))
    assert [r["callid"] for r in left.queue_calls.collect()] == ["c", "c"]
