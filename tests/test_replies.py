"""Reply text extraction, the six-answer grammar and missing sections."""

import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callscope import schemas
from callscope.functions.replies import SECTION_LABELS, missing_sections, with_answers
from callscope.operators import answers
from callscope.schemas import ANSWER_COLUMNS

WS_CHARS = " \t\n\r\u00a0\u2028\u3000\x0b\x0c\x1c\x85"
PY_WS = "[" + re.escape(WS_CHARS) + "]"


def brute_force_parse(text):
    """Straightforward regex with lazy groups; the Spark split chain must agree with it."""
    pattern = "".join(f"{k}{PY_WS}*[-:](.*?)" for k in range(1, 6)) + f"6{PY_WS}*[-:](.*)"
    m = re.search(pattern, text, re.S)
    if not m:
        return None
    strip = lambda s: re.sub(f"^{PY_WS}+|{PY_WS}+$", "", s)
    return tuple(strip(g) for g in m.groups())


def parse_all(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, content string")
    rows = with_answers(df).orderBy("i").collect()
    return [tuple(r[c] for c in ANSWER_COLUMNS) if r["parsed"] else None for r in rows]


CASES = [
    "1 - Problema\n2 - Solução\n3 - Cadastro\n4 - 5 min\n5 - Nenhum\n6 - SIM",
    "Análise da ligação:\n1: a\n2: b\n3: c\n4: d\n5: e\n6: f\nObrigado!",
    "**1 -** a\n**2 -** b\n**3 -** c\n**4 -** d\n**5 -** e\n**6 -** f",
    "1. a\n2. b\n3. c\n4. d\n5. e\n6. f",
    "1 – a\n2 – b\n3 – c\n4 – d\n5 – e\n6 – f",
    "1 - a\n2 - b\n3 - c\n4 - d\n6 - f",
    "2 - b\n1 - a\n3 - c\n4 - d\n5 - e\n6 - f",
    "1 - começou às 12:30\n2 - b\n3 - c\n4 - d\n5 - e\n6 - f",
    "1\u00a0- a\u00a0\n2 -\n3 - c\n4 - d\n5 - e\n6 -   ",
    "",
]


def test_grammar_cases_match_brute_force(spark):
    got = parse_all(spark, CASES)
    assert got == [brute_force_parse(t) for t in CASES]
    assert got[0] == ("Problema", "Solução", "Cadastro", "5 min", "Nenhum", "SIM")
    assert got[1][5] == "f\nObrigado!"
    assert got[3] is None and got[4] is None and got[5] is None and got[6] is None
    # '12:30' holds marker 2, so answer 1 stops there.
    assert got[7][0] == "começou às 1"
    assert got[8] == ("a", "", "c", "d", "e", "")


FRAGMENTS = st.sampled_from(["1", "2", "3", "4", "5", "6", "-", ":", "–", ".", " ", "\n",
                             "\u00a0", "\u2028", "a", "ção", "12:30", "**", "\t"])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(FRAGMENTS, max_size=40).map("".join), min_size=1, max_size=25))
def test_split_chain_matches_brute_force(spark, texts):
    assert parse_all(spark, texts) == [brute_force_parse(t) for t in texts]


def test_missing_sections(spark):
    texts = ["1 - a\n2 - b\n3 - c\n4 - d\n6 - f", "2 - b\n1 - a\n3 - c\n4 - d\n5 - e\n6 - f",
             "sem resposta"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, c string")
    got = [r[0] for r in df.orderBy("i").select(missing_sections(F.col("c"))).collect()]
    assert got == ["Sugestão ou feedback", "", ", ".join(SECTION_LABELS)]


def test_reply_content_and_outcome(spark):
    ok = json.dumps({"choices": [{"message": {"content": "1 - ç"}}]})
    escaped = '{"choices": [{"message": {"content": "a\\u00e7\\n"}}]}'
    rows = [
        ("c1", 200, ok),                                      # usable
        ("c2", 200, escaped),                                 # escapes decoded
        ("c3", 200, '{"choices": []}'),                       # empty choices
        ("c4", 200, '{"choices": [{"message": {"content": 7}}]}'),  # not a string
        ("c5", 200, '{"choices": [{"message": {"cont'),       # cut off
        ("c6", 429, '{"error": {"message": "rate"}}'),        # error object
        ("c7", None, None),                                   # transport timeout
        ("c8", None, ok),                                     # no status, usable body
    ]
    df = spark.createDataFrame(rows, "callid string, status_code int, response_json string")
    df = df.withColumn("requested_at", F.lit(None).cast("timestamp_ntz")).withColumn("attempt", F.lit(1))
    got = {r["callid"]: (r["content"], r["outcome"]) for r in answers.extract_reply(df).collect()}
    assert got == {
        "c1": ("1 - ç", "ok"), "c2": ("aç\n", "ok"), "c3": (None, "empty"), "c4": (None, "empty"),
        "c5": (None, "invalid"), "c6": (None, "failed"), "c7": (None, "failed"), "c8": ("1 - ç", "ok"),
    }


def test_latest_usable_reply_wins(spark):
    good = json.dumps({"choices": [{"message": {"content": "1-a 2-b 3-c 4-d 5-e 6-f"}}]})
    newer = json.dumps({"choices": [{"message": {"content": "sem marcadores"}}]})
    rows = [
        ("x", "2024-04-02 10:00:00", 1, 200, good),
        ("x", "2024-04-03 10:00:00", 1, 200, newer),
        ("x", "2024-04-04 10:00:00", 2, 500, None),
        ("y", "2024-04-02 10:00:00", 1, 200, good),
        ("y", "2024-04-02 10:00:00", 2, 200, newer),
        ("z", "2024-04-02 10:00:00", 1, 429, None),
    ]
    df = spark.createDataFrame(rows, "callid string, requested_at string, attempt int, "
                                     "status_code int, response_json string")
    df = df.withColumn("requested_at", F.col("requested_at").cast("timestamp_ntz"))
    good_df, bad_df = answers.parse_replies(df)
    assert good_df.count() == 0
    bad = {r["callid"]: r["content"] for r in bad_df.collect()}
    assert bad == {"x": "sem marcadores", "y": "sem marcadores"}


def test_a_body_is_one_json_value(spark):
    good = '{"choices": [{"message": {"content": "x"}}]}'  # made up for the test
    bodies = {"good": good, "repeated key": '{"id": 1, "id": 2, ' + good[1:], "trailing text": good + " xyz",
              "two": good + good, "comma": good + "," + good, "bracket": good + "] x", "closed": good + ",0] xyz", "cut": good[:-3],
              "empty": "", "other": "7"}
    rows = spark.createDataFrame([(k, None, 1, 200, b, None) for k, b in bodies.items()], schemas.MODEL_REPLIES)
    got = {r["callid"]: r["outcome"] for r in answers.extract_reply(rows).collect()}
    assert got == {k: {"good": "ok", "repeated key": "ok", "other": "empty"}.get(k, "invalid") for k in bodies}


def test_tokens_per_day_and_model(spark):
    """Made-up replies: only the latest usable reply of a call that parses brings answers."""
    good, bad = "1-a 2-b 3-c 4-d 5-e 6-f", "no markers"

    def body(content, prompt=10, completion=1, model="m"):
        return json.dumps({"model": model, "choices": [{"message": {"content": content}}],
                           "usage": {"prompt_tokens": prompt, "completion_tokens": completion}})

    rows = [("a", "2024-04-01", 1, 200, body(good)), ("a", "2024-04-01", 2, 200, body(good, 20)),
            ("a", "2024-04-01", 2, 200, body(good, 20)), ("b", "2024-04-01", 1, 200, body(good, 30)),
            ("b", "2024-04-02", 1, 200, body(bad, 40)), ("c", "2024-04-02", 1, 200, body(None, 50)),
            ("d", "2024-04-02", 1, 200, body(good, "60", -1)), ("e", "2024-04-02", 1, 200, body(good, 70.5, 2.0)),
            ("f", "2024-04-02", 1, 500, None), ("g", "2024-04-02", 1, 200, body(good, 80)[:-2]),
            ("h", "2024-04-02", 1, 200, body(good, 90, 9, model=7)), ("i", "2024-04-02", 1, 200, "[1]")]
    df = spark.createDataFrame([(*r, None) for r in rows], "callid string, requested_at string, attempt int, "
                               "status_code int, response_json string, error string")
    got = answers.model_usage(df.withColumn("requested_at", F.col("requested_at").cast("timestamp_ntz")))
    assert {(r["date"].day, r["model"]): tuple(r)[2:] for r in got.collect()} == {
        (1, "m"): (3, 0, 60, 3, 42), (2, "m"): (4, 1, 90, 4, 92), (2, None): (4, 3, 90, 9, 0)}
    assert answers.model_usage(df.limit(0).withColumn("requested_at", F.lit(None).cast("timestamp_ntz"))).count() == 0
