"""Suggestions, recurring problems, talk balance, repeat contacts and split texts on small rows."""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from callscope.operators import enrich, problems, talk


def test_suggestions_prefer_the_most_similar_solved_call(spark):
    rows = [(1, "open", "Printer prints blank pages", None, "não"),
            (2, "near", "blank pages, printer!", "new toner", " Sim\n"),
            (3, "far", "printer offline since monday", "restart", "SIM"),
            (4, "b-tie", "pages missing", "rescan", "sim"), (5, "a-tie", "missing pages", "scan", "sim"),
            (6, "blank", "printer prints blank pages", " ", "sim"), (7, "none", None, "x", "sim"),
            (8, "open", "another text", "y", "sim"), (9, "alone", "unrelated", None, None)]
    stored = spark.createDataFrame(rows, "id long, callid string, descricao_problema string, "
                                         "descricao_solucao string, problema_resolvido string")
    got = problems.suggest_solutions(stored, common_share=1.0).orderBy("rank").collect()
    assert [(r["callid"], r["solved_callid"], r["solution"]) for r in got] == [
        ("open", "near", "new toner"), ("open", "a-tie", "scan"), ("open", "b-tie", "rescan")]
    assert got[0]["likeness"] == 3 / 4
    assert problems.suggest_solutions(stored.limit(0)).count() == 0


def test_suggestions_equal_all_pairs(spark):
    rng = random.Random(12)
    common, rare = [f"c{n}" for n in range(6)], [f"r{n}" for n in range(80)]
    texts = {f"{n:03}": set(rng.sample(common, rng.randrange(5)) + rng.sample(rare, rng.randrange(6))) for n in range(240)}
    rows = [(n, call, " ".join(words), "do this", "sim" if n % 3 else "não") for n, (call, words) in enumerate(texts.items())]
    stored = spark.createDataFrame(rows, "id long, callid string, descricao_problema string, "
                                         "descricao_solucao string, problema_resolvido string")
    for share in (1.0, 0.2):
        held = Counter(w for words in texts.values() for w in words)
        words = {call: {w for w in text if held[w] <= share * len(texts)} for call, text in texts.items()}
        want = set()
        for n, call in enumerate(texts):
            if n % 3 == 0:
                near = sorted((-len(words[call] & words[o]) / len(words[call] | words[o]), o) for k, o in enumerate(texts)
                              if k % 3 and words[call] & words[o])
                want |= {(call, rank, other, -minus) for rank, (minus, other) in enumerate(near[:3], 1)}
        got = problems.suggest_solutions(stored, common_share=share).drop("solution").collect()
        assert len(got) == len(want) > 150 and set(map(tuple, got)) == want


def test_suggestions_do_not_depend_on_how_calls_are_dealt(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(n, f"{n:03}", " ".join(rng.sample("abcdefghijkl", 4)), "do this", "sim" if n % 3 else "não") for n in range(90)]
    stored = spark.createDataFrame(rows, "id long, callid string, descricao_problema string, "
                                         "descricao_solucao string, problema_resolvido string")
    whole = sorted(map(tuple, problems.suggest_solutions(stored, common_share=1.0).collect()))
    monkeypatch.setattr(problems, "OPEN_CALLS", 11)
    monkeypatch.setattr(problems, "SOLVED_CALLS", 25)
    assert sorted(map(tuple, problems.suggest_solutions(stored, common_share=1.0).collect())) == whole
    assert len(whole) == 90


def test_problems_group_like_all_pairs(spark):
    words = ["w%d" % k for k in range(12)]
    texts = {f"r{i:03}": set(words[a:b]) for i, (a, b) in enumerate(itertools.combinations(range(13), 2))}
    texts["copy"] = texts["r005"]
    rows = [(k, " ".join(sorted(v)).upper()) for k, v in texts.items()] + [("null", None), ("empty", "")]
    got = {r["report_id"]: (r["problem_id"], r["n_reports"])
           for r in problems.recurring_problems(spark.createDataFrame(rows, "report_id string, text string"), 0.8).collect()}
    kept = {k: v for k, v in texts.items() if len(v) >= 5}
    group = {k: k for k in kept}
    for _ in kept:
        for a, b in itertools.combinations(kept, 2):
            if len(kept[a] & kept[b]) >= 0.8 * len(kept[a] | kept[b]):
                group[a] = group[b] = min(group[a], group[b])
    sizes = {g: list(group.values()).count(g) for g in group.values()}
    assert got == {k: (g, sizes[g]) for k, g in group.items()}


def test_frequent_words_bring_few_sets_together(spark, monkeypatch):
    """With longer keys the groups stay the same, and no short key is left that many sets have."""
    rng = random.Random(8)
    rows = [(f"r{n:03}", " ".join(rng.sample("abcdefghijklmnop", rng.randrange(5, 12)))) for n in range(300)]
    reports = spark.createDataFrame(rows, "report_id string, text string")
    whole = sorted(map(tuple, problems.recurring_problems(reports).collect()))
    monkeypatch.setattr(problems, "KEY_SETS", 3)
    assert sorted(map(tuple, problems.recurring_problems(reports).collect())) == whole
    sets = spark.createDataFrame([(r, sorted(map(ord, t.split())), len(t.split())) for r, t in rows],
                                 "node string, words array<bigint>, n int")
    keys = Counter(tuple(r["key"]) for r in problems._shared_keys(sets, 0.7, 5).collect())
    assert {len(key) for key, n in keys.items() if n > 3} <= {4} and len(keys) > 100


@pytest.mark.parametrize("slice_ms", [1_000, 600_000])
def test_talk_balance_across_slices(spark, slice_ms):
    nan, inf = float("nan"), float("inf")
    rows = [("c", "A", 0.0, 10.0), ("c", "1", 5.0, 12.5), ("c", "B", 12.0, 14.0), ("c", None, 20.0, 21.0),
            ("c", "a", 30.0, 31.0), ("c", "A", 9.0, 9.0), ("c", "A", nan, 50.0), ("c", "B", 0.0, inf),
            ("c", "B", None, 3.0), ("bad", "A", 5.0, 1.0), ("long", "2", -5.0, 2000.0)]
    calls = spark.createDataFrame(rows, "uniqueid string, speaker string, start double, end double")
    got = {r[0]: tuple(r)[1:] for r in talk.talk_balance(calls, slice_ms).collect()}
    assert got == {"c": (12_500, 2_000, 500, 15_000), "long": (0, 2_005_000, 0, 0)}


def test_next_call_within_a_week(spark):
    day = dt.datetime(2024, 3, 1, 9)
    rows = [("a", "11", day), ("b", "11", day + dt.timedelta(days=7)), ("b", "11", day + dt.timedelta(days=9)),
            ("c", "11", day + dt.timedelta(days=14, seconds=1)), ("d", "anonymous", day), ("e", None, day),
            ("g", "22", day), ("f", "22", day),
            ("h", "33", day), ("i", "33", day + dt.timedelta(days=7, milliseconds=500))]
    queue = spark.createDataFrame(rows, "callid string, caller_id string, timestamp timestamp_ntz")
    stored = spark.createDataFrame([(c, "Sim " if c == "a" else None) for c in "aabbcdefgh"],
                                   "callid string, problema_resolvido string")
    got = {tuple(r) for r in talk.repeat_contacts(queue, stored).collect()}
    assert got == {("a", True, "b"), ("b", False, None), ("c", False, None), ("f", False, "g"), ("g", False, None),
                   ("h", False, None)}


def test_parts_fit_and_give_the_text_back(spark):
    texts = {"lines": "ab\ncd\n\nefghijk\n", "one": "é😀" * 7, "short": "a\nb", "empty": "", "null": None}
    got = enrich.split_texts(spark.createDataFrame(list(texts.items()), "callid string, text string"), 5).collect()
    parts = {c: [r["text"] for r in sorted(got, key=lambda r: r["part"]) if r["callid"] == c] for c in texts}
    assert parts == {"lines": ["ab\n", "cd\n\n", "efghi", "jk\n"], "one": ["é😀é😀é", "😀é😀é😀", "é😀é😀"],
                     "short": ["a\nb"], "empty": [], "null": []}
