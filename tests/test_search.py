"""The search index over several additions, and frequent phrases against counting all of them."""

import pathlib
import random
import re

from pyspark.sql import functions as F

from callscope import schemas
from callscope.operators import phrases
from callscope.operators.phrases import frequent_phrases
from callscope.plans import search_index
from callscope.session import fresh_folder
from callscope.sources.warehouse import Warehouse
from test_plans import plan_of

WORDS = re.compile(r"[^\W_]+")


def utterances(spark, rows):
    """Rows of (id, call, speaker, text)."""
    return spark.createDataFrame([(i, c, s, 0.0, 1.0, t) for i, c, s, t in rows], schemas.SEGMENTS)


def found(wh, *searches, most=10):
    return sorted(tuple(r) for r in search_index.search(wh, searches, most).collect())


def contents(wh):
    """Every file of the index with its bytes."""
    return {p: p.read_bytes() for p in pathlib.Path(wh.root.removeprefix("file:")).rglob("*.parquet")}


def test_sizes_are_stored_without_moving_the_words(spark, monkeypatch):
    plans = {}
    monkeypatch.setattr(Warehouse, "write_days", lambda self, name, df, **_: plans.update({name: plan_of(df)}))
    rows = utterances(spark, [(1, "a", "A", "one two")])
    search_index.add_utterances(Warehouse(spark, fresh_folder(spark, "index")), rows, load=1)
    assert "first(w#" in plans["index_words"] and "first(w#" not in plans["index_utterances"]


def test_texts_are_cut_into_words_after_repeated_rows_are_dropped(spark, monkeypatch):
    plans = {}
    monkeypatch.setattr(Warehouse, "write_days", lambda self, name, df, **_: plans.update({name: plan_of(df)}))
    search_index.add_utterances(Warehouse(spark, fresh_folder(spark, "index")), utterances(spark, [(1, "a", "A", "one")]), load=1)
    plan = plans["index_words"]
    assert plan.rindex("first(w#") < plan.index("regexp_extract_all")


def test_additions_equal_one_index_of_all(spark):
    rng = random.Random(3)
    rows = [(n, f"c{rng.randrange(40):02}", "A", " ".join(rng.choices("uma dois três Não Sim, olá".split(), k=rng.randrange(9))))
            for n in range(300)]
    rows += [(900, "c01", None, None), (901, "c02", None, " ..."), (902, "c03", "A", "sim " * 5000)]
    searches = ("NÃO sim sim", "três", "nada", "", "uma/dois")
    whole, parts, merged = (Warehouse(spark, fresh_folder(spark, "index")) for _ in range(3))
    search_index.add_utterances(whole, utterances(spark, rows), load=1)
    expected = found(whole, *searches)
    assert {r[0] for r in expected} == {"NÃO sim sim", "três", "uma/dois"} and len(expected) == 30

    search_index.add_utterances(parts, utterances(spark, rows[:120] + rows[:10]), load=1)
    before = contents(parts)
    search_index.add_utterances(parts, utterances(spark, rows[90:]), load=2)  # repeats 30 rows of the first
    search_index.add_utterances(parts, utterances(spark, rows[90:]), load=2)  # again, as after a stop
    assert found(parts, *searches) == expected
    assert before.items() <= contents(parts).items()
    search_index.merge_additions(parts, merged)
    assert found(merged, *searches) == expected


def test_ties_repeats_and_an_empty_index(spark):
    wh = Warehouse(spark, fresh_folder(spark, "index"))
    search_index.add_utterances(wh, utterances(spark, []), load=1)
    assert found(wh, "olá") == []
    rows = [(1, "b", "A", "olá"), (2, "a", "B", "OLÁ!"), (3, "c", "A", "olá olá"), (4, "d", "A", "tchau")]
    search_index.add_utterances(wh, utterances(spark, rows + rows), load=2)
    assert [(r[1], r[2]) for r in found(wh, "olá", most=3)] == [(1, "c"), (2, "a"), (3, "b")]


def plain_phrases(rows, min_calls, min_share):
    calls, places = {}, {}
    for _, call, speaker, text in rows:
        side = {"A": "agent", "1": "agent", "B": "customer", "2": "customer"}.get(speaker)
        words = WORDS.findall((text or "").lower())
        if side and words:
            calls.setdefault(side, set()).add(call)
            for a in range(len(words)):
                for b in range(a + 2, len(words) + 1):
                    places.setdefault((side, tuple(words[a:b])), set()).add(call)
    many = {k: len(v) for k, v in places.items()
            if len(v) >= min_calls and len(v) >= min_share * len(calls[k[0]]) - 1e-9}
    inside = {(side, phrase[a:b], n) for (side, phrase), n in many.items() for a in range(len(phrase))
              for b in range(a + 2, len(phrase) + 1) if b - a < len(phrase)}
    return {(s, " ".join(p), n) for (s, p), n in many.items() if (s, p, n) not in inside}


def test_phrases_equal_counting_all(spark):
    rng = random.Random(8)
    script = "bom dia aqui é o suporte técnico em que posso ajudar"
    rows = [(n, f"c{n % 60}", rng.choice(["A", "1", "B", "2", "S", None]),
             " ".join(rng.choices(["sim", "não", "ok", "a a a", script, "Bom dia,", "o"], k=rng.randrange(5)))) for n in range(300)]
    rows += rows[:40] + [(999, "c1", "A", None)]
    for min_calls, min_share in ((5, 0.01), (2, 0.4)):
        got = frequent_phrases(utterances(spark, rows), min_calls, min_share).collect()
        want = plain_phrases(rows, min_calls, min_share)
        assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert max(len(p.split()) for _, p, _ in want) >= 11
    assert frequent_phrases(utterances(spark, [])).count() == 0


def test_words_are_found_once_per_utterance(spark, monkeypatch):
    searched = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def counted(text):
        searched.add(1)
        return text.split()

    monkeypatch.setattr(phrases, "words_of", counted)
    rows = [(n, f"call-{n}", "A", "bom dia senhor") for n in range(6)]
    assert [tuple(r) for r in frequent_phrases(utterances(spark, rows)).collect()] == [("agent", "bom dia senhor", 6)]
    assert searched.value == len(rows)


def test_rare_pairs_of_frequent_words_are_not_counted_by_call(spark, monkeypatch):
    counted, stored = [], phrases.stored

    def spy(df, name):
        if name == "phrases":
            counted.append((df.inputFiles(), spark.read.parquet(*df.inputFiles()).count()))
        return stored(df, name)

    monkeypatch.setattr(phrases, "stored", spy)
    rows = [(n, f"c{n}", "A", f"p{n % 20} q{n // 20}" if n < 400 else "bom dia") for n in range(410)]
    assert [tuple(r) for r in frequent_phrases(utterances(spark, rows)).collect()] == [("agent", "bom dia", 10)]
    assert counted[0][1] == 10 and not any("spoken-words" in f for files, _ in counted for f in files)


def test_phrases_do_not_depend_on_the_groups(spark, monkeypatch):
    rows = [(n, f"c{n % 9}", "AB"[n % 2], f"bom dia p{n % 3} sim") for n in range(60)]
    expected = sorted(frequent_phrases(utterances(spark, rows)).collect())
    monkeypatch.setattr(phrases, "SPREAD", 0)  # all pairs in one group
    assert sorted(frequent_phrases(utterances(spark, rows)).collect()) == expected != []
