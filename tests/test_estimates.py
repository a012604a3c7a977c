"""Waiting-time summaries, review samples and suggested problem types."""

import bisect
import datetime as dt
import hashlib
import math
import random

from callscope import schemas
from callscope.functions.dates import DateRange
from callscope.operators.problem_types import predict_problem_type
from callscope.operators.review import review_sample
from callscope.plans import hold_times
from callscope.session import fresh_folder
from callscope.sources.warehouse import Warehouse


def queue_rows(spark, rows):
    """Rows of (callid, time, queue, hold time)."""
    filled = [(c, "11", None, "X", at, queue, 1, 1, None, hold, 5, None) for c, at, queue, hold in rows]
    return spark.createDataFrame(filled, schemas.QUEUE_CALLS)


def test_quantiles_stay_within_the_bound(spark):
    rng = random.Random(2)
    first = dt.datetime(2024, 3, 1)
    rows = [(str(n), first + dt.timedelta(seconds=rng.randrange(10 * 86_400)), "big" if n % 3 else "small",
             rng.choice([None, 0, 7, int(rng.expovariate(0.01))])) for n in range(40_000)]
    rows += [("x", first + dt.timedelta(days=9, hours=23, minutes=59, seconds=59), "one", 42)] * 3
    wh = Warehouse(spark, fresh_folder(spark, "holds"))
    wh.ensure_tables(("hold_times",))
    days = DateRange.of("2024-03-01", "2024-03-10")
    hold_times.store_hold_times(wh, queue_rows(spark, rows), days)
    ranges = [days, DateRange.of("2024-03-03", "2024-03-03"), DateRange.of("2024-03-20", "2024-03-21")]
    got = hold_times.hold_time_quantiles(wh, ranges).collect()
    assert len(got) == 5
    for r in got:
        held = sorted(h or 0 for c, at, q, h in set(rows)
                      if q == r["queue"] and r["first_day"] <= at.date() <= r["last_day"])
        assert r["calls"] == len(held)
        for share, value in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert value in held
            assert bisect.bisect_left(held, value) <= (share + 0.01) * len(held)
            assert bisect.bisect_right(held, value) >= (share - 0.01) * len(held)


def test_loading_a_day_again_replaces_its_summaries(spark):
    wh = Warehouse(spark, fresh_folder(spark, "holds"))
    wh.ensure_tables(("hold_times",))
    at = [dt.datetime(2024, 3, d, 12) for d in (1, 2, 3)]
    both = DateRange.of("2024-03-01", "2024-03-02")
    hold_times.store_hold_times(wh, queue_rows(spark, [("a", at[0], "q", 1), ("b", at[1], "q", 2), ("c", at[1], "r", 3)]), both)
    hold_times.store_hold_times(wh, queue_rows(spark, [("d", at[2], "q", 4)]), DateRange.of("2024-03-03", "2024-03-03"))
    second = DateRange.of("2024-03-02", "2024-03-02")
    hold_times.store_hold_times(wh, queue_rows(spark, [("e", at[1], "q", 9), ("f", at[1], "q", 9)]), second)
    march = hold_times.hold_time_quantiles(wh, [DateRange.of("2024-03-01", "2024-03-31"), second])
    assert sorted((r["first_day"].day, r["queue"], r["calls"], r["p50"], r["p99"]) for r in march.collect()) == [
        (1, "q", 4, 4, 9), (2, "q", 2, 9, 9)]


def plain_draw(pairs, review, k):
    teams = {}
    for team, call in pairs:
        teams.setdefault(team, set()).add(call)
    digest = lambda call: hashlib.sha256(f"{review}/{call}".encode()).digest()
    return {(t, c): len(calls) / min(k, len(calls)) for t, calls in teams.items() for c in sorted(calls, key=digest)[:k]}


def test_review_draws_equally_from_every_team(spark):
    day = dt.date(2024, 3, 1)
    rows = [(day, f"team{n % 7 % 3}" if n % 7 else None, f"c{n}") for n in range(200)]
    rows += rows[:50] + [(day, "team1", "c2"), (day, "tiny", "é"), (None, "tiny", "no date"), (None, "undated", "c1")]
    report = spark.createDataFrame(rows, "data date, equipe string, id string")
    want = plain_draw({(t, c) for d, t, c in rows if d}, "march", 20)
    for some in (report, report.repartition(7)):
        got = review_sample(some, "march").collect()
        assert len(got) == len(want) and {(r["equipe"], r["id"]): r["weight"] for r in got} == want
    more = report.unionAll(spark.createDataFrame([(day, "team1", f"new{n}") for n in range(99)], report.schema))
    other = {(t, c) for t, c in want if t != "team1"}
    assert other <= {(r["equipe"], r["id"]) for r in review_sample(more, "march").collect()}


def plain_suggestion(words, own, typed):
    """The likeliest type by the rows of ``typed`` (call, type, words) without the call ``own``."""
    vocabulary = {w for _, _, row in typed for w in row}
    others = [(kind, row) for call, kind, row in typed if call != own]
    scores = {}
    for kind in ("Cadastro", "Configuração", "Erro de Sistema", "Processo"):
        rows = [row for k, row in others if k == kind]
        scores[kind] = math.log((len(rows) + 1) / (len(others) + 4)) + sum(
            math.log((sum(w in row for row in rows) + 1) / (sum(map(len, rows)) + len(vocabulary)))
            for w in words & vocabulary)
    return min(k for k, score in scores.items() if score >= max(scores.values()) - 1e-9)


def test_suggested_types_equal_the_plain_version(spark):
    rng = random.Random(4)
    names = ["Cadastro", " CADASTRO\n", "configuração", "Processo", "Erro de Sistema", "outro", None]
    rows = [(n, f"c{n}", rng.choice(names), " ".join(rng.choices("Nota nota cliente novo erro tela lenta".split(), k=rng.randrange(5))))
            for n in range(60)]
    rows += [(100, "c1", "Processo", "second row of a call"), (101, "x", None, None), (102, "y", "Processo", None)]
    stored = spark.createDataFrame(rows, "id long, callid string, tipo_problema string, descricao_problema string")
    firsts = {c: (t, set((d or "").lower().split())) for _, c, t, d in reversed(rows)}
    types = {"cadastro": "Cadastro", "configuração": "Configuração", "processo": "Processo", "erro de sistema": "Erro de Sistema"}
    typed = [(c, types[(t or "").strip().lower()], w) for c, (t, w) in firsts.items() if (t or "").strip().lower() in types]
    got = {r["callid"]: (r["stored"], r["suggested"]) for r in predict_problem_type(stored).collect()}
    assert got == {c: (t, plain_suggestion(w, c, typed)) for c, (t, w) in firsts.items()}
    assert predict_problem_type(stored.limit(0)).count() == 0


def test_types_of_other_calls_are_found_again(spark):
    """Made-up descriptions that share words by type: the held-out call gets its own type."""
    about = {"Cadastro": "cliente cpf endereço", "Processo": "nota fiscal imposto", "Configuração": "impressora rede porta",
             "Erro de Sistema": "tela erro travou"}
    rng = random.Random(1)
    rows = [(n, f"c{n}", kind, " ".join(rng.sample(about[kind].split(), 2) + ["o", "a"])) for n, kind in enumerate(list(about) * 25)]
    stored = spark.createDataFrame(rows, "id long, callid string, tipo_problema string, descricao_problema string")
    assert predict_problem_type(stored).where("stored <> suggested").count() == 0
