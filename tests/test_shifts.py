"""Days on which a problem type became more or less common."""

import datetime as dt
import random

from callscope.functions.dates import DateRange
from callscope.operators.shifts import problem_shifts


def shifts(spark, days, rng):
    """``days`` holds, per type, the number of calls of each day from 1 March on."""
    calls = [(f"{t}{d}-{n}", t, dt.datetime(2024, 3, 1, 9) + dt.timedelta(d))
             for t, counts in days.items() for d, calls in enumerate(counts) for n in range(calls)]
    queue = spark.createDataFrame([(c, at) for c, _, at in calls] * 2, "callid string, timestamp timestamp_ntz")
    typed = spark.createDataFrame([(c, f" {t.upper()}\n") for c, t, _ in calls] * 2, "callid string, tipo_problema string")
    return {r["tipo_problema"]: r for r in problem_shifts(queue, typed, rng).collect()}


def test_planted_changes_are_found(spark):
    rng, chance = DateRange.of("2024-03-01", "2024-03-31"), random.Random(4)
    found = shifts(spark, {
        "Processo": [chance.randint(3, 5) for _ in range(12)] + [chance.randint(9, 11) for _ in range(19)],
        "Cadastro": [chance.randint(4, 8) for _ in range(31)],
        "Configuração": [0] * 20 + [3] * 11,
        "outro": [5] * 31}, rng)
    assert set(found) == {"Processo", "Cadastro", "Configuração"}
    assert found["Processo"]["first_day"] == dt.date(2024, 3, 13) and found["Processo"]["changed"]
    assert not found["Cadastro"]["changed"]
    new = found["Configuração"]
    assert (new["first_day"], new["calls_before"], new["calls_after"], new["changed"]) == (dt.date(2024, 3, 21), 0, 3, True)


def test_short_ranges_have_no_splits(spark):
    assert shifts(spark, {"Processo": [1] * 13}, DateRange.of("2024-03-01", "2024-03-13")) == {}
