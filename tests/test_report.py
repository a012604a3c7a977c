"""Report joins, ordering, headers and the CSV round trip."""

import datetime as dt

from pyspark.sql import functions as F

from callscope import schemas
from callscope.operators import report
from callscope.operators.ordering import with_positions
from callscope.sources.export import export_report, read_csv_report
from callscope.session import fresh_folder


def dims(spark):
    analysts = spark.createDataFrame(
        [(101, "Ana ", "700", None), (42, "Bia", "701", "42"), (105, "Caio", "799", None)],
        schemas.ANALYSTS)
    teams = spark.createDataFrame([(700, "Suporte"), (701, "Fiscal")], schemas.TEAMS)
    return analysts, teams


def test_analyst_match_is_textual(spark):
    analysts, _ = dims(spark)
    agents = spark.createDataFrame(
        [("SIP/1101",), ("042",), ("/42",), ("42",), ("Local/105@from-queue/n",), (None,), ("SIP/105",)],
        "agente string")
    got = {r["agente"]: r["analyst_id"] for r in report.analyst_match(agents, analysts).collect()}
    assert got == {"SIP/1101": 101, "042": None, "/42": None, "42": 42,
                   "Local/105@from-queue/n": None, None: None, "SIP/105": 105}


def test_report_rows_sorted_with_headers(spark):
    analysts, teams = dims(spark)
    analyses = spark.createDataFrame(
        [(1, "c1", "p", "", "Cadastro", "t", "f", "SIM"),
         (2, "orphan", "p2", "s2", "Erro", "t2", "f2", "NÃO"),
         (3, "c2", "p3", "s3", "Processo", "t3", "f3", "sim")], schemas.CALL_ANALYSES)
    calls = spark.createDataFrame(
        [("c1", dt.date(2024, 3, 9), 60, "SIP/1101"), ("c2", dt.date(2024, 3, 2), 30, "SIP/105"),
         ("c2", dt.date(2024, 3, 3), 31, "SIP/105")], "callid string, date date, duration int, agente string")
    out = report.build_report(analyses, calls, analysts, teams)
    assert tuple(out.columns) == report.HEADERS
    rows = out.collect()
    assert [r["ID"] for r in rows] == ["c2", "c2", "c1", "orphan"]
    assert rows[0]["Analista"] == "Caio" and rows[0]["Equipe"] is None
    assert rows[2]["Analista"] == "Ana " and rows[2]["Equipe"] == "Suporte"
    assert rows[3]["Data"] is None and rows[3]["Nota1"] is None
    counts = report.with_headers(report.report_rows(analyses, calls, analysts, teams))
    assert counts.count() == 4


def test_csv_round_trip_keeps_values(spark):
    values = [
        ("a,b", 'diz "oi"', "linha1\nlinha2", "  espaços  ", "", None, "ação 😀"),
        (None, "", "x", "y", "z", "w", "v"),
    ]
    df = spark.createDataFrame(values, "a string, b string, c string, d string, e string, "
                                       "f string, g string")
    path = fresh_folder(spark, "csv-test")
    export_report(df, path)
    back = read_csv_report(spark, path, tuple(df.columns)).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(values, key=repr)
    header = spark.read.text(path).where(F.col("value").startswith("a,")).collect()
    assert header[0]["value"] == "a,b,c,d,e,f,g"


def test_positions_match_a_plain_sort(spark):
    rows = [(i % 7 if i % 5 else None, f"id{i:03d}") for i in range(200)]
    df = spark.createDataFrame(rows, "d int, id string").repartition(5)
    got = with_positions(df, [F.asc_nulls_last("d"), F.col("id")]).collect()
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert [(r["d"], r["id"]) for r in sorted(got, key=lambda r: r["position"])] == expected
    assert sorted(r["position"] for r in got) == list(range(1, 201))
