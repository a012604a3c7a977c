"""Report: every stored analysis with its call, analyst and team.

Analyses are left-joined to call rows on the call id (a call with several
rows fans out; an analysis with no call keeps one row with NULL call
columns).  The analyst is found by text: the analyst id written as decimal
text must equal the last three characters of the agent dial string, so
``SIP/1101`` matches 101 and ``042`` matches nothing.  The team comes from
the analyst's team id, held as text.  Analysts and teams are dimension
tables; Spark broadcasts them when their size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.text import agent_extension

# Report columns: internal name and display header, in export order.
REPORT_COLUMNS = (
    ("data", "Data"),
    ("analista", "Analista"),
    ("equipe", "Equipe"),
    ("desc_problema", "Desc. Problema"),
    ("desc_solucao", "Desc. Solução"),
    ("tempo_total", "Tempo Total"),
    ("tempo_etapas", "Tempo Etapas"),
    ("tipo", "Tipo"),
    ("nota1", "Nota1"),
    ("nota2", "Nota2"),
    ("sugestao_feedback", "Sugestão/Feedback"),
    ("problema_resolvido", "Problema resolvido"),
    ("id", "ID"),
)
HEADERS = tuple(h for _, h in REPORT_COLUMNS)
NAMES = tuple(n for n, _ in REPORT_COLUMNS)


def join_analyses_calls(analyses: DataFrame, calls: DataFrame) -> DataFrame:
    """Analyses with the call rows of their call id (left join)."""
    c = calls.select("callid", "date", "duration", "agente")
    return analyses.join(c, "callid", "left")


def analyst_match(df: DataFrame, analysts: DataFrame, agente: str = "agente") -> DataFrame:
    """Add ``analyst_id``, ``analyst_name`` and ``analyst_team`` by extension text."""
    a = analysts.select(
        F.col("id").alias("analyst_id"), F.col("name").alias("analyst_name"),
        F.col("team").alias("analyst_team"),
        F.col("id").cast("string").alias("_id_text"))
    return (df.join(a, agent_extension(df[agente]) == a["_id_text"], "left")
            .drop("_id_text"))


def team_match(df: DataFrame, teams: DataFrame, team: str = "analyst_team") -> DataFrame:
    """Add ``team_name`` from the teams row whose id as text equals ``team``."""
    t = teams.select(F.col("team").alias("team_name"), F.col("id").cast("string").alias("_team_text"))
    return df.join(t, df[team] == t["_team_text"], "left").drop("_team_text")


def report_rows(analyses: DataFrame, calls: DataFrame, analysts: DataFrame,
                teams: DataFrame) -> DataFrame:
    """Report rows under internal names, unordered."""
    joined = team_match(analyst_match(join_analyses_calls(analyses, calls), analysts), teams)
    return joined.select(
        F.col("date").alias("data"),
        F.col("analyst_name").alias("analista"),
        F.col("team_name").alias("equipe"),
        F.col("descricao_problema").alias("desc_problema"),
        F.col("descricao_solucao").alias("desc_solucao"),
        F.col("duration").alias("tempo_total"),
        F.col("tempo_gasto_etapas").alias("tempo_etapas"),
        F.col("tipo_problema").alias("tipo"),
        F.lit(None).cast("string").alias("nota1"),
        F.lit(None).cast("string").alias("nota2"),
        "sugestao_feedback",
        "problema_resolvido",
        F.col("callid").alias("id"))


def sort_report(rows: DataFrame, date: str = "data", tiebreak: str = "id") -> DataFrame:
    """Export order: call date ascending, NULL dates last, then call id.

    Order among rows of one date is not prescribed; the call id makes it
    repeatable and lets the range partitioner split a busy day across tasks.
    """
    return rows.orderBy(F.asc_nulls_last(date), F.asc_nulls_last(tiebreak))


def with_headers(rows: DataFrame) -> DataFrame:
    """Rename internal names to the display headers; done last, as headers hold dots."""
    return rows.select(*[F.col(n).alias(h) for n, h in REPORT_COLUMNS])


def build_report(analyses: DataFrame, calls: DataFrame, analysts: DataFrame,
                 teams: DataFrame) -> DataFrame:
    """The sorted report under its 13 display headers."""
    return with_headers(sort_report(report_rows(analyses, calls, analysts, teams)))
