"""Text expressions of the transcript and the report joins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Speaker codes of the telephony system and their display labels.
AGENT_CODES = ("A", "1")
CUSTOMER_CODES = ("B", "2")
AGENT_LABEL = "Atendente:"
CUSTOMER_LABEL = "Cliente:"

# Python's whitespace set, written so Spark and DuckDB regexes accept it.
WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"


def speaker_label(speaker: Column, agent_codes=AGENT_CODES, customer_codes=CUSTOMER_CODES,
                  agent_label: str = AGENT_LABEL, customer_label: str = CUSTOMER_LABEL) -> Column:
    """Display label of a speaker code; case-sensitive; other codes lose trailing spaces."""
    return (F.when(speaker.isin(*agent_codes), F.lit(agent_label))
            .when(speaker.isin(*customer_codes), F.lit(customer_label))
            .otherwise(F.rtrim(speaker)))


def transcript_line(label: Column, start_time: Column, end_time: Column, text: Column) -> Column:
    """``(label, Start: s, End: e) text`` plus a newline; NULL when the label is NULL.

    ``concat`` is NULL-strict, so a NULL label drops the line while NULL
    offsets and text render as empty.
    """
    return F.concat(
        F.lit("("), label,
        F.lit(", Start: "), F.coalesce(start_time.cast("string"), F.lit("")),
        F.lit(", End: "), F.coalesce(end_time.cast("string"), F.lit("")),
        F.lit(") "), F.coalesce(text, F.lit("")), F.lit("\n"),
    )


def agent_extension(agente: Column, n: int = 3) -> Column:
    """Last ``n`` characters of the agent dial string; shorter strings pass whole."""
    return F.right(agente, F.lit(n))


def strip_ws(c: Column) -> Column:
    """Strip Unicode whitespace (newlines and no-break spaces included) at both ends."""
    return F.regexp_replace(c, f"^{WS}+|{WS}+$", "")


def words_of(c: Column) -> Column:
    """Words of a text in lower case, in order: runs of letters, combining marks and digits."""
    return F.regexp_extract_all(F.lower(c), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
