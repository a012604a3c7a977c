"""Model reply expressions: reply text, the six answers and missing sections.

A reply answers six numbered questions.  The marker of section ``k`` is the
digit ``k``, optional whitespace, then ``-`` or ``:``.  Parsing finds the
first marker 1, then the first marker 2 after it, and so on to 6; answer k
is the text between marker k and marker k+1 (answer 6 runs to the end),
stripped of whitespace at both ends.  Text before marker 1 is dropped.  If a
marker is not found in that order the reply does not parse and every answer
is NULL.  The markers are not anchored: ``12:30`` inside answer 1 counts as
marker 2, and ``1.`` is not a marker.

Parsing is a chain of six ``split(rest, marker, 2)`` calls, linear in the
reply length, rather than one regex with lazy groups, which backtracks
badly on long replies that do not parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.text import WS, strip_ws
from callscope.schemas import ANSWER_COLUMNS

# Label of each section, in question order, used when a section is missing.
SECTION_LABELS = (
    "Descrição do Problema",
    "Descrição da Solução",
    "Tipo de problema",
    "Tempo gasto em cada etapa",
    "Sugestão ou feedback",
    "Problema resolvido",
)

CONTENT_PATH = "$[1].choices[0].message.content"


def marker(k: int) -> str:
    """Regex of the marker that opens section ``k``."""
    return f"{k}{WS}*[-:]"


def parse_body(response_json: Column) -> Column:
    """A body parsed as the middle item of a JSON array, between two hashes of itself (a variant).

    The parser ignores what follows a JSON value.  Inside the array it cannot:
    anything but one whole value breaks the array or moves the second hash.
    """
    mark = F.xxhash64(response_json).cast("string")
    return F.try_parse_json(F.concat(F.lit("["), mark, F.lit(","), response_json, F.lit(","), mark, F.lit("]")))


def is_valid(body: Column) -> Column:
    """Whether the text given to :func:`parse_body` was exactly one JSON value."""
    same = F.try_variant_get(body, "$[0]", "long") == F.try_variant_get(body, "$[2]", "long")
    return F.coalesce(same, F.lit(False))


def body_content(body: Column) -> Column:
    """``choices[0].message.content`` of a parsed body when it is valid and this is a string.

    A non-empty ``choices`` array is implied by a present first element.
    """
    member = F.try_variant_get(body, CONTENT_PATH, "variant")
    return F.when(is_valid(body) & (F.schema_of_variant(member) == F.lit("STRING")),
                  F.try_variant_get(body, CONTENT_PATH, "string"))


def body_text(body: Column, path: str) -> Column:
    """The member at ``path`` of a parsed body, such as ``.model``, when it is a string."""
    found = F.schema_of_variant(F.try_variant_get(body, f"$[1]{path}", "variant")) == "STRING"
    return F.when(is_valid(body) & found, F.try_variant_get(body, f"$[1]{path}", "string"))


def body_count(body: Column, path: str) -> Column:
    """The member at ``path`` of a parsed body when it is a whole number from 0 up, else 0."""
    kind = F.schema_of_variant(F.try_variant_get(body, f"$[1]{path}", "variant"))
    number = F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.try_variant_get(body, f"$[1]{path}", "double"))
    whole = is_valid(body) & (number >= 0) & (number == F.floor(number))
    return F.coalesce(F.when(whole, number.try_cast("long")), F.lit(0).cast("long"))


def reply_content(response_json: Column) -> Column:
    """``choices[0].message.content`` when the body is valid JSON and it is a string.

    JSON escapes are decoded.  Where the parsed body is needed more than once,
    parse it once into a column and use :func:`body_content` on it.
    """
    return body_content(parse_body(response_json))


def reply_outcome(response_json: Column, status_code: Column, content: Column,
                  body: Column | None = None) -> Column:
    """``ok``, ``invalid`` (not one JSON value, such as a cut-off body), ``failed`` (non-200 or no status) or ``empty``.

    ``body`` is the parsed body when it is already a column.
    """
    parsed = parse_body(response_json) if body is None else body
    return (F.when(content.isNotNull(), F.lit("ok"))
            .when(response_json.isNotNull() & ~is_valid(parsed), F.lit("invalid"))
            .when(status_code.isNull() | (status_code != 200), F.lit("failed"))
            .otherwise(F.lit("empty")))


def with_answers(df: DataFrame, content: str = "content", prefix: str = "_p") -> DataFrame:
    """Add ``parsed`` and the six answer columns parsed from ``content``.

    Each split is its own projection so the chain is evaluated once per row.
    """
    rest = f"{prefix}_rest0"
    out = df.withColumn(rest, F.col(content))
    ok = F.lit(True)
    for k in range(1, 7):
        parts = f"{prefix}_parts{k}"
        out = out.withColumn(parts, F.split(F.col(rest), marker(k), 2))
        ok = ok & (F.size(F.col(parts)) == 2)
        if k > 1:
            out = out.withColumn(f"{prefix}_ans{k - 1}", F.get(F.col(parts), 0))
        nxt = f"{prefix}_rest{k}"
        out = out.withColumn(nxt, F.get(F.col(parts), 1))
        rest = nxt
    out = out.withColumn(f"{prefix}_ans6", F.col(rest)).withColumn("parsed", F.coalesce(ok, F.lit(False)))
    for k, name in enumerate(ANSWER_COLUMNS, start=1):
        out = out.withColumn(name, F.when(F.col("parsed"), strip_ws(F.col(f"{prefix}_ans{k}"))))
    helpers = [c for c in out.columns if c.startswith(prefix + "_")]
    return out.drop(*helpers)


def missing_sections(content: Column) -> Column:
    """Labels of the sections whose marker occurs nowhere, joined by ``", "``."""
    return F.concat_ws(", ", *[
        F.when(~content.rlike(marker(k)), F.lit(label))
        for k, label in enumerate(SECTION_LABELS, start=1)
    ])
