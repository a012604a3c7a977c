"""Report export as CSV, Parquet or JSON files.

CSV keeps every value exactly: fields holding commas, quotes or newlines are
quoted with quotes doubled, leading and trailing spaces are kept, a NULL is
an empty field and an empty text is ``""``.  Reading back uses multi-line
parsing and a NULL marker that never occurs, so ``""`` stays an empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FORMATS = ("csv", "parquet", "json")
_CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
_CSV_READ = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "encoding": "UTF-8",
}


def export_report(report: DataFrame, path: str, fmt: str = "csv", mode: str = "errorifexists") -> None:
    """Write the report; its row order is kept within and across the written files."""
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, got {fmt!r}")
    writer = report.write.mode(mode)
    if fmt == "csv":
        writer.options(**_CSV_WRITE).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        writer.option("ignoreNullFields", "false").json(path)


def read_csv_report(spark: SparkSession, path: str, names: tuple[str, ...]) -> DataFrame:
    """Read an exported CSV report back, every column as text, renamed to ``names``."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return spark.read.options(**_CSV_READ).schema(schema).csv(path)
