"""Readers for the telephony extracts and the stored analyses.

Every table is read with its explicit schema, so column pruning and filter
pushdown reach the Parquet scan and no job depends on inference.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from callscope import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with the schema declared for ``name``."""
    schema = (schemas.SOURCES | schemas.WEB_SOURCES)[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Sources:
    """The six input tables of the pipeline."""

    segments: DataFrame
    queue_calls: DataFrame
    model_replies: DataFrame
    call_analyses: DataFrame
    analysts: DataFrame
    teams: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Sources":
        return cls(**{name: read_table(spark, folder, name) for name in schemas.SOURCES})


def read_csv_table(spark: SparkSession, path: str, name: str, header: bool = True) -> DataFrame:
    """Read a CSV extract of table ``name`` (such as the analysts or teams list) with its schema.

    Empty fields are NULL; values keep their spaces, so a name with a
    trailing space is read unchanged.
    """
    return (spark.read.schema(schemas.SOURCES[name])
            .option("header", str(header).lower())
            .option("multiLine", "true")
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "FAILFAST")
            .csv(path))
