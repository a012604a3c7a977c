"""Positions in a global order without gathering rows in one task.

``row_number`` over an unpartitioned window moves every row to one task.
Instead the rows are range-partitioned and sorted on the order keys, each
row is tagged with its partition and an id increasing within the partition,
the tagged rows are checkpointed (so counts and ids come from one
computation), and a row's position is its partition's offset plus its rank
inside the partition.  Only one count per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.session import checkpoint_root


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    checkpoint_root(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                        F.min("_mid").alias("_first"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = tagged.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
    pos = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long")
    return out.withColumn(name, pos).drop("_pid", "_mid", "_offset", "_first")
