"""Groups split into blocks that meet in pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.tables import saved


def meet_in_blocks(rows: DataFrame, group: Sequence[str], item: str, size: int) -> DataFrame:
    """Deal each group of ``rows`` into parts of about ``size`` rows that meet in pairs.

    Added are ``part`` and the block, ``low`` and ``high``.  A block holds the
    rows of one or two parts, and any two rows of a group share a block.  So no
    task gets a whole group, however large.  Groups of one row are left out.
    """
    sizes = saved(rows.groupBy(*group).agg(F.count("*").alias("rows")).where("rows > 1"), "group-sizes")
    parts = F.ceil(F.col("rows") / size)
    return (rows.join(sizes, list(group))
            .withColumn("part", F.pmod(F.xxhash64(item), parts))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
            .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
            .drop("rows", "other"))
