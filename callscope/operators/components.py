"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.session import checkpoint_root

SALTS = 8


def _with_lowest(pairs: DataFrame) -> DataFrame:
    """Add ``low``, the smaller of ``a`` and the lowest ``b`` linked to it.

    The lowest values are copied to several salts, so that a node with very
    many links is spread over tasks.
    """
    low = pairs.groupBy("a").agg(F.min("b").alias("low")).select(
        "a", F.least("a", "low").alias("low"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    return pairs.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(SALTS)).cast("int")).join(low, ["a", "salt"])


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for all nodes of ``links``.

    ``links`` has the columns ``a`` and ``b``, numbers or strings.  Each round
    first hangs the larger neighbours of every node on its lowest neighbour,
    then the smaller ones.  The rounds end when every component is a star around
    its smallest node, after about as many rounds as the logarithm of the
    component's size.  A node linked only to itself is not returned.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung = (_with_lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                .distinct())
        lower = _with_lowest(hung)
        edges = (lower.select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionAll(lower.select("a", F.col("low").alias("b")))
                 .where("a <> b").distinct().checkpoint())
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
