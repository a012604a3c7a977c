"""Mixing sources to target weights by temperature.

The share of each source in all words is raised to an exponent between 0
(all sources equal) and 1 (shares as they are) and normalised.  The exponent
is narrowed down until the mixture meets a target entropy, or until no source
is repeated more often than allowed.

The weights are then realised as draws of documents.  A source whose weight
asks for 2.4 times its words is passed through twice whole, and a third time
until the budget is used.  Each pass shuffles the source's blocks, and the
documents within a block, by hashes of the pass.  Only one block per source
is cut inside, so no source has to be sorted as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.tables import free_name, saved

ALL, NONE = 2**63 - 1, -(2**63)
STEPS, POINTS = 5, 15  # each step divides the bracket by 16


@dataclass(frozen=True)
class Target:
    """What the mixture has to meet.

    ``max_repeats``: no source is used more often than this.
    ``entropy``: of the source weights, in nats; used instead if given.
    ``budget``: words to draw.  Without it, the smallest number of words that
    uses every document at least once.
    """

    max_repeats: float = 2.0
    entropy: float | None = None
    budget: int | None = None


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def find_exponent(shares: DataFrame, total: int, target: Target) -> float:
    """Bisect the exponent in [0, 1]; ``shares`` has one positive ``share`` per source.

    Both measures fall as the exponent rises.  Each step measures several
    exponents in one aggregate over the sources, so their number has no bound.
    A target that no exponent meets is an error.
    """
    p = F.col("share")

    def measure(a: float) -> Column:
        z = F.sum(F.pow(p, F.lit(a)))
        if target.entropy is not None:
            return F.log(z) - F.lit(a) * F.sum(F.pow(p, F.lit(a)) * F.log(p)) / z
        drawn = F.lit(target.budget / total) / z if target.budget else F.max(F.pow(p, F.lit(1 - a)))
        return drawn * F.max(F.pow(p, F.lit(a - 1)))

    goal = target.entropy if target.entropy is not None else target.max_repeats
    low, high = 0.0, 1.0
    equal, natural = shares.agg(measure(low), measure(high)).first()
    if natural > goal + 1e-9 or (target.entropy is not None and equal < goal - 1e-9):
        raise ValueError(f"{target} cannot be met: the sources allow {natural:.4g} to {equal:.4g}, not {goal:.4g}")
    if equal <= goal:
        return low
    for _ in range(STEPS):
        grid = [low + (high - low) * k / (POINTS + 1) for k in range(1, POINTS + 1)]
        for a, value in zip(grid, shares.agg(*[measure(a) for a in grid]).first()):
            if value <= goal:
                high = a
                break
            low = a
    return high


def source_weights(sources: DataFrame, target: Target) -> DataFrame:
    """Weight and quota of each source.

    ``sources`` has ``source`` and ``words``; added are ``weight`` (they sum to
    1), ``passes`` (whole passes) and ``rest`` (words of the last, partial pass).
    A source without words has weight 0 and is passed through once.
    """
    full = sources.where("words > 0")
    total = full.agg(F.sum("words")).first()[0]
    if total is None:
        return sources.withColumns({"weight": F.lit(0.0), "passes": F.lit(1).cast("long"),
                                    "rest": F.lit(0).cast("long")})
    shares = full.select((F.col("words") / F.lit(total)).alias("share"))
    a = find_exponent(shares, total, target)
    z, most = shares.agg(F.sum(F.pow("share", F.lit(a))), F.max(F.pow("share", F.lit(1 - a)))).first()
    budget = target.budget or total * z * most
    share = F.col("words") / F.lit(total)
    weight = F.when(F.col("words") > 0, F.pow(share, F.lit(a)) / F.lit(z)).otherwise(0.0)
    # Rounded before the division into passes, so that exactly one pass stays one.
    quota = F.round(weight * F.lit(budget)).cast("long")
    return (sources.withColumn("weight", weight)
            .withColumn("passes", F.when(F.col("words") > 0, F.floor(quota / F.col("words"))).otherwise(1))
            .withColumn("rest", F.when(F.col("words") > 0, quota % F.col("words")).otherwise(0)))


def mix_sources(docs: DataFrame, target: Target = Target(), block_words: int = 1_000_000,
                seed: int = 1) -> DataFrame:
    """One row per draw: the columns of ``docs`` with ``draw_pass``, ``draw_block``, ``draw_order``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; NULL is a source of its own.
    Sorting by ``draw_pass``, ``draw_order`` gives the shuffled order.  Repeated
    rows are drawn alike.  Rows without words (NULL or empty text) belong to
    their block and cost nothing.  Input columns with the new names are replaced.
    """
    docs = docs.drop("draw_pass", "draw_block", "draw_order")
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("words")), "mix-words")
    sources = source_weights(sized.groupBy("source").agg(F.sum("words").alias("words")), target)
    sources = saved(sources.withColumn("blocks", F.ceil(F.col("words") / block_words) + 1), "mix-sources")

    def order(n_pass: Column, *what: Column) -> Column:
        return F.xxhash64(F.lit(seed), n_pass.cast("long"), *what)

    def block_of(doc: Column, blocks: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), doc), blocks)

    # Blocks of the last, partial pass in their order: taken whole, not at all, or cut.
    s = sources.select(F.col("source").alias("_s"), "passes", "rest", "blocks")
    dealt = (sized.join(s, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
             .withColumn("block", block_of(F.col("doc_id"), F.col("blocks"))))
    in_order = Window.partitionBy("source").orderBy(order(F.col("passes"), F.col("block")), "block")
    blocks = (dealt.groupBy("source", "block", "passes", "rest").agg(F.sum("words").alias("words"))
              .withColumn("before", F.sum("words").over(in_order) - F.col("words")))
    blocks = saved(blocks, "mix-blocks")
    cut = blocks.where("before < rest and before + words > rest")
    b = cut.select(F.col("source").alias("_s"), F.col("block").alias("_b"), "before")
    by_doc = (Window.partitionBy("source", "block").orderBy("_order", "doc_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = (dealt.join(b, F.col("source").eqNullSafe(F.col("_s")) & (F.col("block") == F.col("_b")))
            .withColumn("_order", order(F.col("passes"), F.col("doc_id")))
            .withColumn("_end", F.col("before") + F.sum("words").over(by_doc))
            .where("_end <= rest").groupBy("source", "block").agg(F.max("_order").alias("_last")))
    last = last.select(F.col("source").alias("_s"), F.col("block").alias("_b"), "_last")
    limits = (blocks.join(last, F.col("source").eqNullSafe(F.col("_s")) & (F.col("block") == F.col("_b")), "left")
              .select(F.col("source").alias("_s"), F.col("block").alias("_b"),
                      F.when(F.col("before") + F.col("words") <= F.col("rest"), F.lit(ALL))
                      .when(F.col("before") >= F.col("rest"), F.lit(NONE))
                      .otherwise(F.coalesce("_last", F.lit(NONE))).alias("_limit")))
    return _draws(docs, s, saved(limits, "mix-limits"), order, block_of)


def _draws(docs: DataFrame, sources: DataFrame, limits: DataFrame, order, block_of) -> DataFrame:
    """Repeat each document for its passes; the small tables join by size, so text stays in place."""
    s, passes, blocks, block, limit, n = (free_name(docs, c) for c in
                                          ("_s", "_passes", "_blocks", "_block", "_limit", "_pass"))
    sources = sources.select(F.col("_s").alias(s), F.col("passes").alias(passes), F.col("blocks").alias(blocks))
    b, bs = free_name(docs, "_b"), free_name(docs, "_bs")
    limits = limits.select(F.col("_s").alias(bs), F.col("_b").alias(b), F.col("_limit").alias(limit))
    out = (docs.join(sources, F.col("source").eqNullSafe(F.col(s)))
           .withColumn(block, block_of(F.col("doc_id"), F.col(blocks)))
           .join(limits, F.col("source").eqNullSafe(F.col(bs)) & (F.col(block) == F.col(b))))
    more = (F.col(limit) != NONE) & (order(F.col(passes), F.col("doc_id")) <= F.col(limit))
    times = F.col(passes) + more.cast("long")
    out = (out.where(times > 0)
           .withColumn(n, F.explode(F.sequence(F.lit(0).cast("long"), times - 1))))
    # High bits order the blocks, low bits the documents of a block.
    place = (F.shiftleft(F.shiftrightunsigned(order(F.col(n), F.col(block)), 33), 32)
             + F.shiftrightunsigned(order(F.col(n), F.col("doc_id")), 32))
    return out.select(*[F.col(f"`{c}`") for c in docs.columns], F.col(n).cast("int").alias("draw_pass"),
                      F.col(block).alias("draw_block"), place.alias("draw_order"))
