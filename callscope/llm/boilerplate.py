"""Removal of lines that many sites share.

A menu, notice or licence line is boilerplate when it appears on many distinct
sites, however often each site repeats it.  Short lines, such as ``And.`` or a lone
``}``, also meet by chance, so they count only beside another shared line.  A
HyperLogLog sketch per line hash counts the sites.  Sketches merge by
aggregation, so the table of ``line_sketches`` can be kept and extended by later
crawls.  Lines whose estimate is too close to the threshold to decide are
counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.tables import free_name, saved

SHORT = 12  # characters; shorter lines need a shared neighbour
LOG_REGISTERS = 12
# Three standard errors of a sketch with 2**12 registers (1.04 / sqrt(4096) each).
MARGIN = 3 * 1.04 / 2 ** (LOG_REGISTERS / 2)
# Trimming these is faster than a regular expression.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def line_key(line: Column) -> Column:
    """Hash of a line without the white space around it."""
    return F.xxhash64(F.trim(line, F.lit(WHITE_SPACE)))


def site_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``site`` and ``line`` hash of every line that is not blank."""
    lines = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("site"),
                        F.explode(F.transform(F.split("text", "\n"), line_key)).alias("line"))
    return lines.where(F.col("line") != F.xxhash64(F.lit("")))


def line_sketches(lines: DataFrame) -> DataFrame:
    """One sketch of distinct sites for each line hash."""
    return lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(LOG_REGISTERS)).alias("sites"))


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of the lines found on at least ``min_sites`` distinct sites."""
    counted = saved(line_sketches(lines).select("line", F.hll_sketch_estimate("sites").alias("n"))
                    .where(F.col("n") >= min_sites * (1 - MARGIN)), "line-sites")
    clear = counted.where(F.col("n") > min_sites * (1 + MARGIN)).select("line")
    near = counted.where(F.col("n") <= min_sites * (1 + MARGIN)).select("line")
    exact = (lines.join(near, "line", "left_semi").groupBy("line")
             .agg(F.count_distinct("site").alias("n")).where(F.col("n") >= min_sites).select("line"))
    return clear.unionAll(exact)


def remove_shared_lines(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """``docs`` without the lines that at least ``min_sites`` sources share.

    ``docs`` has ``doc_id``, ``text`` and ``source`` (the site; NULL counts as
    one site).  ``removed_lines`` is added, replacing a column of that name.
    A line of fewer than 12 characters goes only if the line before or after it is
    shared too, blank lines aside.  Blank lines are never removed.  NULL text stays
    NULL, and a document of shared lines only keeps an empty text.  Repeated rows are
    treated alike and returned as often as they come; an empty table gives an empty result.
    """
    docs = docs.drop("removed_lines")
    lines = site_lines(docs)
    shared = saved(shared_lines(lines, min_sites), "shared-lines")
    mark, key = free_name(docs, "_shared"), free_name(docs, "_key")
    marks = (lines.join(shared, "line", "left_semi").groupBy(F.col("doc_id").alias(key))
             .agg(F.collect_set("line").alias(mark)))
    found = docs.join(marks, docs["doc_id"].eqNullSafe(F.col(key)), "left")
    before = F.split("text", "\n")
    # One letter per line: blank, own, short and shared, or long and shared.
    def kind(line: Column) -> Column:
        size = F.length(F.trim(line, F.lit(WHITE_SPACE)))
        return (F.when(size == 0, "b").when(~F.array_contains(mark, line_key(line)), "o")
                .when(size < SHORT, "s").otherwise("l"))

    # A short line between own ones is an own line.
    kinds = F.regexp_replace(F.array_join(F.transform(before, kind), ""), "(^|o)(b*)s(?=b*(o|$))", "$1$2o")
    pairs = F.arrays_zip(before.alias("line"), F.regexp_extract_all(kinds, F.lit("(.)")).alias("kind"))
    after = F.transform(F.filter(pairs, lambda pair: ~pair["kind"].isin("s", "l")), lambda pair: pair["line"])
    hit = F.col(mark).isNotNull()
    text = F.when(hit, F.array_join(after, "\n")).otherwise(F.col("text"))
    removed = F.when(hit, F.size(before) - F.size(after)).otherwise(0)
    return found.select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns],
                        removed.alias("removed_lines"))
