"""The Merkle manifest against a plain recursive one."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from callscope.llm import jobs, manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(leaves):
    """Root of a list of digests, and for each leaf its siblings as (before, after) per level."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for leaf, n in enumerate(at):
            first = n - n % 3
            paths[leaf].append(("".join(level[first:n]), "".join(level[n + 1:first + 3])))
            at[leaf] = n // 3
        level = [digest(*level[n:n + 3]) for n in range(0, len(level), 3)]
    return level[0], paths


def plain_manifest(rows):
    """(source, doc_id) to subroot, root and siblings, for unique ids."""
    order = lambda v: (v is not None, v.encode() if isinstance(v, str) else v)
    sources = sorted({r[0] for r in rows}, key=order)
    trees = {s: sorted((r for r in rows if r[0] == s), key=lambda r: order(r[1])) for s in sources}
    found = {s: plain_tree([r[2] for r in trees[s]]) for s in sources}
    root, tops = plain_tree([found[s][0] for s in sources])
    return {(s, r[1]): (found[s][0], root, found[s][1][k] + tops[n])
            for n, s in enumerate(sources) for k, r in enumerate(trees[s])}


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_trees_of_many_sizes_equal_the_plain_version(spark, levels):
    sizes = {None: 1, "": 2, "a": 3, "B": 4, "é": 9, "z": 10, "~": 28, "hot": 100}
    rows = [(source, None if n == 5 else n * 7919 % 1009, digest(str(source), str(n)))
            for source, size in sizes.items() for n in range(size)]
    leaves = spark.createDataFrame(rows, "source string, doc_id long, leaf string").select("*", F.lit(1).alias("tree"),
                                                                                          F.lit("old").alias("proof"))
    got = manifest.build_manifest(leaves.repartition(3), levels)
    assert got.columns == ["source", "doc_id", "leaf", "tree", "subroot", "root", "proof"]
    want = plain_manifest(rows)
    checked = got.select("*", manifest.fold_proof(F.col("leaf"), F.col("proof")).alias("folded"),
                         manifest.proof_siblings(F.col("proof")).alias("siblings")).collect()
    assert len(checked) == len(rows)
    for r in checked:
        subroot, root, path = want[r["source"], r["doc_id"]]
        assert (r["subroot"], r["root"], r["folded"]) == (subroot, root, root)
        assert r["siblings"] == "".join(before + after for before, after in path)


def test_one_row_repeated_rows_and_no_rows(spark):
    one = spark.createDataFrame([("a", 1, digest("x"))], "source string, doc_id long, leaf string")
    row = manifest.build_manifest(one).first()
    assert (row["subroot"], row["root"], row["proof"]) == (digest("x"), digest("x"), "")
    assert one.select(manifest.fold_proof(F.col("leaf"), F.lit(""))).first()[0] == digest("x")
    twice = manifest.build_manifest(one.unionAll(one)).collect()
    assert {r["root"] for r in twice} == {digest(digest("x"), digest("x"))} and len(twice) == 2
    assert manifest.build_manifest(one.limit(0)).count() == 0


def test_only_changed_texts_fail(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = jobs.verify_manifest(spark, folder).collect()
    assert got and len({r["root"] for r in got}) == 1
    for r in got:
        d = docs[r["doc_id"]]
        broken = d["text"] is not None and "\n" in d["text"] and zlib.crc32(str(d["doc_id"]).encode()) % 2 == 0
        assert r["verified"] != broken
        assert r["leaf"] == digest(*[field(d[c]) for c in ("doc_id", "source", "lang", "n_chars", "text")])
