"""Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

The rows of each source form a tree whose leaves are row digests in key order,
and the roots of these trees form one more tree.  A node is the digest of up to
three children.

Trees are computed by time-forward processing: nodes are visited in the order of
their labels, and a priority queue hands every digest on to its parent.  A task
keeps the queue of one block of nodes in memory.  Between blocks the sorted shuffle
of Spark is the queue, so a tree of any size takes a few rounds.  A sweep in reverse
order then hands the proofs down: a node's proof begins with its siblings and goes on
with the proof of its parent.

A proof lists the levels from leaf to root, joined by commas.  Each level holds the
digests of the children with ``*`` in the place of the own one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.tables import saved
from callscope.operators.ordering import with_positions

FAN = 3
LEVELS = 7  # levels that one task computes at once, so a block has 2,187 nodes


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each as its length in bytes, ``:`` and value, or ``-`` for NULL."""
    def written(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[written(f) for f in fields]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """Root digest that follows from a leaf digest and a proof."""
    steps = F.filter(F.split(proof, ","), lambda step: step != "")
    return F.aggregate(steps, leaf, lambda digest, step: F.sha2(F.replace(step, F.lit("*"), digest), 256))


def proof_siblings(proof: Column) -> Column:
    """The digests of a proof, joined from leaf to root."""
    return F.translate(proof, "*,", "")


def block_nodes(digests: list[str], levels: int) -> dict[tuple[int, int], str]:
    """Digest of every node above ``digests`` by its label, (level, place in the level)."""
    nodes = {}
    queue = [(0, n, n, digest) for n, digest in enumerate(digests)]  # label of the receiver, sender, digest
    heapify(queue)
    while queue:
        level, place = label = queue[0][:2]
        parts = []
        while queue and queue[0][:2] == label:
            parts.append(heappop(queue)[3])
        nodes[label] = hashlib.sha256("".join(parts).encode()).hexdigest() if level else parts[0]
        if level < levels:
            heappush(queue, (level + 1, place // FAN, place, nodes[label]))
    return nodes


def block_proofs(nodes: dict[tuple[int, int], str], levels: int, above: str) -> list[str]:
    """Proofs of the lowest nodes of a block; ``above`` is the proof of its top node."""
    proofs = {(levels, 0): above}
    for level, place in sorted(nodes, reverse=True):
        if level < levels:
            first = place - place % FAN
            step = "".join("*" if n == place else nodes.get((level, n), "") for n in range(first, first + FAN))
            rest = proofs[level + 1, place // FAN]
            proofs[level, place] = f"{step},{rest}" if rest else step
    return [proofs[0, n] for n in range(sum(level == 0 for level, _ in nodes))]


def levels_above(nodes: int, most: int) -> int:
    """Levels that a block computes in a tree with so many nodes beside each other."""
    levels = 0
    while levels < most and FAN**levels < nodes:
        levels += 1
    return levels


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """One table per block; the rows come sorted by ``tree`` and ``block``."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        tree, block = held["tree"].to_numpy(), held["block"].to_numpy()
        starts = np.flatnonzero((np.diff(tree) != 0) | (np.diff(block) != 0)) + 1
        for start, end in zip([0, *starts], starts):
            yield held.slice(start, end - start)
        held = held.slice(starts[-1] if len(starts) else 0)
    if held is not None and len(held):
        yield held


def in_blocks(nodes: DataFrame) -> DataFrame:
    """``nodes`` with each block in one task, in order."""
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def climb(nodes: DataFrame, largest: int, levels: int) -> list[DataFrame]:
    """``nodes`` and the top nodes of their blocks, in one or more rounds, until each tree has one node.

    ``nodes`` has ``tree``, ``place`` in it, the number of ``nodes`` beside each
    other and ``digest``.  ``largest`` is the greatest number.
    """
    size = FAN**levels

    def fold(batches):
        for block in whole_blocks(batches):
            count = block["nodes"][0].as_py()
            above = levels_above(count, levels)
            top = block_nodes(block["digest"].to_pylist(), above)[above, 0]
            yield pa.RecordBatch.from_pydict(
                {"tree": [block["tree"][0].as_py()], "place": [block["block"][0].as_py()],
                 "nodes": [-(-count // size)], "digest": [top]})

    rounds = [nodes]
    while largest > 1 or len(rounds) == 1:
        below = rounds[-1].select("tree", F.floor(F.col("place") / size).alias("block"), "place", "nodes", "digest")
        rounds.append(saved(in_blocks(below).mapInArrow(
            fold, "tree long, place long, nodes long, digest string"), "manifest"))
        largest = -(-largest // size)
    return rounds


def descend(rounds: list[DataFrame], heads: DataFrame, levels: int) -> DataFrame:
    """The lowest nodes of ``climb`` with the ``top`` digest of their tree and their ``proof``.

    ``heads`` has both for the top node of each ``tree``.
    """
    proofs = heads.select("tree", F.lit(0).cast("long").alias("place"), "top", "proof")
    for nodes in reversed(rounds[:-1]):
        below = nodes.withColumn("block", F.floor(F.col("place") / FAN**levels))
        # A block's own proof sorts before its nodes.
        above = proofs.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), "top", "proof")
        kept = [f for f in nodes.schema if f.name != "nodes"]

        def deliver(batches, names=tuple(f.name for f in kept)):
            for block in whole_blocks(batches):
                top, proof = block["top"][0].as_py(), block["proof"][0].as_py()
                block = block.slice(1)
                above = levels_above(block["nodes"][0].as_py(), levels)
                found = block_proofs(block_nodes(block["digest"].to_pylist(), above), above, proof)
                out = block.select(names).append_column("top", pa.array([top] * len(found), pa.string()))
                yield from out.append_column("proof", pa.array(found, pa.string())).combine_chunks().to_batches()

        schema = nodes.select(*[f.name for f in kept]).schema.add("top", "string").add("proof", "string")
        proofs = in_blocks(below.unionByName(above, allowMissingColumns=True)).mapInArrow(deliver, schema)
    return proofs


def build_manifest(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``leaves`` with the ``subroot`` of their source, the ``root`` of all and their ``proof``.

    ``leaves`` has ``source``, ``doc_id`` and ``leaf``, the digest of the row; other
    columns are kept, those with the new names are replaced.  Sources and the rows in
    them are in ascending order, NULL first.  Rows that share a ``doc_id`` are ordered
    by ``leaf``, so equal rows may swap.  One row alone is its own root, with an empty
    proof.  An empty table has no root and gives an empty result.  ``levels`` sets the size
    of a block and changes no digest.
    """
    kept = [c for c in leaves.columns if c.lower() not in ("subroot", "root", "proof")]
    rows = with_positions(leaves.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")),
                          [F.asc_nulls_first(f"row.{c}") for c in ("source", "doc_id", "leaf")])
    # A tree is named by the position of its first row.
    trees = saved(rows.groupBy(F.col("row.source").alias("source")).agg(
        F.min("position").alias("tree"), F.count("*").alias("nodes")), "manifest-trees")
    largest, n_trees = trees.agg(F.max("nodes"), F.count("*")).first()
    if not n_trees:
        text = F.lit(None).cast("string")
        return leaves.select(*[F.col(f"`{c}`") for c in kept], *[text.alias(c) for c in ("subroot", "root", "proof")])
    nodes = saved(rows.join(trees, rows["row.source"].eqNullSafe(trees["source"])).select(
        "tree", (F.col("position") - F.col("tree")).alias("place"), "nodes", F.col("row.leaf").alias("digest"), "row"),
        "manifest-leaves")
    rounds = climb(nodes, largest, levels)

    tops = with_positions(rounds[-1].select(F.col("tree").alias("below"), "digest"), [F.col("below")]).select(
        F.lit(0).cast("long").alias("tree"), (F.col("position") - 1).alias("place"),
        F.lit(n_trees).cast("long").alias("nodes"), "digest", "below")
    top_rounds = climb(tops, n_trees, levels)
    root = top_rounds[-1].first()["digest"]
    head = leaves.sparkSession.createDataFrame([(0, root, "")], "tree long, top string, proof string")
    heads = descend(top_rounds, head, levels).select(F.col("below").alias("tree"), F.col("digest").alias("top"), "proof")
    return descend(rounds, heads, levels).select("row.*", F.col("top").alias("subroot"), F.lit(root).alias("root"), "proof")
