"""Near copies among embedding vectors: spherical k-means cells and blocked cosines.

Vectors are assigned to the cell of the nearest centroid and compared within
cells.  A cell too large for one block is split again by k-means of its own, so
the work of well-clustered vectors grows with their number, not its square.  A
vector close to the border of a cell also visits that cell if some
vector in there could still be similar enough, so no link is lost at borders.
The angle between the vector and the border decides this.  Where so many vectors
would visit that a split costs more than it saves, the cell stays whole and is
compared in blocks.  Equal vectors are compared once.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.blocks import meet_in_blocks
from callscope.llm.tables import saved
from callscope.operators.components import connected_components

CELL_ROWS = 2048
MAX_CELLS = 1024  # made by one split
SPLITS = 6  # of one inside another; cells still too large then are compared in blocks
SAMPLE_ROWS = 16  # per centroid to fit
TILE = 256
CELL = ["label", "length", "cell"]
DEALT = [*CELL, "away", "id", "copies", "vector"]


def unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_list()).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_cells(x: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Centroids of spherical k-means over unit vectors.

    The first ones are drawn far from each other, so that every cluster gets its own.
    """
    rng = np.random.default_rng(0)
    seeds = [0]
    far = 1 - x @ x[0]
    while len(seeds) < cells and (total := far.clip(0).sum()) > 1e-9:
        seeds.append(int(rng.choice(len(x), p=far.clip(0) / total)))
        far = np.minimum(far, 1 - x @ x[seeds[-1]])
    centroids = x[seeds].copy()
    for _ in range(rounds):
        home = (x @ centroids.T).argmax(axis=1)
        members = np.argsort(home, kind="stable")
        used, starts = np.unique(home[members], return_index=True)
        totals = np.add.reduceat(x[members], starts)
        size = np.linalg.norm(totals, axis=1)
        centroids[used[size > 0]] = totals[size > 0] / size[size > 0, None]
    return centroids


def visits(x: np.ndarray, centroids: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each vector, and a matrix of the lower-numbered cells that it must visit.

    A vector v similar enough to one in cell c has an angle to the border plane
    between c and its home that is no larger than that of the threshold.  Of two
    cells only the higher one's vectors visit, so each pair meets once.
    """
    near = x @ centroids.T
    home = near.argmax(axis=1)
    gap = np.sqrt((2 - 2 * centroids @ centroids.T).clip(0))[home] + 1e-7  # distance, never too small
    inside = near[np.arange(len(x)), home][:, None] - near
    close = inside <= gap * np.sqrt(max(0.0, 1 - threshold**2)) + 1e-9
    return home, close & (np.arange(len(centroids)) < home[:, None])


def link_block(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of the vectors of one block: their number, copies included, and the lowest id reached."""
    x = unit(rows["vector"])
    ids, copies, part, away = (rows[c].to_numpy(np.int64) for c in ("id", "copies", "part", "away"))
    across = rows["low"].iloc[0] != rows["high"].iloc[0]
    tiles = []
    for start in range(0, len(x), TILE):
        rows_ = slice(start, start + TILE)
        linked = x[rows_] @ x.T >= threshold
        linked &= (away[rows_, None] & away) == 0  # two visitors meet at home
        linked &= (part[rows_, None] != part) if across else (ids[rows_, None] != ids)
        tiles.append(linked)
    linked = np.concatenate(tiles)
    some = linked.any(axis=1)
    linked, ids, copies = linked[some][:, some], ids[some], copies[some]
    low = ids.copy()
    while len(ids):
        reached = np.concatenate([np.where(linked[i:i + TILE], low, ids.max()).min(axis=1)
                                  for i in range(0, len(ids), TILE)])
        if (reached >= low).all():
            break
        low = np.minimum(low, reached)
    links = [linked[i:i + TILE] @ copies for i in range(0, len(ids), TILE)]
    return pd.DataFrame({"id": ids, "links": np.concatenate([[], *links]).astype(np.int64), "lowest": low})


def split_cell(sample: pd.DataFrame, threshold: float, cell_rows: int) -> pd.DataFrame:
    """Centroids that split the cell of a sample, or no rows if the split would cost more than it saves.

    The cost is the number of times that each row is written: once per cell
    it is dealt to, and once per pair of blocks that it takes part in there.
    """
    parts = sample["rows"].iloc[0] / cell_rows
    x = unit(sample.sort_values("id")["vector"])
    centroids = fit_cells(x, min(MAX_CELLS, int(np.ceil(2 * parts))))
    home, more = visits(x, centroids, threshold)
    shares = (more | (home[:, None] == np.arange(len(centroids)))).mean(axis=0)
    pays = (shares * np.maximum(1, shares * parts) + shares).sum() < parts
    out = pd.DataFrame({**{c: sample[c].iloc[0] for c in CELL}, "number": range(len(centroids)), "centroid": list(centroids)})
    return out if pays else out[:0]


def deal(rows: pd.DataFrame, centroids: pd.DataFrame, threshold: float, level: int) -> pd.DataFrame:
    """Rows of a cell with the smaller cells that they belong to or visit."""
    centroids = centroids.sort_values("number")
    if rows.empty:
        return rows[DEALT]
    home, more = visits(unit(rows["vector"]), np.stack(centroids["centroid"].to_list()), threshold)
    row, visited = np.nonzero(more)
    guests = rows.iloc[row]
    both = pd.concat([rows.assign(inner=home), guests.assign(inner=visited, away=guests["away"] | 1 << level)])
    return both.assign(cell=both["cell"] * MAX_CELLS + both["inner"])[DEALT]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id, a label and a vector of finite numbers that is not zero."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & finite & F.exists(x, lambda v: v != 0))


def link_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Vectors of equal
    label and length link at a cosine of ``threshold`` or more, in double
    precision.  ``n_links`` counts the other rows linked directly, and one row
    per component is kept, the one with the smallest id.  Rows with a NULL
    id or label, or a vector that is NULL, zero or not finite, link with nothing
    and are kept.
    """
    vectors = vectors.select("vec_id", "label", "embedding")
    distinct = saved(usable(vectors).groupBy("label", "embedding")
                     .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    found = saved(_block_links(distinct, threshold), "vector-links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("lowest").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = distinct.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "label", "embedding", F.coalesce("component", "id").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    out = vectors.join(known, ["label", "embedding"], "left")
    named = F.col("vec_id").isNotNull()
    component = F.when(named, F.coalesce("component", "vec_id"))
    return out.select("vec_id", F.coalesce(F.when(named, F.col("links")), F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def cells_of(distinct: DataFrame, threshold: float) -> DataFrame:
    """The rows of every cell, visitors included, with the cell's label, vector length and number.

    The bits of ``away`` tell at which splits a row was a visitor.
    """
    label = distinct.schema["label"].dataType.simpleString()
    cell_rows = CELL_ROWS
    rows = distinct.select("label", F.size("embedding").alias("length"), F.lit(1).cast("long").alias("cell"),
                           F.lit(0).cast("long").alias("away"), "id", "copies",
                           F.col("embedding").cast("array<double>").alias("vector"))
    finished = []
    for level in range(SPLITS):
        large = saved(rows.groupBy(*CELL).agg(F.count("*").alias("rows")).where(F.col("rows") > cell_rows), "large-cells")
        # Bounded samples fit the centroids; they only steer the work, not the result.
        wanted = SAMPLE_ROWS * F.least(F.lit(MAX_CELLS), F.ceil(2 * F.col("rows") / cell_rows))
        sample = rows.join(large, CELL).where(F.pmod(F.xxhash64("id", F.lit(level)), F.col("rows")) < wanted)
        centroids = saved(sample.groupBy(*CELL).applyInPandas(
            lambda cell: split_cell(cell, threshold, cell_rows),
            f"label {label}, length int, cell long, number int, centroid array<double>"), "centroids")
        if centroids.isEmpty():
            break
        split = large.join(centroids.select(*CELL).distinct(), CELL).withColumn(
            "parts", F.ceil(F.col("rows") / (4 * cell_rows)))
        finished.append(rows.join(split, CELL, "left_anti"))
        # A cell is dealt by several tasks, each with a copy of its centroids.
        parts = rows.join(split, CELL).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
        every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
        copied = saved(centroids.join(split, CELL).select(*centroids.columns, every_part.alias("part")), "centroid-copies")
        rows = saved(parts.groupBy(*CELL, "part").cogroup(copied.groupBy(*CELL, "part")).applyInPandas(
            lambda cell, centres: deal(cell, centres, threshold, level),
            f"label {label}, length int, cell long, away long, id long, copies long, vector array<double>"), "vector-cells")
    return reduce(DataFrame.unionAll, finished, rows)


def blocks_of(distinct: DataFrame, threshold: float) -> DataFrame:
    """The rows of every block to compare."""
    return meet_in_blocks(cells_of(distinct, threshold), CELL, "id", CELL_ROWS)


def _block_links(distinct: DataFrame, threshold: float) -> DataFrame:
    return (blocks_of(distinct, threshold).groupBy(*CELL, "low", "high")
            .applyInPandas(lambda rows: link_block(rows, threshold), "id long, links long, lowest long"))
