"""Near copies of documents and vectors against comparing every pair."""

import random

import numpy as np
import pandas as pd
import pytest
import xxhash

from callscope.llm.near_copies import group_near_copies, keep_one_of_each, simhash
from callscope.llm.vectors import link_vectors
from callscope.operators.components import connected_components


def lowest_reachable(ids, pairs):
    low = {i: i for i in ids}
    while True:
        before = dict(low)
        for a, b in pairs:
            low[a] = low[b] = min(low[a], low[b])
        if low == before:
            return low


def plain_simhash(text: str, size: int = 4) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def made_up_docs(seed=3):
    """Invented texts: long ones with small edits, exact copies, short, empty and NULL ones."""
    rng = random.Random(seed)
    words = [f"w{n}" for n in range(500)] + ["Éa", "ÀB", "x y"]
    texts = [" ".join(rng.choices(words, k=rng.choice((1, 3, 4, 5, 60, 900)))) for _ in range(60)]
    for text in texts[:30]:
        parts = text.split(" ")
        parts[rng.randrange(len(parts))] = "edited"
        texts.append("\t".join(parts))
    return texts + texts[:5] + [None, "", " \n\t", "One two three four FIVE", "one two three four five"]


def test_fingerprint_matches_the_definition():
    for text in made_up_docs():
        assert simhash(text.encode() if text else None, 4) == plain_simhash(text)


def test_groups_equal_all_pairs(spark):
    texts = made_up_docs()
    docs = spark.createDataFrame([(n * 7 % 1009, t, "x", 1) for n, t in enumerate(texts)],
                                 "doc_id long, text string, node string, fingerprint int")
    got = {r["doc_id"]: r for r in group_near_copies(docs).collect()}
    prints = {n * 7 % 1009: plain_simhash(t) for n, t in enumerate(texts)}
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    low = lowest_reachable(prints, pairs)
    assert len(pairs) > 20
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {
        i: (f"{prints[i]:016x}", low[i]) for i in prints}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(low.values()))


def test_equal_rows_are_dropped_too(spark):
    text = "some words that nobody else has written down here"
    rows = [(5, text)] * 3 + [(None, text + " twice")] * 2 + [(6, text), (7, "quite another text about other things"), (5, None)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [
        (5, text), (5, None), (None, text + " twice"), (7, "quite another text about other things")]))


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert group_near_copies(empty).count() == 0
    assert keep_one_of_each(empty).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(n, n + 1) for n in range(100, 160)]
    star = [(5, n) for n in range(1000, 1300)] + [(7, 7)]
    got = connected_components(spark.createDataFrame(chain[::-1] + star, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == (
        {n: 100 for n in range(100, 161)} | {5: 5} | {n: 5 for n in range(1000, 1300)})


@pytest.mark.parametrize("threshold", [0.93, 0.6])
def test_vector_links_equal_all_pairs(spark, monkeypatch, threshold):
    from callscope.llm import vectors

    monkeypatch.setattr(vectors, "CELL_ROWS", 40)  # several cells, and cells of several parts
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    x = centres[rng.integers(0, 12, 300)] + rng.normal(size=(300, 8)) * rng.choice([0.05, 0.4], (300, 1))
    rows = [(n, [float(v) for v in row.astype(np.float32)], n % 2) for n, row in enumerate(x)]
    rows += [(300 + n, rows[0][1], 0) for n in range(9)]  # equal vectors
    usable = list(rows)
    rows += [(400, None, 0), (401, [0.0] * 8, 0), (402, [float("nan")] + [1.0] * 7, 0), (403, [None] + [1.0] * 7, 0),
             (404, rows[0][1], None), (405, [float("inf")] + [1.0] * 7, 0), (406, [1.0, 2.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in link_vectors(df, threshold).collect()}

    ids = [r[0] for r in usable]
    y = np.array([r[1] for r in usable])
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    near = (y @ y.T >= threshold) & (np.array([r[2] for r in usable])[:, None] == [r[2] for r in usable])
    np.fill_diagonal(near, False)
    low = lowest_reachable(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near))])
    want = {i: (int(n), low[i], low[i] == i) for i, n in zip(ids, near.sum(1))}
    assert near.sum() > 500
    assert got == want | {i: (0, i, True) for i in range(400, 407)}


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert link_vectors(empty).count() == 0


def test_vectors_without_an_id(spark):
    rows = [(None, "a", [1.0, 0.0]), (None, "a", [0.0, 1.0]), (7, "a", [1.0, 0.0]), (8, "a", [1.0, 0.1])]
    got = link_vectors(spark.createDataFrame(rows, "vec_id long, label string, embedding array<double>")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(
        map(str, [(None, 0, None, True), (None, 0, None, True), (7, 1, 7, True), (8, 1, 7, False)]))


def test_blocks_of_clustered_vectors_grow_with_the_table(spark, monkeypatch):
    from callscope.llm import vectors

    monkeypatch.setattr(vectors, "CELL_ROWS", 40)
    rng = np.random.default_rng(5)

    def rows_per_vector(clusters):
        centres = np.repeat(rng.normal(size=(clusters, 32)), 20, axis=0)
        x = centres + 0.02 * rng.normal(size=centres.shape)
        df = spark.createDataFrame([(n, 1, v.tolist(), 0) for n, v in enumerate(x)],
                                   "id long, copies long, embedding array<double>, label int")
        found = vectors.blocks_of(df, 0.93).groupBy("id").count()
        assert found.count() == len(x)
        return found.agg({"count": "sum"}).first()[0] / len(x)

    small, large = rows_per_vector(25), rows_per_vector(200)
    assert large < 1.5 * small and large < 10  # whole cells would take 100 rows for each vector


def test_close_vectors_meet_once_however_often_cells_are_split():
    from callscope.llm import vectors

    x = np.random.default_rng(3).normal(size=(400, 3))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    rows = pd.DataFrame({"label": 0, "length": 3, "cell": 1, "away": 0, "id": range(400), "copies": 1, "vector": list(x)})
    for level in range(3):
        dealt = []
        for _, cell in rows.groupby("cell"):
            centroids = vectors.fit_cells(vectors.unit(cell["vector"]), min(4, len(cell)))
            numbered = pd.DataFrame({"number": range(len(centroids)), "centroid": list(centroids)})
            dealt.append(vectors.deal(cell, numbered, 0.97, level))
        rows = pd.concat(dealt)
    met = np.zeros((400, 400), int)
    for _, cell in rows.groupby("cell"):
        ids, away = cell["id"].to_numpy(), cell["away"].to_numpy()
        np.add.at(met, (ids[:, None], ids), (away[:, None] & away) == 0)
    assert rows["cell"].nunique() > 30 and len(rows) > 400 and met.max() == 1
    assert met[x @ x.T >= 0.97].all() and not met.all()
