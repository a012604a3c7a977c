"""Every pipeline stage on odd rows, on extra columns with clashing names and on an empty table."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SENTENCE = "The river was calm in the morning, and the boats left the harbour one after another. "
EXTRA = ("words", "node", "_s", "_slot", "slot", "draw_pass", "leaks", "fingerprint", "x", "block")


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows(spark, data_dir, name, stage):
    folder = os.path.join(data_dir, "sf0.001")
    rows = [(1, SENTENCE * 3, "en", "a", 1), (1, SENTENCE * 3, "en", "a", 1), (2, None, None, None, None),
            (3, "", "en", "a", 0), (None, "No id here. " + SENTENCE, None, "b", 5), (None, None, None, None, None),
            (4, SENTENCE * 20_000, "en", "b", 9), (5, " \n\t ", "", "", -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs = docs.select("*", *[F.lit("kept").alias(c) for c in EXTRA])
    last = name == corpus_pipeline.STAGES[-1][0]
    out = stage(spark, docs, folder)
    assert last or out.columns == docs.columns
    found = out.select("doc_id", "text").collect()
    assert {r["doc_id"] for r in found} <= {None, 1, 2, 3, 4, 5}
    if name != "quality":
        assert {SENTENCE * 3, "No id here. " + SENTENCE} <= {r["text"] for r in found}
    empty = stage(spark, docs.limit(0), folder)
    assert empty.count() == 0 and (last or empty.columns == docs.columns)
