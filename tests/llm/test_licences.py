"""Licences by diagonal voting, against searching every place of every name."""

import random
import re

from callscope.llm.licences import NAMES, NOTICES, find_licences, licence_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def plain_names(text):
    """Number of words, places of names and their labels."""
    words = WORD.findall((text or "").translate(SMALL))
    found = [(n, label) for label, name in NAMES for n in range(len(words))
             if words[n:n + len(name.split())] == name.split()]
    places = [n for n, _ in found]
    return (len(words), len(found), min(places, default=None), max(places, default=None),
            ",".join(sorted({label for _, label in found})))


def odd_texts():
    rng = random.Random(4)
    pieces = ["GNU", "General", "public", "LICENSE", "apache", "License", "cc", "BY", "mit", "MIT", "ção", "É", "12",
              "-", "\n", "gnu general public license", "MİT", "K", "Apache\tLicense,"]
    texts = [" ".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(120)]
    return texts + [None, "", " \n-", "one", "cc by", "cc", "CC-BY-CC-BY", "plain words " * 300_000 + "MIT license"]


def test_names_equal_trying_every_place(spark):
    texts = odd_texts()
    rows = [(n, t, "x") for n, t in enumerate(texts)] + [(None, "mit license", "x"), (None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    got = {(r["doc_id"], r["n_words"]): tuple(r)[1:6] for r in find_licences(docs).collect()}
    want = {(i, plain_names(t)[0]): plain_names(t) for i, t, _ in rows}
    assert got == want
    assert sum(v[1] for v in want.values()) > 200


def test_repeated_rows_and_different_texts_of_one_id(spark):
    rows = [(1, "MIT license")] * 3 + [(1, "no licence at all")] + [(2, None)] * 2 + [(2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r["doc_id"], r["n_words"], r["n_base"], r["labels"], r["score"]) for r in find_licences(docs).collect()]
    assert sorted(got) == [(1, 2, 1, "mit", 1.0)] * 3 + [(1, 4, 0, "", 0.0)] + [(2, 0, 0, "", 0.0)] * 3
    assert find_licences(docs.limit(0)).count() == 0


def test_notices_with_added_and_missing_words(spark):
    notice = dict(NOTICES)["bsd"].split()
    changed = notice[:8] + ["also"] + notice[8:14] + notice[15:]
    docs = [(1, "Start. " + " ".join(notice).upper() + " end"), (2, " ".join(changed)), (3, " ".join(notice[:10])),
            (4, " ".join(reversed(notice))), (5, " ".join(notice[:7] + ["far"] * 40 + notice[7:]))]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r["doc_id"]: (r["labels"], r["base_labels"]) for r in find_licences(docs).collect()}
    assert got == {1: ("bsd", ""), 2: ("bsd", ""), 3: ("", ""), 4: ("", ""), 5: ("", "")}
    span = licence_spans(docs).where("doc_id = 1 and label is not null").first()
    assert (span["start"], span["end"], span["coverage"]) == (1, 1 + len(notice), 1.0)
