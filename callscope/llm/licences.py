"""Licences named or quoted in texts, found by diagonal voting.

Every run of words in a text is joined to the places where templates hold the same
run.  A place in the text minus a place in the template is a diagonal, and each
shared run votes for one.  A quoted template piles its votes on one diagonal, or on
neighbouring ones where words were added or left out; these are merged.  A merged
span counts when it covers most of the template and little else.

Templates are short: names of licences, which must stand word for word, and the
sentences by which licences are granted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEED_WORDS = 4  # words in a row that a text must share with a template; shorter templates are one run
MOST_WORDS = 63  # the covered words of a template are bits of one number
GAP = 3  # words that may be added or left out between two runs
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # digits, letters and all characters outside ASCII

# Names that mark a licence by themselves.
NAMES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)
# Sentences by which well-known licences are granted.
NOTICES = (
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("lgpl", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
)
Templates = Sequence[tuple[str, str]]  # label and text in lower case


def words_of(text: Column) -> Column:
    """Words of a text in lower case."""
    # The Kelvin sign is the one character outside ASCII that would become an ASCII letter.
    return F.regexp_extract_all(F.lower(F.replace(text, F.lit("\u212a"), F.lit("\u00e5"))), F.lit(WORD), F.lit(0))


def template_runs(spark: SparkSession, names: Templates, notices: Templates) -> DataFrame:
    """Every run of ``SEED_WORDS`` words of the templates, with its place and the bits of its words."""
    rows = []
    for number, (label, text) in enumerate([*names, *notices]):
        words = text.split()
        if not 2 <= len(words) <= MOST_WORDS:
            raise ValueError(f"a template needs 2 to {MOST_WORDS} words: {text!r}")
        size = min(SEED_WORDS, len(words))
        for at in range(len(words) - size + 1):
            run = words[at:at + size] + [None] * (SEED_WORDS - size)
            rows.append((number, label, number < len(names), len(words), at, size, ((1 << size) - 1) << at, *run))
    return spark.createDataFrame(rows, "template int, label string, named boolean, length int, at int, size int, "
                                       "bits long, t0 string, t1 string, t2 string, t3 string")


def licence_spans(docs: DataFrame, names: Templates = NAMES, notices: Templates = NOTICES,
                  least: float = 0.8) -> DataFrame:
    """One row per licence found, and one per text without a ``label`` that tells its size.

    ``docs`` has ``doc_id`` and ``text``, of which the whole is searched.  A span
    has the ``doc_id`` and ``text_key`` of its text, ``label``, ``named`` (true for a
    name, false for a notice), ``start`` and ``end`` in words from 0 and
    ``coverage``.  The row of the text has ``n_words`` and the number of equal
    rows, ``copies``; their spans appear once.

    A name must stand word for word.  Of a notice the share ``least`` must be
    covered, and as much of the span must belong to it.
    """
    words = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                        words_of(F.coalesce("text", F.lit(""))).alias("w0"))
    later = [F.slice("w0", k + 1, F.size("w0")).alias(f"w{k}") for k in range(1, SEED_WORDS)]
    runs = words.select("*", *later).select(
        "doc_id", "text_key", F.posexplode_outer(F.arrays_zip("w0", "w1", "w2", "w3")).alias("place", "w"))
    # The key is the hash of two words, as short names have no more.
    runs = runs.select("doc_id", "text_key", "place", "w.*").withColumn("key", F.xxhash64("w0", "w1"))
    known = template_runs(docs.sparkSession, names, notices).withColumn("t_key", F.xxhash64("t0", "t1"))
    same = F.col("key") == F.col("t_key")
    for k in range(SEED_WORDS):
        equal = F.col(f"w{k}") == F.col(f"t{k}")
        same = same & (equal if k < 2 else F.col(f"t{k}").isNull() | equal)
    # The last word starts no run and stands for its text.
    votes = runs.join(F.broadcast(known), same, "left").where("template is not null or w1 is null")

    text = ["doc_id", "text_key"]
    template = [*text, "template", "label", "named", "length"]
    found = votes.groupBy(*template, (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.bit_or("bits").alias("bits"), F.min("place").alias("start"),
        F.max(F.col("place") + F.coalesce("size", F.lit(1))).alias("end"), F.count("*").alias("copies"))
    across = Window.partitionBy(*text, "template").orderBy("diagonal")
    apart = F.col("named") | (F.col("diagonal") - F.lag("diagonal").over(across) > GAP)
    merged = (found.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
              .withColumn("group", F.sum("apart").over(across)).groupBy(*template, "group")
              .agg(F.bit_or("bits").alias("bits"), F.min("start").alias("start"), F.max("end").alias("end"),
                   F.sum("copies").alias("copies")))
    size = F.when(F.col("named"), F.col("length")).otherwise(F.greatest("length", F.col("end") - F.col("start")))
    spans = merged.withColumn("coverage", F.bit_count("bits") / size)
    enough = F.col("coverage") >= F.when(F.col("named"), 1.0).otherwise(least)
    is_text = F.col("label").isNull()
    return spans.where(is_text | enough).select(
        *text, "label", "named", *[F.when(~is_text, F.col(c)).alias(c) for c in ("start", "end", "coverage")],
        F.when(is_text, F.coalesce("end", F.lit(0))).alias("n_words"), F.when(is_text, F.col("copies")).alias("copies"))


def find_licences(docs: DataFrame, names: Templates = NAMES, notices: Templates = NOTICES) -> DataFrame:
    """Per row of ``docs``: its words, where names of licences stand, and the labels found.

    The columns are ``doc_id``, ``n_words``, ``n_base`` (places of names),
    ``first_word`` and ``last_word`` (the first and last such place), ``base_labels``
    (of names), ``labels`` (also of notices), both joined by commas, and ``score``,
    the greatest coverage, 0 without a licence.  NULL counts as empty text, which has
    no words and no licence.  Repeated rows are returned as often as they come.
    """
    named = F.col("named")

    def labels(which: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    rows = licence_spans(docs, names, notices).groupBy("doc_id", "text_key").agg(
        F.max("copies").alias("copies"), F.max("n_words").cast("long").alias("n_words"),
        F.count_if(named).alias("n_base"),
        F.min(F.when(named, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(named, F.col("start"))).cast("long").alias("last_word"),
        labels(named).alias("base_labels"), labels(F.lit(True)).alias("labels"),
        F.coalesce(F.max("coverage"), F.lit(0.0)).alias("score"))
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return rows.drop("text_key", "copies", "copy")
