"""Secrets in text, found by one automaton for all rules.

One pass over the bytes of a text drives the combined automaton and notes which
rules matched at all.  Most texts match none and are done.  For the others the
exact spans of a matched rule are read with that rule's own automaton:
leftmost first, as long as possible and without overlaps.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.automaton import Automaton, Step, compile_rules, longest_match, matched_rules, one_of, word

CAPITALS, SMALL, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
VALUE = CAPITALS + SMALL + DIGITS + "+/_.=-"
TOKEN = CAPITALS + SMALL + DIGITS + "_"


@dataclass(frozen=True)
class Rule:
    """``head`` then ``tail``, a set of bytes that repeats; shorter tails than ``least`` are dropped."""

    kind: str
    heads: tuple[tuple[Step, ...], ...]
    tail: str
    least: int


def _assignments() -> tuple[tuple[Step, ...], ...]:
    sign = [one_of("\"'", 0), one_of(" ", 0, more=True), one_of(":="), one_of(" ", 0, more=True), one_of("\"'", 0)]
    names = [word(w, any_case=True) for w in ("password", "passwd", "secret", "token", "apikey", "api_key")]
    return tuple(tuple(name + sign) for name in names)


# Base kinds first, in the order in which equal starts are listed.
RULES = (
    Rule("assign", _assignments(), VALUE, 12),
    Rule("access", (tuple(word("AKIA")),), CAPITALS + DIGITS, 14),
    Rule("hex", ((),), DIGITS + "abcdef", 16),
    # Further kinds: code hosting and chat tokens, and headers of private keys.
    Rule("host_token", tuple(tuple(word(w)) for w in ("ghp_", "gho_", "ghs_", "github_pat_", "glpat-")), TOKEN, 20),
    Rule("chat_token", tuple(tuple(word(w)) for w in ("xoxb-", "xoxp-", "xoxa-")), TOKEN + "-", 20),
    Rule("private_key", tuple(tuple(word(f"-----BEGIN {w}PRIVATE KEY"))
                              for w in ("", "RSA ", "EC ", "OPENSSH ")), "-", 5),
)
BASE_KINDS = ("assign", "access", "hex")


@cache
def machines() -> tuple[Automaton, tuple[int, ...], tuple[Automaton, ...], tuple[Automaton, ...]]:
    """The combined automaton with the rule of each of its patterns, and one automaton per rule twice.

    After a head, the combined one asks for one byte of the tail only.  Counting
    the tails of matches that began at different places would need a state for
    every set of counts.  Of the others, the first takes any tail, because a
    match that is too short still uses up its text.
    """
    rows = [(k, [*head, one_of(r.tail, 1 if head else r.least)]) for k, r in enumerate(RULES) for head in r.heads]
    combined = compile_rules([steps for _, steps in rows], anywhere=True)
    spans = tuple(compile_rules([[*head, one_of(r.tail, 1, more=True)] for head in r.heads], anywhere=False)
                  for r in RULES)
    whole = tuple(compile_rules([[*head, one_of(r.tail, r.least, more=True)] for head in r.heads], anywhere=False)
                  for r in RULES)
    return combined, tuple(k for k, _ in rows), spans, whole


def rule_spans(rule: int, text: bytes) -> list[tuple[int, int]]:
    """Leftmost, longest spans of one rule that do not overlap, in bytes; too short ones are dropped."""
    _, _, spans, whole = machines()
    firsts = {b for b in range(256) if spans[rule].moves[b] != 256}
    found, at = [], 0
    while at < len(text):
        end = longest_match(spans[rule], text, at) if text[at] in firsts else -1
        if end < 0:
            at += 1
            continue
        if longest_match(whole[rule], text, at) == end:
            found.append((at, end))
        at = end
    return found


def find_spans(text: str | bytes | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets by start, then kind as listed, in code points.

    Bytes that are not valid UTF-8 count as the replacement characters they are shown as.
    """
    if not text:
        return []
    data = text.encode() if isinstance(text, str) else text
    combined, rule_of, _, _ = machines()
    matched = {rule_of[p] for p in matched_rules(combined, data)}
    found = sorted((start, rule, end) for rule in matched for start, end in rule_spans(rule, data))
    if data.isascii():
        return [(RULES[rule].kind, start, end) for start, rule, end in found]
    place, seen, out = 0, 0, []
    for start, rule, end in found:  # starts rise, so the text before them is decoded once
        place += len(data[seen:start].decode("utf-8", "replace"))
        seen = start
        out.append((RULES[rule].kind, place, place + end - start))  # secrets are ASCII
    return out


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, the number of each base kind, a digest of the base spans, and all spans.

    ``docs`` has ``doc_id`` and ``text``, of which the whole is searched.  Spans
    read ``kind:start:end``, joined by commas.  NULL counts as empty text, which
    has no spans.  Repeated rows are returned as often as they come.
    """

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = find_spans(text)
            written = [f"{kind}:{start}:{end}" for kind, start, end in spans]
            base = ",".join(w for w, s in zip(written, spans) if s[0] in BASE_KINDS)
            rows.append((*(sum(s[0] == kind for s in spans) for kind in BASE_KINDS),
                         hashlib.sha256(base.encode()).hexdigest(), ",".join(written)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select("doc_id", scan(F.col("text").cast("binary")).alias("found")).select("doc_id", "found.*")
