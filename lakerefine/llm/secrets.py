"""Secrets in whole texts: known formats, and passwords judged by how many guesses they take.

Three fixed patterns find assignments to credential names, access keys and long hexadecimal strings.
Beyond those, whatever follows a wider range of credential words is cut into common words, dates,
repeats, keyboard walks and single characters so that the cost of guessing the parts is least; a value
that still takes ``MIN_GUESSES`` (a power of ten) is a secret rather than a word of the sentence. Where a
fixed pattern ends within such a value, at a symbol say, the whole value is a span beside the pattern's.

Null texts count as empty. Rows may repeat, and an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.llm.frames import map_texts

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: The credential word may end a longer name, as in DB_PWD or dbPwd, and a scheme may precede the value.
#: The value is only looked at: if it is easy to guess, it may itself be a credential word with a value.
CONTEXT = re.compile(
    r"""(?:(?<![A-Z0-9])|(?-i:(?<=[a-z0-9])(?=[A-Z])))"""
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|pin|secret(?:[_ -]?key)?|credentials?|auth(?:orization)?|bearer|login|"""
    r"""token|api_?key|(?:private|access|client|session)[_ -]?(?:key|id|token))\b["']?\s{0,3}(?:[:=]|is\b)\s{0,3}["']?"""
    r"""(?:(?:bearer|basic|digest|token)\s{1,3})?"""
    r"""(?=((?<=")[^\s"]{6,}(?=")|(?<=')[^\s']{6,}(?=')|[^\s"'<>,;]{6,}))""",
    re.I | re.A)
#: A web address without a user name or parameters.
ADDRESS = re.compile(r"[a-z][a-z0-9+.-]*://[^@?#&=]+", re.I | re.A)
MIN_VALUE = 6
MIN_GUESSES = 8.0
KINDS = ("assign", "access", "hex", "password")
#: Words that a guesser tries first, by how often the corpus holds them.
COMMON_WORDS = 10_000
MAX_WORD = 20
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?\d\d){0,2}|\d\d?[-/.]\d\d?[-/.](?:\d\d){1,2}")
ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
STEPS = {pair for row in ROWS for line in (row, row[::-1]) for pair in zip(line, line[1:], strict=False)}


def common_words(docs: DataFrame, text: str = "text", n: int = COMMON_WORDS) -> dict[str, int]:
    """The ``n`` most frequent words of all texts with their ranks from 1."""
    words = docs.select(F.explode(F.split(F.lower(text), r"\P{L}+")).alias("word"))
    top = (words.where(F.length("word").between(3, MAX_WORD)).groupBy("word").count()
           .orderBy(F.desc("count"), "word").limit(n).collect())
    return {row["word"]: rank for rank, row in enumerate(top, 1)}


def guesses(value: str, ranks: Mapping[str, int]) -> float:
    """The least number of guesses, as a power of ten, over all ways to cut ``value`` into parts."""
    low = value.lower()
    dates = [m.end() - i if (m := DATE.match(low, i)) else 0 for i in range(len(low))]
    best = [0.0] + [math.inf] * len(low)

    def reach(start: int, stop: int, cost: float) -> None:
        best[stop] = min(best[stop], best[start] + cost)

    same = walk = 0
    for i in range(len(low)):
        reach(i, i + 1, 1.0)
        if dates[i]:
            reach(i, i + dates[i], 2.1 if dates[i] == 4 else 4.6)
        for j in range(i + 3, min(len(low), i + MAX_WORD) + 1):
            if rank := ranks.get(low[i:j]):
                reach(i, j, math.log10(rank + 1) + (0.3 if value[i:j] != low[i:j] else 0.0))
        if i and low[i] != low[i - 1]:
            same = i
        if i and (low[i - 1], low[i]) not in STEPS:
            walk = i
        for first, cost in ((same, 1.0), (walk, 1.5)):
            # A word may hold the beginning of a repeat or walk; from further on, a part of it is never cheaper.
            for start in range(first, min(first + MAX_WORD + 1, i - 1)):
                reach(start, i + 1, cost + math.log10(i + 1 - start))
    return best[-1]


def secret_spans(text: str, ranks: Mapping[str, int]) -> Iterator[tuple[int, int, int]]:
    """Start, kind number and stop of every secret in ``text``."""
    known = []
    for m in ASSIGN.finditer(text):
        if len(m[1]) >= MIN_VALUE:
            known.append((m.start(), 0, m.end()))
    known += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    known += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    at = 0
    while m := CONTEXT.search(text, at):
        start, at = m.span(1)
        if not any(a <= start and at <= b for a, _, b in known):
            if not ADDRESS.fullmatch(m[1]) and guesses(m[1], ranks) >= MIN_GUESSES:
                known.append((start, 3, at))
            else:
                at = start
    yield from known


def find_secrets(docs: DataFrame, ranks: Mapping[str, int], keys: Sequence[str] = ("doc_id",),
                 text: str = "text") -> DataFrame:
    """``keys`` and ``secrets``: spans of ``kind``, ``start`` and ``stop`` (code points, end exclusive), by
    start, then in the order of ``KINDS``."""

    def made(texts: list[str]) -> list[list]:
        return [[[{"kind": KINDS[kind], "start": start, "stop": stop}
                  for start, kind, stop in sorted(secret_spans(t, ranks))] for t in texts]]

    return map_texts(docs, list(keys), text, "secrets array<struct<kind: string, start: int, stop: int>>", made)
