"""Language identification of whole texts, mixed-language ones included.

A model holds, per language, how often letter triples occur, learned from labelled texts. Reading a
text, the script of each word narrows the languages that it may be in, its letter triples score them,
and a Viterbi search over the words, in which each change of language costs ``SWITCH_COST``, labels
spans. A text's language is the one whose spans hold the most letters.

Texts that are null or have no letter are ``und`` with score 0, as is every text under a model without
languages. Rows may repeat; an empty table gives an empty result.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.llm.frames import Batches, map_texts

UNKNOWN = "und"
BUCKETS = 1 << 15
#: What a change of language costs, as a difference of log probabilities.
SWITCH_COST = 12.0
#: What a word scores in a language that is not written in its script.
FOREIGN = -50.0
#: A language is written in a script if at least this share of its letters is.
SCRIPT_SHARE = 0.02
CHARS_AT_ONCE = 1_500_000
#: First code points of Unicode ranges and the script there; what lies between is "other".
SCRIPTS = (
    (0x0041, "latin"), (0x0250, "other"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0780, "other"), (0x0900, "devanagari"), (0x0980, "bengali"),
    (0x0A00, "gurmukhi"), (0x0A80, "gujarati"), (0x0B00, "other"), (0x0B80, "tamil"), (0x0C00, "telugu"),
    (0x0C80, "kannada"), (0x0D00, "malayalam"), (0x0D80, "other"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x1380, "other"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0x20000, "han"), (0x323B0, "other"),
)
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})


@dataclass
class LanguageModel:
    """``weights``: log probability of each letter-triple bucket per language; ``written``: per script
    and language, whether the language uses the script."""

    languages: list[str]
    weights: np.ndarray
    written: np.ndarray


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Per code point: its lower-case form (itself if that is longer than one), and 2 for a letter, 1
    for a mark that belongs to a word, else 0."""
    lower = np.arange(0x110000, dtype=np.uint32)
    kind = np.zeros(0x110000, np.uint8)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            kind[i] = 2
            if len(c.lower()) == 1:
                lower[i] = ord(c.lower())
        elif i > 0x2FF and unicodedata.category(c)[0] == "M":
            kind[i] = 1
    return lower, kind


@dataclass
class Words:
    """The words of several texts: ``first[i]`` is text i's first word; ``start`` and ``stop`` are
    positions in the joined text, where text i begins at ``begin[i]``."""

    begin: np.ndarray
    first: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    letters: np.ndarray
    at: np.ndarray
    buckets: np.ndarray
    script: np.ndarray


def read_words(texts: Sequence[str]) -> Words:
    """Split texts into runs of letters, with the bucket of each letter and its two neighbours."""
    lower, kind = _characters()
    codes = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = kind[codes]
    inside = kinds > 0
    edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, stop = edge[::2], edge[1::2]
    begin = np.cumsum([1, *(len(t) + 1 for t in texts)])
    small = np.where(inside, lower[codes], 0).astype(np.uint32)
    at = np.flatnonzero(inside)
    mixed = (small[at - 1] * np.uint32(0x9E3779B1) + small[at]) * np.uint32(0x85EBCA77) + small[at + 1]
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE3D)
    starts = np.array([a for a, _ in SCRIPTS])
    names = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])
    sizes = stop - start
    return Words(
        begin=begin, first=np.searchsorted(start, begin), start=start, stop=stop,
        letters=np.add.reduceat(kinds == 2, start, dtype=np.int64) if len(start) else sizes,
        at=np.cumsum(sizes) - sizes, buckets=(mixed >> np.uint32(17)).astype(np.int64),
        script=names[np.maximum(np.searchsorted(starts, codes[start], side="right") - 1, 0)],
    )


def chunks(texts: Sequence[str]) -> Iterator[list[int]]:
    """The numbers of texts of like length that have about ``CHARS_AT_ONCE`` characters together."""
    chunk, size = [], 0
    for i in sorted(range(len(texts)), key=lambda i: len(texts[i])):
        if chunk and size + len(texts[i]) > CHARS_AT_ONCE:
            yield chunk
            chunk, size = [], 0
        chunk.append(i)
        size += len(texts[i])
    if chunk:
        yield chunk


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from every row with a text and a language. Only counts per language and bucket reach the
    driver, whose number does not depend on the number of texts."""

    def count(batches: Batches) -> Batches:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            by_name: dict[str, list[str]] = {}
            for own_text, name in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                by_name.setdefault(name, []).append(own_text)
            for name, texts in by_name.items():
                own = counts.setdefault(name, np.zeros(BUCKETS + len(SCRIPT_NAMES), np.int64))
                for part in chunks(texts):
                    words = read_words([texts[i] for i in part])
                    own[:BUCKETS] += np.bincount(words.buckets, minlength=BUCKETS)
                    own[BUCKETS:] += np.bincount(words.script, words.letters, len(SCRIPT_NAMES)).astype(np.int64)
        for name, own in counts.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used)), pa.array(used), pa.array(own[used])], names=["lang", "bucket", "n"])

    rows = (
        labelled.select(text, lang).dropna()
        .mapInArrow(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(set(rows["lang"]))
    counts = np.zeros((BUCKETS + len(SCRIPT_NAMES), len(languages)))
    counts[rows["bucket"], [languages.index(x) for x in rows["lang"]]] = rows["n"]
    triples, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    weights = np.log(triples / triples.sum(axis=0))
    written = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
    return LanguageModel(languages, weights.astype(np.float32), written)


def label_words(words: Words, model: LanguageModel) -> np.ndarray:
    """The language number of each word on the best path through its text."""
    if not len(words.start):
        return np.zeros(0, np.int64)
    scores = np.add.reduceat(model.weights[words.buckets], words.at, axis=0)
    allowed = model.written[words.script]
    scores += np.where(allowed | ~allowed.any(axis=1, keepdims=True), 0, FOREIGN).astype(np.float32)
    sizes = np.diff(words.first)
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] > 0]
    first, sizes = words.first[order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")  # texts longer than each step
    best = np.zeros(len(scores), np.int16)
    switched = np.zeros(scores.shape, bool)
    path = scores[first]
    for step in range(1, sizes[0]):
        k = active[step]
        rows, now = first[:k] + step, path[:k]
        top = now.max(axis=1, keepdims=True) - SWITCH_COST
        best[rows] = now.argmax(axis=1)
        switched[rows] = now < top
        path[:k] = np.maximum(now, top) + scores[rows]
    label = np.zeros(len(scores), np.int64)
    state = path.argmax(axis=1)
    for step in range(sizes[0] - 1, -1, -1):
        k = active[step]
        rows, now = first[:k] + step, state[:k]
        label[rows] = now
        if step:
            state[:k] = np.where(switched[rows, now], best[rows], now)
    return label


def predict_languages(docs: DataFrame, model: LanguageModel, keys: Sequence[str] = ("doc_id",),
                      text: str = "text") -> DataFrame:
    """``keys``, ``lang_pred`` and ``score`` (the share of letters in spans of that language)."""

    def made(texts: list[str]) -> list[list]:
        names, shares = [UNKNOWN] * len(texts), [0.0] * len(texts)
        for part in chunks(texts) if model.languages else ():
            words = read_words([texts[i] for i in part])
            n = len(model.languages)
            owner = np.repeat(np.arange(len(part)), np.diff(words.first))
            held = np.bincount(owner * n + label_words(words, model), words.letters, len(part) * n).reshape(-1, n)
            total = held.sum(axis=1)
            share = held.max(axis=1) / np.maximum(total, 1)
            for i, best, some, own in zip(part, held.argmax(axis=1), total, share.tolist(), strict=True):
                if some:
                    names[i], shares[i] = model.languages[best], own
        return [names, shares]

    return map_texts(docs, list(keys), text, "lang_pred string, score double", made)


def language_spans(docs: DataFrame, model: LanguageModel, keys: Sequence[str] = ("doc_id",),
                   text: str = "text") -> DataFrame:
    """``keys`` and ``spans``: in order, the stretches of each text that are in one language."""

    def made(texts: list[str]) -> list[list]:
        found: list[list[dict]] = [[] for _ in texts]
        for part in chunks(texts) if model.languages else ():
            words = read_words([texts[i] for i in part])
            label = label_words(words, model)
            for i, begin in enumerate(words.begin[:-1].tolist()):
                spans = found[part[i]]
                for w in range(words.first[i], words.first[i + 1]):
                    name = model.languages[label[w]]
                    if not spans or spans[-1]["lang"] != name:
                        spans.append({"start": int(words.start[w]) - begin, "lang": name})
                    spans[-1]["stop"] = int(words.stop[w]) - begin
        return [found]

    return map_texts(docs, list(keys), text, "spans array<struct<start: int, stop: int, lang: string>>", made)
