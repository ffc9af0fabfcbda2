"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizers`` JSON file.

A word starts as its bytes and merges adjacent symbols until no pair of the vocabulary remains. A
segment tree over the pairs' merge ranks holds at its root the leftmost pair of lowest rank; a merge
changes three leaves, and each change climbs to the root in a logarithmic number of steps. Short words
are merged many at a time, one tree per row of an array; long ones have a tree of their own.

Null texts count as empty and have no ids. The strings of special tokens in a text become their ids.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
from pyspark.sql import DataFrame

from lakerefine.llm.frames import map_texts

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Up to here all Unicode versions agree on what letters and numbers are.
SETTLED = regex.compile(r"[^\x00-՗]")
LONG_WORD = 64
CACHED_WORDS = 300_000
CHARS_AT_ONCE = 2_000_000
WORDS_AT_ONCE = 1 << 12
NONE = np.iinfo(np.int64).max


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is
    printable, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairTokenizer:
    """Encodes and decodes texts as the byte-level BPE model in ``path`` does."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            text = file.read()
        spec = json.loads(text)
        self.splitter = Tokenizer.from_str(text).pre_tokenizer
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        byte = byte_alphabet()
        self.ids = list(range(max([*vocab.values(), *self.special.values()]) + 1))
        self.names = [str(i) for i in self.ids]
        self.bytes = [b""] * len(self.ids)
        for token, i in vocab.items():
            self.bytes[i] = bytes(byte[c] for c in token) if token not in self.special else token.encode()
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.of_byte = np.zeros(256, np.int64)
        for c, b in byte.items():
            self.of_byte[b] = vocab[c]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = np.array([vocab[a] * len(self.ids) + vocab[b] for a, b in merges])
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        self.merged = np.array([vocab[a + b] for a, b in merges])
        self.rank_of = dict(zip(pairs.tolist(), range(len(merges)), strict=True))
        self.cache: dict[str, tuple[int, ...]] = {}

    def encode_all(self, texts: Sequence[str]) -> Iterable[list[int]]:
        """The ids of each text."""
        start, size = 0, 0
        for stop, text in enumerate(texts, 1):
            size += len(text)
            if size > CHARS_AT_ONCE or stop == len(texts):
                words = [self.split(t) for t in texts[start:stop]]
                self._learn(set(chain.from_iterable(words)))
                for own in words:
                    yield list(chain.from_iterable(map(self.cache.__getitem__, own)))
                start, size = stop, 0

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")

    def split(self, text: str) -> list[str]:
        """Words as the vocabulary's own splitting rule makes them, and special tokens."""
        if self.special and any(s in text for s in self.special):
            parts = self.special_pattern.split(text)
            return list(chain.from_iterable([p] if p in self.special else self.split(p) for p in parts))
        if SETTLED.search(text):
            return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]
        return WORDS.findall(text)

    def _learn(self, words: set[str]) -> None:
        new = words.difference(self.cache)
        if len(self.cache) + len(new) > CACHED_WORDS:
            self.cache, new = {}, words
        by_width: dict[int, list[bytes]] = {}
        for word in new:
            if word in self.special:
                self.cache[word] = (self.special[word],)
            else:
                own = word.encode()
                by_width.setdefault((len(own) - 1).bit_length(), []).append(own)
        shared = self.ids.__getitem__
        for bits, same in by_width.items():
            for i in range(0, len(same), WORDS_AT_ONCE):
                part = same[i:i + WORDS_AT_ONCE]
                many = self.merge_many(part, 1 << bits) if 1 << bits <= LONG_WORD else map(self.merge_long, part)
                self.cache.update((w.decode(), tuple(map(shared, ids))) for w, ids in zip(part, many, strict=True))

    def merge_many(self, words: list[bytes], width: int) -> list[list[int]]:
        """The ids of words of at most ``width`` (a power of two) bytes, one segment tree per row."""
        n = len(words)
        sizes = np.array([len(w) for w in words], np.int32)[:, None]
        at = np.arange(width, dtype=np.int32)
        own = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(n, width)
        symbols = np.where(at < sizes, self.of_byte[own], -1)
        after = np.where(at + 1 < sizes, at + 1, -1).ravel()
        before = np.tile(at - 1, n)
        following = np.where(at + 1 < sizes, np.roll(symbols, -1, axis=1), -1)
        tree = np.full((n, 2 * width), NONE)
        tree[:, width:] = self._leaf(symbols, following, at, width)
        for i in range(width - 1, 0, -1):
            np.minimum(tree[:, 2 * i], tree[:, 2 * i + 1], out=tree[:, i])
        tree, symbols = tree.ravel(), symbols.ravel()
        word = np.flatnonzero(tree[1::2 * width] < NONE)
        while len(word):
            root, first = word * (2 * width), word * width
            rank, p = np.divmod(tree[root + 1], width)
            q = after[first + p]
            r = after[first + q]
            symbols[first + p] = self.merged[rank]
            symbols[first + q] = -1
            after[first + p] = r
            some = r >= 0
            before[(first + r)[some]] = p[some]
            o = before[first + p]
            o = np.where(o < 0, p, o)
            tree[root + width + q] = NONE
            tree[root + width + o] = self._leaf(symbols[first + o], symbols[first + p], o, width)
            tree[root + width + p] = self._leaf(symbols[first + p], np.where(some, symbols[first + r], -1), p, width)
            for leaf in (o, p, q):
                i = (leaf + width) >> 1
                for _ in range(width.bit_length() - 1):
                    below = root + 2 * i
                    tree[root + i] = np.minimum(tree[below], tree[below + 1])
                    i = i >> 1
            word = word[tree[root + 1] < NONE]
        kept = symbols >= 0
        flat, ends = symbols[kept].tolist(), np.cumsum(kept.reshape(n, width).sum(axis=1)).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """A pair's merge rank with its position, so that the least value is the leftmost lowest rank."""
        pair = left * len(self.ids) + right
        i = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        known = (self.pairs[i] == pair) & (left >= 0) & (right >= 0)
        return np.where(known, self.order[i] * width + at, NONE)

    def merge_long(self, word: bytes) -> list[int]:
        """The ids of one word of any length."""
        symbols: list[int] = self.of_byte[np.frombuffer(word, np.uint8)].tolist()
        n, many, rank_of, merged = len(symbols), len(self.ids), self.rank_of, self.merged.tolist()
        width = 1 << (n - 1).bit_length()
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        none = int(NONE)

        def leaf(i: int) -> int:
            j = after[i]
            rank = rank_of.get(symbols[i] * many + symbols[j]) if j >= 0 else None
            return none if rank is None else rank * width + i

        tree = [none] * width + [leaf(i) for i in range(n)] + [none] * (width - n)
        for i in range(width - 1, 0, -1):
            tree[i] = min(tree[2 * i], tree[2 * i + 1])
        while tree[1] != none:
            rank, p = divmod(tree[1], width)
            q = after[p]
            after[p] = after[q]
            if after[p] >= 0:
                before[after[p]] = p
            symbols[p], symbols[q] = merged[rank], -1
            for i, value in ((q, none), (p, leaf(p)), *([(before[p], leaf(before[p]))] if before[p] >= 0 else [])):
                i += width
                tree[i] = value
                while i > 1:
                    i >>= 1
                    least = min(tree[2 * i], tree[2 * i + 1])
                    if tree[i] == least:
                        break
                    tree[i] = least
        return [s for s in symbols if s >= 0]


@lru_cache(maxsize=2)
def tokenizer(path: str) -> BytePairTokenizer:
    """One tokenizer per Python worker and file."""
    return BytePairTokenizer(path)


def encode(docs: DataFrame, path: str, keys: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """``keys`` and ``ids`` of every row's whole text."""
    return map_texts(docs, list(keys), text, "ids array<int>",
                     lambda texts: [list(tokenizer(path).encode_all(texts))])


def round_trip_digests(docs: DataFrame, path: str, keys: Sequence[str] = ("doc_id",),
                       text: str = "text") -> DataFrame:
    """Encode every whole text and decode its ids again: ``keys``, ``n_tokens``, and the SHA-256 of the
    ids (as comma-joined decimals) and of the decoded text, to compare tokenized corpora without
    moving them."""

    def made(texts: list[str]) -> list[list]:
        model = tokenizer(path)
        counts, ids_digests, text_digests = [], [], []
        for ids in model.encode_all(texts):
            counts.append(len(ids))
            ids_digests.append(hashlib.sha256(",".join(map(model.names.__getitem__, ids)).encode()).hexdigest())
            text_digests.append(hashlib.sha256(model.decode(ids).encode()).hexdigest())
        return [counts, ids_digests, text_digests]

    return map_texts(docs, list(keys), text, "n_tokens long, ids_sha256 string, decoded_sha256 string", made)


class RankEncoder:
    """The same ids at a higher speed, through ``tiktoken`` with the vocabulary as merge ranks. Texts with
    characters that newer Unicode versions class differently take the slower way."""

    def __init__(self, path: str) -> None:
        import tiktoken

        self.model = tokenizer(path)
        ranks = {self.model.bytes[i]: i for i in self.model.of_byte.tolist()}
        ranks |= {self.model.bytes[i]: i for i in self.model.merged.tolist()}
        self.fast = tiktoken.Encoding(
            path, pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens=self.model.special)

    def encode(self, text: str) -> list[int]:
        if SETTLED.search(text):
            return next(iter(self.model.encode_all([text])))
        return self.fast.encode(text, allowed_special="all")


@lru_cache(maxsize=2)
def rank_encoder(path: str) -> RankEncoder:
    """One encoder per Python worker and file."""
    return RankEncoder(path)
