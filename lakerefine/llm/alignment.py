"""How the tokens of two vocabularies correspond, in each text and over the whole corpus.

Both vocabularies cut a text into tokens that end at byte offsets. Where both end, a group ends. The shorter list
of ends drives the search for common ones: from where its next end is expected in the longer list, steps of double
length bracket it, and a binary search finds it. The found places cut both lists into groups, and the tokens of
a group are linked. How many documents link a pair of ids tells which counterparts are the usual ones.

Documents are aligned in blocks of bounded size. A block's different pairs, not its links, are counted over the
corpus and come back to it with their totals, so that no text is tokenized twice and no pair of ids gathers
documents in one place.

Texts count with the space before them that the second vocabulary adds. Null and empty texts, and those that one of the
vocabularies does not give back byte for byte, have no tokens. Rows may repeat; other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.llm.frames import Batches, schema_with, store
from lakerefine.llm.tokens import SETTLED, rank_encoder

#: Characters of the texts in a block; the last text may go beyond.
BLOCK_CHARS = 2_000_000
#: Groups with more links than this are first reduced to different ids.
WIDE_GROUP = 4096
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
NAMES = ["row", *COUNTS, "groups_sha256", "links", "block", "pairs", "held"]


class TokenPair:
    """Encodes texts with a byte-level vocabulary (A) and a ``sentencepiece`` model (B)."""

    def __init__(self, a_path: str, b_path: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.fast = rank_encoder(a_path)
        self.exact = Tokenizer.from_file(a_path)
        self.exact.encode_special_tokens = True
        self.exact.no_truncation()
        self.exact.no_padding()
        self.b = SentencePieceProcessor(model_file=b_path)
        size = self.b.get_piece_size()
        pieces = [self.b.id_to_piece(i) for i in range(size)]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in own]) for own in (self.fast.model.bytes, self.b_bytes))
        self.names = [f"{i}{mark}" for mark in ",|;" for i in range(max(len(self.a_sizes), size))]

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """The ids of each text in both vocabularies; none where one of them changes it."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1), strict=True):
            whole = " " + text
            a = self.exact.encode(whole, add_special_tokens=False).ids if SETTLED.search(whole) else self.fast.fast.encode_ordinary(whole)
            # A byte-level vocabulary gives every text back.
            same = text and b"".join(map(self.b_bytes.__getitem__, b)) == whole.encode()
            yield (a, b) if same else ([], [])


@lru_cache(maxsize=2)
def token_pair(a_path: str, b_path: str) -> TokenPair:
    """One pair of vocabularies per Python worker."""
    return TokenPair(a_path, b_path)


def common_ends(a: np.ndarray, b: np.ndarray, a_marks: Sequence[int] = (), b_marks: Sequence[int] = ()) -> tuple[np.ndarray, np.ndarray]:
    """The places of the values that two rising arrays share, in each of them. ``a_marks`` and ``b_marks`` are places known
    to be about the same in both, such as the ends of texts; between them, places are expected in proportion."""
    if len(a) > len(b):
        return common_ends(b, a, b_marks, a_marks)[::-1]
    if not len(a):
        return np.arange(0), np.arange(0)
    last = len(b) - 1
    # All searches at once: each starts where its value is expected and gallops towards it until it is passed.
    expected = np.interp(np.arange(len(a)), np.r_[0, a_marks, len(a)], np.r_[0, b_marks, last])
    lo = np.clip(expected.astype(np.int64), 0, last)
    hi = lo.copy()
    for side, step_to in ((lo, -1), (hi, 1)):
        step, open_ = 1, np.flatnonzero(step_to * (b[side] - a) < 0)
        while len(open_):
            side[open_] = np.clip(side[open_] + step_to * step, 0, last)
            step *= 2
            at = side[open_]
            open_ = open_[(step_to * (b[at] - a[open_]) < 0) & (at > 0 if step_to < 0 else at < last)]
    while (wide := np.flatnonzero(lo < hi)).size:
        middle = (lo[wide] + hi[wide]) // 2
        below = b[middle] < a[wide]
        lo[wide[below]] = middle[below] + 1
        hi[wide[~below]] = middle[~below]
    found = np.flatnonzero(b[lo] == a)
    return found, lo[found]


def links(a: np.ndarray, b: np.ndarray, a_stops: np.ndarray, b_stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of ids that groups link, as one number each, how often, and the number of their group."""
    a_starts, b_starts = np.r_[0, a_stops[:-1]], np.r_[0, b_stops[:-1]]
    heights, widths = a_stops - a_starts, b_stops - b_starts
    few = np.flatnonzero(heights * widths <= WIDE_GROUP)
    sizes = (heights * widths)[few]
    at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    row, column = np.divmod(at, np.repeat(widths[few], sizes))
    pairs = [a[np.repeat(a_starts[few], sizes) + row] << 32 | b[np.repeat(b_starts[few], sizes) + column]]
    times, groups = [np.ones(len(at), np.int64)], [np.repeat(few, sizes)]
    for i in np.flatnonzero(heights * widths > WIDE_GROUP):
        own_a, n_a = np.unique(a[a_starts[i]:a_stops[i]], return_counts=True)
        own_b, n_b = np.unique(b[b_starts[i]:b_stops[i]], return_counts=True)
        pairs.append((own_a[:, None] << 32 | own_b).ravel())
        times.append((n_a[:, None] * n_b).ravel())
        groups.append(np.full(len(pairs[-1]), i))
    return np.concatenate(pairs), np.concatenate(times), np.concatenate(groups)


def align_tokens(docs: DataFrame, a_path: str, b_path: str, keys: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Per row: ``keys``; the numbers ``n_a`` and ``n_b`` of its tokens, ``n_groups`` and ``n_links``; ``n_best``, how many
    links are of a pair that as many documents hold as any other of its A id; ``count_sum``, the documents that hold
    the pair, summed over its links; and ``groups_sha256``, a digest of the ids in their groups."""
    keys = list(keys)
    counts = ", ".join(f"{c} long" for c in COUNTS)
    # One row per block holds its different pairs and how many documents have them, the others are its documents.
    aligned = store(docs.select(F.struct(*keys).alias("row"), F.col(text).alias("content")).mapInArrow(
        _aligned(a_path, b_path, BLOCK_CHARS),
        schema_with(docs.select(F.struct(*keys).alias("row")), ["row"],
                    f"{counts}, groups_sha256 string, links binary, block long, pairs array<long>, held array<int>")), "aligned").table
    pairs = aligned.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "held")).alias("place", "p")).select(
        "block", "place", F.col("p.pairs").alias("pair"), F.col("p.held").alias("held"))
    own_a = F.shiftright("pair", 32).alias("a")
    totals = store(pairs.groupBy("pair").agg(F.sum("held").alias("total")), "pair-totals").table
    most = totals.groupBy(own_a).agg(F.max("total").alias("most"))
    ranked = totals.withColumn("a", own_a).join(most, "a").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    known = pairs.select("block", "place", "pair").join(ranked, "pair").select(
        F.col("block").alias("of"), "place", "total", "best")
    scored = aligned.where("pairs is null").drop("pairs", "held").groupBy("block").cogroup(known.groupBy("of")).applyInArrow(
        _scored, schema_with(aligned, ["row", *COUNTS], "n_best long, count_sum long, groups_sha256 string"))
    return scored.select("row.*", *COUNTS, "n_best", "count_sum", "groups_sha256")


def _aligned(a_path: str, b_path: str, block_chars: int):
    def run(batches: Batches) -> Batches:
        model, block = token_pair(a_path, b_path), TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            start = size = 0
            for stop, text in enumerate(texts, 1):
                size += len(text)
                if size >= block_chars or stop == len(texts):
                    yield from _block(model, texts[start:stop], batch.column(0).slice(start, stop - start), block)
                    start, size, block = stop, 0, block + 1

    return run


def _block(model: TokenPair, texts: list[str], rows: pa.Array, block: int) -> Batches:
    """The documents of a block, and a row for the pairs that they link."""
    tokens = list(model.encode(texts))
    a, b = (np.fromiter(chain.from_iterable(t[side] for t in tokens), np.int64) for side in (0, 1))
    a_stop, b_stop = (np.cumsum([len(t[side]) for t in tokens]) for side in (0, 1))
    # Ends count on from text to text, so that all texts are searched at once.
    at_a, at_b = common_ends(np.cumsum(model.a_sizes[a]), np.cumsum(model.b_sizes[b]), a_stop, b_stop)
    last = np.searchsorted(at_a + 1, a_stop, side="right")
    pair, times, group = links(a, b, at_a + 1, at_b + 1)
    document = np.searchsorted(last, group, side="right")
    place, different = pd.factorize(pair)
    held, own = np.unique(document << 32 | place, return_inverse=True)
    times = np.bincount(own, times, len(held)).astype(np.int64)
    document, place = held >> 32, held & 0xFFFFFFFF
    cuts = np.searchsorted(document, np.arange(len(texts) + 1))
    digests = _digests(model, a, b, at_a + 1, at_b + 1, (a_stop + b_stop).tolist())
    # Small numbers, which compress well.
    packed = [np.r_[np.diff(place[i:j], prepend=0), times[i:j]].tobytes() for i, j in zip(cuts, cuts[1:], strict=False)]
    n_links = np.bincount(document, times, len(texts)).astype(np.int64)
    n, none = len(texts), pa.nulls
    yield pa.RecordBatch.from_arrays([
        rows, *(pa.array(np.asarray(c, np.int64)) for c in (np.diff(a_stop, prepend=0), np.diff(b_stop, prepend=0), np.diff(last, prepend=0), n_links)),
        pa.array(digests, pa.string()), pa.array(packed, pa.binary()), pa.array(np.full(n, block)),
        none(n, pa.list_(pa.int64())), none(n, pa.list_(pa.int32()))], names=NAMES)
    yield pa.RecordBatch.from_arrays([
        rows.slice(0, 1), *(none(1, pa.int64()) for _ in COUNTS), none(1, pa.string()), none(1, pa.binary()), pa.array([block]),
        pa.array([different], pa.list_(pa.int64())), pa.array([np.bincount(place, minlength=len(different))], pa.list_(pa.int32()))], names=NAMES)


def _digests(model: TokenPair, a: np.ndarray, b: np.ndarray, a_stops: np.ndarray, b_stops: np.ndarray, cuts: np.ndarray) -> list[str]:
    """Digests of groups such as ``1,2|3;4|5,6`` between every two ``cuts``; empty without tokens."""
    # All ids in the order in which they are written, each with the mark that follows it.
    after_a, after_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    after_a[a_stops - 1], after_b[b_stops - 1] = 1, 2
    written = np.empty(len(a) + len(b), np.int64)
    size = len(model.names) // 3
    written[np.arange(len(a)) + np.repeat(np.r_[0, b_stops[:-1]], np.diff(a_stops, prepend=0))] = a + size * after_a
    written[np.arange(len(b)) + np.repeat(a_stops, np.diff(b_stops, prepend=0))] = b + size * after_b
    parts = list(map(model.names.__getitem__, written.tolist()))
    texts = ("".join(parts[i:j])[:-1] for i, j in zip([0, *cuts], cuts, strict=False))
    return [text and hashlib.sha256(text.encode()).hexdigest() for text in texts]


def _scored(own: pa.Table, totals: pa.Table) -> pa.Table:
    """The documents of a block with what the corpus says of their links."""
    order = np.argsort(totals.column("place").to_numpy())
    total = totals.column("total").to_numpy()[order]
    best = totals.column("best").to_numpy()[order]
    sums, bests = [], []
    for packed in own.column("links").to_pylist():
        steps, times = np.frombuffer(packed, np.int64).reshape(2, -1)
        place = np.cumsum(steps)
        sums.append(int(total[place] @ times))
        bests.append(int(times[best[place]].sum()))
    return pa.table([*(own.column(c) for c in ("row", *COUNTS)), pa.array(bests, pa.int64()), pa.array(sums, pa.int64()), own.column("groups_sha256")],
                    names=["row", *COUNTS, "n_best", "count_sum", "groups_sha256"])
