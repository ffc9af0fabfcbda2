"""Packing tokenized documents into training sequences of a fixed size.

Each task packs the documents of its partition as they come. Whole windows of a long document are
sequences of their own; what remains goes by the sum-of-squares rule: of all fill levels that have
room, take the one after which the squared counts of open windows, summed over the levels, are least.
That keeps windows of many different levels open, so that a fitting gap is nearly always at hand. At
the end the fullest windows still open are filled up with the pieces of the others, a document being cut
where none fits, and the last one is cut at powers of two. So no sequence needs padding, except where a consumer
wants all of the same size.

Null texts count as empty: they are packed as their end marker. Keys may repeat or be null. An empty
table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lakerefine.llm.frames import Batches, schema_with
from lakerefine.llm.tokens import rank_encoder

#: A cut document: its keys, the ids before this piece, the piece's ids, and the document's ids.
Piece = tuple[tuple, int, np.ndarray, int]


class SumOfSquares:
    """Online packing of pieces into windows of ``size``."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = {}

    def level_for(self, length: int) -> int:
        """The fill level (0: a new window) whose use leaves the least sum of squared counts."""
        counts = self.counts
        more = 2 * counts[length:] + 1
        more[-1] = 0  # a full window is no longer open
        less = 1 - 2 * counts[:self.size - length + 1]
        less[0] = 0
        change = np.where(counts[:len(more)] > 0, more + less, np.iinfo(np.int64).max)
        change[0] = more[0]
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put a piece into a window; returns the window if that fills it."""
        length = len(piece[2])
        level = self.level_for(length)
        window: list[Piece] = []
        if level:
            window = self.open[level].pop()
            self.counts[level] -= 1
        window.append(piece)
        if level + length == self.size:
            return window
        self.open.setdefault(level + length, []).append(window)
        self.counts[level + length] += 1
        return None

    def rest(self) -> Iterator[list[Piece]]:
        """The fullest open windows, filled up with the pieces of the others. What then remains is less than
        a window and goes into windows whose sizes are powers of two."""
        windows = [w for level in sorted(self.open, reverse=True) for w in self.open[level]]
        used = [sum(len(p[2]) for p in w) for w in windows]
        full, left = divmod(sum(used), self.size)
        spare = sorted((p for w in windows[full:] for p in w), key=_length)
        for window, ids in zip(windows[:full], used, strict=False):
            yield _fill(window, self.size - ids, spare)
        while left:
            room = 1 << (left.bit_length() - 1)
            yield _fill([], room, spare)
            left -= room


def _length(piece: Piece) -> int:
    return len(piece[2])


def _fill(window: list[Piece], room: int, spare: list[Piece]) -> list[Piece]:
    """Put into the window the longest of the ``spare`` pieces that fit, which are sorted by length; where none
    does, the longest of all is cut."""
    while room:
        fits = bisect_right(spare, room, key=_length)
        keys, start, ids, total = spare.pop(fits - 1)
        window.append((keys, start, ids[:room], total))
        if len(ids) > room:
            insort(spare, (keys, start + room, ids[room:], total), key=_length)
        room -= min(len(ids), room)
    return window


def pack(docs: DataFrame, path: str, end_id: int, size: int = 2048, keys: Sequence[str] = ("doc_id",),
         text: str = "text") -> DataFrame:
    """One row per piece of a document: ``keys``, ``start`` (the document's ids before it), ``ids``
    (little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.

    A document is the ids of its whole text under the tokenizer file ``path``, then ``end_id``.
    """
    n = len(keys)

    def run(batches: Batches) -> Batches:
        encode, packer = rank_encoder(path).encode, SumOfSquares(size)
        sequence = TaskContext.get().partitionId() << 40
        types = None

        def windows(batch: pa.RecordBatch) -> Iterator[list[Piece]]:
            owners = zip(*(c.to_pylist() for c in batch.columns[:n]), strict=True)
            for own, content in zip(owners, batch.column(n), strict=True):
                ids = np.array([*encode(content.as_py() or ""), end_id], "<u4")
                whole = len(ids) // size * size
                for i in range(0, whole, size):
                    yield [(own, i, ids[i:i + size], len(ids))]
                if whole < len(ids) and (full := packer.place((own, whole, ids[whole:].copy(), len(ids)))):
                    yield full

        def rows(found: Iterator[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            out: list[tuple] = []
            for window in found:
                offset = 0
                for own, start, ids, total in window:
                    out.append((*own, start, ids.tobytes(), total, sequence, offset))
                    offset += len(ids)
                sequence += 1
            columns = list(zip(*out, strict=True)) or [()] * (n + 5)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=[*keys, "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            types = [*batch.schema.types[:n], pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield rows(windows(batch))
        if types:
            yield rows(packer.rest())

    extra = "start long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(*keys, text).mapInArrow(run, schema_with(docs, keys, extra))
