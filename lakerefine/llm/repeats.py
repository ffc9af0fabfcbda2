"""Removing long byte strings that occur more than once in a corpus.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere else, in the same text or
another; overlapping occurrences count, and matches never cross texts. Sorting every suffix would move
several times the corpus. Instead, suffixes are sampled by a cover with the property that suffix sorting
by difference covers rests on: any two equal strings hold a sampled position at the same offset. Here
content chooses it, the least byte-group hash in the first ``window`` bytes of a string.

1. Sampled suffixes are named by the bytes that follow, and names that occur once drop out.
2. What shares a name is refined: the first and the last string that each sampled position stands for
   are compared with all others. If both occur again, every byte between is covered.
3. Only where one of them does not, at the edges of repeated passages, are the remaining strings of that
   name merged in and compared: within a task, or for very frequent names by a sort over all tasks that
   puts equal strings side by side.

Strings count as equal when two 64-bit digests agree: that of the string and that of its name.

Null texts count as empty. Rows that repeat, with their key, are repeated text like any other. An empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.llm.frames import Batches, runs, schema_with, store

POSITION_BITS = 21
BYTES_AT_ONCE = 1 << 20
#: Names with more sampled positions are compared by sorting, which needs no task to hold them all.
NAMES_AT_ONCE = 2000


def sampled(text: bytes, length: int, window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For the strings of ``length`` bytes in ``text``, by where they start: sampled positions, and the
    first and last start of the strings that each stands for."""
    starts = len(text) - length + 1
    for begin in range(0, starts, BYTES_AT_ONCE):
        n = min(BYTES_AT_ONCE, starts - begin)
        own = np.frombuffer(text, np.uint8, n + window + 6, begin).astype(np.uint64)
        group = own[:-7].copy()
        for i in range(1, 8):
            group |= own[i:len(own) - 7 + i] << np.uint64(8 * i)
        group *= np.uint64(0x9E3779B97F4A7C15)
        group ^= group >> np.uint64(32)
        group *= np.uint64(0xD6E8FEB86659FD93)
        least = group >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS)
        least |= np.arange(len(least), dtype=np.uint64)
        width = 1
        while width < window:
            step = min(width, window - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        at = (least & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        yield at[first] + begin, first + begin, np.append(first[1:], n) - 1 + begin


def repeated_spans(docs: DataFrame, row: str, text: str, length: int) -> DataFrame:
    """``row`` and ``spans`` (start and stop, in bytes) of what is covered by repeated strings. ``row`` must
    be the same long value for the same row whenever ``docs`` is computed."""
    window = 1 << ((length // 3).bit_length() - 1)
    name_bytes = length - window + 1
    digest = xxhash.xxh3_64_intdigest

    def name(batches: Batches) -> Batches:
        for batch in batches:
            columns: list[list] = [[] for _ in range(6)]
            for own, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for at, first, last in sampled(content, length, window) if len(content) >= length else ():
                    ends = at.tolist(), first.tolist(), last.tolist()
                    columns[0] += [own] * len(at)
                    columns[1] += ends[1]
                    columns[2] += ends[2]
                    for column, places, size in zip(columns[3:], ends, (name_bytes, length, length), strict=True):
                        column += [digest(content[i:i + size]) for i in places]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns[:3]]
                + [pa.array(np.array(c, np.uint64).view(np.int64)) for c in columns[3:]],
                names=["row", "first", "last", "name", "head", "tail"])

    contents = docs.select(F.col(row).alias("row"), F.coalesce(text, F.lit("")).cast("binary").alias("content"))
    samples = store(
        contents.where(F.length("content") >= length).mapInArrow(
            name, "row long, first long, last long, name long, head long, tail long"), "samples")
    shared = store(samples.table.join(_repeated(samples.table, "name"), "name"), "shared-names").table
    samples.discard()

    ends = shared.select("name", F.explode(
        F.when(F.col("first") == F.col("last"), F.array("head")).otherwise(F.array("head", "tail"))).alias("string"))
    again = store(_repeated(ends, "name", "string"), "repeated-ends").table
    marked = store(
        shared
        .join(again.select("name", F.col("string").alias("head"), F.lit(True).alias("head_again")), ["name", "head"], "left")
        .join(again.select("name", F.col("string").alias("tail"), F.lit(True).alias("tail_again")), ["name", "tail"], "left")
        .select("row", "first", "last", "name",
                (F.col("head_again").isNotNull() & F.col("tail_again").isNotNull()).alias("settled")),
        "marked-samples").table
    settled = marked.where("settled").select(
        "row", F.col("first").alias("start"), (F.col("last") + length).alias("stop"))

    unsettled = (
        marked.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.min("settled").alias("settled"))
        .where("not settled").select("name", (F.col("n") > NAMES_AT_ONCE).alias("frequent"))
    )
    places = store(marked.drop("settled").join(unsettled.hint("rebalance"), "name"), "unsettled-samples").table
    rare = (
        _read_strings(contents, places.where("not frequent"), length, exploded=False)
        .repartition("name").sortWithinPartitions("name").mapInArrow(_compare(length), "row long, start long, stop long")
    )
    found = [settled, rare]
    if not places.where("frequent").isEmpty():
        merged = store(_read_strings(contents, places.where("frequent"), length, exploded=True), "strings").table
        found.append(_sorted_repeats(merged, length))
    return reduce(DataFrame.unionByName, found).groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def _read_strings(contents: DataFrame, places: DataFrame, length: int, exploded: bool) -> DataFrame:
    """The digests of all strings that the sampled positions in ``places`` stand for: one row per string, or
    per sampled position with the digests side by side."""

    def read(batches: Batches) -> Batches:
        for batch in batches:
            rows, names, firsts, digests = [], [], [], []
            for own, content, found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for place in found:
                    rows.append(own)
                    names.append(place["name"])
                    firsts.append(place["first"])
                    digests.append(np.array([xxhash.xxh3_64_intdigest(content[i:i + length])
                                             for i in range(place["first"], place["last"] + 1)], np.uint64))
            if exploded:
                sizes = [len(d) for d in digests]
                first = np.repeat(np.array(firsts, np.int64), sizes)
                start = np.concatenate([f + np.arange(n) for f, n in zip(firsts, sizes, strict=True)] or [first])
                arrays = [np.repeat(np.array(rows, np.int64), sizes), np.repeat(np.array(names, np.int64), sizes), first, start,
                          np.concatenate([*digests, np.zeros(0, np.uint64)]).view(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a) for a in arrays], names=["row", "name", "first", "start", "string"])
            else:
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in (rows, names, firsts)),
                     pa.array([d.tobytes() for d in digests], pa.binary())], names=["row", "name", "first", "strings"])

    by_row = places.groupBy("row").agg(F.collect_list(F.struct("name", "first", "last")).alias("places"))
    schema = "row long, name long, first long, " + ("start long, string long" if exploded else "strings binary")
    return contents.join(by_row.hint("rebalance"), "row").select("row", "content", "places").mapInArrow(read, schema)


def _compare(length: int) -> Callable[[Batches], Batches]:
    """From all strings of a name, what those that occur again cover: equal strings share their name, so
    sorting a partition's strings puts them side by side."""

    def run(batches: Batches) -> Batches:
        for table in runs(batches, ["name"]):
            strings = [np.frombuffer(b, np.uint64) for b in table.column("strings").to_pylist()]
            sizes = np.array([len(x) for x in strings])
            _, which, counts = np.unique(np.concatenate(strings), return_inverse=True, return_counts=True)
            again = np.flatnonzero(counts[which] > 1)
            owner = np.repeat(np.arange(len(sizes)), sizes)[again]
            start = again - (np.cumsum(sizes) - sizes)[owner] + table.column("first").to_numpy()[owner]
            edge = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else owner
            stop = start[np.append(edge[1:], len(owner)) - 1] + length if len(owner) else start
            row = table.column("row").to_numpy()[owner[edge]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (row, start[edge], stop)], names=["row", "start", "stop"])

    return run


def _sorted_repeats(strings: DataFrame, length: int) -> DataFrame:
    """From one row per string, what those that occur again cover.

    Splitters may fall between equal strings, so that many copies spread over tasks. The first and last string
    of a task are therefore also compared across tasks.
    """

    def compare(batches: Batches) -> Batches:
        n, held, again = 0, np.zeros((5, 0), np.int64), False
        for batch in batches:
            if batch.num_rows:
                own = np.stack([c.to_numpy() for c in batch.columns])
                if not n:
                    yield made(own[:, :1], at_edge=True)
                n += batch.num_rows
                own = np.hstack([held, own])
                same = (own[3:, 1:] == own[3:, :-1]).all(axis=0)
                equal = np.append(again, same)
                equal[:-1] |= same
                yield made(own[:, :-1][:, equal[:-1]])
                held, again = own[:, -1:], equal[-1]
        if again:
            yield made(held)
        if n > 1:
            yield made(held, at_edge=True)

    def made(found: np.ndarray, at_edge: bool = False) -> pa.RecordBatch:
        size = found.shape[1]
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, found[:3]), *(map(pa.array, found[3:]) if at_edge else [pa.nulls(size, pa.int64())] * 2)],
            names=["row", "first", "start", "name", "string"])

    order = ["string", "name", "row", "start"]
    compared = store(
        strings.select("row", "first", "start", "name", "string")
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(compare, "row long, first long, start long, name long, string long")
        .groupBy("row", "first", "name", "string")
        .agg(F.min("start").alias("start"), (F.max("start") + length).alias("stop"), F.count(F.lit(1)).alias("n")),
        "compared-strings").table
    edges = compared.where("string is not null")
    across = edges.groupBy("name", "string").agg(F.sum("n").alias("copies")).where("copies > 1")
    return compared.where("string is null").select("row", "start", "stop").unionByName(
        edges.join(across, ["name", "string"]).select("row", "start", "stop"))


def _repeated(table: DataFrame, *columns: str) -> DataFrame:
    """The values that ``columns`` hold more than once."""
    return table.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*columns).hint("rebalance")


def remove_repeats(docs: DataFrame, keys: Sequence[str] = ("doc_id",), text: str = "text",
                   length: int = 400) -> DataFrame:
    """One row per row of ``docs``: its ``keys``, ``kept`` (the bytes that remain), ``n_bytes`` of the whole
    text, ``n_removed`` and ``n_spans`` (maximal removed runs)."""
    return _without_repeats(docs, list(keys), text, length, "kept binary", lambda kept: kept)


def repeat_digests(docs: DataFrame, keys: Sequence[str] = ("doc_id",), text: str = "text",
                   length: int = 400) -> DataFrame:
    """As ``remove_repeats``, with ``kept_sha256`` in place of the bytes that remain."""
    return _without_repeats(docs, list(keys), text, length, "kept_sha256 string",
                            lambda kept: hashlib.sha256(kept).hexdigest())


def _without_repeats(docs: DataFrame, keys: list[str], text: str, length: int, column: str,
                     made: Callable[[bytes], bytes | str]) -> DataFrame:
    docs = docs.select(*keys, F.coalesce(text, F.lit("")).alias("content"))
    docs = docs.withColumn("row", F.xxhash64(*docs.columns))
    spans = store(repeated_spans(docs, "row", "content", length), "repeated-spans").table
    n = len(keys)

    def cut(batches: Batches) -> Batches:
        for batch in batches:
            results = []
            for content, found in zip(*(c.to_pylist() for c in batch.columns[n:]), strict=True):
                kept, end, removed, n_spans = [], 0, 0, 0
                for span in sorted(found or (), key=lambda s: s["start"]):
                    if span["start"] > end or not n_spans:
                        kept.append(content[end:span["start"]])
                        end, n_spans = span["start"], n_spans + 1
                    if span["stop"] > end:
                        removed, end = removed + span["stop"] - end, span["stop"]
                kept.append(content[end:])
                results.append((len(content), removed, n_spans, made(b"".join(kept))))
            columns = zip(*results, strict=True)
            types = [pa.int64()] * 3 + [pa.binary() if column.endswith("binary") else pa.string()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:n], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                names=[*keys, "n_bytes", "n_removed", "n_spans", column.split()[0]])

    joined = docs.join(spans, "row", "left").select(*keys, F.col("content").cast("binary").alias("content"), "spans")
    return joined.mapInArrow(cut, schema_with(docs, keys, f"n_bytes long, n_removed long, n_spans long, {column}"))
