"""Exact duplicates by sorting whole contents.

Texts are equal when they agree after every ASCII space, tab and line break is deleted. Rows are
range-partitioned at sampled splitters and sorted within each partition, so equal texts lie side
by side, the row that stays first, and every row needs a full comparison with the row before it only.
The row's key follows the content in the sort order: splitters may fall inside a large group of copies,
which therefore spreads over several tasks instead of filling one. Only the groups that a splitter has
cut, fewer than there are partitions, are put together afterwards.

Null texts count as empty; null keys sort after others. Of rows repeated with the same key, one is
kept. An empty table gives an empty result, and other columns of the input are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.llm.frames import Batches, run_starts, runs, schema_with
from lakerefine.session import materialize

SPACES = b" \t\n\x0b\x0c\r"
HEAD_BYTES = 48


def exact_duplicates(docs: DataFrame, keys: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its ``keys``, ``keep_id`` (the first key of the row of its group that
    stays: the most code points, then the smallest keys), ``group_size``, ``kept`` and ``text_sha256`` of
    the normalised text."""
    keys = list(keys)
    order = ["head", "mix", F.desc("n_points"), *(F.asc_nulls_last(k) for k in keys)]
    contents = docs.select(*keys, text).mapInArrow(
        _normalised(len(keys)), schema_with(docs, keys, "n_points long, head binary, mix binary, body binary"))
    kind = docs.schema[keys[0]].dataType.simpleString()
    compared = (
        contents.repartitionByRange(*order).sortWithinPartitions(*order)
        .select(*keys, "body")
        .mapInArrow(_compare_neighbours(len(keys)), schema_with(
            docs, keys, f"text_sha256 string, keep_id {kind}, group_size long, kept boolean, at_edge boolean"))
        .withColumn("part", F.spark_partition_id())
    )
    compared = materialize(compared, "exact-duplicates")
    cut = (
        compared.where("at_edge").groupBy("text_sha256")
        .agg(F.count(F.lit(1)).alias("copies"), F.min_by("keep_id", "part").alias("best"),
             F.min("part").alias("first_part"), F.max("part").alias("last_part"))
        .where("first_part < last_part")
    )
    whole = F.col("copies").isNull()
    return compared.join(F.broadcast(cut), "text_sha256", "left").select(
        *keys,
        F.when(whole, F.col("keep_id")).otherwise(F.col("best")).alias("keep_id"),
        F.coalesce("copies", "group_size").alias("group_size"),
        (F.col("kept") & (whole | (F.col("part") == F.col("first_part")))).alias("kept"),
        "text_sha256",
    )


def _normalised(n_keys: int):
    """Keys, code points of the original text, and the normalised bytes with a short sort prefix."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            texts = batch.column(n_keys)
            bodies = [(t or b"").translate(None, SPACES) for t in texts.cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:n_keys],
                 pc.fill_null(pc.utf8_length(texts), 0).cast(pa.int64()),
                 pa.array([b[:HEAD_BYTES] for b in bodies], pa.binary()),
                 pa.array([xxhash.xxh3_128_digest(b) for b in bodies], pa.binary()),
                 pa.array(bodies, pa.binary())],
                names=[*batch.schema.names[:n_keys], "n_points", "head", "mix", "body"])

    return run


def _compare_neighbours(n_keys: int):
    """Find the runs of equal contents in a sorted partition. The first and the last may go on in others."""

    def numbered(batches: Batches) -> Batches:
        before, name, number = None, "", 0
        for batch in batches:
            names, numbers = [], []
            for body in batch.column(n_keys).to_pylist():
                if body != before:
                    before, name, number = body, hashlib.sha256(body).hexdigest(), number + 1
                names.append(name)
                numbers.append(number)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:n_keys], pa.array(names, pa.string()), pa.array(numbers, pa.int64())],
                names=[*batch.schema.names[:n_keys], "text_sha256", "number"])

    def grouped(table: pa.Table, last: bool) -> Batches:
        starts = run_starts(table, ["number"])
        sizes = np.diff(starts, append=table.num_rows)
        first = np.repeat(starts, sizes)
        at_edge = (table.column("number").to_numpy() == 1) | last
        columns = {"keep_id": table.column(0).take(pa.array(first)), "group_size": pa.array(np.repeat(sizes, sizes)),
                   "kept": pa.array(first == np.arange(len(first))), "at_edge": pa.array(at_edge)}
        table = table.drop_columns("number")
        for name, column in columns.items():
            table = table.append_column(name, column)
        yield from table.to_batches()

    def run(batches: Batches) -> Batches:
        tables = runs(numbered(batches), ["number"])
        table = next(tables, None)
        while table is not None:
            after = next(tables, None)
            yield from grouped(table, last=after is None)
            table = after

    return run
