"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakerefine.session import work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
Batches = Iterator[pa.RecordBatch]


def schema_with(df: DataFrame, keys: Sequence[str], extra: str) -> T.StructType:
    """The schema of ``keys`` in ``df`` followed by the columns of the DDL text ``extra``."""
    return T.StructType([df.schema[k] for k in keys] + T.StructType.fromDDL(extra).fields)


def map_texts(docs: DataFrame, keys: Sequence[str], text: str, extra: str,
              made: Callable[[list[str]], Sequence[Sequence]]) -> DataFrame:
    """Per row of ``docs``: its ``keys`` and the columns ``extra`` that ``made`` returns, as one
    sequence per column, for a list of texts. A null text is passed on as an empty one."""
    schema = schema_with(docs, keys, extra)
    types = T.StructType.fromDDL(extra)

    def run(batches: Batches) -> Batches:
        from pyspark.sql.pandas.types import to_arrow_schema

        fields = to_arrow_schema(types)
        for batch in batches:
            columns = made([t or "" for t in batch.column(len(keys)).to_pylist()])
            arrays = [pa.array(c, type=f.type) for c, f in zip(columns, fields, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keys)], *arrays], names=[*keys, *fields.names])

    return docs.select(*keys, F.col(text).alias("content")).mapInArrow(run, schema)


def runs(batches: Batches, keys: Sequence[str]) -> Iterator[pa.Table]:
    """The rows of a sorted partition in tables that never cut a run of equal ``keys``."""
    rest: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        starts = run_starts(table, keys)
        if starts[-1]:
            yield table.slice(0, starts[-1])
        rest = table.slice(starts[-1])
    if rest is not None:
        yield rest


def run_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Where each run of equal integer ``keys`` begins."""
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for k in keys:
        column = table.column(k).to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


@dataclass
class Stored:
    """An intermediate table under the shared checkpoint folder."""

    table: DataFrame
    path: str

    def discard(self) -> None:
        """Delete the table, which this run has written, once nothing reads it any more."""
        spark = self.table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def store(df: DataFrame, purpose: str) -> Stored:
    """Write ``df`` once and read it back; its shuffle files go as soon as it is written."""
    spark, path = df.sparkSession, work_dir(df.sparkSession, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return Stored(spark.read.parquet(path), path)
