"""Appending batches to a bronze table whose schema may grow."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakerefine.sources.documents import with_landing_metadata
from lakerefine.sources.lake import append_table


class SchemaChangeError(ValueError):
    """A batch changes the type of a column the table already has."""


def stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """Schema of the table at ``path`` over all its files, or None when it does not exist."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def check_compatible(existing: T.StructType | None, incoming: T.StructType) -> None:
    """New columns are fine; a column whose type differs from the table's is not."""
    if existing is None:
        return
    types = {f.name: f.dataType for f in existing.fields}
    changed = [f"{f.name}: {types[f.name].simpleString()} -> {f.dataType.simpleString()}"
               for f in incoming.fields if f.name in types and types[f.name] != f.dataType]
    if changed:
        raise SchemaChangeError("batch changes column types: " + ", ".join(changed))


def land_bronze(df: DataFrame, path: str, key_cols: Sequence[str] | None = None,
                loaded_at: dt.datetime | None = None, run_id: str | None = None) -> None:
    """Append a batch to bronze; optionally add a record id and load time.

    The batch's schema is checked against the stored one before anything is written.
    """
    check_compatible(stored_schema(df.sparkSession, path), df.schema)
    if key_cols:
        df = with_landing_metadata(df, key_cols, run_id, loaded_at)
    append_table(df, path)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """All batches, with columns missing from older batches read as NULL."""
    return spark.read.option("mergeSchema", "true").parquet(path)
