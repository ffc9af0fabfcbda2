"""Table access shared by the jobs."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lakerefine.operators.clean import bronze_to_silver

_SQL_DIR = Path(__file__).parent


def table_location(data_dir: str, name: str) -> str:
    """Path of the table ``name`` in a folder of ``<table>.parquet`` files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A lake table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_location(data_dir, name))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned wish-list snapshots, computed lazily from bronze.

    Being a narrow projection of the bronze scan, it costs nothing until a job uses it,
    and Catalyst reads only the bronze columns that job needs.
    """
    return bronze_to_silver(table(spark, data_dir, "wishlist_raw"))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store's product catalogue table."""
    return table(spark, data_dir, "product_source")


def reference_sql(name: str) -> str:
    """DuckDB SQL that states what the job ``name`` returns, over views named like the
    tables. Common table expressions available to it: ``bronze_cleaned`` (bronze rows with
    their cleaned values), ``silver``, ``documents_bronze`` (parsed staged documents),
    ``documents_cleaned`` and ``documents_silver``."""
    return with_silver(_sql(name))


def with_silver(text: str) -> str:
    """DuckDB SQL with the common table expressions that it names put before it."""
    used = set(re.findall(r"\b(silver|bronze_cleaned|documents_silver|documents_cleaned|documents_bronze)\b", text))
    ctes = []
    if used & {"documents_silver", "documents_cleaned", "documents_bronze"}:
        ctes += [("documents_bronze", _sql("documents_bronze")),
                 ("documents_cleaned", _sql("bronze_cleaned").replace("{source}", "documents_bronze")),
                 ("documents_silver", _sql("documents_silver"))]
    if used & {"silver", "bronze_cleaned"}:
        ctes += [("bronze_cleaned", _sql("bronze_cleaned").replace("{source}", "wishlist_raw")),
                 ("silver", _sql("silver"))]
    if not ctes:
        return text
    prefix = ",\n".join(f"{n} AS ({body})" for n, body in ctes)
    if text[:4].upper() == "WITH":
        return f"WITH {prefix},\n{text[4:].lstrip()}"
    return f"WITH {prefix}\n{text}"


def _sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
