"""Lake tables addressed by path, or by root, layer and name."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BRONZE, SILVER, GOLD = "01_bronze", "02_silver", "03_gold"


def read_table(spark: SparkSession, path: str, format: str = "parquet", **options: str) -> DataFrame:
    """Scan a table directory (or file) with its stored schema."""
    return spark.read.format(format).options(**options).load(path)


def table_path(root: str, layer: str, name: str) -> str:
    """``<root>/<layer>/<name>`` for a local path or an ``s3a://`` style URI."""
    return f"{root.rstrip('/')}/{layer.strip('/')}/{name.strip('/')}"


def lake_table(spark: SparkSession, root: str, layer: str, name: str,
               format: str = "parquet") -> DataFrame:
    """Open a table by root, layer and name, which are taken literally. A missing table raises."""
    return read_table(spark, re.sub(r"([\[\]{}*?\\])", r"\\\1", table_path(root, layer, name)), format)


def s3_settings(endpoint: str, access_key: str, secret_key: str,
                path_style: bool = True) -> dict[str, str]:
    """Session settings for an S3-compatible object store with a custom endpoint.

    Pass them to :func:`lakerefine.session.build_session` as ``conf``.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }


def describe_table(df: DataFrame) -> DataFrame:
    """Columns and types of a table: ``position, col_name, data_type``.

    Built from the schema alone; no data is read.
    """
    schema = T.StructType([
        T.StructField("position", T.IntegerType(), False),
        T.StructField("col_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
    ])
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, schema)


def reads_path(df: DataFrame, path: str) -> bool:
    """True when the plan of ``df`` reads a folder that lies in ``path``, or that ``path`` lies in.

    The roots of the plan's file relations are compared as the file system names them; no files are listed.
    """
    spark = df.sparkSession
    conf = spark._jsc.hadoopConfiguration()

    def qualified(p) -> str:
        return p.getFileSystem(conf).makeQualified(p).toString().rstrip("/") + "/"

    target = qualified(spark._jvm.org.apache.hadoop.fs.Path(path))
    plan = df._jdf.queryExecution().analyzed()
    leaves = [leaf for p in [plan, *_items(plan.subqueriesAll())] for leaf in _items(p.collectLeaves())]
    relations = [leaf.relation() for leaf in leaves if leaf.getClass().getSimpleName() == "LogicalRelation"]
    roots = [qualified(root) for r in relations if r.getClass().getSimpleName() == "HadoopFsRelation"
             for root in _items(r.location().rootPaths())]
    return any(root.startswith(target) or target.startswith(root) for root in roots)


def _items(scala_seq) -> list:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


def write_snapshot(df: DataFrame, path: str, format: str = "parquet",
                   partition_by: list[str] | None = None) -> None:
    """Replace a table's rows and schema.

    Refuses to overwrite a table the same plan reads: a Parquet overwrite deletes the old
    files before the new ones are written, so it would destroy its own input. Only
    ``format="delta"`` (with its connector installed) replaces atomically.
    """
    if reads_path(df, path):
        raise ValueError(f"refusing to overwrite {path}: the query reads from it")
    writer = df.write.format(format).mode("overwrite")
    if format == "delta":
        writer = writer.option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def append_table(df: DataFrame, path: str, format: str = "parquet",
                 partition_by: list[str] | None = None) -> None:
    """Append rows as new files; existing files are never touched."""
    writer = df.write.format(format).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def cluster_for_partitioned_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    The ``rebalance`` hint shuffles on the partition columns and lets adaptive execution
    size the tasks: small partition values are packed together (about one file per value)
    and a heavy value is split across several tasks instead of landing in one. Without it
    every task writes a file for every partition value it holds.
    """
    return df.hint("rebalance", *partition_cols)
