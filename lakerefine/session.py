"""Session settings and the shared work folder.

Jobs that write intermediate or output tables put them under the folder the cluster names
in ``spark.checkpoint.dir`` (shared storage on a real cluster), in a fresh sub-folder per
run, so that a lost executor or a rerun never depends on one machine's local disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "lakerefine", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on; ``conf`` overrides the defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session's ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage the whole cluster can reach"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run of ``purpose`` under the checkpoint folder.

    All folders of one Spark application lie in a folder named by its id, which can be deleted as a whole once
    the application has ended and its results are no longer needed.
    """
    app = spark.sparkContext.applicationId
    return f"{checkpoint_root(spark)}/lakerefine/{app}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Compute ``df`` once into a Parquet table under the shared checkpoint folder and
    return a DataFrame that reads it.

    Used for reduced intermediates that several branches of one job read: without it
    each branch would recompute them from the raw tables. One job computes and writes
    the table; the files are columnar, live on the cluster's shared storage (so losing an
    executor does not lose them) and end the lineage of what follows.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
