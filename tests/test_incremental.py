"""Incremental runs: batches, reruns and merges give the same tables as one full run."""

import datetime as dt
import glob
import os
import shutil

from pyspark.sql import functions as F
from lakerefine.jobs.serving import materialize_price_summary, price_summary_rollup
from tests.compare import assert_same, spark_rows

UPSERT_COLUMNS = ["_id", "_airbyte_ab_id", "_airbyte_emitted_at", "list_id", "product_id", "title", "price",
                  "createdAt", "added_date", "availability", "review_stars", "sellers_price", "delivery_price"]


def split_into_files(df, out_dir, n):
    """Write ``df`` as ``n`` parquet files and return their paths, in a stable order."""
    tmp = f"{out_dir}_parts"
    df.withColumn("_k", F.pmod(F.xxhash64(*df.columns), F.lit(n))).repartition(n, "_k").drop("_k") \
        .write.parquet(tmp)
    return sorted(glob.glob(f"{tmp}/*.parquet"))


def deliver(files, src_dir):
    os.makedirs(src_dir, exist_ok=True)
    for f in files:
        shutil.copy(f, src_dir)


def forget_last_commit(checkpoint):
    """Make the checkpoint look like the run stopped after writing its last batch but
    before recording it as done (this test's own checkpoint files)."""
    done = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = done[-1]
    os.remove(last)
    checksum = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    return int(os.path.basename(last))


def test_rollup_reads_the_summary_stored_in_the_lake(spark, sf001, scratch):
    materialize_price_summary(spark, sf001, lake=f"{scratch}/lake")
    stored = price_summary_rollup(spark, "/no/such/folder", lake=f"{scratch}/lake")
    assert_same(spark_rows(stored), spark_rows(price_summary_rollup(spark, sf001)))
