"""Top-k search against brute force, and fixity audits of damaged replicas."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakerefine.llm import topk, warc


@pytest.mark.parametrize("rows", [2048, 30])
def test_top_k_equals_brute_force(spark, monkeypatch, rows):
    monkeypatch.setattr(topk, "SHARD_ROWS", rows)
    monkeypatch.setattr(topk, "BATCH_ROWS", rows)
    monkeypatch.setattr(topk, "BLOCK_ROWS", 8)
    rng = np.random.default_rng(2)
    vectors = [(i % 150, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(200)]
    odd = [(7, None), (8, [1.0, None]), (9, [float("nan")]), (10, [float("inf")]), (None, [1.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    table = table.select("vec_id", topk.quantized("embedding").alias("weights"))
    got = topk.top_k(table, F.col("vec_id") % 20 == 0, k=5).collect()
    own, whole = np.array([v[0] for v in vectors]), np.floor(64 * np.array([v[1] for v in vectors])).astype(int)
    expected = []
    for q in np.flatnonzero(own % 20 == 0):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((own, -scores)) if i != q][:5]
        expected += [(own[q], rank, own[i], scores[i]) for rank, i in enumerate(best, 1)]
    assert sorted(tuple(r) for r in got) == sorted(expected)
    assert topk.top_k(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_large_scores_are_exact_or_refused(spark):
    rows = [(0, [100_000.0]), (1, [100_000.0]), (2, [99_999.0]), (3, [-100_000.0])]

    def best(scale):
        table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        found = topk.top_k(table.select("vec_id", topk.quantized("embedding", scale).alias("weights")), F.col("vec_id") == 0, k=3)
        return [(r.vec_id, r.score) for r in found.orderBy("rank").collect()]

    assert best(64) == [(i, int(64 * rows[i][1][0]) * 6_400_000) for i in (1, 2, 3)]
    with pytest.raises(Exception, match="too large for exact scores"):
        best(10_000)


def test_record_of_a_page(spark):
    fetched = F.lit("2021-12-01 08:09:10").cast("timestamp_ntz")
    record = warc.warc_record(F.lit("http://x.example/é"), F.lit("7"), F.lit("<p>é"), fetched)
    head, body = bytes(spark.range(1).select(record).first()[0]).split(b"\r\n\r\n", 1)
    version, *fields = head.decode().split("\r\n")
    assert (version, body) == ("WARC/1.1", "<p>é\r\n\r\n".encode())
    assert dict(f.split(": ", 1) for f in fields) == {
        "WARC-Type": "resource", "WARC-Record-ID": "<urn:page:7>", "WARC-Date": "2021-12-01T08:09:10Z",
        "WARC-Target-URI": "http://x.example/é", "Content-Type": "text/html", "Content-Length": "5"}


def test_audit_finds_every_damaged_record(spark):
    records = spark.range(3000).select(
        F.format_string("a%d", F.col("id") % 3).alias("archive"), (F.floor(F.col("id") / 3) * 5000).cast("long").alias("offset"),
        warc.warc_record(F.lit("http://x.example/"), F.col("id").cast("string"), F.repeat(F.lit("z"), 20), F.lit(None)).alias("record"))
    # A replica with damage made up for the test.
    lost, changed = (F.col("archive") == "a1") & (F.col("offset") == 15_000), F.col("offset") == 4_000_000
    replica = records.where(~lost).withColumn("record", F.when(changed, F.lit(b"?")).otherwise(F.col("record")))
    replica = replica.union(spark.createDataFrame([("a9", 0, None)], "archive string, offset long, record binary"))
    one, other = warc.fixity_tree(records, 5_000_000), warc.fixity_tree(replica, 5_000_000)
    assert sorted(tuple(r) for r in warc.audit(one, other).collect()) == [
        ("a0", 4_000_000, "changed"), ("a1", 15_000, "missing"), ("a1", 4_000_000, "changed"),
        ("a2", 4_000_000, "changed"), ("a9", 0, "extra")]
    assert warc.audit(one, one).count() == 0
    none = warc.fixity_tree(records.limit(0), 1)
    assert warc.audit(none, none).count() == 0
