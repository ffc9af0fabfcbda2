"""Fixity audits of web archives that are kept in several places.

A replica is a table of WARC records: ``archive`` (the file's name), ``offset`` and ``record`` (its bytes).
Each record is hashed, and so are, level by level, the hashes within ever larger ranges of offsets, up to one
root per archive. Two replicas exchange roots, and only below ranges that differ are the next level's hashes
compared, down to the damaged records. Ranges are fixed, so that a lost record changes only the hashes above it.

Null records count as empty ones. Rows without an archive or offset take no part; a record stored twice at one
offset differs from one stored once. Empty replicas give an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerefine.llm.frames import store

#: Bytes of offsets in the smallest range, and how many ranges make one of the next level.
RANGE_BYTES = 1 << 16
FANOUT = 16


def warc_record(url: Column, record_id: Column, content: Column, fetched_at: Column) -> Column:
    """A page without its HTTP headers as a resource record, in bytes. ``fetched_at`` is its time in UTC; an
    unknown one becomes the start of 1970, as every record must have a date."""
    body = F.coalesce(content, F.lit(""))
    time = F.coalesce(fetched_at.cast("timestamp_ntz"), F.lit("1970-01-01").cast("timestamp_ntz"))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), record_id,
        F.lit(">\r\nWARC-Date: "), F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head, body, F.lit("\r\n\r\n")).cast("binary")


@dataclass
class FixityTree:
    """``levels[0]`` has a hash per record, the last level one per archive; all are keyed by ``archive`` and
    ``at``: the record's offset, or the number of the range."""

    levels: list[DataFrame]


def range_bytes(level: int) -> int:
    """How many bytes of offsets a range of this level spans."""
    return RANGE_BYTES * FANOUT ** (level - 1)


def fixity_tree(replica: DataFrame, archive_bytes: int) -> FixityTree:
    """Hash a replica whose archives have at most ``archive_bytes`` bytes."""
    records = replica.where("archive is not null and offset is not null").select(
        "archive", F.col("offset").alias("at"), F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("hash"))
    levels = [store(records.groupBy("archive", "at").agg(_digest(F.col("hash"))), "record-hashes").table]
    while True:
        below = F.lit(1) if len(levels) == 1 else F.lit(range_bytes(len(levels) - 1))
        span = range_bytes(len(levels))
        number = F.floor(F.col("at") * below / span).cast("long")
        child = F.struct("at", "hash")
        levels.append(store(
            levels[-1].groupBy("archive", number.alias("range")).agg(_digest(child)).withColumnRenamed("range", "at"),
            "range-hashes").table)
        if span >= archive_bytes:
            return FixityTree(levels)


def _digest(child: Column) -> Column:
    return F.sha2(F.to_json(F.array_sort(F.collect_list(child))), 256).alias("hash")


def audit(one: FixityTree, other: FixityTree) -> DataFrame:
    """``archive``, ``offset`` and ``damage`` of every record in which two replicas with equally many levels
    differ: ``changed``, ``missing`` in the other, or ``extra`` there."""
    suspect: DataFrame | None = None
    for level in range(len(one.levels) - 1, -1, -1):
        sides = [one.levels[level], other.levels[level]]
        if suspect is not None:
            below = range_bytes(level) if level else 1
            up = F.floor(F.col("at") * below / range_bytes(level + 1)).cast("long")
            sides = [s.withColumn("above", up).join(suspect, ["archive", "above"], "left_semi") for s in sides]
        a, b = (s.select("archive", "at", F.col("hash").alias(name)) for s, name in zip(sides, ("a", "b"), strict=True))
        differ = a.join(b, ["archive", "at"], "full").where(~F.col("a").eqNullSafe(F.col("b")))
        if level:
            suspect = store(differ.select("archive", F.col("at").alias("above")), "suspect-ranges").table
    damage = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").otherwise("changed")
    return differ.select("archive", F.col("at").alias("offset"), damage.alias("damage"))
