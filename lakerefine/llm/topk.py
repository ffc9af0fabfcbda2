"""Exact top-k search by inner product, a block of documents at a time.

Vectors are integer weights of terms. Documents are dealt into shards and queries into batches, and every
batch meets every shard in a task of bounded size. There, the documents of a shard form blocks that
keep each term's greatest and least weight. Summed over a query's terms, these bound what a document in
the block can score. A query visits blocks from the highest bound down, scores them through their own
rows, and stops when the bound falls below its k-th best score.

Vectors that are null or hold a null or a non-finite number take no part, nor do rows without an id.
Shorter vectors count as zero in the missing places. Rows with the same id are different documents. An
empty table gives an empty result. Weights so large that scores could reach 2 ** 50 or so raise an error.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakerefine.llm.frames import store

SHARD_ROWS = 2048
BATCH_ROWS = 2048
BLOCK_ROWS = 64
#: Up to here, sums of whole numbers are exact as doubles.
EXACT = 1 << 53


def quantized(embedding: str, scale: int = 64) -> Column:
    """A vector's components as whole numbers, rounded down; null unless all are finite."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("int")))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", weights: str = "weights") -> DataFrame:
    """For each row of ``vectors`` that ``is_query`` selects, its ``k`` best among all other rows:
    ``query_id``, ``rank`` from 1, ``key`` and ``score``; ties go to the smaller id."""
    rows = store(
        vectors.select(F.col(key).alias("id"), F.col(weights).alias("weights"), F.coalesce(is_query, F.lit(False)).alias("asks"))
        .where("id is not null and weights is not null").withColumn("place", F.monotonically_increasing_id()),
        "vectors").table
    n = rows.agg(F.count(F.lit(1)).alias("all"), F.count_if("asks").alias("asks")).first()
    shards, batches = -(-n["all"] // SHARD_ROWS) or 1, -(-n["asks"] // BATCH_ROWS) or 1

    def dealt(side: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return side.select(
            "id", "place", "weights", F.pmod(F.xxhash64("place"), F.lit(parts)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    asked = dealt(rows.where("asks"), "batch", batches, "shard", shards).groupBy("batch", "shard")
    offered = dealt(rows, "shard", shards, "batch", batches).groupBy("batch", "shard")
    kind = vectors.schema[key].dataType.simpleString()
    found = asked.cogroup(offered).applyInArrow(
        lambda a, b: _search(a, b, k), f"query_id {kind}, query long, id {kind}, place long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id", "place")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """The table's weights as rows of ``width`` doubles, in which sums of whole numbers are exact."""
    out = np.zeros((table.num_rows, width))
    lists = table.column("weights").combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(np.arange(len(sizes)), sizes), at] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _search(asked: pa.Table, offered: pa.Table, k: int) -> pa.Table:
    """The ``k`` best of ``offered`` for each row of ``asked``."""
    offered = offered.sort_by([("id", "ascending"), ("place", "ascending")])
    width = max((len(v) for t in (asked, offered) for v in t.column("weights")), default=0)
    queries, docs = _matrix(asked, width), _matrix(offered, width)
    own, places = asked.column("place").to_numpy(), offered.column("place").to_numpy()
    starts = np.arange(0, len(docs), BLOCK_ROWS)
    if not len(queries) or not len(docs):
        starts = starts[:0]
    # A score and a document's place in the shard go into one number.
    bits = len(docs).bit_length()
    if len(starts) and (np.abs(queries) @ np.abs(docs).max(axis=0)).max() >= min(EXACT, 1 << (62 - bits)):
        raise ValueError("the vectors' weights are too large for exact scores; use a smaller scale")
    none = np.iinfo(np.int64).min
    best = np.full((len(queries), k), none)
    if len(starts):
        most, least = np.maximum.reduceat(docs, starts), np.minimum.reduceat(docs, starts)
        bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
        visits = np.argsort(-bounds, axis=1)
        for turn in range(len(starts)):
            block = visits[:, turn]
            kth = best.min(axis=1)
            open_ = (kth == none) | (bounds[np.arange(len(queries)), block] >= kth >> bits)
            if not open_.any():
                break
            for b in np.unique(block[open_]):
                rows = np.flatnonzero(open_ & (block == b))
                at = np.arange(starts[b], min(starts[b] + BLOCK_ROWS, len(docs)))
                scores = (queries[rows] @ docs[at].T).astype(np.int64)
                keys = (scores << bits) + (len(docs) - 1 - at)
                keys[own[rows][:, None] == places[at]] = none
                both = np.concatenate([best[rows], keys], axis=1)
                best[rows] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
    query, slot = np.nonzero(best != none)
    found = best[query, slot]
    at = len(docs) - 1 - (found & ((1 << bits) - 1))
    return pa.table({
        "query_id": asked.column("id").take(pa.array(query)), "query": pa.array(own[query], pa.int64()),
        "id": offered.column("id").take(pa.array(at, pa.int64())), "place": pa.array(places[at], pa.int64()),
        "score": pa.array(found >> bits, pa.int64())})
