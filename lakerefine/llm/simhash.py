"""Near duplicates by SimHash fingerprints, searched with BK-trees.

Fingerprints within ``max_bits`` differing bits are linked, and documents connected by links form
one component. To find the links, the 64 bits are cut into ``max_bits + 2`` blocks: two linked
fingerprints agree in at least two whole blocks, so each distinct fingerprint goes to one bucket per
pair of blocks and is compared inside its buckets only. A bucket is cut into shards of bounded size;
every shard becomes a BK-tree, whose children are keyed by their Hamming distance to the parent, and
the tree travels to the tasks that hold the bucket's other shards. A search follows only edges whose
key lies within the radius. Of the links found, each task returns a spanning forest, so dense groups
never expand into pairs.

Null texts count as empty and have fingerprint zero, which links like any other. Rows may repeat; a
row with a null key links like any other, and a component without a key is null. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.llm.components import connected_components
from lakerefine.llm.frames import Batches, map_texts, run_starts, runs
from lakerefine.session import materialize

BITS = 64
SEED = 42
SHARD_ROWS = 1024
VOTES_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle_words: int = 4) -> int:
    """The 64-bit fingerprint of a text: a bit is set if over half of its shingles' hashes have it.

    Words are what ASCII white space separates, with A-Z in lower case; a text of fewer words than a
    shingle is one shingle, and one without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    whole = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    stops = ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(whole[a:b], SEED) for a, b in zip(starts, stops, strict=True)], dtype=">u8")
    votes = np.zeros(BITS, np.int64)
    for i in range(0, n, VOTES_AT_ONCE):
        part = hashes[i:i + VOTES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, keys: Sequence[str], text: str, shingle_words: int = 4) -> DataFrame:
    """``keys`` and ``print`` (the fingerprint as a signed long) of every row."""

    def made(texts: list[str]) -> list[np.ndarray]:
        prints = [simhash(t.encode(), shingle_words) for t in texts]
        return [np.array(prints, np.uint64).view(np.int64)]

    return map_texts(docs, keys, text, "print long", made)


def near_duplicates(docs: DataFrame, keys: Sequence[str] = ("doc_id",), text: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per row of ``docs``: its ``keys``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest first key that links reach from the row (its own included)."""
    keys = list(keys)
    prints = materialize(fingerprints(docs, keys, text, shingle_words), "fingerprints")
    key = F.min(keys[0])
    # Fingerprints without a key are told apart by their bits and come after all keys.
    first = F.struct(key.isNull().alias("keyless"), key.alias("key"), F.when(key.isNull(), F.col("print")).alias("bits"))
    nodes = materialize(prints.groupBy("print").agg(first.alias("first")), "distinct-prints")
    linked = connected_components(near_links(nodes, max_bits))
    components = nodes.join(linked, nodes["first"] == linked["node"], "left").select(
        "print", F.coalesce("component", "first")["key"].alias("component_id"))
    return prints.join(components.hint("rebalance"), "print").select(
        *keys, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) between the ``first`` values of distinct ``print`` values that differ in at
    most ``max_bits`` bits: enough of them to connect all that are linked."""
    placed = nodes.select("first", "print", F.explode(F.array(*_buckets(max_bits))).alias("bucket")).select(
        "first", "print", "bucket.*")
    placed = materialize(placed, "buckets")
    large = materialize(
        placed.groupBy("blocks", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > SHARD_ROWS),
        "large-buckets")
    shards = F.ceil(F.coalesce("n", F.lit(1)) / SHARD_ROWS).cast("int")
    dealt = (
        placed.join(large, ["blocks", "value"], "left")
        .withColumn("shards", shards)
        .withColumn("own", F.pmod(F.xxhash64("print"), "shards").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
        .select("blocks", "value", F.least("own", "other").alias("tree"),
                F.greatest("own", "other").alias("block"), "own", "print", "first")
    )
    key = ["blocks", "value", "tree", "block"]
    kind = nodes.schema["first"].dataType.simpleString()

    def search(batches: Batches) -> Batches:
        for table in runs(batches, key):
            a, b = _search_groups(table, key, max_bits)
            first = table.column("first").combine_chunks()
            ends = [first.take(pa.array(rows, pa.int64())) for rows in (a, b)]
            yield pa.RecordBatch.from_arrays(ends, names=["a", "b"])

    return dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(search, f"a {kind}, b {kind}")


def _buckets(max_bits: int) -> list:
    """One bucket per pair of blocks: the pair's number and the fingerprint's bits there."""
    edges = [BITS * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(max_bits + 2)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    return [F.struct(F.lit(i).alias("blocks"), F.col("print").bitwiseAND(F.lit(m)).alias("value"))
            for i, m in enumerate(signed)]


def _search_groups(table: pa.Table, key: list[str], radius: int) -> tuple[list[int], list[int]]:
    """Row numbers of linked rows, from the groups of at least two rows in ``table``."""
    prints = table.column("print").to_numpy().view(np.uint64)
    own, tree_shard, block = (table.column(c).to_numpy() for c in ("own", "tree", "block"))
    starts = run_starts(table, key)
    stops = np.append(starts[1:], len(prints))
    a: list[int] = []
    b: list[int] = []
    for i, j in zip(starts[stops - starts > 1].tolist(), stops[stops - starts > 1].tolist(), strict=True):
        rows = np.arange(i, j)
        if j - i == 2:
            if int(prints[i] ^ prints[i + 1]).bit_count() <= radius:
                a.append(i)
                b.append(i + 1)
            continue
        same = tree_shard[i] == block[i]
        in_tree = rows if same else rows[own[i:j] == tree_shard[i]]
        asked = rows if same else rows[own[i:j] != tree_shard[i]]
        if len(in_tree) and len(asked):
            for x, y in _forest(BKTree(prints, in_tree), prints, asked, i, j, radius):
                a.append(x)
                b.append(y)
    return a, b


class BKTree:
    """A BK-tree over rows of ``prints``: children are keyed by Hamming distance to their parent."""

    def __init__(self, prints: np.ndarray, rows: np.ndarray) -> None:
        self.row = int(rows[0])
        self.children: dict[int, BKTree] = {}
        todo = [(self, rows[1:])]
        while todo:
            node, rest = todo.pop()
            if len(rest):
                away = np.bitwise_count(prints[rest] ^ prints[node.row])
                for d in np.unique(away).tolist():
                    below = rest[away == d]
                    child = BKTree(prints, below[:1])
                    node.children[d] = child
                    todo.append((child, below[1:]))

    def within(self, prints: np.ndarray, asked: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Tree rows with the rows of ``asked`` that lie within ``radius`` of them."""
        todo = [(self, asked)]
        while todo:
            node, rows = todo.pop()
            away = np.bitwise_count(prints[rows] ^ prints[node.row]).astype(np.int64)
            near = rows[away <= radius]
            if len(near):
                yield node.row, near
            for d, child in node.children.items():
                below = rows[np.abs(away - d) <= radius]
                if len(below):
                    todo.append((child, below))


def _forest(tree: BKTree, prints: np.ndarray, asked: np.ndarray, i: int, j: int,
            radius: int) -> Iterator[tuple[int, int]]:
    """Links that join all rows from ``i`` to ``j`` that the search connects, without cycles."""
    group = np.arange(i, j)
    for row, near in tree.within(prints, asked, radius):
        names, at = np.unique(group[near - i], return_index=True)
        mine = group[row - i]
        for name, k in zip(names.tolist(), at.tolist(), strict=True):
            if name != mine:
                yield row, int(near[k])
        if len(names) > 1 or names[0] != mine:
            group[np.isin(group, names)] = mine
