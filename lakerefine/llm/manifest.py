"""A Merkle manifest of a dataset: one hash for all rows, and for each row the few hashes that prove it is in there.

Rows are hashed and ordered within their group. Every node of a group's tree is labelled with the interval of
row ranks that it covers, so that levels are plain tables: a node's parent is the one whose interval contains its own,
found in a join on the number of the interval at that level, and its siblings are what remains of the parent's
interval without its own. The groups' roots are the leaves of one more tree. Ranks come from a sort over all
tasks, so a group may hold any share of the rows.

Null fields have a mark of their own. Rows may repeat; equal ones have the same hash and different ranks. Rows
without a group form the first group, rows without a key come first in theirs. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakerefine.llm.frames import store

#: How many neighbouring nodes make one of the next level.
FANOUT = 16
NO_STEPS = "cast(array() as array<struct<before: string, after: string>>)"


def row_hash(*fields: Column | str) -> Column:
    """The hash of a row's fields; each goes in with its length, so that no two rows are written alike."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def manifest(docs: DataFrame, fields: Sequence[str], group: str = "source", order: str = "doc_id",
             keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Per row: the columns ``keep``, its ``leaf`` hash, the ``subroot`` of its group, the ``root`` of all rows and its
    ``proof``: from the row upwards, the hashes ``before`` and ``after`` its own node, joined, of every level."""
    # Groups in the order of their UTF-8 bytes, the null group first.
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = docs.select(name.alias("tree"), F.col(order).alias("key"), row_hash(*fields).alias("hash"), F.struct(*keep).alias("row"))
    levels = _climb(_ranked(leaves))
    groups = _roots(levels)
    above = _climb(_ranked(groups.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "hash", F.struct("tree").alias("row"))))
    whole = _roots(above).select("tree", F.expr(NO_STEPS).alias("proof"), F.struct(F.col("hash").alias("root")).alias("above"))
    tops = _descend(above, whole).select(
        "row.tree", "proof", F.struct(F.col("hash").alias("subroot"), "above.root").alias("above"))
    return _descend(levels, store(tops, "group-proofs").table).select(
        "row.*", F.col("hash").alias("leaf"), "above.subroot", "above.root", "proof")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a row's hash leads to by its proof; it is the manifest's root only if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def _ranked(leaves: DataFrame) -> DataFrame:
    """``leaves`` labelled with the interval of the one rank each covers in its tree, and the tree's size."""
    order = ["tree", "key", "hash"]
    hashed = store(leaves, "row-hashes").table
    placed = store(hashed.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("place", F.monotonically_increasing_id()).drop("key"), "sorted-rows").table
    part = F.shiftright("place", 33).alias("part")
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("tree", part).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "tree", "part", (F.col("first") - F.coalesce(F.sum("n").over(before), F.lit(0))).alias("base"),
        F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    rank = F.col("place") - F.col("base")
    return placed.withColumn("part", part).join(parts, ["tree", "part"]).select(
        "tree", "size", rank.alias("lo"), (rank + 1).alias("hi"), "hash", "row")


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """The levels above ``leaves``: nodes with their intervals, hashes and children. A tree ends at the first node
    that covers it all; that of a single leaf has the leaf's own hash."""
    levels, nodes, span = [], leaves, FANOUT
    while True:
        child = F.struct(*(c for c in nodes.columns if c not in ("tree", "size")))
        runs = nodes.groupBy("tree", "size", F.floor(F.col("lo") / span).alias("run")).agg(
            F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.array_sort(F.collect_list(child)).alias("children"))
        joined = F.sha2(F.array_join("children.hash", ""), 256)
        runs = runs.withColumn("hash", F.when(F.col("size") == 1, F.col("children")[0]["hash"]).otherwise(joined))
        levels.append(store(runs, "tree-level").table)
        nodes = levels[-1].where(F.col("size") > span).select("tree", "size", "lo", "hi", "hash")
        if nodes.isEmpty():
            return levels
        span *= FANOUT


def _covers_all() -> Column:
    return F.col("hi") - F.col("lo") == F.col("size")


def _roots(levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``hash`` of the nodes that cover their whole tree."""
    roots = [level.where(_covers_all()).select("tree", "hash") for level in levels]
    for other in roots[1:]:
        roots[0] = roots[0].unionByName(other)
    return roots[0]


def _step(children: Column, lo: Column, hi: Column) -> Column:
    """The siblings of the child that covers ``lo`` to ``hi``: the rest of the parent's interval on either side."""
    before, after = F.filter(children, lambda c: c["hi"] <= lo), F.filter(children, lambda c: c["lo"] >= hi)
    return F.array(F.struct(F.array_join(before["hash"], "").alias("before"), F.array_join(after["hash"], "").alias("after")))


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``row``, ``hash``, ``proof`` and ``above`` of every leaf, given the last two of every tree's root."""
    parents, span = None, FANOUT ** len(levels)
    for level in reversed(levels):
        known = level.where(_covers_all()).join(tops, "tree")
        if parents is not None:
            inside = (F.col("n.tree") == F.col("p.tree")) & (F.floor(F.col("n.lo") / span) == F.col("p.run")) & (
                F.col("n.lo") >= F.col("p.lo")) & (F.col("n.hi") <= F.col("p.hi"))
            own = _step(F.col("p.children"), F.col("n.lo"), F.col("n.hi"))
            known = known.unionByName(
                level.where(~_covers_all()).alias("n").join(parents.alias("p"), inside)
                .select("n.*", F.concat(own, "p.proof").alias("proof"), "p.above"))
            span //= FANOUT
        parents = known
    leaf = parents.withColumn("leaf", F.explode("children"))
    own = F.when(F.col("size") == 1, F.expr(NO_STEPS)).otherwise(_step(F.col("children"), F.col("leaf.lo"), F.col("leaf.hi")))
    return leaf.select("leaf.row", "leaf.hash", F.concat(own, "proof").alias("proof"), "above")
