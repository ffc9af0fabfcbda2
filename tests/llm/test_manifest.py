"""The manifest of small tables against plain Python, with and without changed rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from lakerefine.llm import manifest


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return digest("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)


def climb(nodes, size=16):
    """The root of a list of hashes and the siblings, before and after, of each, level by level."""
    own, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, at in enumerate(own):
            run = at // size * size
            proofs[i].append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + size])))
            own[i] = at // size
        nodes = [digest(nodes[i:i + size]) for i in range(0, len(nodes), size)]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [{"é": 1}, {None: 300, "a": 17, "b": 16, "": 1, "B": 33, "é": 2}, {f"s{i:02}": 1 + i % 3 for i in range(40)}])
def test_manifest_equals_plain_python(spark, sizes):
    rng = random.Random(1)
    rows = [(None if i == 3 else i // 2 if source == "B" else i, source, rng.choice([None, "", "Ünï text", "x" * 5000]), "clash")
            for source, n in sizes.items() for i in range(n)]
    rng.shuffle(rows)
    groups = {}
    for i, s, t, _ in rows:
        groups.setdefault(s, []).append(((i is not None, i), leaf(i, s, t), i))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([own for _, own, _ in sorted(groups[s])]) for s in order}
    root, above = climb([trees[s][0] for s in order])
    expected = [(i, own, trees[s][0], root, tuple(proof + up)) for s, up in zip(order, above, strict=True)
                for (_, own, i), proof in zip(sorted(groups[s]), trees[s][1], strict=True)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, hash string").repartition(5)
    got = manifest.manifest(docs, ["doc_id", "source", "text"])
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in got.collect()), key=repr) == sorted(expected, key=repr)
    folded = got.select(manifest.fold(F.col("leaf"), F.col("proof")).alias("same"), manifest.fold(F.sha2("leaf", 256), F.col("proof")).alias("other"))
    assert {r.same for r in folded.collect()} == {root} and root not in {r.other for r in folded.collect()}


def test_an_empty_table_has_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert manifest.manifest(docs, ["doc_id"]).count() == 0
