"""Exact copies, near copies and repeated passages against brute force over small odd tables."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lakerefine.llm import repeats
from lakerefine.llm.components import connected_components
from lakerefine.llm.exact import exact_duplicates
from lakerefine.llm.simhash import near_duplicates

RNG = np.random.default_rng(5)


def sentence(n, words="the a of in on Jogo caixa é 漢字 carta nova regra".split()):
    return " ".join(RNG.choice(words, n))


BASE = [sentence(60) for _ in range(6)]
TEXTS = [None, "", "  \n", "a b", "A  b", "ab", "x" * 30_000, *BASE, *BASE,
         *(b + " end" for b in BASE), *(b.replace(" ", "\n") for b in BASE), *([BASE[0]] * 40)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, body string").repartition(5)


@pytest.mark.parametrize("small_parts", [True, False])
def test_exact_duplicates(spark, docs, small_parts):
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    expected = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest())
                for k, g in groups.items() for _, i in g}
    # Without merging of small partitions, splitters fall inside the larger groups.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(not small_parts).lower())
    try:
        got = exact_duplicates(docs).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == expected


def test_repeated_rows_and_null_ids_keep_one(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, None), (2, "")]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 5
    assert sorted((r.keep_id, r.group_size) for r in got if r.kept) == [(1, 3), (2, 2)]


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("shard_rows", [1024, 3])
def test_near_duplicates(docs, monkeypatch, shard_rows):
    monkeypatch.setattr("lakerefine.llm.simhash.SHARD_ROWS", shard_rows)
    prints = [fingerprint(t or "") for t in TEXTS]
    component = list(range(len(TEXTS)))
    for _ in TEXTS:
        component = [min(component[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    got = near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, component, strict=True))}


def test_fingerprints_without_an_id_link_others(spark, monkeypatch):
    monkeypatch.setattr("lakerefine.llm.simhash.fingerprints", lambda docs, keys, *_: docs.select(*keys, "print"))
    rows = [(5, 0b1111), (None, 0), (3, 0b11110000), (None, -1), (None, -2)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, print long")).collect()
    assert sorted((r.fingerprint[-2:], r.component_id) for r in got) == [
        ("00", 3), ("0f", 3), ("f0", 3), ("fe", None), ("ff", None)]


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.union(spark.createDataFrame([(900, 800), (900, 900), (None, 3)], "a long, b long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 201)} | {900: 800}


@pytest.mark.parametrize(("length", "at_once"), [(60, 2000), (40, 3), (100, 0)])
def test_repeated_passages(docs, monkeypatch, length, at_once):
    monkeypatch.setattr(repeats, "NAMES_AT_ONCE", at_once)
    texts = [(t or "").encode() for t in TEXTS]
    counts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    expected = {}
    for n, t in enumerate(texts):
        covered = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if counts[t[i:i + length]] > 1:
                covered[i:i + length] = b"\1" * length
        kept = bytes(b for b, c in zip(t, covered, strict=True) if not c)
        expected[n] = len(t), sum(covered), len(re.findall(b"\1+", covered)), kept
    got = repeats.remove_repeats(docs, length=length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == expected


def test_equal_strings_on_both_sides_of_a_splitter(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for values in ([7] * 40, [1, 2, 2, 3, 3, 3, 4], range(9), [5], [5, 5], RNG.integers(0, 30, 60).tolist()):
            table = spark.createDataFrame(
                [(i, 0, i, i, v) for i, v in enumerate(values)], "row long, name long, first long, start long, string long")
            got = {r.row for r in repeats._sorted_repeats(table, 1).collect()}
            assert got == {i for i, v in enumerate(values) if list(values).count(v) > 1}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_empty_tables(docs):
    none = docs.limit(0)
    assert exact_duplicates(none).count() == near_duplicates(none).count() == repeats.remove_repeats(none).count() == 0
