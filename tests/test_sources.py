"""Document landing, uploaded files, exports and extraction."""

import os
import datetime as dt
import decimal

import pytest
from lakerefine.functions.text import parse_double
from lakerefine.sources.bronze import SchemaChangeError, land_bronze, read_bronze
from lakerefine.sources.lake import write_snapshot

# Made-up staged documents: nested objects, missing keys, wrong types, escapes, junk lines.
DOCS = [
    (1, "c", '{"_id": {"$oid": "a1"}, "product_id": 10, "title": "Jogo", "price": 99.5, '
             '"createdAt": {"$date": "2021-06-01T01:48:04.163Z"}, "seller": {"price": 90}, "delivery": {"price": 0.0}}'),
    (2, "c", '{"_id":{"$oid":"a2"},"product_id":"11","title":"Vulc\\u00f5es","price":"R$ 1.299,90"}'),
    (3, "c", '{"_id": {"$oid": "a3"}, "product_id": "x12", "title": 5, "price": null, "createdAt": {}}'),
    (4, "c", '{"_id": {"$oid": "a4"}, "product_id": 12.5, "Title": "case"'),
    (5, "c", ""),
    (6, "d", "[1, 2]"),
]


# Made-up upload contents: quoted commas, doubled quotes, line breaks, CRLF, empties, junk.
CSV_TEXT = ('product_id,target_price,note\r\n1,10.5,"a, b"\r\n2,,"say ""hi"""\r\n3,7,"two\nlines"\r\n'
            '4,8,""\r\n5,9,\r\nx,abc,plain\r\n6,1,"unterminated')
JSON_TEXT = '{"product_id": 1, "target_price": 2.5, "note": "ok\\nok"}\n\n{"product_id": 2}\n{"product_id": 3, "tar'


def test_bronze_drift(spark, scratch):
    b1 = spark.createDataFrame([(1, "a")], "id long, x string")
    b2 = spark.createDataFrame([(2, "b", 3.0)], "id long, x string, y double")
    b3 = spark.createDataFrame([("3", "c")], "id string, x string")
    land_bronze(b1, f"{scratch}/b")
    land_bronze(b2, f"{scratch}/b")
    with pytest.raises(SchemaChangeError):
        land_bronze(b3, f"{scratch}/b")
    rows = sorted(read_bronze(spark, f"{scratch}/b").select("id", "x", "y").collect())
    assert [tuple(r) for r in rows] == [(1, "a", None), (2, "b", 3.0)]


def test_snapshot_refuses_to_overwrite_its_input(spark, scratch):
    spark.range(10).write.parquet(f"{scratch}/t")
    df = spark.read.parquet(f"{scratch}/t")
    with pytest.raises(ValueError):
        write_snapshot(df.where("id > 3"), f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == 10


def _csv_field(v):
    """CSV text for one value: NULL as an empty unquoted field, '' as "", quoting when
    needed."""
    if v is None:
        return ""
    if v == "" or any(ch in v for ch in ',"\r\n') or v != v.strip():
        return '"' + v.replace('"', '""') + '"'
    return v


@pytest.mark.parametrize("name", ["plain", "a b", "50%", "x#y", "[z]"])
def test_snapshot_never_overwrites_its_own_input(spark, scratch, name):
    path = f"{scratch}/{name}"
    spark.range(5).write.parquet(path)
    source = spark.read.option("pathGlobFilter", "*.parquet").parquet(path.replace("[", "\\[").replace("]", "\\]"))
    with pytest.raises(ValueError):
        write_snapshot(source.where("id > 1"), path)
    assert source.count() == 5


def test_numbers_are_read_strictly(spark):
    texts = {"4.5": 4.5, " 7 ": 7.0, ".5": 0.5, "1e2": 100.0, "Inf": None, "nan": None, "5f ": None, "10d": None, "": None, "4,5": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.v for r in df.select("t", parse_double("t").alias("v")).collect()} == texts
