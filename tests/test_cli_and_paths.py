"""Command line listing and lake table addressing."""

import os

import pytest
from lakerefine.sources.lake import BRONZE, SILVER, s3_settings, table_path


def test_table_paths_for_local_and_object_store_roots():
    assert table_path("/lake/", BRONZE, "awl_bg") == "/lake/01_bronze/awl_bg"
    assert table_path("s3a://lake-dev", SILVER, "/awl_bg/") == "s3a://lake-dev/02_silver/awl_bg"
    # Made-up endpoint and keys for the test.
    conf = s3_settings("http://store.example:9000", "key", "secret")
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "http://store.example:9000"
