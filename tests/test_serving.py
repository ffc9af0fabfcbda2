"""Serving helpers: bound SQL parameters, chart datasets, summaries, stored results."""

import datetime as dt

from lakerefine.functions.time import parse_date, parse_timestamp
from lakerefine.jobs.serving import evaluate_alert_rules
from lakerefine.operators.clean import derive_columns


def snapshots(spark):
    # Made-up snapshots for the test.
    rows = [(1, "O'Brien \"x\"", dt.datetime(2022, 1, 1, 10), 10.0, True, 4.0),
            (1, "plain", dt.datetime(2022, 1, 1, 11), 12.0, False, -1.0),
            (2, "plain", dt.datetime(2022, 1, 2, 9), None, True, 5.0)]
    return spark.createDataFrame(rows, "product_id long, title string, reference_date timestamp_ntz, "
                                       "price double, is_available boolean, review_stars double")


def test_format_parsers_and_derived_columns(spark):
    df = spark.createDataFrame([("2021-06-01 10:20:30", "01/06/2021"), ("junk", "31/02/2021")], "a string, b string")
    out = derive_columns(df, {"t": parse_timestamp("a"), "d": parse_date("b", "dd/MM/yyyy")}).collect()
    assert [(r.t, r.d) for r in out] == [(dt.datetime(2021, 6, 1, 10, 20, 30), dt.date(2021, 6, 1)), (None, None)]


def test_ungrouped_alerts_report_an_empty_window(spark, sf001):
    rows = evaluate_alert_rules(spark, sf001, as_of=dt.datetime(2030, 1, 1)).collect()
    rules = spark.read.parquet(f"{sf001}/alert_rules.parquet").where("is_active and size(group_by) = 0").collect()
    assert {r.rule_id for r in rules} == {r.rule_id for r in rows if r.group_key == ""} != set()
