"""Cleaning rules: golden rows, silver layout and properties."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakerefine.operators.clean import (
    bronze_to_silver,
    long_date,
    quarantine_flags,
    rating,
    reference_time,
    restock_date,
)

BRONZE_DDL = (
    "_id string, _airbyte_ab_id string, _airbyte_emitted_at timestamp, list_id bigint, product_id bigint, "
    "title string, url string, price double, createdAt string, added_date string, availability string, "
    "review_stars string, review_count string, seller_name string, sellers_price double, delivery_price double"
)
SILVER_LAYOUT = [
    ("list_id", "bigint"), ("product_id", "bigint"), ("title", "string"), ("url", "string"),
    ("price", "double"), ("added_date", "date"), ("review_stars", "double"), ("review_count", "string"),
    ("seller_name", "string"), ("sellers_price", "double"), ("delivery_tax_price", "double"),
    ("reference_date", "timestamp_ntz"), ("is_available", "boolean"), ("availability_date", "date"),
    ("has_sellers", "boolean"), ("has_delivery_tax", "boolean"),
]


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn("x")).collect()]


def test_capture_time_golden(spark):
    values = ["2021-10-05 09:15:30.123000", "2021-10-05 12:30:00.000000", "2021-10-05 18:45:10.000000",
              "2021-10-05 00:05:00.000000", "2021-10-05T09:15:30.123Z", "2021-10-05", None,
              " 2021-10-05 09:15:30", "2021-10-05 09:15:30-03:00", "2021-02-30 10:00:00"]
    got = one_col(spark, values, reference_time)
    assert got == [dt.datetime(2021, 10, 5, 9, 15, 30), dt.datetime(2021, 10, 5, 12, 30),
                   dt.datetime(2021, 10, 5, 18, 45, 10), dt.datetime(2021, 10, 5, 0, 5),
                   None, None, None, None, dt.datetime(2021, 10, 5, 9, 15, 30), None]


def test_capture_time_twelve_hour_reading(spark):
    values = ["2021-10-05 09:15:30", "2021-10-05 12:30:00", "2021-10-05 18:45:10", "2021-10-05 00:05:00"]
    got = one_col(spark, values, lambda c: reference_time(c, hour_clock=12))
    assert got == [dt.datetime(2021, 10, 5, 9, 15, 30), dt.datetime(2021, 10, 5, 0, 30), None, None]


def test_added_date_golden(spark):
    values = ["Item adicionado em 15 de março de 2021", "29 de fevereiro de 2020", "15 de 03 de 2021",
              "Item adicionado em 5 de maio de 2021", "15 de março de 2021 (editado)",
              "Item adicionado em 15 de Março de 2021", "Item adicionado em 31 de fevereiro de 2021",
              None, "sem data", ""]
    got = one_col(spark, values, long_date)
    assert got == [dt.date(2021, 3, 15), dt.date(2020, 2, 29), dt.date(2021, 3, 15)] + [None] * 7


def test_restock_date_golden(spark):
    values = ["Disponível em 20/Novembro/2021.", "Disponível em 20/MARÇO/2022.", "Disponível em 20/11/2021.",
              "Disponível em 20/Nov/2021.", "Disponível em 20/Novembro/2021", "Indisponível.", "",
              "Disponível em 5/Novembro/2021.", None]
    got = one_col(spark, values, restock_date)
    assert got == [dt.date(2021, 11, 20), dt.date(2022, 3, 20), dt.date(2021, 11, 20)] + [None] * 6


def test_rating_golden(spark):
    values = ["4.5 de 5 estrelas", "4.75 de 5", "10 de 10", "4,5 de 5 estrelas", "5", "5 de 5", "", None,
              "Sem avaliações"]
    assert one_col(spark, values, rating) == [4.5, 4.7, 10.0, -1.0, -1.0, -1.0, -1.0, -1.0, -1.0]


def bronze_rows():
    # Made-up snapshots for the test.
    t = dt.datetime(2021, 10, 6, 12, 0, tzinfo=dt.timezone.utc)
    return [
        ("a1", "u1", t, 1, 10, "Jogo", "http://x", 99.9, "2021-10-05 09:15:30.1", "15 de março de 2021",
         None, "4.5 de 5", "3 avaliações", "Loja", 79.9, 12.5),
        ("a2", "u2", t, 1, 10, "Jogo", "http://x", None, None, None, "Disponível em 20/11/2021.", None,
         None, None, None, 0.0),
        ("a2", "u2", t, 1, 10, "Jogo", "http://x", None, None, None, "", "5", None, None, None, None),
    ]


def test_silver_layout_and_flags(spark):
    bronze = spark.createDataFrame(bronze_rows(), BRONZE_DDL).withColumn("extra_col", F.lit("kept"))
    silver = bronze_to_silver(bronze)
    layout = [(f.name, f.dataType.simpleString()) for f in silver.schema.fields]
    assert layout[:11] + layout[12:] == SILVER_LAYOUT[:11] + [("reference_date", "timestamp_ntz"),
                                                               ("is_available", "boolean"),
                                                               ("availability_date", "date"),
                                                               ("has_sellers", "boolean"),
                                                               ("has_delivery_tax", "boolean")]
    assert layout[11] == ("extra_col", "string")
    rows = silver.collect()
    assert len(rows) == 3
    assert [r.is_available for r in rows] == [True, False, False]
    assert [r.availability_date for r in rows] == [None, dt.date(2021, 11, 20), None]
    assert [r.has_sellers for r in rows] == [True, False, False]
    assert [r.has_delivery_tax for r in rows] == [True, True, False]
    assert [r.review_stars for r in rows] == [4.5, -1.0, -1.0]


def test_silver_on_real_bronze_has_the_documented_layout(spark, sf001):
    silver = bronze_to_silver(spark.read.parquet(f"{sf001}/wishlist_raw.parquet"))
    assert [(f.name, f.dataType.simpleString()) for f in silver.schema.fields] == SILVER_LAYOUT


def test_quarantine_flags(spark):
    rows = bronze_rows() + [
        # Made-up dirty snapshot: every raw field present but unreadable.
        ("a3", "u3", None, 2, 11, "Jogo", "http://y", 10.0, "2021-10-05T09:15:30Z", "5 de maio de 2021",
         "Disponível em 5/Nov/2021.", "4,5 de 5", None, None, None, None),
    ]
    flagged = quarantine_flags(spark.createDataFrame(rows, BRONZE_DDL)).collect()
    by_id = {r._airbyte_ab_id: r for r in flagged}
    assert sorted(by_id) == ["u2", "u3"]
    assert (by_id["u2"].bad_created_at, by_id["u2"].bad_added_date, by_id["u2"].bad_availability,
            by_id["u2"].bad_review_stars) == (False, False, False, True)
    assert (by_id["u3"].bad_created_at, by_id["u3"].bad_added_date, by_id["u3"].bad_availability,
            by_id["u3"].bad_review_stars) == (True, True, True, True)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=40)), min_size=1, max_size=60))
def test_cleaning_never_raises_and_keeps_rows(spark, texts):
    df = spark.createDataFrame([(t, t, t, t) for t in texts],
                               "createdAt string, added_date string, availability string, review_stars string")
    out = df.select(reference_time("createdAt"), long_date("added_date"), restock_date("availability"),
                    rating("review_stars")).collect()
    assert len(out) == len(texts)
    assert all(r[3] is not None for r in out)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2999, 12, 31)), min_size=1, max_size=40))
def test_rendered_dates_parse_back(spark, dates):
    names = ["janeiro", "fevereiro", "março", "abril", "maio", "junho", "julho", "agosto", "setembro",
             "outubro", "novembro", "dezembro"]
    rows = [(f"Item adicionado em {d.day:02d} de {names[d.month - 1]} de {d.year:04d}",
             f"Disponível em {d.day:02d}/{names[d.month - 1].upper()}/{d.year:04d}.") for d in dates]
    df = spark.createDataFrame(rows, "a string, b string")
    got = df.select(long_date("a"), restock_date("b")).collect()
    assert [(r[0], r[1]) for r in got] == [(d, d) for d in dates]


def test_null_profile_of_an_empty_table_lists_every_column(spark, scratch):
    from lakerefine.jobs.reports import silver_null_profile

    spark.createDataFrame([], BRONZE_DDL).write.parquet(f"{scratch}/data/wishlist_raw.parquet")
    rows = silver_null_profile(spark, f"{scratch}/data").collect()
    assert len(rows) == 16 and all(r.n_rows == 0 and r.n_distinct == 0 for r in rows)
