"""Jobs that serve silver to SQL users, charts, alerts and stored results, and that
reconcile it with the catalogue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.jobs.common import catalog, silver, table
from lakerefine.jobs.ingestion import crawl_documents_to_silver
from lakerefine.operators.alerts import evaluate_alerts
from lakerefine.plans.serve import (
    chart_dataset,
    create_table_as,
    daily_reach,
    materialize_summary,
    query_lake,
    reach_of_periods,
    rollup_summary,
)
from lakerefine.session import materialize, work_dir
from lakerefine.sources.lake import GOLD, SILVER, lake_table, read_table, table_path

PRODUCT_PERIOD_SQL = """
SELECT reference_date, list_id, price, is_available, review_stars
FROM silver_snapshots
WHERE product_id = :product_id
  AND reference_date >= CAST(:start AS TIMESTAMP_NTZ)
  AND reference_date < CAST(:end AS TIMESTAMP_NTZ)
"""


def parameterised_lake_query(spark: SparkSession, data_dir: str, product_id: int = 1000000,
                             start: str = "2021-12-01 00:00:00", end: str = "2022-01-01 00:00:00") -> DataFrame:
    """One product's snapshots in a period, through SQL with bound parameters."""
    return query_lake(spark, {"silver_snapshots": silver(spark, data_dir)}, PRODUCT_PERIOD_SQL,
                      {"product_id": product_id, "start": start, "end": end})


def daily_price_ranges(s: DataFrame) -> DataFrame:
    """Snapshots, price range and in-stock count per product and capture day."""
    return (
        s.where(F.col("product_id").isNotNull() & F.col("reference_date").isNotNull())
        .groupBy("product_id", F.to_date("reference_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_snapshots"), F.min("price").alias("min_price"),
             F.max("price").alias("max_price"), F.count_if("is_available").alias("n_available"))
    )


def store_query_result_table(spark: SparkSession, data_dir: str,
                             name: str = "daily_price_ranges") -> DataFrame:
    """Daily price ranges per product, stored whole as a named table and read back."""
    path = f"{work_dir(spark, 'results')}/03_gold/{name}"
    return create_table_as(spark, name, daily_price_ranges(silver(spark, data_dir)), path)


def materialize_price_summary(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """Sums, counts, minima and maxima by day, list and product, stored by day; in ``lake``, where
    price_summary_rollup finds them, if it is given."""
    path = table_path(lake or work_dir(spark, "summary"), GOLD, "price_summary")
    s = silver(spark, data_dir).withColumn("day", F.to_date("reference_date"))
    materialize_summary(s, ["day", "list_id", "product_id"], path, partition_by=["day"])
    return read_table(spark, path).select(
        "day", "list_id", "product_id", "n_snapshots", "n_priced", "price_sum", "price_min",
        "price_max", "n_available", "n_rated", "stars_sum")


def period_reach_from_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots, distinct products and median price per month, quarter and year, from one stored sketch per day."""
    path = table_path(work_dir(spark, "reach"), GOLD, "daily_reach")
    daily_reach(silver(spark, data_dir)).write.parquet(path)
    return reach_of_periods(read_table(spark, path))


def silver_organised_for_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both silver tables stored by product under names, and their daily prices compared without moving rows."""
    out = work_dir(spark, "by-product")
    sides = {"wishlist": silver(spark, data_dir), "documents": crawl_documents_to_silver(spark, data_dir)}
    daily = []
    for side, s in sides.items():
        name = f"silver_{side}_by_product"
        stored = create_table_as(spark, name, s, table_path(out, SILVER, name), bucket_by="product_id")
        daily.append(
            stored.where("product_id is not null and reference_date is not null and price > 0")
            .groupBy("product_id", F.to_date("reference_date").alias("day"))
            .agg(F.count(F.lit(1)).alias(f"n_{side}"), F.min("price").alias(f"{side}_price")))
    n_rows = (F.coalesce(f"n_{side}", F.lit(0)).alias(f"n_{side}") for side in sides)
    return daily[0].join(daily[1], ["product_id", "day"], "full").select(
        "product_id", "day", *n_rows, "wishlist_price", "documents_price",
        (F.col("documents_price") / F.col("wishlist_price") - 1).alias("gap"))


def price_chart_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots, mean and least price and availability per capture day and store."""
    per_product = chart_dataset(
        silver(spark, data_dir), "reference_date", "day", ["product_id"],
        {"n": F.count(F.lit(1)), "price_sum": F.sum("price"), "n_priced": F.count("price"),
         "min_price": F.min("price"), "n_available": F.count_if("is_available")},
        where=F.col("reference_date").isNotNull(),
    )
    cat = catalog(spark, data_dir).select("product_id", "store_id")
    return (
        per_product.join(cat, "product_id", "left")
        .groupBy(F.to_date("bucket").alias("day"), "store_id")
        .agg(F.sum("n").alias("n_snapshots"), F.sum("price_sum").alias("price_sum"),
             F.sum("n_priced").alias("n_priced"), F.min("min_price").alias("min_price"),
             F.sum("n_available").alias("n_available"))
        .select("day", "store_id", "n_snapshots",
                (F.col("price_sum") / F.nullif("n_priced", F.lit(0))).alias("avg_price"),
                "min_price", "n_available",
                (F.col("n_available") / F.col("n_snapshots")).alias("share_available"))
    )


def chart_week_over_week_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's mean price per store against the same store seven days earlier."""
    chart = materialize(price_chart_dataset(spark, data_dir).select("day", "store_id", "avg_price"))
    prev = chart.select(F.date_add("day", 7).alias("day"), F.col("store_id").alias("prev_store"),
                        F.col("avg_price").alias("prev_week_avg_price"))
    cond = (chart.day == prev.day) & chart.store_id.eqNullSafe(prev.prev_store)
    return chart.join(prev, cond, "left").select(
        chart.day, chart.store_id, chart.avg_price, "prev_week_avg_price",
        (chart.avg_price / F.nullif("prev_week_avg_price", F.lit(0.0)) - F.lit(1.0)).alias("change_ratio"),
    )


def evaluate_alert_rules(spark: SparkSession, data_dir: str,
                         as_of: dt.datetime = dt.datetime(2022, 6, 1)) -> DataFrame:
    """Evaluate the active alert rules as of ``as_of``."""
    return evaluate_alerts(silver(spark, data_dir), catalog(spark, data_dir), table(spark, data_dir, "alert_rules"),
                           table(spark, data_dir, "stores"), as_of)


def available_rated_price_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-stock, well-rated board games in a price band with no delivery charge."""
    s = silver(spark, data_dir)
    cond = (
        F.col("is_available")
        & F.col("review_stars").between(4.0, 5.0)
        & F.col("price").between(100.0, 300.0)
        & ~F.col("has_delivery_tax")
        & (F.lower("title").contains("tabuleiro") | F.col("list_id").isin(1, 2))
    )
    return s.where(cond).select("product_id", "list_id", "title", "price", "review_stars", "reference_date")


def snapshot_catalog_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot with its catalogue brand, category, store and list price, and the
    discount from list price."""
    cat = catalog(spark, data_dir).select("product_id", "brand", "category", "store_id", "list_price")
    lp = F.col("list_price").cast("double")
    return silver(spark, data_dir).join(cat, "product_id", "left").select(
        "product_id", "reference_date", "price", "brand", "category", "store_id", "list_price",
        (F.lit(1.0) - F.col("price") / F.nullif(lp, F.lit(0.0))).alias("discount"),
    )


def _seen_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        silver(spark, data_dir).where(F.col("product_id").isNotNull())
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("n_snapshots"))
    )


def catalog_products_never_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue products that appear in no crawled snapshot."""
    seen = _seen_products(spark, data_dir).select("product_id")
    return catalog(spark, data_dir).join(seen, "product_id", "left_anti").select(
        "product_id", "sku", "title", "store_id")


def catalog_snapshot_coverage_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full reconciliation of catalogue keys with crawled product ids."""
    cat = catalog(spark, data_dir).select("product_id", "is_active", F.lit(True).alias("in_catalog"))
    return cat.join(_seen_products(spark, data_dir), "product_id", "full").select(
        "product_id",
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
        F.coalesce("n_snapshots", F.lit(0)).cast("bigint").alias("n_snapshots"),
        "is_active",
    )


def products_with_unavailable_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue products seen out of stock, with their share of all out-of-stock rows."""
    out = silver(spark, data_dir).where(~F.col("is_available"))
    per_product = materialize(out.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_unavailable")))
    total = per_product.select(F.sum("n_unavailable")).scalar()
    return catalog(spark, data_dir).join(per_product.where(F.col("product_id").isNotNull()), "product_id", "inner").select(
        "product_id", "sku", "n_unavailable",
        (F.col("n_unavailable") / total).alias("share_of_unavailable"),
    )


def price_summary_rollup(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """Per-day report from the price summary stored in ``lake``, or, without one, from a summary made for it.

    The summary's sums, counts, minima and maxima re-aggregate exactly, and the means are derived from them.
    """
    summary = lake_table(spark, lake, GOLD, "price_summary") if lake else materialize_price_summary(spark, data_dir)
    daily = rollup_summary(summary, ["day"])
    return daily.select(
        "day", "n_snapshots", "n_priced", "price_sum", "price_min", "price_max", "n_available", "n_rated",
        "stars_sum",
        (F.col("price_sum") / F.nullif("n_priced", F.lit(0))).alias("avg_price"),
        (F.col("stars_sum") / F.nullif("n_rated", F.lit(0))).alias("avg_stars"),
    )
