"""Report jobs over silver, optionally joined to the catalogue.

Scale notes: one product may hold a third of all snapshots, so every job aggregates
before it joins (the hot product collapses to one row per group during the map-side
partial aggregation) and joins the catalogue on the small aggregate. Only fixed-size
tables (price bands, hours, months) are broadcast explicitly; catalogue joins are left to
adaptive execution, which broadcasts by measured size or splits skewed partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakerefine.functions.text import squeeze_spaces
from lakerefine.jobs.common import catalog, silver, table

def rated():
    """True for a known rating (not the -1.0 marker)."""
    return F.col("review_stars") != F.lit(-1.0)


def wishlist_monthly_added_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month items were added (NULL for unknown): snapshots available, rated,
    offered by other sellers and charged for delivery."""
    s = silver(spark, data_dir)
    return s.groupBy(F.trunc("added_date", "month").alias("added_month")).agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.count_distinct("product_id").alias("n_products"),
        F.count_if("is_available").alias("n_available"),
        F.count("availability_date").alias("n_restock_dated"),
        F.count_if(rated()).alias("n_rated"),
        F.coalesce(F.sum(F.when(rated(), F.col("review_stars"))), F.lit(0.0)).alias("stars_total"),
        F.count_if("has_sellers").alias("n_with_sellers"),
        F.count_if("has_delivery_tax").alias("n_with_delivery_tax"),
        F.max("reference_date").alias("last_seen"),
    )


def hourly_capture_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots and distinct products per hour of capture, all 24 hours listed."""
    s = silver(spark, data_dir).where(F.col("reference_date").isNotNull())
    counts = s.groupBy(F.hour("reference_date").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.count_distinct("product_id").alias("n_products"),
    )
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(F.broadcast(counts), "hour", "left").select(
        "hour",
        F.coalesce("n_snapshots", F.lit(0)).cast("bigint").alias("n_snapshots"),
        F.coalesce("n_products", F.lit(0)).cast("bigint").alias("n_products"),
    )


def approx_distinct_products_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact snapshots and HyperLogLog++ estimate of distinct products per capture day."""
    s = silver(spark, data_dir).where(F.col("reference_date").isNotNull())
    return s.groupBy(F.to_date("reference_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.approx_count_distinct("product_id", rsd).alias("approx_products"),
    )


def approx_price_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price quartiles per catalogue category (NULL for unknown products).

    Snapshots are counted per product and price before they meet the catalogue, and then per category and
    price, so a window holds a category's distinct prices and not its snapshots. Each quartile is the lowest
    price that at least that share of the snapshots does not exceed.
    """
    points = silver(spark, data_dir).where(F.col("price").isNotNull()).groupBy("product_id", "price").agg(
        F.count(F.lit(1)).alias("n"))
    cat = catalog(spark, data_dir).select("product_id", "category")
    prices = points.join(cat, "product_id", "left").groupBy("category", "price").agg(F.sum("n").alias("n"))
    category = Window.partitionBy("category")
    ranked = prices.select(
        "category", "price", F.sum("n").over(category).alias("n_priced"),
        F.sum("n").over(category.orderBy("price")).alias("up_to"))
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    return ranked.groupBy("category").agg(
        F.first("n_priced").alias("n_priced"),
        *(F.min(F.when(F.col("up_to") >= F.col("n_priced") * q, F.col("price"))).alias(name) for name, q in quartiles.items()))


def approx_top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most crawled products with their counts, for a heavy-hitters panel.

    Counting per product is a partially aggregated group-by, so it is exact at the cost
    of a sketch; only the ``k`` winners are ranked.
    """
    counts = (
        silver(spark, data_dir).where(F.col("product_id").isNotNull())
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("est_snapshots"))
    )
    order = [F.col("est_snapshots").desc(), F.col("product_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id", "est_snapshots",
    )


def product_price_stats(spark: SparkSession, data_dir: str, min_snapshots: int = 5) -> DataFrame:
    """Price statistics for every product crawled at least ``min_snapshots`` times.

    Repeated crawls of a product in one list at one price are counted first, so the distinct counts copy
    those few rows and not every snapshot.
    """
    points = (
        silver(spark, data_dir).where(F.col("product_id").isNotNull())
        .groupBy("product_id", "list_id", "price").agg(F.count(F.lit(1)).alias("n"))
    )
    n_priced = F.sum(F.when(F.col("price").isNotNull(), F.col("n")))
    return (
        points.groupBy("product_id").agg(
            F.sum("n").alias("n_snapshots"),
            F.count_distinct("list_id").alias("n_lists"),
            (F.sum(F.col("price") * F.col("n")) / n_priced).alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.count_distinct("price").alias("n_distinct_prices"),
        )
        .where(F.col("n_snapshots") >= min_snapshots)
    )


def rating_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average stars per category; the unknown-rating marker never enters the mean."""
    per_product = silver(spark, data_dir).groupBy("product_id").agg(
        F.count_if(rated()).alias("n_rated"),
        F.count_if(~rated()).alias("n_unrated"),
        F.sum(F.when(rated(), F.col("review_stars"))).alias("stars_sum"),
    )
    cat = catalog(spark, data_dir).select("product_id", "category")
    return (
        per_product.join(cat, "product_id", "left")
        .groupBy("category")
        .agg(F.sum("n_rated").alias("n_rated"), F.sum("n_unrated").alias("n_unrated"),
             F.sum("stars_sum").alias("stars_sum"))
        .select("category", "n_rated", "n_unrated",
                (F.col("stars_sum") / F.nullif(F.col("n_rated"), F.lit(0))).alias("avg_stars"))
    )


def delivery_fee_share_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: snapshots, fee shown, free delivery, mean positive fee and fee share."""
    fee = F.col("delivery_tax_price")
    per_product = silver(spark, data_dir).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("has_delivery_tax").alias("n_fee"),
        F.count_if(fee == 0).alias("n_free"),
        F.sum(F.when(fee > 0, fee)).alias("fee_sum"),
        F.count_if(fee > 0).alias("n_paid"),
    )
    cat = catalog(spark, data_dir).select("product_id", "store_id")
    return (
        per_product.join(cat, "product_id", "left")
        .groupBy("store_id")
        .agg(F.sum("n").alias("n_snapshots"), F.sum("n_fee").alias("n_with_fee_shown"),
             F.sum("n_free").alias("n_free"), F.sum("fee_sum").alias("fee_sum"),
             F.sum("n_paid").alias("n_paid"))
        .select("store_id", "n_snapshots", "n_with_fee_shown", "n_free",
                (F.col("fee_sum") / F.nullif("n_paid", F.lit(0))).alias("avg_fee"),
                (F.col("n_with_fee_shown") / F.col("n_snapshots")).alias("share_fee_shown"))
    )


# Price bands of the chart panel: name, lower bound (inclusive), upper bound (exclusive,
# NULL for none).
PRICE_BANDS = [
    ("ate_50", 0.0, 50.0),
    ("50_100", 50.0, 100.0),
    ("100_200", 100.0, 200.0),
    ("200_500", 200.0, 500.0),
    ("500_mais", 500.0, None),
]


def price_band_assignment(spark: SparkSession, data_dir: str,
                          bands: list[tuple[str, float, float | None]] = PRICE_BANDS) -> DataFrame:
    """Snapshots, distinct products and mean price per price band, all bands listed.

    A range join against the fixed band table: snapshots are first reduced to distinct
    (product, price) pairs, then each pair joins the band whose range holds its price.
    """
    band_df = spark.createDataFrame(
        bands, "band string, lower double, upper double")
    pairs = (
        silver(spark, data_dir).where(F.col("price").isNotNull())
        .groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("n"))
    )
    cond = (pairs.price >= band_df.lower) & (band_df.upper.isNull() | (pairs.price < band_df.upper))
    joined = pairs.join(F.broadcast(band_df), cond, "inner")
    per_band = joined.groupBy("band").agg(
        F.sum("n").alias("n_snapshots"),
        F.count_distinct("product_id").alias("n_products"),
        F.sum(F.col("price") * F.col("n")).alias("price_sum"),
    )
    return band_df.select("band").join(F.broadcast(per_band), "band", "left").select(
        "band",
        F.coalesce("n_snapshots", F.lit(0)).cast("bigint").alias("n_snapshots"),
        F.coalesce("n_products", F.lit(0)).cast("bigint").alias("n_products"),
        (F.col("price_sum") / F.col("n_snapshots")).alias("avg_price"),
    )


def store_month_grid(spark: SparkSession, data_dir: str,
                     first_month: dt.date = dt.date(2021, 6, 1),
                     last_month: dt.date = dt.date(2022, 5, 1)) -> DataFrame:
    """Every store and crawl month with snapshot and product counts, zeros filled in."""
    per_month_product = (
        silver(spark, data_dir).where(F.col("reference_date").isNotNull() & F.col("product_id").isNotNull())
        .groupBy(F.trunc("reference_date", "month").alias("month"), "product_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cat = catalog(spark, data_dir).select("product_id", "store_id")
    counts = (
        per_month_product.join(cat, "product_id", "inner")
        .groupBy("store_id", "month")
        .agg(F.sum("n").alias("n_snapshots"), F.count_distinct("product_id").alias("n_products"))
    )
    months = F.sequence(F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))
    grid = table(spark, data_dir, "stores").select("store_id", F.explode(months).alias("month"))
    return grid.join(counts, ["store_id", "month"], "left").select(
        "store_id", "month",
        F.coalesce("n_snapshots", F.lit(0)).cast("bigint").alias("n_snapshots"),
        F.coalesce("n_products", F.lit(0)).cast("bigint").alias("n_products"),
    )


def brand_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots and mean price by store, category and brand with rolled-up subtotals.

    ``level`` counts the rolled-up columns, which tells a subtotal's NULL apart from a
    real NULL value.
    """
    per_product = silver(spark, data_dir).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("n_priced"),
    )
    cat = catalog(spark, data_dir).select(
        "product_id", "store_id", "category", F.lower(F.trim("brand")).alias("brand"))
    return (
        per_product.join(cat, "product_id", "inner")
        .rollup("store_id", "category", "brand")
        .agg(
            (F.grouping("store_id") + F.grouping("category") + F.grouping("brand")).cast("int").alias("level"),
            F.sum("n").alias("n_snapshots"),
            (F.sum("price_sum") / F.nullif(F.sum("n_priced"), F.lit(0))).alias("avg_price"),
        )
        .select("level", "store_id", "category", "brand", "n_snapshots", "avg_price")
    )


def monthly_category_price_index(spark: SparkSession, data_dir: str,
                                 base_month: dt.date = dt.date(2021, 6, 1)) -> DataFrame:
    """Monthly mean price per category, and the same as an index (base month = 100)."""
    per_product = (
        silver(spark, data_dir).where(F.col("price").isNotNull() & F.col("reference_date").isNotNull())
        .groupBy("product_id", F.trunc("reference_date", "month").alias("month"))
        .agg(F.sum("price").alias("price_sum"), F.count(F.lit(1)).alias("n"))
    )
    cat = catalog(spark, data_dir).select("product_id", "category")
    monthly = (
        per_product.join(cat, "product_id", "inner")
        .groupBy("category", "month")
        .agg((F.sum("price_sum") / F.sum("n")).alias("avg_price"))
    )
    # One row per category and month: the window holds at most one row per month.
    base = F.max(F.when(F.col("month") == F.lit(base_month), F.col("avg_price"))).over(
        Window.partitionBy("category"))
    return monthly.select(
        "category", "month", "avg_price",
        (F.lit(100.0) * F.col("avg_price") / F.nullif(base, F.lit(0.0))).alias("price_index"),
    )


def restock_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots and products expected back per announced restock date."""
    s = silver(spark, data_dir).where(F.col("availability_date").isNotNull())
    return s.groupBy("availability_date").agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.count_distinct("product_id").alias("n_products"),
        F.avg(F.datediff("availability_date", F.to_date("reference_date"))).alias("avg_days_ahead"),
    )


def days_on_wishlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per list and product: first added date, last crawl and the days between."""
    s = silver(spark, data_dir).where(F.col("product_id").isNotNull())
    return (
        s.groupBy("list_id", "product_id")
        .agg(F.min("added_date").alias("first_added"), F.max("reference_date").alias("last_seen"))
        .withColumn("days_listed", F.datediff(F.to_date("last_seen"), F.col("first_added")).cast("int"))
    )


def seller_offer_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much other sellers charge relative to the main price, per product."""
    s = silver(spark, data_dir).where(
        F.col("product_id").isNotNull() & (F.col("price") > 0) & F.col("sellers_price").isNotNull())
    premium = F.col("sellers_price") / F.col("price") - F.lit(1.0)
    return s.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.avg(premium).alias("avg_premium"),
        F.max(premium).alias("max_premium"),
    )


def owner_list_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per list owner: lists, public lists, snapshots, distinct products, last crawl."""
    lists = table(spark, data_dir, "wishlists")
    owners = lists.groupBy("owner_handle").agg(
        F.count(F.lit(1)).alias("n_lists"), F.count_if("is_public").alias("n_public"))
    per_list_product = silver(spark, data_dir).groupBy("list_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("reference_date").alias("last_seen"))
    activity = (
        per_list_product.join(lists.select("list_id", "owner_handle"), "list_id", "inner")
        .groupBy("owner_handle")
        .agg(F.sum("n").alias("n_snapshots"), F.count_distinct("product_id").alias("n_products"),
             F.max("last_seen").alias("last_seen"))
    )
    return owners.join(activity, "owner_handle", "left").select(
        "owner_handle", "n_lists", "n_public",
        F.coalesce("n_snapshots", F.lit(0)).cast("bigint").alias("n_snapshots"),
        F.coalesce("n_products", F.lit(0)).cast("bigint").alias("n_products"),
        "last_seen",
    )


def silver_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data test of silver: per column, rows, NULLs, distinct values and rating markers.

    Every row is unpivoted into narrow (column, value) pairs, counted per distinct pair
    (combined map-side), then summed per column: one pass, and exact distinct counts
    without widening each row once per column. Values are compared as text, with -0.0
    read as 0.0 so that text equality matches value equality.
    """
    s = silver(spark, data_dir)

    def as_text(f: T.StructField):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        return c.cast("string")

    names = s.columns
    pairs = s.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), as_text(f).alias("v")) for i, f in enumerate(s.schema.fields)
    ])).alias("p")).select("p.i", "p.v")
    per_value = pairs.groupBy("i", "v").agg(F.count(F.lit(1)).alias("c"))
    marker = (F.col("i") == names.index("review_stars")) & (F.col("v") == F.lit("-1.0"))
    per_col = per_value.groupBy("i").agg(
        F.sum("c").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("c"))), F.lit(0)).alias("n_null"),
        F.count("v").alias("n_distinct"),
        F.coalesce(F.sum(F.when(marker, F.col("c"))), F.lit(0)).alias("n_marker"),
    )
    columns = spark.createDataFrame(list(enumerate(names)), "i int, col_name string")
    zero = F.lit(0).cast("bigint")
    return columns.join(F.broadcast(per_col), "i", "left").select(
        "col_name",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in ("n_rows", "n_null", "n_distinct", "n_marker")],
    )


def title_normalization_scalars(spark: SparkSession, data_dir: str,
                                as_of: dt.date = dt.date(2022, 6, 1)) -> DataFrame:
    """Cleaned catalogue titles and simple numbers from text, array, date and decimal
    columns."""
    title = F.lower(squeeze_spaces("title"))
    players = r"^(\d+)-(\d+)$"
    has_players = F.col("players").rlike(players)
    return catalog(spark, data_dir).select(
        "product_id",
        title.alias("title_clean"),
        F.char_length(title).cast("int").alias("n_chars"),
        F.when(title == "", F.lit(0)).otherwise(F.size(F.split(title, " "))).cast("int").alias("n_words"),
        F.size("tags").cast("int").alias("n_tags"),
        F.when(has_players, F.regexp_extract("players", players, 1).try_cast("int")).alias("min_players"),
        F.when(has_players, F.regexp_extract("players", players, 2).try_cast("int")).alias("max_players"),
        F.datediff(F.lit(as_of), F.to_date("updated_at")).cast("int").alias("days_since_update"),
        F.round("list_price", 0).cast("bigint").alias("list_price_rounded"),
    )


def price_pivot_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices and stock by store, category and month, with totals in every direction. ``all_<dimension>`` marks
    totals over it, as a NULL may also be an unknown store, category or month."""
    per_product = (
        silver(spark, data_dir)
        .groupBy("product_id", F.trunc("reference_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("price_sum"), F.count("price").alias("n_priced"),
             F.count_if("is_available").alias("n_available"))
    )
    cat = catalog(spark, data_dir).select("product_id", "store_id", "category")
    return (
        per_product.join(cat, "product_id", "left")
        .cube("store_id", "category", "month")
        .agg((F.grouping("store_id") == 1).alias("all_stores"), (F.grouping("category") == 1).alias("all_categories"),
             (F.grouping("month") == 1).alias("all_months"), F.sum("n").alias("n_snapshots"),
             F.count_distinct("product_id").alias("n_products"),
             (F.sum("price_sum") / F.nullif(F.sum("n_priced"), F.lit(0))).alias("avg_price"),
             (F.sum("n_available") / F.sum("n")).alias("share_available"))
        .select("all_stores", "all_categories", "all_months", "store_id", "category", "month",
                "n_snapshots", "n_products", "avg_price", "share_available")
    )
