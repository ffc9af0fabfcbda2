"""Jobs over each product's (or wish item's) sequence of crawls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakerefine.jobs.common import catalog, silver, table
from lakerefine.functions.text import flag_is_false
from lakerefine.functions.time import ntz_epoch_micros, ntz_literal
from lakerefine.operators import sequences as seq
from lakerefine.operators.asof import state_on_day
from lakerefine.session import materialize


def _timed(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver(spark, data_dir).where(
        F.col("product_id").isNotNull() & F.col("reference_date").isNotNull())


def latest_snapshot_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's last crawl time, the (greatest) price then and whether in stock."""
    states = seq.state_per_time(_timed(spark, data_dir), ["product_id"], price_agg="max")
    return seq.latest_state(states, ["product_id"])


def price_when_wished(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each wish's price when the item was put on the list against its latest price."""
    s = silver(spark, data_dir).where("product_id is not null")
    wishes = s.where("added_date is not null").select("list_id", "product_id", "added_date").distinct()
    prices = s.where("reference_date is not null and price > 0").groupBy("product_id", "reference_date").agg(
        F.min("price").alias("price"))
    found = state_on_day(wishes, prices, "product_id", "added_date", "reference_date", "price")
    return found.select(
        "list_id", "product_id", "added_date", F.col("then_reference_date").alias("priced_at"),
        F.col("then_price").alias("wished_price"), "last_price", (F.col("last_price") / F.col("then_price") - 1).alias("change_ratio"))


def crawl_runs_per_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawler's runs over each wish list: start, end, size, longest gap and the pause before."""
    return runs_of_captures(captures_per_list(silver(spark, data_dir)))


def captures_per_list(s: DataFrame) -> DataFrame:
    """Rows per list and capture time."""
    return s.where("reference_date is not null").groupBy("list_id", "reference_date").agg(F.count(F.lit(1)).alias("n"))


def runs_of_captures(captures: DataFrame, max_gap_s: int = 7200) -> DataFrame:
    """Runs of a list's captures; a longer time than ``max_gap_s`` between two of them starts a new run."""
    return seq.sessions(captures, ["list_id"], max_gap_s).select(
        "list_id", "run_start", "run_end", F.col("n").alias("n_snapshots"), "longest_gap_s", "pause_before_s")


def price_vs_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest crawled price against the catalogue list price."""
    latest = latest_snapshot_per_product(spark, data_dir).where(F.col("last_price").isNotNull())
    cat = catalog(spark, data_dir).where(F.col("list_price") > 0).select("product_id", "list_price")
    return cat.join(latest, "product_id", "inner").select(
        "product_id", "list_price", "last_price",
        (F.lit(1.0) - F.col("last_price") / F.col("list_price").cast("double")).alias("pct_below_list"),
    )


def list_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wish list: owner, products tracked, current value and items out of stock now."""
    states = seq.state_per_time(_timed(spark, data_dir), ["list_id", "product_id"], price_agg="max")
    latest = seq.latest_state(states, ["list_id", "product_id"])
    per_list = latest.groupBy("list_id").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.sum("last_price").alias("current_value"),
        F.count_if(flag_is_false("last_available")).alias("n_out_of_stock"),
    )
    lists = table(spark, data_dir, "wishlists").select("list_id", "owner_handle", "list_name")
    return lists.join(per_list, "list_id", "left").select(
        "list_id", "owner_handle", "list_name",
        F.coalesce("n_products", F.lit(0)).cast("bigint").alias("n_products"),
        F.coalesce("current_value", F.lit(0.0)).alias("current_value"),
        F.coalesce("n_out_of_stock", F.lit(0)).cast("bigint").alias("n_out_of_stock"),
    )


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a product's (least) price from one capture time to the next."""
    priced = _timed(spark, data_dir).where(F.col("price").isNotNull())
    states = materialize(seq.state_per_time(priced, ["product_id"]))
    return seq.changes(states, ["product_id"], "price").select(
        "product_id", "reference_date", "prev_price", "price",
        (F.col("price") / F.nullif(F.col("prev_price"), F.lit(0.0)) - F.lit(1.0)).alias("change_ratio"),
    )


def availability_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-stock runs per product, counted in distinct crawl times."""
    states = materialize(seq.state_per_time(_timed(spark, data_dir), ["product_id"]))
    runs = seq.runs(states, ["product_id"], "is_available")
    unavailable = ~F.col("is_available")
    return (
        runs.groupBy("product_id")
        .agg(F.count_if(unavailable).alias("n_unavailable_runs"),
             F.max(F.when(unavailable, F.col("run_length"))).alias("longest_unavailable_run"),
             F.max_by("is_available", "run_start").alias("last_available"))
        .where(F.col("n_unavailable_runs") > 0)
        .select("product_id", "n_unavailable_runs", "longest_unavailable_run",
                flag_is_false("last_available").alias("currently_unavailable"))
    )


def wish_item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned history of each wished item's price and stock state."""
    states = materialize(seq.state_per_time(_timed(spark, data_dir), ["list_id", "product_id"]))
    return seq.versions(states, ["list_id", "product_id"], ["price", "is_available"]).select(
        "list_id", "product_id", "valid_from", "valid_to", "price", "is_available", "is_current")


def rolling_seven_day_price(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Moving mean price over the last ``days`` calendar days, per product and day seen.

    Rows are first summed per product and day, so each window holds one row per day.
    """
    daily = (
        _timed(spark, data_dir).where(F.col("price").isNotNull())
        .groupBy("product_id", F.to_date("reference_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("price_sum"))
    )
    w = Window.partitionBy("product_id").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "product_id", "day",
        F.sum("n").over(w).alias("n_7d"),
        (F.sum("price_sum").over(w) / F.sum("n").over(w)).alias("avg_price_7d"),
    )


def top_price_drops(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` products whose least price fell most from first to last crawl time."""
    priced = _timed(spark, data_dir).where(F.col("price").isNotNull())
    per_product = priced.groupBy("product_id").agg(
        F.min(F.struct("reference_date", "price")).alias("first"),
        F.max(F.struct(F.col("reference_date"), (-F.col("price")).alias("neg_price"))).alias("last"),
    ).select(
        "product_id",
        F.col("first.price").alias("first_price"),
        (-F.col("last.neg_price")).alias("last_price"),
    ).withColumn("price_drop", F.col("first_price") - F.col("last_price"))
    order = [F.col("price_drop").desc(), F.col("product_id").asc()]
    return per_product.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id", "first_price", "last_price", "price_drop",
    )


def cheapest_available_offers(spark: SparkSession, data_dir: str, page: int = 2, page_size: int = 50) -> DataFrame:
    """One page of the cheapest in-stock snapshots in a fully defined order.

    ``orderBy().limit()`` plans a per-partition top-k, so only ``page * page_size`` rows
    per partition move; numbering happens on those rows alone.
    """
    s = silver(spark, data_dir).where(
        F.col("is_available") & F.col("price").isNotNull() & F.col("product_id").isNotNull())
    order = [F.col("price").asc(), F.col("product_id").asc(), F.col("reference_date").asc_nulls_last(),
             F.col("list_id").asc(), F.col("title").asc_nulls_last()]
    top = s.select("price", "product_id", "reference_date", "list_id", "title").orderBy(*order).limit(page * page_size)
    numbered = top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *top.columns)
    return numbered.where(F.col("position") > (page - 1) * page_size)


def snapshot_week_diff(spark: SparkSession, data_dir: str,
                       week_start: dt.date = dt.date(2022, 1, 3)) -> DataFrame:
    """Products in stock during one week and never in stock during the next.

    The set difference is one grouped pass: each product carries a flag per week.
    """
    a0 = dt.datetime.combine(week_start, dt.time())
    b0, b1 = a0 + dt.timedelta(days=7), a0 + dt.timedelta(days=14)
    t = F.col("reference_date")
    s = _timed(spark, data_dir).where(F.col("is_available") & (t >= ntz_literal(a0))
                                      & (t < ntz_literal(b1)))
    in_b = t >= ntz_literal(b0)
    return (
        s.groupBy("product_id").agg(F.bool_or(~in_b).alias("a"), F.bool_or(in_b).alias("b"))
        .where(F.col("a") & ~F.col("b")).select("product_id")
    )


def products_seen_both_halves(spark: SparkSession, data_dir: str,
                              middle: dt.datetime = dt.datetime(2021, 12, 1)) -> DataFrame:
    """Products crawled both before and at-or-after ``middle`` (a set intersection done as
    one grouped pass)."""
    before = F.col("reference_date") < ntz_literal(middle)
    return (
        _timed(spark, data_dir).groupBy("product_id")
        .agg(F.bool_or(before).alias("a"), F.bool_or(~before).alias("b"))
        .where(F.col("a") & F.col("b")).select("product_id")
    )


def restock_promise_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and month of the announced date: restock dates announced for products,
    and how many were kept, i.e. the product was later crawled in stock on or after the
    announced date. Dates after the last crawl are not due yet and not counted."""
    s = silver(spark, data_dir).where(F.col("product_id").isNotNull())
    last_crawl = s.agg(F.max(F.to_date("reference_date"))).first()[0]
    promises = s.where(F.col("availability_date") <= F.lit(last_crawl).cast("date")).select(
        "product_id", "availability_date").distinct()
    in_stock = (s.where(F.col("is_available") & F.col("reference_date").isNotNull())
                .groupBy("product_id").agg(F.max(F.to_date("reference_date")).alias("last_in_stock")))
    cat = catalog(spark, data_dir).select("product_id", "store_id")
    kept = F.coalesce(F.col("last_in_stock") >= F.col("availability_date"), F.lit(False))
    return (
        promises.join(in_stock, "product_id", "left").join(cat, "product_id", "left")
        .groupBy("store_id", F.trunc("availability_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_promises"), F.count_if(kept).alias("n_kept"))
        .withColumn("share_kept", F.col("n_kept") / F.col("n_promises"))
    )


def capture_gap_report(spark: SparkSession, data_dir: str, min_gap_hours: int = 72) -> DataFrame:
    """Gaps of more than ``min_gap_hours`` between a product's consecutive capture times,
    to spot crawler outages or products dropped from wish lists."""
    times = materialize(_timed(spark, data_dir).select("product_id", "reference_date").distinct())
    with_prev = seq.neighbour(times, ["product_id"], "reference_date", [], "previous")
    gap = (ntz_epoch_micros("reference_date") - ntz_epoch_micros("previous_reference_date")) / F.lit(3_600_000_000.0)
    return (
        with_prev.where(F.col("previous_reference_date").isNotNull())
        .select("product_id", F.col("previous_reference_date").alias("gap_start"),
                F.col("reference_date").alias("gap_end"), gap.alias("gap_hours"))
        .where(F.col("gap_hours") > min_gap_hours)
    )
