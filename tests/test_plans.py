"""Physical plans: the cleaning stays one codegen stage; scans are pruned and filtered."""

from pyspark.sql import functions as F

from lakerefine.jobs import common, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_is_one_stage_without_shuffle_or_python(spark, sf001):
    plan = plan_text(common.silver(spark, sf001))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_report_reads_only_needed_columns(spark, sf001):
    df = reports.hourly_capture_profile(spark, sf001)
    plan = plan_text(df)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    schema = scans[0].split("ReadSchema: ")[1]
    assert "createdAt" in schema and "product_id" in schema
    assert "title" not in schema and "url" not in schema and "availability" not in schema


def test_filters_reach_the_scan(spark, sf001):
    df = common.silver(spark, sf001).where(F.col("product_id") == 1000000).select("price")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(product_id), EqualTo(product_id,1000000)]" in plan


def test_each_regex_runs_once_per_row(spark, sf001):
    plan = plan_text(common.silver(spark, sf001))
    assert plan.count("regexp_extract(added_date") == 1
    assert plan.count("regexp_extract(availability") == 1


def test_report_jobs_plan_without_python_or_cartesian_products(spark, sf001):
    from lakerefine.jobs import history, reports, serving

    jobs = [reports.wishlist_monthly_added_summary, reports.hourly_capture_profile, reports.rating_by_category,
            reports.delivery_fee_share_by_store, reports.store_month_grid, reports.brand_category_rollup,
            reports.monthly_category_price_index, reports.owner_list_activity, reports.silver_null_profile,
            history.latest_snapshot_per_product, history.list_value_summary, history.top_price_drops,
            history.cheapest_available_offers, history.snapshot_week_diff, serving.price_chart_dataset,
            serving.snapshot_catalog_enrichment, serving.catalog_snapshot_coverage_full]
    for job in jobs:
        plan = plan_text(job(spark, sf001))
        for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert banned not in plan, (job.__name__, banned)
