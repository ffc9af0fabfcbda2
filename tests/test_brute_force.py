"""Jobs checked against straightforward Python computations over the same tables."""

import csv
import datetime as dt
import io
import json
import math

import pandas as pd
import pytest

from lakerefine.jobs import  reports, serving
from lakerefine.jobs.common import silver


def silver_pd(spark, d) -> pd.DataFrame:
    return silver(spark, d).toPandas()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_products_within_bound(spark, request, which):
    d = request.getfixturevalue(which)
    s = silver_pd(spark, d).dropna(subset=["reference_date"])
    s["day"] = s.reference_date.dt.date
    exact = s.groupby("day").agg(n=("day", "size"), p=("product_id", "nunique"))
    got = reports.approx_distinct_products_per_day(spark, d).toPandas().set_index("day")
    assert len(got) == len(exact)
    for day, row in exact.iterrows():
        assert got.loc[day, "n_snapshots"] == row.n
        assert abs(got.loc[day, "approx_products"] - row.p) <= 0.1 * row.p + 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_quantiles_rank_bound(spark, request, which):
    sf001 = request.getfixturevalue(which)
    s = silver(spark, sf001).where("price IS NOT NULL").toPandas()
    cat = spark.read.parquet(f"{sf001}/product_source.parquet").toPandas()[["product_id", "category"]]
    m = s.merge(cat, on="product_id", how="left")
    got = reports.approx_price_quantiles_by_category(spark, sf001).toPandas()
    for _, row in got.iterrows():
        prices = sorted(m[m.category.isna()].price if row.category is None else m[m.category == row.category].price)
        n = len(prices)
        assert row.n_priced == n
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_top_products_property(spark, request, which):
    sf001 = request.getfixturevalue(which)
    s = silver_pd(spark, sf001).dropna(subset=["product_id"])
    counts = s.groupby("product_id").size().sort_values(ascending=False)
    tenth = counts.iloc[min(9, len(counts) - 1)]
    got = reports.approx_top_products(spark, sf001).toPandas()
    assert list(got["rank"]) == list(range(1, len(got) + 1)) and len(got) == min(10, len(counts))
    for _, r in got.iterrows():
        assert abs(r.est_snapshots - counts[r.product_id]) <= 0.001 * len(s)
        assert counts[r.product_id] >= tenth - 0.002 * len(s)


def brute_alerts(spark, d, as_of=dt.datetime(2022, 6, 1)):
    s = silver_pd(spark, d)
    cat = spark.read.parquet(f"{d}/product_source.parquet").toPandas()[["product_id", "store_id"]]
    s = s.merge(cat, on="product_id", how="left")
    stores = spark.read.parquet(f"{d}/stores.parquet").toPandas()
    rules = spark.read.parquet(f"{d}/alert_rules.parquet").toPandas()
    out = {}
    ops = {"<": lambda a, b: a < b, "<=": lambda a, b: a <= b, ">": lambda a, b: a > b,
           ">=": lambda a, b: a >= b, "=": lambda a, b: a == b, "!=": lambda a, b: a != b}
    for _, r in rules[rules.is_active].iterrows():
        start = as_of - dt.timedelta(days=int(r.window_days))
        w = s[(s.reference_date >= start) & (s.reference_date < as_of)]
        dims = list(r.group_by)

        def key(row):
            return "|".join("" if pd.isna(row[c]) else str(int(row[c])) for c in dims)

        groups = {}
        for _, row in w.iterrows():
            groups.setdefault(key(row) if dims else "", []).append(row)
        if dims == ["store_id"]:
            for sid in stores.store_id:
                groups.setdefault(str(int(sid)), [])
        for k, rows in groups.items():
            g = pd.DataFrame(rows, columns=w.columns)
            n = len(g)
            prices = g.price.dropna()
            rated = g.review_stars[g.review_stars != -1.0]
            metric = {
                "min_price": prices.min() if len(prices) else None,
                "max_price": prices.max() if len(prices) else None,
                "avg_price": prices.mean() if len(prices) else None,
                "avg_review_stars": rated.mean() if len(rated) else None,
                "n_snapshots": n, "n_products": g.product_id.dropna().nunique(),
                "n_unavailable": int((~g.is_available.astype(bool)).sum()),
                "share_available": g.is_available.astype(bool).mean() if n else None,
                "share_sellers": g.has_sellers.astype(bool).mean() if n else None,
                "share_delivery_tax": g.has_delivery_tax.astype(bool).mean() if n else None,
            }[r.metric]
            th = None if pd.isna(r.threshold) else r.threshold
            trig = None if metric is None or th is None else bool(ops[r.comparator](metric, th))
            out[(int(r.rule_id), k)] = (None if metric is None else float(metric), th, trig)
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_alert_rules_against_brute_force(spark, request, which):
    sf001 = request.getfixturevalue(which)
    expected = brute_alerts(spark, sf001)
    got = {(r.rule_id, r.group_key): (r.metric_value, r.threshold, r.triggered)
           for r in serving.evaluate_alert_rules(spark, sf001).collect()}
    assert set(got) == set(expected)
    for k, (m, th, trig) in expected.items():
        gm, gth, gtrig = got[k]
        assert (gm is None and m is None) or math.isclose(gm, m, rel_tol=1e-9), k
        assert gth == th and gtrig == trig, k


def brute_targets(spark, d):
    rows = []
    for f in spark.read.parquet(f"{d}/uploaded_files.parquet").collect():
        if "csv" in f.media_type:
            recs = [x for x in csv.reader(io.StringIO(f.content, newline="")) if x][1:]
            for i, x in enumerate(recs):
                pid = int(x[0]) if x[0].strip().isdigit() else None
                try:
                    tp = float(x[1]) if x[1] != "" else None
                except ValueError:
                    tp = None
                rows.append((f.upload_id, i + 1, pid, tp))
        else:
            lines = [x for x in f.content.replace("\r\n", "\n").split("\n") if x.strip()]
            for i, line in enumerate(lines):
                try:
                    o = json.loads(line)
                except json.JSONDecodeError:
                    continue
                pid = o.get("product_id") if isinstance(o.get("product_id"), int) else None
                tp = o.get("target_price")
                tp = float(tp) if isinstance(tp, (int, float)) and not isinstance(tp, bool) else None
                rows.append((f.upload_id, i + 1, pid, tp))
    return rows


def brute_document(body):
    try:
        o = json.loads(body)
    except (json.JSONDecodeError, TypeError):
        return None
    return o if isinstance(o, dict) else None
