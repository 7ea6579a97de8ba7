"""Approximate jobs stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from starforge.jobs import analytics
from starforge.jobs.activity import kept_with_passthrough
from starforge.operators.activity import with_address
from starforge.operators.reports import closed_durations
from starforge.jobs.warehouse import load_warehouse
from starforge.operators.sketches import frequent_items, sample_rows


def test_distinct_addresses_within_five_percent(spark, sf001):
    est = {r.borough: r.distinct_addresses for r in analytics.approx_distinct_addresses(spark, sf001).collect()}
    exact = {r.borough: r.n for r in with_address(kept_with_passthrough(spark, sf001)).groupBy("borough")
             .agg(F.countDistinct("address").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for b, n in exact.items():
        assert abs(est[b] - n) <= 0.05 * n, (b, est[b], n)


def test_percentiles_within_one_percent_of_rank(spark, sf001):
    got = {r.category: r for r in analytics.approx_resolution_percentiles(spark, sf001).collect()}
    rows = closed_durations(load_warehouse(spark, sf001)).select("category", "hours").collect()
    by_cat = {}
    for r in rows:
        by_cat.setdefault(r.category, []).append(r.hours)
    for cat, hours in by_cat.items():
        hours.sort()
        n = len(hours)
        assert got[cat].closed_requests == n
        for q, v in ((0.5, got[cat].p50_hours), (0.9, got[cat].p90_hours)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, h in enumerate(hours) if h == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, (cat, q)


def test_frequent_items_on_skewed_data(spark):
    # made-up column: one value holds a third of the rows, a few hold ~1%, the rest are rare
    rows = [("HOT",)] * 3000 + [(f"warm{i}",) for i in range(5) for _ in range(100)] + \
           [(f"cold{i}",) for i in range(5500)]
    df = spark.createDataFrame(rows, "a string").repartition(7)
    n = len(rows)
    got = {r.a: r.est_requests for r in frequent_items(df, "a", support=0.005, error=0.0005).collect()}
    exact = {}
    for (a,) in rows:
        exact[a] = exact.get(a, 0) + 1
    for a, c in exact.items():
        if c >= 0.005 * n:
            assert a in got
        if c < 0.0025 * n:
            assert a not in got
    for a, e in got.items():
        assert abs(e - exact[a]) <= 0.0005 * n


def test_frequent_addresses_job(spark, sf001):
    rows = with_address(kept_with_passthrough(spark, sf001))
    n = rows.count()
    exact = {r.address: r.c for r in rows.groupBy("address").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.address: r.est_requests for r in analytics.approx_frequent_addresses(spark, sf001).collect()}
    assert all(a in got for a, c in exact.items() if c >= 0.005 * n)
    assert all(exact[a] >= 0.0025 * n and abs(e - exact[a]) <= 0.0005 * n for a, e in got.items())


def test_sample_is_reproducible_and_near_fraction(spark, sf001):
    fact = load_warehouse(spark, sf001).fact
    a = sample_rows(fact, "request_id", 0.05, 7).select("request_id")
    b = sample_rows(fact.repartition(5), "request_id", 0.05, 7).select("request_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    share = a.count() / fact.count()
    assert 0.035 < share < 0.065
    est = analytics.sampled_category_share(spark, sf001)
    assert abs(sum(r.est_pct for r in est.collect()) - 100.0) < 1e-6
