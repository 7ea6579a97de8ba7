"""Keys, dimension builds, integrity checks on broken stars, and full refreshes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starforge import config
from starforge.jobs.warehouse import WH_NAMES, load_warehouse
from starforge.operators import quality
from starforge.operators.keys import dense_ids
from starforge.operators.quality import QualityError
from starforge.plans.refresh import latest_version, read_star, refresh_star
from starforge.session import read_table, scratch_path


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_dense_ids_are_gapless_whatever_the_partitioning(spark, parts):
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("k")).repartition(parts)
    rows = dense_ids(df, "k", "rid", num_buckets=5).orderBy("k").collect()
    assert [r.rid for r in rows] == list(range(1, 5001))


def test_dense_ids_on_skewed_order_values(spark):
    # almost all values packed at the bottom, a few far away
    vals = list(range(1000)) + [10**12 + i for i in range(5)]
    df = spark.createDataFrame([(v,) for v in vals], "k long").repartition(4)
    rows = dense_ids(df, "k", "rid").orderBy("k").collect()
    assert [r.rid for r in rows] == list(range(1, len(vals) + 1))


def _star(spark, data_dir):
    return load_warehouse(spark, data_dir).tables()


def _violations(df, rule):
    return {r.rule: r.violations for r in df.collect()}[rule]


def test_checks_fire_on_broken_stars(spark, sf0001):
    t = _star(spark, sf0001)
    fact = t["service_requests"]
    base = quality.quality_audit(t, WH_NAMES).collect()
    base = {(r.table_name, r.rule): r.violations for r in base}
    first = fact.orderBy("request_id").limit(1)

    broken = {**t, "service_requests": fact.unionByName(first.withColumn("request_id", F.lit(10**9))
                                                              .withColumn("created_date", F.lit(None)))}
    nn = quality.check_not_null(broken, WH_NAMES)
    assert _violations(nn, "not_null:created_date") == base[("wh_service_requests", "not_null:created_date")] + 1
    uq = quality.check_unique(broken, WH_NAMES)
    assert _violations(uq.where("table_name = 'wh_service_requests'"), "unique:unique_key") >= \
        base[("wh_service_requests", "unique:unique_key")]

    orphan = first.withColumn("request_id", F.lit(10**9 + 1)).withColumn("borough_id", F.lit(424242))
    nulled = first.withColumn("request_id", F.lit(10**9 + 2)).withColumn("borough_id", F.lit(None).cast("int"))
    broken = {**t, "service_requests": fact.unionByName(orphan).unionByName(nulled)}
    fk = quality.check_foreign_keys(broken, WH_NAMES)
    assert _violations(fk, "fk:borough_id") == base[("wh_service_requests", "fk:borough_id")] + 1
    bad = quality.orphan_rows(broken["service_requests"], broken["dim_borough"], "borough_id", "borough_id")
    assert 424242 in [r.borough_id for r in bad.collect()]

    long_status = first.withColumn("request_id", F.lit(10**9 + 3)).withColumn("status", F.lit("x" * 21)) \
        .withColumn("latitude", F.lit(95.5).cast("decimal(10,8)"))
    ok_status = first.withColumn("request_id", F.lit(10**9 + 4)).withColumn("status", F.lit("y" * 20))
    broken = {**t, "service_requests": fact.unionByName(long_status).unionByName(ok_status)}
    b = quality.check_bounds(broken, WH_NAMES)
    assert _violations(b, "max_length:status:20") == base[("wh_service_requests", "max_length:status:20")] + 1
    assert _violations(b, "range:latitude") == base[("wh_service_requests", "range:latitude")] + 1


def test_duplicate_keys_are_listable(spark, sf0001):
    fact = read_table(spark, sf0001, "wh_service_requests")
    twice = fact.unionByName(fact.limit(1))
    assert quality.duplicate_keys(twice, "request_id").count() == 1


def test_audit_has_all_rules(spark, sf0001):
    audit = quality.quality_audit(_star(spark, sf0001), WH_NAMES)
    assert audit.count() == 35
    assert set(audit.columns) == {"table_name", "rule", "violations", "passed"}


def test_refresh_is_reproducible_and_publishes(spark, sf0001):
    root = scratch_path(spark, "wh-test")
    staging = read_table(spark, sf0001, "request_staging")
    first = refresh_star(spark, staging, root)
    assert all(r["passed"] for r in first.audit)
    second = refresh_star(spark, staging, root)
    assert latest_version(spark, root) == second.version != first.version
    for name in config.STAR_TABLES:
        a, b = first.warehouse.tables()[name], second.warehouse.tables()[name]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert first.row_counts["service_requests"] + first.rejects.count() == staging.count()
    views = {r.view_name: r.row_count for r in spark.sql(
        "SELECT 'b' AS view_name, COUNT(*) AS row_count FROM vw_borough_stats").collect()}
    assert views["b"] > 0


def test_failed_validation_keeps_previous_star(spark, sf0001):
    root = scratch_path(spark, "wh-fail")
    staging = read_table(spark, sf0001, "request_staging")
    good = refresh_star(spark, staging, root)
    # a 21-character key passes the cleaning rules? No: too_long rejects it.  Use a
    # borough name longer than the dimension allows (50), which only the audit catches.
    long_borough = staging.limit(5).withColumn("borough", F.lit("B" * 60)) \
        .withColumn("src_order", F.col("src_order") + 10**9) \
        .withColumn("unique_key", F.concat(F.lit("9"), F.col("unique_key")))
    with pytest.raises(QualityError):
        refresh_star(spark, staging.unionByName(long_borough), root)
    assert latest_version(spark, root) == good.version
    assert read_star(spark, good.version).fact.count() == good.row_counts["service_requests"]


def test_unfinished_version_is_ignored(spark, sf0001):
    root = scratch_path(spark, "wh-crash")
    staging = read_table(spark, sf0001, "request_staging")
    good = refresh_star(spark, staging, root)
    # a version whose tables were written but whose manifest never was
    spark.range(3).write.parquet(f"{root}/v=9999999999999999/dim_borough")
    assert latest_version(spark, root) == good.version


def test_merges_publish_new_versions_and_are_idempotent(spark, sf0001):
    from starforge.plans import merge

    root = scratch_path(spark, "wh-merge")
    staging = read_table(spark, sf0001, "request_staging")
    base = refresh_star(spark, staging, root)
    feed = read_table(spark, sf0001, "request_updates")
    v1, once = merge.apply_updates(spark, root, feed)
    v2, twice = merge.apply_updates(spark, root, feed)
    assert latest_version(spark, root) == v2 != v1
    assert once.fact.exceptAll(twice.fact).count() == 0 and twice.fact.exceptAll(once.fact).count() == 0
    assert once.fact.count() == base.row_counts["service_requests"]
    v3, up = merge.upsert_extract(spark, root, staging)
    assert up.fact.count() == once.fact.count()
    assert spark.read.parquet(f"{v3}/rejects").count() == base.rejects.count()

    table = scratch_path(spark, "clean-feed")
    n1 = merge.append_clean_feed(spark, feed, table)
    assert n1 == feed.select("update_id").distinct().count()
    assert merge.append_clean_feed(spark, feed, table) == 0
    assert spark.read.parquet(table).count() == n1


def test_reports_after_an_upsert_equal_a_full_rebuild(spark, sf0001):
    from starforge.operators import reports
    from starforge.plans import merge

    staging = read_table(spark, sf0001, "request_staging")
    whole = refresh_star(spark, staging, scratch_path(spark, "wh-whole"), publish=False, write_extract=False).warehouse
    root = scratch_path(spark, "wh-grown")
    earlier = staging.where(F.col("src_order") < staging.agg(F.max("src_order")).first()[0] // 2)
    refresh_star(spark, earlier, root, publish=False, write_extract=False)
    _, grown = merge.upsert_extract(spark, root, staging, publish=False, write_extract=False)
    dates = grown.dim_date.agg(F.count("*"), F.count_distinct("date_id"), F.count_distinct("full_date")).first()
    assert len(set(dates)) == 1
    for report in (reports.monthly_trend, reports.weekend_weekday_mix, reports.borough_stats):
        assert report(grown).collect() == report(whole).collect()
