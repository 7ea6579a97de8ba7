"""CSV ingest, flat extract round trip, fact layout pruning and JDBC, on made-up
files and small tables."""

import csv
import datetime as dt
import io
import os
import tempfile
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from starforge.jobs import publish
from starforge.jobs.warehouse import load_warehouse
from starforge.operators.reports import slice_by_time
from starforge.plans import export, layout
from starforge.session import read_table, scratch_path


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_extract_round_trip_keeps_awkward_text(spark, sf0001):
    wh = load_warehouse(spark, sf0001)
    # made-up descriptors with commas, quotes, newlines and surrounding spaces
    odd = wh.fact.limit(4).withColumn("request_id", F.col("request_id") + 10**9).withColumn(
        "descriptor", F.element_at(F.array(F.lit('a, "b"'), F.lit("two\nlines"), F.lit("  pad  "), F.lit("")),
                                   (F.col("request_id") % 4 + 1).cast("int")))
    wh.fact = wh.fact.unionByName(odd)
    flat = export.denormalize(wh)
    path = scratch_path(spark, "extract-test")
    export.write_extract(flat, path)
    back = export.read_extract(spark, path, flat.schema)
    assert back.exceptAll(flat).count() == 0 and flat.exceptAll(back).count() == 0
    assert back.count() == wh.fact.count()


def test_layout_round_trip_and_pruning(spark, sf0001):
    fact = read_table(spark, sf0001, "wh_service_requests")
    path = scratch_path(spark, "layout-test")
    layout.write_fact_layout(fact, path)
    back = layout.read_fact_layout(spark, path)
    assert back.exceptAll(fact).count() == 0 and fact.exceptAll(back).count() == 0
    start, end = dt.datetime(2023, 3, 1), dt.datetime(2023, 5, 1)
    sliced = layout.read_fact_range(spark, path, start, end)
    want = fact.where((F.col("created_date") >= F.lit(start)) & (F.col("created_date") < F.lit(end)))
    assert sliced.exceptAll(want).count() == 0 and want.exceptAll(sliced).count() == 0
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(created_year" in plan or "created_year" in plan.split("PartitionFilters")[1]
    folders = [p for p in os.listdir(path.replace("file:", "")) if p.startswith("created_year=")]
    assert "created_year=__HIVE_DEFAULT_PARTITION__" in folders or fact.where("created_date IS NULL").count() == 0


def test_time_slices_of_a_stored_fact_skip_partitions(spark, sf0001):
    path = scratch_path(spark, "pruned")
    layout.write_fact_layout(read_table(spark, sf0001, "wh_service_requests"), path)
    sliced = slice_by_time(spark.read.parquet(path), dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1))
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(created_year" in plan
    assert {r.created_year for r in sliced.collect()} == {2023}


def test_lookups_read_one_borough_and_push_the_type_down(spark, sf0001, capsys):
    path = scratch_path(spark, "lookup")
    layout.write_lookup_layout(read_table(spark, sf0001, "wh_service_requests"), path)
    layout.lookup_requests(spark, path, [1], [2]).explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(stored_borough" in plan and "EqualTo(complaint_type_id,2)" in plan


def test_published_views_follow_a_refresh_in_other_sessions(spark, sf0001, sf001):
    counts = []
    for folder in (sf0001, sf001):
        publish.publish_report_views(spark, folder)
        counts.append(spark.newSession().sql("SELECT sum(total) FROM vw_status_distribution").first()[0])
    assert counts == [read_table(spark, folder, "wh_service_requests").count() for folder in (sf0001, sf001)]
