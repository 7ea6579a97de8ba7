"""Versions of the warehouse, resumed refreshes, reports kept from changes, request history, and the indexed fact."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starforge.jobs.warehouse import AGING_AS_OF, load_warehouse
from starforge.operators.profile import profile_columns
from starforge.plans import history, layout
from starforge.plans.merge import update_with_reports, write_with_reports
from starforge.plans.refresh import latest_version, read_star, refresh_star, withdraw_latest, write_version
from starforge.plans.resume import read_journal, refresh_in_steps
from starforge.session import read_table, scratch_path


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_stopped_refresh_is_finished_by_the_next(spark, sf0001):
    root, staging = scratch_path(spark, "steps"), read_table(spark, sf0001, "request_staging")
    for step in refresh_in_steps(spark, staging, root, publish=False):
        if step.step == "dim_borough":
            break
    assert latest_version(spark, root) is None
    # what a run that broke off inside a step leaves behind
    spark.range(3).write.parquet(f"{root}/steps/dim_date-broken")
    runs = {s.step: s.run for s in refresh_in_steps(spark, staging, root, publish=False)}
    assert runs == {"clean": 1, "dim_complaint_type": 1, "dim_borough": 1, "dim_date": 2, "service_requests": 2, "flat_extract": 2}
    whole = refresh_star(spark, staging, scratch_path(spark, "whole"), publish=False, write_extract=False).warehouse
    resumed = read_star(spark, latest_version(spark, root))
    assert all(same(df, whole.tables()[name]) for name, df in resumed.tables().items())

    changed = staging.withColumn("status", F.when(F.col("src_order") == 1, "Closed Again").otherwise(F.col("status")))
    next(refresh_in_steps(spark, changed, root, publish=False))
    assert [s.run for s in read_journal(spark, root) if s.step == "clean"].count(3) == 1


def test_views_move_as_one_and_return(spark, sf0001):
    root, wh = scratch_path(spark, "switch"), load_warehouse(spark, sf0001)
    first, _, _ = write_version(spark, root, wh, write_extract=False)
    with pytest.raises(RuntimeError):
        withdraw_latest(spark, root, "nothing to return to")
    half = type(wh)(wh.fact.where("request_id % 2 = 0"), wh.dim_complaint_type, wh.dim_borough, wh.dim_date)
    second, _, _ = write_version(spark, root, half, write_extract=False)

    def definition():
        return spark.sql("SHOW CREATE TABLE vw_category_borough_matrix").first()[0]

    # a view reads the tables of one version and nothing that could move without it
    assert second in definition() and first not in definition() and "sf_" not in definition()
    assert spark.table("vw_requests").count() == half.fact.count()
    assert withdraw_latest(spark, root, "bad load") == first == latest_version(spark, root)
    assert first in definition() and spark.table("vw_requests").count() == wh.fact.count()
    third, _, _ = write_version(spark, root, wh, write_extract=False, publish=False)
    assert latest_version(spark, root) == third


def test_a_second_nightly_run_changes_nothing(spark, odd):
    root = scratch_path(spark, "nights")
    write_with_reports(spark, root, load_warehouse(spark, odd), AGING_AS_OF, write_extract=False, publish=False)
    inputs = read_table(spark, odd, "request_staging"), read_table(spark, odd, "request_updates")
    once, twice = (update_with_reports(spark, root, *inputs, AGING_AS_OF, write_extract=False, publish=False) for _ in range(2))
    for table in ("reports", "report_cells", "dim_date", "dim_borough", "dim_complaint_type", "service_requests", "rejects"):
        assert same(spark.read.parquet(f"{once}/{table}"), spark.read.parquet(f"{twice}/{table}")), table


def test_history_does_not_depend_on_the_cut(spark, odd):
    staging = read_table(spark, odd, "request_staging")
    one, many = scratch_path(spark, "one"), scratch_path(spark, "many")
    history.add_extract(spark, one, staging)
    ends = [r[0] for r in staging.select("src_order").orderBy("src_order").collect()]
    for low, high in ((0, len(ends) // 4), (len(ends) // 4, len(ends) // 2), (len(ends) // 2, len(ends))):
        part = staging.where(F.col("src_order").between(ends[low], ends[high - 1]))
        history.add_extract(spark, many, part)
        history.add_extract(spark, many, part)  # loaded again
    assert same(history.read_history(spark, one), history.read_history(spark, many))


def test_a_return_to_an_earlier_state_is_a_version(spark, sf0001):
    path = scratch_path(spark, "returns")
    row = read_table(spark, sf0001, "request_staging").where("created_date LIKE '2021-%T%' AND latitude IS NULL").limit(1)
    statuses = ["Open", " open", "Closed", "Open", None]  # made up for the test
    deliveries = spark.createDataFrame(list(enumerate(statuses, 1)), "src_order long, status string")
    rows = row.drop("src_order", "status").crossJoin(deliveries)
    for last in (2, 3, 5):
        history.add_extract(spark, path, rows.where(F.col("src_order") <= last))
    found = history.read_history(spark, path).orderBy("version").collect()
    assert [(r.version, r.valid_from, r.valid_to, r.status) for r in found] == [
        (1, 1, 3, "Open"), (2, 3, 4, "Closed"), (3, 4, 5, "Open"), (4, 5, None, "Unknown")]
    assert history.request_at(spark, path, found[0].unique_key, 3).first().status == "Closed"
    assert history.request_at(spark, path, found[0].unique_key, 0).isEmpty()


def test_each_lookup_can_skip_most_files(spark, sf001):
    path = scratch_path(spark, "curve")
    fact = read_table(spark, sf001, "wh_service_requests")
    layout.write_indexed_fact(fact, path, rows_per_file=10)
    assert same(spark.read.parquet(path), fact)
    folder = path.removeprefix("file:")
    groups = [pq.ParquetFile(os.path.join(folder, f)).metadata.row_group(0) for f in os.listdir(folder) if f.endswith(".parquet")]
    names = fact.columns

    def share(column, low, high):
        stats = [g.column(names.index(column)).statistics for g in groups]
        return sum(s.has_min_max and s.min <= high and s.max >= low for s in stats) / len(stats)

    assert len(groups) > 300
    assert share("created_date", dt.datetime(2023, 3, 1), dt.datetime(2023, 4, 1)) < 0.3
    borough, kind = (fact.where(f"{c} IS NOT NULL").groupBy(c).count().orderBy("count").collect() for c in ("borough_id", "complaint_type_id"))
    assert share("borough_id", borough[3][0], borough[3][0]) < 0.5
    assert share("complaint_type_id", kind[10][0], kind[10][0]) < 0.3


def test_profile_of_empty_and_missing_columns(spark):
    schema = "src_order long, a string, b string"
    rows = {r.column_name: tuple(r)[1:] for r in profile_columns(spark.createDataFrame(
        [(1, "x", None), (2, "X", " N/A "), (3, "\U0001f600", "")], schema)).collect()}
    assert rows == {"a": (0, 3, 1, "X", 1), "b": (3, 0, None, None, 0)}
    assert [tuple(r)[1:] for r in profile_columns(spark.createDataFrame([], schema)).collect()] == [(0, 0, None, None, 0)] * 2


def test_a_refresh_takes_raw_headers(spark, odd):
    staging = read_table(spark, odd, "request_staging")
    raw = staging.toDF(*(f" {c.replace('_', ' ').title()} " for c in staging.columns))
    plain, headed = (refresh_star(spark, df, scratch_path(spark, "headers"), publish=False, write_extract=False) for df in (staging, raw))
    assert same(plain.warehouse.fact, headed.warehouse.fact)
    with pytest.raises(ValueError):
        refresh_star(spark, staging.withColumn("Unique Key", F.lit("1")), scratch_path(spark, "clash"), publish=False)
