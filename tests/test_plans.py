"""Physical plan shapes: no Python in the cleaning path, filters and columns pushed
to the scan, reports join only pre-aggregated fact rows, no single-partition
exchange of a large table."""

from starforge.jobs import feed, staging, warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_without_python(spark, sf001):
    for job in (staging.clean_service_requests, staging.reject_quarantine, staging.staging_top_borough_complaints):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_date_slice_pushes_filter_and_prunes_columns(spark, sf001):
    plan = _plan(warehouse.date_sliced_borough_stats(spark, sf001))
    scan = [line for line in plan.split("\n") if "wh_service_requests" in line][0]
    assert "created_date" in scan.split("PushedFilters")[1]
    assert "ReadSchema: struct<created_date:timestamp_ntz,borough_id:int>" in scan


def test_reports_aggregate_the_fact_before_joining(spark, sf001):
    for job in (warehouse.borough_stats, warehouse.top_complaints_by_borough, warehouse.monthly_trend,
                warehouse.category_borough_matrix):
        plan = _plan(job(spark, sf001))
        joins = [i for i, line in enumerate(plan.split("\n")) if "Join" in line]
        assert joins, job.__name__
        # the first (outermost) join sits above a partial aggregate of the fact
        below = "\n".join(plan.split("\n")[joins[0]:])
        assert "partial_count(1)" in below, job.__name__


def test_no_single_partition_exchange_of_large_tables(spark, sf001):
    for job in (staging.build_fact_table, feed.status_transition_counts, warehouse.resolution_time_by_category):
        plan = _plan(job(spark, sf001))
        for line in plan.split("\n"):
            if "Exchange SinglePartition" in line:
                # only small per-bucket offset tables may be gathered
                assert "__dense" in plan, job.__name__
