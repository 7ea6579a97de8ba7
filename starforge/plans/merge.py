"""Incremental changes to a published star: status updates, staging upserts, and the
clean update-feed table.

Each change reads the newest published version, computes the changed tables and
publishes them as a new version (see ``plans.refresh``); the previous version
stays readable until the new manifest exists.  Both merges are idempotent:
applying the same feed or extract again yields the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.clean import classify_staging, kept_rows, rejected_rows
from starforge.operators.feed import FEED_COLUMNS, dedup_feed, merge_status_updates
from starforge.operators.report_cells import change_cells, count_cells, report_rows
from starforge.operators.reports import Warehouse
from starforge.operators.upsert import extend_dates, largest_id, upsert_requests
from starforge.plans.refresh import latest_version, read_star, write_version
from starforge.session import materialize


def _current(spark: SparkSession, root: str) -> Warehouse:
    version = latest_version(spark, root)
    if version is None:
        raise RuntimeError(f"no published star under {root}")
    return read_star(spark, version)


def apply_updates(spark: SparkSession, root: str, updates: DataFrame, **options) -> tuple[str, Warehouse]:
    """Publish a new version whose fact has each request's latest feed update applied.
    ``options`` go to ``write_version``."""
    wh = _current(spark, root)
    fact = merge_status_updates(wh.fact, updates)
    version, written, _ = write_version(spark, root, Warehouse(fact, wh.dim_complaint_type, wh.dim_borough,
                                                               wh.dim_date), spread=wh.fact, **options)
    return version, written


def upsert_extract(spark: SparkSession, root: str, staging: DataFrame, **options) -> tuple[str, Warehouse]:
    """Publish a new version with a staging extract merged in: new dimension members
    (types, boroughs and days), fact rows updated by key or appended; the extract's rejects are kept with it.
    ``options`` go to ``write_version``."""
    wh = _current(spark, root)
    classified = materialize(classify_staging(staging))
    result = upsert_requests(wh, kept_rows(classified))
    merged = Warehouse(result.fact, result.dim_complaint_type, result.dim_borough, result.dim_date)
    version, written, _ = write_version(spark, root, merged, {"rejects": rejected_rows(classified)},
                                        spread=wh.fact, **options)
    return version, written


def write_with_reports(spark: SparkSession, root: str, wh: Warehouse, as_of: dt.datetime, **options) -> str:
    """Publish ``wh`` as a new version that keeps its reports and their counts as tables; returns its path."""
    cells = materialize(count_cells(wh.fact))
    return write_version(spark, root, wh, {"report_cells": cells, "reports": report_rows(cells, wh, as_of)}, **options)[0]


def update_with_reports(spark: SparkSession, root: str, staging: DataFrame, updates: DataFrame, as_of: dt.datetime,
                        **options) -> str:
    """Publish a new version with a staging extract and then the status feed merged in; returns its path.

    The current version must come from this function or ``write_with_reports``.  Only fact rows whose key the
    extract or the feed names are merged, and the stored counts change by those rows; the reports are made from
    the counts.  Days of creation that the date dimension lacks are added to it.  The extract's rejects are kept.
    """
    version = latest_version(spark, root)
    wh = _current(spark, root)
    classified = materialize(classify_staging(staging))
    kept = kept_rows(classified)
    keys = kept.select("unique_key").unionByName(updates.select("unique_key")).distinct()
    before = materialize(wh.fact.join(keys, "unique_key", "left_semi"))
    merged = upsert_requests(Warehouse(before, wh.dim_complaint_type, wh.dim_borough, wh.dim_date), kept,
                             largest_id(wh.fact, "request_id"))
    after = materialize(merge_status_updates(merged.fact, updates))

    cells = materialize(change_cells(spark.read.parquet(f"{version}/report_cells"), before, after))
    days = cells.select(F.col("created_day").alias("created_date"), F.unix_date("created_day").alias("src_order"))
    untouched = wh.fact.join(keys, "unique_key", "left_anti")
    star = Warehouse(untouched.unionByName(after.select(*untouched.columns)), merged.dim_complaint_type, merged.dim_borough,
                     materialize(extend_dates(wh.dim_date, days)))
    extras = {"rejects": rejected_rows(classified), "report_cells": cells, "reports": report_rows(cells, star, as_of)}
    return write_version(spark, root, star, extras, spread=wh.fact, **options)[0]


def append_clean_feed(spark: SparkSession, updates: DataFrame, table: str) -> int:
    """Append the feed's messages not yet in the clean feed table at ``table``
    (one row per ``update_id``); returns how many were appended.  A rerun with the
    same feed appends nothing."""
    fresh = dedup_feed(updates).select(*FEED_COLUMNS)
    try:
        existing = spark.read.parquet(table).select("update_id")
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        existing = None
    if existing is not None:
        fresh = fresh.join(existing, "update_id", "left_anti")
    fresh = materialize(fresh)
    n = fresh.count()
    if n:
        fresh.write.mode("append").parquet(table)
    return n
