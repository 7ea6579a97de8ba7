"""Incremental merge of a cleaned staging extract into an existing star.

Instead of rebuilding, names of the extract are looked up in the existing
dimensions; names not yet present become new members numbered after the
dimension's largest id in order of first appearance.  Fact rows whose
``unique_key`` appears in the extract take the extract's values (keeping their
``request_id``); extract rows with new keys are appended with ids after the
fact's largest.  Running the same extract again changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import borough_code, category_of
from starforge.operators.clean import dedup_by_key
from starforge.operators.keys import dense_ids
from starforge.operators.reports import Warehouse
from starforge.operators.star import round_coordinates, with_calendar
from starforge.session import materialize

UPDATED_COLUMNS = ("created_date", "closed_date", "complaint_type_id", "borough_id", "descriptor",
                   "location_type", "incident_zip", "latitude", "longitude", "status")


def largest_id(df: DataFrame, col: str) -> int:
    """Largest id of a table (0 when empty); a single value brought to the driver."""
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0


def extend_dimension(dim: DataFrame, kept: DataFrame, name_col: str, kept_col: str, id_col: str,
                     extra: dict) -> tuple[DataFrame, DataFrame]:
    """(extended dimension, new members).  New members are the extract's names that
    match no dimension name exactly, numbered after the largest id by first
    ``src_order``; ``extra`` maps further dimension columns to expressions of the name."""
    known = dim.select(F.col(name_col).alias(kept_col)).distinct()
    fresh = kept.join(known, kept_col, "left_anti").groupBy(kept_col).agg(F.min("src_order").alias("_first"))
    top = largest_id(dim, id_col)
    numbered = dense_ids(fresh, "_first", "_rank")
    members = numbered.select(
        (F.col("_rank") + F.lit(top)).cast("int").alias(id_col),
        F.col(kept_col).alias(name_col),
        *[expr(F.col(kept_col)).alias(c) for c, expr in extra.items()],
    ).select(*dim.columns)
    return dim.unionByName(members), members


def extend_dates(dim: DataFrame, kept: DataFrame) -> DataFrame:
    """``dim`` with the creation dates of ``kept`` that it lacks, numbered after its largest id by first ``src_order``."""
    days = kept.select(F.to_date("created_date").alias("full_date"), "src_order").where("full_date IS NOT NULL")
    fresh = days.join(dim.select("full_date"), "full_date", "left_anti").groupBy("full_date").agg(F.min("src_order").alias("_first"))
    numbered = dense_ids(fresh, ["_first", "full_date"], "_rank")
    members = with_calendar(numbered.select((F.col("_rank") + largest_id(dim, "date_id")).cast("int").alias("date_id"), "full_date"))
    return dim.unionByName(members.select(*dim.columns))


def resolve(kept: DataFrame, dim: DataFrame, name_col: str, kept_col: str, id_col: str) -> DataFrame:
    """Add ``id_col`` looked up by exact name (the lowest id when a name repeats)."""
    ids = dim.groupBy(F.col(name_col).alias(kept_col)).agg(F.min(id_col).alias(id_col))
    return kept.join(ids, kept_col, "left")


@dataclass
class UpsertResult:
    fact: DataFrame
    dim_complaint_type: DataFrame
    dim_borough: DataFrame
    dim_date: DataFrame
    new_complaint_types: DataFrame
    new_boroughs: DataFrame


def upsert_requests(wh: Warehouse, kept: DataFrame, last_request_id: int | None = None) -> UpsertResult:
    """Merge cleaned extract rows ``kept`` (one per unique_key) into ``wh``.

    New requests are numbered after ``last_request_id``, by default the largest of the fact; pass it where
    ``wh.fact`` holds only the rows that the extract can touch.

    ``kept`` feeds both dimension extensions and the fact merge, so it is
    computed once and checkpointed.
    """
    kept = materialize(kept)
    dim_ct, new_ct = extend_dimension(
        wh.dim_complaint_type, kept, "complaint_type", "complaint_type", "complaint_type_id",
        {"category": category_of})
    dim_b, new_b = extend_dimension(
        wh.dim_borough, kept, "borough_name", "borough", "borough_id", {"borough_code": borough_code})
    rows = resolve(resolve(kept, dim_ct, "complaint_type", "complaint_type", "complaint_type_id"),
                   dim_b, "borough_name", "borough", "borough_id")
    updates = rows.select(
        "src_order", "unique_key", "created_date", "closed_date", "complaint_type_id", "borough_id",
        "descriptor", "location_type", "incident_zip", *round_coordinates("latitude", "longitude"), "status",
    )
    fact = wh.fact
    keys = fact.select("unique_key").distinct()
    matched = updates.join(keys, "unique_key", "left_semi")
    u = matched.select("unique_key", F.lit(True).alias("_hit"), *[F.col(c).alias("_u_" + c) for c in UPDATED_COLUMNS])
    merged = fact.join(u, "unique_key", "left").select(*[
        F.when(F.col("_hit"), F.col("_u_" + c)).otherwise(F.col(c)).alias(c) if c in UPDATED_COLUMNS else F.col(c)
        for c in fact.columns
    ])
    top = largest_id(fact, "request_id") if last_request_id is None else last_request_id
    fresh = dense_ids(updates.join(keys, "unique_key", "left_anti"), "src_order", "_rank")
    appended = fresh.withColumn("request_id", F.col("_rank") + F.lit(top)).select(*fact.columns)
    return UpsertResult(merged.unionByName(appended), dim_ct, dim_b, extend_dates(wh.dim_date, kept), new_ct, new_b)


COMPARED = ("created_date", "closed_date", "complaint_type", "borough", "descriptor", "location_type", "incident_zip",
            "latitude", "longitude", "status")


def extract_changes(kept: DataFrame, wh: Warehouse) -> DataFrame:
    """``unique_key, change, changed_columns`` of the requests that an extract would add or change, or
    that it lacks: ``added``, ``changed`` or ``missing``.

    ``kept`` are the extract's cleaned rows.  Of fact rows with one key the lowest request_id counts.
    ``changed_columns`` is comma-joined, in the order of ``COMPARED``, and null unless ``changed``.
    """
    new = kept.withColumns(dict(zip(("latitude", "longitude"), round_coordinates("latitude", "longitude"))))
    old = (
        dedup_by_key(wh.fact, "unique_key", "request_id")
        .join(wh.dim_complaint_type.select("complaint_type_id", "complaint_type"), "complaint_type_id", "left")
        .join(wh.dim_borough.select("borough_id", F.col("borough_name").alias("borough")), "borough_id", "left")
    )
    side = lambda df, name: df.select("unique_key", F.struct(*COMPARED).alias(name))
    both = side(new, "new").join(side(old, "old"), "unique_key", "full")
    differing = F.concat_ws(",", *(F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), c) for c in COMPARED))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "missing").when(differing != "", "changed")
    return both.select("unique_key", change.alias("change"), F.when(change == "changed", differing).alias("changed_columns")) \
        .where("change IS NOT NULL")
