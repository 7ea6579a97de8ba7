"""Likely duplicate reports of one incident, and geographic hotspots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import normalize_address
from starforge.operators.graph import connected_components
from starforge.operators.sequence import in_sessions, session_slices
from starforge.session import materialize


def duplicate_incident_groups(kept: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """``src_order, group_id, group_size`` for requests in groups of two or more.

    Two requests are linked when they are at most ``window_seconds`` apart and share
    an address, or share a complaint type and coordinates rounded to 4 decimals.
    Within one address (or type and place), sorting by time makes every link a
    chain of consecutive links, so the linked sets are the runs of rows with gaps
    of at most ``window_seconds`` (``session_slices``), and no pairs are enumerated.
    A run is named by one of its requests.  Groups are the connected components of
    runs that share a request; runs of a single request link nothing and are left out.
    """
    # the narrow projection feeds two kinds of runs; compute it once
    rows = materialize(kept.select(
        "src_order", "created_date", "complaint_type",
        normalize_address("incident_address").alias("address"),
        F.round(F.col("latitude").cast("decimal(38,20)"), 4).alias("lat4"),
        F.round(F.col("longitude").cast("decimal(38,20)"), 4).alias("lon4"),
    ))
    member = rows
    for run, keys in (("a", ["address"]), ("g", ["complaint_type", "lat4", "lon4"])):
        located = reduce(Column.__and__, (F.col(k).isNotNull() for k in keys if k != "complaint_type"))
        slices = session_slices(rows.where(located), keys, "created_date", "src_order", window_seconds, run)
        member = in_sessions(member, slices.where(F.col(f"{run}_rows") > 1), keys, "created_date", window_seconds)
    member = materialize(member.where("a IS NOT NULL OR g IS NOT NULL").select("src_order", "a", "g"))
    edges = member.where("a != g").select(F.col("a").alias("src"), F.col("g").alias("dst")).distinct()
    comps = connected_components(edges.select(F.explode(F.array("src", "dst")).alias("node")), edges)
    labelled = member.select("src_order", F.coalesce("a", "g").alias("node")).join(comps, "node", "left").select(
        "src_order", F.coalesce("component", "node").alias("component"))
    sizes = labelled.groupBy("component").agg(
        F.min("src_order").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return labelled.join(sizes, "component").select("src_order", "group_id", "group_size")


def _cell_id(y, x):
    """A cell id unique across the grid (rows of 2^32 cells)."""
    return y * F.lit(1 << 32) + x


def geo_hotspots(kept: DataFrame, cell_degrees: float = 0.005, sigmas: float = 3.0,
                 min_requests: int = 5) -> DataFrame:
    """Clusters of adjacent dense grid cells.

    Coordinates are snapped to square cells of ``cell_degrees``; a cell is dense
    when its request count is at least ``min_requests`` and at least
    ``sigmas`` standard deviations above the mean cell count; dense cells that
    touch (including diagonally) form one hotspot.  Returns ``hotspot_id`` (its
    smallest cell id), ``cells``, ``requests``, the request-weighted centre and the
    bounding box, largest first.
    """
    pts = materialize(kept.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.floor(F.col("latitude") / cell_degrees).cast("long").alias("cy"),
        F.floor(F.col("longitude") / cell_degrees).cast("long").alias("cx"),
        "latitude", "longitude",
    ))
    cells = pts.groupBy("cy", "cx").agg(
        F.count(F.lit(1)).alias("n"), F.sum("latitude").alias("slat"), F.sum("longitude").alias("slon"))
    stats = cells.agg(F.avg("n"), F.stddev_pop("n")).first()
    mean, sd = (stats[0] or 0.0), (stats[1] or 0.0)
    hot = cells.where((F.col("n") >= min_requests) & (F.col("n") >= mean + sigmas * sd))
    # a cell id unique across the grid: rows of 2^32 cells
    hot = hot.withColumn("node", _cell_id(F.col("cy"), F.col("cx")))
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                        for dy in (-1, 0, 1) for dx in (-1, 0, 1) if (dy, dx) != (0, 0)])
    near = hot.select("node", "cy", "cx", F.explode(offsets).alias("o")).select(
        F.col("node").alias("src"), _cell_id(F.col("cy") + F.col("o.dy"), F.col("cx") + F.col("o.dx")).alias("dst"))
    edges = near.join(hot.select(F.col("node").alias("dst")), "dst")
    comps = connected_components(hot.select("node"), edges)
    spots = hot.join(comps, "node").groupBy("component").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("n").alias("requests"),
        (F.sum("slat") / F.sum("n")).alias("center_latitude"),
        (F.sum("slon") / F.sum("n")).alias("center_longitude"),
        (F.min("cy") * cell_degrees).alias("min_latitude"), ((F.max("cy") + 1) * cell_degrees).alias("max_latitude"),
        (F.min("cx") * cell_degrees).alias("min_longitude"), ((F.max("cx") + 1) * cell_degrees).alias("max_longitude"),
    )
    return spots.select(F.col("component").alias("hotspot_id"), "cells", "requests", "center_latitude",
                        "center_longitude", "min_latitude", "max_latitude", "min_longitude", "max_longitude") \
        .orderBy(F.desc("requests"), "hotspot_id")

