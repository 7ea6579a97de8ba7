"""Approximate answers with bounded memory and stated error."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.reports import Warehouse, category_stats, closed_durations
from starforge.session import materialize


def approx_distinct(df: DataFrame, group: str, value: str, out: str, rsd: float = 0.01) -> DataFrame:
    """``group, out``: HyperLogLog++ estimate of the distinct ``value``s per group.

    A relative standard deviation of 1% keeps estimates well inside 5% of the
    exact count; each task keeps a fixed-size register array per group.
    """
    return df.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.approx_count_distinct(value, rsd).cast("bigint").alias(out)
    )


def approx_percentiles(wh: Warehouse, accuracy: int = 10_000) -> DataFrame:
    """``category, closed_requests, p50_hours, p90_hours`` with ``percentile_approx``:
    rank error at most ``1/accuracy`` of the count, memory bounded by ``accuracy``."""
    rows = closed_durations(wh)
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("closed_requests"),
        F.percentile_approx("hours", [0.5, 0.9], accuracy).alias("_p"),
    ).select("category", "closed_requests", F.col("_p")[0].alias("p50_hours"), F.col("_p")[1].alias("p90_hours"))


def _misra_gries(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most ``k`` counters: subtract the (k+1)-th largest count from all and
    drop counters that are no longer positive (the mergeable Misra-Gries step)."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def _summaries(column: str, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        n = 0
        for b in batches:
            vals = b[column].dropna()
            n += len(vals)
            summary = _misra_gries(summary.add(vals.value_counts(), fill_value=0).astype("int64"), k)
        out = pd.DataFrame({"item": summary.index.astype(str), "cnt": summary.values.astype("int64")})
        yield pd.concat([out, pd.DataFrame({"item": [None], "cnt": [n]})], ignore_index=True)
    return run


def frequent_items(df: DataFrame, column: str, support: float = 0.005, error: float = 0.0005) -> DataFrame:
    """``<column>, est_requests``: items holding at least ``support`` of the non-null rows.

    One pass: each task folds its rows into a Misra-Gries summary of
    ``k = 2 / error`` counters (constant memory), the summaries are merged by a
    sum per item followed by one more reduction to ``k`` counters.  Estimates
    undercount by at most ``n / (k + 1)`` (under half of ``error * n``); an item
    is reported when its estimate reaches ``(support - error) * n``, so every
    item at ``support`` is found and none below ``support - 2 * error`` is.
    """
    k = int(2 / error)
    summaries = df.select(column).mapInPandas(_summaries(column, k), "item string, cnt long")
    # at most k + 1 rows per task: small, computed once
    summaries = materialize(summaries)
    n = summaries.where(F.col("item").isNull()).agg(F.sum("cnt")).first()[0] or 0
    merged = summaries.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("cnt").alias("cnt"))
    # the (k+1)-th largest merged count (0 when there are at most k items)
    top = merged.orderBy(F.desc("cnt")).limit(k + 1).agg(F.count(F.lit(1)), F.min("cnt")).first()
    cut = top[1] if top[0] > k else 0
    est = F.col("cnt") - F.lit(cut)
    return merged.where(est >= (support - error) * n).select(
        F.col("item").alias(column), est.cast("bigint").alias("est_requests")
    )


def sample_rows(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows kept independently with probability ``fraction``, decided by a seeded hash
    of ``key``: the same seed keeps the same rows however the data is split."""
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(buckets))
    return df.where(h < int(round(fraction * buckets)))


def sampled_category_share(wh: Warehouse, fraction: float = 0.05, seed: int = 20240101) -> DataFrame:
    """``category, sampled_rows, est_pct`` from a reproducible sample of the fact."""
    sampled = Warehouse(sample_rows(wh.fact, "request_id", fraction, seed), wh.dim_complaint_type,
                        wh.dim_borough, wh.dim_date)
    stats = category_stats(sampled).withColumnRenamed("total_requests", "sampled_rows")
    total = F.sum("sampled_rows").over(Window.partitionBy())
    return stats.select("category", "sampled_rows", (F.col("sampled_rows") * 100.0 / total).alias("est_pct"))
