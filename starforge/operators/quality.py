"""Integrity checks of a star schema.

Parquet tables do not enforce keys or NOT NULL, so each constraint is a job.
Every check returns ``table_name, rule, violations`` with one row per rule,
zero-violation rules included, and has a companion that lists the offending
keys or rows.  Each table is scanned once per check family: all null counts of
a table come from one aggregate, all length and range counts from another.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge import config


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stack(agg_row: DataFrame, table_name: str, rules: list[str]) -> DataFrame:
    """Turn a one-row aggregate with one column per rule into rule rows."""
    pairs = ", ".join(f"'{r}', `{r}`" for r in rules)
    return agg_row.selectExpr(
        f"'{table_name}' AS table_name", f"stack({len(rules)}, {pairs}) AS (rule, violations)"
    ).select("table_name", "rule", F.col("violations").cast("bigint").alias("violations"))


def check_not_null(tables: Mapping[str, DataFrame], names: Mapping[str, str],
                   rules: Mapping[str, tuple] = config.NOT_NULL_RULES) -> DataFrame:
    """Rows where a required column is NULL, per column (rule ``not_null:<column>``).

    ``tables`` maps logical table names to frames, ``names`` maps them to the names
    reported in ``table_name``.
    """
    parts = []
    for table, cols in rules.items():
        df = tables[table]
        aggs = [F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in cols]
        parts.append(_stack(df.agg(*aggs), names[table], [f"not_null:{c}" for c in cols]))
    return _union(parts)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """``key, occurrences`` of every non-null key value held by more than one row."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_unique(tables: Mapping[str, DataFrame], names: Mapping[str, str],
                 rules: Mapping[str, tuple] = config.UNIQUE_RULES) -> DataFrame:
    """Distinct non-null key values on more than one row (rule ``unique:<column>``)."""
    parts = []
    for table, cols in rules.items():
        for c in cols:
            n = duplicate_keys(tables[table], c).agg(F.count(F.lit(1)).alias("violations"))
            parts.append(n.select(
                F.lit(names[table]).alias("table_name"), F.lit(f"unique:{c}").alias("rule"), "violations"
            ))
    return _union(parts)


def orphan_rows(fact: DataFrame, dim: DataFrame, column: str, dim_key: str) -> DataFrame:
    """Fact rows whose non-null ``column`` matches no ``dim_key`` of ``dim``."""
    keys = dim.select(F.col(dim_key).alias(column)).distinct()
    return fact.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_foreign_keys(tables: Mapping[str, DataFrame], names: Mapping[str, str],
                       rules: Mapping[str, tuple] = config.FOREIGN_KEY_RULES,
                       fact_table: str = "service_requests") -> DataFrame:
    """Fact rows whose id points at no dimension row (rule ``fk:<column>``); NULL ids pass.

    The fact is first reduced to one row per id value with its row count, so the
    anti join runs on distinct ids only.
    """
    fact = tables[fact_table]
    parts = []
    for column, (dim_table, dim_key) in rules.items():
        per_id = fact.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        keys = tables[dim_table].select(F.col(dim_key).alias(column)).distinct()
        bad = per_id.join(keys, column, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
        parts.append(bad.select(
            F.lit(names[fact_table]).alias("table_name"), F.lit(f"fk:{column}").alias("rule"),
            F.col("violations").cast("bigint").alias("violations"),
        ))
    return _union(parts)


def check_bounds(tables: Mapping[str, DataFrame], names: Mapping[str, str],
                 lengths: Mapping[str, dict] = config.LENGTH_RULES,
                 ranges: Mapping[str, dict] = config.RANGE_RULES) -> DataFrame:
    """Length limits (``max_length:<column>:<limit>``, in characters) and inclusive value
    ranges (``range:<column>``); NULL never violates."""
    parts = []
    for table in dict.fromkeys([*lengths, *ranges]):
        rules, aggs = [], []
        for c, limit in lengths.get(table, {}).items():
            rule = f"max_length:{c}:{limit}"
            rules.append(rule)
            aggs.append(F.count_if(F.length(c) > limit).alias(rule))
        for c, (lo, hi) in ranges.get(table, {}).items():
            rule = f"range:{c}"
            rules.append(rule)
            aggs.append(F.count_if(~F.col(c).between(lo, hi)).alias(rule))
        parts.append(_stack(tables[table].agg(*aggs), names[table], rules))
    return _union(parts)


def quality_audit(tables: Mapping[str, DataFrame], names: Mapping[str, str]) -> DataFrame:
    """All checks in one report, with ``passed = violations == 0``."""
    checks = _union([
        check_not_null(tables, names),
        check_unique(tables, names),
        check_foreign_keys(tables, names),
        check_bounds(tables, names),
    ])
    return checks.withColumn("passed", F.col("violations") == 0)


class QualityError(RuntimeError):
    """Raised when an audit finds violations and the run is configured to fail."""


def failed_rules(audit_rows) -> list[str]:
    """``table.rule (n)`` for every failed row of collected audit rows."""
    return [f"{r['table_name']}.{r['rule']} ({r['violations']})" for r in audit_rows if not r["passed"]]
