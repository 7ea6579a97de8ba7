"""Full refresh: raw staging to a validated, published star schema.

Storage layout under a warehouse root::

    <root>/v=<version>/dim_complaint_type/   Parquet
    <root>/v=<version>/dim_borough/
    <root>/v=<version>/dim_date/
    <root>/v=<version>/service_requests/     Parquet, laid out for lookups by time, borough or type
    <root>/v=<version>/rejects/              rows set aside, with the rule they broke
    <root>/v=<version>/audit/                the integrity report
    <root>/v=<version>/extract/              the flat CSV extract
    <root>/v=<version>/manifest/             each table's row count and folder, written last
    <root>/v=<version>/withdrawn/            only if the version was taken back

A version is published when its manifest exists: the manifest is written only
after every table has been written, so a run that stops half-way leaves a
version without a manifest, which readers ignore, and the previous star stays
current.  Readers take the newest version that has a manifest and was not withdrawn.
Tables of a version are never modified after they are written, so returning to an
earlier version loads nothing.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.clean import normalize_columns
from starforge.operators.keys import dense_ids
from starforge.operators.quality import QualityError, failed_rules, quality_audit
from starforge.operators.reports import Warehouse, table_row_counts
from starforge.operators.star import Star, build_star
from starforge.plans import export, layout, views
from starforge.session import checkpoint_root
from starforge.sources.csv_files import EXPORT_COLUMNS, ingest_csv

WAREHOUSE_CONF = "spark.starforge.warehouse.dir"
IDENTITY_NAMES = {t: t for t in ("dim_complaint_type", "dim_borough", "dim_date", "service_requests")}


def warehouse_root(spark: SparkSession) -> str:
    """The warehouse root: ``spark.starforge.warehouse.dir``, else a folder under the
    shared checkpoint folder."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    return root.rstrip("/") if root else checkpoint_root(spark).rstrip("/") + "/starforge-warehouse"


def _read_marks(spark: SparkSession, root: str, kind: str) -> DataFrame | None:
    """The small JSON files called ``kind`` of all versions, or None where there are none."""
    try:
        return spark.read.option("basePath", root).json(f"{root}/v=*/{kind}")
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest published version under ``root`` that was not withdrawn, or None."""
    published, withdrawn = _read_marks(spark, root, "manifest"), _read_marks(spark, root, "withdrawn")
    if published is None:
        return None
    if withdrawn is not None:
        published = published.join(withdrawn.select("v"), "v", "left_anti")
    newest = published.agg(F.max("v")).first()[0]
    return None if newest is None else f"{root}/v={newest}"


def table_folders(spark: SparkSession, version: str) -> dict[str, str]:
    """Table -> Parquet folder of a published version."""
    root = version.rsplit("/", 1)[0]
    return {r.table_name: f"{root}/{r.folder}" for r in spark.read.json(f"{version}/manifest").collect()}


def _read_tables(spark: SparkSession, folders: dict[str, str]) -> Warehouse:
    return Warehouse(*(spark.read.parquet(folders[t]) for t in views.TABLES))


def read_star(spark: SparkSession, version: str) -> Warehouse:
    """The four tables of a published version."""
    return _read_tables(spark, table_folders(spark, version))


def publish_version(spark: SparkSession, version: str, folders: dict[str, str], register: bool = True) -> dict[str, int]:
    """Publish the tables in ``folders`` (all under the root of ``version``) as ``version``: write its manifest and,
    with ``register``, point the report views at them.  Returns the row counts."""
    root = version.rsplit("/", 1)[0]
    counts = {r["table_name"]: r["row_count"] for r in table_row_counts(_read_tables(spark, folders).tables()).collect()}
    rows = [(t, n, folders[t].removeprefix(root + "/")) for t, n in sorted(counts.items())]
    spark.createDataFrame(rows, "table_name string, row_count bigint, folder string") \
        .coalesce(1).write.mode("error").json(f"{version}/manifest")
    if register:
        views.publish_views(spark, folders)
    return counts


def withdraw_latest(spark: SparkSession, root: str, reason: str) -> str:
    """Take back the newest version after a bad load: the one before it becomes current again, for the report
    views as well as for later merges.  Returns the path of the version now current.

    The withdrawn tables stay in place; ``reason`` is kept beside them.
    """
    bad = latest_version(spark, root)
    kept = _read_marks(spark, root, "manifest")
    if bad is None or kept.select("v").distinct().count() < 2:
        raise RuntimeError(f"no earlier version under {root} to return to")
    spark.createDataFrame([(reason,)], "reason string").coalesce(1).write.mode("error").json(f"{bad}/withdrawn")
    current = latest_version(spark, root)
    views.publish_views(spark, table_folders(spark, current))
    return current


@dataclass
class RefreshResult:
    version: str
    warehouse: Warehouse
    rejects: DataFrame
    audit: list
    row_counts: dict


def new_version(root: str) -> str:
    """Path of a version to be written now."""
    return f"{root}/v={int(time.time() * 1e6)}"


def write_version(spark: SparkSession, root: str, wh: Warehouse, extras: dict | None = None,
                  write_extract: bool = True, publish: bool = True, validate=None,
                  spread: DataFrame | None = None) -> tuple[str, Warehouse, dict]:
    """Write the four tables (plus ``extras``: name -> DataFrame) as a new version of
    ``root``, then the manifest that publishes it; optionally point the report views at it.
    ``validate`` gets the written tables before anything is published and returns
    further tables to keep; if it raises, the version stays unpublished.  ``spread``: see
    ``layout.write_indexed_fact``.  Returns the version path, the tables read back, and row counts."""
    version = new_version(root)
    folders = {t: f"{version}/{t}" for t in views.TABLES}
    for name, df in {**wh.tables(), **(extras or {})}.items():
        if name == "service_requests":
            layout.write_indexed_fact(df, folders[name], spread)
        else:
            df.write.mode("error").parquet(f"{version}/{name}")
    written = _read_tables(spark, folders)
    for name, df in (validate(written) if validate else {}).items():
        df.write.mode("error").parquet(f"{version}/{name}")
    if write_extract:
        export.write_extract(export.denormalize(written), f"{version}/extract", mode="error")
    return version, written, publish_version(spark, version, folders, publish)


def refresh_star(spark: SparkSession, staging: DataFrame, root: str, fail_on_violation: bool = True,
                 publish: bool = True, write_extract: bool = True) -> RefreshResult:
    """Clean ``staging``, build the star, validate it, write it as a new version and
    publish it (report views and flat extract included).  Column names may be raw headers, such as ``Unique Key``.

    Validation reads the written tables before they are published.  With
    ``fail_on_violation`` a failed rule raises :class:`QualityError` and nothing is
    published, so the previous version stays current.
    """
    star: Star = build_star(normalize_columns(staging))
    audit = []

    def validate(written: Warehouse) -> dict[str, DataFrame]:
        audit.extend(audit_star(written, fail_on_violation))
        return {"audit": spark.createDataFrame(audit, "table_name string, rule string, violations bigint, passed boolean")}

    tables = star.tables()
    wh = Warehouse(star.fact, tables["dim_complaint_type"], tables["dim_borough"], tables["dim_date"])
    version, written, counts = write_version(spark, root, wh, {"rejects": star.rejects}, write_extract, publish, validate)
    return RefreshResult(version, written, spark.read.parquet(f"{version}/rejects"), audit, counts)


def audit_star(written: Warehouse, fail_on_violation: bool = True) -> list:
    """Rows of the integrity report; with ``fail_on_violation`` a failed rule raises :class:`QualityError`."""
    audit = quality_audit(written.tables(), IDENTITY_NAMES).collect()
    failed = failed_rules(audit)
    if failed and fail_on_violation:
        raise QualityError("star failed validation: " + ", ".join(failed))
    return audit


def refresh_from_exports(spark: SparkSession, exports: str, root: str, corrupt_path: str | None = None) -> RefreshResult:
    """``refresh_star`` from the CSV export files under ``exports``.

    Records count as delivered in the order of file names and lines, however the files are read, so a
    second run gives the same ids.  Malformed records are written to ``corrupt_path``.
    """
    records = ingest_csv(spark, exports, corrupt_path, EXPORT_COLUMNS, numbered=True)
    return refresh_star(spark, dense_ids(records, ["file_name", "line_no"], "src_order").drop("file_name", "line_no"), root)
