"""Cleaning of raw staging rows.

The central step is :func:`classify_staging`: it applies every cleaning rule in
one projection and tags each staging row with the first rule it breaks (or NULL
when it is kept).  Kept rows and rejects are two filters of that one frame, so
``kept + rejected == extracted`` holds by construction.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starforge import config
from starforge.functions import (
    borough_code,
    canonical_borough,
    category_of,
    null_if_token,
    parse_decimal_degrees,
    parse_timestamp,
    title_case,
    zip5,
)

CLEAN_COLUMNS = (
    "src_order", "unique_key", "created_date", "closed_date", "complaint_type", "category",
    "descriptor", "location_type", "incident_zip", "borough", "borough_code", "latitude",
    "longitude", "status",
)

# Raw staging columns carried next to the cleaned ones for staging-level reports.
PASSTHROUGH_COLUMNS = ("agency", "incident_address", "open_data_channel_type")


def normalize_column_name(name: str) -> str:
    """'  Complaint Type ' -> 'complaint_type': strip, lower-case, spaces to '_'."""
    return name.strip().lower().replace(" ", "_")


def normalize_column_name_expr(c: Column) -> Column:
    """Column form of :func:`normalize_column_name`."""
    from starforge.functions.text import strip_ws

    return F.replace(F.lower(strip_ws(c)), F.lit(" "), F.lit("_"))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`normalize_column_name`; two names that collide raise."""
    names = [normalize_column_name(c) for c in df.columns]
    seen = set()
    for raw, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"column {raw!r} collides with another column as {new!r}")
        seen.add(new)
    return df.toDF(*names)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def normalize_null_tokens(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Null out empty, blank, 'NULL' and 'N/A' values in the text columns, in one projection."""
    cols = list(columns) if columns is not None else string_columns(df)
    return df.withColumns({c: null_if_token(F.col(c)) for c in cols})


def first_per_key(df: DataFrame, key: str = "unique_key", order: str = "src_order") -> DataFrame:
    """One column, ``order``: the lowest ``order`` value of each non-null ``key``.

    A hash aggregate with map-side partial aggregation, so a key held by a large
    share of the rows still shuffles only one partial minimum per map task.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(order).alias(order))
        .select(order)
    )


def dedup_by_key(df: DataFrame, key: str = "unique_key", order: str = "src_order") -> DataFrame:
    """Keep, per non-null ``key`` (compared exactly), the row with the lowest ``order``.

    The kept rows are found with a semi join on ``order``, a unique column, so the
    join shuffle is even however skewed ``key`` is.
    """
    return df.join(first_per_key(df, key, order), order, "left_semi")


def classify_staging(staging: DataFrame, passthrough: Iterable[str] = PASSTHROUGH_COLUMNS,
                     one_per_key: bool = True) -> DataFrame:
    """Clean every staging row and tag it with ``reason``, the first rule it breaks.

    Rules, in order: missing_required (unique_key, created_date or complaint_type
    missing), duplicate_key (a lower src_order of the same key passed the first
    rule), bad_created_date (created_date does not parse), out_of_range (a
    coordinate outside its range), too_long (a text over its length limit).
    ``reason`` is NULL for kept rows.  Without ``one_per_key`` repeated keys break no
    rule and every delivery stays.  The result has the columns of
    ``CLEAN_COLUMNS``, the raw ``passthrough`` columns and ``reason``.
    """
    passthrough = [c for c in passthrough if c in staging.columns]
    raw = normalize_null_tokens(staging)
    if "location_type" not in raw.columns:
        raw = raw.withColumn("location_type", F.lit(None).cast("string"))

    missing = F.lit(False)
    for c in config.REQUIRED_COLUMNS:
        missing = missing | F.col(c).isNull()
    raw = raw.withColumn("_missing", missing)
    if one_per_key:
        firsts = first_per_key(raw.where(~F.col("_missing"))).withColumn("_first", F.lit(True))
        tagged = raw.join(firsts, "src_order", "left")
    else:
        tagged = raw.withColumn("_first", F.lit(True))

    unknown = F.lit(config.UNKNOWN)
    borough = canonical_borough("borough")
    cleaned = tagged.select(
        "src_order",
        "unique_key",
        parse_timestamp("created_date").alias("created_date"),
        parse_timestamp("closed_date").alias("closed_date"),
        title_case("complaint_type").alias("complaint_type"),
        title_case(F.coalesce("descriptor", unknown)).alias("descriptor"),
        "location_type",
        zip5("incident_zip").alias("incident_zip"),
        borough.alias("borough"),
        parse_decimal_degrees("latitude").alias("latitude"),
        parse_decimal_degrees("longitude").alias("longitude"),
        title_case(F.coalesce("status", unknown)).alias("status"),
        *passthrough,
        "_missing",
        F.coalesce("_first", F.lit(False)).alias("_first"),
    ).withColumns({
        "category": category_of("complaint_type"),
        "borough_code": borough_code("borough"),
    })

    lat_lo, lat_hi = config.LATITUDE_RANGE
    lon_lo, lon_hi = config.LONGITUDE_RANGE
    out_of_range = ~F.coalesce(F.col("latitude").between(lat_lo, lat_hi), F.lit(True)) | ~F.coalesce(
        F.col("longitude").between(lon_lo, lon_hi), F.lit(True)
    )
    too_long = F.lit(False)
    for c, limit in config.CLEAN_LENGTH_LIMITS.items():
        too_long = too_long | F.coalesce(F.length(c) > limit, F.lit(False))
    reason = (
        F.when(F.col("_missing"), "missing_required")
        .when(~F.col("_first"), "duplicate_key")
        .when(F.col("created_date").isNull(), "bad_created_date")
        .when(out_of_range, "out_of_range")
        .when(too_long, "too_long")
    )
    return cleaned.withColumn("reason", reason).select(*CLEAN_COLUMNS, *passthrough, "reason")


def kept_rows(classified: DataFrame, columns: Iterable[str] = CLEAN_COLUMNS) -> DataFrame:
    """Cleaned rows that break no rule."""
    return classified.where(F.col("reason").isNull()).select(*columns)


def rejected_rows(classified: DataFrame) -> DataFrame:
    """``src_order, unique_key, reason`` of every row set aside."""
    return classified.where(F.col("reason").isNotNull()).select("src_order", "unique_key", "reason")


def clean_requests(staging: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept cleaned rows, rejects) of a staging extract."""
    classified = classify_staging(staging)
    return kept_rows(classified), rejected_rows(classified)


def drop_missing_required(df: DataFrame, cols=config.REQUIRED_COLUMNS) -> DataFrame:
    """Rows whose required columns all hold a value (only true NULLs count as missing)."""
    return df.na.drop(subset=list(cols))


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace NULLs in the given text columns by their defaults."""
    return df.na.fill({c: v for c, v in defaults.items() if c in df.columns})


def project_existing(df: DataFrame, cols) -> DataFrame:
    """The listed columns that exist, in the listed order."""
    return df.select(*[c for c in cols if c in df.columns])


def conform_types(df: DataFrame, ddl: str) -> DataFrame:
    """Project to a target schema (Spark DDL): each column is ``try_cast`` to its type
    (decimals round half up), and a column absent from ``df`` becomes a typed NULL."""
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(ddl)
    return df.select(*[
        (F.col(f.name).try_cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def canonicalize_values(df: DataFrame, col: str, mapping: dict) -> DataFrame:
    """Strip and upper-case ``col``, then recode whole values found in ``mapping``;
    other values pass through upper-cased."""
    from starforge.functions.lookup import _map_literal
    from starforge.functions.text import strip_ws

    up = F.upper(strip_ws(col))
    return df.withColumn(col, F.coalesce(F.try_element_at(_map_literal(mapping), up), up))


def lookup_code(df: DataFrame, col: str, mapping: dict, default: str, out: str) -> DataFrame:
    """Add ``out`` = ``mapping[col]``, or ``default`` when the value is not a key."""
    from starforge.functions.lookup import _map_literal

    return df.withColumn(out, F.coalesce(F.try_element_at(_map_literal(mapping), F.col(col)), F.lit(default)))


def calendar_attributes(df: DataFrame, col: str, prefix: str = "") -> DataFrame:
    """Add date, year, month, English day name and weekend flag of a timestamp column."""
    from starforge.functions import day_name, is_weekend

    d = F.to_date(col)
    return df.withColumns({
        f"{prefix}full_date": d, f"{prefix}year": F.year(d), f"{prefix}month": F.month(d),
        f"{prefix}day_of_week": day_name(d), f"{prefix}is_weekend": is_weekend(d),
    })


def resolve_keys(df: DataFrame, dim: DataFrame, left_on: str, right_on: str, id_col: str) -> DataFrame:
    """Look up ``id_col`` of ``dim`` by ``df[left_on] == dim[right_on]``, keeping unmatched rows."""
    ids = dim.select(F.col(right_on).alias(left_on), id_col)
    return df.join(ids, left_on, "left")
