"""DuckDB SQL fragments that restate the cleaning rules, used by the reference SQL
of the jobs (tests compare each job with its statement)."""

# White space of any kind at the ends of a value.
SQL_EDGE_WS = r"'^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$'"


def sql_strip(x: str) -> str:
    return f"regexp_replace({x}, {SQL_EDGE_WS}, '', 'g')"


def sql_null_token(x: str) -> str:
    return f"CASE WHEN {sql_strip(x)} IN ('', 'NULL', 'N/A') THEN NULL ELSE {x} END"


def sql_title(x: str) -> str:
    cased = r"\p{Lu}\p{Ll}\p{Lt}"
    return (
        f"array_to_string(list_transform(regexp_extract_all({sql_strip(x)}, "
        f"'[{cased}]+|[^{cased}]+'), lambda w: upper(w[1]) || lower(w[2:])), '')"
    )


def sql_ts(x: str) -> str:
    s = sql_strip(x)
    iso = r"'(\d{4}-\d{2}-\d{2})[T ](([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)'"
    us = r"'(\d{2})/(\d{2})/(\d{4}) (0[1-9]|1[0-2])(:[0-5]\d:[0-5]\d) (AM|PM)'"
    h24 = (
        f"lpad(CAST(CAST(regexp_extract({s}, {us}, 4) AS INTEGER) % 12 "
        f"+ CASE WHEN regexp_extract({s}, {us}, 6) = 'PM' THEN 12 ELSE 0 END AS VARCHAR), 2, '0')"
    )
    return (
        f"CASE WHEN regexp_full_match({s}, {iso}) THEN TRY_CAST(regexp_extract({s}, {iso}, 1) || ' ' "
        f"|| regexp_extract({s}, {iso}, 2) AS TIMESTAMP) "
        f"WHEN regexp_full_match({s}, {us}) THEN TRY_CAST(regexp_extract({s}, {us}, 3) || '-' "
        f"|| regexp_extract({s}, {us}, 1) || '-' || regexp_extract({s}, {us}, 2) || ' ' || {h24} "
        f"|| regexp_extract({s}, {us}, 5) AS TIMESTAMP) END"
    )


def sql_number(x: str) -> str:
    s = sql_strip(x)
    return (
        rf"CASE WHEN regexp_full_match({s}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') "
        f"THEN TRY_CAST({s} AS DOUBLE) END"
    )


def sql_zip(x: str) -> str:
    return f"coalesce(nullif(regexp_extract({x}, '[0-9]{{5}}'), ''), 'Unknown')"


def sql_borough(x: str) -> str:
    up = f"upper({sql_strip(f'coalesce({sql_null_token(x)}, {chr(39)}Unspecified{chr(39)})')})"
    return (
        f"CASE {up} WHEN 'MANHATTAN' THEN 'Manhattan' WHEN 'BROOKLYN' THEN 'Brooklyn' "
        f"WHEN 'QUEENS' THEN 'Queens' WHEN 'BRONX' THEN 'Bronx' WHEN 'STATEN ISLAND' THEN 'Staten Island' "
        f"WHEN 'STATEN_ISLAND' THEN 'Staten Island' WHEN 'UNSPECIFIED' THEN 'Unknown' ELSE {up} END"
    )


def sql_borough_code(x: str) -> str:
    return (
        f"CASE {x} WHEN 'Manhattan' THEN 'MN' WHEN 'Brooklyn' THEN 'BK' WHEN 'Queens' THEN 'QN' "
        f"WHEN 'Bronx' THEN 'BX' WHEN 'Staten Island' THEN 'SI' ELSE 'UN' END"
    )


def sql_category(x: str) -> str:
    low = f"lower({x})"
    return (
        f"CASE WHEN contains({low}, 'noise') THEN 'Noise' "
        f"WHEN contains({low}, 'parking') OR contains({low}, 'blocked driveway') THEN 'Parking' "
        f"WHEN contains({low}, 'sanitation') OR contains({low}, 'dirty') OR contains({low}, 'rodent') "
        f"THEN 'Sanitation' "
        f"WHEN contains({low}, 'water') OR contains({low}, 'plumbing') OR contains({low}, 'heating') "
        f"THEN 'Infrastructure' "
        f"WHEN contains({low}, 'street') OR contains({low}, 'sidewalk') OR contains({low}, 'traffic') "
        f"THEN 'Transportation' "
        f"WHEN contains({low}, 'vehicle') OR contains({low}, 'taxi') THEN 'Vehicle' ELSE 'Other' END"
    )
