"""Dictionary lookups and keyword rules as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.config import (
    BOROUGH_CODES,
    BOROUGH_NAMES,
    CATEGORY_RULES,
    DEFAULT_BOROUGH_CODE,
    DEFAULT_CATEGORY,
    MISSING_BOROUGH,
)
from starforge.functions.text import _col, null_if_token, strip_ws


def _map_literal(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def canonical_borough(c: Column | str, names: dict = BOROUGH_NAMES) -> Column:
    """Null tokens and NULL -> 'Unspecified'; strip; upper-case; recode known spellings.

    Unknown spellings stay upper-cased, so 'Unknown' becomes 'UNKNOWN' and 'Yonkers'
    becomes 'YONKERS'.
    """
    raw = F.coalesce(null_if_token(c), F.lit(MISSING_BOROUGH))
    up = F.upper(strip_ws(raw))
    return F.coalesce(F.try_element_at(_map_literal(names), up), up)


def borough_code(name: Column | str, codes: dict = BOROUGH_CODES,
                 default: str = DEFAULT_BOROUGH_CODE) -> Column:
    """Two-letter code of a canonical borough name, else ``default``."""
    return F.coalesce(F.try_element_at(_map_literal(codes), _col(name)), F.lit(default))


def category_of(complaint_type: Column | str, rules=CATEGORY_RULES,
                default: str = DEFAULT_CATEGORY) -> Column:
    """Category of a complaint type: the first rule with a keyword contained in the
    lower-cased type wins."""
    low = F.lower(_col(complaint_type))
    expr = None
    for label, keywords in rules:
        cond = None
        for kw in keywords:
            hit = low.contains(kw)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)
