"""Column expressions built only from Spark's built-in functions.

Everything here returns a ``Column`` and runs inside the JVM (whole-stage
code generation where Spark supports it); nothing calls back into Python.
"""
from starforge.functions.lookup import borough_code, canonical_borough, category_of
from starforge.functions.parse import parse_decimal_degrees, parse_timestamp, zip5
from starforge.functions.text import (
    normalize_address,
    null_if_token,
    strip_ws,
    title_case,
    upper_or_unknown,
)

__all__ = [
    "borough_code", "canonical_borough", "category_of",
    "normalize_address", "null_if_token", "parse_decimal_degrees", "parse_timestamp",
    "strip_ws", "title_case", "upper_or_unknown", "zip5",
]
