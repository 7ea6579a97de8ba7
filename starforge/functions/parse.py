"""Parsing of timestamps, coordinates and ZIP codes from raw text.

Every parser is total: text that does not match the accepted forms gives NULL,
never an error, whatever ``spark.sql.ansi.enabled`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.config import UNKNOWN
from starforge.functions.text import _col, strip_ws

# ISO-like forms: 'yyyy-MM-ddTHH:mm:ss' or 'yyyy-MM-dd HH:mm:ss', optional 1-6 digit fraction.
_ISO = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
# US form: 'MM/dd/yyyy hh:mm:ss AM' or 'PM', 12-hour clock.
_US = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2})(:\d{2}:\d{2}) ([AP]M)$"

# Decimal number: optional sign, digits with optional point and fraction (or point and
# fraction), optional exponent.  Rejects 'NaN', 'inf', '1d', '0x1p3', '40,7'.
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_timestamp(c: Column | str) -> Column:
    """Parse mixed-format text to TIMESTAMP_NTZ (wall-clock, no zone, no DST shift).

    The text is validated against the accepted forms and rewritten to the canonical
    'yyyy-MM-dd HH:mm:ss[.ffffff]' form, which ``try_cast`` turns into a timestamp;
    impossible dates and times (30 February, hour 24, second 60) become NULL.  A
    12-hour time is cast with its hour as written and then moved by 12 hours
    (PM) or back from 12 to 0 (12 AM); the shift is plain interval arithmetic.
    """
    s = strip_ws(_col(c))
    iso = F.when(s.rlike(_ISO), F.replace(s, F.lit("T"), F.lit(" ")).try_cast("timestamp_ntz"))
    hour = F.substring(s, 12, 2).try_cast("int")
    pm = s.endswith("PM")
    shift = F.when(pm & (hour != 12), 12).when(~pm & (hour == 12), -12).otherwise(0)
    us = F.when(
        s.rlike(_US) & hour.between(1, 12),
        F.regexp_replace(s, _US, "$3-$1-$2 $4$5").try_cast("timestamp_ntz")
        + F.make_dt_interval(F.lit(0), shift),
    )
    return F.coalesce(iso, us)


def parse_decimal_degrees(c: Column | str) -> Column:
    """Parse decimal-number text to DOUBLE; anything else (words, 'NaN', '40,7') is NULL."""
    s = strip_ws(_col(c))
    return F.when(s.rlike(_DECIMAL), s.try_cast("double"))


def zip5(c: Column | str, default: str = UNKNOWN) -> Column:
    """First five consecutive ASCII digits in the text, else ``default``."""
    return F.coalesce(F.regexp_substr(_col(c), F.lit("[0-9]{5}")), F.lit(default))
