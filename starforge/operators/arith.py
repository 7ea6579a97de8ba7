"""Exact arithmetic helpers: zone-free time differences and half-up rounding of ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as DECIMAL(20,6), for TIMESTAMP_NTZ values.

    Computed from calendar fields, so no session time zone or daylight-saving rule
    can change it.
    """
    a = F.col(start) if isinstance(start, str) else start
    b = F.col(end) if isinstance(end, str) else end
    days = F.datediff(F.to_date(b), F.to_date(a)).cast("decimal(20,6)")
    clock = (
        (F.hour(b) - F.hour(a)) * 3600
        + (F.minute(b) - F.minute(a)) * 60
    ).cast("decimal(20,6)") + (F.date_part(F.lit("SECOND"), b) - F.date_part(F.lit("SECOND"), a))
    return (days * 86400 + clock).cast("decimal(20,6)")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in hours as DOUBLE."""
    return (seconds_between(start, end) / 3600).cast("double")


def ratio_half_up(num: Column, den: Column, places: int, scale: int = 1) -> Column:
    """``scale * num / den`` rounded half up (away from zero) to ``places`` decimals, exactly.

    Exact DECIMAL arithmetic (the quotient is taken as ``(a - a mod b) / b``): the result is
    ``sign * floor((2 * 10^places * scale * |num| + den) / (2 * den)) / 10^places``.
    ``den`` must be positive; NULL when ``den`` is 0 or NULL.
    """
    k = 2 * (10 ** places) * scale
    n = num.cast("decimal(38,6)")
    d = den.cast("decimal(38,6)")
    a = F.abs(n) * k + d
    b = d * 2
    q = F.floor((a - F.pmod(a, b)) / b)
    return F.when(d > 0, (F.signum(n) * q / (10 ** places)).cast("double"))


_EPOCH_NTZ = "1970-01-01 00:00:00"


def wall_clock_instant(c: Column | str) -> Column:
    """The TIMESTAMP (instant) whose UTC wall clock equals the TIMESTAMP_NTZ ``c``.

    Event-time operators (watermarks, windows) need instants; this mapping uses no
    session time zone, so hour windows follow the wall clock exactly.
    """
    secs = seconds_between(F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), c)
    return F.timestamp_micros((secs * 1_000_000).cast("long"))


def instant_wall_clock(c: Column | str) -> Column:
    """Inverse of :func:`wall_clock_instant`: the UTC wall clock of an instant, as TIMESTAMP_NTZ."""
    x = F.col(c) if isinstance(c, str) else c
    secs = (F.unix_micros(x) / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit(_EPOCH_NTZ).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)
