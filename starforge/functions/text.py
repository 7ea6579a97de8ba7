"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.config import NULL_TOKENS

# White space of any kind (the Unicode White_Space characters, which include every
# space separator): tab, line feed, vertical tab, form feed, carriage return, space,
# next line, no-break space, ogham space mark, en quad .. hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = "".join(map(chr, [
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]))
_INNER_WS = r"(?U)[\s\p{Z}]+"

# A "cased" letter is one with an upper-, lower- or title-case form (the Unicode
# Cased property).  Title casing starts a word after any character that is not cased.
_CASED = r"\p{IsUppercase}\p{IsLowercase}\p{IsTitlecase}"
_CASED_RUNS = f"[{_CASED}]+|[^{_CASED}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space of any kind (Spark's ``trim`` only removes spaces).

    ``btrim`` with an explicit character set: a plain scan from both ends, no regex.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def null_if_token(c: Column | str, tokens=NULL_TOKENS) -> Column:
    """NULL when the stripped value is a null token ('', 'NULL', 'N/A'); else the value unchanged."""
    c = _col(c)
    return F.when(~strip_ws(c).isin(*tokens), c)


def title_case(c: Column | str) -> Column:
    """Strip, then upper-case each cased letter that follows a non-cased character and
    lower-case the others ('HEAT/HOT WATER' -> 'Heat/Hot Water', '3RD' -> '3Rd').

    The text is split into alternating runs of cased and other characters and each run
    is passed through ``initcap``; a cased run holds no space, so ``initcap`` treats it
    as one word.
    """
    runs = F.regexp_extract_all(strip_ws(c), F.lit(_CASED_RUNS), 0)
    return F.array_join(F.transform(runs, F.initcap), "")


def normalize_address(c: Column | str) -> Column:
    """Null tokens to NULL, then strip, collapse inner white space to one space, upper-case."""
    kept = null_if_token(c)
    return F.upper(F.regexp_replace(strip_ws(kept), _INNER_WS, " "))


def upper_or_unknown(c: Column | str, unknown: str = "UNKNOWN") -> Column:
    """Null tokens and NULL to ``unknown``; other values stripped and upper-cased."""
    return F.coalesce(F.upper(strip_ws(null_if_token(c))), F.lit(unknown))
