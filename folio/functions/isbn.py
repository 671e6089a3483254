"""ISBN-10 and ISBN-13 checksum checks, as Column expressions.

The digit sums are unrolled into plain arithmetic over ``substring`` so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized(c: Column) -> Column:
    """Remove every Unicode white-space character and every hyphen."""
    return F.regexp_replace(c, r"(?U)[\s-]", "")


def kind(c: Column) -> Column:
    """``missing`` (null or empty after normalising), ``isbn10``, ``isbn13`` or ``other``."""
    n = normalized(c)
    return (
        F.when(c.isNull() | (F.length(n) == 0), F.lit("missing"))
        .when(F.length(n) == 10, F.lit("isbn10"))
        .when(F.length(n) == 13, F.lit("isbn13"))
        .otherwise(F.lit("other"))
    )


def _digit(n: Column, pos: int) -> Column:
    return F.substring(n, pos, 1).try_cast("int")


def isbn10_valid(n: Column) -> Column:
    """Nine ASCII digits then a digit or X/x (worth 10); weights 10..1 sum to 0 mod 11."""
    check = F.when(F.upper(F.substring(n, 10, 1)) == "X", F.lit(10)).otherwise(_digit(n, 10))
    total = check
    for pos in range(1, 10):
        total = total + _digit(n, pos) * (11 - pos)
    return F.coalesce(n.rlike(r"^[0-9]{9}[0-9Xx]$") & (total % 11 == 0), F.lit(False))


def isbn13_valid(n: Column) -> Column:
    """Thirteen ASCII digits; weights 1,3,1,3,... sum to 0 mod 10.  No prefix rule."""
    total = F.lit(0)
    for pos in range(1, 14):
        total = total + _digit(n, pos) * (1 if pos % 2 == 1 else 3)
    return F.coalesce(n.rlike(r"^[0-9]{13}$") & (total % 10 == 0), F.lit(False))


def checksum_valid(c: Column) -> Column:
    """Checksum verdict for the value's kind; false for missing or other lengths."""
    n = normalized(c)
    k = kind(c)
    return (
        F.when(k == "isbn10", isbn10_valid(n))
        .when(k == "isbn13", isbn13_valid(n))
        .otherwise(F.lit(False))
    )
