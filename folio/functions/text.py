"""Text clean-up used by the silver jobs and the display queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other white space stay."""
    return F.btrim(_col(c), F.lit(" "))


def collapse_breaks(c: Column | str) -> Column:
    """Replace every run of CR, LF or tab with one space; nothing is trimmed."""
    return F.regexp_replace(_col(c), r"[\r\n\t]+", " ")


def join_names(names: Column | str, unknown: str = "Unknown") -> Column:
    """Author names joined with ``', '`` in list order, null names skipped.

    A null list gives ``unknown``; an empty list gives ``''``.  Names are only
    ever used as text.
    """
    return F.coalesce(F.array_join(_col(names), ", "), F.lit(unknown))


def regex_matches(c: Column | str, term: str) -> Column:
    """Case-insensitive (Unicode-aware) regular-expression search anywhere in ``c``."""
    return _col(c).rlike("(?iu)" + term)
