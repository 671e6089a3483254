"""Parsing of text fields as they arrive from the books API.

Record scalars are kept as the text that was received, so every numeric, date and
time value is parsed here with a strict grammar.  Anything outside the grammar
becomes null rather than an error, so one bad record never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, as $ would also match before a final line break.

# Plain decimal text: optional sign, ASCII digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# ISO date and time, optional fraction of a second, optional trailing Z.
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?\z"

# The same, but also allowing an explicit UTC offset such as +02:00.
ISO_DATE_TIME_OFFSET = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

# A calendar date written exactly as yyyy-MM-dd.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_double(c: Column | str) -> Column:
    """Double from plain decimal text; null for anything else (``NaN``, ``1e3``, ``abc``)."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def plain_decimal(c: Column | str) -> Column:
    """Exact decimal value of plain decimal text, for range checks without rounding."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("decimal(38,18)"))


def plain_integer(c: Column | str, type_name: str = "bigint") -> Column:
    """Integer from plain decimal text, truncated toward zero; null when it overflows."""
    c = _col(c)
    whole = F.regexp_extract(c, r"^([+-]?[0-9]+)", 1)
    return F.when(c.rlike(PLAIN_NUMBER), whole.try_cast(type_name))


def utc_timestamp(c: Column | str) -> Column:
    """Timestamp from ISO text read as UTC, independent of the session time zone."""
    c = _col(c)
    zoned = F.concat(F.regexp_replace(c, "Z$", ""), F.lit("Z"))
    return F.when(c.rlike(ISO_DATE_TIME), zoned.try_cast("timestamp"))


def utc_timestamp_with_offset(c: Column | str) -> Column:
    """Like :func:`utc_timestamp` but also honours an explicit ``+hh:mm`` offset."""
    c = _col(c)
    zoned = F.when(c.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})$"), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(ISO_DATE_TIME_OFFSET), zoned.try_cast("timestamp"))


def strict_date(c: Column | str) -> Column:
    """Date from exact ``yyyy-MM-dd`` text that names a real calendar day."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def date_key(d: Column | str) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
