"""Data-quality audits over landed records and current tables.

All audits are aggregates or joins that Spark distributes; a result is either
one row per entity/date/column (small by construction) or one row per flagged
record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions import isbn as isbn_fn
from folio.functions.parsing import utc_timestamp, utc_timestamp_with_offset
from folio.operators.gold import book_author_ids


def isbn_audit(books: DataFrame) -> DataFrame:
    """Kind and checksum verdict of ``isbn`` and ``isbn13`` for every book."""
    return books.select(
        "book_id",
        isbn_fn.kind(F.col("isbn")).alias("isbn_kind"),
        isbn_fn.checksum_valid(F.col("isbn")).alias("isbn_valid"),
        isbn_fn.kind(F.col("isbn13")).alias("isbn13_kind"),
        isbn_fn.checksum_valid(F.col("isbn13")).alias("isbn13_valid"),
    )


def isbn_audit_summary(books: DataFrame) -> DataFrame:
    """Books per (ISBN column, kind, verdict)."""
    audit = isbn_audit(books)
    cells = audit.select(F.explode(F.array(
        F.struct(F.lit("isbn").alias("isbn_column"), F.col("isbn_kind").alias("kind"),
                 F.col("isbn_valid").alias("valid")),
        F.struct(F.lit("isbn13").alias("isbn_column"), F.col("isbn13_kind").alias("kind"),
                 F.col("isbn13_valid").alias("valid")),
    )).alias("c")).select("c.*")
    return cells.groupBy("isbn_column", "kind", "valid").agg(F.count(F.lit(1)).alias("books"))


def null_rates(df: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Null share of every column of ``df`` (one pass), flagged above ``threshold``."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    long = counts.unpivot("_n", cols, "column_name", "nulls")
    share = F.when(F.col("_n") > 0, F.col("nulls") / F.col("_n")).otherwise(F.lit(0.0))
    return long.select(
        "column_name", share.alias("null_share"), (share > threshold).alias("flagged")
    )


def orphan_reviews(reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Reviews whose ``book_id`` is null or names no current book.

    One anti join: it keeps null book ids, and adaptive execution can split the
    partition of a very popular book.
    """
    return reviews.select("review_id", "book_id").join(
        books.select("book_id"), "book_id", "left_anti").select("review_id", "book_id")


def orphan_author_refs(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Distinct (book, author id) references with no current author record."""
    return book_author_ids(books).join(
        authors.select("author_id"), "author_id", "left_anti"
    ).select("book_id", "author_id")


def days_in_month(year, month):
    """Days of ``month`` (1-12) in ``year`` under the Gregorian calendar, as plain arithmetic."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )


def publication_date_rules(books: DataFrame, as_of: dt.date = dt.date(2024, 4, 1)) -> DataFrame:
    """Books whose publication date is impossible, or whose earliest date is after ``as_of``.

    A missing month is checked as February for the day rule and taken as January
    (and a missing day as the 1st) for the earliest possible date.
    """
    y, m, d = F.col("publication_year"), F.col("publication_month"), F.col("publication_day")
    month_ok = m.isNull() | m.between(1, 12)
    day_ok = d.isNull() | (d.between(1, 31) & (d <= days_in_month(y, F.coalesce(m, F.lit(2)))))
    impossible = ~month_ok | ~day_ok
    earliest = y * 10000 + F.coalesce(m, F.lit(1)) * 100 + F.coalesce(d, F.lit(1))
    as_of_key = as_of.year * 10000 + as_of.month * 100 + as_of.day
    issue = (
        F.when(impossible, F.lit("impossible_date"))
        .when(earliest > F.lit(as_of_key), F.lit("future_date"))
    )
    flagged = books.where(y.isNotNull()).select(
        "book_id", "publication_year", "publication_month", "publication_day",
        issue.alias("issue"),
    )
    return flagged.where(F.col("issue").isNotNull())


def ingestion_health(raw: DataFrame) -> DataFrame:
    """Per landing date: rows, latest parsed fetch stamp, last landing, usable share."""
    ts = utc_timestamp("ingestion_timestamp")
    usable = (F.col("id").isNotNull() & ts.isNotNull()).cast("double")
    return raw.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(ts).alias("latest_ingestion"),
        F.max("landed_at").alias("last_landed"),
        F.avg(usable).alias("quality_score"),
    )


def daily_rows(raw: DataFrame) -> DataFrame:
    """Landed rows per ``ingestion_date``."""
    return raw.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("rows"))


def row_count_anomaly(counts: DataFrame, factor: int = 10) -> DataFrame:
    """Flag dates whose rows fell ``factor``-fold against the entity's previous landing date.

    ``counts`` has one row per (entity, date), so the window runs over a small table.
    """
    w = Window.partitionBy("entity").orderBy("ingestion_date")
    prev = F.lag("rows").over(w)
    out = counts.select("entity", "ingestion_date", "rows", prev.alias("prev_rows"))
    return out.withColumn(
        "flagged",
        F.coalesce(F.col("prev_rows").isNotNull() & (F.col("rows") * factor <= F.col("prev_rows")),
                   F.lit(False)),
    )


def record_counts(raw: DataFrame) -> DataFrame:
    """Rows as landed, distinct (date, id) pairs, and distinct non-null ids (one row)."""
    per_key = raw.groupBy("ingestion_date", "id").agg(F.count(F.lit(1)).alias("n"))
    landed = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("silver_rows"),
    )
    current = raw.where(F.col("id").isNotNull()).select("id").distinct().agg(F.count(F.lit(1)))
    return landed.withColumn("current_rows", current.scalar())


def freshness(raw: DataFrame, now: dt.datetime, max_age_hours: int = 24) -> DataFrame:
    """One row: whether every record's fetch stamp is at most ``max_age_hours`` old at ``now``.

    The first offender is the smallest (``source_file``, ``record_pos``) among
    offending rows, found with a ``min`` over a struct -- a plain aggregate.
    """
    text = F.col("ingestion_timestamp")
    ts = utc_timestamp_with_offset(text)
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    limit = F.lit(now - dt.timedelta(hours=max_age_hours))
    reason = (
        F.when(text.isNull(), F.lit("missing"))
        .when(ts.isNull(), F.lit("unparseable"))
        .when(ts < limit, F.lit("stale"))
    )
    flagged = raw.select("source_file", "record_pos", reason.alias("reason"))
    first = F.min(F.when(F.col("reason").isNotNull(),
                         F.struct("source_file", "record_pos", "reason")))
    agg = flagged.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("reason").alias("offenders"),
        first.alias("_first"),
    )
    return agg.select(
        ((F.col("_n") > 0) & (F.col("offenders") == 0)).alias("fresh"),
        F.col("_first.reason").alias("reason"),
        F.col("_first.source_file").alias("first_file"),
        F.col("_first.record_pos").alias("first_pos"),
        "offenders",
    )


def rating_drift(versions: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Books whose average rating moved by at least ``threshold`` between first and latest version.

    ``versions`` are cleaned book records.  Those without a readable fetch stamp have no
    place in time and are left out; copies of one landed record count once.  The first and latest versions are
    found with ``min_by``/``max_by`` over the version order, so a book fetched
    in a huge number of runs is combined map-side.
    """
    from folio.operators.clean import VERSION_ORDER

    order = F.struct(*[F.col(c) for c in VERSION_ORDER])
    dated = versions.where(F.col("book_id").isNotNull() & F.col("ingestion_timestamp").isNotNull())
    per_book = dated.groupBy("book_id").agg(
        F.count_distinct(order).alias("versions"),
        F.min_by("average_rating", order).alias("first_rating"),
        F.max_by("average_rating", order).alias("latest_rating"),
        F.min("ingestion_timestamp").alias("first_seen"),
        F.max("ingestion_timestamp").alias("last_seen"),
    )
    # Ratings are decimals by nature: as doubles, 2.01 - 1.51 falls just short of 0.5.
    exact = F.col("latest_rating").cast("decimal(20,17)") - F.col("first_rating").cast("decimal(20,17)")
    change = exact.cast("double")
    return per_book.select(
        "book_id", "versions", "first_rating", "latest_rating", change.alias("change"),
        "first_seen", "last_seen",
    ).where(F.abs(change) >= threshold)
