"""Quality audits of the landed records and the current tables of a table folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import quality as ops
from folio.operators.clean import BOOK_COLUMNS, VERSION_ORDER, clean_books
from folio.operators.versions import latest_version
from folio.plans.catalog import (
    CLEAN_BOOKS_SQL,
    CURRENT_AUTHORS_CTE,
    CURRENT_BOOKS_CTE,
    CURRENT_REVIEWS_CTE,
    current,
)
from folio.plans.session import use_utc
from folio.sources.tables import ENTITIES, RECORD_TABLES, read_records


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def isbn_audit(spark: SparkSession, root: str) -> DataFrame:
    """ISBN-10/13 kind and checksum verdict for every current book."""
    return ops.isbn_audit(current(spark, root, "books", ["isbn", "isbn13"]))


def isbn_audit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Current books per ISBN column, kind and checksum verdict."""
    return ops.isbn_audit_summary(current(spark, root, "books", ["isbn", "isbn13"]))


def null_rates(spark: SparkSession, root: str, threshold: float = 0.05) -> DataFrame:
    """Null share of every current-book column, flagged above ``threshold``."""
    # Version selection moves one flag for each column, not its values.
    cleaned = clean_books(read_records(use_utc(spark), root, "books")).where(F.col("book_id").isNotNull())
    flags = cleaned.select("book_id", *[F.col(c).isNull().alias(f"no_{c}") for c in BOOK_COLUMNS if c != "book_id"], *VERSION_ORDER)
    current_flags = latest_version(flags, ["book_id"], ["book_id", *[f"no_{c}" for c in BOOK_COLUMNS if c != "book_id"]])
    return ops.null_rates(current_flags.select(
        "book_id", *[F.when(~F.col(f"no_{c}"), True).alias(c) for c in BOOK_COLUMNS if c != "book_id"]), threshold)


def orphan_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Current reviews that point to no current book."""
    return ops.orphan_reviews(
        current(spark, root, "reviews", ["book_id"]), current(spark, root, "books", [])
    )


def orphan_author_refs(spark: SparkSession, root: str) -> DataFrame:
    """Author ids on current books with no current author record."""
    return ops.orphan_author_refs(
        current(spark, root, "books", ["author_ids"]), current(spark, root, "authors", [])
    )


def rating_drift(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Books whose average rating moved by at least ``threshold`` across their versions."""
    use_utc(spark)
    return ops.rating_drift(clean_books(read_records(spark, root, "books")), threshold)


def publication_date_rules(
    spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 4, 1)
) -> DataFrame:
    """Current books with an impossible publication date or one after ``as_of``."""
    books = current(spark, root, "books",
                    ["publication_year", "publication_month", "publication_day"])
    return ops.publication_date_rules(books, as_of)


def ingestion_health(spark: SparkSession, root: str) -> DataFrame:
    """Per entity and landing date: rows, latest fetch stamp, last landing, usable share."""
    use_utc(spark)
    parts = [
        ops.ingestion_health(read_records(spark, root, e)).select(
            F.lit(e).alias("entity"), "ingestion_date", "rows", "latest_ingestion",
            "last_landed", "quality_score")
        for e in ENTITIES
    ]
    return _union(parts)


def row_count_anomaly(spark: SparkSession, root: str, factor: int = 10) -> DataFrame:
    """Landing dates whose record count fell ``factor``-fold against the previous date."""
    counts = _union([
        ops.daily_rows(read_records(spark, root, e)).select(
            F.lit(e).alias("entity"), "ingestion_date", "rows")
        for e in ENTITIES
    ])
    return ops.row_count_anomaly(counts, factor)


def record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per entity as landed, as kept in silver, and as current distinct ids."""
    return _union([
        ops.record_counts(read_records(spark, root, e)).select(
            F.lit(e).alias("entity"), "raw_rows", "silver_rows", "current_rows")
        for e in ENTITIES
    ])


FRESHNESS_NOW = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def freshness_check(
    spark: SparkSession, root: str, now: dt.datetime = FRESHNESS_NOW, max_age_hours: int = 24
) -> DataFrame:
    """Per entity: is every landed record at most ``max_age_hours`` old at ``now``?"""
    use_utc(spark)
    return _union([
        ops.freshness(read_records(spark, root, e), now, max_age_hours).select(
            F.lit(e).alias("entity"), "fresh", "reason", "first_file", "first_pos", "offenders")
        for e in ("books", "authors", "reviews")
    ])


# Equivalent SQL (DuckDB).
_BOOK_COLS = (
    "book_id", "title", "isbn", "isbn13", "author_names", "author_ids", "average_rating",
    "ratings_count", "text_reviews_count", "publication_year", "publication_month",
    "publication_day", "publisher", "description", "image_url", "num_pages", "language_code",
    "ingestion_timestamp", "ingestion_date", "is_valid_isbn",
)

NULL_RATES_SQL = f"""WITH {CURRENT_BOOKS_CTE}
SELECT column_name, CAST(null_share AS DOUBLE) AS null_share, null_share > 0.05 AS flagged FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {c} IS NULL) / count(*) ELSE 0.0 END AS null_share FROM current_books"
    for c in _BOOK_COLS
) + ")"

ORPHAN_REVIEWS_SQL = f"""WITH {CURRENT_BOOKS_CTE}, {CURRENT_REVIEWS_CTE}
SELECT review_id, book_id FROM current_reviews r
WHERE r.book_id IS NULL OR NOT EXISTS (SELECT 1 FROM current_books b WHERE b.book_id = r.book_id)"""

ORPHAN_AUTHOR_REFS_SQL = f"""WITH {CURRENT_BOOKS_CTE}, {CURRENT_AUTHORS_CTE}
SELECT DISTINCT book_id, author_id FROM (SELECT book_id, unnest(author_ids) AS author_id FROM current_books)
WHERE author_id IS NOT NULL AND author_id NOT IN (SELECT author_id FROM current_authors)"""

# Characters Unicode counts as white space, plus the hyphen.
_ISBN_STRIP = (
    "'[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}"
    "\\x{202F}\\x{205F}\\x{3000}-]'"
)


def _isbn_sql(c: str) -> tuple[str, str]:
    n = f"regexp_replace({c}, {_ISBN_STRIP}, '', 'g')"
    kind = (f"CASE WHEN {c} IS NULL OR length({n}) = 0 THEN 'missing' WHEN length({n}) = 10 "
            f"THEN 'isbn10' WHEN length({n}) = 13 THEN 'isbn13' ELSE 'other' END")
    ten = (f"(regexp_matches({n}, '^[0-9]{{9}}[0-9Xx]$') AND (list_sum(list_transform(range(1, 10), "
           f"lambda i: CAST(substr({n}, i, 1) AS INTEGER) * (11 - i))) + CASE WHEN upper(substr({n}, 10, 1)) = 'X' "
           f"THEN 10 ELSE TRY_CAST(substr({n}, 10, 1) AS INTEGER) END) % 11 = 0)")
    thirteen = (f"(regexp_matches({n}, '^[0-9]{{13}}$') AND list_sum(list_transform(range(1, 14), "
                f"lambda i: CAST(substr({n}, i, 1) AS INTEGER) * CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END)) % 10 = 0)")
    valid = (f"coalesce(CASE WHEN ({kind}) = 'isbn10' THEN {ten} WHEN ({kind}) = 'isbn13' "
             f"THEN {thirteen} ELSE false END, false)")
    return kind, valid


_K10, _V10 = _isbn_sql("isbn")
_K13, _V13 = _isbn_sql("isbn13")

ISBN_AUDIT_SQL = f"""WITH {CURRENT_BOOKS_CTE}
SELECT book_id, {_K10} AS isbn_kind, {_V10} AS isbn_valid, {_K13} AS isbn13_kind, {_V13} AS isbn13_valid
FROM current_books"""

ISBN_AUDIT_SUMMARY_SQL = f"""WITH a AS ({ISBN_AUDIT_SQL})
SELECT 'isbn' AS isbn_column, isbn_kind AS kind, isbn_valid AS valid, count(*) AS books FROM a GROUP BY 1, 2, 3
UNION ALL
SELECT 'isbn13', isbn13_kind, isbn13_valid, count(*) FROM a GROUP BY 1, 2, 3"""

PUBLICATION_DATE_RULES_SQL = f"""WITH {CURRENT_BOOKS_CTE}, f AS (
SELECT book_id, publication_year, publication_month, publication_day,
  CASE WHEN (publication_month IS NOT NULL AND publication_month NOT BETWEEN 1 AND 12)
         OR (publication_day IS NOT NULL AND (publication_day < 1 OR publication_day >
             CASE coalesce(publication_month, 2)
               WHEN 2 THEN CASE WHEN (publication_year % 4 = 0 AND publication_year % 100 <> 0)
                                  OR publication_year % 400 = 0 THEN 29 ELSE 28 END
               WHEN 4 THEN 30 WHEN 6 THEN 30 WHEN 9 THEN 30 WHEN 11 THEN 30 ELSE 31 END))
       THEN 'impossible_date'
       WHEN make_date(publication_year, coalesce(publication_month, 1), coalesce(publication_day, 1))
            > DATE '2024-04-01' THEN 'future_date' END AS issue
FROM current_books WHERE publication_year IS NOT NULL)
SELECT * FROM f WHERE issue IS NOT NULL"""

_TS = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?$'"

INGESTION_HEALTH_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{e}' AS entity, ingestion_date, count(*) AS rows,
  max(CASE WHEN regexp_matches(ingestion_timestamp, {_TS}) THEN TRY_CAST(regexp_replace(ingestion_timestamp, 'Z$', '') AS TIMESTAMP) END) AS latest_ingestion,
  timezone('UTC', max(landed_at)) AS last_landed,
  CAST(avg(CASE WHEN id IS NOT NULL AND regexp_matches(ingestion_timestamp, {_TS})
            AND TRY_CAST(regexp_replace(ingestion_timestamp, 'Z$', '') AS TIMESTAMP) IS NOT NULL THEN 1.0 ELSE 0.0 END) AS DOUBLE) AS quality_score
FROM {RECORD_TABLES[e]} GROUP BY ingestion_date"""
    for e in ENTITIES
)

ROW_COUNT_ANOMALY_SQL = "SELECT entity, ingestion_date, rows, prev_rows, coalesce(prev_rows IS NOT NULL AND rows * 10 <= prev_rows, false) AS flagged FROM (SELECT entity, ingestion_date, rows, lag(rows) OVER (PARTITION BY entity ORDER BY ingestion_date) AS prev_rows FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{e}' AS entity, ingestion_date, count(*) AS rows FROM {RECORD_TABLES[e]} GROUP BY ingestion_date"
    for e in ENTITIES
) + "))"

RECORD_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{e}' AS entity, (SELECT count(*) FROM {RECORD_TABLES[e]}) AS raw_rows,
  (SELECT count(*) FROM (SELECT DISTINCT ingestion_date, id FROM {RECORD_TABLES[e]})) AS silver_rows,
  (SELECT count(DISTINCT id) FROM {RECORD_TABLES[e]}) AS current_rows"""
    for e in ENTITIES
)

_TSO = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$'"

_ZONED = ("CASE WHEN regexp_matches(ingestion_timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$') "
          "THEN ingestion_timestamp ELSE ingestion_timestamp || '+00:00' END")

FRESHNESS_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{e}' AS entity, count(*) > 0 AND count(reason) = 0 AS fresh,
  min({{'f': source_file, 'p': record_pos, 'r': reason}}) FILTER (WHERE reason IS NOT NULL).r AS reason,
  min({{'f': source_file, 'p': record_pos, 'r': reason}}) FILTER (WHERE reason IS NOT NULL).f AS first_file,
  min({{'f': source_file, 'p': record_pos, 'r': reason}}) FILTER (WHERE reason IS NOT NULL).p AS first_pos,
  count(reason) AS offenders
FROM (SELECT source_file, record_pos,
  CASE WHEN ingestion_timestamp IS NULL THEN 'missing'
       WHEN NOT regexp_matches(ingestion_timestamp, {_TSO}) OR TRY_CAST({_ZONED} AS TIMESTAMPTZ) IS NULL THEN 'unparseable'
       WHEN TRY_CAST({_ZONED} AS TIMESTAMPTZ) < TIMESTAMPTZ '2024-03-31 00:00:00+00' THEN 'stale' END AS reason
  FROM {RECORD_TABLES[e]})"""
    for e in ("books", "authors", "reviews")
)

_ORDER = "ingestion_timestamp, landed_at, source_file, record_pos"

RATING_DRIFT_SQL = f"""
SELECT book_id, count(DISTINCT ({_ORDER})) AS versions,
  arg_min(average_rating, ({_ORDER})) AS first_rating,
  arg_max(average_rating, ({_ORDER})) AS latest_rating,
  CAST(CAST(CAST(latest_rating AS VARCHAR) AS DECIMAL(20,17))
    - CAST(CAST(first_rating AS VARCHAR) AS DECIMAL(20,17)) AS DOUBLE) AS change,
  min(ingestion_timestamp) AS first_seen, max(ingestion_timestamp) AS last_seen
FROM ({CLEAN_BOOKS_SQL}) WHERE book_id IS NOT NULL AND ingestion_timestamp IS NOT NULL GROUP BY book_id
HAVING abs(change) >= 0.5"""
