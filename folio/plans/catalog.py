"""Current and silver views of the four entities, and lookups by id.

``current_*`` is the latest cleaned version of every record across all landing
dates -- the tables the analytic jobs read.  ``silver_*`` keeps one version per
landing date, which is what the silver layer stores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators.versions import current_table, current_where, silver_table
from folio.plans.session import use_utc
from folio.sources.tables import read_records


def current(
    spark: SparkSession, root: str, entity: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Current rows of one entity, optionally only some columns (plus the key)."""
    use_utc(spark)
    return current_table(entity, read_records(spark, root, entity), columns)


def current_books(spark: SparkSession, root: str) -> DataFrame:
    """Latest cleaned version of every book; the book table of every analytic job."""
    return current(spark, root, "books")


def current_authors(spark: SparkSession, root: str) -> DataFrame:
    """Latest cleaned version of every author."""
    return current(spark, root, "authors")


def current_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Latest cleaned version of every review; the review table of every analytic job."""
    return current(spark, root, "reviews")


def silver(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Silver rows of one entity for every landing date, not yet written."""
    use_utc(spark)
    return silver_table(entity, read_records(spark, root, entity))


def lookup_books_by_id(
    spark: SparkSession, root: str, ids: Sequence[str] = ("1", "2", "3", "10", "20000001")
) -> DataFrame:
    """Current rows of the given book ids (exact text; repeats and unknown ids are harmless).

    The id filter is applied to the landed records before versions are chosen,
    so Spark pushes it into the Parquet scan.
    """
    use_utc(spark)
    raw = read_records(spark, root, "books").where(F.col("id").isin(list(dict.fromkeys(ids))))
    cols = ["book_id", "title", "author_names", "average_rating", "ratings_count",
            "publication_year", "language_code", "ingestion_timestamp"]
    return current_table("books", raw, cols)


def lookup_reviews_by_book(
    spark: SparkSession, root: str, ids: Sequence[str] = ("1", "2")
) -> DataFrame:
    """All current reviews of the given book ids.

    Only versions naming one of the books are cleaned and compared (the filter
    is pushed into the scan); each is kept if no newer version of that review
    exists.  A popular book simply yields many rows, spread over the review-id
    partitions.
    """
    use_utc(spark)
    cols = ["review_id", "book_id", "user_id", "rating", "review_text", "review_length",
            "created_at", "likes_count"]
    raw = read_records(spark, root, "reviews")
    return current_where("reviews", raw, F.col("book_id").isin(list(dict.fromkeys(ids))), cols)


# Equivalent SQL (DuckDB).  The record tables are registered as views under their
# own names.  Cleaning follows the same grammar as folio.functions.parsing.
_NUM = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"
_TS = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?$'"


def _dbl(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_NUM}) THEN TRY_CAST({c} AS DOUBLE) END"


def _int(c: str, t: str = "BIGINT") -> str:
    return (
        f"CASE WHEN regexp_matches({c}, {_NUM}) "
        f"THEN TRY_CAST(regexp_extract({c}, '^([+-]?[0-9]+)', 1) AS {t}) END"
    )


def _ts(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_TS}) THEN TRY_CAST(regexp_replace({c}, 'Z$', '') AS TIMESTAMP) END"


def _breaks(c: str) -> str:
    return f"regexp_replace({c}, '[\\r\\n\\t]+', ' ', 'g')"


_ORDER = "ingestion_timestamp DESC NULLS LAST, landed_at DESC, source_file DESC, record_pos DESC"

CLEAN_BOOKS_SQL = f"""
SELECT id AS book_id, trim(title, ' ') AS title, trim(isbn, ' ') AS isbn, trim(isbn13, ' ') AS isbn13,
  list_transform(authors, lambda a: a.name) AS author_names,
  list_transform(authors, lambda a: a.id) AS author_ids,
  CASE WHEN ({_dbl('average_rating')}) BETWEEN 1 AND 5 THEN {_dbl('average_rating')} END AS average_rating,
  CASE WHEN ({_int('ratings_count')}) < 0 THEN 0 ELSE {_int('ratings_count')} END AS ratings_count,
  {_int('text_reviews_count')} AS text_reviews_count,
  CASE WHEN ({_int('publication_year', 'INTEGER')}) BETWEEN 1000 AND 2100
       THEN {_int('publication_year', 'INTEGER')} END AS publication_year,
  {_int('publication_month', 'INTEGER')} AS publication_month,
  {_int('publication_day', 'INTEGER')} AS publication_day,
  trim(publisher, ' ') AS publisher, {_breaks('description')} AS description, image_url,
  {_int('num_pages', 'INTEGER')} AS num_pages, language_code,
  {_ts('ingestion_timestamp')} AS ingestion_timestamp, ingestion_date,
  (length(trim(isbn, ' ')) = 10 OR length(trim(isbn13, ' ')) = 13) AS is_valid_isbn,
  landed_at, source_file, record_pos
FROM book_records"""

CLEAN_AUTHORS_SQL = f"""
SELECT id AS author_id, trim(name, ' ') AS name, {_breaks('about')} AS about,
  CASE WHEN regexp_matches(born_at, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(born_at AS DATE) END AS born_at,
  trim(hometown, ' ') AS hometown, image_url,
  {_int('works_count', 'INTEGER')} AS works_count, {_dbl('average_rating')} AS average_rating,
  {_int('ratings_count')} AS ratings_count,
  {_ts('ingestion_timestamp')} AS ingestion_timestamp, ingestion_date,
  landed_at, source_file, record_pos
FROM author_records"""

_STARS = f"CASE WHEN regexp_matches(rating, {_NUM}) THEN TRY_CAST(rating AS DECIMAL(38,18)) END"

CLEAN_REVIEWS_SQL = f"""
SELECT id AS review_id, book_id, user_id,
  CASE WHEN ({_STARS}) BETWEEN 1 AND 5 THEN CAST(trunc({_STARS}) AS INTEGER) END AS rating,
  {_breaks('body')} AS review_text, CAST(length(body) AS INTEGER) AS review_length,
  {_ts('created_at')} AS created_at, {_ts('updated_at')} AS updated_at,
  {_int('likes_count', 'INTEGER')} AS likes_count,
  {_ts('ingestion_timestamp')} AS ingestion_timestamp, ingestion_date,
  length(body) > 0 AS has_text,
  CASE WHEN length(body) = 0 THEN 'rating_only' WHEN length(body) < 100 THEN 'short'
       WHEN length(body) < 500 THEN 'medium' ELSE 'long' END AS review_category,
  landed_at, source_file, record_pos
FROM review_records"""

_BOOK_OUT = (
    "book_id, title, isbn, isbn13, author_names, author_ids, average_rating, ratings_count, "
    "text_reviews_count, publication_year, publication_month, publication_day, publisher, "
    "description, image_url, num_pages, language_code, ingestion_timestamp, ingestion_date"
)
_AUTHOR_OUT = (
    "author_id, name, about, born_at, hometown, image_url, works_count, average_rating, "
    "ratings_count, ingestion_timestamp, ingestion_date"
)
_REVIEW_OUT = (
    "review_id, book_id, user_id, rating, review_text, review_length, created_at, updated_at, "
    "likes_count, ingestion_timestamp, ingestion_date"
)

# Current tables as CTE bodies, reused by the equivalent SQL of other jobs.
CURRENT_BOOKS_CTE = f"""current_books AS (
SELECT {_BOOK_OUT}, is_valid_isbn FROM ({CLEAN_BOOKS_SQL}) WHERE book_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY {_ORDER}) = 1)"""

CURRENT_AUTHORS_CTE = f"""current_authors AS (
SELECT {_AUTHOR_OUT} FROM ({CLEAN_AUTHORS_SQL}) WHERE author_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY {_ORDER}) = 1)"""

CURRENT_REVIEWS_CTE = f"""current_reviews AS (
SELECT {_REVIEW_OUT}, has_text, review_category FROM ({CLEAN_REVIEWS_SQL}) WHERE review_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY {_ORDER}) = 1)"""

CURRENT_BOOKS_SQL = f"WITH {CURRENT_BOOKS_CTE} SELECT * FROM current_books"
CURRENT_AUTHORS_SQL = f"WITH {CURRENT_AUTHORS_CTE} SELECT * FROM current_authors"
CURRENT_REVIEWS_SQL = f"WITH {CURRENT_REVIEWS_CTE} SELECT * FROM current_reviews"

_PROCESSED = "timezone('UTC', max(landed_at) OVER (PARTITION BY ingestion_date)) AS processing_timestamp"

SILVER_BOOKS_SQL = f"""
SELECT {_BOOK_OUT}, processing_timestamp, is_valid_isbn FROM (
  SELECT *, {_PROCESSED} FROM ({CLEAN_BOOKS_SQL}))
QUALIFY row_number() OVER (PARTITION BY ingestion_date, book_id ORDER BY {_ORDER}) = 1"""

SILVER_AUTHORS_SQL = f"""
SELECT {_AUTHOR_OUT}, processing_timestamp FROM (
  SELECT *, {_PROCESSED} FROM ({CLEAN_AUTHORS_SQL}))
QUALIFY row_number() OVER (PARTITION BY ingestion_date, author_id ORDER BY {_ORDER}) = 1"""

SILVER_REVIEWS_SQL = f"""
SELECT {_REVIEW_OUT}, processing_timestamp, has_text, review_category FROM (
  SELECT *, {_PROCESSED} FROM ({CLEAN_REVIEWS_SQL}))
QUALIFY row_number() OVER (PARTITION BY ingestion_date, review_id ORDER BY {_ORDER}) = 1"""

SILVER_GENRES_SQL = """
SELECT id AS genre_id, min(trim(name, ' ')) AS name, ingestion_date,
  any_value(processing_timestamp) AS processing_timestamp
FROM (SELECT *, timezone('UTC', max(landed_at) OVER (PARTITION BY ingestion_date)) AS processing_timestamp FROM genre_records)
GROUP BY id, ingestion_date"""

LOOKUP_BOOKS_BY_ID_SQL = f"""WITH {CURRENT_BOOKS_CTE}
SELECT book_id, title, author_names, average_rating, ratings_count, publication_year, language_code,
  ingestion_timestamp
FROM current_books WHERE book_id IN ('1', '2', '3', '10', '20000001')"""

LOOKUP_REVIEWS_BY_BOOK_SQL = f"""WITH {CURRENT_REVIEWS_CTE}
SELECT review_id, book_id, user_id, rating, review_text, review_length, created_at, likes_count
FROM current_reviews WHERE book_id IN ('1', '2')"""
