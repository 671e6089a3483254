"""Jobs on how the catalogue and its readers change over time, each with equivalent SQL where SQL can state it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from folio.operators import history as ops
from folio.operators.versions import current_table
from folio.plans.catalog import CLEAN_BOOKS_SQL, CURRENT_BOOKS_CTE, CURRENT_REVIEWS_CTE, current
from folio.plans.session import use_utc
from folio.sources.tables import read_records


def book_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state of a book's descriptive attributes with the period in which it held."""
    return ops.book_history(read_records(use_utc(spark), root, "books"))


def reader_activity_sessions(spark: SparkSession, root: str, gap: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Sessions of every reader's reviews, separated by more than ``gap``, with their reviews and mean rating."""
    return ops.reader_sessions(current(spark, root, "reviews", ["user_id", "created_at", "rating"]), gap)


def reader_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many readers keep reviewing: per month of first review, the share of readers active in each later month."""
    return ops.reader_retention(current(spark, root, "reviews", ["user_id", "created_at"]))


def trending_books(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every month the ``k`` books whose number of reviews grew most over the month before."""
    top = ops.trending_books(current(spark, root, "reviews", ["book_id", "created_at"]), k)
    # Only records of the few ranked books go through version selection.
    ranked = read_records(spark, root, "books").join(top.selectExpr("book_id as id").distinct(), "id", "left_semi")
    return top.join(current_table("books", ranked, ["title"]), "book_id", "left").select(
        "month", "rank", "book_id", "title", "reviews", "previous", "growth")


def edition_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every book with the work it is an edition of, the work's editions and their pooled ratings."""
    return ops.edition_groups(current(spark, root, "books", ["title", "author_ids", "ratings_count"]))


READER_ACTIVITY_SESSIONS_SQL = f"""WITH {CURRENT_REVIEWS_CTE},
dated AS (SELECT user_id, created_at, rating, created_at - lag(created_at) OVER r > INTERVAL 720 HOURS AS apart
  FROM current_reviews WHERE user_id IS NOT NULL AND created_at IS NOT NULL
  WINDOW r AS (PARTITION BY user_id ORDER BY created_at)),
numbered AS (SELECT *, count(*) FILTER (apart) OVER (PARTITION BY user_id ORDER BY created_at) AS session FROM dated)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS reviews,
  avg(rating) AS avg_rating
FROM numbered GROUP BY user_id, session"""

TRENDING_BOOKS_SQL = f"""WITH {CURRENT_REVIEWS_CTE}, {CURRENT_BOOKS_CTE},
monthly AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, book_id, count(*) AS reviews
  FROM current_reviews WHERE book_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL),
grown AS (SELECT m.month, m.book_id, m.reviews, coalesce(p.reviews, 0) AS previous, m.reviews - coalesce(p.reviews, 0) AS growth
  FROM monthly m LEFT JOIN monthly p ON p.book_id = m.book_id AND p.month + INTERVAL 1 MONTH = m.month),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY growth DESC, reviews DESC, book_id) AS rank
  FROM grown WHERE growth > 0)
SELECT month, CAST(rank AS INTEGER) AS rank, book_id, title, reviews, previous, growth
FROM ranked LEFT JOIN current_books USING (book_id) WHERE rank <= 10"""

BOOK_HISTORY_SQL = f"""WITH versions AS (
  SELECT * FROM ({CLEAN_BOOKS_SQL}) WHERE book_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY book_id, ingestion_timestamp ORDER BY landed_at DESC, source_file DESC, record_pos DESC) = 1),
counted AS (SELECT * FROM versions QUALIFY ingestion_timestamp IS NOT NULL OR count(ingestion_timestamp) OVER (PARTITION BY book_id) = 0),
states AS (SELECT *, struct_pack(title, isbn, publication_year, num_pages, language_code, description) AS state FROM counted),
changes AS (SELECT * FROM states
  WINDOW b AS (PARTITION BY book_id ORDER BY ingestion_timestamp)
  QUALIFY row_number() OVER b = 1 OR state IS DISTINCT FROM lag(state) OVER b)
SELECT book_id, ingestion_timestamp AS valid_from, lead(ingestion_timestamp) OVER b AS valid_to,
  lead(ingestion_timestamp) OVER b IS NULL AS is_current, title, isbn, publication_year, num_pages, language_code, description
FROM changes WINDOW b AS (PARTITION BY book_id ORDER BY ingestion_timestamp)"""

READER_RETENTION_SQL = f"""WITH {CURRENT_REVIEWS_CTE},
active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', created_at) AS DATE) AS month
  FROM current_reviews WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
placed AS (SELECT user_id, month, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM active),
sizes AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM placed GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
  count(*) AS readers, count(*) / any_value(cohort_size) AS share
FROM placed JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_size"""
