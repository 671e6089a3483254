"""The dashboard's questions over the current books and reviews of a table folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import dashboard as ops
from folio.plans.catalog import CURRENT_AUTHORS_CTE, CURRENT_BOOKS_CTE, CURRENT_REVIEWS_CTE, current


# What cards, extracts and rankings show of a book; descriptions stay out of their scans.
CARD_COLUMNS = ("title", "author_names", "average_rating", "ratings_count", "text_reviews_count",
                "publication_year", "language_code", "num_pages")


def _books(spark, root, *cols):
    return current(spark, root, "books", list(cols) if cols else None)


def _reviews(spark, root, *cols):
    return current(spark, root, "reviews", list(cols) if cols else None)


def overview_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Books, reviews, mean book rating and total ratings over all current rows."""
    return ops.overview_kpis(
        _books(spark, root, "average_rating", "ratings_count"), _reviews(spark, root, "review_id")
    )


def books_per_year(spark: SparkSession, root: str, since: int = 1950) -> DataFrame:
    """Current books per publication year from ``since`` on."""
    return ops.books_per_year(_books(spark, root, "publication_year"), since)


def rating_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Histogram of current books' average rating in ``bins`` equal bins over 1 to 5."""
    return ops.rating_histogram(_books(spark, root, "average_rating", "exact_rating"), bins)


def top_languages(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent language codes among current books."""
    return ops.top_languages(_books(spark, root, "language_code"), k)


def star_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Current reviews per star rating."""
    return ops.star_distribution(_reviews(spark, root, "rating"))


def review_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of current reviews per length category."""
    return ops.review_category_counts(_reviews(spark, root, "review_category"))


def review_trends(spark: SparkSession, root: str) -> DataFrame:
    """Monthly review volume, sentiment split, mean rating and mean length."""
    return ops.review_trends(_reviews(spark, root, "rating", "created_at", "review_length"))


def user_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per reader: reviews, likes, mean rating and active period."""
    return ops.user_engagement(
        _reviews(spark, root, "user_id", "rating", "likes_count", "created_at")
    )


def publisher_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per publisher and year: titles, rated titles, mean rating, total ratings."""
    return ops.publisher_stats(
        _books(spark, root, "publisher", "publication_year", "average_rating", "ratings_count")
    )


def daily_reviews(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    """Review counts for the ``n`` latest creation dates that have reviews."""
    return ops.daily_reviews(_reviews(spark, root, "created_at"), n)


def popular_books(spark: SparkSession, root: str, limit: int = 1000) -> DataFrame:
    """The dashboard's book extract: most-rated books that carry a rating."""
    return ops.popular_books(_books(spark, root, *CARD_COLUMNS), limit)


def rated_reviews(spark: SparkSession, root: str, limit: int = 5000) -> DataFrame:
    """The dashboard's review extract: first ``limit`` rated reviews by id."""
    return ops.rated_reviews(
        _reviews(spark, root, "book_id", "rating", "review_length", "review_category", "created_at", "likes_count"), limit)


def explore_books(
    spark: SparkSession, root: str, term: str = "ren", sort_by: str = "average_rating",
    k: int = 20,
) -> DataFrame:
    """Explorer page: match count and first ``k`` filtered, title-matched books."""
    return ops.explore_books(_books(spark, root, *CARD_COLUMNS), term, sort_by, k)


def top_rated_books(
    spark: SparkSession, root: str, min_ratings: int = 1000, k: int = 10
) -> DataFrame:
    """Best-rated current books among those with at least ``min_ratings`` ratings."""
    top = ops.top_rated(
        _books(spark, root, "title", "average_rating", "ratings_count"), min_ratings, k
    )
    return top.select(F.col("rank").cast("int"), "book_id", "title", "average_rating",
                      "ratings_count")


def popularity_sample(spark: SparkSession, root: str, n: int = 500, seed: str = "42") -> DataFrame:
    """Seeded, reproducible sample of books with more than 100 ratings."""
    return ops.popularity_sample(
        _books(spark, root, "title", "average_rating", "ratings_count", "text_reviews_count"),
        n, seed,
    )


def recent_books_feed(
    spark: SparkSession, root: str, page: int = 1, limit: int = 100,
    since: dt.datetime | None = None,
) -> DataFrame:
    """One page of books by ingestion time (newest first), optionally after ``since``."""
    books = _books(spark, root, "title", "ingestion_timestamp")
    if since is not None:
        books = books.where(F.col("ingestion_timestamp") > F.lit(since))
    order = [F.col("ingestion_timestamp").desc_nulls_last(), F.col("book_id").asc()]
    page_df = ops.feed_page(books, order, page, limit)
    return page_df.select("position", "book_id", "title", "ingestion_timestamp")


def popular_authors_feed(spark: SparkSession, root: str, page: int = 1, limit: int = 50) -> DataFrame:
    """One page of authors, most-rated first."""
    authors = current(spark, root, "authors", ["name", "ratings_count", "works_count"])
    order = [F.col("ratings_count").desc_nulls_last(), F.col("author_id").asc()]
    page_df = ops.feed_page(authors, order, page, limit)
    return page_df.select("position", "author_id", "name", "ratings_count", "works_count")


def recent_reviews_feed(spark: SparkSession, root: str, page: int = 1, limit: int = 500) -> DataFrame:
    """One page of reviews, newest first."""
    reviews = _reviews(spark, root, "book_id", "rating", "created_at")
    order = [F.col("created_at").desc_nulls_last(), F.col("review_id").asc()]
    page_df = ops.feed_page(reviews, order, page, limit)
    return page_df.select("position", "review_id", "book_id", "rating", "created_at")


def filter_books(
    spark: SparkSession, root: str, year_from: int = 1950, year_to: int = 2024,
    min_rating: float = 3.0,
) -> DataFrame:
    """Current books passing the year-range and minimum-rating filters."""
    books = _books(spark, root, "title", "publication_year", "average_rating", "ratings_count",
                   "language_code")
    return ops.filter_books(books, year_from, year_to, min_rating).select(
        "book_id", "title", "publication_year", "average_rating", "ratings_count", "language_code"
    )


def search_titles(spark: SparkSession, root: str, term: str = "ren") -> DataFrame:
    """Current books whose title matches the case-insensitive regular expression ``term``."""
    books = _books(spark, root, "title", "average_rating", "publication_year")
    return ops.search_titles(books, term).select(
        "book_id", "title", "average_rating", "publication_year"
    )


def book_cards(spark: SparkSession, root: str) -> DataFrame:
    """Display cards for every current book."""
    return ops.book_cards(_books(spark, root, *CARD_COLUMNS))


def dashboard_top_rated(spark: SparkSession, root: str) -> DataFrame:
    """Headline: ten best-rated books from the filtered 1000 most-rated books."""
    return ops.dashboard_top_rated(_books(spark, root, *CARD_COLUMNS))


def reviews_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Review volume and mean stars per language of the reviewed book."""
    return ops.reviews_by_language(
        _reviews(spark, root, "book_id", "rating", "has_text"),
        _books(spark, root, "language_code"),
    )


def filtered_overview(spark: SparkSession, root: str) -> DataFrame:
    """Overview numbers for the default-filtered books and their reviews."""
    return ops.filtered_overview(
        _books(spark, root, "publication_year", "average_rating", "ratings_count"),
        _reviews(spark, root, "book_id", "rating", "has_text"),
    )


def book_review_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per current book: review counts, mean stars, text share and rating gap."""
    return ops.book_review_stats(
        _books(spark, root, "average_rating"),
        _reviews(spark, root, "book_id", "rating", "has_text"),
    )


# Equivalent SQL (DuckDB) over the record tables registered as views.
_B = f"WITH {CURRENT_BOOKS_CTE}"
_R = f"WITH {CURRENT_REVIEWS_CTE}"
_BR = f"WITH {CURRENT_BOOKS_CTE}, {CURRENT_REVIEWS_CTE}"

OVERVIEW_KPIS_SQL = f"""{_BR}
SELECT (SELECT count(*) FROM current_books) AS total_books,
       (SELECT count(*) FROM current_reviews) AS total_reviews,
       (SELECT avg(average_rating) FROM current_books) AS avg_rating,
       (SELECT CAST(coalesce(sum(ratings_count), 0) AS BIGINT) FROM current_books) AS total_ratings"""

BOOKS_PER_YEAR_SQL = f"""{_B}
SELECT publication_year, count(*) AS books FROM current_books
WHERE publication_year >= 1950 GROUP BY publication_year"""

RATING_HISTOGRAM_SQL = f"""{_B}
SELECT bin, CAST(1 + (bin - 1) * 4.0 / 50 AS DOUBLE) AS lower, CAST(1 + bin * 4.0 / 50 AS DOUBLE) AS upper,
  count(*) AS books
FROM (SELECT CAST(least(floor((CAST(CAST(average_rating AS VARCHAR) AS DECIMAL(20,17)) - 1) * 50 / 4) + 1, 50) AS INTEGER) AS bin
      FROM current_books WHERE average_rating IS NOT NULL)
GROUP BY bin"""

TOP_LANGUAGES_SQL = f"""{_B}
SELECT CAST(row_number() OVER (ORDER BY books DESC, language_code) AS INTEGER) AS rank, language_code, books
FROM (SELECT language_code, count(*) AS books FROM current_books
      WHERE language_code IS NOT NULL GROUP BY language_code)
ORDER BY books DESC, language_code LIMIT 10"""

STAR_DISTRIBUTION_SQL = f"""{_R}
SELECT rating, count(*) AS reviews FROM current_reviews WHERE rating IS NOT NULL GROUP BY rating"""

REVIEW_CATEGORY_COUNTS_SQL = f"""{_R}
SELECT review_category, count(*) AS reviews, CAST(count(*) / sum(count(*)) OVER () AS DOUBLE) AS share
FROM current_reviews GROUP BY review_category"""

REVIEW_TRENDS_SQL = f"""{_R}
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS reviews,
  count(*) FILTER (WHERE rating >= 4) AS positive, count(*) FILTER (WHERE rating = 3) AS neutral,
  count(*) FILTER (WHERE rating <= 2) AS negative, count(*) FILTER (WHERE rating IS NULL) AS unrated,
  avg(rating) AS avg_rating, avg(review_length) AS avg_length
FROM current_reviews WHERE created_at IS NOT NULL GROUP BY 1"""

USER_ENGAGEMENT_SQL = f"""{_R}
SELECT user_id, count(*) AS reviews, count(rating) AS rated,
  CAST(coalesce(sum(likes_count), 0) AS BIGINT) AS total_likes, avg(rating) AS avg_rating,
  min(created_at) AS first_review, max(created_at) AS last_review
FROM current_reviews WHERE user_id IS NOT NULL GROUP BY user_id"""

PUBLISHER_STATS_SQL = f"""{_B}
SELECT publisher, publication_year, count(*) AS titles, count(average_rating) AS rated_titles,
  avg(average_rating) AS avg_rating, CAST(coalesce(sum(ratings_count), 0) AS BIGINT) AS total_ratings
FROM current_books WHERE publisher IS NOT NULL GROUP BY publisher, publication_year"""

DAILY_REVIEWS_SQL = f"""{_R}
SELECT CAST(created_at AS DATE) AS review_date, count(*) AS reviews FROM current_reviews
WHERE created_at IS NOT NULL GROUP BY 1 ORDER BY 1 DESC LIMIT 30"""

POPULAR_BOOKS_SQL = f"""{_B}
SELECT CAST(row_number() OVER (ORDER BY ratings_count DESC NULLS LAST, book_id) AS INTEGER) AS rank,
  book_id, title, average_rating, ratings_count, text_reviews_count, publication_year, language_code,
  author_names, num_pages
FROM current_books WHERE average_rating IS NOT NULL
ORDER BY ratings_count DESC NULLS LAST, book_id LIMIT 1000"""

RATED_REVIEWS_SQL = f"""{_R}
SELECT review_id, book_id, rating, review_length, review_category, created_at, likes_count
FROM current_reviews WHERE rating IS NOT NULL ORDER BY review_id LIMIT 5000"""

_AUTHORS = "coalesce(array_to_string(list_filter(author_names, lambda x: x IS NOT NULL), ', '), 'Unknown')"

EXPLORE_BOOKS_SQL = f"""{_B}, m AS (
  SELECT * FROM current_books WHERE publication_year BETWEEN 1950 AND 2024 AND average_rating >= 3.0
    AND regexp_matches(title, 'ren', 'i'))
SELECT CAST(row_number() OVER (ORDER BY average_rating DESC NULLS LAST, book_id) AS INTEGER) AS rank,
  book_id, title, {_AUTHORS} AS authors, average_rating, text_reviews_count, ratings_count,
  publication_year, (SELECT count(*) FROM m) AS match_count
FROM m ORDER BY average_rating DESC NULLS LAST, book_id LIMIT 20"""

TOP_RATED_BOOKS_SQL = f"""{_B}
SELECT CAST(row_number() OVER (ORDER BY average_rating DESC, ratings_count DESC, book_id) AS INTEGER) AS rank,
  book_id, title, average_rating, ratings_count
FROM current_books WHERE average_rating IS NOT NULL AND ratings_count >= 1000
ORDER BY average_rating DESC, ratings_count DESC, book_id LIMIT 10"""

POPULARITY_SAMPLE_SQL = f"""{_B}
SELECT book_id, title, average_rating, ratings_count, text_reviews_count FROM current_books
WHERE ratings_count > 100 ORDER BY md5('42' || book_id), book_id LIMIT 500"""

RECENT_BOOKS_FEED_SQL = f"""{_B}
SELECT row_number() OVER (ORDER BY ingestion_timestamp DESC NULLS LAST, book_id) AS position,
  book_id, title, ingestion_timestamp
FROM current_books ORDER BY ingestion_timestamp DESC NULLS LAST, book_id LIMIT 100"""

RECENT_REVIEWS_FEED_SQL = f"""{_R}
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, review_id) AS position,
  review_id, book_id, rating, created_at
FROM current_reviews ORDER BY created_at DESC NULLS LAST, review_id LIMIT 500"""

FILTER_BOOKS_SQL = f"""{_B}
SELECT book_id, title, publication_year, average_rating, ratings_count, language_code
FROM current_books WHERE publication_year BETWEEN 1950 AND 2024 AND average_rating >= 3.0"""

SEARCH_TITLES_SQL = f"""{_B}
SELECT book_id, title, average_rating, publication_year FROM current_books
WHERE regexp_matches(title, 'ren', 'i')"""

BOOK_CARDS_SQL = f"""{_B}
SELECT book_id, title, publication_year, {_AUTHORS} AS authors, language_code, num_pages,
  average_rating, ratings_count, text_reviews_count FROM current_books"""

DASHBOARD_TOP_RATED_SQL = f"""{_B}, extract AS (
  SELECT * FROM current_books WHERE average_rating IS NOT NULL
  ORDER BY ratings_count DESC NULLS LAST, book_id LIMIT 1000)
SELECT CAST(row_number() OVER (ORDER BY average_rating DESC, ratings_count DESC, book_id) AS INTEGER) AS rank,
  book_id, title, {_AUTHORS} AS authors, average_rating, ratings_count, publication_year
FROM extract WHERE publication_year BETWEEN 1950 AND 2024 AND average_rating >= 3.0
  AND ratings_count >= 1000
ORDER BY average_rating DESC, ratings_count DESC, book_id LIMIT 10"""

REVIEWS_BY_LANGUAGE_SQL = f"""{_BR}
SELECT b.language_code, count(*) AS reviews, count(r.rating) AS rated, avg(r.rating) AS avg_rating,
  count(DISTINCT r.book_id) AS books
FROM current_reviews r JOIN current_books b ON r.book_id = b.book_id GROUP BY b.language_code"""

FILTERED_OVERVIEW_SQL = f"""{_BR}, f AS (
  SELECT * FROM current_books WHERE publication_year BETWEEN 1950 AND 2024 AND average_rating >= 3.0)
SELECT (SELECT count(*) FROM f) AS books, (SELECT avg(average_rating) FROM f) AS avg_rating,
  (SELECT CAST(coalesce(sum(ratings_count), 0) AS BIGINT) FROM f) AS total_ratings,
  (SELECT count(*) FROM current_reviews WHERE book_id IN (SELECT book_id FROM f)) AS reviews"""

BOOK_REVIEW_STATS_SQL = f"""{_BR}
SELECT b.book_id, count(r.review_id) AS reviews, count(r.rating) AS rated_reviews,
  avg(r.rating) AS mean_stars,
  CAST(CASE WHEN count(r.review_id) > 0 THEN count(*) FILTER (WHERE r.has_text) / count(r.review_id) END AS DOUBLE) AS text_share,
  any_value(b.average_rating) - avg(r.rating) AS rating_gap
FROM current_books b LEFT JOIN current_reviews r ON r.book_id = b.book_id GROUP BY b.book_id"""

POPULAR_AUTHORS_FEED_SQL = f"""WITH {CURRENT_AUTHORS_CTE}
SELECT row_number() OVER (ORDER BY ratings_count DESC NULLS LAST, author_id) AS position,
  author_id, name, ratings_count, works_count
FROM current_authors ORDER BY ratings_count DESC NULLS LAST, author_id LIMIT 50"""
