"""Cleaning of landed records into typed silver columns.

Each ``clean_<entity>`` turns raw record rows (text scalars, as landed) into the
typed, tidied columns of the silver table, and keeps the landing columns that
decide which version of a record wins (``landed_at``, ``source_file``,
``record_pos``).  Cleaning happens before deduplication, so a newer record with
a bad value beats an older record with a good one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.parsing import (
    plain_decimal,
    plain_double,
    plain_integer,
    strict_date,
    utc_timestamp,
)
from folio.functions.text import collapse_breaks, trim_spaces

# Landing columns that order versions of a record: newest parsed fetch stamp
# first (null loses), then later landing, larger file name, larger position.
VERSION_ORDER = ("ingestion_timestamp", "landed_at", "source_file", "record_pos")

BOOK_COLUMNS = (
    "book_id", "title", "isbn", "isbn13", "author_names", "author_ids", "average_rating",
    "ratings_count", "text_reviews_count", "publication_year", "publication_month",
    "publication_day", "publisher", "description", "image_url", "num_pages", "language_code",
    "ingestion_timestamp", "ingestion_date", "is_valid_isbn",
)

AUTHOR_COLUMNS = (
    "author_id", "name", "about", "born_at", "hometown", "image_url", "works_count",
    "average_rating", "ratings_count", "ingestion_timestamp", "ingestion_date",
)

REVIEW_COLUMNS = (
    "review_id", "book_id", "user_id", "rating", "review_text", "review_length", "created_at",
    "updated_at", "likes_count", "ingestion_timestamp", "ingestion_date", "has_text",
    "review_category",
)

GENRE_COLUMNS = ("genre_id", "name", "ingestion_date")

KEY_OF = {"books": "book_id", "authors": "author_id", "reviews": "review_id", "genres": "genre_id"}
COLUMNS_OF = {
    "books": BOOK_COLUMNS,
    "authors": AUTHOR_COLUMNS,
    "reviews": REVIEW_COLUMNS,
    "genres": GENRE_COLUMNS,
}


def _landing() -> list[Column]:
    return [F.col("landed_at"), F.col("source_file"), F.col("record_pos")]


def in_range(c: Column, lo, hi) -> Column:
    """``c`` when it lies within [lo, hi]; null otherwise (the row is kept)."""
    return F.when(c.between(lo, hi), c)


def review_category(length: Column) -> Column:
    """``rating_only`` (0), ``short`` (1-99), ``medium`` (100-499), else ``long`` -- a null body too."""
    return (
        F.when(length == 0, F.lit("rating_only"))
        .when(length < 100, F.lit("short"))
        .when(length < 500, F.lit("medium"))
        .otherwise(F.lit("long"))
    )


def clean_books(raw: DataFrame) -> DataFrame:
    """Typed silver book columns plus the landing columns that order versions.

    ``exact_rating`` is the rating as written, which a double can't always hold; silver
    doesn't keep it.
    """
    isbn = trim_spaces("isbn")
    isbn13 = trim_spaces("isbn13")
    ratings = plain_integer("ratings_count", "bigint")
    return raw.select(
        F.col("id").alias("book_id"),
        trim_spaces("title").alias("title"),
        isbn.alias("isbn"),
        isbn13.alias("isbn13"),
        F.transform("authors", lambda a: a["name"]).alias("author_names"),
        F.transform("authors", lambda a: a["id"]).alias("author_ids"),
        in_range(plain_double("average_rating"), 1.0, 5.0).alias("average_rating"),
        plain_decimal("average_rating").alias("exact_rating"),
        F.when(ratings < 0, F.lit(0).cast("bigint")).otherwise(ratings).alias("ratings_count"),
        plain_integer("text_reviews_count", "bigint").alias("text_reviews_count"),
        in_range(plain_integer("publication_year", "int"), 1000, 2100).alias("publication_year"),
        plain_integer("publication_month", "int").alias("publication_month"),
        plain_integer("publication_day", "int").alias("publication_day"),
        trim_spaces("publisher").alias("publisher"),
        collapse_breaks("description").alias("description"),
        F.col("image_url"),
        plain_integer("num_pages", "int").alias("num_pages"),
        F.col("language_code"),
        utc_timestamp("ingestion_timestamp").alias("ingestion_timestamp"),
        F.col("ingestion_date"),
        ((F.length(isbn) == 10) | (F.length(isbn13) == 13)).alias("is_valid_isbn"),
        *_landing(),
    )


def clean_authors(raw: DataFrame) -> DataFrame:
    """Typed silver author columns plus the landing columns that order versions."""
    return raw.select(
        F.col("id").alias("author_id"),
        trim_spaces("name").alias("name"),
        collapse_breaks("about").alias("about"),
        strict_date("born_at").alias("born_at"),
        trim_spaces("hometown").alias("hometown"),
        F.col("image_url"),
        plain_integer("works_count", "int").alias("works_count"),
        plain_double("average_rating").alias("average_rating"),
        plain_integer("ratings_count", "bigint").alias("ratings_count"),
        utc_timestamp("ingestion_timestamp").alias("ingestion_timestamp"),
        F.col("ingestion_date"),
        *_landing(),
    )


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Typed silver review columns with length features, plus landing columns."""
    stars = plain_decimal("rating")
    length = F.length("body")
    return raw.select(
        F.col("id").alias("review_id"),
        F.col("book_id"),
        F.col("user_id"),
        F.when(stars.between(1, 5), stars.cast("int")).alias("rating"),
        collapse_breaks("body").alias("review_text"),
        length.alias("review_length"),
        utc_timestamp("created_at").alias("created_at"),
        utc_timestamp("updated_at").alias("updated_at"),
        plain_integer("likes_count", "int").alias("likes_count"),
        utc_timestamp("ingestion_timestamp").alias("ingestion_timestamp"),
        F.col("ingestion_date"),
        (length > 0).alias("has_text"),
        review_category(length).alias("review_category"),
        *_landing(),
    )


def clean_genres(raw: DataFrame) -> DataFrame:
    """Genre id and space-trimmed name per landed record."""
    return raw.select(
        F.col("id").alias("genre_id"),
        trim_spaces("name").alias("name"),
        F.col("ingestion_date"),
        F.col("landed_at"),
    )


CLEANERS = {
    "books": clean_books,
    "authors": clean_authors,
    "reviews": clean_reviews,
    "genres": clean_genres,
}
