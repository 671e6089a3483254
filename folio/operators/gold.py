"""Gold star schema: dimensions, facts and the analyses that read them.

Facts are built from the current tables.  Review measures are reduced to one row
per book (or per book, month and star) before they meet the genre tags, so a
popular book or genre never concentrates raw reviews in one task.  Per-genre
top-k uses ``row_number() <= k``, which Spark evaluates with a partial
group-limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.parsing import date_key, utc_date
from folio.operators.dashboard import reviews_per_book


def dim_book(books: DataFrame) -> DataFrame:
    return books.select("book_id", "title", "isbn", "publication_year", "num_pages",
                        "language_code", "description")


def dim_author(authors: DataFrame) -> DataFrame:
    return authors.select("author_id", "name", "born_at", "works_count", "average_rating")


def dim_genre(current_genres: DataFrame, parents: DataFrame) -> DataFrame:
    """One row per genre id seen in the records, with its smallest name and its parent."""
    return current_genres.join(
        parents.select("genre_id", "parent_genre_id"), "genre_id", "left"
    ).select("genre_id", "name", "parent_genre_id")


def book_tags(book_genres: DataFrame) -> DataFrame:
    """Distinct ``(book_id, genre_id)`` tags; repeated shelf rows collapse."""
    return book_genres.select("book_id", "genre_id").dropDuplicates()


def distinct_author_ids() -> Column:
    """The distinct non-null ids of a book's author list."""
    return F.array_distinct(F.filter("author_ids", lambda x: x.isNotNull()))


def book_author_ids(books: DataFrame) -> DataFrame:
    """Distinct non-null ``(book_id, author_id)`` pairs from the books' author lists."""
    return books.select("book_id", F.explode(distinct_author_ids()).alias("author_id"))


def fact_book_ratings(books: DataFrame, book_genres: DataFrame) -> DataFrame:
    """One row per book, distinct author and distinct genre (null when there is none)."""
    per_author = books.select(
        "book_id", F.explode_outer(distinct_author_ids()).alias("author_id"),
        date_key("ingestion_date").alias("date_id"),
        F.col("average_rating").alias("rating_value"),
        F.col("ratings_count").alias("rating_count"),
        F.col("text_reviews_count").alias("review_count"),
    )
    joined = per_author.join(book_tags(book_genres), "book_id", "left")
    return joined.select(
        F.monotonically_increasing_id().alias("rating_id"), "book_id", "author_id", "genre_id",
        "date_id", "rating_value", "rating_count", "review_count",
    )


def fact_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        "review_id", "book_id", "user_id", date_key(utc_date("created_at")).alias("date_id"),
        "rating", "review_length", "has_text", "review_category", "likes_count",
    )


def dim_time(dates: DataFrame) -> DataFrame:
    """Every calendar day from the earliest to the latest date of ``dates`` (column ``date``)."""
    span = dates.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).where(
        F.col("lo").isNotNull()
    )
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return days.select(
        date_key("date").alias("date_id"), "date",
        F.year("date").alias("year"), F.quarter("date").alias("quarter"),
        F.month("date").alias("month"), F.date_format("date", "EEEE").alias("day_of_week"),
    )


def top_books_by_genre(books: DataFrame, book_genres: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-rated books of every genre."""
    rated = books.where(F.col("average_rating").isNotNull()).select(
        "book_id", "title", "average_rating", "ratings_count"
    )
    tagged = book_tags(book_genres).join(rated, "book_id")
    w = Window.partitionBy("genre_id").orderBy(
        F.col("average_rating").desc(), F.col("ratings_count").desc_nulls_last(),
        F.col("book_id").asc(),
    )
    ranked = tagged.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("genre_id", F.col("rank").cast("int"), "book_id", "title",
                         "average_rating", "ratings_count")


def genre_trends(reviews: DataFrame, book_genres: DataFrame) -> DataFrame:
    """Monthly reviews, mean rating and star counts per genre of the reviewed book."""
    per_book = (
        reviews.where(F.col("rating").isNotNull() & F.col("created_at").isNotNull()
                      & F.col("book_id").isNotNull())
        .groupBy("book_id", F.trunc(utc_date("created_at"), "month").alias("month"), "rating")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = per_book.join(book_tags(book_genres), "book_id")
    stars = [
        F.coalesce(F.sum(F.when(F.col("rating") == s, F.col("n"))), F.lit(0)).cast("bigint")
        .alias(f"stars_{s}")
        for s in range(1, 6)
    ]
    return joined.groupBy("genre_id", "month").agg(
        F.sum("n").cast("bigint").alias("reviews"),
        (F.sum(F.col("rating") * F.col("n")) / F.sum("n")).alias("avg_rating"),
        *stars,
    )


def author_stats(
    books: DataFrame, authors: DataFrame, reviews: DataFrame, name: str | None = None
) -> DataFrame:
    """Per author listed on current books: name, books, years, mean rating, review counts."""
    review_counts = reviews_per_book(reviews).select("book_id", "reviews")
    listed = books.join(review_counts, "book_id", "left").select(
        F.explode(distinct_author_ids()).alias("author_id"),
        "publication_year", "average_rating", "text_reviews_count", "reviews")
    if name is not None:
        wanted = F.lower(F.btrim(F.lit(name), F.lit(" ")))
        authors = authors.where(F.lower(F.btrim("name", F.lit(" "))) == wanted)
        listed = listed.join(authors.select("author_id"), "author_id", "left_semi")
    stats = (
        listed
        .groupBy("author_id")
        .agg(
            F.count(F.lit(1)).alias("books"),
            F.min("publication_year").alias("first_year"),
            F.max("publication_year").alias("last_year"),
            F.avg("average_rating").alias("avg_book_rating"),
            F.coalesce(F.sum("text_reviews_count"), F.lit(0)).cast("bigint").alias("text_reviews"),
            F.coalesce(F.sum("reviews"), F.lit(0)).cast("bigint").alias("reviews"),
        )
    )
    named = stats.join(authors.select("author_id", "name"), "author_id", "left")
    return named.select("author_id", "name", "books", "first_year", "last_year",
                        "avg_book_rating", "text_reviews", "reviews")
