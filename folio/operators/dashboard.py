"""Dashboard numbers, distributions, rankings and pages over current books and reviews.

Inputs are the current tables (see :mod:`folio.operators.versions`).  Rankings
use ``orderBy(...).limit(k)``, which Spark runs as a per-partition top-k
followed by a merge of k rows per partition, and numbering happens only on those
k rows.  Joins between reviews and books first reduce reviews to one row per
book, so a very popular book never sends all of its reviews through one join
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.parsing import utc_date
from folio.functions.text import join_names, regex_matches


def numbered(df: DataFrame, name: str, *order: Column, start: int = 1) -> DataFrame:
    """Add a 1-based position column following ``order`` to an already small result."""
    w = Window.orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) + F.lit(start - 1)))


def overview_kpis(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Book count, review count, mean book rating and total ratings, in one pass over both."""
    b = books.select(
        F.lit(1).alias("is_book"), F.col("average_rating"), F.col("ratings_count"),
        F.lit(0).alias("is_review"),
    )
    r = reviews.select(
        F.lit(0).alias("is_book"), F.lit(None).cast("double").alias("average_rating"),
        F.lit(None).cast("bigint").alias("ratings_count"), F.lit(1).alias("is_review"),
    )
    return b.unionByName(r).agg(
        F.coalesce(F.sum("is_book"), F.lit(0)).cast("bigint").alias("total_books"),
        F.coalesce(F.sum("is_review"), F.lit(0)).cast("bigint").alias("total_reviews"),
        F.avg("average_rating").alias("avg_rating"),
        F.coalesce(F.sum("ratings_count"), F.lit(0)).cast("bigint").alias("total_ratings"),
    )


def books_per_year(books: DataFrame, since: int = 1950) -> DataFrame:
    """Books per publication year from ``since`` on; years without books are absent."""
    return (
        books.where(F.col("publication_year") >= since)
        .groupBy("publication_year").agg(F.count(F.lit(1)).alias("books"))
    )


def rating_histogram(books: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of ``average_rating`` over [1, 5], computed in exact decimals.

    Books that carry an ``exact_rating`` are placed by it.
    """
    rating = "exact_rating" if "exact_rating" in books.columns else "average_rating"
    exact = F.col(rating).cast("decimal(20,18)")
    raw_bin = F.floor((exact - F.lit(1)) * F.lit(bins) / F.lit(4)) + F.lit(1)
    b = F.greatest(F.least(raw_bin, F.lit(bins)), F.lit(1)).cast("int")
    counted = (
        books.where(F.col("average_rating").isNotNull())
        .groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("books"))
    )
    return counted.select(
        "bin",
        (F.lit(1.0) + (F.col("bin") - 1) * F.lit(4.0) / F.lit(bins)).alias("lower"),
        (F.lit(1.0) + F.col("bin") * F.lit(4.0) / F.lit(bins)).alias("upper"),
        "books",
    )


def top_languages(books: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent language codes (exact text), ties by code."""
    counts = (
        books.where(F.col("language_code").isNotNull())
        .groupBy("language_code").agg(F.count(F.lit(1)).alias("books"))
    )
    order = [F.col("books").desc(), F.col("language_code").asc()]
    top = counts.orderBy(*order).limit(k)
    return numbered(top, "rank", *order).select(
        F.col("rank").cast("int"), "language_code", "books"
    )


def star_distribution(reviews: DataFrame) -> DataFrame:
    """Reviews per star rating; ratings without reviews are absent."""
    return (
        reviews.where(F.col("rating").isNotNull())
        .groupBy("rating").agg(F.count(F.lit(1)).alias("reviews"))
    )


def review_category_counts(reviews: DataFrame) -> DataFrame:
    """Reviews and share of all reviews per length category (at most four rows)."""
    counts = reviews.groupBy("review_category").agg(F.count(F.lit(1)).alias("reviews"))
    total = Window.partitionBy(F.lit(0))
    return counts.select(
        "review_category", "reviews",
        (F.col("reviews") / F.sum("reviews").over(total)).alias("share"),
    )


def review_trends(reviews: DataFrame) -> DataFrame:
    """Monthly volume with a rating-based sentiment split, mean rating and mean length."""
    r = F.col("rating")
    return (
        reviews.where(F.col("created_at").isNotNull())
        .groupBy(F.trunc(utc_date("created_at"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_if(r >= 4).alias("positive"),
            F.count_if(r == 3).alias("neutral"),
            F.count_if(r <= 2).alias("negative"),
            F.count_if(r.isNull()).alias("unrated"),
            F.avg(r).alias("avg_rating"),
            F.avg("review_length").alias("avg_length"),
        )
    )


def user_engagement(reviews: DataFrame) -> DataFrame:
    """Per reader: reviews, rated reviews, likes, mean rating and first/last review time.

    A prolific reader is combined map-side by the partial aggregate, so no task
    holds all of one reader's reviews.
    """
    return (
        reviews.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("rating").alias("rated"),
            F.coalesce(F.sum("likes_count"), F.lit(0)).cast("bigint").alias("total_likes"),
            F.avg("rating").alias("avg_rating"),
            F.min("created_at").alias("first_review"),
            F.max("created_at").alias("last_review"),
        )
    )


def publisher_stats(books: DataFrame) -> DataFrame:
    """Per publisher and publication year: titles, rated titles, mean rating, total ratings."""
    return (
        books.where(F.col("publisher").isNotNull())
        .groupBy("publisher", "publication_year")
        .agg(
            F.count(F.lit(1)).alias("titles"),
            F.count("average_rating").alias("rated_titles"),
            F.avg("average_rating").alias("avg_rating"),
            F.coalesce(F.sum("ratings_count"), F.lit(0)).cast("bigint").alias("total_ratings"),
        )
    )


def daily_reviews(reviews: DataFrame, n: int = 30) -> DataFrame:
    """Review counts for the ``n`` latest creation dates that have reviews."""
    per_day = (
        reviews.where(F.col("created_at").isNotNull())
        .groupBy(utc_date("created_at").alias("review_date"))
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    return per_day.orderBy(F.col("review_date").desc()).limit(n)


def popular_books(books: DataFrame, limit: int = 1000) -> DataFrame:
    """Rated books by ``ratings_count`` (desc, nulls last) then ``book_id``; ranked."""
    order = [F.col("ratings_count").desc_nulls_last(), F.col("book_id").asc()]
    rated = books.where(F.col("average_rating").isNotNull()).select(
        "book_id", "title", "average_rating", "ratings_count", "text_reviews_count",
        "publication_year", "language_code", "author_names", "num_pages",
    )
    ranked = numbered(rated.orderBy(*order).limit(limit), "rank", *order)
    return ranked.select(F.col("rank").cast("int"), *rated.columns)


def rated_reviews(reviews: DataFrame, limit: int = 5000) -> DataFrame:
    """The first ``limit`` rated reviews by ``review_id`` (code-point order)."""
    return (
        reviews.where(F.col("rating").isNotNull())
        .select("review_id", "book_id", "rating", "review_length", "review_category",
                "created_at", "likes_count")
        .orderBy("review_id").limit(limit)
    )


def filter_books(
    books: DataFrame, year_from: int = 1950, year_to: int = 2024, min_rating: float = 3.0
) -> DataFrame:
    """Books within the year range (inclusive) and at least ``min_rating``; nulls fail."""
    return books.where(
        F.col("publication_year").between(year_from, year_to)
        & (F.col("average_rating") >= min_rating)
    )


def search_titles(books: DataFrame, term: str = "ren") -> DataFrame:
    """Books whose title matches ``term`` case-insensitively; an empty term keeps all."""
    if term == "":
        return books
    return books.where(regex_matches("title", term))


SORTS = ("average_rating", "text_reviews_count", "ratings_count", "publication_year")


def explore_books(
    books: DataFrame, term: str = "ren", sort_by: str = "average_rating", k: int = 20,
    **filters,
) -> DataFrame:
    """Match count and first ``k`` books passing the filters and the title search."""
    if sort_by not in SORTS:
        raise ValueError(f"sort_by must be one of {SORTS}")
    matches = search_titles(filter_books(books, **filters), term)
    order = [F.col(sort_by).desc_nulls_last(), F.col("book_id").asc()]
    top = numbered(matches.orderBy(*order).limit(k), "rank", *order)
    match_count = matches.select(F.count(F.lit(1))).scalar()
    return top.select(
        F.col("rank").cast("int"), "book_id", "title", join_names("author_names").alias("authors"),
        "average_rating", "text_reviews_count", "ratings_count", "publication_year",
        match_count.alias("match_count"),
    )


def top_rated(books: DataFrame, min_ratings: int = 1000, k: int = 10) -> DataFrame:
    """Best-rated books with at least ``min_ratings`` ratings; ties by count then id."""
    order = [F.col("average_rating").desc(), F.col("ratings_count").desc(), F.col("book_id").asc()]
    eligible = books.where(
        F.col("average_rating").isNotNull() & (F.col("ratings_count") >= min_ratings)
    )
    return numbered(eligible.orderBy(*order).limit(k), "rank", *order)


def popularity_sample(books: DataFrame, n: int = 500, seed: str = "42") -> DataFrame:
    """Up to ``n`` books with more than 100 ratings, chosen by the MD5 of seed || book_id.

    The digest order is a pure function of the seed and the id, so the sample is
    the same however the data are partitioned.
    """
    digest = F.md5(F.concat(F.lit(seed), F.col("book_id")))
    return (
        books.where(F.col("ratings_count") > 100)
        .orderBy(digest, F.col("book_id"))
        .limit(n)
        .select("book_id", "title", "average_rating", "ratings_count", "text_reviews_count")
    )


def feed_page(df: DataFrame, order: list[Column], page: int = 1, limit: int = 100) -> DataFrame:
    """Rows ``(page-1)*limit+1 .. page*limit`` of ``order`` with their 1-based ``position``."""
    if page < 1 or limit < 1:
        raise ValueError("page and limit must be positive")
    skip = (page - 1) * limit
    window = df.orderBy(*order).offset(skip).limit(limit)
    return numbered(window, "position", *order, start=skip + 1).withColumn(
        "position", F.col("position").cast("bigint")
    )


def book_cards(books: DataFrame) -> DataFrame:
    """Display card per book with joined author names (``Unknown`` when absent)."""
    return books.select(
        "book_id", "title", "publication_year", join_names("author_names").alias("authors"),
        "language_code", "num_pages", "average_rating", "ratings_count", "text_reviews_count",
    )


def dashboard_top_rated(books: DataFrame) -> DataFrame:
    """Headline list: top 10 (>= 1000 ratings) within the filtered 1000 most-rated books."""
    extract = popular_books(books, 1000).drop("rank")
    top = top_rated(filter_books(extract), 1000, 10)
    return top.select(
        F.col("rank").cast("int"), "book_id", "title", join_names("author_names").alias("authors"),
        "average_rating", "ratings_count", "publication_year",
    )


def reviews_per_book(reviews: DataFrame) -> DataFrame:
    """One row per reviewed ``book_id`` with review, rating and text counts.

    Reducing reviews to books before any join keeps a very popular book to a
    single row on the join's shuffle.
    """
    return (
        reviews.where(F.col("book_id").isNotNull())
        .groupBy("book_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("rating").alias("rated_reviews"),
            F.sum("rating").alias("rating_sum"),
            F.count_if(F.col("has_text")).alias("with_text"),
        )
    )


def reviews_by_language(reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Reviews, rated reviews, mean stars and reviewed books per language of the book."""
    per_book = reviews_per_book(reviews)
    joined = per_book.join(books.select("book_id", "language_code"), "book_id")
    return joined.groupBy("language_code").agg(
        F.sum("reviews").cast("bigint").alias("reviews"),
        F.sum("rated_reviews").cast("bigint").alias("rated"),
        (F.sum("rating_sum") / F.sum("rated_reviews")).alias("avg_rating"),
        F.count(F.lit(1)).alias("books"),
    )


def filtered_overview(books: DataFrame, reviews: DataFrame, **filters) -> DataFrame:
    """Overview numbers for the books passing the sidebar filters, and their reviews."""
    kept = filter_books(books, **filters).select("book_id", "average_rating", "ratings_count")
    per_book = reviews_per_book(reviews).select("book_id", "reviews")
    joined = kept.join(per_book, "book_id", "left")
    return joined.agg(
        F.count(F.lit(1)).alias("books"),
        F.avg("average_rating").alias("avg_rating"),
        F.coalesce(F.sum("ratings_count"), F.lit(0)).cast("bigint").alias("total_ratings"),
        F.coalesce(F.sum("reviews"), F.lit(0)).cast("bigint").alias("reviews"),
    )


def book_review_stats(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per book: review counts, mean stars, text share and gap to its own average rating."""
    per_book = reviews_per_book(reviews)
    joined = books.select("book_id", "average_rating").join(per_book, "book_id", "left")
    n = F.coalesce(F.col("reviews"), F.lit(0)).cast("bigint")
    mean_stars = F.col("rating_sum") / F.col("rated_reviews")
    return joined.select(
        "book_id",
        n.alias("reviews"),
        F.coalesce(F.col("rated_reviews"), F.lit(0)).cast("bigint").alias("rated_reviews"),
        F.when(F.col("rated_reviews") > 0, mean_stars).alias("mean_stars"),
        F.when(n > 0, F.col("with_text") / n).alias("text_share"),
        (F.col("average_rating") - F.when(F.col("rated_reviews") > 0, mean_stars)).alias("rating_gap"),
    )
