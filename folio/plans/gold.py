"""Gold star schema jobs: dimensions, facts, genre hierarchy and genre/author analyses."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from folio.functions.parsing import utc_date
from folio.operators import genres as genre_ops
from folio.operators import gold as ops
from folio.plans.catalog import (
    CURRENT_AUTHORS_CTE,
    CURRENT_BOOKS_CTE,
    CURRENT_REVIEWS_CTE,
    current,
)
from folio.plans.session import use_utc
from folio.sources.scratch import fresh_dir, written
from folio.sources.tables import read_table

# Columns of the gold tables.  Keys are text; read as such, they keep leading zeros.
GOLD_SCHEMAS = {
    "dim_book": ("book_id string, title string, isbn string, publication_year int, num_pages int, "
                 "language_code string, description string"),
    "dim_author": "author_id string, name string, born_at date, works_count int, average_rating double",
    "dim_genre": "genre_id string, name string, parent_genre_id string",
    "dim_time": "date_id int, date date, year int, quarter int, month int, day_of_week string",
    "fact_book_ratings": ("rating_id bigint, book_id string, author_id string, genre_id string, date_id int, "
                          "rating_value double, rating_count bigint, review_count bigint"),
    "fact_reviews": ("review_id string, book_id string, user_id string, date_id int, rating int, "
                     "review_length int, has_text boolean, review_category string, likes_count int"),
}

DIM_BOOK_COLUMNS = ["title", "isbn", "publication_year", "num_pages", "language_code", "description"]
RATING_COLUMNS = ["author_ids", "ingestion_date", "average_rating", "ratings_count", "text_reviews_count"]
REVIEW_COLUMNS = ["book_id", "user_id", "created_at", "rating", "review_length", "has_text", "review_category",
                  "likes_count"]


def dim_book(spark: SparkSession, root: str) -> DataFrame:
    """One row per current book with its descriptive attributes."""
    return ops.dim_book(current(spark, root, "books", DIM_BOOK_COLUMNS))


def dim_author(spark: SparkSession, root: str) -> DataFrame:
    """One row per current author."""
    return ops.dim_author(current(spark, root, "authors", ["name", "born_at", "works_count",
                                                             "average_rating"]))


def dim_genre(spark: SparkSession, root: str) -> DataFrame:
    """One row per genre id of the records, with its smallest name and its parent."""
    use_utc(spark)
    genres = current(spark, root, "genres")
    return ops.dim_genre(genres, read_table(spark, root, "genre_parents"))


def fact_book_ratings(spark: SparkSession, root: str) -> DataFrame:
    """One row per current book, author and genre with the book's rating measures."""
    return ops.fact_book_ratings(current(spark, root, "books", RATING_COLUMNS), read_table(spark, root, "book_genres"))


def fact_reviews(spark: SparkSession, root: str) -> DataFrame:
    """One row per current review with its measures and creation date key."""
    return ops.fact_reviews(current(spark, root, "reviews", REVIEW_COLUMNS))


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    """Every day from the earliest to the latest date the facts refer to."""
    return ops.dim_time(_fact_dates(current(spark, root, "books", ["ingestion_date"]),
                                    current(spark, root, "reviews", ["created_at"])))


def _fact_dates(books: DataFrame, reviews: DataFrame) -> DataFrame:
    return books.select(F.col("ingestion_date").alias("date")).unionByName(
        reviews.select(utc_date("created_at").alias("date")))


def top_books_by_genre(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` best-rated current books in each genre."""
    books = current(spark, root, "books", ["title", "average_rating", "ratings_count"])
    return ops.top_books_by_genre(books, read_table(spark, root, "book_genres"), k)


def genre_trends(spark: SparkSession, root: str) -> DataFrame:
    """Monthly review volume, mean rating and star distribution per genre."""
    reviews = current(spark, root, "reviews", ["book_id", "rating", "created_at"])
    return ops.genre_trends(reviews, read_table(spark, root, "book_genres"))


def author_stats(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Per author: name, books, publication span, mean book rating, review counts."""
    books = current(spark, root, "books", ["author_ids", "publication_year", "average_rating",
                                           "text_reviews_count"])
    authors = current(spark, root, "authors", ["name"])
    reviews = current(spark, root, "reviews", ["book_id", "rating", "has_text"])
    return ops.author_stats(books, authors, reviews, name)


def genre_ancestry(spark: SparkSession, root: str) -> DataFrame:
    """Every genre's chain of ancestors through parent links, with distance."""
    return genre_ops.ancestry(read_table(spark, root, "genre_parents"))


def genre_rollup_counts(spark: SparkSession, root: str) -> DataFrame:
    """Books tagged with each genre directly and anywhere in its subtree."""
    return genre_ops.rollup_counts(
        read_table(spark, root, "genre_parents"), read_table(spark, root, "book_genres")
    )


def build_gold(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six gold tables.

    Three of them read current books and two current reviews, so both are chosen once
    and written to the shared folder first.
    """
    books = written(current(spark, root, "books", [*DIM_BOOK_COLUMNS, *RATING_COLUMNS]), "current-books")
    reviews = written(current(spark, root, "reviews", REVIEW_COLUMNS), "current-reviews")
    return {
        "dim_book": ops.dim_book(books),
        "dim_author": dim_author(spark, root),
        "dim_genre": dim_genre(spark, root),
        "dim_time": ops.dim_time(_fact_dates(books, reviews)),
        "fact_book_ratings": ops.fact_book_ratings(books, read_table(spark, root, "book_genres")),
        "fact_reviews": ops.fact_reviews(reviews),
    }


PARTITIONS = {"fact_reviews": ["date_id"], "fact_book_ratings": ["date_id", "genre_id"]}


FILE_ROWS = 2_000_000


def _spread(df: DataFrame, parts: list[str]) -> DataFrame:
    """``df`` shuffled so that each value of ``parts`` lies in one partition for every ``FILE_ROWS`` rows."""
    files = df.groupBy(*parts).agg(F.ceil(F.count(F.lit(1)) / FILE_ROWS).alias("_files"))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in parts))
    counted = df.join(files.select("_files", *[F.col(c).alias(f"_{c}") for c in parts]), same)
    share = F.pmod(F.xxhash64(*df.columns), F.col("_files"))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return counted.repartition(tasks, *parts, share).select(*df.columns)


def write_gold(tables: dict[str, DataFrame], gold_root: str) -> None:
    """Write each table as Parquet under ``gold_root/<name>``, replacing earlier output.

    Each partition value of a fact goes to one task, or to as many as its rows fill
    files.  All tasks of the session take part, because the number of folders costs more
    time than their size.  The tables are
    independent, so their writes are submitted as concurrent Spark jobs; an
    error in any of them is raised after all have finished.
    """
    def write(item):
        name, df = item
        parts = PARTITIONS.get(name)
        writer_df = _spread(df, parts) if parts else df
        writer = writer_df.write.mode("overwrite")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(f"{gold_root}/{name}")

    with ThreadPoolExecutor(max_workers=len(tables) or 1) as pool:
        for _ in pool.map(write, tables.items()):
            pass


def read_gold(spark: SparkSession, gold_root: str, name: str) -> DataFrame:
    """A written gold table with its declared columns and types."""
    schema = StructType.fromDDL(GOLD_SCHEMAS[name])
    return spark.read.schema(schema).parquet(f"{gold_root}/{name}").select(*schema.names)


def gold_star_schema(spark: SparkSession, root: str, gold_root: str | None = None) -> DataFrame:
    """Build and write the gold star schema; one row per written table with its row count."""
    use_utc(spark)
    target = gold_root or fresh_dir(spark, "gold")
    write_gold(build_gold(spark, root), target)
    counts = [
        read_gold(spark, target, name).select(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        for name in GOLD_SCHEMAS
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Equivalent SQL (DuckDB).
DIM_BOOK_SQL = f"""WITH {CURRENT_BOOKS_CTE}
SELECT book_id, title, isbn, publication_year, num_pages, language_code, description FROM current_books"""

DIM_AUTHOR_SQL = f"""WITH {CURRENT_AUTHORS_CTE}
SELECT author_id, name, born_at, works_count, average_rating FROM current_authors"""

DIM_GENRE_SQL = """
SELECT g.genre_id, g.name, p.parent_genre_id
FROM (SELECT id AS genre_id, min(trim(name, ' ')) AS name FROM genre_records
      WHERE id IS NOT NULL GROUP BY id) g
LEFT JOIN genre_parents p ON p.genre_id = g.genre_id"""

FACT_REVIEWS_SQL = f"""WITH {CURRENT_REVIEWS_CTE}
SELECT review_id, book_id, user_id, CAST(strftime(created_at, '%Y%m%d') AS INTEGER) AS date_id,
  rating, review_length, has_text, review_category, likes_count FROM current_reviews"""

TOP_BOOKS_BY_GENRE_SQL = f"""WITH {CURRENT_BOOKS_CTE}
SELECT genre_id, CAST(rank AS INTEGER) AS rank, book_id, title, average_rating, ratings_count FROM (
  SELECT t.genre_id, b.book_id, b.title, b.average_rating, b.ratings_count,
    row_number() OVER (PARTITION BY t.genre_id ORDER BY b.average_rating DESC,
                       b.ratings_count DESC NULLS LAST, b.book_id) AS rank
  FROM (SELECT DISTINCT book_id, genre_id FROM book_genres) t
  JOIN current_books b ON b.book_id = t.book_id WHERE b.average_rating IS NOT NULL)
WHERE rank <= 5"""

GENRE_TRENDS_SQL = f"""WITH {CURRENT_REVIEWS_CTE}
SELECT t.genre_id, CAST(date_trunc('month', r.created_at) AS DATE) AS month, count(*) AS reviews,
  avg(r.rating) AS avg_rating,
  count(*) FILTER (WHERE r.rating = 1) AS stars_1, count(*) FILTER (WHERE r.rating = 2) AS stars_2,
  count(*) FILTER (WHERE r.rating = 3) AS stars_3, count(*) FILTER (WHERE r.rating = 4) AS stars_4,
  count(*) FILTER (WHERE r.rating = 5) AS stars_5
FROM current_reviews r JOIN (SELECT DISTINCT book_id, genre_id FROM book_genres) t ON t.book_id = r.book_id
WHERE r.rating IS NOT NULL AND r.created_at IS NOT NULL
GROUP BY 1, 2"""

AUTHOR_STATS_SQL = f"""WITH {CURRENT_BOOKS_CTE}, {CURRENT_AUTHORS_CTE}, {CURRENT_REVIEWS_CTE},
ba AS (SELECT DISTINCT book_id, unnest(author_ids) AS author_id FROM current_books),
rv AS (SELECT book_id, count(*) AS n FROM current_reviews GROUP BY book_id)
SELECT ba.author_id, any_value(a.name) AS name, count(*) AS books, min(b.publication_year) AS first_year,
  max(b.publication_year) AS last_year, avg(b.average_rating) AS avg_book_rating,
  CAST(coalesce(sum(b.text_reviews_count), 0) AS BIGINT) AS text_reviews,
  CAST(coalesce(sum(rv.n), 0) AS BIGINT) AS reviews
FROM ba JOIN current_books b ON b.book_id = ba.book_id
LEFT JOIN rv ON rv.book_id = ba.book_id
LEFT JOIN current_authors a ON a.author_id = ba.author_id
WHERE ba.author_id IS NOT NULL GROUP BY ba.author_id"""

GENRE_ANCESTRY_SQL = """
WITH RECURSIVE walk(genre_id, ancestor_id, depth) AS (
  SELECT genre_id, genre_id, 0 FROM genre_parents
  UNION
  SELECT w.genre_id, p.parent_genre_id, w.depth + 1 FROM walk w
  JOIN genre_parents p ON p.genre_id = w.ancestor_id
  WHERE p.parent_genre_id IS NOT NULL AND w.depth < 64)
SELECT genre_id, ancestor_id, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY 1, 2"""

GENRE_ROLLUP_COUNTS_SQL = f"""WITH anc AS ({GENRE_ANCESTRY_SQL}),
tags AS (SELECT DISTINCT book_id, genre_id FROM book_genres)
SELECT g.genre_id,
  (SELECT count(DISTINCT book_id) FROM tags t WHERE t.genre_id = g.genre_id) AS direct_books,
  (SELECT count(DISTINCT t.book_id) FROM tags t JOIN anc ON anc.genre_id = t.genre_id
   WHERE anc.ancestor_id = g.genre_id) AS total_books
FROM (SELECT DISTINCT genre_id FROM genre_parents) g"""

DIM_TIME_SQL = f"""WITH {CURRENT_BOOKS_CTE}, {CURRENT_REVIEWS_CTE},
d AS (SELECT ingestion_date AS d FROM current_books
      UNION ALL SELECT CAST(created_at AS DATE) FROM current_reviews),
span AS (SELECT min(d) AS lo, max(d) AS hi FROM d)
SELECT CAST(strftime(t.x, '%Y%m%d') AS INTEGER) AS date_id, CAST(t.x AS DATE) AS date,
  CAST(year(t.x) AS INTEGER) AS year, CAST(quarter(t.x) AS INTEGER) AS quarter,
  CAST(month(t.x) AS INTEGER) AS month, dayname(t.x) AS day_of_week
FROM span, range(CAST(span.lo AS TIMESTAMP), CAST(span.hi AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(x)
WHERE span.lo IS NOT NULL"""
