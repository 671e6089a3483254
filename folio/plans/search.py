"""Semantic search, nearest neighbours and approximate review statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import approx as approx_ops
from folio.operators import similarity as sim_ops
from folio.operators.recommend import recommend_books
from folio.operators.text_search import rank_texts
from folio.plans.catalog import CURRENT_BOOKS_CTE, current
from folio.sources.tables import read_table


def similar_books(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every search probe, the ``k`` books whose vectors are most similar by cosine."""
    return sim_ops.similar_books(
        read_table(spark, root, "search_probes"), read_table(spark, root, "book_vectors"), k
    )


def book_neighbours(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For every book with a vector, its ``k`` most similar other books (approximate)."""
    return sim_ops.book_neighbours(read_table(spark, root, "book_vectors"), k)


def text_search(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every search probe, the ``k`` books whose title and description match its words best."""
    books = current(spark, root, "books", ["title", "description"]).select(
        "book_id", F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("description", F.lit(""))).alias("text"))
    return rank_texts(read_table(spark, root, "search_probes").select("probe_id", "query_text"), books, k)


def reader_recommendations(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For every reader the ``k`` unread books closest to those they rated highly (approximate)."""
    reviews = current(spark, root, "reviews", ["user_id", "book_id", "rating"])
    return recommend_books(reviews, read_table(spark, root, "book_vectors"), k)


def approx_distinct_readers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct readers (counted exactly) and review count per reviewed book."""
    return approx_ops.approx_distinct_readers(current(spark, root, "reviews", ["book_id", "user_id"]))


def approx_review_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of review length per category."""
    return approx_ops.approx_review_length_quantiles(
        current(spark, root, "reviews", ["review_length", "review_category"])
    )


_WORDS = r"regexp_extract_all(lower({}), '[\pL\p{{M}}\p{{Nd}}]+')"

TEXT_SEARCH_SQL = f"""WITH {CURRENT_BOOKS_CTE},
texts AS (SELECT book_id, {_WORDS.format("coalesce(title, '') || ' ' || coalesce(description, '')")} AS words FROM current_books),
totals AS (SELECT count(*) AS n_books, avg(len(words)) AS mean_words FROM texts),
found AS (SELECT book_id, word, any_value(size) AS size, count(*) AS f
  FROM (SELECT book_id, len(words) AS size, unnest(words) AS word FROM texts) GROUP BY book_id, word),
weighed AS (SELECT *, count(*) OVER (PARTITION BY word) AS n FROM found),
asked AS (SELECT DISTINCT probe_id, unnest({_WORDS.format("query_text")}) AS word FROM search_probes),
scored AS (SELECT probe_id, book_id, round(sum(ln(1 + (n_books - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * size / mean_words)), 6) AS score
  FROM asked JOIN weighed USING (word), totals GROUP BY probe_id, book_id)
SELECT probe_id, CAST(row_number() OVER (PARTITION BY probe_id ORDER BY score DESC, book_id) AS INTEGER) AS rank, book_id, score
FROM scored QUALIFY rank <= 10"""
