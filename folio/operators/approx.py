"""Aggregates with a stated error bound.

Distinct readers per book are counted exactly, in two stages: (book, reader)
pairs are made distinct map-side and shuffled by the pair, so a book with a
huge share of the reviews spreads over every task, then counted per book.
Spark's HyperLogLog++ keeps a dense sketch per group (about 10 KB at 1% error);
with most books having a handful of readers those sketches would outweigh the
rows they summarise, so the exact plan is both cheaper and within any error
bound.  Length quantiles use Spark's mergeable quantile summary, fixed-size per
group, which suits the few large length categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank error of the quantile sketch is 1 / accuracy of the group's count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_readers(reviews: DataFrame) -> DataFrame:
    """Per reviewed book: review count and distinct readers (counted exactly)."""
    pairs = (
        reviews.where(F.col("book_id").isNotNull())
        .groupBy("book_id", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return pairs.groupBy("book_id").agg(
        F.sum("n").cast("bigint").alias("reviews"),
        F.count("user_id").cast("bigint").alias("readers_estimate"),
    )


def approx_review_length_quantiles(reviews: DataFrame) -> DataFrame:
    """Per length category: review count and approximate p50, p90, p99 of review length."""
    q = F.percentile_approx("review_length", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        reviews.where(F.col("review_length").isNotNull())
        .groupBy("review_category")
        .agg(F.count(F.lit(1)).alias("reviews"), q.alias("_q"))
        .select(
            "review_category", "reviews",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )
