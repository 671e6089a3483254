"""The dashboard's charts, computed from the silver tables and kept as one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import dashboard as ops
from folio.operators.versions import current_from_silver
from folio.plans.session import use_utc
from folio.plans.silver import build_silver
from folio.sources.scratch import fresh_dir, written
from folio.sources.silver import read_stored

CHART_SCHEMA = "chart string, bucket string, value double"
CHARTED = {
    "books": ["average_rating", "ratings_count", "publication_year", "language_code"],
    "reviews": ["rating", "review_category", "created_at"],
}


def _chart(name: str, counts: DataFrame, bucket: str, value: str) -> DataFrame:
    return counts.select(F.lit(name).alias("chart"), F.col(bucket).cast("string").alias("bucket"), F.col(value).cast("double").alias("value"))


def charts_from_silver(spark: SparkSession, silver_root: str) -> DataFrame:
    """``chart, bucket, value`` of every dashboard chart over the written silver history."""
    # Written, as several charts read each of them.
    books, reviews = (
        written(current_from_silver(entity, read_stored(spark, silver_root, entity), columns), f"chart-{entity}")
        for entity, columns in CHARTED.items())
    kpis = ops.overview_kpis(books, reviews)
    kpis = kpis.select([F.col(name).cast("double") for name in kpis.columns]).unpivot([], kpis.columns, "bucket", "value")
    charts = [
        kpis.select(F.lit("overview_kpis").alias("chart"), "bucket", "value"),
        _chart("books_per_year", ops.books_per_year(books), "publication_year", "books"),
        _chart("rating_histogram", ops.rating_histogram(books), "bin", "books"),
        _chart("top_languages", ops.top_languages(books), "language_code", "books"),
        _chart("star_distribution", ops.star_distribution(reviews), "rating", "reviews"),
        _chart("review_category_counts", ops.review_category_counts(reviews), "review_category", "reviews"),
        _chart("daily_reviews", ops.daily_reviews(reviews), "review_date", "reviews"),
    ]
    return reduce(DataFrame.unionByName, charts)


def refresh_charts(spark: SparkSession, silver_root: str, charts_path: str) -> DataFrame:
    """Compute all charts from silver and replace the table at ``charts_path`` with them."""
    charts_from_silver(use_utc(spark), silver_root).coalesce(1).write.mode("overwrite").parquet(charts_path)
    return spark.read.schema(CHART_SCHEMA).parquet(charts_path)


def refresh_analytics(
    spark: SparkSession, root: str, silver_root: str | None = None, charts_path: str | None = None
) -> DataFrame:
    """Bring silver books and reviews up to date with what has landed, then refresh every dashboard chart from them."""
    silver_root = silver_root or fresh_dir(spark, "silver")
    for entity in ("books", "reviews"):
        build_silver(spark, root, entity, silver_root)
    return refresh_charts(spark, silver_root, charts_path or fresh_dir(spark, "charts"))
