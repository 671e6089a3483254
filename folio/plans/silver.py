"""Silver jobs: clean, deduplicate and write the four entities, per landing date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators.clean import KEY_OF
from folio.operators.versions import current_from_silver, silver_versions
from folio.plans.catalog import (
    SILVER_AUTHORS_SQL,
    SILVER_BOOKS_SQL,
    SILVER_GENRES_SQL,
    SILVER_REVIEWS_SQL,
)
from folio.plans.ingestion import land_batches
from folio.plans.session import use_utc
from folio.sources import evolving
from folio.sources.bronze import read_landed
from folio.sources.responses import batch_date, response_records
from folio.sources.scratch import fresh_dir
from folio.sources.silver import read_silver, read_stored, write_silver
from folio.sources.tables import ENTITIES, RECORD_TABLES, read_records, read_table

RUN_ORDER = ENTITIES


def build_silver(
    spark: SparkSession, root: str, entity: str, silver_root: str, dates=None
) -> DataFrame:
    """Clean, deduplicate and write one entity's silver rows; returns the rows read back.

    ``dates`` limits the run to some landing dates (all dates when None); only
    those dates are replaced in the table.
    """
    use_utc(spark)
    raw = read_records(spark, root, entity)
    if dates is not None:
        raw = raw.where(F.col("ingestion_date").isin(list(dates)))
    write_silver(spark, silver_versions(entity, raw), silver_root, entity)
    out = read_silver(spark, silver_root, entity)
    if dates is not None:
        out = out.where(F.col("ingestion_date").isin(list(dates)))
    return out


def silver_from_bronze(spark: SparkSession, bronze_root: str, entity: str, silver_root: str, dates=None) -> DataFrame:
    """Silver rows of one entity from landed envelopes, written for the dates they cover; the whole table."""
    use_utc(spark)
    write_silver(spark, silver_versions(entity, read_landed(spark, bronze_root, entity, dates)), silver_root, entity)
    return read_silver(spark, silver_root, entity)


def register_views(spark: SparkSession, silver_root: str) -> None:
    """Make the current rows of the written silver tables available to SQL as ``silver_books`` and so on."""
    use_utc(spark)
    for entity in ENTITIES:
        current_from_silver(entity, read_stored(spark, silver_root, entity)).createOrReplaceTempView(f"silver_{entity}")


def silver_books(spark: SparkSession, root: str, silver_root: str | None = None) -> DataFrame:
    """Silver books for every landing date, written partitioned by date and language."""
    return build_silver(spark, root, "books", silver_root or fresh_dir(spark, "silver"))


def silver_authors(spark: SparkSession, root: str, silver_root: str | None = None) -> DataFrame:
    """Silver authors for every landing date, written partitioned by date."""
    return build_silver(spark, root, "authors", silver_root or fresh_dir(spark, "silver"))


def silver_reviews(spark: SparkSession, root: str, silver_root: str | None = None) -> DataFrame:
    """Silver reviews for every landing date, written partitioned by date."""
    return build_silver(spark, root, "reviews", silver_root or fresh_dir(spark, "silver"))


def silver_genres(spark: SparkSession, root: str, silver_root: str | None = None) -> DataFrame:
    """Silver genres for every landing date, written partitioned by date."""
    return build_silver(spark, root, "genres", silver_root or fresh_dir(spark, "silver"))


# What stands for each entity's name or text, rating and count in a listing of all entities.
LISTED = {
    "books": ("title", "average_rating", "ratings_count"),
    "authors": ("name", "average_rating", "ratings_count"),
    "reviews": ("review_text", "rating", "likes_count"),
    "genres": ("name", None, None),
}


def _listed(silver: DataFrame, entity: str) -> DataFrame:
    label, rating, amount = LISTED[entity]

    def column(name: str | None, kind: str, alias: str):
        return (F.col(name) if name in silver.columns else F.lit(None)).cast(kind).alias(alias)

    return silver.select(
        F.lit(entity).alias("entity"), "ingestion_date", F.col(KEY_OF[entity]).alias("record_id"), F.col(label).alias("label"),
        column("author_names", "array<string>", "author_names"), column(rating, "double", "rating"),
        column(amount, "bigint", "amount"), column("ingestion_timestamp", "timestamp", "ingestion_timestamp"))


def responses_to_silver(
    spark: SparkSession, root: str, bronze_root: str | None = None, silver_root: str | None = None
) -> DataFrame:
    """From saved API responses to silver: gate the fetch batches, land the accepted ones as JSON, clean what landed.

    Writes the envelopes and all four silver tables, and returns the silver rows of all
    entities under common names.  Running it again leaves the same rows.
    """
    use_utc(spark)
    bronze_root, silver_root = bronze_root or fresh_dir(spark, "bronze"), silver_root or fresh_dir(spark, "silver")
    land_batches(read_table(spark, root, "batch_responses"), bronze_root)
    return reduce(DataFrame.unionByName, (
        _listed(silver_from_bronze(spark, bronze_root, entity, silver_root), entity) for entity in RUN_ORDER))


def evolved_silver_books(spark: SparkSession, root: str, silver_root: str | None = None, dates=None) -> DataFrame:
    """Silver books of responses whose fields change over time, read back as one table.

    Every date's files have only the fields that its records carry, in silver's types
    whatever type the API gave them.  ``dates`` limits the run; other dates' files stay.
    """
    responses = read_table(use_utc(spark), root, "batch_responses")
    if dates is not None:
        responses = responses.where(batch_date().isin(list(dates)))
    target = silver_root or fresh_dir(spark, "evolving-books")
    evolving.write_books(response_records(responses), target)
    return evolving.read_books(spark, target)


def bronze_to_silver_run(
    spark: SparkSession, root: str, silver_root: str | None = None, dates=None
) -> DataFrame:
    """Build and write all four silver tables in order; raw and kept rows per entity and date.

    Entities run in the order books, authors, reviews, genres; an error stops the
    later ones and earlier writes stay.
    """
    use_utc(spark)
    target = silver_root or fresh_dir(spark, "silver")
    parts = []
    for entity in RUN_ORDER:
        written = build_silver(spark, root, entity, target, dates)
        raw = read_records(spark, root, entity)
        if dates is not None:
            raw = raw.where(F.col("ingestion_date").isin(list(dates)))
        raw_counts = raw.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("raw_rows"))
        kept = written.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("silver_rows"))
        parts.append(raw_counts.join(kept, "ingestion_date", "left").select(
            F.lit(entity).alias("entity"), "ingestion_date", "raw_rows",
            F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


BRONZE_TO_SILVER_RUN_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{e}' AS entity, ingestion_date, count(*) AS raw_rows,
  count(DISTINCT coalesce(id, chr(0) || 'null')) AS silver_rows
FROM {RECORD_TABLES[e]} GROUP BY ingestion_date"""
    for e in ENTITIES
)

# The silver tables' equivalent SQL is written next to the cleaning SQL in the
# catalog module; the imports above make it available beside these jobs too.
__all__ = [
    "BRONZE_TO_SILVER_RUN_SQL", "SILVER_AUTHORS_SQL", "SILVER_BOOKS_SQL", "SILVER_GENRES_SQL",
    "SILVER_REVIEWS_SQL", "bronze_to_silver_run", "build_silver", "evolved_silver_books", "register_views",
    "responses_to_silver", "silver_authors",
    "silver_books", "silver_from_bronze", "silver_genres", "silver_reviews",
]
