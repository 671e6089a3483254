"""The silver layer: cleaned, deduplicated Parquet tables partitioned by landing date.

Layout: ``<root>/<entity>/ingestion_date=<date>/...``; books are further
partitioned by ``language_code``.  Writing a set of dates replaces exactly those
dates and leaves every other date alone:

* authors, reviews and genres use Spark's dynamic partition overwrite in one job;
* books use the same overwrite per (date, language); afterwards the language
  folders of rewritten dates that the new rows no longer fill are emptied, so a
  language that vanished from a date disappears with it.

Files also keep what orders a record's versions (landing time, file and position), so
that records landing later can be merged into a date without reading its landing again.

Plain Parquet overwrite is not atomic: a reader listing a date while it is being
replaced can see it empty or partly written.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators.versions import silver_columns, stored_columns
from folio.sources.scratch import held_dates

PARTITIONS = {
    "books": ["ingestion_date", "language_code"],
    "authors": ["ingestion_date"],
    "reviews": ["ingestion_date"],
    "genres": ["ingestion_date"],
}

SCHEMAS = {
    "books": (
        "book_id string, title string, isbn string, isbn13 string, author_names array<string>, "
        "author_ids array<string>, average_rating double, ratings_count bigint, "
        "text_reviews_count bigint, publication_year int, publication_month int, "
        "publication_day int, publisher string, description string, image_url string, "
        "num_pages int, language_code string, ingestion_timestamp timestamp, "
        "ingestion_date date, processing_timestamp timestamp, is_valid_isbn boolean"
    ),
    "authors": (
        "author_id string, name string, about string, born_at date, hometown string, "
        "image_url string, works_count int, average_rating double, ratings_count bigint, "
        "ingestion_timestamp timestamp, ingestion_date date, processing_timestamp timestamp"
    ),
    "reviews": (
        "review_id string, book_id string, user_id string, rating int, review_text string, "
        "review_length int, created_at timestamp, updated_at timestamp, likes_count int, "
        "ingestion_timestamp timestamp, ingestion_date date, processing_timestamp timestamp, "
        "has_text boolean, review_category string"
    ),
    "genres": "genre_id string, name string, ingestion_date date, processing_timestamp timestamp",
}

VERSION_FIELDS = "landed_at timestamp, source_file string, record_pos int"

# A folder name cannot tell an empty language code from a missing one, so files hold the code as well.
EXACT_LANGUAGE = "exact_language_code"

# The write a file comes from.
WRITTEN_BY = "written_by"


def table_dir(root: str, entity: str) -> str:
    return f"{root.rstrip('/')}/{entity}"


def grouped(silver: DataFrame, entity: str) -> DataFrame:
    """``silver`` with the rows of each folder of the table in as few tasks as they fill."""
    return silver.hint("rebalance", *PARTITIONS[entity])


def write_silver(spark: SparkSession, silver: DataFrame, root: str, entity: str) -> None:
    """Write the silver rows of ``entity``, replacing only the dates they cover."""
    replace_dates(spark, grouped(silver, entity), root, entity)


def replace_dates(spark: SparkSession, silver: DataFrame, root: str, entity: str, dates: Collection[dt.date] | None = None) -> None:
    """Write :func:`grouped` silver rows over the dates they cover.

    Where the caller knows these ``dates``, no other date's folders are looked at.
    """
    target, parts, run = table_dir(root, entity), PARTITIONS[entity], uuid.uuid4().hex
    if "language_code" in parts:
        silver = silver.withColumn(EXACT_LANGUAGE, F.col("language_code"))
    (silver.withColumn(WRITTEN_BY, F.lit(run)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(target))
    if len(parts) > 1:
        _clear_stale_partitions(spark, target, entity, run, dates)


def _clear_stale_partitions(spark: SparkSession, target: str, entity: str, run: str, dates: Collection[dt.date] | None) -> None:
    """Empty the sub-partitions of rewritten dates that the write ``run`` didn't fill.

    Dynamic overwrite replaces each (date, language) it writes; a language that
    vanished from a rewritten date would otherwise keep its old rows.  The files say
    which write they come from, so only that column is read, and each stale folder is
    overwritten by Spark with an empty file of the table's schema.
    """
    table = _read(spark, target, entity, dates)
    folders = (table.select("ingestion_date", WRITTEN_BY, F.regexp_extract(F.col("_metadata.file_path"), r"^(.*)/[^/]+$", 1).alias("dir"))
               .distinct())
    rewritten = folders.where(F.col(WRITTEN_BY) == run).select("ingestion_date").distinct()
    stale = folders.where(F.col(WRITTEN_BY) != run).join(rewritten, "ingestion_date", "left_semi")
    empty = table.drop(*PARTITIONS[entity]).limit(0)
    for row in stale.select("dir").distinct().collect():
        # File paths come back as URIs; the folder on disk is the decoded path.
        empty.write.mode("overwrite").parquet(unquote(row["dir"]))


def _read(spark: SparkSession, target: str, entity: str, dates: Collection[dt.date] | None = None) -> DataFrame:
    schema = f"{SCHEMAS[entity]}, {WRITTEN_BY} string"
    if entity != "genres":
        schema += f", {VERSION_FIELDS}"
    if "language_code" in PARTITIONS[entity]:
        schema += f", {EXACT_LANGUAGE} string"
    paths = [target]
    if dates is not None:
        paths = [f"{target}/ingestion_date={date}" for date in sorted(held_dates(target) & {str(date) for date in dates})]
        if not paths:
            return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", target).parquet(*paths)


def read_stored(spark: SparkSession, root: str, entity: str, dates: Collection[dt.date] | None = None) -> DataFrame:
    """The silver table of ``entity`` with the columns that order versions.

    With ``dates``, only the folders of these landing dates are listed and read; dates
    without a folder have no rows.
    """
    df = _read(spark, table_dir(root, entity), entity, dates)
    if "language_code" in PARTITIONS[entity]:
        df = df.withColumn("language_code", F.col(EXACT_LANGUAGE))
    return df.select(*stored_columns(entity))


def read_silver(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """The silver table of ``entity`` with its declared schema and column order."""
    return read_stored(spark, root, entity).select(*silver_columns(entity))
