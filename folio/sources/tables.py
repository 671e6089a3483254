"""Access to a folder of Parquet tables named ``<table>.parquet``.

The record tables hold one row per landed API record, with record scalars kept as
received text.  Readers return lazy DataFrames; Spark prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Record table of each entity.
RECORD_TABLES = {
    "books": "book_records",
    "authors": "author_records",
    "reviews": "review_records",
    "genres": "genre_records",
}

ENTITIES = ("books", "authors", "reviews", "genres")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy DataFrame over ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_records(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Landed records of one entity (``books``, ``authors``, ``reviews`` or ``genres``).

    A field that no record has is a null column.
    """
    return spark.read.schema(RECORD_SCHEMAS[entity]).parquet(table_path(root, RECORD_TABLES[entity]))


_LANDING = ("source string, ingestion_timestamp string, ingestion_date date, source_file string, "
            "record_pos int, landed_at timestamp")

# Declared schemas of the record tables; a file may lack any of the columns.
RECORD_SCHEMAS = {
    "books": (
        "id string, title string, isbn string, isbn13 string, "
        "authors array<struct<id: string, name: string>>, average_rating string, "
        "ratings_count string, text_reviews_count string, publication_year string, "
        "publication_month string, publication_day string, publisher string, description string, "
        "image_url string, num_pages string, language_code string, " + _LANDING
    ),
    "authors": (
        "id string, name string, about string, born_at string, hometown string, image_url string, "
        "works_count string, average_rating string, ratings_count string, " + _LANDING
    ),
    "reviews": (
        "id string, book_id string, user_id string, rating string, body string, created_at string, "
        "updated_at string, likes_count string, " + _LANDING
    ),
    "genres": ("id string, name string, ingestion_timestamp string, ingestion_date date, "
               "source_file string, record_pos int, landed_at timestamp"),
}

RESPONSE_SCHEMA = ("response_id bigint, endpoint string, query string, page int, status int, "
                   "fetched_at timestamp, body string")
