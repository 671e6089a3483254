"""Books whose fields come and go, written so that no earlier file needs changing.

Layout: ``<root>/ingestion_date=<date>/``.  A date's files have only the columns of fields
that its records carry.  Types are silver's, so a field that the API retypes reads the
same on every date.  Reading with the declared schema gives nulls for fields that a file
lacks; a new field is added to the schema, not to old files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.parsing import plain_integer
from folio.functions.text import trim_spaces
from folio.sources.responses import batch_date
from folio.sources.scratch import written

# How the text of each field becomes its silver column.
FIELDS = {
    "title": trim_spaces,
    "num_pages": lambda text: plain_integer(text, "int"),
    "series_name": trim_spaces,
    "image_url": F.col,
}

SCHEMA = "ingestion_date date, book_id string, title string, num_pages int, series_name string, image_url string"


def latest_books(records: DataFrame) -> DataFrame:
    """One row for each fetch date and book id, with ``fields``, the names that any of the date's records has.

    ``records`` are rows of :func:`folio.sources.responses.response_records`.
    """
    # Text columns take strings as they are and any other JSON value as its JSON text.
    text = F.from_json("record", ", ".join(f"{name} string" for name in ("id", *FIELDS)))
    books = records.where("entity = 'books'").select(
        batch_date().alias("ingestion_date"), text.alias("_text"),
        *[F.try_variant_get("value", f"$.{name}", "variant").isNotNull().alias(f"_has_{name}") for name in FIELDS],
        F.struct("fetched_at", "response_id", "record_pos").alias("_order"))
    carried = books.groupBy("ingestion_date").agg(F.array_compact(F.array(
        *[F.when(F.bool_or(f"_has_{name}"), F.lit(name)) for name in FIELDS])).alias("fields"))
    newest = (books.where("_text.id is not null").groupBy("ingestion_date", F.col("_text.id").alias("book_id"))
              .agg(F.max_by("_text", "_order").alias("_text")))
    return newest.select("ingestion_date", "book_id", "_text.*").drop("id").select(
        "ingestion_date", "book_id", *[parse(name).alias(name) for name, parse in FIELDS.items()]).join(carried, "ingestion_date")


def write_books(records: DataFrame, root: str) -> None:
    """Write the books of ``records``, replacing only the dates they cover."""
    books = written(latest_books(records), "evolving-books")
    # One write for each set of fields, of which an API has as many as it had versions.
    for (fields,) in books.select("fields").distinct().collect():
        (books.where(F.col("fields") == F.array(*map(F.lit, fields)).cast("array<string>"))
         .select("ingestion_date", "book_id", *fields).hint("rebalance", "ingestion_date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ingestion_date").parquet(root))


def read_books(spark: SparkSession, root: str) -> DataFrame:
    """All dates as one table."""
    return spark.read.schema(SCHEMA).parquet(root).select(*[part.split()[0] for part in SCHEMA.split(", ")])
