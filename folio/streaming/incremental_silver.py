"""Incremental silver refresh: merge what lands into the dates it belongs to.

Silver files keep what orders a record's versions, so a micro-batch is merged with the
silver rows of the dates it touches; their landed files aren't read again.  The result
equals a batch build over all of a date's files, whatever the batching, restarts, late
files or repeated batches.  No state store is needed, and a batch costs the same however
many other dates the table has.

Replacing a date isn't atomic, and its old rows go into the new ones.  Each batch's
merged rows are therefore written next to the checkpoint first.  A batch that runs again
after a stop takes them from there instead of from a table that may be half replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from folio.operators.versions import merged_versions
from folio.sources.scratch import is_complete
from folio.sources.silver import grouped, read_stored, replace_dates
from folio.sources.tables import RECORD_SCHEMAS

# Merged rows of this many batches stay beside the checkpoint.
KEPT_BATCHES = 2


def merge_batch(entity: str, batch: DataFrame, batch_id: int, silver_root: str, staging: str) -> None:
    """Merge landed records into the silver table at ``silver_root``, by way of a copy under ``staging``."""
    spark, path = batch.sparkSession, f"{staging}/{batch_id % KEPT_BATCHES}"
    dates = [date for (date,) in batch.select("ingestion_date").distinct().collect()]
    if not dates:
        return
    stored = read_stored(spark, silver_root, entity, dates)
    staged = spark.read.schema(StructType([*stored.schema, StructField("batch_id", LongType())]))
    if not (is_complete(path) and staged.parquet(path).select("batch_id").first() == (batch_id,)):
        merged = grouped(merged_versions(entity, stored, batch), entity)
        merged.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(path)
    # The copy's files keep the rows of a date together, so they need no second shuffle.
    replace_dates(spark, staged.parquet(path).drop("batch_id"), silver_root, entity, dates)


def start(
    spark: SparkSession, entity: str, landing: str, silver_root: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the refresh stream; returns the ``StreamingQuery``.

    ``available_now`` processes what has landed and stops (a scheduled run);
    otherwise the stream polls every ``processing_time``.
    """
    reader = spark.readStream.schema(RECORD_SCHEMAS[entity])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    stream = reader.parquet(landing)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(entity, batch, batch_id, silver_root, f"{checkpoint}/merged")

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_available(spark: SparkSession, entity: str, landing: str, silver_root: str,
                  checkpoint: str, files_per_batch: int | None = None) -> None:
    """Process every file landed so far, then stop."""
    start(spark, entity, landing, silver_root, checkpoint, files_per_batch).awaitTermination()
