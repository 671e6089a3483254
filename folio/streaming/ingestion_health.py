"""Landing health per entity and date, maintained as record files of all entities land.

The four record streams are unioned and aggregated with Spark's streaming
aggregation (row count, latest fetch stamp, last landing, usable rows) -- all
mergeable, so state is one row per (entity, date).  Each micro-batch's updated
rows are appended with their batch id; the current health is the latest row of
every key, so a re-run batch only repeats identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.parsing import utc_timestamp
from folio.sources.tables import ENTITIES, RECORD_SCHEMAS

CHANGELOG_SCHEMA = ("entity string, ingestion_date date, rows bigint, latest_ingestion timestamp, "
                    "last_landed timestamp, usable bigint, batch_id bigint")


def _stream(spark: SparkSession, entity: str, landing: str, files_per_batch):
    reader = spark.readStream.schema(RECORD_SCHEMAS[entity])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    ts = utc_timestamp("ingestion_timestamp")
    return reader.parquet(landing).select(
        F.lit(entity).alias("entity"), "ingestion_date", ts.alias("ts"), "landed_at",
        (F.col("id").isNotNull() & ts.isNotNull()).cast("int").alias("usable"),
    )


def start(spark: SparkSession, landings: dict[str, str], changelog: str, checkpoint: str,
          files_per_batch: int | None = None, available_now: bool = True):
    """Start the health stream over ``landings`` (entity -> landing folder)."""
    streams = [_stream(spark, e, landings[e], files_per_batch) for e in ENTITIES if e in landings]
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s)
    agg = union.groupBy("entity", "ingestion_date").agg(
        F.count(F.lit(1)).alias("rows"), F.max("ts").alias("latest_ingestion"),
        F.max("landed_at").alias("last_landed"), F.sum("usable").cast("bigint").alias("usable"),
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(changelog)

    writer = (agg.writeStream.outputMode("update").foreachBatch(append)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current(spark: SparkSession, changelog: str) -> DataFrame:
    """Latest health row of every (entity, date) in the changelog."""
    log = spark.read.schema(CHANGELOG_SCHEMA).parquet(changelog)
    latest = log.groupBy("entity", "ingestion_date").agg(
        F.max_by(F.struct("rows", "latest_ingestion", "last_landed", "usable"), "batch_id").alias("h"))
    return latest.select(
        "entity", "ingestion_date", "h.rows", "h.latest_ingestion", "h.last_landed",
        (F.col("h.usable") / F.col("h.rows")).alias("quality_score"),
    )
