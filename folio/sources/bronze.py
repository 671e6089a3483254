"""The bronze layer: one JSON envelope per entity and ten-minute ingestion run.

Layout: ``<root>/ingestion_date=<yyyy-MM-dd>/<entity>/<yyyyMMdd_HHmmss>.json``,
each file ``{"data": [records], "metadata": {"ingestion_timestamp", "record_count",
"data_type"}}``.  An envelope holds one run's records of one entity, so its
size is bounded by what one run fetches, not by the size of the lake.

Spark's file writers choose their own file names, so a task gets the records of its
envelopes in order and writes them one by one to the exact path, through the Arrow
filesystem layer (local paths, HDFS or object stores); it never holds a whole run.  The
metadata come last because they count the records.  A file is written under a temporary
name and renamed into place, so a re-run replaces its envelope whole and never touches
other runs.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from datetime import date
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from folio.functions.parsing import utc_timestamp
from folio.sources.scratch import holds_dates
from folio.sources.tables import RECORD_SCHEMAS

RUN_SECONDS = 600

ENVELOPE_SCHEMA = (
    "metadata struct<ingestion_timestamp: string, record_count: bigint, data_type: string>, "
    "data array<string>"
)

PATH_PATTERN = r"(ingestion_date=[^/]+/[^/]+/[^/]+\.json)$"
AUTHOR = "id string, name string"
LANDING_COLUMNS = ("ingestion_date", "source_file", "record_pos", "landed_at")


def run_start(ts) -> F.Column:
    """A fetch time rounded down to its ten-minute run."""
    secs = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_seconds(F.floor(secs / RUN_SECONDS) * RUN_SECONDS)


def envelope_records(records: DataFrame) -> DataFrame:
    """``path, entity, run, record`` and fetch order of every record to land, one JSON text on one line each.

    ``records`` carries ``entity``, ``fetched_at``, ``response_id``, ``record_pos`` and
    ``record`` (JSON text).
    """
    run = run_start("fetched_at")
    path = F.concat(
        F.lit("ingestion_date="), F.date_format(run, "yyyy-MM-dd"), F.lit("/"), F.col("entity"),
        F.lit("/"), F.date_format(run, "yyyyMMdd_HHmmss"), F.lit(".json"),
    )
    return records.select(
        path.alias("path"), "entity", F.date_format(run, "yyyy-MM-dd'T'HH:mm:ss").alias("run"),
        # Line breaks within strings are escaped in JSON, so those left only lay out the text.
        F.regexp_replace("record", r"[\r\n]+", " ").alias("record"), "fetched_at", "response_id", "record_pos")


def _writer(root: str):
    def write(batches):
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(root)
        rows = (row for batch in batches for row in zip(batch["path"], batch["entity"], batch["run"], batch["record"]))
        for (path, entity, run), landed in groupby(rows, key=itemgetter(0, 1, 2)):
            target = f"{base.rstrip('/')}/{path}"
            parent = target.rsplit("/", 1)[0]
            filesystem.create_dir(parent, recursive=True)
            staging, count = f"{parent}/.{uuid.uuid4().hex}.tmp", 0
            with filesystem.open_output_stream(staging) as out:
                out.write(b'{"data": [')
                for *_, record in landed:
                    if record is not None:
                        out.write((b",\n" if count else b"\n") + record.encode("utf-8"))
                        count += 1
                metadata = {"ingestion_timestamp": run, "record_count": count, "data_type": entity}
                out.write(b'\n], "metadata": ' + json.dumps(metadata).encode("utf-8") + b"}\n")
            filesystem.move(staging, target)
            yield pd.DataFrame({"entity": [entity], "path": [path], "record_count": [count]})
    return write


def write_envelopes(records: DataFrame, root: str) -> None:
    """Write one envelope to ``root`` for every path of ``records``, rows of :func:`envelope_records`.

    Replaces envelopes of the same runs only.  A null record adds nothing, so a path with
    no other becomes an empty envelope.
    """
    if "://" not in root and not root.startswith("/"):
        raise ValueError("bronze root must be an absolute path or a URI")
    in_order = records.repartition("path").sortWithinPartitions("path", "fetched_at", "response_id", "record_pos")
    written = in_order.select("path", "entity", "run", "record").mapInPandas(
        _writer(root), "entity string, path string, record_count bigint")
    written.write.format("noop").mode("overwrite").save()


def replace_days(spark: SparkSession, records: DataFrame, root: str) -> None:
    """Write the envelopes of ``records``; those that earlier runs left on the same dates become empty."""
    placed = envelope_records(records)
    if holds_dates(root):
        day = F.regexp_extract("path", r"^ingestion_date=([^/]+)", 1)
        earlier = read_envelopes(spark, root).where("record_count > 0").select("path", "entity")
        days = placed.select(day.alias("_day")).distinct()
        stale = earlier.join(placed.select("path").distinct(), "path", "left_anti").join(days, day == F.col("_day"), "left_semi")
        run = F.date_format(F.to_timestamp(F.regexp_extract("path", r"(\d{8}_\d{6})\.json$", 1), "yyyyMMdd_HHmmss"), "yyyy-MM-dd'T'HH:mm:ss")
        placed = placed.unionByName(stale.select("path", "entity", run.alias("run")), allowMissingColumns=True)
    write_envelopes(placed, root)


def read_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Every envelope under ``root``: ``entity, path, record_count, data`` (record JSON texts)."""
    base = root.rstrip("/")
    df = (
        spark.read.schema(ENVELOPE_SCHEMA).option("multiLine", "true")
        .json(f"{base}/ingestion_date=*/*/*.json")
        .withColumn("_file", F.col("_metadata.file_path"))
    )
    rel = F.regexp_extract("_file", PATH_PATTERN, 1)
    return df.select(
        F.col("metadata.data_type").alias("entity"), rel.alias("path"),
        F.col("metadata.record_count").alias("record_count"), "data",
    )


def read_landed(spark: SparkSession, root: str, entity: str, dates: Sequence[date] | None = None) -> DataFrame:
    """The records in the envelopes of ``entity``, as rows of its record table.

    ``dates`` limits the read to the folders of some landing dates.  ``landed_at`` is
    the start of the run that landed a record, so writing a run again changes nothing.
    """
    if not holds_dates(root):
        return spark.createDataFrame([], RECORD_SCHEMAS[entity])
    base = root.rstrip("/")
    landed = (spark.read.schema(f"{ENVELOPE_SCHEMA}, ingestion_date date").option("multiLine", "true")
              .option("basePath", base).json(f"{base}/ingestion_date=*/{entity}/*.json"))
    if dates is not None:
        landed = landed.where(F.col("ingestion_date").isin(list(dates)))
    columns = StructType.fromDDL(RECORD_SCHEMAS[entity])
    fields = StructType([f if f.name != "authors" else StructField("authors", ArrayType(StringType()))
                         for f in columns if f.name not in LANDING_COLUMNS])
    rows = landed.select(
        "ingestion_date", F.regexp_extract(F.col("_metadata.file_path"), PATH_PATTERN, 1).alias("source_file"),
        utc_timestamp("metadata.ingestion_timestamp").alias("landed_at"), F.posexplode("data").alias("record_pos", "record"))
    # Text columns take strings as they are and any other JSON value as its JSON text.
    read = rows.select(F.from_json("record", fields).alias("r"), *LANDING_COLUMNS).select("r.*", *LANDING_COLUMNS)
    if "authors" in fields.names:
        read = read.withColumn("authors", F.transform("authors", _author))
    return read.select(*columns.names)


def _author(author: Column) -> Column:
    """An author from the text of a list element: an object with id and name, or a bare name."""
    is_object = F.schema_of_variant(F.try_parse_json(author)).startswith("OBJECT")
    return F.when(is_object, F.from_json(author, AUTHOR)).otherwise(
        F.when(author.isNotNull(), F.struct(F.lit(None).cast("string").alias("id"), author.alias("name"))))
