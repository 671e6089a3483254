"""Output folders for jobs that write tables.

Written tables go under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor can reach them and they survive the
loss of any one machine.  In local mode, where one machine is the whole cluster,
a temporary folder stands in when none is configured.  A cluster without a shared
folder is an error: its executors would write to disks nobody else can read.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, configuring a local one in local mode only."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    local = tempfile.mkdtemp(prefix="folio-")
    sc.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/folio/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    Later uses read the files instead of computing ``df`` again, and a lost
    executor takes nothing with it.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_dates(path: str) -> set[str]:
    """The values of ``ingestion_date`` that have a folder in ``path``, as the folders name them."""
    from pyarrow import fs

    filesystem, base = fs.FileSystem.from_uri(path)
    found = filesystem.get_file_info(fs.FileSelector(base, allow_not_found=True))
    return {info.base_name.partition("=")[2] for info in found if info.base_name.startswith("ingestion_date=")}


def holds_dates(path: str) -> bool:
    """Whether ``path`` has a folder of some ``ingestion_date``."""
    return bool(held_dates(path))


def is_complete(path: str) -> bool:
    """Whether a Spark write to ``path`` has finished."""
    from pyarrow import fs

    filesystem, base = fs.FileSystem.from_uri(path)
    return filesystem.get_file_info(f"{base.rstrip('/')}/_SUCCESS").type != fs.FileType.NotFound
