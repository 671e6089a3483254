"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """All times in the lake are UTC; make dates and formatting agree with that."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark
