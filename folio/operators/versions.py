"""Choosing one version of each record: silver (per landing date) and current.

A book can be fetched hundreds of times and one key may hold a large share of
all rows, so the newest version is picked with an aggregate (``max_by`` over the
version order) rather than a window: Spark combines versions map-side before
the shuffle, and a hot key never funnels all of its rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.parsing import utc_timestamp
from folio.operators.clean import CLEANERS, COLUMNS_OF, KEY_OF, VERSION_ORDER


def latest_version(cleaned: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per ``keys`` group: the version that is newest by :data:`VERSION_ORDER`.

    Null timestamps lose to any parsed one; ties go to later ``landed_at``, then
    the larger ``source_file``, then the larger ``record_pos``.  Rows equal in
    file and position are copies of one landed record, so the choice is
    deterministic.  A null key is a group of its own.
    """
    payload = F.struct(*[F.col(c) for c in columns if c not in keys])
    order = F.struct(*[F.col(c) for c in VERSION_ORDER])
    picked = cleaned.groupBy(*keys).agg(F.max_by(payload, order).alias("_version"))
    return picked.select(*keys, "_version.*").select(*columns)


def processing_times(raw: DataFrame) -> DataFrame:
    """Per landing date, the latest ``landed_at``: the stamp a silver run gives that date.

    Deriving the stamp from the input instead of the wall clock makes a re-run
    of a date produce identical tables, and makes an incremental refresh equal
    to a batch run over the same files.  One row per date, so the join that
    applies it is broadcast by adaptive execution.
    """
    return raw.groupBy("ingestion_date").agg(F.max("landed_at").alias("processing_timestamp"))


def silver_columns(entity: str) -> list[str]:
    """Silver column order: the entity's columns with ``processing_timestamp`` after the date."""
    cols = list(COLUMNS_OF[entity])
    at = cols.index("ingestion_date") + 1
    return cols[:at] + ["processing_timestamp"] + cols[at:]


def stored_columns(entity: str) -> list[str]:
    """Silver columns and those that order a record's versions, which silver files keep for later merges."""
    return silver_columns(entity) + [c for c in VERSION_ORDER if c not in COLUMNS_OF[entity] and entity != "genres"]


def _newest(entity: str, versions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One of ``versions`` for each landing date and id; a genre takes its smallest non-null name."""
    key = ["ingestion_date", KEY_OF[entity]]
    if entity == "genres":
        return versions.groupBy(*key).agg(F.min("name").alias("name"))
    return latest_version(versions, key, columns)


def silver_versions(entity: str, raw: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """The silver rows of ``raw`` with :func:`stored_columns`: one for each landing date and id.

    Books, authors and reviews keep the newest cleaned version per group.  For
    genres the name is the smallest non-null space-trimmed name in code-point
    order.  ``processed_at`` overrides the per-date processing stamp.
    """
    columns = [c for c in stored_columns(entity) if c != "processing_timestamp"]
    silver = _newest(entity, CLEANERS[entity](raw), columns)
    if processed_at is not None:
        stamped = silver.withColumn("processing_timestamp", processed_at.cast("timestamp"))
    else:
        stamped = silver.join(processing_times(raw), "ingestion_date")
    return stamped.select(*stored_columns(entity))


def merged_versions(entity: str, stored: DataFrame, raw: DataFrame) -> DataFrame:
    """Silver rows that result when the records behind the silver rows ``stored`` and those of ``raw`` land together.

    Both inputs go through one choice of versions, so each row is shuffled once.  Every
    date takes its latest landing as processing stamp.
    """
    landed = CLEANERS[entity](raw).withColumn("processing_timestamp", F.col("landed_at"))
    both = stored.select(*stored_columns(entity)).unionByName(landed.select(*stored_columns(entity)))
    stamps = both.groupBy("ingestion_date").agg(F.max("processing_timestamp").alias("processing_timestamp"))
    columns = [c for c in stored_columns(entity) if c != "processing_timestamp"]
    newest = _newest(entity, both.drop("processing_timestamp"), columns)
    return newest.join(stamps, "ingestion_date").select(*stored_columns(entity))


def silver_table(entity: str, raw: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """The silver table of one entity: one row per (``ingestion_date``, id) of ``raw``."""
    return silver_versions(entity, raw, processed_at).select(*silver_columns(entity))


def current_from_silver(entity: str, stored: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest version of every non-null id over all dates of a silver table read with :func:`stored_columns`."""
    key = KEY_OF[entity]
    stored = stored.where(F.col(key).isNotNull())
    if entity == "genres":
        return stored.groupBy(key).agg(F.min("name").alias("name"))
    wanted = list(COLUMNS_OF[entity]) if columns is None else [key] + [c for c in columns if c != key]
    return latest_version(stored, [key], wanted)


def current_table(
    entity: str, raw: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Latest cleaned version of every non-null id across all landing dates.

    ``columns`` limits the result (and so what travels through the shuffle) to
    the columns a caller needs; the key is always included.
    """
    key = KEY_OF[entity]
    cleaned = CLEANERS[entity](raw).where(F.col(key).isNotNull())
    if entity == "genres":
        return cleaned.groupBy(key).agg(F.min("name").alias("name"))
    wanted = list(COLUMNS_OF[entity]) if columns is None else [key] + [c for c in columns if c != key]
    return latest_version(cleaned, [key], wanted)


def current_where(
    entity: str, raw: DataFrame, predicate: Column, columns: Sequence[str] | None = None
) -> DataFrame:
    """Current rows whose current version satisfies ``predicate`` (over raw columns).

    A record is current and matching exactly when its newest version matches,
    so the newest matching version is chosen from a filtered scan (the filter
    reaches the Parquet reader), and is kept only if no newer version of the same
    id exists.  That check reads just the id and version-order columns of the
    table, and only for the matching ids.
    """
    key = KEY_OF[entity]
    wanted = list(COLUMNS_OF[entity]) if columns is None else [key] + [c for c in columns if c != key]
    order = F.struct(*[F.col(c) for c in VERSION_ORDER])
    hits = CLEANERS[entity](raw.where(predicate)).where(F.col(key).isNotNull())
    best = hits.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in wanted if c != key]), order).alias("_version"),
        F.max(order).alias("_order"),
    )
    ids = best.select(key)
    versions = raw.select(
        F.col("id").alias(key),
        F.struct(utc_timestamp("ingestion_timestamp").alias("ingestion_timestamp"),
                 "landed_at", "source_file", "record_pos").alias("_o"),
    ).join(ids, key, "left_semi")
    newest = versions.groupBy(key).agg(F.max("_o").alias("_newest"))
    kept = best.join(newest, key).where(F.col("_order") == F.col("_newest"))
    return kept.select(key, "_version.*").select(*wanted)
