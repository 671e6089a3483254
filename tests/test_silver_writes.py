"""Silver table writes: dates replace only themselves, re-runs change nothing."""

from __future__ import annotations

from tests.conftest import normalise

import datetime as dt

from pyspark.sql import functions as F

from folio.operators.versions import silver_table
from folio.plans import silver
from folio.plans.catalog import current
from folio.sources.silver import read_silver, write_silver
from folio.sources.tables import read_records


def _rows(df):
    return normalise(df.collect())


def test_rewriting_a_date_replaces_only_that_date(spark, sf001, tmp_path):
    root = str(tmp_path / "silver")
    raw = read_records(spark, sf001, "books")
    write_silver(spark, silver_table("books", raw), root, "books")
    before = read_silver(spark, root, "books")
    other_dates_before = _rows(before.where("ingestion_date <> '2024-01-01'"))
    changed = raw.where("ingestion_date = '2024-01-01'").withColumn("language_code", F.lit("zzz"))
    write_silver(spark, silver_table("books", changed), root, "books")
    after = read_silver(spark, root, "books")
    day = after.where("ingestion_date = '2024-01-01'")
    assert {r.language_code for r in day.collect()} == {"zzz"}
    assert day.count() == silver_table("books", changed).count()
    assert _rows(after.where("ingestion_date <> '2024-01-01'")) == other_dates_before


def test_null_language_partition_survives_a_rewrite(spark, sf001, tmp_path):
    root = str(tmp_path / "silver")
    raw = read_records(spark, sf001, "books").where("ingestion_date <= '2024-01-03'")
    expected = _rows(silver_table("books", raw))
    write_silver(spark, silver_table("books", raw), root, "books")
    write_silver(spark, silver_table("books", raw), root, "books")
    assert _rows(read_silver(spark, root, "books")) == expected


def test_single_level_tables_keep_other_dates(spark, sf001, tmp_path):
    root = str(tmp_path / "silver")
    raw = read_records(spark, sf001, "reviews")
    write_silver(spark, silver_table("reviews", raw), root, "reviews")
    first = _rows(read_silver(spark, root, "reviews"))
    one_day = raw.where(F.col("ingestion_date") == F.lit(dt.date(2024, 1, 2)))
    write_silver(spark, silver_table("reviews", one_day), root, "reviews")
    assert _rows(read_silver(spark, root, "reviews")) == first


def test_full_run_counts_and_rerun_is_identical(spark, sf001, tmp_path):
    root = str(tmp_path / "silver")
    report = _rows(silver.bronze_to_silver_run(spark, sf001, root))
    tables = {e: _rows(read_silver(spark, root, e)) for e in ("books", "authors", "reviews", "genres")}
    assert all(r[3] <= r[2] for r in report)
    assert _rows(silver.bronze_to_silver_run(spark, sf001, root)) == report
    for e, rows in tables.items():
        assert _rows(read_silver(spark, root, e)) == rows
    silver.register_views(spark, root)
    for e in tables:
        assert _rows(spark.sql(f"select * from silver_{e}")) == _rows(current(spark, sf001, e))


def test_empty_and_missing_languages_survive_a_rewrite(spark, tmp_path):
    # Made-up books of one day: one has an empty language code, one has none.
    from folio.sources.silver import SCHEMAS

    rows = spark.createDataFrame([("1", ""), ("2", None), ("3", "eng")], "book_id string, language_code string")
    empty = spark.createDataFrame([], SCHEMAS["books"])
    books = empty.unionByName(rows.withColumn("ingestion_date", F.lit("2024-01-01").cast("date")), allowMissingColumns=True)
    for _ in range(2):
        write_silver(spark, books, str(tmp_path), "books")
        kept = read_silver(spark, str(tmp_path), "books").select("book_id", "language_code").collect()
        assert sorted(map(tuple, kept)) == [("1", ""), ("2", None), ("3", "eng")]
