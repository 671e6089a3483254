"""Streaming jobs end equal to the batch definitions, however files are batched or restarted."""

from __future__ import annotations

import re

from tests.conftest import normalise

import pytest
from pyspark.sql import functions as F

from folio.operators import quality
from folio.operators.versions import merged_versions, silver_table, silver_versions
from folio.sources.silver import read_silver, read_stored, write_silver
from folio.sources.tables import read_records
from folio.streaming import incremental_silver, ingestion_health


def _land_in_slices(raw, landing, slices):
    t = F.unix_micros("landed_at")
    lo, hi = raw.agg(F.min(t), F.max(t)).first()
    tagged = raw.withColumn("_s", F.floor((t - F.lit(lo)) * slices / F.lit(hi - lo + 1)))
    for i in range(slices):
        yield lambda i=i: (tagged.where(F.col("_s") == i).drop("_s").write.mode("append")
                           .partitionBy("ingestion_date").parquet(landing))


def _rows(df):
    return normalise(df.collect())


def test_incremental_silver_equals_batch(spark, sf001, tmp_path):
    raw = read_records(spark, sf001, "reviews").where("ingestion_date < '2024-01-20'")
    landing, silver_root, ckpt = (str(tmp_path / p) for p in ("landing", "silver", "ckpt"))
    for i, land in enumerate(_land_in_slices(raw, landing, 4)):
        land()
        if i % 2 == 1:
            incremental_silver.run_available(spark, "reviews", landing, silver_root, ckpt, 3)
    incremental_silver.run_available(spark, "reviews", landing, silver_root, ckpt, 3)
    assert _rows(read_silver(spark, silver_root, "reviews")) == _rows(silver_table("reviews", raw))


@pytest.mark.parametrize("entity", ["books", "genres"])
def test_merging_batches_in_any_order_equals_one_build(spark, sf001, tmp_path, entity):
    raw = read_records(spark, sf001, entity).where("ingestion_date < '2024-01-08'")
    root, staging = str(tmp_path / "silver"), str(tmp_path / "merged")
    parts = [raw.where(F.abs(F.hash("source_file")) % 3 == i) for i in (2, 0, 1)]
    for i, part in enumerate([*parts, parts[0]]):
        incremental_silver.merge_batch(entity, part, i, root, staging)
    assert _rows(read_silver(spark, root, entity)) == _rows(silver_table(entity, raw))


def test_a_batch_that_runs_again_survives_a_half_replaced_table(spark, sf001, tmp_path):
    raw = read_records(spark, sf001, "reviews").where("ingestion_date < '2024-01-04'")
    root, staging = str(tmp_path / "silver"), str(tmp_path / "merged")
    early, late = (raw.where(F.abs(F.hash("source_file")) % 2 == i) for i in (0, 1))
    incremental_silver.merge_batch("reviews", early, 0, root, staging)
    incremental_silver.merge_batch("reviews", late, 1, root, staging)
    # As if the run had stopped while it replaced a date: the table lost rows, the batch comes again.
    write_silver(spark, read_stored(spark, root, "reviews").limit(1), root, "reviews")
    incremental_silver.merge_batch("reviews", late, 1, root, staging)
    assert _rows(read_silver(spark, root, "reviews")) == _rows(silver_table("reviews", raw))


def test_ingestion_health_equals_batch(spark, sf001, tmp_path):
    landings = {e: str(tmp_path / "landing" / e) for e in ("books", "genres")}
    raws = {e: read_records(spark, sf001, e).where("ingestion_date < '2024-01-15'") for e in landings}
    log, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    feeds = {e: list(_land_in_slices(raws[e], landings[e], 2)) for e in landings}
    for i in range(2):
        for e in landings:
            feeds[e][i]()
        ingestion_health.start(spark, landings, log, ckpt, 2).awaitTermination()
    got = _rows(ingestion_health.current(spark, log))
    want = []
    for e, raw in raws.items():
        want += [tuple([e] + list(r)) for r in quality.ingestion_health(raw).collect()]
    assert got == normalise(want)


def test_a_batch_reads_only_its_own_dates(spark, sf001, tmp_path):
    raw = read_records(spark, sf001, "books").where("ingestion_date < '2024-01-03'")
    root, staging = str(tmp_path / "silver"), str(tmp_path / "merged")
    first, second = (raw.where(F.col("ingestion_date") == day) for day in ("2024-01-01", "2024-01-02"))
    incremental_silver.merge_batch("books", first, 0, root, staging)
    # A file made up for the test, which no reader of the first date can open.
    broken = next((tmp_path / "silver" / "books" / "ingestion_date=2024-01-01").iterdir()) / "broken.parquet"
    broken.write_bytes(b"not Parquet")
    incremental_silver.merge_batch("books", second, 1, root, staging)
    broken.unlink()
    assert _rows(read_silver(spark, root, "books")) == _rows(silver_table("books", raw))


def test_merging_shuffles_landed_and_stored_rows_once(spark, sf001, tmp_path):
    raw = read_records(spark, sf001, "reviews").where("ingestion_date < '2024-01-03'")
    write_silver(spark, silver_versions("reviews", raw), str(tmp_path), "reviews")
    merged = merged_versions("reviews", read_stored(spark, str(tmp_path), "reviews"), raw)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(ingestion_date#\d+, review_id#", plan)) == 1
