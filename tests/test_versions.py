"""Choosing versions: newest wins, null stamps lose, ties are deterministic, skew is harmless."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from folio.operators.versions import current_table, silver_table

REVIEW_SCHEMA = (
    "id string, book_id string, user_id string, rating string, body string, created_at string, "
    "updated_at string, likes_count string, source string, ingestion_timestamp string, "
    "ingestion_date date, source_file string, record_pos int, landed_at timestamp"
)

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
T = dt.datetime(2024, 1, 1, 1)


def review(id_, rating, ts, day=D1, file="f1", pos=0, landed=T, body="text"):
    return (id_, "b", "u", rating, body, "2020-01-01T00:00:00", None, "1", "api", ts, day, file,
            pos, landed)


def test_newest_version_wins_and_null_stamp_loses(spark):
    rows = [
        review("1", "2", "2024-01-01T00:00:00"),
        review("1", "5", "2024-01-01T05:00:00", pos=1),
        review("1", "3", None, pos=2, landed=T + dt.timedelta(days=3)),
        review("1", "4", "junk", pos=3),
    ]
    cur = current_table("reviews", spark.createDataFrame(rows, REVIEW_SCHEMA)).collect()
    assert [(r.review_id, r.rating) for r in cur] == [("1", 5)]


def test_ties_go_to_later_landing_then_file_then_position(spark):
    ts = "2024-01-01T00:00:00"
    rows = [
        review("1", "1", ts, file="a", pos=9, landed=T),
        review("1", "2", ts, file="a", pos=0, landed=T + dt.timedelta(hours=1)),
        review("2", "1", ts, file="a", pos=5),
        review("2", "3", ts, file="b", pos=0),
        review("3", "1", ts, file="a", pos=0),
        review("3", "4", ts, file="a", pos=1),
    ]
    cur = current_table("reviews", spark.createDataFrame(rows, REVIEW_SCHEMA))
    assert sorted((r.review_id, r.rating) for r in cur.collect()) == [("1", 2), ("2", 3), ("3", 4)]


def test_silver_keeps_a_null_id_group_per_date_and_current_drops_it(spark):
    rows = [
        review(None, "1", "2024-01-01T00:00:00"),
        review(None, "2", "2024-01-01T01:00:00", pos=1),
        review(None, "3", "2024-01-02T00:00:00", day=D2),
        review("7", "4", "2024-01-01T00:00:00"),
    ]
    raw = spark.createDataFrame(rows, REVIEW_SCHEMA)
    silver = silver_table("reviews", raw).collect()
    got = sorted((str(r.ingestion_date), r.review_id or "", r.rating) for r in silver)
    assert got == [("2024-01-01", "", 2), ("2024-01-01", "7", 4), ("2024-01-02", "", 3)]
    assert [r.review_id for r in current_table("reviews", raw).collect()] == ["7"]


def test_processing_stamp_is_the_dates_latest_landing(spark):
    rows = [review("1", "1", "2024-01-01T00:00:00", landed=T),
            review("2", "1", "2024-01-01T00:00:00", landed=T + dt.timedelta(days=2))]
    silver = silver_table("reviews", spark.createDataFrame(rows, REVIEW_SCHEMA)).collect()
    assert {r.processing_timestamp for r in silver} == {T + dt.timedelta(days=2)}


def test_result_does_not_depend_on_partitioning_and_survives_a_hot_key(spark):
    rows = [review("hot", str(i % 5 + 1), f"2024-01-01T00:{i // 60:02d}:{i % 60:02d}", pos=i)
            for i in range(600)]
    rows += [review(str(i), "3", "2024-01-01T00:00:00") for i in range(50)]
    raw = spark.createDataFrame(rows, REVIEW_SCHEMA)
    a = sorted(tuple(r) for r in current_table("reviews", raw).collect())
    b = sorted(tuple(r) for r in current_table("reviews", raw.repartition(13, F.rand(3))).collect())
    assert a == b
    hot = [r for r in a if r[0] == "hot"][0]
    assert hot[3] == (599 % 5 + 1)


def test_dedup_is_idempotent(spark):
    rows = [review("1", "2", "2024-01-01T00:00:00"), review("1", "5", "2024-01-01T05:00:00", pos=1)]
    raw = spark.createDataFrame(rows, REVIEW_SCHEMA)
    once = silver_table("reviews", raw)
    again_raw = raw.unionByName(raw)
    assert sorted(map(tuple, silver_table("reviews", again_raw).collect())) == sorted(
        map(tuple, once.collect()))


def test_lookup_by_a_field_respects_newer_versions_elsewhere(spark):
    from folio.operators.versions import current_where

    rows = [
        review("1", "4", "2024-01-01T00:00:00"),                 # book b, later moved
        ("1", "other", "u", "5", "x", None, None, "1", "api", "2024-01-02T00:00:00", D2, "f2", 0, T),
        review("2", "3", "2024-01-01T00:00:00"),                 # stays on book b
        review("3", "2", None),                                   # only version, no stamp
    ]
    raw = spark.createDataFrame(rows, REVIEW_SCHEMA)
    got = current_where("reviews", raw, F.col("book_id") == "b", ["book_id", "rating"]).collect()
    want = current_table("reviews", raw).where(F.col("book_id") == "b").select(
        "review_id", "book_id", "rating").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want)) == [("2", "b", 3), ("3", "b", 2)]
