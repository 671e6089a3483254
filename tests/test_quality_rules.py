"""Quality rules at their boundaries, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from folio.operators import quality as ops


def test_publication_dates(spark):
    rows = [
        ("leap", 2024, 2, 29), ("not_leap", 2023, 2, 29), ("century", 1900, None, 29),
        ("month13", 2000, 13, None), ("april31", 2001, 4, 31), ("future", 2024, 4, 2),
        ("same_day", 2024, 4, 1), ("year_only_future", 2025, None, None), ("day0", 2000, 1, 0),
        ("no_year", None, 13, 40),
    ]
    df = spark.createDataFrame(rows, "book_id string, publication_year int, "
                                     "publication_month int, publication_day int")
    got = {r.book_id: r.issue for r in ops.publication_date_rules(df, dt.date(2024, 4, 1)).collect()}
    assert got == {"not_leap": "impossible_date", "century": "impossible_date",
                   "month13": "impossible_date", "april31": "impossible_date",
                   "future": "future_date", "year_only_future": "future_date",
                   "day0": "impossible_date"}


def _records(spark, stamps):
    rows = [(str(i), s, f"f{i // 2}", i % 2) for i, s in enumerate(stamps)]
    return spark.createDataFrame(rows, "id string, ingestion_timestamp string, "
                                       "source_file string, record_pos int")


def test_freshness_boundaries(spark):
    now = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    fresh = _records(spark, ["2024-03-31T00:00:00", "2024-04-02T00:00:00Z", "2024-03-31T02:00:00+02:00"])
    r = ops.freshness(fresh, now).first()
    assert (r.fresh, r.reason, r.offenders) == (True, None, 0)
    stale = _records(spark, ["2024-03-31T00:00:00", "2024-03-30T23:59:59", None, "junk"])
    r = ops.freshness(stale, now).first()
    assert (r.fresh, r.reason, r.first_file, r.first_pos, r.offenders) == (False, "stale", "f0", 1, 3)
    empty = _records(spark, [])
    assert ops.freshness(empty, now).first().fresh is False


def test_row_count_anomaly_boundary(spark):
    d = [dt.date(2024, 1, i) for i in (1, 2, 4, 5, 6, 7)]
    counts = [100, 10, 11, 2, 20, 2]
    rows = [("books", day, n) for day, n in zip(d, counts)]
    df = spark.createDataFrame(rows, "entity string, ingestion_date date, rows bigint")
    got = {r.ingestion_date: (r.prev_rows, r.flagged) for r in ops.row_count_anomaly(df).collect()}
    # 100 -> 10 and 20 -> 2 are exactly tenfold drops (flagged); 11 -> 2 is not
    # (2 * 10 > 11).
    assert got == {d[0]: (None, False), d[1]: (100, True), d[2]: (10, False),
                   d[3]: (11, False), d[4]: (2, False), d[5]: (20, True)}


def test_null_rates_of_an_empty_table(spark):
    df = spark.createDataFrame([], "a string, b array<string>")
    got = {r.column_name: (r.null_share, r.flagged) for r in ops.null_rates(df).collect()}
    assert got == {"a": (0.0, False), "b": (0.0, False)}


def test_null_rates_count_empty_values_as_present(spark):
    df = spark.createDataFrame([("", []), (None, None), ("x", ["y"]), ("z", None)], "a string, b array<string>")
    got = {r.column_name: r.null_share for r in ops.null_rates(df, 0.3).collect()}
    assert got == {"a": 0.25, "b": 0.5}


def test_rating_drift_orders_dated_versions_and_counts_copies_once(spark):
    def day(n):
        return dt.datetime(2024, 1, n)

    # Made-up versions: a move of exactly 0.5, an undated outlier, and a copied record.
    rows = [
        ("half", 1.51, day(1), "a", 0), ("half", 2.01, day(2), "b", 0), ("half", 2.01, day(2), "b", 0),
        ("undated", 1.0, None, "a", 1), ("undated", 4.0, day(1), "b", 1), ("undated", 4.1, day(2), "c", 1),
    ]
    versions = spark.createDataFrame(
        [(b, r, t, day(3), f, p) for b, r, t, f, p in rows],
        "book_id string, average_rating double, ingestion_timestamp timestamp, landed_at timestamp, "
        "source_file string, record_pos int")
    got = [(r.book_id, r.versions, r.change) for r in ops.rating_drift(versions).collect()]
    assert got == [("half", 2, 0.5)]
