"""Column functions on small hand-built rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from folio.functions import isbn
from folio.functions.parsing import (
    plain_decimal,
    plain_double,
    plain_integer,
    strict_date,
    utc_date,
    utc_timestamp,
    utc_timestamp_with_offset,
)
from folio.functions.text import collapse_breaks, join_names, trim_spaces
from folio.operators.clean import review_category


def one_col(spark, values, expr, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_name}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_plain_numbers(spark):
    vals = ["12", "12.0", "4.7", "-0.5", "+3", "abc", "NaN", "1e3", "", None, " 12", "n/a"]
    assert one_col(spark, vals, lambda c: plain_integer(c, "int")) == [
        12, 12, 4, 0, 3, None, None, None, None, None, None, None]
    assert one_col(spark, vals, plain_double) == [
        12.0, 12.0, 4.7, -0.5, 3.0, None, None, None, None, None, None, None]
    assert one_col(spark, ["99999999999999999999"], lambda c: plain_integer(c, "int")) == [None]
    assert float(one_col(spark, ["4.70"], plain_decimal)[0]) == 4.7


def test_timestamps_are_utc_whatever_the_session_zone(spark):
    vals = ["2024-01-01T00:50:01.838015", "2024-01-01T00:50:01Z", "2024-02-30T00:00:00",
            "yesterday", "10:30:00", "2026", "", None]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.createDataFrame([(v,) for v in vals], "x string").select(
            F.unix_micros(utc_timestamp("x"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    want = [
        int((dt.datetime(2024, 1, 1, 0, 50, 1, 838015, tzinfo=dt.timezone.utc) - epoch).total_seconds() * 1e6),
        int((dt.datetime(2024, 1, 1, 0, 50, 1, tzinfo=dt.timezone.utc) - epoch).total_seconds() * 1e6),
        None, None, None, None, None, None,
    ]
    assert [r[0] for r in got] == want


def test_offsets_only_where_allowed(spark):
    vals = ["2024-01-01T02:00:00+02:00", "2024-01-01T00:00:00Z"]
    with_offset = one_col(spark, vals, utc_timestamp_with_offset)
    assert with_offset == [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1)]
    assert one_col(spark, vals, utc_timestamp) == [None, dt.datetime(2024, 1, 1)]


def test_strict_dates(spark):
    vals = ["1775-12-16", "1775/12/16", "2023-02-30", "1902", None]
    assert one_col(spark, vals, strict_date) == [dt.date(1775, 12, 16), None, None, None, None]


def test_utc_date_of_late_evening(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30),)], "t timestamp")
    assert df.select(utc_date("t")).first()[0] == dt.date(2024, 1, 1)


def test_text_cleanup(spark):
    assert one_col(spark, [" \ta ", "  x  ", None], trim_spaces) == ["\ta", "x", None]
    assert one_col(spark, ["a\r\n\tb  c", "x\n", None], collapse_breaks) == ["a b  c", "x ", None]


def test_join_names(spark):
    df = spark.createDataFrame(
        [(["A", None, "B"],), ([],), (None,), ([None],)], "n array<string>")
    assert [r[0] for r in df.select(join_names("n")).collect()] == ["A, B", "", "Unknown", ""]


def test_review_category_boundaries(spark):
    got = one_col(spark, [0, 1, 99, 100, 499, 500, None], review_category, "int")
    assert got == ["rating_only", "short", "short", "medium", "medium", "long", "long"]


def test_isbn_checksums(spark):
    valid = ["0306406152", "080442957X", "080442957x", "978-0306406157", "0000000000000",
             " 0306406152 ", "0306 406152"]
    invalid = ["0306406153", "9780306406158", "", None, "03064061５2", "12345"]
    got = one_col(spark, valid + invalid, isbn.checksum_valid)
    assert got == [True] * len(valid) + [False] * len(invalid)
    kinds = one_col(spark, ["0306406152", "978-0306406157", "", None, "123"], isbn.kind)
    assert kinds == ["isbn10", "isbn13", "missing", "missing", "other"]


def test_changing_one_digit_invalidates(spark):
    base = "9780306406157"
    variants = [base[:i] + str((int(base[i]) + 1) % 10) + base[i + 1:] for i in range(13)]
    assert not any(one_col(spark, variants, isbn.checksum_valid))
