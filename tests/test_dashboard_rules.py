"""Dashboard rules on small made-up books: search semantics, sorts, filters, histogram bins."""

from __future__ import annotations

import pytest

from folio.operators import dashboard as ops

BOOKS = "book_id string, title string, average_rating double, ratings_count bigint, " \
        "text_reviews_count bigint, publication_year int, author_names array<string>"


@pytest.fixture
def books(spark):
    # Made-up titles, including accented and upper-case ones and a null title.
    rows = [
        ("1", "Émile Renard", 4.5, 2000, 10, 1990, ["A"]),
        ("2", "émigré", 3.5, 50, 40, 2001, None),
        ("3", "THE RENT", 3.9, 1500, 5, None, ["B", None, "C"]),
        ("4", None, 4.9, 9000, 1, 2020, []),
        ("5", "ren", 2.0, 10, 0, 1960, ["D"]),
    ]
    return spark.createDataFrame(rows, BOOKS)


def ids(df):
    return sorted(r.book_id for r in df.collect())


def test_search_is_unicode_case_insensitive(books):
    assert ids(ops.search_titles(books, "é")) == ["1", "2"]
    assert ids(ops.search_titles(books, "REN")) == ["1", "3", "5"]


def test_empty_term_keeps_null_titles(books):
    assert ids(ops.search_titles(books, "")) == ["1", "2", "3", "4", "5"]


def test_invalid_pattern_is_an_error(books):
    with pytest.raises(Exception):
        ops.search_titles(books, "([").collect()


def test_explore_sorts_and_counts(books):
    by_reviews = ops.explore_books(books, term="", sort_by="text_reviews_count", k=2).collect()
    assert [r.book_id for r in by_reviews] == ["2", "1"]
    assert {r.match_count for r in by_reviews} == {3}
    assert [r.authors for r in by_reviews] == ["Unknown", "A"]
    with pytest.raises(ValueError):
        ops.explore_books(books, sort_by="title")


def test_filters_drop_null_years_and_low_ratings(books):
    assert ids(ops.filter_books(books)) == ["1", "2", "4"]


def test_histogram_bins_use_exact_decimals(spark):
    df = spark.createDataFrame([(r,) for r in (1.0, 1.0799999999999, 1.08, 5.0, 4.99)], "average_rating double")
    got = {r.bin: r.books for r in ops.rating_histogram(df).collect()}
    assert got == {1: 2, 2: 1, 50: 2}


def test_top_rated_ties_keep_count_then_id_order(spark):
    rows = [("b", 4.0, 1000), ("a", 4.0, 1000), ("c", 4.0, 5000), ("d", 3.0, 999999)]
    df = spark.createDataFrame(rows, "book_id string, average_rating double, ratings_count bigint")
    top = ops.top_rated(df, 1000, 3).orderBy("rank").collect()
    assert [r.book_id for r in top] == ["c", "a", "b"]
    assert [r.rank for r in top] == [1, 2, 3]


def test_daily_reviews_skips_empty_dates(spark):
    import datetime as dt

    days = [dt.datetime(2024, 1, d, 12) for d in (1, 1, 5, 9)] + [None]
    df = spark.createDataFrame([(t,) for t in days], "created_at timestamp")
    got = [(str(r.review_date), r.reviews) for r in ops.daily_reviews(df, 2).orderBy("review_date").collect()]
    assert got == [("2024-01-05", 1), ("2024-01-09", 1)]
