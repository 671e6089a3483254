"""Dashboard and genre statistics against plain Python over made-up books and reviews."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from folio.operators import dashboard, gold

BOOKS = "book_id string, publisher string, publication_year int, average_rating double, ratings_count bigint, title string, " \
        "text_reviews_count bigint, language_code string, author_names array<string>, num_pages int"
REVIEWS = "review_id string, book_id string, user_id string, rating int, likes_count int, created_at timestamp, review_length int, has_text boolean"


@pytest.fixture(scope="module")
def rows():
    r = random.Random(12)
    books = [(str(i), r.choice(["P", "Q", "", None]), r.choice([1949, 1950, 2001, None]), r.choice([1.0, 2.5, 3.0, 4.75, None]),
              r.choice([0, 7, 1000, 1500, None]), f"T{i}", r.choice([1, None]), r.choice(["en", None]), r.choice([["A", None, "B"], [], None]), 9)
             for i in range(60)]
    reviews = []
    for i in range(700):
        length = r.choice([0, 5, 900, None])
        at = r.choice([None, dt.datetime(2024, r.randint(1, 3), r.randint(1, 28), 23, 59, 59)])
        reviews.append((str(i), r.choice(["1", "1", "1", *[str(r.randrange(70)) for _ in range(5)], None]), r.choice(["u", "v", None]),
                        r.choice([1, 2, 3, 4, 5, None]), r.choice([0, 3, None]), at, length, None if length is None else length > 0))
    return books, reviews


@pytest.fixture(scope="module")
def tables(spark, rows):
    return spark.createDataFrame(rows[0], BOOKS), spark.createDataFrame(rows[1], REVIEWS).repartition(5)


def mean(values):
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def total(values):
    return sum(v for v in values if v is not None)


def grouped(rows, key):
    groups = defaultdict(list)
    for row in rows:
        if None not in (found := key(row)):
            groups[found].append(row)
    return groups


def check(df, keys, expected):
    got = {tuple(r)[:keys]: tuple(r)[keys:] for r in df.collect()}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values), key


def month(at):
    return at and at.date().replace(day=1)


def test_monthly_trends_and_readers(tables, rows):
    check(dashboard.review_trends(tables[1]), 1, {key: (
        len(rs), sum((x[3] or 0) >= 4 for x in rs), sum(x[3] == 3 for x in rs), sum(x[3] in (1, 2) for x in rs), sum(x[3] is None for x in rs),
        mean([x[3] for x in rs]), mean([x[6] for x in rs])) for key, rs in grouped(rows[1], lambda x: (month(x[5]),)).items()})
    got = {r.user_id: r for r in dashboard.user_engagement(tables[1]).collect()}
    wanted = grouped(rows[1], lambda x: (x[2],))
    assert len(got) == len(wanted)
    for (user,), rs in wanted.items():
        times = [x[5] for x in rs if x[5]]
        assert (got[user].reviews, got[user].total_likes, got[user].first_review, got[user].last_review) == (
            len(rs), total([x[4] for x in rs]), min(times), max(times))
        assert got[user].avg_rating == pytest.approx(mean([x[3] for x in rs]))


def test_publishers_keep_unknown_years_apart(tables, rows):
    got = {(r.publisher, r.publication_year): (r.titles, r.rated_titles, r.avg_rating, r.total_ratings) for r in dashboard.publisher_stats(tables[0]).collect()}
    groups = defaultdict(list)
    for b in rows[0]:
        if b[1] is not None:
            groups[b[1], b[2]].append(b)
    assert got == {key: (len(bs), sum(b[3] is not None for b in bs), pytest.approx(mean([b[3] for b in bs])), total([b[4] for b in bs]))
                   for key, bs in groups.items()}


def test_every_book_has_review_statistics(tables, rows):
    by_book = grouped(rows[1], lambda x: (x[1],))
    expected = {}
    for b in rows[0]:
        rs = by_book.get((b[0],), [])
        stars = mean([x[3] for x in rs])
        expected[b[0],] = (len(rs), sum(x[3] is not None for x in rs), stars, sum(bool(x[7]) for x in rs) / len(rs) if rs else None,
                           None if None in (b[3], stars) else b[3] - stars)
    check(dashboard.book_review_stats(*tables), 1, expected)


def test_genre_trends_count_a_review_once_per_genre(spark, tables, rows):
    tags = [("1", "10", 3), ("1", "10", 3), ("1", "11", 1), ("2", "10", 1), ("999", "10", 1)]
    genres = defaultdict(set)
    for book, genre, _ in tags:
        genres[book].add(genre)
    found = defaultdict(list)
    for x in rows[1]:
        if x[3] is not None and x[5] is not None:
            for genre in genres.get(x[1], ()):
                found[genre, month(x[5])].append(x[3])
    check(gold.genre_trends(tables[1], spark.createDataFrame(tags, "book_id string, genre_id string, votes long")), 2, {
        key: (len(stars), mean(stars), *[stars.count(s) for s in range(1, 6)]) for key, stars in found.items()})


def test_headline_ranks_filtered_books_of_the_extract(tables, rows):
    able = [b for b in rows[0] if (b[3] or 0) >= 3 and (b[2] or 0) >= 1950 and (b[4] or 0) >= 1000]
    best = sorted(able, key=lambda b: (-b[3], -b[4], b[0]))[:10]
    got = dashboard.dashboard_top_rated(tables[0]).orderBy("rank").collect()
    assert [(r["rank"], r.book_id, r.authors) for r in got] == [
        (i, b[0], "Unknown" if b[8] is None else ", ".join(a for a in b[8] if a)) for i, b in enumerate(best, 1)]


def test_feed_pages_follow_each_other(tables, rows):
    order = [dashboard.F.col("created_at").desc_nulls_last(), dashboard.F.col("review_id").asc()]
    newest = sorted(rows[1], key=lambda x: (x[5] is None, -(x[5] or dt.datetime(1970, 1, 1)).timestamp(), x[0]))
    for page in (1, 2, 7, 8):
        got = dashboard.feed_page(tables[1], order, page, 100).orderBy("position").collect()
        assert [(r.position, r.review_id) for r in got] == [(i + 1, x[0]) for i, x in enumerate(newest)][100 * page - 100:100 * page]
