"""Book history, reading sessions, trends, editions and recommendations on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

from folio.operators import history, recommend
from folio.plans import gold, search, trends
from folio.sources.tables import RECORD_SCHEMAS
from tests.conftest import normalise


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=hour)


def book_records(spark, rows):
    """Records from ``(id, title, stamp, landing day, position)``."""
    known = spark.createDataFrame(
        [(i, title, stamp, at(day), pos, "f") for i, title, stamp, day, pos in rows],
        "id string, title string, ingestion_timestamp string, landed_at timestamp, record_pos int, source_file string")
    return spark.createDataFrame([], RECORD_SCHEMAS["books"]).unionByName(known, allowMissingColumns=True)


def test_history_folds_equal_states_and_keeps_returning_ones(spark):
    stamp = "2024-01-{:02}T00:00:00".format
    raw = book_records(spark, [
        ("1", "A", stamp(1), 1, 0), ("1", " A", stamp(1), 2, 0), ("1", "A", stamp(3), 3, 0), ("1", "B", stamp(4), 9, 0),
        ("1", "A", stamp(5), 4, 0), ("1", "A", stamp(5), 4, 0), ("1", "old", "junk", 9, 9),
        # Two records with one stamp: the one that landed later counts.
        ("2", "X", stamp(2), 2, 0), ("2", "Y", stamp(2), 3, 0), ("3", None, None, 1, 0), ("3", "Z", None, 1, 1), (None, "N", stamp(1), 1, 0)])
    got = sorted((r.book_id, r.title, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current)
                 for r in history.book_history(raw).collect())
    assert got == [("1", "A", 1, 4, False), ("1", "A", 5, None, True), ("1", "B", 4, 5, False), ("2", "Y", 2, None, True),
                   ("3", "Z", None, None, True)]


def test_current_states_are_the_book_dimension(spark, sf001):
    current = trends.book_history(spark, sf001).where("is_current").select("book_id", "title", "isbn", "description")
    assert normalise(current.collect()) == normalise(gold.dim_book(spark, sf001).select("book_id", "title", "isbn", "description").collect())


def test_sessions_end_after_a_gap_only(spark):
    r = random.Random(3)
    written = [("a", at(0), 4), ("a", at(30), None), ("a", at(60, 1), 2), ("b", at(5), None), (None, at(1), 5), ("c", None, 5)]
    written += [("busy", at(r.randrange(4000), r.randrange(24)), r.randint(1, 5)) for _ in range(300)]
    got = {(s.user_id, s.session_start): (s.session_end, s.reviews, s.avg_rating) for s in history.reader_sessions(
        spark.createDataFrame(written, "user_id string, created_at timestamp, rating int").repartition(6)).collect()}
    sessions = defaultdict(list)
    for user in ("a", "b", "busy"):
        last = None
        for _, time, stars in sorted((w for w in written if w[0] == user), key=lambda w: w[1]):
            start = time if last is None or time - last > dt.timedelta(days=30) else start
            sessions[user, start].append((time, stars))
            last = time
    assert got.keys() == sessions.keys() and ("a", at(0)) in got and ("a", at(60, 1)) in got
    for key, reviews in sessions.items():
        stars = [s for _, s in reviews if s is not None]
        assert got[key][:2] == (reviews[-1][0], len(reviews))
        assert got[key][2] is None if not stars else abs(got[key][2] - sum(stars) / len(stars)) < 1e-12


def test_trends_compare_with_the_calendar_month_before(spark):
    reviews = [("a", dt.datetime(2023, 12, 31, 23))] * 2 + [("a", dt.datetime(2024, 1, 1))] * 5 + [("b", dt.datetime(2023, 11, 2))] * 9
    reviews += [("b", dt.datetime(2024, 1, 5))] * 3 + [("c", dt.datetime(2024, 1, 6))] * 3 + [(None, dt.datetime(2024, 1, 6)), ("c", None)]
    got = history.trending_books(spark.createDataFrame(reviews, "book_id string, created_at timestamp"), k=2).collect()
    assert {(r.month.isoformat(), r["rank"]): (r.book_id, r.reviews, r.previous, r.growth) for r in got} == {
        ("2023-11-01", 1): ("b", 9, 0, 9), ("2023-12-01", 1): ("a", 2, 0, 2), ("2024-01-01", 1): ("a", 5, 2, 3), ("2024-01-01", 2): ("b", 3, 0, 3)}


def test_editions_chain_through_shared_authors(spark):
    books = [("9", "The  Sea", ["x"], 1), ("10", " the sea ", ["x", "y"], None), ("2", "THE\tSEA", ["y", None], 5), ("3", "The Sea", ["z"], 7),
             ("4", "Thé Sea", ["x"], 1), ("5", None, ["x"], 1), ("6", " \t", ["x"], None), ("7", " ", ["x"], 2), ("8", "The Sea", None, 3)]
    got = history.edition_groups(spark.createDataFrame(books, "book_id string, title string, author_ids array<string>, ratings_count long"))
    alone = {i: (i, 1, n or 0) for i, _, _, n in books}
    assert {r.book_id: tuple(r)[1:] for r in got.collect()} == alone | {i: ("10", 3, 6) for i in ("9", "10", "2")}
    assert history.edition_groups(got.limit(0).selectExpr("book_id", "'' title", "array('') author_ids", "editions ratings_count")).count() == 0


def best_unread(reviews, vectors, k):
    """The exact answer by comparing every reader with every book."""
    ids = sorted(i for i, v in vectors.items() if np.linalg.norm(v) > 0)
    unit = np.array([vectors[i] / np.linalg.norm(vectors[i]) for i in ids])
    read, liked = defaultdict(set), defaultdict(set)
    for user, book, rating in reviews:
        if user is not None:
            read[user].add(book)
            if rating is not None and rating >= 4 and book in vectors and np.linalg.norm(vectors[book]) > 0:
                liked[user].add(book)
    for user, books in liked.items():
        profile = np.mean([vectors[b] for b in books], axis=0)
        if np.linalg.norm(profile) > 0:
            scores = unit @ profile / np.linalg.norm(profile)
            yield user, sorted((-s, i) for s, i in zip(scores, ids) if i not in read[user])[:k]


def check_recommendations(got, reviews, vectors, k, recall):
    found = defaultdict(dict)
    for r in got.orderBy("user_id", "rank").collect():
        assert r["rank"] == len(found[r.user_id]) + 1 and r.book_id not in found[r.user_id]
        found[r.user_id][r.book_id] = r.similarity
    shares = []
    for user, best in best_unread(reviews, vectors, k):
        mine = found.pop(user, {})
        assert len(mine) == len(best)
        exact = {i: -s for s, i in best}
        shares.append(len(exact.keys() & mine.keys()) / max(len(exact), 1))
        assert all(abs(mine[i] - exact[i]) < 1e-6 for i in exact.keys() & mine.keys())
    assert not found and np.mean(shares) >= recall


def test_recommendations_leave_out_what_was_read(spark):
    r = np.random.default_rng(5)
    vectors = {str(i): r.normal(size=4) for i in range(900)} | {"zero": np.zeros(4), "twin": np.ones(4), "twin2": np.ones(4)}
    reviews = [(f"u{u}", str(b), int(s)) for u in range(40) for b, s in zip(r.integers(0, 900, 12), r.integers(1, 6, 12))]
    # One reader has reviewed all but three books, another likes only what has no direction.
    reviews += [("all", i, 5) for i in vectors if i not in ("3", "4", "twin")] + [("none", "zero", 5), (None, "1", 5), ("u1", None, 5), ("u1", "gone", 4)]
    got = recommend.recommend_books(
        spark.createDataFrame(reviews, "user_id string, book_id string, rating int"),
        spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "book_id string, embedding array<float>"))
    check_recommendations(got, reviews, {i: v.astype(np.float32).astype(float) for i, v in vectors.items()}, 5, 0.95)
    assert recommend.recommend_books(spark.createDataFrame(reviews, "user_id string, book_id string, rating int"),
                                     spark.createDataFrame([], "book_id string, embedding array<float>")).count() == 0


def test_recommendations_find_nine_in_ten_of_the_best(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    reviews = [tuple(r) for r in trends.current(spark, root, "reviews", ["user_id", "book_id", "rating"]).select("user_id", "book_id", "rating").collect()]
    table = pq.read_table(f"{root}/book_vectors.parquet").to_pydict()
    vectors = {i: np.array(v, float) for i, v in zip(table["book_id"], table["embedding"])}
    check_recommendations(search.reader_recommendations(spark, root), reviews, vectors, 5, 0.9)
