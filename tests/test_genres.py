"""Genre hierarchy walk on made-up parent links, including a cycle and a dangling parent."""

from __future__ import annotations

from folio.operators.genres import ancestry, rollup_counts


def test_ancestry_with_cycle_and_dangling_parent(spark):
    # Made-up links: 1 <- 2 <- 3, a cycle 4 -> 5 -> 4, and 6 whose parent 99 has no row.
    parents = spark.createDataFrame(
        [("1", None), ("2", "1"), ("3", "2"), ("4", "5"), ("5", "4"), ("6", "99")],
        "genre_id string, parent_genre_id string")
    got = sorted(tuple(r) for r in ancestry(parents).collect())
    assert got == sorted([
        ("1", "1", 0), ("2", "2", 0), ("2", "1", 1), ("3", "3", 0), ("3", "2", 1), ("3", "1", 2),
        ("4", "4", 0), ("4", "5", 1), ("5", "5", 0), ("5", "4", 1), ("6", "6", 0), ("6", "99", 1),
    ])


def test_rollup_counts_each_book_once_per_subtree(spark):
    parents = spark.createDataFrame([("1", None), ("2", "1"), ("3", "1")],
                                    "genre_id string, parent_genre_id string")
    tags = spark.createDataFrame(
        [("a", "2", 1), ("a", "3", 4), ("a", "3", 4), ("b", "1", 2), ("c", "7", 1)],
        "book_id string, genre_id string, votes long")
    got = {r.genre_id: (r.direct_books, r.total_books) for r in rollup_counts(parents, tags).collect()}
    assert got == {"1": (1, 2), "2": (1, 1), "3": (1, 1)}
