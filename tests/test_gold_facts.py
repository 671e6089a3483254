"""The rating fact: one row per book, author and genre, with unique ids."""

from __future__ import annotations

from folio.operators import gold as ops
from folio.plans import gold
from folio.plans.catalog import CURRENT_BOOKS_CTE
from tests.conftest import duck_rows, normalise

FACT_WITHOUT_ID_SQL = f"""WITH {CURRENT_BOOKS_CTE},
ba AS (SELECT book_id, ingestion_date, average_rating, ratings_count, text_reviews_count,
  CASE WHEN len(list_filter(author_ids, lambda x: x IS NOT NULL)) = 0 OR author_ids IS NULL THEN [NULL]
       ELSE list_distinct(list_filter(author_ids, lambda x: x IS NOT NULL)) END AS ids FROM current_books),
tags AS (SELECT DISTINCT book_id, genre_id FROM book_genres)
SELECT ba.book_id, a.author_id, t.genre_id, CAST(strftime(ba.ingestion_date, '%Y%m%d') AS INTEGER) AS date_id,
  ba.average_rating AS rating_value, ba.ratings_count AS rating_count, ba.text_reviews_count AS review_count
FROM ba, unnest(ba.ids) AS a(author_id) LEFT JOIN tags t ON t.book_id = ba.book_id"""


def test_fact_book_ratings(spark, data_dir):
    for which in ("sf0.01", "odd"):
        root = f"{data_dir}/{which}"
        df = gold.fact_book_ratings(spark, root)
        rows = df.collect()
        assert len({r.rating_id for r in rows}) == len(rows)
        _, want = duck_rows(root, FACT_WITHOUT_ID_SQL)
        assert normalise([r[1:] for r in rows]) == normalise(want)


def test_gold_star_schema_writes_every_table(spark, data_dir, tmp_path):
    # The smallest tables: the layout writes one folder per day and genre.
    root = f"{data_dir}/sf0.001"
    out = str(tmp_path / "gold")
    counts = {r.table_name: r.rows for r in gold.gold_star_schema(spark, root, out).collect()}
    assert set(counts) == set(gold.GOLD_SCHEMAS)
    for name in counts:
        read, built = gold.read_gold(spark, out, name), getattr(gold, name)(spark, root)
        assert [(f.name, f.dataType) for f in read.schema] == [(f.name, f.dataType) for f in built.schema]
        assert normalise(read.drop("rating_id").collect()) == normalise(built.drop("rating_id").collect())
        assert read.count() == counts[name]
    again = {r.table_name: r.rows for r in gold.gold_star_schema(spark, root, out).collect()}
    assert again == counts


def test_author_stats_by_name(spark):
    # Made-up rows: a book that lists an author twice, one without authors, and a name with spaces.
    books = spark.createDataFrame(
        [("1", ["a", "a", "b", None], 1990, 4.0, 5), ("2", ["a"], 2001, 3.0, None), ("3", None, 1980, 1.0, 1)],
        "book_id string, author_ids array<string>, publication_year int, average_rating double, text_reviews_count bigint")
    authors = spark.createDataFrame([("a", " Ann "), ("b", "Bo"), ("c", "Ann")], "author_id string, name string")
    reviews = spark.createDataFrame([("1", 5, True), ("1", None, False), ("3", 2, True)],
                                    "book_id string, rating int, has_text boolean")
    ann, bo = ("a", " Ann ", 2, 1990, 2001, 3.5, 5, 2), ("b", "Bo", 1, 1990, 1990, 4.0, 5, 2)
    assert normalise(ops.author_stats(books, authors, reviews).collect()) == [ann, bo]
    assert normalise(ops.author_stats(books, authors, reviews, "ann").collect()) == [ann]
