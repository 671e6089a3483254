"""Unread books closest to what a reader rated highly, found through an index over the books.

The index divides the books into cells around centroids, which are fitted on a bounded
sample.  A reader's profile is compared with the books of the cells nearest to it, and
what the reader has reviewed is left out before the best are chosen.  Readers who find
too few unread books there are compared with all cells, so everyone gets ``k`` books if
there are as many.

Readers and books of a cell meet in blocks of bounded size, however many they are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.operators.cells import cells_for, fit_centroids, with_cells
from folio.operators.similarity import best_pairs, unit_vectors
from folio.sources.scratch import written

CELL_BOOKS = 256
PROBES = 24
READER_BLOCK = 2048
BOOK_BLOCK = 8192
LIKED = 4


def reader_profiles(reviews: DataFrame, vectors: DataFrame) -> DataFrame:
    """``user_id, embedding``: the mean vector of the distinct books a reader rated ``LIKED`` or higher.

    Books with a zero vector don't count.
    """
    known = vectors.join(unit_vectors(vectors, "book_id").select("book_id"), "book_id", "left_semi")
    size = known.select(F.max(F.size("embedding"))).first()[0] or 0
    liked = reviews.where(F.col("user_id").isNotNull() & (F.col("rating") >= LIKED)).select("user_id", "book_id").distinct()
    # One mean per dimension, combined before the shuffle, so no reader's books are gathered.
    means = [F.avg(F.col("embedding")[i].cast("double")).alias(f"_{i}") for i in range(size)]
    return (liked.join(known, "book_id").groupBy("user_id").agg(F.count("*").alias("_n"), *means)
            .select("user_id", F.array(*[F.col(f"_{i}") for i in range(size)]).cast("array<double>").alias("embedding")))


def _blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """``cell`` and the number of blocks that its rows fill; a row for each cell at most."""
    return rows.groupBy("cell").agg(F.ceil(F.count("*") / size).alias(name))


def _scorer(k: int):
    def score(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        """The ``k`` best unread books of a block for every reader of a block."""
        readers = asked[asked["u"].notna()]
        if readers.empty or held.empty:
            return pd.DataFrame({"user_id": [], "book_id": [], "similarity": []})
        held = held.sort_values("book_id", kind="stable")
        users, books = pd.Index(readers["user_id"]), pd.Index(held["book_id"])
        read = asked[asked["u"].isna()]
        row, column = users.get_indexer(read["user_id"]), books.get_indexer(read["book_id"])
        known = np.flatnonzero((row >= 0) & (column >= 0))
        known = known[np.argsort(row[known], kind="stable")]
        rows, cols, similarity = best_pairs(np.stack(readers["u"].to_numpy()), np.stack(held["u"].to_numpy()), k,
                                            without=(row[known], column[known]))
        return pd.DataFrame({"user_id": users.to_numpy()[rows], "book_id": books.to_numpy()[cols], "similarity": similarity})

    return score


def _search(profiles: DataFrame, books: DataFrame, reviewed: DataFrame, centroids: np.ndarray, probes: int, k: int) -> DataFrame:
    """Each profile's ``k`` best unread books of its ``probes`` nearest cells: ``user_id, book_id, similarity, rank``."""
    asked = with_cells(profiles, "user_id", centroids, probes).select("user_id", "u", F.explode("cells").alias("cell"))
    # A row for each cell, so neither readers nor books are shuffled to meet it.
    blocks = F.broadcast(_blocks(asked, READER_BLOCK, "readers").join(_blocks(books, BOOK_BLOCK, "books"), "cell"))

    def own(id_col: str, n: str):
        return F.pmod(F.xxhash64(id_col), n)

    def every(n: str):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))

    wanted = asked.join(blocks, "cell").select("cell", own("user_id", "readers").alias("a"), every("books").alias("b"), "user_id", "u",
                                               F.lit(None).cast("string").alias("book_id"))
    # What a reader has reviewed goes only to the block that holds the book.
    read = (reviewed.join(books.select("book_id", "cell"), "book_id").join(profiles.select("user_id"), "user_id", "left_semi")
            .join(blocks, "cell").select("cell", own("user_id", "readers").alias("a"), own("book_id", "books").alias("b"), "user_id",
                                         F.lit(None).cast("array<double>").alias("u"), "book_id"))
    held = books.join(blocks, "cell").select("cell", every("readers").alias("a"), own("book_id", "books").alias("b"), "book_id", "u")
    block = ["cell", "a", "b"]
    found = wanted.unionByName(read).groupBy(*block).cogroup(held.groupBy(*block)).applyInPandas(
        _scorer(k), "user_id string, book_id string, similarity double")
    best = Window.partitionBy("user_id").orderBy(F.desc("similarity"), "book_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def recommend_books(reviews: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """``user_id, rank, book_id, similarity``: for every reader the unread books most like those they liked.

    ``reviews`` has ``user_id, book_id, rating``; ``vectors`` has ``book_id, embedding``.
    Readers who liked no book with a vector get no rows.
    """
    units = written(unit_vectors(vectors, "book_id"), "book-units")
    n = units.count()
    if not n:
        return reviews.limit(0).select("user_id", F.lit(0).alias("rank"), "book_id", F.lit(0.0).alias("similarity"))
    centroids = fit_centroids(units, cells_for(n, CELL_BOOKS))
    books = written(with_cells(units, "book_id", centroids, 1).select("book_id", "u", F.col("cells")[0].alias("cell")), "book-cells")
    profiles = written(unit_vectors(reader_profiles(reviews, vectors), "user_id"), "reader-profiles")
    reviewed = written(reviews.where(F.col("user_id").isNotNull()).select("user_id", "book_id").distinct(), "reviewed-books")
    found = written(_search(profiles, books, reviewed, centroids, PROBES, k), "nearest-unread-books")
    full = found.where(F.col("rank") == k).select("user_id")
    short = profiles.join(full, "user_id", "left_anti")
    everywhere = _search(short, books, reviewed, centroids, len(centroids), k)
    return found.join(full, "user_id", "left_semi").unionByName(everywhere).select("user_id", "rank", "book_id", "similarity")
