"""The genre hierarchy: ancestors of every genre and roll-up of book tags.

Parent links form a small forest, but the walk makes no assumption about depth
or about the absence of cycles: it follows links one level per step with a
join, keeps each (genre, ancestor) pair at its smallest depth, and stops when a
step finds no new pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.sources.scratch import written


def ancestry(parents: DataFrame) -> DataFrame:
    """``(genre_id, ancestor_id, depth)``: every genre with itself at 0 and each ancestor.

    A parent id with no row of its own is still an ancestor; its chain ends there.
    """
    links = parents.select(
        F.col("genre_id").alias("_child"), F.col("parent_genre_id").alias("_parent")
    ).where(F.col("_parent").isNotNull())
    found = parents.select(
        "genre_id", F.col("genre_id").alias("ancestor_id"), F.lit(0).alias("depth")
    ).dropDuplicates(["genre_id"])
    frontier = found
    while True:
        nxt = (
            frontier.join(links, F.col("ancestor_id") == F.col("_child"))
            .select("genre_id", F.col("_parent").alias("ancestor_id"),
                    (F.col("depth") + 1).alias("depth"))
            .dropDuplicates(["genre_id", "ancestor_id"])
            .join(found.select("genre_id", "ancestor_id"), ["genre_id", "ancestor_id"], "left_anti")
        )
        # Written, so that neither the next step nor the emptiness test repeats the walk.
        nxt = written(nxt, "genre-ancestry")
        if nxt.isEmpty():
            break
        found = found.unionByName(nxt)
        frontier = nxt
    return found.select("genre_id", "ancestor_id", F.col("depth").cast("int"))


def rollup_counts(parents: DataFrame, book_genres: DataFrame) -> DataFrame:
    """Per genre of ``parents``: books tagged directly and within its whole subtree."""
    anc = ancestry(parents)
    tags = book_genres.select("book_id", "genre_id").dropDuplicates()
    direct = tags.groupBy("genre_id").agg(F.count(F.lit(1)).alias("direct_books"))
    total = (
        tags.join(anc, "genre_id")
        .select(F.col("ancestor_id").alias("genre_id"), "book_id")
        .dropDuplicates()
        .groupBy("genre_id").agg(F.count(F.lit(1)).alias("total_books"))
    )
    genres = parents.select("genre_id").distinct()
    return (
        genres.join(direct, "genre_id", "left").join(total, "genre_id", "left")
        .select(
            "genre_id",
            F.coalesce("direct_books", F.lit(0)).cast("bigint").alias("direct_books"),
            F.coalesce("total_books", F.lit(0)).cast("bigint").alias("total_books"),
        )
    )
