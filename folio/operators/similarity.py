"""Cosine similarity search over book embeddings.

``similar_books`` is exact.  Up to ``SENT_PROBES`` probes are sent to where the books lie, so
the books aren't shuffled.  Beyond that, blocks of probes meet blocks of books.  Either way
a matrix product scores a block, and only its ``k`` best go on to the merge.

``book_neighbours`` is approximate, for every book at once.  Exact all-pairs
search is quadratic, so the books are divided into cells.  A book looks for its
neighbours in its own cell, which also holds the books of the surroundings: every
book is placed in the few cells nearest to it.  Large cells are compared part by part.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from folio.operators.cells import cells_for, fit_centroids, with_cells
from folio.sources.scratch import written

SENT_PROBES = 8192
PROBE_BLOCK = 1024
BOOK_BLOCK = 8192
SLICE = 64

# Cells above a size are halved so many times to be compared: (books, halvings).
SPLITS = tuple((BOOK_BLOCK << i, i + 1) for i in range(16))

# Cells in which a book can be found.
PLACES = 6


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def unit_vectors(df: DataFrame, id_col: str, vec_col: str = "embedding") -> DataFrame:
    """``id_col`` and the L2-normalised vector ``u`` (as doubles); zero and non-finite vectors dropped."""
    v = F.transform(vec_col, lambda x: x.cast("double"))
    norm = F.sqrt(dot(v, v))
    return (
        df.select(id_col, v.alias("_v"), norm.alias("_n"))
        .where((F.col("_n") > 0) & (F.col("_n") < float("inf")))
        .select(id_col, F.transform("_v", lambda x: x / F.col("_n")).alias("u"))
    )


def best_pairs(left: np.ndarray, right: np.ndarray, k: int, left_keys=None, right_keys=None, without=None):
    """Positions ``(left, right)`` and products of each left vector's ``k`` best right ones.

    Pairs with equal keys are left out, and those at the positions ``without``, two arrays
    sorted by the first.  A matrix product finds the candidates; they are
    then summed in a fixed order, so equal vectors score the same in every block and ties
    go to the earlier right vector.
    """
    found = []
    for start in range(0, len(left), SLICE):
        part = left[start:start + SLICE]
        scores = part @ right.T
        if left_keys is not None:
            scores[left_keys[start:start + SLICE, None] == right_keys[None, :]] = -np.inf
        if without is not None:
            among = slice(*np.searchsorted(without[0], (start, start + SLICE)))
            scores[without[0][among] - start, without[1][among]] = -np.inf
        at = max(scores.shape[1] - k, 0)
        least = np.partition(scores, at, axis=1)[:, at] - 1e-9
        rows, cols = np.nonzero((scores >= least[:, None]) & np.isfinite(scores))
        exact = np.zeros(len(rows))
        for d in range(part.shape[1]):
            exact += part[rows, d] * right[cols, d]
        order = np.lexsort((cols, -exact, rows))
        rows, cols, exact = rows[order], cols[order], exact[order]
        keep = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        found.append((start + rows[keep], cols[keep], exact[keep]))
    return tuple(np.concatenate(column) for column in zip(*found))


def _blocks(df: DataFrame, id_col: str, size: int) -> tuple[Column, int]:
    """A block number for each row, and how many blocks of about ``size`` rows there are."""
    n = max(1, math.ceil(df.count() / size))
    return F.pmod(F.xxhash64(id_col, "u"), F.lit(n)), n


def _score_block(asked: pd.DataFrame, held: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best books of ``held`` for every probe of ``asked``."""
    if asked.empty or held.empty:
        return pd.DataFrame({"probe_id": [], "book_id": [], "similarity": []})
    held = held.sort_values("book_id", kind="stable")
    rows, cols, similarity = best_pairs(np.stack(asked["u"].to_numpy()), np.stack(held["u"].to_numpy()), k)
    return pd.DataFrame({"probe_id": asked["probe_id"].to_numpy()[rows],
                         "book_id": held["book_id"].to_numpy()[cols], "similarity": similarity})


def _scored_in_blocks(p: DataFrame, books: DataFrame, k: int, schema: StructType) -> DataFrame:
    """The best books of every two blocks of probes and books, shuffled to meet."""
    probe_block, probe_blocks = _blocks(p, "probe_id", PROBE_BLOCK)
    book_block, book_blocks = _blocks(books, "book_id", BOOK_BLOCK)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    def score(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        return _score_block(asked, held, k)

    left = p.select("probe_id", "u", probe_block.alias("pb"), every(book_blocks).alias("bb"))
    right = books.select("book_id", "u", book_block.alias("bb"), every(probe_blocks).alias("pb"))
    return left.groupBy("pb", "bb").cogroup(right.groupBy("pb", "bb")).applyInPandas(score, schema)


def similar_books(probes: DataFrame, vectors: DataFrame, k: int = 10, sent_probes: int = SENT_PROBES) -> DataFrame:
    """For every probe, its ``k`` most similar books by cosine: ``probe_id, rank, book_id, similarity``."""
    p, books = unit_vectors(probes, "probe_id"), unit_vectors(vectors, "book_id")
    schema = StructType([p.schema["probe_id"], books.schema["book_id"], StructField("similarity", DoubleType())])
    sent = p.limit(sent_probes + 1).toPandas()

    def score(batches):
        for held in batches:
            yield _score_block(sent, held, k)

    scored = books.mapInPandas(score, schema) if len(sent) <= sent_probes else _scored_in_blocks(p, books, k, schema)
    w = Window.partitionBy("probe_id").orderBy(F.col("similarity").desc(), F.col("book_id").asc())
    top = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select("probe_id", F.col("rank").cast("int"), "book_id", "similarity")


def _neighbour_scorer(k: int):
    def score(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        """The ``k`` most similar other books of a part for every book that asks there."""
        if asked.empty or held.empty:
            return pd.DataFrame({"book_id": [], "neighbour_id": [], "similarity": []})
        held = held.sort_values("book_id", kind="stable")
        ids, others = asked["asking"].to_numpy(), held["book_id"].to_numpy()
        keys = pd.factorize(np.concatenate([ids, others]))[0]
        rows, cols, similarity = best_pairs(np.stack(asked["asking_u"].to_numpy()), np.stack(held["u"].to_numpy()), k,
                                            keys[:len(ids)], keys[len(ids):])
        return pd.DataFrame({"book_id": ids[rows], "neighbour_id": others[cols], "similarity": similarity})

    return score


def _scored_in_cells(placed: DataFrame, k: int) -> DataFrame:
    """The best neighbours of every book of ``placed`` (``book_id, u, cells``) in each part of its first cell."""
    held = placed.select("book_id", "u", F.explode("cells").alias("cell"))
    halvings = F.greatest(F.lit(0), *[F.when(F.col("count") > size, n) for size, n in SPLITS])
    # A row for each cell, so no books are shuffled to meet it.
    parts = F.broadcast(held.groupBy("cell").count().select("cell", F.pow(F.lit(2), halvings).cast("bigint").alias("parts")))
    own = F.pmod(F.xxhash64("book_id"), "parts")
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))
    asked = placed.select("book_id", "u", F.col("cells")[0].alias("cell")).join(parts, "cell").select(
        "cell", own.alias("a"), every.alias("b"), F.col("book_id").alias("asking"), F.col("u").alias("asking_u"))
    held = held.join(parts, "cell").select("cell", every.alias("a"), own.alias("b"), "book_id", "u")
    part = ["cell", "a", "b"]
    return asked.groupBy(*part).cogroup(held.groupBy(*part)).applyInPandas(
        _neighbour_scorer(k), "book_id string, neighbour_id string, similarity double")


def _first_ids(groups: DataFrame, k: int) -> DataFrame:
    """The ``k + 1`` smallest book ids of every group of identical vectors."""
    w = Window.partitionBy("rep").orderBy("book_id")
    return (groups.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k + 1)
            .select("rep", "book_id"))


def book_neighbours(vectors: DataFrame, k: int = 5, bucket_target: int = 512, places: int = PLACES) -> DataFrame:
    """Approximate ``k`` nearest other books of every book: ``book_id, rank, neighbour_id, similarity``.

    There are as many cells as it takes for ``bucket_target`` books to be nearest to each, up
    to a limit; every book can be found in ``places`` cells, however many books there are.
    Identical vectors are searched once, through their smallest id, and each
    book then takes the first ids of its own and its neighbours' groups.
    """
    all_u = unit_vectors(vectors, "book_id")
    # Identical vectors: search once per distinct vector (its smallest id).
    members = written(all_u.groupBy("u").agg(F.min("book_id").alias("rep")), "distinct-vectors")
    groups = written(all_u.join(members, "u").select("book_id", "rep"), "equal-vectors")
    u = members.select(F.col("rep").alias("book_id"), "u")
    count = u.count()
    if not count:
        return u.sparkSession.createDataFrame(
            [], "book_id string, rank int, neighbour_id string, similarity double")
    centroids = fit_centroids(u, cells_for(count, bucket_target))
    # Written, because the sizes of cells and their books both read it.
    found = _scored_in_cells(written(with_cells(u, "book_id", centroids, places), "vector-cells"), k)
    rep_pairs = found.groupBy("book_id", "neighbour_id").agg(F.max("similarity").alias("similarity"))
    # Expand representatives back to books: a book's candidates are the first
    # ids of its own group (similarity of identical vectors) and the first ids
    # of each neighbouring representative's group.
    firsts = _first_ids(groups, k)
    own = groups.join(firsts.withColumnRenamed("book_id", "neighbour_id"), "rep").where(
        F.col("book_id") != F.col("neighbour_id")).join(u.withColumnRenamed("book_id", "rep"), "rep")
    own = own.select("book_id", "neighbour_id", dot(F.col("u"), F.col("u")).alias("similarity"))
    via = (groups.join(rep_pairs.withColumnRenamed("book_id", "rep")
                       .withColumnRenamed("neighbour_id", "nrep"), "rep")
           .join(firsts.withColumnRenamed("rep", "nrep").withColumnRenamed("book_id", "neighbour_id"),
                 "nrep")
           .select("book_id", "neighbour_id", "similarity"))
    scored = own.unionByName(via).where(F.col("book_id") != F.col("neighbour_id"))
    w = Window.partitionBy("book_id").orderBy(F.col("similarity").desc(), F.col("neighbour_id").asc())
    top = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select("book_id", F.col("rank").cast("int"), "neighbour_id", "similarity")
