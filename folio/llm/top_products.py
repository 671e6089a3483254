"""Exact search for the vectors with the largest inner products.

Vectors are sorted by length over the cluster and cut into buckets of neighbours in that
order.  A query meets the buckets from the longest vectors down, and the k-th best score
so far sets a local cosine threshold for the next bucket: a vector in it can only enter
the result if its cosine with the query reaches that threshold.  Above 1 the bucket is
skipped.  A high threshold leaves a narrow range for the query's largest coordinate, and
vectors outside are dropped (coordinate pruning); a low one only cuts the bucket where
its vectors become too short (length pruning).  What is left is verified by exact integer
products.

Queries go in blocks against lanes of buckets, so a task holds one query block and a
bounded number of vectors.  A frequent vector or length spreads over many buckets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.sources.scratch import written

BUCKET_VECTORS = 4096
QUERY_BLOCK = 1024
LANE_BUCKETS = 16
COORDINATE_COSINE = 0.7
_BLOCK = "first bigint, dim int, longest double, ids binary, vectors binary"


def integer_vector(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component; null where one is null or not finite, or none is there."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x)) & (F.size(vector) > 0)
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _packed(size: int):
    """Arrow batches of ``id, vector``, sorted by dimension and length, to blocks of up to ``size`` vectors."""
    schema = pa.schema([("first", pa.int64()), ("dim", pa.int32()), ("longest", pa.float64()), ("ids", pa.binary()), ("vectors", pa.binary())])

    def block(ids, rows):
        vectors = np.stack(rows)
        longest = float(np.sqrt((vectors.astype(float) ** 2).sum(axis=1)).max())
        return pa.RecordBatch.from_pylist([{"first": int(ids[0]), "dim": vectors.shape[1], "longest": longest,
                                            "ids": np.array(ids, "<i8").tobytes(), "vectors": vectors.astype("<i8").tobytes()}], schema)

    def pack(batches):
        ids, rows = [], []
        for batch in batches:
            values, at = batch.column(1).values.to_numpy(), batch.column(1).offsets.to_numpy()
            for i, id_ in enumerate(batch.column(0).to_pylist()):
                row = values[at[i]:at[i + 1]]
                if rows and (len(rows) == size or len(rows[0]) != len(row)):
                    yield block(ids, rows)
                    ids, rows = [], []
                ids.append(id_)
                rows.append(row)
        if rows:
            yield block(ids, rows)
    return pack


def _blocks(vectors: DataFrame, size: int, purpose: str) -> DataFrame:
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    order = [F.col("_dim"), F.col("_length").desc(), F.col("id")]
    ordered = vectors.withColumn("_dim", F.size("vector")).withColumn("_length", length).repartitionByRange(*order).sortWithinPartitions(*order)
    return written(ordered.select("id", "vector").mapInArrow(_packed(size), _BLOCK), purpose)


class _Best:
    """The k best scores of each query so far, ties to smaller ids."""

    def __init__(self, n: int, k: int):
        self.k, self.query, self.id, self.score = k, *(np.zeros(0, np.int64) for _ in range(3))
        self.threshold = np.full(n, -np.inf)

    def add(self, query: np.ndarray, id_: np.ndarray, score: np.ndarray) -> None:
        query, id_, score = (np.concatenate(x) for x in ((self.query, query), (self.id, id_), (self.score, score)))
        order = np.lexsort((id_, -score, query))
        query, id_, score = query[order], id_[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.k
        last = rank == self.k - 1
        self.threshold[query[last]] = score[last]
        self.query, self.id, self.score = query[kept], id_[kept], score[kept]


def search_bucket(best: _Best, queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
    """Bring the vectors of one bucket, longest first, into ``best``."""
    query_length = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
    length = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    # Whole numbers below 2**53 are exact in floating point, where products are far faster.
    exact = np.float64 if query_length.max(initial=0) * length[0] < 2**53 else np.int64
    q, v = queries.astype(exact), vectors.astype(exact)
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(best.threshold > 0, best.threshold / (query_length * length[0]), -1.0)
    cosine = np.where(np.isnan(cosine), -1.0, cosine)
    by_length = np.flatnonzero(cosine < COORDINATE_COSINE)
    if len(by_length):
        reach = np.where(best.threshold[by_length] > 0, best.threshold[by_length] / np.maximum(query_length[by_length], 1e-300), 0.0)
        upto = int(np.searchsorted(-length, -reach.min() * (1 - 1e-9), "right"))
        products = q[by_length] @ v[:upto].T
        least = best.threshold[by_length]
        if upto >= best.k:
            # Rows under the query's own id take no places.
            lowest = -np.inf if exact is np.float64 else np.iinfo(np.int64).min
            others = np.where(ids[None, :upto] == query_ids[by_length][:, None], lowest, products)
            least = np.maximum(least, np.partition(others, upto - best.k, axis=1)[:, upto - best.k])
        row, column = np.nonzero(products >= least[:, None])
        _keep(best, by_length[row], ids[column], products[row, column], query_ids)
    unit = v / np.maximum(length, 1e-300)[:, None]
    for i in np.flatnonzero((cosine >= COORDINATE_COSINE) & (cosine <= 1 + 1e-9)):
        focus = int(np.abs(queries[i]).argmax())
        angle, spread = np.arccos(np.clip(queries[i, focus] / query_length[i], -1, 1)), np.arccos(min(cosine[i], 1.0))
        low, high = np.cos(min(np.pi, angle + spread)), np.cos(max(0.0, angle - spread))
        near = np.flatnonzero((unit[:, focus] >= low - 1e-7) & (unit[:, focus] <= high + 1e-7))
        products = v[near] @ q[i]
        enough = products >= best.threshold[i]
        _keep(best, np.full(enough.sum(), i), ids[near[enough]], products[enough], query_ids)


def _keep(best: _Best, row: np.ndarray, id_: np.ndarray, score: np.ndarray, query_ids: np.ndarray) -> None:
    other = id_ != query_ids[row]
    best.add(row[other], id_[other], score[other].astype(np.int64))


def _search(k: int):
    def search(queries: pd.DataFrame, buckets: pd.DataFrame) -> pd.DataFrame:
        found = []
        for own in queries.itertuples():
            q, q_ids = np.frombuffer(own.vectors, "<i8").reshape(-1, own.dim), np.frombuffer(own.ids, "<i8")
            best = _Best(len(q), k)
            for bucket in buckets[buckets["dim"] == own.dim].sort_values("longest", ascending=False).itertuples():
                search_bucket(best, q, q_ids, np.frombuffer(bucket.vectors, "<i8").reshape(-1, own.dim), np.frombuffer(bucket.ids, "<i8"))
            found.append(pd.DataFrame({"query_id": q_ids[best.query], "vec_id": best.id, "score": best.score}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    return search


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest products for each query.

    Both tables have ``id`` and ``vector`` (array of long).  Ties go to smaller ids; a
    query never finds the vectors under its own id.  Rows with a null id or vector take
    no part, and vectors of another dimension than the query's don't match it.  A
    repeated query id is searched once.
    """
    usable = F.col("id").isNotNull() & F.col("vector").isNotNull()
    number = Window.orderBy("dim", F.col("longest").desc(), "first")
    # One row for each bucket of thousands of vectors.
    buckets = _blocks(vectors.where(usable), BUCKET_VECTORS, "vector-buckets")
    places = buckets.select("dim", "longest", "first").withColumn("lane", F.floor((F.row_number().over(number) - 1) / LANE_BUCKETS))
    asked = _blocks(queries.where(usable).dropDuplicates(["id"]), QUERY_BLOCK, "query-blocks").withColumn("query_block", F.col("first"))
    pairs = written(asked.select("query_block", "dim").join(places.select("lane", "dim").distinct(), "dim").select("query_block", "lane"), "search-pairs")
    left = asked.join(pairs, "query_block")
    right = buckets.join(places, ["dim", "longest", "first"]).join(pairs, "lane")
    found = (left.groupBy("query_block", "lane").cogroup(right.groupBy("query_block", "lane"))
             .applyInPandas(_search(k), "query_id bigint, vec_id bigint, score bigint"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
