"""Importance resampling: documents drawn by how much they resemble a target collection.

Word runs of up to three words are hashed to buckets.  A bucket's gain is the logarithm
of its share of the target's runs over its share of the corpus's, kept in one array, and
a document's weight is the sum of the gains of its runs.  Adding Gumbel noise and taking
the highest scores draws documents in proportion to their weights, without replacement.

The draw is a distributed quickselect over the written scores: each round picks a few
random rows as pivots and counts exactly how many rows lie before, on and after each,
until a pivot is the k-th.  Only the rows up to it are sorted and ranked.  The driver
sees bucket totals, pivots and counts, whose numbers are fixed.
"""

from __future__ import annotations

import math
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from folio.llm.byte_bpe import by_size
from folio.llm.word_arrays import byte_kinds, split_words
from folio.sources.scratch import written

BUCKETS = 10_000
MIN_WORDS = 20
PIVOTS = 15

# Digits, letters and everything beyond ASCII make up words.
KINDS = byte_kinds(bytes(b for b in range(128) if not chr(b).isalnum()))


@lru_cache(maxsize=1024)
def _carry(n: int) -> np.ndarray:
    """What a checksum passes on through ``n`` further bytes, by the value of each of its four bytes.

    The checksum of ``a + b`` is that of ``b`` combined by XOR with what that of ``a`` passes on.
    """
    zeros = bytes(n)
    bits = [zlib.crc32(zeros, 1 << i) ^ zlib.crc32(zeros) for i in range(32)]
    value, table = np.arange(256), np.zeros((4, 256), np.uint32)
    for i, bit in enumerate(bits):
        table[i // 8] ^= np.where(value >> i % 8 & 1, bit, 0).astype(np.uint32)
    return table


def _feature_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and bucket of every run of one to three words, and the words of each text."""
    words = split_words(texts, KINDS)
    n_words = np.bincount(words.text, minlength=len(texts))
    if not len(words.code):
        return words.text, words.code, n_words
    raw = [w.encode() for w in words.distinct.to_pylist()]
    alone = np.array([zlib.crc32(w) for w in raw], np.uint32)[words.code]
    after_space = np.array([zlib.crc32(b" " + w) for w in raw], np.uint32)[words.code]
    lengths, at = np.unique(pc.binary_length(words.distinct).to_numpy() + 1, return_inverse=True)
    tables, length = np.stack([_carry(int(n)) for n in lengths]), at[words.code]

    def grown(runs: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Checksums of ``runs`` with a space and the given word added."""
        new = after_space[word]
        for byte in range(4):
            new ^= tables[length[word], byte, runs >> np.uint32(8 * byte) & np.uint32(255)]
        return new

    pairs = np.flatnonzero(words.joined)
    triples = np.flatnonzero(words.joined[:-1] & words.joined[1:])
    of_two = grown(alone[pairs], pairs + 1)
    of_three = grown(of_two[np.searchsorted(pairs, triples)], triples + 2)
    checksums = np.concatenate([alone, of_two, of_three])
    owners = np.concatenate([words.text, words.text[pairs], words.text[triples]])
    return owners, (checksums % np.uint32(BUCKETS)).astype(np.int64), n_words


def feature_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    def count(batches):
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for start, stop in by_size(batch.column(0)):
                totals += np.bincount(_feature_buckets(batch.column(0).slice(start, stop - start))[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(totals)], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    each = docs.select(F.col(text).cast("string")).mapInArrow(count, "bucket bigint, n bigint")
    for bucket, n in each.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's smoothed target share over its corpus share, rounded down."""
    in_all, in_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * in_all / ((s + 1) * in_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weighed(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of ``docs`` (``doc_id, text``)."""
    def weigh(batches):
        for batch in batches:
            for start, stop in by_size(batch.column(1)):
                part = batch.slice(start, stop - start)
                owner, bucket, n_words = _feature_buckets(part.column(1))
                # Sums of whole numbers far below 2 ** 53 are exact in doubles.
                weight = np.bincount(owner, gains[bucket], minlength=len(part)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n_words, pa.int64()), pa.array(np.bincount(owner, minlength=len(part)), pa.int64()),
                     pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"])

    return docs.mapInArrow(weigh, StructType([docs.schema["doc_id"], *[
        StructField(name, LongType()) for name in ("n_words", "n_features", "weight")]]))


def gumbel_noise(doc_id: Column, seed: int = 42) -> Column:
    """Thousandths of a Gumbel variate that depends on the id and the seed only, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    point = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.ln(-F.ln(point)))


def smallest_key(keys: DataFrame, k: int, seed: int = 0):
    """The ``k``-th smallest (from 1) of the distinct values of column ``key``, a struct, by quickselect.

    ``keys`` is a written table, as every round reads it twice.  It must hold ``k`` rows.
    """
    key, kind = F.col("key"), keys.schema["key"].dataType

    def literal(row) -> Column:
        return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, kind)])

    while True:
        picked = keys.orderBy(F.xxhash64("key", F.lit(seed)), "key").limit(PIVOTS).orderBy("key").collect()
        pivots = [literal(row["key"]) for row in picked]
        # Even places lie between two pivots, odd ones on a pivot.
        place = sum((F.when(key > p, 2).when(key == p, 1).otherwise(0) for p in pivots), F.lit(0))
        before = 0
        for at, n in sorted(map(tuple, keys.groupBy(place.alias("place")).count().collect())):
            if before + n >= k:
                break
            before += n
        if at % 2:
            return pivots[at // 2]
        k, seed = k - before, seed + 1
        if at > 0:
            keys = keys.where(key > pivots[at // 2 - 1])
        if at // 2 < len(pivots):
            keys = keys.where(key < pivots[at // 2])


def _ranked(winners: DataFrame) -> DataFrame:
    """``row, rank`` of ``winners`` in order of ``key``, sorted over the cluster."""
    # The upper bits of Spark's increasing ids number the partition, the lower ones the row in it.
    by_key = winners.repartitionByRange("key").sortWithinPartitions("key")
    placed = written(by_key.select("key.row", F.monotonically_increasing_id().alias("_at")), "drawn-documents")
    part, within = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(part.alias("_part")).count().select(
        "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    return placed.withColumn("_part", part).join(F.broadcast(before), "_part").select(
        "row", (F.col("_before") + within + 1).alias("rank"))


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42, min_words: int = MIN_WORDS,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw some: ``doc_id, n_words, n_features, weight, score, rank``.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn,
    rounded down: the highest scores, ties to the smaller id.  ``rank`` numbers them from 1
    and is null for all others.  Null and empty texts have no runs and weight 0.  Rows
    without an id come last among equal scores; of repeated rows each may be drawn.
    ``target`` needs a column ``text`` and may be empty.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    gains = bucket_gains(feature_counts(rows), feature_counts(target))
    scored = _weighed(rows, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    scored = written(scored.withColumn("row", F.monotonically_increasing_id()), "importance-scores")
    able = scored.where(F.col("n_words") >= min_words)
    n_drawn = able.count() * percent // 100
    if not n_drawn:
        return scored.drop("row").withColumn("rank", F.lit(None).cast("long"))
    keys = able.select(F.struct((-F.col("score")).alias("score"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row").alias("key"))
    ranks = _ranked(keys.where(F.col("key") <= smallest_key(keys, n_drawn)))
    return scored.join(ranks, "row", "left").drop("row")
