"""Near-duplicate documents by ProbMinHash signatures.

A document is its five-word shingles, weighted by the logarithm of how often each
occurs.  Every shingle starts a Poisson process whose rate is its weight; each arrival falls into a
random register, and a register keeps the shingle that arrives first.  A shingle stops
once its next arrival would come later than all registers' current ones.  Two documents
agree in a register with a probability equal to their probability Jaccard similarity.

Registers form bands, and documents that agree in a whole band are candidates.  In each
band all of them are compared with one member, the one that shares most bands with
others: in a group of edited copies that is the text closest to the original.  Members
left apart from it elect more to compare with, until a round joins no more classes.  So a group of n
copies costs about n comparisons, not n * n, and no group is gathered in one task.
At last every member outside a band's largest class is compared with all members of
other classes, block by block, so no pair of candidates stays apart unverified.
Candidates are verified by the Jaccard similarity of their whole shingle sets, and links
join documents to classes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.words import words
from folio.operators.components import connected_components
from folio.sources.scratch import written

SHINGLE_WORDS = 5
BANDS, ROWS = 24, 5
SIMILARITY = 0.8
LATER_HUBS = 8
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 1 << 20
COLUMNS = 4096
BATCH_WORDS = 1 << 19

_GOLDEN = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: Column) -> Column:
    """A hash for every word; texts of one to four words are padded to one whole shingle."""
    own = F.transform(words(text), lambda w: F.xxhash64(w))
    short = (F.size(own) > 0) & (F.size(own) < SHINGLE_WORDS)
    return F.when(short, F.slice(F.concat(own, F.array_repeat(F.lit(0).cast("long"), SHINGLE_WORDS)), 1, SHINGLE_WORDS)).otherwise(own)


def shingles(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(document, shingle, count)`` of the documents whose word hashes lie between ``offsets``."""
    n = np.maximum(np.diff(offsets) - SHINGLE_WORDS + 1, 0)
    ends = np.cumsum(n)
    start = np.arange(ends[-1] if len(ends) else 0) + np.repeat(offsets[:-1] - (ends - n), n)
    shingle = np.zeros(len(start), np.uint64)
    for k in range(SHINGLE_WORDS):
        shingle = _mix(shingle * np.uint64(3) + hashes[start + k])
    document = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((shingle, document))
    document, shingle = document[order], shingle[order]
    first = np.flatnonzero(np.concatenate([[True], (document[1:] != document[:-1]) | (shingle[1:] != shingle[:-1])]) if len(order) else [])
    first = first.astype(np.int64)
    return document[first], shingle[first], np.diff(np.concatenate([first, [len(order)]]))


def signatures(document: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_documents: int, registers: int = BANDS * ROWS) -> np.ndarray:
    """The shingle that each register of each document keeps, as ``(n_documents, registers)``."""
    earliest = np.full(n_documents * registers, np.inf)
    keeps = np.zeros(n_documents * registers, np.uint64)
    active, arrival, turn = np.arange(len(document)), np.zeros(len(document)), 0
    while len(active):
        turn += 1
        draw = _mix(shingle[active] + np.uint64(turn * _GOLDEN % 2**64))
        uniform = ((draw >> np.uint64(32)).astype(np.float64) + 0.5) / 2**32
        arrival = arrival - np.log(uniform) / weight[active]
        register = ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(registers) >> np.uint64(32)).astype(np.int64)
        at = document[active] * registers + register
        early = np.flatnonzero(arrival < earliest[at])
        np.minimum.at(earliest, at[early], arrival[early])
        wins = early[earliest[at[early]] == arrival[early]]
        keeps[at[wins]] = shingle[active[wins]]
        open_documents, place = np.unique(document[active], return_inverse=True)
        latest = earliest.reshape(n_documents, registers)[open_documents].max(axis=1)
        going = arrival < latest[place]
        active, arrival = active[going], arrival[going]
    return keeps.reshape(n_documents, registers)


def _slices(offsets: np.ndarray):
    """Runs of documents of about ``BATCH_WORDS`` words, at least one document each."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BATCH_WORDS, "right")) - 1)
        yield start, stop
        start = stop


def _banded(batches):
    """Arrow batches of ``key, hashes`` to ``key, bands``; documents without words have no bands."""
    for batch in batches:
        lists = batch.column(1)
        offsets, flat = lists.offsets.to_numpy().astype(np.int64), lists.values.to_numpy(zero_copy_only=False).view(np.uint64)
        for start, stop in _slices(offsets):
            own = offsets[start:stop + 1]
            document, shingle, weight = shingles(flat, own)
            kept = signatures(document, shingle, 1 + np.log(weight), stop - start).reshape(stop - start, BANDS, ROWS)
            band = np.arange(BANDS, dtype=np.uint64)[None, :] * np.ones((stop - start, 1), np.uint64)
            for row in range(ROWS):
                band = _mix(band * np.uint64(3) + kept[:, :, row])
            held = np.diff(own) > 0
            ends = np.concatenate([[0], np.cumsum(held * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, stop - start), pa.ListArray.from_arrays(ends, pa.array(band[held].ravel().view(np.int64)))],
                ["key", "bands"])


def _shingled(batches):
    """Arrow batches of ``key, hashes`` to ``key, shingles``, each shingle once."""
    for batch in batches:
        lists = batch.column(1)
        offsets, flat = lists.offsets.to_numpy().astype(np.int64), lists.values.to_numpy(zero_copy_only=False).view(np.uint64)
        for start, stop in _slices(offsets):
            document, shingle, _ = shingles(flat, offsets[start:stop + 1])
            ends = np.searchsorted(document, np.arange(stop - start + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start),
                                              pa.ListArray.from_arrays(ends, pa.array(shingle.view(np.int64)))], ["key", "shingles"])


def _shingle_sets(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """``key, shingles`` of the texts in ``keys``; copies of a text are merged before they are shuffled."""
    chosen = texts.dropDuplicates(["key"]).join(keys, "key", "left_semi")
    return written(chosen.select("key", word_hashes(F.col("text")).alias("hashes"))
                   .mapInArrow(_shingled, "key binary, shingles array<bigint>"), "candidate-shingles")


def _links(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a, b`` of text keys whose shingle sets have a Jaccard similarity of ``threshold`` or more."""
    both = (pairs.join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("_a")), "a")
            .join(sets.select(F.col("key").alias("b"), F.col("shingles").alias("_b")), "b"))
    common = both.withColumn("_common", F.size(F.array_intersect("_a", "_b"))).withColumn("_all", F.size("_a") + F.size("_b") - F.col("_common"))
    return common.where((F.col("_common") > 0) & (F.col("_common") >= threshold * F.col("_all"))).select("a", "b")


def common_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left has in common with each on the right."""
    def placed(sets):
        flat, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        order = np.argsort(flat)
        flat, row = flat[order], row[order]
        held = np.isin(flat, shared)
        return np.searchsorted(shared, flat[held]), row[held]

    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    sides = [(len(sets), *placed(sets)) for sets in (left, right)]
    common = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared), COLUMNS):
        held = []
        for n, column, row in sides:
            own = slice(*np.searchsorted(column, [start, start + COLUMNS]))
            held.append(np.zeros((n, min(COLUMNS, len(shared) - start)), np.float32))
            held[-1][row[own], column[own] - start] = 1
        common += (held[0] @ held[1].T).astype(np.int64)
    return common


def _joined(threshold: float):
    def joined(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype=object)
        common = common_shingles(list(left["shingles"]), list(right["shingles"]))
        total = left["shingles"].map(len).to_numpy()[:, None] + right["shingles"].map(len).to_numpy()[None, :] - common
        a, b = np.nonzero((common > 0) & (common >= threshold * total) & (left["own"].to_numpy()[:, None] != right["own"].to_numpy()[None, :]))
        return pd.DataFrame({"a": left["own"].to_numpy()[a], "b": right["own"].to_numpy()[b]}).drop_duplicates()
    return joined


def _class_links(members: DataFrame, classes: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``a, b``: classes that hold two similar texts of the same band; a text without links is its own class."""
    own = classes.select(F.col("node").alias("key"), F.col("component").alias("_own"))
    placed = written(members.select("band", "key").join(sets.select("key", F.size("shingles").alias("size")), "key")
                     .join(own, "key", "left").select("band", "key", "size", F.coalesce("_own", "key").alias("own")), "band-classes")

    def blocks(n: str, size: str) -> Column:
        return F.ceil(F.greatest(F.col(n) / BLOCK_TEXTS, F.col(size) / BLOCK_SHINGLES))

    several = (placed.groupBy("band", "own").agg(F.count("*").alias("n"), F.sum("size").alias("size")).groupBy("band")
               .agg(F.sum("n").alias("n"), F.sum("size").alias("size"), F.max(F.struct("n", "own", "size")).alias("main"))
               .where(F.col("n") > F.col("main.n")).withColumn("_n", F.col("n") - F.col("main.n")).withColumn("_size", F.col("size") - F.col("main.size"))
               .select("band", F.col("main.own").alias("main"), blocks("_n", "_size").alias("rows"), blocks("n", "size").alias("columns")))
    split = placed.drop("size").join(several, "band")

    def dealt(texts: DataFrame, by: str, across: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{across}s") - 1))
        cells = texts.select("band", "key", "own", F.pmod(F.xxhash64("key"), F.col(f"{by}s")).alias(by), every.alias(across))
        # New columns, as both sides come from the same table.
        return cells.join(sets, "key").select("band", "row", "column", "own", "shingles").toDF(
            *[f"{by}_{c}" for c in ("band", "row", "column")], "own", "shingles").groupBy(*[f"{by}_{c}" for c in ("band", "row", "column")])

    return (dealt(split.where("own <> main"), "row", "column").cogroup(dealt(split, "column", "row"))
            .applyInPandas(_joined(threshold), "a binary, b binary").distinct())


def duplicate_texts(docs: DataFrame, threshold: float = SIMILARITY, text: str = "text") -> DataFrame:
    """``key, component`` for every text that has a near-duplicate of another wording.

    ``key`` is the binary MD5 of the text, so exact copies are one text from the start.
    """
    key = F.unhex(F.md5(F.col(text)))
    texts = docs.where(F.col(text).isNotNull()).select(key.alias("key"), F.col(text).alias("text"))
    banded = texts.select("key", word_hashes(F.col("text")).alias("hashes")).mapInArrow(_banded, "key binary, bands array<bigint>")
    bands = written(banded.groupBy("key").agg(F.first("bands").alias("bands")), "text-bands").select("key", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = written(bands.join(shared, "band"), "shared-bands")
    standing = members.groupBy("key").agg(F.sum("n").alias("standing"))
    apart = written(members.join(standing, "key").select("band", "key", "standing"), "band-members")
    sets = _shingle_sets(texts, standing.select("key"))
    links, before, orders = None, 0, [F.col("standing")]
    while True:
        elected = F.array(*[F.max(F.struct(order.alias("order"), F.col("key")))["key"] for order in orders])
        hubs = apart.groupBy("band").agg(F.count("*").alias("n"), F.array_distinct(elected).alias("hubs")).where("n > 1").drop("n")
        tied = written(apart.join(hubs, "band"), "band-hubs")
        pairs = tied.select("key", F.explode("hubs").alias("hub")).where("key <> hub")
        found = written(_links(pairs.select(F.least("key", "hub").alias("a"), F.greatest("key", "hub").alias("b")).distinct(), sets, threshold), "links")
        links = found if links is None else stars.union(found)
        classes = written(connected_components(links), "text-classes")
        # Every class of m texts saves m - 1 of them, so this number grows whenever classes join.
        joined = classes.where("node <> component").count()
        if joined == before:
            break
        before = joined
        stars = classes.select(F.col("node").alias("a"), F.col("component").alias("b"))
        own = classes.select(F.col("node").alias("key"), F.col("component").alias("_own"))
        of_hub = classes.select(F.col("node").alias("_first"), F.col("component").alias("_hub"))
        apart = written(tied.where(~F.array_contains("hubs", F.col("key"))).withColumn("_first", F.col("hubs")[0])
                        .join(own, "key", "left").join(of_hub, "_first", "left")
                        .where(F.coalesce("_own", "key") != F.coalesce("_hub", "_first")).select("band", "key", "standing"), "band-members")
        if apart.isEmpty():
            break
        orders = [F.col("standing"), *[F.xxhash64("key", F.lit(i)) for i in range(LATER_HUBS - 1)]]
    found = written(_class_links(members, classes, sets, threshold), "class-links")
    if not found.isEmpty():
        stars = classes.select(F.col("node").alias("a"), F.col("component").alias("b"))
        classes = written(connected_components(stars.union(found)), "text-classes")
    return classes.select(F.col("node").alias("key"), "component")


def _representatives(docs: DataFrame, classes: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``key, class_id, class_key, n``: each text's class, named by its smallest document id."""
    copies = (docs.where(F.col(text).isNotNull()).groupBy(F.unhex(F.md5(F.col(text))).alias("key"))
              .agg(F.min(doc_id).alias("_first"), F.count("*").alias("_n")))
    grouped = written(copies.join(classes, "key", "left").withColumn("component", F.coalesce("component", "key")), "text-copies")
    named = grouped.groupBy("component").agg(
        F.min(F.struct(F.col("_first").isNull().alias("_none"), F.col("_first"), F.col("key"))).alias("_best"), F.sum("_n").alias("class_size"))
    return grouped.join(named, "component").select("key", F.col("_best._first").alias("class_id"), F.col("_best.key").alias("class_key"), "class_size")


def near_duplicate_classes(docs: DataFrame, threshold: float = SIMILARITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, class_id, class_size`` for every row of ``docs``.

    Documents linked by a similarity of at least ``threshold``, directly or through
    others, share the smallest id among them as their class.  Texts without words are
    similar only if equal.  A null text is in a class of its own.
    """
    classes = _representatives(docs, duplicate_texts(docs, threshold, text), doc_id, text).drop("class_key")
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.unhex(F.md5(F.col(text))).alias("key"))
    return keyed.join(classes, "key", "left").select(
        "doc_id", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"))


def drop_near_duplicates(docs: DataFrame, threshold: float = SIMILARITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest id.

    Rows with a null text stay.
    """
    classes = _representatives(docs, duplicate_texts(docs, threshold, text), doc_id, text)
    kept = classes.where("key = class_key").select(F.col("key").alias("_key"), F.col("class_id").alias("_id"))
    key = F.unhex(F.md5(F.col(text)))
    first = docs.withColumn("_own", key).join(kept, (F.col("_own") == F.col("_key")) & F.col(doc_id).eqNullSafe(F.col("_id")))
    return docs.where(F.col(text).isNull()).unionByName(first.dropDuplicates(["_key", "_id"]).select(*[docs[c] for c in docs.columns]))
