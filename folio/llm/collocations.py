"""Phrases whose words stand together more often than their parts would by chance.

Every word opens one window: itself and the words after it, as lead columns ``w1`` to
``w5``, padded where the sentence piece ends.  Only these longest windows are counted.
A ROLLUP over the columns then sums them to every shorter prefix, so one count of
windows gives the counts of all phrases of one to five words.

Most windows of a large corpus are unlike any other, but a phrase can't be frequent
unless each run of two and three words in it is.  First passes therefore count hashed
runs and mark the frequent ones in a bitmap of fixed size, and a window is padded from
the first run without a mark on.  A mark set by another run's hash only makes a window
longer, so the counts of frequent phrases stay exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.byte_bpe import by_size
from folio.llm.word_arrays import Words, byte_kinds, split_words
from folio.sources.scratch import written

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
SLICE_BYTES = 1 << 20
HELD_HASHES = 1 << 20
HELD_WINDOWS = 1 << 19
MARK_BITS = 26
BITMAP_BITS = 1 << 15

KINDS = byte_kinds(b" \t", b".,;:!?\n\x0b\x0c\r")
WINDOW = [f"w{i}" for i in range(1, MAX_WORDS + 1)]
PADDING = ""

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _later(values: np.ndarray, n: int) -> np.ndarray:
    """For each place the value ``n`` places on, or zero at the end."""
    return np.append(values[n:], np.zeros(min(n, len(values)), values.dtype))


def _runs(words: Words, langs: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For one, two and three words: a hash of the run from each word on, apart for each language, and whether it is one."""
    of_lang = pd.util.hash_array(langs, categorize=False)[words.text]
    each = pd.util.hash_array(words.distinct.to_numpy(zero_copy_only=False), categorize=False)[words.code] ^ of_lang
    hashes, is_run = each * _MIX, np.ones(len(each), bool)
    found = [(hashes, is_run)]
    for n in (1, 2):
        hashes = (hashes ^ hashes >> np.uint64(32)) * _MIX + _later(each, n)
        hashes, is_run = (hashes ^ hashes >> np.uint64(32)) * _MIX, is_run & _later(words.joined, n - 1)
        found.append((hashes, is_run))
    return found


def _sliced(batches):
    """Words and languages of the batches' texts (``lang, text``), in slices of bounded size."""
    for batch in batches:
        for start, stop in by_size(batch.column(1), SLICE_BYTES):
            part = batch.slice(start, stop - start)
            words = split_words(part.column(1), KINDS)
            if len(words.code):
                yield words, part.column(0).to_numpy(zero_copy_only=False)


def _is_marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - MARK_BITS)
    return marks[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1


def _marks(counts: DataFrame, min_count: int) -> np.ndarray:
    """A bitmap of the hashes that ``counts`` (``hash, n``) adds up to ``min_count``."""
    # The bitmap functions count from 1.
    mark = F.shiftrightunsigned("hash", 64 - MARK_BITS) + 1
    marked = (counts.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
              .groupBy(F.bitmap_bucket_number(mark).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("bits")))
    marks = np.zeros((1 << MARK_BITS) // 8, np.uint8)
    for part, bits in marked.collect():
        marks[(part - 1) * BITMAP_BITS // 8:part * BITMAP_BITS // 8] = np.frombuffer(bits, np.uint8)
    return marks


def _counted(slices):
    """Batches ``hash, n`` with the hashes of ``slices`` added up, about ``HELD_HASHES`` at a time."""
    held = []
    for hashes in slices:
        held.append(hashes)
        if sum(map(len, held)) >= HELD_HASHES:
            yield _tally(held)
            held = []
    if held:
        yield _tally(held)


def _tally(held: list[np.ndarray]) -> pa.RecordBatch:
    each, n = np.unique(np.concatenate(held), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(each.view(np.int64)), pa.array(n)], ["hash", "n"])


def frequent_marks(texts: DataFrame, min_count: int = MIN_COUNT) -> np.ndarray:
    """A bitmap with the hash of every run of one to three words found ``min_count`` times.

    Runs of three are counted only where both pairs in them are frequent.
    """
    def short(batches):
        yield from _counted(np.concatenate([hashes[is_run] for hashes, is_run in _runs(words, langs)[:2]])
                            for words, langs in _sliced(batches))

    marks = _marks(texts.mapInArrow(short, "hash bigint, n bigint"), min_count)
    shared = texts.sparkSession.sparkContext.broadcast(marks)

    def frequent_triples(words: Words, langs: np.ndarray) -> np.ndarray:
        _, (pairs, _), (hashes, is_run) = _runs(words, langs)
        frequent = _is_marked(shared.value, pairs)
        return hashes[is_run & frequent & _later(frequent, 1)]

    def long(batches):
        yield from _counted(frequent_triples(words, langs) for words, langs in _sliced(batches))

    return marks | _marks(texts.mapInArrow(long, "hash bigint, n bigint"), min_count)


def _windows(words: Words, langs: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
    """The distinct windows of a slice with their numbers."""
    within, pairs, triples = (is_run & _is_marked(marks, hashes) for hashes, is_run in _runs(words, langs))
    padding, columns = len(words.distinct), []
    for lead in range(MAX_WORDS):
        if lead:
            within = within & _later(pairs, lead - 1)
        if lead > 1:
            within = within & _later(triples, lead - 2)
        columns.append(np.where(within, _later(words.code, lead), padding).astype(np.int32))
    lang_code, lang_names = pd.factorize(langs)
    key, span = lang_code[words.text].astype(np.int64), len(lang_names)
    for column in columns:
        if span * (padding + 1) >= 1 << 63:
            seen, key = np.unique(key, return_inverse=True)
            span = len(seen)
        key, span = key * (padding + 1) + column, span * (padding + 1)
    _, first, n = np.unique(key, return_index=True, return_counts=True)
    names = pa.concat_arrays([words.distinct, pa.array([PADDING])])
    return pa.RecordBatch.from_arrays(
        [pa.array(langs[words.text[first]], pa.string()), *[names.take(pa.array(column[first])) for column in columns], pa.array(n)],
        ["lang", *WINDOW, "n"])


def _combined(batches):
    """``batches`` of windows with the numbers of equal ones added up, as far as ``HELD_WINDOWS`` rows allow."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) > HELD_WINDOWS:
            held = _added_up(held)
            if len(held[0]) > HELD_WINDOWS // 2:
                yield from held
                held = []
    yield from _added_up(held)


def _added_up(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    if not batches:
        return []
    names = ["lang", *WINDOW]
    table = pa.Table.from_batches(batches).group_by(names, use_threads=False).aggregate([("n", "sum")])
    return table.select([*names, "n_sum"]).rename_columns([*names, "n"]).combine_chunks().to_batches()


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, lang: str = "lang", text: str = "text") -> DataFrame:
    """``lang, words, n`` of every phrase of up to five words found at least ``min_count`` times.

    The row without words has the number of all words of its language.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("string").alias("text"))
    marks = docs.sparkSession.sparkContext.broadcast(frequent_marks(texts, min_count))

    def count(batches):
        yield from _combined(_windows(words, langs, marks.value) for words, langs in _sliced(batches))

    windows = texts.mapInArrow(count, ", ".join(["lang string", *[f"{w} string" for w in WINDOW], "n bigint"]))
    longest = windows.groupBy("lang", *WINDOW).agg(F.sum("n").alias("n"))
    prefixes = longest.rollup("lang", *WINDOW).agg(F.sum("n").alias("n")).where(F.col("lang").isNotNull())
    words = F.array_compact(F.array(*WINDOW))
    return (prefixes.select("lang", words.alias("words"), "n")
            .where(~F.array_contains("words", PADDING) & ((F.size("words") == 0) | (F.col("n") >= min_count))))


def _scored(counts: DataFrame) -> DataFrame:
    """Every phrase of two words or more with its lowest-scoring cut: ``lang, words, phrase, a, k, l, r, n, score``."""
    phrases = counts.select("lang", F.array_join("words", " ").alias("phrase"), "n")
    total = phrases.where("phrase = ''").select("lang", F.col("n").alias("total"))
    cuts = (counts.where(F.size("words") > 1).select("lang", "words", F.col("n").alias("a"),
                                                     F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
            .withColumn("_first", F.expr("array_join(slice(words, 1, k), ' ')"))
            .withColumn("_rest", F.expr("array_join(slice(words, k + 1, size(words)), ' ')")))
    parts = (cuts.join(phrases.select("lang", F.col("phrase").alias("_first"), F.col("n").alias("l")), ["lang", "_first"])
             .join(phrases.select("lang", F.col("phrase").alias("_rest"), F.col("n").alias("r")), ["lang", "_rest"])
             .join(total, "lang"))
    # Products need up to 38 digits.
    score = F.expr("(1000 * cast(a as decimal(38, 0)) * total) div (cast(l as decimal(38, 0)) * r)")
    lowest = parts.groupBy("lang", "words").agg(F.min(F.struct(score.alias("score"), "k", "l", "r", "a", "total")).alias("_cut"))
    return lowest.select("lang", "words", F.array_join("words", " ").alias("phrase"), "_cut.a", "_cut.l", "_cut.r",
                         F.col("_cut.total").alias("n"), "_cut.score")


def _inner_phrases(counts: DataFrame) -> DataFrame:
    """Every phrase inside a longer one, with the count of the most frequent such: ``lang, phrase, longer``."""
    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), m -> "
                   "transform(sequence(1, size(words) - m + 1), i -> array_join(slice(words, i, m), ' '))))")
    return (counts.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "n")
            .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, covered_percent: int = 100,
                 lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``top`` phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has two to five words and is found ``a >= min_count`` times.  Cut in two,
    its parts are found ``l`` and ``r`` times among ``n`` words; of all cuts the one with
    the lowest score ``1000 * a * n / (l * r)`` counts, then the first.  Phrases inside a
    longer one that has ``covered_percent`` of their count are left out.

    Texts in no language count as ``und``; null and empty texts have no words, and
    repeated rows count each time.
    """
    counts = written(phrase_counts(docs, min_count, lang, text), "phrase-counts")
    scored = _scored(counts).join(_inner_phrases(counts), ["lang", "phrase"], "left")
    kept = scored.where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
