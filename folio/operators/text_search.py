"""Keyword search with BM25 scores.

Only words that some query asks for leave the texts, each with its number in the text, so
what is shuffled follows the queries and not the length of the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# How fast repeats of a word stop to count, and how much long texts are marked down.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def words_of(text: Column | str) -> Column:
    """Runs of letters, combining marks and decimal digits of any script, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), 1)


def rank_texts(queries: DataFrame, texts: DataFrame, k: int = 10) -> DataFrame:
    """``probe_id, rank, book_id, score``: the ``k`` texts that match each query best.

    ``queries`` has ``probe_id, query_text`` and ``texts`` has ``book_id, text``.  Repeated
    words, case and order of a query don't matter; texts without any of its words have no row.
    """
    asked = queries.select("probe_id", F.explode(F.array_distinct(words_of("query_text"))).alias("word"))
    split = texts.select("book_id", words_of("text").alias("words")).withColumn("size", F.size("words"))
    totals = split.agg(F.count("*").alias("n_texts"), F.avg("size").alias("mean_size"))
    held = (split.select("book_id", "size", F.explode("words").alias("word")).join(asked.select("word").distinct(), "word", "left_semi")
            .groupBy("book_id", "size", "word").agg(F.count("*").alias("f")))
    frequency = held.groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.ln(1 + (F.col("n_texts") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    damped = F.col("f") + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("size") / F.col("mean_size"))
    scored = (held.join(frequency, "word").join(asked, "word").crossJoin(F.broadcast(totals))
              .groupBy("probe_id", "book_id").agg(F.round(F.sum(rarity * (SATURATION + 1) * F.col("f") / damped), 6).alias("score")))
    best = Window.partitionBy("probe_id").orderBy(F.desc("score"), "book_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("probe_id", "rank", "book_id", "score")
