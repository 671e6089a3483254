"""From raw documents to token ids: filter, clean, deduplicate, mix and encode.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame that the next one reads
from Parquet.  All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import byte_bpe, mixing, near_duplicates, quality, templates
from folio.sources.scratch import written
from folio.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the weakly supervised quality rules keep."""
    whole = docs.select("text", F.struct("*").alias("_document"))
    # Written, so that fitting and judging measure each text only once.
    stats = written(quality.text_statistics(whole).drop("text"), "text-statistics")
    return quality.judge(stats, quality.fit_quality_model(stats)).where("kept").select("_document.*")


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines whose template recurs across them."""
    return templates.drop_recurring_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.mixed_documents(docs, mixing.cycled_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document's byte-level token ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_texts(docs, ranks).drop("text")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_recurring_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("byte tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in order over the documents table."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
