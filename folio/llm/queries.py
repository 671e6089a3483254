"""The operators of this package applied to whole tables of documents, pages and vectors.

Each function takes ``(spark, root)``, a session and a folder of ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import (byte_bpe, collocations, importance, mixing, near_duplicates, packing, quality, templates,
                       token_files, top_products, toxicity, urls, warc)
from folio.sources.scratch import written
from folio.sources.tables import read_table

LISTED_URLS = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

HELD_OUT_FOLDS = 5


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def line_templates(spark: SparkSession, root: str) -> DataFrame:
    """Every document without lines whose template recurs across documents."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return templates.drop_recurring_lines(docs)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near-duplicates."""
    return near_duplicates.near_duplicate_classes(read_table(spark, root, "documents"))


def web_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to compressed archives and read back what each record says."""
    return warc.read_archives(warc.write_archives(read_table(spark, root, "pages")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's statistics and whether weakly supervised rules keep it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    stats = written(quality.text_statistics(docs).drop("text"), "text-statistics")
    return quality.judge(stats, quality.fit_quality_model(stats)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score; one fifth of the ids is never used for learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0
    labels = read_table(spark, root, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host and path, the listed entry that decides, and the verdict."""
    listed = spark.createDataFrame(LISTED_URLS, "host string, path string, verdict string")
    return urls.judge_urls(read_table(spark, root, "pages").select("page_id", "url"), listed).drop("url")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return mixing.mix(docs, mixing.cycled_weights(docs)).select("doc_id", "size", "source_size", "target", "taken", "source")


def byte_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded to byte-level tokens and decoded again, as digests."""
    ranks = _tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode_texts(docs, ranks).drop("text")
    return byte_bpe.digests(byte_bpe.decode_ids(encoded, ranks))


def binary_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents to flat token files and read back where each lies."""
    path = _tokenizer_file("word_bpe_49k.json", tokenizers)
    return token_files.read_token_files(token_files.write_token_files(read_table(spark, root, "documents"), path))


def nearest_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    vectors = read_table(spark, root, "embeddings").select(
        F.col("vec_id").alias("id"), top_products.integer_vector(F.col("embedding")).alias("vector"))
    return top_products.top_products(vectors.where(F.col("id") % 100 == 0), vectors)


def frequent_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of every language whose words stand together most above chance."""
    return collocations.mine_phrases(read_table(spark, root, "documents"))


def resembling_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and a draw of five in a hundred by it."""
    docs, target = (read_table(spark, root, name) for name in ("documents", "benchmark"))
    return importance.draw_documents(docs, target).select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as packed training sequences and read back where each piece lies."""
    path = _tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)
    return packing.piece_digests(packing.pack_documents(read_table(spark, root, "documents"), path))
