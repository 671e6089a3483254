"""Documents as flat binary files of token ids.

Documents are sorted by id over the cluster, and each task writes one shard of three
flat little-endian files: ``.tokens`` holds the ids of its documents end to end (16 or
32 bits unsigned, by vocabulary size), ``.offsets`` one 64-bit start for each document
and the end, and ``.docs`` the 64-bit document ids.  Offsets count from the start of the
shard.  A table of shards lists the files with their base, the number of ids in all
shards before, from prefix sums over one row per shard.  So training code can map a
shard into memory and find any document by arithmetic.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.byte_bpe import by_size
from folio.llm.pieces import PieceEncoder, encode_words, strings, totals
from folio.llm.shared_files import mapped, new_name, output, table
from folio.sources.scratch import fresh_dir

SHARD = "shard int, n_docs bigint, n_tokens bigint, width int, path string"
NO_ID = np.iinfo(np.int64).min

# For each of a task's two tables of encoded strings.
KEPT_BYTES = 1 << 27

# Punctuation that ends a word; it holds no character that ends a special token.  Capitals
# beyond ASCII don't count as a word's end, as one of them gets a mark of its own in lower case.
TAIL = r"([\p{Ll}\p{Lt}\p{Lm}\p{Lo}\pNA-Z])([.,;:!?$*&#%]+)$"


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tuple[PieceEncoder, int]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.int32, int(counts.sum())), counts

    pieces = PieceEncoder(encode, KEPT_BYTES)

    def encode_cut(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Without the punctuation that ends them, most words have been met before.
        parts = pc.split_pattern(pc.replace_substring_regex(pa.array(words, pa.string()), TAIL, r"\1 \2"), " ")
        ids, counts = pieces(strings(parts.flatten()))
        return ids, totals(counts, pc.list_value_length(parts).to_numpy())

    return PieceEncoder(encode_cut, KEPT_BYTES), tokenizer.get_vocab_size()


def _encode(encoder: PieceEncoder, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, each closed by ``end_id``, and their numbers."""
    # The vocabulary drops white space between pieces, so words can be encoded apart.
    words = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
    ids, n = encode_words(encoder, words)
    return np.insert(ids, np.cumsum(n), end_id), n + 1


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str | None = None, end_id: int = 2,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write ``docs`` in ascending order of ``doc_id``; the table of shards, with ``base``.

    ``tokenizer_path`` names a tokenizer file that every executor can read, whose
    pieces cross neither white space nor the end of a word before punctuation.  ``folder`` defaults to a new one on the shared
    storage.  Null texts are empty documents; rows without an id come first.
    """
    spark = docs.sparkSession
    folder = folder or fresh_dir(spark, "tokens")

    def write(batches):
        encoder, size = _tokenizer(tokenizer_path)
        width = 2 if max(size, end_id + 1) <= 1 << 16 else 4
        path = new_name(f"{folder}/files", "shard")
        ids, counts = [], []
        with output(f"{path}.tokens") as out:
            for batch in batches:
                for start, stop in by_size(batch.column(1)):
                    part = batch.slice(start, stop - start)
                    flat, n = _encode(encoder, part.column(1), end_id)
                    out.write(flat.astype(f"<u{width}").tobytes())
                    ids.append(part.column(0).fill_null(NO_ID).to_numpy())
                    counts.append(n)
        if not counts:
            return
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        for kind, numbers in (("offsets", offsets), ("docs", np.concatenate(ids))):
            with output(f"{path}.{kind}") as out:
                out.write(numbers.astype("<i8").tobytes())
        yield table([{"shard": TaskContext.get().partitionId(), "n_docs": len(offsets) - 1, "n_tokens": int(offsets[-1]),
                      "width": width, "path": path}], pa.schema([("shard", pa.int32()), ("n_docs", pa.int64()),
                                                                 ("n_tokens", pa.int64()), ("width", pa.int32()), ("path", pa.string())]))

    rows = docs.select(F.col(doc_id).cast("long").alias("_id"), F.col(text).alias("_text"))
    (rows.repartitionByRange(F.col("_id").asc_nulls_first()).sortWithinPartitions(F.col("_id").asc_nulls_first())
     .mapInArrow(write, SHARD).write.parquet(f"{folder}/written"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = spark.read.schema(SHARD).parquet(f"{folder}/written")
    shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).cast("long")).write.parquet(f"{folder}/shards")
    return spark.read.schema(f"{SHARD}, base bigint").parquet(f"{folder}/shards")


def read_token_files(shards: DataFrame) -> DataFrame:
    """Every document of the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum is over the ids
    as little-endian unsigned 32-bit integers.
    """
    def read(batches):
        for batch in batches:
            for shard in batch.to_pylist():
                tokens = mapped(f"{shard['path']}.tokens", f"<u{shard['width']}")
                offsets, docs = mapped(f"{shard['path']}.offsets", "<i8"), mapped(f"{shard['path']}.docs", "<i8")
                sums = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64(), mask=docs == NO_ID), pa.array(offsets[:-1] + shard["base"], pa.int64()),
                     pa.array(np.diff(offsets), pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    each = shards.repartition(max(1, shards.count()))
    return each.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
