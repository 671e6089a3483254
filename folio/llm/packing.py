"""Packing documents into training sequences of equal length and similar cost.

A piece of ``n`` tokens costs its length plus a share of its square, as attention
compares every token with those before it.  Each task gathers documents up to a number
of tokens and opens as many sequences as these fill.  Documents are assigned in
descending order, each whole to the cheapest sequence that has room for it.  What finds
no room whole is cut to fill the gaps that are left, so every sequence is full.

Tokens left over go on to the task's next round.  At its end they fill sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from folio.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, read_ranks
from folio.sources.scratch import written

SEQUENCE_TOKENS = 2048
ROUND_TOKENS = 1 << 20
MODEL_WIDTH = 1024
ROWS_AT_ONCE = 4096


@lru_cache(maxsize=1)
def _encoder(ranks_path: str) -> Callable[[str], np.ndarray]:
    import tiktoken

    ranks = read_ranks(ranks_path)
    library = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        try:
            return library.encode_to_numpy(text)
        except ValueError:
            # The library can't split very long runs of white space.
            return ByteBpe(ranks_path).encode(pa.array([text]))[0]

    return encode


def cost(tokens, width: int = MODEL_WIDTH):
    """What a piece costs to train on, in tokens: a layer's attention over ``tokens`` takes ``tokens / (6 * width)`` of its other work."""
    return tokens + tokens * tokens / (6 * width)


class Piece(NamedTuple):
    """``length`` tokens of document ``doc`` of a round, from ``start`` on."""

    doc: int
    start: int
    length: int


def assign(pieces: list[Piece], rooms: list[int], width: int = MODEL_WIDTH) -> tuple[list[list[Piece]], list[Piece]]:
    """The pieces of every sequence, and those left over when all ``rooms`` are full.

    ``rooms`` are the lengths of the sequences.  Only pieces that fit nowhere whole are cut.
    """
    sequences: list[list[Piece]] = [[] for _ in rooms]
    room, spent = np.array(rooms, np.int64), np.zeros(len(rooms))
    homeless = []
    for piece in sorted(pieces, key=lambda p: -p.length):
        open_ = np.flatnonzero(room >= piece.length)
        if not len(open_):
            homeless.append(piece)
            continue
        at = open_[spent[open_].argmin()]
        sequences[at].append(piece)
        room[at] -= piece.length
        spent[at] += cost(piece.length, width)
    gaps = iter(np.flatnonzero(room)[np.argsort(spent[room > 0], kind="stable")].tolist())
    at, left = next(gaps, None), []
    for doc, start, length in homeless:
        while length and at is not None:
            n = min(length, int(room[at]))
            sequences[at].append(Piece(doc, start, n))
            room[at] -= n
            start, length = start + n, length - n
            if not room[at]:
                at = next(gaps, None)
        if length:
            left.append(Piece(doc, start, length))
    return sequences, left


class _Round:
    """Documents waiting for their sequences: the pieces to place and the tokens they come from."""

    def __init__(self, size: int):
        self.size, self.docs, self.pieces, self.tokens = size, [], [], 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.docs.append((doc_id, 0, len(ids), ids))
        # Whole sequences first, the rest of the document after them.
        self.pieces += [Piece(len(self.docs) - 1, at, min(self.size, len(ids) - at)) for at in range(0, len(ids), self.size)]
        self.tokens += len(ids)

    def place(self, rooms: list[int]):
        """Rows ``doc_id, start, ids, doc_tokens, sequence, offset``; what is left over stays."""
        sequences, left = assign(self.pieces, rooms)
        for number, pieces in enumerate(sequences):
            offset = 0
            for doc, start, length in pieces:
                doc_id, first, n, ids = self.docs[doc]
                yield doc_id, first + start, ids[start:start + length].astype("<u4").tobytes(), n, number, offset
                offset += length
        # Copies let go of the tokens that have found their place.
        kept = [(self.docs[doc], start, length) for doc, start, length in left]
        self.docs = [(doc_id, first + start, n, ids[start:start + length].copy()) for (doc_id, first, n, ids), start, length in kept]
        self.pieces = [Piece(i, 0, len(doc[3])) for i, doc in enumerate(self.docs)]
        self.tokens = sum(p.length for p in self.pieces)


def _powers_of_two(n: int) -> list[int]:
    return [1 << bit for bit in reversed(range(n.bit_length())) if n >> bit & 1]


def pack_documents(docs: DataFrame, ranks_path: str, end_id: int = 1, size: int = SEQUENCE_TOKENS,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The packed sequences of ``docs`` as a written table with one row per piece of a document.

    Columns: ``doc_id``; ``start``, the document's tokens before the piece; ``ids``, its
    token ids as little-endian unsigned 32-bit integers; ``doc_tokens``; ``sequence_id``
    and the piece's ``offset`` there.  A document's tokens are those of the
    byte-level vocabulary in ``ranks_path``, which every executor can read, closed by
    ``end_id``; a null or empty text has only that.  A special token's name in a text is
    ordinary text.  Rows without an id and repeated rows
    are packed like all others.  ``size`` must be a power of two.

    Sequences hold documents that lie near each other in ``docs``; shuffle a sorted table first.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    schema = StructType([rows.schema["doc_id"], StructField("start", LongType()), StructField("ids", BinaryType()),
                         *[StructField(name, LongType()) for name in ("doc_tokens", "sequence_id", "offset")]])

    def pack(batches):
        encode, waiting, kind = _encoder(ranks_path), _Round(size), None
        next_id = TaskContext.get().partitionId() << 40

        def placed(rooms: list[int]):
            nonlocal next_id
            rows = []
            for *row, number, offset in waiting.place(rooms):
                rows.append((*row, next_id + number, offset))
                if len(rows) == ROWS_AT_ONCE:
                    yield _batch(rows, kind)
                    rows = []
            if rows:
                yield _batch(rows, kind)
            next_id += len(rooms)

        for batch in batches:
            kind = batch.schema.field(0).type
            for id_, text in zip(*batch.columns):
                waiting.add(id_.as_py(), np.append(encode(text.as_py() or "").astype(np.int32), np.int32(end_id)))
                if waiting.tokens >= ROUND_TOKENS:
                    yield from placed([size] * (waiting.tokens // size))
        if waiting.tokens:
            yield from placed([size] * (waiting.tokens // size) + _powers_of_two(waiting.tokens % size))

    return written(rows.mapInArrow(pack, schema), "packed-sequences")


def _batch(rows: list[tuple], doc_id: pa.DataType) -> pa.RecordBatch:
    kinds = (doc_id, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                      ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])


def piece_digests(packed: DataFrame) -> DataFrame:
    """``packed`` with each piece's length and the checksum of its ids instead of the ids."""
    return packed.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
