"""Byte-level BPE encoding and decoding with a table of token ranks.

A text is cut into pieces by the vocabulary's split pattern.  The distinct pieces of
a batch are laid out as padded numpy matrices, one for each range of lengths, with a
row of byte tokens for every piece.  In each round every row merges its leftmost pair
of minimum rank; ranks come from a hashed table of pairs, and rows with nothing left
to merge leave the matrix.  The result is what merging each piece by itself gives.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from folio.llm.pieces import PieceEncoder, encode_words, taken, totals

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

WORD_END = r"([\pL\pN\pP\pS]) ([\pL\pN\pP\pS])"

NONE = np.int32(2**31 - 1)
MATRIX_CELLS = 1 << 20
LONG_PIECE = 512
BATCH_CHARS = 1 << 22
DECODED_AT_ONCE = 1 << 19


def spaced_words(texts: pa.Array) -> pa.ListArray:
    """Texts cut before single spaces between two visible characters, where pieces end in any case."""
    marks = (mark for mark in map(chr, range(9)) if not pc.any(pc.match_substring(texts, mark)).as_py())
    mark = next(marks, None)
    if mark is None:
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32), texts)
    return pc.split_pattern(pc.replace_substring_regex(texts, WORD_END, rf"\1{mark} \2"), mark)


class PairTable:
    """Ranks of mergeable token pairs in an open-addressing hash table."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray):
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        self._bits = max(4, int(np.ceil(np.log2(len(keys) * 4 + 1))))
        self._keys = np.full(1 << self._bits, np.uint64(2**64 - 1))
        self._ranks = np.full(1 << self._bits, NONE)
        slot, waiting = self._slot(keys), np.arange(len(keys))
        while len(waiting):
            free = self._keys[slot[waiting]] == np.uint64(2**64 - 1)
            self._keys[slot[waiting[free]]] = keys[waiting[free]]
            placed = self._keys[slot[waiting]] == keys[waiting]
            self._ranks[slot[waiting[placed]]] = rank[waiting[placed]]
            waiting = waiting[~placed]
            slot[waiting] = (slot[waiting] + 1) & (len(self._keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``NONE`` where it doesn't merge or either side is padding (-1)."""
        shape = left.shape
        keys = ((left.astype(np.int64).ravel() << 32) | (right.astype(np.int64).ravel() & 0xFFFFFFFF)).view(np.uint64)
        slot = self._slot(keys)
        found = self._keys[slot]
        ranks = np.where(found == keys, self._ranks[slot], NONE)
        open_ = np.flatnonzero((found != keys) & (found != np.uint64(2**64 - 1)))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & (len(self._keys) - 1)
            found = self._keys[slot[open_]]
            hit = found == keys[open_]
            ranks[open_[hit]] = self._ranks[slot[open_[hit]]]
            open_ = open_[~hit & (found != np.uint64(2**64 - 1))]
        return np.where((left.ravel() < 0) | (right.ravel() < 0), NONE, ranks).reshape(shape)


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a vocabulary file, which has one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """A byte-level BPE vocabulary."""

    def __init__(self, ranks_path: str, pattern: str = SPLIT_PATTERN):
        self.ranks = read_ranks(ranks_path)
        self._split = regex.compile(pattern).findall
        self._byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(self.ranks[token[:i]], self.ranks[token[i:]], rank) for token, rank in self.ranks.items()
                 for i in range(1, len(token)) if token[:i] in self.ranks and token[i:] in self.ranks]
        self._pairs = PairTable(*np.array(pairs, np.int32).reshape(-1, 3).T)
        self._pieces = PieceEncoder(self._encode_pieces)
        self._words = PieceEncoder(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of ids of each text; null texts have none."""
        return encode_words(self._words, spaced_words(texts.fill_null("")))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        split = [self._split(word) for word in words]
        ids, counts = self._pieces(list(chain.from_iterable(split)))
        return ids, totals(counts, list(map(len, split)))

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        raw = [piece.encode("utf-8") for piece in pieces]
        encoded: list[np.ndarray | None] = [None] * len(raw)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(raw):
            whole = self.ranks.get(piece)
            if whole is not None:
                encoded[i] = np.array([whole], np.int32)
            elif len(piece) > LONG_PIECE:
                encoded[i] = self._merge_long(self._byte_ids[np.frombuffer(piece, np.uint8)])
            else:
                by_width.setdefault((len(piece) + 3) // 4 * 4, []).append(i)
        for width, rows in by_width.items():
            step = max(1, MATRIX_CELLS // width)
            for at in range(0, len(rows), step):
                part = rows[at:at + step]
                flat = np.frombuffer(b"".join(raw[i] for i in part), np.uint8)
                sizes = np.array([len(raw[i]) for i in part])
                matrix = np.full((len(part), width), -1, np.int32)
                matrix[np.arange(width) < sizes[:, None]] = self._byte_ids[flat]
                for i, row in zip(part, self._merge(matrix)):
                    encoded[i] = row
        return (np.concatenate(encoded) if encoded else np.zeros(0, np.int32)), np.array([len(x) for x in encoded], np.int64)

    def _merge(self, matrix: np.ndarray) -> list[np.ndarray]:
        """The rows after all merges, without padding."""
        done: list[np.ndarray | None] = [None] * len(matrix)
        rows, ranks = np.arange(len(matrix)), self._pairs(matrix[:, :-1], matrix[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)
            each = np.arange(len(rows))
            best = ranks[each, at]
            over = best == NONE
            if over.any():
                lengths = (matrix[over] >= 0).sum(axis=1)
                for i, row, n in zip(rows[over], matrix[over], lengths):
                    done[i] = row[:n]
                rows, matrix, ranks, at, best = rows[~over], matrix[~over], ranks[~over], at[~over], best[~over]
                each = np.arange(len(rows))
                if not len(rows):
                    break
            width = matrix.shape[1]
            matrix[each, at] = best
            # Close the gap that the right half of each merged pair leaves.
            matrix = matrix[np.arange(width) != at[:, None] + 1].reshape(len(rows), width - 1)
            ranks = ranks[np.arange(width - 1) != at[:, None]].reshape(len(rows), width - 2)
            if width == 2:
                ranks = np.full((len(rows), 1), NONE)
                continue
            left = at > 0
            ranks[each[left], at[left] - 1] = self._pairs(matrix[each[left], at[left] - 1], best[left])
            right = at < width - 2
            ranks[each[right], at[right]] = self._pairs(best[right], matrix[each[right], at[right] + 1])
        return done

    def _merge_long(self, row: np.ndarray) -> np.ndarray:
        """One very long piece: each round merges every occurrence of its minimum-rank pair.

        Merging them one by one gives the same, as a merge only makes pairs of higher rank.
        """
        while len(row) > 1:
            ranks = self._pairs(row[:-1], row[1:])
            best = ranks.min()
            if best == NONE:
                break
            at = np.flatnonzero(ranks == best)
            # Of overlapping occurrences (as in "aaa") every other one merges, from the left.
            run = np.concatenate([[0], np.cumsum(np.diff(at) > 1)])
            at = at[(at - at[np.searchsorted(run, run)]) % 2 == 0]
            row = row.copy()
            row[at] = best
            row = np.delete(row, at + 1)
        return row


class TokenBytes:
    """The bytes of every token end to end, all that decoding needs of a vocabulary."""

    def __init__(self, ranks_path: str):
        tokens = {rank: token for token, rank in read_ranks(ranks_path).items()}
        each = [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]
        self._bytes = np.frombuffer(b"".join(each), np.uint8)
        self._starts = np.concatenate([[0], np.cumsum(list(map(len, each)))])

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes that each list of ``ids`` stands for; a null list gives none."""
        each = ids.flatten().to_numpy()
        # In steps, as the numbers that find a byte take eight times its room.
        parts = [taken(self._bytes, self._starts, each[at:at + DECODED_AT_ONCE]) for at in range(0, len(each), DECODED_AT_ONCE)]
        flat, sizes = (np.concatenate(x) for x in zip((self._bytes[:0], self._starts[:0]), *parts))
        ends = np.cumsum(totals(sizes, pc.list_value_length(ids).fill_null(0).to_numpy()))
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        return pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])


@lru_cache(maxsize=1)
def _vocabulary(ranks_path: str, pattern: str) -> ByteBpe:
    return ByteBpe(ranks_path, pattern)


@lru_cache(maxsize=1)
def _token_bytes(ranks_path: str) -> TokenBytes:
    return TokenBytes(ranks_path)


def _appended(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, name])


def by_size(values: pa.Array, most: int = BATCH_CHARS):
    """Slices ``(start, stop)`` of about ``most`` bytes or list items, so that memory follows neither row count nor length."""
    measure = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    start, held = 0, 0
    for i, n in enumerate(measure(values).fill_null(0).to_numpy(zero_copy_only=False)):
        if held and held + n > most:
            yield start, i
            start, held = i, 0
        held += n
    if len(values) > start:
        yield start, len(values)


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with the token ids of ``text`` as ``ids`` (array of int); null texts have none.

    ``ranks_path`` is a local path that every executor can read.  ``ids`` replaces a
    column of that name.
    """
    docs = docs.drop(ids) if ids != text else docs
    at = docs.columns.index(text)

    def encode(batches):
        vocabulary = _vocabulary(ranks_path, pattern)
        for batch in batches:
            for start, stop in by_size(batch.column(at)):
                part = batch.slice(start, stop - start)
                flat, counts = vocabulary.encode(part.column(at))
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield _appended(part, ids, pa.ListArray.from_arrays(offsets, pa.array(flat)))

    return docs.mapInArrow(encode, StructType([*docs.schema.fields, StructField(ids, ArrayType(IntegerType()))]))


def decode_ids(encoded: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes of ``ids`` as ``decoded``; null ids give no bytes."""
    encoded = encoded.drop(decoded) if decoded != ids else encoded
    at = encoded.columns.index(ids)

    def decode(batches):
        tokens = _token_bytes(ranks_path)
        for batch in batches:
            for start, stop in by_size(batch.column(at)):
                part = batch.slice(start, stop - start)
                yield _appended(part, decoded, tokens.decode(part.column(at)))

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField(decoded, BinaryType())]))


def digests(encoded: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of encoded and decoded documents."""
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
