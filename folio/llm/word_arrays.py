"""The words of many texts at once as numpy arrays.

Texts are read as bytes, each byte being part of a word, a gap or a break.  Bytes above
127 belong to letters of UTF-8 and are part of words, so no character is cut.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD, GAP, BREAK = 0, 1, 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def byte_kinds(gaps: bytes, breaks: bytes = b"") -> np.ndarray:
    """The kind of every byte, where all but ``gaps`` and ``breaks`` are part of words."""
    kinds = np.full(256, WORD, np.uint8)
    kinds[list(gaps)] = GAP
    kinds[list(breaks)] = BREAK
    return kinds


class Words(NamedTuple):
    """Words in order: word ``i`` is ``distinct[code[i]]`` of text ``text[i]``.

    ``joined[i]`` tells whether the next word follows in the same text without a break.
    """

    distinct: pa.StringArray
    code: np.ndarray
    text: np.ndarray
    joined: np.ndarray


def split_words(texts: pa.StringArray, kinds: np.ndarray) -> Words:
    """The words of ``texts`` with A-Z in lower case; null texts have none."""
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]]
    offsets = offsets - offsets[0]
    kind = kinds[data]
    inside = np.concatenate([[False], kind == WORD, [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    cuts = np.stack([starts, ends], axis=1).ravel().astype(np.int32)
    if not len(cuts):
        none = np.zeros(0, np.int64)
        return Words(pa.array([], pa.string()), none, none, none.astype(bool))
    # Words and the stretches between them take turns in this array.
    spans = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data))
    words = spans.take(pa.array(np.arange(0, len(cuts) - 1, 2))).dictionary_encode()
    text = np.searchsorted(offsets, starts, side="right") - 1
    piece = np.cumsum(kind == BREAK, dtype=np.int32)[starts]
    joined = np.append((text[1:] == text[:-1]) & (piece[1:] == piece[:-1]), False)
    return Words(words.dictionary, words.indices.to_numpy().astype(np.int64), text, joined)
