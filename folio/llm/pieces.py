"""Token ids of many short strings at once, each distinct string encoded only once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_KEPT_BYTES = 1 << 26
LONGEST_KEPT = 48
ENTRY_BYTES = 200


class PieceEncoder:
    """Ids of strings by way of a table of the strings met so far.

    ``encode`` turns a list of distinct strings into their ids laid end to end and the
    number of ids of each.  The table starts afresh once it takes about ``kept_bytes``,
    and strings above ``LONGEST_KEPT`` characters, which seldom return, don't stay in it.
    So memory stays bounded on any corpus.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], kept_bytes: int = MAX_KEPT_BYTES):
        self._encode, self._kept_bytes = encode, kept_bytes
        self._reset()

    def _reset(self) -> None:
        self._place: dict[str, int] = {}
        self._ids = np.zeros(0, np.int32)
        self._starts = np.zeros(1, np.int64)

    def __call__(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``pieces`` end to end, and the number of ids of each piece."""
        new = list(set(pieces).difference(self._place))
        if new and ENTRY_BYTES * (len(new) + len(self._place)) > self._kept_bytes and self._place:
            self._reset()
            new = list(set(pieces))
        if new:
            new.sort(key=_is_long)
            ids, counts = self._encode(new)
            self._place.update(zip(new, range(len(self._place), len(self._place) + len(new))))
            self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
            self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(counts)])
        found = taken(self._ids, self._starts, np.fromiter(map(self._place.__getitem__, pieces), np.int64, len(pieces)))
        self._forget(new)
        return found

    def _forget(self, new: list[str]) -> None:
        """Take the long ones of ``new``, which lie at its end, out of the table."""
        while new and _is_long(new[-1]):
            del self._place[new.pop()]
        self._starts = self._starts[:len(self._place) + 1]
        self._ids = self._ids[:self._starts[-1]]


def _is_long(piece: str) -> bool:
    return len(piece) > LONGEST_KEPT


def taken(ids: np.ndarray, starts: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs ``at`` of ``ids`` end to end, and their lengths; run ``i`` begins at ``starts[i]``."""
    counts = starts[at + 1] - starts[at]
    ends = np.cumsum(counts)
    source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[at] - (ends - counts), counts)
    return ids[source], counts


def encode_words(encoder: PieceEncoder, words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all lists of ``words`` end to end, and the number of ids of each list."""
    each = words.flatten().dictionary_encode()
    ids, counts = encoder(strings(each.dictionary))
    flat, n = taken(ids, np.concatenate([[0], np.cumsum(counts)]), each.indices.to_numpy())
    return flat, totals(n, pc.list_value_length(words).to_numpy())


def strings(texts: pa.Array) -> list[str]:
    """``texts`` as Python strings, much faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def totals(counts: np.ndarray, groups: np.ndarray | list[int]) -> np.ndarray:
    """Sums of consecutive runs of ``counts``; ``groups`` has the length of each run."""
    ends = np.concatenate([[0], np.cumsum(counts)])
    stops = np.concatenate([[0], np.cumsum(np.asarray(groups, np.int64))])
    return np.diff(ends[stops])
