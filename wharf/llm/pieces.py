"""Cut a batch of texts into pieces that a tokenizer may treat one by one.

Cuts are made only where no split pattern of the tokenizers used here can
match across: before ASCII white space that follows a visible character, and
between an ASCII letter and a punctuation mark.  The pieces of a batch lie back
to back in the texts' own bytes, so they cost no copies, and each distinct
piece is handled once for the whole batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wharf.llm.shingles import text_buffers

_ASCII_SPACE = np.zeros(256, bool)
_ASCII_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARK = np.zeros(256, bool)
_MARK[list(b",.;:!?")] = True


def _after_other_space(data: np.ndarray) -> np.ndarray:
    """Positions just after a white-space character outside ASCII."""
    found = []
    for lead, seconds, thirds in (
        (0xC2, (0x85, 0xA0), None),
        (0xE1, (0x9A,), (0x80,)),
        (0xE2, (0x80,), (*range(0x80, 0x8B), 0xA8, 0xA9, 0xAF)),
        (0xE2, (0x81,), (0x9F,)),
        (0xE3, (0x80,), (0x80,)),
    ):
        size = 2 if thirds is None else 3
        at = np.flatnonzero(data[: len(data) - size] == lead)
        at = at[np.isin(data[at + 1], seconds)]
        found.append((at if thirds is None else at[np.isin(data[at + 2], thirds)]) + size)
    return np.concatenate(found)


def cut(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """``(which, distinct, bounds)``: the number of each piece in ``distinct``,
    and for each text the range of its pieces."""
    data, offsets = text_buffers(texts)
    if not len(data):
        return np.empty(0, np.int64), [], np.zeros(len(texts) + 1, np.int64)
    space = _ASCII_SPACE[data]
    cuts = np.empty(len(data), bool)
    cuts[1:] = (space[1:] & ~space[:-1]) | (_MARK[data[1:]] & _LETTER[data[:-1]])
    cuts[_after_other_space(data)] = False
    cuts[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(cuts)
    bounds = np.searchsorted(starts, offsets)
    edges = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    found = pa.LargeStringArray.from_buffers(len(starts), edges, pa.py_buffer(np.ascontiguousarray(data)))
    coded = pc.dictionary_encode(found)
    return coded.indices.to_numpy(), coded.dictionary.to_numpy(zero_copy_only=False).tolist(), bounds


class Remembered(dict):
    """A bounded memory of what was computed for a piece: the older half is
    dropped when the newer half is full."""

    def __init__(self, compute, limit: int = 400_000, longest: int = 64):
        super().__init__()
        self._compute, self._half, self._longest, self._old = compute, limit // 2, longest, {}

    def __missing__(self, piece: str):
        value = self._old.get(piece)
        if value is None:
            value = self._compute(piece)
        if len(piece) <= self._longest:
            if len(self) >= self._half:
                self._old = dict(self)
                self.clear()
            self[piece] = value
        return value

    def values_of(self, pieces: list[str]) -> list:
        """The values of many pieces, most of which are remembered."""
        found = list(map(self.get, pieces))
        for at, value in enumerate(found):
            if value is None:
                found[at] = self[pieces[at]]
        return found


def totals(texts: pa.Array, amounts: Remembered) -> np.ndarray:
    """For each text, the sum of the amounts of its pieces."""
    which, distinct, bounds = cut(texts)
    if not distinct:
        return np.zeros(len(texts), np.int64)
    each = np.array(amounts.values_of(distinct), np.int64)
    return np.diff(np.concatenate([[0], np.cumsum(each[which])])[bounds])
