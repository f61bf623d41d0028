"""Word shingles of whole texts as 64-bit hashes, computed for a batch of texts
at once with numpy.

Words are runs of characters other than ASCII white space, letters A to Z
lower-cased.  A text's shingles are its runs of ``width`` consecutive words; a
text with fewer words has one shingle, the whole sequence; a text without
words (null and empty texts included) has none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WIDTH = 5

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_LOWER += 1
_LOWER[_SPACE] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix finaliser)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_words(n: int, seed: int = 0) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit numbers."""
    return mix(np.arange(n, dtype=np.uint64) + np.uint64(seed << 40)) | np.uint64(1)


_WEIGHTS = random_words(1 << 12, 1)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start byte and text number of every word of the texts that lie
    back to back in ``data`` (UTF-8 bytes) between ``offsets``."""
    global _WEIGHTS
    black = ~_SPACE[data]
    first = black.copy()
    first[1:] &= ~black[:-1]
    inner = offsets[:-1][(offsets[:-1] < offsets[1:])]
    first[inner] = black[inner]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), starts, starts
    lengths = np.diff(np.append(starts, len(data)))
    if (longest := int(lengths.max())) > len(_WEIGHTS):
        _WEIGHTS = random_words(longest, 1)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = _LOWER[data[starts[0] :]] * _WEIGHTS[place]
    hashes = mix(np.add.reduceat(values, starts - starts[0]))
    return hashes, starts, np.searchsorted(offsets, starts, side="right") - 1


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a batch of texts back to back, and their offsets; null
    texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def shingle_hashes(words: np.ndarray, text_no: np.ndarray, n_texts: int, width: int = WIDTH):
    """Shingle hashes in text order and each text's range in them."""
    counts = np.bincount(text_no, minlength=n_texts)
    weights = random_words(width, 2)
    full = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        full += words[k : k + len(full)] * weights[k]
    ends = np.cumsum(counts)
    begins = ends - counts
    n_shingles = np.where(counts == 0, 0, np.maximum(counts - width + 1, 1))
    bounds = np.concatenate([[0], np.cumsum(n_shingles)])
    take = np.arange(bounds[-1]) - np.repeat(bounds[:-1], n_shingles) + np.repeat(begins, n_shingles)
    short = np.flatnonzero((counts > 0) & (counts < width))
    out = full[np.minimum(take, max(len(full) - 1, 0))] if len(full) else np.zeros(bounds[-1], np.uint64)
    for i in short:
        w = words[begins[i] : ends[i]]
        out[bounds[i]] = (w * weights[: len(w)]).sum() + np.uint64(len(w))
    return mix(out), bounds


def _distinct(hashes: np.ndarray) -> np.ndarray:
    """The sorted distinct hashes; for sets as small as a text's, sorting is
    several times faster than ``np.unique``."""
    ordered = np.sort(hashes)
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return ordered[new]


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    data, offsets = text_buffers(texts)
    words, _, text_no = word_hashes(data, offsets)
    hashes, bounds = shingle_hashes(words, text_no, len(texts), width)
    return [_distinct(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
