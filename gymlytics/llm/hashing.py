"""64-bit hashes of all words of an Arrow column of texts, computed on whole byte arrays.

Word characters are given per byte, so ASCII separators split UTF-8 text exactly. A-Z count
as a-z. The hash of a word is a polynomial in its bytes, taken from prefix sums.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

BLOCK = 1 << 19
BASE = 0x9E3779B97F4A7C13
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


@cache
def not_white_space() -> np.ndarray:
    """Bytes that belong to words when words are cut at ASCII white space."""
    table = np.ones(256, bool)
    table[list(WHITE_SPACE)] = False
    return table


@cache
def _byte_codes() -> np.ndarray:
    codes = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    codes[65:91] = codes[97:123]
    return codes


_powers: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i < n."""
    if not _powers or len(_powers[0]) < n:
        inverse = pow(BASE, -1, 1 << 64)
        _powers[:] = [np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, b, np.uint64)]), dtype=np.uint64)
                      for b in (BASE, inverse)]
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and where each text starts; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[starts[0]:starts[-1]]
    return data, starts - starts[0]


def word_hashes(texts: pa.Array, in_word: np.ndarray, most_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and the index of each text's first word.

    With `most_bytes`, only that many bytes from the start of a word count.
    Works in blocks of bytes, so memory beside the result does not follow text length; only
    a single word longer than a block makes its block longer.
    """
    if not len(texts):
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    data, starts = text_bytes(texts)
    hashes, places, at = [], [], 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        while end < len(data) and in_word[data[end - 1]]:
            rest = in_word[data[end:end + BLOCK]]
            end += int(np.argmin(rest)) + 1 if not rest.all() else len(rest)
        part = data[at:end]
        word = in_word[part]
        first = word.copy()
        first[1:] &= ~word[:-1]
        last = word.copy()
        last[:-1] &= ~word[1:]
        edges = starts[np.searchsorted(starts, at, "right"):np.searchsorted(starts, end)] - at
        first[edges] = word[edges]
        last[edges - 1] = word[edges - 1]
        a, b = np.flatnonzero(first), np.flatnonzero(last)
        places.append(a + at)
        if most_bytes:
            b = np.minimum(b, a + most_bytes - 1)
        up, down = powers(len(part) + 1)
        sums = np.cumsum(_byte_codes()[part] * up[:len(part)], dtype=np.uint64)
        before = np.where(a > 0, sums[a - 1], np.uint64(0))
        hashes.append(mix((sums[b] - before) * down[a]))
        at = end
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(starts), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), starts)
