"""Vectorised word and shingle hashing of Arrow text columns.

A word is a run of ASCII letters, digits and non-ASCII characters; ASCII
capitals count as small letters. Everything works on whole batches of text
without a Python step per word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RNG = np.random.default_rng(20)
_BYTE_VALUES = _RNG.integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_WORD = np.zeros(256, bool)
_IS_WORD[48:58] = _IS_WORD[65:91] = _IS_WORD[97:123] = _IS_WORD[128:] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bytes that are hashed at a time: few enough for a processor's cache.
_SPAN = 1 << 15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base from 1 on, and of its inverse modulo 2**64 from 0 on."""
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    return np.cumprod(np.full(length, _BASE, np.uint64)), np.cumprod(np.append(np.uint64(1), np.full(length - 1, inverse, np.uint64)))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and len+1 offsets of a string column; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word in order, and len+1 offsets of each text's words."""
    is_word = _IS_WORD[data]
    # Where a text begins, a word before it ends.
    apart = np.ones(len(data) + 1, bool)
    apart[1:-1] = ~(is_word[1:] & is_word[:-1])
    apart[offsets] = True
    starts, ends = np.flatnonzero(is_word & apart[:-1]), np.flatnonzero(is_word & apart[1:]) + 1
    # A word's hash is a difference of running sums, moved back to where its text would begin.
    hashes = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + _SPAN, "right")))
        powers, inverses = _powers(max(_SPAN, int(ends[last - 1] - base)))
        part = data[base : ends[last - 1]]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * powers[: len(part)], out=total[1:])
        a, b = starts[first:last] - base, ends[first:last] - base
        hashes[first:last] = (total[b] - total[a]) * inverses[a]
        first = last
    return mix(hashes), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and their offsets per text.

    A text with fewer words, but not none, has one shingle of all its words.
    """
    counts = np.diff(offsets)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(made)])
    start = np.repeat(offsets[:-1] - ends[:-1], made) + np.arange(ends[-1])
    room = np.repeat(offsets[1:], made) - start
    padded = np.append(hashes, np.zeros(size, np.uint64))
    total = np.zeros(len(start), np.uint64)
    for j, power in enumerate(np.cumprod(np.full(size, _BASE, np.uint64))):
        total += np.where(room > j, padded[start + j], np.uint64(0)) * power
    return mix(total), ends


def distinct_per_text(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The upper 48 bits of each text's distinct values, ascending, and their offsets."""
    texts = len(offsets) - 1
    if texts > 65_536:
        half = texts // 2
        a, b = distinct_per_text(values[: offsets[half]], offsets[: half + 1]), distinct_per_text(values[offsets[half] :], offsets[half:] - offsets[half])
        return np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1][1:] + a[1][-1]])
    # Text number and value in one integer: one plain sort orders both.
    owner = np.repeat(np.arange(texts, dtype=np.uint64), np.diff(offsets))
    keys = np.sort((owner << np.uint64(48)) | (values >> np.uint64(16)))
    if len(keys):
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
    ends = np.searchsorted(keys >> np.uint64(48), np.arange(texts + 1, dtype=np.uint64))
    return keys & np.uint64(2**48 - 1), ends


def set_hashes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each text's set of values; 0 for an empty set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(1)), dtype=np.uint64)])
    sums = total[offsets[1:]] - total[offsets[:-1]]
    return np.where(np.diff(offsets) > 0, mix(sums), np.uint64(0)).astype(np.int64)
