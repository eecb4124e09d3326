"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column.

A column's texts lie one after another in one byte buffer. The functions here find
every word's place in that buffer and give words and runs of words 64-bit
fingerprints, without a Python object for each word.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

_MULTIPLY = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_LONG_WORD = 64


#: Words are runs of bytes other than the ASCII white space characters.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Words are runs of ASCII digits, lower-case ASCII letters and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """Words of a batch of texts; word `i` is `data[start[i]:end[i]]`, and text `t` has words `first[t]:first[t + 1]`."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.count)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte buffer of a string or binary column, and where each text begins (one more entry marks the end). Nulls are empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(column: pa.Array, kind: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Words of each text of a column; `kind` says which bytes belong to words, `lower` turns A-Z into a-z first."""
    data, bounds = text_bytes(column)
    if lower:
        data = _LOWER[data]
    inside = kind[data]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    begins = bounds[:-1][bounds[:-1] < len(data)]
    before[begins] = False
    start = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    ends = bounds[1:][bounds[1:] > 0] - 1
    after[ends] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Words(data, start, end, np.searchsorted(start, bounds))


def word_hashes(words: Words) -> np.ndarray:
    """64-bit fingerprint of each word's bytes, equal on every machine. Words of up to eight bytes never share one."""
    length = words.end - words.start
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(words.data) + 1,), "<u8", padded, strides=(1,))
    hashed = length.astype(np.uint64) * _STEP
    at, left, which = words.start, length, None
    while len(at):
        chunk = eights[at]
        short = left < 8
        keep = (np.uint64(1) << (left[short] * 8).astype(np.uint64)) - np.uint64(1)
        chunk[short] &= keep
        if which is None:
            hashed = _mix(hashed ^ chunk)
            which = np.flatnonzero((left > 8) & (left <= _LONG_WORD))
            at, left = at[which] + 8, left[which] - 8
        else:
            hashed[which] = _mix(hashed[which] ^ chunk)
            more = left > 8
            which, at, left = which[more], at[more] + 8, left[more] - 8
    for i in np.flatnonzero(length > _LONG_WORD):
        digest = hashlib.blake2b(words.data[words.start[i] : words.end[i]].tobytes(), digest_size=8).digest()
        hashed[i] = int.from_bytes(digest, "little")
    return hashed


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * _MULTIPLY
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def window_hashes(hashes: np.ndarray, size: int, base: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """Fingerprint of each run of `size` consecutive words, by the run's first word; runs may pass from text to text.

    Another odd `base` gives fingerprints that are independent of these.
    """
    n = len(hashes) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    room = 1 << (len(hashes) - 1).bit_length()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(base, room)[: len(hashes)], dtype=np.uint64)])
    return _mix((sums[size:] - sums[:n]) * _powers(pow(base, -1, 1 << 64), room)[:n])


def window_starts(words: Words, size: int) -> np.ndarray:
    """Words with which a run of `size` words of a single text begins."""
    whole = np.zeros(len(words.start) + 1, np.int64)
    many = words.count >= size
    np.add.at(whole, words.first[:-1][many], 1)
    np.add.at(whole, words.first[1:][many] - size + 1, -1)
    return np.flatnonzero(np.cumsum(whole[:-1]))


def covered(starts: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which of `n_words` words lie in a run of `size` words that begins at one of `starts`."""
    change = np.zeros(n_words + 1, np.int64)
    change[: n_words + 1] += np.bincount(starts, minlength=n_words + 1)
    change -= np.bincount(np.minimum(starts + size, n_words), minlength=n_words + 1)
    return np.cumsum(change[:-1]) > 0


def per_text(words: Words, flags: np.ndarray) -> np.ndarray:
    """Number of flagged words, or sum of the words' values, in each text."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[words.first[1:]] - total[words.first[:-1]]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each `width` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[: len(values) - step], values[step:])
        have += step
    return values


def ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of each range, one range after another."""
    before = np.cumsum(count) - count
    return np.repeat(first - before, count) + np.arange(int(count.sum()))
