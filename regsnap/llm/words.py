"""Words of whole Arrow text batches, split and hashed with array operations.

A word is a run of bytes of a byte class.  Every byte of a non-ASCII UTF-8
character is above 0x7F, so classes that treat all of those alike split on
bytes exactly as they would on characters.  ASCII letters are lower-cased.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
_CHUNK = 1 << 19          # bytes hashed at a time
_LONG = 1 << 14           # longer words are hashed one by one
_BASE = 0x9E3779B97F4A7C15 | 1

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_class(separators: list[tuple[int, int]]) -> np.ndarray:
    """True for the bytes of words; ``separators`` are inclusive ranges."""
    table = np.ones(256, dtype=bool)
    for low, high in separators:
        table[low:high + 1] = False
    return table


#: Everything but ASCII white space.
NON_SPACE = byte_class([(0x20, 0x20), (0x09, 0x0D)])
#: Letters, digits and everything beyond ASCII (after lower-casing).
ALPHANUMERIC = byte_class([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits (a bijection)."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def _powers(base: int) -> np.ndarray:
    out = np.full(_CHUNK + _LONG + 1, base & (2**64 - 1), dtype=U64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(0xD6E8FEB86659FD93))
_tables: dict[str, np.ndarray] = {}


def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    if not _tables:
        _tables["up"] = _powers(_BASE)
        _tables["down"] = _powers(pow(_BASE, -1, 2**64))
    return _tables["up"], _tables["down"]


@dataclass
class Words:
    """``hashes[first[i]:first[i + 1]]`` are the words of text ``i``, in order."""
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts after one another, and where each begins
    (with the end of the last).  A null is an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(at), np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Hashes of the words of every text; null and empty texts have none."""
    data, at = text_bytes(texts)
    if not len(data):
        return Words(np.zeros(0, U64), np.zeros(len(texts) + 1, np.int64))
    data = LOWER[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = word_bytes[data]
    opens = inside[:-1].copy()
    opens[1:] &= ~inside[:-2]
    cuts = at[1:-1][at[1:-1] < len(data)]
    opens[cuts] = inside[cuts]              # a text's first byte opens a word of its own
    starts = np.flatnonzero(opens)
    closes = inside[:-1] & ~inside[1:]
    closes[cuts[cuts > 0] - 1] = inside[cuts[cuts > 0] - 1]
    ends = np.flatnonzero(closes) + 1
    return Words(_hash_spans(data, starts, ends), np.searchsorted(starts, at))


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _power_tables()
    out = np.empty(len(starts), U64)
    long = np.flatnonzero(ends - starts > _LONG)
    for i in long:
        digest = hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    short = np.flatnonzero(ends - starts <= _LONG) if len(long) else None
    s, e = (starts, ends) if short is None else (starts[short], ends[short])
    hashed = np.empty(len(s), U64)
    i = 0
    while i < len(s):
        j = max(i + 1, int(np.searchsorted(s, s[i] + _CHUNK)))
        base, last = s[i], min(e[j - 1], s[i] + _CHUNK + _LONG)
        sums = np.zeros(last - base + 1, U64)
        np.cumsum(_BYTE_VALUES[data[base:last]] * up[:last - base], out=sums[1:])
        a, b = s[i:j] - base, e[i:j] - base
        hashed[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    if short is None:
        out = hashed
    else:
        out[short] = hashed
    return mix(out)


def shingles(words: Words, size: int) -> Words:
    """Hashes of every ``size`` consecutive words of each text, repeats
    included; a shorter text that has words gives one shingle of them all."""
    h, first, counts = words.hashes, words.first, words.counts
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_first = np.concatenate([[0], np.cumsum(n)]).astype(np.int64)
    at = np.arange(out_first[-1]) + np.repeat(first[:-1] - out_first[:-1], n)
    length = np.repeat(np.minimum(counts, size), n)
    combined = np.zeros(len(at), U64)
    for k in range(size):
        here = length > k
        step = mix(combined + U64(k + 1)) + h[np.minimum(at + k, max(len(h) - 1, 0))] if len(h) else combined
        combined = np.where(here, step, combined)
    return Words(mix(combined), out_first)
