"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than space and the ASCII controls 9 to 13. Every
function works on all texts of a batch at once, without a Python loop per word.
Hashes are 64-bit polynomial sums over randomised byte values, finished with a
bit mixer, so they are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 2**64)
WORD = np.ones(256, dtype=np.uint8)
WORD[[9, 10, 11, 12, 13, 32]] = 0
# Letters, digits and all non-ASCII bytes against symbols, for words cut at punctuation.
PIECES = np.array([0 if WORD[b] == 0 else 1 if chr(b).isalnum() or b > 127 else 2 for b in range(256)], dtype=np.uint8)
_rng = np.random.Generator(np.random.PCG64(20240601))
BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=U64) * U64(2) + U64(1)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (splitmix64 finaliser)."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=U64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def sums_between(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Position-independent polynomial hash of values[start:end] for every pair."""
    total = np.zeros(len(values) + 1, dtype=U64)
    np.cumsum(values * powers(BASE, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(INVERSE, len(values) + 1)[starts])


@dataclass
class Words:
    """The words of all texts of a batch, in order.

    ``hashes`` holds one value per word; text ``i`` owns words
    ``first[i]:first[i + 1]``. ``starts`` and ``ends`` are byte positions in ``data``.
    """

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def windows_anywhere(self, size: int) -> np.ndarray:
        """Hash of every run of ``size`` words, also of runs that reach into the next text."""
        at = np.arange(max(0, len(self.hashes) - size + 1))
        return sums_between(self.hashes, at, at + size)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of ``size`` words within one text, and its first word's index."""
        hashes = self.windows_anywhere(size)
        text_end = np.repeat(self.first[1:], np.diff(self.first))[: len(hashes)]
        at = np.flatnonzero(np.arange(len(hashes)) + size <= text_end)
        return hashes[at], at


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its texts; a null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False, kinds: np.ndarray = WORD) -> Words:
    """Words of every text of the column; with ``lower``, A-Z count as a-z.

    ``kinds`` gives each byte value a class: 0 separates words, and a word also
    ends where the class changes.
    """
    data, offsets = text_buffers(texts)
    kind = kinds[data]
    starts, ends = kind > 0, kind > 0
    inner = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    change = kind[1:] != kind[:-1]
    change[inner - 1] = True
    starts[1:] &= change
    ends[:-1] &= change
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = sums_between((LOWER_VALUES if lower else BYTE_VALUES)[data], starts, ends)
    return Words(data, hashes, starts, ends, np.searchsorted(starts, offsets))


def slices(batch: pa.RecordBatch, column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a slice hold about ``size`` bytes, one text at least."""
    _, offsets = text_buffers(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of every text's runs of ``size`` words, A-Z as a-z.

    A text with fewer words gives one hash for all of them, one without words none.
    """
    words = split_words(texts, lower=True)
    hashes, at = words.windows(size)
    bounds = np.searchsorted(at, words.first)
    short = (np.diff(words.first) > 0) & (np.diff(words.first) < size)
    whole = sums_between(words.hashes, words.first[:-1], words.first[1:]) if short.any() else None
    for i in range(len(texts)):
        yield whole[i : i + 1] if short[i] else np.unique(hashes[bounds[i] : bounds[i + 1]])
