"""Words and word shingles of whole text columns as 64-bit hashes.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  The functions work on the UTF-8 bytes of an
Arrow column at once, so no Python object is made per word.  Null texts count
as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are hashed in slices of about this many bytes, which bounds the size of
# the intermediate arrays; one longer text is a slice of its own.
SLICE_BYTES = 2_000_000

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}


def _powers(base: int, count: int) -> np.ndarray:
    if len(_POWERS[base]) < count:
        steps = np.full(max(count, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[base][:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@dataclass
class Words:
    """The words of consecutive texts.

    ``first[i]`` to ``first[i + 1]`` are the words of text ``i``; ``sums`` are
    running sums from which the hash of any stretch of bytes follows.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def prefixes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first ``length`` bytes of the words longer than that, and those words' numbers."""
        long = np.flatnonzero(self.ends - self.starts > length)
        starts = self.starts[long]
        return mix(_stretch(self.sums, starts, starts + length) + np.uint64(length)), long


def _stretch(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (sums[ends] - sums[starts]) * _powers(_INVERSE, len(sums))[starts]


def _running(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    return sums


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets between its texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find and hash the words of the texts that ``offsets`` delimit in ``data``."""
    bounds = offsets - offsets[0]
    data = data[offsets[0]:offsets[-1]]
    letter = ~_IS_SPACE[data]
    begins, stops = letter.copy(), letter.copy()
    begins[1:] &= ~letter[:-1]
    stops[:-1] &= ~letter[1:]
    full = np.flatnonzero(np.diff(bounds))
    begins[bounds[full]] = letter[bounds[full]]
    stops[bounds[full + 1] - 1] = letter[bounds[full + 1] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    sums = _running(data.astype(np.uint64) + np.uint64(1))
    return Words(mix(_stretch(sums, starts, ends)), starts, ends, np.searchsorted(starts, bounds), sums)


def word_slices(texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, Words]]:
    """The words of texts ``i`` to ``j``, slice by slice."""
    data, offsets = text_bytes(texts)
    i = 0
    while i < len(offsets) - 1:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + slice_bytes, "right")) - 1)
        yield i, j, split_words(data, offsets[i:j + 1])
        i = j


def shingles(words: Words, size: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the offsets between the texts' shingles.

    With ``short``, a text of fewer words has one shingle of all its words;
    a text without words has none.
    """
    length = words.counts()
    made = np.maximum(length - size + 1, 0)
    if short:
        made = np.where((length > 0) & (length < size), 1, made)
    offsets = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(offsets[-1]) + np.repeat(words.first[:-1] - offsets[:-1], made)
    until = at + np.repeat(np.minimum(length, size), made)
    return mix(_stretch(_running(words.hashes), at, until)), offsets
