"""Words of many texts at once, as NumPy arrays.

A word is a run of bytes other than the ASCII blanks 0x20 and 0x09-0x0D. Texts
stay UTF-8 bytes, so no Python string is made per word. Equal words have equal
64-bit hashes on every machine; word sequences are hashed from their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass
class Words:
    """The words of a block of texts, in order.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``starts`` and
    ``ends`` are byte offsets into ``data``, which holds all texts end to end;
    ``bounds`` are the texts' own byte offsets in ``data``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end as bytes, and the byte offset of each; a null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(32))
    h = h * _M1
    h = h ^ (h >> np.uint64(29))
    h = h * _M2
    return h ^ (h >> np.uint64(32))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte slice, from its eight-byte pieces and their places."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    size = ends - starts
    pieces = np.maximum((size + 7) // 8, 1)
    first = np.cumsum(pieces) - pieces
    place = np.arange(int(pieces.sum())) - np.repeat(first, pieces)
    left = np.minimum(np.repeat(size, pieces) - 8 * place, 8)
    piece = eight[np.repeat(starts, pieces) + 8 * place] & _BYTE_MASKS[left]
    h = np.add.reduceat(mix(piece + (place.astype(np.uint64) + np.uint64(1)) * _M1), first)
    return mix(h ^ size.astype(np.uint64) * _M2)


def split_words(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """The words of every text of ``column``; ``lower`` folds A-Z only."""
    data, bounds = text_bytes(column)
    if lower:
        data = _LOWER[data]
    word = ~_BLANK[data]
    starting, ending = word.copy(), word.copy()
    starting[1:] &= ~word[:-1]
    ending[:-1] &= ~word[1:]
    inner = bounds[:-1][bounds[:-1] < len(data)]
    starting[inner] = word[inner]
    last = inner[inner > 0] - 1
    ending[last] = word[last]
    starts, ends = np.flatnonzero(starting), np.flatnonzero(ending) + 1
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds), hash_slices(data, starts, ends))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive words, by the first word's position.

    Sequences may run over the end of a text; callers mask those.
    """
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    size = len(hashes) - n + 1
    h = hashes[:size]
    for i in range(1, n):
        h = mix(h * _M2 + hashes[i:size + i])
    return h


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts batches into row ranges of about ``most`` text bytes (one text at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
