"""Vectorized 64-bit hashing of words and word shingles over batches of texts."""

from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from civicline.llm.arrays import (
    CACHE_CHUNK_SIZE,
    get_byte_buffers,
    expand_sizes,
    mix64,
    concat_ranges,
)

# Base of the polynomial hash over words; any odd number works.
_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """A batch of texts tokenized into ASCII-lowercased words, indexed consecutively across texts."""

    def __init__(self, texts: pa.Array):
        # Padding separates the texts and makes it safe to read any word eight bytes at a time.
        padded = pc.binary_join_element_wise(pc.ascii_lower(texts), " " * 8, "")
        self._data, self._text_bounds = get_byte_buffers(padded)
        is_whitespace = np.ones(len(self._data) + 1, bool)
        # uint8 subtraction wraps around, so this matches only bytes 9-13 (tab to carriage return).
        np.less(self._data - 9, 5, out=is_whitespace[1:])
        is_whitespace[1:] |= self._data == 32
        word_boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        self._starts = word_boundaries[::2]
        self._ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self._starts, self._text_bounds)

    def shingles(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of each `width`-word shingle in each text, in order.

        With `keep_short`, a non-blank text with fewer than `width` words yields a single shingle.
        """
        word_counts = np.diff(self.bounds)
        first = concat_ranges(
            self.bounds[:-1],
            np.maximum(word_counts - width + 1, keep_short & (word_counts > 0)),
        )
        n_words = len(self._starts)
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        prefix_sums[1:] = _powers(_HASH_BASE, n_words)
        for chunk in _chunk_slices(n_words):
            prefix_sums[1:][chunk] *= self._hashes(chunk)
        np.cumsum(prefix_sums, out=prefix_sums)
        stop = first + width
        if keep_short:
            np.minimum(stop, self.bounds[1:][self.text_of(first)], out=stop)
        inverse_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), n_words)
        hashes = np.empty(len(first), np.uint64)
        for chunk in _chunk_slices(len(first)):
            hashes[chunk] = mix64(
                (prefix_sums[stop[chunk]] - prefix_sums[first[chunk]])
                * inverse_powers[first[chunk]]
            )
        return hashes, first

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.arange(len(self.bounds) - 1).repeat(np.diff(self.bounds))[word_idx]

    def spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of each word range [`first`, `last`]."""
        continuation_offsets = np.flatnonzero(self._data & 0xC0 == 0x80)
        byte_offsets = self._text_bounds, self._starts[first], self._ends[last]
        text_offsets, start, end = (
            offsets - continuation_offsets.searchsorted(offsets)
            for offsets in byte_offsets
        )
        text_start = text_offsets[self.text_of(first)]
        return start - text_start, end - text_start

    def excerpts(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """Return the lowercased text of each word range [`first`, `last`]."""
        byte_ranges = zip(self._starts[first], self._ends[last], strict=True)
        return pa.array(
            [self._data[start:end].tobytes() for start, end in byte_ranges], pa.string()
        )

    def _hashes(self, word_slice: slice) -> np.ndarray:
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            blocks = (
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(mix64(blocks) + remaining_bytes.view(np.uint64))

        starts = self._starts[word_slice].copy()
        lengths = self._ends[word_slice] - starts
        hashes = hash_blocks(starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        parent_idx, block_idx = expand_sizes((lengths[long_word_idx] - 1) // 8)
        word_idx = long_word_idx[parent_idx]
        byte_offsets = 8 * (block_idx + 1)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(
                starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
            ),
        )
        return hashes


def _chunk_slices(count: int) -> list[slice]:
    return [
        slice(start, start + CACHE_CHUNK_SIZE)
        for start in range(0, count, CACHE_CHUNK_SIZE)
    ]


def _powers(base: int, count: int) -> np.ndarray:
    block_size = isqrt(count) + 1
    low_powers = np.full(block_size, base, np.uint64).cumprod()
    high_powers = np.append(
        np.uint64(1), low_powers[-1].repeat(block_size - 1)
    ).cumprod()
    return (high_powers[:, None] * low_powers).ravel()[:count]
