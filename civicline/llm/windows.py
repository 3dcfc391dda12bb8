"""Compact windows: all long subsequences of a text, grouped by their min-hash.

For a given hash function, the Cartesian tree of a text has the minimum hash at its root and the
trees of the left and right sides as children. Every subsequence that lies within a node's subtree
and contains the node has that node's hash as its min-hash. Subtrees shorter than a passage are
pruned, which leaves about two nodes per passage length (Peng, Wang and Deng, "Near-duplicate
sequence search at scale for large language model memorization evaluation", 2023).
"""

from typing import NamedTuple

import numpy as np

from civicline.llm.arrays import CACHE_CHUNK_SIZE, sizes_to_offsets, mix64, run_offsets


class Windows(NamedTuple):
    """Tree nodes in text order: the subsequences within [left, right] that contain `centre`.

    In repetitive text, consecutive nodes with equal hashes, up to `last`, merge into one window.
    """

    min_hash: np.ndarray
    left: np.ndarray
    centre: np.ndarray
    last: np.ndarray
    right: np.ndarray

    def starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's half-open range of start positions for `width`-token sequences."""
        first = np.maximum(self.left, self.centre - width + 1)
        return first, np.minimum(self.last, self.right - width + 1) + 1


class CartesianTrees:
    """One Cartesian tree per hash function, pruned to subtrees of at least `width` tokens.

    `tokens` are 64-bit hashes, and `text` holds each token's text ID, in ascending order.
    Each node's `min_hash` and `centre` are computed eagerly; its bounds are computed on demand.
    """

    def __init__(
        self, tokens: np.ndarray, text: np.ndarray, width: int, functions: int
    ):
        self._text, self._trees = text, []
        is_valid_start = text[: max(len(text) - width + 1, 0)] == text[width - 1 :]
        for multiplier in mix64(np.arange(1, functions + 1, dtype=np.uint64)) | 1:
            nodes = _find_wide_nodes(tokens, multiplier, is_valid_start, width)
            centres = (nodes & 0xFFFFFFFF).view(np.int64)
            hashes = tokens[centres] * multiplier
            run_bounds = run_offsets(hashes + text[centres].astype(np.uint64))
            first, last = run_bounds[:-1], run_bounds[1:] - 1
            self._trees.append(
                (hashes[first], centres[first], centres[last], nodes[first])
            )
        self.min_hash = np.concatenate([min_hash for min_hash, *_ in self._trees])
        self.centre = np.concatenate([centre for _, centre, *_ in self._trees])

    def windows(self) -> Windows:
        """Compute the window of each node."""
        offsets = sizes_to_offsets(np.bincount(self._text))
        tree_windows = []
        for min_hash, centre, last, nodes in self._trees:
            text_ids = self._text[centre]
            # A subtree ends at the nearest smaller node on either side, both being its ancestors.
            prev_idx, next_idx = _find_nearest_smaller(
                nodes, reach=np.bincount(text_ids).max(initial=0)
            )
            left = np.maximum(np.append(last, -1)[prev_idx] + 1, offsets[text_ids])
            right = (
                np.minimum(
                    np.append(centre, offsets[-1])[next_idx], offsets[text_ids + 1]
                )
                - 1
            )
            tree_windows.append(Windows(min_hash, left, centre, last, right))
        return Windows(*map(np.concatenate, zip(*tree_windows, strict=True)))


def build_compact_windows(
    tokens: np.ndarray, text: np.ndarray, width: int, functions: int
) -> Windows:
    """Build the windows of at least `width` tokens, ordered by hash function."""
    return CartesianTrees(tokens, text, width, functions).windows()


def _find_wide_nodes(
    tokens: np.ndarray, multiplier: int, is_valid_start: np.ndarray, width: int
) -> np.ndarray:
    """Return roots of subtrees of at least `width` tokens, packed as (high hash bits, position)."""
    chunks = [np.empty(0, np.uint64)]
    for start in range(0, len(is_valid_start), CACHE_CHUNK_SIZE):
        ranks = tokens[start : start + CACHE_CHUNK_SIZE + width - 1] * multiplier
        # The position in the low 32 bits breaks ties to the left and locates each minimum later.
        ranks &= 0xFFFFFFFF << 32
        ranks |= np.arange(start, start + len(ranks), dtype=np.uint64)
        # A subtree is wide enough iff its root is the minimum of some `width` consecutive tokens.
        minima = _sliding_minima(ranks, width)
        is_new = is_valid_start[start : start + CACHE_CHUNK_SIZE].copy()
        is_new[1:] &= (minima[1:] != minima[:-1]) | ~is_new[:-1]
        chunks.append(minima.compress(is_new))
    nodes = np.concatenate(chunks)
    return nodes[run_offsets(nodes)[:-1]]


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_nearest_smaller(
    values: np.ndarray, reach: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the nearest smaller value on each side.

    If there is none within `reach`, the returned index lies beyond that range.
    """
    # Sparse table: minima[k][i] is the minimum of the 2**k values before index i, or 0 if fewer.
    minima = [np.pad(values, 1)]
    while 1 << len(minima) <= reach:
        prev_level = minima[-1]
        step = 1 << (len(minima) - 1)
        minima.append(
            np.concatenate(
                [
                    prev_level[:step] * 0,
                    np.minimum(prev_level[step:], prev_level[:-step]),
                ]
            )
        )
    left = np.arange(len(values))
    right = np.arange(1, len(values) + 1)
    for level in reversed(range(len(minima))):
        step = 1 << level
        left -= (minima[level].take(left) > values).astype(np.int64) << level
        right += (minima[level].take(right + step, mode="clip") > values).astype(
            np.int64
        ) << level
    return left - 1, right
