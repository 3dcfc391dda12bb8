"""Vectorized NumPy helpers for processing batches of texts within a task.

Ragged data is stored as a flat array plus `offsets`: item i spans offsets[i] to offsets[i + 1].
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of 64-bit values per chunk, sized so repeated passes stay in the per-core CPU cache.
CACHE_CHUNK_SIZE = 1 << 15


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by `text` byte size and row count. An oversized text gets its own slice."""
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            rows_within_limit = (
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
                - 1
                - start
            )
            num_rows = min(max(rows_within_limit, 1), max_rows)
            yield batch.slice(start, num_rows)
            start += num_rows


def get_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array that has no nulls."""
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each item's rows of `values` into an Arrow binary array."""
    values = np.ascontiguousarray(values)
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * row_bytes),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def parent_indices(list_array: pa.ListArray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.arange(len(list_array)).repeat(list_array.value_lengths().to_numpy())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_sizes(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand item sizes into each element's item index and position within that item."""
    item_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        item_indices,
        np.arange(len(item_indices)) - sizes_to_offsets(sizes)[item_indices],
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `sizes`."""
    positions = (starts + sizes - sizes.cumsum()).repeat(sizes)
    positions += np.arange(len(positions))
    return positions


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    return breaks_to_offsets(values[1:] != values[:-1], len(values))


def breaks_to_offsets(is_break: np.ndarray, count: int) -> np.ndarray:
    """Return run offsets for `count` items, given a mask of breaks between adjacent items."""
    is_boundary = np.empty(count + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    is_boundary[1:-1] = is_break
    return is_boundary.nonzero()[0]


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort 64-bit hashes in ascending order and return them with their original indices."""
    # Packing each index into the low bits of its hash is several times faster than `argsort`.
    index_bits = len(hashes).bit_length()
    packed = hashes >> index_bits << index_bits | np.arange(
        len(hashes), dtype=hashes.dtype
    )
    packed.sort()
    order = (packed & (1 << index_bits) - 1).view(np.int64)
    sorted_hashes = hashes[order]
    if np.count_nonzero(sorted_hashes[1:] < sorted_hashes[:-1]):
        order = order[sorted_hashes.argsort(kind="stable")]
        sorted_hashes = hashes[order]
    return sorted_hashes, order


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def find_covered_intervals(
    starts: np.ndarray, stops: np.ndarray, min_coverage: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal ranges covered by at least `min_coverage` of the half-open intervals."""
    starts = np.sort(starts)[min_coverage - 1 :]
    stops = np.sort(stops)
    # A point qualifies if, for some i, it is past i + min_coverage starts and at most i stops.
    stops = stops[: len(starts)]
    starts, stops = starts[starts < stops], stops[starts < stops]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > stops[:-1]
    return starts[is_boundary[:-1]], stops[is_boundary[1:]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
