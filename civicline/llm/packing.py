"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's token counts are randomly projected to a few dimensions and mapped to a Hilbert
curve key. Documents are concatenated in key order and split every `length` tokens. Offsets are
computed as a running sum within each key range plus the totals of the preceding ranges, so tokens
are shuffled once and only the final sequence can be short.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civicline.functions.sql import exprs
from civicline.llm.arrays import to_binary_array, mix64, slice_batches, count_values
from civicline.llm.bpe import SLICE_BYTES, Vocabulary
from civicline.llm.corpus import select_text
from civicline.llm.ranges import (
    find_hot_keys,
    long_array_literal,
    compute_range_bounds,
    range_index,
)
from civicline.scratch import materialize_large

SEQUENCE_LENGTH = 4096
END_ID = 2

_DIMENSIONS = 4
_AXIS_BITS = 9
# Salt bits appended to the Hilbert key, so documents in one cell can be split across ranges.
_TIE_BITS = 16
# A 32-bit key packs a document's index within its batch slice together with a hashed token.
_FEATURE_BITS = 18
_SLICE_ROWS = 1 << (32 - _FEATURE_BITS)


def pack(
    docs: DataFrame,
    vocabulary_path: str,
    length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Pack documents into sequences, returning one row per document chunk within a sequence.

    A document is encoded as its token IDs followed by `end_id`, `doc_tokens` in total. Each chunk
    holds `length` tokens from position `start`, stored as little-endian 32-bit `ids`, at `offset`
    in sequence `sequence_id`. Sequences are numbered from 0 in Hilbert curve order, and `curve_key`
    is the document's position on the curve.

    Null or empty text encodes to just `end_id`, and long texts span as many sequences as needed.
    Every row is packed, including those with null or duplicate IDs. Ties are broken by a hash of
    the ID and tokens, so the result is independent of partitioning. Heavily duplicated rows sort
    last within their key; the order is nondeterministic only if two such rows share a key. Other
    columns are ignored, and empty input returns no rows.
    """
    encode = partial(_encode_with_hilbert_keys, Vocabulary(vocabulary_path), end_id)
    encoded_df = materialize_large(
        select_text(docs)
        .mapInArrow(encode, "doc_id long, doc_tokens long, curve_key long, ids binary")
        .selectExpr(
            "*",
            "xxhash64(doc_id, ids) AS row_hash",
            "monotonically_increasing_id() AS n",
        )
    )
    sequence_ids = (
        f"sequence(begin DIV {length}, (begin + doc_tokens - 1) DIV {length})"
    )
    return (
        _with_token_offsets(_with_sort_key(encoded_df))
        .selectExpr("*", f"explode({sequence_ids}) AS sequence_id")
        .selectExpr(
            "*",
            f"greatest(sequence_id * {length} - begin, 0) AS start",
            f"least((sequence_id + 1) * {length} - begin, doc_tokens) AS stop",
        )
        .selectExpr(
            *("doc_id", "start", "stop - start AS length", "doc_tokens", "sequence_id"),
            f"(begin + start) % {length} AS offset",
            "curve_key",
            "substring(ids, 4 * start + 1, 4 * (stop - start)) AS ids",
        )
    )


def assemble(
    chunks: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Combine `pack` output into one row per sequence: `doc_ids`, `offsets`, `n_tokens` and `ids`.

    Short sequences are padded to `length` unless their token count is a power of two.
    """
    padded_ids = f"rpad(ids, {4 * length}, X'{pad_id.to_bytes(4, 'little').hex()}')"
    return (
        chunks.groupBy("sequence_id")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces",
                "sum(length) AS n_tokens",
            )
        )
        .selectExpr(
            "*", "aggregate(pieces.ids, X'', (head, tail) -> concat(head, tail)) AS ids"
        )
        .selectExpr(
            *(
                "sequence_id",
                "pieces.doc_id AS doc_ids",
                "pieces.offset AS offsets",
                "n_tokens",
            ),
            f"IF(bit_count(n_tokens) = 1, ids, {padded_ids}) AS ids",
        )
    )


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index of each grid cell. `cells` has one row per axis.

    See Skilling, "Programming the Hilbert curve", 2004.
    """
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_bits_mask * (1 - is_reflected)
            axes[0] ^= swap_mask | low_bits_mask * is_reflected
            axis ^= swap_mask
    keys = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code: XOR each with the previous decoded bit.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _with_sort_key(df: DataFrame) -> DataFrame:
    """Add the sort key `place`: the Hilbert key plus a salt that spreads documents within a cell.

    Duplicate rows share a hash. If there are enough to skew a range, they are salted by their
    materialized row ID `n` instead and sort after the other documents in their cell.
    """
    num_salts = 1 << _TIE_BITS
    is_hot_key = (
        f"array_contains({long_array_literal(find_hot_keys(df, 'row_hash'))}, row_hash)"
    )
    salt = f"IF({is_hot_key}, {num_salts} + pmod(xxhash64(n), {num_salts}), pmod(row_hash, {num_salts}))"
    return df.selectExpr("*", f"curve_key * {2 * num_salts} + {salt} AS place")


def _with_token_offsets(df: DataFrame) -> DataFrame:
    """Add `begin`, the total token count of all preceding documents in Hilbert curve order."""
    bounds = compute_range_bounds(df, "place")
    bucketed_df = df.selectExpr("*", f"{range_index('place', bounds)} AS range_no")
    tokens_per_range = dict(bucketed_df.groupBy("range_no").sum("doc_tokens").collect())
    range_offsets = [
        0,
        *accumulate(
            tokens_per_range.get(range_no, 0) for range_no in range(len(bounds))
        ),
    ]
    running_total = (
        "sum(doc_tokens) OVER"
        " (PARTITION BY range_no ORDER BY place, doc_id, ids ROWS UNBOUNDED PRECEDING)"
    )
    global_offset = (
        f"{long_array_literal(range_offsets)}[range_no] + {running_total} - doc_tokens"
    )
    # Use one partition per range; hash partitioning would give some tasks several times more data.
    return bucketed_df.repartitionById(len(range_offsets), "range_no").selectExpr(
        "*", f"{global_offset} AS begin"
    )


def _encode_with_hilbert_keys(
    vocabulary: Vocabulary, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Deterministic pseudo-random projection matrix, uniformly distributed with unit variance.
    uniform_samples = (
        mix64(np.arange(_DIMENSIONS << _FEATURE_BITS, dtype=np.uint64) + 1) / 2**64
    )
    projection = ((uniform_samples - 0.5) * 12**0.5).reshape(_DIMENSIONS, -1)
    for batch in slice_batches(batches, SLICE_BYTES, _SLICE_ROWS):
        encoded = vocabulary.encode(batch["text"])
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype("<u4")
        offsets = offsets + np.arange(len(offsets))
        cells = _project_to_grid(ids, np.diff(offsets), projection)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "doc_tokens": np.diff(offsets),
                "curve_key": compute_hilbert_keys(cells, _AXIS_BITS),
                "ids": to_binary_array(ids, offsets),
            }
        )


def _project_to_grid(
    ids: np.ndarray, doc_lengths: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Project each document's unit vector of square-root token frequencies to a grid cell."""
    feature_mask = (1 << _FEATURE_BITS) - 1
    doc_prefixes = (
        np.arange(len(doc_lengths), dtype=np.uint32) << _FEATURE_BITS
    ).repeat(doc_lengths)
    keys, counts = count_values(doc_prefixes | ids & feature_mask)
    doc_starts = np.searchsorted(
        keys >> _FEATURE_BITS, np.arange(len(doc_lengths), dtype=np.uint32)
    )
    feature_ids = keys & feature_mask
    weights = np.sqrt(counts)
    points = np.array(
        [
            np.add.reduceat(axis.take(feature_ids) * weights, doc_starts)
            for axis in projection
        ]
    )
    # Coordinates are approximately standard normal; map them to roughly uniform values in [0, 1].
    uniform_coords = (1 + np.tanh(0.85 * points / np.sqrt(doc_lengths))) / 2
    return np.minimum(uniform_coords * (1 << _AXIS_BITS), (1 << _AXIS_BITS) - 1).astype(
        np.int64
    )
