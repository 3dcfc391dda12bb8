"""Co-locate text segments with their candidate sources without materializing a row per pair.

Sources that share their most frequent min-hash are grouped into size-bounded shards (`shelf`). Each
segment (`stretch`) is shuffled once to every shard that contains enough of its min-hashes, and is
compared with all of that shard's sources in one task. For a cluster of near-duplicate sources, data
is therefore replicated once per shard rather than once per source.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civicline.functions.sql import exprs, union_all
from civicline.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    sort_hashes,
)
from civicline.llm.shingles import Words
from civicline.scratch import Materializer

SHARD_BYTES = 512 << 10
MIN_BATCH_BYTES = 32 << 10


def assign_shards(
    sources: DataFrame, postings: DataFrame, shard_bytes: int, materialize: Materializer
) -> DataFrame:
    """Assign each source in `postings` to a shard, returning its `shelf`, `size` and `hashes`."""
    anchor_expr = "max(struct(n_holders, min_hash)).min_hash AS anchor"
    source_hashes = postings.groupBy("source_id").agg(
        *exprs("collect_list(min_hash) AS hashes", anchor_expr)
    )
    anchored_sources = materialize(
        sources.drop("text").join(source_hashes, "source_id")
    )
    shard_counts = anchored_sources.groupBy("anchor").agg(
        *exprs(f"1 + sum(size) DIV {shard_bytes} AS shelves")
    )
    shard_expr = (
        "xxhash64(anchor, pmod(xxhash64(source_id, text_hash), shelves)) AS shelf"
    )
    joined = anchored_sources.join(shard_counts, "anchor")
    return materialize(
        joined.selectExpr("source_id", "text_hash", "size", "hashes", shard_expr)
    )


def find_candidate_shards(
    windows: DataFrame, source_shards: DataFrame, depth: int
) -> DataFrame:
    """Return the candidate shards for each segment as (`stretch`, `shelf`) pairs.

    A shard qualifies when its earlier sources match at least `depth` overlapping windows.
    """
    inverted_index = (
        source_shards.selectExpr("shelf", "source_id", "explode(hashes) AS min_hash")
        .groupBy("min_hash", "shelf")
        .agg(*exprs("min(source_id) AS earliest"))
        .groupBy("min_hash")
        .agg(*exprs("collect_list(struct(shelf, earliest)) AS shelves"))
    )
    earlier_shards_expr = "filter(shelves, s -> s.earliest < holder).shelf AS shelves"
    return (
        windows.join(inverted_index, "min_hash")
        .groupBy("stretch")
        .agg(
            *exprs(
                f"collect_list(struct(first, stop, {earlier_shards_expr})) AS windows"
            )
        )
        .mapInArrow(partial(_filter_shards_by_depth, depth), "stretch long, shelf long")
    )


def build_tiles(
    candidates: DataFrame,
    sources: DataFrame,
    candidate_shards: DataFrame,
    source_shards: DataFrame,
    materialize: Materializer,
) -> DataFrame:
    """Build rows that pair a shard's `sources` with one batch (`lot`) of its `candidates`.

    Each batch is about the size of its shard, so replicating the shard costs no more than
    shuffling its candidates.
    """
    sizes = union_all(
        candidate_shards.join(
            candidates.selectExpr("stretch", "octet_length(text) AS wanted"), "stretch"
        ),
        source_shards.select("shelf", "size"),
    )
    batch_count_expr = (
        f"ceil(sum(wanted) / greatest(sum(size), {MIN_BATCH_BYTES})) AS lots"
    )
    batch_counts = materialize(
        sizes.groupBy("shelf").agg(*exprs(batch_count_expr)).filter("lots > 0")
    )
    candidate_expr = f"struct({', '.join(candidates.columns)}) AS candidate"
    batched_candidates = (
        candidate_shards.join(batch_counts, "shelf")
        .join(candidates, "stretch")
        .selectExpr("shelf", "pmod(stretch, lots) AS lot", candidate_expr)
    )
    source_expr = "struct(source_id, text, hashes) AS source"
    replicated_sources = (
        source_shards.join(batch_counts, "shelf")
        .join(sources, ["source_id", "text_hash"])
        .selectExpr("shelf", "explode(sequence(0L, lots - 1)) AS lot", source_expr)
    )
    agg_exprs = exprs(
        "collect_list(source) AS sources", "collect_list(candidate) AS candidates"
    )
    combined = union_all(batched_candidates, replicated_sources).repartition(
        "shelf", "lot"
    )
    return combined.groupBy("shelf", "lot").agg(*agg_exprs)


class SourceShard:
    """A shard of sources, numbered in ID order, with shingle and min-hash indexes."""

    def __init__(self, sources: pa.Table, shingle_words: int):
        sources = sources.sort_by("source_id")
        self.ids = sources["source_id"].to_numpy()
        words = Words(sources["text"].combine_chunks())
        self.shingles, first_words = words.shingles(shingle_words)

        keys, order = sort_hashes(self.shingles)
        source_idx = words.text_of(first_words)[order]
        offsets = run_offsets(keys + source_idx.view(np.uint64))
        self._places = order[offsets[:-1]].astype(np.int32)
        self._sources = source_idx[offsets[:-1]]
        self._shingles = _SortedIndex(keys[offsets[:-1]])
        is_unique = np.zeros(len(order), bool)
        is_unique[self._places] = np.diff(offsets) == 1
        self.singles_before = sizes_to_offsets(is_unique)

        hashes = sources["hashes"].combine_chunks()
        values, order = sort_hashes(hashes.flatten().to_numpy())
        self._hashes = _SortedIndex(values)
        self._holders = parent_indices(hashes)[order]

    def matches(
        self, shingles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the source count per shingle, and the source index and position of each match."""
        entry_idx, match_counts = self._shingles.look_up(shingles)
        return match_counts, self._sources[entry_idx], self._places[entry_idx]

    def colliding(
        self, windows: pa.StructArray, pair_mask: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the pairs in `pair_mask` whose source matches at least `depth` overlapping windows.

        Each segment's windows have their own lane, encoded in the upper 32 bits of their positions.
        Segment-source pairs are numbered by lane, then by source.
        """
        min_hash, first, stop = (
            windows.field(name).to_numpy() for name in ("min_hash", "first", "stop")
        )
        entry_idx, match_counts = self._hashes.look_up(min_hash)
        pair_ids = ((first >> 32) * len(self.ids)).repeat(match_counts) + self._holders[
            entry_idx
        ]
        selected_idx = pair_mask[pair_ids].nonzero()[0]
        window_idx = np.arange(len(match_counts)).repeat(match_counts)[selected_idx]
        first, stop = (
            positions[window_idx] & 0xFFFFFFFF for positions in (first, stop)
        )
        return _filter_lanes_by_depth(pair_ids[selected_idx], first, stop, depth)


class _SortedIndex:
    """Binary search index over an array sorted in ascending order."""

    def __init__(self, values: np.ndarray):
        self._bounds = run_offsets(values)
        self._values = values[self._bounds[:-1]]

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching indices, concatenated in the order of `keys`, and the count per key."""
        if not len(self._values):
            return np.empty(0, np.int64), np.zeros(len(keys), np.int64)
        rank = self._values[:-1].searchsorted(keys)
        starts = self._bounds[rank]
        match_counts = (self._bounds[rank + 1] - starts) * (self._values[rank] == keys)
        return concat_ranges(starts, match_counts), match_counts


def _filter_shards_by_depth(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first, stop, window_shards = batch["windows"].flatten().flatten()
        window_idx = parent_indices(window_shards)
        shard_ids, shard_idx = np.unique(
            window_shards.flatten().to_numpy(), return_inverse=True
        )
        row_idx = parent_indices(batch["windows"])[window_idx]
        pairs, lane_ids = np.unique(row_idx << 32 | shard_idx, return_inverse=True)
        matched_pairs = pairs[
            _filter_lanes_by_depth(
                lane_ids,
                first.to_numpy()[window_idx],
                stop.to_numpy()[window_idx],
                depth,
            )
        ]
        yield pa.record_batch(
            {
                "stretch": batch["stretch"].take(matched_pairs >> 32),
                "shelf": shard_ids[matched_pairs % (1 << 32)],
            }
        )


def _filter_lanes_by_depth(
    lane_ids: np.ndarray, first: np.ndarray, stop: np.ndarray, depth: int
) -> np.ndarray:
    """Return the sorted IDs of lanes (interval groups) where at least `depth` intervals overlap."""
    starts = first + (lane_ids << 32)
    stops = stop + (lane_ids << 32)
    starts.sort()
    stops.sort()
    starts = starts[depth - 1 :]
    matched_lanes = starts[starts < stops[: len(starts)]] >> 32
    return matched_lanes[run_offsets(matched_lanes)[:-1]]
