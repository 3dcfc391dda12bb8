"""Exact Jaccard matching within dense groups of sets, where prefix filtering is ineffective.

Many variants of one text can pass every candidate filter even though most pairs fall just below
the similarity threshold. To avoid materializing those pairs, each group is partitioned into tiles.
Each tile counts all overlaps by matrix multiplication and emits only enough edges to preserve
connectivity.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from civicline.functions.sql import exprs
from civicline.llm.arrays import run_offsets, count_values
from civicline.scratch import Materializer

# Approximate token count per tile side. A fixed per-set overhead also bounds the number of sets.
TILE_TOKENS = 300_000
_TOKENS_PER_SET = 200
_TOKENS_PER_PRODUCT = 2048


def find_dense_group_edges(
    members: DataFrame, threshold_pct: int, materialize: Materializer
) -> DataFrame:
    """Return component edges (`a`, `b`) that preserve the connectivity of all within-group matches.

    `members` must be materialized, with columns `node`, `crowd`, `component`, `n_shingles` and
    `tokens`. The group key `crowd` is the id of the group's largest component, whose sets are not
    compared with each other.
    """
    weight_expr = f"sum(size(tokens) + {_TOKENS_PER_SET})"
    grid_shapes = members.groupBy("crowd").agg(
        *exprs(
            f"ceil({weight_expr} FILTER (WHERE component != crowd) / {TILE_TOKENS}) AS height",
            f"ceil({weight_expr} / {TILE_TOKENS}) AS width",
        )
    )
    members = members.join(materialize(grid_shapes.filter("height > 0")), "crowd")
    probes = members.filter("component != crowd").selectExpr(
        *("*", "true AS is_probe"),
        *("pmod(xxhash64(node), height) AS y", "explode(sequence(0, width - 1)) AS x"),
    )
    candidates = members.selectExpr(
        *("*", "false AS is_probe"),
        *("explode(sequence(0, height - 1)) AS y", "pmod(xxhash64(node), width) AS x"),
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        is_probe = pc.field("is_probe")
        return _find_tile_edges(
            tile.filter(is_probe), tile.filter(~is_probe), threshold_pct
        )

    tiles = probes.union(candidates).groupBy("crowd", "y", "x")
    return tiles.applyInArrow(find_edges, "a long, b long").distinct()


def _find_tile_edges(
    probes: pa.Table, candidates: pa.Table, threshold_pct: int
) -> pa.Table:
    size_sums = np.add.outer(
        probes["n_shingles"].to_numpy(), candidates["n_shingles"].to_numpy()
    )
    is_match = (100 + threshold_pct) * _count_overlaps(
        probes, candidates
    ) >= threshold_pct * size_sums
    # Connect each probe to its first match, then connect that representative to its other matches.
    probe_idx = np.flatnonzero(is_match.any(axis=1))
    first_match = is_match[probe_idx].argmax(axis=1) if len(probe_idx) else probe_idx
    probe_idx = probe_idx[first_match.argsort()]
    first_match = np.sort(first_match)
    run_starts = run_offsets(first_match)[:-1]
    run_idx, candidate_idx = np.logical_or.reduceat(
        is_match[probe_idx], run_starts
    ).nonzero()

    probe_components = probes["component"].to_numpy()
    candidate_components = candidates["component"].to_numpy()
    a = np.concatenate(
        [probe_components[probe_idx], candidate_components[candidate_idx]]
    )
    b = candidate_components[
        np.concatenate([first_match, first_match[run_starts][run_idx]])
    ]
    return pa.table({"a": a[a != b], "b": b[a != b]})


def _count_overlaps(probes: pa.Table, candidates: pa.Table) -> np.ndarray:
    """Count the tokens shared by each probe-candidate pair."""
    token_lists = [side["tokens"].combine_chunks() for side in (probes, candidates)]
    shared_tokens = np.intersect1d(
        *(count_values(side.flatten().to_numpy())[0] for side in token_lists), True
    )

    def iter_incidence_matrices(sets: pa.ListArray):
        """Yield a set-by-token incidence matrix for each chunk of shared tokens."""
        tokens = sets.flatten().to_numpy()
        set_indices = sets.value_parent_indices().to_numpy()
        entries = np.flatnonzero(np.isin(tokens, shared_tokens))
        entries = entries[tokens[entries].argsort()]
        chunk_idx, column_idx = np.divmod(
            shared_tokens.searchsorted(tokens[entries]), _TOKENS_PER_PRODUCT
        )
        for start, stop in pairwise(run_offsets(chunk_idx)):
            matrix = np.zeros((len(sets), column_idx[stop - 1] + 1), np.float32)
            matrix[set_indices[entries[start:stop]], column_idx[start:stop]] = 1
            yield matrix

    overlaps = np.zeros((len(probes), len(candidates)), np.int64)
    for left, right in zip(*map(iter_incidence_matrices, token_lists), strict=True):
        overlaps += (left @ right.T).astype(np.int64)
    return overlaps
