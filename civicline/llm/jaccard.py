"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Shingles are sorted by ascending corpus frequency. Two similar sets must share one shingle in their
base prefixes, and k shingles when both prefixes are extended by k - 1. Each document uses the k
with the lowest estimated cost (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012), and
only pairs that pass this filter are verified on their full sets.

Duplicate clusters would produce a quadratic number of pairs, so identical sets are deduplicated
first, and each set is then compared with the leaders (representative sets) of its prefix shingles.
This connects most of each cluster. An exhaustive search then checks only the pairs that are not yet
connected, so no component is missed. Shingles that would still produce too many pairs have their
sets compared in tiles instead (see `crowds`).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicline.functions.sql import exprs
from civicline.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    mix64,
    count_values,
)
from civicline.llm.blocks import BLOCK_BYTES, HashBlocks, PartialAggregate
from civicline.llm.corpus import (
    ROW_KEY,
    join_on_row_key,
    select_text_with_original,
    select_text,
)
from civicline.llm.crowds import find_dense_group_edges
from civicline.llm.shingles import Words
from civicline.operators.components import connected_components
from civicline.scratch import Materializer, materialize_large, workspace


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Shingle size in words and Jaccard threshold in percent. Other fields affect only performance."""

    shingle_words: int = 5
    percent: int = 75
    max_matches: int = 8
    max_probes: int = 32
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.max_matches) < 1:
            raise ValueError("percent must be from 1 to 100, and the counts positive")


DEFAULT_JOIN_CONFIG = JaccardJoinConfig()

# `tokens` omits shingles unique to one row, which sort first and can never match. `base` is the
# base prefix length within `tokens`, and `matches` is the overlap required in the extended prefix.
_SETS_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, set_key binary,"
    " tokens array<long>, base long, matches long"
)
# Sort key for choosing a component's canonical row: smallest id (nulls last), then text hash.
_MEMBER_STRUCT = "struct(doc_id IS NULL AS unnamed, doc_id, text_hash)"


def components(
    docs: DataFrame, join: JaccardJoinConfig = DEFAULT_JOIN_CONFIG
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for each input row.

    Each text becomes a set of five-word shingles, with A-Z lowercased, compared as 64-bit hashes.
    A shorter text is a single shingle. Rows are connected if their similarity is at or above the
    threshold, and `component_id` is the smallest non-null id in the component, or null if there is
    none. Null or blank text has an empty set and forms a singleton. Duplicate rows are connected
    to each other. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_components(docs, join).selectExpr(
        "doc_id", "n_shingles", "keeper.doc_id AS component_id", "component_size"
    )


def deduplicate_by_component(
    docs: DataFrame, join: JaccardJoinConfig = DEFAULT_JOIN_CONFIG
) -> DataFrame:
    """Keep the row with the smallest id in each component (see `components`), with all its columns.

    Ties between rows with the same id and text are broken by ordering on the row's values.
    """
    canonical_keys = _assign_components(docs, join).filter("doc_id <=> keeper.doc_id")
    canonical_keys = canonical_keys.selectExpr(
        "keeper.doc_id", "keeper.text_hash", "true AS stays"
    ).distinct()
    rows = select_text_with_original(docs).selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "original"
    )
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {ROW_KEY} ORDER BY string(original))"
    )
    return (
        join_on_row_key(rows, materialize_large(canonical_keys))
        .filter("stays")
        .selectExpr("original", f"{row_number_expr} AS copy")
        .filter("copy = 1")
        .select("original.*")
    )


def find_similar_pairs(
    docs: DataFrame, join: JaccardJoinConfig = DEFAULT_JOIN_CONFIG
) -> DataFrame:
    """Return all similar pairs of distinct sets: `doc_id`, the larger `other_id`, and `jaccard`.

    Rows with identical sets are represented by their smallest id and counted in `copies` and
    `other_copies`. A cluster of n near-duplicates yields up to n * n / 2 pairs, which `components`
    avoids generating.
    """
    with workspace(docs.sparkSession) as materialize:
        _, sets = _build_members_and_sets(docs, join, materialize)
        postings = _filter_cross_component_postings(
            _build_prefix_postings(sets, join, "node AS component"), materialize
        )
        node_metadata = sets.selectExpr("node", "struct(keeper, copies)")
        return materialize_large(
            _verified(_generate_cross_component_pairs(postings), sets, join)
            .join(node_metadata.toDF("a", "one"), "a")
            .join(node_metadata.toDF("b", "two"), "b")
            .selectExpr("*", "least(one, two) AS first", "greatest(one, two) AS later")
            .selectExpr(
                *("first.keeper.doc_id", "later.keeper.doc_id AS other_id"),
                *(
                    "common / in_either AS jaccard",
                    "first.copies",
                    "later.copies AS other_copies",
                ),
            )
        )


def choose_required_matches(
    counts: np.ndarray, offsets: np.ndarray, base: np.ndarray, max_matches: int
) -> np.ndarray:
    """Choose the number of required prefix matches that minimizes each set's estimated cost.

    `counts` holds the corpus frequencies of each set's sorted shingles, and `base` the base prefix
    lengths. Each candidate costs a prefix comparison, plus a full set comparison if it passes the
    filter. If the candidates have n postings for a prefix in total, at most n / k match k times.
    """
    starts = offsets[:-1, None]
    sizes = np.diff(offsets)[:, None]
    matches = np.arange(1, max_matches + 1)
    prefix_lengths = base[:, None] + matches - 1
    cumulative_postings = sizes_to_offsets(counts - 1)
    postings = (
        cumulative_postings[starts + np.minimum(prefix_lengths, sizes)]
        - cumulative_postings[starts]
    )
    max_candidates = np.minimum.accumulate(postings / matches, axis=1)
    cost = max_candidates[:, :1] * prefix_lengths + max_candidates * sizes
    return matches[np.where(prefix_lengths <= sizes, cost, np.inf).argmin(axis=1)]


def _assign_components(docs: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Label each row with its component's size and `keeper`, the first member by id and text hash."""
    with workspace(docs.sparkSession) as materialize:
        members, sets = _build_members_and_sets(docs, join, materialize)
        node_components = _find_connected_components(sets, join, materialize)
        labelled_sets = materialize(
            _with_component(
                sets.select("node", "set_key", "keeper", "copies"), node_components
            )
        )
        agg_exprs = exprs("min(keeper) AS keeper", "sum(copies) AS component_size")
        component_stats = materialize(
            labelled_sets.groupBy("component").agg(*agg_exprs)
        )
        set_components = materialize(
            labelled_sets.select("set_key", "component").join(
                component_stats, "component"
            )
        )
        return materialize_large(
            members.join(set_components, "set_key", "left").selectExpr(
                *(
                    "doc_id",
                    "n_shingles",
                    f"coalesce(keeper, {_MEMBER_STRUCT}) AS keeper",
                ),
                "coalesce(component_size, 1) AS component_size",
            )
        )


def _build_members_and_sets(
    docs: DataFrame, join: JaccardJoinConfig, materialize: Materializer
) -> list[DataFrame]:
    """Return each row's shingle set, and the distinct sets that could match, each with a `node` id."""
    blocks = HashBlocks(
        select_text(docs).selectExpr("*", "xxhash64(text) AS text_hash"),
        join.block_bytes,
    )
    members = materialize(
        blocks.with_totals(
            partial(_aggregate_shingle_counts, join), np.add, _SETS_SCHEMA
        )
    )
    first_exprs = [
        f"first({name}) AS {name}"
        for name in ("n_shingles", "tokens", "base", "matches")
    ]
    sets = materialize(
        members.filter("base > 0")
        .groupBy("set_key")
        .agg(
            *exprs(
                f"min({_MEMBER_STRUCT}) AS keeper", "count(*) AS copies", *first_exprs
            )
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    return [members, sets]


def _find_connected_components(
    sets: DataFrame, join: JaccardJoinConfig, materialize: Materializer
) -> DataFrame:
    """Return the `component` of each `node` that has at least one edge."""
    leader_edges = _verified(
        _generate_leader_pairs(_build_prefix_postings(sets, join), materialize),
        sets,
        join,
    )
    initial_components = connected_components(
        materialize(leader_edges.select("a", "b"))
    )

    postings = _filter_cross_component_postings(
        _build_prefix_postings(
            materialize(_with_component(sets, initial_components)), join, "component"
        ),
        materialize,
    )
    cross_edges = _verified(
        _generate_cross_component_pairs(
            postings.filter(f"probes <= {join.max_probes}")
        ),
        sets,
        join,
    )
    edges = initial_components.union(cross_edges.select("a", "b"))
    dense_postings = postings.filter(f"probes > {join.max_probes}")
    if not dense_postings.isEmpty():
        dense_groups = dense_postings.selectExpr(
            "largest AS crowd", "node", "component"
        ).distinct()
        dense_groups = materialize(
            dense_groups.join(sets.select("node", "n_shingles", "tokens"), "node")
        )
        edges = edges.union(
            find_dense_group_edges(dense_groups, join.percent, materialize)
        )
    return connected_components(materialize(edges))


def _with_component(sets: DataFrame, node_components: DataFrame) -> DataFrame:
    joined = sets.join(node_components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _build_prefix_postings(
    sets: DataFrame, join: JaccardJoinConfig, *keep: str
) -> DataFrame:
    """Build an inverted index with one row per shingle in each set's base prefix.

    `reach` is the positional filter bound: the maximum size of a matching set if this shingle is
    the first one they share, so that only shingles from this position onward can overlap.
    """
    max_size_expr = (
        f"(n_tokens - place) * {100 + join.percent}L DIV {join.percent} - n_shingles"
    )
    return (
        sets.selectExpr("*", "size(tokens) AS n_tokens")
        .selectExpr("*", "posexplode(slice(tokens, 1, base)) AS (place, token)")
        .selectExpr("token", "node", "n_shingles", f"{max_size_expr} AS reach", *keep)
    )


def _generate_leader_pairs(postings: DataFrame, materialize: Materializer) -> DataFrame:
    """Pair each set with two leaders per prefix shingle: the most central set and an arbitrary one."""
    central_node_expr = "max_by(node, struct(reach / n_shingles, node))"
    leaders = materialize(
        postings.groupBy("token")
        .agg(
            *exprs(
                f"array({central_node_expr}, min_by(node, xxhash64(node))) AS leaders",
                "count(*) AS n",
            )
        )
        .filter("n > 1")
    )
    return postings.join(leaders, "token").selectExpr(
        "node", "explode(leaders) AS other"
    )


def _filter_cross_component_postings(
    postings: DataFrame, materialize: Materializer
) -> DataFrame:
    """Keep the postings that could match a posting from another component.

    Adds each shingle's `largest` component and `probes`, its number of postings in other components.
    """
    bound_exprs = ("min(n_shingles) AS n_shingles", "max(reach) AS reach")
    largest_expr = "max_by(component, struct(n, xxhash64(component))) AS largest"
    shingle_stats = materialize(
        postings.groupBy("token", "component")
        .agg(*exprs("count(*) AS n", *bound_exprs))
        .groupBy("token")
        .agg(*exprs(largest_expr, "sum(n) - max(n) AS probes", *bound_exprs))
        .filter("probes > 0 AND n_shingles <= reach")
        .withColumnsRenamed({"n_shingles": "least_size", "reach": "most_reach"})
    )
    return materialize(
        postings.join(shingle_stats, "token").filter(
            "reach >= least_size AND n_shingles <= most_reach"
        )
    )


def _generate_cross_component_pairs(postings: DataFrame) -> DataFrame:
    """Generate all cross-component pairs that share a prefix shingle and pass the positional filter.

    Each shingle's largest component is excluded from the probe side to skip its internal pairs.
    """
    join_condition = F.expr(
        "probe.token = held.token"
        " AND (held.component = held.largest OR probe.component < held.component)"
        " AND probe.n_shingles <= held.reach AND held.n_shingles <= probe.reach"
    )
    probes = postings.filter("component != largest").alias("probe")
    return probes.join(postings.alias("held"), join_condition).selectExpr(
        "probe.node", "held.node AS other"
    )


def _verified(
    candidates: DataFrame, sets: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Return pairs (`a`, `b`) that meet the threshold, filtering by prefix before joining full sets."""

    def with_overlap_count(
        pairs: DataFrame, tokens_expr: str, extra_col: str
    ) -> DataFrame:
        node_tokens = sets.selectExpr(
            "node", f"struct({tokens_expr} AS tokens, {extra_col})"
        )
        joined = pairs.join(node_tokens.toDF("a", "one"), "a").join(
            node_tokens.toDF("b", "two"), "b"
        )
        overlap_expr = "bigint(size(array_intersect(one.tokens, two.tokens)))"
        return joined.selectExpr("*", f"{overlap_expr} AS common")

    pairs = candidates.filter("node != other")
    pairs = pairs.selectExpr(
        "least(node, other) AS a", "greatest(node, other) AS b"
    ).distinct()
    pairs = with_overlap_count(pairs, "slice(tokens, 1, base + matches - 1)", "matches")
    pairs = pairs.filter("common >= least(one.matches, two.matches)").select("a", "b")
    return (
        with_overlap_count(pairs, "tokens", "n_shingles")
        .selectExpr(
            "a", "b", "common", "one.n_shingles + two.n_shingles - common AS in_either"
        )
        .filter(f"100 * common >= {join.percent} * in_either")
    )


def _aggregate_shingle_counts(
    join: JaccardJoinConfig, rows: pa.Table
) -> PartialAggregate:
    """Count a block's rows per shingle; the callback builds sorted sets and prefixes from corpus totals."""
    words = Words(rows["text"].combine_chunks())
    hashes, first_words = words.shingles(join.shingle_words, keep_short=True)
    hashes, hash_idx = np.unique(hashes, return_inverse=True)
    row_idx, hash_idx = np.divmod(
        count_values(words.text_of(first_words) << 32 | hash_idx)[0], 1 << 32
    )

    def build_sets(totals: np.ndarray) -> pa.Table:
        counts = totals[hash_idx, 0]
        sizes = np.bincount(row_idx, minlength=len(rows))
        n_shared = np.bincount(row_idx[counts > 1], minlength=len(rows))
        min_overlap = np.maximum(-(-sizes * join.percent // 100), 1)
        base = np.maximum(n_shared - min_overlap + 1, 0)
        shared_idx = np.flatnonzero((counts > 1) & (base > 0)[row_idx])
        shared_idx = shared_idx[np.lexsort((counts[shared_idx], row_idx[shared_idx]))]
        tokens = hashes[hash_idx[shared_idx]]
        offsets = sizes_to_offsets(n_shared * (base > 0))
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "text_hash": rows["text_hash"],
                "n_shingles": sizes,
                "set_key": _compute_set_keys(hashes[hash_idx], row_idx, len(rows)),
                "tokens": to_list_array(tokens.view(np.int64), offsets),
                "base": base,
                "matches": choose_required_matches(
                    counts[shared_idx], offsets, base, join.max_matches
                ),
            }
        )

    return hashes, np.bincount(hash_idx)[:, None], build_sets


def _compute_set_keys(hashes: np.ndarray, row_idx: np.ndarray, n_rows: int) -> pa.Array:
    """Compute a 128-bit digest of each row's set of hashes."""
    sums = np.zeros((2, n_rows), np.uint64)
    np.add.at(sums[0], row_idx, hashes)
    np.add.at(sums[1], row_idx, mix64(hashes))
    return to_binary_array(sums.T, np.arange(n_rows + 1))
