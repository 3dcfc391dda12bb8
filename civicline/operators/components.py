"""Connected components by randomized contraction.

In each iteration, tasks first run union-find on bounded chunks of their partition's edges. Every
node is then merged into the lowest-ranked node it was linked to, ranked by a newly seeded hash.
That removes a constant fraction of the nodes regardless of graph shape (Bögeholz, Brand and
Todor, "In-database connected component analysis", 2020), and far more when neighbouring edges are
co-located. Long chains take a logarithmic number of iterations, and a high-degree node costs only
a partial aggregation.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicline.scratch import materialize

# Approximate number of edges a task holds in memory at once (a few megabytes).
CHUNK_EDGES = 100_000


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Map each `node` with an edge to another node to its `component`, identified by one member.

    `edges` has two non-null columns of the same atomic type; direction and duplicates are ignored.
    """
    remaining = materialize(edges.toDF("a", "b").filter("a != b"))
    mappings: list[DataFrame] = []
    while remaining.count() > chunk_edges:
        seed = len(mappings)
        star_edges = materialize(_build_star_edges(remaining, seed, chunk_edges))
        representative = F.expr(f"min_by(b, {_node_rank_sql('b', seed)})")
        mappings.append(
            materialize(
                star_edges.groupBy("a")
                .agg(representative)
                .toDF("node", "representative")
            )
        )
        remaining = materialize(_contract_edges(star_edges, mappings[-1]))

    # The remaining edges fit in a single chunk, so its star edges give the components directly.
    final_star_edges = _build_star_edges(
        remaining.coalesce(1), len(mappings), chunk_edges
    )
    components = materialize(final_star_edges.toDF("node", "component"))
    for mapping in reversed(mappings):
        parent_components = components.toDF("representative", "component")
        components = materialize(
            mapping.join(parent_components, "representative", "left").selectExpr(
                "node", "coalesce(component, representative) AS component"
            )
        )
    return components


def _node_rank_sql(node: str, seed: int) -> str:
    return f"xxhash64({seed}, {node})"


def _build_star_edges(edges: DataFrame, seed: int, chunk_edges: int) -> DataFrame:
    """Link each node `a` to the lowest-ranked node `b` reachable within its chunk."""
    ranked = edges.selectExpr(
        "a", "b", *(f"{_node_rank_sql(col, seed)} AS rank_{col}" for col in "ab")
    )
    return ranked.mapInArrow(
        partial(_iter_star_edges, chunk_edges=chunk_edges), edges.schema
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("a", "new_a"), "a")
        .join(mapping.toDF("b", "new_b"), "b")
        .filter("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )


def _iter_star_edges(
    batches: Iterator[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    chunk: list[pa.RecordBatch] = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= chunk_edges:
            yield _union_find(chunk)
            chunk = []
    if chunk:
        yield _union_find(chunk)


def _union_find(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Index the nodes by rank, then repeatedly link each root to its smallest adjacent root."""
    endpoints = pa.concat_arrays(
        [batch[col] for col in "ab" for batch in chunk]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [batch[f"rank_{col}"] for col in "ab" for batch in chunk]
    )
    rank_order = ranks.argsort()
    nodes = endpoints.dictionary.take(rank_order)

    a, b = np.split(rank_order.argsort()[codes], 2)
    root = np.arange(len(nodes))
    while a.size:
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a][roots_differ]
        b = root[b][roots_differ]
    return pa.record_batch([nodes, nodes.take(root)], ["a", "b"])
