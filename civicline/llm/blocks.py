"""Partition documents into evenly sized blocks and compute corpus-wide totals for their hashes.

Several operators need a global aggregate for every word or shingle of every text. Using one row
per occurrence would shuffle many times the input size and send each hot key to a single task.
Instead, a block requests each distinct key once, packing all keys for a bucket into one message.

With very many blocks, each message would hold a single key, and a hot key's bucket would receive
a message from every block. In that case tree aggregation is used: each intermediate aggregator
combines the requests of some blocks for a key range and forwards them as a block would. No task
has more than `MAX_FAN_OUT` senders or recipients, regardless of corpus size.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from civicline.functions.sql import exprs
from civicline.llm.arrays import (
    to_binary_array,
    get_byte_buffers,
    run_offsets,
    sort_hashes,
)
from civicline.scratch import materialize_large
from civicline.session import get_shuffle_partitions

# A task holds one block in memory at a time, plus working arrays about 30 times its size.
BLOCK_BYTES = 3 << 20
_MIN_BLOCK_BYTES = 128 << 10
_ROW_BYTES = 64
_ROW_HASH = "xxhash64(doc_id, text)"

# With full blocks, direct exchange scales to about 100 GB, and one intermediate level to 3 PB.
MAX_FAN_OUT = 1 << 15
_MESSAGE_SCHEMA = "block long, sender long, values binary"

# A block's distinct 64-bit hashes in ascending order, a row of int64 values for each hash,
# and a callback that builds the block's result from the corpus-wide values.
PartialAggregate = tuple[np.ndarray, np.ndarray, Callable[[np.ndarray], pa.Table]]


class HashBlocks:
    """Documents hash-partitioned into blocks by `doc_id` and `text`.

    This spreads duplicate texts and sources evenly and is deterministic across task retries.
    If the duplicates of one row would fill a block, rows are partitioned by a generated ID instead.
    That assignment is materialized first, because a retried task might generate different IDs.
    """

    def __init__(self, docs_df: DataFrame, block_bytes: int = BLOCK_BYTES):
        total_bytes, max_duplicate_bytes = _measure_sizes(docs_df)
        num_tasks = min(
            get_shuffle_partitions(docs_df.sparkSession),
            total_bytes // _MIN_BLOCK_BYTES,
        )
        self.count = max(1, num_tasks, math.ceil(total_bytes / block_bytes))
        if max_duplicate_bytes > block_bytes:
            block_expr = (
                f"pmod(xxhash64(monotonically_increasing_id()), {self.count}) AS block"
            )
            partitioned_df = materialize_large(docs_df.selectExpr("*", block_expr))
        else:
            partitioned_df = docs_df.selectExpr(
                "*", f"pmod({_ROW_HASH}, {self.count}) AS block"
            )
        self._groups = partitioned_df.groupBy("block")

    def map(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to the rows of each block. Row order is not guaranteed."""
        return self._groups.applyInArrow(func, schema)

    def meet(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with `other_df` on `block` and apply `func` to each cogroup."""
        return self._groups.cogroup(other_df.groupBy("block")).applyInArrow(
            func, schema
        )

    def with_totals(
        self,
        partial_agg_fn: Callable[[pa.Table], PartialAggregate],
        combine: np.ufunc,
        schema: str,
        exact: bool = False,
    ) -> DataFrame:
        """`combine` each hash's values across blocks, then finalize each block with the totals.

        Unless `exact` is set, only the low 32 bits of a hash are shuffled, as its bucket encodes
        much of the rest. About 1 in 10,000 hashes then collides, consistently across blocks.
        """
        tree_depth = 1
        while MAX_FAN_OUT**tree_depth < self.count:
            tree_depth += 1
        fan_out = math.ceil(self.count ** (1 / tree_depth))
        num_buckets = fan_out**tree_depth

        def exchange(
            groups: GroupedData, partial_agg_fn: Callable, schema: str, bucket_span: int
        ) -> DataFrame:
            key_type = np.uint64 if exact or bucket_span > 1 else np.uint32
            combine_requests = partial(_combine_messages, combine, key_type)

            def build_requests(rows: pa.Table) -> pa.Table:
                hashes, values, _ = partial_agg_fn(rows)
                sender = rows["block"][0].as_py()
                bucket_ids = ((hashes >> 32) * num_buckets >> 32).astype(np.int64)
                # Each range of `bucket_span` buckets has that many aggregators, sharded by sender.
                recipients = (
                    bucket_ids // bucket_span * bucket_span + sender % bucket_span
                )
                return _build_messages(
                    sender, recipients, hashes.astype(key_type), values
                )

            def build_responses(messages: pa.Table) -> pa.Table:
                _, totals, respond = combine_requests(messages)
                return respond(totals)

            def finalize_block(rows: pa.Table, messages: pa.Table) -> pa.Table:
                _, values, build_result = partial_agg_fn(rows)
                return build_result(
                    values + _values(messages.sort_by("sender")).reshape(values.shape)
                )

            grouped_requests = groups.applyInArrow(
                build_requests, f"{_MESSAGE_SCHEMA}, keys binary"
            ).groupBy("block")
            if bucket_span > 1:
                responses_df = exchange(
                    grouped_requests,
                    combine_requests,
                    _MESSAGE_SCHEMA,
                    bucket_span // fan_out,
                )
            else:
                responses_df = grouped_requests.applyInArrow(
                    build_responses, _MESSAGE_SCHEMA
                )
            return groups.cogroup(responses_df.groupBy("block")).applyInArrow(
                finalize_block, schema
            )

        return exchange(self._groups, partial_agg_fn, schema, num_buckets // fan_out)


def _measure_sizes(docs_df: DataFrame) -> tuple[int, int]:
    """Return the total bytes and the maximum bytes added by duplicates of any single row."""
    return (
        docs_df.selectExpr(
            f"{_ROW_HASH} AS row_hash", f"octet_length(text) + {_ROW_BYTES} AS size"
        )
        .groupBy("row_hash")
        .agg(*exprs("sum(size) AS size", "sum(size) - max(size) AS repeated"))
        .selectExpr("coalesce(sum(size), 0)", "coalesce(max(repeated), 0)")
        .first()
    )


def _build_messages(
    sender: int, recipients: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> pa.Table:
    """Build one message for each run of consecutive keys with the same recipient."""
    offsets = run_offsets(recipients)
    return pa.table(
        {
            "block": recipients[offsets[:-1]],
            "sender": np.full(len(offsets) - 1, sender, np.int64),
            "values": to_binary_array(values, offsets),
            "keys": to_binary_array(keys, offsets),
        }
    )


def _combine_messages(
    combine: np.ufunc, key_type: type, messages: pa.Table
) -> PartialAggregate:
    """Aggregate a task's messages by key. The returned callback builds one response per message."""
    keys, byte_offsets = get_byte_buffers(messages["keys"].combine_chunks())
    keys = keys.view(key_type)
    values = _values(messages).reshape(len(keys), -1)
    sorted_keys, order = sort_hashes(keys.astype(np.uint64) << 64 - 8 * keys.itemsize)
    key_offsets = run_offsets(sorted_keys)

    def respond(totals: np.ndarray) -> pa.Table:
        key_indices = np.empty_like(order)
        key_indices[order] = np.arange(len(totals)).repeat(np.diff(key_offsets))
        requested_totals = totals.take(key_indices, axis=0)
        # Most hashes occur in only one block, so the deltas are mostly zero and compress well.
        deltas = to_binary_array(
            requested_totals - values, byte_offsets // keys.itemsize
        )
        return pa.table(
            {"block": messages["sender"], "sender": messages["block"], "values": deltas}
        )

    combined_columns = [
        combine.reduceat(column[order], key_offsets[:-1]) for column in values.T
    ]
    return keys[order[key_offsets[:-1]]], np.column_stack(combined_columns), respond


def _values(messages: pa.Table) -> np.ndarray:
    return get_byte_buffers(messages["values"].combine_chunks())[0].view(np.int64)
