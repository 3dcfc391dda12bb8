"""Skew-aware operators over each key's time-ordered events.

A window partitioned by key would send all rows of a hot key to one task. Instead, the events of
skewed keys are range-partitioned into buckets of roughly equal size (the `slot` column), which are
processed in parallel. Only each slot's one or two boundary rows go through a per-key window. All
other keys use a regular window, which needs a single shuffle.

Which keys are treated as skewed affects only performance, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicline.functions.sql import exprs, is_in, union_all
from civicline.scratch import materialize
from civicline.session import get_shuffle_partitions

EVERY_KEY, NO_KEY = "true", "false"

_HASH_BUCKETS = 65_536

# Slots are hash-partitioned across tasks, so using several per task helps balance the load.
_SLOTS_PER_TASK = 4


def detect_skewed_keys(
    rows: DataFrame, key: Sequence[str], min_rows: int = 50_000
) -> str:
    """Return a SQL predicate matching the keys with approximately `min_rows` rows or more.

    Rows are counted per hash bucket, so only the key is scanned and the collected result is bounded.
    A bucket is skewed if it has at least `min_rows` more rows than the smallest one, which is the
    baseline for a table of this size. Non-skewed keys that hash to a skewed bucket also match.
    """
    bucket_expr = f"pmod(xxhash64({', '.join(key)}), {_HASH_BUCKETS})"
    bucket_counts = rows.groupBy(F.expr(bucket_expr)).count().toArrow()
    bucket_ids, counts = (column.to_numpy() for column in bucket_counts.columns)
    baseline = counts.min() if len(counts) == _HASH_BUCKETS else 0
    skewed_buckets = sorted(bucket_ids[counts >= baseline + min_rows].tolist())
    return is_in(bucket_expr, skewed_buckets) if skewed_buckets else NO_KEY


def compute_state_runs(
    events: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    state: Sequence[str],
    *,
    carry: Sequence[str] = (),
    peaks: Sequence[str] = (),
    crowded: str = EVERY_KEY,
    slots: int | None = None,
) -> DataFrame:
    """Return one row per run of a key's consecutive events with the same `state` (gaps and islands).

    `order` must be unique within a key. Key and state comparisons are null-safe. `crowded` is a
    predicate for skewed keys, as returned by `detect_skewed_keys`. Besides the key, each run has:

    - `run_no`: its 1-based position within the key
    - `head`: a struct of the `order`, `state` and `carry` columns of its first event
    - `next_head`: the head of the key's next run, or null
    - `length`: its number of events
    - `max_<name>`: the maximum of each column in `peaks`
    """
    head_expr = f"struct({', '.join([*order, *state, *carry])}) AS head"
    events = events.selectExpr(*key, *peaks, head_expr)
    unskewed_runs = _compute_runs_per_group(
        events.filter(f"NOT ({crowded})"), key, state, peaks
    )
    if crowded == NO_KEY:
        return unskewed_runs
    bucketed_df = _assign_range_buckets(events.filter(crowded), [*key, "head"], slots)
    partial_runs = _compute_runs_per_group(bucketed_df, [*key, "slot"], state, peaks)
    return union_all(
        unskewed_runs, _merge_partial_runs(materialize(partial_runs), key, state, peaks)
    )


def asof_join(
    rows: DataFrame,
    time: str,
    candidates: DataFrame,
    order: Sequence[str],
    key: Sequence[str],
    *,
    crowded: str = EVERY_KEY,
    slots: int | None = None,
) -> DataFrame:
    """As-of join each row to the latest candidate with the same key strictly before `time`.

    `order` ranks the candidates and starts with their timestamp. The match is added as `previous`,
    a struct of the candidate's non-key columns, or null. Both timestamps must be non-null.
    """
    payload_cols = [name for name in candidates.columns if name not in (*key, *order)]
    candidate_structs = candidates.selectExpr(
        *key,
        f"{order[0]} AS {time}",
        f"struct({', '.join([*order, *payload_cols])}) AS _offer",
    )
    is_unskewed = f"NOT ({crowded})"
    unskewed_df = _forward_fill_candidates(
        rows.filter(is_unskewed), candidate_structs.filter(is_unskewed), key, time
    )
    if crowded == NO_KEY:
        return unskewed_df

    # Rows with the same key and timestamp share a match, so compute it only once.
    timeline = union_all(rows.select(*key, time), candidate_structs).filter(crowded)
    bucketed_df = _assign_range_buckets(
        timeline.groupBy(*key, time).agg(_latest_candidate_agg()), [*key, time], slots
    )

    def previous_candidate_sql(partition_cols: Sequence[str], order_col: str) -> str:
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"max(_offer) OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {order_col} {frame})"

    # Seed each slot with the latest candidate from earlier slots. Its null timestamp sorts first.
    seeds = (
        bucketed_df.groupBy(*key, "slot")
        .agg(_latest_candidate_agg())
        .selectExpr(*key, "slot", f"{previous_candidate_sql(key, 'slot')} AS _offer")
    )
    previous_expr = f"{previous_candidate_sql([*key, 'slot'], time)} AS previous"
    matches = materialize(
        union_all(bucketed_df, seeds).selectExpr(*key, time, previous_expr)
    )
    return union_all(
        unskewed_df, _null_safe_join(rows.filter(crowded), matches, [*key, time])
    )


def _assign_range_buckets(
    rows: DataFrame, order: Sequence[str], slots: int | None
) -> DataFrame:
    """Add a `slot` id by range-partitioning on `order`, materialized to keep the boundaries stable."""
    slots = slots or _SLOTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    partitioned_df = rows.repartitionByRange(slots, *order)
    return materialize(partitioned_df.selectExpr("*", "spark_partition_id() AS slot"))


def _latest_candidate_agg() -> Column:
    return F.expr("max(_offer) AS _offer")


def _forward_fill_candidates(
    rows: DataFrame,
    candidate_structs: DataFrame,
    partition_cols: Sequence[str],
    time: str,
) -> DataFrame:
    # Rows sort before candidates with the same timestamp, so only strictly earlier ones match.
    running_window = (
        f"OVER (PARTITION BY {', '.join(partition_cols)}"
        f" ORDER BY {time} NULLS FIRST, _asks NULLS LAST ROWS UNBOUNDED PRECEDING)"
    )
    return (
        union_all(rows.selectExpr("*", "true AS _asks"), candidate_structs)
        .selectExpr(*rows.columns, "_asks", f"max(_offer) {running_window} AS previous")
        .filter("_asks")
        .drop("_asks")
    )


def _compute_runs_per_group(
    events: DataFrame,
    group_cols: Sequence[str],
    state: Sequence[str],
    peaks: Sequence[str],
) -> DataFrame:
    partition_by = f"PARTITION BY {', '.join(group_cols)}"
    ordered_window = f"OVER ({partition_by} ORDER BY head)"
    running_window = f"OVER ({partition_by} ORDER BY head ROWS UNBOUNDED PRECEDING)"
    return (
        events.selectExpr(
            "*", f"{_state_changed_sql(state, ordered_window)} AS is_start"
        )
        .selectExpr("*", f"count_if(is_start) {running_window} AS run_no")
        .groupBy(*group_cols, "run_no")
        .agg(
            *exprs("min(head) AS head", "count(*) AS length"),
            *exprs(*(f"max({name}) AS max_{name}" for name in peaks)),
        )
        .selectExpr(
            "*", f"lead(head) OVER ({partition_by} ORDER BY run_no) AS next_head"
        )
    )


def _merge_partial_runs(
    partial_runs: DataFrame,
    key: Sequence[str],
    state: Sequence[str],
    peaks: Sequence[str],
) -> DataFrame:
    """Merge the partial runs computed per slot into complete runs per key."""
    partial_runs = partial_runs.withColumnRenamed("run_no", "piece_no")
    # A slot's interior runs are complete. Its first and last may continue in adjacent slots.
    is_interior = "piece_no > 1 AND next_head IS NOT NULL"

    key_window = f"OVER (PARTITION BY {', '.join(key)} ORDER BY slot, piece_no)"
    run_increment = f"IF(piece_no > 1, piece_no - 1, bigint({_state_changed_sql(state, key_window)}))"
    boundary_runs = (
        partial_runs.filter(f"NOT ({is_interior})")
        .selectExpr(
            "*",
            f"{run_increment} AS runs_begun",
            f"coalesce(next_head, lead(head) {key_window}) AS following",
        )
        .selectExpr("*", f"sum(runs_begun) {key_window} AS run_no")
    )
    merged_runs = boundary_runs.groupBy(*key, "run_no").agg(
        *exprs("min(head) AS head", "max_by(following, head) AS next_head"),
        *exprs(
            "sum(length) AS length",
            *(f"max(max_{name}) AS max_{name}" for name in peaks),
        ),
    )

    # Renumber interior runs using the offset of the last partial run in their slot.
    offsets = boundary_runs.filter("piece_no > 2").selectExpr(
        *key, "slot", "run_no - piece_no AS shift"
    )
    interior_runs = _null_safe_join(
        partial_runs.filter(is_interior), offsets, [*key, "slot"]
    )
    renumbered_runs = interior_runs.selectExpr("*", "piece_no + shift AS run_no")
    return union_all(merged_runs, renumbered_runs.drop("slot", "piece_no", "shift"))


def _null_safe_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join on `join_keys` using null-safe equality."""
    join_condition = F.expr(
        " AND ".join(f"_rows.{name} <=> _extras.{name}" for name in join_keys)
    )
    lookup_cols = [name for name in lookup_df.columns if name not in join_keys]
    return (
        rows.alias("_rows")
        .join(lookup_df.alias("_extras"), join_condition)
        .selectExpr("_rows.*", *lookup_cols)
    )


def _state_changed_sql(state: Sequence[str], window: str) -> str:
    state_struct = f"struct({', '.join(f'head.{name}' for name in state)})"
    return f"({state_struct} IS DISTINCT FROM lag({state_struct}) {window})"
