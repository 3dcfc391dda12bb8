"""Load the raw table from landed JSON pages or from the typed change feed.

Each load archives its batch, merges it and writes its log entry in one transaction. An interrupted
load leaves the archive, the table and the cursor unchanged, so it is safe to retry.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame

from civicline.city import HISTORY_START
from civicline.functions.sql import exprs, collect_aggregates, literal
from civicline.operators.extract import (
    lineage_columns,
    add_delivery_lineage,
    filter_updated_between,
)
from civicline.plans.archive import append_to_archive
from civicline.plans.load_log import (
    INCREMENTAL,
    IncompleteExtractError,
    LoadLogEntry,
    LoadScope,
)
from civicline.plans.warehouse import Warehouse
from civicline.schema import KEY, SOURCE_FIELDS
from civicline.scratch import create_scratch_folder
from civicline.session import cached, run_concurrently
from civicline.sources import drift
from civicline.sources.pages import gaps, explode_page_entries, rejects
from civicline.sources.tables import Table


def load_pages(
    warehouse: Warehouse,
    pages_df: DataFrame,
    started_at: datetime,
    scope: LoadScope = INCREMENTAL,
) -> LoadLogEntry:
    """Load landed pages: quarantine invalid entries, archive the batch and merge it.

    If any page offset is missing, the rest is merged but the load is marked incomplete and the
    cursor does not advance, so the next load requests the range again. A full refresh raises
    `IncompleteExtractError` instead, as it would drop rows.
    """
    load = warehouse.load_log.plan(started_at, scope)
    with warehouse.load_log.attempt(load), cached(
        explode_page_entries(pages_df)
    ) as entries_df:
        records_df = add_record_lineage(
            entries_df, drift.find_undeclared_fields(entries_df)
        )
        batch_df = filter_updated_between(records_df, load.reads_after, scope.end)
        load, error_metrics, gap_count, _ = run_concurrently(
            warehouse.spark,
            lambda: _with_batch_metrics(
                load, filter_updated_between(entries_df, load.reads_after, scope.end)
            ),
            lambda: collect_aggregates(entries_df, "count(fault) AS unreadable_pages"),
            gaps(entries_df).count,
            lambda: quarantine_rejects(warehouse, entries_df),
        )
        load = replace(load, **error_metrics, gaps=gap_count)
        if load.gaps and scope.full_refresh:
            raise IncompleteExtractError(f"load {load.load_id} lacks {load.gaps} pages")
        if load.gaps:
            load = replace(load, cursor_value=load.cursor_before)
        with warehouse.transaction() as txn:
            store_batch(txn, batch_df, scope.full_refresh)
            return txn.load_log.record(load, "incomplete" if load.gaps else "completed")


def load_feed(
    warehouse: Warehouse,
    feed_df: DataFrame,
    started_at: datetime,
    scope: LoadScope = INCREMENTAL,
    before_merge: Callable[[Warehouse, DataFrame], None] | None = None,
) -> LoadLogEntry:
    """Load the typed change feed: quarantine rows with null keys, archive the batch and merge it.

    The `before_merge` hook receives the batch, and its writes commit in the load's transaction.
    """
    load = warehouse.load_log.plan(started_at, scope)
    route = "backfill" if load.load_mode == "backfill" else "feed"
    deliveries_df = filter_updated_between(feed_df, load.reads_after, scope.end)
    batch_df = add_delivery_lineage(deliveries_df, route=route)
    with warehouse.load_log.attempt(load), warehouse.transaction() as txn:
        if before_merge:
            before_merge(txn, batch_df)
        load, *_ = run_concurrently(
            warehouse.spark,
            lambda: _with_batch_metrics(
                load, batch_df.select("landing_id", KEY, "updated_date").distinct()
            ),
            lambda: _quarantine_null_keys(warehouse, deliveries_df),
            lambda: store_batch(txn, batch_df, scope.full_refresh, has_copies=True),
        )
        return txn.load_log.record(load, "completed")


def merge_feed(warehouse: Warehouse, feed_df: DataFrame) -> None:
    """Archive and merge every delivery regardless of update time, bypassing the cursor."""
    with warehouse.transaction() as txn:
        run_concurrently(
            warehouse.spark,
            lambda: _quarantine_null_keys(warehouse, feed_df),
            lambda: store_batch(txn, add_delivery_lineage(feed_df), has_copies=True),
        )


def catch_up(
    warehouse: Warehouse,
    feed_df: DataFrame,
    after: date,
    start: datetime = HISTORY_START,
) -> list[LoadLogEntry]:
    """Run one load for each received date later than `after`, in chronological order.

    Each load starts from the cursor saved by the previous one. Dates already logged as completed
    are skipped, so a restart resumes where the last run stopped. Pending deliveries are staged
    once, partitioned by date, so each load reads only its partition instead of rescanning the feed.
    """
    load_log = warehouse.load_log
    received_df = feed_df.filter(f"received_at >= date_add({literal(after)}, 1)")
    completed_dates_df = (
        load_log.read().filter("status = 'completed'").select("load_date")
    )
    pending_df = add_delivery_lineage(received_df, route="catch_up").join(
        completed_dates_df, "load_date", "left_anti"
    )
    staging_table = Table(
        warehouse.spark,
        create_scratch_folder(warehouse.spark),
        partition_by="load_date",
    )
    cursor, *_ = run_concurrently(
        warehouse.spark,
        lambda: load_log.cursor(start),
        lambda: staging_table.replace(
            pending_df.distinct().hint("rebalance", "load_date")
        ),
        lambda: _quarantine_null_keys(warehouse, received_df),
    )
    staged_df = staging_table.read()
    completed_loads = []
    for load in _build_daily_log_entries(warehouse, staged_df, cursor):
        partition_df = staged_df.filter(f"load_date = {literal(load.load_date)}")
        with load_log.attempt(load), warehouse.transaction() as txn:
            store_batch(txn, filter_updated_between(partition_df, load.cursor_before))
            completed_loads.append(txn.load_log.record(load, "completed"))
    return completed_loads


def store_batch(
    warehouse: Warehouse,
    batch_df: DataFrame,
    full_refresh: bool = False,
    has_copies: bool = False,
) -> None:
    """Archive a batch, including superseded versions, and upsert it into the raw table.

    The batch must already have lineage columns. `full_refresh` overwrites the raw table instead.
    """
    write_raw = warehouse.raw.replace if full_refresh else warehouse.raw.upsert
    run_concurrently(
        warehouse.spark,
        lambda: append_to_archive(warehouse.archive, batch_df, has_copies),
        lambda: write_raw(batch_df.drop("load_date")),
    )


def append_pages(table: Table, pages_df: DataFrame) -> drift.Fields:
    """Append all records without merging, and return their undeclared fields.

    The schema of `table` evolves to include those fields.
    """
    with cached(explode_page_entries(pages_df)) as entries_df:
        undeclared_fields = drift.find_undeclared_fields(entries_df)
        table.append(
            add_record_lineage(entries_df, undeclared_fields).drop("load_date")
        )
    return undeclared_fields


def quarantine_rejects(warehouse: Warehouse, entries_df: DataFrame) -> None:
    """Append rejected entries to the rejects table, skipping pages that are already in it."""
    warehouse.rejects.append_new(rejects(entries_df), ["page_id"], rebalance=True)


def add_record_lineage(
    entries_df: DataFrame, undeclared_fields: drift.Fields, route: str = "pages"
) -> DataFrame:
    """Return the page records in the raw table schema, with lineage columns and `load_date`."""
    records_df = entries_df.filter("record_no IS NOT NULL").selectExpr(
        *lineage_columns("load_id", route, "page_id", "record_no"),
        *SOURCE_FIELDS,
        "to_date(fetched_at) AS load_date",
        "undeclared",
    )
    return drift.expand_undeclared_fields(records_df, undeclared_fields)


def _build_daily_log_entries(
    warehouse: Warehouse, staged_df: DataFrame, cursor: datetime
) -> list[LoadLogEntry]:
    """Build a log entry for each staged date.

    The raw table is counted only once; `table_rows` then accumulates each date's new keys.
    """
    max_updated_expr = f"max(updated_date) FILTER (WHERE {KEY} IS NOT NULL) AS newest"
    daily_stats_df = staged_df.groupBy("load_date").agg(
        *exprs("count(*) AS deliveries", max_updated_expr)
    )
    loads, delivery_counts = [], {}
    for stats in daily_stats_df.toArrow().sort_by("load_date").to_pylist():
        cursor_before = cursor
        cursor = max(cursor, stats["newest"] or cursor)
        midnight = datetime.combine(stats["load_date"], time(), UTC)
        load = LoadLogEntry(
            "incremental",
            midnight,
            cursor_before,
            cursor_value=cursor,
            load_date=midnight.date(),
        )
        loads.append(load)
        delivery_counts[load.load_date] = stats["deliveries"]
    if not loads:
        return []

    cursor_map_args = ", ".join(
        f"{literal(entry.load_date)}, {literal(entry.cursor_before)}" for entry in loads
    )
    accepted_df = staged_df.filter(
        f"{KEY} IS NOT NULL AND updated_date > map({cursor_map_args})[load_date]"
    )
    keys_df = accepted_df.selectExpr(KEY, "load_date", "false AS is_stored")
    if warehouse.raw.exists():
        existing_df = warehouse.raw.read().filter(f"{KEY} IS NOT NULL")
        keys_df = keys_df.union(existing_df.selectExpr(KEY, "NULL", "true"))
    first_seen_expr = "IF(any(is_stored), NULL, min(load_date))"
    first_seen_df = keys_df.groupBy(KEY).agg(*exprs(f"{first_seen_expr} AS day"))
    count_dfs = (
        accepted_df.groupBy("load_date").count(),
        first_seen_df.groupBy("day").count(),
    )
    accepted_counts, new_key_counts = map(
        dict, run_concurrently(warehouse.spark, *(df.collect for df in count_dfs))
    )

    table_rows = new_key_counts.get(None, 0)
    for index, load in enumerate(loads):
        table_rows += new_key_counts.get(load.load_date, 0)
        rows_taken = accepted_counts.get(load.load_date, 0)
        rows_skipped = delivery_counts[load.load_date] - rows_taken
        loads[index] = replace(
            load,
            rows_taken=rows_taken,
            rows_skipped=rows_skipped,
            table_rows=table_rows,
        )
    return loads


def _with_batch_metrics(load: LoadLogEntry, batch_df: DataFrame) -> LoadLogEntry:
    """Return a copy of `load` with the batch's row counts and the new cursor value."""
    metrics = collect_aggregates(
        batch_df,
        f"count({KEY}) AS rows_taken",
        f"count_if({KEY} IS NULL) AS rows_without_key",
        f"""greatest(max(updated_date) FILTER (WHERE {KEY} IS NOT NULL),
                     {literal(load.cursor_before)}) AS cursor_value""",
    )
    return replace(load, **metrics)


def _quarantine_null_keys(warehouse: Warehouse, feed_df: DataFrame) -> None:
    warehouse.keyless.append_new(
        feed_df.filter(f"{KEY} IS NULL").distinct(), ["delivery_id"]
    )
