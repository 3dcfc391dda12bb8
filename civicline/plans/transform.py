"""Build and incrementally refresh the mart tables."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from civicline.city import HISTORY_START
from civicline.functions.sql import exprs, literal, is_in, union_all
from civicline.operators.marts import (
    DAILY_GROUP_KEYS,
    build_all_marts,
    build_daily_deltas,
    aggregate_daily_deltas,
)
from civicline.operators.merge import get_latest_per_key
from civicline.operators.staging import stage_requests
from civicline.plans.load_log import LoadScope
from civicline.plans.loads import load_feed
from civicline.plans.warehouse import MARTS, Warehouse
from civicline.schema import KEY, RAW_PRECEDENCE
from civicline.session import cached, run_concurrently, get_shuffle_partitions
from civicline.sources.tables import Table

# Each date partition is sorted by these columns, so that filters on them can skip row groups.
CLUSTER_BY = ("borough", "complaint_type")


def build_marts(
    warehouse: Warehouse,
    raw_df: DataFrame,
    as_of: datetime,
    start: datetime = HISTORY_START,
) -> None:
    """Rebuild all four marts from the same snapshot of the raw table.

    The staging view is not cached: each mart reads only a few columns, and four column-pruned
    scans are cheaper than caching the whole table.
    """
    marts = build_all_marts(stage_requests(raw_df), as_of, start)
    write_jobs = (
        partial(store_mart, warehouse.mart(name), df) for name, df in marts.items()
    )
    run_concurrently(warehouse.spark, *write_jobs)


def store_mart(
    table: Table,
    rows: DataFrame,
    cluster_by: Sequence[str] = CLUSTER_BY,
    tag: str | None = None,
) -> None:
    """Overwrite a mart. If it is partitioned, write one file per date, sorted by `cluster_by`."""
    table.replace(
        _repartition_and_sort(table, rows, cluster_by) if table.partition_by else rows,
        tag,
    )


def read_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the four stored marts, keyed by name."""
    return {name: warehouse.mart(name).read() for name in MARTS}


def compute_mart_coverage(marts: dict[str, DataFrame]) -> DataFrame:
    """Return the row count and the number of underlying requests for each mart and date."""
    coverage_exprs = {
        "complaints_daily": ("complaint_date", "total_requests"),
        "resolution_time": ("complaint_date", "resolved_requests"),
        "open_requests": ("to_date(created_at)", "1L"),
        "daily_health": ("complaint_date", "row_count"),
    }
    coverage_dfs = (
        marts[name].selectExpr(
            f"{literal(name)} AS mart",
            f"{date_expr} AS complaint_date",
            "1L AS n",
            f"{count_expr} AS covers",
        )
        for name, (date_expr, count_expr) in coverage_exprs.items()
    )
    totals_df = (
        union_all(*coverage_dfs).groupBy("mart", "complaint_date").sum("n", "covers")
    )
    return totals_df.toDF("mart", "complaint_date", "stored_rows", "requests_covered")


def load_and_refresh_daily(
    warehouse: Warehouse,
    feed_df: DataFrame,
    started_at: datetime,
    start: datetime = HISTORY_START,
) -> list[date]:
    """Run an incremental load, rewrite the affected daily mart partitions and return their dates.

    A date is affected when a request's latest version leaves or enters one of its groups. The mart
    commits in the same transaction as the load, so an interrupted run is safe to retry.
    """
    affected_dates = []

    def refresh_daily_mart(txn: Warehouse, batch_df: DataFrame) -> None:
        with cached(txn.raw.lookup(batch_df)) as old_df:
            new_df = get_latest_per_key(
                union_all(old_df, batch_df), [KEY], RAW_PRECEDENCE
            )
            mart = txn.mart("complaints_daily")
            affected_dates.extend(
                apply_daily_mart_changes(
                    mart, stage_requests(old_df), stage_requests(new_df), start
                )
            )

    load_feed(
        warehouse,
        feed_df,
        started_at,
        LoadScope(start),
        before_merge=refresh_daily_mart,
    )
    return affected_dates


def apply_daily_mart_changes(
    mart: Table,
    old_df: DataFrame,
    new_df: DataFrame,
    start: datetime,
    tag: str | None = None,
) -> list[date]:
    """Update the daily mart's counts by subtracting `old_df` versions and adding `new_df` versions.

    Read and rewrite only the partitions whose counts change, and return their dates.
    """
    deltas_df = union_all(
        build_daily_deltas(old_df, start, sign=-1), build_daily_deltas(new_df, start)
    )
    net_deltas_df = deltas_df.groupBy(*DAILY_GROUP_KEYS).agg(
        *exprs("sum(total_requests) AS total_requests")
    )
    with cached(net_deltas_df.filter("total_requests != 0")) as changes_df:
        affected_dates = sorted(
            day for (day,) in changes_df.select("complaint_date").distinct().collect()
        )
        if affected_dates:
            existing_df = mart.read().filter(is_in("complaint_date", affected_dates))
            totals_df = aggregate_daily_deltas(union_all(changes_df, existing_df))
            mart.replace_dates(
                _repartition_and_sort(mart, totals_df), affected_dates, tag
            )
    return affected_dates


def _repartition_and_sort(
    table: Table, rows: DataFrame, cluster_by: Sequence[str] = CLUSTER_BY
) -> DataFrame:
    # Each date has one row per combination of dimensions, so even a peak day fits in one task.
    repartitioned_df = rows.repartition(
        get_shuffle_partitions(table.spark), table.partition_by
    )
    return repartitioned_df.sortWithinPartitions(table.partition_by, *cluster_by)
