"""Streaming jobs that incrementally maintain views over each request's latest version."""

from datetime import datetime

from pyspark.sql import DataFrame

from civicline.city import HISTORY_START
from civicline.functions.sql import exprs, literal
from civicline.functions.times import hours_between
from civicline.operators.marts import (
    DAILY_GROUP_KEYS,
    build_daily_deltas,
    aggregate_daily_deltas,
)
from civicline.operators.staging import stage_versions
from civicline.plans.transform import apply_daily_mart_changes, store_mart
from civicline.schema import KEY
from civicline.scratch import workspace
from civicline.sources.tables import Table
from civicline.streaming.runner import LiveTable, batch_tag, for_each_batch, drain_batch

_PRECEDENCE = ("updated_at", "delivery_id")


def complaints_daily(
    feed: DataFrame, folder: str, start: datetime = HISTORY_START
) -> DataFrame:
    """Incrementally update the daily mart from the change stream and return the stored mart.

    Streaming state tracks each request's latest version, and a narrow table records the group it
    is counted in. Each batch looks up only its own requests in that table and rewrites only the
    date partitions where they leave or enter a group.
    """
    spark = feed.sparkSession
    mart = Table(spark, f"{folder}/complaints_daily", partition_by="complaint_date")
    counted_versions = LiveTable(spark, f"{folder}/counted_versions", [KEY])

    def update_mart(batch_df: DataFrame, batch_id: int) -> None:
        if counted_versions.has(batch_id):
            drain_batch(batch_df)
            return
        # Write the mart first, so a replay that still needs to update it sees the previous groups.
        with workspace(spark) as materialize:
            current = materialize(batch_df)
            tag = batch_tag(batch_id)
            if not counted_versions.exists():
                store_mart(
                    mart,
                    aggregate_daily_deltas(build_daily_deltas(current, start)),
                    tag=tag,
                )
            elif not mart.has(tag):
                apply_daily_mart_changes(
                    mart, counted_versions.lookup(current), current, start, tag
                )
            counted_versions.apply(current, batch_id)

    versions = _get_latest_versions(feed, "created_at", *DAILY_GROUP_KEYS[1:])
    return for_each_batch(versions, folder, update_mart, mart)


def overdue_requests(
    feed: DataFrame, folder: str, as_of: datetime, start: datetime = HISTORY_START
) -> DataFrame:
    """Maintain a worklist of open requests with a due date and return those overdue at `as_of`.

    An update that closes a request deletes it from the worklist. The due date is checked at read
    time, because a request can become overdue without receiving an update.
    """
    worklist = LiveTable(feed.sparkSession, f"{folder}/worklist", [KEY])
    columns = ("complaint_type", "agency", "borough", "created_at", "due_at")
    is_tracked = (
        f"status = 'OPEN' AND created_at >= {literal(start)} AND due_at IS NOT NULL"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        worklist.apply(batch_df, batch_id, delete_if=f"({is_tracked}) IS NOT TRUE")

    open_df = for_each_batch(
        _get_latest_versions(feed, "status", *columns), folder, upsert_batch, worklist
    )
    overdue_df = open_df.filter(f"due_at < {literal(as_of)}")
    hours_overdue = hours_between("due_at", literal(as_of))
    return overdue_df.selectExpr(
        KEY, *columns, "updated_at", f"{hours_overdue} AS hours_overdue"
    )


def _get_latest_versions(feed: DataFrame, *columns: str) -> DataFrame:
    """Emit the latest version seen so far for each request that appears in a batch."""
    return (
        stage_versions(feed, *columns)
        .groupBy(KEY)
        .agg(*exprs(f"max(struct({', '.join([*_PRECEDENCE, *columns])})) AS version"))
        .selectExpr(KEY, "version.*")
    )
