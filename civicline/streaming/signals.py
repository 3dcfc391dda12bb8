"""Streaming jobs that monitor the feed for update volume, report bursts and reopened requests."""

from datetime import timedelta

from pyspark.sql import DataFrame

from civicline.functions.sql import exprs, union_all
from civicline.functions.text import normalize_label
from civicline.functions.times import (
    hours_between,
    to_micros,
    micros_between,
    time_slot,
)
from civicline.operators.staging import stage_versions
from civicline.schema import KEY
from civicline.scratch import workspace
from civicline.session import cached
from civicline.sources.tables import Table
from civicline.streaming.runner import (
    LiveTable,
    add_to_totals,
    deduplicate_stream,
    for_each_batch,
    drain_batch,
)


def update_volume(
    feed: DataFrame, folder: str, window: str = "24 hours", slide: str = "6 hours"
) -> DataFrame:
    """Count each agency's updates in sliding windows of update time; return the stored counts."""
    counts = Table(feed.sparkSession, f"{folder}/update_volume")
    deliveries = feed.filter("updated_date IS NOT NULL").selectExpr(
        "delivery_id",
        "updated_date",
        f"{normalize_label('agency')} AS agency",
        f"{normalize_label('status')} <=> 'CLOSED' AS closes",
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        increments = batch_df.selectExpr(
            "*", f"window(updated_date, '{window}', '{slide}')"
        ).selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "agency",
            "1L AS updates",
            "bigint(closes) AS closing_updates",
        )
        add_to_totals(
            counts, increments, ["window_start", "window_end", "agency"], batch_id
        )

    return for_each_batch(deduplicate_stream(deliveries), folder, update_counts, counts)


def lot_bursts(
    feed: DataFrame,
    folder: str,
    gap: timedelta = timedelta(minutes=60),
    min_reports: int = 2,
) -> DataFrame:
    """Sessionize each lot's reports by `gap` and return sessions with at least `min_reports`.

    Single-report sessions are stored too, since a late report may extend one or merge two sessions.
    """
    bursts = LiveTable(feed.sparkSession, f"{folder}/bursts", ["bbl", "first_created"])
    reports = feed.selectExpr(KEY, "bbl", "created_date").dropna()

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        if bursts.has(batch_id):
            drain_batch(batch_df)
            return
        with cached(_aggregate_spans(batch_df, gap)) as new_spans:
            existing_spans = [bursts.lookup(new_spans)] if bursts.exists() else []
            changes = _merge_spans(union_all(new_spans, *existing_spans), gap)
            bursts.apply(changes, batch_id, delete_if="reports = 0")

    sessions = for_each_batch(
        deduplicate_stream(reports), folder, update_sessions, bursts
    )
    return sessions.filter(f"reports >= {min_reports}")


def reopen_alerts(feed: DataFrame, folder: str) -> DataFrame:
    """Maintain and return one alert per request that was reopened after being closed.

    A request was reopened if its latest open event follows its earliest close event. The reopen
    time depends on all its open events, since a late-arriving close can make any of them the first
    reopening. They are therefore stored in a table that is queried only for reopened requests.
    """
    spark = feed.sparkSession
    openings = LiveTable(spark, f"{folder}/openings", [KEY, "opened_at"], spread=True)
    summaries = LiveTable(spark, f"{folder}/summaries", [KEY])
    alerts = LiveTable(spark, f"{folder}/alerts", [KEY])
    events = (
        stage_versions(feed, "status")
        .filter("updated_at IS NOT NULL AND status IN ('OPEN', 'CLOSED')")
        .selectExpr(
            KEY,
            "IF(status = 'CLOSED', updated_at, NULL) AS closed_at",
            "IF(status = 'OPEN', updated_at, NULL) AS opened_at",
        )
    )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        openings.apply(batch_df.select(KEY, "opened_at").dropna().distinct(), batch_id)
        existing = [summaries.lookup(batch_df)] if summaries.exists() else []
        agg_exprs = exprs("min(closed_at) AS closed_at", "max(opened_at) AS opened_at")
        with workspace(spark) as materialize:
            updated_df = materialize(
                union_all(batch_df, *existing).groupBy(KEY).agg(*agg_exprs)
            )
            summaries.apply(updated_df, batch_id)
            reopened = updated_df.filter("opened_at > closed_at").drop("opened_at")
            alerts.apply(
                _find_first_reopenings(openings.lookup(reopened), reopened), batch_id
            )

    return for_each_batch(events, folder, update_alerts, alerts)


def _find_first_reopenings(openings: DataFrame, closings: DataFrame) -> DataFrame:
    return (
        openings.join(closings, KEY)
        .filter("opened_at > closed_at")
        .groupBy(*exprs(KEY, "closed_at AS first_closed_at"))
        .agg(*exprs("min(opened_at) AS reopened_at"))
        .selectExpr(
            "*", f"{hours_between('first_closed_at', 'reopened_at')} AS hours_closed"
        )
    )


def _aggregate_spans(reports: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each lot's reports into time buckets of width `gap` to reduce skew.

    Reports in the same bucket always belong to the same session.
    """
    return (
        reports.groupBy(*exprs("bbl", f"{time_slot('created_date', gap)} AS slot"))
        .agg(
            *exprs(
                "min(created_date) AS first_created",
                "max(created_date) AS last_created",
                "count(*) AS reports",
                "true AS is_fresh",
            )
        )
        .drop("slot")
    )


def _merge_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge spans into sessions and return the sessions that contain a new span.

    Also emits a tombstone (0 reports) for each start time that a merge supersedes.
    """
    lot_window = "PARTITION BY bbl ORDER BY first_created, is_fresh"
    prev_max_end = f"max(last_created) OVER ({lot_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    within_gap = f"{micros_between('reached', 'first_created')} <= {to_micros(gap)}"
    over_session = "OVER (PARTITION BY bbl, run_no)"
    return (
        spans.selectExpr("*", f"{prev_max_end} AS reached")
        .selectExpr(
            "*", f"count_if(({within_gap}) IS NOT TRUE) OVER ({lot_window}) AS run_no"
        )
        .selectExpr(
            "bbl",
            "first_created",
            f"max(last_created) {over_session} AS last_created",
            f"IF(first_created = min(first_created) {over_session}, sum(reports) {over_session}, 0) AS reports",
            f"any(is_fresh) {over_session} AS has_changed",
        )
        .filter("has_changed")
        .drop("has_changed")
        .distinct()
    )
