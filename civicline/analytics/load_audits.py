"""Audits of the records that loads fetched, missed and stored."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicline.city import HISTORY_START
from civicline.functions.sql import exprs, literal, union_all
from civicline.functions.times import to_micros, micros_between
from civicline.operators.extract import filter_updated_between
from civicline.operators.merge import get_latest_per_key
from civicline.operators.staging import stage_versions
from civicline.schema import FEED_PRECEDENCE, KEY, SOURCE_FIELDS
from civicline.scratch import materialize
from civicline.sources.pages import (
    explode_page_entries,
    parse_text_fields,
    select_effective_pages,
)


def load_summary(pages: DataFrame) -> DataFrame:
    """Summarize page, record and reject counts and the update time range for each load.

    A load is marked as failed if any requested offset in any fetch never returned a valid page.
    """
    # Duplicate each page's first entry to represent the API call, so a single groupBy covers both
    # distinct keys and distinct offsets without duplicating every record.
    is_call_flags = "IF(coalesce(record_no, 0) = 0, array(false, true), array(false))"
    call_filter = "FILTER (WHERE is_call)"
    record_filter = "FILTER (WHERE NOT is_call)"
    return (
        explode_page_entries(pages)
        .selectExpr("*", f"explode({is_call_flags}) AS is_call")
        .groupBy(
            *exprs(
                *("load_id", "is_call", f"IF(is_call, NULL, {KEY}) AS request"),
                *(f"IF(is_call, {name}, NULL)" for name in ("fetch_id", "page_offset")),
            )
        )
        .agg(
            *exprs(
                *(
                    "count(*) AS entries",
                    "count(fault) AS faults",
                    "count(record_no) AS records",
                ),
                "count_if(size(malformed) > 0) AS malformed",
                *("min(updated_date) AS earliest", "max(updated_date) AS latest"),
            )
        )
        .groupBy("load_id")
        .agg(
            *exprs(
                f"sum(entries) {call_filter} AS pages",
                f"sum(faults) {call_filter} AS failed_pages",
                f"sum(records) {record_filter} AS records",
                "count(request) AS distinct_keys",
                f"sum(IF(request IS NULL, records, 0)) {record_filter} AS null_key_records",
                f"sum(malformed) {record_filter} AS malformed_records",
                "min(earliest) AS min_updated_date",
                "max(latest) AS max_updated_date",
                f"IF(any(faults = entries) {call_filter}, 'failed', 'completed') AS status",
            )
        )
    )


def audit_pagination(pages: DataFrame) -> DataFrame:
    """Check each fetch for duplicate keys and pagination gaps to identify fetches to retry.

    Pages are contiguous from offset 0 if and only if every offset is expected as many times as it
    is received. Offset 0 and the offset after each non-empty page are expected (+1), and each
    page's own offset is received (-1). The sum is order-independent, so large fetches need no sort.
    """
    parsed_pages = parse_text_fields(pages, [KEY])
    effective_pages = materialize(select_effective_pages(parsed_pages))
    calls = parsed_pages.selectExpr(
        "fetch_id", "1L AS calls", "bigint(fault IS NOT NULL) AS failed_calls"
    )
    key_counts = (
        effective_pages.selectExpr("fetch_id", "inline(records)")
        .groupBy("fetch_id", KEY)
        .agg(
            *exprs("count(*) AS records", f"bigint(count({KEY}) > 1) AS repeated_keys")
        )
    )
    next_offset = "IF(page_limit > 0, page_offset + page_limit, NULL) AS offset"
    offset_deltas = union_all(
        parsed_pages.select("fetch_id")
        .distinct()
        .selectExpr("*", "0L AS offset", "1 AS claims"),
        effective_pages.selectExpr("fetch_id", "page_offset AS offset", "-1 AS claims"),
        effective_pages.filter("size(records) > 0").selectExpr(
            "fetch_id", next_offset, "1 AS claims"
        ),
    )
    offset_checks = offset_deltas.groupBy("fetch_id", "offset").agg(
        F.expr("sum(claims) != 0 AS is_break")
    )
    count_cols = ("calls", "failed_calls", "records", "repeated_keys")
    return (
        union_all(calls, key_counts, offset_checks)
        .groupBy("fetch_id")
        .agg(
            *exprs(*(f"coalesce(sum({name}), 0) AS {name}" for name in count_cols)),
            F.expr("NOT any(is_break) AS is_complete"),
        )
    )


def late_row_audit(
    feed: DataFrame,
    start: datetime = HISTORY_START,
    lookback: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Count, per load date, late versions a strict cursor misses and those `lookback` recovers."""
    rows = feed.filter(f"{KEY} IS NOT NULL AND updated_date IS NOT NULL").selectExpr(
        "delivery_id", KEY, "updated_date", "to_date(received_at) AS load_date"
    )
    prior_loads_window = (
        "OVER (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    cursor_expr = f"greatest(max(reached) {prior_loads_window}, {literal(start)})"
    cursors = (
        rows.groupBy("load_date")
        .agg(F.expr("max(updated_date) AS reached"))
        .selectExpr("load_date", f"{cursor_expr} AS cursor_before")
    )
    deliveries = rows.drop(KEY).distinct()
    first_arrivals = rows.groupBy(KEY, "updated_date").agg(
        F.expr("min(load_date) AS load_date")
    )

    is_late = "updated_date <= cursor_before"
    is_missed = f"delivery_id IS NULL AND {is_late}"
    in_lookback = (
        f"{micros_between('updated_date', 'cursor_before')} < {to_micros(lookback)}"
    )
    # Cursors are safe to broadcast: there is one row per calendar day, regardless of feed size.
    return (
        union_all(deliveries, first_arrivals)
        .join(F.broadcast(cursors), "load_date")
        .groupBy("load_date", "cursor_before")
        .agg(
            *exprs(
                "count(delivery_id) AS deliveries",
                f"count(delivery_id) FILTER (WHERE {is_late}) AS late_deliveries",
                f"count_if({is_missed}) AS missed_versions",
                f"count_if({is_missed} AND {in_lookback}) AS recoverable_versions",
            )
        )
    )


def raw_reconciliation(
    raw: DataFrame, feed: DataFrame, cursor: datetime, start: datetime = HISTORY_START
) -> DataFrame:
    """Compare the raw table with the feed up to `cursor` and classify each mismatched key."""
    feed_rows = filter_updated_between(feed, start, cursor).selectExpr(
        KEY, "updated_date AS fed", "0 AS rows"
    )
    stored_rows = raw.selectExpr(KEY, "updated_date AS stored", "1 AS rows")
    finding = """CASE WHEN stored_rows = 0 THEN 'missing'
                      WHEN feed_updated IS NULL THEN 'orphan'
                      WHEN stored_updated IS NULL OR stored_updated < feed_updated THEN 'stale'
                      WHEN stored_updated > feed_updated THEN 'ahead'
                      WHEN stored_rows > 1 THEN 'duplicated' END"""
    return (
        union_all(feed_rows, stored_rows)
        .filter(f"{KEY} IS NOT NULL")
        .groupBy(KEY)
        .agg(
            *exprs(
                "max(fed) AS feed_updated",
                "max(stored) AS stored_updated",
                "sum(rows) AS stored_rows",
            )
        )
        .selectExpr(
            KEY,
            f"{finding} AS finding",
            "feed_updated",
            "stored_updated",
            "stored_rows",
        )
        .filter("finding IS NOT NULL")
    )


def merge_audit(raw: DataFrame, batch: DataFrame) -> DataFrame:
    """Dry-run a merge of `batch` into `raw`, returning the action and changed fields per key."""
    incoming = materialize(get_latest_per_key(batch, [KEY], FEED_PRECEDENCE))
    stored = get_latest_per_key(
        raw.join(incoming, KEY, "left_semi"), [KEY], ["updated_date", "row_id"]
    )
    diff_exprs = (
        f"IF(new.{name} <=> old.{name}, NULL, '{name}')"
        for name in sorted(SOURCE_FIELDS)
    )
    is_stale = "coalesce(batch_updated < stored_updated, stored_updated IS NOT NULL)"
    return (
        incoming.alias("new")
        .join(stored.alias("old"), F.expr(f"new.{KEY} = old.{KEY}"), "left")
        .selectExpr(
            f"new.{KEY}",
            f"old.{KEY} IS NULL AS is_new",
            f"concat_ws(',', {', '.join(diff_exprs)}) AS differing",
            "new.updated_date AS batch_updated",
            "old.updated_date AS stored_updated",
        )
        .selectExpr(
            KEY,
            f"""CASE WHEN is_new THEN 'insert' WHEN {is_stale} THEN 'stale'
                     WHEN differing = '' THEN 'unchanged' ELSE 'update' END AS action""",
            "IF(action = 'update', differing, '') AS changed_fields",
            "batch_updated",
            "stored_updated",
        )
    )


def mart_restatement(
    feed: DataFrame, published_at: datetime, start: datetime = HISTORY_START
) -> DataFrame:
    """Compare daily metrics as of `published_at` with those recomputed from the full feed."""
    version = """struct(updated_at, delivery_id,
                        to_date(created_at) AS day, status <=> 'CLOSED' AS is_closed)"""
    requests = (
        stage_versions(feed, "created_at", "status", keep=["received_at"])
        .groupBy(KEY)
        .agg(
            *exprs(
                f"max({version}) FILTER (WHERE received_at < {literal(published_at)}) AS earlier",
                f"max({version}) AS latest",
            )
        )
    )
    was_on_date = "earlier.day <=> complaint_date"
    is_on_date = "latest.day <=> complaint_date"
    dates_expr = (
        "explode(array(latest.day, nullif(earlier.day, latest.day))) AS complaint_date"
    )
    return (
        requests.selectExpr("*", dates_expr)
        .filter(f"complaint_date >= to_date({literal(start)})")
        .filter(f"complaint_date < to_date({literal(published_at)})")
        .groupBy("complaint_date")
        .agg(
            *exprs(
                f"count_if({was_on_date}) AS total_then",
                f"count_if({is_on_date}) AS total_now",
                f"count_if({was_on_date} AND earlier.is_closed) AS closed_then",
                f"count_if({is_on_date} AND latest.is_closed) AS closed_now",
                f"count_if({is_on_date} AND NOT {was_on_date}) AS keys_added",
                f"count_if({was_on_date} AND NOT {is_on_date}) AS keys_removed",
            )
        )
    )
