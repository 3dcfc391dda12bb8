"""Cursor-based extraction of a load's rows, and the lineage columns added to them."""

from datetime import datetime

from pyspark.sql import DataFrame

from civicline.city import HISTORY_START
from civicline.functions.sql import collect_aggregates, literal
from civicline.functions.times import as_utc, epoch_micros
from civicline.schema import ROUTES, SOURCE_FIELDS

# Log entries that advance the cursor. Backfills read an old window and must not move it.
ADVANCES_CURSOR = "status = 'completed' AND load_mode != 'backfill'"


def get_saved_cursor(load_log: DataFrame, start: datetime = HISTORY_START) -> datetime:
    """Return the high-water mark of completed loads, or `start` if there are none.

    The value is collected to the driver so that filters on it are pushed down to the file scan.
    """
    aggregates = collect_aggregates(
        load_log.filter(ADVANCES_CURSOR), "max(cursor_value) AS cursor"
    )
    return aggregates["cursor"] or as_utc(start)


def filter_updated_between(
    df: DataFrame, after: datetime, until: datetime | None = None
) -> DataFrame:
    """Return the rows updated strictly after `after` and, if given, at or before `until`."""
    updated_df = df.filter(f"updated_date > {literal(after)}")
    return (
        updated_df
        if until is None
        else updated_df.filter(f"updated_date <= {literal(until)}")
    )


def extract_window(
    feed: DataFrame, after: datetime, until: datetime | None = None
) -> DataFrame:
    """Return the distinct deliveries updated in a time window, keeping null keys and all versions."""
    return (
        filter_updated_between(feed, after, until)
        .selectExpr("delivery_id", *SOURCE_FIELDS)
        .distinct()
    )


def extract_increment(feed: DataFrame, cursor: datetime) -> DataFrame:
    """Return the deliveries newer than `cursor`, with the batch's high-water mark as `next_cursor`."""
    max_updated_df = filter_updated_between(feed, cursor).selectExpr(
        "max(updated_date)"
    )
    return extract_window(feed, cursor).withColumn(
        "next_cursor", max_updated_df.scalar()
    )


def make_load_id(started_at: datetime) -> str:
    """Derive the load id from the start time in whole epoch seconds, so a retry can reuse it."""
    return str(epoch_micros(started_at) // 1_000_000)


def lineage_columns(
    load_id: str, route: str, landing_id: str, record_no: str = "0"
) -> list[str]:
    """Return the select expressions for a stored row's lineage columns.

    The row id concatenates the load id, landing id and record number. That makes it unique without
    a hash or a counter, and deterministic across retries.
    """
    return [
        f"concat_ws('/', {load_id}, string({landing_id}), string({record_no})) AS row_id",
        f"{load_id} AS load_id",
        f"{ROUTES.index(route)} AS route_no",
        f"{landing_id} AS landing_id",
        f"{record_no} AS record_no",
    ]


def add_delivery_lineage(
    feed: DataFrame, started_at: datetime | None = None, route: str = "feed"
) -> DataFrame:
    """Project feed rows to the raw table's schema and add their arrival date as `load_date`.

    Rows keep their original load id, unless `started_at` assigns them all to one new load.
    """
    load_id = "load_id" if started_at is None else literal(make_load_id(started_at))
    return feed.selectExpr(
        *lineage_columns(load_id, route, "delivery_id"),
        *SOURCE_FIELDS,
        "to_date(received_at) AS load_date",
    )
