"""Ingestion queries that read the pages and the feed and load them into the raw table."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from civicline.functions.sql import literal
from civicline.operators import extract
from civicline.plans import archive, loads
from civicline.plans.load_log import LoadScope
from civicline.queries.dataset import (
    FEED_AS_OF,
    STORED_AS_OF,
    Dataset,
    select_source_columns,
)
from civicline.schema import ROUTES, SOURCE_FIELDS
from civicline.scratch import create_scratch_folder
from civicline.sources import drift, pages
from civicline.sources.tables import Table
from civicline.streaming.ingest import ingest_pages

# Most updates from this week are missing from the stored raw table.
OUTAGE_START = datetime(2025, 3, 8, tzinfo=UTC)
OUTAGE_END = datetime(2025, 3, 15, tzinfo=UTC)

RESTORE_DATE = date(2025, 6, 15)


def paged_json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Paginate through every fetch and return each record's key and update time."""
    landed_pages = Dataset(spark, folder).read("feed_pages")
    return pages.scan_fetches(landed_pages, ["unique_key", "updated_date"])


def typed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return all records from valid pages, cast to the declared types."""
    return pages.select_typed_records(
        pages.explode_page_entries(Dataset(spark, folder).read("feed_pages"))
    )


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine failed API calls, invalid response bodies, missing keys and malformed values."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse()
    loads.quarantine_rejects(
        warehouse, pages.explode_page_entries(dataset.read("feed_pages"))
    )
    return warehouse.rejects.read().drop("load_id", "raw_content")


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Evolve the raw table's schema with the pages' undeclared fields and return their values."""
    dataset = Dataset(spark, folder)
    table = Table(spark, create_scratch_folder(spark))
    table.adopt(dataset.path("requests"))
    undeclared_fields = loads.append_pages(table, dataset.read("feed_pages"))
    return drift.unpivot_undeclared_fields(
        table.read(), undeclared_fields, ["landing_id AS page_id", "record_no"]
    )


def incremental_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract deliveries newer than the saved cursor, along with the next cursor value."""
    dataset = Dataset(spark, folder)
    cursor = extract.get_saved_cursor(dataset.read("load_log"))
    return extract.extract_increment(dataset.read("request_feed"), cursor)


def backfill_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the deliveries needed to backfill the March outage."""
    feed = Dataset(spark, folder).read("request_feed")
    return extract.extract_window(feed, OUTAGE_START, OUTAGE_END)


def load_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Add load and row IDs to each distinct delivery, treating the feed as a single new load."""
    feed = Dataset(spark, folder).read("request_feed")
    with_lineage = extract.add_delivery_lineage(feed.distinct(), started_at=FEED_AS_OF)
    return with_lineage.selectExpr(
        "landing_id AS delivery_id", *SOURCE_FIELDS, "load_id", "row_id"
    )


def merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the entire feed and return the updated raw table."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse("requests")
    loads.merge_feed(warehouse, dataset.read("request_feed"))
    return select_source_columns(warehouse.raw.read())


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily load of landed pages and return the updated raw table."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse("requests", "load_log")
    loads.load_pages(warehouse, dataset.read("feed_pages"), FEED_AS_OF)
    return select_source_columns(warehouse.raw.read())


def full_refresh_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh from the feed and return the rebuilt raw table."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse()
    loads.load_feed(
        warehouse,
        dataset.read("request_feed"),
        FEED_AS_OF,
        LoadScope(full_refresh=True),
    )
    return select_source_columns(warehouse.raw.read())


def backfill_load(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the March outage and return the updated raw table."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse("requests", "load_log")
    feed = dataset.read("request_feed")
    loads.load_feed(
        warehouse, feed, FEED_AS_OF, LoadScope(start=OUTAGE_START, end=OUTAGE_END)
    )
    return select_source_columns(warehouse.raw.read())


def resumed_daily_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Catch up on daily loads since the stored snapshot and return their log entries."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse("requests", "load_log")
    loads.catch_up(warehouse, dataset.read("request_feed"), after=STORED_AS_OF.date())
    completed_loads = warehouse.load_log.read().filter(
        "load_date IS NOT NULL AND status = 'completed'"
    )
    return completed_loads.selectExpr(
        "load_date",
        "cursor_before",
        "rows_taken",
        "rows_skipped",
        "cursor_value AS cursor_after",
        "table_rows",
    )


def raw_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every feed load and return the deliveries within the retention period."""
    retained = archive.read_retained_loads(
        _build_feed_archive(spark, folder), FEED_AS_OF.date()
    )
    return retained.selectExpr(
        "landing_id AS delivery_id", "load_date", "load_id", *SOURCE_FIELDS
    )


def archive_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the raw table as of mid-June from the retained loads."""
    archive_table = _build_feed_archive(spark, folder)
    restored = archive.restore(
        archive_table, create_scratch_folder(spark), RESTORE_DATE, FEED_AS_OF.date()
    )
    return select_source_columns(restored.read())


def recovery_drill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill, catch up and stream, then recover the raw table from its backup and the archive."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse("requests", "load_log")
    feed = dataset.read("request_feed")
    loads.load_feed(
        warehouse, feed, FEED_AS_OF, LoadScope(start=OUTAGE_START, end=OUTAGE_END)
    )
    loads.catch_up(warehouse, feed, after=STORED_AS_OF.date())
    live = ingest_pages(dataset.stream("feed_pages"), warehouse)

    recovered = archive.recover(
        dataset.read("requests"), warehouse.archive, create_scratch_folder(spark)
    ).read()
    if mismatch_count := archive.find_mismatched_keys(recovered, live).count():
        raise archive.RecoveryError(
            f"{mismatch_count} recovered requests differ from the live table"
        )
    route_expr = (
        f"array({', '.join(map(literal, ROUTES))})[coalesce(route_no, 0)] AS route"
    )
    return recovered.selectExpr(*SOURCE_FIELDS, "load_id", route_expr)


def _build_feed_archive(spark: SparkSession, folder: str) -> Table:
    dataset = Dataset(spark, folder)
    table = dataset.warehouse().archive
    archive.archive_feed(table, dataset.read("request_feed"))
    return table
