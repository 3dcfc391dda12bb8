"""Queries that run each streaming job over all available source data."""

from pyspark.sql import DataFrame, SparkSession

from civicline.queries.dataset import FEED_AS_OF, Dataset, select_source_columns
from civicline.scratch import create_scratch_folder
from civicline.streaming import ingest, signals, views


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the stream of landed pages and return the updated raw table."""
    dataset = Dataset(spark, folder)
    raw = ingest.ingest_pages(
        dataset.stream("feed_pages"), dataset.warehouse("requests")
    )
    return select_source_columns(raw)


def stream_dedup_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the feed stream to one row per request version."""
    return ingest.distinct_versions(_feed(spark, folder), create_scratch_folder(spark))


def stream_load_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running counts per load of deliveries that fail the raw table's row-level checks."""
    return ingest.load_quality(_feed(spark, folder), create_scratch_folder(spark))


def stream_complaints_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Update the daily mart incrementally from the change stream."""
    return views.complaints_daily(_feed(spark, folder), create_scratch_folder(spark))


def stream_overdue_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a live view of open requests that are past their due date."""
    return views.overdue_requests(
        _feed(spark, folder), create_scratch_folder(spark), FEED_AS_OF
    )


def stream_update_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count updates per agency in sliding 24-hour windows."""
    return signals.update_volume(_feed(spark, folder), create_scratch_folder(spark))


def stream_lot_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of requests per lot using a one-hour session gap."""
    return signals.lot_bursts(_feed(spark, folder), create_scratch_folder(spark))


def stream_reopen_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect requests that were reopened after being closed."""
    return signals.reopen_alerts(_feed(spark, folder), create_scratch_folder(spark))


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).stream("request_feed")
