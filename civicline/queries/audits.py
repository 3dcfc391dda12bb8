"""Audit queries for the landed pages, the feed and the stored raw table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from civicline.analytics import load_audits, profiles
from civicline.functions.sql import literal
from civicline.operators.extract import get_saved_cursor
from civicline.queries.dataset import STORED_AS_OF, Dataset

MAY_FIGURES_PUBLISHED_AT = datetime(2025, 6, 1, tzinfo=UTC)


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each landed load's pages, records, rejects and update time range."""
    return load_audits.load_summary(Dataset(spark, folder).read("feed_pages"))


def paging_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each fetch for records skipped or duplicated by pagination."""
    return load_audits.audit_pagination(Dataset(spark, folder).read("feed_pages"))


def late_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the versions each daily load misses and those a one-day lookback would recover."""
    return load_audits.late_row_audit(Dataset(spark, folder).read("request_feed"))


def raw_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys whose rows differ between the raw table and the feed up to the saved cursor."""
    dataset = Dataset(spark, folder)
    cursor = get_saved_cursor(dataset.read("load_log"))
    return load_audits.raw_reconciliation(
        dataset.read("requests"), dataset.read("request_feed"), cursor
    )


def merge_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the per-key outcome of merging deliveries received since the stored snapshot."""
    dataset = Dataset(spark, folder)
    is_pending = f"to_date(received_at) > {literal(STORED_AS_OF.date())}"
    pending = dataset.read("request_feed").filter(is_pending)
    return load_audits.merge_audit(dataset.read("requests"), pending)


def mart_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Show how late and revised records changed the daily metrics published at the end of May."""
    feed = Dataset(spark, folder).read("request_feed")
    return load_audits.mart_restatement(feed, MAY_FIGURES_PUBLISHED_AT)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, blanks and cardinality for each source field by month."""
    return profiles.profile_columns(Dataset(spark, folder).read("request_feed"))


def field_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Report when each undeclared field appeared in the pages and how many records contain it."""
    return profiles.field_arrivals(Dataset(spark, folder).read("feed_pages"))


def field_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per field, the requests where a later version changed, set or cleared the value."""
    return profiles.field_revisions(Dataset(spark, folder).read("request_feed"))


def frequent_lots(spark: SparkSession, folder: str) -> DataFrame:
    """Find lots that account for at least 0.1% of feed volume."""
    return profiles.frequent_lots(Dataset(spark, folder).read("request_feed"))
