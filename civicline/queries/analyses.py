"""Queries for request lifecycle, service level, demand and geospatial analyses."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from civicline.analytics import (
    demand,
    hotspots,
    incidents,
    lifecycle,
    service_levels,
    themes,
)
from civicline.city import HISTORY_START
from civicline.functions.times import days_before
from civicline.queries.dataset import STORED_AS_OF, Dataset

FIRST_DAY = HISTORY_START.date()
LAST_COMPLETE_DAY = days_before(STORED_AS_OF, 1)


def request_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each request's state history with validity intervals."""
    dataset = Dataset(spark, folder)
    history = dataset.warehouse().request_history
    history.replace(lifecycle.request_history(dataset.read("request_feed")))
    return history.read()


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize status transitions and wait times by agency."""
    return lifecycle.status_transitions(Dataset(spark, folder).read("request_feed"))


def agency_handoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the frequency and timing of request handoffs between agencies."""
    return lifecycle.summarize_handoffs(
        Dataset(spark, folder).read("request_feed"), "agency"
    )


def type_reclassifications(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the frequency and timing of complaint type reclassifications."""
    return lifecycle.summarize_handoffs(
        Dataset(spark, folder).read("request_feed"), "complaint_type"
    )


def backlog_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily inflow, outflow and unresolved backlog by agency."""
    staged = Dataset(spark, folder).staged()
    return service_levels.backlog_by_day(staged, FIRST_DAY, LAST_COMPLETE_DAY)


def borough_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Report each borough's 90-day volume, close rate, resolution time and overdue requests."""
    return service_levels.borough_scorecard(
        Dataset(spark, folder).staged(), STORED_AS_OF
    )


def due_date_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests closed by their due date, per agency and month."""
    return service_levels.due_date_compliance(
        Dataset(spark, folder).staged(), STORED_AS_OF
    )


def time_to_close_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each complaint type's survival curve: the share unresolved by days elapsed."""
    return service_levels.time_to_close_curve(
        Dataset(spark, folder).staged(), STORED_AS_OF
    )


def resolution_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute percentiles of hours to close per type and borough, per type, and citywide."""
    return service_levels.resolution_percentiles(Dataset(spark, folder).staged())


def repeat_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Find requests created within 30 days after one of the same type closed at the same lot."""
    return service_levels.repeat_requests(Dataset(spark, folder).staged("bbl"))


def resolution_themes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the themes in each agency's resolution descriptions."""
    return themes.summarize_resolution_themes(Dataset(spark, folder).staged())


def top_types_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three complaint types per ZIP code, compared with their citywide share."""
    return demand.top_types_by_zip(Dataset(spark, folder).staged())


def trending_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five complaint types per borough by week-over-week growth."""
    return demand.trending_types(Dataset(spark, folder).staged(), STORED_AS_OF)


def volume_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up request totals and distinct lot counts by month, borough and agency."""
    return demand.volume_rollup(Dataset(spark, folder).staged("bbl"))


def rolling_distinct_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct request addresses per borough over a rolling 30-day window."""
    first_window_end = FIRST_DAY + timedelta(days=29)
    staged = Dataset(spark, folder).staged()
    return demand.estimate_rolling_distinct_addresses(
        staged, first_window_end, LAST_COMPLETE_DAY
    )


def incident_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster same-type requests within 100 m and two hours of each other into incidents."""
    return incidents.cluster_incidents(Dataset(spark, folder).staged())


def hotspot_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Group grid cells with above-average demand into contiguous regions."""
    return hotspots.find_hotspot_regions(Dataset(spark, folder).staged())
