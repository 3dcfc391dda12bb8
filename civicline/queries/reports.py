"""Queries for individual dashboard reports and the pipelines that publish them."""

from pyspark.sql import DataFrame, SparkSession

from civicline.functions.sql import union_all
from civicline.operators import reports
from civicline.plans import daily, publish, transform
from civicline.queries import marts
from civicline.queries.dataset import FEED_AS_OF, STORED_AS_OF, Dataset


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count total, closed and open requests per day for the last 30 days."""
    return reports.daily_totals(marts.complaints_daily(spark, folder), STORED_AS_OF)


def top_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most common complaint types in the last 30 days."""
    return reports.top_complaints(marts.complaints_daily(spark, folder), STORED_AS_OF)


def borough_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return request counts and average close rate per borough for the last 30 days."""
    return reports.borough_totals(marts.complaints_daily(spark, folder), STORED_AS_OF)


def kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four dashboard KPIs for the last 30 days."""
    return reports.kpis(marts.complaints_daily(spark, folder), STORED_AS_OF)


def resolution_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 slowest types with at least 50 resolved requests over the last 90 days."""
    return reports.resolution_by_type(
        marts.resolution_time(spark, folder), STORED_AS_OF
    )


def resolution_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Return average hours to close per borough over the last 90 days."""
    return reports.resolution_by_borough(
        marts.resolution_time(spark, folder), STORED_AS_OF
    )


def weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests per week and type over the last 90 days."""
    return reports.weekly_trend(marts.complaints_daily(spark, folder), STORED_AS_OF)


def open_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Count open and overdue requests per age bucket and borough."""
    return reports.open_by_age(marts.open_requests(spark, folder))


def channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize requests by submission channel for the last 30 days."""
    return reports.channel_mix(marts.complaints_daily(spark, folder), STORED_AS_OF)


def health_30d(spark: SparkSession, folder: str) -> DataFrame:
    """Return volume, deviation and completeness for the latest 30 days with data."""
    return reports.health_30d(marts.daily_health(spark, folder))


def health_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the key health metrics for the latest day with data."""
    return reports.health_latest(marts.daily_health(spark, folder))


def anomaly_days(spark: SparkSession, folder: str) -> DataFrame:
    """The latest ten days whose volume is more than 30% off the rolling mean."""
    return reports.anomaly_days(marts.daily_health(spark, folder))


def recent_check_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 most recent check results."""
    return reports.recent_check_results(Dataset(spark, folder).read("check_results"))


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the marts, publish all 13 reports and return the published row counts."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse("check_results")
    transform.build_marts(warehouse, dataset.read("requests"), STORED_AS_OF)
    return publish.publish_reports(warehouse, STORED_AS_OF).row_counts()


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily pipeline on the landed pages and return one row per step."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse("requests", "load_log", "check_results")
    return daily.run_daily_pipeline(
        warehouse, dataset.read("feed_pages"), FEED_AS_OF
    ).to_frame(spark)


def rebuild_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the warehouse from the feed and return the published request totals."""
    dataset = Dataset(spark, folder)
    publication = daily.rebuild_from_feed(
        dataset.warehouse(), dataset.read("request_feed"), FEED_AS_OF
    )
    published_reports = publication.read()
    label_exprs = {
        "daily_totals": "string(complaint_date)",
        "top_complaints": "complaint_type",
        "borough_totals": "borough",
        "channel_mix": "channel_type",
    }
    totals = (
        published_reports[name].rows.selectExpr(
            f"'{name}' AS report", f"{label_expr} AS label", "total_requests"
        )
        for name, label_expr in label_exprs.items()
    )
    return union_all(*totals)
