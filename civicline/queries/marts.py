"""Queries for the staging view and the marts."""

from pyspark.sql import DataFrame, SparkSession

from civicline.operators import marts, staging
from civicline.plans import transform
from civicline.queries.dataset import FEED_AS_OF, STORED_AS_OF, Dataset


def stage_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staging view that all marts are built from."""
    return Dataset(spark, folder).staged()


def complaints_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute request counts and close rate by date, type, borough, agency, channel and status."""
    return marts.complaints_daily(stage_requests(spark, folder))


def resolution_time(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate hours to close by type, borough, agency and date, with approximate percentiles."""
    return marts.resolution_time(stage_requests(spark, folder))


def resolution_time_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate hours to close by type, borough, agency and date, with exact percentiles."""
    return marts.resolution_time(stage_requests(spark, folder), exact=True)


def open_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each open request with its age, age bucket and overdue flag."""
    return marts.open_requests(stage_requests(spark, folder), STORED_AS_OF)


def daily_health(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily volume, completeness and deviation from the rolling mean."""
    return marts.daily_health(stage_requests(spark, folder))


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Write all four marts, then read them back and return their coverage counts by date."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse()
    transform.build_marts(warehouse, dataset.read("requests"), STORED_AS_OF)
    return transform.compute_mart_coverage(transform.read_marts(warehouse))


def incremental_mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily mart, load new feed rows and overwrite only the affected date partitions."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse("requests", "load_log")
    warehouse.raw.compact()
    daily_mart = warehouse.mart("complaints_daily")
    staged = staging.stage_requests(warehouse.raw.read())
    transform.store_mart(daily_mart, marts.complaints_daily(staged))
    transform.load_and_refresh_daily(
        warehouse, dataset.read("request_feed"), FEED_AS_OF
    )
    return daily_mart.read()
