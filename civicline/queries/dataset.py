"""Access to an exported dataset: a folder containing the feed, landed pages and table snapshots."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from civicline import schema
from civicline.operators.staging import stage_requests
from civicline.plans.warehouse import Warehouse
from civicline.scratch import create_scratch_folder
from civicline.session import configure
from civicline.streaming.runner import read_landed_stream

# Timestamps of the last run that wrote the raw table and the last run in the feed and pages.
STORED_AS_OF = datetime(2025, 7, 1, 5, tzinfo=UTC)
FEED_AS_OF = datetime(2025, 7, 8, 5, tzinfo=UTC)

SCHEMAS = {
    "requests": schema.REQUESTS,
    "request_feed": schema.REQUEST_FEED,
    "feed_pages": schema.FEED_PAGES,
    "load_log": schema.LOAD_LOG,
    "check_results": schema.CHECK_RESULTS,
}


class Dataset:
    """Reader for the tables in `SCHEMAS`, each a file or folder at `<folder>/<table>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        """Return the path to a table's Parquet data."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table using its declared schema."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        """Read a table as a stream using its declared schema."""
        return read_landed_stream(self.spark, self.path(table), SCHEMAS[table])

    def staged(self, *extra_columns: str) -> DataFrame:
        """Return the staging view of the stored raw table, passing through `extra_columns`."""
        return stage_requests(self.read("requests"), extra_columns)

    def warehouse(self, *seed_tables: str) -> Warehouse:
        """Create a scratch warehouse seeded with the named tables, without copying them."""
        warehouse = Warehouse(self.spark, create_scratch_folder(self.spark))
        warehouse.adopt(**{table: self.path(table) for table in seed_tables})
        return warehouse


def select_source_columns(raw: DataFrame) -> DataFrame:
    """Select the declared source fields and `load_id` from a raw table."""
    return raw.selectExpr(*schema.SOURCE_FIELDS, "load_id")
