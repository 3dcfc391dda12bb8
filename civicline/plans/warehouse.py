"""Warehouse layout and accessors for the tables used by the jobs."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

from civicline.files import VersionedFolder
from civicline.plans.load_log import LoadLog
from civicline.schema import KEY, RAW_PRECEDENCE
from civicline.sources.tables import KeyedTable, Table

MARTS = ("complaints_daily", "resolution_time", "open_requests", "daily_health")

# Reports filter these marts by date, so they are partitioned by day.
_DATE_PARTITIONED_MARTS = ("complaints_daily", "resolution_time")


def get_raw_table(
    spark: SparkSession, path: str, seal: str | None = None
) -> KeyedTable:
    """Return a keyed table that holds the latest version of each request."""
    return KeyedTable(spark, path, [KEY], RAW_PRECEDENCE, seal=seal)


class Warehouse:
    """All stored tables, under one root folder that must be accessible to every executor."""

    def __init__(self, spark: SparkSession, root: str, seal: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._seal = seal

    @contextmanager
    def transaction(self) -> Iterator["Warehouse"]:
        """Yield a view of the warehouse whose writes commit atomically when the block exits.

        If the block raises or the process crashes, none of the writes become visible to others.
        """
        commit_marker = f"_seals/{uuid.uuid4().hex}"
        yield Warehouse(self.spark, self.root, commit_marker)
        VersionedFolder(self.spark, self.root).touch(commit_marker)

    def adopt(
        self,
        requests: str | None = None,
        load_log: str | None = None,
        check_results: str | None = None,
    ) -> None:
        """Register a legacy system's Parquet tables as the initial state, without copying them."""
        if requests:
            self.raw.adopt(requests)
        if load_log:
            self.load_log.table.adopt(load_log)
        if check_results:
            self.check_results.adopt(check_results)

    @cached_property
    def landing(self) -> Table:
        """Responses from the paginated source, one row per API call."""
        return self._table("raw/pages")

    @cached_property
    def raw(self) -> KeyedTable:
        """The latest version of each request, before cleaning."""
        return get_raw_table(
            self.spark, f"{self.root}/raw/requests", self._seal_for("raw/requests")
        )

    @cached_property
    def load_log(self) -> LoadLog:
        """The load history, including each load's final cursor."""
        return LoadLog(self._table("raw/load_log"))

    @cached_property
    def archive(self) -> Table:
        """All loaded versions, partitioned by load date. Rarely read, so compressed with zstd."""
        return self._table("raw/archive", partition_by="load_date", compression="zstd")

    @cached_property
    def rejects(self) -> Table:
        """Pages, records and values rejected during a load, with their raw content."""
        return self._table("quarantine/rejects")

    @cached_property
    def keyless(self) -> Table:
        """Typed feed rows quarantined for a missing key."""
        return self._table("quarantine/keyless")

    @cached_property
    def request_history(self) -> Table:
        """The state history of each request."""
        return self._table("marts/request_history")

    @cached_property
    def predictions(self) -> Table:
        """Intake model predictions for each unresolved request."""
        return self._table("marts/predictions")

    @cached_property
    def check_results(self) -> Table:
        """Data quality results, one row per check execution."""
        return self._table("quality/check_results")

    @cached_property
    def alerts(self) -> Table:
        """Daily volume anomalies detected by the monitor."""
        return self._table("quality/alerts")

    @property
    def publication_folder(self) -> str:
        """The output folder for published reports."""
        return f"{self.root}/publication"

    @property
    def models_folder(self) -> str:
        """The output folder for fitted intake models."""
        return f"{self.root}/models"

    def mart(self, name: str) -> Table:
        """Return the table for a mart listed in `MARTS`."""
        return self._table(
            f"marts/{name}",
            "complaint_date" if name in _DATE_PARTITIONED_MARTS else None,
        )

    def failures(self, model: str) -> Table:
        """Return the table of a model's failing rows from the last run, partitioned by check."""
        return self._table(f"quality/failures/{model}", partition_by="test_name")

    def stream_folder(self, name: str) -> str:
        """Return the folder for a stream's checkpoint and tables, which are only valid together."""
        return f"{self.root}/streams/{name}"

    def superseded(self) -> list[str]:
        """List folders no longer referenced by the current table, stream or release versions."""
        root = VersionedFolder(self.spark, self.root)
        versioned_folders = (
            VersionedFolder(
                self.spark, f"{self.root}/{commits_path.removesuffix('/_commits')}"
            )
            for depth in (1, 2, 3)
            for commits_path in root.glob("*/" * depth + "_commits")
        )
        return [path for folder in versioned_folders for path in folder.superseded()]

    def _table(
        self, name: str, partition_by: str | None = None, compression: str | None = None
    ) -> Table:
        path = f"{self.root}/{name}"
        return Table(self.spark, path, partition_by, self._seal_for(name), compression)

    def _seal_for(self, name: str) -> str | None:
        """Return the commit marker path relative to the table, so the warehouse is relocatable."""
        return self._seal and "../" * (name.count("/") + 1) + self._seal
