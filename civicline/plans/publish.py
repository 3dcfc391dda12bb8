"""Publish the report datasets for the dashboard."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civicline.files import VersionedFolder
from civicline.functions.sql import literal, union_all
from civicline.operators import reports
from civicline.plans.transform import read_marts
from civicline.plans.warehouse import Warehouse
from civicline.session import run_concurrently


@dataclass(frozen=True)
class Report:
    """A dataset and the dashboard page that shows it."""

    page: str
    name: str
    rows: DataFrame


class Publication:
    """A folder of releases, each with one Parquet dataset per report under `<page>/<name>`.

    A release atomically replaces the previous one once all its reports are written, so readers
    never see a mix of data from different runs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = VersionedFolder(spark, path)

    def publish(self, release_reports: list[Report]) -> None:
        """Write the reports and commit them as the current release."""
        version = self._folder.next_version()
        release = self._folder.new_part(version)
        write_jobs = (
            partial(
                report.rows.write.parquet, self._path(release, report.page, report.name)
            )
            for report in release_reports
        )
        run_concurrently(self.spark, *write_jobs)
        manifest = [
            [report.page, report.name, report.rows.schema.jsonValue()]
            for report in release_reports
        ]
        self._folder.commit(version, parts=[release], reports=manifest)

    def read(self) -> dict[str, Report]:
        """Return the current release's reports by name, or an empty dict if there is no release."""
        last_commit = self._folder.last_commit() or {"reports": []}
        reports_by_name = {}
        for page, name, schema in last_commit["reports"]:
            reader = self.spark.read.schema(StructType.fromJson(schema))
            df = reader.parquet(self._path(last_commit["parts"][0], page, name))
            reports_by_name[name] = Report(page, name, df)
        return reports_by_name

    def location(self) -> str | None:
        """Return the current release's path, if any, for tools that read the files directly."""
        last_commit = self._folder.last_commit()
        return last_commit and f"{self._folder.path}/{last_commit['parts'][0]}"

    def row_counts(self) -> DataFrame:
        """Return the row count of each published report, computed from its files."""
        return union_all(
            *(
                report.rows.selectExpr(
                    f"{literal(name)} AS report",
                    f"{literal(report.page)} AS page",
                    "count(*) AS row_count",
                )
                for name, report in self.read().items()
            )
        )

    def _path(self, release: str, page: str, name: str) -> str:
        return f"{self._folder.path}/{release}/{page}/{name}"


def publish_reports(warehouse: Warehouse, as_of: datetime) -> Publication:
    """Publish the twelve reports built from the stored marts, plus recent check results if any."""
    marts = read_marts(warehouse)
    daily_df = marts["complaints_daily"]
    resolution_df = marts["resolution_time"]
    health_df = marts["daily_health"]
    release_reports = [
        Report("overview", "daily_totals", reports.daily_totals(daily_df, as_of)),
        Report("overview", "top_complaints", reports.top_complaints(daily_df, as_of)),
        Report("overview", "borough_totals", reports.borough_totals(daily_df, as_of)),
        Report("overview", "kpis", reports.kpis(daily_df, as_of)),
        Report(
            "insights",
            "resolution_by_type",
            reports.resolution_by_type(resolution_df, as_of),
        ),
        Report(
            "insights",
            "resolution_by_borough",
            reports.resolution_by_borough(resolution_df, as_of),
        ),
        Report("insights", "weekly_trend", reports.weekly_trend(daily_df, as_of)),
        Report("insights", "open_by_age", reports.open_by_age(marts["open_requests"])),
        Report("insights", "channel_mix", reports.channel_mix(daily_df, as_of)),
        Report("health", "health_30d", reports.health_30d(health_df)),
        Report("health", "health_latest", reports.health_latest(health_df)),
        Report("health", "anomaly_days", reports.anomaly_days(health_df)),
    ]
    if warehouse.check_results.exists():
        recent_results_df = reports.recent_check_results(warehouse.check_results.read())
        release_reports.append(
            Report("health", "recent_check_results", recent_results_df)
        )
    publication = Publication(warehouse.spark, warehouse.publication_folder)
    publication.publish(release_reports)
    return publication
