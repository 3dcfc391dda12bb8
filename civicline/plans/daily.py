"""End-to-end pipelines: the scheduled daily run and a full rebuild."""

import logging
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from civicline.city import HISTORY_START
from civicline.functions.sql import literal, create_small_dataframe
from civicline.operators.checks import classify_freshness
from civicline.plans.load_log import LoadScope
from civicline.plans.loads import load_feed, load_pages
from civicline.plans.publish import Publication, publish_reports
from civicline.plans.quality import run_checks, run_monitor
from civicline.plans.suite import (
    DEFAULT_THRESHOLDS,
    MonitorThresholds,
    Models,
    Suite,
    build_default_suite,
    assemble_models,
)
from civicline.plans.transform import build_marts, read_marts
from civicline.plans.warehouse import MARTS, Warehouse
from civicline.schema import INT, LONG, TEXT, struct_of
from civicline.session import run_concurrently

logger = logging.getLogger(__name__)

STEPS = (
    "incremental_load",
    "source_freshness",
    *MARTS,
    "check_suite",
    "anomaly_monitor",
    "publish_reports",
)

_FRESHNESS_STATUS = {"pass": "ok", "warn": "warn", "error": "failed"}

_StepOutcome = tuple[str, int | None]


@dataclass(frozen=True)
class StepResult:
    """A pipeline step's status (ok, warn, failed or skipped) and summary metric."""

    step_no: int
    step: str
    status: str
    amount: int | None


@dataclass(frozen=True)
class RunReport:
    """The results of all steps in a daily run, including those skipped after a failure."""

    steps: list[StepResult]

    @property
    def failed(self) -> bool:
        return any(step.status == "failed" for step in self.steps)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the report as a DataFrame with one row per step."""
        schema = struct_of(step_no=INT, step=TEXT, status=TEXT, amount=LONG)
        return create_small_dataframe(spark, map(asdict, self.steps), schema)


def run_daily_pipeline(
    warehouse: Warehouse,
    pages: DataFrame,
    as_of: datetime,
    *,
    start: datetime = HISTORY_START,
    end: datetime | None = None,
    full_refresh: bool = False,
    lookback: timedelta = timedelta(0),
    suite: Suite | None = None,
    limits: MonitorThresholds = DEFAULT_THRESHOLDS,
) -> RunReport:
    """Load `pages`, check freshness, rebuild and test the marts, monitor and publish.

    `start`, `end`, `full_refresh` and `lookback` configure the load (see `LoadScope`); they do not
    filter the marts. A stale source or a failed check stops the run and leaves the last
    publication in place; earlier writes are not rolled back. Rerunning with the same `as_of` is
    safe. Failed page requests do not stop the run; they hold the cursor back for the next run.
    """
    load_pages(warehouse, pages, as_of, LoadScope(start, end, full_refresh, lookback))
    suite = build_default_suite(as_of) if suite is None else suite
    outcomes = _iter_step_outcomes(warehouse, as_of, suite, limits)
    report = RunReport([])
    for step_no, name in enumerate(STEPS, 1):
        status, metric = ("skipped", None) if report.failed else next(outcomes)
        logger.info("%s: %s (%s)", name, status, metric)
        report.steps.append(StepResult(step_no, name, status, metric))
    return report


def rebuild_from_feed(
    warehouse: Warehouse,
    feed: DataFrame,
    as_of: datetime,
    start: datetime = HISTORY_START,
) -> Publication:
    """Load the full feed, build the marts and publish. Requires no prior state and runs no checks."""
    load_feed(warehouse, feed, as_of, LoadScope(start, full_refresh=True))
    build_marts(warehouse, warehouse.raw.read(), as_of, start)
    return publish_reports(warehouse, as_of)


def _iter_step_outcomes(
    warehouse: Warehouse, as_of: datetime, suite: Suite, limits: MonitorThresholds
) -> Iterator[_StepOutcome]:
    """Yield the outcome of each of `STEPS` once the load has finished, running the steps lazily."""
    raw_df = warehouse.raw.read()
    raw_stats = raw_df.selectExpr(
        "count(*) AS requests",
        "max(updated_date) AS max_updated_at",
        f"{literal(as_of)} AS as_of",
    )
    freshness = classify_freshness(raw_stats, *limits.max_ages).first()
    yield "ok", freshness.requests
    yield _FRESHNESS_STATUS[freshness.status], freshness.age_seconds

    build_marts(warehouse, raw_df, as_of)
    marts = read_marts(warehouse)
    for row_count in run_concurrently(
        warehouse.spark, *(marts[name].count for name in MARTS)
    ):
        yield "ok", row_count

    models = assemble_models(raw_df, marts)
    failed_checks = run_checks(warehouse, models, suite, as_of, limits).failed
    yield "failed" if failed_checks else "ok", len(failed_checks)

    yield _run_anomaly_monitor(warehouse, models, as_of, limits)

    yield "ok", len(publish_reports(warehouse, as_of).read())


def _run_anomaly_monitor(
    warehouse: Warehouse, models: Models, as_of: datetime, limits: MonitorThresholds
) -> _StepOutcome:
    """Run the monitor, treating alerts and errors as warnings so they never block validated reports."""
    try:
        alert_count = run_monitor(warehouse, models, as_of, limits).count()
    except Exception:
        logger.exception("the anomaly monitor broke down")
        return "warn", None
    return "warn" if alert_count else "ok", alert_count
