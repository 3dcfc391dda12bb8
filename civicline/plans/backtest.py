"""Backtesting of the monitors over all past loads, to tune thresholds by the alerts they raise.

No historical snapshot is rebuilt. Whenever a load changes a request's latest version, it yields a
-1 delta for the old creation day and type and a +1 delta for the new. The deltas are summed, and
each sum is then exploded to the few runs whose lookback window includes its day.
"""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from civicline.functions.sql import exprs, literal, union_all
from civicline.operators.anomalies import score_daily_volume
from civicline.operators.checks import classify_freshness
from civicline.operators.staging import stage_versions
from civicline.plans.suite import DEFAULT_THRESHOLDS, MonitorThresholds
from civicline.schema import KEY
from civicline.scratch import materialize
from civicline.session import run_concurrently

SETTINGS = {
    "short": MonitorThresholds(1.5, 3, 10, 2.5),
    "default": DEFAULT_THRESHOLDS,
    "long": MonitorThresholds(48, 96, 28, 4),
}

# Each run's lookback window is shifted to end just before this time, so all are scored together.
_REFERENCE_RUN_TIME = datetime(2000, 1, 1, tzinfo=UTC)


def backtest_monitors(
    feed: DataFrame, settings: Mapping[str, MonitorThresholds] = SETTINGS
) -> DataFrame:
    """Return source freshness and volume alert counts for each load date and named setting.

    Each run uses the latest versions among all deliveries through that date, ignoring the cursor.
    """
    if not settings:
        raise ValueError("there is no setting to try")
    lookback_days = max(thresholds.days_back for thresholds in settings.values())
    runs, volumes = run_concurrently(
        feed.sparkSession,
        lambda: materialize(_build_daily_runs(feed)),
        lambda: materialize(_compute_volumes_as_of(feed, lookback_days)),
    )
    return union_all(
        *(
            _backtest_setting(runs, volumes, name, thresholds)
            for name, thresholds in settings.items()
        )
    )


def _build_daily_runs(feed: DataFrame) -> DataFrame:
    """Aggregate the feed to one row per run date, which keeps the running maximum's window small."""
    max_updated_expr = f"max(updated_date) FILTER (WHERE {KEY} IS NOT NULL) AS newest"
    return (
        feed.groupBy(*exprs("to_date(received_at) AS run_date"))
        .agg(*exprs("max(received_at) AS as_of", max_updated_expr))
        .selectExpr(
            "run_date",
            "as_of",
            "max(newest) OVER (ORDER BY run_date) AS max_updated_at",
        )
    )


def _compute_volumes_as_of(feed: DataFrame, lookback_days: int) -> DataFrame:
    """Count `requests` per creation `day` and type, as of each of the next `lookback_days` dates."""
    version_struct = (
        "struct(updated_at, delivery_id, to_date(created_at) AS day, complaint_type)"
    )
    # This window has at most one row per key and date, however many versions the key has.
    preceding_frame = (
        "ORDER BY received ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    run_dates_expr = f"sequence(greatest(received, date_add(day, 1)), date_add(day, {lookback_days}))"
    return (
        stage_versions(feed, "created_at", "complaint_type", keep=["received_at"])
        .groupBy(*exprs(KEY, "to_date(received_at) AS received"))
        .agg(*exprs(f"max({version_struct}) AS offered"))
        .selectExpr(
            "*", f"max(offered) OVER (PARTITION BY {KEY} {preceding_frame}) AS held"
        )
        .filter("held IS NULL OR offered > held")
        .selectExpr("received", "stack(2, held, -1L, offered, 1L) AS (version, change)")
        .groupBy("received", "version.day", "version.complaint_type")
        .agg(*exprs("sum(change) AS change"))
        .filter(f"change != 0 AND datediff(received, day) <= {lookback_days}")
        .selectExpr("*", f"explode({run_dates_expr}) AS run_date")
        .groupBy("run_date", "day", "complaint_type")
        .agg(*exprs("sum(change) AS requests"))
        .filter("requests > 0")
    )


def _backtest_setting(
    runs: DataFrame,
    volumes: DataFrame,
    setting_name: str,
    thresholds: MonitorThresholds,
) -> DataFrame:
    shifted_date_expr = f"date_add({literal(_REFERENCE_RUN_TIME.date())}, datediff(day, run_date)) AS shifted"

    def count_alerts(output_col: str, *dimensions: str) -> DataFrame:
        scores = score_daily_volume(
            *(
                volumes.selectExpr("*", shifted_date_expr),
                "shifted",
                _REFERENCE_RUN_TIME,
                ["run_date", *dimensions],
            ),
            *(thresholds.days_back, thresholds.sensitivity),
            weight="requests",
        )
        return scores.groupBy("run_date").agg(
            *exprs(f"count_if(is_anomaly) AS {output_col}")
        )

    return (
        classify_freshness(runs, *thresholds.max_ages)
        .join(count_alerts("overall"), "run_date", "left")
        .join(count_alerts("by_type", "complaint_type"), "run_date", "left")
        .selectExpr(
            *(
                "run_date",
                f"{literal(setting_name)} AS setting",
                "as_of",
                "age_seconds",
            ),
            "status AS freshness",
            "coalesce(overall, 0) AS volume_alerts",
            "coalesce(by_type, 0) AS type_alerts",
        )
    )
