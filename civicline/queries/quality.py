"""Data quality, freshness and anomaly queries for the stored raw table and its marts."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from civicline.analytics import profiles
from civicline.functions.sql import literal, union_all
from civicline.operators import checks, marts
from civicline.plans import backtest, quality, suite
from civicline.plans.warehouse import MARTS
from civicline.queries.dataset import STORED_AS_OF, Dataset
from civicline.scratch import materialize
from civicline.session import run_concurrently

SUITE = suite.build_default_suite(STORED_AS_OF)

# Offsets at which freshness is evaluated, assuming no further loads.
HOURS_WITHOUT_LOAD = (0, 24, 36, 48)


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Check raw table freshness at 0, 24, 36 and 48 hours after the last load."""
    check_times = [
        STORED_AS_OF + timedelta(hours=hours) for hours in HOURS_WITHOUT_LOAD
    ]
    return checks.source_freshness(Dataset(spark, folder).read("requests"), check_times)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Run the suite's not-null checks."""
    return _evaluate_checks_by_kind(
        spark, folder, checks.NotNull, "checked AS rows_checked", "failures"
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Run the suite's uniqueness checks."""
    return _evaluate_checks_by_kind(
        spark, folder, checks.Unique, "failures", "failing_rows"
    )


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Run the suite's accepted-values checks."""
    return _evaluate_checks_by_kind(
        spark, folder, checks.AcceptedValues, "failures", "failing_rows"
    )


def check_between(spark: SparkSession, folder: str) -> DataFrame:
    """Run the suite's range checks."""
    return _evaluate_checks_by_kind(
        spark, folder, checks.Between, "checked AS values_checked", "failures"
    )


def check_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Run the suite's row count checks and return the results with their bounds."""
    models = _load_models(spark, folder)
    return union_all(
        *(
            checks.evaluate_checks(models[model], [check]).selectExpr(
                f"{literal(model)} AS model",
                "checked AS row_count",
                f"bigint({literal(check.low)}) AS min_rows",
                f"bigint({literal(check.high)}) AS max_rows",
                "failures",
                "status",
            )
            for model, row_count_checks in suite.filter_checks_by_kind(
                SUITE, checks.RowCount
            ).items()
            for check in row_count_checks
        )
    )


def volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Score the last 14 days of staging view and daily mart row counts for anomalies."""
    scores = suite.score_monitors(
        _load_models(spark, folder), STORED_AS_OF, suite.VOLUME_MONITORS
    )
    return scores.drop("test_name")


def dimension_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Score the last 14 days of volume per complaint type for anomalies."""
    models = {"staging": Dataset(spark, folder).staged()}
    scores = suite.score_monitors(models, STORED_AS_OF, [suite.TYPE_MONITOR])
    return scores.drop("test_name", "model")


def failing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the requests that fail row-level checks and list them by check."""
    dataset = Dataset(spark, folder)
    staged = dataset.staged()
    backlog = marts.open_requests(staged, STORED_AS_OF, keep=["row_id"])
    models = {
        "raw": dataset.read("requests"),
        "staging": staged,
        "open_requests": backlog,
    }
    warehouse = dataset.warehouse()
    quality.store_failing_rows(
        warehouse, models, {model: SUITE[model] for model in models}
    )
    return union_all(
        *(
            warehouse.failures(model)
            .read()
            .selectExpr(
                f"{literal(model)} AS model", "test_name", "row_id", "unique_key"
            )
            for model in models
        )
    )


def check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run all 35 checks and return the results appended to the check history."""
    warehouse = Dataset(spark, folder).warehouse("check_results")
    views = _load_models(spark, folder)
    materialized_marts = run_concurrently(
        spark, *(partial(materialize, views[name]) for name in MARTS)
    )
    models = {**views, **dict(zip(MARTS, materialized_marts, strict=True))}
    quality.run_checks(warehouse, models, SUITE, STORED_AS_OF)
    return quality.read_recorded_results(warehouse, STORED_AS_OF).selectExpr(
        "model_unique_id", "test_name", "status", "failures", "detected_at"
    )


def anomaly_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Run the anomaly monitor and return the stored alerts."""
    warehouse = Dataset(spark, folder).warehouse()
    quality.run_monitor(warehouse, _load_models(spark, folder), STORED_AS_OF)
    return warehouse.alerts.read()


def monitor_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest alerts for every past load with the short, default and long monitor settings."""
    return backtest.backtest_monitors(Dataset(spark, folder).read("request_feed"))


def health_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each health condition and the overall pipeline health."""
    load_log = Dataset(spark, folder).read("load_log")
    return quality.evaluate_health(
        _load_models(spark, folder), SUITE, load_log, STORED_AS_OF
    )


def check_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find each check's streaks of consecutive failures and when it recovered."""
    return profiles.find_check_failure_streaks(
        Dataset(spark, folder).read("check_results")
    )


def _load_models(spark: SparkSession, folder: str) -> suite.Models:
    return suite.derive_models(Dataset(spark, folder).read("requests"), STORED_AS_OF)


def _evaluate_checks_by_kind(
    spark: SparkSession, folder: str, kind: type[checks.Check], *count_exprs: str
) -> DataFrame:
    results = suite.evaluate_suite(
        _load_models(spark, folder), suite.filter_checks_by_kind(SUITE, kind)
    )
    return results.selectExpr("model", "column_name", *count_exprs, "status")
