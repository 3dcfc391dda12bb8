"""Run data quality checks and anomaly monitors, and evaluate overall pipeline health."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row

from civicline.functions.sql import literal, create_small_dataframe, union_all
from civicline.functions.times import as_utc, days_before, epoch_micros
from civicline.operators.checks import (
    Unique,
    any_check_fails_sql,
    evaluate_checks,
    evaluate_checks_with_view,
    failing_rows,
    source_freshness,
)
from civicline.operators.staging import STAGED_COLUMNS, stage_requests, staged_struct
from civicline.plans.suite import (
    DEFAULT_THRESHOLDS,
    MONITORS,
    MonitorThresholds,
    Models,
    Suite,
    get_anomaly_alerts,
    evaluate_suite,
)
from civicline.plans.warehouse import Warehouse
from civicline.schema import CHECK_RESULTS, KEY
from civicline.scratch import materialize
from civicline.session import run_concurrently

_UNIQUE_KEY = Unique(KEY)


@dataclass(frozen=True, order=True)
class CheckResult:
    """The result of one check: pass, fail or, for volume anomalies, warn."""

    model: str
    test_name: str
    status: str
    failures: int


@dataclass(frozen=True)
class CheckRun:
    """The results of one run of the data quality checks."""

    results: list[CheckResult]

    @property
    def failed(self) -> list[CheckResult]:
        """The failed checks, excluding warnings."""
        return [result for result in self.results if result.status == "fail"]


def run_checks(
    warehouse: Warehouse,
    models: Models,
    suite: Suite,
    as_of: datetime,
    limits: MonitorThresholds = DEFAULT_THRESHOLDS,
) -> CheckRun:
    """Evaluate the suite and the volume monitors, store the failing rows and record the results.

    A failing check does not stop the others. The run is identified by `as_of`, so a rerun
    overwrites its own rows in the check history. The marts in `models` should be materialized.
    """
    shared_scan_suite = {
        model: checks
        for model, checks in suite.items()
        if model in ("raw", "staging")
        and all(check == _UNIQUE_KEY for check in checks if isinstance(check, Unique))
    }
    jobs = [
        partial(_check_model, warehouse, models, suite, m)
        for m in suite
        if m not in shared_scan_suite
    ]
    jobs.append(
        partial(_check_raw_and_staging, warehouse, models["raw"], shared_scan_suite)
    )
    jobs.append(partial(_check_volumes, warehouse, models, as_of, limits))
    results = sorted(
        result
        for job_results in run_concurrently(warehouse.spark, *jobs)
        for result in job_results
    )

    rows = (
        {
            "result_id": result_id,
            "test_name": result.test_name,
            "model_unique_id": result.model,
            "status": result.status,
            "failures": result.failures,
            "detected_at": as_utc(as_of),
        }
        for result_id, result in enumerate(results, epoch_micros(as_of))
    )
    results_df = create_small_dataframe(warehouse.spark, rows, CHECK_RESULTS).coalesce(
        1
    )
    warehouse.check_results.append(results_df, tag=_run_tag(as_of))
    return CheckRun(results)


def read_recorded_results(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return the check history rows written by the run at `as_of`."""
    return warehouse.check_results.read(tag=_run_tag(as_of))


def store_failing_rows(warehouse: Warehouse, models: Models, suite: Suite) -> None:
    """Overwrite each model's failures table with the full rows that currently fail its checks."""

    def write_failures(model: str) -> None:
        failures_df = failing_rows(models[model], suite[model])
        if suite[model]:
            warehouse.failures(model).replace(failures_df)
        else:
            warehouse.failures(model).clear(failures_df.schema)

    run_concurrently(
        warehouse.spark, *(partial(write_failures, model) for model in suite)
    )


def run_monitor(
    warehouse: Warehouse,
    models: Models,
    as_of: datetime,
    limits: MonitorThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the alerts at `as_of`, and store those that no earlier run has raised."""
    alerts_df = materialize(get_anomaly_alerts(models, as_of, limits))
    warehouse.alerts.append_new(
        alerts_df, ["bucket_date", "test_name", "model", "complaint_type"]
    )
    return alerts_df


def evaluate_health(
    models: Models,
    suite: Suite,
    load_log_df: DataFrame,
    as_of: datetime,
    max_deviation_pct: float = 30,
    limits: MonitorThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return one row per health condition: last load status, source freshness, volume and checks.

    A fifth row, `overall`, counts the failed conditions. A condition with no data to evaluate
    counts as failed.
    """
    latest_deviation_expr = "max_by(deviation_from_avg_pct, complaint_date)"
    failed_count_expr = "count_if(status = 'fail')"
    conditions_df = union_all(
        _evaluate_condition(
            load_log_df.filter(f"started_at <= {literal(as_of)}"),
            "last_load",
            passed="max_by(status, struct(started_at, load_id)) = 'completed'",
        ),
        _evaluate_condition(
            source_freshness(models["raw"], [as_of], *limits.max_ages),
            *("freshness", "status = 'pass'", "age_seconds"),
        ),
        _evaluate_condition(
            models["daily_health"],
            "volume",
            f"{latest_deviation_expr} <= {max_deviation_pct}",
            latest_deviation_expr,
        ),
        _evaluate_condition(
            evaluate_suite(models, suite),
            "checks",
            f"{failed_count_expr} = 0",
            failed_count_expr,
        ),
    )
    overall_expr = """struct('overall' AS criterion,
                        every(passed) AS passed,
                        double(count_if(NOT passed)) AS observed)"""
    return conditions_df.selectExpr(
        f"array_append(collect_list(struct(*)), {overall_expr}) AS verdict"
    ).selectExpr("inline(verdict)")


def _check_model(
    warehouse: Warehouse, models: Models, suite: Suite, model: str
) -> list[CheckResult]:
    outcomes = (
        evaluate_checks(models[model], suite[model]).collect() if suite[model] else []
    )
    # Skip the second scan of the model when no check has failing rows.
    violated_names = {outcome.test_name for outcome in outcomes if outcome.failing_rows}
    store_failing_rows(
        warehouse,
        models,
        {model: [c for c in suite[model] if c.name in violated_names]},
    )
    return [CheckResult(model, o.test_name, o.status, o.failures) for o in outcomes]


def _check_raw_and_staging(
    warehouse: Warehouse, raw: DataFrame, suite: Suite
) -> list[CheckResult]:
    """Check the raw table and its staging view in shared scans, as both have the same keys.

    One scan finds duplicate keys and another evaluates all other checks. A third extracts the
    failing rows for both models, and runs only if there are any.
    """
    all_checks = [
        (model, check) for model in ("raw", "staging") for check in suite.get(model, ())
    ]
    row_checks = [(model, check) for model, check in all_checks if check != _UNIQUE_KEY]

    def evaluate_row_checks() -> list[Row]:
        raw_checks, staging_checks = (
            [c for model, c in row_checks if model == name]
            for name in ("raw", "staging")
        )
        staging_view = staged_struct(
            [check.column for check in staging_checks if check.column]
        )
        return (
            evaluate_checks_with_view(
                raw, raw_checks, staging_view, staging_checks
            ).collect()
            if row_checks
            else []
        )

    def find_duplicate_keys() -> tuple[DataFrame, Row]:
        keys_df = materialize(
            _UNIQUE_KEY.repeated_values(
                raw.limit(0) if all_checks == row_checks else raw
            )
        )
        return keys_df, keys_df.selectExpr(_UNIQUE_KEY.outcome()).first()[0]

    row_outcomes, (duplicate_keys_df, uniqueness_outcome) = run_concurrently(
        warehouse.spark, evaluate_row_checks, find_duplicate_keys
    )
    outcomes = dict.fromkeys(all_checks, uniqueness_outcome) | dict(
        zip(row_checks, row_outcomes, strict=True)
    )
    violated_checks = {
        model: [check for check in checks if outcomes[model, check].failing_rows]
        for model, checks in suite.items()
    }
    if any(violated_checks.values()):
        raw = materialize(
            _find_candidate_failures(raw, duplicate_keys_df, violated_checks)
        )
    store_failing_rows(
        warehouse, {"raw": raw, "staging": stage_requests(raw)}, violated_checks
    )
    return [
        CheckResult(model, c.name, o.status, o.failures)
        for (model, c), o in outcomes.items()
    ]


def _find_candidate_failures(
    raw: DataFrame, duplicate_keys_df: DataFrame, violated_checks: Suite
) -> DataFrame:
    """Return the raw rows that have a duplicate key or fail a raw or staging row-level check."""
    raw_checks = violated_checks.get("raw", [])
    staging_checks = violated_checks.get("staging", [])
    staging_exprs = (
        f"{expression} AS {name}" for name, expression in STAGED_COLUMNS.items()
    )
    return (
        raw.selectExpr(
            "struct(*) AS _raw",
            f"{any_check_fails_sql(raw_checks)} AS _breaks_own",
            *staging_exprs,
        )
        .join(duplicate_keys_df, KEY, "left")
        .filter(f"holders > 1 OR _breaks_own OR {any_check_fails_sql(staging_checks)}")
        .select("_raw.*")
    )


def _check_volumes(
    warehouse: Warehouse, models: Models, as_of: datetime, limits: MonitorThresholds
) -> list[CheckResult]:
    # Both staging monitors read the same short date range, so materialize it once.
    window_start = days_before(as_of, limits.days_back)
    recent_df = models["staging"].filter(f"created_at >= {literal(window_start)}")
    models = {
        **models,
        "staging": materialize(recent_df.select("created_at", "complaint_type")),
    }
    anomalies_table = warehouse.failures("daily_volumes")
    anomalies_table.replace(get_anomaly_alerts(models, as_of, limits))
    count_rows = anomalies_table.read().groupBy("model", "test_name").count().collect()
    anomaly_counts = {(monitor.model, monitor.name): 0 for monitor in MONITORS}
    anomaly_counts |= {
        (model, test_name): count for model, test_name, count in count_rows
    }
    return [
        CheckResult(model, test_name, "warn" if count else "pass", count)
        for (model, test_name), count in anomaly_counts.items()
    ]


def _run_tag(as_of: datetime) -> str:
    return as_utc(as_of).isoformat()


def _evaluate_condition(
    df: DataFrame, name: str, passed: str, observed: str = "NULL"
) -> DataFrame:
    return df.selectExpr(
        f"{literal(name)} AS criterion",
        f"coalesce({passed}, false) AS passed",
        f"double({observed}) AS observed",
    )
