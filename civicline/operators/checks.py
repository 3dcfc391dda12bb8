"""Declarative data quality checks.

All checks on a table share one aggregation, and so one scan. Only uniqueness checks need their own
group-by, which avoids a shuffle if the table is bucketed by the column. Results are returned as
DataFrames, and the caller decides how to handle failures.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicline.functions.sql import literal, is_in, union_all
from civicline.functions.times import whole_units_between
from civicline.scratch import materialize


@dataclass(frozen=True)
class _ColumnCheck:
    kind: ClassVar[str]
    column: str

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.column}"


@dataclass(frozen=True)
class NotNull(_ColumnCheck):
    """Counts one failure per row with a null in the column."""

    kind = "not_null"

    @property
    def violation(self) -> str:
        return f"{self.column} IS NULL"

    def outcome(self, row_filter: str = "true") -> str:
        failures = f"count_if({row_filter} AND {self.violation})"
        return _check_result_sql(
            self, checked=f"count_if({row_filter})", failures=failures
        )


@dataclass(frozen=True)
class Between(_ColumnCheck):
    """Counts one failure per value outside the inclusive bounds, including NaN; skips nulls.

    The check passes if the fraction of values in range is at least `mostly`.
    """

    kind = "between"
    low: float | datetime | None = None
    high: float | datetime | None = None
    mostly: float = 1.0

    @property
    def violation(self) -> str:
        out_of_bounds = _out_of_bounds_sql(self.column, self.low, self.high)
        # NaN sorts above every number, so a lower bound alone would not reject it.
        is_numeric = isinstance(self.low, int | float)
        return (
            f"({out_of_bounds} OR isnan({self.column}))"
            if is_numeric
            else out_of_bounds
        )

    def outcome(self, row_filter: str = "true") -> str:
        checked = f"count_if({row_filter} AND {self.column} IS NOT NULL)"
        failures = f"count_if({row_filter} AND {self.violation})"
        passes = f"{checked} - {failures} >= {self.mostly}BD * {checked}"
        return _check_result_sql(
            self, checked=checked, failures=failures, passes=passes
        )


@dataclass(frozen=True)
class RowCount:
    """Counts a single failure if the row count is outside the inclusive bounds."""

    name: ClassVar[str] = "row_count"
    column: ClassVar[None] = None
    low: int | None = None
    high: int | None = None

    def outcome(self, row_filter: str = "true") -> str:
        checked = f"count_if({row_filter})"
        failures = f"IF({_out_of_bounds_sql(checked, self.low, self.high)}, 1, 0)"
        return _check_result_sql(
            self, checked=checked, failures=failures, failing_rows="0"
        )


@dataclass(frozen=True)
class Unique(_ColumnCheck):
    """Counts one failure per non-null value that occurs more than once."""

    kind = "unique"

    def repeated_values(self, df: DataFrame) -> DataFrame:
        counts = df.groupBy(self.column).agg(F.expr(f"count({self.column}) AS holders"))
        return counts.filter("holders > 1")

    def outcome(self) -> str:
        """Return aggregate SQL to evaluate over `repeated_values`, not over the table."""
        return _check_result_sql(
            self, failures="count(*)", failing_rows="coalesce(sum(holders), 0)"
        )


@dataclass(frozen=True)
class AcceptedValues(_ColumnCheck):
    """Counts one failure per distinct non-null value not in `values`; comparison is exact."""

    kind = "accepted_values"
    values: tuple[str, ...]

    @property
    def violation(self) -> str:
        return f"NOT {is_in(self.column, self.values)}"

    def outcome(self, row_filter: str = "true") -> str:
        return _check_result_sql(
            self,
            checked=f"count_if({row_filter} AND {self.column} IS NOT NULL)",
            failures=f"count(DISTINCT IF({row_filter} AND {self.violation}, {self.column}, NULL))",
            failing_rows=f"count_if({row_filter} AND {self.violation})",
        )


RowCheck = NotNull | Between | AcceptedValues
Check = RowCheck | RowCount | Unique


def evaluate_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate `checks` and return one result row per check.

    The columns are test_name, column_name, checked, failures, failing_rows and status.
    """
    result_exprs = [
        check.outcome() for check in checks if not isinstance(check, Unique)
    ]
    results = [_aggregate_check_results(df, result_exprs)] if result_exprs else []
    for check in checks:
        if isinstance(check, Unique):
            results.append(
                _aggregate_check_results(check.repeated_values(df), [check.outcome()])
            )
    return union_all(*results)


def evaluate_checks_with_view(
    df: DataFrame,
    checks: Sequence[RowCheck | RowCount],
    view_sql: str,
    view_checks: Sequence[RowCheck | RowCount],
) -> DataFrame:
    """Evaluate checks on `df` and on a row-level view of it in one scan, preserving check order.

    `view_sql` evaluates to a struct of the view's columns, or null for rows the view filters out.
    """
    nested_checks = (
        replace(c, column=f"_view.{c.column}") if c.column else c for c in view_checks
    )
    result_exprs = [check.outcome() for check in checks]
    result_exprs += [check.outcome("_view IS NOT NULL") for check in nested_checks]
    return _aggregate_check_results(
        df.selectExpr("*", f"{view_sql} AS _view"), result_exprs
    )


def any_check_fails_sql(checks: Sequence[Check]) -> str:
    """Return a SQL predicate matching rows that fail any row-level check in `checks`."""
    return " OR ".join(
        ["false", *(c.violation for c in checks if isinstance(c, RowCheck))]
    )


def failing_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each full row once per check it fails, tagged with that check's `test_name`."""
    failure_dfs = [df.limit(0).selectExpr("*", "string(NULL) AS test_name")]
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    if row_checks:
        test_name_sql = f"explode({broken_checks(row_checks)}) AS test_name"
        failure_dfs.append(
            df.filter(any_check_fails_sql(row_checks)).selectExpr("*", test_name_sql)
        )
    for check in checks:
        if isinstance(check, Unique):
            duplicate_keys = materialize(check.repeated_values(df))
            duplicate_rows = df.join(duplicate_keys, check.column, "left_semi")
            failure_dfs.append(
                duplicate_rows.withColumn("test_name", F.lit(check.name))
            )
    return union_all(*failure_dfs)


def broken_checks(checks: Sequence[RowCheck]) -> str:
    """Return SQL for an array of the names of the checks that a row fails."""
    names = (f"IF({check.violation}, {literal(check.name)}, NULL)" for check in checks)
    return f"array_compact(array({', '.join(names)}))"


def source_freshness(
    raw: DataFrame,
    as_of_times: Sequence[datetime],
    warn_after: timedelta = timedelta(hours=25),
    error_after: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Classify the age of the latest update at each of `as_of_times` as pass, warn or error.

    A source with no updates gets the error status.
    """
    latest = raw.selectExpr("max(updated_date) AS max_updated_at")
    as_of_sql = f"explode(array({', '.join(map(literal, as_of_times))})) AS as_of"
    return classify_freshness(
        latest.selectExpr(as_of_sql, "*"), warn_after, error_after
    )


def classify_freshness(
    df: DataFrame, warn_after: timedelta, error_after: timedelta
) -> DataFrame:
    """Add `age_seconds` and `status` to rows that have an `as_of` and a `max_updated_at`."""
    age = whole_units_between("max_updated_at", "as_of", timedelta(seconds=1))
    return df.selectExpr(
        "*",
        f"{age} AS age_seconds",
        f"""CASE WHEN age_seconds <= {warn_after.total_seconds()} THEN 'pass'
                 WHEN age_seconds <= {error_after.total_seconds()} THEN 'warn'
                 ELSE 'error' END AS status""",
    )


def _aggregate_check_results(df: DataFrame, result_exprs: Sequence[str]) -> DataFrame:
    totals = df.selectExpr(f"array({', '.join(result_exprs)}) AS outcomes")
    return totals.selectExpr("inline(outcomes)")


def _check_result_sql(
    check: Check,
    failures: str,
    checked: str = "NULL",
    failing_rows: str | None = None,
    passes: str | None = None,
) -> str:
    return f"""struct(
        {literal(check.name)} AS test_name,
        string({literal(check.column)}) AS column_name,
        bigint({checked}) AS checked,
        bigint({failures}) AS failures,
        bigint({failing_rows or failures}) AS failing_rows,
        IF({passes or f"{failures} = 0"}, 'pass', 'fail') AS status)"""


def _out_of_bounds_sql(
    value: str, low: float | datetime | None, high: float | datetime | None
) -> str:
    conditions = [f"{value} < {literal(low)}"] if low is not None else []
    conditions += [f"{value} > {literal(high)}"] if high is not None else []
    return f"({' OR '.join(conditions) or 'false'})"
