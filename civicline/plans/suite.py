"""Data quality check definitions for the raw table, the staging view and the marts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from civicline.city import (
    BOROUGHS,
    HISTORY_START,
    LATITUDE_RANGE,
    LONGITUDE_RANGE,
    MAX_RESOLUTION_HOURS,
)
from civicline.functions.sql import literal, union_all
from civicline.operators.anomalies import score_daily_volume
from civicline.operators.checks import (
    AcceptedValues,
    Between,
    Check,
    NotNull,
    RowCount,
    Unique,
    evaluate_checks,
)
from civicline.operators.marts import AGE_BUCKETS, build_all_marts
from civicline.operators.staging import stage_requests

# A model is a table or view that can be checked. Both mappings are keyed by model name.
Models = Mapping[str, DataFrame]
Suite = Mapping[str, Sequence[Check]]

# A row count above this suggests a runaway load. Larger deployments pass their own limit.
MAX_REQUESTS = 500_000

# Accepted values in the raw table and the staging view.
RAW_BOROUGHS = (*BOROUGHS, "Unspecified")
STAGED_BOROUGHS = (*BOROUGHS, "UNSPECIFIED")
STAGED_STATUSES = ("OPEN", "CLOSED", "PENDING", "IN_PROGRESS", "ASSIGNED")


@dataclass(frozen=True)
class MonitorThresholds:
    """Thresholds for source freshness and daily volume anomaly detection."""

    warn_hours: float = 25
    error_hours: float = 48
    days_back: int = 14
    sensitivity: float = 3

    def __post_init__(self) -> None:
        if (
            self.error_hours < self.warn_hours
            or self.days_back < 1
            or self.sensitivity <= 0
        ):
            raise ValueError(f"{self} cannot be applied")

    @property
    def max_ages(self) -> tuple[timedelta, timedelta]:
        """The warning and error thresholds for the age of the latest update."""
        return timedelta(hours=self.warn_hours), timedelta(hours=self.error_hours)


DEFAULT_THRESHOLDS = MonitorThresholds()


@dataclass(frozen=True)
class VolumeMonitor:
    """A monitor on a model's daily row count, optionally grouped by dimension columns."""

    model: str
    time_column: str
    dimensions: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return "dimension_anomalies" if self.dimensions else "volume_anomalies"


VOLUME_MONITORS = (
    VolumeMonitor("staging", "created_at"),
    VolumeMonitor("complaints_daily", "complaint_date"),
)
TYPE_MONITOR = VolumeMonitor("staging", "created_at", ("complaint_type",))
MONITORS = (*VOLUME_MONITORS, TYPE_MONITOR)


def build_default_suite(
    as_of: datetime,
    start: datetime = HISTORY_START,
    max_requests: int | None = MAX_REQUESTS,
) -> dict[str, list[Check]]:
    """Return the default checks, keyed by model name. Jobs also accept a customized copy."""
    return {
        "raw": [
            Unique("unique_key"),
            *map(
                NotNull,
                ("unique_key", "created_date", "updated_date", "complaint_type"),
            ),
            AcceptedValues("borough", RAW_BOROUGHS),
        ],
        "staging": [
            RowCount(1, max_requests),
            Unique("unique_key"),
            *map(NotNull, ("unique_key", "created_at", "status", "complaint_type")),
            AcceptedValues("status", STAGED_STATUSES),
            AcceptedValues("borough", STAGED_BOROUGHS),
            Between("created_at", start, as_of),
            Between("latitude", *LATITUDE_RANGE, mostly=0.9),
            Between("longitude", *LONGITUDE_RANGE, mostly=0.9),
        ],
        "complaints_daily": [
            RowCount(1),
            *map(NotNull, ("complaint_date", "total_requests")),
            Between("total_requests", 0),
            Between("close_rate_pct", 0, 100, mostly=0.99),
        ],
        "resolution_time": [
            NotNull("median_hours_to_close"),
            Between("avg_hours_to_close", 0, MAX_RESOLUTION_HOURS),
        ],
        "open_requests": [
            Unique("unique_key"),
            *map(NotNull, ("unique_key", "age_bucket")),
            AcceptedValues("age_bucket", tuple(AGE_BUCKETS)),
        ],
        "daily_health": [
            Unique("complaint_date"),
            *map(NotNull, ("complaint_date", "row_count")),
            Between("row_count", 0),
        ],
    }


def filter_checks_by_kind(suite: Suite, check_type: type[Check]) -> Suite:
    """Return `suite` with only the checks that are instances of `check_type`."""
    return {
        model: [c for c in checks if isinstance(c, check_type)]
        for model, checks in suite.items()
    }


def assemble_models(raw_df: DataFrame, marts: Models) -> Models:
    """Return the raw table, its staging view and the given marts, keyed by model name."""
    return {"raw": raw_df, "staging": stage_requests(raw_df), **marts}


def derive_models(
    raw_df: DataFrame, as_of: datetime, start: datetime = HISTORY_START
) -> Models:
    """Build all models as views of the raw table, so checks can run without materializing marts."""
    staged_df = stage_requests(raw_df)
    return {
        "raw": raw_df,
        "staging": staged_df,
        **build_all_marts(staged_df, as_of, start),
    }


def evaluate_suite(models: Models, suite: Suite) -> DataFrame:
    """Return the result of every check, labeled with the `model` it ran on."""
    return union_all(
        *(
            evaluate_checks(models[model], checks).selectExpr(
                f"{literal(model)} AS model", "*"
            )
            for model, checks in suite.items()
            if checks
        )
    )


def score_monitors(
    models: Models,
    as_of: datetime,
    monitors: Sequence[VolumeMonitor] = MONITORS,
    limits: MonitorThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each monitor's daily anomaly scores, labeled with its `test_name` and `model`."""
    return union_all(
        *(
            score_daily_volume(
                *(
                    models[monitor.model],
                    monitor.time_column,
                    as_of,
                    monitor.dimensions,
                ),
                *(limits.days_back, limits.sensitivity),
            ).selectExpr(
                f"{literal(monitor.name)} AS test_name",
                f"{literal(monitor.model)} AS model",
                "*",
            )
            for monitor in monitors
        )
    )


def get_anomaly_alerts(
    models: Models, as_of: datetime, limits: MonitorThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the daily volume anomalies from all monitors, each labeled as a spike or a drop."""
    anomalies_df = score_monitors(models, as_of, limits=limits).filter("is_anomaly")
    return anomalies_df.selectExpr(
        "test_name",
        "model",
        "complaint_type",
        "bucket_date",
        "row_count",
        "mean_count",
        "z_score",
        "IF(z_score > 0, 'spike', 'drop') AS direction",
    )
