"""Model queries. Predictive models use a time-based train/holdout split."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from civicline.city import HISTORY_START
from civicline.functions.sql import literal
from civicline.models import boroughs, delays, forecast, intake, zones
from civicline.operators.marts import (
    filter_created_since,
    open_requests,
    resolved_requests,
)
from civicline.queries.dataset import STORED_AS_OF, Dataset
from civicline.scratch import create_scratch_folder

HOLDOUT_START = datetime(2025, 5, 1, tzinfo=UTC)
LAST_DAY_BEFORE_FORECAST = date(2025, 6, 15)


def resolution_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a resolution time model, and return predicted and actual holdout hours."""
    training, holdout = _split(resolved_requests(Dataset(spark, folder).staged()))
    model = intake.fit_resolution_time(training)
    model.save(f"{create_scratch_folder(spark)}/resolution_time")
    return intake.predict_resolution_time(model, holdout).selectExpr(
        "row_id", "unique_key", "hours AS actual_hours", "predicted_hours"
    )


def overdue_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save an overdue risk model, and return holdout risk scores and labels."""
    due_requests = (
        Dataset(spark, folder).staged().filter(f"due_at < {literal(STORED_AS_OF)}")
    )
    training, holdout = _split(intake.with_missed_deadline(due_requests))
    model = intake.fit_overdue_risk(training)
    model.save(f"{create_scratch_folder(spark)}/overdue_risk")
    scored = intake.predict_overdue_risk(model, holdout)
    return scored.selectExpr("row_id", "unique_key", "missed", "risk")


def volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual daily volume per borough for the second half of June."""
    staged = Dataset(spark, folder).staged()
    return forecast.forecast_volume(
        staged, HISTORY_START.date(), LAST_DAY_BEFORE_FORECAST
    )


def borough_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the borough from coordinates for holdout requests and those missing a borough."""
    geolocated = boroughs.filter_located_requests(Dataset(spark, folder).staged())
    is_training = (
        f"(known_borough IS NOT NULL AND created_at < {literal(HOLDOUT_START)})"
    )
    predictions = boroughs.predict_boroughs(
        training=geolocated.filter(is_training),
        targets=geolocated.filter(f"{is_training} IS NOT TRUE"),
    )
    return predictions.selectExpr(
        "row_id", "unique_key", "known_borough", "predicted_borough"
    )


def service_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster open requests into 20 compact service zones."""
    backlog = open_requests(
        Dataset(spark, folder).staged(), STORED_AS_OF, keep=["row_id"]
    )
    return zones.build_service_zones(backlog).selectExpr(
        "row_id", "unique_key", "zone_id", "center_latitude", "center_longitude"
    )


def board_delay_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each community board's delay factor, controlling for complaint type mix."""
    return delays.fit_board_delay_factors(Dataset(spark, folder).staged())


def _split(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    training = filter_created_since(requests).filter(
        f"created_at < {literal(HOLDOUT_START)}"
    )
    return training, filter_created_since(requests, HOLDOUT_START)
