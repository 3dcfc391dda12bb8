"""Train the intake models on the raw table and score later loads with the saved models."""

from datetime import datetime

from pyspark.ml import PipelineModel

from civicline.files import VersionedFolder
from civicline.functions.sql import literal
from civicline.models import intake
from civicline.operators.marts import filter_created_since, resolved_requests
from civicline.operators.staging import stage_requests
from civicline.plans.warehouse import Warehouse


class NotTrainedError(LookupError):
    """Raised when the warehouse has no saved models yet."""


def train_models(warehouse: Warehouse, as_of: datetime) -> None:
    """Fit the resolution time and overdue risk models, and commit both as a new version."""
    staged_df = filter_created_since(stage_requests(warehouse.raw.read()))
    labeled_df = intake.with_missed_deadline(
        staged_df.filter(f"due_at < {literal(as_of)}")
    )

    folder = VersionedFolder(warehouse.spark, warehouse.models_folder)
    version = folder.next_version()
    part = folder.new_part(version)
    intake.fit_resolution_time(resolved_requests(staged_df)).save(
        f"{folder.path}/{part}/hours"
    )
    intake.fit_overdue_risk(labeled_df).save(f"{folder.path}/{part}/risk")
    folder.commit(version, parts=[part])


def score_unresolved(warehouse: Warehouse) -> None:
    """Overwrite the predictions with hours to close and overdue risk for each unresolved request."""
    folder = VersionedFolder(warehouse.spark, warehouse.models_folder)
    last_commit = folder.last_commit()
    if last_commit is None:
        raise NotTrainedError(f"no models at {folder.path}")
    models_path = f"{folder.path}/{last_commit['parts'][0]}"

    requests_df = stage_requests(warehouse.raw.read()).filter(
        "status IS DISTINCT FROM 'CLOSED'"
    )
    requests_df = intake.predict_resolution_time(
        PipelineModel.load(f"{models_path}/hours"), requests_df
    )
    requests_df = intake.predict_overdue_risk(
        PipelineModel.load(f"{models_path}/risk"), requests_df
    )
    risk_expr = "IF(due_at IS NULL, NULL, risk) AS risk"
    warehouse.predictions.replace(
        requests_df.selectExpr("unique_key", "predicted_hours", risk_expr)
    )
