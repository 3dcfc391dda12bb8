"""Predictions from the features available at request intake.

Both models are linear in a request's categorical features, such as its type, district and weekday.
Requests with identical features are aggregated into one weighted row before fitting, which gives
the same fit while the cost per iteration no longer grows with the table. Feature values unseen in
training are ignored, so every request can be scored. The fitted pipelines accept the cleaned view
directly.
"""

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicline.analytics.service_levels import CLOSED_ON_TIME
from civicline.city import MAX_RESOLUTION_HOURS
from civicline.functions.sql import exprs
from civicline.models.fitting import fit_linear_model
from civicline.session import cached

logger = logging.getLogger(__name__)

_INTAKE_FEATURES = {
    "type": "complaint_type",
    "descriptor": "concat(complaint_type, '/', upper(descriptor))",
    "agency": "agency",
    "channel": "upper(channel_type)",
    "borough": "borough",
    "board": "upper(community_board)",
    "weekday": "dayofweek(created_at)",
    "daypart": "hour(created_at) div 6",
}

# Hours from creation to the due date, bucketed on a log2 scale.
_DEADLINE_BUCKET = (
    "floor(log2(1 + greatest(timestampdiff(HOUR, created_at, due_at), 0)))"
)

# Fallback for empty training data: one row per label, with a dummy feature that no request has.
_UNIFORM_PRIOR_SQL = (
    "SELECT array('') AS traits, explode(array(0D, 1D)) AS label, 1D AS weight"
)


def fit_resolution_time(resolved: DataFrame) -> PipelineModel:
    """Fit a ridge regression of ln(1 + hours) on the output of `resolved_requests`."""
    featurizer = _build_feature_transformer(_INTAKE_FEATURES)
    training_df = (
        featurizer.transform(resolved)
        .groupBy("traits")
        .agg(*exprs("avg(ln(1 + hours)) AS label", "double(count(*)) AS weight"))
    )
    return _fit_pipeline(
        featurizer, training_df, LinearRegression(weightCol="weight", regParam=0.05)
    )


def predict_resolution_time(model: PipelineModel, staged: DataFrame) -> DataFrame:
    """Add `predicted_hours`, clamped to the valid range of resolution times."""
    hours_sql = f"least(greatest(expm1(prediction), 0), {MAX_RESOLUTION_HOURS}) AS predicted_hours"
    return model.transform(staged).selectExpr(*staged.columns, hours_sql)


def with_missed_deadline(staged: DataFrame) -> DataFrame:
    """Add a `missed` flag that is true unless the request was closed by its due date."""
    return staged.selectExpr("*", f"NOT {CLOSED_ON_TIME} AS missed")


def fit_overdue_risk(due_requests: DataFrame) -> PipelineModel:
    """Fit a logistic regression of `missed` on requests whose due date has passed."""
    featurizer = _build_feature_transformer(
        {**_INTAKE_FEATURES, "allowance": _DEADLINE_BUCKET}
    )
    training_df = (
        featurizer.transform(due_requests)
        .groupBy(*exprs("traits", "double(missed) AS label"))
        .agg(F.expr("double(count(*)) AS weight"))
    )
    return _fit_pipeline(
        featurizer,
        training_df,
        LogisticRegression(weightCol="weight", regParam=0.05, tol=1e-4),
    )


def predict_overdue_risk(model: PipelineModel, staged: DataFrame) -> DataFrame:
    """Add `risk`, the predicted probability of missing the due date."""
    scored = model.transform(staged).withColumn(
        "chances", vector_to_array("probability")
    )
    return scored.selectExpr(*staged.columns, "1 - chances[0] AS risk")


def _build_feature_transformer(features: dict[str, str]) -> SQLTransformer:
    items = (
        f"concat_ws('=', '{name}', string({expr}))" for name, expr in features.items()
    )
    return SQLTransformer(
        statement=f"SELECT *, array({', '.join(items)}) AS traits FROM __THIS__"
    )


def _fit_pipeline(
    featurizer: SQLTransformer,
    training_df: DataFrame,
    estimator: LinearRegression | LogisticRegression,
) -> PipelineModel:
    with cached(training_df):
        if training_df.isEmpty():
            logger.warning(
                "there are no requests to learn from; the model will be a constant"
            )
            training_df = training_df.sparkSession.sql(_UNIFORM_PRIOR_SQL)
        return PipelineModel(
            [featurizer, *fit_linear_model(estimator, training_df, "traits")]
        )
