"""Shared model fitting, with an uncapped vocabulary and an explicit convergence check."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame

MAX_ITERATIONS = 10_000


class NotConvergedError(RuntimeError):
    """Raised when a solver reaches its iteration limit without converging."""


def fit_linear_model(
    estimator: LinearRegression | LogisticRegression, training_df: DataFrame, terms: str
) -> tuple[CountVectorizerModel, LinearRegressionModel | LogisticRegressionModel]:
    """Fit a coefficient for every value in the array column `terms`, regardless of frequency."""
    vectorizer = CountVectorizer(
        inputCol=terms, outputCol="features", vocabSize=2**31 - 1
    )
    vectorizer_model = vectorizer.fit(training_df)
    model = estimator.setMaxIter(MAX_ITERATIONS).fit(
        vectorizer_model.transform(training_df)
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise NotConvergedError(
            f"the fit had not settled after {MAX_ITERATIONS} iterations"
        )
    return vectorizer_model, model
