"""Shared model utilities: classifier training, holdout evaluation and score reporting."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.scratch import materialize
from tallyhouse.storage.warehouse import Warehouse

SCORES_TABLE = "model_scores"

logger = logging.getLogger(__name__)


class Evaluated(NamedTuple):
    """A model's predictions and holdout scores. A score is None if it cannot be computed on the holdout."""

    predictions: DataFrame
    scores: Mapping[str, float | None]


def fit_logistic_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, l2_penalty: float
) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression over `feature_cols`.

    If either class is missing from the training data, return the Laplace-smoothed positive rate as a constant.
    """
    examples = materialize(
        train_df.select(
            *alias_columns(
                features=F.array(*feature_cols), label=f"double({label_col})"
            )
        )
    )
    row_count, positive_count = examples.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    estimator = LogisticRegression(regParam=l2_penalty, tol=1e-4, maxIter=50)
    model = estimator.fit(examples.withColumn("features", array_to_vector("features")))
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def area_under_roc(predictions: DataFrame, label_col: str) -> float | None:
    """Return the ROC AUC of the `probability` column, or None if either class is missing."""
    row_count, positive_count = predictions.selectExpr(
        "count(*)", f"count_if({label_col})"
    ).first()
    if positive_count in (0, row_count):
        return None
    scored = predictions.select(
        *alias_columns(rawPrediction="probability", label=f"double({label_col})")
    )
    return BinaryClassificationEvaluator().evaluate(scored)


def report_scores(
    warehouse: Warehouse, model_name: str, scores: Mapping[str, float | None]
) -> None:
    """Log a model's holdout scores and append them to the warehouse for tracking over time."""
    logger.info("Holdout scores of %s: %s", model_name, dict(scores))
    metric_structs = [
        F.struct(*alias_columns(metric=F.lit(name), value=F.lit(value).cast("double")))
        for name, value in scores.items()
    ]
    scores_df = warehouse.spark.range(1, numPartitions=1).select(
        *alias_columns(model=F.lit(model_name), scored_at="localtimestamp()"),
        F.inline(F.array(*metric_structs)),
    )
    warehouse.append(SCORES_TABLE, scores_df)
