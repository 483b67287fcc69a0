"""Tune hyperparameters on a validation period before the holdout, so the holdout scores stay unbiased."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from fractions import Fraction
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analysis.lines import PURCHASE_KEY, completed
from tallyhouse.models.cancellation_risk import cancellation_risk_model
from tallyhouse.models.demand import product_demand_forecast
from tallyhouse.models.evaluation import Evaluated
from tallyhouse.models.recommendations import product_recommendations
from tallyhouse.models.repeat_purchase import repeat_purchase_model
from tallyhouse.scratch import materialize
from tallyhouse.session import run_in_parallel


@dataclass(frozen=True)
class SearchSpec:
    """A grid search: the model, the number of trailing days to exclude, the metric to optimize and the parameter grid."""

    model: Callable[..., Evaluated]
    hidden_days: int
    score: str
    candidates: Mapping[str, Sequence]
    lower_is_better: bool = False


class Trial(NamedTuple):
    """One hyperparameter combination and its validation score."""

    settings: Mapping[str, object]
    score: float


SEARCH_SPECS = {
    "repeat-purchases": SearchSpec(
        repeat_purchase_model,
        90,
        "area_under_roc",
        {"half_life_days": (30, 90, 270), "penalty": (0.001, 0.01, 0.1)},
    ),
    "cancellations": SearchSpec(
        cancellation_risk_model,
        120,
        "area_under_roc",
        {"prior": (1, 2, 4), "penalty": (1e-4, 1e-2)},
    ),
    "recommendations": SearchSpec(
        product_recommendations,
        90,
        "hits",
        {
            "min_shared": (5, 10),
            "min_jaccard": (Fraction(1, 16), Fraction(1, 8)),
            "affinity_weight": (0.1, 0.3),
        },
    ),
    "demand": SearchSpec(
        product_demand_forecast,
        28,
        "mean_absolute_error",
        {"half_life_days": (28, 56, 112, 224)},
        lower_is_better=True,
    ),
}


def tune(lines: DataFrame, spec: SearchSpec) -> list[Trial]:
    """Run a grid search with the last `spec.hidden_days` excluded, and return the trials sorted best first.

    The model is validated on the period before the excluded days. Trials with too little data to score are dropped.
    """
    # Every model uses these sales, so no model's holdout ends before this date.
    latest_date = (
        completed(lines, *PURCHASE_KEY).agg(F.max(F.to_date("invoice_date"))).first()[0]
    )
    if latest_date is None:
        return []
    tuning_lines = materialize(
        lines.filter(
            F.to_date("invoice_date") <= latest_date - timedelta(spec.hidden_days)
        )
    )

    def run_trial(values: Sequence) -> Trial:
        params = dict(zip(spec.candidates, values, strict=True))
        return Trial(params, spec.model(tuning_lines, **params).scores[spec.score])

    trials = run_in_parallel(
        lines.sparkSession, run_trial, product(*spec.candidates.values())
    )
    scored_trials = [trial for trial in trials if trial.score is not None]
    return sorted(
        scored_trials, key=lambda trial: trial.score, reverse=not spec.lower_is_better
    )
