"""Predict which sales lines will be cancelled."""

from pyspark.sql import DataFrame

from tallyhouse.analysis.lines import PURCHASE_KEY, cancelled, completed, with_age_days
from tallyhouse.functions.expressions import alias_columns
from tallyhouse.functions.text import is_known
from tallyhouse.models.evaluation import (
    Evaluated,
    area_under_roc,
    fit_logistic_regression,
)
from tallyhouse.operators.asof import asof_join
from tallyhouse.operators.joins import LookupTable, join_lookup_tables
from tallyhouse.scratch import materialize
from tallyhouse.session import run_in_parallel

_NUM_FOLDS = 5
_HOLDOUT_FOLD = -1
_TRAINING_FILTER = f"fold != {_HOLDOUT_FOLD}"


def _build_target_encoding(
    sales: DataFrame, key: str, base_rate: float, prior: int
) -> LookupTable:
    """Compute, per `key` and fold, the log ratio of observed to expected cancellations in the other training folds.

    Excluding a line's own fold prevents target leakage.
    """
    fold_counts = sales.groupBy(key, "fold").agg(
        *alias_columns(
            sold=f"count_if({_TRAINING_FILTER})",
            lost=f"count_if({_TRAINING_FILTER} AND was_cancelled)",
        )
    )
    cancel_count, sale_count = (
        f"(sum({name}) OVER (PARTITION BY {key}) - {name})" for name in ("lost", "sold")
    )
    risk_expr = f"ln(({cancel_count} + {prior}) / ({sale_count} * double({base_rate}) + {prior}))"
    return LookupTable(
        materialize(
            fold_counts.select(
                key, "fold", *alias_columns(**{f"{key}_risk": risk_expr})
            )
        ),
        [key, "fold"],
    )


def cancellation_risk_model(
    lines: DataFrame,
    horizon_days: int = 30,
    holdout_days: int = 90,
    prior: int = 2,
    penalty: float = 1e-4,
) -> Evaluated:
    """Predict each holdout sale's `probability` of cancellation within `horizon_days`, alongside the actual outcome.

    The holdout is the latest `holdout_days` of sales whose horizon has passed. Training data ends one horizon
    earlier, so its labels were final before the holdout began. `prior` is a pseudocount added to both observed and
    expected cancellations to smooth keys with little history. `penalty` is the L2 regularization strength.
    """
    valid_lines = with_age_days(lines.filter(is_known(*PURCHASE_KEY)))
    cutoff_age = horizon_days + holdout_days
    fold_expr = f"""
        CASE WHEN age >= {cutoff_age + horizon_days} THEN int(age div 7 % {_NUM_FOLDS})
             WHEN age >= {horizon_days} AND age < {cutoff_age} THEN {_HOLDOUT_FOLD} END
    """
    id_cols = [*PURCHASE_KEY, "invoice_date", "staging_id"]
    line_features = {"size": "ln(quantity)", "price": "ln(unit_price)"}
    completed_sales = (
        completed(valid_lines)
        .select(*id_cols, *alias_columns(fold=fold_expr, **line_features))
        .filter("fold IS NOT NULL")
    )
    with_next_cancel = asof_join(
        completed_sales,
        cancelled(valid_lines).select(*id_cols),
        PURCHASE_KEY,
        "invoice_date",
        "staging_id",
        "cancel",
        forward=True,
    )
    label_expr = (
        f"(cancel.invoice_date <= invoice_date + INTERVAL {horizon_days} DAYS) IS TRUE"
    )
    sales = materialize(
        with_next_cancel.select("*", *alias_columns(was_cancelled=label_expr)).drop(
            "cancel", "invoice_date"
        )
    )

    base_rate = (
        sales.filter(_TRAINING_FILTER).selectExpr("avg(int(was_cancelled))").first()[0]
        or 0.0
    )
    encodings = run_in_parallel(
        lines.sparkSession,
        lambda key: _build_target_encoding(sales, key, base_rate, prior),
        PURCHASE_KEY,
    )
    examples = join_lookup_tables(sales, encodings)
    feature_cols = [*line_features, *(f"{key}_risk" for key in PURCHASE_KEY)]
    probability = fit_logistic_regression(
        examples.filter(_TRAINING_FILTER), feature_cols, "was_cancelled", penalty
    )
    holdout = examples.filter(f"NOT {_TRAINING_FILTER}")
    predictions = materialize(
        holdout.select(
            "staging_id", "was_cancelled", *alias_columns(probability=probability)
        )
    )
    return Evaluated(
        predictions, {"area_under_roc": area_under_roc(predictions, "was_cancelled")}
    )
