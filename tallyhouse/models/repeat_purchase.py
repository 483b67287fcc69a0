"""Predict which customers will make a repeat purchase."""

from pyspark.sql import DataFrame

from tallyhouse.analysis.lines import completed, with_age_days
from tallyhouse.functions.expressions import alias_columns
from tallyhouse.models.evaluation import (
    Evaluated,
    area_under_roc,
    fit_logistic_regression,
)
from tallyhouse.scratch import materialize

# Customer features, aggregated from the days `elapsed` since each purchase day and that day's time-decayed `weight`.
_FEATURES = {
    "recency": "log1p(min(elapsed))",
    "tenure": "log1p(max(elapsed))",
    "purchase_days": "log1p(count(elapsed))",
    "recent_activity": "log1p(sum(weight))",
    "spending": "log1p(sum(nvl2(elapsed, revenue, 0)))",
}


def _build_customer_snapshot(
    purchase_days: DataFrame, cutoff_age: int, horizon_days: int, half_life_days: int
) -> DataFrame:
    """Return customer features as of `cutoff_age` days ago, labelled by whether they bought in the following horizon."""
    activity = purchase_days.filter(f"age >= {cutoff_age - horizon_days}").select(
        "*",
        *alias_columns(elapsed=f"if(age >= {cutoff_age}, age - {cutoff_age}, NULL)"),
    )
    activity = activity.select(
        "*", *alias_columns(weight=f"pow(0.5, elapsed / {half_life_days})")
    )
    customers = activity.groupBy("customer_id").agg(
        *alias_columns(**_FEATURES, bought_again="bool_or(elapsed IS NULL)")
    )
    return customers.filter("recency IS NOT NULL")


def repeat_purchase_model(
    lines: DataFrame,
    horizon_days: int = 90,
    half_life_days: int = 90,
    penalty: float = 0.001,
) -> Evaluated:
    """Predict each existing customer's `probability` of buying in the last `horizon_days`, alongside the actual outcome.

    The model is trained on a snapshot from one horizon earlier, so it never sees the holdout period. A purchase's
    weight in recent activity decays exponentially with `half_life_days`. `penalty` is the L2 regularization strength.
    """
    sales = with_age_days(completed(lines, "customer_id"))
    purchase_days = materialize(
        sales.groupBy("customer_id", "age").agg(
            *alias_columns(revenue="sum(transaction_value)")
        )
    )
    train_df = _build_customer_snapshot(
        purchase_days, 2 * horizon_days, horizon_days, half_life_days
    )
    probability = fit_logistic_regression(
        train_df, list(_FEATURES), "bought_again", penalty
    )
    holdout_df = _build_customer_snapshot(
        purchase_days, horizon_days, horizon_days, half_life_days
    )
    predictions = materialize(
        holdout_df.select(
            "customer_id", "bought_again", *alias_columns(probability=probability)
        )
    )
    return Evaluated(
        predictions, {"area_under_roc": area_under_roc(predictions, "bought_again")}
    )
