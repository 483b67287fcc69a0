"""Forecast unit demand per product for the coming weeks.

Most products sell a few lines a month, and one large order can dominate, so a product's latest total is a
poor predictor. The forecast instead multiplies three more stable factors: the latest line count across all
products, the product's long-run share of lines, and its geometric mean quantity per line.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analysis.lines import completed, with_age_days
from tallyhouse.functions.expressions import alias_columns
from tallyhouse.models.evaluation import Evaluated
from tallyhouse.scratch import materialize

# Candidate scale factors for the raw forecast. The one with the lowest mean absolute error is used.
_SCALE_CANDIDATES = [step / 20 for step in range(10, 31)]


def _backtest(
    daily_sales: DataFrame, cutoff_age: int, horizon_days: int, half_life_days: int
) -> DataFrame:
    """Return each product's `raw_forecast` as of `cutoff_age` days ago, and units sold in the horizons before and after."""
    is_history = f"age >= {cutoff_age}"
    is_previous_horizon = f"{is_history} AND age < {cutoff_age + horizon_days}"
    weight_expr = f"sum(if({is_history}, lines * pow(0.5, (age - {cutoff_age}) / {half_life_days}), 0))"
    lines_per_weight = daily_sales.selectExpr(
        f"coalesce(try_divide(sum(if({is_previous_horizon}, lines, 0)), {weight_expr}), 0)"
    )
    aggregations = alias_columns(
        actual_units=f"sum(if({is_history}, 0, units))",
        previous_units=f"sum(if({is_previous_horizon}, units, 0))",
        weight=weight_expr,
        line_size=f"exp(sum(log_units) FILTER (WHERE {is_history}) / sum(lines) FILTER (WHERE {is_history}))",
    )
    products = (
        daily_sales.filter(f"age >= {cutoff_age - horizon_days}")
        .groupBy("stock_code")
        .agg(*aggregations)
    )
    raw_forecast = F.expr("weight * line_size") * lines_per_weight.scalar()
    return products.filter("line_size IS NOT NULL").withColumn(
        "raw_forecast", raw_forecast
    )


def _select_best_scale(backtest: DataFrame) -> float:
    errors = backtest.selectExpr(
        *(
            f"avg(abs(actual_units - {scale} * raw_forecast))"
            for scale in _SCALE_CANDIDATES
        )
    ).first()
    return min(
        (error or 0, abs(scale - 1), scale)
        for scale, error in zip(_SCALE_CANDIDATES, errors, strict=True)
    )[-1]


def product_demand_forecast(
    lines: DataFrame, horizon_days: int = 28, half_life_days: int = 112
) -> Evaluated:
    """Forecast the last `horizon_days` from earlier data, with a scale factor tuned on the preceding horizon.

    A line's weight in its product's share decays exponentially with `half_life_days`. The scores are the mean
    absolute errors of the forecast and of a naive baseline that repeats the previous horizon's units.
    """
    by_product_day = with_age_days(completed(lines, "stock_code")).groupBy(
        "stock_code", "age"
    )
    daily_sales = materialize(
        by_product_day.agg(
            *alias_columns(
                lines="count(*)", units="sum(quantity)", log_units="sum(ln(quantity))"
            )
        )
    )
    scale = _select_best_scale(
        _backtest(daily_sales, 2 * horizon_days, horizon_days, half_life_days)
    )
    holdout = _backtest(daily_sales, horizon_days, horizon_days, half_life_days)
    forecast = alias_columns(forecast_units=f"{scale} * raw_forecast")
    predictions = materialize(
        holdout.select("stock_code", "actual_units", "previous_units", *forecast)
    )
    scores = alias_columns(
        mean_absolute_error="avg(abs(actual_units - forecast_units))",
        baseline_error="avg(abs(actual_units - previous_units))",
    )
    return Evaluated(predictions, predictions.agg(*scores).first().asDict())
