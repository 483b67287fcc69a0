"""Helpers for monetary amounts, ratios and percentages. Division by zero returns null instead of raising."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: str, denominator: str) -> Column:
    """Return `numerator / denominator` as a double. Both arguments are SQL expressions."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")


def percentage(numerator: str, denominator: str, half_even: bool = False) -> Column:
    """Return `100 * numerator / denominator`, rounded once to two decimal places. Both are SQL expressions.

    Decimal division rounds its own result, and double rounding can give the wrong answer near a tie, so the
    hundredths are computed with integer division. Ties round away from zero unless `half_even` is set.
    """
    abs_numerator, abs_denominator = (
        f"abs(CAST({operand} AS decimal(28,4)))" for operand in (numerator, denominator)
    )
    dividend = f"({abs_numerator} * 20000 + {abs_denominator})"
    divisor = f"nullif({abs_denominator} * 2, 0)"
    hundredths = f"({dividend} div {divisor})"
    if half_even:
        hundredths = (
            f"({hundredths} - if({dividend} % {divisor} = 0, {hundredths} % 2, 0))"
        )
    signed_scale = f"if((({numerator}) < 0) = (({denominator}) < 0), 0.01, -0.01)"
    return F.expr(f"CAST({hundredths} * {signed_scale} AS decimal(18,2))")


def meets_min_share(amount: str, total: str, min_share: Fraction) -> Column:
    """Check whether `amount` is at least `min_share` of `total`, cross-multiplying to keep the comparison exact."""
    return F.expr(
        f"({amount}) * {min_share.denominator} >= ({total}) * {min_share.numerator}"
    )


def round_money(amount: str) -> Column:
    """Round an exact SQL amount expression to two decimal places for reporting, with ties away from zero."""
    return F.expr(f"CAST({amount} AS decimal(18,2))")


def sum_money_columns(*measures: str) -> list[Column]:
    """Sum each measure, keeping its column name and rounding only after aggregation."""
    return [round_money(f"sum({name})").alias(name) for name in measures]
